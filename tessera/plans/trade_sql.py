"""Reference SQL (DuckDB dialect) stating what the trade queries return.

Each constant is a complete query over the raw ``trade_lines`` table.  The
tests run them in DuckDB and compare with the Spark jobs.
"""

_TRIM = r"regexp_replace(period, '^\s+|\s+$', '', 'g')"

_MEASURES = (
    "balance_total, balance_goods, balance_services, exports_total, exports_goods, "
    "exports_services, imports_total, imports_goods, imports_services"
)

LABELLED_LINES_CTE = f"""
labelled AS (
  SELECT *,
    last_value(CASE WHEN regexp_full_match({_TRIM}, '[0-9]+') THEN TRY_CAST({_TRIM} AS INTEGER) END IGNORE NULLS)
      OVER (PARTITION BY report_id, edition ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS year,
    CASE lower({_TRIM})
      WHEN 'january' THEN 1 WHEN 'february' THEN 2 WHEN 'march' THEN 3 WHEN 'april' THEN 4
      WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'july' THEN 7 WHEN 'august' THEN 8
      WHEN 'september' THEN 9 WHEN 'septembe' THEN 9 WHEN 'october' THEN 10
      WHEN 'november' THEN 11 WHEN 'december' THEN 12 END AS month,
    coalesce({_TRIM} = 'Jan. - Dec.', false) AS is_total
  FROM trade_lines
),
monthly AS (
  SELECT report_id, CAST(edition AS INTEGER) AS edition, CAST(year AS INTEGER) AS year,
         CAST(month AS INTEGER) AS month, {_MEASURES}
  FROM (
    SELECT *, row_number() OVER (PARTITION BY report_id, edition, year, month ORDER BY line_no DESC) AS rn
    FROM labelled
    WHERE month IS NOT NULL AND year IS NOT NULL
      AND balance_total IS NOT NULL AND balance_goods IS NOT NULL AND balance_services IS NOT NULL
      AND exports_total IS NOT NULL AND exports_goods IS NOT NULL AND exports_services IS NOT NULL
      AND imports_total IS NOT NULL AND imports_goods IS NOT NULL AND imports_services IS NOT NULL
  ) WHERE rn = 1
),
current_monthly AS (
  SELECT report_id, year, month, edition, {_MEASURES}
  FROM (SELECT *, row_number() OVER (PARTITION BY report_id, year, month ORDER BY edition DESC) AS rn FROM monthly)
  WHERE rn = 1
),
yearly AS (
  SELECT report_id, year, count(*) AS months, avg(balance_total) AS mean_balance
  FROM current_monthly GROUP BY report_id, year
),
trend AS (
  SELECT report_id, count(*) AS n_years,
         CASE WHEN count(*) >= 2 THEN regr_slope(mean_balance, year) END AS slope,
         CASE WHEN count(*) >= 2 THEN regr_intercept(mean_balance, year) END AS intercept
  FROM yearly GROUP BY report_id
),
forecast AS (
  SELECT s.report_id, CAST(s.year AS INTEGER) AS year, y.mean_balance AS actual,
         t.intercept + t.slope * s.year AS fitted
  FROM (SELECT report_id, unnest(range(min(year), max(year) + 2)) AS year FROM yearly GROUP BY report_id) s
  LEFT JOIN yearly y USING (report_id, year)
  LEFT JOIN trend t USING (report_id)
),
residuals AS (
  SELECT report_id, year, actual - fitted AS residual FROM forecast
  WHERE actual IS NOT NULL AND fitted IS NOT NULL
),
error_values AS (
  SELECT report_id, 'squared' AS metric, residual * residual AS value FROM residuals
  UNION ALL
  SELECT report_id, 'absolute' AS metric, abs(residual) AS value FROM residuals
)"""

MONTHLY_LINES_SQL = f"WITH {LABELLED_LINES_CTE}\nSELECT * FROM monthly"

CURRENT_MONTHLY_SQL = f"WITH {LABELLED_LINES_CTE}\nSELECT * FROM current_monthly"

YEARLY_MEAN_BALANCE_SQL = f"WITH {LABELLED_LINES_CTE}\nSELECT report_id, CAST(year AS INTEGER) AS year, months, mean_balance FROM yearly"

LINEAR_TREND_SQL = f"WITH {LABELLED_LINES_CTE}\nSELECT * FROM trend"

TREND_FORECAST_SQL = f"WITH {LABELLED_LINES_CTE}\nSELECT * FROM forecast"

FORECAST_ERRORS_SQL = f"""WITH {LABELLED_LINES_CTE}
SELECT report_id, count(*) AS n, avg(residual * residual) AS mse, avg(abs(residual)) AS mae
FROM residuals GROUP BY report_id"""

TRIMMED_ERRORS_SQL = f"""WITH {LABELLED_LINES_CTE}
SELECT report_id, metric, count(*) FILTER (WHERE rn > 2) AS kept, avg(value) FILTER (WHERE rn > 2) AS mean_error
FROM (SELECT *, row_number() OVER (PARTITION BY report_id, metric ORDER BY value DESC) AS rn FROM error_values)
GROUP BY report_id, metric"""

ERROR_BOX_SUMMARY_SQL = f"""WITH {LABELLED_LINES_CTE},
q AS (
  SELECT report_id, metric, count(value) AS n,
         quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
  FROM error_values GROUP BY report_id, metric
),
w AS (
  SELECT q.report_id, q.metric,
         min(v.value) FILTER (WHERE v.value >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
         max(v.value) FILTER (WHERE v.value <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high
  FROM q JOIN error_values v USING (report_id, metric) GROUP BY q.report_id, q.metric
)
SELECT q.report_id, q.metric, q.n, q.q1, q.median, q.q3, w.whisker_low, w.whisker_high,
       (SELECT count(*) FROM error_values v WHERE v.report_id = q.report_id AND v.metric = q.metric
          AND (v.value < w.whisker_low OR v.value > w.whisker_high)) AS outliers
FROM q JOIN w USING (report_id, metric)"""

SEASON_DISTRIBUTION_SQL = f"""WITH {LABELLED_LINES_CTE},
s AS (
  SELECT report_id,
         CASE WHEN month IN (3, 4, 5) THEN 'spring' WHEN month IN (6, 7, 8) THEN 'summer'
              WHEN month IN (9, 10, 11) THEN 'autumn' ELSE 'winter' END AS season,
         exports_total, imports_total
  FROM current_monthly
),
l AS (
  SELECT report_id, season, 'exports_total' AS measure, exports_total AS v FROM s
  UNION ALL SELECT report_id, season, 'imports_total' AS measure, imports_total AS v FROM s
)
SELECT report_id, season, measure, count(v) AS n, min(v) AS min, quantile_cont(v, 0.5) AS median,
       avg(v) AS mean, max(v) AS max
FROM l GROUP BY report_id, season, measure"""

PERIOD_SERIES_SQL = f"""WITH {LABELLED_LINES_CTE}
SELECT 'month' AS grain, year, month, count(*) AS n_reports, avg(exports_total) AS mean_exports,
       avg(imports_total) AS mean_imports
FROM current_monthly WHERE year IN (2001, 2020) GROUP BY year, month
UNION ALL
SELECT 'year' AS grain, year, CAST(NULL AS INTEGER) AS month, count(*) AS n_reports, avg(e) AS mean_exports,
       avg(i) AS mean_imports
FROM (
  SELECT report_id, year, count(DISTINCT month) AS months, sum(exports_total) AS e, sum(imports_total) AS i
  FROM current_monthly WHERE year BETWEEN 2015 AND 2019 GROUP BY report_id, year
) WHERE months = 12 GROUP BY year"""

TOTAL_RECONCILE_SQL = f"""WITH {LABELLED_LINES_CTE},
totals AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY report_id, edition, year ORDER BY line_no DESC) AS rn
    FROM labelled WHERE is_total AND year IS NOT NULL
  ) WHERE rn = 1
),
sums AS (
  SELECT report_id, edition, year, count(*) AS months,
         sum(balance_total) AS balance_total, sum(balance_goods) AS balance_goods,
         sum(balance_services) AS balance_services, sum(exports_total) AS exports_total,
         sum(exports_goods) AS exports_goods, sum(exports_services) AS exports_services,
         sum(imports_total) AS imports_total, sum(imports_goods) AS imports_goods,
         sum(imports_services) AS imports_services
  FROM monthly GROUP BY report_id, edition, year
),
st AS (UNPIVOT (SELECT report_id, edition, year, {_MEASURES} FROM totals) ON {_MEASURES} INTO NAME measure VALUE stated),
keys AS (
  SELECT t.report_id, t.edition, t.year, m.measure
  FROM totals t CROSS JOIN (VALUES ('balance_total'), ('balance_goods'), ('balance_services'), ('exports_total'),
    ('exports_goods'), ('exports_services'), ('imports_total'), ('imports_goods'), ('imports_services')) m(measure)
),
su AS (UNPIVOT (SELECT report_id, edition, year, {_MEASURES} FROM sums) ON {_MEASURES} INTO NAME measure VALUE summed)
SELECT k.report_id, CAST(k.edition AS INTEGER) AS edition, CAST(k.year AS INTEGER) AS year, k.measure,
       st.stated, CAST(su.summed AS BIGINT) AS summed, coalesce(s.months, 0) AS months,
       coalesce(st.stated = su.summed, false) AS agrees
FROM keys k
LEFT JOIN st USING (report_id, edition, year, measure)
LEFT JOIN su USING (report_id, edition, year, measure)
LEFT JOIN sums s USING (report_id, edition, year)"""

FORECAST_REPORT_SQL = f"""WITH {LABELLED_LINES_CTE},
errs AS (SELECT report_id, avg(residual * residual) AS mse, avg(abs(residual)) AS mae FROM residuals GROUP BY report_id),
last AS (SELECT report_id, max(year) AS last_year FROM yearly GROUP BY report_id)
SELECT l.report_id, CAST(l.last_year AS INTEGER) AS last_year, CAST(l.last_year + 1 AS INTEGER) AS forecast_year,
       t.intercept + t.slope * (l.last_year + 1) AS forecast, t.slope, t.intercept, e.mse, e.mae
FROM last l JOIN trend t USING (report_id) LEFT JOIN errs e USING (report_id)"""

#: Every year beside the line through the earlier years of its report, found by joining them.
FORECAST_BACKTEST_SQL = f"""WITH {LABELLED_LINES_CTE},
lines AS (
  SELECT y.report_id, y.year, count(*) AS train_years, regr_slope(e.mean_balance, e.year - 2000) AS slope,
         regr_intercept(e.mean_balance, e.year - 2000) AS intercept, arg_max(e.mean_balance, e.year) AS previous
  FROM yearly y JOIN yearly e ON e.report_id = y.report_id AND e.year < y.year
  GROUP BY y.report_id, y.year HAVING count(*) >= 2
)
SELECT report_id, CAST(year AS INTEGER) AS year, train_years, intercept + slope * (year - 2000) AS forecast,
       mean_balance AS actual, previous, intercept + slope * (year - 2000) - mean_balance AS error,
       previous - mean_balance AS previous_error
FROM lines JOIN yearly USING (report_id, year)"""
