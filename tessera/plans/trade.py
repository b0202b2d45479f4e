"""Trade job: raw monthly report lines to yearly means, a linear trend, a forecast and its errors.

A report edition is a file of lines: a caption, then per year a heading line,
twelve month lines and an annual total line, then a footnote.  Later editions of
a report revise recent figures.  The job

1. gives each month line the year of the heading above it and keeps complete
   month lines (``monthly_lines``),
2. merges editions into one current monthly table, the latest edition winning
   per month (``merge_editions`` / ``latest_edition``),
3. averages each year's monthly balance, fits a least-squares line per report
   and forecasts the next year (``yearly_mean_balance``, ``linear_trend``,
   ``trend_forecast``), and
4. measures the in-sample errors (``forecast_errors`` and friends).

All steps are keyed by ``report_id`` so reports are processed in parallel; no
step orders the whole table in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.trade_fields import (
    heading_year,
    is_total_line,
    month_number,
    season_label,
)
from tessera.operators.ordered import forward_fill
from tessera.runtime import cut_lineage, new_run_dir
from tessera.sources.readers import read_table
from tessera.sources.schemas import TRADE_MEASURES
from tessera.sources.store import VersionedTable, write_metrics, write_table

MONTH_KEY = ["report_id", "edition", "year", "month"]
CURRENT_KEY = ["report_id", "year", "month"]


# ---------------------------------------------------------------- loading


def label_lines(lines: DataFrame) -> DataFrame:
    """Add ``year`` (from the nearest earlier heading of the same edition), ``month`` and ``is_total``."""
    labelled = lines.withColumn("_heading", heading_year(F.col("period")))
    labelled = forward_fill(
        labelled, ["_heading"], order_by=["line_no"], partition_by=["report_id", "edition"]
    )
    return (
        labelled.withColumnRenamed("_heading", "year")
        .withColumn("month", month_number(F.col("period")))
        .withColumn("is_total", is_total_line(F.col("period")))
    )


def _all_measures_present():
    cond = F.lit(True)
    for m in TRADE_MEASURES:
        cond = cond & F.col(m).isNotNull()
    return cond


def _keep_last_line(df: DataFrame, key: list[str], value_cols: list[str]) -> DataFrame:
    """One row per ``key``: the one with the largest ``line_no``."""
    best = F.max_by(F.struct(*[F.col(c) for c in value_cols]), F.col("line_no"))
    return df.groupBy(*key).agg(best.alias("_r")).select(*key, "_r.*")


def monthly_lines(labelled: DataFrame) -> DataFrame:
    """Complete month lines with a year, one per (report, edition, year, month)."""
    month_rows = labelled.filter(F.col("month").isNotNull() & F.col("year").isNotNull())
    kept = month_rows.filter(_all_measures_present())
    return _keep_last_line(kept, MONTH_KEY, ["line_no"] + TRADE_MEASURES).select(
        "report_id",
        F.col("edition").cast("int"),
        F.col("year").cast("int"),
        F.col("month").cast("int"),
        *TRADE_MEASURES,
    )


def incomplete_month_lines(labelled: DataFrame) -> DataFrame:
    """Month lines dropped because a measure is missing, counted per report edition."""
    return (
        labelled.filter(
            F.col("month").isNotNull() & F.col("year").isNotNull() & ~_all_measures_present()
        )
        .groupBy("report_id", "edition")
        .agg(F.count(F.lit(1)).alias("dropped_incomplete"))
    )


@dataclass
class MonthlyLoad:
    monthly: DataFrame
    dropped_incomplete: int
    path: str


def load_monthly(spark: SparkSession, base_dir: str, out_dir: str) -> MonthlyLoad:
    """Read raw lines, write the typed monthly table partitioned by report, count dropped lines."""
    labelled = label_lines(read_table(spark, base_dir, "trade_lines")).cache()
    path = f"{out_dir}/monthly"
    monthly = write_table(monthly_lines(labelled), path, partition_by=["report_id"])
    dropped = incomplete_month_lines(labelled).agg(F.sum("dropped_incomplete")).first()[0]
    write_metrics(spark, f"{out_dir}/load_metrics", {"dropped_incomplete_month_lines": int(dropped or 0)})
    labelled.unpersist()
    return MonthlyLoad(monthly.select(*MONTHLY_COLUMNS), int(dropped or 0), path)


MONTHLY_COLUMNS = ["report_id", "edition", "year", "month"] + TRADE_MEASURES


# ---------------------------------------------------------------- editions


def latest_edition(monthly: DataFrame) -> DataFrame:
    """One row per (report, year, month) holding the figures of its largest edition."""
    best = F.max_by(F.struct("edition", *TRADE_MEASURES), F.col("edition"))
    return (
        monthly.groupBy(*CURRENT_KEY)
        .agg(best.alias("_r"))
        .select(*CURRENT_KEY, "_r.*")
        .select(*CURRENT_KEY, "edition", *TRADE_MEASURES)
    )


def merge_editions(spark: SparkSession, monthly: DataFrame, table_path: str) -> DataFrame:
    """Upsert editions one at a time into the current monthly table at ``table_path``.

    Each edition number is one batch.  A batch already applied is skipped, and
    because the latest edition always wins, the order of batches does not
    change the result.
    """
    table = VersionedTable(spark, table_path, latest_edition)
    monthly = cut_lineage(monthly)  # read for every edition; the monthly table has a file per report
    editions = sorted(r[0] for r in monthly.select("edition").distinct().collect())
    for e in editions:
        table.merge(monthly.filter(F.col("edition") == e), f"edition-{e}", latest_edition)
    return table.read()


# ---------------------------------------------------------------- summaries


def season_distribution(current: DataFrame) -> DataFrame:
    """Count, extremes, median and mean of monthly exports and imports per report and season."""
    long = current.withColumn("season", season_label(F.col("month"))).select(
        "report_id",
        "season",
        F.explode(
            F.array(
                F.struct(F.lit("exports_total").alias("measure"), F.col("exports_total").alias("v")),
                F.struct(F.lit("imports_total").alias("measure"), F.col("imports_total").alias("v")),
            )
        ).alias("m"),
    ).select("report_id", "season", "m.measure", "m.v")
    return long.groupBy("report_id", "season", "measure").agg(
        F.count("v").alias("n"),
        F.min("v").alias("min"),
        F.percentile(F.col("v").cast("double"), 0.5).alias("median"),
        F.avg("v").alias("mean"),
        F.max("v").alias("max"),
    )


def period_series(
    current: DataFrame,
    month_years: tuple[int, ...] = (2001, 2020),
    year_range: tuple[int, int] = (2015, 2019),
) -> DataFrame:
    """Mean exports and imports across reports per month of chosen years and per year of a range."""
    by_month = (
        current.filter(F.col("year").isin(list(month_years)))
        .groupBy("year", "month")
        .agg(
            F.count(F.lit(1)).alias("n_reports"),
            F.avg("exports_total").alias("mean_exports"),
            F.avg("imports_total").alias("mean_imports"),
        )
        .select(F.lit("month").alias("grain"), "year", "month", "n_reports", "mean_exports", "mean_imports")
    )
    lo, hi = year_range
    full_years = (
        current.filter(F.col("year").between(lo, hi))
        .groupBy("report_id", "year")
        .agg(
            F.countDistinct("month").alias("months"),
            F.sum("exports_total").alias("exports"),
            F.sum("imports_total").alias("imports"),
        )
        .filter(F.col("months") == 12)
    )
    by_year = full_years.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.avg("exports").alias("mean_exports"),
        F.avg("imports").alias("mean_imports"),
    ).select(
        F.lit("year").alias("grain"),
        "year",
        F.lit(None).cast("int").alias("month"),
        "n_reports",
        "mean_exports",
        "mean_imports",
    )
    return by_month.unionByName(by_year)


def total_reconcile(labelled: DataFrame, monthly: DataFrame) -> DataFrame:
    """Stated annual totals against the sum of the kept month lines, per measure."""
    totals = labelled.filter(F.col("is_total") & F.col("year").isNotNull())
    totals = _keep_last_line(
        totals.withColumn("year", F.col("year").cast("int")),
        ["report_id", "edition", "year"],
        ["line_no"] + TRADE_MEASURES,
    )
    sums = monthly.groupBy("report_id", "edition", "year").agg(
        F.count(F.lit(1)).alias("months"), *[F.sum(m).alias(f"s_{m}") for m in TRADE_MEASURES]
    )
    joined = totals.join(sums, ["report_id", "edition", "year"], "left")
    long = joined.select(
        "report_id",
        "edition",
        "year",
        F.coalesce(F.col("months"), F.lit(0)).alias("months"),
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(m).alias("measure"),
                        F.col(m).alias("stated"),
                        F.col(f"s_{m}").alias("summed"),
                    )
                    for m in TRADE_MEASURES
                ]
            )
        ).alias("x"),
    )
    return long.select(
        "report_id",
        F.col("edition").cast("int"),
        F.col("year").cast("int"),
        "x.measure",
        "x.stated",
        "x.summed",
        F.col("months").cast("long"),
        F.coalesce(F.col("x.stated") == F.col("x.summed"), F.lit(False)).alias("agrees"),
    )


# ---------------------------------------------------------------- trend


def yearly_mean_balance(current: DataFrame) -> DataFrame:
    return current.groupBy("report_id", "year").agg(
        F.count(F.lit(1)).alias("months"), F.avg("balance_total").alias("mean_balance")
    )


def linear_trend(yearly: DataFrame) -> DataFrame:
    """Least-squares line of yearly mean balance against year, per report (null below two years)."""
    x = F.col("year").cast("double")
    return yearly.groupBy("report_id").agg(
        F.count(F.lit(1)).alias("n_years"),
        F.regr_slope("mean_balance", x).alias("slope"),
        F.regr_intercept("mean_balance", x).alias("intercept"),
    ).select(
        "report_id",
        "n_years",
        F.when(F.col("n_years") >= 2, F.col("slope")).alias("slope"),
        F.when(F.col("n_years") >= 2, F.col("intercept")).alias("intercept"),
    )


def trend_forecast(yearly: DataFrame, trend: DataFrame, horizon: int = 1) -> DataFrame:
    """Every year from the first observed to the last plus ``horizon``, actual beside fitted."""
    spans = yearly.groupBy("report_id").agg(F.min("year").alias("y0"), F.max("year").alias("y1"))
    years = spans.select(
        "report_id", F.explode(F.sequence("y0", F.col("y1") + F.lit(horizon))).alias("year")
    )
    out = years.join(yearly.select("report_id", "year", "mean_balance"), ["report_id", "year"], "left")
    out = out.join(trend.select("report_id", "slope", "intercept"), "report_id", "left")
    return out.select(
        "report_id",
        F.col("year").cast("int"),
        F.col("mean_balance").alias("actual"),
        (F.col("intercept") + F.col("slope") * F.col("year")).alias("fitted"),
    )


def forecast_backtest(yearly: DataFrame) -> DataFrame:
    """Each year's balance as the trend through the earlier years of its report foretells it.

    One regression per year from running sums over the report's ordered years,
    so no year is joined to those before it.  A report has one row a year, which
    bounds the window.  Years with fewer than two earlier ones have no forecast
    and no row; a year without data is no observation.
    """
    earlier = Window.partitionBy("report_id").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    x, y = F.col("year").cast("double"), F.col("mean_balance")
    tested = yearly.filter(y.isNotNull()).select(
        "report_id",
        F.col("year").cast("int"),
        F.count(F.lit(1)).over(earlier).alias("train_years"),
        # The line through the means of both coordinates: years are large and close together.
        (F.avg(y).over(earlier) + F.regr_slope(y, x).over(earlier) * (x - F.avg(x).over(earlier))).alias("forecast"),
        y.alias("actual"),
        F.last(y).over(earlier).alias("previous"),
    )
    return tested.filter(F.col("train_years") >= 2).withColumns(
        {"error": F.col("forecast") - F.col("actual"), "previous_error": F.col("previous") - F.col("actual")}
    )


def backtest_errors(tested: DataFrame) -> DataFrame:
    """Mean squared and mean absolute error per report, of the trend and of repeating the previous year."""
    return tested.groupBy("report_id").agg(
        F.count(F.lit(1)).alias("years"),
        F.avg(F.pow("error", F.lit(2))).alias("mse"),
        F.avg(F.abs("error")).alias("mae"),
        F.avg(F.pow("previous_error", F.lit(2))).alias("previous_mse"),
        F.avg(F.abs("previous_error")).alias("previous_mae"),
    )


def forecast_residuals(forecast: DataFrame) -> DataFrame:
    return forecast.filter(F.col("actual").isNotNull() & F.col("fitted").isNotNull()).select(
        "report_id", "year", (F.col("actual") - F.col("fitted")).alias("residual")
    )


def forecast_errors(forecast: DataFrame) -> DataFrame:
    r = forecast_residuals(forecast)
    return r.groupBy("report_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col("residual") * F.col("residual")).alias("mse"),
        F.avg(F.abs("residual")).alias("mae"),
    )


def _error_values(forecast: DataFrame) -> DataFrame:
    r = forecast_residuals(forecast)
    return r.select(
        "report_id",
        F.explode(
            F.array(
                F.struct(F.lit("squared").alias("metric"), (F.col("residual") ** 2).alias("value")),
                F.struct(F.lit("absolute").alias("metric"), F.abs("residual").alias("value")),
            )
        ).alias("e"),
    ).select("report_id", "e.metric", "e.value")


def trimmed_errors(forecast: DataFrame, drop: int = 2) -> DataFrame:
    """Mean error per report and metric after removing its ``drop`` largest values."""
    values = _error_values(forecast)
    ranked = values.withColumn(
        "_r",
        F.row_number().over(Window.partitionBy("report_id", "metric").orderBy(F.desc("value"))),
    )
    return ranked.groupBy("report_id", "metric").agg(
        F.count(F.when(F.col("_r") > drop, 1)).alias("kept"),
        F.avg(F.when(F.col("_r") > drop, F.col("value"))).alias("mean_error"),
    )


def box_summary(values: DataFrame, keys: list[str], value: str = "value", exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Quartiles, whiskers at the furthest values within 1.5 IQR, and the outlier count per group."""
    v = F.col(value)
    q = (
        F.percentile(v.cast("double"), [0.25, 0.5, 0.75])
        if exact
        else F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy)
    )
    quart = values.groupBy(*keys).agg(q.alias("_q"), F.count(v).alias("n")).select(
        *keys, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")
    )
    joined = values.join(quart, keys)
    iqr = F.col("q3") - F.col("q1")
    low = F.col("q1") - 1.5 * iqr
    high = F.col("q3") + 1.5 * iqr
    whisk = joined.groupBy(*keys).agg(
        F.min(F.when(v >= low, v)).alias("whisker_low"),
        F.max(F.when(v <= high, v)).alias("whisker_high"),
        F.count(F.when((v < low) | (v > high), 1)).alias("outliers"),
    )
    return quart.join(whisk, keys)


def error_box_summary(forecast: DataFrame) -> DataFrame:
    return box_summary(_error_values(forecast), ["report_id", "metric"]).select(
        "report_id", "metric", "n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers"
    )


# ---------------------------------------------------------------- queries


def current_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current monthly table computed in one pass (same rows the edition merge stores)."""
    labelled = label_lines(read_table(spark, base_dir, "trade_lines"))
    return latest_edition(monthly_lines(labelled))


def run_monthly_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_monthly(spark, base_dir, new_run_dir(spark, "trade_monthly")).monthly


def run_latest_edition_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    out = new_run_dir(spark, "trade_current")
    load = load_monthly(spark, base_dir, out)
    return merge_editions(spark, load.monthly, f"{out}/current")


def run_total_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    labelled = label_lines(read_table(spark, base_dir, "trade_lines"))
    return total_reconcile(labelled, monthly_lines(labelled))


def run_season_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return season_distribution(current_monthly(spark, base_dir))


def run_period_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return period_series(current_monthly(spark, base_dir))


def run_yearly_mean_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    return yearly_mean_balance(current_monthly(spark, base_dir))


def run_linear_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return linear_trend(yearly_mean_balance(current_monthly(spark, base_dir)))


def _forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    yearly = cut_lineage(yearly_mean_balance(current_monthly(spark, base_dir)))
    return trend_forecast(yearly, linear_trend(yearly))


def run_trend_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return _forecast(spark, base_dir)


def run_forecast_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast_errors(_forecast(spark, base_dir))


def run_trimmed_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    return trimmed_errors(_forecast(spark, base_dir))


def run_error_box_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return error_box_summary(_forecast(spark, base_dir))


def run_forecast_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecasts of every year from earlier years only, beside what happened; writes the errors per report too."""
    out = new_run_dir(spark, "trade_backtest")
    tested = write_table(forecast_backtest(yearly_mean_balance(current_monthly(spark, base_dir))), f"{out}/forecasts")
    write_table(backtest_errors(tested), f"{out}/errors")
    return tested


def forecast_report(spark: SparkSession, base_dir: str, out_dir: str, horizon: int = 1) -> DataFrame:
    """Whole trade job from raw lines; writes every intermediate table under ``out_dir``."""
    load = load_monthly(spark, base_dir, out_dir)
    current = merge_editions(spark, load.monthly, f"{out_dir}/current")
    yearly = write_table(yearly_mean_balance(current), f"{out_dir}/yearly_mean_balance")
    trend = linear_trend(yearly)
    forecast = write_table(trend_forecast(yearly, trend, horizon), f"{out_dir}/forecast")
    errors = write_table(forecast_errors(forecast), f"{out_dir}/errors")
    last = yearly.groupBy("report_id").agg(F.max("year").alias("last_year"))
    report = (
        last.join(trend, "report_id")
        .join(errors.select("report_id", "mse", "mae"), "report_id", "left")
        .select(
            "report_id",
            F.col("last_year").cast("int"),
            (F.col("last_year") + horizon).cast("int").alias("forecast_year"),
            (F.col("intercept") + F.col("slope") * (F.col("last_year") + horizon)).alias("forecast"),
            "slope",
            "intercept",
            "mse",
            "mae",
        )
    )
    return write_table(report, f"{out_dir}/report")


def run_forecast_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast_report(spark, base_dir, new_run_dir(spark, "trade_report"))
