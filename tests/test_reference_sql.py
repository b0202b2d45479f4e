"""Each query with reference SQL returns the same rows as the SQL run in DuckDB."""

import pytest

from tessera.plans import housing, price_history, trade
from tessera.plans.reference_sql import reference_sql
from tessera.streaming import listing_snapshot

from compare import assert_same_rows, duckdb_rows

QUERIES = {
    "trade_monthly_load": trade.run_monthly_load,
    "trade_latest_edition_merge": trade.run_latest_edition_merge,
    "trade_total_reconcile": trade.run_total_reconcile,
    "trade_season_distribution": trade.run_season_distribution,
    "trade_period_series": trade.run_period_series,
    "trade_yearly_mean_balance": trade.run_yearly_mean_balance,
    "trade_linear_trend": trade.run_linear_trend,
    "trade_trend_forecast": trade.run_trend_forecast,
    "trade_forecast_errors": trade.run_forecast_errors,
    "trade_trimmed_errors": trade.run_trimmed_errors,
    "trade_error_box_summary": trade.run_error_box_summary,
    "trade_forecast_report": trade.run_forecast_report,
    "trade_forecast_backtest": trade.run_forecast_backtest,
    "listing_snapshot_upsert": housing.run_snapshot_upsert,
    "listing_snapshot_stream": listing_snapshot.run_snapshot_stream,
    "listing_floor_fields": housing.run_floor_fields,
    "listing_location_fields": housing.run_location_fields,
    "listing_numeric_fields": housing.run_numeric_fields,
    "listing_amenity_flags": housing.run_amenity_flags,
    "listing_entrance_bucket": housing.run_entrance_bucket,
    "listing_clean_fields": housing.run_clean_fields,
    "listing_group_mean_fill": housing.run_group_mean_fill,
    "listing_condition_knn_fill": housing.run_condition_knn_fill,
    "listing_category_encoding": housing.run_category_encoding,
    "listing_target_encoding": housing.run_target_encoding,
    "listing_room_knn_impute": housing.run_room_knn_impute,
    "listing_features": housing.run_listing_features,
    "listing_price_history": price_history.run_price_history,
}

# Statistics computed in a different order can differ in the last few digits.
TOLERANCE = {"trade_linear_trend": 1e-6, "trade_trend_forecast": 1e-6, "trade_forecast_errors": 1e-6,
             "trade_trimmed_errors": 1e-6, "trade_error_box_summary": 1e-6, "trade_forecast_report": 1e-6,
             "trade_forecast_backtest": 1e-6}


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, data_root, name, folder):
    base = f"{data_root}/{folder}"
    actual = QUERIES[name](spark, base)
    cols = actual.columns
    expected = duckdb_rows(reference_sql()[name], base)
    assert_same_rows(actual.toPandas(), expected, cols, rel=TOLERANCE.get(name, 1e-9))
