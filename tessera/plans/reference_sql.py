"""Which reference SQL states the result of which query."""

from __future__ import annotations

from tessera.plans import housing_sql, trade_sql


def reference_sql() -> dict[str, str]:
    return {
        "trade_monthly_load": trade_sql.MONTHLY_LINES_SQL,
        "trade_latest_edition_merge": trade_sql.CURRENT_MONTHLY_SQL,
        "trade_total_reconcile": trade_sql.TOTAL_RECONCILE_SQL,
        "trade_season_distribution": trade_sql.SEASON_DISTRIBUTION_SQL,
        "trade_period_series": trade_sql.PERIOD_SERIES_SQL,
        "trade_yearly_mean_balance": trade_sql.YEARLY_MEAN_BALANCE_SQL,
        "trade_linear_trend": trade_sql.LINEAR_TREND_SQL,
        "trade_trend_forecast": trade_sql.TREND_FORECAST_SQL,
        "trade_forecast_errors": trade_sql.FORECAST_ERRORS_SQL,
        "trade_trimmed_errors": trade_sql.TRIMMED_ERRORS_SQL,
        "trade_error_box_summary": trade_sql.ERROR_BOX_SUMMARY_SQL,
        "trade_forecast_report": trade_sql.FORECAST_REPORT_SQL,
        "trade_forecast_backtest": trade_sql.FORECAST_BACKTEST_SQL,
        "listing_snapshot_upsert": housing_sql.SNAPSHOT_SQL,
        "listing_snapshot_stream": housing_sql.SNAPSHOT_SQL,
        "listing_floor_fields": housing_sql.FLOOR_FIELDS_SQL,
        "listing_location_fields": housing_sql.LOCATION_FIELDS_SQL,
        "listing_numeric_fields": housing_sql.NUMERIC_FIELDS_SQL,
        "listing_amenity_flags": housing_sql.AMENITY_FLAGS_SQL,
        "listing_entrance_bucket": housing_sql.ENTRANCE_BUCKET_SQL,
        "listing_clean_fields": housing_sql.CLEAN_FIELDS_SQL,
        "listing_group_mean_fill": housing_sql.GROUP_MEAN_FILL_SQL,
        "listing_condition_knn_fill": housing_sql.CONDITION_KNN_FILL_SQL,
        "listing_category_encoding": housing_sql.CATEGORY_ENCODING_SQL,
        "listing_target_encoding": housing_sql.TARGET_ENCODING_SQL,
        "listing_room_knn_impute": housing_sql.ROOM_KNN_IMPUTE_SQL,
        "listing_features": housing_sql.LISTING_FEATURES_SQL,
        "listing_price_history": housing_sql.PRICE_HISTORY_SQL,
    }
