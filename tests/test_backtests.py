"""Forecasts and prices tested on data that the models have not seen."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.plans import pricing, trade
from tessera.runtime import new_run_dir
from tessera.sources.readers import read_table
from tessera.sources.schemas import SCHEMAS


def backtest(spark, means):
    yearly = spark.createDataFrame([(r, y, 12, float(m)) for r, y, m in means], "report_id long, year int, months long, mean_balance double")
    return {(r.report_id, r.year): r for r in trade.forecast_backtest(yearly).collect()}


def test_forecast_of_the_third_of_three_years(spark):
    found = backtest(spark, [(1, 1, 1), (1, 2, 3), (1, 3, 2), (2, 1, 5), (2, 2, 6)])
    assert list(found) == [(1, 3)]
    r = found[1, 3]
    assert (r.train_years, r.actual, r.previous, r.previous_error) == (2, 2, 3, 1)
    assert r.forecast == pytest.approx(5) and r.error == pytest.approx(3)


def test_forecasts_follow_the_earlier_years_only(spark):
    rng = np.random.default_rng(5)
    years = [y for y in range(1992, 2022) if y not in (1999, 2007)]
    means = [(1, y, m) for y, m in zip(years, rng.normal(1000, 300, len(years)), strict=True)]
    found = backtest(spark, means)
    assert len(found) == len(years) - 2
    for i, year in enumerate(years[2:], 2):
        slope, intercept = np.polyfit(np.array(years[:i]) - 2000, [m for _, _, m in means[:i]], 1)
        assert found[1, year].forecast == pytest.approx(intercept + slope * (year - 2000), rel=1e-6)
    changed = backtest(spark, [(r, y, m if y < 2010 else -m) for r, y, m in means])
    assert all(changed[k].forecast == found[k].forecast for k in found if k[1] <= 2010)


def test_errors_per_report(spark):
    tested = spark.createDataFrame([(1, 3.0, 1.0), (1, -1.0, 2.0), (2, 4.0, 0.0)], "report_id long, error double, previous_error double")
    rows = {r.report_id: tuple(r)[1:] for r in trade.backtest_errors(tested).collect()}
    assert rows == {1: (2, 5.0, 2.0, 2.5, 1.5), 2: (1, 16.0, 4.0, 0.0, 0.0)}


def coefficients(spark, folder):
    return {r.term: r.coefficient for r in spark.read.parquet(f"{folder}/training/model/coefficients").collect()}


def test_ads_seen_later_do_not_touch_the_price_model(spark, sf001, tmp_path):
    """The same backtest over a table whose later ads cost ten times as much: same model, other errors."""
    cutoff = dt.datetime(2023, 6, 1)
    listings = read_table(spark, sf001, "listings")
    dearer = F.when(F.col("scraped_at") >= F.lit("2023-06-01").cast("timestamp_ntz"), F.concat("price", F.lit("0"))).otherwise(F.col("price"))
    changed = str(tmp_path / "changed")
    os.makedirs(changed)
    listings.withColumn("price", dearer).select(SCHEMAS["listings"].fieldNames()).write.parquet(f"{changed}/listings.parquet")
    results = []
    for base in (sf001, changed):
        out = new_run_dir(spark, "backtest-test")
        errors = {(r.scope, r.city): r for r in pricing.backtest(spark, base, out, cutoff).collect()}
        results.append((coefficients(spark, out), errors, spark.read.parquet(f"{out}/estimates").toPandas()))
    (model, errors, estimates), (same_model, other_errors, _) = results
    assert model == pytest.approx(same_model, rel=1e-9)
    assert errors["all", None].mse != other_errors["all", None].mse
    # The errors are those of the written estimates.
    priced = estimates.dropna(subset=["estimate"])
    assert errors["all", None].ads == len(estimates) and errors["all", None].priced == len(priced) > 0
    assert errors["all", None].mae == pytest.approx((priced.estimate - priced.price).abs().mean())
    for city, rows in estimates.dropna(subset=["city"]).groupby("city"):
        assert errors["city", city].ads == len(rows)
    first_seen = listings.groupBy("listing_id").agg(F.min("scraped_at").alias("at")).toPandas().set_index("listing_id")["at"]
    assert (first_seen[estimates.listing_id] >= cutoff).all()
