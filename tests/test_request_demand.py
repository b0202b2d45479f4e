"""Daily request figures from a stream that stops and goes on."""

import datetime as dt

import pytest

from tessera.plans.pricing import FEATURES, TrainedModel, save_model
from tessera.operators.linalg import LinearModel
from tessera.sources.readers import table_path
from tessera.sources.schemas import SCHEMAS
from tessera.sources.store import VersionedTable
from tessera.streaming.request_demand import stream_demand

import numpy as np


@pytest.fixture(scope="module")
def trained(spark, tmp_path_factory):
    """A made-up model: 100 a square metre on a scale of 0 to 100, and one known city."""
    out = str(tmp_path_factory.mktemp("model"))
    weights = np.array([10_000.0 if f == "area_val" else 0.0 for f in FEATURES])
    save_model(spark, LinearModel(list(FEATURES), weights, 0.0), f"{out}/model", 0.1, 0.5)
    one = spark.range(1)
    one.selectExpr("'Haifa' as city", "1d as city_avg", "1d as city_street_avg", "1d as city_type_avg").write.parquet(f"{out}/s/lookup_city")
    one.selectExpr("'x' as street", "'Haifa' as city", "1d as street_street_avg").write.parquet(f"{out}/s/lookup_street")
    one.selectExpr("'x' as type", "'Haifa' as city", "'x' as street", "1d as type_type_avg").write.parquet(f"{out}/s/lookup_type")
    one.selectExpr("0d as area_min", "100d as area_max").write.parquet(f"{out}/s/area_range")
    return TrainedModel(f"{out}/model", f"{out}/s", None)


def add_file(spark, base, rows):
    """Requests made up for this test: id, day of submission, city, area."""
    empty = dict.fromkeys(SCHEMAS["listing_requests"].fieldNames())
    full = [empty | {"request_id": i, "submitted_at": dt.datetime(2024, 1, d, 23, 59), "received_at": dt.datetime(2024, 2, 1),
                     "city": city, "area": area, "street": "x", "type1": "x", "room_number": "3", "floor": "1",
                     "num_of_images": "2", "condition": "old", "furniture": "0"} for i, d, city, area in rows]
    spark.createDataFrame(full, SCHEMAS["listing_requests"]).coalesce(1).write.mode("append").parquet(table_path(base, "listing_requests"))


def figures(df):
    return {(r.day.day, r.city): (r.requests, r.unpriced, r.mean_estimate) for r in df.collect()}


FIRST = [(1, 5, " Haifa ", "10"), (1, 5, " Haifa ", "10"), (2, 5, "Haifa", "30"), (3, 5, None, "10"), (4, 6, "", "10")]
LATER = [(2, 5, "Haifa", "30"), (5, 5, "Haifa", "no number"), (6, 5, "Haifa", "50")]
ALL = {(5, "Haifa"): (4, 1, 3000.0), (5, None): (1, 1, None), (6, ""): (1, 1, None)}


def test_retries_count_once_and_late_requests_in_their_day(spark, trained, tmp_path):
    base = str(tmp_path / "in")
    add_file(spark, base, FIRST)
    places = (str(tmp_path / "demand"), str(tmp_path / "checkpoint"))
    assert figures(stream_demand(spark, base, trained, *places)) == {
        (5, "Haifa"): (2, 0, 2000.0), (5, None): (1, 1, None), (6, ""): (1, 1, None)}
    add_file(spark, base, LATER)
    assert figures(stream_demand(spark, base, trained, *places)) == ALL
    assert figures(stream_demand(spark, base, trained, *places)) == ALL


def test_a_stop_right_after_storing_counts_nothing_twice(spark, trained, tmp_path, monkeypatch):
    base = str(tmp_path / "in")
    add_file(spark, base, FIRST)
    places = (str(tmp_path / "demand"), str(tmp_path / "checkpoint"))
    merge = VersionedTable.merge

    def merge_and_stop(self, *args):
        merge(self, *args)
        raise RuntimeError("stopped before the batch was marked done")

    with monkeypatch.context() as patched:
        patched.setattr(VersionedTable, "merge", merge_and_stop)
        with pytest.raises(Exception, match="stopped before"):
            stream_demand(spark, base, trained, *places)
    add_file(spark, base, LATER)
    assert figures(stream_demand(spark, base, trained, *places)) == ALL
