"""Stored price histories: hand-made scrapes, merged in any order, split and repeated."""

import datetime as dt
import itertools
import random

import pytest

from tessera.plans.price_history import merge_scrapes, price_history

SCHEMA = "listing_id long, scraped_at timestamp_ntz, price string"


def day(n):
    return dt.datetime(2023, 1, n)


# Made up for this test: one ad whose price changes, goes missing and comes back, and one with a single price.
SCRAPES = [
    (1, day(1), "₪1,000"), (1, day(2), "1000"), (1, day(4), "900"), (1, day(5), None), (1, day(6), "no price"),
    (1, day(8), "1,000 ₪"), (2, day(3), "500"), (2, day(9), "500"),
]
HISTORY = [
    (1, 1, 1000, day(1), day(4), 2, None),
    (1, 2, 900, day(4), day(5), 1, -100),
    (1, 3, None, day(5), day(8), 2, None),
    (1, 4, 1000, day(8), None, 1, None),
    (2, 1, 500, day(3), None, 2, None),
]


def merged(spark, folder, batches):
    for n, rows in enumerate(batches):
        periods = merge_scrapes(spark, spark.createDataFrame(rows, SCHEMA), str(folder / "history"), f"batch-{n}")
    return sorted(map(tuple, price_history(periods).collect()))


def test_periods_of_hand_made_scrapes(spark, tmp_path):
    assert merged(spark, tmp_path, [SCRAPES]) == HISTORY


@pytest.mark.parametrize("seed", range(3))
def test_order_splits_and_repeats_of_scrapes_do_not_matter(spark, tmp_path, seed):
    rows = SCRAPES + random.Random(seed).sample(SCRAPES, 4)
    random.Random(seed).shuffle(rows)
    batches = [list(b) for b in itertools.batched(rows, 4 + seed)]
    assert merged(spark, tmp_path, batches) == HISTORY


def test_a_late_scrape_splits_the_period_around_it(spark, tmp_path):
    first = [(7, day(1), "10"), (7, day(5), "10")]
    assert merged(spark, tmp_path / "a", [first]) == [(7, 1, 10, day(1), None, 2, None)]
    assert merged(spark, tmp_path / "b", [first, [(7, day(3), "12")]]) == [
        (7, 1, 10, day(1), day(3), 1, None), (7, 2, 12, day(3), day(5), 1, 2), (7, 3, 10, day(5), None, 1, -2)]


def test_a_batch_merged_again_changes_nothing(spark, tmp_path):
    path = str(tmp_path / "history")
    rows = spark.createDataFrame(SCRAPES, SCHEMA)
    for name in ("one", "one", "the same under another name"):
        assert sorted(map(tuple, price_history(merge_scrapes(spark, rows, path, name)).collect())) == HISTORY
