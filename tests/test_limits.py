"""Cases at the edge of the operators' input: far queries, tied means, stored batches, CSV text."""

import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators.clustering import dbscan_grid
from tessera.operators.knn import knn_grid
from tessera.plans.movies import item_features, top_directors
from tessera.sources.readers import read_csv, write_csv
from tessera.sources.store import VersionedTable


def test_queries_far_from_all_points_get_their_neighbours(spark):
    points = spark.createDataFrame([(i, [float(50 + 10 * i)]) for i in range(3)], "id long, vec array<double>")
    queries = spark.createDataFrame([(9, [400.0]), (10, [55.0]), (11, [-9000.0])], "id long, vec array<double>")
    found = {}
    for r in knn_grid(queries, points, 3).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = r["id"]
    assert [found[9][i] for i in (1, 2, 3)] == [2, 1, 0]
    assert [found[11][i] for i in (1, 2, 3)] == [0, 1, 2]
    assert len(found[10]) == 3


def test_directors_with_equal_means_are_ordered_by_name(spark):
    ratings = {"b": [7.1, 7.2, 7.3, 7.4, 7.5], "a": [7.5, 7.4, 7.3, 7.2, 7.1], "c": [7.3] * 5}
    rows = [(d, r) for d, rs in ratings.items() for r in rs]
    top = top_directors(spark.createDataFrame(rows, "director string, movie_rating double")).orderBy("rank")
    assert [(r["director"], r["mean_rating"]) for r in top.collect()] == [("a", 7.3), ("b", 7.3), ("c", 7.3)]


def test_csv_rows_come_back_unchanged(spark, tmp_path):
    rows = [(1, 'say "hi", then\nleave'), (2, " outer space "), (3, None), (4, ""), (5, "é, ñ; ü"), (6, '"')]
    df = spark.createDataFrame(rows, "id long, text string")
    write_csv(df, str(tmp_path / "csv"))
    back = read_csv(spark, str(tmp_path / "csv"), df.schema)
    assert sorted(map(tuple, back.collect())) == rows


def test_a_new_table_is_empty_and_a_reopened_one_is_not(spark, tmp_path):
    assert VersionedTable(spark, str(tmp_path / "new")).current_version() == 0
    table = VersionedTable(spark, str(tmp_path / "t"))
    table.merge(spark.createDataFrame([(1, "a")], "id long, v string"), "first", lambda df: df)
    again = VersionedTable(spark, str(tmp_path / "t"))
    assert again.current_version() == 1 and again.read().count() == 1


def test_small_batches_leave_large_parts_alone(spark, tmp_path):
    def newest(rows):
        return rows.groupBy("id").agg(F.max("v").alias("v"))

    path = str(tmp_path / "parts")
    table = VersionedTable(spark, path, newest)
    table.merge(spark.range(100).select("id", F.lit(0).alias("v")), "all", newest)
    large = table._current()[1][0]
    for n in range(1, 5):
        assert table.merge(spark.createDataFrame([(n, n), (200, n)], "id long, v int"), f"b{n}", newest)
    version, parts = VersionedTable(spark, path)._current()
    assert version == 5 and parts[0] == large and len(parts) == 2
    assert not VersionedTable(spark, path, newest).merge(spark.createDataFrame([(1, 9)], "id long, v int"), "b2", newest)
    got = {r.id: r.v for r in VersionedTable(spark, path, newest).read().collect()}
    assert got == {i: i if 1 <= i <= 4 else 0 for i in range(100)} | {200: 4}


def test_features_of_zeros_and_ones_are_stored_as_bits(spark, tmp_path):
    """Clusters of derived coordinates equal those of stored ones, without storing a number for each feature."""
    x = (np.random.default_rng(4).random((3000, 200)) < 0.1).astype(int)
    turn = np.random.default_rng(5).normal(0, 1, (200, 3))
    spark.createDataFrame([(i, r.tolist(), (r @ turn).tolist()) for i, r in enumerate(x)],
                          "id long, x array<int>, at array<double>").write.parquet(str(tmp_path / "points"))
    points = spark.read.parquet(str(tmp_path / "points"))
    folder = Path(spark.conf.get("spark.checkpoint.dir").removeprefix("file:"))
    before = sum(f.stat().st_size for f in folder.rglob("*") if f.is_file())
    got = dbscan_grid(points.select("id", F.col("x").alias("vec")), [(0.8, 1)], vectors=lambda v: v @ turn)
    assert sum(f.stat().st_size for f in folder.rglob("*") if f.is_file()) - before < 3000 * 200 * 8 / 4
    expected = dbscan_grid(points.select("id", F.col("at").alias("vec")), [(0.8, 1)])
    assert sorted(got.collect()) == sorted(expected.collect())
    assert 10 < got.select("cluster").distinct().count() < 2900


def test_movie_features_leave_long_texts_behind(spark, tmp_path):
    """The made-up descriptions can't be compressed much, so their room would show in the session's folder."""
    letters = random.Random(5)
    text = ["".join(letters.choices("abcdefghijklmnopqrstuvwxyz", k=10_000)) for _ in range(300)]
    rows = [(i, f"Film {i}", "Drama, Crime", 1990 + i % 9, 90 + i % 5, 7.5, "60", "1,200", None if i == 7 else t,
             "[0, ['English'], 5, 'A. Person', 'A heist goes wrong']") for i, t in enumerate(text)]
    spark.createDataFrame(rows, "movie_id long, name string, genre string, year_of_release int, runtime_minutes int, "
                          "movie_rating double, metascore string, votes string, description string, details string"
                          ).write.parquet(f"{tmp_path}/movie_records.parquet")
    spark.createDataFrame([("heists", "heist")], "form string, lemma string").write.parquet(f"{tmp_path}/lemma_lexicon.parquet")
    stored = Path(spark.conf.get("spark.checkpoint.dir"))
    before = {f for f in stored.rglob("*") if f.is_file()}
    items = item_features(spark, str(tmp_path)).items
    assert {r["movie_id"] for r in items.collect()} == set(range(300)) - {7}  # a record without its description is not complete
    assert sum(f.stat().st_size for f in stored.rglob("*") if f.is_file() and f not in before) < 1_000_000
