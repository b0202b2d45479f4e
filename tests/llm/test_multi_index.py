"""Approximate neighbours against a search of all rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm.multi_index import MultiIndex, deal_blocks, nearest_neighbours

SCHEMA = "vec_id long, embedding array<double>, row string, cell int"


def search(spark, rows, every=1, **options):
    df = spark.createDataFrame([(i, v, "x", 0) for i, v in rows], SCHEMA)
    found = {}
    for r in nearest_neighbours(df, F.col("id") % every == 0, **options).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.id, r.distance))
    return found


def brute(points, queries, k):
    far = np.sqrt(((points[queries][:, None] - points[None]) ** 2).sum(2))
    far[np.arange(len(queries)), queries] = np.inf
    return np.argsort(far, axis=1, kind="stable")[:, :k], np.sort(far, axis=1)[:, :k]


def test_recall_and_exact_distances(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 12)) * 3
    points = centres[rng.integers(0, 40, 6000)] + rng.normal(size=(6000, 12))
    points[1000:3000] = points[7]  # a third of all rows are one vector
    queries = np.arange(0, 6000, 40)
    found = search(spark, [(i, p.tolist()) for i, p in enumerate(points)], 40)
    ids, far = brute(points, queries, 10)
    assert sorted(found) == queries.tolist() and all(len(v) == 10 for v in found.values())
    hits = 0
    for q, near in zip(queries.tolist(), far, strict=True):
        names = [i for i, _ in found[q]]
        assert q not in names and len(set(names)) == 10
        assert [d for _, d in found[q]] == [np.sqrt(((points[q] - points[i]) ** 2).sum()) for i in names]
        assert found[q] == sorted(found[q], key=lambda r: (r[1], r[0]))
        hits += sum(d <= near[-1] for _, d in found[q])
    assert hits >= 0.9 * 10 * len(queries)
    assert [i for i, _ in found[1000]] == [7, *range(1001, 1010)]


def test_odd_vectors_take_no_part(spark):
    rows = [(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, None), (4, [0.0, 0.0]), (5, [float("nan"), 1.0]), (6, [None, 1.0]),
            (7, [float("inf"), 1.0]), (8, []), (9, [1.0, 2.0, 3.0]), (None, [1.0, 1.0]), (10, [3.0, 0.0]), (10, [3.0, 0.0])]
    found = search(spark, rows)
    assert found[1] == [(2, pytest.approx(2**0.5)), (10, 2.0), (10, 2.0)]
    assert sorted(found) == [1, 2, 10] and found[10][:2] == [(10, 0.0), (10, 0.0)]  # each row finds its copy
    assert search(spark, []) == search(spark, [(1, None)]) == search(spark, [(1, [1.0])]) == {}


def test_cells_are_visited_nearest_first():
    index = MultiIndex(np.array([[0.0], [5.0], [9.0]]), np.array([[0.0], [2.0]]), np.array([[3, 1], [4, 0], [2, 2]]), 5)
    near, far = (d[0] for d in index.halves(np.array([[1.0, 0.5]])))
    sums = near[:, None] + far
    reached = sums <= index.reach(near, far)
    assert index.counts[reached].sum() >= 5 > index.counts[reached].sum() - index.counts[sums == sums[reached].max()].sum()


def test_blocks_hold_all_cells_within_bounds():
    counts = np.array([5, 0, 3, 40, 1, 9, 9, 2])
    first, parts = deal_blocks(counts, 10)
    held = {}
    for c, n in enumerate(counts):
        for b in range(first[c], first[c] + parts[c]):
            held[b] = held.get(b, 0) + n / parts[c]
    assert sorted(held) == list(range(max(held) + 1)) and max(held.values()) <= 20
