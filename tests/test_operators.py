"""Operators checked against brute-force versions on small rows built here (odd rows included)."""

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.operators.clustering import dbscan_grid, silhouette_grid
from tessera.operators.knn import knn_grid
from tessera.operators.linalg import elastic_net_from_stats, gram_stats, variance_inflation
from tessera.operators.neighbors import knn_mean_grid, knn_vote_1d
from tessera.operators.ordered import forward_fill, row_index, running_sum


def test_row_index_is_gapless_in_order(spark):
    rows = [(i, random.Random(i).randint(0, 5)) for i in range(200)]
    df = spark.createDataFrame(rows, "id long, g int")
    out = row_index(df, ["g", "id"], name="ix", n_ranges=7).toPandas()
    expected = sorted(rows, key=lambda r: (r[1], r[0]))
    got = out.sort_values("ix")[["id", "g"]].itertuples(index=False, name=None)
    assert list(got) == expected
    assert sorted(out["ix"]) == list(range(200))


def test_running_sum_matches_cumsum(spark):
    rows = [(i, i % 3, float(i % 5)) for i in range(100)]
    df = spark.createDataFrame(rows, "id long, k int, v double")
    out = running_sum(df, "v", ["k", "id"], name="s", n_ranges=5).toPandas().sort_values(["k", "id"])
    assert np.allclose(out["s"].to_numpy(), out["v"].cumsum().to_numpy())


def test_running_sum_over_shuffled_input_is_consistent(spark):
    # Input produced by a shuffle arrives in a different order on each evaluation.
    base = spark.range(3000).select((F.col("id") % 997).alias("k"), F.lit(1).alias("w"))
    shuffled = base.repartition(11).groupBy("k").agg(F.sum("w").alias("w")).unionByName(
        base.repartition(7).select("k", "w")
    )
    out = running_sum(shuffled.withColumn("r", F.monotonically_increasing_id()), "w", ["k", "w", "r"], name="s", n_ranges=6)
    sums = sorted(out.select("s").toPandas()["s"])
    assert sums[-1] == 6000 and len(set(sums)) == len(sums)


def test_forward_fill_within_groups_and_across_ranges(spark):
    rng = random.Random(3)
    rows = []
    for g in range(4):
        for t in range(60):
            v = rng.choice([None, None, None, rng.randint(0, 9)])
            rows.append((g, t, v))
    df = spark.createDataFrame(rows, "g int, t int, v int")
    out = forward_fill(df, ["v"], order_by=["t"], partition_by=["g"], n_ranges=9).toPandas()
    pdf = pd.DataFrame(rows, columns=["g", "t", "v"]).sort_values(["g", "t"])
    pdf["exp"] = pdf.groupby("g")["v"].ffill()
    merged = pdf.merge(out, on=["g", "t"], suffixes=("", "_out"))
    assert len(merged) == len(rows)
    for e, o in zip(merged["exp"], merged["v_out"]):
        assert (pd.isna(e) and pd.isna(o)) or e == o


def _brute_vote(queries, labelled, k):
    out = {}
    for q in queries:
        near = sorted(labelled, key=lambda r: (abs(q - r[1]), r[0]))[:k]
        counts = {}
        for _, _, lab in near:
            counts[lab] = counts.get(lab, 0) + 1
        out[q] = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
    return out


def test_knn_vote_1d_matches_brute_force_with_ties(spark):
    rng = random.Random(7)
    labelled = [(i, float(rng.randint(0, 30)) / 10.0, rng.choice("abc")) for i in range(150)]
    queries = sorted({float(rng.randint(-5, 35)) / 10.0 for _ in range(60)})
    lab_df = spark.createDataFrame(labelled, "id long, v double, lab string")
    q_df = spark.createDataFrame([(q,) for q in queries], "v double")
    got = {r.v: r.prediction for r in knn_vote_1d(q_df, lab_df, "v", "lab", "id", 15).collect()}
    assert got == _brute_vote(queries, labelled, 15)


def test_knn_vote_1d_with_fewer_labelled_than_k(spark):
    lab_df = spark.createDataFrame([(1, 0.0, "x"), (2, 1.0, "y"), (3, 2.0, "y")], "id long, v double, lab string")
    q_df = spark.createDataFrame([(0.1,)], "v double")
    assert knn_vote_1d(q_df, lab_df, "v", "lab", "id", 15).first().prediction == "y"


def _brute_knn(queries, points, k, exclude_self=False, key=None):
    res = {}
    for qid, qv, qk in queries:
        cands = [(math.dist(qv, pv), pid) for pid, pv, pk in points if (key is None or pk == qk) and not (exclude_self and pid == qid)]
        res[qid] = [pid for _, pid in sorted(cands)[:k]]
    return res


@pytest.mark.parametrize("exclude_self,use_key", [(False, False), (True, True)])
def test_knn_grid_matches_brute_force(spark, exclude_self, use_key):
    rng = np.random.default_rng(11)
    pts = [(i, [float(x) for x in np.round(rng.normal(0, 3, 4), 1)], int(rng.integers(0, 3))) for i in range(120)]
    pts += [(200 + i, pts[0][1], pts[0][2]) for i in range(5)]  # repeated coordinates
    df = spark.createDataFrame(pts, "id long, vec array<double>, grp int")
    got = knn_grid(df, df, k=3, key="grp" if use_key else None, exclude_self=exclude_self, start_width=0.5).toPandas()
    expected = _brute_knn(pts, pts, 3, exclude_self, True if use_key else None)
    if not use_key:
        expected = _brute_knn([(a, b, 0) for a, b, _ in pts], [(a, b, 0) for a, b, _ in pts], 3, exclude_self)
    got_map = {q: list(g.sort_values("rank")["id"]) for q, g in got.groupby("query_id")}
    assert got_map == expected


def test_knn_mean_grid_matches_brute_force(spark):
    rng = random.Random(5)
    donors = [(i, float(rng.randint(40, 60)), rng.randint(0, 3), rng.randint(0, 2), float(rng.randint(1, 6))) for i in range(80)]
    queries = [(1000 + i, float(rng.randint(30, 70)), rng.randint(0, 3), rng.randint(0, 2)) for i in range(30)]
    d_df = spark.createDataFrame(donors, "listing_id long, area double, city_code int, type_code int, room_number double")
    q_df = spark.createDataFrame(queries, "listing_id long, area double, city_code int, type_code int")
    got = knn_mean_grid(q_df, d_df, ["area", "city_code", "type_code"], "room_number", "listing_id", 3).collect()
    got_map = {(r.area, r.city_code, r.type_code): r.neighbour_mean for r in got}
    for _, a, c, t in queries:
        near = sorted(donors, key=lambda d: (math.dist((a, c, t), (d[1], d[2], d[3])), d[0]))[:3]
        assert math.isclose(got_map[(a, c, t)], sum(d[4] for d in near) / 3)


def _brute_dbscan(ids, x, eps, min_samples):
    n = len(ids)
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    nb = d <= eps
    core = nb.sum(1) >= min_samples
    label = {}
    for i in np.argsort(ids):
        if not core[i] or i in label:
            continue
        stack, comp = [i], []
        seen = {i}
        while stack:
            j = stack.pop()
            comp.append(j)
            for m in np.nonzero(nb[j] & core)[0]:
                if m not in seen:
                    seen.add(m)
                    stack.append(m)
        cid = min(ids[j] for j in comp)
        for j in comp:
            label[j] = cid
    out = {}
    for i in range(n):
        if core[i]:
            out[ids[i]] = label[i]
        else:
            cs = [label[m] for m in np.nonzero(nb[i] & core)[0]]
            out[ids[i]] = min(cs) if cs else -1
    return out, core


@pytest.mark.parametrize("eps,min_samples", [(1.0, 1), (1.5, 3), (0.6, 4)])
def test_dbscan_matches_brute_force(spark, eps, min_samples):
    rng = np.random.default_rng(2)
    centers = np.array([[0, 0, 0], [6, 0, 1], [0, 7, -2]], dtype=float)
    x = np.vstack([c + rng.normal(0, 0.7, (40, 3)) for c in centers] + [rng.uniform(-5, 10, (15, 3))])
    ids = np.arange(len(x)) * 3 + 1
    df = spark.createDataFrame([(int(i), [float(v) for v in row]) for i, row in zip(ids, x)], "id long, vec array<double>")
    got = dbscan_grid(df, [(eps, min_samples)]).toPandas()
    expected, core = _brute_dbscan(ids, x, eps, min_samples)
    assert {int(r.id): int(r.cluster) for r in got.itertuples()} == expected
    assert {int(r.id): bool(r.is_core) for r in got.itertuples()} == {int(i): bool(c) for i, c in zip(ids, core)}


def test_dbscan_grid_of_settings_with_split_cells_matches_brute_force(spark):
    # Tiny sub-blocks force crowded cells to split, so clusters must be joined across blocks.
    rng = np.random.default_rng(5)
    centers = np.array([[0, 0, 0, 0], [5, 1, 0, 2], [1, 6, -1, 0]], dtype=float)
    x = np.vstack([c + rng.normal(0, 0.8, (30, 4)) for c in centers] + [rng.uniform(-4, 9, (12, 4)), x_dup(centers)])
    ids = np.arange(len(x)) * 7 + 2
    df = spark.createDataFrame([(int(i), [float(v) for v in row]) for i, row in zip(ids, x)], "id long, vec array<double>")
    grid = [(1.0, 1), (1.5, 3), (1.5, 1), (0.6, 4), (2.5, 6), (2.5, 2)]
    got = dbscan_grid(df, grid, block=8).toPandas()
    for s, (eps, m) in enumerate(grid):
        expected, core = _brute_dbscan(ids, x, eps, m)
        part = got[got.setting == s]
        assert {int(r.id): int(r.cluster) for r in part.itertuples()} == expected
        assert {int(r.id): bool(r.is_core) for r in part.itertuples()} == {int(i): bool(c) for i, c in zip(ids, core)}


def x_dup(centers):
    """Points stacked on one spot, so that one cell is far denser than the rest."""
    return np.repeat(centers[:1] + 0.1, 10, axis=0)


def _brute_silhouette(x, labels):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    s = []
    for i in range(len(x)):
        own = labels == labels[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels) if c != labels[i])
        s.append((b - a) / max(a, b))
    return float(np.mean(s))


def test_silhouette_matches_brute_force(spark):
    rng = np.random.default_rng(4)
    x = np.vstack([rng.normal(0, 1, (30, 3)), rng.normal(4, 1, (25, 3)), [[10, 10, 10]]])
    labels = np.array([0] * 30 + [1] * 25 + [-1])
    labels[3] = 1
    pts = spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(x)], "id long, vec array<double>")
    lab = spark.createDataFrame([(0, i, int(l)) for i, l in enumerate(labels)], "setting int, id long, cluster long")
    got = silhouette_grid(pts, lab, [0], chunk=17).first()
    assert got.n == len(x) and got.clusters == 3
    assert math.isclose(got.silhouette, _brute_silhouette(x, labels), rel_tol=1e-9)
    sampled = silhouette_grid(pts, lab, [0], query_ids=pts.filter("id < 56").select("id"), chunk=17).first()
    assert sampled.scored == 56 and math.isclose(sampled.silhouette, got.silhouette, rel_tol=1e-9)


def _cd_reference(x, y, alpha, l1):
    """Plain coordinate descent on the centred data (independent of the Gram route)."""
    xm, ym = x.mean(0), y.mean()
    xc, yc = x - xm, y - ym
    n, d = x.shape
    w = np.zeros(d)
    for _ in range(20000):
        w_old = w.copy()
        for j in range(d):
            r = yc - xc @ w + xc[:, j] * w[j]
            rho = xc[:, j] @ r / n
            w[j] = np.sign(rho) * max(abs(rho) - alpha * l1, 0) / ((xc[:, j] ** 2).sum() / n + alpha * (1 - l1))
        if np.max(np.abs(w - w_old)) < 1e-13:
            break
    return w, ym - xm @ w


def test_elastic_net_matches_direct_coordinate_descent(spark):
    rng = np.random.default_rng(9)
    x = rng.normal(0, 1, (300, 4)) * [1, 10, 0.1, 3]
    y = 5 + x @ [2.0, -0.3, 8.0, 0.0] + rng.normal(0, 0.5, 300)
    df = spark.createDataFrame([tuple(map(float, r)) + (float(t),) for r, t in zip(x, y)], "a double, b double, c double, d double, y double")
    stats = gram_stats(df, ["a", "b", "c", "d", "y"])
    for alpha, l1 in [(0.1, 0.5), (1.0, 0.2), (0.5, 0.8)]:
        model = elastic_net_from_stats(stats, "y", alpha, l1)
        w, b = _cd_reference(x, y, alpha, l1)
        assert np.allclose(model.coefficients, w, rtol=1e-6, atol=1e-8)
        assert math.isclose(model.intercept, b, rel_tol=1e-6)


def test_variance_inflation_centred_and_uncentred(spark):
    rng = np.random.default_rng(1)
    a = rng.normal(0, 1, 200)
    b = a * 0.5 + rng.normal(0, 1, 200)
    onehot = rng.integers(0, 2, 200)
    rows = [(float(p), float(q), float(o), float(1 - o)) for p, q, o in zip(a, b, onehot)]
    df = spark.createDataFrame(rows, "a double, b double, o1 double, o2 double")
    got = dict(variance_inflation(gram_stats(df, ["a", "b", "o1", "o2"])))
    x = np.array(rows)
    # 'a' regressed on b, o1, o2: o1 + o2 is constant, so R^2 is centred.
    others = x[:, 1:]
    coef, *_ = np.linalg.lstsq(others, x[:, 0], rcond=None)
    rss = ((x[:, 0] - others @ coef) ** 2).sum()
    tss = ((x[:, 0] - x[:, 0].mean()) ** 2).sum()
    assert math.isclose(got["a"], 1 / (rss / tss), rel_tol=1e-6)
    # 'o1' regressed on a, b, o2 has no constant among the others: uncentred.
    others = x[:, [0, 1, 3]]
    coef, *_ = np.linalg.lstsq(others, x[:, 2], rcond=None)
    rss = ((x[:, 2] - others @ coef) ** 2).sum()
    assert math.isclose(got["o1"], 1 / (rss / (x[:, 2] ** 2).sum()), rel_tol=1e-6)


def test_approximate_knn_recall_and_completeness(spark):
    rng = np.random.default_rng(21)
    centers = rng.normal(0, 6, (4, 12))
    pts = []
    for i in range(600):
        c = i % 4
        pts.append((i, [float(v) for v in centers[c] + rng.normal(0, 1.5, 12)], c if i % 50 else 9))
    df = spark.createDataFrame(pts, "id long, vec array<double>, grp int")
    exact = knn_grid(df, df, k=3, key="grp", exclude_self=True).toPandas()
    approx = knn_grid(df, df, k=3, key="grp", exclude_self=True, exact=False).toPandas()
    e = {q: set(g["id"]) for q, g in exact.groupby("query_id")}
    a = {q: set(g["id"]) for q, g in approx.groupby("query_id")}
    assert e.keys() == a.keys()
    assert all(len(a[q]) == len(e[q]) for q in e)
    recall = np.mean([len(a[q] & e[q]) / len(e[q]) for q in e])
    assert recall >= 0.9
