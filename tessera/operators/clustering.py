"""Density clustering (DBSCAN) and silhouette scores over vector rows.

Both compare every vector with every other, in bounded blocks that are never
shuffled for their pairs (``vector_blocks``).  DBSCAN is written for a whole
grid of (eps, min_samples) settings at once; a single run is a grid of one:

1. neighbours are counted per point and eps, where some setting needs more than
   the point itself, which says which points are core;
2. core points within eps of each other are linked.  First each block is
   compared with itself and one common block.  That finds most of a large
   cluster, so that the rest only has to link what is still apart: two blocks
   of one cluster are skipped, and a pair of blocks returns at most one edge
   per cluster found so far.  Minimum-label propagation, checkpointed every
   round, labels the connected components;
3. non-core points take the smallest cluster among their core neighbours;
   points with none are noise (-1).

The silhouette adds up the distances of a query to a block cluster by cluster.
Small clusters lie whole in one block, so only the nearest of them is returned;
clusters larger than a block return their sums.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.vector_blocks import BLOCK_ROWS, Block, SquaredDistances, Vectors, compare_blocks, pack_blocks, same_ids
from tessera.runtime import cut_lineage

#: Label of a point that is not core.
NOT_CORE = -(2**63)
#: Rounding that a squared distance may have, as a share of the squared eps.
EPS_ROUNDING = 1e-9


def min_label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Connected components labelled by their smallest node id, per setting.

    ``nodes(setting, id)``, ``edges(setting, a, b)`` undirected.  Returns
    (setting, id, label).  Each round every node of the current graph hooks
    to its smallest neighbour (or itself), members are relabelled, and the
    graph is contracted to the hooked nodes with duplicate edges removed.
    Every non-isolated node merges each round, so the graph shrinks fast;
    dense graphs collapse after one pass over their edges.  A component's
    smallest id never hooks elsewhere, so it ends as the label.
    """
    graph = edges.select("setting", "a", "b").filter(F.col("a") != F.col("b"))
    graph = graph.unionByName(graph.select("setting", F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    graph = cut_lineage(graph)
    labels = cut_lineage(nodes.select("setting", "id", F.col("id").alias("label")))
    while not graph.isEmpty():
        hook = graph.groupBy("setting", "a").agg(F.min("b").alias("m")).select(
            "setting", F.col("a").alias("node"), F.least(F.col("a"), F.col("m")).alias("parent")
        )
        hook = cut_lineage(hook)
        labels = cut_lineage(
            labels.join(hook.withColumnRenamed("node", "label"), ["setting", "label"], "left").select(
                "setting", "id", F.coalesce("parent", "label").alias("label")
            )
        )
        contracted = (
            graph.join(hook.select("setting", F.col("node").alias("a"), F.col("parent").alias("pa")), ["setting", "a"])
            .join(hook.select("setting", F.col("node").alias("b"), F.col("parent").alias("pb")), ["setting", "b"])
            .select("setting", F.col("pa").alias("a"), F.col("pb").alias("b"))
            .filter(F.col("a") != F.col("b"))
            .distinct()
        )
        graph = cut_lineage(contracted)
    return labels


def _linked(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the connected group of each row and column of a table of links; -1 without any."""
    rows, cols = np.full(near.shape[0], -1), np.full(near.shape[1], -1)
    turned = np.ascontiguousarray(near.T)
    for group, start in enumerate(np.flatnonzero(near.any(axis=1))):
        front = np.array([start]) if rows[start] < 0 else np.empty(0, np.int64)
        while len(front):
            rows[front] = group
            reached = np.flatnonzero(near[front].any(axis=0) & (cols < 0))
            cols[reached] = group
            front = np.flatnonzero(turned[reached].any(axis=0) & (rows < 0))
    return rows, cols


def _bridges(near: np.ndarray, rows: np.ndarray, cols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Few edges that connect the labels of rows and columns as all links of ``near`` do."""
    if np.count_nonzero(near) <= sum(near.shape):
        i, j = np.nonzero(near)
        edges = np.unique(np.stack([rows[i], cols[j]]), axis=1)
        return tuple(edges[:, edges[0] != edges[1]])
    groups = np.concatenate(_linked(near))
    labels = np.concatenate([rows, cols])[groups >= 0]
    groups = groups[groups >= 0]
    order = np.lexsort((labels, groups))
    labels, groups = labels[order], groups[order]
    smallest = labels[np.searchsorted(groups, groups)]
    new = (labels != smallest) & np.append(True, (labels[1:] != labels[:-1]) | (groups[1:] != groups[:-1]))
    return labels[new], smallest[new]


def dbscan_grid(points: DataFrame, grid: list[tuple[float, int]], block: int = BLOCK_ROWS,
                vectors: Vectors | None = None) -> DataFrame:
    """DBSCAN of ``points(id, vec)`` for every (eps, min_samples) in ``grid``.

    Returns (setting, id, cluster, is_core); cluster is the smallest core id of
    the cluster, -1 for noise.  A point is core when it and its neighbours
    within eps number at least min_samples.  ``points`` is read several times, so
    it should be a stored table.  ``vectors`` gives the coordinates of ``vec``, which are ``vec`` itself without it.
    """
    eps_values = sorted({float(e) for e, _ in grid})
    limits = [e * e * (1 + EPS_ROUNDING) for e in eps_values]
    level = [eps_values.index(float(e)) for e, _ in grid]
    needed = [int(m) for _, m in grid]
    settings = range(len(grid))
    points = points.select("id", "vec")

    def packed(rows: DataFrame, key, tags) -> DataFrame:
        return pack_blocks(rows.select(F.lit(0).alias("scope"), key.cast("long").alias("key"), "id", "vec", tags.alias("tags")), block)

    # 1. Points within each eps, the point itself included.
    def count(q: Block, others: Iterator[Block]) -> pd.DataFrame:
        squares, n = SquaredDistances(), np.zeros((len(q.ids), len(limits)), np.int64)
        for p in others:
            d2 = squares(q.vecs, p.vecs)
            for e, limit in enumerate(limits):
                n[:, e] += np.count_nonzero(d2 <= limit, axis=1)
        return pd.DataFrame({"id": q.ids, "n": list(n)})

    alone = F.array(*[F.lit(1).cast("long") for _ in limits])
    blocks = packed(points, F.lit(0), alone)
    if max(needed) > 1:
        total = F.array(*[F.sum(F.col("n")[e]) for e in range(len(limits))]).alias("n")
        counts = compare_blocks(blocks, blocks, F.lit(True), count, "id long, n array<long>", lambda n: n.groupBy("id").agg(total), vectors)
        blocks = packed(points.join(counts, "id"), F.lit(0), F.col("n"))

    # 2. Core points within eps of each other share a cluster.
    def own_ids(b: Block) -> np.ndarray:
        return np.stack([np.where(b.tags[:, level[s]] >= needed[s], b.ids, NOT_CORE) for s in settings], axis=1)

    def link(labels_of: Callable[[Block], np.ndarray]):
        def compare(q: Block, others: Iterator[Block]) -> pd.DataFrame | None:
            squares, found, of_q = SquaredDistances(), [], labels_of(q)
            for p in others:
                of_p, near = labels_of(p), {}
                for s in settings:
                    i, j = np.flatnonzero(of_q[:, s] != NOT_CORE), np.flatnonzero(of_p[:, s] != NOT_CORE)
                    a, b = of_q[i, s], of_p[j, s]
                    if not len(a) or not len(b) or min(a.min(), b.min()) == max(a.max(), b.max()):
                        continue  # one cluster already
                    if not near:
                        d2 = squares(q.vecs, p.vecs)
                        near = {e: d2 <= limits[e] for e in set(level)}
                    links = near[level[s]]
                    links = links if len(i) == len(of_q) else links[i]
                    a, b = _bridges(links if len(j) == len(of_p) else links[:, j], a, b)
                    found.append(pd.DataFrame({"setting": np.int32(s), "a": a, "b": b}))
            return pd.concat(found).drop_duplicates() if found else None
        return compare

    def wide(labels: DataFrame) -> DataFrame:
        by_setting = labels.groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct("setting", "label"))).alias("m"))
        return cut_lineage(points.select("id").join(by_setting, "id", "left").select("id", F.array(
            *[F.coalesce(F.col("m")[s], F.lit(NOT_CORE)) for s in settings]).alias("labels")))

    edge = "setting int, a long, b long"
    common = blocks.agg(F.min("block")).first()[0]
    first = compare_blocks(blocks, blocks, (F.col("q_block") == F.col("p_block")) | (F.col("p_block") == F.lit(common)),
                           link(own_ids), edge, vectors=vectors)
    core = points if max(needed) <= 1 else points.join(counts, "id")
    enough = F.lit(True) if max(needed) <= 1 else F.get(F.col("n"), F.element_at(F.lit(level), F.col("setting") + 1)) >= F.element_at(
        F.lit(needed), F.col("setting") + 1)
    core = core.withColumn("setting", F.explode(F.lit(list(settings)))).filter(enough).select("setting", "id")
    labels = min_label_components(core, first)
    labelled = wide(labels)
    widest = max(settings, key=lambda s: (grid[s][0], -needed[s]))
    blocks = packed(points.join(labelled, "id"), F.col("labels")[widest], F.col("labels"))
    one_cluster = F.lit(len(grid) == 1) & F.col("q_own") & F.col("p_own") & (F.col("q_key") == F.col("p_key"))
    rest = compare_blocks(blocks, blocks, (F.col("q_block") <= F.col("p_block")) & ~one_cluster, link(lambda b: b.tags), edge,
                          vectors=vectors)
    if not rest.isEmpty():
        merged = min_label_components(labels.select("setting", F.col("label").alias("id")).distinct(), rest)
        labels = cut_lineage(labels.join(merged.select("setting", F.col("id").alias("label"), F.col("label").alias("root")),
                                         ["setting", "label"]).select("setting", "id", F.col("root").alias("label")))
        labelled = wide(labels)

    out = labelled.select("id", F.posexplode("labels").alias("setting", "label")).withColumn("is_core", F.col("label") != NOT_CORE)
    if max(needed) <= 1 or out.filter(~F.col("is_core")).isEmpty():
        return out.select("setting", "id", F.col("label").alias("cluster"), "is_core")

    # 3. A non-core point takes the smallest cluster among its core neighbours.
    def border(q: Block, others: Iterator[Block]) -> pd.DataFrame | None:
        none = np.iinfo(np.int64).max
        squares, best = SquaredDistances(), np.full(q.tags.shape, none)
        for p in others:
            d2 = squares(q.vecs, p.vecs)
            near = {e: d2 <= limits[e] for e in set(level)}
            for s in settings:
                i, j = np.flatnonzero(q.tags[:, s] == NOT_CORE), np.flatnonzero(p.tags[:, s] != NOT_CORE)
                if len(i) and len(j):
                    j = j[np.argsort(p.tags[j, s], kind="stable")]
                    links = near[level[s]][i][:, j]
                    at = links.argmax(axis=1)  # the first link has the smallest label
                    best[i, s] = np.minimum(best[i, s], np.where(links[np.arange(len(i)), at], p.tags[j[at], s], none))
        i, s = np.nonzero(best != none)
        return pd.DataFrame({"setting": s.astype(np.int32), "id": q.ids[i], "near": best[i, s]})

    blocks = packed(points.join(labelled, "id"), F.lit(0), F.col("labels"))
    found = compare_blocks(blocks, blocks, F.lit(True), border, "setting int, id long, near long",
                           lambda near: near.groupBy("setting", "id").agg(F.min("near").alias("near")), vectors)
    return out.join(found, ["setting", "id"], "left").select(
        "setting", "id", F.when(F.col("is_core"), F.col("label")).otherwise(F.coalesce("near", F.lit(-1))).cast("long").alias("cluster"),
        "is_core")


# ---------------------------------------------------------------- silhouette


def silhouette_grid(
    points: DataFrame,
    labels: DataFrame,
    settings: list[int],
    query_ids: DataFrame | None = None,
    chunk: int = BLOCK_ROWS,
    vectors: Vectors | None = None,
) -> DataFrame:
    """Per-setting mean silhouette over the query points (default: all points).

    ``points(id, vec)``, ``labels(setting, id, cluster)``.  Returns (setting,
    n, clusters, scored, silhouette) where scored counts the query points.
    Noise (-1) counts as one more cluster; a point alone in its cluster scores
    0; the result is null with fewer than two clusters or as many as points.
    Blocks hold about ``chunk`` rows.  All inputs are read several times, so they
    should be stored tables.  ``vectors`` gives the coordinates of ``vec``, as in ``dbscan_grid``.
    """
    spark = points.sparkSession
    if not settings:
        return spark.createDataFrame([], "setting int, n bigint, clusters bigint, scored bigint, silhouette double")
    labels = labels.filter(F.col("setting").isin(settings))
    sizes = cut_lineage(labels.groupBy("setting", "cluster").agg(F.count(F.lit(1)).alias("size")))
    meta = {r.setting: r for r in sizes.groupBy("setting").agg(
        F.sum("size").alias("n"), F.count(F.lit(1)).alias("clusters")).collect()}
    rows = points.join(labels.join(sizes, ["setting", "cluster"]), "id").select(
        F.col("setting").cast("int").alias("scope"), F.col("cluster").alias("key"), "id", "vec",
        F.array("cluster", "size").alias("tags"))
    blocks = pack_blocks(rows, chunk)
    asking = blocks if query_ids is None else pack_blocks(rows.join(query_ids.select("id").distinct(), "id"), chunk)

    def distances(q: Block, others: Iterator[Block]) -> pd.DataFrame:
        own, squares = q.tags[:, 0], SquaredDistances()
        own_sum, nearest = np.zeros(len(own)), np.full(len(own), np.inf)
        large: dict[int, tuple[int, np.ndarray]] = {}  # clusters of several blocks: size, sums so far
        for p in others:
            d = squares(q.vecs, p.vecs)
            np.sqrt(np.maximum(d, 0.0, out=d), out=d)
            d[same_ids(q, p)] = 0.0
            if p.own:
                sums = d.sum(axis=1)
                own_sum += np.where(own == p.key, sums, 0.0)
                large[p.key] = (p.tags[0, 1], sums + (large[p.key][1] if p.key in large else 0.0))
                continue
            clusters, starts, counts = np.unique(p.tags[:, 0], return_index=True, return_counts=True)
            sums = np.add.reduceat(d, starts, axis=1)
            at = np.minimum(np.searchsorted(clusters, own), len(clusters) - 1)
            mine = np.flatnonzero(clusters[at] == own)
            own_sum[mine] += sums[mine, at[mine]]
            sums /= counts
            sums[mine, at[mine]] = np.inf
            nearest = np.minimum(nearest, sums.min(axis=1))
        parts = [pd.DataFrame({"cluster": own, "size": q.tags[:, 1], "total": own_sum, "nearest": nearest, "own": True, "id": q.ids})]
        for cluster, (size, sums) in large.items():
            other = own != cluster
            parts.append(pd.DataFrame({"cluster": cluster, "size": size, "total": sums[other], "nearest": np.inf, "own": False, "id": q.ids[other]}))
        return pd.concat(parts).assign(setting=np.int32(q.scope))[["setting", "id", "cluster", "size", "total", "nearest", "own"]]

    def merged(found: DataFrame) -> DataFrame:
        sums = found.groupBy("setting", "id", "cluster", "size", "own").agg(F.sum("total").alias("total"), F.min("nearest").alias("nearest"))
        return sums.groupBy("setting", "id").agg(
            F.max(F.when(F.col("own"), F.try_divide("total", F.col("size") - 1))).alias("a"),
            F.min(F.when(F.col("own"), F.col("nearest")).otherwise(F.col("total") / F.col("size"))).alias("b"),
            F.max(F.when(F.col("own"), F.col("size"))).alias("size"))

    per_point = compare_blocks(asking, blocks, F.col("q_scope") == F.col("p_scope"), distances,
                               "setting int, id long, cluster long, size long, total double, nearest double, own boolean", merged, vectors)
    score = F.when(F.col("size") <= 1, 0.0).otherwise(F.coalesce(F.try_divide(F.col("b") - F.col("a"), F.greatest("a", "b")), F.lit(0.0)))
    scored = {r.setting: r for r in per_point.groupBy("setting").agg(
        F.avg(score).alias("silhouette"), F.count(F.lit(1)).alias("scored")).collect()}
    result = []
    for setting in settings:
        m, r = meta.get(setting), scored.get(setting)
        n, clusters = (m.n, m.clusters) if m else (0, 0)
        result.append((setting, n, clusters, r.scored if r else 0, float(r.silhouette) if r and 2 <= clusters < n else None))
    return spark.createDataFrame(result, "setting int, n bigint, clusters bigint, scored bigint, silhouette double")
