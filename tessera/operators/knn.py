"""Exact k nearest neighbours of vectors by grid blocking, with expanding cells.

Points and queries carry a vector column.  The first ``block_dims`` entries of
each vector are cut into cells of width ``w``; each query is joined to the
points of its own and the adjacent cells (an equi-join on cell ids, never a
cross join), optionally only within the same ``key`` (for example a cluster).
Any point outside those cells differs by more than ``w`` in one blocked
coordinate, so it is further than ``w`` away.  A query whose k-th candidate is
within ``w`` is therefore final; the others go to the next round with cells
twice as wide.  Once the cells cover the whole range every query is final.

Equal distances are ordered by the smaller point id.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.runtime import cut_lineage


def sq_distance(a: Column, b: Column, dims: int | None = None) -> Column:
    """Squared Euclidean distance of two equal-length arrays (JVM-side, no Python).

    With the length known, the sum is written out term by term so whole-stage
    code generation compiles it to plain arithmetic; otherwise a higher-order
    function handles any length.
    """
    if dims:
        total = None
        for i in range(dims):
            d = a[i] - b[i]
            total = d * d if total is None else total + d * d
        return total
    diffs = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return F.aggregate(diffs, F.lit(0.0), lambda acc, x: acc + x)


def distance(a: Column, b: Column, dims: int | None = None) -> Column:
    return F.sqrt(sq_distance(a, b, dims))


def _cells(vec: Column, dims: int, width: float) -> list[Column]:
    return [F.floor(vec[i] / F.lit(width)).cast("long") for i in range(dims)]


def adjacent_cell_join(
    queries: DataFrame,
    points: DataFrame,
    cells: list[str],
    groups: list[str],
    query_id: str,
    block: int = 256,
) -> DataFrame:
    """Pair each query row with the point rows of its own and adjacent cells (equal ``groups``).

    Both inputs carry integer cell columns ``cells``.  The point side is
    shifted to every neighbouring query cell (3^d offsets) and joined on the
    query's own cell, so no cross join is formed.  A query cell with many
    queries is split into sub-blocks of about ``block`` queries by a hash of
    the query id, and the neighbouring points are replicated to each
    sub-block: one crowded cell becomes many tasks instead of one huge one.
    """
    keys = groups + cells
    occupancy = queries.groupBy(*keys).agg(F.count(F.lit(1)).alias("_nq")).select(
        *keys, F.greatest(F.lit(1), F.ceil(F.col("_nq") / F.lit(block))).cast("int").alias("_s")
    )
    salted_q = queries.join(occupancy, keys).withColumn(
        "_salt", F.pmod(F.xxhash64(F.col(query_id)), F.col("_s")).cast("int")
    ).drop("_s")
    offsets = list(itertools.product([-1, 0, 1], repeat=len(cells)))
    off = F.array(*[F.array(*[F.lit(o) for o in t]) for t in offsets])
    shifted = points.select("*", F.explode(off).alias("_o"))
    shifted = shifted.select(
        *[c for c in points.columns if c not in cells],
        *[(F.col(c) - F.col("_o")[i]).alias(c) for i, c in enumerate(cells)],
    )
    replicated = shifted.join(occupancy, keys).select(
        "*", F.explode(F.sequence(F.lit(0), F.col("_s") - 1)).alias("_salt")
    ).drop("_s")
    return salted_q.join(replicated, keys + ["_salt"]).drop("_salt")


def cap_identical(points: DataFrame, id_col: str, vec: str, keep: int, key: str | None = None, salts: int = 32) -> DataFrame:
    """Keep the ``keep`` smallest ids among points with identical vectors (and key).

    Points at the same place tie on every distance, so only the smallest ids
    can ever be chosen.  Done per (vector, salt) first, so a vector shared by a
    huge number of points is trimmed in parallel.
    """
    group = [vec] + ([key] if key else [])
    salted = points.withColumn("_salt", F.pmod(F.xxhash64(F.col(id_col)), F.lit(salts)))
    w1 = Window.partitionBy(*group, "_salt").orderBy(id_col)
    step = salted.withColumn("_r", F.row_number().over(w1)).filter(F.col("_r") <= keep).drop("_r", "_salt")
    w2 = Window.partitionBy(*group).orderBy(id_col)
    return step.withColumn("_r", F.row_number().over(w2)).filter(F.col("_r") <= keep).drop("_r")


def knn_grid(
    queries: DataFrame,
    points: DataFrame,
    k: int,
    id_col: str = "id",
    vec: str = "vec",
    key: str | None = None,
    exclude_self: bool = False,
    block_dims: int = 3,
    start_width: float | None = None,
    exact: bool = True,
    carry: list[str] | None = None,
    growth: float = 2.0,
) -> DataFrame:
    """The ``k`` nearest points of each query: (query id, rank, point id, distance, carry...).

    ``queries`` and ``points`` have ``id_col``, ``vec`` (array<double>) and, when
    given, ``key``; a query only sees points with an equal key.  With
    ``exclude_self`` a point never answers the query of the same id.  With
    ``exact=False`` only one round is run and queries without k candidates are
    completed by the exact rounds, so each query still gets every neighbour its
    key allows (an approximate answer at the cost of one join).
    ``carry`` lists point columns returned beside each neighbour.  Cells of
    unfinished queries grow by at least ``growth`` per round; the unfinished
    queries thin out quickly, so a larger factor buys fewer rounds for a few
    more candidate pairs.
    """
    carry = list(carry or [])
    keys = [key] if key else []
    pts = points.select(id_col, vec, *keys, *carry).filter(F.col(vec).isNotNull())
    pts = cut_lineage(cap_identical(pts, id_col, vec, k + (1 if exclude_self else 0), key))
    shape = pts.agg(F.min(F.size(vec)).alias("lo"), F.max(F.size(vec)).alias("hi"), F.count(F.lit(1)).alias("n")).first()
    if shape is None or shape["lo"] is None:
        return queries.sparkSession.createDataFrame(
            [], f"query_id long, rank int, {id_col} long, distance double"
        )
    full_dims = int(shape["lo"])
    same_length = shape["hi"] == full_dims
    dims = min(block_dims, full_dims)

    # Once cells are as wide as points and queries together, every query sees every point.
    both = pts.select(vec).unionByName(queries.select(vec))
    spans = both.agg(*[(F.max(F.col(vec)[i]) - F.min(F.col(vec)[i])).alias(f"s{i}") for i in range(dims)]).first()
    span = max(float(s or 0.0) for s in spans)
    if start_width:
        width = float(start_width)
    else:
        # Cells expected to hold about 4k points if the points were spread evenly.
        n_points = max(int(shape["n"]), 1)
        width = max(span * min(1.0, (4.0 * k / n_points)) ** (1.0 / dims), 1e-9)

    pending = cut_lineage(queries.select(F.col(id_col).alias("query_id"), F.col(vec).alias("q_vec"), *keys))
    by_query = Window.partitionBy("query_id")
    done = []
    while True:
        covers_all = width >= span
        cell_cols = [f"_c{i}" for i in range(dims)]
        p_cells = pts.select("*", *[c.alias(f"_c{i}") for i, c in enumerate(_cells(F.col(vec), dims, width))])
        q_cells = pending.select(
            "query_id", "q_vec", *keys, *[c.alias(f"_c{i}") for i, c in enumerate(_cells(F.col("q_vec"), dims, width))]
        )
        cand = adjacent_cell_join(q_cells, p_cells, cell_cols, keys, "query_id")
        if exclude_self:
            cand = cand.filter(F.col("query_id") != F.col(id_col))
        ranked = (
            cand.select(
                "query_id", id_col, *carry,
                distance(F.col("q_vec"), F.col(vec), full_dims if same_length else None).alias("distance"),
            )
            .withColumn("rank", F.row_number().over(by_query.orderBy("distance", id_col)))
            .filter(F.col("rank") <= k)
            # Same partitioning and order as the ranking: no further shuffle.
            .withColumn("_n", F.count(F.lit(1)).over(by_query))
            .withColumn("_kth", F.max("distance").over(by_query))
        )
        if covers_all:
            final = F.lit(True)
        elif exact:
            final = (F.col("_n") == k) & (F.col("_kth") <= F.lit(width))
        else:
            final = F.col("_n") == k
        ranked = cut_lineage(ranked.withColumn("_final", final))
        done.append(ranked.filter(F.col("_final")))
        if covers_all:
            break
        exact = True
        # A pending query that already has k candidates is final once the cell
        # width reaches its k-th distance, so grow straight to the largest such
        # distance (at least by ``growth``, for queries still short of candidates).
        kth = ranked.filter(~F.col("_final") & (F.col("_n") == k)).agg(F.max("_kth")).first()[0]
        pending = cut_lineage(pending.join(ranked.filter(F.col("_final")).select("query_id"), "query_id", "left_anti"))
        if pending.isEmpty():
            break
        width = max(width * growth, float(kth) if kth is not None else 0.0)
    out = done[0]
    for d in done[1:]:
        out = out.unionByName(d)
    return out.select("query_id", F.col("rank").cast("int").alias("rank"), id_col, "distance", *carry)
