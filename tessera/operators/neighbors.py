"""Exact k-nearest-neighbour search as joins, without cross joins.

Two shapes are needed by the jobs:

* ``knn_vote_1d`` – neighbours on one numeric value.  Points are numbered in
  value order; a query's k nearest lie among the k points just below and the k
  just above it, so each query is joined to exactly 2k candidate positions.
* ``knn_mean_grid`` – neighbours in a few dimensions.  Points are put in grid
  cells; a query is joined to the points of its own and adjacent cells.  A
  query is finished once its k-th distance is within the cell width (no point
  outside the adjacent cells can be that close); the rest go to the next round
  with cells twice as wide.

Equal distances are ordered by the smaller id.  Neighbours depend only on a
query's coordinates, so both operators search once per distinct query
coordinate and join the answer back; many queries sharing one value therefore
cost one search, not a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.knn import knn_grid
from tessera.operators.ordered import running_sum
from tessera.runtime import cut_lineage


def knn_vote_1d(
    queries: DataFrame,
    labelled: DataFrame,
    value: str,
    label: str,
    id_col: str,
    k: int,
) -> DataFrame:
    """Most frequent ``label`` among the ``k`` labelled rows nearest in ``value``.

    ``queries`` has ``value``; ``labelled`` has ``id_col``, ``value`` and
    ``label``.  Ties in distance go to the smaller ``id_col``; ties in the vote
    to the smallest label.  Returns distinct query values with ``prediction``.
    """
    pts = labelled.select(F.col(id_col).alias("_id"), F.col(value).alias("_v"), F.col(label).alias("_lab"))
    qv = queries.select(F.col(value).alias("_v")).filter(F.col("_v").isNotNull()).distinct()
    # One ordered pass over points and query values together, ordered by
    # (value, points before queries, id).  The running count of points gives
    # each point its position in (value, id) order and each query value the
    # number of points at or below it.
    marked = pts.select("_v", F.lit(0).alias("_t"), "_id", "_lab", F.lit(1).alias("_w")).unionByName(
        qv.select("_v", F.lit(1).alias("_t"), F.lit(None).cast("long").alias("_id"),
                  F.lit(None).cast(pts.schema["_lab"].dataType).alias("_lab"), F.lit(0).alias("_w"))
    )
    counted = cut_lineage(running_sum(marked, "_w", ["_v", "_t", "_id"], name="_c"))
    r_side = counted.filter(F.col("_t") == 0).select(
        (F.col("_c") - 1).cast("long").alias("pos"), "_v", "_id", "_lab"
    )
    placed = counted.filter(F.col("_t") == 1).select("_v", F.col("_c").cast("long").alias("_p"))
    # Position in (value ascending, id descending) order: mirror each point
    # inside the block of points sharing its value.
    blocks = r_side.groupBy("_v").agg(F.min("pos").alias("_start"), F.count(F.lit(1)).alias("_size"))
    l_side = r_side.join(blocks, "_v").select(
        (2 * F.col("_start") + F.col("_size") - 1 - F.col("pos")).alias("pos"),
        F.col("_id").alias("l_id"), F.col("_v").alias("l_v"), F.col("_lab").alias("l_lab"),
    )
    both = r_side.select("pos", F.col("_id").alias("r_id"), F.col("_v").alias("r_v"), F.col("_lab").alias("r_lab")).join(
        l_side, "pos"
    )
    cand = placed.select(
        "_v", "_p", F.explode(F.sequence(F.col("_p") - k, F.col("_p") + k - 1)).alias("pos")
    ).filter(F.col("pos") >= 0)
    cand = cand.join(both, "pos").select(
        "_v",
        F.when(F.col("pos") < F.col("_p"), F.col("l_id")).otherwise(F.col("r_id")).alias("c_id"),
        F.when(F.col("pos") < F.col("_p"), F.col("l_v")).otherwise(F.col("r_v")).alias("c_v"),
        F.when(F.col("pos") < F.col("_p"), F.col("l_lab")).otherwise(F.col("r_lab")).alias("c_lab"),
    )
    nearest = cand.withColumn("dist", F.abs(F.col("_v") - F.col("c_v"))).withColumn(
        "_r", F.row_number().over(Window.partitionBy("_v").orderBy("dist", "c_id"))
    ).filter(F.col("_r") <= k)
    votes = nearest.groupBy("_v", "c_lab").agg(F.count(F.lit(1)).alias("_n"))
    best = votes.withColumn(
        "_r", F.row_number().over(Window.partitionBy("_v").orderBy(F.desc("_n"), "c_lab"))
    ).filter(F.col("_r") == 1)
    return best.select(F.col("_v").alias(value), F.col("c_lab").alias("prediction"))


def knn_mean_grid(
    queries: DataFrame,
    donors: DataFrame,
    coords: list[str],
    target: str,
    id_col: str,
    k: int,
    start_width: float | None = 1.0,
    growth: float = 4.0,
) -> DataFrame:
    """Mean ``target`` of the ``k`` donors nearest (Euclidean over ``coords``) to each query point.

    Coordinates must be non-null.  Returns distinct query coordinates with
    ``neighbour_mean`` and ``neighbours`` (how many donors were averaged).
    """
    vec = F.array(*[F.col(c).cast("double") for c in coords])
    # Query ids only need to be unique; the checkpoint fixes them before any reuse.
    qpts = cut_lineage(queries.select(*coords).distinct().withColumn("_qid", F.monotonically_increasing_id()))
    pts = donors.filter(F.col(target).isNotNull()).select(
        F.col(id_col).alias("_pid"), vec.alias("vec"), F.col(target).alias("_t")
    )
    found = knn_grid(
        qpts.select(F.col("_qid").alias("_pid"), vec.alias("vec")),
        pts,
        k=k,
        id_col="_pid",
        vec="vec",
        start_width=start_width,
        growth=growth,
        carry=["_t"],
    )
    means = found.groupBy("query_id").agg(
        F.avg("_t").alias("neighbour_mean"), F.count(F.lit(1)).alias("neighbours")
    )
    return qpts.join(means, qpts["_qid"] == means["query_id"], "left").select(
        *coords, "neighbour_mean", F.coalesce("neighbours", F.lit(0)).alias("neighbours")
    )
