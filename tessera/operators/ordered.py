"""Operators that depend on a total row order, without a single-partition window.

A window with ``orderBy`` and no ``partitionBy`` runs in one task.  These
operators instead range-partition the rows on the order key (Spark samples the
key to pick balanced boundaries, so one hot value of the leading column does not
make one huge partition), work inside each range with an ordinary partitioned
window, then carry per-range summaries forward.  The summary table has one row
per range, so its size is bounded by the number of ranges and it is safe to
broadcast back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.runtime import cut_lineage, shuffle_partitions

_BUCKET = "_range_bucket"


def _as_cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _ranged(df: DataFrame, order_by, n_ranges: int | None) -> DataFrame:
    """Rows range-partitioned on the order key, tagged with their range number.

    The range boundaries come from a sample of the input, so two evaluations
    of the same plan over shuffled input could draw different boundaries.
    Every operator here uses the ranged rows twice (inside each range, and for
    the per-range summaries), so they are materialised once to the reliable
    checkpoint folder and both uses read the same assignment.
    """
    n = n_ranges or shuffle_partitions(df.sparkSession)
    ranged = df.repartitionByRange(n, *_as_cols(order_by)).withColumn(_BUCKET, F.spark_partition_id())
    return cut_lineage(ranged)


def row_index(
    df: DataFrame, order_by, name: str = "row_index", n_ranges: int | None = None
) -> DataFrame:
    """Number rows 0, 1, 2... without gaps in ``order_by`` order.

    ``order_by`` must identify rows uniquely for the numbering to be repeatable.
    """
    ranged = _ranged(df, order_by, n_ranges)
    within = ranged.withColumn(
        "_pos",
        F.row_number().over(Window.partitionBy(_BUCKET).orderBy(*_as_cols(order_by))) - 1,
    )
    counts = ranged.groupBy(_BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(
                Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select(_BUCKET, "_offset")
    return (
        within.join(F.broadcast(offsets), _BUCKET)
        .withColumn(name, (F.col("_pos") + F.col("_offset")).cast("long"))
        .drop(_BUCKET, "_pos", "_offset")
    )


def running_sum(
    df: DataFrame, value: str, order_by, name: str, n_ranges: int | None = None
) -> DataFrame:
    """Cumulative sum of ``value`` over the whole table in ``order_by`` order (inclusive)."""
    ranged = _ranged(df, order_by, n_ranges)
    within = ranged.withColumn(
        "_part",
        F.sum(value).over(
            Window.partitionBy(_BUCKET)
            .orderBy(*_as_cols(order_by))
            .rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    totals = ranged.groupBy(_BUCKET).agg(F.sum(value).alias("_t"))
    offsets = totals.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_t").over(
                Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select(_BUCKET, "_offset")
    return (
        within.join(F.broadcast(offsets), _BUCKET)
        .withColumn(name, F.col("_part") + F.col("_offset"))
        .drop(_BUCKET, "_part", "_offset")
    )


def forward_fill(
    df: DataFrame,
    columns: list[str],
    order_by,
    partition_by: list[str] | None = None,
    n_ranges: int | None = None,
) -> DataFrame:
    """Replace nulls in ``columns`` by the last earlier non-null value.

    Rows are ordered by ``order_by`` within each ``partition_by`` group (or over
    the whole table).  Leading nulls stay null.  Known values never change.
    """
    keys = list(partition_by or [])
    order = _as_cols(keys) + _as_cols(order_by)
    ranged = _ranged(df, order, n_ranges)
    in_range = Window.partitionBy(_BUCKET, *keys).orderBy(*_as_cols(order_by)).rowsBetween(
        Window.unboundedPreceding, 0
    )
    out = ranged
    for c in columns:
        out = out.withColumn(f"_ff_{c}", F.last(c, ignorenulls=True).over(in_range))

    # Per range and column: the group key and value of its last non-null row.
    pos = F.struct(*order)
    aggs = []
    for c in columns:
        aggs.append(
            F.max_by(
                F.struct(*[F.col(k) for k in keys], F.col(c).alias("v")),
                F.when(F.col(c).isNotNull(), pos),
            ).alias(f"_last_{c}")
        )
        aggs.append(F.max(F.when(F.col(c).isNotNull(), F.lit(1))).alias(f"_has_{c}"))
    last = ranged.groupBy(_BUCKET).agg(*aggs)
    buckets = df.sparkSession.range(n_ranges or shuffle_partitions(df.sparkSession)).select(
        F.col("id").cast("int").alias(_BUCKET)
    )
    carry = buckets.join(last, _BUCKET, "left")
    before = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = [_BUCKET]
    for c in columns:
        carry = carry.withColumn(
            f"_carry_{c}",
            F.last(
                F.when(F.col(f"_has_{c}") == 1, F.col(f"_last_{c}")), ignorenulls=True
            ).over(before),
        )
        carry_cols.append(f"_carry_{c}")
    carry = carry.select(*carry_cols)

    out = out.join(F.broadcast(carry), _BUCKET, "left")
    for c in columns:
        carried = F.col(f"_carry_{c}")
        same_group = F.lit(True)
        for k in keys:
            same_group = same_group & carried[k].eqNullSafe(F.col(k))
        fill = F.when(same_group, carried["v"])
        out = out.withColumn(c, F.coalesce(F.col(c), F.col(f"_ff_{c}"), fill))
    drop = [_BUCKET] + [f"_ff_{c}" for c in columns] + [f"_carry_{c}" for c in columns]
    return out.drop(*drop)
