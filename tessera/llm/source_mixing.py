"""Mix text sources to target weights, in DataFrame operations alone.

Each source's words are packed, document after document, into blocks of fixed
length; the last one may be partly full.  A source needs as many slots of
the mix as blocks of its mean fill make up its target.  Every slot draws its
output shard, so a source's counts in the shards are a multinomial draw that adds
up to just what it needs, and shards are about equally long.  The slots of a
source are mapped to its blocks by pseudorandom permutations: one pass over all
blocks, then another in a new order.  A join by block index says which words the
mix takes.

A source is repeated at most ``most`` times; what it can't supply is shared out
among the other sources by weight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.runtime import cut_lineage, shuffle_partitions

WORD = r"[^\x20\x09-\x0D]+"
#: Prime multipliers of the block permutations; one that divides no block count is left for every count below their product.
STEPS = (1_000_003, 1_000_033, 1_000_037, 1_000_039, 1_000_081, 1_000_099)


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, most: int = 3) -> DataFrame:
    """``source, source_size`` to the same with ``target``: words that the mix should take.

    Sources in code-point order, null last, weigh 1, 2, 3, 1, 2, 3...  All sizes
    together are shared by weight.  Sources that would exceed ``most`` times
    their size stop there; in the order of cap over weight, the level that the
    rest reach follows from running sums.
    """
    everything = Window.partitionBy(F.lit(0))  # one row a source
    ranked = sizes.withColumn("weight", (F.row_number().over(
        everything.orderBy(F.col("source").isNull(), "source")) - 1) % 3 + 1)
    cap = F.lit(most) * F.col("source_size")
    full = everything.orderBy("ratio", F.col("source").isNull(), "source").rowsBetween(Window.unboundedPreceding, -1)
    levels = ranked.withColumn("ratio", cap / F.col("weight")).withColumn(
        "level", (F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(full), F.lit(0)))
        / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(full), F.lit(0))))
    reached = F.min(F.when(F.col("level") <= F.col("ratio"), F.struct("ratio", "level"))).over(everything)["level"]
    return levels.withColumn("target", F.least(cap.cast("double"), F.coalesce(F.col("weight") * reached, F.lit(0.0)))).select(
        "source", "source_size", "target")


def _placed(docs: DataFrame, buckets: int) -> DataFrame:
    """Each document's first word position in its source, by running sums inside hashed buckets."""
    bucket = F.pmod(F.xxhash64("id", "size"), F.lit(buckets))
    rows = docs.withColumn("bucket", bucket)
    sums = rows.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    offsets = sums.select("source", "bucket", (F.sum("bucket_size").over(
        Window.partitionBy("source").orderBy("bucket")) - F.col("bucket_size")).alias("offset"))
    inside = Window.partitionBy("source", "bucket").orderBy("id", "size", "row")
    placed = rows.withColumn("before", F.sum("size").over(inside) - F.col("size"))
    return placed.join(offsets, placed["source"].eqNullSafe(offsets["source"]) & (placed["bucket"] == offsets["bucket"])).select(
        placed["*"], (F.col("before") + F.col("offset")).alias("first"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                block_words: int = 64, shard_slots: int = 4096, most: int = 3, seed: int = 7,
                buckets: int = 512) -> tuple[DataFrame, DataFrame]:
    """The mix as ``(slots, documents)``.

    ``slots``: ``shard, source, slot, block``: which block of which source fills
    each place of the mix, and in which output shard.  Slots are numbered by source.
    ``documents``: for every input row ``id, size, source, source_size, target,
    taken``, ``taken`` being its words in the mix, repeats counted, never more than
    ``most`` times its size.

    Texts that are null or have no words have size 0 and take no part.  Repeated
    rows are documents of their own.  A null source is a source.
    """
    rows = cut_lineage(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                                   word_count(F.col(text_col)).alias("size")).withColumn(
                                       "row", F.monotonically_increasing_id()))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = cut_lineage(source_targets(sizes, most).withColumn(
        "number", F.row_number().over(Window.orderBy(F.col("source").isNull(), "source"))).withColumn(
        "blocks", F.ceil(F.col("source_size") / block_words)).withColumn(
        "need", F.when(F.col("source_size") > 0, F.col("target") * F.col("blocks") / F.col("source_size")).otherwise(0.0)).withColumn(
        "upto", F.round(F.sum("need").over(Window.orderBy("number")))).withColumn(
        "n_slots", (F.col("upto") - F.lag("upto", 1, 0.0).over(Window.orderBy("number"))).cast("long")).withColumn(
        "n_shards", F.ceil(F.sum("n_slots").over(Window.partitionBy(F.lit(0))) / shard_slots)))  # one row a source

    turn = F.floor(F.col("slot") / F.col("blocks"))
    step = F.coalesce(*[F.when(F.col("blocks") % p != 0, F.lit(p)) for p in STEPS])
    start = F.pmod(F.xxhash64("number", "turn", F.lit(seed)), F.col("blocks"))
    slots = (sources.filter("n_slots > 0")
             .withColumn("from", F.explode(F.sequence(F.lit(0), F.col("n_slots") - 1, F.lit(shard_slots))))
             .repartition(shuffle_partitions(docs.sparkSession), "number", "from")  # few rows now, but many slots
             .withColumn("slot", F.explode(F.sequence("from", F.least(F.col("from") + shard_slots, F.col("n_slots")) - 1)))
             .withColumn("shard", F.pmod(F.xxhash64("number", "slot", F.lit(seed)), F.col("n_shards")))
             .withColumn("turn", turn).filter(F.col("turn") < most)
             .withColumn("block", (F.col("slot") % F.col("blocks") * step + start) % F.col("blocks"))
             .select("shard", "source", "number", "slot", "block"))

    uses = slots.groupBy("number", "block").agg(F.count(F.lit(1)).alias("uses"))
    placed = _placed(rows.filter("size > 0"), buckets).join(
        sources.select(F.col("source").alias("_source"), "number"),
        F.col("source").eqNullSafe(F.col("_source")))
    last = F.col("first") + F.col("size") - 1
    parts = placed.select("row", "number", "first", "size", F.explode(F.sequence(
        F.floor(F.col("first") / block_words), F.floor(last / block_words))).alias("block"))
    shared = F.least(F.col("first") + F.col("size"), (F.col("block") + 1) * block_words) - F.greatest(
        F.col("first"), F.col("block") * block_words)
    # Both tables grow with the texts.  Spark sizes ``uses`` by the few rows of ``sources`` and would broadcast it.
    taken = parts.join(uses.hint("merge"), ["number", "block"]).groupBy("row").agg(F.sum(shared * F.col("uses")).alias("taken"))
    known = sources.select(F.col("source").alias("_source"), "source_size", "target")
    documents = rows.join(taken.hint("merge"), "row", "left").join(
        known, F.col("source").eqNullSafe(F.col("_source"))).select(
        "id", "size", "source", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
    return slots.drop("number"), documents


def run_source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mix of all documents takes from each."""
    _, documents = mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return documents.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")
