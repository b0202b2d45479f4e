"""From raw documents to token ids for training.

Low-quality and toxic documents go, one document of each group of near copies
stays, sources are mixed to their target weights, and the mix is encoded.  Each
stage takes ``(spark, docs, sf_dir)``; ``run`` writes its result as Parquet and
hands the reread table to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm import jaccard_join, kneser_ney, source_mixing, toxicity, trie_bpe
from tessera.runtime import new_run_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose perplexity is no higher than that of trusted texts in their language."""
    trusted = spark.read.parquet(f"{sf_dir}/labels.parquet").filter("quality = 1")
    return kneser_ney.quality(docs, trusted).filter("keep").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score below one half."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = toxicity.fit_on_labels(docs, labels)
    return toxicity.score_toxicity(docs, model, score_col="_toxicity").filter("_toxicity < 0.5").select(docs.columns)


def with_key(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_key``, a hash of id and text: documents without an id, or with the same one, are told apart."""
    return docs.withColumn("_key", F.xxhash64("doc_id", F.lit(0), "text"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near copies; rows that repeat it go too."""
    keyed = with_key(docs)
    groups = jaccard_join.near_duplicates(keyed, words=5, percent=80, id_col="_key")
    kept = groups.filter("id = component_id").select(F.col("id").alias("_key")).distinct()
    first = F.row_number().over(Window.partitionBy("_key").orderBy("doc_id"))
    return keyed.join(kept, "_key", "left_semi").withColumn("_row", first).filter("_row = 1").select(docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Whole documents, each as often as the mix takes its words; a hash decides on the fraction left over.

    Documents without words take no part.
    """
    keyed = with_key(docs)
    _, mix = source_mixing.mix_sources(keyed, id_col="_key")
    chance = F.pmod(F.xxhash64("id", F.lit("copies")), F.lit(1 << 30)) / F.lit(1 << 30)
    copies = mix.filter("taken > 0").dropDuplicates(["id"]).select(
        F.col("id").alias("_key"), F.floor(F.col("taken") / F.col("size") + chance).cast("int").alias("_copies"))
    return keyed.join(copies.filter("_copies > 0"), "_key").withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix (little-endian unsigned 32-bit integers)."""
    encoded = trie_bpe.encode_decode(docs, trie_bpe.default_vocabulary())
    return encoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("mix", mix_to_targets),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; the last one's result."""
    folder = new_run_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
