"""Document fingerprints from spots: content words that follow common words.

Every common word (an anchor) starts a signature: the next two words that are
not common themselves.  Where no common word comes first, or more than
``COVERED`` other words follow one, each of these words is a signature too, so
that lists and texts in other languages count as a whole.  Such chains stay the same when pages are framed anew or
lightly edited.  Two texts are compared by the Jaccard likeness of their whole
signature sets.  A fingerprint is a short digest of the set: the number of
distinct signatures and the ``KEPT`` smallest of their hashes.

All of it is DataFrame and SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.runtime import shuffle_partitions

#: Common words of English, German, French and Spanish.
ANCHORS = """a an and are as at be by for from in is it of on or that the this to was with
das der des die ein eine für im ist mit nicht und von zu den auf
dans de du elle en est et la le les pour qui que sur un une des
como con del el es las los no para por se su al lo""".split()
KEPT = 128
#: Rows sampled for each range of ids.
SAMPLED = 50
#: A spot covers two words, at least half of so many.
COVERED = 4

#: In a text whose common words have become "|": each of them, with the two words that follow it and what stands between.
SPOT = r"\|(?=((?: \|)*+ [^ |]+(?: \|)*+ [^ |]+))"


def with_summary(rows: DataFrame, text_col: str, name: str) -> DataFrame:
    """Add ``name``: the hashes of all distinct signatures, sorted.

    A text without signatures is signed by its words, one without words by itself.
    The steps are columns of their own, so that each is computed once.
    """
    words = F.split(F.lower(text_col), r"[^\p{L}]+")
    marked = F.concat(F.lit(" "), F.array_join(F.transform(words, lambda w: F.when(w.isin(ANCHORS), "|").otherwise(w)), " "))
    hashes = F.transform("_signs", lambda s: F.xxhash64(F.replace(s, F.lit(" |"), F.lit(""))).bitwiseAND(0xFFFFFFFF))
    runs = F.transform(F.split("_marked", r"\|"), lambda run: F.filter(F.split(run, " "), lambda w: w != ""))
    bare = F.flatten(F.filter(runs, lambda run, i: (i == 0) | (F.size(run) > COVERED)))
    return (rows.withColumn("_marked", marked)
            .withColumn("_spots", F.concat(F.regexp_extract_all("_marked", F.lit(SPOT), F.lit(1)), bare))
            .withColumn("_signs", F.when(F.size("_spots") > 0, F.col("_spots")).when(
                F.col(text_col).rlike(r"\p{L}"), F.filter(words, lambda w: w != "")).otherwise(F.array(text_col)))
            .withColumn(name, F.sort_array(F.array_distinct(hashes)))
            .drop("_marked", "_spots", "_signs"))


def fingerprint(of: Column) -> Column:
    """A summary as text: the number of signatures, then eight hexadecimal digits a hash."""
    return F.concat(F.size(of).cast("string"), F.lit(":"), F.array_join(
        F.transform(F.slice(of, 1, KEPT), lambda h: F.lpad(F.hex(h), 8, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """Jaccard likeness of two summaries."""
    both = F.size(F.array_intersect(a, b))
    return both / (F.size(a) + F.size(b) - both)


def in_order(rows: DataFrame, slots: int) -> DataFrame:
    """``rows`` with ``slot`` and ``guest``: ranges of ascending ``id, h``, each with the first row after it as a guest.

    So every row finds the next one in its own slot; the last slot's guest is
    the very first row.  Slots are bounded by a sample, and only a row for each
    slot passes through the driver.
    """
    of_id = rows.schema["id"].dataType.simpleString()
    key = F.struct("id", "h")
    total = max(1, rows.count())
    chance = F.pmod(F.xxhash64("h", "id"), F.lit(1 << 30)) < int((1 << 30) * SAMPLED * slots / total)
    sample = rows.select(key.alias("key")).filter(chance).groupBy("key").count().orderBy("key").select(F.to_json("key").alias("key")).collect()
    bounds = [sample[i * len(sample) // slots]["key"] for i in range(1, slots)] if sample else []
    ends = F.from_json(F.lit(f"[{','.join(bounds)}]"), f"array<struct<id: {of_id}, h: bigint>>")
    placed = rows.withColumn("slot", F.size(F.filter(ends, lambda end: end <= key)))
    firsts = placed.groupBy("slot").agg(F.min(key).alias("first")).orderBy("slot").collect()
    guests = [(r["first"]["id"], r["first"]["h"], firsts[i - 1]["slot"]) for i, r in enumerate(firsts)]
    to = F.broadcast(rows.sparkSession.createDataFrame(guests, f"first_id {of_id}, first_h long, before int"))
    spots = F.array_compact(F.array(
        F.struct("slot", F.lit(0).alias("guest")), F.when(
            F.col("before").isNotNull(), F.struct(F.col("before").alias("slot"), F.lit(1).alias("guest")))))
    return placed.join(to, F.col("id").eqNullSafe(F.col("first_id")) & (F.col("h") == F.col("first_h")), "left").select(
        *rows.columns, F.inline(spots).alias("slot", "guest"))


def compare_edited(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text, an edited copy of it, and compare both, and the text with its follower.

    The edited copy ends in the beginning of the next document instead of its
    own last quarter.  Null texts count as empty.  Rows without an id come
    first; rows that share one, repeated rows too, follow one another.

    Texts travel once, to a range of ids.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text")).withColumn("h", F.xxhash64("text"))
    order = Window.partitionBy("slot").orderBy("guest", "id", "h")
    quarter = F.floor(F.char_length("text") / 4).cast("int")
    placed = in_order(rows, 4 * shuffle_partitions(docs.sparkSession)).select(
        "*", F.left(F.lead("text").over(order), quarter).alias("head"))
    whole = with_summary(placed, "text", "own").select("*", F.lead("own").over(order).alias("after")).filter("guest = 0")
    edited = F.concat(F.left("text", F.char_length("text") - quarter), "head")
    both = with_summary(whole.withColumn("edited", edited), "edited", "changed")
    return both.select(
        "id", F.char_length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        fingerprint(F.col("own")).alias("fingerprint"), fingerprint(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"), likeness(F.col("own"), F.col("after")).alias("near_next"))


def run_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return compare_edited(spark.read.parquet(f"{sf_dir}/documents.parquet")).withColumnRenamed("id", "doc_id")
