"""Exact near-duplicate groups by Jaccard similarity of word shingles.

Every text becomes the set of its distinct shingles.  Texts with equal sets are
one from then on.  The shingles of a set are put in one global order: rare ones
first, then frequent ones by class of frequency.

* Two sets that are similar enough share a shingle among the first few of each
  (their prefixes).  Rare shingles in a prefix are indexed one by one.
* If the first shared shingle is frequent, so are all others that they share.
  Then prefixes are extended until two shared shingles must follow one another
  directly in both sets, and such combinations of two are indexed instead.  That
  keeps passages which many texts share from forming candidates.

Each index entry first compares its members with one of them.  Members that end
up connected need no comparison with each other, so large groups of copies cost
one comparison a member.  What is left between different components is then
compared in full, but for pairs whose similarities to the shared member already
exclude a link (one minus Jaccard is a metric).  All links found are verified on
whole sets, and none is lost.

How frequent a shingle is comes from counts over all texts, kept in a table of
fixed size by hash.  It only affects the order, so collisions cost time, never
results.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text_workers import by_size, prepare_text_workers
from tessera.operators.clustering import min_label_components
from tessera.runtime import cut_lineage, shuffle_partitions

CELLS = 1 << 21
RARE = 32
MEMBERS_AT_ONCE = 64
TABLES_AT_ONCE = 16
SMALL = 2_000_000
_BASE = 0x9E3779B97F4A7C15 | 1
_LETTERS = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _spread(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _powers_upto(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    if len(_powers[0]) < n:
        size = max(n, 2 * len(_powers[0]), 1 << 14)
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``words`` words; the whole text where it has fewer, if it has any.

    Words are what stands between ASCII white space, A-Z in lower case.
    """
    split = (text or "").encode().lower().split()
    if not split:
        return np.zeros(0, np.uint64)
    joined = np.frombuffer(b" ".join(split), np.uint8)
    up, down = _powers_upto(len(joined) + 1)
    sums = np.zeros(len(joined) + 1, np.uint64)
    np.cumsum(_LETTERS[joined] * up[:len(joined)], out=sums[1:])
    spaces = np.flatnonzero(joined == 32)
    starts = np.concatenate([[0], spaces + 1])
    ends = np.append(spaces, len(joined))
    run = min(words, len(starts))
    starts, ends = starts[:len(starts) - run + 1], ends[run - 1:]
    return np.unique(_spread((sums[ends] - sums[starts]) * down[starts]))


def _count_cells(texts: DataFrame, words: int) -> np.ndarray:
    """How many texts hold a shingle of each cell; partial tables are summed in a tree, so none grows with the data."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS, np.int64)
        for batch in by_size(batches):
            sets = [shingles(t, words) for t in batch.column(0).to_pylist()]
            if sets:
                total += np.bincount((np.concatenate(sets) % np.uint64(CELLS)).astype(np.int64), minlength=CELLS)
        yield pa.RecordBatch.from_pydict({"cells": [_pack(total)]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS, np.int64)
        for batch in batches:
            for packed in batch.column(0):
                total += _unpack(packed.as_py())
        yield pa.RecordBatch.from_pydict({"cells": [_pack(total)]})

    tables, parts = texts.mapInArrow(count, "cells binary"), max(2, shuffle_partitions(texts.sparkSession))
    while parts > 1:
        parts = -(-parts // TABLES_AT_ONCE)
        tables = tables.repartition(parts).mapInArrow(add, "cells binary")
    return sum((_unpack(r["cells"]) for r in tables.collect()), np.zeros(CELLS, np.int64))  # one row


def _pack(table: np.ndarray) -> bytes:
    return zlib.compress(np.minimum(table, 2**32 - 1).astype("<u4").tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(packed), "<u4").astype(np.int64)


def frequency_classes(counts: np.ndarray) -> tuple[np.ndarray, int]:
    """A class for each sixteenth of a doubling of a cell's count, and the highest class that counts as rare."""
    def of(count):
        return np.round(16 * np.log2(count + 1)).astype(np.uint16)

    return of(counts), int(of(RARE + 2 * counts.sum() / len(counts)))


def index_entries(found: np.ndarray, classes: np.ndarray, highest_rare: int, percent: int) -> tuple[int, np.ndarray]:
    """How many shingles of a set are rare, and the hashes under which it is indexed; similar sets share at least one.

    Single shingles have even hashes, combinations odd ones.
    """
    n = len(found)
    if not n:
        return 0, found
    own = classes[(found % np.uint64(len(classes))).astype(np.int64)]
    ordered = found[np.lexsort((found, own))]
    rare = int((own <= highest_rare).sum())
    prefix = n - -(-percent * n // 100) + 1
    one = np.uint64(1)
    single = ordered[:min(prefix, rare)] & ~one
    if rare >= prefix:
        return rare, single
    extended = ordered[rare:min(n, 2 * prefix + (100 - percent) * n // percent)]
    return rare, np.concatenate([single, _spread(extended[:-1] * np.uint64(_BASE) + extended[1:]) | one])


def _compare(pairs: DataFrame, keys: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """``a, b, shared, total``: sizes of intersection and union for all ``pairs`` of ids.

    ``keys`` says which row of ``texts`` an id stands for.  A partner's text
    travels once; ``a``'s goes to each group of partners.
    """
    n = shuffle_partitions(pairs.sparkSession)
    sizes = pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / MEMBERS_AT_ONCE).alias("groups"))
    dealt = pairs.join(sizes, "a").withColumn("part", F.pmod(F.xxhash64("b"), F.col("groups")))
    heads = sizes.select(F.col("a").alias("id"), "a", F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1)).alias("part"),
                         F.lit(0).alias("role"))
    wanted = cut_lineage(heads.unionByName(dealt.select(F.col("b").alias("id"), "a", "part", F.lit(1).alias("role"))).join(keys, "id"))
    chosen = F.broadcast(wanted) if wanted.count() <= SMALL else wanted  # more rows than that are joined by shuffling
    rows = texts.join(chosen, ["id", "h"]).select("a", "part", "role", "id", "text")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head = np.zeros(0, np.uint64)
        for batch in batches:
            out = []
            for a, _, role, b, text in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                found = shingles(text, words)
                if role == 0:
                    head = found
                    continue
                at = np.searchsorted(head, found)
                shared = int((head[np.minimum(at, len(head) - 1)] == found).sum())
                out.append((a, b, shared, len(head) + len(found) - shared))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out, strict=True)] if out else
                                             [pa.array([], pa.int64())] * 4, names=["a", "b", "shared", "total"])

    return rows.repartition(n, "a", "part").sortWithinPartitions("a", "part", "role").mapInArrow(
        compare, "a long, b long, shared long, total long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``id, n_shingles, component_id`` for every row.

    Two texts are linked when their sets of ``words``-word shingles have a
    Jaccard similarity of at least ``percent`` hundredths (75 or more);
    ``component_id`` is the smallest id that links lead to.  Null, empty and
    white-space texts have no shingles and no links.  Repeated rows are linked
    like other equal texts.  Ids are whole numbers; rows without one get no
    component.
    """
    if not 75 <= percent <= 100:
        raise ValueError("percent must lie between 75 and 100")
    spark = docs.sparkSession
    prepare_text_workers(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).withColumn(
        "h", F.xxhash64("text"))
    classes = spark.sparkContext.broadcast(frequency_classes(_count_cells(texts.select("text"), words)))  # two bytes a cell

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in by_size(batches):
            sets = [shingles(t, words) for t in part.column(1).to_pylist()]
            indexed = [index_entries(s, *classes.value, percent) for s in sets]
            yield pa.RecordBatch.from_arrays([
                part.column(0), part.column(2), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                pa.array([rare for rare, _ in indexed], pa.int64()),
                pa.array([entries.view(np.int64) for _, entries in indexed], pa.list_(pa.int64())),
            ], names=["id", "h", "n", "digest", "rare", "entries"])

    described = cut_lineage(texts.mapInArrow(describe, "id long, h long, n long, digest binary, rare long, entries array<long>"))
    distinct = cut_lineage(described.filter("digest is not null and id is not null").groupBy("digest").agg(
        F.min(F.struct("id", "h", "n", "rare")).alias("row")).select("digest", "row.*"))
    # A set's smallest id stands for all texts with that set.
    # Each entry's pivot is the member with the fewest rare shingles: of a text and its edited copies, the text.
    # ``tail`` counts a set's shingles from the entry on, ``head`` the frequent ones before a combination.
    index = described.join(distinct.select("id", "h"), ["id", "h"], "left_semi").select(
        "id", "n", "rare", F.posexplode("entries").alias("at", "entry")).select(
        "entry", "id", "n", "rare", F.when(F.col("entry").bitwiseAND(1) == 1, F.col("at") - F.col("rare")).otherwise(0).alias("head"),
        (F.col("n") - F.col("at")).alias("tail"))
    pivots = index.groupBy("entry").agg(
        F.min(F.struct("rare", "id", "n", "head", "tail")).alias("p"), F.count(F.lit(1)).alias("members")).filter("members > 1").select(
        "entry", F.col("p.id").alias("pivot"), *[F.col(f"p.{c}").alias(f"pivot_{c}") for c in ("n", "head", "tail")])
    shared = cut_lineage(index.drop("rare").join(pivots, "entry"))

    def may_link(other: str):
        """Whether sizes and positions allow a link.

        Similar sets meet in the first single shingle that they share, or else in
        a combination and no rare shingle; what they share lies in both heads or both tails.
        """
        most = F.least("head", f"{other}_head") + F.least("tail", f"{other}_tail")
        return most * 100 >= (F.col("n") + F.col(f"{other}_n") - most) * percent

    linked = F.col("shared") * 100 >= F.col("total") * percent
    keys = distinct.select("id", "h")
    stars = cut_lineage(shared.filter((F.col("id") != F.col("pivot")) & may_link("pivot")).select(
        F.col("pivot").alias("a"), F.col("id").alias("b")).distinct())
    compared = cut_lineage(_compare(stars, keys, texts, words))
    nodes = distinct.select(F.lit(0).alias("setting"), "id").distinct()
    edges = compared.filter(linked).select(F.lit(0).alias("setting"), "a", "b")
    parts = min_label_components(shared.select(F.lit(0).alias("setting"), "id").distinct(), edges).select("id", "label")

    # Pairs of one entry in different components; at least one of the two lies outside the pivot's.
    distance = compared.select(F.col("a").alias("pivot"), F.col("b").alias("id"), (1 - F.col("shared") / F.col("total")).alias("far"))
    members = shared.join(parts, "id").join(
        parts.select(F.col("id").alias("pivot"), F.col("label").alias("pivot_label")), "pivot").join(
        distance, ["pivot", "id"], "left").withColumn("far", F.when(F.col("id") == F.col("pivot"), 0.0).otherwise(F.col("far")))
    outside = members.filter((F.col("label") != F.col("pivot_label")) & (F.col("id") != F.col("pivot"))).select(
        "entry", F.col("id").alias("x"), F.col("label").alias("x_label"), F.col("far").alias("x_far"),
        *[F.col(c).alias(f"x_{c}") for c in ("n", "head", "tail")])
    apart = F.abs(F.col("far") - F.col("x_far")) > 1 - percent / 100 + 1e-9
    rest = outside.join(members.filter(F.col("id") != F.col("pivot")), "entry").filter(
        (F.col("label") != F.col("x_label")) & ((F.col("label") == F.col("pivot_label")) | (F.col("x") < F.col("id")))
        & may_link("x") & ~F.coalesce(apart, F.lit(False))).select(
        F.least("x", "id").alias("a"), F.greatest("x", "id").alias("b")).distinct()
    more = _compare(cut_lineage(rest), keys, texts, words).filter(linked).select(F.lit(0).alias("setting"), "a", "b")
    labels = min_label_components(nodes, edges.unionByName(more)).select(F.col("id").alias("of"), F.col("label").alias("component_id"))
    of_digest = distinct.select("digest", "id").join(labels, F.col("id") == F.col("of")).select("digest", "component_id")
    return described.join(of_digest, "digest", "left").select(
        "id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def run_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree by nine tenths."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return near_duplicates(docs, words=3, percent=90).withColumnRenamed("id", "doc_id")
