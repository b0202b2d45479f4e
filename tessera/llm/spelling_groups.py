"""Group spelling variants: words one edit apart, found with k-d trees over letter counts.

Replacing a letter takes one from a word's letter counts and adds one elsewhere;
inserting a letter only adds one.  So all words near a given one lie in a small
box around its counts.  For each word length a k-d tree, fitted on a sample of
the vocabulary, cuts the space of letter counts into leaves.  A word is stored in
its own leaf and looked up in every leaf whose box comes near enough, in the
trees of its own length and the next one.  A leaf's words are then cut further
by a tree of their own, and pairs with fitting counts have their letters compared.

Every word is stored and looked up, and the boxes exclude no near word, so the
pairs found are all there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.runtime import cut_lineage, ship_package

LETTERS = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: a-z, then U+00C0 to U+00FF
DIMENSIONS = 26 + 64
LEAF_WORDS = 4096
SAMPLE_WORDS = 100_000
#: Words of the sample that a leaf holds at least, so that leaves come out alike.
SAMPLE_IN_LEAF = 32
INNER_LEAF = 256
LOOKUPS_AT_ONCE = 8192


def letter_counts(words: list[str]) -> np.ndarray:
    """How often each letter stands in each word."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64)
    letters = np.where(codes < 128, codes - ord("a"), codes - 0xC0 + 26)
    owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
    counts = np.bincount(owner * DIMENSIONS + letters, minlength=len(words) * DIMENSIONS)
    return counts.reshape(len(words), DIMENSIONS).astype(np.int32)


@dataclass
class Tree:
    """A k-d tree over letter counts: a leaf, or a cut after ``most`` of one letter."""

    leaf: int = 0
    letter: int = -1
    most: int = 0
    sides: list[Tree] = field(default_factory=list)

    def store(self, counts: np.ndarray) -> np.ndarray:
        """The leaf of each word."""
        leaves = np.full(len(counts), self.leaf)
        if self.sides:
            above = counts[:, self.letter] > self.most
            for side, which in zip(self.sides, (~above, above), strict=True):
                leaves[which] = side.store(counts[which])
        return leaves

    def visit(self, counts: np.ndarray, fewer: int) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of a word and a leaf whose box has words with one more letter than it, and ``fewer`` letters less."""
        found: list[tuple[np.ndarray, np.ndarray]] = []
        limits = np.array([1, fewer])

        def descend(node: Tree, who: np.ndarray, away: np.ndarray, low: dict[int, int], high: dict[int, int]) -> None:
            if not len(who):
                return
            if not node.sides:
                found.append((who, np.full(len(who), node.leaf)))
                return
            own, d = counts[who, node.letter], node.letter
            for above, side in enumerate(node.sides):
                lows, highs = (low | {d: node.most + 1}, high) if above else (low, high | {d: node.most})
                # How far the box lies above the word's counts and below them, over all letters.
                moved = away.copy()
                if above:
                    moved[:, 0] += np.maximum(lows[d] - own, 0) - np.maximum(low.get(d, 0) - own, 0)
                else:
                    moved[:, 1] += np.maximum(own - highs[d], 0) - (np.maximum(own - high[d], 0) if d in high else 0)
                near = (moved <= limits).all(1)
                descend(side, who[near], moved[near], lows, highs)

        descend(self, np.arange(len(counts)), np.zeros((len(counts), 2), np.int64), {}, {})
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return tuple(np.concatenate(c) for c in zip(*found, strict=True))


def grow(counts: np.ndarray, leaf_size: int) -> Tree:
    """Cut the words at the letter that varies most until leaves have ``leaf_size`` words or can't be told apart."""
    leaves = iter(range(len(counts) + 1))

    def cut(rows: np.ndarray) -> Tree:
        spread = rows.var(axis=0) if len(rows) > leaf_size else np.zeros(1)
        if not spread.any():
            return Tree(leaf=next(leaves))
        letter = int(spread.argmax())
        own = rows[:, letter]
        most = min(int(np.median(own)), int(own.max()) - 1)
        return Tree(letter=letter, most=most, sides=[cut(rows[own <= most]), cut(rows[own > most])])

    return cut(counts)


def one_edit(shorter: list[str], longer: list[str]) -> np.ndarray:
    """Whether words side by side differ by one replaced or, if lengths differ, one inserted letter."""
    a, b = (np.array(w).view("<u4").reshape(len(w), -1) for w in (shorter, longer))
    if a.shape == b.shape:
        return (a != b).sum(1) == 1
    lead = np.minimum.accumulate(a == b[:, :-1], axis=1).sum(1)
    trail = np.minimum.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(1)
    return lead + trail >= a.shape[1]


def near_in_leaf(stored: list[str], looked_up: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all near pairs ``stored, looked up``; the words of each list have one length."""
    members, wanted = letter_counts(stored), letter_counts(looked_up)
    replaced = len(stored[0]) == len(looked_up[0])
    tree = grow(members, INNER_LEAF)
    leaves, (who, visited) = tree.store(members), tree.visit(wanted, int(replaced))
    by_leaf, by_visit = np.argsort(leaves, kind="stable"), np.argsort(visited, kind="stable")
    who, visited, leaves = who[by_visit], visited[by_visit], leaves[by_leaf]
    names, texts = np.array(stored), np.array(looked_up)
    exact = np.float32 if len(stored[0]) < 1000 else np.float64  # squares of counts have to fit
    found = []
    for leaf in np.unique(leaves):
        own = by_leaf[slice(*np.searchsorted(leaves, [leaf, leaf + 1]))]
        others = who[slice(*np.searchsorted(visited, [leaf, leaf + 1]))]
        a = members[own].astype(exact)
        for at in range(0, len(others), LOOKUPS_AT_ONCE):
            some = others[at:at + LOOKUPS_AT_ONCE]
            b = wanted[some].astype(exact)
            # One letter more and one less, or just one more: squared distance two or one.
            far = (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T
            i, j = np.nonzero(far == 1 + replaced)
            if len(i):
                i, j = own[i], some[j]
                fits = one_edit(texts[j], names[i])
                found.append((i[fits], j[fits]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(c) for c in zip(*found, strict=True))


def near_words(words: DataFrame, leaf_words: int = LEAF_WORDS, sample_words: int = SAMPLE_WORDS) -> DataFrame:
    """``word, near, near_n`` for all pairs of ``words`` (``word, n``) one edit apart, in both directions.

    Words consist of a-z and U+00C0 to U+00FF and are distinct.  The trees are
    fitted on about ``sample_words`` of them, or all if there are fewer.
    """
    spark = words.sparkSession
    ship_package(spark)
    total = words.count()
    # By hash, not by order: sorting would send as many words to the driver from every partition.
    chance = F.pmod(F.xxhash64("word"), F.lit(1 << 30)) < int((1 << 30) * sample_words / max(total, 1))
    sample = [r.word for r in words.select("word").filter(chance).collect()]
    leaf_size = max(SAMPLE_IN_LEAF, math.ceil(leaf_words * len(sample) / max(total, 1)))
    by_length: dict[int, list[str]] = {}
    for word in sample:
        by_length.setdefault(len(word), []).append(word)
    trees = spark.sparkContext.broadcast({n: grow(letter_counts(w), leaf_size) for n, w in by_length.items()})

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.utf8_length(batch.column("word")).to_numpy()
            for size in np.unique(sizes).tolist():
                rows = batch.take(pa.array(np.flatnonzero(sizes == size)))
                counts = letter_counts(rows.column("word").to_pylist())
                own, longer = (trees.value.get(n, Tree()) for n in (size, size + 1))
                where = [(size, np.arange(len(counts)), own.store(counts), True)]
                where += [(n, *tree.visit(counts, fewer), False) for n, tree, fewer in ((size, own, 1), (size + 1, longer, 0))]
                for length, who, leaf, stored in where:
                    yield pa.RecordBatch.from_arrays(
                        [*rows.take(pa.array(who)).columns, pa.array(np.full(len(who), length, np.int32)),
                         pa.array(leaf.astype(np.int32)), pa.array(np.full(len(who), stored))],
                        ["word", "n", "size", "leaf", "stored"])

    def compare(rows: pa.Table) -> pa.Table:
        members, lookups = rows.filter(rows["stored"]), rows.filter(pc.invert(rows["stored"]))
        size = rows["size"][0].as_py()
        out = [pa.table({"word": pa.array([], pa.string()), "near": pa.array([], pa.string()), "near_n": pa.array([], pa.int64())})]

        def pairs(words: pa.Table, others: pa.Table) -> pa.Table:
            return pa.table({"word": words["word"], "near": others["word"], "near_n": others["n"]})

        for length in (size, size - 1):
            wanted = lookups.filter(pc.equal(pc.utf8_length(lookups["word"]), length))
            if members.num_rows and wanted.num_rows:
                i, j = near_in_leaf(members["word"].to_pylist(), wanted["word"].to_pylist())
                stored, found = members.take(pa.array(i)), wanted.take(pa.array(j))
                out.append(pairs(found, stored))
                if length < size:  # longer words aren't looked up among shorter ones
                    out.append(pairs(stored, found))
        return pa.concat_tables(out)

    placed = words.select("word", "n").mapInArrow(place, "word string, n long, size int, leaf int, stored boolean")
    return placed.groupBy("size", "leaf").applyInArrow(compare, "word string, near string, near_n long")


def group_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each of ``words`` (``word, n``).

    A word's form is its most frequent near word, the first in code-point order
    on a tie, if that is at least ``times`` as frequent; following forms leads
    to the root.  Frequencies at least double at each step, so paths are short.
    """
    if times < 2:
        raise ValueError("times must be at least 2")
    words = cut_lineage(words)
    best = F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), "near"))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    formed = F.col("best.near_n") >= F.col("n") * times
    formed = cut_lineage(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(formed, F.col("best.near")).alias("form"),
        F.when(formed, F.col("best.near_n")).alias("form_n")))
    roots = formed.filter(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    while True:  # each round doubles the steps taken
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = cut_lineage(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if roots.filter("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return formed.join(roots.drop("moved"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def count_words(docs: DataFrame, slips: int = 97, least_letters: int = 5, least_times: int = 3, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """``word, n``: runs of letters of all texts with A-Z in lower case, and how often each occurs.

    One in about ``slips`` words of a document loses a letter, chosen by a hash of
    the document's id and the word, so that texts hold variants whose origin is
    known (0: none does).  Rows without an id lose none.  Null and empty texts
    have no words; repeated rows count each.
    """
    runs = F.regexp_extract_all(F.col(text_col).cast("string"), F.lit(LETTERS), F.lit(0))
    words = docs.select(F.col(id_col).cast("string").alias("id"), F.explode(runs).alias("run")).select(
        "id", F.translate("run", UPPER, LOWER).alias("word"))
    if slips:
        hashed = words.withColumn("h", F.crc32(F.concat("id", F.lit(":"), "word")))
        at = (F.col("h") % F.char_length("word")).cast("int")
        less = F.concat(F.substring("word", F.lit(1), at), F.substring("word", at + 2, F.char_length("word")))
        words = hashed.select(F.when(F.col("h") % slips == 0, less).otherwise(F.col("word")).alias("word"))
    return words.filter(F.char_length("word") >= least_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(
        F.col("n") >= least_times)


def run_spelling_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return group_variants(count_words(spark.read.parquet(f"{sf_dir}/documents.parquet")))
