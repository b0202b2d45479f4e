"""Align the tokens that two tokenizers cut the same texts into.

Both token sequences of a text cover the same bytes.  Where a token of each ends
at the same byte, the text is cut into groups; tokens of one group belong
together.  The texts of a batch are merged in lockstep: a state vector holds a
pointer into each sequence for every text, every step moves all of them on by
one token, and texts that are done leave it.  A long text takes several places
in the vector, one a stretch, so that steps stay few.

How often two token ids stand in one group, counted in documents, is a table
that grows with the corpus and stays distributed.  A document looks up its
commonest pairs in a broadcast part of fixed size and is joined to the table for
all others.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.text_workers import prepare_text_workers
from tessera.runtime import cut_lineage

#: Tokens of a text that one place of the state vector takes.
STRETCH = 256
#: At most so many pairs of ids are broadcast (17 bytes each); the rest are joined.
COMMON = 1 << 20
#: A pair of ids is one number: the first id, then so many bits for the second.
SECOND_BITS = 20
CHUNKS_KEPT = 500_000
TEXTS_AT_ONCE = 250
_LONE_SPACE = re.compile(r" (?<=\S )(?=\S)")  # begins with the space, which is quick to search for


def byte_level_tokens(pieces: list[str]) -> list[bytes]:
    """The bytes behind tokens in the byte-level alphabet, which shows unprintable bytes as letters from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    return [bytes(letters[c] for c in p) if all(c in letters for c in p) else p.encode() for p in pieces]


def piece_tokens(pieces: list[str]) -> list[bytes]:
    """The bytes behind pieces that write a space as U+2581 and single bytes as <0xHH>."""
    return [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace("▁", " ").encode() for p in pieces]


class Encoder:
    """Token ids of texts behind a space, null where the tokens don't give back the text.

    No token of either tokenizer goes on after a single space between two other
    characters, so texts are encoded chunk by chunk, and chunks seen before are
    remembered.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], tokens: list[bytes]) -> None:
        self.encode, self.tokens = encode, tokens
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.known: dict[str, bytes | None] = {}

    def learn(self, chunks: set[str]) -> None:
        new = [c for c in chunks if c not in self.known]
        tokens = self.tokens
        for chunk, ids in zip(new, self.encode(new) if new else [], strict=True):
            same = b"".join([tokens[i] for i in ids]) == b" " + chunk.encode()
            self.known[chunk] = array("i", ids).tobytes() if same else None

    def ids(self, chunks: list[str]) -> np.ndarray | None:
        parts = list(map(self.known.__getitem__, chunks))
        return None if None in parts else np.frombuffer(b"".join(parts), np.int32).astype(np.int64)


def load_encoders(folder: str) -> tuple[Encoder, Encoder]:
    """The byte-level tokenizer and the piece tokenizer of ``folder``; strings of special tokens are plain text to both."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on each core
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    return (
        Encoder(lambda texts: [e.ids for e in a.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)],
                byte_level_tokens([a.id_to_token(i) for i in range(a.get_vocab_size())])),
        Encoder(lambda texts: b.encode(texts, num_threads=1),  # it puts a space before each text itself
                piece_tokens([b.id_to_piece(i) for i in range(b.get_piece_size())])),
    )


def chunks_of(text: str) -> list[str]:
    """The text cut at every single space between two other characters."""
    chunks = text.split()
    return chunks if " ".join(chunks) == text else _LONE_SPACE.split(text)


@dataclass
class Groups:
    """Where groups end: the text, and how many tokens of both sequences (over all texts) come before the cut."""

    text: np.ndarray
    a: np.ndarray
    b: np.ndarray


def merge_in_lockstep(sizes_a: list[np.ndarray], sizes_b: list[np.ndarray], stretch: int = STRETCH) -> Groups:
    """Cut all texts at the bytes where a token of each sequence ends; ``sizes`` are bytes a token, text by text.

    The two sequences of a text have the same number of bytes, and tokens aren't empty.
    """
    count_a, count_b = (np.array([len(s) for s in sizes], np.int64) for sizes in (sizes_a, sizes_b))
    # Ends over all texts, one after the other: comparisons within a text stay right.
    end_a, end_b = (np.cumsum(np.concatenate([*sizes, [1]])) for sizes in (sizes_a, sizes_b))
    first_a = np.cumsum(count_a) - count_a
    # Each text is dealt in stretches of its a tokens; a stretch begins after the last byte of the one before.
    places = -(-count_a // stretch)
    text = np.repeat(np.arange(len(places)), places)
    within = np.arange(len(text)) - np.repeat(np.cumsum(places) - places, places)
    a = first_a[text] + within * stretch
    last = np.minimum(a + stretch, (first_a + count_a)[text])
    start = np.where(a > 0, end_a[a - 1], 0)
    b = np.searchsorted(end_b, start, side="right")
    cuts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    while len(a):
        ends_a, ends_b = end_a[a], end_b[b]
        both = ends_a == ends_b
        cuts.append((text[both], a[both] + 1, b[both] + 1))
        a, b = a + (ends_a <= ends_b), b + (ends_b <= ends_a)
        going = a < last
        text, a, b, last = text[going], a[going], b[going], last[going]
    if not cuts:
        return Groups(*[np.zeros(0, np.int64)] * 3)
    text, a, b = (np.concatenate(c) for c in zip(*cuts, strict=True))
    order = np.argsort(a)
    return Groups(text[order], a[order], b[order])


def linked_positions(from_a: np.ndarray, n_a: np.ndarray, from_b: np.ndarray, n_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of tokens that share a group, for groups given by their first positions and sizes."""
    links = n_a * n_b
    group = np.repeat(np.arange(len(links)), links)
    at = np.arange(len(group)) - np.repeat(np.cumsum(links) - links, links)
    i, j = np.divmod(at, n_b[group])
    return from_a[group] + i, from_b[group] + j


SCHEMA = """row long, id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string,
pairs array<long>, times array<long>"""


class Aligner:
    """Aligns batches of texts; lives in one task."""

    def __init__(self, folder: str) -> None:
        self.a, self.b = load_encoders(folder)
        n_a, n_b = len(self.a.tokens), len(self.b.tokens)
        # Ids as text, with what follows them: more of the same tokenizer, or the other one's (the next group's).
        self.written = [np.array([f"{i}{mark}" for mark in marks for i in range(n)], object) for n, marks in ((n_a, ",|"), (n_b, ",;"))]

    def align(self, texts: list[str | None]) -> tuple[list[tuple], list[np.ndarray], list[np.ndarray]]:
        """For each text its figures, its distinct pairs of ids and how often each occurs."""
        chunked = [chunks_of(t) if t else [] for t in texts]
        for encoder in (self.a, self.b):
            if len(encoder.known) > CHUNKS_KEPT:
                encoder.known.clear()
            encoder.learn({c for chunks in chunked for c in chunks})
        both = [(self.a.ids(c), self.b.ids(c)) if c else (None, None) for c in chunked]
        whole = [i for i, (x, y) in enumerate(both) if x is not None and y is not None]
        figures = [(0, 0, 0, 0, "")] * len(texts)
        pairs = [np.zeros(0, np.int64)] * len(texts)
        times = list(pairs)
        if not whole:
            return figures, pairs, times
        ids_a, ids_b = (np.concatenate([both[i][s] for i in whole]) for s in (0, 1))
        groups = merge_in_lockstep(*[[e.sizes[both[i][s]] for i in whole] for s, e in enumerate((self.a, self.b))])
        from_a, from_b = (np.concatenate([[0], end[:-1]]) for end in (groups.a, groups.b))
        n_a, n_b = groups.a - from_a, groups.b - from_b
        # The last token of a group is followed by another mark.
        last_a, last_b = np.zeros(len(ids_a), np.int64), np.zeros(len(ids_b), np.int64)
        last_a[groups.a - 1], last_b[groups.b - 1] = len(self.a.tokens), len(self.b.tokens)
        # Written order: a group's tokens of a, then those of b.
        place_a = np.arange(len(ids_a)) + np.repeat(from_b, n_a)
        place_b = np.arange(len(ids_b)) + np.repeat(groups.a, n_b)
        written = np.empty(len(ids_a) + len(ids_b), object)
        written[place_a], written[place_b] = self.written[0][ids_a + last_a], self.written[1][ids_b + last_b]
        bounds = np.searchsorted(groups.text, np.arange(len(whole) + 1))
        ends_a, ends_b = (np.concatenate([[0], end])[bounds] for end in (groups.a, groups.b))
        for n, i in enumerate(whole):
            own = slice(bounds[n], bounds[n + 1])
            text = "".join(written[ends_a[n] + ends_b[n]:ends_a[n + 1] + ends_b[n + 1]].tolist())[:-1]
            at_a, at_b = linked_positions(from_a[own], n_a[own], from_b[own], n_b[own])
            pairs[i], times[i] = np.unique(ids_a[at_a] << SECOND_BITS | ids_b[at_b], return_counts=True)
            figures[i] = (int(ends_a[n + 1] - ends_a[n]), int(ends_b[n + 1] - ends_b[n]), own.stop - own.start, len(at_a),
                          hashlib.sha256(text.encode()).hexdigest())
        return figures, pairs, times


def align_documents(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's tokens by both tokenizers of ``folder`` aligned; ``pairs`` has its distinct linked ids."""
    prepare_text_workers(docs.sparkSession)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(folder)
        for whole in batches:
            for at in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(at, TEXTS_AT_ONCE)
                figures, pairs, times = aligner.align(batch.column("text").to_pylist())
                offsets = pa.array(np.concatenate([[0], np.cumsum([len(p) for p in pairs])]).astype(np.int32))
                *counts, digests = zip(*figures, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row"), batch.column("id"), *[pa.array(c, pa.int64()) for c in counts], pa.array(digests, pa.string()),
                     *[pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(v))) for v in (pairs, times)]],
                    ["row", "id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"),
                       F.col(text_col).cast("string").alias("text"))
    return cut_lineage(rows.mapInArrow(align, SCHEMA))


def count_pairs(aligned: DataFrame) -> DataFrame:
    """``pair, n, best``: in how many documents two ids are linked, and whether that is the most for the first of them."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n"))
    first = Window.partitionBy(F.shiftright("pair", SECOND_BITS))  # at most one row for each id of the other tokenizer
    return cut_lineage(counts.withColumn("best", F.col("n") == F.max("n").over(first)))


def common_pairs(counts: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The commonest pairs, ``most`` at most, sorted, with their counts and whether they are best."""
    bands = counts.groupBy(F.floor(F.log2("n") * 8).alias("band")).count().collect()  # 8 bands a doubling
    least, total = None, 0
    for row in sorted(bands, reverse=True):
        total += row["count"]
        if total > most:
            break
        least = row["band"]
    if least is None:
        return np.full(1, -1), np.zeros(1, np.int64), np.zeros(1, bool)
    rows = counts.filter(F.floor(F.log2("n") * 8) >= least).toArrow()
    order = np.argsort(rows["pair"].to_numpy())
    return tuple(rows[c].to_numpy()[order] for c in ("pair", "n", "best"))


def alignment_figures(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text", common: int = COMMON) -> DataFrame:
    """``id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256`` for every row.

    A link is a pair of tokens, one of each tokenizer, in one group.  Its count
    is the number of rows in which the two ids are linked; ``n_best`` links have
    the highest count of their first id, and ``count_sum`` adds up all counts.
    Null and empty texts, and texts that a tokenizer doesn't keep byte for byte,
    have no tokens.  Repeated rows and rows without an id count as rows of their own.
    """
    aligned = align_documents(docs, folder, id_col, text_col)
    counts = count_pairs(aligned)
    shared = docs.sparkSession.sparkContext.broadcast(common_pairs(counts, common))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, best = shared.value
        for batch in batches:
            pairs, times = (batch.column(c).flatten().to_numpy() for c in ("pairs", "times"))
            sizes = np.diff(batch.column("pairs").offsets.to_numpy())
            owner = np.repeat(np.arange(batch.num_rows), sizes)
            at = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
            hit = known[at] == pairs
            sums = [np.zeros(batch.num_rows, np.int64) for _ in range(2)]
            np.add.at(sums[0], owner[hit], times[hit] * best[at[hit]])
            np.add.at(sums[1], owner[hit], times[hit] * n[at[hit]])
            offsets = np.concatenate([[0], np.cumsum(np.bincount(owner[~hit], minlength=batch.num_rows))]).astype(np.int32)
            rest = pa.StructArray.from_arrays([pa.array(pairs[~hit]), pa.array(times[~hit])], ["pair", "times"])
            yield pa.RecordBatch.from_arrays([batch.column("row"), *map(pa.array, sums), pa.ListArray.from_arrays(pa.array(offsets), rest)],
                                             ["row", "n_best", "count_sum", "rest"])

    looked_up = cut_lineage(aligned.select("row", "pairs", "times").mapInArrow(
        look_up, "row long, n_best long, count_sum long, rest array<struct<pair: long, times: long>>"))
    rest = looked_up.select("row", F.inline("rest")).join(counts, "pair").select(
        "row", (F.col("times") * F.col("best").cast("long")).alias("n_best"), (F.col("times") * F.col("n")).alias("count_sum"))
    sums = looked_up.drop("rest").unionByName(rest).groupBy("row").agg(*[F.sum(c).alias(c) for c in ("n_best", "count_sum")])
    return aligned.drop("pairs", "times").join(sums, "row").select(
        "id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def run_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Alignment figures of all documents, with the tokenizers in the folder that TOKENIZER_DIR names."""
    found = alignment_figures(spark.read.parquet(f"{sf_dir}/documents.parquet"), os.environ["TOKENIZER_DIR"])
    return found.withColumnRenamed("id", "doc_id")
