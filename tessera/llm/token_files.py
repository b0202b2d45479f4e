"""Binary token files with keyed access.

Documents are range-partitioned by id, encoded, and written as one pair of files
a partition: raw token ids, and an index.  The index is a minimal perfect hash
over the document ids: levels of bit arrays, where an id takes the first free
bit that no other id wants, and its rank among all set bits is its slot.  A slot
stores a fingerprint (unknown ids are refused) and the document's position, so a
lookup takes constant time and touches only that document's ids.

File layout, all little-endian.  ``.ids``: token ids of 2 or 4 bytes, document
after document.  ``.idx``: an NPZ archive with ``keys``, ``has_key``, ``ends``
(ids up to and including each document), ``levels``, ``bits``, ``fingerprints``,
``slots`` and ``width``.
"""

from __future__ import annotations

import io
import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.trie_bpe import default_vocabulary
from tessera.llm.word_chunks import ChunkCache
from tessera.runtime import cut_lineage, new_run_dir, ship_package, shuffle_partitions

MANIFEST = "shard int, path string, n_documents long, n_ids long"


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """A well-spread 64-bit hash of each key."""
    x = keys.astype(np.uint64) + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


@dataclass
class PerfectHash:
    """Maps n distinct integer keys to 0..n-1, and any other key to -1 but for one in 65,536."""

    levels: np.ndarray  # bits of each level
    bits: np.ndarray
    fingerprints: np.ndarray

    def __post_init__(self) -> None:
        self._ranks = np.cumsum(self.bits, dtype=np.int64)

    @classmethod
    def build(cls, keys: np.ndarray, space: float = 1.5) -> PerfectHash:
        left, levels, bits = keys, [], []
        while len(left):
            size = max(8, int(space * len(left)))
            at = (_mix(left, len(levels)) % np.uint64(size)).astype(np.int64)
            wanted = np.bincount(at, minlength=size)
            levels.append(size)
            bits.append(wanted == 1)
            left = left[wanted[at] > 1]
        made = cls(np.array(levels, np.int64), np.concatenate(bits) if bits else np.zeros(0, bool), np.zeros(0, np.uint16))
        made.fingerprints = np.zeros(len(keys), np.uint16)
        made.fingerprints[made._slots(keys)] = cls._fingerprint(keys)
        return made

    @staticmethod
    def _fingerprint(keys: np.ndarray) -> np.ndarray:
        return (_mix(keys, 1_000_003) >> np.uint64(48)).astype(np.uint16)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        found, base = np.full(len(keys), -1, np.int64), 0
        for level, size in enumerate(self.levels):
            todo = np.flatnonzero(found < 0)
            at = base + (_mix(keys[todo], level) % np.uint64(size)).astype(np.int64)
            hit = self.bits[at]
            found[todo[hit]] = self._ranks[at[hit]] - 1
            base += size
        return found

    def find(self, keys: np.ndarray) -> np.ndarray:
        slots = self._slots(keys)
        known = slots >= 0
        known[known] = self.fingerprints[slots[known]] == self._fingerprint(keys[known])
        return np.where(known, slots, -1)


class TokenFile:
    """One written shard, opened for keyed or whole reading."""

    def __init__(self, path: str) -> None:
        self._fs, self._path = fs.FileSystem.from_uri(path)
        with self._fs.open_input_file(f"{self._path}.idx") as f:
            index = dict(np.load(io.BytesIO(f.read())))
        self.keys, self.has_key, self.ends = index["keys"], index["has_key"], index["ends"]
        self._dtype = f"<u{int(index['width'])}"
        self._hash = PerfectHash(index["levels"], np.unpackbits(index["bits"])[:index["levels"].sum()].astype(bool),
                                 index["fingerprints"])
        self._position = index["slots"]
        self._ids = self._fs.open_input_file(f"{self._path}.ids")

    def positions(self, keys: np.ndarray) -> np.ndarray:
        """Position of the first document with each key, -1 where there is none."""
        slots = self._hash.find(keys)
        return np.where(slots >= 0, self._position[slots], -1) if len(self._position) else slots

    def start(self, position: int) -> int:
        return int(self.ends[position - 1]) if position else 0

    def ids(self, position: int) -> np.ndarray:
        """Token ids of one document."""
        width, first = int(self._dtype[-1]), self.start(position)
        self._ids.seek(first * width)
        return np.frombuffer(self._ids.read((int(self.ends[position]) - first) * width), self._dtype)

    def get(self, key: int) -> np.ndarray | None:
        position = int(self.positions(np.array([key], np.int64))[0])
        return None if position < 0 else self.ids(position)


@lru_cache(maxsize=2)
def _library_encoder(vocabulary_path: str, dtype: str) -> ChunkCache:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker a core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    opens = np.zeros(tokenizer.get_vocab_size(), bool)  # tokens that start with a space, as every chunk but a text's first
    opens[[i for token, i in tokenizer.get_vocab().items() if token[0] == "\u0120"]] = True

    def encode(chunks: list[str]) -> list[bytes]:
        out: list[bytes] = []
        for at in range(0, len(chunks), 256):
            some = chunks[at:at + 256]
            ids = np.array(tokenizer.encode("".join(some), add_special_tokens=False).ids, dtype)
            starts = np.flatnonzero(opens[ids])
            if len(starts) == len(some) and all(c[0] == " " for c in some):
                cuts = [*(starts * ids.itemsize).tolist(), ids.nbytes]
                joined = ids.tobytes()
                out += [joined[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]
            else:
                encoded = tokenizer.encode_batch_fast(some, add_special_tokens=False)
                out += [np.array(e.ids, dtype).tobytes() for e in encoded]
        return out

    return ChunkCache(encode)


def write_token_files(docs: DataFrame, folder: str, vocabulary_path: str, end_id: int, width: int = 2,
                      id_col: str = "doc_id", text_col: str = "text", n_files: int | None = None) -> DataFrame:
    """Write all documents in ascending id order; returns the manifest, one row a shard.

    ``folder`` is a shared folder or store that pyarrow can open, ``width`` the
    bytes of an id (2 fits vocabularies up to 65,536).  Null and empty texts hold
    the end id alone.  Documents without an id come first and have no key.
    Where an id repeats, all its documents are kept, and the key finds the first.
    Retried tasks write files of their own name, so only finished ones are listed.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = folder if "://" in folder else "file://" + folder.removeprefix("file:")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dtype = f"<u{width}"
        encoder, end = _library_encoder(vocabulary_path, dtype), np.array([end_id], dtype).tobytes()
        shard = TaskContext.get().partitionId()
        uri = f"{folder}/shard-{shard:06d}-{uuid.uuid4().hex}"
        store, path = fs.FileSystem.from_uri(uri)
        keys, lengths, out = [], [], None
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                if out is None:
                    store.create_dir(path.rsplit("/", 1)[0], recursive=True)
                    out = store.open_output_stream(f"{path}.ids")
                for ids in encoder.encode(part.column(1).to_pylist()):
                    out.write(ids)
                    out.write(end)
                    lengths.append(len(ids) // width + 1)
                keys.append(part.column(0))
        if out is None:
            return
        out.close()
        column = pa.chunked_array(keys).combine_chunks()
        has_key = column.is_valid().to_numpy(zero_copy_only=False)
        values = column.fill_null(0).to_numpy().astype(np.int64)
        distinct, first = np.unique(values[has_key], return_index=True)
        index = PerfectHash.build(distinct)
        slots = np.zeros(len(distinct), np.int64)
        slots[index.find(distinct)] = np.flatnonzero(has_key)[first]
        ends = np.cumsum(lengths, dtype=np.int64)
        packed = io.BytesIO()
        np.savez(packed, keys=values, has_key=has_key, ends=ends, levels=index.levels, bits=np.packbits(index.bits),
                 fingerprints=index.fingerprints, slots=slots, width=np.int64(width))
        with store.open_output_stream(f"{path}.idx") as f:
            f.write(packed.getvalue())
        yield pa.RecordBatch.from_pydict(
            {"shard": pa.array([shard], pa.int32()), "path": [uri], "n_documents": [len(ends)], "n_ids": [int(ends[-1])]})

    rows = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).cast("string").alias("_text"))
    ordered = rows.repartitionByRange(n_files or shuffle_partitions(spark), "_id", F.xxhash64("_text"))
    return cut_lineage(ordered.sortWithinPartitions("_id", F.xxhash64("_text")).mapInArrow(write, MANIFEST))


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Every document of the files: ``doc_id``, ``start`` (ids before it in all shards) and ``token_ids``.

    ``token_ids`` are little-endian unsigned 32-bit integers, end id included.
    Each document is fetched through the index by its key.
    """
    ship_package(manifest.sparkSession)
    before = F.sum("n_ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))  # a row a file
    files = manifest.withColumn("base", F.coalesce(before, F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                file = TokenFile(row["path"])
                place = np.arange(len(file.keys))
                repeats = place - np.searchsorted(file.keys[file.has_key], file.keys) - (~file.has_key).sum()
                place = np.where(file.has_key, file.positions(file.keys) + repeats, place)
                for at in range(0, len(place), 512):
                    some = place[at:at + 512].tolist()
                    yield pa.RecordBatch.from_arrays([
                        pa.array([int(file.keys[i]) if file.has_key[i] else None for i in some], pa.int64()),
                        pa.array([row["base"] + file.start(i) for i in some], pa.int64()),
                        pa.array([file.ids(i).astype("<u4").tobytes() for i in some], pa.binary()),
                    ], names=["doc_id", "start", "token_ids"])

    n = shuffle_partitions(manifest.sparkSession)
    return files.select("path", "base").repartition(n, "path").mapInArrow(
        read, "doc_id long, start long, token_ids binary")


def token_file_digests(docs: DataFrame, folder: str, vocabulary_path: str, end_id: int = 2) -> DataFrame:
    """Write the documents to token files, read them back, and digest what the files hold."""
    return read_token_files(write_token_files(docs, folder, vocabulary_path, end_id)).select(
        "doc_id", "start", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"))


def run_token_file_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents through token files and back."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return token_file_digests(docs, new_run_dir(spark, "token-files"), default_vocabulary())
