"""Byte-pair encoding and decoding through a trie of distinct words.

In byte-pair encoding a sequence of tokens is the encoding of a word exactly if
each two neighbours stay as they are when their joined bytes are encoded alone.
So the last token of a prefix follows from the last tokens of shorter prefixes.
Distinct words are visited in sorted order, which walks their trie depth-first:
the stack holds the state of every prefix on the path, and words that share a
prefix share its states.

The vocabulary file is that of a byte-level tokenizer of the ``tokenizers``
library, whose results this reproduces id by id (special tokens in a text
included, none added).
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text_workers import prepare_text_workers
from tessera.llm.word_chunks import ChunkCache

#: How byte-level tokenizers cut a text into words before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

_NEVER = 1 << 60


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class TrieEncoder:
    """Encodes words and whole texts; keeps what it learns about token pairs and chunks."""

    def __init__(self, vocabulary_path: str) -> None:
        with open(vocabulary_path, encoding="utf-8") as f:
            spec = json.load(f)
        letters = _byte_letters()
        def as_bytes(token: str) -> bytes:
            return bytes(letters[c] for c in token)

        self.ids = {as_bytes(token): i for token, i in spec["model"]["vocab"].items()
                    if all(c in letters for c in token)}
        pairs = [tuple(m.split(" ") if isinstance(m, str) else m) for m in spec["model"]["merges"]]
        self.rank = {(as_bytes(a), as_bytes(b)): i for i, (a, b) in enumerate(pairs)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        for content in self.special:
            self.ids.pop(content.encode(), None)
        self.longest = max(map(len, self.ids))
        self.pieces = [b""] * (1 + max([*self.ids.values(), *self.special.values()]))
        for piece, i in self.ids.items():
            self.pieces[i] = piece
        for content, i in self.special.items():
            self.pieces[i] = content.encode()
        self._special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self._split = lru_cache(maxsize=None)(self._last_merge)  # at most one entry a token, as for the edges
        self._right_edge = lru_cache(maxsize=None)(lambda token: self._edge(token, True))
        self._left_edge = lru_cache(maxsize=None)(lambda token: self._edge(token, False))
        self._stays = lru_cache(maxsize=300_000)(self._check_pair)
        self._chunks = ChunkCache(self._encode_chunks, size=600_000)

    def _edge(self, token: bytes, right: bool) -> list[tuple[int, bytes]]:
        """Pieces at a token's right or left end while it forms, each with the rank of the merge that absorbs it."""
        pieces, absorbed = [], _NEVER
        while True:
            pieces.append((absorbed, token))
            if len(token) == 1:
                return pieces[::-1]
            absorbed, cut = self._split(token)
            token = token[cut:] if right else token[:cut]

    def _last_merge(self, token: bytes) -> tuple[int, int]:
        """Rank of the merge that makes a token, and where it cuts the token."""
        return min((self.rank.get((token[:i], token[i:]), _NEVER), i) for i in range(1, len(token)))

    def _check_pair(self, left: bytes, right: bytes) -> bool:
        """Whether no merge across the border of two tokens comes before the merges that form them."""
        ends, starts = self._right_edge(left), self._left_edge(right)
        i = j = 0
        while True:
            (left_next, a), (right_next, b) = ends[i], starts[j]
            across = self.rank.get((a, b), _NEVER)
            if across < left_next and across <= right_next:
                return False
            if left_next == right_next == _NEVER:
                return True
            if left_next <= right_next:
                i += 1
            else:
                j += 1

    def encode_words(self, words: list[bytes]) -> dict[bytes, list[int]]:
        """Ids of each word; ``words`` may come in any order."""
        found: dict[bytes, list[int]] = {}
        last: list[bytes] = [b""]  # last[i]: last token of the current word's first i bytes
        before = b""
        for word in sorted(set(words)):
            shared = len(os.path.commonprefix((before, word)))
            del last[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                for start in range(max(0, end - self.longest), end):
                    token = word[start:end]
                    if token in self.ids and (start == 0 or self._stays(last[start], token)):
                        last.append(token)
                        break
            ids, end = [], len(word)
            while end:
                ids.append(self.ids[last[end]])
                end -= len(last[end])
            found[word] = ids[::-1]
            before = word
        return found

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        cut = []
        for chunk in chunks:
            words: list[bytes | int] = []
            for part in self._special.split(chunk) if self._special else [chunk]:
                if part in self.special:
                    words.append(self.special[part])
                else:
                    words += [w.encode() for w in WORDS.findall(part)]
            cut.append(words)
        known = self.encode_words([w for words in cut for w in words if isinstance(w, bytes)])
        return [np.array([i for w in words for i in (known[w] if isinstance(w, bytes) else [w])], "<u4").tobytes()
                for words in cut]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        return self._chunks.encode(texts)

    def forget(self) -> None:
        """Drop remembered chunks and pairs: Python workers outlive their tasks, and so would these."""
        self._chunks.clear()
        self._stays.cache_clear()

    def decode(self, ids: bytes) -> str:
        pieces = self.pieces
        return b"".join([pieces[i] for i in np.frombuffer(ids, "<u4").tolist()]).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def encoder(vocabulary_path: str) -> TrieEncoder:
    """One encoder a Python worker and vocabulary."""
    return TrieEncoder(vocabulary_path)


def encode_decode(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row its id, ``token_ids`` (little-endian unsigned 32-bit integers) and the ``decoded`` text.

    Null and empty texts have no tokens and decode to an empty text.  Repeated
    rows are encoded each; other columns are not returned.  ``vocabulary_path``
    must be readable on every executor.
    """
    prepare_text_workers(docs.sparkSession)
    id_type = docs.schema[id_col].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = encoder(vocabulary_path)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                ids = trie.encode(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(ids, pa.binary()), pa.array([trie.decode(i) for i in ids], pa.string())],
                    names=[id_col, "token_ids", "decoded"])
        trie.forget()

    return docs.select(id_col, F.col(text_col).cast("string").alias("_text")).mapInArrow(
        encode, f"`{id_col}` {id_type}, token_ids binary, decoded string")


def token_digests(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Token count and digests of ids and decoded text for every document."""
    return encode_decode(docs, vocabulary_path).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def run_token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document, decode it again, and return digests of both."""
    return token_digests(spark.read.parquet(f"{sf_dir}/documents.parquet"), default_vocabulary())
