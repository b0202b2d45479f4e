"""Toxicity scores from compression distance.

Two zstandard dictionaries are trained, one on what toxic texts repeat and one
on ordinary vocabulary.  A text is cut into windows: every word, and the beginning of
every word, which catches stems whose endings vary.  Each window is compressed
with both dictionaries.  It is a hit when the toxic dictionary alone makes it
short, by two calibrated thresholds; a logistic curve over the number and share
of hits is the score.

Zstandard spends a few bytes on every match, as much as a short word.  Windows
are therefore written in a wide alphabet (four bytes a character), so lengths
count matched characters and not frame overhead.

The model is fitted on at most ``max_toxic`` and ``max_ordinary`` labelled
documents, chosen by hash; every document is scored over its whole text.
"""

from __future__ import annotations

import itertools
import math
import pickle
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text_workers import prepare_text_workers

WORD = re.compile(r"[^\W\d_]+")
WINDOW_CACHE = 1_000_000
LONGEST_WINDOW = 64
BEGINNING = 5


def _wide(text: str) -> bytes:
    """Four bytes a character, scrambled so that neighbours share no byte patterns."""
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
    return (codes * np.uint32(2654435761) ^ np.uint32(0x5BD1E995)).astype("<u4").tobytes()


@dataclass
class ToxicityModel:
    """Two dictionaries, the lengths that make a window a hit, and a logistic curve over ``features``.

    A hit is at most ``longest`` bytes under the toxic dictionary and at least
    ``gain`` bytes shorter than under the ordinary one.
    """

    toxic_dictionary: bytes
    ordinary_dictionary: bytes
    longest: int = 17
    gain: int = 12
    curve: tuple[float, ...] = (-5.0, 0.0, 0.0, 0.0, 0.0)

    def __post_init__(self) -> None:
        self._lengths: dict[str, tuple[int, int]] = {}
        self._compressors = None

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if not k.startswith("_")}

    def __setstate__(self, state) -> None:
        self.__dict__.update(state)
        self.__post_init__()

    def lengths(self, word: str) -> tuple[int, int]:
        """Length under the toxic dictionary and gain over the ordinary one, for the word's best window."""
        known = self._lengths.get(word)
        if known is not None:
            return known
        if self._compressors is None:
            self._compressors = [_compressor(d) for d in (self.ordinary_dictionary, self.toxic_dictionary)]
        ordinary, toxic = self._compressors
        windows = [_wide(" " + word[at:at + LONGEST_WINDOW]) for at in range(0, len(word), LONGEST_WINDOW)]
        found = min(((n := len(toxic(w))), n - len(ordinary(w))) for w in windows)
        if len(self._lengths) >= WINDOW_CACHE:
            self._lengths.clear()
        self._lengths[word] = found[0], -found[1]
        return self._lengths[word]

    def forget(self) -> None:
        """Drop remembered lengths: Python workers outlive their tasks, and so would these."""
        self._lengths.clear()

    def windows(self, text: str | None) -> tuple[int, np.ndarray]:
        """How many words there are, and the lengths of whole words (kind 0) and their beginnings (kind 1)."""
        words = WORD.findall((text or "").lower())
        found = [(0, *self.lengths(w)) for w in words]
        found += [(1, *self.lengths(w[:BEGINNING])) for w in words if len(w) > BEGINNING]
        return len(words), np.array(found, dtype=np.int16).reshape(-1, 3)

    def features(self, n_words: int, windows: np.ndarray) -> list[float]:
        """A constant, then the log number of hits and their log share, for each kind of window."""
        kind, length, gain = windows.T
        hits = np.bincount(kind[(length <= self.longest) & (gain >= self.gain)], minlength=2)
        return [1.0] + [f for h in hits for f in (math.log1p(h), math.log((h + 0.1) / (n_words + 20)))]

    def score(self, text: str | None) -> float:
        z = sum(a * b for a, b in zip(self.curve, self.features(*self.windows(text)), strict=True))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))


def _compressor(dictionary: bytes):
    parameters = zstandard.ZstdCompressionParameters(
        window_log=15, hash_log=14, chain_log=14, search_log=4, min_match=5, target_length=64,
        strategy=zstandard.STRATEGY_LAZY, write_content_size=0, write_dict_id=0)
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(dict_data=content, compression_params=parameters).compress


def _pieces(text: str) -> set[str]:
    """Words and word beginnings of four characters or more."""
    return {w[:k] for w in set(WORD.findall(text.lower())) for k in {*range(4, min(len(w), 9)), len(w)}}


def train_dictionaries(toxic: list[str], ordinary: list[str], size: int = 4096) -> tuple[bytes, bytes]:
    """Raw-content dictionaries, the strongest entries last, where zstandard reaches them cheapest.

    The toxic one holds pieces found in clearly more toxic texts than their rate
    in ordinary texts explains; the ordinary one holds the vocabulary both share.
    """
    t, o = Counter(), Counter()
    for texts, counts in ((toxic, t), (ordinary, o)):
        for text in texts:
            counts.update(_pieces(text))

    def expected(piece: str) -> float:
        return (o[piece] + 0.5) * len(toxic) / (len(ordinary) + 1)

    excess = {p: (n - expected(p)) / math.sqrt(expected(p) + 0.25) for p, n in t.items()}
    marked = sorted((p for p, z in excess.items() if z >= 5 and t[p] >= 3 * expected(p)), key=lambda p: (-excess[p], p))
    common = sorted((p for p in o if excess.get(p, 0) < 3), key=lambda p: (-o[p] * len(p), p))

    def pack(pieces: list[str]) -> bytes:
        kept, used, text = [], 0, ""
        for p in pieces:
            if f" {p}" in text:
                continue
            used += len(p) + 1
            if used > size:
                break
            kept.append(f" {p}")
            text += f" {p}"
        return _wide("".join(reversed(kept)) or " " * 8)

    return pack(marked), pack(common)


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.3, steps: int = 50) -> tuple[np.ndarray, float]:
    """Newton's method for a logistic curve with a small ridge; the curve and its log loss."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    p = np.clip(1 / (1 + np.exp(-np.clip(x @ w, -30, 30))), 1e-9, 1 - 1e-9)
    return w, float(-(y * np.log(p) + (1 - y) * np.log(1 - p)).sum())


def fit(toxic: list[str], ordinary: list[str], odds: float | None = None) -> ToxicityModel:
    """Dictionaries from all texts; thresholds and curve from lengths that each half gets from the other's dictionaries.

    ``odds`` of toxic to ordinary texts in the whole corpus correct the curve
    where the given texts mix the classes otherwise.
    """
    if min(len(toxic), len(ordinary)) < 4:
        return ToxicityModel(_wide(" " * 8), _wide(" " * 8))
    crossed = []
    for learn, apply in ((0, 1), (1, 0)):
        model = ToxicityModel(*train_dictionaries(toxic[learn::2], ordinary[learn::2]))
        crossed += [(model.windows(t), y) for y, side in ((1.0, toxic), (0.0, ordinary)) for t in side[apply::2]]
        model.forget()
    y = np.array([label for _, label in crossed])
    model = ToxicityModel(*train_dictionaries(toxic, ordinary))
    best = math.inf
    for longest, gain in itertools.product(range(15, 21), range(4, 19, 2)):
        trial = ToxicityModel(b"", b"", longest, gain)
        curve, loss = _logistic(np.array([trial.features(*w) for w, _ in crossed]), y)
        if loss < best:
            best, model.longest, model.gain, model.curve = loss, longest, gain, tuple(map(float, curve))
    shift = math.log(odds * len(ordinary) / len(toxic)) if odds else 0.0
    model.curve = (model.curve[0] + shift, *model.curve[1:])
    return model


def fit_on_labels(docs: DataFrame, labels: DataFrame, max_toxic: int = 1500, max_ordinary: int = 4000,
                  id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Fit on a bounded sample of labelled documents (lowest hashes first); class odds come from all labels.

    The sample is gathered and fitted in one task; only the model reaches the driver.
    """
    prepare_text_workers(docs.sparkSession)
    known = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_toxic")).dropna()
    counts = {r["_toxic"]: r["count"] for r in known.groupBy("_toxic").count().collect()}
    odds = counts[1] / counts[0] if counts.get(1) and counts.get(0) else None
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("_text")).dropna()
    chosen = [known.filter(F.col("_toxic") == value).orderBy(F.xxhash64("_id")).limit(most)
              for value, most in ((1, max_toxic), (0, max_ordinary))]
    sample = rows.join(F.broadcast(chosen[0].union(chosen[1]).distinct()), "_id").select("_id", "_toxic", "_text")

    def fit_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts: dict[int, list[str]] = {1: [], 0: []}
        for _, toxic, text in sorted(row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True)):
            texts[toxic].append(text)
        yield pa.RecordBatch.from_pydict({"model": [pickle.dumps(fit(texts[1], texts[0], odds))]})

    fitted = sample.repartition(1).mapInArrow(fit_sample, "model binary").collect()
    return pickle.loads(fitted[0]["model"]) if fitted else fit([], [])


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text",
                   score_col: str = "score") -> DataFrame:
    """``docs`` with a score from 0 to 1 for every row, higher meaning more likely toxic.

    Null and empty texts are scored as texts without words.  Extra columns pass
    through; a column already named ``score_col`` is replaced.
    """
    prepare_text_workers(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # two dictionaries of a few KB

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shared.value.score(t) for t in texts], dtype="float64")
        shared.value.forget()

    return docs.withColumn(score_col, scores.asNondeterministic()(F.col(text_col)))  # so that filters don't run it again


def held_out(id_col: str = "doc_id"):
    """The fifth of the documents whose labels are never learned from."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def run_toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fifth."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").filter(~held_out())
    scored = score_toxicity(docs, fit_on_labels(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
