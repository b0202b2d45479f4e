"""Text quality from the perplexity of a Kneser-Ney language model.

The model is an interpolated modified Kneser-Ney model over characters as they
are, in any script, counted on all trusted text.  A word that repeats the one
before it ends in a mark, so stuttering is as improbable as stray symbols.

The table of n-grams grows with the text and stays distributed.  It holds every
n-gram of the texts to be scored, also those that trusted text lacks, so each has
its probability there.  A text is scored by its distinct n-grams: the commonest
ones of all texts are looked up in a broadcast part of the table, the others are
joined to the whole table.

A document is kept when its perplexity stays below a high quantile of the
trusted texts in its language.  A model knows the texts it was counted on better
than others just as good, so each half of the trusted texts is scored by the
counts of the other half, and all other texts by the counts of both.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text_workers import by_size, prepare_text_workers
from tessera.runtime import cut_lineage, new_run_dir
from tessera.sources.store import write_table

ORDER = 5
REPEAT_MARK = "\x01"
#: At most so many n-grams are broadcast (20 bytes each); the rest are joined.
COMMON = 1 << 20
KEY_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def marked_text(text: str | None) -> str:
    """Words joined by one space, with marks on repeated ones; NUL, which NumPy strings can't end in, is replaced."""
    words = (text or "").replace("\0", "\ufffd").split()
    return " ".join([*words[:1], *(b + REPEAT_MARK if a == b else b for a, b in zip(words, words[1:], strict=False))])


def ngram_keys(codes: np.ndarray) -> np.ndarray:
    """A 64-bit key for each stretch of ``ORDER`` code points."""
    last = len(codes) - ORDER + 1
    keys = codes[:last].astype(np.uint64)
    for i in range(1, ORDER):
        keys *= KEY_FACTOR
        keys += codes[i:last + i]
    return keys


class Ngrams(NamedTuple):
    """N-grams of some texts, one a character: ``distinct[index]`` are their keys, text after text."""

    sizes: np.ndarray
    distinct: np.ndarray
    index: np.ndarray
    windows: np.ndarray
    at: np.ndarray

    def strings(self, which: np.ndarray) -> pa.Array:
        """The chosen distinct n-grams as text."""
        codes = np.ascontiguousarray(self.windows[self.at[which]])
        return pa.array(codes.view(f"<U{ORDER}").ravel(), pa.string())


def ngrams(texts: list[str | None]) -> Ngrams:
    marked = [marked_text(t) for t in texts]
    sizes = np.array([len(t) for t in marked], np.int64)
    before = " " * (ORDER - 1)
    codes = np.frombuffer("".join(before + t for t in [*marked, " "]).encode("utf-32-le"), "<u4")
    inside = np.ones(len(codes) - ORDER + 1, bool)
    inside[-1] = False  # the text added above, so that there is always an n-gram
    ends = np.cumsum(sizes + ORDER - 1)
    for i in range(1, ORDER):  # no n-gram reaches into the next text
        inside[ends - i] = False
    starts = np.flatnonzero(inside)
    coded = pa.array(ngram_keys(codes)[starts]).dictionary_encode()
    index, distinct = coded.indices.to_numpy(), coded.dictionary.to_numpy()
    at = np.zeros(len(distinct), np.int64)
    at[index] = starts
    return Ngrams(sizes, distinct, index, np.lib.stride_tricks.sliding_window_view(codes, ORDER), at)


def count_ngrams(texts: DataFrame) -> DataFrame:
    """``text, half`` to ``gram, n, first, second``: how often each n-gram occurs in all texts, and in each trusted half.

    ``half`` is 1 or 2 for trusted texts, 0 for others.
    """
    prepare_text_workers(texts.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches):
            found = ngrams(batch.column(0).to_pylist())
            half = np.repeat(batch.column(1).to_numpy(), found.sizes)
            counts = [np.bincount(i, minlength=len(found.distinct)).astype(np.int64)
                      for i in (found.index, found.index[half == 1], found.index[half == 2])]
            yield pa.RecordBatch.from_arrays(
                [found.strings(np.arange(len(found.distinct))), *map(pa.array, counts)], ["gram", "n", "first", "second"])

    counted = texts.select("text", "half").mapInArrow(count, "gram string, n long, first long, second long")
    return counted.groupBy("gram").agg(*[F.sum(c).alias(c) for c in ("n", "first", "second")])


def _written(table: DataFrame) -> DataFrame:
    """The table as Parquet files in the session's shared folder, which take far less room than a checkpoint."""
    return write_table(table, new_run_dir(table.sparkSession, "kneser_ney"))


def discounts(n1: int, n2: int, n3: int, n4: int) -> list[float]:
    """What is taken off n-grams seen 0, 1, 2, and 3 or more times, from how many are seen 1 to 4 times."""
    n1, n2, n3, n4 = (max(1, n) for n in (n1, n2, n3, n4))
    y = n1 / (n1 + 2 * n2)
    off = np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0, [0, 0.9, 1.8, 2.7])
    return [float(x) for x in off]


def log_probabilities(counts: DataFrame) -> DataFrame:
    """``gram, n, first, second`` to ``gram, n, logp``: natural logs of p(last character | those before) by three models.

    Model 0 is counted on all trusted text, model 1 without the first half,
    model 2 without the second; with nothing in one half, all three are the
    same.  Characters that a model's text lacks share the place of one more
    character.
    """
    counts = _written(counts)
    models = range(3)
    first, second = counts.agg(F.sum("first"), F.sum("second")).first()
    both = F.col("first") + F.col("second")
    seen = (both, F.col("second"), F.col("first")) if first and second else (both, both, both)
    levels = [counts.select("gram", "n", *[seen[m].alias(f"seen{m}") for m in models])]
    for size in range(ORDER - 1, 0, -1):  # lower orders count in how many contexts an n-gram occurs
        levels.append(_written(levels[-1].groupBy(F.right("gram", F.lit(size)).alias("gram")).agg(
            *[F.count_if(F.col(f"seen{m}") > 0).alias(f"seen{m}") for m in models])))
    known = levels[-1].agg(*[F.count_if(F.col(f"seen{m}") > 0) for m in models]).first()
    lower = None
    for size, level in enumerate(reversed(levels), 1):
        few = level.agg(*[F.count_if(F.col(f"seen{m}") == i) for m in models for i in (1, 2, 3, 4)]).first()
        off = [F.get(F.array(*map(F.lit, discounts(*few[4 * m:4 * m + 4]))), F.least(f"seen{m}", F.lit(3)).cast("int")) for m in models]
        parts = level.withColumn("context", F.left("gram", F.lit(size - 1)))
        contexts = parts.groupBy("context").agg(
            *[F.sum(f"seen{m}").alias(f"total{m}") for m in models], *[F.sum(off[m]).alias(f"spared{m}") for m in models])
        rows = parts.join(contexts, "context").withColumn("shorter", F.right("gram", F.lit(size - 1)))
        if lower is None:
            rows = rows.withColumns({f"lower{m}": F.lit(1 / (known[m] + 1)) for m in models})
        else:
            rows = rows.join(lower.select(F.col("gram").alias("shorter"), *[F.col(f"p{m}").alias(f"lower{m}") for m in models]), "shorter")
        p = []
        for m in models:
            times = F.greatest(f"total{m}", F.lit(1))
            spared = F.when(F.col(f"total{m}") > 0, F.greatest(F.col(f"spared{m}") / times, F.lit(1e-9))).otherwise(1.0)
            p.append((F.col(f"seen{m}") - off[m]) / times + spared * F.col(f"lower{m}"))
        lower = rows.select("gram", *(["n"] if size == ORDER else []), *[p[m].alias(f"p{m}") for m in models])
    return lower.select("gram", "n", F.array(*[F.log(f"p{m}") for m in models]).alias("logp"))


def common_part(table: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys of the commonest n-grams, ``most`` at most, and a row of log probabilities for each model."""
    band = F.floor(F.log2("n") * 8)
    least, total = None, 0
    for row in sorted(table.groupBy(band.alias("band")).count().collect(), reverse=True):  # 8 bands a doubling
        total += row["count"]
        if total > most:
            break
        least = row["band"]
    if least is None:
        return np.zeros(1, np.uint64), np.zeros((3, 1), np.float32)
    rows = table.filter(band >= least).select("gram", *[F.col("logp")[m].cast("float").alias(f"p{m}") for m in range(3)]).toArrow()
    codes = np.frombuffer("".join(rows["gram"].to_pylist()).encode("utf-32-le"), "<u4")
    keys = ngram_keys(codes)[::ORDER]
    order = np.argsort(keys)
    return keys[order], np.stack([rows[f"p{m}"].to_numpy()[order] for m in range(3)])


def with_perplexity(texts: DataFrame, table: DataFrame, common: int = COMMON) -> DataFrame:
    """``key, lang, half, text`` to ``key, lang, half, perplexity``; null where a text has no words.

    ``table`` has to hold all n-grams of the texts.
    """
    prepare_text_workers(texts.sparkSession)
    shared = texts.sparkSession.sparkContext.broadcast(common_part(table, common))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, logp = shared.value
        for batch in by_size(batches):
            found = ngrams(batch.column("text").to_pylist())
            place = np.minimum(np.searchsorted(keys, found.distinct), len(keys) - 1)
            hit = keys[place] == found.distinct
            owner = np.repeat(np.arange(len(found.sizes)), found.sizes)
            model = np.repeat(batch.column("half").to_numpy(), found.sizes)
            total = np.bincount(owner, np.where(hit, logp[:, place], 0.0)[model, found.index], minlength=len(found.sizes))
            other = ~hit[found.index]
            pairs, times = np.unique(owner[other] * len(hit) + found.index[other], return_counts=True)
            of, which = np.divmod(pairs, max(1, len(hit)))
            offsets = np.searchsorted(of, np.arange(len(found.sizes) + 1)).astype(np.int32)
            rest = pa.StructArray.from_arrays([found.strings(which), pa.array(times.astype(np.int64))], ["gram", "times"])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(found.sizes), pa.array(total), pa.ListArray.from_arrays(pa.array(offsets), rest)],
                [*batch.schema.names[:-1], "size", "total", "rest"])

    rows = texts.select(F.monotonically_increasing_id().alias("row"), "key", "lang", "half", "text")
    scored = _written(rows.mapInArrow(
        score, "row long, key long, lang string, half int, size long, total double, "
        "rest array<struct<gram: string, times: long>>"))
    rest = scored.select("row", "half", F.inline("rest")).join(table.select("gram", "logp"), "gram").groupBy("row").agg(
        F.sum(F.col("times") * F.col("logp")[F.col("half")]).alias("more"))
    mean = (F.col("total") + F.coalesce("more", F.lit(0.0))) / F.col("size")
    return scored.join(rest, "row", "left").select(
        "key", "lang", "half", F.when(F.col("size") > 0, F.exp(-mean)).alias("perplexity"))


def in_halves(texts: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """``texts`` with ``half``: 1 or 2 for those whose ``_id`` is trusted, else 0.

    The ids are broadcast, a few bytes for each text that someone has judged.
    A shuffle would write all texts to disk every time they are read.
    """
    ids = _written(trusted_ids.dropna().distinct()).withColumn("trusted", F.lit(True))
    half = F.when(F.col("trusted"), F.pmod(F.xxhash64("text"), F.lit(2)) + 1).otherwise(0).cast("int")
    return texts.join(F.broadcast(ids), "_id", "left").withColumn("half", half)


def quality(docs: DataFrame, trusted_ids: DataFrame, quantile: float = 0.995, margin: float = 1.05,
            id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``docs`` with ``perplexity``, ``threshold`` and ``keep`` for every row.

    The threshold is ``margin`` times the given quantile of the trusted texts'
    perplexities in a row's language; languages without trusted texts (null
    too) use that of all trusted texts.  Texts without words are not kept.
    Without any trusted text there is no threshold and all texts with words stay.
    Columns that already have one of the three names are replaced.
    """
    key = F.xxhash64(F.col(id_col), F.lit(0), F.col(text_col))  # of id and text, so that copies of a text spread
    texts = in_halves(docs.select(F.col(id_col).alias("_id"), key.alias("key"), F.col(lang_col).cast("string").alias("lang"),
                                  F.col(text_col).cast("string").alias("text")), trusted_ids.select(F.col(id_col).alias("_id")))
    table = _written(log_probabilities(count_ngrams(texts)))
    scored = _written(with_perplexity(texts, table))
    known = scored.filter("half > 0")
    limit: Column = F.percentile_approx("perplexity", quantile, 10_000) * margin
    overall = known.agg(limit.alias("limit")).first()["limit"]
    by_lang = cut_lineage(known.dropna().groupBy("lang").agg(limit.alias("_limit")).withColumnRenamed("lang", "_lang"))
    by_key = scored.groupBy(F.col("key").alias("_key")).agg(F.max("perplexity").alias("perplexity"))
    clean = docs.drop("perplexity", "threshold", "keep").withColumn("_of", key)
    within = F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True))
    return (clean.join(by_key, F.col("_of") == F.col("_key"), "left")
            .join(F.broadcast(by_lang), F.col(lang_col).cast("string") == F.col("_lang"), "left")
            .withColumn("threshold", F.coalesce("_limit", F.lit(overall).cast("double")))
            .drop("_of", "_key", "_lang", "_limit")
            .withColumn("keep", F.col("perplexity").isNotNull() & within))


def run_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Perplexity and verdict for every document, the model trained on documents labelled as good."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    trusted = spark.read.parquet(f"{sf_dir}/labels.parquet").filter("quality = 1")
    return quality(docs.select("doc_id", "lang", "text"), trusted).drop("text")
