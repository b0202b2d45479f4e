"""Movie feature job: raw movie records to a 0/1 item feature table.

Steps: keep one row per movie and unpack its stored details; type the fields
and fill missing scores (``clean_records``); turn storylines into tokens,
lemmas, TF-IDF weights and one keyword flag; binarise numeric attributes
against fixed or mean thresholds; and mark membership in every genre, the top
directors and the top languages.  Vocabularies are fitted first (each is a
small table), then every movie's features come from one projection.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.movie_fields import split_members, unpack_details
from tessera.functions.text import remove_chars, to_double, trim_ws
from tessera.operators.ordered import forward_fill, row_index
from tessera.operators.text import lemmatize, tfidf, top_terms, word_tokens
from tessera.runtime import cut_lineage, new_run_dir
from tessera.sources.readers import read_table
from tessera.sources.store import write_table

NUMERIC_FLAGS = {
    "runtime_flag": "runtime_minutes",
    "metascore_flag": "metascore",
    "rating_flag": "movie_rating",
    "votes_flag": "votes",
    "cast_flag": "cast_size",
}
YEAR_THRESHOLD = 1995
LANGUAGE_FEATURES = 9

CLEAN_COLUMNS = [
    "movie_id",
    "name",
    "genre",
    "year_of_release",
    "runtime_minutes",
    "movie_rating",
    "metascore",
    "votes",
    "description",
    "series",
    "languages",
    "cast_size",
    "director",
    "storyline",
]
#: What features are made of besides storylines.  Long texts are left behind early.
FEATURE_COLUMNS = [c for c in CLEAN_COLUMNS if c not in ("name", "description", "storyline")]


def _written(table: DataFrame) -> DataFrame:
    """The table as compressed Parquet files in the session's shared folder; a checkpoint would take several times the room."""
    return write_table(table, new_run_dir(table.sparkSession, "movie_steps"))


# ---------------------------------------------------------------- records


def distinct_records(raw: DataFrame) -> DataFrame:
    """One row per movie_id (repeated rows are identical copies)."""
    return raw.dropDuplicates(["movie_id"])


def unpacked_details(records: DataFrame) -> DataFrame:
    d = records.select("movie_id", unpack_details(F.col("details")).alias("d"))
    return d.select("movie_id", "d.series", "d.languages", "d.cast_size", "d.director", "d.storyline")


def fill_metascores(rows: DataFrame, order_by: list[str]) -> DataFrame:
    """Missing scores: the mean of rows with the same votes and rating, else the nearest earlier score."""
    means = (
        rows.filter(F.col("metascore").isNotNull())
        .dropna(subset=["votes", "movie_rating"])
        .groupBy("votes", "movie_rating")
        .agg(F.avg("metascore").alias("_m"))
    )
    filled = rows.join(means, ["votes", "movie_rating"], "left").withColumn(
        "metascore", F.coalesce("metascore", "_m")
    ).drop("_m")
    return forward_fill(filled, ["metascore"], order_by=order_by)


def clean_records(raw: DataFrame, columns: list[str] = CLEAN_COLUMNS) -> DataFrame:
    """Typed records with filled metascores; only complete records are kept.

    Records are judged by all ``CLEAN_COLUMNS``.  Texts that are not among
    ``columns`` are only looked at, so they are neither shuffled nor stored.
    """
    d = raw.select(
        "movie_id",
        "name",
        trim_ws(F.col("genre")).alias("genre"),
        "year_of_release",
        "runtime_minutes",
        "movie_rating",
        to_double(trim_ws(F.col("metascore"))).alias("metascore"),
        to_double(remove_chars(F.col("votes"), ",")).alias("votes"),
        trim_ws(F.col("description")).alias("description"),
        unpack_details(F.col("details")).alias("d"),
    ).select("*", "d.series", "d.languages", "d.cast_size", "d.director", F.coalesce("d.storyline", F.lit("")).alias("storyline"))
    left_out = [F.col(c).isNull() for c in CLEAN_COLUMNS if c not in columns]
    d = d.select(*columns, F.when(~reduce(or_, left_out, F.lit(False)), F.lit(True)).alias("_texts"))
    return fill_metascores(distinct_records(d), ["movie_id"]).dropna(subset=[*columns, "_texts"]).select(*columns)


# ---------------------------------------------------------------- storylines


def storyline_tokens(raw: DataFrame) -> DataFrame:
    det = unpacked_details(distinct_records(raw))
    return det.select("movie_id", word_tokens(F.col("storyline")).alias("tokens"))


def storyline_lemmas(raw: DataFrame, lexicon: DataFrame) -> DataFrame:
    return lemmatize(storyline_tokens(raw), "movie_id", "tokens", lexicon)


def keyword_flags(lemmas: DataFrame, terms: list[str]) -> DataFrame:
    words = F.split(F.lower(F.col("lemma_text")), r"\s+")
    if terms:
        hit = F.exists(words, lambda w: F.array_contains(F.array(*[F.lit(t) for t in terms]), w))
    else:
        hit = F.lit(False)
    return lemmas.select("movie_id", hit.cast("int").alias("keyword_flag"))


@dataclass
class StorylineRun:
    terms: list[str]
    flags: DataFrame


def storyline_features(raw: DataFrame, lexicon: DataFrame, n: int = 20, skip: int = 2) -> StorylineRun:
    lemmas = _written(storyline_lemmas(raw, lexicon))
    top = top_terms(tfidf(lemmas, "movie_id", "lemma_text"), n=n, skip=skip)
    terms = [r.term for r in top.collect()]
    return StorylineRun(terms, keyword_flags(lemmas, terms))


# ---------------------------------------------------------------- vocabularies


def _ranked(counts: DataFrame, value: str, count: str) -> DataFrame:
    """Add rank 1.. by count descending, value ascending."""
    ranked = row_index(counts, [F.desc(count), F.col(value)], name="rank")
    return ranked.withColumn("rank", (F.col("rank") + 1).cast("int"))


def genre_vocabulary(clean: DataFrame) -> DataFrame:
    members = clean.select(F.explode(split_members(F.col("genre"))).alias("genre")).distinct()
    out = row_index(members, ["genre"], name="position")
    return out.select(F.col("position").cast("int"), "genre")


def genre_frequencies(clean: DataFrame, n: int | None = None) -> DataFrame:
    members = clean.select("movie_id", F.explode(F.array_distinct(split_members(F.col("genre")))).alias("genre"))
    counts = members.groupBy("genre").agg(F.count(F.lit(1)).alias("movies"))
    out = _ranked(counts, "genre", "movies").select("rank", "genre", "movies")
    return out.filter(F.col("rank") <= n) if n is not None else out


def language_counts(clean: DataFrame) -> DataFrame:
    langs = clean.select("movie_id", F.explode(F.array_distinct("languages")).alias("language"))
    return langs.filter(F.col("language").isNotNull()).groupBy("language").agg(F.count(F.lit(1)).alias("movies"))


def language_frequencies(clean: DataFrame, n_features: int = LANGUAGE_FEATURES) -> DataFrame:
    out = _ranked(language_counts(clean), "language", "movies")
    return out.select("rank", "language", "movies", (F.col("rank") <= n_features).alias("is_feature"))


def director_counts(clean: DataFrame) -> DataFrame:
    counts = clean.groupBy("director").agg(F.count(F.lit(1)).alias("movies"))
    return _ranked(counts, "director", "movies").select("rank", "director", "movies")


def top_directors(clean: DataFrame, min_count: int = 5, n: int = 20) -> DataFrame:
    stats = clean.groupBy("director").agg(
        F.count(F.lit(1)).alias("movies"), F.avg(F.col("movie_rating").cast("decimal(10,4)")).cast("double").alias("mean_rating")
    ).filter(F.col("movies") >= min_count)
    top = stats.orderBy(F.desc("mean_rating"), "director").limit(n)
    return _ranked(top, "director", "mean_rating").select("rank", "director", "movies", "mean_rating")


def runtime_histogram(clean: DataFrame, bins: int = 10) -> DataFrame:
    x = F.col("runtime_minutes").cast("double")
    lo, hi, mean, sd = clean.agg(F.min(x), F.max(x), F.avg(x), F.stddev_pop(x)).first()
    spark = clean.sparkSession
    schema = "bin int, lower double, upper double, count bigint, mean double, std_low double, std_high double"
    if lo is None:
        return spark.createDataFrame([], schema)
    width = (hi - lo) / bins
    edges = [lo + i * width for i in range(bins)] + [hi]
    if width == 0:
        b = F.lit(1)
    else:
        b = F.lit(bins)
        for i in range(bins - 1, 0, -1):
            b = F.when(x < F.lit(edges[i]), F.lit(i)).otherwise(b)
    counts = clean.filter(x.isNotNull()).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    frame = spark.createDataFrame(
        [(i + 1, float(edges[i]), float(edges[i + 1])) for i in range(bins)], "bin int, lower double, upper double"
    )
    return frame.join(counts, "bin", "left").select(
        "bin",
        "lower",
        "upper",
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        F.lit(mean).alias("mean"),
        F.lit(mean - sd).alias("std_low"),
        F.lit(mean + sd).alias("std_high"),
    )


def numeric_flags(clean: DataFrame) -> tuple[DataFrame, dict]:
    means_row = clean.agg(*[F.avg(c).alias(c) for c in NUMERIC_FLAGS.values()]).first()
    means = {c: means_row[c] for c in NUMERIC_FLAGS.values()}
    cols = [F.when(F.col("year_of_release") < YEAR_THRESHOLD, 0).otherwise(1).alias("year_flag")]
    for flag, c in NUMERIC_FLAGS.items():
        cols.append(F.when(F.col(c) <= F.lit(means[c]), 0).otherwise(1).cast("int").alias(flag))
    return clean.select("movie_id", *cols), means


# ---------------------------------------------------------------- features


@dataclass
class Vocabularies:
    genres: list[str]
    directors: list[str]
    languages: list[str]
    means: dict
    terms: list[str]


def fit_vocabularies(clean: DataFrame, terms: list[str]) -> Vocabularies:
    """The names that become features.  Each is one entry of every feature vector, so they are few next to the movies."""
    genres = clean.select(F.explode(split_members(F.col("genre"))).alias("genre")).distinct()
    languages = language_counts(clean).orderBy(F.desc("movies"), "language").limit(LANGUAGE_FEATURES)
    _, means = numeric_flags(clean)
    return Vocabularies(
        sorted(r.genre for r in genres.collect()),
        [r.director for r in top_directors(clean).orderBy("rank").collect()],
        [r.language for r in languages.collect()],
        means,
        terms,
    )


def texts(values: list[str]) -> Column:
    """An array column of fixed texts, as a single literal however many there are."""
    return F.from_json(F.lit(json.dumps(values)), "array<string>")


def membership_features(v: Vocabularies) -> dict[str, tuple[list[str], Column]]:
    """By prefix: the names of its features and an array with a 0/1 value for each, in the same order.

    Names are compared as values, never as column names, which Spark matches without case.
    """
    genres = split_members(F.col("genre"))
    tests = {
        "director:": (v.directors, lambda name: F.col("director") == name),
        "genre:": (v.genres, lambda name: F.array_contains(genres, name)),
        "language:": (v.languages, lambda name: F.array_contains(F.col("languages"), name)),
    }
    return {
        prefix: ([prefix + n for n in sorted(names)], F.transform(texts(sorted(names)), test).cast("array<int>"))
        for prefix, (names, test) in tests.items()
    }


def scalar_features(v: Vocabularies) -> dict[str, tuple[list[str], Column]]:
    """The single features, in the form of ``membership_features``, over a clean record joined to its keyword flag."""
    above = {"runtime": "runtime_minutes", "metascore": "metascore", "rating": "movie_rating", "votes": "votes",
             "cast_size": "cast_size"}
    cols = {name: F.when(F.col(c) <= F.lit(v.means[c]), 0).otherwise(1) for name, c in above.items()}
    cols["year"] = F.when(F.col("year_of_release") < YEAR_THRESHOLD, 0).otherwise(1)
    cols |= {"series": F.col("series"), "keyword": F.col("keyword_flag")}
    return {name: ([name], F.array(c.cast("int"))) for name, c in cols.items()}


def feature_vectors(rows: DataFrame, features: dict[str, tuple[list[str], Column]]) -> tuple[list[str], DataFrame]:
    """Feature names in order, and ``movie_id, x`` with a 0/1 value for each of them."""
    ordered = [features[k] for k in sorted(features)]
    return [n for names, _ in ordered for n in names], rows.select("movie_id", F.concat(*[x for _, x in ordered]).alias("x"))


def to_long(items: DataFrame, names: list[str]) -> DataFrame:
    """(movie_id, feature, value) rows from feature vectors."""
    pairs = F.arrays_zip(texts(names).alias("feature"), F.col("x").alias("value"))
    return items.select("movie_id", F.explode(pairs).alias("p")).select(
        "movie_id", F.col("p.feature").alias("feature"), F.col("p.value").cast("int").alias("value"))


@dataclass
class ItemFeatures:
    items: DataFrame  # movie_id, x (0/1 values in the order of names)
    names: list[str]
    vocab: Vocabularies


def item_features(spark: SparkSession, base_dir: str) -> ItemFeatures:
    """Fit vocabularies and build every movie's 0/1 feature vector."""
    raw = read_table(spark, base_dir, "movie_records")
    lexicon = read_table(spark, base_dir, "lemma_lexicon")
    clean = _written(clean_records(raw, FEATURE_COLUMNS))
    story = storyline_features(raw, lexicon)
    vocab = fit_vocabularies(clean, story.terms)
    rows = clean.join(story.flags, "movie_id", "left")
    names, items = feature_vectors(rows, membership_features(vocab) | scalar_features(vocab))
    return ItemFeatures(_written(items), names, vocab)


# ---------------------------------------------------------------- queries


def _raw(spark, base_dir):
    return read_table(spark, base_dir, "movie_records")


def _clean(spark, base_dir):
    return clean_records(_raw(spark, base_dir))


def run_details_unpack(spark, base_dir):
    return unpacked_details(distinct_records(_raw(spark, base_dir)))


def run_record_clean(spark, base_dir):
    return _clean(spark, base_dir)


def run_storyline_tokens(spark, base_dir):
    return storyline_tokens(_raw(spark, base_dir))


def run_lemmatize(spark, base_dir):
    return storyline_lemmas(_raw(spark, base_dir), read_table(spark, base_dir, "lemma_lexicon"))


def run_tfidf(spark, base_dir):
    return tfidf(run_lemmatize(spark, base_dir), "movie_id", "lemma_text")


def run_top_terms(spark, base_dir):
    return top_terms(run_tfidf(spark, base_dir))


def run_keyword_flag(spark, base_dir):
    story = storyline_features(_raw(spark, base_dir), read_table(spark, base_dir, "lemma_lexicon"))
    return story.flags


def run_genre_vocabulary(spark, base_dir):
    return genre_vocabulary(_clean(spark, base_dir))


def run_genre_frequencies(spark, base_dir):
    return genre_frequencies(_clean(spark, base_dir))


def run_language_frequencies(spark, base_dir):
    return language_frequencies(_clean(spark, base_dir))


def run_director_counts(spark, base_dir):
    return director_counts(_clean(spark, base_dir))


def run_top_directors(spark, base_dir):
    return top_directors(_clean(spark, base_dir))


def run_runtime_histogram(spark, base_dir):
    return runtime_histogram(_clean(spark, base_dir))


def run_numeric_binarize(spark, base_dir):
    return numeric_flags(_clean(spark, base_dir))[0]


def run_multi_hot(spark, base_dir):
    clean = cut_lineage(_clean(spark, base_dir))
    names, items = feature_vectors(clean, membership_features(fit_vocabularies(clean, [])))
    return to_long(items, names)


def run_item_features(spark, base_dir):
    out = new_run_dir(spark, "movie_features")
    items = item_features(spark, base_dir)
    long = write_table(to_long(items.items, items.names), f"{out}/item_features")
    v = items.vocab
    vocab_rows = (
        [("genre", g) for g in v.genres]
        + [("director", d) for d in v.directors]
        + [("language", x) for x in v.languages]
        + [("term", t) for t in v.terms]
    )
    spark.createDataFrame(vocab_rows, "kind string, value string").write.mode("overwrite").parquet(
        f"{out}/vocabularies"
    )
    spark.createDataFrame([(k, float(m) if m is not None else None) for k, m in v.means.items()],
                          "column string, mean double").write.mode("overwrite").parquet(f"{out}/means")
    return long
