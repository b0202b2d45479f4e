"""Movie feature queries against an independent pandas computation of their definitions."""

import ast
import math
import os

import numpy as np
import pandas as pd
import pytest
import regex

from tessera.operators.text import ENGLISH_STOP_WORDS
from tessera.plans import movies

STOP = set(ENGLISH_STOP_WORDS)


def _details(text):
    if text is None:
        return None
    try:
        v = ast.literal_eval(text)
    except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
        return None
    if not isinstance(v, list) or len(v) != 5:
        return None
    s, langs, cast, director, story = v

    def ok_int(x):
        return x is None or (isinstance(x, int) and not isinstance(x, bool) and -(2**31) <= x < 2**31)

    if not (ok_int(s) and ok_int(cast)):
        return None
    if langs is not None and not (isinstance(langs, list) and all(isinstance(x, str) for x in langs)):
        return None
    if director is not None and not isinstance(director, str):
        return None
    if story is not None and not isinstance(story, str):
        return None
    return v


def _num(text):
    if text is None or not regex.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        return None
    return float(text)


def _strip(t):
    return None if t is None else regex.sub(r"^\s+|\s+$", "", t)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def raw(folder):
    return pd.read_parquet(os.path.join(folder, "movie_records.parquet")).drop_duplicates("movie_id").sort_values("movie_id")


@pytest.fixture(scope="module")
def clean(raw):
    rows = []
    for r in raw.itertuples(index=False):
        d = _details(r.details) or [None] * 5
        rows.append(
            dict(
                movie_id=r.movie_id, name=r.name, genre=_strip(r.genre),
                year_of_release=None if pd.isna(r.year_of_release) else int(r.year_of_release),
                runtime_minutes=None if pd.isna(r.runtime_minutes) else int(r.runtime_minutes),
                movie_rating=r.movie_rating, metascore=_num(_strip(r.metascore)),
                votes=_num(r.votes.replace(",", "")), description=_strip(r.description),
                series=d[0], languages=d[1], cast_size=d[2], director=d[3], storyline=d[4],
            )
        )
    df = pd.DataFrame(rows)
    known = df.dropna(subset=["metascore", "votes", "movie_rating"])
    means = known.groupby(["votes", "movie_rating"])["metascore"].mean()
    fill = [means.get((v, m)) if pd.isna(s) and not pd.isna(v) else s
            for s, v, m in zip(df.metascore, df.votes, df.movie_rating)]
    df["metascore"] = pd.Series(fill, dtype="float64").ffill().to_numpy()
    df["storyline"] = df["storyline"].fillna("")
    return df.dropna(subset=[c for c in df.columns if c != "languages"])[lambda x: x.languages.notna()]


def test_record_clean(spark, folder, clean):
    got = movies.run_record_clean(spark, folder).toPandas().sort_values("movie_id")
    assert list(got.movie_id) == list(clean.movie_id)
    for col in ["genre", "description", "director", "storyline", "name"]:
        assert list(got[col]) == list(clean[col]), col
    for col in ["metascore", "votes", "movie_rating"]:
        assert np.allclose(got[col].to_numpy(float), clean[col].to_numpy(float)), col
    assert [list(x) for x in got.languages] == [list(x) for x in clean.languages]


def _members(genre):
    return [m for m in (regex.sub(r"^\s+|\s+$", "", p) for p in genre.split(", ")) if m]


def test_genre_vocabulary_and_frequencies(spark, folder, clean):
    vocab = sorted({m for g in clean.genre for m in _members(g)})
    got = movies.run_genre_vocabulary(spark, folder).toPandas().sort_values("position")
    assert list(got.genre) == vocab and list(got.position) == list(range(len(vocab)))
    counts = {}
    for g in clean.genre:
        for m in set(_members(g)):
            counts[m] = counts.get(m, 0) + 1
    expected = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))
    got = movies.run_genre_frequencies(spark, folder).toPandas().sort_values("rank")
    assert list(zip(got.genre, got.movies)) == expected and list(got["rank"]) == list(range(1, len(expected) + 1))


def test_language_and_director_counts(spark, folder, clean):
    counts = {}
    for langs in clean.languages:
        for x in set(langs):
            counts[x] = counts.get(x, 0) + 1
    expected = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))
    got = movies.run_language_frequencies(spark, folder).toPandas().sort_values("rank")
    assert list(zip(got.language, got.movies)) == expected
    assert list(got.is_feature) == [r <= 9 for r in got["rank"]]
    d = clean.groupby("director").agg(movies=("movie_id", "size"), mean_rating=("movie_rating", "mean")).reset_index()
    expected = sorted(zip(d.director, d.movies), key=lambda kv: (-kv[1], kv[0]))
    got = movies.run_director_counts(spark, folder).toPandas().sort_values("rank")
    assert list(zip(got.director, got.movies)) == expected
    top = d[d.movies >= 5].sort_values(["mean_rating", "director"], ascending=[False, True]).head(20)
    got = movies.run_top_directors(spark, folder).toPandas().sort_values("rank")
    assert list(got.director) == list(top.director)
    assert np.allclose(got.mean_rating, top.mean_rating)


def test_numeric_binarize(spark, folder, clean):
    got = movies.run_numeric_binarize(spark, folder).toPandas().set_index("movie_id").sort_index()
    assert list(got.year_flag) == [0 if y < 1995 else 1 for y in clean.year_of_release]
    for flag, col in movies.NUMERIC_FLAGS.items():
        mean = clean[col].astype(float).mean()
        assert list(got[flag]) == [0 if v <= mean else 1 for v in clean[col].astype(float)], flag


def _tokens(story):
    runs = regex.findall(r"[\p{L}\p{N}_]+", story or "")
    return [t.lower() for t in runs if t.lower() not in STOP]


def test_storyline_tokens_and_tfidf(spark, folder, raw):
    lex = pd.read_parquet(os.path.join(folder, "lemma_lexicon.parquet"))
    lemma = dict(zip(lex.form, lex.lemma))
    stories = {r.movie_id: (_details(r.details) or [None] * 5)[4] for r in raw.itertuples(index=False)}
    tokens = {m: _tokens(s) for m, s in stories.items()}
    got = {r.movie_id: list(r.tokens) for r in movies.run_storyline_tokens(spark, folder).collect()}
    assert got == tokens
    texts = {m: " ".join(lemma.get(t, t) for t in ts) for m, ts in tokens.items()}
    got = {r.movie_id: r.lemma_text for r in movies.run_lemmatize(spark, folder).collect()}
    assert got == texts
    n = len(texts)
    terms = {m: regex.findall(r"[\p{L}\p{N}_]{2,}", t.lower()) for m, t in texts.items()}
    df = {}
    for ts in terms.values():
        for t in set(ts):
            df[t] = df.get(t, 0) + 1
    expected = {}
    for m, ts in terms.items():
        raw_w = {t: ts.count(t) * (math.log((1 + n) / (1 + df[t])) + 1) for t in set(ts)}
        norm = math.sqrt(sum(v * v for v in raw_w.values()))
        for t, v in raw_w.items():
            expected[(m, t)] = v / norm
    got = {(r.movie_id, r.term): r.weight for r in movies.run_tfidf(spark, folder).collect()}
    assert got.keys() == expected.keys()
    assert all(math.isclose(got[k], expected[k], rel_tol=1e-9) for k in expected)
    totals = {}
    for (m, t), w in expected.items():
        totals[t] = totals.get(t, 0.0) + w
    top = [t for t, _ in sorted(totals.items(), key=lambda kv: (-kv[1], kv[0]))][2:22]
    got_top = [r.term for r in movies.run_top_terms(spark, folder).orderBy("rank").collect()]
    assert got_top == top
    flags = {m: int(any(w in set(top) for w in t.lower().split())) for m, t in texts.items()}
    got = {r.movie_id: r.keyword_flag for r in movies.run_keyword_flag(spark, folder).collect()}
    assert got == flags
