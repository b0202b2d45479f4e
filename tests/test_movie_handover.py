"""Movie tables handed over as CSV, and features whose names are hard to tell apart."""


import pytest
from pyspark.sql import functions as F

from tessera.plans import collect, movies
from tessera.sources.readers import read_csv, write_csv

# Made up to break CSV files.
HARD = ["", " ", "\\N", "\\", "\\\\N", "a\\", '"', '""', '"a","b"', "a,b", "\n", "a\r\nb\rc\n", "\t x ", "é ü ñ שלום 電影 🎬", "null", "#x", "'", " "]


def test_every_text_survives_csv(spark, tmp_path):
    rows = [(i, text, other) for i, (text, other) in enumerate(zip([*HARD, None], [None, *reversed(HARD)], strict=True))]
    df = spark.createDataFrame(rows, "id long, text string, `the.other` string")
    write_csv(df, str(tmp_path / "csv"))
    assert sorted(map(tuple, read_csv(spark, str(tmp_path / "csv"), df.schema).collect())) == rows


@pytest.fixture(scope="module")
def handed_over(spark, tmp_path_factory):
    """Made-up cards: nested details with awkward texts, equal votes and ratings, and one without a catalog match."""
    def card(pos, score, votes=10, details=(0, ["English"], 3, "A. Director", "A story")):
        return (1, "u", pos, f"m{pos}", " Drama ", 1999, 100, 7.5, score, votes, " text\n", details)

    rows = [
        card(0, 40.0), card(1, 60.0), card(2, None), card(3, None, votes=99),
        card(4, 80.0, details=None), card(5, 70.0, details=(1, ["a, b", 'q"q', "\\N", ""], 0, "", None)),
        card(6, 70.0, details=(1, None, 0, "x", "s")),
    ]
    schema = collect.HANDED_OVER.replace("details string", "details struct<series: int, languages: array<string>, "
                                         "cast_size: int, director: string, storyline: string>")
    df = spark.createDataFrame(rows, schema)
    path = str(tmp_path_factory.mktemp("movies") / "csv")
    collect.hand_over(df, path)
    return df, collect.read_handed_over(spark, path)


def test_nested_details_come_back(handed_over):
    written, read = ([r.asDict(True) for r in df.orderBy("pos").collect()] for df in handed_over)
    assert written == read


def test_handed_over_movies_are_cleaned(handed_over):
    found = {r.pos: r for r in collect.clean_handed_over(handed_over[1]).collect()}
    assert sorted(found) == [0, 1, 2, 3, 5]  # no details, and no languages
    assert found[2].metascore == 64.0  # mean of equal votes and rating
    assert found[3].metascore == 64.0  # carried forward
    assert (found[5].storyline, found[5].director, found[5].languages) == ("", "", ["a, b", 'q"q', "\\N", ""])
    assert (found[0].genre, found[0].description) == ("Drama", "text")


def test_collected_movies_equal_those_read_back(spark, sf001, tmp_path):
    table = collect.collect_movies(spark, sf001, str(tmp_path))
    read = collect.read_handed_over(spark, f"{tmp_path}/movies_csv")
    assert table.count() == read.count() > 0
    assert table.select(F.to_json(F.struct("*"))).exceptAll(read.select(F.to_json(F.struct("*")))).isEmpty()


def test_feature_names_that_differ_in_case_or_hold_backticks(spark):
    genres = ["Drama", "drama, DRAMA", "a`b, Drama", "x.y"] + [f"genre {i}" for i in range(200)]
    rows = [(i, g, "Ann" if i % 2 else "ann", ["en"] if i % 3 else ["EN"], 7.0) for i, g in enumerate(genres)]
    clean = spark.createDataFrame(rows, "movie_id long, genre string, director string, languages array<string>, movie_rating double")
    clean = clean.withColumns({c: F.lit(1) for c in ("runtime_minutes", "metascore", "votes", "cast_size", "year_of_release")})
    names, items = movies.feature_vectors(clean, movies.membership_features(movies.fit_vocabularies(clean, [])))
    found = movies.to_long(items, names).toPandas()
    assert len(found) == len(rows) * len(names) and not found.duplicated(["movie_id", "feature"]).any()
    assert names == sorted(names) and len(names) == 205 + 2 + 2
    ones = {(r.movie_id, r.feature) for r in found[found.value == 1].itertuples()}
    assert ones == {(i, f"genre:{m}") for i, g, *_ in rows for m in g.split(", ")} | {
        (i, f"director:{d}") for i, _, d, *_ in rows} | {(i, f"language:{x[0]}") for i, _, _, x, _ in rows}
