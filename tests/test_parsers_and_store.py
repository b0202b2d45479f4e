"""Parsers, text operators and the versioned store on small rows built here."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.functions.movie_fields import parse_details_text, unpack_details
from tessera.operators.text import ENGLISH_STOP_WORDS, tfidf, word_tokens
from tessera.plans.housing import holdout_split, latest_scrape
from tessera.plans.trade import latest_edition
from tessera.sources import html_cards
from tessera.sources.html_cards import parse_cards
from tessera.sources.store import VersionedTable, write_table


def test_stop_word_list_has_179_words():
    assert len(ENGLISH_STOP_WORDS) == 179 and len(set(ENGLISH_STOP_WORDS)) == 179


@pytest.mark.parametrize(
    "text,expected",
    [
        ("[0, ['N/A'], 0, None, None]", (0, ["N/A"], 0, None, None)),
        ("[1, ['English', 'Hebrew'], 42, 'A. Lee', 'It\\'s \"odd\"\\xa0x']", (1, ["English", "Hebrew"], 42, "A. Lee", "It's \"odd\"\xa0x")),
        ("[]", None),
        ("[0, ['x'], 3, None", None),
        ("['a', ['x'], 3, None, None]", None),
        ("[0, ['x'], 3, None, None, 5]", None),
        ("__import__('os')", None),
        (None, None),
    ],
)
def test_parse_details_text(text, expected):
    assert parse_details_text(text) == expected


def test_unpack_details_in_spark(spark):
    df = spark.createDataFrame([("[0, ['N/A'], 0, None, None]",), ("[ bad",), (None,)], "details string")
    rows = df.select(unpack_details(F.col("details")).alias("d")).select("d.*").collect()
    assert tuple(rows[0]) == (0, ["N/A"], 0, None, None)
    assert tuple(rows[1]) == (None,) * 5 and tuple(rows[2]) == (None,) * 5


def test_word_tokens_drop_stop_words_keep_order_and_repeats(spark):
    df = spark.createDataFrame([("The cat, the CAT and café_2 ran!",), (None,)], "s string")
    got = [r.t for r in df.select(word_tokens(F.col("s")).alias("t")).collect()]
    assert got == [["cat", "cat", "café_2", "ran"], []]


def test_tfidf_small_example(spark):
    df = spark.createDataFrame([(1, "aa bb"), (2, "aa"), (3, "")], "movie_id long, lemma_text string")
    got = {(r.movie_id, r.term): r.weight for r in tfidf(df, "movie_id", "lemma_text").collect()}
    n = 3
    idf_aa = math.log((1 + n) / (1 + 2)) + 1
    idf_bb = math.log((1 + n) / (1 + 1)) + 1
    norm = math.hypot(idf_aa, idf_bb)
    assert math.isclose(got[(1, "aa")], idf_aa / norm) and math.isclose(got[(1, "bb")], idf_bb / norm)
    assert math.isclose(got[(2, "aa")], 1.0) and len(got) == 3


def test_tfidf_two_document_example(spark):
    df = spark.createDataFrame([(1, "aa bb"), (2, "aa")], "movie_id long, lemma_text string")
    got = {(r.movie_id, r.term): r.weight for r in tfidf(df, "movie_id", "lemma_text").collect()}
    assert round(got[(1, "aa")], 4) == 0.5797 and round(got[(1, "bb")], 4) == 0.8148


# A made-up list page: entities, a script holding '</p>', an unclosed tag, a missing metascore.
PAGE = """<html><head><script>var t = "<p>x</p>";</script></head><body><p class="intro">Top<b> list
<div class="lister-item mode-detail"><h3><span>1.</span><a href="/a">Caf&eacute; &amp; Co</a>
<span class="lister-item-year text-muted unbold">(I) (1994)</span></h3>
<p class="text-muted"><span class="runtime">142 min</span> | <span class="genre">
Crime, Drama            </span></p><div class="ipl-rating-star small"><span>8.7</span></div>
<span class="metascore  favorable">81   </span><p class="">
   A plot.</p><span name="nv">1,234,567</span><span name="nv">$1M</span></div>
<div class="lister-item mode-detail"><h3><a>Second</a><span class="lister-item-year text-muted unbold">(2019 Video)</span></h3>
<p><span class="certificate">PG</span></p><div class="ipl-rating-star small"> 6.1 </div><p class="">Plain<p class="">x</p>
<span name="nv">12</span></div></body></html>"""


def test_parse_cards_made_up_page():
    cards = parse_cards(PAGE)
    assert len(cards) == 2
    a, b = cards
    assert a["name"] == "Café & Co" and a["year_text"] == "(I) (1994)"
    assert a["runtime_text"] == "142 min" and a["genre_text"].strip() == "Crime, Drama"
    assert a["rating_text"].strip() == "8.7" and a["metascore_text"].replace(" ", "") == "81"
    assert a["votes_text"] == "1,234,567" and a["description_text"].strip() == "A plot."
    assert b["name"] == "Second" and b["runtime_text"] is None and b["genre_text"] is None
    assert b["metascore_text"] is None and b["votes_text"] == "12"


def test_holdout_split_is_repeatable_and_near_fraction(spark):
    df = spark.range(20000).withColumnRenamed("id", "listing_id")
    a = holdout_split(df, 0.3, seed=7)
    b = holdout_split(df.repartition(13), 0.3, seed=7)
    share = a.agg(F.avg(F.col("is_test").cast("double"))).first()[0]
    assert abs(share - 0.3) <= 3 / math.sqrt(20000) + 0.001
    assert a.exceptAll(b).count() == 0
    c = holdout_split(df, 0.3, seed=8)
    assert a.join(c, "listing_id").filter(a.is_test != c.is_test).count() > 0


def _scrapes(spark, rows):
    return spark.createDataFrame(rows, "listing_id long, scraped_at timestamp_ntz, price string")


def test_versioned_snapshot_upsert_is_order_free_and_idempotent(spark, tmp_path):
    import datetime as dt

    t = dt.datetime(2024, 1, 1)
    early = _scrapes(spark, [(1, t, "100"), (2, t, "200"), (2, t, "200")])
    late = _scrapes(spark, [(1, t + dt.timedelta(days=1), "110"), (3, t, "300")])
    first = VersionedTable(spark, str(tmp_path / "a"))
    first.merge(early, "b1", latest_scrape)
    first.merge(late, "b2", latest_scrape)
    assert first.merge(late, "b2", latest_scrape) is False
    second = VersionedTable(spark, str(tmp_path / "b"))
    second.merge(late, "b2", latest_scrape)
    second.merge(early, "b1", latest_scrape)
    a = sorted(tuple(r) for r in first.read().collect())
    b = sorted(tuple(r) for r in second.read().collect())
    assert a == b and [r[2] for r in a] == ["110", "200", "300"]
    assert first.current_version() == 2


def test_latest_edition_wins_per_month(spark):
    cols = "report_id long, edition int, year int, month int, " + ", ".join(
        f"{m} long" for m in ["balance_total", "balance_goods", "balance_services", "exports_total", "exports_goods",
                              "exports_services", "imports_total", "imports_goods", "imports_services"]
    )
    rows = [(1, 1, 2020, 1) + (1,) * 9, (1, 2, 2020, 1) + (2,) * 9, (1, 1, 2020, 2) + (3,) * 9]
    got = {(r.month, r.edition, r.balance_total) for r in latest_edition(spark.createDataFrame(rows, cols)).collect()}
    assert got == {(1, 2, 2), (2, 1, 3)}


def test_pages_reach_workers_in_small_batches(spark, monkeypatch):
    def batch_sizes(batches):
        for batch in batches:
            yield pd.DataFrame([{**dict.fromkeys(html_cards.CARD_SCHEMA.names), "page_id": len(batch), "pos": 0}])

    monkeypatch.setattr(html_cards, "_cards_batches", batch_sizes)
    pages = spark.range(500).select(F.col("id").alias("page_id"), F.lit("u").alias("url"), F.lit("<p>").alias("html")).coalesce(1)
    sizes = [r.page_id for r in html_cards.extract_cards(pages).collect()]
    assert sum(sizes) == 500 and max(sizes) <= html_cards.PAGES_AT_ONCE


def test_partitioned_table_has_one_file_a_folder(spark, tmp_path):
    rows = spark.range(4000).select((F.col("id") % 5).alias("part"), "id").repartition(8, "id")
    back = write_table(rows, str(tmp_path / "t"), partition_by=["part"])
    assert back.count() == 4000 and len(list((tmp_path / "t").glob("part=*/*.parquet"))) == 5
