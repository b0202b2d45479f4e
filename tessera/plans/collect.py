"""Collection job: stored list pages to an enriched movie table and a CSV hand-over file.

Only the latest successful fetch of each url is parsed.  The choice of fetch
reads just the small columns (url, status, time, id); the page bodies are read
afterwards for the chosen ids only.  Cards are matched to a movie catalog by
exact title, taking the best-ranked entry, to add series flag, languages, cast
size, first director and outline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.movie_fields import DETAILS_STRUCT
from tessera.functions.text import remove_chars, to_double, to_int, to_long, trim_ws
from tessera.plans.movies import CLEAN_COLUMNS, fill_metascores
from tessera.runtime import new_run_dir
from tessera.sources.html_cards import extract_cards
from tessera.sources.readers import read_csv, read_table, write_csv
from tessera.sources.store import write_table

# Catalog connection kinds that mark a movie as part of a series.
SERIES_CONNECTIONS = ["follows", "followed by"]

CARD_COLUMNS = [
    "page_id",
    "url",
    "pos",
    "name",
    "genre",
    "year",
    "runtime_minutes",
    "rating",
    "metascore",
    "votes",
    "description",
]

#: The hand-over file; details hold JSON.
HANDED_OVER = """page_id long, url string, pos int, name string, genre string, year int, runtime_minutes int, rating double,
metascore double, votes long, description string, details string"""


def latest_successful_fetch(pages: DataFrame) -> DataFrame:
    """Per url, the status-200 fetch with the latest time (larger page_id on a tie)."""
    ok = pages.filter(F.col("status") == 200).select("url", "page_id", "fetched_at")
    chosen = ok.groupBy("url").agg(F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id"))
    return pages.join(chosen.select("page_id"), "page_id", "left_semi").select("page_id", "url", "html")


def no_newlines(c: str):
    """Text with line breaks removed, then trimmed."""
    return trim_ws(F.regexp_replace(F.col(c), "\n", ""))


def typed_cards(raw: DataFrame) -> DataFrame:
    year_text = F.substring(trim_ws(F.col("year_text")), -5, 4)
    return raw.select(
        "page_id",
        "url",
        "pos",
        "name",
        no_newlines("genre_text").alias("genre"),
        F.when(year_text.rlike("^[0-9]{4}$"), year_text.cast("int")).alias("year"),
        to_int(trim_ws(F.regexp_replace(F.col("runtime_text"), " min", ""))).alias("runtime_minutes"),
        to_double(trim_ws(F.col("rating_text"))).alias("rating"),
        to_double(F.regexp_replace(F.col("metascore_text"), " ", "")).alias("metascore"),
        to_long(remove_chars(trim_ws(F.col("votes_text")), ",")).alias("votes"),
        no_newlines("description_text").alias("description"),
    )


def extract_movie_cards(pages: DataFrame) -> DataFrame:
    return typed_cards(extract_cards(latest_successful_fetch(pages)))


def best_catalog_match(catalog: DataFrame) -> DataFrame:
    """Per title, the entry with the smallest rank, then the smallest entry_id."""
    cols = ["entry_id", "directors", "languages", "cast_members", "connections", "outline"]
    best = catalog.groupBy("title").agg(
        F.min_by(F.struct(*cols), F.struct("rank", "entry_id")).alias("m")
    )
    return best.select("title", *[F.col(f"m.{c}").alias(c) for c in cols])


def enrichment_columns():
    conn = F.col("connections")
    series = F.coalesce(
        F.exists(conn, lambda c: c.isin(SERIES_CONNECTIONS)), F.lit(False)
    ).cast("int")
    matched = F.col("entry_id").isNotNull()
    return [
        F.when(matched, series).alias("series"),
        F.when(matched, F.coalesce(F.col("languages"), F.array(F.lit("N/A")))).alias("languages"),
        F.when(matched, F.when(F.col("cast_members").isNull(), 0).otherwise(F.size("cast_members"))).cast("int").alias("cast_size"),
        F.when(matched, F.get(F.col("directors"), 0)).alias("director"),
        F.when(matched, F.col("outline")).alias("storyline"),
    ]


def enrich(cards: DataFrame, catalog: DataFrame) -> DataFrame:
    joined = cards.join(best_catalog_match(catalog), cards["name"] == F.col("title"), "left")
    return joined.select(*[cards[c] for c in cards.columns], *enrichment_columns())


def collect_movies(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Whole collection job; writes the movie table (Parquet) and a CSV hand-over file."""
    pages = read_table(spark, base_dir, "movie_pages")
    catalog = read_table(spark, base_dir, "film_catalog")
    cards = write_table(extract_movie_cards(pages), f"{out_dir}/cards")
    enriched = enrich(cards, catalog)
    table = enriched.select(
        *CARD_COLUMNS,
        F.when(
            F.col("series").isNotNull(),
            F.struct("series", "languages", "cast_size", "director", "storyline"),
        ).alias("details"),
    )
    table = write_table(table, f"{out_dir}/movies")
    hand_over(table, f"{out_dir}/movies_csv")
    return table


def hand_over(movies: DataFrame, path: str) -> None:
    """Write the movie table as CSV, its nested details as JSON text."""
    write_csv(movies.withColumn("details", F.to_json("details")), path)


def read_handed_over(spark: SparkSession, path: str) -> DataFrame:
    """The movie table as it was before ``hand_over`` wrote it."""
    return read_csv(spark, path, HANDED_OVER).withColumn("details", F.from_json("details", DETAILS_STRUCT))


def clean_handed_over(movies: DataFrame) -> DataFrame:
    """The movie table as complete, typed records ready for feature building, one per card.

    Cards without a catalog match have no details and drop out.
    """
    rows = movies.select(
        "page_id",
        "pos",
        "name",
        trim_ws(F.col("genre")).alias("genre"),
        F.col("year").alias("year_of_release"),
        "runtime_minutes",
        F.col("rating").alias("movie_rating"),
        "metascore",
        "votes",
        trim_ws(F.col("description")).alias("description"),
        "details.series",
        "details.languages",
        "details.cast_size",
        "details.director",
        F.when(F.col("details").isNotNull(), F.coalesce("details.storyline", F.lit(""))).alias("storyline"),
    )
    columns = ["page_id", "pos", *CLEAN_COLUMNS[1:]]
    return fill_metascores(rows, ["page_id", "pos"]).select(*columns).dropna(subset=columns)


def run_card_extraction(spark, base_dir):
    out = new_run_dir(spark, "movie_cards")
    return write_table(extract_movie_cards(read_table(spark, base_dir, "movie_pages")), f"{out}/cards")


def run_catalog_enrichment(spark, base_dir):
    cards = extract_movie_cards(read_table(spark, base_dir, "movie_pages"))
    out = enrich(cards.select("page_id", "pos", "name"), read_table(spark, base_dir, "film_catalog"))
    return out.select("page_id", "pos", "name", "series", "languages", "cast_size", "director", "storyline")


def run_list_collect(spark, base_dir):
    return collect_movies(spark, base_dir, new_run_dir(spark, "movie_collect"))


def run_csv_handover(spark, base_dir):
    """Collect movies, hand them over as CSV, and clean what is read back."""
    out = new_run_dir(spark, "movie_handover")
    collect_movies(spark, base_dir, out)
    return write_table(clean_handed_over(read_handed_over(spark, f"{out}/movies_csv")), f"{out}/records")
