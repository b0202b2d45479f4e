"""Declared schemas of the raw input tables.

Every job reads its inputs with one of these schemas instead of inferring one,
so a malformed file fails loudly and column pruning reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _strings(names):
    return [StructField(n, StringType(), True) for n in names]


AMENITY_COLUMNS = [
    "has_elevator",
    "has_parking",
    "has_bars",
    "has_storage",
    "has_air_condition",
    "has_balcony",
    "has_mamad",
    "handicap_friendly",
]

LISTINGS = StructType(
    [
        StructField("listing_id", LongType(), False),
        StructField("scraped_at", TimestampNTZType(), False),
    ]
    + _strings(
        [
            "city",
            "type",
            "street",
            "number_in_street",
            "city_area",
            "price",
            "room_number",
            "area",
            "floor_out_of",
        ]
        + AMENITY_COLUMNS
        + [
            "entrance_date",
            "condition",
            "furniture",
            "num_of_images",
            "published_days",
            "description",
        ]
    )
)

LISTING_REQUESTS = StructType(
    [
        StructField("request_id", LongType(), False),
        StructField("submitted_at", TimestampNTZType(), False),
        StructField("received_at", TimestampNTZType(), False),
    ]
    + _strings(
        [
            "city",
            "street",
            "type1",
            "area",
            "num_of_images",
            "room_number",
            "floor",
            "condition",
            "furniture",
            "has_parking",
            "has_bars",
            "has_air_condition",
            "has_balcony",
            "has_mamad",
        ]
    )
)

TRADE_MEASURES = [
    "balance_total",
    "balance_goods",
    "balance_services",
    "exports_total",
    "exports_goods",
    "exports_services",
    "imports_total",
    "imports_goods",
    "imports_services",
]

TRADE_LINES = StructType(
    [
        StructField("report_id", LongType(), False),
        StructField("edition", IntegerType(), False),
        StructField("published_at", TimestampNTZType(), False),
        StructField("line_no", IntegerType(), False),
        StructField("period", StringType(), True),
    ]
    + [StructField(m, LongType(), True) for m in TRADE_MEASURES]
)

MOVIE_PAGES = StructType(
    [
        StructField("page_id", LongType(), False),
        StructField("url", StringType(), False),
        StructField("status", IntegerType(), False),
        StructField("fetched_at", TimestampNTZType(), False),
        StructField("html", StringType(), True),
    ]
)

FILM_CATALOG = StructType(
    [
        StructField("entry_id", LongType(), False),
        StructField("title", StringType(), False),
        StructField("rank", IntegerType(), False),
        StructField("directors", ArrayType(StringType()), True),
        StructField("languages", ArrayType(StringType()), True),
        StructField("cast_members", ArrayType(StringType()), True),
        StructField("connections", ArrayType(StringType()), True),
        StructField("outline", StringType(), True),
    ]
)

MOVIE_RECORDS = StructType(
    [
        StructField("movie_id", LongType(), False),
        StructField("name", StringType(), False),
        StructField("genre", StringType(), True),
        StructField("year_of_release", IntegerType(), True),
        StructField("runtime_minutes", IntegerType(), True),
        StructField("movie_rating", DoubleType(), False),
        StructField("metascore", StringType(), False),
        StructField("votes", StringType(), False),
        StructField("description", StringType(), False),
        StructField("details", StringType(), True),
    ]
)

LEMMA_LEXICON = StructType(
    [
        StructField("form", StringType(), False),
        StructField("lemma", StringType(), False),
    ]
)

SCHEMAS = {
    "listings": LISTINGS,
    "listing_requests": LISTING_REQUESTS,
    "trade_lines": TRADE_LINES,
    "movie_pages": MOVIE_PAGES,
    "film_catalog": FILM_CATALOG,
    "movie_records": MOVIE_RECORDS,
    "lemma_lexicon": LEMMA_LEXICON,
}
