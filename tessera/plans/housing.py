"""Housing job: scraped property ads to the 17 model features and the price.

Stages, each a DataFrame function so they can be run and tested one by one:

``latest_scrape`` / ``upsert_snapshot``
    one current row per ad (the latest scrape), merged batch by batch.
``clean_listings``
    typed fields, validity rules, and a quarantine of rejected rows.
``fill_group_means``
    missing floor, image count and area from group means, then carried forward.
``fill_condition_knn``
    missing condition voted by the 15 ads nearest in scaled price.
``encode_categories`` / ``encode_target_ratios``
    condition and furniture codes; city, type and street price levels.
``impute_rooms_knn``
    missing room counts from the 3 nearest ads by area, city and type codes.
``listing_features``
    the whole chain, writing the features and the statistics scoring needs.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import listing_fields as LF
from tessera.functions.text import trim_ws
from tessera.operators.neighbors import knn_mean_grid, knn_vote_1d
from tessera.operators.ordered import forward_fill, row_index
from tessera.runtime import cut_lineage, new_run_dir
from tessera.sources.readers import read_table
from tessera.sources.schemas import AMENITY_COLUMNS
from tessera.sources.store import VersionedTable, write_metrics, write_table

DEFAULT_AS_OF = _dt.date(2024, 1, 1)

# The model's features, in model order.
FEATURES = [
    "floor",
    "old",
    "save",
    "not_mentioned",
    "renovation",
    "furniture_encoded",
    "room_number",
    "area_val",
    "city_avg",
    "type_avg",
    "street_avg",
    "num_of_images",
    "has_parking",
    "has_bars",
    "has_air_condition",
    "has_balcony",
    "has_mamad",
]

# Encoded columns checked for collinearity and correlation with price.
DIAGNOSTIC_COLUMNS = [
    "city_avg",
    "furniture_encoded",
    "save",
    "renovation",
    "not_mentioned",
    "old",
    "cond_requires_renovation",
    "floor",
    "handicap_friendly",
    "has_mamad",
    "has_balcony",
    "has_air_condition",
    "has_storage",
    "has_bars",
    "has_parking",
    "has_elevator",
    "num_of_images",
    "type_avg",
]

ORDER = ["scraped_at", "listing_id"]


# ---------------------------------------------------------------- snapshot


def latest_scrape(rows: DataFrame) -> DataFrame:
    """One row per listing_id: its latest scrape, all raw columns unchanged.

    A hash aggregate with map-side combine, so an ad scraped very many times
    is reduced inside each input partition before the shuffle.
    """
    cols = [c for c in rows.columns if c != "listing_id"]
    return (
        rows.groupBy("listing_id")
        .agg(F.max_by(F.struct(*cols), F.col("scraped_at")).alias("_r"))
        .select("listing_id", *[F.col(f"_r.{c}").alias(c) for c in cols])
    )


def upsert_snapshot(spark: SparkSession, batch: DataFrame, table_path: str, batch_id: str) -> DataFrame:
    """Merge a batch of scraped rows into the snapshot table at ``table_path``."""
    table = VersionedTable(spark, table_path, latest_scrape)
    table.merge(batch, batch_id, latest_scrape)
    return table.read()


def snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current snapshot of all listings (computed directly, without storing it)."""
    return latest_scrape(read_table(spark, base_dir, "listings"))


# ---------------------------------------------------------------- field parsers


def floor_fields(snap: DataFrame) -> DataFrame:
    fo = F.col("floor_out_of")
    return snap.select("listing_id", LF.floor_number(fo).alias("floor"), LF.total_floors(fo).alias("total_floors"))


def entrance_buckets(snap: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    return snap.select("listing_id", LF.entrance_bucket(F.col("entrance_date"), as_of).alias("entrance_bucket"))


def location_fields(snap: DataFrame) -> DataFrame:
    return snap.select(
        "listing_id",
        trim_ws(F.col("city")).alias("city"),
        LF.street_name(F.col("street")).alias("street"),
        LF.district(F.col("city_area")).alias("district"),
    )


def numeric_fields(snap: DataFrame) -> DataFrame:
    return snap.select(
        "listing_id",
        LF.price_value(F.col("price")).alias("price"),
        LF.room_count(F.col("room_number")).alias("room_number"),
        LF.area_value(F.col("area")).alias("area"),
        LF.image_count(F.col("num_of_images")).alias("num_of_images"),
    )


def amenity_flags(snap: DataFrame) -> DataFrame:
    return snap.select("listing_id", *[LF.amenity_flag(F.col(c)).alias(c) for c in AMENITY_COLUMNS])


def _type_name(dtype) -> str:
    """Lower-case SQL type name; timestamps with and without zone are both 'timestamp'."""
    name = dtype.simpleString()
    return "timestamp" if name == "timestamp_ntz" else name


def profile(raw: DataFrame) -> DataFrame:
    """Spark type and non-null / null counts of every column, in one pass."""
    n = F.count(F.lit(1)).alias("_rows")
    counts = raw.agg(n, *[F.count(F.col(c)).alias(c) for c in raw.columns]).first()
    spark = raw.sparkSession
    rows = [
        (f.name, _type_name(f.dataType), int(counts[f.name]), int(counts["_rows"] - counts[f.name]))
        for f in raw.schema.fields
    ]
    return spark.createDataFrame(rows, "column_name string, data_type string, non_null bigint, nulls bigint")


# ---------------------------------------------------------------- cleaning

CLEAN_COLUMNS = [
    "listing_id",
    "scraped_at",
    "city",
    "type",
    "street",
    "district",
    "price",
    "room_number",
    "area",
    "floor",
    "total_floors",
    *AMENITY_COLUMNS,
    "entrance_bucket",
    "condition",
    "furniture",
    "num_of_images",
    "description",
]


def typed_listings(snap: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every snapshot row with typed fields (one projection, no shuffle)."""
    fo = F.col("floor_out_of")
    return snap.select(
        "listing_id",
        "scraped_at",
        trim_ws(F.col("city")).alias("city"),
        F.coalesce(trim_ws(F.col("type")), F.lit("unknown")).alias("type"),
        LF.street_name(F.col("street")).alias("street"),
        LF.district(F.col("city_area")).alias("district"),
        LF.price_value(F.col("price")).alias("price"),
        LF.room_count(F.col("room_number")).alias("room_number"),
        LF.area_value(F.col("area")).alias("area"),
        LF.floor_number(fo).alias("floor"),
        LF.total_floors(fo).alias("total_floors"),
        *[LF.amenity_flag(F.col(c)).alias(c) for c in AMENITY_COLUMNS],
        LF.entrance_bucket(F.col("entrance_date"), as_of).alias("entrance_bucket"),
        LF.recode_condition(F.col("condition")).alias("condition"),
        F.col("furniture"),
        LF.image_count(F.col("num_of_images")).alias("num_of_images"),
        LF.clean_description(F.col("description")).alias("description"),
    )


def reject_reason():
    flags_missing = F.lit(False)
    for c in AMENITY_COLUMNS:
        flags_missing = flags_missing | F.col(c).isNull()
    return (
        F.when(flags_missing, F.lit("amenity_flag_missing"))
        .when(F.col("price").isNull(), F.lit("price_missing"))
        .when(F.col("street").isNull(), F.lit("street_missing"))
    )


@dataclass
class CleanResult:
    kept: DataFrame
    quarantine: DataFrame


def clean_listings(snap: DataFrame, as_of=DEFAULT_AS_OF, materialise: bool = False) -> CleanResult:
    """Typed rows split into kept rows and quarantined rows with their reason.

    With ``materialise`` the typed rows are checkpointed once and both outputs
    read that checkpoint, so the snapshot is not computed twice.
    """
    typed = typed_listings(snap, as_of).withColumn("reject_reason", reject_reason())
    if materialise:
        typed = cut_lineage(typed)
    kept = typed.filter(F.col("reject_reason").isNull()).select(*CLEAN_COLUMNS)
    quarantine = typed.filter(F.col("reject_reason").isNotNull())
    return CleanResult(kept, quarantine)


# ---------------------------------------------------------------- imputation


def _fill_from_group_mean(df: DataFrame, col: str, keys: list[str], truncate: bool) -> DataFrame:
    """Nulls of ``col`` take the mean of rows sharing non-null ``keys``.

    An aggregate joined back on the keys (null keys never match), rather than
    a window over the groups, so one huge group is pre-aggregated in parallel.
    """
    means = (
        df.filter(F.col(col).isNotNull())
        .dropna(subset=keys)
        .groupBy(*keys)
        .agg(F.avg(col).alias("_gm"))
    )
    fill = F.col("_gm").cast("int") if truncate else F.col("_gm")
    out = df.join(means, keys, "left")
    return out.withColumn(col, F.coalesce(F.col(col), fill).cast(df.schema[col].dataType)).drop("_gm")


def fill_group_means(clean: DataFrame) -> DataFrame:
    """Floor and image count from group means then carried forward; area from group means.

    Rows whose area stays null are dropped.  Known values never change.
    """
    filled = _fill_from_group_mean(clean, "floor", ["city", "type"], truncate=True)
    filled = _fill_from_group_mean(filled, "num_of_images", ["city", "type", "room_number"], truncate=True)
    filled = forward_fill(filled, ["floor", "num_of_images"], order_by=ORDER)
    filled = _fill_from_group_mean(filled, "area", ["city", "type"], truncate=False)
    return filled.filter(F.col("area").isNotNull())


def fill_condition_knn(rows: DataFrame, k: int = 15) -> DataFrame:
    """Missing condition voted by the k labelled rows nearest in min-max scaled price.

    Returns listing_id, condition, imputed for every input row.
    """
    labelled = rows.filter(F.col("condition").isNotNull())
    lo, hi = labelled.agg(F.min("price"), F.max("price")).first()
    if lo is None:
        return rows.select("listing_id", "condition", F.lit(False).alias("imputed"))
    span = float(hi - lo)
    scaled = (
        ((F.col("price") - F.lit(lo)).cast("double") / F.lit(span)) if span > 0 else F.lit(0.0)
    )
    base = rows.select("listing_id", "condition", scaled.alias("scaled_price"))
    preds = knn_vote_1d(
        base.filter(F.col("condition").isNull()),
        base.filter(F.col("condition").isNotNull()),
        value="scaled_price",
        label="condition",
        id_col="listing_id",
        k=k,
    )
    out = base.join(preds, "scaled_price", "left")
    return out.select(
        "listing_id",
        F.coalesce(F.col("condition"), F.col("prediction")).alias("condition"),
        (F.col("condition").isNull() & F.col("prediction").isNotNull()).alias("imputed"),
    )


def _category_columns():
    return [
        *LF.condition_columns(F.col("condition")),
        LF.furniture_code(F.col("furniture")).alias("furniture_encoded"),
    ]


def encode_categories(rows: DataFrame) -> DataFrame:
    """Five condition columns and the ordinal furniture code."""
    return rows.select("listing_id", *_category_columns())


def with_categories(rows: DataFrame) -> DataFrame:
    """``rows`` with the category codes added (a projection, no join)."""
    return rows.select("*", *_category_columns())


RATIO_LEVELS = {"city_avg": ["city"], "type_avg": ["type"], "street_avg": ["street", "city"]}


def target_ratios(rows: DataFrame, keys: list[str], name: str, target: str = "price") -> DataFrame:
    """Group mean of ``target`` divided by the unweighted mean of all group means."""
    means = cut_lineage(rows.groupBy(*keys).agg(F.avg(target).alias("_gm")))
    overall = means.agg(F.avg("_gm")).first()[0]
    return means.select(*keys, F.try_divide(F.col("_gm"), F.lit(overall)).alias(name))


def encode_target_ratios(rows: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Add city_avg, type_avg, street_avg; rows with a null city are dropped first."""
    base = rows.filter(F.col("city").isNotNull())
    stats = {name: target_ratios(base, keys, name) for name, keys in RATIO_LEVELS.items()}
    out = base
    for name, keys in RATIO_LEVELS.items():
        out = out.join(stats[name], keys, "left")
    return out, stats


def category_codes(rows: DataFrame, col: str, name: str) -> DataFrame:
    """0-based code of each distinct non-null value in code-point order."""
    values = rows.select(col).filter(F.col(col).isNotNull()).distinct()
    return row_index(values, [col], name=name).withColumn(name, F.col(name).cast("int"))


def impute_rooms_knn(rows: DataFrame, k: int = 3) -> DataFrame:
    """room_number of null rows becomes the mean of the k nearest donors.

    Distance is Euclidean over (area, city_code, type_code), unscaled.
    Returns every input column plus city_code, type_code and imputed.
    """
    cities = category_codes(rows, "city", "city_code")
    types = category_codes(rows, "type", "type_code")
    coded = (
        rows.join(cities, "city", "left")
        .join(types, "type", "left")
        .withColumn("city_code", F.coalesce(F.col("city_code"), F.lit(-1)))
        .withColumn("type_code", F.coalesce(F.col("type_code"), F.lit(-1)))
    )
    coded = cut_lineage(coded)
    coords = ["area", "city_code", "type_code"]
    means = knn_mean_grid(
        coded.filter(F.col("room_number").isNull()),
        coded.filter(F.col("room_number").isNotNull()),
        coords=coords,
        target="room_number",
        id_col="listing_id",
        k=k,
    )
    out = coded.join(means.select(*coords, "neighbour_mean"), coords, "left")
    return out.withColumn(
        "imputed", F.col("room_number").isNull() & F.col("neighbour_mean").isNotNull()
    ).withColumn("room_number", F.coalesce(F.col("room_number"), F.col("neighbour_mean"))).drop(
        "neighbour_mean"
    )


def min_max_scale(df: DataFrame, col: str, name: str, lo: float | None = None, hi: float | None = None):
    """(x - min) / (max - min) with min and max fitted on ``df`` unless given; 0 when max == min."""
    if lo is None or hi is None:
        lo, hi = df.agg(F.min(col), F.max(col)).first()
    if lo is None:
        return df.withColumn(name, F.lit(None).cast("double")), lo, hi
    span = float(hi) - float(lo)
    expr = (F.col(col) - F.lit(float(lo))) / F.lit(span) if span != 0 else F.lit(0.0)
    return df.withColumn(name, F.when(F.col(col).isNotNull(), expr)), lo, hi


# ---------------------------------------------------------------- whole job


@dataclass
class FeatureRun:
    features: DataFrame
    encoded: DataFrame
    quarantine: DataFrame
    statistics: dict
    area_min: float | None
    area_max: float | None


#: What filling reads and changes.  Descriptions and flags stay out of its joins and sorts.
FILL_COLUMNS = ["listing_id", "scraped_at", "city", "type", "room_number", "floor", "num_of_images", "area"]


def prepared_stages(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, listings: DataFrame | None = None):
    """Clean rows (checkpointed), rejected rows, and the group-mean-filled columns of the clean rows.

    ``listings`` takes the place of the whole listings table when given.
    """
    snap = snapshot(spark, base_dir) if listings is None else latest_scrape(listings)
    cleaned = clean_listings(snap, as_of, materialise=True)
    filled = cut_lineage(fill_group_means(cleaned.kept.select(*FILL_COLUMNS)))
    return cleaned.kept, cleaned.quarantine, filled


def condition_filled(clean: DataFrame, filled: DataFrame) -> DataFrame:
    rows = filled.select("listing_id").join(clean.select("listing_id", "condition", "price"), "listing_id")
    return fill_condition_knn(rows)


def build_features(
    spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, listings: DataFrame | None = None
) -> FeatureRun:
    clean, quarantine, filled = prepared_stages(spark, base_dir, as_of, listings)
    knn = condition_filled(clean, filled)
    extra = clean.select("listing_id", "price", "street", "furniture", *AMENITY_COLUMNS)
    rows = (
        filled.select("listing_id", "city", "type", "floor", "num_of_images", "area", "room_number")
        .join(knn, "listing_id")
        .join(extra, "listing_id")
    )
    # Materialised once: the three ratio levels and the joined rows all read it.
    rows = cut_lineage(with_categories(rows))
    rows, stats = encode_target_ratios(rows)
    rows = cut_lineage(rows)
    rows = impute_rooms_knn(rows)
    rows, lo, hi = min_max_scale(rows, "area", "area_val")
    encoded = rows.select(
        "listing_id",
        "city",
        "type",
        "street",
        "area",
        F.col("floor").cast("int").alias("floor"),
        F.col("cond_old").alias("old"),
        F.col("cond_save").alias("save"),
        F.col("cond_not_mentioned").alias("not_mentioned"),
        F.col("cond_renovation").alias("renovation"),
        "cond_requires_renovation",
        "furniture_encoded",
        "room_number",
        "area_val",
        "city_avg",
        "type_avg",
        "street_avg",
        F.col("num_of_images").cast("int").alias("num_of_images"),
        *AMENITY_COLUMNS,
        "price",
    )
    encoded = cut_lineage(encoded)
    features = encoded.select("listing_id", *FEATURES, "price")
    return FeatureRun(features, encoded, quarantine, stats, lo, hi)


def scoring_statistics(encoded: DataFrame) -> dict[str, DataFrame]:
    """Lookup tables the request scorer needs, fitted on the feature rows."""
    return {
        "city": encoded.groupBy("city").agg(
            F.avg("city_avg").alias("city_avg"),
            F.avg("street_avg").alias("city_street_avg"),
            F.avg("type_avg").alias("city_type_avg"),
        ),
        "street": encoded.groupBy("street", "city").agg(F.avg("street_avg").alias("street_street_avg")),
        "type": encoded.groupBy("type", "city", "street").agg(F.avg("type_avg").alias("type_type_avg")),
    }


def listing_features(
    spark: SparkSession, base_dir: str, out_dir: str, as_of=DEFAULT_AS_OF, listings: DataFrame | None = None
) -> FeatureRun:
    """Whole preparation job; writes features, quarantine and fitted statistics under ``out_dir``."""
    run = build_features(spark, base_dir, as_of, listings)
    features = write_table(run.features, f"{out_dir}/features")
    write_table(run.encoded, f"{out_dir}/encoded")
    rejected = write_table(run.quarantine, f"{out_dir}/quarantine")
    write_metrics(spark, f"{out_dir}/metrics", {"features": features.count(), "rejected": rejected.count()})
    for name, table in run.statistics.items():
        write_table(table, f"{out_dir}/statistics/ratio_{name}")
    for name, table in scoring_statistics(run.encoded).items():
        write_table(table, f"{out_dir}/statistics/lookup_{name}")
    spark.createDataFrame(
        [(float(run.area_min) if run.area_min is not None else None,
          float(run.area_max) if run.area_max is not None else None)],
        "area_min double, area_max double",
    ).write.mode("overwrite").parquet(f"{out_dir}/statistics/area_range")
    levels = [(k, v) for k, v in LF.CONDITION_LEVELS.items()] + [
        (f"furniture_{code}", text) for text, code in LF.FURNITURE_CODES.items()
    ]
    spark.createDataFrame(levels, "column string, level string").write.mode("overwrite").parquet(
        f"{out_dir}/statistics/category_levels"
    )
    run.features = features
    return run


# ---------------------------------------------------------------- diagnostics


def diagnostic_rows(encoded: DataFrame) -> DataFrame:
    return encoded.select(*DIAGNOSTIC_COLUMNS, "price").dropna(subset=DIAGNOSTIC_COLUMNS)


def price_correlation(encoded: DataFrame, min_abs: float = 0.5) -> DataFrame:
    rows = diagnostic_rows(encoded)
    price = F.col("price").cast("double")

    def correlation(name: str):  # corr() fails on a constant column in ANSI mode; this is null there
        x = F.when(price.isNotNull(), F.col(name).cast("double"))
        return F.try_divide(F.covar_pop(x, price), F.stddev_pop(x) * F.stddev_pop(price))

    long = rows.agg(*[correlation(c).alias(c) for c in DIAGNOSTIC_COLUMNS]).select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("r")) for c in DIAGNOSTIC_COLUMNS])
        ).alias("x")
    ).select("x.column_name", F.abs(F.nanvl(F.col("x.r"), F.lit(None))).alias("abs_corr"))
    return long.select(
        "column_name",
        "abs_corr",
        F.coalesce(F.col("abs_corr") > min_abs, F.lit(False)).alias("selected"),
        F.row_number()
        .over(Window.orderBy(F.desc_nulls_last("abs_corr"), "column_name"))
        .cast("int")
        .alias("rank"),
    )


def vif_table(spark: SparkSession, encoded: DataFrame) -> DataFrame:
    from tessera.operators.linalg import gram_stats, variance_inflation

    stats = gram_stats(diagnostic_rows(encoded), DIAGNOSTIC_COLUMNS)
    rows = variance_inflation(stats)
    return spark.createDataFrame(rows, "column_name string, vif double")


def holdout_split(rows: DataFrame, test_fraction: float = 0.3, seed: int = 42, key: str = "listing_id") -> DataFrame:
    """is_test from a hash of (seed, key): independent of partitioning, order and reruns."""
    u = F.pmod(F.xxhash64(F.lit(int(seed)), F.col(key)), F.lit(1 << 40)).cast("double") / float(1 << 40)
    return rows.select(key, (u < F.lit(float(test_fraction))).alias("is_test"))


def price_box_approx(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    from tessera.plans.trade import box_summary

    vals = clean.filter(F.col("city").isNotNull() & F.col("price").isNotNull()).select(
        "city", F.col("price").alias("value")
    )
    out = box_summary(vals, ["city"], exact=False, accuracy=accuracy)
    return out.select(
        "city",
        "n",
        F.col("q1").cast("long").alias("q1"),
        F.col("median").cast("long").alias("median"),
        F.col("q3").cast("long").alias("q3"),
        F.col("whisker_low").cast("long").alias("whisker_low"),
        F.col("whisker_high").cast("long").alias("whisker_high"),
        "outliers",
    )


# ---------------------------------------------------------------- queries


def run_snapshot_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    path = new_run_dir(spark, "listing_snapshot") + "/snapshot"
    return upsert_snapshot(spark, read_table(spark, base_dir, "listings"), path, "listings-initial")


def run_profile(spark, base_dir):
    return profile(read_table(spark, base_dir, "listings"))


def run_floor_fields(spark, base_dir):
    return floor_fields(snapshot(spark, base_dir))


def run_entrance_bucket(spark, base_dir):
    return entrance_buckets(snapshot(spark, base_dir))


def run_location_fields(spark, base_dir):
    return location_fields(snapshot(spark, base_dir))


def run_numeric_fields(spark, base_dir):
    return numeric_fields(snapshot(spark, base_dir))


def run_amenity_flags(spark, base_dir):
    return amenity_flags(snapshot(spark, base_dir))


def run_clean_fields(spark, base_dir):
    out = new_run_dir(spark, "listing_clean")
    res = clean_listings(snapshot(spark, base_dir), materialise=True)
    kept = write_table(res.kept, f"{out}/clean")
    rejected = write_table(res.quarantine, f"{out}/quarantine")
    write_metrics(spark, f"{out}/metrics", {"kept": kept.count(), "rejected": rejected.count()})
    return kept


def run_group_mean_fill(spark, base_dir):
    _, _, filled = prepared_stages(spark, base_dir)
    return filled.select("listing_id", "city", "type", "floor", "num_of_images", "area")


def run_condition_knn_fill(spark, base_dir):
    clean, _, filled = prepared_stages(spark, base_dir)
    return condition_filled(clean, filled)


def run_room_knn_impute(spark, base_dir):
    clean, _, filled = prepared_stages(spark, base_dir)
    out = impute_rooms_knn(filled.select("listing_id", "city", "type", "area", "room_number"))
    return out.select("listing_id", "city_code", "type_code", "room_number", "imputed")


def run_category_encoding(spark, base_dir):
    clean, _, filled = prepared_stages(spark, base_dir)
    knn = condition_filled(clean, filled)
    rows = knn.join(clean.select("listing_id", "furniture"), "listing_id")
    return encode_categories(rows)


def run_target_encoding(spark, base_dir):
    clean, _, filled = prepared_stages(spark, base_dir)
    rows = filled.select("listing_id", "city").join(
        clean.select("listing_id", "price", "street", "type"), "listing_id"
    )
    out, _ = encode_target_ratios(rows)
    return out.select("listing_id", "city_avg", "type_avg", "street_avg")


def run_listing_features(spark, base_dir):
    return listing_features(spark, base_dir, new_run_dir(spark, "listing_features")).features


def run_vif(spark, base_dir):
    return vif_table(spark, build_features(spark, base_dir).encoded)


def run_price_correlation(spark, base_dir):
    return price_correlation(build_features(spark, base_dir).encoded)


def run_holdout_split(spark, base_dir):
    clean = clean_listings(snapshot(spark, base_dir)).kept
    return holdout_split(clean)


def run_price_box_approx(spark, base_dir):
    return price_box_approx(clean_listings(snapshot(spark, base_dir)).kept)


# ---------------------------------------------------------------- condition classifiers


def _split_scaled(rows: DataFrame, test_fraction: float, seed: int):
    """Seeded split of labelled rows and price min-max scaled on the training rows."""
    labelled = rows.filter(F.col("condition").isNotNull() & F.col("price").isNotNull())
    split = labelled.join(holdout_split(labelled, test_fraction, seed), "listing_id")
    split = cut_lineage(split)
    train = split.filter(~F.col("is_test"))
    lo, hi = train.agg(F.min("price"), F.max("price")).first()
    span = float(hi - lo) if lo is not None else 0.0
    scaled = ((F.col("price") - F.lit(lo)).cast("double") / F.lit(span)) if span > 0 else F.lit(0.0)
    split = split.withColumn("scaled_price", scaled)
    return split.filter(~F.col("is_test")), split.filter(F.col("is_test"))


def _majority_share(test: DataFrame) -> float | None:
    counts = test.groupBy("condition").count().orderBy(F.desc("count")).limit(1).collect()
    n = test.count()
    return counts[0]["count"] / n if counts and n else None


def condition_knn_accuracy(rows: DataFrame, k: int = 15, test_fraction: float = 0.3, seed: int = 42) -> DataFrame:
    """Hold-out accuracy of the k-NN condition vote on scaled price."""
    train, test = _split_scaled(rows, test_fraction, seed)
    preds = knn_vote_1d(test, train, "scaled_price", "condition", "listing_id", k)
    scored = test.join(preds, "scaled_price", "left")
    acc = scored.agg(F.avg((F.col("prediction") == F.col("condition")).cast("double"))).first()[0]
    return rows.sparkSession.createDataFrame(
        [(train.count(), test.count(), acc, _majority_share(test))],
        "train_rows bigint, test_rows bigint, accuracy double, majority_share double",
    )


def condition_svc(
    rows: DataFrame, test_fraction: float = 0.2, seed: int = 42, n_components: int = 200, c: float = 1.0
) -> DataFrame:
    """Radial-kernel classifier of condition from scaled price, with its hold-out accuracy.

    The kernel exp(-gamma |x - y|^2), gamma = 1 / (features * variance), is
    approximated by random Fourier features (Rahimi and Recht, 2007) so that a
    linear one-vs-rest support-vector classifier in MLlib can be trained on
    the cluster; the penalty C maps to ``regParam = 1 / (C n)``.
    """
    import numpy as np
    from pyspark.ml.classification import LinearSVC, OneVsRest
    from pyspark.ml.feature import StringIndexer
    from pyspark.ml.functions import array_to_vector

    train, test = _split_scaled(rows, test_fraction, seed)
    n_train = train.count()
    var = train.agg(F.var_pop("scaled_price")).first()[0] or 0.0
    gamma = 1.0 / var if var > 0 else 1.0
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, np.sqrt(2.0 * gamma), n_components)
    b = rng.uniform(0.0, 2.0 * np.pi, n_components)
    scale = float(np.sqrt(2.0 / n_components))
    feats = F.array(*[F.lit(scale) * F.cos(F.col("scaled_price") * float(wi) + float(bi)) for wi, bi in zip(w, b)])
    indexer = StringIndexer(inputCol="condition", outputCol="label", handleInvalid="keep").fit(train)

    def prep(df):
        return indexer.transform(df.withColumn("features", array_to_vector(feats)))

    model = OneVsRest(
        classifier=LinearSVC(regParam=1.0 / (c * max(n_train, 1)), maxIter=100, standardization=False)
    ).fit(prep(train))
    pred = model.transform(prep(test))
    acc = pred.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    return rows.sparkSession.createDataFrame(
        [(n_train, test.count(), acc, _majority_share(test))],
        "train_rows bigint, test_rows bigint, accuracy double, majority_share double",
    )


def _condition_rows(spark, base_dir):
    clean, _, filled = prepared_stages(spark, base_dir)
    return filled.select("listing_id").join(clean.select("listing_id", "condition", "price"), "listing_id")


def run_condition_knn_accuracy(spark, base_dir):
    return condition_knn_accuracy(_condition_rows(spark, base_dir))


def run_condition_svc(spark, base_dir):
    clean, _, filled = prepared_stages(spark, base_dir)
    knn = condition_filled(clean, filled)
    rows = knn.join(clean.select("listing_id", "price"), "listing_id")
    return condition_svc(rows)
