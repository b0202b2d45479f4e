"""Price model: elastic-net fit, cross-validated penalty search, saving, and request scoring.

Training reads the feature rows once per statistic: one pass gives the count,
sums and cross products of the 17 features and the price for each of the five
folds at once.  Every (penalty, fold) model is solved from those small
matrices on the driver; held-out errors are then computed exactly in one more
pass.  The chosen model is refitted from the all-fold totals and saved as a
Parquet table of coefficients beside its feature order and penalties.

Scoring takes request rows, looks up the location statistics saved by the
feature job (never refitting them), derives the same 17 features and applies
the saved coefficients as one column expression.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.listing_fields import CONDITION_LEVELS, request_int
from tessera.functions.text import to_double, trim_ws
from tessera.operators.linalg import LinearModel, elastic_net_from_stats, gram_stats, predict_expr
from tessera.operators.ordered import row_index
from tessera.plans.housing import FEATURES, build_features, clean_listings, latest_scrape, listing_features, with_categories
from tessera.runtime import cut_lineage, new_run_dir
from tessera.sources.readers import read_table
from tessera.sources.store import write_metrics, write_table

ALPHAS = [0.1, 0.5, 1.0]
L1_RATIOS = [0.2, 0.5, 0.8]
DEFAULT_ALPHA = 0.1
DEFAULT_L1_RATIO = 0.5
FOLDS = 5
BACKTEST_CUTOFF = dt.datetime(2023, 6, 1)

# Request form values for the dwelling condition and the feature each one sets.
REQUEST_CONDITIONS = {"save": "save", "old": "old", "renovation": "renovation"}
REQUEST_NEEDS_RENOVATION = "Requires_renovation"
REQUEST_CHECKBOXES = ["has_parking", "has_bars", "has_air_condition", "has_balcony", "has_mamad"]


def training_rows(features: DataFrame) -> DataFrame:
    return features.select("listing_id", *FEATURES, "price").dropna(subset=FEATURES + ["price"])


def fit_price_model(rows: DataFrame, alpha: float, l1_ratio: float) -> LinearModel:
    stats = gram_stats(rows, FEATURES + ["price"])
    return elastic_net_from_stats(stats, "price", alpha, l1_ratio)


def coefficient_table(spark: SparkSession, model: LinearModel) -> DataFrame:
    rows = [(f, float(c)) for f, c in zip(model.features, model.coefficients)] + [("intercept", float(model.intercept))]
    return spark.createDataFrame(rows, "term string, coefficient double")


def assign_folds(rows: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Contiguous folds in listing_id order; the first n mod folds folds get one extra row."""
    n = rows.count()
    base, extra = divmod(n, folds)
    idx = row_index(rows, ["listing_id"], name="_i")
    big = extra * (base + 1)
    fold = F.when(F.col("_i") < big, (F.col("_i") / F.lit(base + 1)).cast("long")).otherwise(
        F.lit(extra) + ((F.col("_i") - big) / F.lit(max(base, 1))).cast("long")
    )
    return idx.withColumn("fold", fold).drop("_i")


@dataclass
class GridResult:
    table: DataFrame
    best: LinearModel
    best_alpha: float
    best_l1_ratio: float


def grid_search(rows: DataFrame, alphas=ALPHAS, l1_ratios=L1_RATIOS, folds: int = FOLDS) -> GridResult:
    spark = rows.sparkSession
    folded = cut_lineage(assign_folds(rows, folds))
    cols = FEATURES + ["price"]
    per_fold = gram_stats(folded, cols, group="fold")
    total = None
    for st in per_fold.values():
        total = st if total is None else total + st
    grid = [(a, r) for a in alphas for r in l1_ratios]
    coef_rows = []
    for pos, (a, r) in enumerate(grid):
        for f in range(folds):
            if f not in per_fold:
                continue
            m = elastic_net_from_stats(total - per_fold[f], "price", a, r)
            coef_rows.append((pos, f, float(m.intercept), [float(c) for c in m.coefficients]))
    coefs = spark.createDataFrame(coef_rows, "grid_pos int, fold long, b double, w array<double>")
    x = F.array(*[F.col(c).cast("double") for c in FEATURES])
    scored = folded.select("fold", x.alias("x"), F.col("price").cast("double").alias("y")).join(
        F.broadcast(coefs), "fold"
    )
    pred = F.col("b") + F.aggregate(F.zip_with("w", "x", lambda a, b: a * b), F.lit(0.0), lambda s, v: s + v)
    fold_mse = scored.groupBy("grid_pos", "fold").agg(F.avg((F.col("y") - pred) ** 2).alias("mse"))
    mean_mse = {r.grid_pos: r.m for r in fold_mse.groupBy("grid_pos").agg(F.avg("mse").alias("m")).collect()}
    best = min(range(len(grid)), key=lambda p: (mean_mse.get(p, float("inf")), p))
    table = spark.createDataFrame(
        [(p, float(a), float(r), mean_mse.get(p), p == best) for p, (a, r) in enumerate(grid)],
        "grid_pos int, alpha double, l1_ratio double, mean_mse double, is_best boolean",
    )
    a, r = grid[best]
    return GridResult(table, elastic_net_from_stats(total, "price", a, r), a, r)


def save_model(spark: SparkSession, model: LinearModel, path: str, alpha: float, l1_ratio: float) -> None:
    coefficient_table(spark, model).coalesce(1).write.mode("overwrite").parquet(f"{path}/coefficients")
    meta = json.dumps({"features": model.features, "alpha": alpha, "l1_ratio": l1_ratio})
    spark.createDataFrame([(meta,)], "meta string").coalesce(1).write.mode("overwrite").json(f"{path}/metadata")


def load_model(spark: SparkSession, path: str) -> LinearModel:
    meta = json.loads(spark.read.json(f"{path}/metadata").first()["meta"])
    coefs = {r.term: r.coefficient for r in spark.read.parquet(f"{path}/coefficients").collect()}
    feats = meta["features"]
    return LinearModel(feats, np.array([coefs[f] for f in feats]), float(coefs["intercept"]))


# ---------------------------------------------------------------- requests


def distinct_requests(requests: DataFrame) -> DataFrame:
    """Retries repeat a request exactly, so one row per request_id is kept."""
    return requests.dropDuplicates(["request_id"])


@dataclass
class Statistics:
    city: DataFrame
    street: DataFrame
    type: DataFrame
    area_min: float | None
    area_max: float | None


def load_statistics(spark: SparkSession, stats_dir: str) -> Statistics:
    area = spark.read.parquet(f"{stats_dir}/area_range").first()
    return Statistics(
        spark.read.parquet(f"{stats_dir}/lookup_city"),
        spark.read.parquet(f"{stats_dir}/lookup_street"),
        spark.read.parquet(f"{stats_dir}/lookup_type"),
        area["area_min"],
        area["area_max"],
    )


def location_fallback(requests: DataFrame, stats: Statistics) -> DataFrame:
    """city_avg, and street_avg / type_avg from the most specific known level, else the city."""
    r = requests.select(
        "*",
        trim_ws(F.col("city")).alias("_city"),
        trim_ws(F.col("street")).alias("_street"),
        trim_ws(F.col("type1")).alias("_type"),
    )
    city = stats.city.select(F.col("city").alias("_city"), "city_avg", "city_street_avg", "city_type_avg")
    street = stats.street.select(F.col("street").alias("_street"), F.col("city").alias("_city"), "street_street_avg")
    typ = stats.type.select(
        F.col("type").alias("_type"), F.col("city").alias("_city"), F.col("street").alias("_street"), "type_type_avg"
    )
    j = r.join(city, "_city", "left").join(street, ["_street", "_city"], "left").join(typ, ["_type", "_city", "_street"], "left")
    known = F.col("city_avg").isNotNull()
    return j.select(
        *requests.columns,
        F.col("city_avg"),
        F.when(known, F.coalesce("street_street_avg", "city_street_avg")).alias("street_avg"),
        F.when(known, F.coalesce("type_type_avg", "city_type_avg")).alias("type_avg"),
        F.when(known, F.when(F.col("street_street_avg").isNotNull(), F.lit("street")).otherwise(F.lit("city"))).alias("street_level"),
        F.when(known, F.when(F.col("type_type_avg").isNotNull(), F.lit("type")).otherwise(F.lit("city"))).alias("type_level"),
    )


def scaled_area(area: Column, stats: Statistics) -> Column:
    """``area`` on the scale of the training ads; 0 when they all have one area, null when they have none."""
    lo, hi = stats.area_min, stats.area_max
    if lo is None or hi is None:
        return F.lit(None).cast("double")
    if hi == lo:
        return F.when(area.isNotNull(), F.lit(0.0))
    return (area - F.lit(float(lo))) / F.lit(float(hi) - float(lo))


def request_features(requests: DataFrame, stats: Statistics, carry: Sequence[str] = ("submitted_at",)) -> DataFrame:
    """The 17 model features of each request, in model order, after its id and the columns named in ``carry``."""
    loc = location_fallback(requests, stats)
    cond = F.col("condition")
    known = F.coalesce(cond.isin(list(REQUEST_CONDITIONS) + [REQUEST_NEEDS_RENOVATION]), F.lit(False))
    cols = {
        "floor": request_int(F.col("floor")),
        "old": F.coalesce((cond == "old").cast("int"), F.lit(0)),
        "save": F.coalesce((cond == "save").cast("int"), F.lit(0)),
        "not_mentioned": F.when(known, 0).otherwise(1),
        "renovation": F.coalesce((cond == "renovation").cast("int"), F.lit(0)),
        "furniture_encoded": F.when(F.col("furniture").isin("0", "1", "2", "3"), F.col("furniture").cast("int")),
        "room_number": to_double(trim_ws(F.col("room_number"))),
        "area_val": scaled_area(to_double(trim_ws(F.col("area"))), stats),
        "city_avg": F.col("city_avg"),
        "type_avg": F.col("type_avg"),
        "street_avg": F.col("street_avg"),
        "num_of_images": request_int(F.col("num_of_images")),
    }
    for c in REQUEST_CHECKBOXES:
        cols[c] = F.col(c).isNotNull().cast("int")
    extra = [c for c in carry if c in requests.columns]
    return loc.select("request_id", *extra, *[cols[f].cast(_feature_type(f)).alias(f) for f in FEATURES])


def _feature_type(name: str) -> str:
    return "double" if name in {"room_number", "area_val", "city_avg", "type_avg", "street_avg"} else "int"


def score_requests(features: DataFrame, model: LinearModel) -> DataFrame:
    return features.select("request_id", "submitted_at", predict_expr(model).alias("price_estimate"))


# ---------------------------------------------------------------- whole job


@dataclass
class TrainedModel:
    model_dir: str
    stats_dir: str
    grid: DataFrame


def train_and_save(spark: SparkSession, base_dir: str, out_dir: str, listings: DataFrame | None = None) -> TrainedModel:
    """Feature job, penalty search and refit; saves model and statistics under ``out_dir``.

    ``listings`` takes the place of the whole listings table when given.
    """
    run = listing_features(spark, base_dir, f"{out_dir}/listing", listings=listings)
    rows = cut_lineage(training_rows(run.features))
    res = grid_search(rows)
    grid = write_table(res.table, f"{out_dir}/grid")
    save_model(spark, res.best, f"{out_dir}/model", res.best_alpha, res.best_l1_ratio)
    return TrainedModel(f"{out_dir}/model", f"{out_dir}/listing/statistics", grid)


def score_batch(spark: SparkSession, base_dir: str, trained: TrainedModel, out_dir: str) -> DataFrame:
    model = load_model(spark, trained.model_dir)
    stats = load_statistics(spark, trained.stats_dir)
    reqs = distinct_requests(read_table(spark, base_dir, "listing_requests"))
    feats = request_features(reqs, stats)
    report_null_features(feats, out_dir)
    return write_table(score_requests(feats, model), f"{out_dir}/scored")


def report_null_features(feats: DataFrame, out_dir: str) -> DataFrame:
    """Write the requests that have a null feature (they get no price) and their count."""
    complete = feats.dropna(subset=FEATURES).select("request_id")
    missing = write_table(feats.join(complete, "request_id", "left_anti"), f"{out_dir}/requests_with_null_feature")
    write_metrics(feats.sparkSession, f"{out_dir}/request_metrics", {"requests_with_null_feature": missing.count()})
    return missing


# ---------------------------------------------------------------- backtest


def ad_features(clean: DataFrame, stats: Statistics) -> DataFrame:
    """Cleaned ads with the 17 model features, looked up and scaled like those of a request.

    A condition that isn't given counts as not mentioned.  Nothing else is filled.
    """
    located = location_fallback(clean.withColumnRenamed("type", "type1"), stats)
    not_given = F.lit(CONDITION_LEVELS["cond_not_mentioned"])
    encoded = with_categories(located.withColumn("condition", F.coalesce("condition", not_given)))
    derived = {f: F.col(f"cond_{f}") for f in ("old", "save", "not_mentioned", "renovation")}
    derived["area_val"] = scaled_area(F.col("area"), stats)
    return encoded.select(
        "listing_id", "city", "price", *[derived.get(f, F.col(f)).cast(_feature_type(f)).alias(f) for f in FEATURES]
    )


def backtest(spark: SparkSession, base_dir: str, out_dir: str, cutoff: dt.datetime = BACKTEST_CUTOFF) -> DataFrame:
    """Train on rows scraped before ``cutoff`` and price the ads first seen later.

    Writes each test ad's estimate beside its price, and returns the errors over
    all of them and per city.  Model and statistics are saved under ``out_dir``,
    apart from those that serve requests.
    """
    listings = read_table(spark, base_dir, "listings")
    at = F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")
    before = listings.filter(F.col("scraped_at") < at)
    trained = train_and_save(spark, base_dir, f"{out_dir}/training", before)
    # All rows of an ad first seen later lie after the cutoff.
    later = listings.filter(F.col("scraped_at") >= at).join(before.select("listing_id"), "listing_id", "left_anti")
    ads = ad_features(clean_listings(latest_scrape(later)).kept, load_statistics(spark, trained.stats_dir))
    model = load_model(spark, trained.model_dir)
    estimates = write_table(ads.select("listing_id", "city", "price", predict_expr(model).alias("estimate")), f"{out_dir}/estimates")
    error = F.col("estimate") - F.col("price")
    figures = [
        F.count(F.lit(1)).alias("ads"),
        F.count("estimate").alias("priced"),
        F.avg(error * error).alias("mse"),
        F.avg(F.abs(error)).alias("mae"),
    ]
    overall = estimates.agg(*figures).select(F.lit("all").alias("scope"), F.lit(None).cast("string").alias("city"), "*")
    by_city = estimates.filter(F.col("city").isNotNull()).groupBy("city").agg(*figures)
    return write_table(overall.unionByName(by_city.withColumn("scope", F.lit("city"))), f"{out_dir}/errors")


def run_price_backtest(spark, base_dir):
    return backtest(spark, base_dir, new_run_dir(spark, "price_backtest"))


def run_price_model_fit(spark, base_dir, alpha: float = DEFAULT_ALPHA, l1_ratio: float = DEFAULT_L1_RATIO):
    rows = training_rows(build_features(spark, base_dir).features)
    return coefficient_table(spark, fit_price_model(rows, alpha, l1_ratio))


def run_grid_search(spark, base_dir):
    return train_and_save(spark, base_dir, new_run_dir(spark, "price_model")).grid


def run_location_fallback(spark, base_dir):
    out = new_run_dir(spark, "request_fallback")
    run = listing_features(spark, base_dir, f"{out}/listing")
    stats = load_statistics(spark, f"{out}/listing/statistics")
    reqs = distinct_requests(read_table(spark, base_dir, "listing_requests"))
    return location_fallback(reqs, stats).select(
        "request_id", "city_avg", "street_avg", "type_avg", "street_level", "type_level"
    )


def run_request_features(spark, base_dir):
    out = new_run_dir(spark, "request_features")
    listing_features(spark, base_dir, f"{out}/listing")
    stats = load_statistics(spark, f"{out}/listing/statistics")
    reqs = distinct_requests(read_table(spark, base_dir, "listing_requests"))
    feats = request_features(reqs, stats).drop("submitted_at")
    report_null_features(feats, out)
    return feats


def run_request_scoring(spark, base_dir):
    out = new_run_dir(spark, "request_scoring")
    trained = train_and_save(spark, base_dir, out)
    return score_batch(spark, base_dir, trained, out)
