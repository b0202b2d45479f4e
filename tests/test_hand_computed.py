"""Steps of the housing and movie jobs on a few made-up rows, with results worked out by hand or with NumPy."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators.linalg import LinearModel, predict_expr
from tessera.plans import collect, housing, movies, pricing
from tessera.plans.trade import box_summary

REQUEST = """request_id long, city string, street string, type1 string, area string, num_of_images string, room_number string,
floor string, condition string, furniture string, has_parking string, has_bars string, has_air_condition string,
has_balcony string, has_mamad string"""


@pytest.fixture(scope="module")
def statistics(spark):
    return pricing.Statistics(
        spark.createDataFrame([("Haifa", 1.5, 1.25, 1.75)], "city string, city_avg double, city_street_avg double, city_type_avg double"),
        spark.createDataFrame([("Herzl", "Haifa", 2.0)], "street string, city string, street_street_avg double"),
        spark.createDataFrame([("flat", "Haifa", "Herzl", 3.0)], "type string, city string, street string, type_type_avg double"),
        50.0, 150.0)


@pytest.fixture(scope="module")
def requests(spark):
    return spark.createDataFrame([
        (1, " Haifa ", "Herzl", "flat", "100", "4", "3.5", "-1", "save", "2", "on", None, None, "on", None),
        (2, "Haifa", "Herzl", "house", "", "x", "many", "2", "Requires_renovation", "7", None, "on", None, None, None),
        (3, "Haifa", "Unknown", "flat", "50", None, "2", None, "nonsense", None, None, None, "on", None, "on"),
        (4, "Nowhere", "Herzl", "flat", "150", "0", "1", "0", None, "0", None, None, None, None, None),
    ], REQUEST)


def test_location_levels_fall_back_from_type_and_street_to_city(requests, statistics):
    got = pricing.location_fallback(requests, statistics).orderBy("request_id").select(
        "city_avg", "street_avg", "type_avg", "street_level", "type_level").collect()
    assert list(map(tuple, got)) == [
        (1.5, 2.0, 3.0, "street", "type"),
        (1.5, 2.0, 1.75, "street", "city"),
        (1.5, 1.25, 1.75, "city", "city"),
        (None, None, None, None, None),
    ]


def test_request_features(requests, statistics):
    got = pricing.request_features(requests, statistics).orderBy("request_id").collect()
    # floor, old, save, not mentioned, renovation, furniture, rooms, area, city, type, street, images, then five check boxes
    assert list(map(tuple, got)) == [
        (1, -1, 0, 1, 0, 0, 2, 3.5, 0.5, 1.5, 3.0, 2.0, 4, 1, 0, 0, 1, 0),
        (2, 2, 0, 0, 0, 0, None, None, None, 1.5, 1.75, 2.0, None, 0, 1, 0, 0, 0),
        (3, None, 0, 0, 1, 0, None, 2.0, 0.0, 1.5, 1.75, 1.25, None, 0, 0, 1, 0, 1),
        (4, 0, 0, 0, 1, 0, 0, 1.0, 1.0, None, None, None, 0, 0, 0, 0, 0, 0),
    ]


def test_folds_are_contiguous_and_the_first_take_the_remainder(spark):
    ids = spark.range(100, 112).withColumnRenamed("id", "listing_id").repartition(4)
    got = pricing.assign_folds(ids, 5).orderBy("listing_id").collect()
    assert [r["fold"] for r in got] == [0, 0, 0, 1, 1, 1, 2, 2, 3, 3, 4, 4]


def test_grid_search_scores_each_penalty_on_the_fold_left_out(spark, tmp_path):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(60, len(housing.FEATURES)))
    y = x @ rng.normal(size=x.shape[1]) + 7 + rng.normal(size=60)
    rows = spark.createDataFrame([(i, *map(float, v), float(t)) for i, (v, t) in enumerate(zip(x, y, strict=True))],
                                 "listing_id long, " + ", ".join(f"{c} double" for c in housing.FEATURES) + ", price double")

    def ridge(a, b, alpha):  # without an L1 part the elastic net has a closed form
        centred = a - a.mean(axis=0)
        w = np.linalg.solve(centred.T @ centred / len(a) + alpha * np.eye(a.shape[1]), centred.T @ (b - b.mean()) / len(a))
        return w, b.mean() - a.mean(axis=0) @ w

    expected = []
    for alpha in (5.0, 0.01, 0.5):
        errors = []
        for fold in np.split(np.arange(60), 5):
            w, b = ridge(np.delete(x, fold, 0), np.delete(y, fold), alpha)
            errors.append(np.mean((x[fold] @ w + b - y[fold]) ** 2))
        expected.append(np.mean(errors))
    found = pricing.grid_search(rows, alphas=(5.0, 0.01, 0.5), l1_ratios=(0.0,))
    table = found.table.orderBy("grid_pos").collect()
    assert [r["mean_mse"] for r in table] == pytest.approx(expected, rel=1e-5)
    assert [r["is_best"] for r in table] == [e == min(expected) for e in expected]
    w, b = ridge(x, y, found.best_alpha)
    assert found.best.coefficients == pytest.approx(w, rel=1e-4, abs=1e-6) and found.best.intercept == pytest.approx(b, rel=1e-5)

    pricing.save_model(spark, found.best, str(tmp_path / "model"), found.best_alpha, found.best_l1_ratio)
    again = pricing.load_model(spark, str(tmp_path / "model"))
    assert again.features == found.best.features and again.intercept == found.best.intercept
    assert list(again.coefficients) == list(found.best.coefficients)


def test_prediction_is_null_where_a_feature_is(spark):
    rows = spark.createDataFrame([(1, 2.0, 3), (2, None, 3)], "id int, a double, b int")
    model = LinearModel(["a", "b"], np.array([0.5, -2.0]), 10.0)
    assert [r[0] for r in rows.orderBy("id").select(predict_expr(model)).collect()] == [5.0, None]


def test_cards_of_the_latest_successful_fetch(spark):
    card = """<div class="lister-item mode-detail"><h3><a>{name}</a> <span class="lister-item-year text-muted unbold">(I) (1994)</span></h3>
    <p><span class="runtime">142 min</span> <span class="genre">\nCrime, Drama   </span></p><div class="ipl-rating-star small">
    <span class="ipl-rating-star__rating">9.3</span></div><p class="">Two men.</p><p><span name="nv">1,234,567</span></p></div>"""
    day = dt.datetime(2024, 1, 1)
    rows = [(1, "u", 200, day, card.format(name="Old")), (2, "u", 200, day + dt.timedelta(1), card.format(name="A &amp; B")),
            (3, "u", 503, day + dt.timedelta(2), "error")]
    got = collect.extract_movie_cards(spark.createDataFrame(
        rows, "page_id long, url string, status int, fetched_at timestamp_ntz, html string")).collect()
    assert [(r["page_id"], r["name"], r["genre"], r["year"], r["runtime_minutes"], r["metascore"], r["votes"]) for r in got] == [
        (2, "A & B", "Crime, Drama", 1994, 142, None, 1234567)]


def test_movies_take_the_best_catalog_match(spark):
    catalog = spark.createDataFrame([
        (9, "Twin", 1, ["Second"], ["French"], ["x"], ["follows"], "later entry"),
        (5, "Twin", 1, ["First", "Other"], None, ["x", "y"], ["remade as", "followed by"], "earlier entry"),
        (1, "Twin", 2, ["Third"], ["German"], [], [], "worse rank"),
        (7, "Bare", 1, [], [], None, None, None),
    ], """entry_id long, title string, rank int, directors array<string>, languages array<string>, cast_members array<string>,
    connections array<string>, outline string""")
    cards = spark.createDataFrame([("Twin",), ("Bare",), ("Absent",)], "name string")
    got = {r["name"]: tuple(r)[1:] for r in collect.enrich(cards, catalog).collect()}
    assert got == {
        "Twin": (1, ["N/A"], 2, "First", "earlier entry"),
        "Bare": (0, [], 0, None, None),
        "Absent": (None, None, None, None, None),
    }


def test_profile_counts_nulls(spark):
    rows = spark.createDataFrame([(1, "a", None), (2, None, None)], "id long, city string, at timestamp_ntz")
    assert list(map(tuple, housing.profile(rows).collect())) == [("id", "bigint", 2, 0), ("city", "string", 1, 1), ("at", "timestamp", 0, 2)]


def test_runtime_bins_are_closed_on_the_left(spark):
    rows = spark.createDataFrame([(m,) for m in (60, 69, 70, 100, 160, None)], "runtime_minutes int")
    got = movies.runtime_histogram(rows).orderBy("bin").collect()
    assert [r["count"] for r in got] == [2, 1, 0, 0, 1, 0, 0, 0, 0, 1]
    assert (got[1]["lower"], got[9]["upper"]) == (70.0, 160.0)
    spread = math.sqrt(sum((m - 91.8) ** 2 for m in (60, 69, 70, 100, 160)) / 5)
    assert (got[0]["mean"], got[0]["std_low"], got[0]["std_high"]) == pytest.approx((91.8, 91.8 - spread, 91.8 + spread))


def test_price_correlation_ranks_and_selects(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(80, len(housing.DIAGNOSTIC_COLUMNS)))
    x[:, 3] = 1.0  # constant: no correlation
    price = 3 * x[:, 0] - x[:, 5] + rng.normal(size=80)
    rows = spark.createDataFrame([(*map(float, v), float(p)) for v, p in zip(x, price, strict=True)],
                                 ", ".join(f"{c} double" for c in [*housing.DIAGNOSTIC_COLUMNS, "price"]))
    got = {r["column_name"]: r for r in housing.price_correlation(rows).collect()}
    known = {c: abs(np.corrcoef(x[:, i], price)[0, 1]) for i, c in enumerate(housing.DIAGNOSTIC_COLUMNS) if i != 3}
    constant = got.pop(housing.DIAGNOSTIC_COLUMNS[3])
    assert (constant["abs_corr"], constant["selected"], constant["rank"]) == (None, False, len(x[0]))
    assert {c: r["abs_corr"] for c, r in got.items()} == pytest.approx(known)
    assert sorted(got, key=lambda c: got[c]["rank"]) == sorted(known, key=known.get, reverse=True)
    assert {c for c, r in got.items() if r["selected"]} == {c for c, r in known.items() if r > 0.5}


@pytest.mark.parametrize("classify", [housing.condition_knn_accuracy, housing.condition_svc])
def test_conditions_that_prices_separate_are_learned(spark, classify):
    rows = spark.createDataFrame([(i, 100 + i % 20 + 1000 * (i % 3), "abc"[i % 3]) for i in range(240)],
                                 "listing_id long, price long, condition string").withColumn("price", F.col("price").cast("double"))
    got = classify(rows).first()
    assert got["train_rows"] + got["test_rows"] == 240 and got["accuracy"] == 1.0 and got["majority_share"] < 0.55


@pytest.mark.parametrize("exact", [True, False])
def test_box_figures(spark, exact):
    rows = spark.createDataFrame([("a", float(v)) for v in (1, 2, 3, 4, 5, 6, 7, 8, 40)] + [("b", 5.0)], "city string, value double")
    got = {r["city"]: r for r in box_summary(rows, ["city"], exact=exact).collect()}
    assert [got["a"][c] for c in ("n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers")] == [9, 3, 5, 7, 1, 8, 1]
    assert [got["b"][c] for c in ("n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers")] == [1, 5, 5, 5, 5, 5, 0]
