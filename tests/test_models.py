"""Tests that compare model fits with NumPy and backtest predictions on post-cutoff outcomes."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cartwheel.models import categories, delivery, queries
from cartwheel.models.regression import (
    feature_vector,
    fit_logistic_regression,
    with_probability,
)
from cartwheel.operators.sales import StoredSales
from cartwheel.sources.schemas import REVIEWS
from tests.odd_data import generate_edge_case_tables, write_tables
from tests.support import (
    assert_rows_equal,
    keyed,
    records,
    select,
    collect_sorted_tuples,
)

BEFORE_CUTOFF = f"order_purchase_timestamp < '{queries.CUTOFF}'"


def compute_roc_auc(df, label_col: str, probability_col: str) -> float:
    pdf = df.select(label_col, probability_col).dropna(subset=label_col).toPandas()
    is_positive = pdf[label_col].astype(bool)
    ranks = pdf[probability_col].rank()
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def test_freight_coefficients_match_least_squares_fit(spark, on_all_data):
    sql = """
        SELECT product_category_name, list([
            1, product_weight_g / 1e3,
            product_length_cm / 1e3 * product_height_cm * product_width_cm,
            (seller_state <> customer_state)::INTEGER, freight_value]::DOUBLE[])
        FROM lines
        WHERE COLUMNS('category_name|_state') IS NOT NULL AND COLUMNS('freight|_g$|_cm$') > 0
        GROUP BY 1 HAVING count(DISTINCT product_id) >= 5
    """

    def check(data_dir):
        expected = []
        for category, lines in select(sql, data_dir):
            features = np.array(lines)[:, :4]
            freight = np.array(lines)[:, 4]
            coefs, _, rank, _ = np.linalg.lstsq(features, freight)
            if rank == 4:
                expected.append(
                    (category, len(lines), *coefs, np.std(features @ coefs - freight))
                )
        assert_rows_equal(
            queries.freight_cost_model(spark, data_dir), expected, tolerance=1e-6
        )

    on_all_data(check)


def test_seller_ratings_match_ridge_regression_solution(spark, on_all_data):
    sql = """
        SELECT seller_id, category, avg(review_score)
        FROM lines JOIN raw_reviews USING (order_id)
        WHERE seller_id IS NOT NULL AND review_score BETWEEN 1 AND 5
        GROUP BY order_id, seller_id, category
    """

    def check(data_dir):
        ratings_pdf = pd.DataFrame(
            select(sql, data_dir), columns=["seller", "kind", "score"]
        )
        expected = []
        if len(ratings_pdf):
            design = pd.get_dummies(ratings_pdf[["seller", "kind"]]).to_numpy(float)
            regularized_gram = design.T @ design + 10 * np.eye(design.shape[1])
            mean = ratings_pdf.score.mean()
            effects = np.linalg.solve(
                regularized_gram, design.T @ (ratings_pdf.score - mean)
            )
            sellers_pdf = ratings_pdf.groupby("seller").score.agg(["size", "mean"])
            expected = list(
                zip(
                    sellers_pdf.index,
                    sellers_pdf["size"],
                    sellers_pdf["mean"],
                    mean + effects,
                )
            )
        assert_rows_equal(
            queries.seller_rating_adjusted(spark, data_dir), expected, tolerance=5e-4
        )

    on_all_data(check)


@pytest.mark.parametrize("outcome", [False, True])
def test_logistic_regression_predicts_constant_label(spark, tmp_path, outcome):
    df = spark.range(5).withColumn("features", feature_vector(F.col("id")))
    fit_logistic_regression(df, F.lit(outcome), f"{tmp_path}/model")
    scored_df = with_probability(df, f"{tmp_path}/model", "probability")
    assert_rows_equal(
        scored_df.select("probability").distinct(), [(float(outcome),)], tolerance=1e-3
    )


@pytest.fixture(scope="module")
def other_future_dir(tmp_path_factory):
    """Write edge-case extracts with an extra post-cutoff order and delayed December orders."""
    tables = generate_edge_case_tables()
    delayed_timestamps = ["2024-06-01 00:00:00"] * 3
    version_counts = Counter(row[0] for row in set(tables["raw_orders"]))
    tables["raw_orders"] = [
        (
            (*row[:4], *delayed_timestamps, row[7])
            if "2023-12" in (row[3] or "") and version_counts[row[0]] == 1
            else row
        )
        for row in tables["raw_orders"]
    ]
    tables["raw_orders"].append(("extra", "c1", "delivered", "2023-09-05", *[None] * 4))
    tables["raw_order_items"].append(("extra", 1, "p0", "s0", None, 10, 1))
    return write_tables(tmp_path_factory.mktemp("future"), tables)


@pytest.mark.parametrize(
    ("name", "key_length"),
    [
        ("late_delivery_risk", 1),
        ("delivery_time_estimate", 1),
        ("repeat_purchase_propensity", 1),
        ("category_demand_forecast", 2),
    ],
)
def test_predictions_have_no_data_leakage(
    spark, odd_dir, other_future_dir, name, key_length, side_by_side
):
    def check(name, key_length):
        query = getattr(queries, name)
        rows = collect_sorted_tuples(query(spark, odd_dir))
        perturbed_rows = collect_sorted_tuples(query(spark, other_future_dir))
        assert [row[:-1] for row in rows] != [row[:-1] for row in perturbed_rows]
        perturbed_predictions = {row[:key_length]: row[-1] for row in perturbed_rows}
        for row in rows:
            assert perturbed_predictions[row[:key_length]] == pytest.approx(row[-1])

    side_by_side(check)


def test_late_delivery_risk_meets_auc_threshold(spark, large_sample_dir):
    scored_df = queries.late_delivery_risk(spark, large_sample_dir)
    assert compute_roc_auc(scored_df, "was_late", "late_probability") >= 0.68


def test_delivery_estimates_beat_median_baseline(spark, large_sample_dir):
    sql = f"""
        SELECT median(days) FROM (
            SELECT DISTINCT order_id,
                   epoch(order_delivered_customer_date - order_purchase_timestamp) / 86400 AS days
            FROM lines WHERE order_delivered_customer_date < '{queries.CUTOFF}') WHERE days >= 0
    """
    [(median_days,)] = select(sql, large_sample_dir)
    pdf = queries.delivery_time_estimate(spark, large_sample_dir).dropna().toPandas()
    mae = (pdf.actual_days - pdf.predicted_days).abs().mean()
    assert mae <= 0.85 * (pdf.actual_days - median_days).abs().mean()


def test_repeat_purchase_propensity_meets_auc_threshold(spark, large_sample_dir):
    scored_df = queries.repeat_purchase_propensity(spark, large_sample_dir)
    assert compute_roc_auc(scored_df, "bought_again", "repeat_probability") >= 0.75


def test_category_imputation_beats_majority_class_baseline(spark, large_sample_dir):
    pdf = queries.category_imputation(spark, large_sample_dir).dropna().toPandas()
    baseline_accuracy = pdf.actual_category.value_counts(normalize=True).max()
    assert (
        pdf.actual_category == pdf.predicted_category
    ).mean() >= baseline_accuracy + 0.25


def test_category_imputation_is_unchanged_with_multiple_passes(
    spark, sample_dir, monkeypatch
):
    expected = collect_sorted_tuples(queries.category_imputation(spark, sample_dir))
    monkeypatch.setattr(categories, "CATEGORIES_PER_PASS", 20)
    assert (
        collect_sorted_tuples(queries.category_imputation(spark, sample_dir))
        == expected
    )


def test_demand_forecast_beats_last_week_baseline(spark, large_sample_dir):
    sql = """
        SELECT category, count(*) FROM lines
        WHERE date_trunc('week', purchase_date) = '2023-08-28' GROUP BY 1
    """
    pdf = queries.category_demand_forecast(spark, large_sample_dir).toPandas()
    last_week_units = pdf.category.map(dict(select(sql, large_sample_dir))).fillna(0)
    error = (pdf.actual_units - pdf.forecast_units).abs().sum()
    assert error <= 0.95 * (pdf.actual_units - last_week_units).abs().sum()


def test_buyer_segments_have_low_within_cluster_variance(
    spark, sample_dir, large_sample_dir
):
    for data_dir in (sample_dir, large_sample_dir):
        pdf = queries.buyer_segments(spark, data_dir).toPandas()
        points = np.c_[
            pdf.recency_days, np.log(pdf.frequency), np.log1p(pdf.monetary.clip(0))
        ]
        points = (points - points.mean(axis=0)) / points.std(axis=0)
        assert set(pdf.segment) == set(range(5))
        centroids = pd.DataFrame(points).groupby(pdf.segment).mean().to_numpy()
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert (
            squared_distances[pdf.index, pdf.segment].sum() <= 0.35 * (points**2).sum()
        )
        assert (squared_distances.argmin(axis=1) == pdf.segment).mean() >= 0.95


def get_purchases_by_buyer(data_dir: str, condition: str) -> dict[str, set[str]]:
    sql = f"""
        SELECT customer_unique_id, list(product_id) FROM lines
        WHERE product_id IS NOT NULL AND {condition} GROUP BY 1
    """
    return {buyer: set(products) for buyer, products in select(sql, data_dir)}


def get_recommendations_by_buyer(spark, data_dir: str) -> dict[str, list[tuple]]:
    recommendations = defaultdict(list)
    for buyer, *entry in collect_sorted_tuples(
        queries.product_recommendations(spark, data_dir)
    ):
        recommendations[buyer].append(entry)
    return recommendations


def test_recommends_top_ten_unpurchased_products_per_buyer(spark, on_all_data):
    def check(data_dir):
        purchases = get_purchases_by_buyer(data_dir, BEFORE_CUTOFF)
        recommendations = get_recommendations_by_buyer(spark, data_dir)
        catalogue = set().union(*purchases.values())
        assert recommendations.keys() == {
            buyer for buyer in purchases if purchases[buyer] != catalogue
        }
        for buyer, entries in recommendations.items():
            (ranks, products, scores), candidates = (
                zip(*entries),
                catalogue - purchases[buyer],
            )
            assert ranks == tuple(range(1, min(len(candidates), 10) + 1))
            assert len(candidates.intersection(products)) == len(ranks)
            assert list(scores) == sorted(scores, reverse=True)

    on_all_data(check)


def test_recommendations_beat_popularity_baseline(spark, large_sample_dir):
    purchases = get_purchases_by_buyer(large_sample_dir, BEFORE_CUTOFF)
    recommendations = get_recommendations_by_buyer(spark, large_sample_dir)
    buyer_counts = Counter(
        product for products in purchases.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    hits = baseline_hits = 0
    for buyer, holdout_products in get_purchases_by_buyer(
        large_sample_dir, f"NOT {BEFORE_CUTOFF}"
    ).items():
        if buyer in purchases:
            baseline = islice(
                (
                    product
                    for product in best_sellers
                    if product not in purchases[buyer]
                ),
                10,
            )
            baseline_hits += not holdout_products.isdisjoint(baseline)
            hits += not holdout_products.isdisjoint(
                product for _, product, _ in recommendations[buyer]
            )
    assert hits >= 1.5 * baseline_hits > 0


@pytest.fixture
def worded_messages(spark):
    # Synthetic tokenized messages covering two topics.
    words_expr = "if(id % 2 = 0, array('late', 'slow', 'shop'), array('torn', 'bent', 'shop')) AS words"
    return spark.range(400).selectExpr("id AS message", words_expr)


def test_delivery_estimates_are_accurate_for_slow_routes(spark, tmp_path):
    history_df = spark.range(200).selectExpr(
        "'s' AS seller_id",
        "'QR' AS seller_state",
        "if(id % 2 = 0, 'QR', 'far') AS customer_state",
        "id % 2 = 1 AS interstate",
        "1 AS month",
        "30d AS promised_days",
        "2d AS handling_days",
        "if(id % 2 = 0, 8d, 150d) AS actual_days",
    )
    delivery.train_delivery_time(history_df, str(tmp_path))
    estimates_df = delivery.estimate_delivery_time(history_df, str(tmp_path))
    results = collect_sorted_tuples(
        estimates_df.select("actual_days", "predicted_days").distinct()
    )
    assert [predicted for _, predicted in results] == pytest.approx([8, 150], rel=0.05)


def test_injected_anomaly_ranks_first_in_review_queue(spark, sample_dir, tmp_path):
    names = ("raw_orders", "raw_order_items", "raw_customers", "raw_payments")
    tables = {name: select(f"FROM {name}", sample_dir) for name in names}
    # A synthetic order: very large, approved before purchase, and underpaid in many tiny payments.
    tables["raw_orders"].append(
        ("odd", "c", "shipped", "2023-05-09", "2023-05-01", *[None] * 3)
    )
    tables["raw_customers"].append(("c", "b", None, None, None))
    tables["raw_order_items"] += [
        ("odd", 1, "p", "s", datetime(2023, 5, 9), 90_000, 0)
    ] * 40
    tables["raw_payments"] += [("odd", 1, "voucher", 24, 1)] * 25
    data_dir = write_tables(tmp_path, tables)
    queue = records(
        queries.order_anomaly_scores(spark, data_dir).orderBy("queue_position")
    )
    [(order_count,)] = select("SELECT count(DISTINCT order_id) FROM lines", data_dir)
    assert [row["queue_position"] for row in queue] == list(range(1, order_count + 1))
    assert queue[0]["order_id"] == "odd"


def test_every_order_gets_an_anomaly_score(spark, on_all_data):
    def check(data_dir):
        scored_df = queries.order_anomaly_scores(spark, data_dir)
        expected = select("SELECT DISTINCT order_id, true FROM lines", data_dir)
        assert_rows_equal(
            scored_df.selectExpr("order_id", "anomaly_score BETWEEN 0 AND 1e3"),
            expected,
        )

    on_all_data(check)
