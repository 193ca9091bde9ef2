"""Tests for the ML models, evaluated on held-out facts."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, timedelta
from math import isfinite
from random import Random

import numpy as np
import pytest

from tests.support import (
    query_rows,
    assert_matches_sql,
    assert_same_rows,
    make_dim_customer_row,
    make_dim_date_row,
    make_fact_row,
    product_member,
    write_tables,
)
from tillhouse.learning import recommendations
from tillhouse.learning.forecast import learn_category_forecast
from tillhouse.learning.repeat_purchase import learn_repeat_purchase
from tillhouse.learning.segments import learn_customer_segments
from tillhouse.plans.customers import customer_rfm_scores
from tillhouse.plans.customers_sql import CUSTOMER_ACTIVITY, CUSTOMER_RFM_SCORES
from tillhouse.plans.reports_sql import JOIN_CUSTOMERS, JOIN_DATES, JOIN_PRODUCTS
from tillhouse.schemas import DIMENSIONS


@pytest.fixture(scope="module")
def one_fact(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("one_fact"),
        fact_sales=[make_fact_row(1)],
        dim_customer=[make_dim_customer_row(1)],
        dim_product=[product_member(1)],
        dim_date=[make_dim_date_row(1, date(2017, 3, 4))],
    )


@pytest.fixture(params=["awkward", "one_fact", "empty"])
def thin_data(request) -> str:
    return request.getfixturevalue(request.param)


def get_purchases_by_customer(
    data_dir: str, date_condition: str
) -> dict[str, set[str]]:
    purchases_sql = f"SELECT customer_id, product_id FROM fact_sales {JOIN_CUSTOMERS} {JOIN_PRODUCTS} {JOIN_DATES} WHERE full_date {date_condition}"
    purchases = defaultdict(set)
    for customer, product in query_rows(data_dir, purchases_sql):
        purchases[customer].add(product)
    return purchases


def get_validated_recommendations(spark, data_dir: str) -> dict[str, list[str]]:
    """Return recommendations by customer, asserting each list is complete, ranked and excludes past purchases."""
    train_purchases = get_purchases_by_customer(data_dir, "< '2017-10-01'")
    sold_products = set().union(*train_purchases.values())
    rows_by_customer = defaultdict(list)
    for row in sorted(
        recommendations.learn_product_recommendations(spark, data_dir).collect()
    ):
        rows_by_customer[row.customer_id].append(row)
    assert set(rows_by_customer) <= set(train_purchases)
    for customer, purchased in train_purchases.items():
        products = {row.product_id for row in rows_by_customer[customer]}
        scores = [row.score for row in rows_by_customer[customer]]
        assert products <= sold_products - purchased and len(products) == min(
            10, len(sold_products - purchased)
        )
        assert [row.rank_no for row in rows_by_customer[customer]] == list(
            range(1, len(products) + 1)
        )
        assert scores == sorted(scores, reverse=True) and all(map(isfinite, scores))
    return {
        customer: [row.product_id for row in rows]
        for customer, rows in rows_by_customer.items()
    }


def get_validated_forecast(spark, data_dir: str) -> list:
    rows = learn_category_forecast(spark, data_dir).collect()
    baseline_sql = f"""
        SELECT product_category, coalesce(sum(quantity) FILTER (full_date >= '2017-11-06'), 0) / 28
        FROM fact_sales {JOIN_PRODUCTS} {JOIN_DATES} WHERE full_date < '2017-12-04' GROUP BY ALL
    """
    expected = [
        (category, date(2017, 12, day), mean)
        for category, mean in query_rows(data_dir, baseline_sql)
        for day in range(4, 32)
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(
        isfinite(row.forecast_quantity) and row.forecast_quantity >= 0 for row in rows
    )
    return rows


def get_validated_probabilities(spark, data_dir: str) -> list:
    rows = learn_repeat_purchase(spark, data_dir).collect()
    history_sql = f"""
        SELECT customer_id, count(DISTINCT order_id) FILTER (full_date < '2017-10-01') AS earlier,
               bool_or(full_date BETWEEN '2017-10-01' AND '2017-12-31')
        FROM fact_sales {JOIN_CUSTOMERS} {JOIN_DATES} GROUP BY ALL HAVING earlier > 0
    """
    assert_same_rows([row[:3] for row in rows], query_rows(data_dir, history_sql))
    assert all(0 <= row.probability <= 1 for row in rows)
    return rows


def test_rfm_quintile_scores_match_sql(spark, any_data):
    assert_matches_sql(
        customer_rfm_scores(spark, any_data), any_data, CUSTOMER_RFM_SCORES
    )


def test_segments_explain_most_of_the_variance(spark, medium):
    rows = learn_customer_segments(spark, medium).collect()
    features = np.array(
        [
            [row.recency_days, row.order_count, max(float(row.total_revenue), 0)]
            for row in rows
        ],
        float,
    )
    features[:, 1:] = np.log1p(features[:, 1:])
    scaled_features = (features - features.mean(0)) / features.std(0)
    labels = np.array([row.segment for row in rows])
    clusters = [scaled_features[labels == label] for label in range(6)]
    assert sum(map(len, clusters)) == len(rows)
    assert (
        sum(((cluster - cluster.mean(0)) ** 2).sum() for cluster in clusters)
        <= 0.3 * (scaled_features**2).sum()
    )
    assert clusters[0][:, 2].mean() < clusters[5][:, 2].mean()


def test_recommendations_beat_popularity_baseline(spark, medium):
    train_purchases = get_purchases_by_customer(medium, "< '2017-10-01'")
    holdout_purchases = get_purchases_by_customer(medium, ">= '2017-10-01'")
    buyer_counts = Counter(
        product for purchased in train_purchases.values() for product in purchased
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        customer: [product for product in best_sellers if product not in purchased][:10]
        for customer, purchased in train_purchases.items()
    }

    def count_hits(recommended: dict[str, list[str]]) -> int:
        return sum(
            len(holdout_purchases[customer].intersection(products))
            for customer, products in recommended.items()
        )

    assert count_hits(get_validated_recommendations(spark, medium)) >= 1.1 * count_hits(
        baseline
    )


@pytest.mark.parametrize("section", [4, 1024])
def test_recommendations_match_brute_force_scoring(spark, monkeypatch, section):
    monkeypatch.setattr(recommendations, "PRIOR_WEIGHTS", (4,))
    rng = Random(section)
    categories = {
        f"p{i}": rng.choice([None, "Toys", "Toys", "Tea", "Garden"]) for i in range(40)
    }
    baskets = {
        f"c{size}": rng.sample(list(categories), size)
        for size in (1, 2, 3, 5, 8, 13, 21, 34, 38, 40)
    }
    rows = [
        (customer, product, categories[product])
        for customer, purchased in baskets.items()
        for product in purchased
    ]
    buyer_counts = Counter(row[1] for row in rows)
    category_counts = Counter(row[2] for row in rows)

    expected = []
    for customer, purchased in baskets.items():
        customer_category_counts = Counter(categories[product] for product in purchased)
        scores = [
            buyer_counts[product]
            * (
                customer_category_counts[category] / category_counts[category]
                + 4 / len(rows)
            )
            for product, category in categories.items()
            if product not in purchased
        ]
        expected += [
            (customer, rank, score)
            for rank, score in enumerate(sorted(scores, reverse=True)[:5], 1)
        ]
    purchases_df = spark.createDataFrame(
        rows, "customer_id string, product_id string, product_category string"
    )
    recommendations_df = recommendations.recommend(
        purchases_df.drop("product_category"), purchases_df, 5, section
    )
    assert_same_rows(recommendations_df.drop("product_id"), expected)


@pytest.mark.parametrize("name, share", [("medium", 0.9), ("large", 0.85)])
def test_forecast_beats_trailing_average_baseline(spark, request, name, share):
    data_dir = request.getfixturevalue(name)
    daily_sales_sql = f"SELECT product_category, full_date, sum(quantity) FROM fact_sales {JOIN_PRODUCTS} {JOIN_DATES} GROUP BY ALL"
    actual = {
        (category, day): units
        for category, day, units in query_rows(data_dir, daily_sales_sql)
    }
    errors = [
        [abs(prediction - actual.get(row[:2], 0)) for prediction in row[2:]]
        for row in get_validated_forecast(spark, data_dir)
    ]
    baseline_error, forecast_error = np.sum(errors, axis=0)
    assert forecast_error <= share * baseline_error


def test_forecast_learns_weekend_seasonal_and_holiday_effects(spark, tmp_path):
    def get_daily_quantity(day: date) -> int:
        return (
            0
            if (day.month, day.day) == (12, 25)
            else (200 if day.weekday() > 4 else 100) * (1 + day.month // 12)
        )

    days = [
        day
        for offset in range(703)
        if get_daily_quantity(day := date(2016, 1, 1) + timedelta(offset))
    ]
    data_dir = write_tables(
        tmp_path,
        fact_sales=[
            make_fact_row(key, day=key, quantity=get_daily_quantity(day))
            for key, day in enumerate(days)
        ],
        dim_product=[product_member(1)],
        dim_date=[make_dim_date_row(key, day) for key, day in enumerate(days)],
    )
    for row in get_validated_forecast(spark, data_dir):
        assert row.forecast_quantity == pytest.approx(
            get_daily_quantity(row.forecast_date), rel=0.02
        )


def test_forecast_is_flat_for_short_history_with_outlier_date(spark, tmp_path):
    days = [
        date(2001, 1, 1),
        *(date(2017, 10, 1) + timedelta(offset) for offset in range(60)),
    ]
    data_dir = write_tables(
        tmp_path,
        fact_sales=[
            make_fact_row(key, day=key, quantity=100) for key in range(len(days))
        ],
        dim_product=[product_member(1)],
        dim_date=[make_dim_date_row(key, day) for key, day in enumerate(days)],
    )
    assert [
        row.forecast_quantity for row in get_validated_forecast(spark, data_dir)
    ] == pytest.approx([100] * 28)


def test_repeat_purchase_probabilities_beat_constant_baseline(spark, medium):
    rows = get_validated_probabilities(spark, medium)
    probabilities = np.array([row.probability for row in rows])
    labels = np.array([row.bought_again for row in rows])
    roc_auc = (
        np.sign(probabilities[labels][:, None] - probabilities[~labels]).mean() + 1
    ) / 2
    assert roc_auc >= 0.65
    assert ((probabilities - labels) ** 2).mean() <= 0.95 * labels.var()


@pytest.mark.parametrize(
    "job, start, outcome",
    [
        (recommendations.learn_product_recommendations, "2017-10-01", []),
        (learn_repeat_purchase, "2017-10-01", ["bought_again"]),
        (learn_category_forecast, "2017-12-04", []),
    ],
)
def test_holdout_facts_do_not_leak_into_training(
    spark, small, tmp_path, job, start, outcome
):
    train_dir = write_tables(
        tmp_path,
        files=2,
        fact_sales=query_rows(
            small,
            f"SELECT fact_sales.* FROM fact_sales {JOIN_DATES} WHERE full_date < '{start}'",
        ),
        **{
            dimension.table: query_rows(small, f"SELECT * FROM {dimension.table}")
            for dimension in DIMENSIONS
        },
    )
    assert_same_rows(
        job(spark, train_dir).drop(*outcome), job(spark, small).drop(*outcome)
    )


def test_all_models_handle_edge_case_or_empty_history(spark, thin_data):
    segments_df = learn_customer_segments(spark, thin_data)
    assert_matches_sql(
        segments_df.filter("segment BETWEEN 0 AND 5").drop("segment"),
        thin_data,
        CUSTOMER_ACTIVITY,
    )
    get_validated_recommendations(spark, thin_data)
    get_validated_forecast(spark, thin_data)
    get_validated_probabilities(spark, thin_data)
