from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date
from random import Random

import pytest

from tests.support import (
    query_rows,
    make_dim_date_row,
    make_fact_row,
    make_feed_row,
    write_tables,
)
from tillhouse.plans import approximate
from tillhouse.plans.reports_sql import JOIN_DATES, JOIN_STORES
from tillhouse.streaming.monitor import stream_approx_customers


@pytest.fixture(scope="module")
def crowded(tmp_path_factory) -> str:
    """Write a dataset whose customer, order and product cardinalities are too high for any sketch to be exact."""
    rng = Random(3)
    products = [f"rare{index}" for index in range(40_000)] + [None] * 30 + [""] * 30
    products += [f"often{count}" for count in range(10, 120) for _ in range(count)]
    rng.shuffle(products)
    fact_rows = [
        make_fact_row(
            n,
            f"o{n // 2}",
            revenue=str(rng.randint(-50, 9999)),
            day=n % 3,
            customer=n % 50_021,
            store=n % 2,
        )
        for n in range(90_000)
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        files=2,
        transaction_feed=[
            make_feed_row(row_number, product=product)
            for row_number, product in enumerate(products)
        ],
        fact_sales=fact_rows,
        dim_store=[(key, 10 + key, "North", None) for key in (0, 1)],
        dim_date=[
            make_dim_date_row(0, date(2016, 5, 1)),
            make_dim_date_row(1, date(2017, 5, 1)),
            make_dim_date_row(2, date(2017, 6, 1)),
        ],
    )


@pytest.fixture(params=["awkward", "crowded", "empty"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def assert_customer_counts_close(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that fact counts match exactly and customer estimates are close. Rows must end with these two values."""
    estimates = {tuple(row[:-1]): row[-1] for row in actual}
    assert len(actual) == len(expected)
    for *group_key, customer_count in expected:
        assert abs(estimates[tuple(group_key)] - customer_count) <= max(
            0.05 * customer_count, 2
        )


def test_unique_customers_are_within_five_percent_at_every_rollup_level(spark, data):
    exact_sql = f"""
        SELECT store_id, year_no, month_no, count(*), count(DISTINCT customer_key)
        FROM fact_sales {JOIN_STORES} {JOIN_DATES} GROUP BY store_id, ROLLUP (year_no, month_no)
    """
    assert_customer_counts_close(
        approximate.approx_unique_customers(spark, data).collect(),
        query_rows(data, exact_sql),
    )


def test_streaming_unique_customers_are_within_five_percent(spark, data):
    exact_sql = """
        SELECT store_key, count(*), count(DISTINCT customer_key) FROM fact_sales
        GROUP BY ROLLUP (store_key) HAVING count(*) > 0
    """
    assert_customer_counts_close(
        stream_approx_customers(spark, data, files_per_batch=1).collect(),
        query_rows(data, exact_sql),
    )


def test_best_sellers_have_no_false_negatives_or_false_positives(spark, data):
    line_counts = Counter(
        product or ""
        for (product,) in query_rows(data, "SELECT product_id FROM transaction_feed")
    )
    total = line_counts.total()
    actual = approximate.approx_best_sellers(spark, data).collect()
    assert sorted(actual) == sorted(
        (product, count, total)
        for product, count in line_counts.items()
        if 1000 * count >= total
    )


def test_quantiles_are_observed_order_values_within_rank_tolerance(spark, data):
    monthly_order_values = query_rows(
        data,
        f"""SELECT year_no, month_no, list(total ORDER BY total)
            FROM (SELECT year_no, month_no, order_id, sum(revenue) AS total FROM fact_sales {JOIN_DATES} GROUP BY ALL)
            GROUP BY ALL ORDER BY ALL""",
    )
    actual = sorted(approximate.approx_order_value_quantiles(spark, data).collect())
    for row, (year, month, values) in zip(actual, monthly_order_values, strict=True):
        assert row[:3] == (year, month, len(values))
        rank_tolerance = 0.002 * len(values) + 1
        for quantile, value in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            assert value in values
            assert (
                bisect_left(values, value) + 1 - rank_tolerance
                <= quantile * len(values)
                <= bisect_right(values, value) + rank_tolerance
            )
