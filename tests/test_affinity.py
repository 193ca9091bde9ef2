from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    make_fact_row,
    sort_rows,
    plan_of,
    product_member,
    write_tables,
)
from tillhouse.operators import pairs
from tillhouse.operators.graph import connected_components
from tillhouse.plans import affinity
from tillhouse.plans import affinity_sql as sql

JOBS = {
    affinity.product_pair_rules: sql.PRODUCT_PAIR_RULES,
    affinity.frequent_product_sets: sql.FREQUENT_PRODUCT_SETS,
    affinity.product_affinity_groups: sql.PRODUCT_AFFINITY_GROUPS,
    affinity.product_affinity_rank: sql.PRODUCT_AFFINITY_RANK,
}


def random_lines(seed: int) -> list[tuple[int, int]]:
    rng = Random(seed)
    basket_sizes = [rng.choice([1, 2, 3, 4, 5, 6, 14]) for _ in range(40)]
    return [
        (basket, rng.randrange(16))
        for basket, size in enumerate(basket_sizes)
        for _ in range(size)
    ]


def count_itemsets(order_lines: list[tuple[int, int]], sizes: range) -> Counter:
    baskets = defaultdict(set)
    for basket, item in order_lines:
        baskets[basket].add(item)
    return Counter(
        itemset
        for items in baskets.values()
        for size in sizes
        for itemset in combinations(sorted(items), size)
    )


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_reference_sql(spark, any_data, job):
    assert_matches_sql(job(spark, any_data), any_data, JOBS[job])


def test_top_pairs_match_reference_sql(spark, any_data):
    sort_columns = "orders_together product1_id product2_id"
    assert_matches_sql(
        affinity.top_product_pairs(spark, any_data),
        any_data,
        sql.TOP_PRODUCT_PAIRS,
        sort_columns,
    )


@pytest.mark.parametrize(
    "orders",
    [
        [[1], [2], [3, 3]],
        [[1, 2], [3, 4]],
        [list(range(1, 300)), [298, 299]],
        [[key] for key in range(1, 257) for _ in range(4)]
        + [[290, 291, 292, 293]] * 3
        + [[1, 2, 3, 4]] * 2,
        [[key] for key in range(10, 266) for _ in range(4)]
        + [[1, 2]] * 2
        + [[10, 11, 12, 13]] * 2,
    ],
    ids=[
        "no pair",
        "fewer than five",
        "one huge order",
        "winners are no best sellers",
        "a slow seller ties",
    ],
)
def test_top_pairs_with_sparse_cooccurrence(spark, tmp_path, orders):
    order_lines = [
        (f"o{order_number}", key)
        for order_number, product_keys in enumerate(orders)
        for key in product_keys
    ]
    data_dir = write_tables(
        tmp_path,
        fact_sales=[
            make_fact_row(sales_id, order_id, key)
            for sales_id, (order_id, key) in enumerate(order_lines)
        ],
        dim_product=[product_member(key) for key in range(1, 300)],
    )
    assert_matches_sql(
        affinity.top_product_pairs(spark, data_dir),
        data_dir,
        sql.TOP_PRODUCT_PAIRS,
        "product1_id product2_id",
    )


@pytest.mark.parametrize("min_count, limit", [(1, 4), (2, 1), (3, 4), (5, 6), (3, 100)])
def test_basket_size_limit_does_not_affect_pair_counts(spark, min_count, limit):
    order_lines = random_lines(min_count)
    actual_df = pairs.Baskets(
        spark.createDataFrame(order_lines, "basket int, item int"), limit
    ).frequent_pairs(min_count)
    expected = [
        (*pair, count)
        for pair, count in count_itemsets(order_lines, range(2, 3)).items()
        if count >= min_count
    ]
    assert sort_rows(actual_df) == sorted(expected)


def test_finds_itemsets_of_all_sizes_with_oversized_baskets(spark):
    order_lines = random_lines(0)
    actual_df = pairs.find_frequent_itemsets(
        spark.createDataFrame(order_lines, "basket int, item int"), 4, limit=5
    )
    expected = [
        (list(items), count)
        for items, count in count_itemsets(order_lines, range(2, 17)).items()
        if count >= 4
    ]
    assert max(len(items) for items, _ in expected) > 2
    assert sort_rows(actual_df) == sorted(expected)


def test_oversized_basket_is_counted_without_enumerating_its_pairs(spark):
    oversized_df = spark.range(200_000).selectExpr("0 AS basket", "int(id) AS item")
    regular_df = spark.createDataFrame(
        [(1, 5), (1, 6), (1, -1), (2, 5), (2, 6), (2, 7)], "basket int, item int"
    )
    assert sort_rows(
        pairs.Baskets(oversized_df.union(regular_df)).frequent_pairs(2)
    ) == [(5, 6, 3), (5, 7, 2), (6, 7, 2)]


def test_long_path_graph_is_one_connected_component(spark):
    nodes_df = spark.range(402).toDF("node")
    edges_df = spark.range(399).select(
        F.col("id").alias("node"), (F.col("id") + 1).alias("other")
    )
    components_df = (
        connected_components(nodes_df, edges_df)
        .groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
    )
    assert sorted(members for _, members in components_df.collect()) == [
        list(range(400)),
        [400],
        [401],
    ]


@pytest.mark.parametrize("limit", [4, 256])
def test_partition_count_scales_with_pair_count(spark, monkeypatch, limit):
    monkeypatch.setattr(pairs, "PAIRS_PER_TASK", 10, raising=False)
    baskets = [
        sorted({0, 1, 2 + basket_id % 5, 7 + basket_id % 7}) for basket_id in range(40)
    ] + [list(range(9))]
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    actual_df = pairs.Baskets(
        spark.createDataFrame(rows, "basket long, item long"), limit
    ).frequent_pairs(2)
    pair_counts = Counter(pair for items in baskets for pair in combinations(items, 2))
    assert sort_rows(actual_df) == sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= 2
    )
    assert actual_df.rdd.getNumPartitions() >= 24


@pytest.fixture
def tasks_of(spark, tmp_path, monkeypatch):
    """Provide a function that verifies a job on 60 order lines (3 per task) and returns its shuffle partition count."""
    fact_rows = [
        make_fact_row(sales_id, f"o{sales_id // 3}", sales_id % 3)
        for sales_id in range(60)
    ]
    data_dir = write_tables(
        tmp_path,
        fact_sales=fact_rows,
        dim_product=[product_member(key) for key in range(3)],
    )
    plans = []
    original_leading_rows = pairs.leading_rows

    def capture_plan(*args):
        plans.append(plan_of(df := original_leading_rows(*args)))
        return df

    def run_job(job) -> int:
        assert_matches_sql(job(spark, data_dir), data_dir, JOBS[job])
        return int(re.search(r"hashpartitioning\(basket#\d+, (\d+)\)", plans[0])[1])

    monkeypatch.setattr("tillhouse.session.ROWS_PER_TASK", 3, raising=False)
    monkeypatch.setattr(pairs, "leading_rows", capture_plan)
    return run_job


def test_affinity_groups_scale_shuffle_partitions_with_row_count(tasks_of):
    assert tasks_of(affinity.product_affinity_groups) == 20


def test_pair_rules_scale_shuffle_partitions_with_row_count(tasks_of):
    assert tasks_of(affinity.product_pair_rules) == 20


def test_frequent_itemsets_scale_shuffle_partitions_with_row_count(
    tasks_of, monkeypatch
):
    monkeypatch.setattr(pairs, "PAIRS_PER_TASK", 10, raising=False)
    assert tasks_of(affinity.frequent_product_sets) == 20
