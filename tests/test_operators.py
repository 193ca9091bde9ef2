from __future__ import annotations

from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tests.support import sort_rows, plan_of, settings
from tillhouse.operators.joins import (
    SkewJoinSalter,
    anti_join_history,
    lookup_join,
    chain_lookup_joins,
    deduplicate_and_join,
    prefilter_by_keys,
)
from tillhouse.operators.ranking import (
    RangeBuckets,
    first_per_key,
    get_lower_half_max,
    add_row_numbers,
    add_row_numbers_presorted,
    filter_top_ranked,
)
from tillhouse.session import run_concurrently
from tillhouse.storage.scratch import materialize

ROWS = 300_000


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which key 0 holds a third of the rows."""
    return spark.range(ROWS, numPartitions=16).selectExpr(
        "id AS line_no", "IF(id % 3 = 0, 0, id % 1000) AS key"
    )


@pytest.fixture
def members(spark):
    return spark.range(900).selectExpr("id AS key", "id * 2 AS value")


def test_small_lookup_table_is_broadcast(skewed, members):
    assert "BroadcastHashJoin" in plan_of(lookup_join(skewed, members, "key"))


def test_lookup_table_above_threshold_is_not_broadcast(spark, skewed, members):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        assert "Broadcast" not in plan_of(lookup_join(skewed, members, "key"))
        assert "Broadcast" not in plan_of(
            prefilter_by_keys(skewed, members.select("key"))
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, members, no_broadcasts, how):
    salted_df = lookup_join(skewed, members, "key", how)
    unsalted_df = skewed.join(members, "key", how)
    assert "_salt" in plan_of(salted_df)
    assert (
        salted_df.exceptAll(unsalted_df).isEmpty()
        and salted_df.count() == unsalted_df.count()
    )


def test_hot_key_is_spread_across_all_partitions(spark, skewed, members, no_broadcasts):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_sizes = (
            lookup_join(skewed, members, "key", "left")
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert max(size for _, size in partition_sizes) < 1.25 * ROWS / 8


def test_chained_joins_detect_hot_keys_from_single_sample(
    spark, skewed, members, no_broadcasts
):
    df = skewed.selectExpr(
        "*", "line_no % 900 AS even", "IF(line_no % 3 = 1, 7, line_no % 950) AS other"
    )
    lookups = [
        (members.toDF(key, f"{key}_value"), key) for key in ("key", "even", "other")
    ]
    with patch.object(
        SkewJoinSalter, "for_joins", wraps=SkewJoinSalter.for_joins
    ) as for_joins_spy:
        joined_df = chain_lookup_joins(df, lookups)
    assert for_joins_spy.call_count == 1
    assert [
        "_salt" in node for node in plan_of(joined_df).splitlines() if "Join" in node
    ] == [True, False, True]
    valid_df = joined_df.filter(
        "key_value = 2 * key AND even_value = 2 * even AND other_value = 2 * other"
    )
    assert valid_df.count() == df.filter("key < 900 AND other < 900").count()


def test_mismatched_join_key_types_raise_instead_of_dropping_rows(
    skewed, members, no_broadcasts
):
    int_keys_df = members.selectExpr("int(key) AS key")
    with pytest.raises(TypeError, match="bigint on one side and int on the other"):
        lookup_join(skewed, int_keys_df, "key")
    with pytest.raises(TypeError, match="bigint on one side and int on the other"):
        anti_join_history(int_keys_df, skewed.select("key"))


@pytest.mark.parametrize(
    "threshold",
    ["10MB", "1000", "-1"],
    ids=["small history", "small limit", "no broadcast"],
)
def test_anti_join_returns_unmatched_rows_for_every_strategy(spark, skewed, threshold):
    df = spark.range(0, 2000, 5).toDF("key")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert sort_rows(anti_join_history(df, skewed.select("key"))) == [
            (key,) for key in range(1000, 2000, 5)
        ]


@pytest.mark.parametrize("kind", ["int", "string"])
def test_first_per_key_keeps_entire_row_including_nulls(spark, kind):
    df = spark.createDataFrame(
        [(None, 7, 1), (None, 3, None), ("a", 5, 2)],
        "key string, line_no long, value int",
    )
    deduped_df = first_per_key(
        df.withColumn("value", df.value.cast(kind)), ["key"], copies="copies"
    )
    assert sort_rows(deduped_df.withColumn("value", deduped_df.value.cast("int"))) == [
        (None, 3, None, 2),
        ("a", 5, 2, 1),
    ]


def test_dedup_and_top_n_reduce_rows_before_shuffle(skewed):
    assert (
        "partial_min" in plan_of(first_per_key(skewed, ["key"])).split("Exchange")[-1]
    )
    assert (
        "WindowGroupLimit"
        in plan_of(filter_top_ranked(skewed, ["key"], "line_no", 5)).split("Exchange")[
            -1
        ]
    )


def test_row_numbers_are_sequential_across_partitions(spark, skewed):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        numbered_df = add_row_numbers(
            skewed, [F.desc("line_no")], "number", after=2**40
        )
    assert numbered_df.filter(f"number = {2**40 + ROWS} - line_no").count() == ROWS
    assert numbered_df.select(F.spark_partition_id()).distinct().count() == 8


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(5).count) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)


@pytest.mark.parametrize(
    "basket, shuffles",
    [("line_no DIV 7", 2), ("line_no % 2", 4)],
    ids=["spread", "hot"],
)
def test_dedup_reuses_join_shuffle_unless_duplicates_are_skewed(
    spark, skewed, members, no_broadcasts, basket, shuffles
):
    df = skewed.selectExpr("*", f"{basket} AS basket", "string(line_no) AS text")
    dedup_keys = ["basket", "key"]
    history_df = spark.createDataFrame(
        [(0, 0), (0, 0), (0, 2), (-1, 5)], "basket bigint, key bigint"
    )
    actual_df = deduplicate_and_join(df, dedup_keys, members, "key", history_df)
    assert plan_of(actual_df).count("Exchange") == shuffles
    expected_df = (
        first_per_key(df, dedup_keys)
        .join(history_df, dedup_keys, "left_anti")
        .join(members, "key")
    )
    assert sort_rows(actual_df.select(*expected_df.columns)) == sort_rows(expected_df)


def test_range_bucket_sort_evaluates_rows_once_and_balances_partitions(spark, skewed):
    eval_count = spark.sparkContext.accumulator(0)

    @F.udf("bigint")
    def count_calls(line_no):
        eval_count.add(1)
        return line_no

    buckets = RangeBuckets.of(skewed, "line_no")
    sorted_df = buckets.sort(
        skewed.filter("line_no % 100 = 0").select(
            count_calls("line_no").alias("line_no")
        )
    )
    partition_sizes = [
        row["count"]
        for row in sorted_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert eval_count.value == ROWS // 100
    assert len(partition_sizes) == len(buckets.cuts) + 1 and max(
        partition_sizes
    ) < 1.5 * min(partition_sizes)
    assert (
        add_row_numbers_presorted(sorted_df, "place")
        .filter("place = line_no DIV 100 + 1")
        .count()
        == ROWS // 100
    )


@pytest.mark.parametrize("count", [0, 1, 2, 7, 3_000_001])
def test_lower_half_max_is_exact_and_materializes_only_one_range(spark, count):
    materialized_dfs = []

    def materialize_and_track(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    squares_df = spark.range(count).selectExpr(
        f"({count} - id) * ({count} - id) AS line_no"
    )
    assert get_lower_half_max(squares_df, "line_no", materialize_and_track) == (
        (count // 2) ** 2 or None
    )
    assert sum(df.count() for df in materialized_dfs) < 1_000_000
