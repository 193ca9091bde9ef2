"""Approximate aggregations using mergeable sketches, whose memory usage is independent of data size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import money, parsing
from tillhouse.plans.cleansing import read_feed
from tillhouse.plans.star import Star

_HLL_LG_CONFIG_K = 14
"""HyperLogLog with 2^14 registers has a standard error of 0.8%, so a 5% error is six standard deviations."""

_QUANTILE_ACCURACY = 2000
"""The relative rank error of a quantile is at most ``1 / _QUANTILE_ACCURACY``."""


def build_customer_sketch() -> Column:
    """Return an aggregate expression that builds a 16 KB HyperLogLog sketch of distinct customers."""
    return F.hll_sketch_agg("customer_key", _HLL_LG_CONFIG_K).alias("customers")


def merge_estimates() -> list[Column]:
    """Return aggregate expressions that sum ``transactions`` and merge customer sketches into one estimate."""
    return [
        F.expr("sum(transactions) AS transactions"),
        F.expr("hll_sketch_estimate(hll_union_agg(customers)) AS approx_customers"),
    ]


def approx_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per store and month to within 5%, with yearly and all-time rollups per store.

    Sketches are built once at monthly grain. The yearly (null month) and all-time (null year) rollups
    merge those sketches, so a customer active in several months is counted once.
    """
    group_cols = ["store_id", "year_no", "month_no"]
    facts = Star.open(spark, data_dir).joined(*group_cols, "customer_key")
    monthly_sketches = facts.groupBy(*group_cols).agg(
        F.expr("count(*) AS transactions"), build_customer_sketch()
    )
    return monthly_sketches.groupingSets(
        [group_cols, group_cols[:2], group_cols[:1]], *group_cols
    ).agg(*merge_estimates())


def approx_best_sellers(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Find products with at least ``min_share`` of the raw feed's lines, to identify best sellers and hot keys.

    A frequent-items pass yields at most ``2 / min_share`` candidates with no false negatives. A second
    pass counts only those candidates, so memory stays bounded regardless of product cardinality.
    """
    product_ids = read_feed(spark, data_dir).select(
        parsing.coalesce_empty("product_id").alias("product_id")
    )
    candidates = product_ids.freqItems(["product_id"], min_share / 2).selectExpr(
        "explode(product_id_freqItems) AS product_id"
    )
    line_counts = (
        product_ids.join(F.broadcast(candidates), "product_id", "left_semi")
        .groupBy("product_id")
        .count()
    )
    return (
        line_counts.withColumnRenamed("count", "approx_lines")
        .withColumn("total_lines", product_ids.selectExpr("count(*)").scalar())
        .filter(f"approx_lines >= {min_share:.10f}BD * total_lines")
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly median, 90th and 99th percentiles of order value, which are robust to outliers.

    An order that spans two months contributes a separate value to each.
    """
    month_cols = ["year_no", "month_no"]
    facts = Star.open(spark, data_dir).joined(*month_cols, "order_id", "revenue")
    orders = facts.groupBy(*month_cols, "order_id").agg(
        money.total("revenue").alias("order_value")
    )
    quantiles = F.percentile_approx(
        "order_value", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY
    ).alias("quantiles")
    return (
        orders.groupBy(*month_cols)
        .agg(F.expr("count(*) AS order_count"), quantiles)
        .selectExpr(
            *month_cols,
            "order_count",
            "quantiles[0] AS p50",
            "quantiles[1] AS p90",
            "quantiles[2] AS p99",
        )
    )
