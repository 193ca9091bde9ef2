"""Reconcile the warehouse with its sources. Audits are read-only and report failed checks instead of raising."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import money, parsing
from tillhouse.operators.joins import lookup_join, chain_lookup_joins, prefilter_by_keys
from tillhouse.operators.ranking import first_per_key
from tillhouse.plans import cleansing
from tillhouse.plans.star import Star
from tillhouse.schemas import ORDER_LINE_KEY, TOTAL_TYPE
from tillhouse.session import run_concurrently, size_partitions_for
from tillhouse.sources.csv_files import FEED_HEADERS, PRODUCT_HEADERS, read_csv
from tillhouse.storage.scratch import checkpoint, materialize

log = logging.getLogger(__name__)

OUTCOMES = (
    "bad_quantity",
    "repeat",
    "unknown_product",
    "loaded_unknown_customer",
    "loaded",
)

_METRICS = ("rows", "revenue", "quantity")


@dataclass(frozen=True)
class AuditResult:
    """Reconciliation result: one row per metric, the overall pass/fail status, and the feed's duplicate count."""

    metrics: DataFrame
    passed: bool
    dropped_repeats: int


def audit_totals(feed: DataFrame, products: DataFrame, facts: DataFrame) -> AuditResult:
    """Reconcile the fact table's row count, revenue and quantity with the totals expected from the sources.

    A metric passes if the absolute difference is less than 1, so counts and quantities must match exactly.
    """
    lines = cleansing.filter_valid_lines(feed)
    deduplicated = first_per_key(lines, ORDER_LINE_KEY, copies="copies")
    is_known_product = F.col("known_product")
    expected = cleansing.join_products(
        deduplicated, products, "left", keys_like=lines
    ).select(
        F.expr("copies - 1 AS repeats"),
        F.when(is_known_product, 1).alias("expected_rows"),
        F.when(
            is_known_product, money.revenue("quantity", "exact_price", TOTAL_TYPE)
        ).alias("expected_revenue"),
        F.when(is_known_product, F.col("quantity")).alias("expected_quantity"),
    )
    actual = facts.selectExpr(
        "1 AS actual_rows", "revenue AS actual_revenue", "quantity AS actual_quantity"
    )
    combined = expected.unionByName(actual, allowMissingColumns=True)
    pass_conditions = {
        metric: f"abs(actual_{metric} - expected_{metric}) < 1" for metric in _METRICS
    }
    totals = combined.agg(*(money.total(name).alias(name) for name in combined.columns))
    summary = checkpoint(
        totals.withColumn("all_passed", F.expr(" AND ".join(pass_conditions.values())))
    )

    stack_args = ", ".join(
        f"'{metric}', expected_{metric}, actual_{metric}, {pass_conditions[metric]}"
        for metric in _METRICS
    )
    stacked = summary.selectExpr(
        f"stack({len(_METRICS)}, {stack_args}) AS (metric, expected, actual, passed)",
        "all_passed",
    )
    metrics = stacked.selectExpr(
        "metric",
        "expected",
        "actual",
        f"CAST(actual - expected AS {TOTAL_TYPE}) AS difference",
        "IF(passed, 'PASS', 'FAIL') AS status",
        "all_passed",
    )
    summary_row = summary.first()
    audit = AuditResult(metrics, summary_row.all_passed, int(summary_row.repeats))
    level, status = (
        (logging.INFO, "passed") if audit.passed else (logging.WARNING, "failed")
    )
    log.log(
        level,
        "audit %s; %d repeated lines were dropped from the feed",
        status,
        audit.dropped_repeats,
    )
    return audit


def audit_warehouse_totals(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Reconcile source totals with the full fact table in ``warehouse``, which defaults to ``data_dir``."""
    facts = Star.open(spark, warehouse or data_dir).facts
    return audit_totals(
        cleansing.read_feed(spark, data_dir),
        cleansing.read_products(spark, data_dir),
        facts,
    ).metrics


def audit_csv(
    spark: SparkSession,
    feed: str,
    products: str,
    warehouse: str,
    line_breaks: bool = True,
) -> DataFrame:
    """Reconcile totals from the feed and product master CSV files with a warehouse's full fact table."""
    cleaned_products = cleansing.clean_products(
        read_csv(spark, products, PRODUCT_HEADERS, line_breaks)
    )
    lines = read_csv(spark, feed, FEED_HEADERS, line_breaks)
    with size_partitions_for(spark, lines.count()):
        return audit_totals(
            lines, cleaned_products, Star.open(spark, warehouse).facts
        ).metrics


def audit_feed_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed lines by outcome: rejected, dropped as a duplicate, or loaded with or without a known customer.

    Every outcome has a row, and the line counts sum to the feed's row count.
    """
    feed = cleansing.fill_null_strings(cleansing.read_feed(spark, data_dir))
    lines = feed.select(
        "line_no",
        *ORDER_LINE_KEY,
        "customer_id",
        parsing.is_quantity("quantity").alias("readable"),
    )
    deduplicated = first_per_key(lines, [*ORDER_LINE_KEY, "readable"], copies="copies")
    products = cleansing.read_products(spark, data_dir).selectExpr(
        "product_id", "true AS known_product"
    )
    customers = cleansing.read_customers(spark, data_dir).selectExpr(
        "customer_id", "true AS known_customer"
    )
    deduplicated = chain_lookup_joins(
        deduplicated,
        [(products, "product_id"), (customers, "customer_id")],
        "left",
        keys_like=lines,
    )
    first_row_outcome = """
        CASE WHEN NOT readable THEN 'bad_quantity'
             WHEN known_product IS NULL THEN 'unknown_product'
             WHEN known_customer IS NULL THEN 'loaded_unknown_customer'
             ELSE 'loaded' END"""
    duplicate_outcome = "IF(readable, 'repeat', 'bad_quantity')"
    outcomes = deduplicated.selectExpr(
        "order_id",
        f"stack(2, {first_row_outcome}, 1L, {duplicate_outcome}, copies - 1) AS (outcome, lines)",
    ).filter("lines > 0")
    zero_counts = spark.sql(
        "VALUES " + ", ".join(f"(NULL, '{outcome}', 0L)" for outcome in OUTCOMES)
    )
    count_exprs = F.expr("sum(lines) AS line_count"), F.expr(
        "count(DISTINCT order_id) AS order_count"
    )
    return outcomes.union(zero_counts).groupBy("outcome").agg(*count_exprs)


def _get_common_orders(first: DataFrame, second: DataFrame) -> DataFrame:
    tagged_orders = first.selectExpr("order_id", "1 AS side").union(
        second.selectExpr("order_id", "2")
    )
    common_orders = (
        tagged_orders.groupBy("order_id")
        .agg(F.expr("bit_or(side) AS sides"))
        .filter("sides = 3")
    )
    return materialize(common_orders.select("order_id"))


def audit_line_differences(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Diagnose a failed audit with a line-level diff of orders that have both valid feed sales and fact rows.

    A mismatched line is ``missing`` from the fact table, ``unexpected`` or ``repeated`` in it, or
    ``different`` in quantity or revenue. Both tables are filtered to their common order IDs first, so only
    those orders' lines are deduplicated, joined and compared.
    """
    feed = cleansing.fill_null_strings(cleansing.read_feed(spark, data_dir))
    star = Star.open(spark, warehouse or data_dir)
    candidate_orders = _get_common_orders(feed, star.facts)
    tables = feed, star.facts.select("order_id", "product_key", "quantity", "revenue")
    lines, facts = run_concurrently(
        spark,
        *(
            partial(
                materialize, lookup_join(df, candidate_orders, "order_id", "left_semi")
            )
            for df in tables
        ),
    )
    expected = cleansing.build_sales(
        lines, cleansing.read_products(spark, data_dir)
    ).selectExpr(
        *ORDER_LINE_KEY,
        "bigint(quantity) AS expected_quantity",
        "revenue AS expected_revenue",
    )
    actual = (
        star.with_facts(facts)
        .totals(*ORDER_LINE_KEY)
        .toDF(*ORDER_LINE_KEY, "actual_revenue", "actual_quantity", "facts")
    )
    comparison = materialize(expected.join(actual, ORDER_LINE_KEY, "full"))
    common_orders = _get_common_orders(
        comparison.filter("expected_quantity IS NOT NULL"),
        comparison.filter("facts > 0"),
    )
    problem_expr = """
        CASE WHEN facts IS NULL THEN 'missing'
             WHEN expected_quantity IS NULL THEN 'unexpected'
             WHEN facts > 1 THEN 'repeated'
             WHEN actual_quantity <> expected_quantity OR actual_revenue <> expected_revenue THEN 'different'
        END AS problem"""
    measure_cols = (
        "expected_quantity",
        "actual_quantity",
        "expected_revenue",
        "actual_revenue",
    )
    mismatches = comparison.selectExpr(
        *ORDER_LINE_KEY, problem_expr, *measure_cols
    ).filter("problem IS NOT NULL")
    return lookup_join(mismatches, common_orders, "order_id", "left_semi")


def feed_repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate order lines and how many of the duplicates conflict with the first occurrence.

    Duplicates are detected using only the key columns, then grouped by content and counted. The earliest
    version is the baseline for detecting conflicts.
    """
    feed = cleansing.fill_null_strings(cleansing.read_feed(spark, data_dir))
    duplicate_keys = materialize(
        feed.groupBy(*ORDER_LINE_KEY).count().filter("count > 1").drop("count")
    )
    versions = (
        prefilter_by_keys(feed, duplicate_keys)
        .groupBy(*ORDER_LINE_KEY, "customer_id", "quantity", "order_date")
        .agg(
            F.expr("min(line_no) AS earliest"),
            F.expr("max(line_no) AS latest"),
            F.expr("count(*) AS copies"),
        )
    )
    return (
        versions.groupBy(*ORDER_LINE_KEY)
        .agg(
            F.expr("min(earliest) AS first_line_no"),
            F.expr("max(latest) AS last_line_no"),
            F.expr("sum(copies) - 1 AS repeats"),
            F.expr("sum(copies) - min_by(copies, earliest) AS conflicting_repeats"),
        )
        .filter("repeats > 0")
    )
