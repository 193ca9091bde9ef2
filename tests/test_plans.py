"""Physical plan tests for regressions that still return correct results and fail only at scale."""

from __future__ import annotations

import re

import pytest

from tests.support import plan_of, settings
from tests.test_reports import REPORTS
from tillhouse.plans import approximate, audits, cleansing, quality, reports
from tillhouse.plans.star import Star
from tillhouse.sources import product_files

SINGLE_PLAN_JOBS = [
    *(report for report, _, _ in REPORTS),
    approximate.approx_best_sellers,
    approximate.approx_order_value_quantiles,
    approximate.approx_unique_customers,
    audits.audit_feed_outcomes,
    audits.feed_repeat_report,
    quality.check_references,
    quality.check_unique_keys,
    quality.customer_master_drift,
    quality.product_master_drift,
]


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield


def find_file_scans(plan: str, table: str) -> list[str]:
    return [
        node
        for node in plan.splitlines()
        if "FileScan" in node and f"{table}.parquet" in node
    ]


@pytest.mark.parametrize("job", SINGLE_PLAN_JOBS)
def test_plan_has_no_cross_join_python_udf_or_repeated_fact_scan(
    spark, small, no_broadcasts, job
):
    plan = plan_of(job(spark, small))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
    assert len(find_file_scans(plan, "fact_sales")) <= 1


@pytest.mark.parametrize(
    "job",
    [job for job in SINGLE_PLAN_JOBS if job is not approximate.approx_best_sellers],
)
def test_plan_does_not_force_broadcast_of_unbounded_tables(
    spark, small, no_broadcasts, job
):
    assert "Broadcast" not in plan_of(job(spark, small))


@pytest.mark.parametrize(
    "job",
    [
        cleansing.parse_feed_lines,
        quality.check_column_limits,
        product_files.check_product_file_headers,
    ],
)
def test_row_level_jobs_do_not_shuffle(spark, small, job):
    assert "Exchange" not in plan_of(job(spark, small))


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small):
    plan = plan_of(reports.weekend_revenue_by_age(spark, small))
    assert (
        "struct<customer_key:bigint,date_key:bigint,revenue:decimal(12,2)>"
        in find_file_scans(plan, "fact_sales")[0]
    )
    assert (
        "struct<customer_key:bigint,age_band:string>"
        in find_file_scans(plan, "dim_customer")[0]
    )
    assert "EqualTo(year_no,2017)" in find_file_scans(plan, "dim_date")[0]


def test_facts_are_aggregated_before_joining_large_dimension(
    spark, small, no_broadcasts
):
    join_subplan = plan_of(reports.revenue_by_demographics(spark, small)).split(
        "SortMergeJoin"
    )[1]
    assert re.search(
        r"HashAggregate\(keys=\[customer_key#\d+L\], functions=\[partial_sum",
        join_subplan,
    )


def test_salted_join_reads_no_extra_columns(spark, large, no_broadcasts):
    star = Star.open(spark, large)
    for plan in map(
        plan_of,
        (star.joined("product_id", "revenue"), star.revenue("order_id", "product_id")),
    ):
        assert (
            "_salt" in plan and "sales_id" not in find_file_scans(plan, "fact_sales")[0]
        )
