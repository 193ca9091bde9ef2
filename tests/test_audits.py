from __future__ import annotations

import pytest

from tests.support import (
    assert_matches_sql,
    make_fact_row,
    sort_rows,
    make_feed_row,
    make_product_master_row,
    product_member,
    write_tables,
)
from tillhouse.plans import audits, audits_sql, cleansing, quality, quality_sql
from tillhouse.plans.star import Star

CHECKS = {
    audits.audit_warehouse_totals: audits_sql.AUDIT_WAREHOUSE_TOTALS,
    audits.audit_feed_outcomes: audits_sql.AUDIT_FEED_OUTCOMES,
    audits.audit_line_differences: audits_sql.AUDIT_LINE_DIFFERENCES,
    audits.feed_repeat_report: audits_sql.FEED_REPEAT_REPORT,
    quality.check_references: quality_sql.CHECK_REFERENCES,
    quality.check_unique_keys: quality_sql.CHECK_UNIQUE_KEYS,
    quality.check_column_limits: quality_sql.CHECK_COLUMN_LIMITS,
    quality.product_master_drift: quality_sql.PRODUCT_MASTER_DRIFT,
    quality.customer_master_drift: quality_sql.CUSTOMER_MASTER_DRIFT,
}


@pytest.mark.parametrize("check", CHECKS)
def test_check_matches_reference_sql(spark, any_data, check):
    assert_matches_sql(check(spark, any_data), any_data, CHECKS[check])


@pytest.mark.parametrize("check", CHECKS)
def test_check_matches_reference_sql_with_broadcast_joins_disabled(
    spark, awkward, no_broadcasts, check
):
    assert_matches_sql(check(spark, awkward), awkward, CHECKS[check])


@pytest.mark.parametrize(
    "revenue, quantity, failed",
    [
        ("5.00", 2, []),
        ("5.99", 2, []),
        ("4.00", 2, ["revenue"]),
        ("5.00", 3, ["quantity"]),
    ],
)
def test_audit_passes_only_if_all_metrics_pass(
    spark, tmp_path, revenue, quantity, failed
):
    data_dir = write_tables(
        tmp_path,
        transaction_feed=[
            make_feed_row(1, quantity="2"),
            make_feed_row(2, quantity="9"),
            make_feed_row(3, quantity="8"),
        ],
        product_master=[
            make_product_master_row(1, "p1"),
            make_product_master_row(2, "p1", "99"),
        ],
        fact_sales=[make_fact_row(1, revenue=revenue, quantity=quantity)],
    )
    feed_df = cleansing.read_feed(spark, data_dir)
    products_df = cleansing.read_products(spark, data_dir)
    audit = audits.audit_totals(feed_df, products_df, Star.open(spark, data_dir).facts)
    assert [
        row.metric for row in audit.metrics.collect() if row.status == "FAIL"
    ] == failed
    assert (audit.passed, audit.dropped_repeats) == (not failed, 2)


def test_audit_handles_eleven_digit_price(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        transaction_feed=[make_feed_row(1)],
        product_master=[make_product_master_row(1, "p1", "12345678901")],
    )
    assert (
        audits.audit_warehouse_totals(spark, data_dir)
        .filter("metric = 'revenue'")
        .first()
        .expected
        == 12345678901
    )


def test_line_differences_are_classified_by_type(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        transaction_feed=[make_feed_row(key, product=f"p{key}") for key in (1, 2, 4, 5)]
        + [make_feed_row(9, order="not loaded")],
        product_master=[
            make_product_master_row(key, f"p{key}", "1") for key in range(1, 6)
        ],
        dim_product=[product_member(key) for key in range(1, 6)],
        fact_sales=[
            make_fact_row(sales_id, product=key)
            for sales_id, key in enumerate([1, 3, 4, 4])
        ]
        + [make_fact_row(9, "o1", 5, "1.01")],
    )
    differences_df = audits.audit_line_differences(spark, data_dir).select(
        "product_id", "problem"
    )
    assert sort_rows(differences_df) == [
        ("p2", "missing"),
        ("p3", "unexpected"),
        ("p4", "repeated"),
        ("p5", "different"),
    ]
