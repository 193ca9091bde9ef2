from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import (
    add_file,
    query_rows,
    assert_matches_sql,
    assert_same_rows,
    make_dim_customer_row,
    make_dim_date_row,
    make_fact_row,
    sort_rows,
    make_feed_row,
    make_product_master_row,
    plan_of,
    product_member,
    write_tables,
)
from tillhouse.plans import quality, reports, reports_sql
from tillhouse.storage.folders import Folder
from tillhouse.streaming.load import stream_load_new_warehouse
from tillhouse.warehouse import (
    admin,
    dimensions,
    dimensions_sql,
    drills,
    drills_sql,
    keys,
    keys_sql,
    maintenance,
    maintenance_sql,
    quarantine,
    quarantine_sql,
    takeover,
    takeover_sql,
)
from tillhouse.warehouse.store import Warehouse

MERGES = {
    dimensions.merge_dim_customer: dimensions_sql.MERGED_CUSTOMERS,
    dimensions.merge_dim_product: dimensions_sql.MERGED_PRODUCTS,
    dimensions.merge_dim_supplier: dimensions_sql.MERGED_SUPPLIERS,
    dimensions.merge_dim_store: dimensions_sql.MERGED_STORES,
    dimensions.merge_dim_date: dimensions_sql.MERGED_DATES,
}
JOBS = {
    drills.warehouse_setup: drills_sql.SETUP_INVENTORY,
    keys.assign_surrogate_keys: keys_sql.ASSIGN_SURROGATE_KEYS,
    maintenance.remove_double_loaded_facts: maintenance_sql.DUPLICATE_FACTS,
    maintenance.refresh_store_totals_from_feed: maintenance_sql.REFRESHED_STORE_TOTALS,
    maintenance.export_sales_detail: maintenance_sql.SALES_DETAIL,
    quarantine.replay_quarantined_lines: quarantine_sql.RECOVERED_LINES,
    takeover.import_warehouse: takeover_sql.IMPORT_OUTCOMES,
}


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_reference_sql(spark, any_data, job):
    assert_matches_sql(job(spark, any_data), any_data, JOBS[job])


@pytest.mark.parametrize("merge", MERGES)
def test_merge_inserts_only_new_rows_with_unused_surrogate_keys(spark, any_data, merge):
    merged_df = merge(spark, any_data)
    key_col = merged_df.columns[1]
    assert_matches_sql(
        merged_df.withColumn(key_col, F.when(~F.col("is_new"), F.col(key_col))),
        any_data,
        MERGES[merge],
    )
    dim_rows = merged_df.orderBy(key_col).collect()
    assert len({row[key_col] for row in dim_rows}) == len(dim_rows)
    assert [row.is_new for row in dim_rows] == sorted(row.is_new for row in dim_rows)


@pytest.mark.parametrize("merge", MERGES)
def test_merge_is_idempotent(spark, awkward, tmp_path, merge):
    first_run_rows = merge(spark, awkward, str(tmp_path)).collect()
    assert_same_rows(merge(spark, awkward, str(tmp_path)), first_run_rows)


def test_persisted_warehouse_serves_reports_and_prunes_year_partitions(
    spark, awkward, tmp_path
):
    location = str(tmp_path / "the shop's star")
    admin.create_warehouse(spark, location, "shop", history=awkward)
    assert_matches_sql(
        spark.table("shop.store_quarterly_sales"),
        awkward,
        reports_sql.STORE_QUARTERLY_SALES,
    )
    assert_matches_sql(
        reports.product_revenue_spikes(spark, location),
        awkward,
        reports_sql.PRODUCT_REVENUE_SPIKES,
    )
    single_year_df = reports.weekend_revenue_by_age(spark, location)
    assert "PartitionFilters: [isnotnull(sale_year" in plan_of(single_year_df)
    assert_matches_sql(single_year_df, awkward, reports_sql.WEEKEND_REVENUE_BY_AGE)

    with pytest.raises(ValueError, match="refuses the existing warehouse"):
        drills.warehouse_setup(spark, awkward, location)
    files_before = set(tmp_path.rglob("*.parquet"))
    assert {
        row.row_count
        for row in admin.reset_warehouse(spark, location, "shop").collect()
    } == {0}
    assert set(tmp_path.rglob("*.parquet")) == files_before


def test_create_warehouse_rejects_tables_owned_by_another_warehouse(spark, tmp_path):
    admin.create_warehouse(spark, str(tmp_path / "first"), "taken")
    with pytest.raises(ValueError, match="isn't part of the warehouse"):
        admin.create_warehouse(spark, str(tmp_path / "second"), "taken")


def test_repaired_facts_equal_input_minus_removed_duplicates(spark, awkward, tmp_path):
    removed_ids = {
        row.sales_id
        for row in maintenance.remove_double_loaded_facts(
            spark, awkward, str(tmp_path)
        ).collect()
    }
    repaired_df = spark.read.parquet(str(tmp_path / "fact_sales/version-1"))
    assert_same_rows(
        repaired_df,
        [
            row
            for row in query_rows(awkward, "SELECT * FROM fact_sales")
            if row[0] not in removed_ids
        ],
    )
    assert removed_ids and maintenance.find_duplicate_facts(repaired_df).isEmpty()


def test_store_totals_include_late_sales_and_ignore_replayed_feed(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        transaction_feed=[make_feed_row(1)],
        product_master=[make_product_master_row(1, "p1")],
    )

    def refresh() -> list[tuple]:
        return sort_rows(
            maintenance.refresh_store_totals_from_feed(
                spark, data_dir, str(tmp_path / "totals")
            )
        )

    assert refresh() == refresh() == [(1, 2018, 1, Decimal("2.50"), 1)]
    add_file(
        data_dir,
        "transaction_feed",
        [
            make_feed_row(2, "new", day="2018-07-01"),
            make_feed_row(3, "late"),
            make_feed_row(4, quantity="9"),
        ],
    )
    assert refresh() == [
        (1, 2018, 1, Decimal("5.00"), 2),
        (1, 2018, 3, Decimal("2.50"), 1),
    ]


@pytest.fixture
def small_star(tmp_path) -> str:
    """Write a star schema with one row per dimension and an empty fact table, and return its path."""
    return write_tables(
        tmp_path / "data",
        product_master=[make_product_master_row(1, "p1")],
        dim_customer=[make_dim_customer_row(1)],
        dim_product=[product_member(1)],
        dim_supplier=[(1, 1, "Acme")],
        dim_store=[(1, 1, "North", None)],
        dim_date=[make_dim_date_row(1, date(2018, 3, 4))],
    )


def test_store_totals_include_facts_loaded_between_refreshes(
    spark, small_star, tmp_path
):
    def append_and_refresh(
        feed_rows: list[tuple], fact_rows: list[tuple]
    ) -> list[tuple]:
        add_file(small_star, "transaction_feed", feed_rows)
        add_file(small_star, "fact_sales", fact_rows)
        return sort_rows(
            maintenance.refresh_store_totals_from_feed(
                spark, small_star, str(tmp_path / "totals")
            )
        )

    pending_totals = (1, 2018, 3, Decimal("2.50"), 1)
    assert append_and_refresh(
        [make_feed_row(1, "pending", day="2018-07-01")], [make_fact_row(5, "old")]
    ) == [(1, 2018, 1, 1, 1), pending_totals]
    assert append_and_refresh(
        [make_feed_row(2, "both")], [make_fact_row(6, "both", revenue="2.50")]
    ) == [(1, 2018, 1, Decimal("3.50"), 2), pending_totals]
    assert append_and_refresh(
        [], [make_fact_row(7, "pending", revenue="2.00"), make_fact_row(4, "late")]
    ) == [(1, 2018, 1, Decimal("6.50"), 4)]


def test_export_rerun_replaces_previous_export_for_all_readers(
    spark, small, awkward, tmp_path
):
    maintenance.export_sales_detail(spark, small, str(tmp_path))
    export_df = maintenance.export_sales_detail(spark, awkward, str(tmp_path))
    for path in (tmp_path, tmp_path / "sales_detail"):
        assert_matches_sql(
            spark.read.parquet(str(path)).select(export_df.columns),
            awkward,
            maintenance_sql.SALES_DETAIL,
        )
    assert (tmp_path / "sales_detail/year_no=2017/month_no=6").is_dir()
    assert list(tmp_path.glob("_replaced/**/*.parquet"))


def test_export_does_not_overwrite_unrelated_directory(spark, awkward, tmp_path):
    (tmp_path / "sales_detail").mkdir()
    with pytest.raises(FileExistsError, match="isn't an earlier export"):
        maintenance.export_sales_detail(spark, awkward, str(tmp_path))


def test_import_cascades_rejections_and_supports_subsequent_loads(
    spark, small_star, tmp_path
):
    location = str(tmp_path / "star")
    add_file(small_star, "dim_supplier", [(2, 1, "Acme again")])
    add_file(
        small_star,
        "dim_product",
        [(2, "p2", None, Decimal(1), 2, 9), (3, "p2", None, Decimal(1), 1, 1)],
    )
    fact_rows = [
        make_fact_row(1),
        make_fact_row(2, product=2, day=9),
        make_fact_row(3, customer=9, product=9),
        make_fact_row(4, day=9),
    ]
    add_file(small_star, "fact_sales", fact_rows)
    for _ in range(2):
        outcomes_df = takeover.import_warehouse(spark, small_star, location)
        assert outcomes_df.count() == 12 and sort_rows(
            outcomes_df.filter("outcome <> 'stored'")
        ) == [
            ("dim_product", 2, "no_supplier"),
            ("dim_product", 3, "repeated_id"),
            ("dim_supplier", 2, "repeated_id"),
            ("fact_sales", 2, "no_product"),
            ("fact_sales", 3, "no_customer"),
            ("fact_sales", 4, "no_date"),
        ]
    reject_tables = quarantine.Quarantine.of(Warehouse(spark, location)).refused
    assert sort_rows(reject_tables["dim_supplier"].read()) == [
        (2, 1, "Acme again", "repeated_id")
    ]

    add_file(small_star, "transaction_feed", [make_feed_row(1), make_feed_row(2, "o2")])
    assert sort_rows(
        stream_load_new_warehouse(spark, small_star, location).select("order_id")
    ) == [("o1",), ("o2",)]
    assert all(
        row.passed for row in quality.check_references(spark, location).collect()
    )


def test_quarantine_replay_is_idempotent_and_retains_unmatched_lines(
    spark, awkward, tmp_path
):
    for _ in range(2):
        recovered_df = quarantine.replay_quarantined_lines(
            spark, awkward, str(tmp_path)
        )
        assert_matches_sql(recovered_df, awkward, quarantine_sql.RECOVERED_LINES)
    quarantined_df = quarantine.Quarantine(Folder(spark, tmp_path)).waiting()
    unknown_product_ids = {
        row.product_id
        for row in quarantined_df.filter("reason = 'unknown_product'").collect()
    }
    assert "never listed" in unknown_product_ids and not unknown_product_ids & {
        "late1",
        "late2",
    }
    assert quarantined_df.count() + recovered_df.count() == len(
        query_rows(awkward, quarantine_sql.REJECTED_LINES)
    )
