from __future__ import annotations

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    add_file,
    query_rows,
    assert_matches_sql,
    assert_same_rows,
    sort_rows,
    make_feed_row,
    make_customer_master_row,
    make_product_master_row,
    delete_last_checkpoint_commit,
    plan_of,
    write_tables,
)
from tillhouse.plans import adhoc, quality, reports
from tillhouse.plans.cleansing import read_feed
from tillhouse.plans.star import Star
from tillhouse.schemas import DIMENSIONS, STAR_TABLES
from tillhouse.storage.folders import ProgressMarker, Folder
from tillhouse.storage.tables import AppendTable
from tillhouse.streaming import load
from tillhouse.streaming.monitor import KpiBoard
from tillhouse.warehouse import (
    admin,
    drills,
    drills_sql,
    loader,
    loader_sql,
    quarantine_sql,
)
from tillhouse.warehouse.loader import Loader, read_stored_sales
from tillhouse.warehouse.quarantine import Quarantine
from tillhouse.warehouse.store import Warehouse

pytestmark = pytest.mark.usefixtures("few_partitions")


@pytest.fixture
def location(tmp_path) -> str:
    return str(tmp_path / "ware house")


@pytest.fixture
def two_batches(tmp_path) -> str:
    """A six-line feed. The last three add a new member to every dimension, a duplicate and an invalid quantity."""
    feed_rows = [
        make_feed_row(1),
        make_feed_row(2, "o2", "p9"),
        make_feed_row(3, "o3", quantity="2"),
    ]
    feed_rows += [
        make_feed_row(4, "o4", "p2", customer="c2", day="2019-01-01"),
        make_feed_row(5, quantity="7"),
        make_feed_row(6, "o6", quantity="x"),
    ]
    return write_tables(
        tmp_path / "data",
        transaction_feed=feed_rows,
        product_master=[
            make_product_master_row(1, "p1"),
            make_product_master_row(
                2, "p2", "10", supplier=("2", "B"), store=("2", "S")
            ),
        ],
        customer_master=[make_customer_master_row(1, "c1")],
    )


def assert_warehouse_integrity(warehouse: Warehouse) -> None:
    """Assert that keys are unique and each dimension contains exactly the members referenced by the facts."""
    facts = warehouse.facts.read().collect()
    assert len({fact.sales_id for fact in facts}) == len(facts)
    for dimension in DIMENSIONS:
        members = warehouse.members(dimension).collect()
        assert sorted(member[dimension.key] for member in members) == sorted(
            {fact[dimension.key] for fact in facts}
        )
        assert len({member[dimension.natural_key] for member in members}) == len(
            members
        )


def collect_tables(warehouse: Warehouse) -> dict[str, set[tuple]]:
    return {
        name: set(sort_rows(table.read())) for name, table in warehouse.tables.items()
    }


def test_initial_load_writes_each_sale_exactly_once(spark, any_data, location):
    assert_matches_sql(
        load.stream_load_new_warehouse(spark, any_data, location),
        any_data,
        loader_sql.LOADED_SALES,
    )
    warehouse = Warehouse(spark, location)
    assert_warehouse_integrity(warehouse)
    assert_matches_sql(
        Quarantine.of(warehouse).lines(), any_data, quarantine_sql.REJECTED_LINES
    )
    assert_matches_sql(
        reports.kpi_snapshot(spark, location),
        any_data,
        loader_sql.LOADED_HEADLINE_FIGURES,
    )


def test_incremental_load_preserves_history_and_is_idempotent(
    spark, awkward, location, no_broadcasts
):
    for _ in range(2):
        appended_df = load.stream_load_existing_warehouse(spark, awkward, location)
        assert_matches_sql(appended_df, awkward, loader_sql.APPENDED_SALES)
    warehouse = Warehouse(spark, location)
    for table, schema in STAR_TABLES.items():
        history = query_rows(awkward, f"SELECT * FROM {table}")
        assert_same_rows(warehouse.imported(table).select(*schema), history)
        new_keys = [row[0] for row in warehouse.loaded(table).collect()]
        assert len(set(new_keys)) == len(new_keys) and min(new_keys) > max(
            row[0] for row in history
        )
    reference_checks = (
        quality.check_references(spark, path).drop("checked_rows")
        for path in (location, awkward)
    )
    assert_same_rows(*reference_checks)


def test_load_deduplicates_against_other_loads_and_ingests_late_files(
    spark, tmp_path, location
):
    product_rows = [make_product_master_row(1, "p1")]
    data_dir = write_tables(
        tmp_path / "data",
        transaction_feed=[make_feed_row(30, "own")],
        product_master=product_rows,
    )
    other_data_dir = write_tables(
        tmp_path / "other",
        transaction_feed=[make_feed_row(1, "foreign")],
        product_master=product_rows,
    )
    load.stream_load_new_warehouse(spark, data_dir, location)
    loader.load_and_audit(spark, other_data_dir, location)
    add_file(
        data_dir,
        "transaction_feed",
        [
            make_feed_row(20, "late"),
            make_feed_row(21, "foreign"),
            make_feed_row(40, "new"),
            make_feed_row(41, "own"),
        ],
    )
    sales_df = load.stream_load_new_warehouse(spark, data_dir, location)
    assert sorted(row.order_id for row in sales_df.collect()) == [
        "foreign",
        "late",
        "new",
        "own",
    ]


def test_per_batch_reads_and_listings_stay_constant_as_history_grows(
    spark, tmp_path, location, monkeypatch
):
    feed_rows = [make_feed_row(line_no, f"o{line_no}") for line_no in range(5)]
    data_dir = write_tables(
        tmp_path / "data",
        transaction_feed=feed_rows,
        product_master=[make_product_master_row(1, "p1")],
    )
    io_counts = [Counter()]

    def instrument_method(cls, method_name, measure):
        original = getattr(cls, method_name)

        def wrapper(instance, *args):
            result = original(instance, *args)
            io_counts[-1][method_name] += measure(instance, *args, result=result) or 0
            return result

        monkeypatch.setattr(cls, method_name, wrapper)

    instrument_method(
        AppendTable,
        "read_commits",
        lambda table, commit_numbers, result: "sales_id" in table.schema
        and len(commit_numbers),
    )
    instrument_method(
        Folder,
        "names",
        lambda folder, result: "generation-" in str(folder) and len(result),
    )
    instrument_method(
        load.StreamingLoad,
        "write_batch",
        lambda *_, result: io_counts.append(Counter()),
    )
    assert (
        load.stream_load_new_warehouse(spark, data_dir, location, batch_lines=1).count()
        == 5
    )
    # Only the latest commit is read, to get the maximum surrogate key.
    assert (
        io_counts[2] == io_counts[3] == io_counts[4]
        and io_counts[4]["read_commits"] == 1
    )


def test_load_recovers_from_failure_after_fact_commit(
    spark, two_batches, location, monkeypatch
):
    original_set = ProgressMarker.set

    def fail_in_second_batch(marker, batch_id, *counters):
        if batch_id == 1:
            raise OSError("storage is away")
        original_set(marker, batch_id, *counters)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="storage is away"
    ):
        patch.setattr(ProgressMarker, "set", fail_in_second_batch)
        load.stream_load_new_warehouse(spark, two_batches, location)
    assert Warehouse(spark, location).facts.commits() == [1, 2]
    sales_df = load.stream_load_new_warehouse(spark, two_batches, location)
    assert_matches_sql(sales_df, two_batches, loader_sql.LOADED_SALES)


def test_master_supplement_recovers_quarantined_lines_exactly_once(
    spark, awkward, location
):
    loader.load_and_audit(spark, awkward, location)
    for _ in range(2):
        recovered_df = loader.load_recovered_lines(spark, awkward, location)
        assert_matches_sql(recovered_df, awkward, quarantine_sql.RECOVERED_LINES)
    warehouse = Warehouse(spark, location)
    assert (
        warehouse.facts.read().count()
        == len(query_rows(awkward, loader_sql.LOADED_SALES)) + recovered_df.count()
    )
    assert_warehouse_integrity(warehouse)


def test_load_passes_audit(spark, any_data):
    assert_matches_sql(
        loader.load_and_audit(spark, any_data), any_data, loader_sql.PASSED_AUDIT
    )


def test_restart_drill_loads_each_sale_exactly_once(spark, awkward, location):
    product_sales_df = drills.stream_load_restart(spark, awkward, location)
    assert_matches_sql(product_sales_df, awkward, drills_sql.LOADED_SALES_PER_PRODUCT)
    warehouse = Warehouse(spark, location)
    assert_warehouse_integrity(warehouse)
    assert_matches_sql(
        Quarantine.of(warehouse).lines(), awkward, quarantine_sql.REJECTED_LINES
    )


def test_restart_drill_injects_crash_without_sales_and_raises_if_none_occurs(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(tmp_path, transaction_feed=[make_feed_row(1, quantity="x")])
    assert drills.stream_load_restart(spark, data_dir).isEmpty()
    monkeypatch.setattr(drills._CrashingLoader, "_crash_if_due", lambda self: None)
    with pytest.raises(RuntimeError, match="never crashed"):
        drills.stream_load_restart(spark, data_dir)


@pytest.mark.parametrize("name", ["awkward", "empty"])
@pytest.mark.parametrize(
    "drill, statement",
    [
        (drills.load_across_compaction, drills_sql.SALES_AROUND_COMPACTION),
        (drills.keep_views_current, drills_sql.FIGURES_AT_EACH_STAGE),
    ],
    ids=["compaction", "views"],
)
def test_drill_matches_sql(spark, request, drill, statement, name):
    data_dir = request.getfixturevalue(name)
    assert_matches_sql(drill(spark, data_dir), data_dir, statement)


def test_registered_views_reflect_each_committed_batch(spark, two_batches, location):
    Warehouse.setup(spark, location).register("current")
    adhoc.register_views(spark, location)
    snapshots = []

    def record_snapshot() -> None:
        tables = "current.dim_product", "current.fact_sales", "FactSales"
        count_queries = (f"(SELECT count(*) FROM {name})" for name in tables)
        sum_queries = (
            f"(SELECT sum(total_quantity) FROM {prefix}store_quarterly_sales)"
            for prefix in ("current.", "")
        )
        snapshots.append(
            tuple(
                spark.sql(f"SELECT {', '.join([*count_queries, *sum_queries])}").first()
            )
        )

    class SpyLoader(Loader):
        def commit_facts(self, sales, merge):
            record_snapshot()
            super().commit_facts(sales, merge)

    spy_loader = SpyLoader.from_tables(Warehouse(spark, location), two_batches)
    load.StreamingLoad(spy_loader).replay(read_feed(spark, two_batches))
    record_snapshot()
    Warehouse(spark, location).reset()
    record_snapshot()
    assert snapshots == [
        (1, 0, 0, None, None),
        (2, 2, 2, 3, 3),
        (2, 3, 3, 4, 4),
        (0, 0, 0, None, None),
    ]


def test_parses_dates_with_custom_formats_and_reports_fallbacks(
    spark, tmp_path, caplog
):
    raw_dates = ["04.03.2018", "2018-03-04T10:20:30", "01.01.2017", "2018-03-04", None]
    feed_rows = [
        make_feed_row(line_no, f"o{line_no}", day=raw_date)
        for line_no, raw_date in enumerate(raw_dates)
    ]
    data_dir = write_tables(
        tmp_path,
        transaction_feed=feed_rows,
        product_master=[make_product_master_row(1, "p1")],
    )
    custom_format_loader = Loader.from_tables(
        Warehouse.setup(spark), data_dir, ["dd.MM.yyyy", "yyyy-MM-dd'T'HH:mm:ss"]
    )
    fallback_date = date(2017, 1, 1)
    parsed_date = date(2018, 3, 4)
    format_counts_df = load.load_and_count_date_formats(
        custom_format_loader, read_feed(spark, data_dir)
    )
    assert sort_rows(format_counts_df) == [
        (0, fallback_date, 2, 2),
        (1, fallback_date, 1, 1),
        (1, parsed_date, 1, 1),
        (2, parsed_date, 1, 1),
    ]
    assert (
        custom_format_loader.defaulted_dates == 2 and "no readable date" in caplog.text
    )


@pytest.mark.parametrize("failing_table", ["dim_supplier", "rejected"])
def test_load_resumes_after_write_failure(
    spark, two_batches, location, monkeypatch, failing_table
):
    original_append = AppendTable.append_or_fail

    def fail_in_second_batch(table, *args):
        if str(table.folder).endswith(failing_table) and table.commits():
            raise OSError("storage is away")
        return original_append(table, *args)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="storage is away"
    ):
        patch.setattr(AppendTable, "append_or_fail", fail_in_second_batch)
        load.stream_load_new_warehouse(spark, two_batches, location)
    warehouse = Warehouse(spark, location)
    tables_at_failure = collect_tables(warehouse)
    assert all(
        row.passed for row in quality.check_references(spark, location).collect()
    )

    sales_df = load.stream_load_new_warehouse(spark, two_batches, location)
    assert_matches_sql(sales_df, two_batches, loader_sql.LOADED_SALES)
    assert_matches_sql(
        Quarantine.of(warehouse).lines(), two_batches, quarantine_sql.REJECTED_LINES
    )
    assert all(
        tables_at_failure[name] <= rows
        for name, rows in collect_tables(warehouse).items()
    )
    assert_warehouse_integrity(warehouse)


def test_concurrent_write_conflict_raises_without_duplicating_facts(
    spark, two_batches, location
):
    feed_df = read_feed(spark, two_batches)

    class ConflictingLoader(Loader):
        def commit_facts(self, sales, merge):
            Loader.from_tables(Warehouse(spark, location), two_batches).load(feed_df)
            super().commit_facts(sales, merge)

    with pytest.raises(OSError, match="is another job writing there"):
        ConflictingLoader.from_tables(
            Warehouse.setup(spark, location), two_batches
        ).load(feed_df)
    assert_matches_sql(
        reports.kpi_snapshot(spark, location),
        two_batches,
        loader_sql.LOADED_HEADLINE_FIGURES,
    )


def test_live_kpis_update_per_batch_and_are_idempotent_on_replay(
    spark, two_batches, tmp_path
):
    def run_load() -> KpiBoard:
        warehouse = Warehouse.setup(spark, str(tmp_path / "star"))
        tracker = KpiBoard.of(warehouse)
        job = load.StreamingLoad(
            Loader.from_tables(warehouse, two_batches), board=tracker
        )
        job.replay(read_feed(spark, two_batches))
        return tracker

    run_load()
    delete_last_checkpoint_commit(tmp_path / "star/progress-1/feed")
    kpi_table = run_load().figures
    published_kpis = [
        tuple(spark.read.parquet(str(kpi_table.commit_folder(commit_no))).first())
        for commit_no in kpi_table.commits()
    ]
    assert published_kpis == [(2, Decimal("7.50"), 1), (3, Decimal("17.50"), 2)]

    (tmp_path / "star/progress-1/feed/checkpoint").rename(tmp_path / "mislaid")
    with pytest.raises(RuntimeError, match="has progress but no checkpoint"):
        run_load()


@pytest.mark.parametrize("name", ["awkward", "empty"])
def test_final_live_kpis_match_sql(spark, request, name):
    data_dir = request.getfixturevalue(name)
    assert_matches_sql(
        load.load_with_live_kpis(spark, data_dir),
        data_dir,
        loader_sql.LOADED_HEADLINE_FIGURES,
    )


def test_quarantined_line_takes_precedence_over_duplicate_once_product_is_added(
    spark, tmp_path, location
):
    data_dir = write_tables(
        tmp_path / "data", transaction_feed=[make_feed_row(1, quantity="2")]
    )
    load.stream_load_new_warehouse(spark, data_dir, location)
    add_file(data_dir, "product_master", [make_product_master_row(1, "p1")])
    add_file(data_dir, "transaction_feed", [make_feed_row(2, quantity="5")])
    assert [
        row.quantity
        for row in load.stream_load_new_warehouse(spark, data_dir, location).collect()
    ] == [2]
    assert Quarantine.of(Warehouse(spark, location)).waiting().isEmpty()


def test_compaction_preserves_rows_and_load_resumes(
    spark, two_batches, location, monkeypatch
):
    load.load_with_live_kpis(spark, two_batches, location)
    stale_loader = Loader.from_tables(Warehouse(spark, location), two_batches)
    tables_before = collect_tables(stale_loader.warehouse)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Warehouse, "next_generation", lambda _: 1 / 0)
        admin.compact_warehouse(spark, location, "compacted")
    assert collect_tables(Warehouse(spark, location)) == tables_before
    admin.compact_warehouse(spark, location, "compacted")
    with pytest.raises(RuntimeError, match="was reset or compacted"):
        stale_loader.load(read_feed(spark, two_batches))
    compacted_warehouse = Warehouse(spark, location)
    assert collect_tables(compacted_warehouse) == tables_before
    assert {len(table.commits()) for table in compacted_warehouse.tables.values()} == {
        1
    }

    add_file(
        two_batches,
        "transaction_feed",
        [make_feed_row(7, quantity="8"), make_feed_row(8, "o8", customer="c3")],
    )
    kpis_df = load.load_with_live_kpis(spark, two_batches, location)
    assert_matches_sql(kpis_df, two_batches, loader_sql.LOADED_HEADLINE_FIGURES)
    assert_matches_sql(
        Quarantine.of(compacted_warehouse).lines(),
        two_batches,
        quarantine_sql.REJECTED_LINES,
    )
    assert_warehouse_integrity(compacted_warehouse)


def test_same_feed_is_reloaded_after_reset(spark, tmp_path, location):
    data_dir = write_tables(
        tmp_path / "data",
        transaction_feed=[make_feed_row(1)],
        product_master=[make_product_master_row(1, "p1")],
    )
    load.stream_load_new_warehouse(spark, data_dir, location)
    assert Warehouse(spark, location).reset().facts.read().isEmpty()
    assert load.stream_load_new_warehouse(spark, data_dir, location).count() == 1


@pytest.mark.parametrize("first, last", [(1, 1500), (-(2**63), 2**63 - 1)])
def test_sales_ids_are_contiguous_in_arrival_order_for_sparse_line_numbers(
    spark, tmp_path, location, first, last
):
    feed_rows = [
        make_feed_row(first, "first"),
        make_feed_row(5, "second"),
        make_feed_row(last, "third"),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        transaction_feed=feed_rows,
        product_master=[make_product_master_row(1, "p1")],
    )
    loader.load_and_audit(spark, data_dir, location)
    sales_df = read_stored_sales(Star.open(spark, location), "sales_id", "order_id")
    assert sort_rows(sales_df) == [(1, "first"), (2, "second"), (3, "third")]


@pytest.mark.parametrize(
    "quantity, price",
    [("999999999", "11"), ("1", "100000000")],
    ids=["revenue", "price"],
)
def test_amount_overflow_fails_load(spark, tmp_path, location, quantity, price):
    tables = {
        "transaction_feed": [make_feed_row(1, quantity=quantity)],
        "product_master": [make_product_master_row(1, "p1", price)],
    }
    with pytest.raises(StreamingQueryException, match="amount too large .* product p1"):
        load.stream_load_new_warehouse(
            spark, write_tables(tmp_path / "data", **tables), location
        )
    assert Warehouse(spark, location).facts.read().isEmpty()


def test_batch_with_few_duplicates_materializes_lines_once_plus_duplicate_keys(
    spark, tmp_path, monkeypatch
):
    feed_rows = [make_feed_row(line_no, f"o{line_no}") for line_no in range(6)] + [
        make_feed_row(6, "o0"),
        make_feed_row(7, "o0", quantity="x"),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        transaction_feed=feed_rows,
        product_master=[make_product_master_row(1, "p1")],
    )
    row_counts, original_keep = [], load.Scratch.keep

    def keep_spy(scratch, df):
        materialized_df = original_keep(scratch, df)
        if "order_date" in materialized_df.columns:
            row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(load.Scratch, "keep", keep_spy)
    location = str(tmp_path / "star")
    assert_matches_sql(
        load.stream_load_new_warehouse(spark, data_dir, location),
        data_dir,
        loader_sql.LOADED_SALES,
    )
    assert sum(row_counts) == len(feed_rows) + 1
    assert [
        row.line_no
        for row in Quarantine.of(Warehouse(spark, location)).lines().collect()
    ] == [7]


def test_duplicate_sale_is_not_quarantined_after_product_is_removed_from_master(
    spark, tmp_path, location
):
    data_dir = write_tables(
        tmp_path / "data",
        transaction_feed=[make_feed_row(1)],
        product_master=[make_product_master_row(1, "p1")],
    )
    warehouse = Warehouse.setup(spark, location)
    load.StreamingLoad(Loader.from_tables(warehouse, data_dir)).replay(
        read_feed(spark, data_dir)
    )
    add_file(
        data_dir,
        "transaction_feed",
        [make_feed_row(2), make_feed_row(3, quantity="x"), make_feed_row(4, "o4")],
    )
    empty_master_loader = Loader.from_tables(
        warehouse, write_tables(tmp_path / "later")
    )
    load.StreamingLoad(empty_master_loader).replay(
        read_feed(spark, data_dir), min_batches=1
    )
    rejected_df = Quarantine.of(warehouse).lines().select("line_no", "reason")
    assert sort_rows(rejected_df) == [(3, "bad_quantity"), (4, "unknown_product")]


def test_load_without_checkpoint_updates_state_once_per_order_line(
    spark, tmp_path, location, monkeypatch
):
    feed_rows = [make_feed_row(1), make_feed_row(2, "o2")]
    data_dir = write_tables(
        tmp_path / "data",
        transaction_feed=feed_rows,
        product_master=[make_product_master_row(1, "p1")],
    )
    warehouse_loader = Loader.from_tables(Warehouse.setup(spark, location), data_dir)
    warehouse_loader.load(read_feed(spark, data_dir))
    add_file(data_dir, "transaction_feed", [make_feed_row(3, "o3")])
    job = load.StreamingLoad(warehouse_loader)
    queries = []

    def start_spy(*args, original_start=job.start):
        queries.append(original_start(*args))
        return queries[-1]

    monkeypatch.setattr(job, "start", start_spy)
    job.replay(read_feed(spark, data_dir), min_batches=1)
    assert (
        sum(
            state.numRowsUpdated
            for progress in queries[0].recentProgress
            for state in progress.stateOperators
        )
        == 3
    )
    assert sort_rows(
        warehouse_loader.warehouse.facts.read().select("sales_id", "order_id")
    ) == [(1, "o1"), (2, "o2"), (3, "o3")]


@pytest.mark.parametrize(
    "other_orders, facts_read", [([], 0), (["o2"], 2)], ids=["own facts", "other facts"]
)
def test_compacted_facts_are_reread_only_if_state_is_incomplete(
    spark, tmp_path, location, other_orders, facts_read
):
    data_dir = write_tables(
        tmp_path / "data",
        transaction_feed=[make_feed_row(1)],
        product_master=[make_product_master_row(1, "p1")],
    )
    initial_loader = Loader.from_tables(Warehouse.setup(spark, location), data_dir)
    load.StreamingLoad(initial_loader).replay(read_feed(spark, data_dir))
    for order_id in other_orders:
        initial_loader.load(
            read_feed(
                spark,
                write_tables(
                    tmp_path / order_id, transaction_feed=[make_feed_row(1, order_id)]
                ),
            )
        )
    compacted_warehouse = admin.compact(admin.compact(initial_loader.warehouse))
    add_file(
        data_dir,
        "transaction_feed",
        [make_feed_row(2, quantity="7"), make_feed_row(3, "o2")],
    )
    resumed_job = load.StreamingLoad(Loader.from_tables(compacted_warehouse, data_dir))
    resumed_job.replay(read_feed(spark, data_dir), min_batches=1)
    assert sort_rows(
        compacted_warehouse.facts.read().select("order_id", "quantity")
    ) == [("o1", 1), ("o2", 1)]
    assert resumed_job._known_lines.read().count() == facts_read


def test_date_format_counts_use_first_valid_occurrence_without_sort_aggregate(
    spark, tmp_path
):
    feed_rows = [
        make_feed_row(1, quantity="x"),
        make_feed_row(2, day="3/4/2018"),
        make_feed_row(3, day="2019-01-01"),
    ]
    data_dir = write_tables(
        tmp_path,
        transaction_feed=feed_rows,
        product_master=[make_product_master_row(1, "p1")],
    )
    format_counts_df = load.load_and_count_date_formats(
        Loader.from_tables(Warehouse.setup(spark), data_dir), read_feed(spark, data_dir)
    )
    assert "SortAggregate" not in plan_of(format_counts_df)
    assert sort_rows(format_counts_df) == [(3, date(2018, 3, 4), 1, 1)]
