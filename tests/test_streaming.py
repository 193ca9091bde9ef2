from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import partial
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql.streaming import StreamingQuery

from tests import awkward_data
from tests.support import (
    add_file,
    assert_matches_sql,
    assert_same_rows,
    make_dim_date_row,
    make_fact_row,
    sort_rows,
    make_feed_row,
    make_product_master_row,
    delete_last_checkpoint_commit,
    product_member,
    settings,
    write_tables,
)
from tillhouse.plans import reports_sql
from tillhouse.plans.cleansing import read_feed
from tillhouse.schemas import STAR_TABLES
from tillhouse.sources.replay import FeedReplay
from tillhouse.sources.tables import stream_table
from tillhouse.storage.folders import Folder
from tillhouse.storage.tables import AppendTable, PartitionedTable
from tillhouse.streaming import (
    dedup,
    dedup_sql,
    feed,
    feed_sql,
    live_pairs,
    live_reports,
    live_reports_sql,
    monitor,
)
from tillhouse.streaming.facts import run_fact_stream
from tillhouse.warehouse import quarantine_sql
from tillhouse.warehouse.admin import compact
from tillhouse.warehouse.loader import Loader
from tillhouse.warehouse.store import Warehouse

pytestmark = pytest.mark.usefixtures("few_partitions")

FEED_JOBS = {
    dedup.stream_dedup: dedup_sql.DEDUPLICATED_LINES,
    dedup.stream_dedup_bounded_state: dedup_sql.DEDUPLICATED_LINES_WITHIN_HORIZON,
    feed.stream_product_join: feed_sql.LINES_WITH_PRODUCT,
    feed.stream_customer_lookup: feed_sql.LINES_WITH_CUSTOMER,
    feed.stream_quarantine: quarantine_sql.REJECTED_LINES,
    live_reports.stream_daily_revenue: live_reports_sql.DAILY_REVENUE,
}
FACT_JOBS = {
    monitor.live_monitor_kpis: reports_sql.HEADLINE_FIGURES,
    monitor.live_monitor_recent_sales: reports_sql.RECENT_SALES,
    live_reports.stream_store_quarterly_sales: reports_sql.STORE_QUARTERLY_SALES,
    live_reports.stream_top_products: live_reports_sql.MONTHLY_TOP_PRODUCTS,
    live_reports.stream_revenue_spikes: live_reports_sql.REVENUE_SPIKE_ALERTS,
    live_pairs.stream_product_pairs: live_reports_sql.FREQUENT_PAIRS,
}
JOBS = FEED_JOBS | FACT_JOBS


@pytest.mark.parametrize("name", ["small", "empty"])
@pytest.mark.parametrize("job", JOBS)
def test_job_matches_its_sql(spark, request, job, name):
    data = request.getfixturevalue(name)
    assert_matches_sql(job(spark, data), data, JOBS[job])


@pytest.mark.parametrize("job", JOBS)
def test_job_resumes_after_a_crash_without_counting_anything_twice(
    spark, tmp_path, job
):
    tables = awkward_data.tables()
    streamed = "fact_sales" if job in FACT_JOBS else "transaction_feed"
    rows = tables[streamed] if job in FACT_JOBS else sort_rows(tables[streamed])
    data = write_tables(
        tmp_path / "data", **tables | {streamed: rows[: len(rows) // 2]}
    )
    job(spark, data, str(tmp_path / "job"))
    delete_last_checkpoint_commit(tmp_path / "job")
    add_file(data, streamed, rows[len(rows) // 2 :])
    assert_matches_sql(job(spark, data, str(tmp_path / "job")), data, JOBS[job])


def test_a_restart_picks_up_a_changed_master(spark, tmp_path):
    data = write_tables(
        tmp_path / "data",
        transaction_feed=[make_feed_row(1)],
        product_master=[make_product_master_row(5, "p1", "1")],
    )
    feed.stream_product_join(spark, data, str(tmp_path / "job"))
    add_file(data, "product_master", [make_product_master_row(4, "p1", "2")])
    add_file(data, "transaction_feed", [make_feed_row(2)])
    joined = feed.stream_product_join(spark, data, str(tmp_path / "job"))
    assert sort_rows(joined.select("line_no", "price")) == [(1, 1), (2, 2)]


def test_output_without_its_checkpoint_is_refused(spark, awkward, tmp_path):
    monitor.live_monitor_recent_sales(spark, awkward, str(tmp_path))
    (tmp_path / "checkpoint").rename(tmp_path / "mislaid")
    with pytest.raises(RuntimeError, match="has output but no checkpoint"):
        monitor.live_monitor_recent_sales(spark, awkward, str(tmp_path))


def test_the_horizon_bounds_the_state(spark, tmp_path):
    data = write_tables(tmp_path)
    job = dedup.FeedDeduplicator(spark, horizon=10)
    state_rows = []
    repeats = {5: "o0", 45: "o0", 52: "o48"}
    with settings(
        spark, {"spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true"}
    ):
        lines = stream_table(spark, data, "transaction_feed").selectExpr(
            "*", "line_no + 1 AS arrival_no"
        )
        query = job.start(lines, refresh_seconds=0.1)
    try:
        for first in range(0, 20_000, 5000):
            add_file(
                data,
                "transaction_feed",
                [
                    make_feed_row(n, repeats.get(n, f"o{n}"))
                    for n in range(first, first + 5000)
                ],
            )
            query.processAllAvailable()
            state_rows.append(query.lastProgress.stateOperators[0].numRowsTotal)
    finally:
        query.stop()
    assert set(range(20_000)) - {row.line_no for row in job.result().collect()} == {
        5,
        52,
    }
    assert 0 < state_rows[-1] == state_rows[-2] < 20_000
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_a_late_fact_withdraws_an_alert_and_a_return_unseats_a_leader(spark, tmp_path):
    data = write_tables(
        tmp_path / "data",
        fact_sales=[
            make_fact_row(1, revenue="1"),
            make_fact_row(2, revenue="9", day=2),
            make_fact_row(3, product=2, revenue="5"),
        ],
        dim_product=[product_member(1), product_member(2)],
        dim_date=[make_dim_date_row(day, date(2017, 1, day)) for day in (1, 2)],
    )

    def published() -> tuple[int, str]:
        alerts = live_reports.stream_revenue_spikes(
            spark, data, str(tmp_path / "alerts")
        )
        (leader,) = live_reports.stream_top_products(
            spark, data, str(tmp_path / "top"), top=1
        ).collect()
        return alerts.count(), leader.product_id

    assert published() == (1, "p1")
    add_file(data, "fact_sales", [make_fact_row(4, revenue="-8", day=2)])
    assert published() == (0, "p2")


def test_live_pairs_stay_exact_while_orders_outgrow_the_basket_limit(spark, tmp_path):
    random = Random(5)
    facts = [
        make_fact_row(
            number, f"o{int(random.triangular(0, 25, 0))}", random.randint(1, 12)
        )
        for number in range(120)
    ]
    data = write_tables(
        tmp_path,
        files=3,
        fact_sales=facts,
        dim_product=[product_member(key) for key in range(1, 13)],
    )
    pairs = run_fact_stream(
        spark, data, partial(live_pairs.LivePairs, basket_limit=4), files_per_batch=1
    )
    assert_matches_sql(pairs, data, live_reports_sql.FREQUENT_PAIRS)


@pytest.mark.parametrize(
    "job",
    [
        live_reports.stream_top_products,
        live_reports.stream_revenue_spikes,
        live_pairs.stream_product_pairs,
    ],
)
def test_after_many_batches_a_small_one_touches_only_its_own_state(
    spark, tmp_path, monkeypatch, job
):
    random, months = Random(6), 17
    days = [
        make_dim_date_row(key, date(2016 + key // 24, key // 2 % 12 + 1, key % 2 + 1))
        for key in range(2 * months)
    ]
    data = write_tables(
        tmp_path / "data",
        dim_date=days,
        dim_product=[product_member(key) for key in range(4)],
    )
    for month in range(months):
        # Most sales are of the batch's month, some are late, and an order goes on in the next batch.
        dated = [
            random.choice((2 * month, 2 * month + 1, random.randint(0, 2 * month)))
            for _ in range(6)
        ]
        sold = [
            (
                f"o{month + index % 2}",
                random.randrange(4),
                str(random.randint(-3, 9) ** 3),
            )
            for index in range(6)
        ]
        add_file(
            data,
            "fact_sales",
            [
                make_fact_row(6 * month + index, *sold[index], dated[index])
                for index in range(6)
            ],
        )
    job(spark, data, str(tmp_path / "job"), files_per_batch=1)

    def stored_files() -> set:
        return set(tmp_path.glob("job/**/*.parquet"))

    before, read = stored_files(), set()
    for table, method in ((AppendTable, "read_commits"), (PartitionedTable, "read")):

        def noting(*arguments, original=getattr(table, method), **options):
            rows = original(*arguments, **options)
            if spark.streams.active:
                read.update(file.rpartition("/")[0] for file in rows.inputFiles())
            return rows

        monkeypatch.setattr(table, method, noting)
    add_file(
        data,
        "fact_sales",
        [make_fact_row(1000, f"o{months}", 0, "5000", 2 * months - 1)],
    )
    assert_matches_sql(job(spark, data, str(tmp_path / "job")), data, JOBS[job])
    assert 0 < len(read) <= 5 and len(
        {file.parent for file in stored_files() - before}
    ) <= 4 < months <= len(before)


def test_live_jobs_count_each_fact_once_across_a_compaction(spark, tmp_path):
    def orders(first: int) -> list[tuple]:
        numbers = range(first, first + 8)
        return [
            make_feed_row(
                n,
                f"o{n // 2}",
                f"p{n % 2}",
                str(3**n),
                f"c{n % 3}",
                f"2018-03-{n + 1:02}",
            )
            for n in numbers
        ]

    master = [make_product_master_row(number, f"p{number}") for number in range(2)]
    data = write_tables(
        tmp_path / "data", transaction_feed=orders(0), product_master=master
    )
    warehouse, jobs = Warehouse.setup(spark), [
        *FACT_JOBS,
        monitor.stream_approx_customers,
    ]
    Loader.from_tables(warehouse, data).load(read_feed(spark, data))
    for job in jobs:
        job(spark, str(warehouse.location), str(tmp_path / job.__name__))
    warehouse = compact(warehouse)
    add_file(data, "transaction_feed", orders(8))
    Loader.from_tables(warehouse, data).load(read_feed(spark, data))

    star = {
        name: table.read().select(*STAR_TABLES[name]).collect()
        for name, table in warehouse.tables.items()
    }
    copy = write_tables(tmp_path / "copy", **star)
    *exact, estimates = (
        job(spark, str(warehouse.location), str(tmp_path / job.__name__))
        for job in jobs
    )
    for result, statement in zip(exact, FACT_JOBS.values(), strict=True):
        assert_matches_sql(result, copy, statement)
    assert_same_rows(estimates, [(None, 16, 3), (1, 16, 3)])


def test_the_horizon_counts_arrivals_whatever_their_line_numbers(spark, tmp_path):
    def kept_after(day: str, lines: list[tuple]) -> int:
        data = write_tables(tmp_path / day, transaction_feed=lines)
        return dedup.stream_dedup_bounded_state(
            spark, data, str(tmp_path / "job"), horizon=100
        ).count()

    assert (
        kept_after(
            "monday",
            [
                *(make_feed_row(n, f"old{n}") for n in range(6000)),
                make_feed_row(2**36, "old5999"),
            ],
        )
        == 6000
    )
    assert (
        kept_after(
            "tuesday",
            [
                make_feed_row(0, "old5999"),
                *(make_feed_row(n, f"new{n}") for n in range(1, 1001)),
            ],
        )
        == 7000
    )


def test_the_monitor_follows_a_warehouse_through_loads_and_a_compaction(
    spark, tmp_path
):
    data = write_tables(
        tmp_path / "data",
        transaction_feed=[make_feed_row(1)],
        product_master=[make_product_master_row(1, "p1")],
    )
    warehouse = Warehouse.setup(spark)
    output = Folder(spark, tmp_path / "monitor")

    def load_and_await(target: Warehouse, figures: tuple) -> None:
        Loader.from_tables(target, data).load(read_feed(spark, data))
        deadline = time.monotonic() + 120
        while sort_rows(
            monitor.KpiBoard(output / f"generation-{target.generation}").current()
        ) != [figures]:
            assert time.monotonic() < deadline and not running.done()
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        running = pool.submit(
            monitor.live_monitor_kpis,
            spark,
            str(warehouse.location),
            str(output),
            follow=True,
        )
        try:
            load_and_await(warehouse, (1, 2.5, 1))
            add_file(data, "transaction_feed", [make_feed_row(2, "o2", customer="c2")])
            load_and_await(compact(warehouse), (2, 5, 2))
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert sort_rows(running.result()) == [(2, 5, 2)]


def test_a_following_job_takes_new_files_until_it_is_stopped(spark, tmp_path):
    data = write_tables(tmp_path, fact_sales=[make_fact_row(1)])
    with ThreadPoolExecutor(1) as pool:
        running = pool.submit(
            monitor.live_monitor_kpis, spark, data, follow=True, refresh_seconds=0.1
        )
        while not spark.streams.active and not running.done():
            time.sleep(0.05)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            add_file(data, "fact_sales", [make_fact_row(2, customer=2)])
            query.processAllAvailable()
        finally:
            query.stop()
    assert sort_rows(running.result()) == [(2, 2, 2)]


@pytest.mark.parametrize("lines, limit", [(30_000, 7_000), (100, 4)])
def test_a_replay_delivers_consecutive_slices_within_the_limit(
    spark, tmp_path, lines, limit
):
    numbers = Random(1).sample([number**3 for number in range(lines)], lines)
    data = write_tables(
        tmp_path / "data",
        files=3,
        transaction_feed=[make_feed_row(number) for number in numbers],
    )
    replay = FeedReplay(
        read_feed(spark, data), Folder(spark, tmp_path / "inbox"), limit
    )
    steps = len(list(replay.deliveries()))
    slices = spark.sql(
        "SELECT min(line_no) AS low, max(line_no) AS high, count(*) AS size FROM {inbox} GROUP BY commit_no"
        " ORDER BY commit_no",
        inbox=spark.read.parquet(str(tmp_path / "inbox")),
    ).collect()
    assert (
        sum(each.size for each in slices) == lines
        and max(each.size for each in slices) <= limit
    )
    assert all(earlier.high < later.low for earlier, later in pairwise(slices))
    replay.clear_consumed()
    assert [each.name for each in tmp_path.glob("inbox/commit_no=*")] == [
        f"commit_no={steps}"
    ]


def test_a_replay_that_is_stopped_from_outside_loses_no_slice(
    spark, awkward, tmp_path, monkeypatch
):
    def stop_instead(query):
        query.stop()

    with monkeypatch.context() as patched:
        patched.setattr(StreamingQuery, "processAllAvailable", stop_instead)
        assert feed.stream_quarantine(spark, awkward, str(tmp_path)).isEmpty()
    assert_matches_sql(
        feed.stream_quarantine(spark, awkward, str(tmp_path)),
        awkward,
        quarantine_sql.REJECTED_LINES,
    )


def test_a_new_feed_that_reuses_line_numbers_is_not_skipped(spark, tmp_path):
    for day in ("monday", "tuesday"):
        data = write_tables(tmp_path / day, transaction_feed=[make_feed_row(1, day)])
        kept = dedup.stream_dedup(spark, data, str(tmp_path / "job"))
    assert sort_rows(kept.select("order_id")) == [("monday",), ("tuesday",)]


def test_a_late_file_with_lower_line_numbers_is_delivered_once(spark, tmp_path):
    data = write_tables(
        tmp_path / "data",
        transaction_feed=[make_feed_row(10, "a"), make_feed_row(30, "c")],
    )

    def delivered() -> list[int]:
        inbox, lines = (
            FeedReplay(read_feed(spark, data), Folder(spark, tmp_path / "inbox")),
            [],
        )
        for _ in inbox.deliveries():
            lines += spark.read.parquet(
                str(max(tmp_path.glob("inbox/commit_no=*")))
            ).collect()
        inbox.clear_consumed()
        return [row.line_no for row in lines]

    assert delivered() == [10, 30]
    add_file(data, "transaction_feed", [make_feed_row(20, "b"), make_feed_row(40, "d")])
    assert delivered() == [20, 40]
    assert delivered() == []


def test_totals_of_rare_pairs_stay_in_the_state_until_they_are_frequent(
    spark, tmp_path
):
    sold = [
        (f"o{order}", product)
        for order in range(5)
        for product in (1, 2 if order < 3 else 3)
    ]
    facts = [make_fact_row(number, *each) for number, each in enumerate(sold)]
    members = list(map(product_member, (1, 2, 3)))
    data = write_tables(tmp_path / "data", fact_sales=facts, dim_product=members)
    job = str(tmp_path / "job")
    assert sort_rows(live_pairs.stream_product_pairs(spark, data, job)) == [
        ("p1", "p2", 3)
    ]
    assert sort_rows(
        spark.read.parquet(f"{job}/small_order_totals/last_changed/version-0")
    ) == [("p1", "p2", 3)]
    add_file(data, "fact_sales", [make_fact_row(10, "o0", 3)])
    assert sort_rows(live_pairs.stream_product_pairs(spark, data, job)) == [
        ("p1", "p2", 3),
        ("p1", "p3", 3),
    ]


def test_only_the_edges_of_a_slice_enter_the_state(spark, tmp_path, monkeypatch):
    random = Random(8)
    horizon = 10
    updated = []
    stop = StreamingQuery.stop
    orders = [f"o{random.randrange(40)}" for _ in range(3000)]
    data = write_tables(
        tmp_path,
        transaction_feed=[
            make_feed_row(3 * number, order) for number, order in enumerate(orders, 1)
        ],
    )
    expected, last_period = [], {}
    for number, order in enumerate(orders, 1):
        if last_period.get(order, -2) < number // horizon - 1:
            expected.append((3 * number,))
        last_period[order] = number // horizon

    def noting(query):
        updated.extend(
            each.numRowsUpdated
            for progress in query.recentProgress
            for each in progress.stateOperators
        )
        stop(query)

    monkeypatch.setattr(StreamingQuery, "stop", noting)
    kept = dedup.stream_dedup_bounded_state(
        spark, data, batch_lines=1100, horizon=horizon
    )
    assert sort_rows(kept.select("line_no")) == expected
    assert 0 < max(updated) <= 8 * horizon
