"""Incrementally maintain product co-occurrence counts when an order's lines can arrive arbitrarily far apart.

This needs state keyed both by order and by pair, but Spark allows one update-mode aggregation per query. One query
therefore converts each batch of facts into pair count deltas, and a second, synchronized query sums them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.joins import prefilter_by_keys
from tillhouse.operators.pairs import (
    MAX_SMALL_BASKET_SIZE,
    PAIR_COLUMNS,
    Baskets,
    merge_pair_counts,
    find_large_basket_pairs,
    count_pairs,
)
from tillhouse.plans.star import Star
from tillhouse.schemas import ORDER_LINE_KEY
from tillhouse.session import run_concurrently
from tillhouse.sources.tables import ALL_FILES, stream_parquet
from tillhouse.storage.folders import Folder
from tillhouse.storage.scratch import Materializer, Scratch
from tillhouse.storage.tables import AppendTable, LogTable, SnapshotTable
from tillhouse.streaming.facts import run_fact_stream
from tillhouse.streaming.job import (
    ROCKSDB_STATE_SETTINGS,
    INBOX_POLL_SECONDS,
    TableJob,
    stopping,
)

_BASKET_ITEM_SCHEMA = {"basket": "string", "item": "string"}
_PAIR_COUNT_SCHEMA = {**dict.fromkeys(PAIR_COLUMNS, "string"), "together": "bigint"}


class _PairTotals(TableJob):
    """Sums pair count deltas in the state store. Its table holds the totals of the pairs updated by the latest batch.

    Totals below ``get_min_total()`` are kept in state but not written to the table.
    """

    output_mode = "update"
    settings = ROCKSDB_STATE_SETTINGS

    def __init__(self, folder: Folder, get_min_total: Callable[[], int]):
        super().__init__(folder.spark, folder)
        self.table = SnapshotTable(self.folder / "last_changed", _PAIR_COUNT_SCHEMA)
        self._least_wanted = get_min_total

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.groupBy(*PAIR_COLUMNS).agg(F.expr("sum(together) AS together"))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.replace(
            batch_df.filter(f"together >= {self._least_wanted():d}"), batch_id
        )


class LivePairs(TableJob):
    """Tracks product pairs that occur in at least ``min_orders`` orders. The threshold must not change for a folder.

    The state store records which batches contain each order's lines, so only batches with affected orders are reread.
    The deltas are those orders' current pairs minus their previous pairs. When an order exceeds ``basket_limit``,
    its pairs are therefore retracted; its lines are then stored unpaired and counted using the prefix filter in
    :mod:`tillhouse.operators.pairs`. Counts only grow, so each is appended to ``table`` and a pair's max is current.
    """

    output_mode = "update"
    settings = ROCKSDB_STATE_SETTINGS

    def __init__(
        self,
        star: Star,
        folder: str | Folder | None = None,
        min_orders: int = 3,
        basket_limit: int = MAX_SMALL_BASKET_SIZE,
    ):
        super().__init__(star.facts.sparkSession, folder)
        self._lines = AppendTable(self.folder / "order_lines", _BASKET_ITEM_SCHEMA)
        self._bulk_lines = LogTable(
            self.folder / "bulk_order_lines", _BASKET_ITEM_SCHEMA
        )
        self._changes = AppendTable(
            self.folder / "small_order_changes", _PAIR_COUNT_SCHEMA
        )
        self._totals = _PairTotals(
            self.folder / "small_order_totals", self._least_wanted_total
        )
        self.table = AppendTable(self.folder / "frequent_pairs", _PAIR_COUNT_SCHEMA)
        self._star = star
        self._min_orders = min_orders
        self._limit = basket_limit
        self._summing: StreamingQuery | None = None

    def before_start(self) -> None:
        if self._summing is None:
            raise RuntimeError(
                "this job has two queries, so it must be run rather than started"
            )
        super().before_start()

    @contextmanager
    def running(self) -> Iterator[None]:
        self._changes.folder.create()
        deltas = stream_parquet(
            self.spark, str(self._changes.folder), _PAIR_COUNT_SCHEMA, ALL_FILES
        )
        with stopping(self._totals.start(deltas, INBOX_POLL_SECONDS)) as self._summing:
            yield

    def transform(self, stream: DataFrame) -> DataFrame:
        """Return the facts with the batch timestamp (``now``), plus each order's batch timestamps (``batches``)."""
        facts = stream.selectExpr(
            "order_id", "product_key", "unix_millis(current_timestamp()) AS now"
        )
        order_batches = facts.groupBy("order_id").agg(
            F.expr("collect_set(now) AS batches")
        )
        return facts.unionByName(
            order_batches.select("batches"), allowMissingColumns=True
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(self.spark) as scratch:
            materialized_df = scratch.keep(batch_df)
            facts = materialized_df.filter("now IS NOT NULL")
            if (first_row := facts.first()) is None:
                return
            prior_timestamps = [
                ts
                for (ts,) in materialized_df.select(F.explode("batches"))
                .distinct()
                .collect()
                if ts != first_row.now
            ]
            incoming_lines = scratch.keep(
                self._star.with_facts(facts)
                .joined(*ORDER_LINE_KEY)
                .toDF(*_BASKET_ITEM_SCHEMA)
                .distinct()
            )
            stored_lines = self._lines.read_commits(
                [ts for ts in prior_timestamps if self._lines.has(ts)]
            )
            existing_lines = scratch.keep(
                prefilter_by_keys(stored_lines, incoming_lines.select("basket"))
            )
            new_lines = incoming_lines.join(
                existing_lines, list(_BASKET_ITEM_SCHEMA), "left_anti"
            )
            affected_lines = existing_lines.union(new_lines)
            run_concurrently(
                self.spark,
                partial(self._lines.append, new_lines, first_row.now),
                partial(
                    self._recount,
                    existing_lines,
                    affected_lines,
                    batch_id,
                    scratch.keep,
                ),
            )
            counts = self._counts_that_may_have_risen(
                affected_lines, batch_id, scratch.keep
            )
            self.table.append(
                counts.filter(f"together >= {self._min_orders:d}"), batch_id
            )

    def _least_wanted_total(self) -> int:
        """Return the minimum total to emit. Totals below ``min_orders`` matter only if bulk orders can add to them."""
        return 0 if self._bulk_lines.commits() else self._min_orders

    def _recount(
        self,
        existing_lines: DataFrame,
        affected_lines: DataFrame,
        batch_id: int,
        materialize: Materializer,
    ) -> None:
        baskets = Baskets(affected_lines, self._limit, materialize)
        deltas = baskets.small_occurrences().selectExpr(*PAIR_COLUMNS, "1L AS together")
        bulk_lines = baskets.bulk_lines
        if not existing_lines.isEmpty():
            previous_baskets = Baskets(existing_lines, self._limit, materialize)
            retractions = previous_baskets.small_occurrences().selectExpr(
                *PAIR_COLUMNS, "-1L AS together"
            )
            deltas = merge_pair_counts(deltas, retractions).filter("together <> 0")
            if previous_baskets.bulk_lines is not None:
                bulk_lines = bulk_lines.join(
                    previous_baskets.bulk_lines, list(_BASKET_ITEM_SCHEMA), "left_anti"
                )
        # Commit bulk orders first: the totals query picks up the deltas immediately and must know of them by then.
        if bulk_lines is not None:
            self._bulk_lines.append(bulk_lines, batch_id)
        self._changes.append(deltas, batch_id)
        self._summing.processAllAvailable()
        if not self._summing.isActive:
            raise RuntimeError(
                "the query that sums the pairs was stopped in mid-batch; run the job again"
            )

    def _counts_that_may_have_risen(
        self, affected_lines: DataFrame, batch_id: int, materialize: Materializer
    ) -> DataFrame:
        """Return counts that are exact for every pair this batch incremented and never overestimate any other."""
        small_totals = self._totals.table.read().filter(
            F.lit(self._changes.has(batch_id))
        )
        if not self._bulk_lines.commits():
            return small_totals
        products = materialize(affected_lines.select("item").distinct())
        if self._bulk_lines.has(batch_id):
            # A new bulk order line increments pairs that were never generated, so look up their totals by product.
            deltas = prefilter_by_keys(
                prefilter_by_keys(self._changes.read(), products.toDF("item1")),
                products.toDF("item2"),
            )
            small_totals = materialize(self._totals.transform(deltas))
        bulk_lines = materialize(prefilter_by_keys(self._bulk_lines.read(), products))
        return merge_pair_counts(
            small_totals,
            count_pairs(
                find_large_basket_pairs(
                    bulk_lines, small_totals, self._min_orders, materialize
                )
            ),
        )

    def result(self) -> DataFrame:
        return (
            self.table.read()
            .groupBy(*PAIR_COLUMNS)
            .max("together")
            .toDF("product1_id", "product2_id", "orders_together")
        )


def stream_product_pairs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    follow: bool = False,
    min_orders: int = 3,
) -> DataFrame:
    """Incrementally count the product pairs that occur in at least ``min_orders`` orders as facts arrive."""
    return run_fact_stream(
        spark,
        data_dir,
        partial(LivePairs, min_orders=min_orders),
        output,
        files_per_batch,
        follow,
    )
