"""Live monitoring jobs that update KPIs, recent sales and customers per store as facts arrive."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import anti_join_history
from tillhouse.plans.approximate import build_customer_sketch, merge_estimates
from tillhouse.plans.reports import RECENT_SALES_LIMIT, get_latest_sales
from tillhouse.plans.star import Star
from tillhouse.schemas import FACT_SCHEMA, TOTAL_TYPE
from tillhouse.storage.folders import Folder
from tillhouse.storage.scratch import Scratch
from tillhouse.storage.tables import AppendTable, LogTable, SnapshotTable
from tillhouse.streaming.facts import run_fact_stream
from tillhouse.streaming.job import REFRESH_SECONDS, TableJob
from tillhouse.warehouse.store import Warehouse

log = logging.getLogger(__name__)

KPI_SCHEMA = {
    "transactions": "bigint",
    "total_revenue": TOTAL_TYPE,
    "unique_customers": "bigint",
}


class KpiBoard:
    """Updates transaction count, revenue and unique customers incrementally, without rereading earlier facts.

    The customer count is exact: the keys of customers already counted are stored in a table.
    """

    def __init__(self, folder: Folder):
        self.figures = SnapshotTable(folder / "figures", KPI_SCHEMA)
        self._customers = LogTable(folder / "customers", {"customer_key": "bigint"})

    @classmethod
    def of(cls, warehouse: Warehouse) -> KpiBoard:
        return cls(warehouse.folder / "monitor")

    def add(self, facts: DataFrame, batch_id: int) -> None:
        """Add one batch of facts to the KPIs. Idempotent for a given ``batch_id``."""
        customer_keys = facts.select("customer_key").distinct()
        with Scratch(facts.sparkSession) as scratch:
            self._customers.append(
                anti_join_history(customer_keys, self._customers.read(), scratch.keep),
                batch_id,
            )
        new_customers = self._customers.read(batch_id, batch_id)
        increments = facts.selectExpr("1", "revenue", "0").union(
            new_customers.selectExpr("0", "0", "1")
        )
        self.figures.replace(_summed(self.figures.read().union(increments)), batch_id)
        if log.isEnabledFor(logging.INFO):
            log.info(
                "%d transactions, revenue %s, %d unique customers",
                *self.figures.read().first(),
            )

    def catch_up(self, facts: AppendTable) -> None:
        """Apply the fact table commits made since the KPIs were last published."""
        last_published = max(self.figures.commits(), default=-1)
        for commit_id in (
            commit for commit in facts.commits() if commit > last_published
        ):
            self.add(facts.read(commit_id, commit_id), commit_id)

    def current(self) -> DataFrame:
        """Return the current KPIs as a single row, with zeros if no facts have been processed."""
        return _summed(self.figures.read())


def _summed(partial_kpis: DataFrame) -> DataFrame:
    return partial_kpis.selectExpr(
        *(
            f"CAST(coalesce(sum({name}), 0) AS {dtype}) AS {name}"
            for name, dtype in KPI_SCHEMA.items()
        )
    )


class LiveKpis(TableJob):
    """Publishes transactions, revenue and exact unique customers after each batch of facts."""

    reads = ("customer_key", "revenue")

    def __init__(self, star: Star, folder: str | Folder | None = None):
        super().__init__(star.facts.sparkSession, folder)
        self._board = KpiBoard(self.folder)
        self.table = self._board.figures

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._board.add(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._board.current()


class RecentSales(TableJob):
    """Publishes the facts with the highest ``sales_id`` after each batch; the previous snapshot is its only state."""

    reads = ("sales_id", "revenue")

    def __init__(
        self,
        star: Star,
        folder: str | Folder | None = None,
        count: int = RECENT_SALES_LIMIT,
    ):
        super().__init__(star.facts.sparkSession, folder)
        self.table = SnapshotTable(
            self.folder / "recent_sales",
            {name: FACT_SCHEMA[name] for name in self.reads},
        )
        self._count = count

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        candidates = self.table.read().union(batch_df)
        self.table.replace(get_latest_sales(candidates, self._count), batch_id)

    def result(self) -> DataFrame:
        return get_latest_sales(self.table.read(), self._count)


class CustomersPerStore(TableJob):
    """Publishes estimated unique customers per store and overall; its state is one sketch per store."""

    output_mode = "complete"

    def __init__(self, star: Star, folder: str | Folder | None = None):
        super().__init__(star.facts.sparkSession, folder)
        schema = dict.fromkeys(
            ("store_key", "transactions", "approx_customers"), "bigint"
        )
        self.table = SnapshotTable(self.folder / "customers_per_store", schema)

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.groupBy("store_key").agg(
            F.expr("count(*) AS transactions"), build_customer_sketch()
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.replace(
            batch_df.rollup("store_key").agg(*merge_estimates()), batch_id
        )


def live_monitor_kpis(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    follow: bool = False,
    refresh_seconds: float = REFRESH_SECONDS,
) -> DataFrame:
    """Update transactions, revenue and unique customers as facts arrive, and return the final KPIs.

    The job polls for new facts every ``refresh_seconds`` and publishes to the ``figures`` table in its folder.
    """
    return run_fact_stream(
        spark, data_dir, LiveKpis, output, files_per_batch, follow, refresh_seconds
    )


def live_monitor_recent_sales(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    follow: bool = False,
    count: int = RECENT_SALES_LIMIT,
) -> DataFrame:
    """Track the most recently loaded facts for the incoming-sales chart, and return the final snapshot."""
    return run_fact_stream(
        spark,
        data_dir,
        partial(RecentSales, count=count),
        output,
        files_per_batch,
        follow,
    )


def stream_approx_customers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Estimate unique customers per store and overall (null ``store_key``) to within 5%, using fixed memory."""
    return run_fact_stream(
        spark, data_dir, CustomersPerStore, output, files_per_batch, follow
    )
