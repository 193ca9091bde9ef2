"""Smoke tests for setup, compaction, reset and crash recovery, run against a temporary warehouse.

These operations depend on the file system's rename semantics and on the catalog, so run the drills
once on any new cluster before using it for a production warehouse.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from uuid import uuid4

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.ranking import get_lower_half_max
from tillhouse.plans.cleansing import read_feed
from tillhouse.plans.star import Star
from tillhouse.schemas import ORDER_LINE_KEY, PRODUCT, STAR_TABLES
from tillhouse.sources.tables import read_table
from tillhouse.storage.scratch import (
    Scratch,
    checkpoint,
    materialize,
    resolve_output_folder,
)
from tillhouse.streaming.load import StreamingLoad
from tillhouse.streaming.monitor import live_monitor_kpis
from tillhouse.warehouse.admin import compact, create_warehouse, reset_warehouse
from tillhouse.warehouse.dimensions import DimensionMerge
from tillhouse.warehouse.loader import Loader, read_stored_sales
from tillhouse.warehouse.store import Warehouse

_STAGE_KPIS_SQL = """
    SELECT '{stage}' AS stage,
           (SELECT count(*) FROM {database}.fact_sales) AS transactions,
           (SELECT count(*) FROM {database}.dim_customer) AS customers,
           (SELECT count(*) FROM {database}.dim_product) AS products,
           CAST(coalesce(sum(total_revenue), 0) AS decimal(22,2)) AS total_revenue,
           coalesce(sum(total_quantity), 0) AS total_quantity
    FROM {database}.store_quarterly_sales
"""


def _resolve_warehouse_location(spark: SparkSession, warehouse: str | None) -> str:
    if warehouse is not None and Warehouse.exists(spark, warehouse):
        raise ValueError(
            f"a drill may end with a reset, so it refuses the existing warehouse at {warehouse}"
        )
    return str(resolve_output_folder(spark, warehouse, "warehouse"))


@contextmanager
def _temporary_database(spark: SparkSession) -> Iterator[str]:
    database = f"tillhouse_drill_{uuid4().hex}"
    try:
        yield database
    finally:
        spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")


def warehouse_setup(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Run setup, a second setup and a reset on a new warehouse, and return column and row counts for each stage.

    At ``created`` and ``reset``, all six tables and the view are empty. At ``kept``, they contain the star
    schema from ``data_dir``, which is imported before the second setup.
    """
    location = _resolve_warehouse_location(spark, warehouse)
    with _temporary_database(spark) as database:
        stages = {"created": create_warehouse(spark, location, database)}
        Warehouse(spark, location).import_history(
            {table: read_table(spark, data_dir, table) for table in STAR_TABLES}
        )
        stages["kept"] = create_warehouse(spark, location, database)
        stages["reset"] = reset_warehouse(spark, location, database)
    return reduce(
        DataFrame.union,
        (
            counts.selectExpr(f"'{stage}' AS stage", "*")
            for stage, counts in stages.items()
        ),
    )


class PlannedCrash(RuntimeError):
    """Raised by the restart drill to simulate a crash."""


class _CrashingLoader(Loader):
    """Loader that fails after ``batches_to_survive`` batches at the worst point: between dimension and fact commits.

    A batch with no new sales fails after its other writes instead.
    """

    batches_to_survive = 0

    def load(
        self, feed: DataFrame, first_commit: int = 0, seen_keys: DataFrame | None = None
    ) -> None:
        super().load(feed, first_commit, seen_keys)
        self._crash_if_due()
        self.batches_to_survive -= 1

    def commit_facts(self, sales: DataFrame, merge: DimensionMerge) -> None:
        self._crash_if_due()
        super().commit_facts(sales, merge)

    def _crash_if_due(self) -> None:
        if self.batches_to_survive == 0:
            raise PlannedCrash("stopping inside a batch")


def _load_until_crash(target: Warehouse, data_dir: str, batches: int) -> None:
    """Inject a crash in the second batch, or the first if there is only one. Raise if a non-empty load succeeds."""
    feed = read_feed(target.spark, data_dir)
    sample_count = len(feed.take(2))
    crashing_loader = _CrashingLoader.from_tables(target, data_dir)
    crashing_loader.batches_to_survive = min(sample_count, batches, 2) - 1
    try:
        StreamingLoad(crashing_loader).replay(feed, min_batches=batches)
    except StreamingQueryException as error:
        if PlannedCrash.__name__ not in str(error):
            raise
    else:
        if sample_count:
            raise RuntimeError(
                "the load never crashed, so this drill would prove nothing"
            )


def stream_load_restart(
    spark: SparkSession, data_dir: str, warehouse: str | None = None, batches: int = 3
) -> DataFrame:
    """Crash the streaming load mid-batch, resume it, then replay it from the start without its checkpoint.

    Returns per-product aggregates of the stored facts, in which every sale must be counted exactly once.
    """
    location = _resolve_warehouse_location(spark, warehouse)
    feed = read_feed(spark, data_dir)
    _load_until_crash(Warehouse.setup(spark, location), data_dir, batches)
    loader = Loader.from_tables(Warehouse(spark, location), data_dir)
    StreamingLoad(loader).replay(feed, min_batches=1)
    StreamingLoad(loader, progress="repeat").replay(feed, min_batches=1)
    return spark.sql(
        """
        SELECT product_id, count(*) AS fact_count, count(DISTINCT customer_id) AS customers,
               sum(quantity) AS total_quantity, sum(revenue) AS total_revenue
        FROM {facts} GROUP BY product_id
        """,
        facts=Star.of(loader.warehouse).joined(
            "product_id", "customer_id", "quantity", "revenue"
        ),
    )


def _get_first_half(feed: DataFrame) -> DataFrame:
    """Return the first half of the feed's rows by ``line_no``, rounding the row count down."""
    with Scratch(feed.sparkSession) as scratch:
        max_line_no = get_lower_half_max(feed, "line_no", scratch.keep)
    return feed.filter(
        F.lit(False) if max_line_no is None else F.col("line_no") <= max_line_no
    )


def _load(location: str, data_dir: str, feed: DataFrame, batches: int) -> None:
    """Run the streaming load once. Only state persisted in the warehouse carries over from earlier runs."""
    loader = Loader.from_tables(Warehouse(feed.sparkSession, location), data_dir)
    StreamingLoad(loader).replay(feed, min_batches=batches)


def load_across_compaction(
    spark: SparkSession, data_dir: str, warehouse: str | None = None, batches: int = 3
) -> DataFrame:
    """Stream half of the feed in several ``batches``, compact the warehouse, then resume and finish the load.

    Returns all stored facts. ``sales_id_before`` is the surrogate key read before compaction and must equal
    ``sales_id``; it is null for facts loaded after compaction.
    """
    location = _resolve_warehouse_location(spark, warehouse)
    feed = read_feed(spark, data_dir)
    target = Warehouse.setup(spark, location)
    _load(location, data_dir, _get_first_half(feed), batches)
    join_keys = ["order_id", PRODUCT.key]
    pre_compaction_ids = materialize(
        target.facts.read().selectExpr(*join_keys, "sales_id AS sales_id_before")
    )
    target = compact(target)
    _load(location, data_dir, feed, 1)
    columns = (
        *ORDER_LINE_KEY,
        "customer_id",
        "sale_date",
        "quantity",
        "revenue",
        "sales_id",
    )
    sales = read_stored_sales(Star.of(target), *columns, PRODUCT.key)
    return sales.join(pre_compaction_ids, join_keys, "left").select(
        *columns, "sales_id_before"
    )


def keep_views_current(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Query a warehouse using only its original catalog names across a load, compaction, second load and reset.

    Returns the row counts of three tables and the totals of the quarterly view at each stage. A live monitor runs
    before and after compaction, and the drill fails unless its KPIs match the tables both times.
    """
    location = _resolve_warehouse_location(spark, warehouse)
    feed = read_feed(spark, data_dir)
    monitor_dir = str(resolve_output_folder(spark, None, "monitor"))
    stage_kpis = []

    def record_kpis(stage: str) -> None:
        stage_kpis.append(
            checkpoint(
                spark.sql(_STAGE_KPIS_SQL.format(stage=stage, database=database))
            )
        )

    def load_and_verify(stage: str, stage_feed: DataFrame) -> None:
        _load(location, data_dir, stage_feed, 2)
        record_kpis(stage)
        live_kpis = live_monitor_kpis(spark, location, monitor_dir).first()
        if (
            live_kpis
            != stage_kpis[-1]
            .select("transactions", "total_revenue", "customers")
            .first()
        ):
            raise RuntimeError(
                f"at the stage {stage}, the monitor's {live_kpis} differs from the tables"
            )

    with _temporary_database(spark) as database:
        Warehouse.setup(spark, location).register(database)
        record_kpis("created")
        load_and_verify("half", _get_first_half(feed))
        compact(Warehouse(spark, location))
        record_kpis("compacted")
        load_and_verify("loaded", feed)
        Warehouse(spark, location).reset()
        record_kpis("reset")
    return reduce(DataFrame.union, stage_kpis)
