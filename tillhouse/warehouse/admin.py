"""Create, inspect, compact and reset a warehouse."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.schemas import STAR_TABLES
from tillhouse.sources.tables import read_table
from tillhouse.storage.folders import OwnedFolder
from tillhouse.storage.scratch import checkpoint
from tillhouse.storage.tables import AppendTable
from tillhouse.warehouse.quarantine import Quarantine
from tillhouse.warehouse.store import STORE_QUARTERLY_VIEW, Warehouse, quote_identifier

DATABASE = "tillhouse"


def get_table_inventory(spark: SparkSession, database: str) -> DataFrame:
    """Return the current column and row counts for each table and the view of a registered warehouse."""

    def build_row_markers(name: str) -> DataFrame:
        df = spark.table(f"{quote_identifier(database)}.{name}")
        metadata_exprs = (
            f"'{name}' AS object_name",
            f"{len(df.columns)} AS column_count",
        )
        return spark.sql(f"SELECT {', '.join(metadata_exprs)}, 0 AS is_row").union(
            df.selectExpr(*metadata_exprs, "1")
        )

    row_markers = reduce(
        DataFrame.union, map(build_row_markers, (*STAR_TABLES, STORE_QUARTERLY_VIEW))
    )
    return checkpoint(
        row_markers.groupBy("object_name", "column_count").agg(
            F.sum("is_row").alias("row_count")
        )
    )


def create_warehouse(
    spark: SparkSession,
    warehouse: str,
    database: str = DATABASE,
    history: str | None = None,
) -> DataFrame:
    """Create the six tables and the quarterly view, and register them in the catalog; existing rows are preserved.

    ``history`` is a data folder whose star schema tables are imported, with their keys, into any empty tables.
    """
    target = Warehouse.setup(spark, warehouse)
    if history is not None:
        target.import_history(
            {table: read_table(spark, history, table) for table in STAR_TABLES}
        )
    target.register(database)
    return get_table_inventory(spark, database)


def _read_rebalanced(table: AppendTable) -> DataFrame:
    return table.read().hint("rebalance", *table.partition_by)


def compact(current: Warehouse) -> Warehouse:
    """Rewrite each table as one commit in the next generation, publish that generation atomically, and return it."""
    quarantine_tables = Quarantine.of(current).tables
    tables = [*current.tables.values(), *quarantine_tables]
    initial_commits = [table.commits() for table in tables]
    staging_folder = OwnedFolder.under(current.location / "_staging", "compaction")
    try:
        compacted = Warehouse.setup(current.spark, staging_folder)
        compacted.import_history(
            {
                name: _read_rebalanced(current.tables[name]).select(*STAR_TABLES[name])
                for name in STAR_TABLES
            }
        )
        for source, target in zip(
            quarantine_tables, Quarantine.of(compacted).tables, strict=True
        ):
            if source.commits():
                target.append(_read_rebalanced(source))
        if initial_commits != [table.commits() for table in tables]:
            raise RuntimeError(
                f"a load wrote to {current.location} during the compaction; stop it and try again"
            )
        compacted.note_compacted(
            current.generation, initial_commits[tables.index(current.facts)]
        )
        (generation,) = staging_folder.names()
        (staging_folder / generation).move_to(current.next_generation())
    finally:
        staging_folder.remove()
    return current.successor()


def compact_warehouse(
    spark: SparkSession, warehouse: str, database: str = DATABASE
) -> DataFrame:
    """Compact the small commits from a long-running streaming load into one per table, preserving all keys.

    Stop any loads first; they can then resume where they left off. Live jobs that stream the warehouse's
    facts rebuild their results automatically. The old files must be deleted manually.
    """
    compact(Warehouse(spark, warehouse))
    return create_warehouse(spark, warehouse, database)


def reset_warehouse(
    spark: SparkSession, warehouse: str, database: str = DATABASE
) -> DataFrame:
    """Replace all tables of a warehouse with empty ones. The old files must be deleted manually."""
    Warehouse(spark, warehouse).reset().register(database)
    return get_table_inventory(spark, database)
