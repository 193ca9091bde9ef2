"""Import an existing star schema with its keys, enforcing the unique and foreign key constraints that files lack."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join
from tillhouse.schemas import (
    CUSTOMER,
    DATE,
    FACT_TABLE,
    PRODUCT,
    STAR_TABLES,
    STORE,
    SUPPLIER,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.tables import read_table
from tillhouse.storage.scratch import Materializer, Scratch
from tillhouse.warehouse.quarantine import Quarantine
from tillhouse.warehouse.store import IMPORT_COMMIT, Warehouse

STORED = "stored"

_FOREIGN_KEY_CHECK_ORDER = (CUSTOMER, PRODUCT, SUPPLIER, STORE, DATE)

_DEPENDENCY_LEVELS: Sequence[Sequence[str]] = (
    (CUSTOMER.table, SUPPLIER.table, STORE.table, DATE.table),
    (PRODUCT.table,),
    (FACT_TABLE,),
)
"""Each table references only tables in earlier levels, so rejecting a member cascades to all dependent rows."""


def _with_import_outcome(
    table: str, df: DataFrame, target: Warehouse, materialize: Materializer
) -> DataFrame:
    """Add an ``outcome`` column, checking for duplicate natural keys and for foreign keys missing from ``target``."""
    joined_df, checks = df, []
    for dim in _FOREIGN_KEY_CHECK_ORDER:
        if dim.table == table:
            stats_df = df.groupBy(dim.natural_key).agg(
                F.min(dim.key).alias("lowest"), F.count("*").alias("copies")
            )
            joined_df = lookup_join(
                joined_df,
                materialize(stats_df.filter("copies > 1")),
                dim.natural_key,
                "left",
                keys_like=df,
            )
            checks.append(F.when(F.col(dim.key) > F.col("lowest"), "repeated_id"))
        elif dim.key in df.columns:
            dim_keys_df = target.imported(dim.table).selectExpr(
                dim.key, f"true AS has_{dim.key}"
            )
            joined_df = lookup_join(
                joined_df, dim_keys_df, dim.key, "left", keys_like=df
            )
            checks.append(
                F.when(F.isnull(f"has_{dim.key}"), f"no_{dim.key.removesuffix('_key')}")
            )
    return joined_df.select(
        *STAR_TABLES[table], F.coalesce(*checks, F.lit(STORED)).alias("outcome")
    )


def import_tables(target: Warehouse, tables: Mapping[str, DataFrame]) -> None:
    """Store the valid rows of all six tables and quarantine the rest with all their columns. Reruns are idempotent."""
    if any(
        table.commits() and not table.has(IMPORT_COMMIT)
        for table in target.tables.values()
    ):
        raise ValueError(
            f"{target.location} has been loaded already; its keys would clash with the imported ones"
        )
    quarantine_tables = Quarantine.of(target).refused

    def import_table(table: str) -> None:
        with Scratch(target.spark) as scratch:
            checked_df = scratch.keep(
                _with_import_outcome(table, tables[table], target, scratch.keep)
            )
            if not quarantine_tables[table].commits():
                quarantine_tables[table].append(
                    checked_df.filter(F.col("outcome") != STORED)
                )
            target.import_history(
                {table: checked_df.filter(F.col("outcome") == STORED)}
            )

    for level in _DEPENDENCY_LEVELS:
        run_concurrently(
            target.spark,
            *(
                partial(import_table, table)
                for table in level
                if not target.tables[table].commits()
            ),
        )


def import_warehouse(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Import the star schema in ``data_dir`` into an empty warehouse, quarantining rows that violate its constraints.

    Returns each input row's ``outcome``, read back from the warehouse and its quarantine: ``stored``, ``repeated_id``
    for a member that duplicates the natural key of one with a lower surrogate key, or ``no_customer``, ``no_product``,
    ``no_supplier``, ``no_store`` or ``no_date`` for the first foreign key that references a missing or rejected member.
    """
    target = Warehouse.setup(spark, warehouse)
    import_tables(
        target, {table: read_table(spark, data_dir, table) for table in STAR_TABLES}
    )
    quarantine_tables = Quarantine.of(target).refused

    def read_outcomes(table: str) -> DataFrame:
        id_exprs = (
            f"'{table}' AS table_name",
            f"{next(iter(STAR_TABLES[table]))} AS row_key",
        )
        stored_df = target.imported(table).selectExpr(
            *id_exprs, f"'{STORED}' AS outcome"
        )
        return stored_df.union(
            quarantine_tables[table].read().selectExpr(*id_exprs, "outcome")
        )

    return reduce(DataFrame.union, map(read_outcomes, STAR_TABLES))
