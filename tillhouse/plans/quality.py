"""Data quality checks for constraints that file storage can't enforce and for dimension drift from master data."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import money, parsing
from tillhouse.operators.joins import lookup_join
from tillhouse.plans import cleansing
from tillhouse.plans.star import Star
from tillhouse.schemas import CUSTOMER, DIMENSIONS, FACT_TABLE, PRODUCT, STORE, SUPPLIER
from tillhouse.sources.tables import read_table

# Maximum lengths, in characters, that downstream relational consumers declare for the warehouse's string columns.
COLUMN_LIMITS = {
    "transaction_feed": {"order_id": 50, "customer_id": 20, "product_id": 20},
    "product_master": {
        "product_id": 20,
        "product_category": 255,
        "supplier_name": 255,
        "store_name": 255,
    },
    "customer_master": {
        "customer_id": 20,
        "gender": 1,
        "age_band": 10,
        "occupation": 50,
        "city_category": 1,
        "stay_years": 5,
    },
}


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs)


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity by counting orphan rows and distinct orphan keys for all seven foreign keys.

    The fact table is scanned once for all five of its foreign keys and aggregated by key before any join.
    """
    star = Star.open(spark, data_dir)
    child_tables = {FACT_TABLE: star.facts, PRODUCT.table: star.members(PRODUCT)}
    foreign_keys = {
        FACT_TABLE: [dim.key for dim in DIMENSIONS],
        PRODUCT.table: [SUPPLIER.key, STORE.key],
    }
    references_df = _union(
        child_tables[table].unpivot(
            F.lit(table).alias("table_name"), keys, "column_name", "key"
        )
        for table, keys in foreign_keys.items()
    )
    dim_keys_df = _union(
        star.members(dim).selectExpr(
            f"'{dim.key}' AS column_name", f"{dim.key} AS key", "true AS found"
        )
        for dim in DIMENSIONS
    )
    key_counts_df = (
        references_df.groupBy("table_name", "column_name", "key")
        .count()
        .join(dim_keys_df, ["column_name", "key"], "left")
        .selectExpr(
            "table_name", "column_name", "count AS uses", "found IS NULL AS is_orphan"
        )
    )
    default_rows_sql = ", ".join(
        f"('{table}', '{key}', 0L, false)"
        for table, keys in foreign_keys.items()
        for key in keys
    )
    return (
        key_counts_df.union(spark.sql(f"VALUES {default_rows_sql}"))
        .groupBy("table_name", "column_name")
        .agg(
            F.expr("sum(uses) AS checked_rows"),
            F.expr("sum(IF(is_orphan, uses, 0)) AS orphan_rows"),
            F.expr("count_if(is_orphan) AS orphan_keys"),
            F.expr("NOT bool_or(is_orphan) AS passed"),
        )
    )


def check_unique_keys(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Check natural key uniqueness in the dimensions and count duplicate keys in the fact and master tables.

    Keys are compared without normalization: nulls count as one value, distinct from the empty string.
    """
    star = Star.open(spark, warehouse or data_dir)
    tables = {
        FACT_TABLE: (star.facts, "order_id", "product_key"),
        **{dim.table: (star.members(dim), dim.natural_key, "0L") for dim in DIMENSIONS},
        "product_master": (
            read_table(spark, data_dir, "product_master"),
            "product_id",
            "0L",
        ),
        "customer_master": (
            read_table(spark, data_dir, "customer_master"),
            "customer_id",
            "0L",
        ),
    }
    keys_df = _union(
        df.selectExpr(
            f"'{table}' AS table_name",
            f"CAST({key} AS string) AS key",
            f"{second_key} AS second_key",
        )
        for table, (df, key, second_key) in tables.items()
    )
    key_counts_df = (
        keys_df.groupBy(*keys_df.columns)
        .count()
        .selectExpr("table_name", "count AS uses")
    )
    return (
        key_counts_df.union(
            spark.sql("VALUES " + ", ".join(f"('{table}', 0L)" for table in tables))
        )
        .groupBy("table_name")
        .agg(
            F.expr("sum(uses) AS row_count"),
            F.expr("count_if(uses > 0) AS distinct_keys"),
            F.expr("count_if(uses > 1) AS repeated_keys"),
            F.expr("max(uses) AS most_rows"),
            F.expr("max(uses) <= 1 AS passed"),
        )
    )


def check_column_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw source values that exceed their column's declared maximum length, before they are loaded."""

    def find_length_violations(table: str, limits: dict[str, int]) -> DataFrame:
        source_df = read_table(spark, data_dir, table)
        candidates_df = source_df.filter(
            " OR ".join(f"length({name}) > {limit}" for name, limit in limits.items())
        )
        stack_args = ", ".join(
            f"'{name}', {name}, {limit}" for name, limit in limits.items()
        )
        unpivoted_df = candidates_df.selectExpr(
            "line_no",
            f"stack({len(limits)}, {stack_args}) AS (column_name, value, max_length)",
        )
        if table != "transaction_feed":
            unpivoted_df = unpivoted_df.filter(
                ~F.col("value").isin(*parsing.NULL_MARKERS)
            )
        return unpivoted_df.filter("length(value) > max_length").selectExpr(
            f"'{table}' AS table_name",
            "line_no",
            "column_name",
            "length(value) AS value_length",
            "max_length",
        )

    return _union(
        find_length_violations(table, limits) for table, limits in COLUMN_LIMITS.items()
    )


def with_source_ids(
    products_df: DataFrame, suppliers_df: DataFrame, stores_df: DataFrame
) -> DataFrame:
    """Add ``supplier_id`` and ``store_id`` to product dimension rows by surrogate key lookup; null for orphan keys."""
    enriched_df = products_df
    for dimension, dim_df in ((SUPPLIER, suppliers_df), (STORE, stores_df)):
        enriched_df = lookup_join(
            enriched_df,
            dim_df.select(dimension.key, dimension.natural_key),
            dimension.key,
            "left",
            products_df,
        )
    return enriched_df


def product_master_drift(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return products in the insert-only dimension that differ from, or are missing from, the current master."""
    star = Star.open(spark, warehouse or data_dir)
    price_type = PRODUCT.schema["price"]
    master_df = cleansing.read_products(spark, data_dir).withColumn(
        "price",
        money.coalesce_zero(F.col("exact_price").try_cast(price_type), price_type),
    )
    stored_df = with_source_ids(
        star.members(PRODUCT), star.members(SUPPLIER), star.members(STORE)
    )
    compare_cols = {
        "category": "product_category",
        "price": "price",
        "supplier": "supplier_id",
        "store": "store_id",
    }
    change_flags = {
        f"{name}_changed": f"IF(master.line_no IS NULL, NULL, NOT stored.{column} <=> master.{column})"
        for name, column in compare_cols.items()
    }
    return (
        stored_df.alias("stored")
        .join(master_df.alias("master"), "product_id", "left")
        .selectExpr(
            "product_id",
            "master.line_no IS NOT NULL AS in_master",
            "stored.price AS stored_price",
            "master.price AS master_price",
            *(f"{expr} AS {flag}" for flag, expr in change_flags.items()),
        )
        .filter(" OR ".join(["NOT in_master", *change_flags]))
    )


def customer_master_drift(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return one row per customer and stale attribute in the insert-only dimension.

    A customer first loaded as an inferred member, with null attributes, is reported once they appear in the master.
    """
    stored_df = (
        Star.open(spark, warehouse or data_dir).members(CUSTOMER).alias("stored")
    )
    stack_args = ", ".join(
        f"'{name}', string(stored.{name}), string(master.{name})"
        for name in CUSTOMER.attributes
    )
    unpivot_expr = f"stack({len(CUSTOMER.attributes)}, {stack_args}) AS (attribute_name, stored_value, master_value)"
    joined_df = stored_df.join(
        cleansing.read_customers(spark, data_dir).alias("master"), "customer_id"
    )
    return joined_df.selectExpr("customer_id", unpivot_expr).filter(
        "NOT stored_value <=> master_value"
    )
