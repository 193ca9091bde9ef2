"""Generate unique surrogate keys for new fact and dimension rows, in arrival order and above all existing keys."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import anti_join_history, chain_lookup_joins
from tillhouse.operators.ranking import (
    RangeBuckets,
    first_per_key,
    add_row_numbers,
    add_row_numbers_presorted,
)
from tillhouse.plans import cleansing
from tillhouse.plans.star import Star
from tillhouse.schemas import CUSTOMER, PRODUCT, Dimension
from tillhouse.session import run_concurrently
from tillhouse.storage.scratch import Materializer, materialize
from tillhouse.warehouse.store import build_key_map


def in_arrival_order(
    lines: DataFrame,
    keep: Materializer = materialize,
    ranges: RangeBuckets | None = None,
) -> DataFrame:
    """Sort a batch by ``line_no``, materialize it with ``keep``, and renumber ``line_no`` consecutively from 1.

    If the source feed's line number ``ranges`` are provided, ``lines`` is evaluated only once.
    """
    return add_row_numbers_presorted(
        lines.orderBy("line_no") if ranges is None else ranges.sort(lines),
        "line_no",
        keep=keep,
    )


@dataclass(frozen=True)
class SurrogateKeyGenerator:
    """Assigns surrogate keys to rows derived from a single batch numbered by :func:`in_arrival_order`.

    Each key is the maximum existing key plus the row's position in the batch. All tables therefore share one sort,
    fact keys are consecutive, and a dimension member's key is determined by its first sale, regardless of gaps in
    the source line numbers.
    """

    highest: Mapping[str, int]
    keep: Materializer = materialize

    def assign(self, df: DataFrame, key_column: str) -> DataFrame:
        return df.withColumn(key_column, F.col("line_no") + self.highest[key_column])


def get_new_members(
    df: DataFrame,
    dimension: Dimension,
    members: DataFrame,
    keep: Materializer = materialize,
) -> DataFrame:
    """Return the earliest row in ``df`` for each natural key that is not already in ``members``."""
    natural_key = dimension.natural_key
    return anti_join_history(
        first_per_key(df, [natural_key]), members.select(natural_key), keep
    )


def assign_surrogate_keys(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Assign gapless surrogate keys to the feed's sales, new customers and new products, in arrival order.

    Keys continue from each table's maximum; existing customers and products retain their keys. Nothing is
    written to the warehouse, and sales get a key even if they are already in the fact table.
    """
    star = Star.open(spark, warehouse or data_dir)
    feed_sales = cleansing.build_sales(
        cleansing.read_feed(spark, data_dir), cleansing.read_products(spark, data_dir)
    )
    sales = materialize(
        feed_sales.select("line_no", CUSTOMER.natural_key, PRODUCT.natural_key)
    )

    def assign_keys(df: DataFrame, key_column: str, table: DataFrame) -> DataFrame:
        return add_row_numbers(
            df,
            ["line_no"],
            key_column,
            table.agg(F.max(key_column)).first()[0] or 0,
            materialize,
        )

    def build_key_lookup(dimension: Dimension) -> DataFrame:
        members = star.members(dimension)
        new_members = get_new_members(
            sales.select(dimension.natural_key, "line_no"), dimension, members
        )
        return build_key_map(dimension, members).unionByName(
            assign_keys(new_members, dimension.key, members).drop("line_no")
        )

    keyed_sales, customer_keys, product_keys = run_concurrently(
        spark,
        partial(assign_keys, sales, "sales_id", star.facts),
        partial(build_key_lookup, CUSTOMER),
        partial(build_key_lookup, PRODUCT),
    )
    keyed_sales = chain_lookup_joins(
        keyed_sales,
        [(customer_keys, CUSTOMER.natural_key), (product_keys, PRODUCT.natural_key)],
        keys_like=sales,
    )
    return keyed_sales.select("line_no", "sales_id", CUSTOMER.key, PRODUCT.key)
