"""Insert-only merges that add the dimension members referenced by new sales.

A member is inserted on its first sale and never updated or rekeyed. Only missing members are
written, so the merge is idempotent.

Each ``merge_dim_*`` job maintains one dimension independently. It imports the dimension from ``data_dir`` unless
the warehouse already has it, merges the feed, and returns all members with an ``is_new`` flag.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import dates, money
from tillhouse.operators.joins import anti_join_history, chain_lookup_joins
from tillhouse.plans import cleansing
from tillhouse.plans.quality import with_source_ids
from tillhouse.schemas import CUSTOMER, DATE, PRODUCT, STORE, SUPPLIER, Dimension
from tillhouse.session import run_concurrently
from tillhouse.sources.tables import read_table
from tillhouse.storage.scratch import Scratch
from tillhouse.warehouse.keys import (
    SurrogateKeyGenerator,
    get_new_members,
    in_arrival_order,
)
from tillhouse.warehouse.store import Warehouse


@dataclass(frozen=True)
class DimensionMerge:
    """Inserts one batch's new dimension members. ``sold_products`` holds each product's master row at its first sale."""

    warehouse: Warehouse
    keys: SurrogateKeyGenerator
    commits: Mapping[str, int]

    def add_customers(self, sales: DataFrame, customers: DataFrame) -> None:
        new_customers = self.keys.keep(
            self._absent(CUSTOMER, sales.select("customer_id", "line_no"))
        )
        self._append(CUSTOMER, cleansing.join_customers(new_customers, customers))

    def add_dates(self, sales: DataFrame) -> None:
        new_dates = self._absent(
            DATE, sales.selectExpr("sale_date AS full_date", "line_no")
        )
        self._append(
            DATE, new_dates.withColumns(dates.calendar_attributes("full_date"))
        )

    def add_suppliers(self, sold_products: DataFrame) -> None:
        self._append(
            SUPPLIER,
            self._absent(
                SUPPLIER,
                sold_products.select("supplier_id", "supplier_name", "line_no"),
            ),
        )

    def add_stores(self, sold_products: DataFrame) -> None:
        new_stores = self._absent(
            STORE, sold_products.select("store_id", "store_name", "line_no")
        )
        self._append(STORE, new_stores.withColumn("city_category", F.lit(None)))

    def add_products(self, sold_products: DataFrame) -> None:
        """Insert new products, after inserting the suppliers and stores they reference."""
        run_concurrently(
            self.warehouse.spark,
            partial(self.add_suppliers, sold_products),
            partial(self.add_stores, sold_products),
        )
        new_products = anti_join_history(
            sold_products,
            self.warehouse.members(PRODUCT).select("product_id"),
            self.keys.keep,
        )
        products = self.with_keys(
            new_products, (SUPPLIER, STORE), keys_like=sold_products
        )
        self._append(
            PRODUCT,
            products.withColumn(
                "price",
                money.cast_decimal_or_fail("exact_price", PRODUCT.schema["price"]),
            ),
        )

    def with_keys(
        self, df: DataFrame, dimensions: Sequence[Dimension], keys_like: DataFrame
    ) -> DataFrame:
        """Add each dimension's surrogate key by joining on its natural key."""
        lookups = [(self.warehouse.keys(dim), dim.natural_key) for dim in dimensions]
        return chain_lookup_joins(df, lookups, keys_like=keys_like)

    def _absent(self, dimension: Dimension, df: DataFrame) -> DataFrame:
        return get_new_members(
            df, dimension, self.warehouse.members(dimension), self.keys.keep
        )

    def _append(self, dimension: Dimension, members: DataFrame) -> None:
        keyed_members = self.keys.assign(members, dimension.key)
        self.warehouse.tables[dimension.table].append_or_fail(
            keyed_members, self.commits[dimension.table]
        )


def _merge(
    spark: SparkSession,
    data_dir: str,
    location: str | None,
    dimensions: Sequence[Dimension],
    source_df: DataFrame,
    merge_fn: Callable[[DimensionMerge, DataFrame], None],
) -> Warehouse:
    """Import ``dimensions`` if needed, then merge ``source_df`` into them using ``merge_fn``."""
    warehouse = Warehouse.setup(spark, location)

    def prepare_dimensions() -> tuple[dict[str, int], dict[str, int]]:
        warehouse.import_history(
            {dim.table: read_table(spark, data_dir, dim.table) for dim in dimensions}
        )
        return warehouse.next_commits(), warehouse.highest_keys()

    with Scratch(spark) as scratch:
        order_source = partial(in_arrival_order, source_df, scratch.keep)
        source_df, (commits, max_keys) = run_concurrently(
            spark, order_source, prepare_dimensions
        )
        merge_fn(
            DimensionMerge(
                warehouse, SurrogateKeyGenerator(max_keys, scratch.keep), commits
            ),
            source_df,
        )
    warehouse.publish(*(dim.table for dim in dimensions))
    return warehouse


def _read_with_new_flag(warehouse: Warehouse, dimension: Dimension) -> DataFrame:
    columns = [dimension.natural_key, dimension.key, *dimension.attributes]
    existing_members = warehouse.imported(dimension.table).selectExpr(
        *columns, "false AS is_new"
    )
    return existing_members.union(
        warehouse.loaded(dimension.table).selectExpr(*columns, "true")
    )


def _read_sales(
    spark: SparkSession, data_dir: str, date_formats: Sequence[str] = dates.DATE_FORMATS
) -> DataFrame:
    feed = cleansing.read_feed(spark, data_dir)
    products = cleansing.read_products(spark, data_dir)
    return cleansing.build_sales(feed, products, date_formats=date_formats)


def _read_sold_products(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = cleansing.filter_valid_lines(cleansing.read_feed(spark, data_dir))
    return cleansing.get_sold_products(lines, cleansing.read_products(spark, data_dir))


def merge_dim_customer(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Add the feed's new customers to the customer dimension; those missing from the master data get null attributes."""
    sale_customers = _read_sales(spark, data_dir).select("customer_id", "line_no")
    merge_fn = partial(
        DimensionMerge.add_customers,
        customers=cleansing.read_customers(spark, data_dir),
    )
    return _read_with_new_flag(
        _merge(spark, data_dir, warehouse, [CUSTOMER], sale_customers, merge_fn),
        CUSTOMER,
    )


def merge_dim_date(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    date_formats: Sequence[str] = dates.DATE_FORMATS,
) -> DataFrame:
    """Add the feed's new sale dates to the date dimension, with their calendar attributes."""
    sale_dates = _read_sales(spark, data_dir, date_formats).select(
        "sale_date", "line_no"
    )
    return _read_with_new_flag(
        _merge(
            spark, data_dir, warehouse, [DATE], sale_dates, DimensionMerge.add_dates
        ),
        DATE,
    )


def merge_dim_supplier(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Add the feed's new suppliers to the supplier dimension, using the name from each supplier's first sale."""
    sold_products = _read_sold_products(spark, data_dir)
    return _read_with_new_flag(
        _merge(
            spark,
            data_dir,
            warehouse,
            [SUPPLIER],
            sold_products,
            DimensionMerge.add_suppliers,
        ),
        SUPPLIER,
    )


def merge_dim_store(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Add the feed's new stores to the store dimension, using the name from each store's first sale."""
    sold_products = _read_sold_products(spark, data_dir)
    return _read_with_new_flag(
        _merge(
            spark,
            data_dir,
            warehouse,
            [STORE],
            sold_products,
            DimensionMerge.add_stores,
        ),
        STORE,
    )


def merge_dim_product(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Add newly sold products to the product dimension; the result includes their linked supplier and store IDs."""
    sold_products = _read_sold_products(spark, data_dir)
    target = _merge(
        spark,
        data_dir,
        warehouse,
        [PRODUCT, SUPPLIER, STORE],
        sold_products,
        DimensionMerge.add_products,
    )
    products = with_source_ids(
        _read_with_new_flag(target, PRODUCT),
        target.members(SUPPLIER),
        target.members(STORE),
    )
    product_columns = ("product_id", "product_key", "product_category", "price")
    return products.select(*product_columns, "supplier_id", "store_id", "is_new")
