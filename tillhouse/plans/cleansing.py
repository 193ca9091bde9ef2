"""Cleanse raw source rows into typed master data and sales records.

The loads, live views and audits share these rules so that they all use the same definition of a
valid sale.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import dates, money, parsing
from tillhouse.operators.joins import lookup_join, deduplicate_and_join
from tillhouse.operators.ranking import first_per_key
from tillhouse.schemas import DEMOGRAPHICS, FEED_SCHEMA, ORDER_LINE_KEY, TOTAL_TYPE
from tillhouse.sources.tables import read_table

LIST_PRICE_TYPE = "decimal(18,4)"


def clean_products(raw_products: DataFrame) -> DataFrame:
    """Keep and parse the first row per product. ``exact_price`` is the full-precision price used for revenue."""
    deduplicated = first_per_key(
        raw_products.withColumn("product_id", parsing.fill_unknown("product_id")),
        ["product_id"],
    )
    return deduplicated.withColumns(
        {
            **{
                name: parsing.fill_unknown(name)
                for name in ("product_category", "supplier_name", "store_name")
            },
            **{
                name: parsing.parse_numeric_id(name)
                for name in ("supplier_id", "store_id")
            },
            "price": money.coalesce_zero(
                parsing.price("price", LIST_PRICE_TYPE), LIST_PRICE_TYPE
            ),
            "exact_price": parsing.price("price", money.EXACT_PRICE_TYPE),
        }
    )


def clean_customers(raw_customers: DataFrame) -> DataFrame:
    """Keep and parse the first row per customer."""
    deduplicated = first_per_key(
        raw_customers.withColumn("customer_id", parsing.fill_unknown("customer_id")),
        ["customer_id"],
    )
    demographic_exprs = {name: parsing.fill_unknown(name) for name in DEMOGRAPHICS}
    return deduplicated.withColumns(
        {
            **demographic_exprs,
            "marital_status": parsing.parse_status_code("marital_status"),
        }
    )


def read_products(
    spark: SparkSession, data_dir: str, table: str = "product_master"
) -> DataFrame:
    return clean_products(read_table(spark, data_dir, table))


def read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_customers(read_table(spark, data_dir, "customer_master"))


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transaction_feed")


def fill_null_strings(feed: DataFrame) -> DataFrame:
    """Replace null strings with empty strings, since the feed's CSV files don't distinguish between them."""
    return feed.withColumns(
        {
            name: parsing.coalesce_empty(name)
            for name in feed.columns
            if FEED_SCHEMA.get(name) == "string"
        }
    )


def filter_valid_lines(feed: DataFrame) -> DataFrame:
    """Keep lines with a valid quantity and cast it to an integer."""
    valid_lines = fill_null_strings(feed.filter(parsing.is_quantity("quantity")))
    return valid_lines.withColumn("quantity", F.expr("try_cast(quantity AS int)"))


def join_products(
    lines: DataFrame,
    products: DataFrame,
    how: str = "inner",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join lines to the cleaned product master. ``known_product`` is null for unmatched rows in a left join."""
    return lookup_join(lines, _listed(products), "product_id", how, keys_like)


def _listed(products: DataFrame) -> DataFrame:
    return products.drop("line_no").withColumn("known_product", F.lit(True))


def join_customers(
    lines: DataFrame, customers: DataFrame, keys_like: DataFrame | None = None
) -> DataFrame:
    """Left join lines to the customer master. Unmatched lines get null attributes and marital status 0."""
    customer_lookup = customers.drop("line_no").withColumn(
        "known_customer", F.lit(True)
    )
    joined = lookup_join(lines, customer_lookup, "customer_id", "left", keys_like)
    return joined.fillna({"known_customer": False, "marital_status": 0})


def with_sale_date(
    lines: DataFrame, date_formats: Sequence[str] = dates.DATE_FORMATS
) -> DataFrame:
    """Replace ``order_date`` with a parsed ``sale_date`` and a ``date_defaulted`` flag for unparseable dates."""
    parsed = lines.withColumn(
        "order_date", dates.parse_date("order_date", date_formats)
    )
    sale_date = F.coalesce("order_date", F.lit(dates.FALLBACK_DATE))
    return parsed.withColumns(
        {"sale_date": sale_date, "date_defaulted": F.isnull("order_date")}
    ).drop("order_date")


def with_sale_date_and_revenue(
    lines: DataFrame,
    revenue_type: str = TOTAL_TYPE,
    date_formats: Sequence[str] = dates.DATE_FORMATS,
) -> DataFrame:
    """Apply :func:`with_sale_date` and add ``revenue``. The lines must already include ``exact_price``."""
    return with_sale_date(lines, date_formats).withColumn(
        "revenue", money.revenue("quantity", "exact_price", revenue_type)
    )


def build_sales(
    feed: DataFrame,
    products: DataFrame,
    revenue_type: str = TOTAL_TYPE,
    existing_lines: DataFrame | None = None,
    date_formats: Sequence[str] = dates.DATE_FORMATS,
) -> DataFrame:
    """Build sales from the first row with a valid quantity per order line, excluding unknown products.

    Order lines in ``existing_lines`` are dropped in the same step as the duplicates.
    """
    joined = deduplicate_and_join(
        filter_valid_lines(feed),
        ORDER_LINE_KEY,
        _listed(products),
        "product_id",
        existing_lines,
        fill_null_strings(feed),
    )
    return with_sale_date_and_revenue(joined, revenue_type, date_formats)


def get_sold_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return the master row for each product in ``lines``, with the ``line_no`` of its first sale.

    A product's first valid line is never a duplicate, so ``lines`` doesn't need to be deduplicated first.
    """
    return first_per_key(lines.select("product_id", "line_no"), ["product_id"]).join(
        products.drop("line_no"), "product_id"
    )


def clean_product_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw product master into one typed row per product.

    The first row per product is kept without merging values from duplicates. Missing strings default to
    ``Unknown``, and unparseable prices and IDs default to 0.
    """
    return read_products(spark, data_dir).drop("exact_price")


def clean_customer_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw customer master into one typed row per customer.

    The first row per customer is kept without merging values from duplicates. Missing strings default to
    ``Unknown``, and an unparseable marital status defaults to 0.
    """
    return read_customers(spark, data_dir)


def parse_feed_lines(
    spark: SparkSession, data_dir: str, date_formats: Sequence[str] = dates.DATE_FORMATS
) -> DataFrame:
    """Parse every raw order line, including duplicates.

    Unparseable quantities become null. Unparseable dates use the fallback date and set ``date_defaulted``.
    """
    parsed = fill_null_strings(read_feed(spark, data_dir)).withColumn(
        "quantity", parsing.quantity("quantity")
    )
    return with_sale_date(parsed, date_formats)
