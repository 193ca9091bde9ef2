"""Schema definitions for the source tables and the star schema."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

Schema = Mapping[str, str]
"""Ordered mapping of column names to Spark SQL types."""

TOTAL_TYPE = "decimal(22,2)"
"""Data type used for all monetary totals."""


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def _build_source_schema(*fields: str) -> Schema:
    """Build a schema of raw string fields plus ``line_no``, the row's unique position in its source."""
    return {"line_no": "bigint", **dict.fromkeys(fields, "string")}


DEMOGRAPHICS = ("gender", "age_band", "occupation", "city_category", "stay_years")

FEED_SCHEMA = _build_source_schema(
    "order_id", "customer_id", "product_id", "quantity", "order_date"
)
PRODUCT_MASTER_SCHEMA = _build_source_schema(
    "product_id",
    "product_category",
    "price",
    "supplier_id",
    "supplier_name",
    "store_id",
    "store_name",
)
CUSTOMER_MASTER_SCHEMA = _build_source_schema(
    "customer_id", *DEMOGRAPHICS, "marital_status"
)
PRODUCT_FILES_SCHEMA = {
    "file_id": "bigint",
    "file_name": "string",
    "csv_text": "string",
}

ORDER_LINE_KEY = ["order_id", "product_id"]
"""Deduplication key for order lines: rows that match on both columns are duplicates."""


@dataclass(frozen=True, eq=False)
class Dimension:
    """A dimension table. Its columns are the surrogate key, the natural key, then the attributes."""

    table: str
    schema: Schema

    @property
    def key(self) -> str:
        return list(self.schema)[0]

    @property
    def natural_key(self) -> str:
        return list(self.schema)[1]

    @property
    def attributes(self) -> list[str]:
        return list(self.schema)[2:]


CUSTOMER = Dimension(
    "dim_customer",
    {
        "customer_key": "bigint",
        "customer_id": "string",
        **dict.fromkeys(DEMOGRAPHICS, "string"),
        "marital_status": "int",
    },
)
PRODUCT = Dimension(
    "dim_product",
    {
        "product_key": "bigint",
        "product_id": "string",
        "product_category": "string",
        "price": "decimal(10,2)",
        "supplier_key": "bigint",
        "store_key": "bigint",
    },
)
SUPPLIER = Dimension(
    "dim_supplier",
    {"supplier_key": "bigint", "supplier_id": "bigint", "supplier_name": "string"},
)
STORE = Dimension(
    "dim_store",
    {
        "store_key": "bigint",
        "store_id": "bigint",
        "store_name": "string",
        "city_category": "string",
    },
)
DATE = Dimension(
    "dim_date",
    {
        "date_key": "bigint",
        "full_date": "date",
        "day_of_month": "int",
        "month_no": "int",
        "month_name": "string",
        "quarter_no": "int",
        "year_no": "int",
        "week_no": "int",
        "day_name": "string",
        "season": "string",
    },
)

DIMENSIONS = (DATE, STORE, SUPPLIER, PRODUCT, CUSTOMER)
"""Dimensions in join order: small ones first, those that grow with the business last."""

FACT_TABLE = "fact_sales"
FACT_SCHEMA = {
    "sales_id": "bigint",
    "customer_key": "bigint",
    "product_key": "bigint",
    "supplier_key": "bigint",
    "store_key": "bigint",
    "date_key": "bigint",
    "order_id": "string",
    "quantity": "int",
    "revenue": "decimal(12,2)",
}

STAR_TABLES: Mapping[str, Schema] = {
    FACT_TABLE: FACT_SCHEMA,
    **{dim.table: dim.schema for dim in DIMENSIONS},
}

TABLES: Mapping[str, Schema] = {
    "transaction_feed": FEED_SCHEMA,
    "product_master": PRODUCT_MASTER_SCHEMA,
    "product_additions": PRODUCT_MASTER_SCHEMA,
    "customer_master": CUSTOMER_MASTER_SCHEMA,
    "product_files": PRODUCT_FILES_SCHEMA,
    **STAR_TABLES,
}
