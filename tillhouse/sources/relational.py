"""Map table and column names between the star schema and its relational database copy."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schemas import STAR_TABLES

# Relational table name and column names (in schema order) for each star schema table.
RELATIONAL_NAMES = {
    "fact_sales": (
        "FactSales",
        "Sales_ID CustomerKey ProductKey SupplierKey StoreKey DateKey Order_ID Quantity Revenue",
    ),
    "dim_customer": (
        "DimCustomer",
        "CustomerKey Customer_ID Gender Age Occupation City_Category Stay_In_Current_City_Years Marital_Status",
    ),
    "dim_product": (
        "DimProduct",
        "ProductKey Product_ID Product_Category Price SupplierKey StoreKey",
    ),
    "dim_supplier": ("DimSupplier", "SupplierKey SupplierID SupplierName"),
    "dim_store": ("DimStore", "StoreKey StoreID StoreName City_Category"),
    "dim_date": (
        "DimDate",
        "DateKey FullDate Day Month MonthName Quarter Year Week Weekday Season",
    ),
}


def read_relational_star(reader: Callable[[str], DataFrame]) -> dict[str, DataFrame]:
    """Load the six tables by relational name using ``reader`` (e.g. over JDBC) and map them to star schema names."""
    return {
        table: reader(name).select(*columns.split()).toDF(*STAR_TABLES[table])
        for table, (name, columns) in RELATIONAL_NAMES.items()
    }


def register_relational_view(spark: SparkSession, table: str) -> None:
    """Register a temp view that exposes an existing star schema view under its relational table and column names."""
    view_name, columns = RELATIONAL_NAMES[table]
    spark.sql(
        f"CREATE OR REPLACE TEMP VIEW {view_name} ({', '.join(columns.split())}) AS TABLE {table}"
    )
