"""Ad hoc SQL queries over the star schema, for analysis not covered by the standard reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.reports import store_quarterly_sales_view
from tillhouse.schemas import STAR_TABLES
from tillhouse.sources.relational import register_relational_view
from tillhouse.sources.tables import read_table
from tillhouse.warehouse.store import Warehouse

_STORE_QUARTER_PROFILE = """
    WITH reach AS (
        SELECT store_name, year_no, quarter_no,
               count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customers,
               count(DISTINCT product_id) AS products, count(DISTINCT supplier_id) AS suppliers
        FROM fact_sales
        JOIN dim_store USING (store_key)
        JOIN dim_date USING (date_key)
        LEFT JOIN dim_supplier USING (supplier_key)
        LEFT JOIN dim_product USING (product_key)
        LEFT JOIN dim_customer USING (customer_key)
        GROUP BY ALL
    )
    SELECT reach.store_name, reach.year_no, reach.quarter_no, total_revenue, order_count, customers, products,
           suppliers, double(total_revenue) / order_count AS revenue_per_order
    FROM reach JOIN store_quarterly_sales AS sales
      ON reach.store_name <=> sales.store_name AND reach.year_no = sales.year_no AND reach.quarter_no = sales.quarter_no
"""


def register_views(spark: SparkSession, data_dir: str) -> None:
    """Register temp views for the star schema tables, under both naming conventions, and for quarterly sales.

    Views backed by a warehouse reflect later commits made in the same session.
    """
    if Warehouse.exists(spark, data_dir):
        for table, session_table in Warehouse(spark, data_dir).session_names().items():
            spark.sql(f"CREATE OR REPLACE TEMP VIEW {table} AS TABLE {session_table}")
    else:
        for table in STAR_TABLES:
            read_table(spark, data_dir, table).createOrReplaceTempView(table)
    for table in STAR_TABLES:
        register_relational_view(spark, table)
    store_quarterly_sales_view(spark, data_dir)


def run_sql(spark: SparkSession, data_dir: str, statement: str) -> DataFrame:
    """Run a Spark SQL query against the star schema, using table names like ``fact_sales`` or ``FactSales``.

    Non-query statements, such as ``INSERT`` or ``DROP``, are rejected with a syntax error before execution.
    """
    spark._jsparkSession.sessionState().sqlParser().parseQuery(
        statement.rstrip("; \t\r\n")
    )
    register_views(spark, data_dir)
    return spark.sql(statement)


def store_quarter_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query revenue and distinct order, customer, product and supplier counts per store and quarter."""
    return run_sql(spark, data_dir, _STORE_QUARTER_PROFILE)
