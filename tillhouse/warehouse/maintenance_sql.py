"""DuckDB reference queries for the maintenance jobs, which tests compare with the Spark output."""

from tillhouse.plans.cleansing_sql import WITH_CLEAN_SOURCES
from tillhouse.plans.reports_sql import (
    JOIN_CUSTOMERS,
    JOIN_DATES,
    JOIN_PRODUCTS,
    SUM_QUANTITY,
    SUM_REVENUE,
    JOIN_STORES,
    JOIN_SUPPLIERS,
)
from tillhouse.warehouse.loader_sql import UNLOADED_SALES

DUPLICATE_FACTS = """
SELECT sales_id, min(sales_id) OVER (PARTITION BY order_id, product_key) AS kept_sales_id,
       order_id, product_key, quantity, revenue
FROM fact_sales QUALIFY sales_id <> kept_sales_id
"""

REFRESHED_STORE_TOTALS = f"""{WITH_CLEAN_SOURCES}
SELECT store_id, year_no, quarter_no, {SUM_REVENUE} AS total_revenue, {SUM_QUANTITY} AS total_quantity FROM (
    SELECT store_id, year_no, quarter_no, revenue, quantity FROM fact_sales {JOIN_STORES} {JOIN_DATES}
    UNION ALL
    SELECT store_id, year(sale_date)::INTEGER, quarter(sale_date)::INTEGER, revenue, quantity FROM {UNLOADED_SALES}
) GROUP BY ALL
"""

SALES_DETAIL = f"""
SELECT sales_id, order_id, full_date, year_no, month_no, customer_id, gender, age_band, occupation, city_category,
       product_id, product_category, supplier_name, store_name, quantity, revenue
FROM fact_sales {JOIN_CUSTOMERS} {JOIN_PRODUCTS} {JOIN_SUPPLIERS} {JOIN_STORES} {JOIN_DATES}
"""
