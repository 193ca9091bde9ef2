"""DuckDB reference SQL for testing the Spark store quarter profile. Does not use the quarterly sales view."""

from tillhouse.plans.reports_sql import (
    JOIN_CUSTOMERS,
    JOIN_DATES,
    JOIN_PRODUCTS,
    SUM_REVENUE,
    JOIN_STORES,
    JOIN_SUPPLIERS,
)

STORE_QUARTER_PROFILE = f"""
SELECT store_name, year_no, quarter_no, {SUM_REVENUE} AS total_revenue, count(DISTINCT order_id) AS order_count,
       count(DISTINCT customer_id) AS customers, count(DISTINCT product_id) AS products,
       count(DISTINCT supplier_id) AS suppliers, total_revenue::DOUBLE / order_count AS revenue_per_order
FROM fact_sales {JOIN_STORES} {JOIN_DATES} LEFT {JOIN_CUSTOMERS} LEFT {JOIN_PRODUCTS} LEFT {JOIN_SUPPLIERS}
GROUP BY store_name, year_no, quarter_no
"""
