"""DuckDB reference queries for the expected drill results, which tests compare with the Spark output."""

from tillhouse.plans.cleansing_sql import WITH_CLEAN_SOURCES
from tillhouse.plans.reports_sql import SUM_QUANTITY, SUM_REVENUE, STORE_QUARTERLY_SALES

SETUP_INVENTORY = f"""
WITH objects(object_name, column_count, row_count) AS (
    SELECT 'fact_sales', 9, count(*) FROM fact_sales
    UNION ALL SELECT 'dim_customer', 8, count(*) FROM dim_customer
    UNION ALL SELECT 'dim_product', 6, count(*) FROM dim_product
    UNION ALL SELECT 'dim_supplier', 3, count(*) FROM dim_supplier
    UNION ALL SELECT 'dim_store', 4, count(*) FROM dim_store
    UNION ALL SELECT 'dim_date', 10, count(*) FROM dim_date
    UNION ALL SELECT 'store_quarterly_sales', 5, count(*) FROM ({STORE_QUARTERLY_SALES})
)
SELECT 'kept' AS stage, * FROM objects
UNION ALL SELECT 'created', object_name, column_count, 0 FROM objects
UNION ALL SELECT 'reset', object_name, column_count, 0 FROM objects
"""

LOADED_SALES_PER_PRODUCT = f"""{WITH_CLEAN_SOURCES}
SELECT product_id, count(*) AS fact_count, count(DISTINCT customer_id) AS customers,
       {SUM_QUANTITY} AS total_quantity, {SUM_REVENUE} AS total_revenue
FROM sales GROUP BY ALL
"""

_FIRST_HALF = "SELECT line_no FROM feed QUALIFY row_number() OVER (ORDER BY line_no) <= count(*) OVER () // 2"

SALES_AROUND_COMPACTION = f"""{WITH_CLEAN_SOURCES}
SELECT order_id, product_id, customer_id, sale_date, quantity, revenue::DECIMAL(12,2) AS revenue,
       row_number() OVER (ORDER BY line_no) AS sales_id,
       CASE WHEN line_no IN ({_FIRST_HALF}) THEN sales_id END AS sales_id_before
FROM sales
"""

FIGURES_AT_EACH_STAGE = f"""{WITH_CLEAN_SOURCES}, staged AS (
    SELECT unnest(['half', 'compacted']) AS stage, * FROM sales WHERE line_no IN ({_FIRST_HALF})
    UNION ALL SELECT 'loaded', * FROM sales
)
SELECT stage, count(line_no) AS transactions, count(DISTINCT customer_id) AS customers,
       count(DISTINCT product_id) AS products, coalesce({SUM_REVENUE}, 0) AS total_revenue,
       coalesce({SUM_QUANTITY}, 0) AS total_quantity
FROM unnest(['created', 'half', 'compacted', 'loaded', 'reset']) stages(stage) LEFT JOIN staged USING (stage)
GROUP BY stage
"""
