"""DuckDB reference queries for the expected results of a load, which tests compare with the stored tables."""

from tillhouse.plans.audits_sql import build_totals_sql
from tillhouse.plans.cleansing_sql import WITH_CLEAN_SOURCES
from tillhouse.plans.reports_sql import JOIN_PRODUCTS

UNLOADED_SALES = f"""(
    SELECT * FROM sales ANTI JOIN (SELECT order_id, product_id FROM fact_sales {JOIN_PRODUCTS}) USING (order_id, product_id)
)"""

LOADED_SALES = f"""{WITH_CLEAN_SOURCES}
SELECT order_id, product_id, customer_id, supplier_id, store_id, sale_date, quantity, revenue::DECIMAL(12,2) AS revenue
FROM sales
"""

APPENDED_SALES = f"""{WITH_CLEAN_SOURCES}
SELECT order_id, product_id, customer_id, sale_date, quantity, revenue::DECIMAL(12,2) AS revenue,
       (SELECT min(customer_key) FROM dim_customer d WHERE d.customer_id = s.customer_id) AS old_customer_key,
       (SELECT min(product_key) FROM dim_product d WHERE d.product_id = s.product_id) AS old_product_key
FROM {UNLOADED_SALES} s
"""

LOADED_HEADLINE_FIGURES = f"""{WITH_CLEAN_SOURCES}
SELECT count(*) AS transactions, coalesce(sum(revenue), 0)::DECIMAL(22,2) AS total_revenue,
       count(DISTINCT customer_id) AS unique_customers
FROM sales
"""

PASSED_AUDIT = f"""{WITH_CLEAN_SOURCES}
SELECT metric, amount AS expected, amount AS actual, 'PASS' AS status FROM {build_totals_sql("sales")}
"""
