"""DuckDB reference queries for the standalone streaming stages, used by tests to verify the final Spark output."""

from tillhouse.plans.cleansing_sql import WITH_CLEAN_SOURCES

LINES_WITH_PRODUCT = f"""{WITH_CLEAN_SOURCES}
SELECT feed.line_no, order_id, product_id, product_category, list_price AS price,
       supplier_id, supplier_name, store_id, store_name
FROM feed JOIN products USING (product_id)
"""

LINES_WITH_CUSTOMER = f"""{WITH_CLEAN_SOURCES}
SELECT feed.line_no, customer_id, customers.line_no IS NOT NULL AS known_customer,
       gender, age_band, occupation, city_category, stay_years, coalesce(marital_status, 0) AS marital_status
FROM feed LEFT JOIN customers USING (customer_id)
"""
