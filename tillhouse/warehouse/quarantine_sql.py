"""DuckDB reference queries for rejected and recovered lines, which tests compare with the Spark output."""

from tillhouse.plans.cleansing_sql import WITH_CLEAN_SOURCES, clean_products

REJECTED_LINES = f"""{WITH_CLEAN_SOURCES}
SELECT * FROM (
    SELECT line_no, 'bad_quantity' AS reason FROM typed_lines WHERE quantity IS NULL
    UNION ALL SELECT line_no, 'unknown_product' FROM first_lines ANTI JOIN products USING (product_id)
) JOIN transaction_feed USING (line_no)
"""

RECOVERED_LINES = f"""{WITH_CLEAN_SOURCES}
SELECT order_id, product_id, first_lines.line_no, customer_id, sale_date, quantity,
       round(quantity * exact_price, 2)::DECIMAL(12,2) AS revenue
FROM first_lines JOIN {clean_products("product_additions")} USING (product_id)
WHERE product_id NOT IN (SELECT product_id FROM products)
"""
