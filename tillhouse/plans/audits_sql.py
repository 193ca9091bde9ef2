"""DuckDB reference SQL for testing the Spark audits."""

from tillhouse.plans.cleansing_sql import WITH_CLEAN_SOURCES
from tillhouse.plans.reports_sql import JOIN_PRODUCTS, SUM_QUANTITY, SUM_REVENUE


def build_totals_sql(table: str) -> str:
    """Build a subquery that returns one row per audited ``metric`` with its ``amount``."""
    return f"""(
        SELECT 'rows' AS metric, count(*)::DECIMAL(22,2) AS amount FROM {table}
        UNION ALL SELECT 'revenue', coalesce(sum(revenue), 0)::DECIMAL(22,2) FROM {table}
        UNION ALL SELECT 'quantity', coalesce(sum(quantity), 0)::DECIMAL(22,2) FROM {table}
    )"""


AUDIT_WAREHOUSE_TOTALS = f"""{WITH_CLEAN_SOURCES}
SELECT *, bool_and(status = 'PASS') OVER () AS all_passed FROM (
    SELECT metric, e.amount AS expected, a.amount AS actual, (a.amount - e.amount)::DECIMAL(22,2) AS difference,
           CASE WHEN difference = 0 OR metric = 'revenue' AND abs(difference) < 1 THEN 'PASS' ELSE 'FAIL' END AS status
    FROM {build_totals_sql("sales")} e JOIN {build_totals_sql("fact_sales")} a USING (metric)
)
"""

AUDIT_FEED_OUTCOMES = f"""{WITH_CLEAN_SOURCES}
SELECT outcome, count(order_id) AS line_count, count(DISTINCT order_id) AS order_count
FROM (VALUES ('bad_quantity'), ('repeat'), ('unknown_product'), ('loaded_unknown_customer'), ('loaded')) v(outcome)
LEFT JOIN (
    SELECT order_id,
           CASE WHEN quantity IS NULL THEN 'bad_quantity'
                WHEN line_no NOT IN (SELECT line_no FROM first_lines) THEN 'repeat'
                WHEN product_id NOT IN (SELECT product_id FROM products) THEN 'unknown_product'
                WHEN customer_id NOT IN (SELECT customer_id FROM customers) THEN 'loaded_unknown_customer'
                ELSE 'loaded' END AS outcome
    FROM typed_lines
) USING (outcome) GROUP BY outcome
"""

AUDIT_LINE_DIFFERENCES = f"""{WITH_CLEAN_SOURCES}, stored_lines AS (
    SELECT order_id, product_id, count(*) AS facts, {SUM_QUANTITY} AS quantity, {SUM_REVENUE} AS revenue
    FROM fact_sales {JOIN_PRODUCTS} GROUP BY ALL
)
SELECT * FROM (
    SELECT order_id, product_id,
           CASE WHEN facts IS NULL THEN 'missing' WHEN line_no IS NULL THEN 'unexpected' WHEN facts > 1 THEN 'repeated'
                WHEN e.quantity <> a.quantity OR e.revenue <> a.revenue THEN 'different' END AS problem,
           e.quantity::BIGINT AS expected_quantity, a.quantity AS actual_quantity,
           e.revenue AS expected_revenue, a.revenue AS actual_revenue
    FROM sales e FULL JOIN stored_lines a USING (order_id, product_id)
) WHERE problem IS NOT NULL
  AND order_id IN (SELECT order_id FROM sales INTERSECT SELECT order_id FROM stored_lines)
"""

FEED_REPEAT_REPORT = f"""{WITH_CLEAN_SOURCES}
SELECT order_id, product_id, min(line_no) AS first_line_no, max(line_no) AS last_line_no, count(*) - 1 AS repeats,
       count(*) FILTER (sent <> first_sent) AS conflicting_repeats
FROM (
    SELECT *, [customer_id, quantity, order_date] AS sent,
           first_value(sent) OVER (PARTITION BY order_id, product_id ORDER BY line_no) AS first_sent
    FROM feed
) GROUP BY ALL HAVING count(*) > 1
"""
