"""DuckDB reference SQL for testing the Spark customer activity metrics and RFM scores."""

from tillhouse.plans.reports_sql import JOIN_CUSTOMERS, JOIN_DATES, SUM_REVENUE

CUSTOMER_ACTIVITY = f"""
SELECT customer_id, (max(max(full_date)) OVER () - max(full_date))::INTEGER AS recency_days,
       count(DISTINCT order_id) AS order_count, {SUM_REVENUE} AS total_revenue
FROM fact_sales {JOIN_CUSTOMERS} {JOIN_DATES} GROUP BY customer_id
"""

CUSTOMER_RFM_SCORES = f"""
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_revenue) - 1) // count(*) OVER ())::INTEGER AS monetary_score
FROM ({CUSTOMER_ACTIVITY})
"""
