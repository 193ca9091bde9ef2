"""DuckDB reference queries for the final state of the live reports, used by tests to verify the Spark results."""

from tillhouse.plans.affinity_sql import WITH_PAIRS
from tillhouse.plans.cleansing_sql import WITH_CLEAN_SOURCES
from tillhouse.plans.reports_sql import (
    JOIN_DATES,
    JOIN_PRODUCTS,
    SUM_QUANTITY,
    SUM_REVENUE,
)

DAILY_REVENUE = f"""{WITH_CLEAN_SOURCES}
SELECT sale_date, product_category, count(*) AS sale_count, {SUM_QUANTITY} AS total_quantity, {SUM_REVENUE} AS total_revenue
FROM sales GROUP BY ALL
"""

MONTHLY_TOP_PRODUCTS = f"""
SELECT *, (rank() OVER (PARTITION BY year_no, month_no ORDER BY total_revenue DESC))::INTEGER AS rank_no
FROM (SELECT year_no, month_no, product_id, {SUM_REVENUE} AS total_revenue FROM fact_sales {JOIN_PRODUCTS} {JOIN_DATES} GROUP BY ALL)
QUALIFY rank_no <= 5
"""

REVENUE_SPIKE_ALERTS = f"""
SELECT * EXCLUDE (earlier_revenue), earlier_revenue::DOUBLE / earlier_days AS earlier_average FROM (
    SELECT *, count(*) OVER earlier AS earlier_days, sum(daily_revenue) OVER earlier AS earlier_revenue
    FROM (SELECT product_id, full_date, {SUM_REVENUE} AS daily_revenue FROM fact_sales {JOIN_PRODUCTS} {JOIN_DATES} GROUP BY ALL)
    WINDOW earlier AS (PARTITION BY product_id ORDER BY full_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
) WHERE daily_revenue * earlier_days > 2 * earlier_revenue
"""

FREQUENT_PAIRS = f"""{WITH_PAIRS}
SELECT product_id AS product1_id, other_id AS product2_id, together AS orders_together
FROM pairs WHERE product_id < other_id AND together >= 3
"""
