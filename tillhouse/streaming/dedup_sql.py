"""DuckDB reference queries for the deduplicated feed, used by tests to verify the Spark output."""

from tillhouse.plans.cleansing_sql import WITH_CLEAN_SOURCES
from tillhouse.streaming.dedup import HORIZON_LINES

_LINES = f"""{WITH_CLEAN_SOURCES}
SELECT order_id, product_id, line_no, customer_id, quantity, order_date
FROM (
    SELECT *, lag(place) OVER (PARTITION BY order_id, product_id ORDER BY place) AS previous
    FROM (SELECT *, row_number() OVER (ORDER BY line_no) AS place FROM feed)
)
"""

DEDUPLICATED_LINES = f"{_LINES} WHERE previous IS NULL"

DEDUPLICATED_LINES_WITHIN_HORIZON = f"{DEDUPLICATED_LINES} OR floor(place / {HORIZON_LINES}) - floor(previous / {HORIZON_LINES}) > 1"
