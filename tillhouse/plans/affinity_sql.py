"""Brute-force DuckDB reference SQL for testing the Spark market basket analysis."""

from tillhouse.plans.reports_sql import JOIN_PRODUCTS

WITH_PAIRS = f"""
WITH RECURSIVE held AS (
    SELECT DISTINCT order_id, product_id FROM fact_sales {JOIN_PRODUCTS}
), singles AS (
    SELECT product_id, count(*) AS order_count FROM held GROUP BY ALL
), pairs AS (
    SELECT a.product_id, b.product_id AS other_id, count(*) AS together
    FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY ALL
)"""

TOP_PRODUCT_PAIRS = f"""{WITH_PAIRS}
SELECT product_id AS product1_id, other_id AS product2_id, together AS orders_together
FROM pairs WHERE product_id < other_id ORDER BY together DESC, product_id, other_id LIMIT 5
"""

PRODUCT_PAIR_RULES = f"""{WITH_PAIRS}
SELECT p.product_id, other_id AS other_product_id, together AS orders_together,
       together / (SELECT count(DISTINCT order_id) FROM held) AS support,
       together / a.order_count AS confidence,
       confidence / (b.order_count / (SELECT count(DISTINCT order_id) FROM held)) AS lift
FROM pairs p JOIN singles a ON a.product_id = p.product_id JOIN singles b ON b.product_id = other_id
WHERE together >= 5
"""

FREQUENT_PRODUCT_SETS = f"""{WITH_PAIRS}, grown AS (
    SELECT order_id, [product_id] AS product_ids FROM held
    UNION ALL
    SELECT order_id, list_append(product_ids, product_id) FROM grown JOIN held USING (order_id)
    WHERE product_id > product_ids[-1] QUALIFY count(*) OVER (PARTITION BY product_ids, product_id) >= 10
)
SELECT product_ids, len(product_ids)::INTEGER AS set_size, count(*) AS order_count
FROM grown WHERE len(product_ids) > 1 GROUP BY ALL
"""

PRODUCT_AFFINITY_GROUPS = f"""{WITH_PAIRS}, links AS (
    SELECT p.product_id, other_id
    FROM pairs p JOIN singles a ON a.product_id = p.product_id JOIN singles b ON b.product_id = other_id
    WHERE together >= 3 AND 20 * together >= a.order_count AND 20 * together >= b.order_count
), reached AS (
    SELECT product_id, product_id AS origin FROM singles
    UNION
    SELECT other_id, origin FROM reached JOIN links USING (product_id) WHERE origin < other_id
)
SELECT product_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY product_id
"""

PRODUCT_AFFINITY_RANK = f"""{WITH_PAIRS}, links AS (
    SELECT product_id, other_id, together / sum(together) OVER (PARTITION BY product_id) AS part
    FROM pairs WHERE together >= 2
), scores AS (
    SELECT 0 AS step, product_id, count(*) AS link_count, count(*) OVER () AS n, 1 / n AS score
    FROM links GROUP BY product_id
    UNION ALL
    SELECT step + 1, other_id, count(*), n, 0.15::DOUBLE / n + 0.85::DOUBLE * sum(score * part)
    FROM scores JOIN links USING (product_id) WHERE step < 20 GROUP BY step, other_id, n
)
SELECT product_id, link_count, score FROM scores WHERE step = 20
"""
