"""DuckDB reference queries for the constraint and drift checks, used in tests to verify the Spark results."""

from tillhouse.plans.cleansing_sql import WITH_CLEAN_SOURCES
from tillhouse.plans.quality import COLUMN_LIMITS
from tillhouse.schemas import CUSTOMER

CHECK_REFERENCES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{dim}_key' AS column_name, count(*) AS checked_rows,
           count(orphan) AS orphan_rows, count(DISTINCT orphan) AS orphan_keys, count(orphan) = 0 AS passed
    FROM (
        SELECT CASE WHEN {dim}_key NOT IN (SELECT {dim}_key FROM dim_{dim}) THEN {dim}_key END AS orphan
        FROM {table}
    )"""
    for table, dimensions in (
        ("fact_sales", ("customer", "product", "supplier", "store", "date")),
        ("dim_product", ("supplier", "store")),
    )
    for dim in dimensions
)

CHECK_UNIQUE_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, coalesce(sum(n), 0)::BIGINT AS row_count, count(*) AS distinct_keys,
           count(*) FILTER (n > 1) AS repeated_keys, coalesce(max(n), 0) AS most_rows, repeated_keys = 0 AS passed
    FROM (SELECT count(*) AS n FROM {table} GROUP BY {key})"""
    for table, key in (
        ("fact_sales", "order_id, product_key"),
        ("dim_customer", "customer_id"),
        ("dim_product", "product_id"),
        ("dim_supplier", "supplier_id"),
        ("dim_store", "store_id"),
        ("dim_date", "full_date"),
        ("product_master", "product_id"),
        ("customer_master", "customer_id"),
    )
)

CHECK_COLUMN_LIMITS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, line_no, '{column}' AS column_name, length({column})::INTEGER AS value_length,
           {limit} AS max_length
    FROM {table}
    WHERE length({column}) > {limit}
      AND ('{table}' = 'transaction_feed' OR {column} NOT IN ('NA', 'N/A', 'NaN', 'NULL', 'null'))"""
    for table, limits in COLUMN_LIMITS.items()
    for column, limit in limits.items()
)

PRODUCT_MASTER_DRIFT = f"""{WITH_CLEAN_SOURCES}
SELECT * FROM (
    SELECT product_id, true AS in_master, d.price AS stored_price,
           coalesce(TRY_CAST(round(exact_price, 2) AS DECIMAL(10,2)), 0)::DECIMAL(10,2) AS master_price,
           d.product_category IS DISTINCT FROM m.product_category AS category_changed,
           stored_price <> master_price AS price_changed,
           dim_supplier.supplier_id IS DISTINCT FROM m.supplier_id AS supplier_changed,
           dim_store.store_id IS DISTINCT FROM m.store_id AS store_changed
    FROM dim_product d JOIN products m USING (product_id)
    LEFT JOIN dim_supplier USING (supplier_key) LEFT JOIN dim_store USING (store_key)
) WHERE category_changed OR price_changed OR supplier_changed OR store_changed
UNION ALL
SELECT product_id, false, price, NULL, NULL, NULL, NULL, NULL FROM dim_product ANTI JOIN products USING (product_id)
"""

CUSTOMER_MASTER_DRIFT = WITH_CLEAN_SOURCES + " UNION ALL ".join(
    f"""
    SELECT customer_id, '{name}' AS attribute_name, d.{name}::VARCHAR AS stored_value, m.{name}::VARCHAR AS master_value
    FROM dim_customer d JOIN customers m USING (customer_id) WHERE d.{name} IS DISTINCT FROM m.{name}"""
    for name in CUSTOMER.attributes
)
