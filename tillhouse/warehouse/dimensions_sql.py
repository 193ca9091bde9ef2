"""DuckDB reference queries for the merged dimensions, used by tests to verify the Spark results.

A new member's surrogate key is only guaranteed to be previously unused, so it is null here.
"""

from tillhouse.plans.cleansing_sql import WITH_CLEAN_SOURCES

MERGED_CUSTOMERS = f"""{WITH_CLEAN_SOURCES}
SELECT customer_id, * EXCLUDE (customer_id), false AS is_new FROM dim_customer
UNION ALL
SELECT customer_id, NULL, gender, age_band, occupation, city_category, stay_years, coalesce(marital_status, 0), true
FROM (SELECT customer_id FROM sales EXCEPT SELECT customer_id FROM dim_customer)
LEFT JOIN customers USING (customer_id)
"""

MERGED_PRODUCTS = f"""{WITH_CLEAN_SOURCES}
SELECT product_id, product_key, product_category, price, supplier_id, store_id, false AS is_new
FROM dim_product LEFT JOIN dim_supplier USING (supplier_key) LEFT JOIN dim_store USING (store_key)
UNION ALL
SELECT DISTINCT product_id, NULL, product_category, round(exact_price, 2)::DECIMAL(10,2), supplier_id, store_id, true
FROM sales ANTI JOIN dim_product USING (product_id)
"""

MERGED_SUPPLIERS = f"""{WITH_CLEAN_SOURCES}
SELECT supplier_id, supplier_key, supplier_name, false AS is_new FROM dim_supplier
UNION ALL
SELECT supplier_id, NULL, arg_min(supplier_name, line_no), true
FROM sales ANTI JOIN dim_supplier USING (supplier_id) GROUP BY supplier_id
"""

MERGED_STORES = f"""{WITH_CLEAN_SOURCES}
SELECT store_id, store_key, store_name, city_category, false AS is_new FROM dim_store
UNION ALL
SELECT store_id, NULL, arg_min(store_name, line_no), NULL, true
FROM sales ANTI JOIN dim_store USING (store_id) GROUP BY store_id
"""

MERGED_DATES = f"""{WITH_CLEAN_SOURCES}
SELECT full_date, * EXCLUDE (full_date), false AS is_new FROM dim_date
UNION ALL
SELECT d, NULL, day(d)::INTEGER, month(d)::INTEGER, monthname(d), quarter(d)::INTEGER, year(d)::INTEGER,
       strftime(d, '%U')::INTEGER, dayname(d),
       CASE WHEN month(d) IN (12, 1, 2) THEN 'Winter' WHEN month(d) <= 5 THEN 'Spring'
            WHEN month(d) <= 8 THEN 'Summer' ELSE 'Fall' END,
       true
FROM (SELECT sale_date AS d FROM sales EXCEPT SELECT full_date FROM dim_date)
"""
