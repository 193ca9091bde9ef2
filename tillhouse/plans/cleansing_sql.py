"""DuckDB reference SQL for the cleansing rules, written independently of the Spark code for comparison in tests."""


def fill_unknown(column: str) -> str:
    return f"CASE WHEN {column} NOT IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'null') THEN {column} ELSE 'Unknown' END"


def _decimal_text_or_zero(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN {expr} ELSE '0' END"


def _parse_integer_id(column: str) -> str:
    decimal_text = _decimal_text_or_zero(f"trim({column}, ' ')")
    return f"coalesce(TRY_CAST(regexp_extract({decimal_text}, '^[+-]?[0-9]+') AS BIGINT), 0)"


def parse_date(pattern: str, date_format: str) -> str:
    date_text = "trim(order_date, ' ')"
    parsed_date = f"try_strptime({date_text}, '{date_format}')::DATE"
    return f"CASE WHEN regexp_full_match({date_text}, '{pattern}') AND year({parsed_date}) > 0 THEN {parsed_date} END"


_PRICE = _decimal_text_or_zero("trim(replace(price, '$', ''), ' ')")
_DATES = ", ".join(
    [
        parse_date("[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d"),
        parse_date(
            "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", "%Y-%m-%d %H:%M:%S"
        ),
        parse_date("[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%m/%d/%Y"),
        parse_date("[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%d/%m/%Y"),
        parse_date("[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}", "%d-%b-%Y"),
    ]
)


def clean_products(table: str) -> str:
    return f"""(
        SELECT {fill_unknown("product_id")} AS product_id, line_no, {fill_unknown("product_category")} AS product_category,
               coalesce(TRY_CAST({_PRICE} AS DECIMAL(18,4)), 0)::DECIMAL(18,4) AS list_price,
               TRY_CAST({_PRICE} AS DECIMAL(28,18)) AS exact_price,
               {_parse_integer_id("supplier_id")} AS supplier_id, {fill_unknown("supplier_name")} AS supplier_name,
               {_parse_integer_id("store_id")} AS store_id, {fill_unknown("store_name")} AS store_name
        FROM {table}
        WHERE line_no IN (SELECT min(line_no) FROM {table} GROUP BY {fill_unknown("product_id")})
    )"""


WITH_CLEAN_SOURCES = f"""
WITH products AS {clean_products("product_master")}, customers AS (
    SELECT {fill_unknown("customer_id")} AS customer_id, line_no, {fill_unknown("gender")} AS gender,
           {fill_unknown("age_band")} AS age_band, {fill_unknown("occupation")} AS occupation,
           {fill_unknown("city_category")} AS city_category, {fill_unknown("stay_years")} AS stay_years,
           CASE WHEN regexp_full_match(marital_status, '[0-9]{{1,9}}') THEN marital_status ELSE '0' END::INTEGER
               AS marital_status
    FROM customer_master
    WHERE line_no IN (SELECT min(line_no) FROM customer_master GROUP BY {fill_unknown("customer_id")})
), feed AS (
    SELECT line_no, coalesce(order_id, '') AS order_id, coalesce(customer_id, '') AS customer_id,
           coalesce(product_id, '') AS product_id, coalesce(quantity, '') AS quantity,
           coalesce(order_date, '') AS order_date
    FROM transaction_feed
), typed_lines AS (
    SELECT line_no, order_id, customer_id, product_id,
           CASE WHEN regexp_full_match(quantity, ' *[+-]?[0-9]{{1,9}} *') THEN quantity END::INTEGER AS quantity,
           coalesce(own_date, DATE '2017-01-01') AS sale_date, own_date IS NULL AS date_defaulted
    FROM (SELECT *, coalesce({_DATES}) AS own_date FROM feed)
), first_lines AS (
    SELECT * FROM typed_lines WHERE quantity IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY line_no) = 1
), sales AS (
    SELECT first_lines.*, products.* EXCLUDE (product_id, line_no),
           round(quantity * exact_price, 2)::DECIMAL(22,2) AS revenue
    FROM first_lines JOIN products USING (product_id)
)"""

CLEAN_PRODUCT_MASTER = f"""{WITH_CLEAN_SOURCES}
SELECT product_id, line_no, product_category, list_price AS price, supplier_id, supplier_name, store_id, store_name
FROM products
"""

CLEAN_CUSTOMER_MASTER = f"{WITH_CLEAN_SOURCES} SELECT * FROM customers"

PARSE_FEED_LINES = f"{WITH_CLEAN_SOURCES} SELECT * FROM typed_lines"
