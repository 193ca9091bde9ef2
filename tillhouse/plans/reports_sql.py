"""DuckDB reference queries for the business reports, used in tests to verify the Spark results."""

from tillhouse.plans.cleansing_sql import WITH_CLEAN_SOURCES

JOIN_CUSTOMERS = "JOIN dim_customer USING (customer_key)"
JOIN_PRODUCTS = "JOIN (SELECT product_key, product_id, product_category FROM dim_product) USING (product_key)"
JOIN_SUPPLIERS = "JOIN dim_supplier USING (supplier_key)"
JOIN_STORES = (
    "JOIN (SELECT store_key, store_id, store_name FROM dim_store) USING (store_key)"
)
JOIN_DATES = "JOIN dim_date USING (date_key)"

SUM_REVENUE = "sum(revenue)::DECIMAL(22,2)"
SUM_QUANTITY = "sum(quantity)::BIGINT"

_DAY_TYPE = "CASE WHEN day_name IN ('Saturday', 'Sunday') THEN 'Weekend' ELSE 'Weekday' END AS day_type"
_MARITAL_LABEL = (
    "CASE WHEN marital_status = 1 THEN 'Married' ELSE 'Single' END AS marital_label"
)

TOP_PRODUCTS_BY_DAY_TYPE_UNSORTED = f"""
SELECT * FROM (
    SELECT year_no, month_name, {_DAY_TYPE}, product_id, {SUM_REVENUE} AS total_revenue
    FROM fact_sales {JOIN_PRODUCTS} {JOIN_DATES} WHERE year_no = 2017 GROUP BY ALL
) QUALIFY rank() OVER (PARTITION BY month_name, day_type ORDER BY total_revenue DESC) <= 5
"""

TOP_PRODUCTS_BY_DAY_TYPE = f"{TOP_PRODUCTS_BY_DAY_TYPE_UNSORTED} ORDER BY month_name, day_type, total_revenue DESC"

REVENUE_BY_DEMOGRAPHICS = f"""
SELECT gender, age_band, city_category, {SUM_REVENUE} AS total_revenue FROM fact_sales {JOIN_CUSTOMERS}
GROUP BY ALL ORDER BY city_category NULLS FIRST, gender NULLS FIRST, age_band NULLS FIRST
"""

CATEGORY_REVENUE_BY_OCCUPATION = f"""
SELECT product_category, occupation, {SUM_REVENUE} AS total_revenue FROM fact_sales {JOIN_PRODUCTS} {JOIN_CUSTOMERS}
GROUP BY ALL ORDER BY product_category NULLS FIRST, total_revenue DESC
"""

QUARTERLY_REVENUE_BY_GENDER_AGE = f"""
SELECT gender, age_band, year_no, quarter_no, {SUM_REVENUE} AS total_revenue
FROM fact_sales {JOIN_CUSTOMERS} {JOIN_DATES} WHERE year_no = 2017
GROUP BY ALL ORDER BY quarter_no, gender NULLS FIRST, age_band NULLS FIRST
"""

_TOP_PER_CATEGORY = f"""
SELECT * FROM (
    SELECT product_category, {{0}}, {SUM_REVENUE} AS total_revenue FROM fact_sales {JOIN_PRODUCTS} {JOIN_CUSTOMERS} GROUP BY ALL
) QUALIFY rank() OVER (PARTITION BY product_category ORDER BY total_revenue DESC) <= 5
ORDER BY product_category NULLS FIRST, total_revenue DESC
"""
TOP_OCCUPATIONS_PER_CATEGORY = _TOP_PER_CATEGORY.format("occupation")
TOP_CITIES_PER_CATEGORY = _TOP_PER_CATEGORY.format("city_category")

_CITY_MARITAL = f"""
SELECT city_category, {_MARITAL_LABEL}, year_no, month_name, {SUM_REVENUE} AS total_revenue
FROM fact_sales {JOIN_CUSTOMERS} {JOIN_DATES} WHERE {{0}}
GROUP BY ALL ORDER BY city_category NULLS FIRST, year_no, month_name
"""
CITY_MARITAL_MONTHLY = _CITY_MARITAL.format("true")
CITY_MARITAL_LAST_SIX_MONTHS = _CITY_MARITAL.format(
    "full_date >= DATE '2017-12-31' - INTERVAL 6 MONTH"
)

AVERAGE_PURCHASE_BY_STAY = f"""
SELECT stay_years, gender, avg(revenue) AS average_revenue FROM fact_sales {JOIN_CUSTOMERS}
GROUP BY ALL ORDER BY stay_years NULLS FIRST, gender NULLS FIRST
"""

CATEGORY_MONTHLY_GROWTH = f"""
SELECT *, 100 * (monthly_revenue - previous_revenue)::DOUBLE / previous_revenue::DOUBLE AS growth_percent FROM (
    SELECT product_category, year_no, month_no, {SUM_REVENUE} AS monthly_revenue,
           lag({SUM_REVENUE}) OVER (PARTITION BY product_category ORDER BY month_no) AS previous_revenue
    FROM fact_sales {JOIN_PRODUCTS} {JOIN_DATES} WHERE year_no = 2017 GROUP BY product_category, year_no, month_no
) WHERE previous_revenue > 0
"""

WEEKEND_REVENUE_BY_AGE = f"""
SELECT age_band, {_DAY_TYPE}, {SUM_REVENUE} AS total_revenue FROM fact_sales {JOIN_CUSTOMERS} {JOIN_DATES} WHERE year_no = 2017
GROUP BY ALL ORDER BY age_band NULLS FIRST, day_type
"""

STORE_QUARTERLY_GROWTH = f"""
SELECT *, 100 * (quarterly_revenue - previous_revenue)::DOUBLE / previous_revenue::DOUBLE AS growth_percent FROM (
    SELECT store_name, quarter_no, {SUM_REVENUE} AS quarterly_revenue,
           lag({SUM_REVENUE}) OVER (PARTITION BY store_name ORDER BY quarter_no) AS previous_revenue
    FROM fact_sales {JOIN_STORES} {JOIN_DATES} WHERE year_no = 2017 GROUP BY store_name, quarter_no
) WHERE previous_revenue > 0 ORDER BY store_name NULLS FIRST, quarter_no
"""

STORE_SUPPLIER_PRODUCT_REVENUE = f"""
SELECT store_name, supplier_name, product_id, {SUM_REVENUE} AS total_revenue
FROM fact_sales {JOIN_STORES} {JOIN_SUPPLIERS} {JOIN_PRODUCTS}
GROUP BY ALL ORDER BY store_name NULLS FIRST, supplier_name NULLS FIRST, total_revenue DESC
"""

CATEGORY_REVENUE_BY_SEASON = f"""
SELECT product_category, season, {SUM_REVENUE} AS total_revenue FROM fact_sales {JOIN_PRODUCTS} {JOIN_DATES}
GROUP BY ALL ORDER BY product_category NULLS FIRST, season
"""

STORE_SUPPLIER_VOLATILITY = f"""
SELECT * EXCLUDE (total, previous), 100 * (total - previous)::DOUBLE / previous::DOUBLE AS volatility_percent FROM (
    SELECT store_name, supplier_name, year_no, month_no, {SUM_REVENUE} AS total,
           lag({SUM_REVENUE}) OVER (PARTITION BY store_name, supplier_name ORDER BY year_no, month_no) AS previous
    FROM fact_sales {JOIN_STORES} {JOIN_SUPPLIERS} {JOIN_DATES} GROUP BY store_name, supplier_name, year_no, month_no
) WHERE previous > 0 ORDER BY store_name NULLS FIRST, supplier_name NULLS FIRST, year_no, month_no
"""

YEARLY_REVENUE_ROLLUP = f"""
WITH sold AS (SELECT * FROM fact_sales {JOIN_STORES} {JOIN_SUPPLIERS} {JOIN_PRODUCTS} {JOIN_DATES})
SELECT 0 AS rollup_level, year_no, store_name, supplier_name, product_id, {SUM_REVENUE} AS total_revenue
FROM sold GROUP BY ALL
UNION ALL SELECT 1, year_no, store_name, supplier_name, 'All Products', {SUM_REVENUE} FROM sold GROUP BY ALL
UNION ALL SELECT 2, year_no, store_name, 'All Suppliers', 'All Products', {SUM_REVENUE} FROM sold GROUP BY ALL
UNION ALL SELECT 3, year_no, 'All Stores', 'All Suppliers', 'All Products', {SUM_REVENUE} FROM sold GROUP BY ALL
UNION ALL SELECT 4, NULL, 'All Stores', 'All Suppliers', 'All Products', {SUM_REVENUE} FROM sold HAVING count(*) > 0
"""

PRODUCT_HALF_YEAR_SALES = f"""
SELECT product_id,
       coalesce(sum(revenue) FILTER (month_no <= 6), 0)::DECIMAL(22,2) AS h1_revenue,
       coalesce(sum(quantity) FILTER (month_no <= 6), 0)::BIGINT AS h1_quantity,
       coalesce(sum(revenue) FILTER (month_no > 6), 0)::DECIMAL(22,2) AS h2_revenue,
       coalesce(sum(quantity) FILTER (month_no > 6), 0)::BIGINT AS h2_quantity,
       {SUM_REVENUE} AS total_revenue, {SUM_QUANTITY} AS total_quantity
FROM fact_sales {JOIN_PRODUCTS} {JOIN_DATES} GROUP BY ALL ORDER BY total_revenue DESC
"""

PRODUCT_REVENUE_SPIKES = f"""
WITH daily AS (SELECT product_id, date_key, {SUM_REVENUE} AS daily_revenue FROM fact_sales {JOIN_PRODUCTS} GROUP BY ALL),
     overall AS (SELECT product_id, sum(daily_revenue) AS total, count(*) AS day_count FROM daily GROUP BY ALL)
SELECT product_id, date_key, full_date, daily_revenue, total::DOUBLE / day_count AS average_daily_revenue
FROM daily JOIN overall USING (product_id) LEFT {JOIN_DATES}
WHERE daily_revenue * day_count > 2 * total ORDER BY daily_revenue DESC
"""

STORE_QUARTERLY_SALES = f"""
SELECT store_name, year_no, quarter_no, {SUM_REVENUE} AS total_revenue, {SUM_QUANTITY} AS total_quantity
FROM fact_sales {JOIN_STORES} {JOIN_DATES} GROUP BY ALL ORDER BY store_name NULLS FIRST, year_no, quarter_no
"""

TOP_PRODUCTS_OVERALL = f"""
SELECT product_id, {SUM_REVENUE} AS total_revenue FROM fact_sales {JOIN_PRODUCTS}
GROUP BY ALL ORDER BY total_revenue DESC, product_id LIMIT 5
"""

MONTHLY_REVENUE = f"""
SELECT year_no, month_no, {SUM_REVENUE} AS total_revenue FROM fact_sales {JOIN_DATES} GROUP BY ALL ORDER BY year_no, month_no
"""

HEADLINE_FIGURES = """
SELECT count(*) AS transactions, coalesce(sum(revenue), 0)::DECIMAL(22,2) AS total_revenue,
       count(DISTINCT customer_key) AS unique_customers
FROM fact_sales
"""

RECENT_SALES = (
    "SELECT sales_id, revenue FROM fact_sales ORDER BY sales_id DESC LIMIT 100"
)

FEED_TO_TOP_PRODUCTS = f"""{WITH_CLEAN_SOURCES}
SELECT * FROM (
    SELECT year(sale_date)::INTEGER AS year_no, month(sale_date)::INTEGER AS month_no,
           CASE WHEN isodow(sale_date) >= 6 THEN 'Weekend' ELSE 'Weekday' END AS day_type,
           product_id, {SUM_REVENUE} AS total_revenue
    FROM sales GROUP BY ALL
) QUALIFY rank() OVER (PARTITION BY year_no, month_no, day_type ORDER BY total_revenue DESC) <= 5
"""
