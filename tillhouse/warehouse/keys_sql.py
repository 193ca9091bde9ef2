"""DuckDB reference query for gapless surrogate key assignment, which tests compare with the Spark output."""

from tillhouse.plans.cleansing_sql import WITH_CLEAN_SOURCES


def _build_key_map_sql(dimension: str) -> str:
    return f"""(
        SELECT {dimension}_id, min({dimension}_key) AS {dimension}_key FROM dim_{dimension} GROUP BY ALL
        UNION ALL
        SELECT {dimension}_id,
               (SELECT coalesce(max({dimension}_key), 0) FROM dim_{dimension}) + row_number() OVER (ORDER BY min(line_no))
        FROM sales ANTI JOIN dim_{dimension} USING ({dimension}_id) GROUP BY {dimension}_id
    )"""


ASSIGN_SURROGATE_KEYS = f"""{WITH_CLEAN_SOURCES}
SELECT line_no, (SELECT coalesce(max(sales_id), 0) FROM fact_sales) + row_number() OVER (ORDER BY line_no) AS sales_id,
       customer_key, product_key
FROM sales JOIN {_build_key_map_sql("customer")} USING (customer_id) JOIN {_build_key_map_sql("product")} USING (product_id)
"""
