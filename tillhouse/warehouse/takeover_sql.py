"""DuckDB reference SQL for the rows an import must store or reject; tests compare it with the Spark implementation."""


def _build_outcome_cte(
    table: str, key: str, natural_key: str | None, *referenced_dims: str
) -> str:
    duplicate_check = (
        f"WHEN {key} > min({key}) OVER (PARTITION BY {natural_key}) THEN 'repeated_id'"
        if natural_key
        else ""
    )
    foreign_key_checks = (
        f"WHEN {name}_key NOT IN (SELECT row_key FROM judged_dim_{name} WHERE outcome = 'stored') THEN 'no_{name}'"
        for name in referenced_dims
    )
    outcome_expr = f"CASE {duplicate_check} {' '.join(foreign_key_checks)} ELSE 'stored' END AS outcome"
    return f"judged_{table} AS (SELECT '{table}' AS table_name, {key} AS row_key, {outcome_expr} FROM {table})"


IMPORT_OUTCOMES = f"""
WITH {_build_outcome_cte("dim_customer", "customer_key", "customer_id")},
     {_build_outcome_cte("dim_supplier", "supplier_key", "supplier_id")},
     {_build_outcome_cte("dim_store", "store_key", "store_id")},
     {_build_outcome_cte("dim_date", "date_key", "full_date")},
     {_build_outcome_cte("dim_product", "product_key", "product_id", "supplier", "store")},
     {_build_outcome_cte("fact_sales", "sales_id", None, "customer", "product", "supplier", "store", "date")}
FROM judged_dim_customer UNION ALL FROM judged_dim_supplier UNION ALL FROM judged_dim_store
UNION ALL FROM judged_dim_date UNION ALL FROM judged_dim_product UNION ALL FROM judged_fact_sales
"""
