"""Test helpers for writing small datasets and comparing Spark results against DuckDB."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from decimal import Decimal
from math import isclose
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillhouse.schemas import TABLES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(12,2)": pa.decimal128(12, 2),
}
_SPARK_TYPES = {"varchar": "string", "integer": "int", "varchar[]": "array<string>"}
_SEASONS = ("Winter", "Spring", "Summer", "Fall")


def make_feed_row(
    row_number, order="o1", product="p1", quantity="1", customer="c1", day="2018-03-04"
) -> tuple:
    return row_number, order, customer, product, quantity, day


def make_product_master_row(
    row_number, product, price="2.50", supplier=("1", "Acme"), store=("1", "North")
) -> tuple:
    return row_number, product, "Toys", price, *supplier, *store


def make_customer_master_row(row_number, customer) -> tuple:
    return row_number, customer, "F", "20-29", "Baker", "A", "2", "1"


def make_fact_row(
    sales_id,
    order="o1",
    product=1,
    revenue="1.00",
    day=1,
    customer=1,
    store=1,
    supplier=1,
    quantity=1,
) -> tuple:
    return (
        sales_id,
        customer,
        product,
        supplier,
        store,
        day,
        order,
        quantity,
        Decimal(revenue),
    )


def product_member(key, product=None, category="Toys") -> tuple:
    return (
        key,
        f"p{key}" if product is None else product,
        category,
        Decimal("2.50"),
        1,
        1,
    )


def make_dim_customer_row(key) -> tuple:
    return key, f"c{key}", "F", "20-29", "Baker", "A", "2", 1


def make_dim_date_row(key: int, day: date) -> tuple:
    period_fields = day.month, f"{day:%B}", (day.month + 2) // 3, day.year
    return (
        key,
        day,
        day.day,
        *period_fields,
        int(f"{day:%U}"),
        f"{day:%A}",
        _SEASONS[day.month % 12 // 3],
    )


def add_file(data_dir: str | Path, table: str, rows: Sequence[tuple]) -> None:
    """Atomically append ``rows`` to a table in ``data_dir`` as a new Parquet part file."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in TABLES[table].items()}
    )
    table_path = Path(data_dir) / f"{table}.parquet"
    table_path.mkdir(parents=True, exist_ok=True)
    temp_path = table_path / f".{uuid4().hex}"
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        temp_path,
    )
    temp_path.rename(table_path / f"part-{len(list(table_path.iterdir())):04}.parquet")


def write_tables(
    data_dir: str | Path, files: int = 1, **tables: Sequence[tuple]
) -> str:
    """Write each given table round-robin across ``files`` files and return the directory; other tables are empty."""
    for table in TABLES:
        for index in range(files if table in tables else 1):
            add_file(data_dir, table, tables.get(table, [])[index::files])
    return str(data_dir)


def run_duckdb_query(
    data_dir: str, sql: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run ``sql`` in DuckDB against ``data_dir`` and return the (column name, Spark type) pairs and the rows."""
    with duckdb.connect() as connection:
        for table in TABLES:
            table_path = Path(data_dir) / f"{table}.parquet"
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{file_pattern}'")
        duckdb_schema = connection.execute(f"DESCRIBE {sql}").fetchall()
        dtypes = [
            (name, _SPARK_TYPES.get(dtype.lower(), dtype.lower()))
            for name, dtype, *_ in duckdb_schema
        ]
        return dtypes, connection.execute(sql).fetchall()


def query_rows(data_dir: str, sql: str) -> list[tuple]:
    return run_duckdb_query(data_dir, sql)[1]


def sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Return the rows as a sorted list of tuples, with nulls first."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} should be {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows should be {len(expected)}"


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted


def assert_matches_sql(
    actual_df: DataFrame, data_dir: str, sql: str, sorted_by: str = ""
) -> None:
    """Assert that the schema, rows and ordering on the ``sorted_by`` columns match DuckDB's result for ``sql``."""
    expected_dtypes, expected = run_duckdb_query(data_dir, sql)
    assert (
        actual_df.dtypes == expected_dtypes
    ), f"{actual_df.dtypes} should be {expected_dtypes}"
    actual = actual_df.collect()
    assert_same_rows(actual, expected)
    for col_index in map(actual_df.columns.index, sorted_by.split()):
        assert [row[col_index] for row in actual] == [
            row[col_index] for row in expected
        ], f"not sorted by {sorted_by}"


def plan_of(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def delete_last_checkpoint_commit(job_dir: Path) -> None:
    """Simulate a crash after a micro-batch writes its output but before Spark commits it to the checkpoint."""
    commits_dir = job_dir / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
