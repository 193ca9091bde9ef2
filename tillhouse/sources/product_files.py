"""Parse product CSV files stored as strings in a table, each with its own column order.

Spark's CSV reader requires one schema for all input, so records and fields are split with regular
expressions instead. Parsing runs entirely in the JVM and needs no shuffle. All quantifiers are
possessive, so matching takes linear time and constant stack space regardless of file or field length.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.parsing import fill_unknown
from tillhouse.sources.csv_files import PRICE_HEADERS, PRODUCT_HEADERS
from tillhouse.sources.tables import read_table
from tillhouse.storage.scratch import resolve_output_folder
from tillhouse.storage.tables import SnapshotTable

log = logging.getLogger(__name__)

REJECTED_FILES_SCHEMA = {
    "file_id": "bigint",
    "file_name": "string",
    "missing_columns": "array<string>",
}

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"(?!\r?\n|\z)({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)"


def _extract_raw_fields(record: Column) -> Column:
    return F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )


def _unquote(field: str) -> str:
    inner_expr = f"substr({field}, 2, length({field}) - 2)"
    return f"""IF({field} LIKE '"%"', replace({inner_expr}, '""', '"'), {field})"""


def _with_header(files_df: DataFrame) -> DataFrame:
    """Add each file's ``header``, ``price_column``, missing non-price columns (``lacks``) and ``accepted`` flag."""
    first_record = F.regexp_extract(
        F.expr("coalesce(csv_text, '')"), _RECORD_PATTERN, 1
    )
    required_headers = [
        aliases[0] for column, aliases in PRODUCT_HEADERS.items() if column != "price"
    ]
    return (
        files_df.withColumn("header", _extract_raw_fields(first_record))
        .withColumn("header", F.expr(f"transform(header, name -> {_unquote('name')})"))
        .withColumns(
            {
                "price_column": F.get(
                    F.array_intersect(F.lit(list(PRICE_HEADERS)), "header"), 0
                ),
                "lacks": F.array_except(F.lit(required_headers), "header"),
            }
        )
        .withColumn("accepted", F.expr("price_column IS NOT NULL AND size(lacks) = 0"))
    )


def get_rejected_files(files_df: DataFrame) -> DataFrame:
    """Return the files that fail header validation, with their missing columns."""
    missing_expr = "IF(price_column IS NULL, array_append(lacks, 'price'), lacks) AS missing_columns"
    return (
        _with_header(files_df)
        .filter("NOT accepted")
        .selectExpr("file_id", "file_name", missing_expr)
    )


def parse_product_records(files_df: DataFrame) -> DataFrame:
    """Parse accepted files into a common schema of string fields, filling missing values with ``Unknown``."""
    header_names = {
        column: f"'{names[0]}'" for column, names in PRODUCT_HEADERS.items()
    } | {"price": "price_column"}
    positions = [
        f"CAST(array_position(header, {name}) AS int) AS {column}"
        for column, name in header_names.items()
    ]
    accepted_df = (
        _with_header(files_df)
        .filter("accepted")
        .selectExpr("file_id", "csv_text", *positions)
    )
    records = F.posexplode(
        F.regexp_extract_all("csv_text", F.lit(_RECORD_PATTERN))
    ).alias("record_no", "record")
    return (
        accepted_df.select("file_id", records, *header_names)
        .filter("record_no > 0")
        .withColumn("fields", _extract_raw_fields(F.col("record")))
        .selectExpr(
            "file_id",
            "record_no",
            *(f"get(fields, {column} - 1) AS {column}" for column in header_names),
        )
        .withColumns({column: F.expr(_unquote(column)) for column in header_names})
        .withColumns({column: fill_unknown(column) for column in header_names})
    )


def read_product_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read incoming product files into one DataFrame with a fixed schema.

    Files missing a price column or any other required column are skipped without failing the job.
    They are listed with their missing columns in the table ``<output>/refused_files``.
    """
    files_df = read_table(spark, data_dir, "product_files")
    report = SnapshotTable(
        resolve_output_folder(spark, output, "product-files") / "refused_files",
        REJECTED_FILES_SCHEMA,
    )
    report.replace(get_rejected_files(files_df))
    if not report.read().isEmpty():
        log.warning(
            "some product files were refused; they are listed in %s", report.folder
        )
    return parse_product_records(files_df)


def check_product_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product file's price column, missing columns, validation status and record count."""
    record_count = F.regexp_count(
        F.expr("coalesce(csv_text, '')"), F.lit(_RECORD_PATTERN)
    )
    return _with_header(read_table(spark, data_dir, "product_files")).select(
        "file_id",
        "price_column",
        F.array_join("lacks", ",").alias("missing_columns"),
        "accepted",
        F.greatest(record_count - 1, F.lit(0)).cast("bigint").alias("record_count"),
    )
