"""Read the feed, product and customer sources from UTF-8 CSV files with headers.

Columns are matched by name, in any order, and every field is read as a string. All files at a location
must have the same header; a mismatch fails the job instead of populating the wrong columns.
"""

from __future__ import annotations

import time
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillhouse.operators.joins import lookup_join
from tillhouse.schemas import FEED_SCHEMA
from tillhouse.sources.inbox import SOURCE_FILE
from tillhouse.sources.tables import build_stream_reader, resolve_stream_path
from tillhouse.storage.scratch import Materializer, materialize

Headers = Mapping[str, Sequence[str]]
Location = str | list[str]

# Header aliases used by the source systems for each column, in order of preference.
# The canonical column name is also accepted.
PRICE_HEADERS = ("price", "Price", "price$", "Price$")
FEED_HEADERS: Headers = {
    "order_id": ("orderID",),
    "customer_id": ("Customer_ID",),
    "product_id": ("Product_ID",),
    "quantity": ("quantity",),
    "order_date": ("date",),
}
PRODUCT_HEADERS: Headers = {
    "product_id": ("Product_ID",),
    "product_category": ("Product_Category",),
    "price": PRICE_HEADERS,
    "supplier_id": ("supplierID",),
    "supplier_name": ("supplierName",),
    "store_id": ("storeID",),
    "store_name": ("storeName",),
}
CUSTOMER_HEADERS: Headers = {
    "customer_id": ("Customer_ID",),
    "gender": ("Gender",),
    "age_band": ("Age",),
    "occupation": ("Occupation",),
    "city_category": ("City_Category",),
    "stay_years": ("Stay_In_Current_City_Years",),
    "marital_status": ("Marital_Status",),
}

# RFC 4180: quotes inside a quoted field are doubled, and whitespace is part of the value.
_CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

ROWS_PER_FILE = 1_000_000
"""Maximum rows per output file, because multiline CSV files are not splittable on read."""

FOUND_AT_SCHEMA = {"found_at": "string"}
"""Source position (``<file>:<record>``) of a row that arrived without a ``line_no``. Independent of file batching."""

_POLL_SECONDS = 1

_ORIGIN = "struct(_metadata.file_modification_time, _metadata.file_path, _metadata.file_block_start) AS origin"


def write_csv(
    df: DataFrame,
    location: str,
    mode: str = "append",
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Write CSV files that round-trip through this module's readers, appending by default."""
    df.write.mode(mode).options(
        header=True, quoteAll=True, maxRecordsPerFile=rows_per_file, **_CSV_OPTIONS
    ).csv(location)


def read_csv(
    spark: SparkSession, location: str, headers: Headers, line_breaks: bool = True
) -> DataFrame:
    """Read a CSV file or folder, returning ``line_no`` and the columns defined in ``headers``.

    Args:
        line_breaks: Whether quoted fields may contain line breaks. Each multiline file is read by a
            single task; disable this to let Spark split very large files.
    """
    return with_line_numbers(_read_columns(spark, location, headers, line_breaks))


def read_feed_csv(
    spark: SparkSession,
    location: Location,
    line_breaks: bool = True,
    after: int = 0,
    keep: Materializer = materialize,
) -> DataFrame:
    """Read the feed, adding ``source_file`` and ``found_at``. Generated line numbers start at ``after + 1``."""
    df = _read_columns(
        spark,
        location,
        FEED_HEADERS,
        line_breaks,
        SOURCE_FILE,
        "_metadata.file_path AS found_at",
    )
    if "line_no" in df.columns:
        return df.withColumn("found_at", F.lit(None).cast("string"))
    df = with_line_numbers(df, after, keep)
    offsets_df = keep(
        df.groupBy("source_file").agg(F.expr("min(line_no) - 1 AS start"))
    )
    found_at = F.expr("concat(found_at, ':', line_no - start)")
    return (
        lookup_join(df, offsets_df, "source_file")
        .withColumn("found_at", found_at)
        .drop("start")
    )


def has_records(spark: SparkSession, location: Location) -> bool:
    return bool(_read_first_record(spark, location))


def _read_columns(
    spark: SparkSession,
    location: Location,
    headers: Headers,
    line_breaks: bool,
    *extra_exprs: str,
) -> DataFrame:
    header = _read_first_record(spark, location)
    if not header:
        raise ValueError(f"{location} holds no CSV header")
    column_names = _resolve_column_names(header)
    reader = spark.read.schema(_build_string_schema(column_names)).options(
        recursiveFileLookup=True, **_CSV_OPTIONS
    )
    df = reader.csv(
        location,
        header=True,
        enforceSchema=column_names != header,
        multiLine=line_breaks,
    )
    if column_names != header:
        _require_common_header(spark, location, header)
    return df.selectExpr(
        *_build_select_exprs(header, column_names, headers, location), *extra_exprs
    )


def stream_feed_csv(
    spark: SparkSession,
    location: str,
    files_per_batch: int | None = None,
    line_breaks: bool = True,
    wait: bool = False,
) -> DataFrame:
    """Stream order lines from CSV files as they arrive in a folder, oldest file first.

    The schema comes from the existing files. If there are none, poll for the first when ``wait`` is set; otherwise
    assume the feed's standard columns. If the files have no ``line_no``, apply :func:`with_line_numbers` to each batch.
    """
    while not (header := _read_first_record(spark, location)) and wait:
        time.sleep(_POLL_SECONDS)
    header = header or list(FEED_SCHEMA)
    reader = build_stream_reader(spark, files_per_batch).schema(
        _build_string_schema(header)
    )
    csv_reader = reader.options(
        header=True, enforceSchema=False, multiLine=line_breaks, **_CSV_OPTIONS
    )
    return csv_reader.csv(resolve_stream_path(spark, location)).selectExpr(
        *_build_select_exprs(header, header, FEED_HEADERS, location)
    )


def with_line_numbers(
    df: DataFrame, after: int = 0, keep: Materializer = materialize
) -> DataFrame:
    """Add ``line_no`` if missing, ordered by file modification time, file path and position in the file.

    Each ``origin`` (a file or file split) is read sequentially and contiguously by one task, so only the
    origins need sorting and the rows can stay in their input partitions.
    """
    if "line_no" in df.columns:
        return df
    data_columns = [name for name in df.columns if name not in ("origin", "place")]
    indexed_df = keep(df.withColumn("place", F.monotonically_increasing_id()))
    splits_df = indexed_df.groupBy("origin").agg(
        F.expr("count(*) AS lines"), F.expr("max(place) AS last_place")
    )
    last_line = F.sum("lines").over(Window.orderBy("origin")) + after
    offsets_df = keep(
        splits_df.select("origin", (last_line - F.col("last_place")).alias("_shift"))
    )
    return lookup_join(indexed_df, offsets_df, "origin").select(
        F.expr("place + _shift AS line_no"), *data_columns
    )


def _read_records(spark: SparkSession, location: Location) -> DataFrame:
    return spark.read.options(
        multiLine=True, recursiveFileLookup=True, **_CSV_OPTIONS
    ).csv(location)


def _read_first_record(spark: SparkSession, location: Location) -> list[str]:
    try:
        first_row = _read_records(spark, location).first()
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return []
    return [name or "" for name in first_row or ()]


def _resolve_column_names(header: list[str]) -> list[str]:
    """Return the header names, or positional names if any collide: Spark treats ``price`` and ``Price`` as equal."""
    if len({name.lower() for name in header}) == len(header):
        return header
    return [f"_c{index}" for index in range(len(header))]


def _require_common_header(
    spark: SparkSession, location: Location, header: list[str]
) -> None:
    """Validate each file's header for positional reads; Spark only does so when reading by name."""
    df = _read_records(spark, location)
    is_header = F.array(*(F.coalesce(name, F.lit("")) for name in df.columns)) == F.lit(
        header
    )
    mismatch = (
        df.groupBy("_metadata.file_path")
        .agg(F.max(is_header).alias("fits"))
        .filter("NOT fits")
        .first()
    )
    if mismatch is not None:
        raise ValueError(f"{mismatch[0]} doesn't have the header {header}")


def _build_string_schema(column_names: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in column_names])


def _build_select_exprs(
    header: list[str], column_names: list[str], headers: Headers, location: Location
) -> list[str]:
    """Build the SQL expressions that map a file's header to the canonical columns."""

    def get_column_ref(header_name: str) -> str:
        return f"`{column_names[header.index(header_name)]}`"

    exprs = [_ORIGIN]
    if "line_no" in header:
        error_expr = "concat('unreadable line_no in ', _metadata.file_path)"
        exprs = [
            f"coalesce(try_cast({get_column_ref('line_no')} AS bigint), raise_error({error_expr})) AS line_no"
        ]
    for column, aliases in headers.items():
        matched_name = next(
            (name for name in (*aliases, column) if name in header), None
        )
        if matched_name is None:
            raise ValueError(
                f"{location} has no {column} column; expected one of: {', '.join(aliases)}"
            )
        exprs.append(f"{get_column_ref(matched_name)} AS {column}")
    return exprs
