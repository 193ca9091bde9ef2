"""Limit executor memory that can't spill to disk: in-flight Arrow batches, Parquet buffers and Python workers."""

from __future__ import annotations

import ctypes
from collections.abc import Callable
from functools import wraps
from inspect import signature

import pyarrow as pa
from pyspark.sql import SparkSession

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
PARQUET_BATCH_ROWS = "spark.sql.parquet.columnarReaderBatchSize"
ROW_GROUP_BYTES = "parquet.block.size"


def limit_arrow_batches(spark: SparkSession, max_bytes: int) -> None:
    """Cap Arrow batches sent to Python at about ``max_bytes`` for the rest of the session, unless already configured.

    Spark's default allows tens of megabytes of text per batch, and each task holds several copies during transfer.
    """
    _set_default(spark, ARROW_BATCH_BYTES, max_bytes)


def limit_parquet_buffers(
    spark: SparkSession, batch_rows: int, row_group_bytes: int
) -> None:
    """Set the Parquet reader batch size and row group size for the rest of the session, unless already configured.

    By default a reader decodes 4,096 rows at once regardless of their size, and a writer buffers 128 MB per flush.
    """
    _set_default(spark, PARQUET_BATCH_ROWS, batch_rows)
    _set_default(spark, ROW_GROUP_BYTES, row_group_bytes)


def _set_default(spark: SparkSession, key: str, value: int) -> None:
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)


def release_memory() -> None:
    """Return memory freed by Arrow and NumPy to the operating system.

    Spark reuses Python workers, and their allocators would otherwise retain the peak memory of earlier tasks.
    """
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        trim(0)


def releasing_memory(work: Callable[..., pa.Table]) -> Callable[..., pa.Table]:
    """Wrap a grouped map function so that it releases unused worker memory after each call."""

    @wraps(work)
    def wrapper(*tables):
        result = work(*tables)
        release_memory()
        return result

    # Spark inspects the parameter count to decide whether to pass the grouping key.
    wrapper.__signature__ = signature(work)
    return wrapper
