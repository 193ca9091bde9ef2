"""Read Parquet tables from a data folder containing one ``<table>.parquet`` file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tillhouse.schemas import TABLES, Schema, to_ddl
from tillhouse.storage.folders import Folder

FILES_PER_CORE = 4
ALL_FILES = 2**31 - 1


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table using its declared schema."""
    return spark.read.schema(to_ddl(TABLES[table])).parquet(
        f"{data_dir}/{table}.parquet"
    )


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table's files in place, oldest first."""
    return stream_parquet(
        spark, f"{data_dir}/{table}.parquet", TABLES[table], files_per_batch
    )


def stream_parquet(
    spark: SparkSession,
    location: str,
    schema: Schema,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from ``location``."""
    return (
        build_stream_reader(spark, files_per_batch)
        .schema(to_ddl(schema))
        .parquet(resolve_stream_path(spark, location))
    )


def build_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Build a stream reader that limits the files per micro-batch, by default to a few per core.

    ``maxFileAge`` is raised to keep late-arriving files; by default Spark skips any over a week older than the newest.
    """
    max_files = (
        files_per_batch or FILES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    return spark.readStream.options(
        maxFilesPerTrigger=max_files, maxFileAge="36500d", recursiveFileLookup=True
    )


def resolve_stream_path(spark: SparkSession, location: str) -> str:
    """Convert a single file path to an exact-match glob, since file streams require a folder or a glob."""
    path = Folder(spark, location)
    if not path.is_file():
        return location
    parent, _, name = str(path).rpartition("/")
    return f"{parent}/{{{name}}}"
