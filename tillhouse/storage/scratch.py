"""Materialize intermediate results on shared storage so they survive executor loss."""

from __future__ import annotations

import logging
import tempfile
from collections.abc import Callable
from types import TracebackType
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.storage.folders import Folder, OwnedFolder

log = logging.getLogger(__name__)

Materializer = Callable[[DataFrame], DataFrame]
"""A function that stores a DataFrame for reuse: :func:`checkpoint`, :func:`materialize` or :meth:`Scratch.keep`."""

TEMP_WRITE_OPTIONS = {"parquet.enable.dictionary": "false"}
"""Writer options for files read only once or twice, where dictionary-encoding IDs costs more than it saves."""


def get_shared_folder(spark: SparkSession) -> Folder:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without the setting."""
    sc = spark.sparkContext
    location = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if location is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        location = tempfile.mkdtemp(prefix="tillhouse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(location)
    return Folder(spark, location)


def resolve_output_folder(
    spark: SparkSession, location: str | Folder | None, prefix: str
) -> Folder:
    """Return ``location`` if given, otherwise a new shared temp folder that is deleted on application exit."""
    if location is not None:
        return Folder(spark, location)
    folder = _create_temp_folder(spark, prefix)
    log.info(
        "no location was given, so the output goes to %s and is removed when the application ends",
        folder,
    )
    return folder


def _create_temp_folder(spark: SparkSession, prefix: str) -> Folder:
    folder = OwnedFolder.under(get_shared_folder(spark), prefix)
    folder.remove_at_exit()
    return Folder(spark, folder)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame and truncate its lineage with a reliable checkpoint."""
    if rows.sparkSession.sparkContext.getCheckpointDir() is None:
        get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to temporary Parquet files and read it back to avoid recomputation.

    Unlike a checkpoint, this gives Spark accurate size statistics for join planning and allows
    column pruning.
    """
    return _write_and_read(rows, _create_temp_folder(rows.sparkSession, "rows"))


def _write_and_read(rows: DataFrame, parent: Folder, **options: str) -> DataFrame:
    location = f"{parent}/{uuid4().hex}"
    rows.write.options(**options).parquet(location)
    return parent.spark.read.schema(rows.schema).parquet(location)


class Scratch:
    """Temporary storage for one batch, deleted when the batch ends so long-running streams don't accumulate files."""

    def __init__(self, spark: SparkSession):
        self._folder = OwnedFolder.under(get_shared_folder(spark), "batch")

    def __enter__(self) -> Scratch:
        return self

    def __exit__(
        self,
        kind: type | None,
        error: BaseException | None,
        traceback: TracebackType | None,
    ) -> None:
        self._folder.remove()

    def keep(self, rows: DataFrame) -> DataFrame:
        """Like :func:`materialize`, but the result is valid only inside the ``with`` block."""
        return _write_and_read(rows, self._folder, **TEMP_WRITE_OPTIONS)
