"""An inbox folder that supplies feed rows to a stream in processing order.

Deduplication depends on arrival order, but Spark's file source orders files only by modification time, so rows are
committed to the inbox one batch at a time. Each row records its source file, which lets later runs track progress
per file: late-arriving and replaced files are ingested regardless of their line numbers.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Generator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.schemas import FEED_SCHEMA, Schema
from tillhouse.sources.tables import ALL_FILES, stream_parquet
from tillhouse.storage.folders import Folder, OwnedFolder
from tillhouse.storage.tables import AppendTable, SnapshotTable

SOURCE_FILE = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time) AS source_file"


class Inbox(ABC):
    """Commits batches of rows to ``folder``, with the feed's columns plus those in ``extra_schema``."""

    def __init__(self, folder: Folder, extra_schema: Schema):
        self._schema = {**FEED_SCHEMA, **extra_schema}
        self._lines = AppendTable(folder, {**self._schema, "source_file": "bigint"})
        self._ledger = SnapshotTable(
            folder / "_ledger",
            dict.fromkeys(("source_file", "last_line", "lines"), "bigint"),
        )
        self._delivered: list[OwnedFolder] = []
        folder.create()

    def stream(self) -> DataFrame:
        """Stream the committed rows; each micro-batch reads all newly available files."""
        return stream_parquet(
            self._lines.folder.spark, str(self._lines.folder), self._schema, ALL_FILES
        )

    @abstractmethod
    def deliveries(self) -> Generator[None]:
        """Commit one batch of pending rows per iteration."""

    def is_unused(self) -> bool:
        """Return whether the inbox has no commits from any run."""
        return not self._lines.commits()

    def clear_consumed(self) -> None:
        """Delete this run's batches, keeping the last for commit numbering. Call after the stream has consumed them."""
        if len(self._delivered) > 1:
            self._ledger.replace(self._taken(), self._lines.commits()[-1])
        while len(self._delivered) > 1:
            self._delivered.pop(0).remove()

    @property
    def _columns(self) -> Sequence[str]:
        return list(self._lines.schema)

    def _stage(self) -> OwnedFolder:
        return OwnedFolder.under(self._lines.folder / "_staging", "lines")

    def _deliver(self, batch_folder: OwnedFolder) -> None:
        self._delivered.append(
            batch_folder.move_to(self._lines.commit_folder(self._lines.next_commit()))
        )

    def _taken(self) -> DataFrame:
        """Return the high-water mark (``last_line``) and ingested row count (``lines``) per ``source_file``."""
        recent_df = self._lines.read(first=self._ledger.next_commit()).selectExpr(
            "source_file", "line_no", "1"
        )
        grouped_by_file = self._ledger.read().union(recent_df).groupBy("source_file")
        return grouped_by_file.agg(
            F.max("last_line").alias("last_line"), F.sum("lines").alias("lines")
        )

    def _lines_taken(self) -> int:
        return (
            self._taken().agg(F.sum("lines")).first()[0] if self._lines.commits() else 0
        )
