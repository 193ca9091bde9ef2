"""Stream incoming CSV files in the same order as a batch read: by modification time, then by path."""

from __future__ import annotations

import re
from collections.abc import Generator, Iterator
from itertools import islice

from pyspark.sql import functions as F

from tillhouse.sources.csv_files import FOUND_AT_SCHEMA, has_records, read_feed_csv
from tillhouse.sources.inbox import SOURCE_FILE, Inbox
from tillhouse.sources.tables import FILES_PER_CORE
from tillhouse.storage.folders import Folder
from tillhouse.storage.scratch import Scratch


class CsvFeedInbox(Inbox):
    """Ingests unprocessed feed files from ``location`` in batches, by default a few files per core."""

    def __init__(
        self,
        location: str,
        folder: Folder,
        files_per_batch: int | None = None,
        line_breaks: bool = True,
    ):
        super().__init__(folder, FOUND_AT_SCHEMA)
        self._spark = folder.spark
        self._location = location
        self._line_breaks = line_breaks
        self._files_per_batch = (
            files_per_batch
            or FILES_PER_CORE * folder.spark.sparkContext.defaultParallelism
        )

    def deliveries(self) -> Generator[None]:
        pending_paths = self._waiting_files()
        while paths := list(islice(pending_paths, self._files_per_batch)):
            if has_records(self._spark, paths) and self._deliver_files(paths):
                yield

    def _waiting_files(self) -> Iterator[str]:
        """Return the glob-escaped paths of unprocessed files without opening them."""
        listing_df = self._spark.read.load(
            self._location, "binaryFile", recursiveFileLookup=True
        )
        files_df = listing_df.select(
            "modificationTime", "_metadata.file_path", "path", F.expr(SOURCE_FILE)
        )
        pending_df = files_df.join(self._taken(), "source_file", "left_anti").orderBy(
            "modificationTime", "file_path"
        )
        return (
            re.sub(r"[][{}*?\\]", r"\\\g<0>", row.path)
            for row in pending_df.toLocalIterator()
        )

    def _deliver_files(self, paths: list[str]) -> bool:
        staging_folder = self._stage()
        try:
            with Scratch(self._spark) as scratch:
                feed_df = read_feed_csv(
                    self._spark,
                    paths,
                    self._line_breaks,
                    self._lines_taken(),
                    scratch.keep,
                )
                if feed_df.isEmpty():
                    return False
                feed_df.select(*self._columns).write.parquet(
                    str(staging_folder / "batch")
                )
            self._deliver(staging_folder / "batch")
            return True
        finally:
            staging_folder.remove()
