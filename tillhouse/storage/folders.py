"""Folder operations on any file system accessible to Spark.

Only an :class:`OwnedFolder`, which this process created under a random name, can be deleted.
Caller-supplied locations are never deleted, and moves never overwrite an existing path.
"""

from __future__ import annotations

import os
import re
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A location on a Hadoop-compatible file system; it need not exist yet."""

    def __init__(self, spark: SparkSession, location: str | os.PathLike | Folder):
        self.spark = spark
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(path)
        self._location = self._path.toString()

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def create(self) -> None:
        if not self._fs.mkdirs(self._path):
            raise OSError(f"cannot create {self}")

    def rename(self, target: Folder) -> None:
        """Rename this folder to ``target``, which must not already exist."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(
                f"cannot move {self} to {target}; is another job writing there?"
            )

    def names(self) -> list[str]:
        """Return the names of the folder's entries, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        # Concatenate the paths in the JVM, because each Py4J call costs more than the listing itself.
        paths = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._fs.listStatus(self._path)
        )
        joined_paths = (
            getattr(self.spark._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
        )
        return [path.rpartition("/")[2] for path in joined_paths.split("\0") if path]

    def numbered(self, prefix: str) -> list[int]:
        """Return the numeric suffixes of entries named ``<prefix><n>``, in ascending order."""
        matches = (
            re.fullmatch(f"{re.escape(prefix)}([0-9]+)", name) for name in self.names()
        )
        return sorted(int(match[1]) for match in matches if match)


class OwnedFolder(Folder):
    """A folder owned by the current run. Create one with :meth:`under`."""

    @classmethod
    def under(cls, parent: Folder, prefix: str) -> OwnedFolder:
        """Create a uniquely named folder under ``parent``."""
        folder = cls(parent.spark, f"{parent}/{prefix}-{uuid4().hex}")
        folder.create()
        return folder

    def __truediv__(self, name: str) -> OwnedFolder:
        return OwnedFolder(self.spark, f"{self}/{name}")

    def move_to(self, target: Folder) -> OwnedFolder:
        """Move this folder to ``target`` and return the moved folder."""
        self.rename(target)
        return OwnedFolder(self.spark, target)

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)


class ProgressMarker:
    """Monotonically increasing counters stored in an empty folder's name; updates are atomic and need no Spark job."""

    def __init__(self, folder: Folder):
        self._folder = folder
        self._own: OwnedFolder | None = None

    def get(self) -> tuple[int, ...] | None:
        markers = (
            name.split("-")[1:]
            for name in self._folder.names()
            if name.startswith("at-")
        )
        return max((tuple(map(int, marker)) for marker in markers), default=None)

    def set(self, *counters: int) -> None:
        target = self._folder / "-".join(["at", *map(str, counters)])
        previous, self._own = self._own, OwnedFolder.under(
            self._folder, "next"
        ).move_to(target)
        if previous is not None:
            previous.remove()
