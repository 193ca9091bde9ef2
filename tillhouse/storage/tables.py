"""Parquet tables with atomic, idempotent writes.

A table is a folder of numbered commits, each plain Parquet. A commit is written to a hidden staging
folder and then renamed, so readers never see a partial write. Streaming jobs use the micro-batch ID as
the commit number; writing an existing number is a no-op, so replaying a batch is safe. Like
Structured Streaming checkpoints, this requires atomic renames and a single writer per table.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.schemas import Schema, to_ddl
from tillhouse.storage.folders import Folder, OwnedFolder

COMMIT_COLUMN = "commit_no"


class _CommittedTable:
    _PREFIX = f"{COMMIT_COLUMN}="

    def __init__(
        self, folder: Folder, schema: Schema, partition_by: Sequence[str] = ()
    ):
        self.folder = folder
        self.schema = schema
        self.partition_by = partition_by
        self._written: dict[int, OwnedFolder] = {}

    def commits(self) -> list[int]:
        return self.folder.numbered(self._PREFIX)

    def next_commit(self) -> int:
        return max(self.commits(), default=0) + 1

    def commit_folder(self, commit_no: int) -> Folder:
        return self.folder / f"{self._PREFIX}{commit_no}"

    def has(self, commit_no: int) -> bool:
        return self.commit_folder(commit_no).exists()

    def _typed(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *(
                f"CAST(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in self.schema.items()
            )
        )

    def _scan(self, path_suffixes: Iterable[int | str], **options: str) -> DataFrame:
        """Read the given commits or commit subfolders."""
        spark, schema = self.folder.spark, self.schema
        paths = [f"{self.folder}/{self._PREFIX}{suffix}" for suffix in path_suffixes]
        if not paths:
            null_columns = ", ".join(
                f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in schema.items()
            )
            return spark.sql(f"SELECT {null_columns} LIMIT 0")
        reader = spark.read.schema(to_ddl(schema)).options(**options)
        return reader.parquet(*paths).selectExpr(*(f"`{name}`" for name in schema))

    def _commit(
        self,
        df: DataFrame,
        commit_no: int,
        even_if_empty: bool = True,
        subfolders: Sequence[str] = (),
    ) -> OwnedFolder | None:
        """Write ``df`` as ``commit_no``, failing if that commit exists. Return the new folder, if any."""
        staging_folder = OwnedFolder.under(self.folder / "_staging", "commit")
        try:
            df.write.mode("append").parquet(
                str(staging_folder), partitionBy=list(self.partition_by) or None
            )
            for name in subfolders:
                (staging_folder / name).create()
            if (
                even_if_empty
                or not self.folder.spark.read.schema(df.schema)
                .parquet(str(staging_folder))
                .isEmpty()
            ):
                return staging_folder.move_to(self.commit_folder(commit_no))
        except Exception:
            staging_folder.remove()
            raise
        staging_folder.remove()
        return None


class AppendTable(_CommittedTable):
    """An append-only table whose contents are the union of all commits."""

    def append(self, df: DataFrame, commit_no: int | None = None) -> bool:
        """Append ``df`` as the next commit, or as ``commit_no`` unless it exists. Return whether rows were added."""
        if commit_no is None:
            return self.append_or_fail(df, self.next_commit())
        return not self.has(commit_no) and self.append_or_fail(df, commit_no)

    def append_or_fail(self, df: DataFrame, commit_no: int) -> bool:
        """Append ``df`` under the commit number that was next when it was computed; fail on a write conflict."""
        return self._commit(self._typed(df), commit_no, even_if_empty=False) is not None

    def read(self, first: int = 0, last: int | None = None) -> DataFrame:
        """Read all commits, or only those from ``first`` to ``last`` inclusive."""
        return self.read_commits(
            [n for n in self.commits() if first <= n and (last is None or n <= last)]
        )

    def read_commits(self, commit_nos: Sequence[int]) -> DataFrame:
        return (
            self._scan(commit_nos, basePath=str(self.folder))
            if len(commit_nos) > 1
            else self._scan(commit_nos)
        )


class LogTable(AppendTable):
    """An :class:`AppendTable` that lists its folder only once and caches the commit numbers.

    It then checks only for the next number, so commits must never be deleted and other writers must leave no gaps.
    """

    _listed: Sequence[int] = ()

    def commits(self) -> list[int]:
        commit_nos = list(self._listed) or super().commits()
        while commit_nos and self.has(commit_nos[-1] + 1):
            commit_nos.append(commit_nos[-1] + 1)
        self._listed = tuple(commit_nos)
        return commit_nos

    def append_or_fail(self, df: DataFrame, commit_no: int) -> bool:
        appended = super().append_or_fail(df, commit_no)
        if appended:
            self._listed = sorted({*self.commits(), commit_no})
        return appended


class SnapshotTable(_CommittedTable):
    """A table that is fully overwritten on each write; the latest ``version-<n>`` folder is the current snapshot.

    Version folders avoid Hive-style names so that tools reading the parent folder can't combine them as partitions.
    """

    _PREFIX = "version-"

    GRACE_COMMITS = 4
    """Number of superseded versions retained for in-flight readers."""

    def replace(self, df: DataFrame, commit_no: int | None = None) -> None:
        """Commit a snapshot, then delete expired versions written by this instance. Earlier runs' versions are kept."""
        commit_no = self.next_commit() if commit_no is None else commit_no
        if not self.has(commit_no):
            self._written[commit_no] = self._commit(self._typed(df), commit_no)
        for superseded in [
            n for n in self._written if n < commit_no - self.GRACE_COMMITS
        ]:
            self._written.pop(superseded).remove()

    def read(self) -> DataFrame:
        return self._scan(self.commits()[-1:])


class PartitionedTable(_CommittedTable):
    """A table overwritten by partition, such as by month. Each partition is read from the latest version that has it.

    A batch reads and writes only the affected partitions. ``partition_expr`` is SQL for a non-negative partition ID.
    """

    _PREFIX = "version-"

    def __init__(self, folder: Folder, schema: Schema, partition_expr: str):
        super().__init__(folder, schema, partition_by=["part"])
        self._part = F.expr(f"greatest({partition_expr}, 0)")

    @cached_property
    def _versions(self) -> dict[int, list[int]]:
        """Each partition's versions in ascending order, listed once and then maintained in memory."""
        versions = defaultdict(list)
        for commit_no in self.commits():
            for partition in self.commit_folder(commit_no).numbered("part="):
                versions[partition].append(commit_no)
        return versions

    def parts(self) -> list[int]:
        return sorted(self._versions)

    def parts_of(self, df: DataFrame) -> list[int]:
        return sorted(
            partition for (partition,) in df.select(self._part).distinct().collect()
        )

    def read(
        self, partitions: Sequence[int] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the given partitions (all by default), optionally as they were prior to version ``before``."""
        path_suffixes = []
        for partition in self.parts() if partitions is None else partitions:
            if commit_nos := [
                n
                for n in self._versions.get(partition, ())
                if before is None or n < before
            ]:
                path_suffixes.append(f"{commit_nos[-1]}/part={partition}")
        return self._scan(path_suffixes, recursiveFileLookup="true")

    def replace(self, partitions: Sequence[int], df: DataFrame, commit_no: int) -> None:
        """Overwrite ``partitions`` with ``df``. Of this instance's older versions, retain one per partition."""
        versions = self._versions
        if self.has(commit_no):
            return
        partitioned_df = (
            self._typed(df).withColumn("part", self._part).hint("rebalance", "part")
        )
        self._written[commit_no] = self._commit(
            partitioned_df, commit_no, subfolders=[f"part={p}" for p in partitions]
        )
        for partition in partitions:
            versions[partition].append(commit_no)
            for superseded in [
                n for n in versions[partition][:-2] if n in self._written
            ]:
                versions[partition].remove(superseded)
                (self._written[superseded] / f"part={partition}").remove()
                if not self._written[superseded].numbered("part="):
                    self._written.pop(superseded).remove()

    def add(
        self,
        partitions: Sequence[int],
        deltas: DataFrame,
        key_cols: Sequence[str],
        commit_no: int,
    ) -> None:
        """Add ``deltas`` to the stored totals for each key. All deltas must belong to ``partitions``."""
        sums = [
            F.expr(f"sum(`{name}`) AS `{name}`")
            for name in self.schema
            if name not in key_cols
        ]
        self.replace(
            partitions,
            self.read(partitions)
            .union(self._typed(deltas))
            .groupBy(*key_cols)
            .agg(*sums),
            commit_no,
        )
