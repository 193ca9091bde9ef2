"""Warehouse storage layout, creation, catalog registration and reset.

::

    <location>/generation-<n>/fact_sales/commit_no=<c>/sale_year=<y>/*.parquet
                              dim_*/commit_no=<c>/*.parquet
                              quarantine/  monitor/  compacted/
    <location>/progress-<r>/<source>/checkpoint/
    <location>/databases/<name>/

A reset or a compaction starts the next generation. The switch is atomic, so readers never see a
partially written warehouse, and the old generation stays on storage until its owner removes it.
Load checkpoints are preserved across a compaction, while a reset starts a new progress folder.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from uuid import NAMESPACE_URL, uuid4, uuid5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join
from tillhouse.schemas import (
    DATE,
    DIMENSIONS,
    FACT_SCHEMA,
    FACT_TABLE,
    STAR_TABLES,
    Dimension,
    to_ddl,
)
from tillhouse.session import run_concurrently
from tillhouse.storage.folders import ProgressMarker, Folder
from tillhouse.storage.scratch import resolve_output_folder
from tillhouse.storage.tables import LogTable

SALE_YEAR = "sale_year"
"""The fact table's partition column; enables partition pruning for reports that filter by year."""

STORE_QUARTERLY_VIEW = "store_quarterly_sales"
STORE_QUARTERLY_SELECT = """
    SELECT store_name, year_no, quarter_no, sum(revenue) AS total_revenue, sum(quantity) AS total_quantity
    FROM {fact_sales} JOIN {dim_store} USING (store_key) JOIN {dim_date} USING (date_key)
    GROUP BY ALL
    ORDER BY store_name, year_no, quarter_no
"""

IMPORT_COMMIT = 0
"""The commit number reserved for rows imported with existing keys; load commits start at 1."""

_GENERATION_PREFIX = "generation-"
_PROGRESS_PREFIX = "progress-"
_COMPACTED = "compacted"
_TABLE_BY_KEY = {"sales_id": FACT_TABLE, **{dim.key: dim.table for dim in DIMENSIONS}}


class Warehouse:
    """The six star schema tables at a storage location."""

    def __init__(self, spark: SparkSession, location: str | Folder):
        """Open the current generation of an existing warehouse."""
        self.spark = spark
        self.location = Folder(spark, location)
        generations = self.location.numbered(_GENERATION_PREFIX)
        if not generations:
            raise FileNotFoundError(f"there is no warehouse at {self.location}")
        self.generation = generations[-1]
        self.folder = self.location / f"{_GENERATION_PREFIX}{self.generation}"
        self._progress_no = max(self.location.numbered(_PROGRESS_PREFIX), default=1)
        self.progress = self.location / f"{_PROGRESS_PREFIX}{self._progress_no}"
        self.facts = LogTable(
            self.folder / FACT_TABLE,
            {**FACT_SCHEMA, SALE_YEAR: "int"},
            partition_by=[SALE_YEAR],
        )
        self.tables = {
            dim.table: LogTable(self.folder / dim.table, dim.schema)
            for dim in DIMENSIONS
        }
        self.tables[FACT_TABLE] = self.facts
        self._highest_keys = dict.fromkeys(_TABLE_BY_KEY, 0)
        self._places_read: set[tuple[str, str, int]] = set()

    @staticmethod
    def exists(spark: SparkSession, location: str | Folder) -> bool:
        return bool(Folder(spark, location).numbered(_GENERATION_PREFIX))

    @classmethod
    def setup(
        cls, spark: SparkSession, location: str | Folder | None = None
    ) -> Warehouse:
        """Open the warehouse, creating it if it doesn't exist. Existing data is left untouched."""
        folder = resolve_output_folder(spark, location, "warehouse")
        if not cls.exists(spark, folder):
            cls._create_tables(folder / f"{_GENERATION_PREFIX}1")
        return cls(spark, folder)

    def reset(self) -> Warehouse:
        """Create and return a new generation with empty tables, an empty quarantine and no load progress."""
        (self.location / f"{_PROGRESS_PREFIX}{self._progress_no + 1}").create()
        self._create_tables(self.next_generation())
        return self.successor()

    def successor(self) -> Warehouse:
        """Open the latest generation and repoint the warehouse's catalog tables and temporary views at it."""
        latest = Warehouse(self.spark, self.location)
        for database in self._databases():
            if self._holds(f"{quote_identifier(database)}.{FACT_TABLE}"):
                latest.register(database)
        latest.publish(*latest.tables)
        return latest

    def note_compacted(self, generation: int, fact_commits: Sequence[int]) -> None:
        """Record that the imported facts were compacted from ``fact_commits``, the full history of ``generation``."""
        if fact_commits:
            ProgressMarker(self.folder / _COMPACTED).set(
                generation, fact_commits[-1] + 1
            )

    def first_unread(self, generation: int, next_commit: int) -> int:
        """Return the fact commit to resume from after reading all commits before ``next_commit`` in ``generation``.

        A reader that already consumed everything a compaction rewrote skips it. Otherwise it must restart from 0.
        """
        for gen in range(generation + 1, self.generation + 1):
            if ProgressMarker(
                self.location / f"{_GENERATION_PREFIX}{gen}/{_COMPACTED}"
            ).get() != (gen - 1, next_commit):
                return 0
            next_commit = IMPORT_COMMIT + 1
        return next_commit if generation <= self.generation else 0

    def is_current(self) -> bool:
        """Return whether the opened generation is still the latest, with no reset or compaction since."""
        return self.location.numbered(_GENERATION_PREFIX)[-1] == self.generation

    def next_generation(self) -> Folder:
        """Return the next generation's folder, which becomes the current generation as soon as it exists."""
        return (
            self.location
            / f"{_GENERATION_PREFIX}{self.location.numbered(_GENERATION_PREFIX)[-1] + 1}"
        )

    @staticmethod
    def _create_tables(generation_folder: Folder) -> None:
        for table in STAR_TABLES:
            (generation_folder / table).create()

    def register(self, database: str) -> None:
        """Register the tables and the quarterly store view in the catalog for SQL access.

        They reflect every subsequent commit, compaction and reset. Spark caches file listings per session, so sessions
        other than the writer's see a commit after ``spark.sql.metadataCacheTTLSeconds`` or a ``REFRESH TABLE``.
        Raises ``ValueError`` if a table with the same name exists and doesn't belong to this warehouse.
        """
        marker, sql, database = (
            self.location / f"databases/{database}",
            self.spark.sql,
            quote_identifier(database),
        )
        # Dropping a database removes its folder, so it gets a new, empty one; the tables are external.
        database_folder = self.location / f"catalog-{uuid4().hex}"
        sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_to_sql_literal(database_folder)}"
        )
        qualified_names = {table: f"{database}.{table}" for table in STAR_TABLES}
        for table, name in qualified_names.items():
            folder = _to_sql_literal(self.tables[table].folder)
            if not self.spark.catalog.tableExists(name):
                table_ddl = f"({to_ddl(STAR_TABLES[table])}) USING parquet OPTIONS (recursiveFileLookup true)"
                sql(f"CREATE TABLE {name} {table_ddl} LOCATION {folder}")
            elif self._holds(name):
                sql(f"ALTER TABLE {name} SET LOCATION {folder}")
            else:
                raise ValueError(
                    f"{name} exists and isn't part of the warehouse at {self.location}"
                )
        sql(
            f"CREATE OR REPLACE VIEW {database}.{STORE_QUARTERLY_VIEW} AS {STORE_QUARTERLY_SELECT.format(**qualified_names)}"
        )
        marker.create()

    def session_names(self) -> dict[str, str]:
        """Create temporary views of the six tables and return their names, keyed by table.

        The views reflect this session's commits and leave the persistent catalog untouched.
        """
        return {table: self._show_in_session(table) for table in STAR_TABLES}

    def publish(self, *tables: str) -> None:
        """Refresh this session's temporary views and catalog entries for these tables to expose new commits."""
        if (
            self.spark.catalog.tableExists(self._session_name(FACT_TABLE))
            and self.is_current()
        ):
            for table in tables:
                self._show_in_session(table)
        for database in self._databases():
            for table in tables:
                self.spark.catalog.refreshTable(f"{quote_identifier(database)}.{table}")

    def _session_name(self, table: str) -> str:
        return f"{table}_{uuid5(NAMESPACE_URL, str(self.location)).hex}"

    def _show_in_session(self, table: str) -> str:
        self.tables[table].read().select(*STAR_TABLES[table]).createOrReplaceTempView(
            self._session_name(table)
        )
        return self._session_name(table)

    def _databases(self) -> list[str]:
        """Return the databases the warehouse was ever registered in that exist in this session's catalog."""
        registered = (self.location / "databases").names()
        return [
            name
            for name in registered
            if self.spark.catalog.tableExists(f"{quote_identifier(name)}.{FACT_TABLE}")
        ]

    def _holds(self, name: str) -> bool:
        metadata = {
            row.col_name: row.data_type
            for row in self.spark.sql(f"DESCRIBE EXTENDED {name}").collect()
        }
        path_prefix = f"{self.location}/{_GENERATION_PREFIX}"
        return "Location" in metadata and str(
            Folder(self.spark, metadata["Location"])
        ).startswith(path_prefix)

    def import_history(self, tables: Mapping[str, DataFrame]) -> None:
        """Import star schema tables with their existing keys, dimensions first. Tables with commits are skipped."""
        pending = {
            name: df for name, df in tables.items() if not self.tables[name].commits()
        }
        facts_df = pending.pop(FACT_TABLE, None)
        run_concurrently(
            self.spark,
            *(
                partial(self.tables[name].append, df, IMPORT_COMMIT)
                for name, df in pending.items()
            ),
        )
        self.publish(*pending)
        if facts_df is not None:
            years_df = self.members(DATE).selectExpr(
                DATE.key, f"year_no AS {SALE_YEAR}"
            )
            self.facts.append(
                lookup_join(facts_df, years_df, DATE.key, "left"), IMPORT_COMMIT
            )
            self.publish(FACT_TABLE)

    def next_commits(self) -> dict[str, int]:
        """Return each table's next commit number. Writers capture these before reading to detect commit conflicts."""
        return {name: table.next_commit() for name, table in self.tables.items()}

    def imported(self, table: str) -> DataFrame:
        """Return the table's rows written by :meth:`import_history`."""
        return self.tables[table].read(last=IMPORT_COMMIT)

    def loaded(self, table: str) -> DataFrame:
        """Return the table's rows appended by loads."""
        return self.tables[table].read(first=IMPORT_COMMIT + 1)

    def members(self, dimension: Dimension) -> DataFrame:
        return self.tables[dimension.table].read()

    def keys(self, dimension: Dimension) -> DataFrame:
        """Return the dimension's mapping from natural key to surrogate key."""
        loaded_keys_df = self.loaded(dimension.table).selectExpr(
            dimension.natural_key, dimension.key
        )
        if not self.tables[dimension.table].has(IMPORT_COMMIT):
            return loaded_keys_df
        return loaded_keys_df.union(
            build_key_map(dimension, self.imported(dimension.table))
        )

    def highest_keys(self) -> dict[str, int]:
        """Return the maximum value in use (at least 0) for ``sales_id`` and each surrogate key.

        Keys increase with each load, so only a table's last commit is read. Before its first load, imported
        foreign keys are included too, so that a new member never gets a key that an orphaned fact references.
        """
        commits = {name: table.commits() for name, table in self.tables.items()}
        imported_tables = [
            name for name, commit_nos in commits.items() if IMPORT_COMMIT in commit_nos
        ]
        key_sources = set()
        for key, table_name in _TABLE_BY_KEY.items():
            if commits[table_name] and commits[table_name][-1] != IMPORT_COMMIT:
                key_sources.add((key, table_name, commits[table_name][-1]))
            else:
                key_sources.update(
                    (key, name, IMPORT_COMMIT)
                    for name in imported_tables
                    if key in STAR_TABLES[name]
                )
        key_dfs = [
            self.tables[name]
            .read(commit_no, commit_no)
            .selectExpr(f"'{key}' AS key", f"{key} AS value")
            for key, name, commit_no in sorted(key_sources - self._places_read)
        ]
        if key_dfs:
            for key, value in (
                reduce(DataFrame.union, key_dfs).groupBy("key").max("value").collect()
            ):
                self._highest_keys[key] = max(self._highest_keys[key], value)
        self._places_read = key_sources
        return dict(self._highest_keys)


def build_key_map(dimension: Dimension, members_df: DataFrame) -> DataFrame:
    """Map each natural key to its lowest surrogate key, so that duplicate members can't fan out sales in a join."""
    return members_df.groupBy(dimension.natural_key).agg(
        F.expr(f"min({dimension.key}) AS {dimension.key}")
    )


def quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _to_sql_literal(folder: Folder) -> str:
    return "'" + str(folder).replace("\\", "\\\\").replace("'", "\\'") + "'"
