"""Run a streaming job on the fact table of a data folder or warehouse, handling compactions and resets."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.star import Star
from tillhouse.schemas import FACT_SCHEMA, FACT_TABLE
from tillhouse.sources.tables import stream_parquet, stream_table
from tillhouse.storage.folders import Folder
from tillhouse.storage.scratch import resolve_output_folder
from tillhouse.streaming.job import TableJob
from tillhouse.warehouse.store import Warehouse


def run_fact_stream(
    spark: SparkSession,
    location: str,
    job_factory: Callable[[Star, Folder], TableJob],
    output: str | None = None,
    files_per_batch: int | None = None,
    follow: bool = False,
    refresh_seconds: float | None = None,
) -> DataFrame:
    """Stream the facts at ``location`` through the job that ``job_factory`` builds from a star schema and a folder.

    Compaction rewrites all facts to new files and a reset drops them; either invalidates the checkpoint. On a
    warehouse, the job therefore runs in ``<output>/generation-<n>`` and restarts from scratch for each generation.
    """
    folder = resolve_output_folder(spark, output, "live")
    if not Warehouse.exists(spark, location):
        job = job_factory(Star.open(spark, location), folder)
        job.run(
            stream_table(spark, location, FACT_TABLE, files_per_batch),
            follow,
            refresh_seconds,
        )
        return job.result()
    while True:
        warehouse = Warehouse(spark, location)
        job = job_factory(
            Star.of(warehouse), folder / f"generation-{warehouse.generation}"
        )
        facts = stream_parquet(
            spark, str(warehouse.facts.folder), FACT_SCHEMA, files_per_batch
        )
        job.run(facts, follow, refresh_seconds, as_long_as=warehouse.is_current)
        if warehouse.is_current():
            return job.result()
