"""Replay a stored feed as a stream in ``line_no`` order, even if its files are unordered.

Unprocessed rows are range-partitioned into consecutive slices without a sort, and the slices are committed to the
inbox one at a time.
"""

from __future__ import annotations

from collections.abc import Generator, Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import RangeBuckets, add_row_numbers
from tillhouse.session import UNSORTED_WRITE_SETTINGS, session_defaults
from tillhouse.sources.inbox import SOURCE_FILE, Inbox
from tillhouse.storage.folders import Folder
from tillhouse.storage.scratch import TEMP_WRITE_OPTIONS, Scratch, materialize

LINES_PER_CORE = 2_000_000

_INITIAL_SLICE_COUNT = 4
"""Slices are staged in groups that double in size, so the first batch doesn't wait for a copy of the whole backlog."""

_MIN_LINES_PER_FILE = 25_000
_ACCURACY_PER_SLICE = 200
_ARRIVAL_SCHEMA = dict.fromkeys(
    ("arrival_no", "first_arrival", "last_arrival"), "bigint"
)


class FeedReplay(Inbox):
    """Replays a file-based feed, resuming each source file after its high-water mark.

    Args:
        batch_lines: Maximum rows per slice. The default scales with the number of cores.
        min_batches: Minimum number of slices, so results appear before the whole backlog is processed.
        count_arrivals: Whether to add ``arrival_no``, a gapless 1-based sequence across all runs. Requires a sort.
            ``first_arrival`` and ``last_arrival`` hold its minimum and maximum within the row's slice.
    """

    def __init__(
        self,
        feed_df: DataFrame,
        folder: Folder,
        batch_lines: int | None = None,
        min_batches: int = 2,
        count_arrivals: bool = False,
    ):
        if batch_lines is not None and batch_lines < 1:
            raise ValueError("batch_lines must be at least 1")
        super().__init__(folder, _ARRIVAL_SCHEMA if count_arrivals else {})
        self._feed = feed_df.selectExpr("*", SOURCE_FILE)
        self._cores = folder.spark.sparkContext.defaultParallelism
        self._batch_lines = batch_lines or LINES_PER_CORE * self._cores
        self._min_batches = min_batches

    def deliveries(self) -> Generator[None]:
        backlog_df = self._backlog()
        row_count, first_line = backlog_df.selectExpr(
            "count(*)", "min(line_no)"
        ).first()
        if row_count == 0:
            return
        # Both slice bounds are approximate, so target slightly fewer rows than the limit.
        required_slices = ceil(
            row_count / max(int(self._batch_lines * (1 - 4 / _ACCURACY_PER_SLICE)), 1)
        )
        upper_bounds = _compute_upper_bounds(
            backlog_df, max(required_slices, self._min_batches)
        )
        rows_per_file = max(
            ceil(row_count / len(upper_bounds) / self._cores), _MIN_LINES_PER_FILE
        )
        group_size = _INITIAL_SLICE_COUNT
        while upper_bounds:
            group_bounds = upper_bounds[:group_size]
            upper_bounds = upper_bounds[group_size:]
            in_group = F.col("line_no").between(first_line, group_bounds[-1])
            yield from self._deliver_wave(
                backlog_df.filter(in_group), group_bounds, rows_per_file
            )
            first_line = group_bounds[-1] + 1
            group_size = 2 * group_size

    def _deliver_wave(
        self, df: DataFrame, upper_bounds: Sequence[int], rows_per_file: int
    ) -> Generator[None]:
        sliced_df = df.withColumn(
            "slice_no", RangeBuckets("line_no", upper_bounds[:-1]).number()
        )
        staging_folder = self._stage()
        try:
            with Scratch(df.sparkSession) as scratch, session_defaults(
                df.sparkSession, UNSORTED_WRITE_SETTINGS
            ):
                if "arrival_no" in self._columns:
                    sliced_df = add_row_numbers(
                        sliced_df,
                        ["line_no"],
                        "arrival_no",
                        self._lines_taken(),
                        scratch.keep,
                    )
                    aggs = F.expr("min(arrival_no) AS first_arrival"), F.expr(
                        "max(arrival_no) AS last_arrival"
                    )
                    sliced_df = lookup_join(
                        sliced_df,
                        scratch.keep(sliced_df.groupBy("slice_no").agg(*aggs)),
                        "slice_no",
                    )
                elif len(upper_bounds) > _INITIAL_SLICE_COUNT:
                    # Without a rebalance, every task could write a small file to every slice.
                    sliced_df = sliced_df.hint("rebalance", "slice_no")
                writer = sliced_df.write.options(
                    maxRecordsPerFile=rows_per_file, **TEMP_WRITE_OPTIONS
                )
                writer.parquet(str(staging_folder), "append", "slice_no")
            for slice_no in staging_folder.numbered("slice_no="):
                self._deliver(staging_folder / f"slice_no={slice_no}")
                yield
        finally:
            staging_folder.remove()

    def _backlog(self) -> DataFrame:
        if not self._lines.commits():
            return self._feed
        high_water_marks_df = materialize(self._taken().drop("lines"))
        joined_df = lookup_join(self._feed, high_water_marks_df, "source_file", "left")
        return joined_df.filter("(line_no <= last_line) IS NOT TRUE").drop("last_line")


def _compute_upper_bounds(df: DataFrame, num_slices: int) -> list[int]:
    """Return each slice's maximum ``line_no``, using quantiles because line numbers may have arbitrary gaps."""
    probabilities = ", ".join(
        f"{(index + 1) / num_slices}D" for index in range(num_slices)
    )
    quantiles_expr = f"approx_percentile(line_no, array({probabilities}), {_ACCURACY_PER_SLICE * num_slices})"
    return sorted(set(df.selectExpr(quantiles_expr).first()[0]))
