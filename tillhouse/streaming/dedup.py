"""Deduplicate a stream of order lines, keeping the first occurrence.

``dropDuplicates`` is unsuitable: it keeps an arbitrary row within a batch and shuffles every duplicate
of a hot key to one task. These operators use aggregations instead. They keep each key's earliest line,
pre-aggregate duplicates before the shuffle, and emit a line only in the batch in which it became the earliest.
Run them in update mode.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.plans.cleansing import fill_null_strings, read_feed
from tillhouse.schemas import FEED_SCHEMA, ORDER_LINE_KEY
from tillhouse.sources.replay import FeedReplay
from tillhouse.storage.folders import Folder
from tillhouse.storage.tables import AppendTable
from tillhouse.streaming.job import ROCKSDB_STATE_SETTINGS, TableJob

HORIZON_LINES = 10_000

DEDUPLICATED_LINES_SCHEMA = {**dict.fromkeys(ORDER_LINE_KEY, "string"), **FEED_SCHEMA}

_SLICE_BOUND_COLUMNS = ("first_arrival", "last_arrival")

_PERIODS_PER_BUCKET = 32
"""Duplicates are compared within buckets of this many periods, which spreads a hot key across tasks."""


def _get_first_seen_in_batch(
    lines: DataFrame, key_cols: Sequence[str], *group_cols: Column
) -> DataFrame:
    """Return the ``earliest`` line per key and group if it arrived in the current batch, identified by timestamp."""
    fields = ", ".join(
        name for name in lines.columns if name not in (*key_cols, "line_no", "clock")
    )
    return (
        lines.withColumn("batch", F.current_timestamp())
        .groupBy(*key_cols, *group_cols)
        .agg(
            F.expr(f"min(struct(batch, line_no, {fields})) AS earliest"),
            F.expr("max(batch) AS last_batch"),
        )
        .filter("earliest.batch = last_batch")
    )


def deduplicate_stream(lines: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Emit each key's first line once, however late its duplicates arrive. State grows with the number of keys."""
    return (
        _get_first_seen_in_batch(lines, key_cols)
        .select(*key_cols, "earliest.*")
        .drop("batch")
    )


def _get_first_batch_per_key(keys: DataFrame, known: DataFrame) -> DataFrame:
    batch_time = F.current_timestamp()
    all_keys = keys.withColumn("batch", batch_time).unionByName(
        known.withColumn("batch", F.timestamp_seconds(F.lit(0)))
    )
    return all_keys.groupBy(*keys.columns).agg(F.min("batch").alias("batch"))


def unseen_keys(keys: DataFrame, known: DataFrame) -> DataFrame:
    """Emit each key once, in its first batch, unless it has appeared in the ``known`` stream by then."""
    return (
        _get_first_batch_per_key(keys, known)
        .filter(F.col("batch") == F.current_timestamp())
        .drop("batch")
    )


def seen_keys(keys: DataFrame, known: DataFrame) -> DataFrame:
    """Emit each batch's keys from either stream, excluding its :func:`unseen_keys`. Both maintain the same state."""
    return (
        _get_first_batch_per_key(keys, known)
        .filter(F.col("batch") != F.current_timestamp())
        .drop("batch")
    )


def deduplicate_within_horizon(
    lines: DataFrame, key_cols: Sequence[str], horizon: int
) -> DataFrame:
    """Drop lines whose key was seen recently. State is bounded by the horizon, not by the stream's length.

    Event time is ``arrival_no``, which must number the lines consecutively from 1 in arrival order. Dates can be late
    or unparseable, and line numbers can have gaps or reset; ``arrival_no`` increases monotonically, so the watermark
    evicts old state and no line is ever late. The stream is split into periods of ``horizon`` lines. A line is dropped
    if its key occurred earlier in the same or the previous period: always within ``horizon`` lines, never beyond twice
    that, regardless of batch boundaries. State is evicted in steps of 1,000 lines, however small the horizon.
    """
    slide_duration = f"{horizon} microseconds"
    window_duration = f"{2 * horizon} microseconds"
    watermarked = lines.withColumn(
        "clock", F.timestamp_micros("arrival_no")
    ).withWatermark("clock", "0 seconds")
    first_seen = _get_first_seen_in_batch(
        watermarked, key_cols, F.window("clock", window_duration, slide_duration)
    )
    in_later_period = f"earliest.arrival_no >= unix_micros(window.end) - {horizon}"
    return (
        first_seen.filter(in_later_period).select(*key_cols, "earliest.*").drop("batch")
    )


def _with_boundary_confirmations(
    lines: DataFrame, key_cols: Sequence[str], horizon: int
) -> DataFrame:
    """Return all lines plus a ``confirmed`` row for each boundary line that :func:`deduplicate_within_horizon` keeps.

    Lines must arrive in whole slices. Only a slice's first two periods (``opening``) depend on earlier slices, and only
    its last two affect later ones. No other lines enter the state, so its size is also independent of batch size.
    """
    period = f"arrival_no DIV {horizon:d}"
    is_opening = F.expr(f"({period} > first_arrival DIV {horizon:d} + 1) IS NOT TRUE")
    is_closing = F.expr(f"{period} >= last_arrival DIV {horizon:d} - 1")
    first_seen = deduplicate_within_horizon(
        lines.filter(is_opening | is_closing).drop(*_SLICE_BOUND_COLUMNS),
        key_cols,
        horizon,
    )
    flagged = lines.withColumns(
        {"opening": is_opening, "confirmed": F.lit(False)}
    ).drop(*_SLICE_BOUND_COLUMNS)
    return flagged.unionByName(
        first_seen.selectExpr(*key_cols, "arrival_no", "true AS confirmed"),
        allowMissingColumns=True,
    )


def _deduplicate_batch_within_horizon(
    batch_df: DataFrame, key_cols: Sequence[str], horizon: int
) -> DataFrame:
    """Deduplicate a :func:`_with_boundary_confirmations` batch, using each key's previous line after ``opening``."""
    bucket = f"period DIV {_PERIODS_PER_BUCKET}"
    next_period_bucket = f"(period + 1) DIV {_PERIODS_PER_BUCKET}"
    with_period = batch_df.withColumn("period", F.expr(f"arrival_no DIV {horizon:d}"))
    bucketed = with_period.withColumn(
        "stretch", F.expr(f"explode(sequence({bucket}, {next_period_bucket}))")
    )
    key_window = Window.partitionBy(*key_cols, "stretch").orderBy(
        "arrival_no", "confirmed"
    )
    is_duplicate = F.coalesce(
        F.lag("period").over(key_window) >= F.col("period") - 1, F.lit(False)
    )
    should_keep = F.when(
        F.col("opening"), F.lead("confirmed").over(key_window)
    ).otherwise(~is_duplicate)
    return bucketed.withColumn("kept", should_keep).filter(
        f"kept AND NOT confirmed AND stretch = {bucket}"
    )


class FeedDeduplicator(TableJob):
    """Writes the deduplicated feed. If ``horizon`` is set, state older than that many lines expires."""

    output_mode = "update"
    settings = ROCKSDB_STATE_SETTINGS

    def __init__(
        self,
        spark: SparkSession,
        folder: str | Folder | None = None,
        horizon: int | None = None,
    ):
        super().__init__(spark, folder)
        self.table = AppendTable(self.folder / "kept_lines", DEDUPLICATED_LINES_SCHEMA)
        self._horizon, self._in_slices = horizon, False

    def transform(self, stream: DataFrame) -> DataFrame:
        if self._horizon is None:
            return deduplicate_stream(fill_null_strings(stream), ORDER_LINE_KEY)
        self._in_slices = set(_SLICE_BOUND_COLUMNS) <= set(stream.columns)
        if self._in_slices:
            return _with_boundary_confirmations(
                fill_null_strings(stream), ORDER_LINE_KEY, self._horizon
            )
        return deduplicate_within_horizon(
            fill_null_strings(stream), ORDER_LINE_KEY, self._horizon
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.append(
            (
                _deduplicate_batch_within_horizon(
                    batch_df, ORDER_LINE_KEY, self._horizon
                )
                if self._in_slices
                else batch_df
            ),
            batch_id,
        )


def stream_dedup(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_lines: int | None = None,
) -> DataFrame:
    """Deduplicate the stream by order and product, keeping the first line. State never expires."""
    job = FeedDeduplicator(spark, output)
    job.replay(read_feed(spark, data_dir), batch_lines)
    return job.result()


def stream_dedup_bounded_state(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_lines: int | None = None,
    horizon: int = HORIZON_LINES,
) -> DataFrame:
    """Drop duplicates within ``horizon`` lines, evicting older keys so an unbounded stream's state fits in memory.

    A duplicate more than twice the horizon after the previous line for its order and product is kept as a new line.
    """
    job = FeedDeduplicator(spark, output, horizon)
    job.consume(
        FeedReplay(
            read_feed(spark, data_dir),
            job.inbox_folder,
            batch_lines,
            count_arrivals=True,
        )
    )
    return job.result()
