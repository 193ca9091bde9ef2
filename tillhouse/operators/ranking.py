"""Per-group row selection and global row numbering, without moving a whole group or table into one task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.session import ROWS_PER_TASK
from tillhouse.storage.scratch import Materializer, checkpoint

_ROW_BITS = 33
"""``monotonically_increasing_id`` stores the row index in these low bits and the partition ID in the upper bits."""

_MIN_ROWS_PER_RANGE = 25_000
_SAMPLES_PER_RANGE = 1_000


@dataclass(frozen=True)
class RangeBuckets:
    """Range buckets over an integer column. ``cuts`` are ascending inclusive upper bounds; the last bucket is unbounded."""

    column: str
    cuts: Sequence[int]

    @classmethod
    def of(cls, rows: DataFrame, column: str) -> RangeBuckets:
        """Estimate boundaries from a sample so that each bucket holds about one task's worth of rows."""
        row_count = rows.count()
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        num_buckets = max(
            ceil(row_count / ROWS_PER_TASK),
            min(parallelism, row_count // _MIN_ROWS_PER_RANGE),
        )
        if num_buckets < 2:
            return cls(column, [])
        sample = rows.select(column).sample(
            min(num_buckets * _SAMPLES_PER_RANGE / row_count, 1.0), seed=0
        )
        quantiles = ", ".join(f"{i / num_buckets}D" for i in range(1, num_buckets))
        (cuts,) = sample.selectExpr(
            f"approx_percentile({column}, array({quantiles}), {100 * num_buckets})"
        ).first()
        return cls(column, sorted(set(cuts or ())))

    def number(self) -> Column:
        """Return each row's zero-based bucket index, found by binary search."""

        def build_search_expr(low: int, high: int) -> str:
            if low == high:
                return str(low)
            mid = (low + high) // 2
            return f"IF({self.column} <= {self.cuts[mid]}, {build_search_expr(low, mid)}, {build_search_expr(mid + 1, high)})"

        return F.expr(build_search_expr(0, len(self.cuts)))

    def sort(self, rows: DataFrame) -> DataFrame:
        """Sort globally using these buckets, avoiding the extra pass that ``orderBy`` makes to sample range boundaries."""
        partitioned = (
            rows.repartitionById(len(self.cuts) + 1, self.number())
            if self.cuts
            else rows.repartition(1)
        )
        return partitioned.sortWithinPartitions(self.column)


def first_per_key(
    rows: DataFrame, key: Sequence[str], copies: str | None = None
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the lowest ``line_no``. ``copies`` names an optional row count column.

    This is an aggregation, so each task reduces its duplicates to one row per key before the shuffle.
    """
    value_types = {
        name: dtype for name, dtype in rows.dtypes if name not in (*key, "line_no")
    }
    count_aggs = [F.count("*").alias(copies)] if copies else []
    if "string" not in value_types.values():
        value_aggs = (
            F.expr(f"min_by({name}, line_no) AS {name}") for name in value_types
        )
        return rows.groupBy(*key).agg(
            F.expr("min(line_no) AS line_no"), *value_aggs, *count_aggs
        )
    # String columns rule out hash aggregation, and sort aggregation is faster with one buffer than with one per column.
    first_row = F.expr(
        f"min_by(struct(line_no, {', '.join(value_types)}), line_no) AS first"
    )
    return (
        rows.groupBy(*key)
        .agg(first_row, *count_aggs)
        .select(*key, "first.*", *([copies] if copies else []))
    )


def filter_top_ranked(
    rows: DataFrame,
    group: Sequence[str],
    value_col: str,
    top: int,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the ``top`` rows of each group by descending ``value_col``, including all ties at the cutoff.

    Spark applies the limit in each task first, so only a group's candidate rows are shuffled.
    """
    rank = F.rank().over(Window.partitionBy(*group).orderBy(F.desc(value_col)))
    ranked = rows.withColumn("_rank", rank).filter(f"_rank <= {top:d}")
    return (
        ranked.withColumnRenamed("_rank", rank_col)
        if rank_col
        else ranked.drop("_rank")
    )


def leading_rows(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return each group's first ``count`` rows with a 1-based ``position``. The limit also applies before the shuffle."""
    position = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn("position", position).filter(f"position <= {count:d}")


def add_row_numbers(
    rows: DataFrame,
    order: Sequence[Column | str],
    output_col: str,
    after: int = 0,
    keep: Materializer = checkpoint,
) -> DataFrame:
    """Add consecutive row numbers in the given order, starting at ``after + 1``.

    Rows are range-partitioned, numbered within each partition, and offset by the sizes of the preceding
    partitions. Only one count per partition is collected. ``keep`` materializes the sorted rows so that
    the numbering is stable across task retries.
    """
    return add_row_numbers_presorted(rows.orderBy(*order), output_col, after, keep)


def add_row_numbers_presorted(
    rows: DataFrame, output_col: str, after: int = 0, keep: Materializer = checkpoint
) -> DataFrame:
    """Like :func:`add_row_numbers`, for rows that are already range-partitioned and sorted."""
    rows_with_id = keep(rows.withColumn("_id", F.monotonically_increasing_id()))
    partition_id_expr = f"CAST(shiftright(_id, {_ROW_BITS}) AS int)"
    partition_sizes = dict(
        rows_with_id.groupBy(F.expr(partition_id_expr)).count().collect()
    )
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=after + 1,
    )
    offset_expr = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id_expr}]"
    )
    return rows_with_id.withColumn(
        output_col, F.expr(f"{offset_expr} + (_id & {2**_ROW_BITS - 1})")
    ).drop("_id")


def get_lower_half_max(
    rows: DataFrame, column: str, keep: Materializer = checkpoint
) -> int | None:
    """Return the maximum of the lowest ``n // 2`` of the ``n`` values. Only the bucket that contains it is sorted."""
    bucketed = rows.select(
        column, RangeBuckets.of(rows, column).number().alias("_range")
    )
    bucket_sizes = sorted(bucketed.groupBy("_range").count().collect())
    target_rank = sum(size for _, size in bucket_sizes) // 2
    for bucket_id, size in bucket_sizes:
        if 0 < target_rank <= size:
            target_bucket = bucketed.filter(F.col("_range") == bucket_id).select(column)
            numbered = add_row_numbers(target_bucket, [column], "_place", keep=keep)
            return numbered.filter(F.col("_place") == target_rank).first()[column]
        target_rank -= size
    return None
