"""Shard rows along a Hilbert curve over several metadata columns, using only built-in functions.

A contiguous range of the curve preserves locality in every dimension. Each file therefore covers a narrow range of
each column, and a reader that filters on any of them can skip most files using min/max statistics.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import column_named, let, unique_column_name, with_fields
from tillhouse.llm.ordering import RangeBounds, with_exclusive_prefix_sums
from tillhouse.session import run_concurrently
from tillhouse.storage.scratch import materialize

MAX_DIMENSIONS = 6


def quantise(df: DataFrame, dimension: str, bits: int) -> Column:
    """Map each value of a column to a cell from 0 to ``2**bits - 1`` by its exact global rank, nulls first.

    Tied values use the midpoint of their ranks, so skewed and categorical columns span the whole axis.
    """
    value_counts = materialize(
        df.groupBy(
            F.struct(column_named(dimension).alias("value")).alias("key")
        ).count()
    )
    total = value_counts.agg(F.sum("count")).first()[0] or 1
    ranked = with_exclusive_prefix_sums(
        value_counts, ["key"], {"before": F.col("count")}
    )
    cell = F.expr(f"(2 * before + count) * {1 << bits - 1}L div {total}L")
    min_keys = ranked.groupBy(cell.alias("cell")).agg(F.min("key").alias("key"))
    lower_bounds = RangeBounds.of(min_keys.select(F.struct("key", "cell")))
    key = F.struct(column_named(dimension).alias("value"))
    insertion_point = lower_bounds.reached_by(
        F.struct(key.alias("key"), F.lit(1 << bits).cast("long").alias("cell"))
    )
    return F.coalesce(F.get(lower_bounds.values, insertion_point - 1)["cell"], F.lit(0))


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Compute a point's Hilbert index using Hamilton's algorithm (Compact Hilbert Indices, 2006).

    Starting at the most significant bit, transform the point's corner of the current cube to the curve's standard
    orientation, where corners follow the Gray code. This gives the next digit and the orientation of the sub-cube.
    """
    n_dims = len(coordinates)
    n_corners = 1 << n_dims
    gray_codes = [digit ^ digit >> 1 for digit in range(n_corners)]
    inverse_gray = F.lit([gray_codes.index(corner) for corner in range(n_corners)])
    # Each sub-cube has an entry corner and a rotation, set by the axis along which the Gray code exits it.
    even_digits = [(digit - 1) // 2 * 2 for digit in range(1, n_corners)]
    entry_corners = F.lit([0, *(gray_codes[even] for even in even_digits)])
    rotations = F.lit(
        [1, *(((even + 1) ^ (even + 2)).bit_length() for even in even_digits)]
    )

    def rotate_left(corner: Column, shift: Column) -> Column:
        shifted = F.call_function("shiftleft", corner, shift)
        return shifted.bitwiseOR(F.shiftright(shifted, n_dims)) % n_corners

    def encode_point(point: Column) -> Column:
        def encode_level(state: Column, level: Column) -> Column:
            corner = reduce(
                Column.bitwiseOR,
                (F.bit_get(point[axis], level) * (1 << axis) for axis in range(n_dims)),
            )
            digit = inverse_gray[
                rotate_left(corner.bitwiseXOR(state["entry"]), n_dims - state["turn"])
            ]
            return F.struct(
                (state["index"] * n_corners + digit).alias("index"),
                state["entry"]
                .bitwiseXOR(rotate_left(entry_corners[digit], state["turn"]))
                .alias("entry"),
                ((state["turn"] + rotations[digit]) % n_dims).alias("turn"),
            )

        initial_state = F.struct(
            F.lit(0).cast("long").alias("index"),
            F.lit(0).alias("entry"),
            F.lit(0).alias("turn"),
        )
        return F.aggregate(
            F.lit(list(reversed(range(bits)))), initial_state, encode_level
        )["index"]

    return let(F.array(*coordinates), encode_point)


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    weight_col: str | None = None,
    ties: Sequence[str] = ("doc_id",),
    bits: int = 8,
) -> DataFrame:
    """Add ``curve_index``, a zero-based ``shard`` and ``slot``, the zero-based row number within the shard.

    Rows are sorted by curve index, then by the tie-breaker columns ``ties``, and split into ``n_shards`` contiguous
    ranges whose row counts differ by at most one. If the integer column ``weight_col`` is given, each shard's total
    weight is instead within one row's weight of the mean. Boundaries can fall anywhere, so a hot key is spread over
    as many shards as it fills.

    No rows are dropped. Nulls map to the lowest cell of their dimension, null or negative weights count as 0, and
    duplicate rows get consecutive slots. With fewer rows than shards, some shards are empty.
    """
    if (
        n_shards < 1
        or not 1 <= len(dimensions) <= MAX_DIMENSIONS
        or not 1 <= bits <= min(16, 62 // len(dimensions))
    ):
        raise ValueError(
            f"need a shard, 1 to {MAX_DIMENSIONS} dimensions, and 1 to 16 bits for each but 62 in all"
        )
    coordinates = run_concurrently(
        df.sparkSession,
        *(lambda name=name: quantise(df, name, bits) for name in dimensions),
    )
    indexed = with_fields(
        df,
        F.struct(hilbert_index(coordinates, bits).alias("curve_index")),
        ["curve_index"],
    )
    sort_keys = ["curve_index", *map(column_named, ties)]
    prefix_sum_col = unique_column_name(df, "before")
    row_weight = (
        F.lit(1)
        if weight_col is None
        else F.greatest(column_named(weight_col), F.lit(0))
    )
    total = df.agg(F.sum(row_weight)).first()[0] or 1
    ranked = with_exclusive_prefix_sums(
        indexed, sort_keys, {prefix_sum_col: row_weight}
    )
    shard = F.expr(
        f"CAST(least(CAST({prefix_sum_col} AS decimal(20)) * {n_shards} div {total}L, {n_shards - 1}) AS int)"
    )
    sharded = ranked.withColumn("shard", shard)
    if weight_col is not None:
        return with_exclusive_prefix_sums(
            materialize(sharded.drop(prefix_sum_col)),
            sort_keys,
            {"slot": F.lit(1)},
            within=["shard"],
        )
    shard_offset = F.expr(
        f"(CAST(shard AS decimal(10)) * {total}L + {n_shards - 1}) div {n_shards}"
    )
    return sharded.withColumn("slot", F.col(prefix_sum_col) - shard_offset).drop(
        prefix_sum_col
    )


def shard_manifest(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return per-shard statistics for data skipping: the ``rows`` count and each dimension's ``min`` and ``max``."""

    def min_max(name: str) -> Column:
        return F.struct(
            F.min(column_named(name)).alias("min"),
            F.max(column_named(name)).alias("max"),
        ).alias(name)

    return sharded.groupBy("shard").agg(
        F.count("*").alias("rows"), *map(min_max, dimensions)
    )


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write Parquet partitioned by ``shard`` to a new path. Each file holds a sorted, contiguous range of the curve."""
    partitioned = sharded.repartition(
        "shard", F.expr(f"slot div {rows_per_file:d}")
    ).sortWithinPartitions("shard", "slot")
    partitioned.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)
