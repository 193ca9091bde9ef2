"""Running totals in a global order, from built-in functions and without a window over a whole table or group."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.frames import let, unique_column_name
from tillhouse.operators.joins import lookup_join, get_shuffle_partitions
from tillhouse.storage.scratch import materialize

_SAMPLES_PER_RANGE = 20
_RANGES_PER_PARTITION = 4


class RangeBounds(NamedTuple):
    """A few distinct values, ascending, as an array that is part of the plan."""

    values: Column
    count: int

    @classmethod
    def of(cls, few: DataFrame) -> RangeBounds:
        """Collect the only column of a frame whose size the caller has bounded."""
        listed = few.toDF("value").agg(
            F.sort_array(F.collect_set("value")).alias("values")
        )
        text, count = listed.select(F.to_json("values"), F.size("values")).first()
        return cls(F.from_json(F.lit(text), listed.schema["values"].dataType), count)

    def reached_by(self, value: Column) -> Column:
        """How many of the bounds are at or below the value, by binary search; 0 for null."""

        def search(sought: Column) -> Column:
            def halve(found: Column, step: Column) -> Column:
                return F.when(
                    F.get(self.values, found + step - 1) <= sought, found + step
                ).otherwise(found)

            steps = [1 << bit for bit in range(self.count.bit_length(), -1, -1)]
            return F.aggregate(F.lit(steps), F.lit(0), halve)

        return let(value, search)


def sample_range_bounds(rows: DataFrame, key: Column) -> RangeBounds:
    """Keys, from a sample of fixed size, that cut the rows into a few even ranges per shuffle partition."""
    wanted = (
        _SAMPLES_PER_RANGE
        * _RANGES_PER_PARTITION
        * get_shuffle_partitions(rows.sparkSession)
    )
    sample = rows.select(key.alias("key")).sample(
        min(wanted / max(rows.count(), 1), 1.0), seed=0
    )
    keys = sample.agg(F.sort_array(F.collect_list("key")).alias("keys"))
    return RangeBounds.of(
        keys.select(
            F.explode(
                F.filter("keys", lambda _, index: (index + 1) % _SAMPLES_PER_RANGE == 0)
            )
        )
    )


def with_exclusive_prefix_sums(
    rows: DataFrame,
    order: Sequence[Column | str],
    amounts: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add, for each of the named ``amounts``, its sum over the earlier rows that agree in the ``within`` columns.

    Rows are cut into ranges of the order, so a group that holds most of them is summed by many tasks. Each range
    then starts from the totals of those before it. The ranges only lay out the work: with exact amounts, the result
    is the same for any partitioning and after any retry. Nulls sort first and form a group; rows that tie in the
    order follow each other arbitrarily. The rows are shuffled once, but their keys are read three more times.
    """
    place = unique_column_name(rows, "place")
    start = unique_column_name(rows, "start")
    parts = [
        F.col(part) if isinstance(part, str) else part for part in (*within, *order)
    ]
    key = F.struct(*(part.alias(f"part_{index}") for index, part in enumerate(parts)))
    group = F.struct(F.lit(0).alias("all"), *within)
    own_range = sample_range_bounds(rows, key).reached_by(key)
    placed = rows.withColumn(
        place, F.struct(group.alias("group"), own_range.alias("range"))
    )

    def sum_before(amount: Column, among: Column, by: Column) -> Column:
        earlier = (
            Window.partitionBy(among)
            .orderBy(by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum(amount).over(earlier), F.lit(0))

    totals = placed.groupBy(place).agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    carried = (
        sum_before(F.col(name), F.col(place)["group"], F.col(place)["range"]).alias(
            name
        )
        for name in amounts
    )
    starts = materialize(totals.select(place, F.struct(*carried).alias(start)))
    sums = {
        name: F.col(start)[name] + sum_before(amount, F.col(place), key)
        for name, amount in amounts.items()
    }
    return lookup_join(placed, starts, place).withColumns(sums).drop(place, start)
