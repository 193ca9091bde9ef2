"""Exact co-occurrence counts for frequent item pairs, with no limit on basket size.

The input is a DataFrame of ``(basket, item)`` lines, in which duplicates count once. A self-join
would be quadratic in the size of the largest basket, with all that work in one task. Instead:

* Baskets with at most ``MAX_SMALL_BASKET_SIZE`` lines are paired locally, which bounds the work per line.
* Large (*bulk*) baskets are never collected into one row. They go through a prefix filter (Chaudhuri,
  Ganti and Kaushik, ICDE 2006): a pair that occurs in ``n`` baskets is still generated at least once if
  each item's ``n - 1`` largest baskets are deferred. An outlier basket therefore generates no pairs.
  It is only probed for candidates that were found elsewhere and can still reach ``n``. The remaining
  lines of other large baskets are split into blocks and distributed across the cluster.

The size limit affects only the counting strategy, never the result.
"""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import (
    lookup_join,
    ensure_size_estimate,
    get_shuffle_partitions,
)
from tillhouse.operators.ranking import leading_rows
from tillhouse.storage.scratch import Materializer, materialize

MAX_SMALL_BASKET_SIZE = 256

MAX_DEFERRED_BASKETS = 64
"""Maximum number of deferred baskets per item. Deferring fewer weakens the filter but doesn't change the result."""

PAIR_COLUMNS = ["item1", "item2"]
"""The columns that identify a pair; ``item1`` is the smaller item."""

PAIRS_PER_TASK = 750_000
"""Spark sizes tasks by compressed bytes, a poor proxy for the number of pairs, so tasks are sized by pair count."""

_BATCHES_PER_TASK = 32
_PAIR_COUNT_EXPR = "sum(bigint(size(items)) * (size(items) - 1) DIV 2)"


class Baskets:
    """Splits lines into small baskets (one row each) and the distinct ``bulk_lines`` of any large baskets.

    A line with a null item only adds its basket to ``count``. ``keep`` materializes DataFrames that are reused.
    """

    def __init__(
        self,
        lines: DataFrame,
        limit: int = MAX_SMALL_BASKET_SIZE,
        keep: Materializer = materialize,
    ):
        # limit + 1 lines are enough to detect a large basket, so no more than that are shuffled or collected.
        baskets = keep(
            leading_rows(lines, ["basket"], ["item"], limit + 1)
            .groupBy("basket")
            .agg(
                F.expr("sort_array(collect_set(item)) AS items"),
                F.expr(f"count(*) > {limit} AS is_bulk"),
            )
        )
        stats_exprs = (
            "count(*)",
            "count_if(is_bulk)",
            f"{_PAIR_COUNT_EXPR} FILTER (WHERE NOT is_bulk)",
        )
        self.count, large_basket_count, pair_count = baskets.selectExpr(
            *stats_exprs
        ).first()
        self._keep = keep
        self._tasks = _estimate_task_count(lines.sparkSession, pair_count)
        self._small = baskets.filter("NOT is_bulk")
        self.bulk_lines = None
        if large_basket_count:
            large_baskets = ensure_size_estimate(
                baskets.filter("is_bulk").select("basket"), keep
            )
            self.bulk_lines = keep(
                lookup_join(
                    lines.filter("item IS NOT NULL"), large_baskets, "basket"
                ).distinct()
            )

    def item_counts(self) -> DataFrame:
        """Return ``(item, count)`` with the number of baskets containing each item."""
        items = self._small.selectExpr("explode(items) AS item")
        if self.bulk_lines is not None:
            items = items.union(self.bulk_lines.select("item"))
        return items.groupBy("item").count()

    def small_occurrences(self) -> DataFrame:
        """Return ``(basket, item1, item2)`` for the pairs in small baskets."""
        return _explode_basket_pairs(self._small)

    def occurrences(self, min_count: int) -> DataFrame:
        """Return ``(basket, item1, item2)`` rows. Only pairs in fewer than ``min_count`` baskets may be incomplete."""
        return self.counted_occurrences(min_count)[0]

    def counted_occurrences(self, min_count: int) -> tuple[DataFrame, DataFrame]:
        """Return the :meth:`occurrences` and their per-pair counts as ``(item1, item2, together)``."""
        small_pairs = self.small_occurrences()
        counts = _count_basket_pairs(self._small, self._tasks)
        if self.bulk_lines is None:
            return small_pairs, counts
        large_pairs = find_large_basket_pairs(
            self.bulk_lines, counts, min_count, self._keep, tasks=self._tasks
        )
        return small_pairs.unionByName(large_pairs), merge_pair_counts(
            counts, count_pairs(large_pairs), self._tasks
        )

    def frequent_pairs(self, min_count: int) -> DataFrame:
        """Return ``(item1, item2, together)`` for every pair that occurs in at least ``min_count`` baskets."""
        return self.counted_occurrences(min_count)[1].filter(
            f"together >= {min_count:d}"
        )


def count_pairs(occurrences: DataFrame) -> DataFrame:
    return occurrences.groupBy(*PAIR_COLUMNS).agg(F.expr("count(*) AS together"))


def merge_pair_counts(
    counts: DataFrame, other_counts: DataFrame, tasks: int | None = None
) -> DataFrame:
    return _summed(counts.unionByName(other_counts), tasks)


def count_low_cardinality_pairs(lines: DataFrame) -> DataFrame:
    """Return ``(item1, item2, together)``. Assumes at most ``MAX_SMALL_BASKET_SIZE`` distinct items, so no basket is large."""
    return count_pairs(_explode_basket_pairs(_collect_small_baskets(lines)))


def smallest_pairs(lines: DataFrame, count: int) -> DataFrame:
    """Return the first ``count`` co-occurring pairs in item order. Only each basket's smallest items need pairing."""
    smallest_items = leading_rows(lines.distinct(), ["basket"], ["item"], count + 1)
    return (
        _explode_basket_pairs(_collect_small_baskets(smallest_items))
        .select(*PAIR_COLUMNS)
        .distinct()
        .orderBy(*PAIR_COLUMNS)
        .limit(count)
    )


def find_frequent_itemsets(
    lines: DataFrame, min_count: int, limit: int = MAX_SMALL_BASKET_SIZE
) -> DataFrame:
    """Return ``(items, together)`` for every itemset of two or more items that occurs in at least ``min_count`` baskets.

    Itemsets grow by one item per level. A frequent itemset is the union of two frequent itemsets that
    differ only in their last item. Treating those itemsets as items, and each (basket, prefix) group as
    a basket, reduces every level to pair counting with the same handling of large baskets. Baskets only
    shrink from one level to the next.
    """
    results = []
    itemset_size = 2
    has_large_baskets = True
    original_basket = F.col("basket")
    itemset = F.array(*PAIR_COLUMNS)
    while True:
        if has_large_baskets:
            baskets = Baskets(lines, limit)
            (occurrences, counts), has_large_baskets = (
                baskets.counted_occurrences(min_count),
                baskets.bulk_lines is not None,
            )
        else:
            small_baskets = materialize(_collect_small_baskets(lines))
            tasks = _estimate_task_count(
                lines.sparkSession,
                small_baskets.selectExpr(_PAIR_COUNT_EXPR).first()[0],
            )
            occurrences = _explode_basket_pairs(small_baskets)
            counts = _count_basket_pairs(small_baskets, tasks)
        frequent = materialize(counts.filter(f"together >= {min_count:d}"))
        results.append(frequent.select(itemset.alias("items"), "together"))
        itemset_size += 1
        if frequent.count() < itemset_size:
            return reduce(DataFrame.unionByName, results)
        lines = lookup_join(
            occurrences, frequent.select(*PAIR_COLUMNS), PAIR_COLUMNS, "left_semi"
        ).select(
            F.struct(
                original_basket.alias("origin"), F.col("item1").alias("prefix")
            ).alias("basket"),
            itemset.alias("item"),
        )
        original_basket = F.col("basket.origin")
        itemset = F.array_union(*PAIR_COLUMNS)


def find_large_basket_pairs(
    lines: DataFrame,
    other_counts: DataFrame,
    min_count: int,
    keep: Materializer = materialize,
    block_size: int = MAX_SMALL_BASKET_SIZE,
    tasks: int | None = None,
) -> DataFrame:
    """Return ``(basket, item1, item2)`` for large baskets, complete for each pair that reaches ``min_count`` overall.

    Args:
        lines: the distinct lines of the large baskets.
        other_counts: ``(item1, item2, together)`` over all other baskets.
        tasks: number of tasks used to merge the counts; by default Spark decides.
    """
    basket_sizes = keep(lines.groupBy("basket").agg(F.expr("count(*) AS basket_size")))
    lines_with_size = lookup_join(lines, basket_sizes, "basket")
    num_deferred = min(min_count - 1, MAX_DEFERRED_BASKETS)
    deferred_lines = keep(
        leading_rows(
            lines_with_size, ["item"], [F.desc("basket_size"), "basket"], num_deferred
        ).select("basket", "item")
    )
    prefix_pairs = _generate_pairs_blockwise(
        lines_with_size.join(deferred_lines, ["basket", "item"], "left_anti"),
        keep,
        block_size,
    )

    # Both items rank baskets in the same order, so the shorter deferred list bounds a pair's missed occurrences.
    deferred_baskets = keep(
        deferred_lines.groupBy("item").agg(F.collect_list("basket"))
    )
    candidates = counts = keep(
        merge_pair_counts(other_counts, count_pairs(prefix_pairs), tasks)
    )
    for item_col in PAIR_COLUMNS:
        candidates = lookup_join(
            candidates,
            deferred_baskets.toDF(item_col, f"{item_col}_held"),
            item_col,
            keys_like=counts,
        )
    deferred_pairs = candidates.filter(
        f"together + least(size(item1_held), size(item2_held)) >= {min_count:d}"
    ).selectExpr(
        *PAIR_COLUMNS, "explode(array_union(item1_held, item2_held)) AS basket"
    )
    for item_col in PAIR_COLUMNS:
        basket_items = lines.selectExpr("basket", f"item AS {item_col}")
        deferred_pairs = lookup_join(
            keep(deferred_pairs), basket_items, ["basket", item_col], "left_semi"
        )
    return prefix_pairs.unionByName(deferred_pairs)


def _collect_small_baskets(lines: DataFrame) -> DataFrame:
    """Aggregate each multi-item basket into a sorted array. Only safe for baskets known to have few distinct items."""
    return (
        lines.groupBy("basket")
        .agg(F.expr("sort_array(collect_set(item)) AS items"))
        .filter("size(items) > 1")
    )


def _explode_basket_pairs(baskets: DataFrame) -> DataFrame:
    exploded = baskets.selectExpr(
        "basket", "items", "posexplode(items) AS (place, item1)"
    )
    return exploded.selectExpr(
        "basket", "item1", "explode(slice(items, place + 2, size(items))) AS item2"
    )


def _estimate_task_count(spark: SparkSession, pair_count: int | None) -> int | None:
    """Return the number of tasks to use for ``pair_count`` pairs, or ``None`` if they fit in one task."""
    min_tasks = ceil((pair_count or 0) / PAIRS_PER_TASK)
    return (
        max(min_tasks, spark.sparkContext.defaultParallelism) if min_tasks > 1 else None
    )


def _count_basket_pairs(baskets: DataFrame, tasks: int | None) -> DataFrame:
    """Count pairs, pre-aggregating by batch of baskets so that even a pair in every basket is shuffled once per batch."""
    if tasks is None:
        return count_pairs(_explode_basket_pairs(baskets))
    batches = baskets.selectExpr(
        f"pmod(xxhash64(basket), {_BATCHES_PER_TASK * tasks}) AS basket", "items"
    )
    pairs_by_batch = _explode_basket_pairs(
        batches.filter("size(items) > 1").repartition(tasks, "basket")
    ).groupBy("basket", *PAIR_COLUMNS)
    return _summed(
        pairs_by_batch.agg(F.expr("count(*) AS together")).drop("basket"), tasks
    )


def _summed(counts: DataFrame, tasks: int | None) -> DataFrame:
    partitioned = counts if tasks is None else counts.repartition(tasks, *PAIR_COLUMNS)
    return partitioned.groupBy(*PAIR_COLUMNS).agg(F.expr("sum(together) AS together"))


def _generate_pairs_blockwise(
    lines: DataFrame, keep: Materializer, block_size: int
) -> DataFrame:
    """Generate pairs by hashing each basket into blocks of about ``block_size`` items; each block pair is a small unit of work."""
    blocks = keep(
        lines.withColumn("blocks", F.expr(f"ceil(basket_size / {block_size})"))
        .groupBy("basket", "blocks", F.expr("pmod(xxhash64(item), blocks) AS block"))
        .agg(F.expr("sort_array(collect_list(item)) AS items"))
    )
    replicated_blocks = blocks.filter("block + 1 < blocks").selectExpr(
        "basket",
        "items AS visitors",
        "explode(sequence(block + 1, blocks - 1)) AS block",
    )
    # An explicit partition count stops Spark from coalescing these small partitions just before they are exploded.
    num_partitions = get_shuffle_partitions(lines.sparkSession)
    cross_block_pairs = (
        replicated_blocks.repartition(num_partitions, "basket", "block")
        .join(blocks, ["basket", "block"])
        .selectExpr("basket", "items", "explode(visitors) AS visitor")
        .selectExpr("basket", "visitor", "explode(items) AS item")
        .selectExpr(
            "basket",
            "least(item, visitor) AS item1",
            "greatest(item, visitor) AS item2",
        )
    )
    return _explode_basket_pairs(blocks).unionByName(cross_block_pairs)
