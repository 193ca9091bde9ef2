"""Mix sources to target weights by systematic sampling, with built-in functions only.

Within a source, the documents' expected copies are laid end to end and shifted by one random offset. A document is
taken once for each whole number that its stretch crosses. Every document thus gets its expectation rounded up or down,
and since they are laid out by size, the words taken miss the source's target by less than its longest document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import unique_column_name
from tillhouse.llm.ordering import with_exclusive_prefix_sums
from tillhouse.operators.joins import lookup_join
from tillhouse.storage.scratch import materialize

_COPY_SCALE = 2**40
"""Expected copies are summed in whole fractions of this, so no order of addition can move one across a boundary."""


def word_count(text: Column | str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def assign_round_robin_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """``(source, weight)`` with the weights of ``cycle`` dealt out in turn to the sources by code point, null last."""
    sources = materialize(docs.select("source").distinct())
    ranked = with_exclusive_prefix_sums(
        sources, [F.isnull("source"), "source"], {"rank": F.lit(1)}
    )
    return ranked.select(
        "source", F.lit(list(cycle))[F.col("rank") % len(cycle)].alias("weight")
    )


def source_targets(
    docs: DataFrame, weights: DataFrame, budget: float, max_repeats: float
) -> DataFrame:
    """``(source, source_size, target)``: ``budget`` times the total ``size``, shared out by ``weights``.

    No target exceeds ``max_repeats`` times its source's size; the excess is shared by weight among the others until
    none does. If all are full, the rest of the budget stays unspent. Null is a source like any other. A source without
    a positive weight gets nothing, and repeated weights add up.
    """
    sizes = docs.selectExpr("source", "greatest(size, 0L) AS size")
    both = sizes.unionByName(
        weights.select("source", "weight"), allowMissingColumns=True
    )
    sums = F.sum("size").alias("source_size"), F.greatest(
        F.sum("weight").cast("double"), F.lit(0.0)
    ).alias("weight")
    sources = materialize(
        both.groupBy("source").agg(*sums).filter("source_size IS NOT NULL")
    )
    cap = F.col("source_size") * float(max_repeats)

    per_weight = 0.0
    while True:
        full = (F.col("weight") > 0) & (F.col("weight") * per_weight >= cap)
        spare = F.sum("source_size") * float(budget) - F.sum(
            F.when(full, cap).otherwise(0)
        )
        raised = sources.agg(
            F.try_divide(spare, F.sum(F.when(~full, F.col("weight"))))
        ).first()[0]
        if raised is None or raised <= per_weight:
            return sources.select(
                "source",
                "source_size",
                F.least(F.col("weight") * per_weight, cap).alias("target"),
            )
        per_weight = raised


def plan_mix(docs: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``source_size``, ``target``, ``copies`` and ``taken`` (copies times size) to rows with a ``size``.

    ``targets`` comes from :func:`source_targets`. The result depends on the rows and the seed alone. A null size
    counts as 0, and a source of size 0 gets no copies. Repeated rows are sampled separately. The sizes are read
    several times, so store them first if they are costly to compute.
    """
    origin = unique_column_name(docs, "origin")
    before = unique_column_name(docs, "before")
    goals = targets.select(F.struct("source").alias(origin), "source_size", "target")
    aimed = lookup_join(
        docs.drop("source_size", "target").withColumn(origin, F.struct("source")),
        goals,
        origin,
        "left",
    )
    expected = F.coalesce(
        F.try_divide("target", "source_size") * _COPY_SCALE, F.lit(0)
    ).cast("decimal(20)")
    laid_out = with_exclusive_prefix_sums(
        aimed.drop(origin), ["size", "doc_id"], {before: expected}, within=["source"]
    )
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(_COPY_SCALE))
    copies = F.call_function(
        "div", (F.col(before) + offset) % _COPY_SCALE + expected, F.lit(_COPY_SCALE)
    )
    return laid_out.withColumns(
        {"copies": copies, "taken": copies * F.greatest("size", F.lit(0))}
    ).drop(before)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float,
    max_repeats: float,
    seed: int = 0,
) -> DataFrame:
    """The mixed corpus: each row, unchanged, as often as :func:`plan_mix` takes it, with sizes in words.

    Only the sizes are laid out in order. If the texts were, the longest of the corpus would lie side by side, and a
    reader's batch of them would grow with the corpus.
    """
    rows = docs.select(
        "doc_id", "source", word_count("text").alias("size"), F.struct("*").alias("row")
    )
    stored = materialize(rows.withColumn("row_no", F.monotonically_increasing_id()))
    sized = stored.drop("row")
    planned = plan_mix(
        sized, source_targets(sized, weights, budget, max_repeats), seed
    ).select("row_no", "copies")
    taken = stored.join(planned.hint("shuffle_hash"), "row_no")
    return taken.select(F.inline(F.array_repeat("row", F.col("copies").cast("int"))))
