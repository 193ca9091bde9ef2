"""Find near duplicates with an exact prefix-tree join on the Jaccard similarity of word shingles.

Documents with the same size and tokens (see :mod:`shingles`) share a token set, keyed by the ``shape`` hash. They match
the same documents, so sets are deduplicated before the join, which collapses exact duplicates and many near duplicates.
Two similar sets share one of their rarest tokens and are compared in the cluster that owns the first such token. Large
clusters are split into slices, and each pair of slices is joined as a separate tile. A tile emits link counts and a
spanning forest rather than the matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import dropping_shuffle_files, unique_column_name
from tillhouse.llm.packets import BLOCK_BYTES
from tillhouse.llm.prefix_tree import PrefixTree, WeightedSet, meets_jaccard_threshold
from tillhouse.llm.shingles import build_ordered_token_sets
from tillhouse.operators.graph import connected_components
from tillhouse.operators.joins import lookup_join, get_shuffle_partitions
from tillhouse.storage.scratch import materialize

MAX_SETS_PER_SLICE = 512
MAX_TOKENS_PER_SLICE = 1 << 20
"""Approximate limits on the number of sets and total tokens on one side of a tile."""


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def _prefix_tokens(threshold: Fraction) -> Column:
    """Return the tokens for prefix filtering. A set that shares none of them cannot reach the threshold."""

    def extend_prefix(acc: Column, weight: Column) -> Column:
        in_prefix = (
            acc["left"] * threshold.denominator >= F.col("size") * threshold.numerator
        )
        return F.struct(
            (acc["left"] - weight).alias("left"),
            (acc["count"] + in_prefix.cast("int")).alias("count"),
        )

    initial_state = F.struct(F.col("shared").alias("left"), F.lit(0).alias("count"))
    return F.slice(
        "tokens", 1, F.aggregate("weights", initial_state, extend_prefix)["count"]
    )


def _cluster_entries(distinct_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``(leader, shape, owned, length)``: each set's clusters and which of its prefix tokens each one owns.

    A token is assigned to the smallest ``shape`` whose prefix contains it. Near duplicates have nearly identical
    prefixes, so each is replicated to a few clusters instead of once per token.
    """
    prefixes = distinct_sets.select(
        "shape",
        F.size("tokens").alias("length"),
        F.explode(_prefix_tokens(threshold)).alias("token"),
    )
    token_owners = prefixes.groupBy("token").agg(
        F.min("shape").alias("leader"), F.count("*").alias("shapes")
    )
    assignments = lookup_join(
        prefixes, materialize(token_owners.filter("shapes > 1").drop("shapes")), "token"
    )
    return materialize(
        assignments.groupBy("leader", "shape", "length").agg(
            F.collect_list("token").alias("owned")
        )
    )


def _build_tiles(
    distinct_sets: DataFrame, threshold: Fraction, slice_sets: int
) -> DataFrame:
    """Return one row per tile. ``sides`` holds one cluster slice to self-join, or two to join with each other."""
    entries = _cluster_entries(distinct_sets, threshold)
    n_slices = F.ceil(
        F.greatest(F.count("*") / slice_sets, F.sum("length") / MAX_TOKENS_PER_SLICE)
    )
    clusters = materialize(entries.groupBy("leader").agg(n_slices.alias("slices")))
    slices = (
        lookup_join(entries, clusters, "leader")
        .join(distinct_sets, "shape")
        .groupBy("leader", "slices", F.pmod("shape", "slices").alias("slice"))
        .agg(
            F.collect_list(
                F.struct("shape", "members", "size", "tokens", "weights", "owned")
            ).alias("side")
        )
    )
    slice_pairs = slices.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    )
    tile_sides = slice_pairs.select(
        "leader", F.array_sort(F.array("slice", "partner")).alias("tile"), "side"
    )
    # Tiles are CPU-bound, so set the partition count explicitly to stop AQE from coalescing by size.
    tile_sides = tile_sides.repartition(
        get_shuffle_partitions(distinct_sets.sparkSession), "leader", "tile"
    )
    tiles = tile_sides.groupBy("leader", "tile").agg(
        F.collect_list("side").alias("sides")
    )
    return tiles.filter("tile[0] = tile[1] OR size(sides) = 2").select("sides")


def _join_tile(
    sides: pa.ListArray, threshold: Fraction
) -> Iterator[tuple[int, int, int]]:
    """Return the set ID, tile-local component root and linked document count for each set with a match."""
    entries = sides.flatten()
    set_ids, doc_counts, sizes = (
        entries.field(name).to_numpy() for name in ("shape", "members", "size")
    )
    sets = [
        WeightedSet(size, tokens.values.to_numpy(), weights.values.to_numpy())
        for size, tokens, weights in zip(
            sizes, entries.field("tokens"), entries.field("weights"), strict=True
        )
    ]
    probe_offset = len(sets) - len(sides[-1])
    owned_tokens = set(entries.field("owned").flatten().unique().to_pylist())
    roots = set_ids.copy()
    link_counts = np.zeros(len(sets), np.int64)
    for build_index, probe_indices in PrefixTree(sets[: len(sides[0])]).matches(
        sets[probe_offset:], threshold, owned_tokens
    ):
        matches = (
            probe_indices[probe_indices + probe_offset > build_index] + probe_offset
        )
        link_counts[build_index] += doc_counts[matches].sum()
        link_counts[matches] += doc_counts[build_index]
        for root in set(roots[matches[roots[matches] != roots[build_index]]].tolist()):
            roots[roots == root] = roots[build_index]
    return zip(
        *(column[link_counts > 0].tolist() for column in (set_ids, roots, link_counts)),
        strict=True,
    )


def _find_linked_sets(
    distinct_sets: DataFrame, threshold: Fraction, slice_sets: int
) -> DataFrame:
    """Return ``(shape, n_links, first)`` for sets with linked documents; ``first`` is the component's first row."""

    def join_tiles(batches):
        for batch in batches:
            rows = [
                row
                for sides in batch["sides"]
                for row in _join_tile(sides.values, threshold)
            ]
            yield pa.record_batch(
                list(np.array(rows, np.int64).reshape(-1, 3).T),
                ["node", "other", "links"],
            )

    forest = materialize(
        _build_tiles(distinct_sets, threshold, slice_sets).mapInArrow(
            join_tiles, "node long, other long, links long"
        )
    )
    members_match = meets_jaccard_threshold(
        F.col("shared"), F.col("size"), F.col("size"), threshold
    )
    intra_set_links = F.when(members_match, F.col("members") - 1).alias("links")
    all_links = distinct_sets.select(
        F.expr("shape AS node"), intra_set_links, "first"
    ).unionByName(forest, allowMissingColumns=True)
    link_counts = all_links.groupBy("node").agg(
        F.sum("links").alias("n_links"), F.min("first").alias("first")
    )
    nodes = materialize(
        connected_components(materialize(link_counts.filter("n_links > 0")), forest)
    )
    representatives = nodes.groupBy("component").agg(F.min("first").alias("first"))
    return materialize(
        lookup_join(nodes.drop("first"), representatives, "component").selectExpr(
            "node AS shape", "n_links", "first"
        )
    )


def _find_components(
    docs: DataFrame, width: int, threshold: float, slice_sets: int, block_bytes: int
) -> DataFrame:
    """Return each row's ``doc_id``, ``row_key``, ``n_shingles``, ``n_links`` and the ``first`` row of its component."""
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need at least one word, and the threshold must lie above 0 and at most at 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    sets = build_ordered_token_sets(
        docs.select("doc_id", _row_key().alias("row_key"), "text"), width, block_bytes
    )
    sets = sets.withColumn(
        "shared", F.expr("aggregate(weights, 0L, (total, weight) -> total + weight)")
    )
    is_candidate = (F.col("size") > 0) & meets_jaccard_threshold(
        F.col("shared"), F.col("size"), F.col("shared"), exact_threshold
    )
    candidate_cols = {
        "shape": F.xxhash64("size", "tokens"),
        "tokens": F.col("tokens"),
        "weights": F.col("weights"),
    }
    with dropping_shuffle_files(docs.sparkSession):
        sets = materialize(
            sets.withColumns(
                {
                    name: F.when(is_candidate, value)
                    for name, value in candidate_cols.items()
                }
            )
        )

    row_id = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row_key")
    candidates = sets.filter("shape IS NOT NULL")
    agg_exprs = (
        F.first(name).alias(name) for name in ("size", "shared", "tokens", "weights")
    )
    distinct_sets = candidates.groupBy("shape").agg(
        F.count("*").alias("members"), F.min(row_id).alias("first"), *agg_exprs
    )
    linked = lookup_join(
        candidates,
        _find_linked_sets(materialize(distinct_sets), exact_threshold, slice_sets),
        "shape",
        "left",
    )
    return linked.unionByName(
        sets.filter("shape IS NULL"), allowMissingColumns=True
    ).select(
        "doc_id",
        "row_key",
        F.col("size").alias("n_shingles"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("first", row_id).alias("first"),
    )


def near_duplicate_components(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    slice_sets: int = MAX_SETS_PER_SLICE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, n_links)`` for every row.

    Each document becomes a set of ``width``-word shingles, ASCII-lowercased and compared by 64-bit hash; a shorter
    document forms one shingle. Two documents are linked if their Jaccard similarity is at least ``threshold``.
    ``component_id`` is the smallest ``doc_id`` in the document's connected component. ``slice_sets`` and
    ``block_bytes`` size the units of work and never affect the result.

    Null or blank text has an empty set and no links. Duplicate rows count as separate documents and link to each
    other. A row with a null ``doc_id`` links normally but never supplies the component ID. Other columns are ignored.
    """
    components = _find_components(docs, width, threshold, slice_sets, block_bytes)
    return components.select(
        "doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"), "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Keep the row with the smallest ID in each of the :func:`near_duplicate_components`, with all its columns.

    Rows with the same ``doc_id`` and ``text`` are deduplicated even if they contain no words.
    """
    key_col = unique_column_name(docs, "row_key")
    components = _find_components(
        docs, width, threshold, MAX_SETS_PER_SLICE, block_bytes
    )
    duplicate_keys = (
        components.filter("row_key <> first.row_key")
        .select(F.col("row_key").alias(key_col))
        .distinct()
    )
    return (
        docs.withColumn(key_col, _row_key())
        .dropDuplicates([key_col])
        .join(materialize(duplicate_keys), key_col, "left_anti")
        .drop(key_col)
    )
