from __future__ import annotations

import re
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    find_components,
    apply_random_edits,
    families,
    create_documents_df,
    generate_prose,
)
from tests.support import assert_same_rows
from tillhouse.llm.spot_signatures import (
    ANCHORS,
    signatures_to_hex,
    build_inverted_index,
    length_partition,
    jaccard_similarity,
    cluster_by_signatures,
    spot_signatures,
)


def chains(text, anchors=ANCHORS, skipped=(), distance=1, chain=3):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    signatures = set()
    for position, word in enumerate(words):
        content_words = (
            [token for token in words[position:] if token not in (*anchors, *skipped)]
            if word in anchors
            else []
        )
        if chain_words := content_words[distance - 1 :: distance][:chain]:
            signatures.add((word, *chain_words))
    return signatures or {(None, *words)}


def jaccard(left, right):
    return len(left & right) / len(left | right)


@pytest.mark.parametrize(
    "options",
    [{}, {"anchors": ["the", "a"], "skipped": ["of"], "distance": 2, "chain": 2}],
)
def test_signature_counts_and_jaccard_similarity_match_brute_force(spark, options):
    rng = Random(9)
    pairs = [
        (
            text := generate_prose(rng, rng.choice((3, 30, 200))),
            apply_random_edits(rng, text, num_edits),
        )
        for num_edits in range(40)
    ]
    pairs += [
        (None, ""),
        ("the", "The!"),
        ("no anchors here", "no anchors there"),
        ("the end", "of the"),
    ]
    left, right = (spot_signatures(column, **options) for column in ("one", "other"))
    actual_df = spark.createDataFrame(pairs, "one string, other string").select(
        "*", F.size(left), jaccard_similarity(left, right)
    )
    signature_pairs = [[chains(text, **options) for text in pair] for pair in pairs]
    assert_same_rows(
        actual_df,
        [
            (*pair, len(signature_pair[0]), jaccard(*signature_pair))
            for pair, signature_pair in zip(pairs, signature_pairs, strict=True)
        ],
    )


def test_fingerprint_ignores_navigation_boilerplate(spark):
    article = "The storm crossed the northern coast late on Monday and left a trail of fallen trees behind."
    texts = [
        article,
        f"Home | News | Login\n{article.upper()}\nContact | Imprint",
        article.replace("storm", "flood"),
    ]
    fingerprints = dict(
        create_documents_df(spark, texts)
        .select("doc_id", signatures_to_hex(spot_signatures("text")))
        .collect()
    )
    assert fingerprints[0] == fingerprints[1] != fingerprints[2] and re.fullmatch(
        "([0-9a-f]{12}){5}", fingerprints[0]
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_set_sizes_within_threshold_map_to_same_or_adjacent_partitions(
    spark, threshold
):
    partitions = dict(
        spark.range(1, 5000)
        .select("id", length_partition(F.col("id"), threshold))
        .collect()
    )
    assert all(
        0 <= partitions[int(size / threshold + 1e-9)] - partitions[size] <= 1
        for size in range(1, 2400)
    )
    assert partitions[4999] > 10


@pytest.mark.parametrize("threshold", [0.6, 0.8])
def test_clusters_match_brute_force(spark, threshold):
    texts = [*families(10, members=30), *EDGE_CASE_TEXTS[:8]]
    signature_sets = list(map(chains, texts))
    edges = [
        pair
        for pair in combinations(range(len(signature_sets)), 2)
        if jaccard(signature_sets[pair[0]], signature_sets[pair[1]]) >= threshold
    ]
    signatures_df = create_documents_df(spark, texts).withColumn(
        "signatures", spot_signatures("text")
    )
    assert_same_rows(
        cluster_by_signatures(signatures_df, threshold),
        enumerate(find_components(len(signature_sets), edges)),
    )


def make_templated_signatures(spark, num_pages):
    """Build sets of 85 shared and 11 to 20 unique signatures, so every pair has Jaccard similarity below 0.8."""
    unique_signatures_sql = "sequence(100 * id, 100 * id + 10 + id % 10)"
    return spark.range(1, num_pages + 1).selectExpr(
        "id AS node",
        f"concat(sequence(1L, 85L), {unique_signatures_sql}) AS signatures",
    )


def test_pages_sharing_only_a_template_produce_no_candidate_pairs(spark):
    assert build_inverted_index(make_templated_signatures(spark, 2000), 0.8).isEmpty()


def test_template_only_document_merges_templated_pages_into_one_cluster(spark):
    signatures_df = (
        make_templated_signatures(spark, 300)
        .union(spark.sql("SELECT 999L, sequence(1L, 85L)"))
        .toDF("doc_id", "signatures")
    )
    assert_same_rows(
        cluster_by_signatures(signatures_df),
        [(doc_id, 1) for doc_id in (*range(1, 301), 999)],
    )


@pytest.mark.parametrize("threshold", [0.5, 0.75])
def test_pruning_preserves_clusters_for_small_signature_sets(spark, threshold):
    rng = Random(3)
    signature_sets = [
        set(rng.sample(range(int(14 / threshold**2)), rng.randint(1, 8)))
        for _ in range(300)
    ]
    edges = [
        pair
        for pair in combinations(range(len(signature_sets)), 2)
        if jaccard(signature_sets[pair[0]], signature_sets[pair[1]]) >= threshold
    ]
    signatures_df = spark.createDataFrame(
        list(enumerate(map(sorted, signature_sets))),
        "doc_id long, signatures array<long>",
    )
    assert_same_rows(
        cluster_by_signatures(signatures_df, threshold),
        enumerate(find_components(len(signature_sets), edges)),
    )
