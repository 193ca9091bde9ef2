from __future__ import annotations

from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    find_components,
    apply_random_edits,
    families,
    create_documents_df,
    generate_prose,
    split_words,
)
from tests.support import assert_same_rows
from tillhouse.llm import jobs
from tillhouse.llm.jaccard_join import drop_near_duplicates, near_duplicate_components
from tillhouse.llm.prefix_tree import PrefixTree, WeightedSet


def brute_force_components(texts, width, threshold):
    shingle_sets = []
    for text in texts:
        words = [word.encode().lower() for word in split_words(text)]
        shingle_sets.append(
            {
                tuple(words[start : start + width])
                for start in range(max(len(words) - width + 1, bool(words)))
            }
        )
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(
            enumerate(shingle_sets), 2
        )
        if (overlap := len(left & right))
        and Fraction(overlap, len(left) + len(right) - overlap)
        >= Fraction(str(threshold))
    ]
    degrees = np.bincount(
        np.array(edges, int).ravel(), minlength=len(shingle_sets)
    ).tolist()
    return list(
        zip(
            range(len(shingle_sets)),
            map(len, shingle_sets),
            find_components(len(shingle_sets), edges),
            degrees,
            strict=True,
        )
    )


@pytest.mark.parametrize(
    ("width", "threshold"), [(4, 0.85), (5, 0.8), (1, 0.5), (2, 1.0)]
)
def test_components_and_degrees_match_brute_force_across_blocks_and_tiles(
    spark, width, threshold
):
    texts = [*EDGE_CASE_TEXTS, *families(width), *EDGE_CASE_TEXTS]
    actual = near_duplicate_components(
        create_documents_df(spark, texts),
        width,
        threshold,
        slice_sets=3,
        block_bytes=4000,
    )
    assert_same_rows(actual, brute_force_components(texts, width, threshold))


def test_near_duplicate_job_matches_brute_force(spark, medium):
    texts = [
        row.text
        for row in jobs.read_documents(spark, medium).orderBy("doc_id").collect()
    ]
    assert_same_rows(
        jobs.group_near_duplicates(spark, medium),
        brute_force_components(texts, 4, 0.85),
    )


def test_finds_all_edges_in_large_near_duplicate_cluster(spark, no_broadcasts):
    rng = Random(5)
    original = generate_prose(rng, 130)
    texts = [apply_random_edits(rng, original, rng.randint(0, 3)) for _ in range(600)]
    assert_same_rows(
        near_duplicate_components(create_documents_df(spark, texts), slice_sets=100),
        brute_force_components(texts, 5, 0.8),
    )


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{index}" for index in range(23)]
    texts = [" ".join(words), " ".join(words[:20]), " ".join(words[4:])]
    actual = near_duplicate_components(create_documents_df(spark, texts), 4, 0.85)
    assert_same_rows(actual, [(0, 20, 0, 1), (1, 17, 0, 1), (2, 16, 2, 0)])


def test_keeps_one_row_per_component_with_duplicate_and_null_ids(spark):
    expected = [(7, "a b"), (7, "other"), (None, "alone"), (1, ""), (2, ""), (3, None)]
    rows = [(7, "a b"), (None, "A B"), (9, "a  b"), *expected]
    docs = spark.createDataFrame(
        [(*row, "mine") for row in rows], "doc_id long, text string, row_key string"
    )
    assert_same_rows(drop_near_duplicates(docs), [(*row, "mine") for row in expected])


@settings(deadline=None, database=None)
@given(
    drawn=st.lists(
        st.tuples(st.sets(st.integers(0, 7), min_size=1), st.integers(0, 2)),
        min_size=1,
        max_size=12,
    ),
    owned=st.sets(st.integers(0, 7)),
)
def test_prefix_tree_does_not_prune_similar_sets(drawn, owned):
    def sum_weights(tokens):
        return sum(token % 3 + 1 for token in tokens)

    def make_weighted_set(token_set, private_weight):
        tokens = np.array(sorted(token_set))
        return WeightedSet(
            sum_weights(token_set) + private_weight, tokens, tokens % 3 + 1
        )

    sets = [make_weighted_set(*spec) for spec in drawn]
    matches = PrefixTree(sets).matches(sets, Fraction(3, 5), owned)
    assert {(member, probe) for member, probes in matches for probe in probes} == {
        (member, probe)
        for member, (left, _) in enumerate(drawn)
        for probe, (right, _) in enumerate(drawn)
        if 8 * sum_weights(left & right) >= 3 * (sets[member].size + sets[probe].size)
        and min(left & right) in owned
    }
