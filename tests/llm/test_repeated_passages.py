from __future__ import annotations

import re
from hashlib import sha256
from math import inf
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    families,
    create_documents_df,
    generate_prose,
)
from tests.support import assert_same_rows, plan_of
from tillhouse.llm import jobs, repeated_passages
from tillhouse.llm.prefix_free import Parser
from tillhouse.llm.repeated_passages import (
    find_repeated_passages,
    remove_repeated_passages,
)


def brute_force_passages(rows, length):
    """Yield ``(doc_id, n_bytes, removed_spans, kept_bytes)`` per document by indexing every byte window."""
    rows = [
        (doc_id, inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for _, rank, data in sorted(rows, key=lambda row: row[1], reverse=True):
        min_rank_by_window.update(
            (data[start : start + length], rank)
            for start in range(len(data) - length + 1)
        )
    for doc_id, rank, data in rows:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if min_rank_by_window[data[start : start + length]] < rank:
                duplicate_mask[start : start + length] = b"\1" * length
        kept_bytes = bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
        yield doc_id, len(data), [
            match.span() for match in re.finditer(b"\1+", duplicate_mask)
        ], kept_bytes


def assert_matches_brute_force(spark, rows, length):
    actual_df = find_repeated_passages(
        spark.createDataFrame(rows, "doc_id long, text string"),
        length,
        block_bytes=5000,
    )
    assert_same_rows(
        actual_df.select("doc_id", "n_bytes", "removed_spans", "kept_bytes"),
        brute_force_passages(rows, length),
    )


@pytest.mark.parametrize("length", [16, 50, 51, 255])
def test_spans_match_brute_force_with_duplicate_and_null_ids(spark, length):
    rng = Random(length)
    rows = [
        (rng.choice([None, *range(-20, 60)]), text)
        for text in (*EDGE_CASE_TEXTS, *families(length), *EDGE_CASE_TEXTS)
    ]
    assert_matches_brute_force(spark, rows, length)


@pytest.mark.parametrize("length", [17, 50])
def test_periodic_texts_and_small_alphabets_match_brute_force(spark, length):
    rng = Random(6)
    patterns = [
        "".join(rng.choices("a\0é", k=rng.choice((1, 2, 3, 7, 30)))) for _ in range(12)
    ]
    texts = (
        "".join(rng.choice(patterns) * rng.randint(1, 12) for _ in range(1 + n % 6))
        for n in range(400)
    )
    assert_matches_brute_force(spark, list(enumerate(texts)), length)


def test_passages_near_min_length_match_brute_force_at_every_offset(spark):
    rng = Random(7)
    source = generate_prose(rng, 60)
    excerpts = [
        source[start : start + length] for start in range(80) for length in (49, 50, 51)
    ]
    rows = [
        (0, source),
        *((1, text) for text in excerpts),
        *((2, f"<{text}>") for text in excerpts),
    ]
    assert_matches_brute_force(spark, rows, 50)


@pytest.mark.parametrize("length", [17, 50])
def test_frequent_passage_with_varying_context_does_not_skew_buckets(
    spark, monkeypatch, length
):
    class BucketLimitedParser(Parser):
        def repeats(self, phrases):
            if np.unique(phrases["trigger"], return_counts=True)[1].max() > 300:
                raise MemoryError("one trigger's phrases outgrow their bucket")
            return super().repeats(phrases)

    def random_context():
        return "".join(rng.choices("ab", k=rng.randint(0, 30)))

    monkeypatch.setattr(repeated_passages, "Parser", BucketLimitedParser)
    rng = Random(length)
    passages = [generate_prose(rng, 30)[:size] for size in (length - 3, length + 30)]
    texts = [
        random_context() + rng.choice(passages) + random_context() for _ in range(3000)
    ]
    assert_matches_brute_force(
        spark, [(rng.randrange(2500), text) for text in (*texts, *texts[:500])], length
    )


def test_job_matches_brute_force(spark, medium):
    rows = jobs.read_documents(spark, medium).select("doc_id", "text").collect()
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in brute_force_passages(rows, 50)
    ]
    actual_df = jobs.measure_repeated_passages(spark, medium)
    assert_same_rows(actual_df, expected)
    assert plan_of(actual_df).partition("== Initial Plan ==")[0].count("FileScan") == 1


def test_removal_respects_utf8_boundaries_and_drops_only_emptied_documents(spark):
    passage = generate_prose(Random(8), 30)
    texts = [f"ĩ{passage}é", f"start é{passage}è end", f" {passage}\n", None, ""]
    expected = [
        (doc_id, text, "en", "web")
        for doc_id, text in ((0, texts[0]), (1, "start  end"), (3, None), (4, ""))
    ]
    docs_df = create_documents_df(spark, texts).withColumnRenamed(
        "source", "kept_bytes"
    )
    assert_same_rows(
        remove_repeated_passages(docs_df),
        spark.createDataFrame(expected, DOCUMENT_SCHEMA),
    )


@settings(deadline=None, database=None)
@given(
    st.binary(min_size=50, max_size=300)
    | st.text("ab", min_size=50, max_size=300).map(str.encode)
)
def test_phrase_length_is_bounded_and_suffixes_are_prefix_free(data):
    parser = Parser(50)
    offsets = parser.trigger_places(np.frombuffer(data, np.uint8))
    assert (
        np.diff(offsets, prepend=-1, append=len(data) - parser.trigger + 1).max()
        <= parser.gap
    )
    suffixes = {
        data[start : offsets[offsets > start][0] + parser.trigger]
        for start in range(offsets[-1])
    }
    assert not any(
        left != right and right.startswith(left)
        for left in suffixes
        for right in suffixes
    )
