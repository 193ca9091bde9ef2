from __future__ import annotations

import os
from collections import Counter
from math import exp, sqrt
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import EDGE_CASE_TEXTS, families, create_documents_df
from tests.support import assert_same_rows
from tillhouse.llm.segmentation import DEFAULT_MODEL, decode_ids, sample_segmentations


@pytest.fixture(scope="module")
def processor():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_MODEL)
    )


def enumerate_segmentations(text, processor, pieces, alpha):
    """Return the probability of each segmentation of ``text``. Every character must be in the vocabulary."""

    def segment(remaining):
        if not remaining:
            yield ()
        for end in range(1, len(remaining) + 1):
            if (
                piece_id := processor.piece_to_id(remaining[:end])
            ) != processor.unk_id():
                yield from (
                    (piece_id, *suffix_ids) for suffix_ids in segment(remaining[end:])
                )

    weights = {
        ids: exp(alpha * pieces.log_probabilities[list(ids)].sum())
        for ids in segment(processor.normalize(text))
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def test_samples_are_distinct_and_decode_to_original_text(spark, pieces, processor):
    encoded_df = sample_segmentations(
        create_documents_df(spark, [*EDGE_CASE_TEXTS, *families(15, 4)]),
        pieces,
        samples=4,
    )
    edge_case_counts = {None: 1, "": 1, " \t\r\n\v\f": 2}
    for row in encoded_df.collect():
        samples = {tuple(sample.ids) for sample in row.segmentations}
        assert row.round_trip and len(samples) == len(
            row.segmentations
        ) == edge_case_counts.get(row.text, 4)
        assert {processor.decode(list(ids)) for ids in samples} == {row.text or ""}
    exploded_df = encoded_df.select(
        F.coalesce("text", F.lit("")).alias("text"), F.inline("segmentations")
    )
    assert all(
        row[0] == row[1]
        for row in exploded_df.select("text", decode_ids("ids", pieces)).collect()
    )


def test_requesting_too_many_samples_returns_all_with_inclusion_probability_one(
    spark, pieces, processor
):
    expected = enumerate_segmentations("a  test", processor, pieces, 0.3)
    actual = (
        sample_segmentations(
            create_documents_df(spark, ["a  test"]),
            pieces,
            len(expected) + 5,
            alpha=0.3,
        )
        .first()
        .segmentations
    )
    assert len(actual) == len(expected) and all(
        sample.log_inclusion == 0 for sample in actual
    )
    assert {
        tuple(sample.ids): exp(sample.log_probability) for sample in actual
    } == pytest.approx(expected)


def test_distribution_matches_sampling_without_replacement(spark, pieces, processor):
    text, num_rows = "an ox", 20_000
    first_draw_probs = enumerate_segmentations(text, processor, pieces, 0.1)
    second_draw_probs = {
        ids: sum(
            p * q / (1 - p)
            for first_ids, p in first_draw_probs.items()
            if first_ids != ids
        )
        for ids, q in first_draw_probs.items()
    }
    encoded_df = sample_segmentations(
        create_documents_df(spark, [text] * num_rows), pieces, samples=4, alpha=0.1
    )
    samples_per_row = [row.segmentations for row in encoded_df.collect()]
    for draw_index, distribution in enumerate((first_draw_probs, second_draw_probs)):
        counts = Counter(tuple(samples[draw_index].ids) for samples in samples_per_row)
        assert all(
            abs(counts[ids] - num_rows * p) < 4.5 * sqrt(num_rows * p)
            for ids, p in distribution.items()
        )

    estimate = sum(
        len(sample.ids) * exp(sample.log_probability - sample.log_inclusion)
        for samples in samples_per_row
        for sample in samples
    )
    assert estimate / num_rows == pytest.approx(
        sum(len(ids) * p for ids, p in first_draw_probs.items()), rel=0.02
    )


def test_sampling_noise_depends_only_on_seed_and_key(spark, pieces):
    docs_df = create_documents_df(spark, families(16, 4))

    def collect_samples(df, **options):
        return {
            row.doc_id: row.segmentations
            for row in sample_segmentations(df, pieces, **options).collect()
        }

    assert (
        collect_samples(docs_df)
        == collect_samples(docs_df.orderBy(F.desc("doc_id")).coalesce(1))
        != collect_samples(docs_df, seed=1)
    )
    same_text_df = docs_df.withColumn(
        "text", F.lit("The same text under many different keys.")
    )
    distinct_counts = [
        len(set(map(str, collect_samples(same_text_df, key=key).values())))
        for key in ("source", "doc_id")
    ]
    assert distinct_counts[0] == 1 < distinct_counts[1]


def test_decode_ids_handles_valid_invalid_and_null_ids(spark, pieces, processor):
    valid_ids = processor.encode("Grüße, 世界 🙂", add_bos=True, add_eos=True)
    rows = [
        (valid_ids, "Grüße, 世界 🙂"),
        ([None, -1, 10**6], ""),
        ([], ""),
        (None, None),
        ([processor["<0xFF>"]], "�"),
    ]
    decoded_df = spark.createDataFrame(rows, "ids array<int>, text string").select(
        decode_ids("ids", pieces), "text"
    )
    assert_same_rows(decoded_df, [(text, text) for _, text in rows])
