"""Corpus pipeline from raw documents to token ids: filter, deduplicate, remove repeated passages, mix and tokenize.

Each stage consumes the full output of the previous one. Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import (
    divergence,
    jaccard_join,
    jobs,
    mixing,
    repeated_passages,
    segmentation,
)
from tillhouse.llm.frames import dropping_shuffle_files
from tillhouse.llm.memory import limit_arrow_batches, limit_parquet_buffers
from tillhouse.storage.scratch import materialize

BLOCK_BYTES = 4 << 20
"""Bytes of text per Python worker batch. Half the default, because the JVM heap also fills up during a long run."""

LATTICE_BATCH_BYTES = 256 << 10
"""Bytes of text tokenized per batch, sized so that the last stage needs no more memory than the others."""

PARQUET_READ_BATCH_ROWS = 256
PARQUET_ROW_GROUP_BYTES = 16 << 20
"""Per-task Parquet buffer limits for the mixed and tokenized corpora, independent of partition size."""


def keep_natural_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, repetitive, or divergent from every language profile in the corpus."""
    limit_arrow_batches(spark, BLOCK_BYTES)
    return divergence.drop_divergent(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at Jaccard similarity >= 0.8 on 5-word shingles, keeping one lowest-id row per connected component."""
    limit_arrow_batches(spark, BLOCK_BYTES)
    return jaccard_join.drop_near_duplicates(
        docs, width=5, threshold=0.8, block_bytes=BLOCK_BYTES
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-byte passages found in an earlier document, drop documents left empty and recompute ``n_chars``."""
    trimmed_df = repeated_passages.remove_repeated_passages(
        docs, block_bytes=BLOCK_BYTES
    )
    if "n_chars" not in docs.columns:
        return trimmed_df
    return trimmed_df.withColumn(
        "n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to two times to match the source weights. Copies keep the original id."""
    limit_parquet_buffers(spark, PARQUET_READ_BATCH_ROWS, PARQUET_ROW_GROUP_BYTES)
    weights = mixing.assign_round_robin_weights(docs, jobs.SOURCE_WEIGHTS)
    return mixing.mix_sources(docs, weights, jobs.MIX_BUDGET, jobs.MAX_REPEATS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with two sampled segmentations and the result of a round-trip decoding check."""
    limit_arrow_batches(spark, BLOCK_BYTES)
    limit_parquet_buffers(spark, PARQUET_READ_BATCH_ROWS, PARQUET_ROW_GROUP_BYTES)
    return segmentation.sample_segmentations(
        docs, segmentation.load_vocabulary(), portion_bytes=LATTICE_BATCH_BYTES
    ).drop("text")


STAGES = [
    ("quality_rules", keep_natural_text),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_to_weights),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = jobs.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        with dropping_shuffle_files(spark):
            docs = materialize(result)
    return docs
