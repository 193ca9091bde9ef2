from __future__ import annotations

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    apply_random_edits,
    generate_junk_text,
    generate_prose,
)
from tillhouse.llm.jobs import read_documents
from tillhouse.llm.segmentation import decode_ids
from tillhouse.storage.scratch import materialize


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, pieces):
    rng = Random(17)
    texts = [generate_prose(rng, 200) for _ in range(60)]
    repeated_passage = texts[3][200:700]
    unique_text = generate_prose(rng, 100)
    texts += [
        generate_junk_text(rng, 200, 0),
        "Too short.",
        texts[0],
        apply_random_edits(rng, texts[1], 2),
        f"{unique_text}¶{repeated_passage}",
    ]
    rows = [(index, text, "en", "abc"[index % 3]) for index, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA).withColumn(
        "n_chars", F.char_length("text").cast("long")
    )
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], "")))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])

    filtered, deduplicated, trimmed, mixed = (
        result.orderBy("doc_id").collect() for result in results[1:-1]
    )
    assert [row.doc_id for row in filtered] == [*range(60), 62, 63, 64]
    assert [row.doc_id for row in deduplicated] == [*range(60), 64]
    assert trimmed[:60] == deduplicated[:60] and (
        trimmed[60].text,
        trimmed[60].n_chars,
    ) == (f"{unique_text}¶", len(unique_text) + 1)
    assert set(mixed) <= set(trimmed) and max(Counter(mixed).values()) == 2
    assert Counter(row.source for row in mixed) == pytest.approx(
        {"a": 40, "b": 17, "c": 34}, abs=1
    )
    decoded = (
        results[-1]
        .select("doc_id", decode_ids(F.col("segmentations")[1]["ids"], pieces))
        .collect()
    )
    assert sorted(decoded) == [row[:2] for row in mixed]


def test_pipeline_handles_edge_case_rows_and_conflicting_columns(spark, odd_corpus):
    result = corpus_pipeline.run(spark, odd_corpus)
    assert result.columns == [
        *read_documents(spark, odd_corpus).drop("text").columns,
        "segmentations",
        "round_trip",
    ]
    rows = result.drop("segmentations").collect()
    assert {row.doc_id for row in rows} <= {100, 200, None, -(2**63)}
    assert {value for row in rows for value in row[4:]} == {"mine", True}


def test_pipeline_handles_empty_input(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()


def test_encode_limits_parquet_read_and_write_buffers(spark):
    session = spark.newSession()
    corpus_pipeline.encode(
        session, session.createDataFrame([(1, "word", "en", "a")], DOCUMENT_SCHEMA), ""
    )
    assert int(session.conf.get("spark.sql.parquet.columnarReaderBatchSize")) <= 256
    assert int(session.conf.get("parquet.block.size")) <= 16 << 20
