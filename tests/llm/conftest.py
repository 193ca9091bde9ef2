from __future__ import annotations

from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, generate_prose
from tillhouse.llm.segmentation import load_vocabulary

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMNS = (
    "size score kept row record place start before origin row_key block others shard slot copies target weight count "
    "key rank tokens n_words n_bytes kept_bytes digest license draw votes held_out precedence"
).split()


def _write_corpus(spark, data_dir: Path, rows: list[tuple], labels: list[tuple]) -> str:
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA).withColumn(
        "n_chars", F.char_length("text").cast("long")
    )
    docs = docs.withColumns(
        {name: F.lit("mine") for name in (*CONFLICTING_COLUMNS, "dotted.name")}
    )
    docs.repartition(3).write.parquet(str(data_dir / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory) -> str:
    """Corpus with nulls in every column, duplicate rows and ids, extreme ids, a huge text and conflicting columns."""
    rng = Random(1)
    duplicate_row = (100, generate_prose(rng, 90), "en", "books")
    rows = [
        (*row, rng.choice(("en", None)), rng.choice(("web", None)))
        for row in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        duplicate_row,
        duplicate_row,
        (100, generate_prose(rng, 80, "de"), "de", "books"),
        (None, None, None, None),
    ]
    rows += [
        (None, generate_prose(rng, 70), "en", "é"),
        (-(2**63), generate_prose(rng, 70), None, ""),
    ]
    rows += [
        (2**63 - 1, duplicate_row[1], "en", "Z"),
        (200, generate_prose(rng, 250_000, "fr"), "fr", "web"),
    ]
    labels = [
        (100, 1),
        (100, 1),
        (200, 1),
        (None, 1),
        (7, 0),
        (13, 0),
        (13, None),
        (0, 0),
        (999, 0),
    ]
    return _write_corpus(spark, tmp_path_factory.mktemp("odd-corpus"), rows, labels)


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    return _write_corpus(spark, tmp_path_factory.mktemp("empty-corpus"), [], [])


@pytest.fixture(scope="session")
def pieces():
    return load_vocabulary()
