from __future__ import annotations

from collections import Counter
from itertools import groupby
from math import ceil, floor
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import query_documents
from tests.support import assert_same_rows, sort_rows
from tillhouse.llm import jobs
from tillhouse.llm.jobs_sql import SOURCE_TARGETS
from tillhouse.llm.mixing import (
    assign_round_robin_weights,
    mix_sources,
    plan_mix,
    source_targets,
)

SIZED_DOCS_SCHEMA = "doc_id long, source string, size long"


@pytest.mark.parametrize("data", ["medium", "odd_corpus"])
def test_targets_match_sql(spark, request, data):
    data_dir = request.getfixturevalue(data)
    result = jobs.plan_source_mix(spark, data_dir).select(
        "doc_id", "size", "source_size", "target"
    )
    assert_same_rows(result, query_documents(data_dir, SOURCE_TARGETS))


@pytest.mark.parametrize(
    ("budget", "expected"),
    [(0.06, (20, 20, 20)), (1, (20, 200, 780)), (3, (20, 200, 1600))],
)
def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(
    spark, budget, expected
):
    doc_rows = [
        (1, "a", 10),
        (2, "b", 100),
        (3, None, 800),
        (4, "unweighted", 90),
        (5, "void", None),
    ]
    weight_rows = [("a", 5), ("b", 1), (None, 1), ("void", 9), ("absent", 9)]
    docs = spark.createDataFrame(doc_rows, SIZED_DOCS_SCHEMA)
    weights = spark.createDataFrame(weight_rows, "source string, weight int")
    expected_targets = zip(
        ("a", "b", None, "unweighted", "void"),
        map(float, (*expected, 0, 0)),
        strict=True,
    )
    assert_same_rows(
        source_targets(docs, weights, budget, 2).drop("source_size"), expected_targets
    )


def test_copy_counts_round_sampling_rate_and_meet_source_targets(spark):
    rng = Random(14)
    sources = ("hot", "hot", "hot", "a", "b", None)
    rows = [
        (index, rng.choice(sources), int(rng.lognormvariate(4, 1)))
        for index in range(3000)
    ]
    docs = spark.createDataFrame(rows, SIZED_DOCS_SCHEMA)
    targets = source_targets(docs, assign_round_robin_weights(docs, (3, 1, 2)), 0.9, 2)
    plan_rows = plan_mix(docs, targets).orderBy("source", "size", "doc_id").collect()
    for _, group in groupby(plan_rows, lambda row: row.source):
        source_rows, total_copies = list(group), 0
        rate = source_rows[0].target / source_rows[0].source_size
        for num_docs, row in enumerate(source_rows, 1):
            total_copies += row.copies
            assert (
                floor(rate) <= row.copies <= ceil(rate)
                and abs(total_copies - num_docs * rate) < 1
            )
        assert (
            abs(sum(row.taken for row in source_rows) - source_rows[0].target)
            < source_rows[-1].size
        )
    assert sort_rows(plan_mix(docs.repartition(3), targets)) == sort_rows(plan_rows)
    assert sort_rows(plan_mix(docs, targets, seed=1)) != sort_rows(plan_rows)


def test_mix_replicates_rows_according_to_plan(spark, odd_corpus):
    docs = jobs.read_documents(spark, odd_corpus)
    mixed_df = mix_sources(
        docs,
        assign_round_robin_weights(docs, jobs.SOURCE_WEIGHTS),
        jobs.MIX_BUDGET,
        jobs.MAX_REPEATS,
    )
    planned_copies_df = (
        jobs.plan_source_mix(spark, odd_corpus).groupBy("doc_id").agg(F.sum("copies"))
    )
    rows = mixed_df.collect()
    assert mixed_df.dtypes == docs.dtypes and set(rows) <= set(docs.collect())
    assert Counter(row.doc_id for row in rows) == Counter(
        dict(planned_copies_df.collect())
    )


def test_mix_does_not_cluster_long_documents(spark):
    text_expr = "repeat('word ', IF(id % 20 = 0, 100, 1)) AS text"
    docs = spark.range(2000).selectExpr("id AS doc_id", "'a' AS source", text_expr)
    is_long = [
        len(row.text) > 5
        for row in mix_sources(
            docs, assign_round_robin_weights(docs, [1]), 1, 2
        ).collect()
    ]
    assert (len(is_long), sum(is_long)) == (2000, 100)
    assert max(sum(is_long[start : start + 100]) for start in range(2000)) < 25
