"""Invariants for all jobs: complete results on edge-case and empty tables, regardless of partitioning."""

from __future__ import annotations

import pytest

from tests.support import assert_same_rows, sort_rows, plan_of, settings
from tillhouse.cli import main
from tillhouse.llm import jobs

parametrize_jobs = pytest.mark.parametrize(
    "job", jobs.JOBS, ids=lambda job: job.__name__
)

ALTERNATE_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2",
    "spark.sql.ansi.enabled": "false",
}


@parametrize_jobs
def test_returns_one_result_per_edge_case_row_regardless_of_spark_conf(
    spark, odd_corpus, job
):
    result = job(spark, odd_corpus)
    rows = result.collect()
    assert len(set(result.columns)) == len(result.columns)
    assert sort_rows([row.doc_id] for row in rows) == sort_rows(
        jobs.read_documents(spark, odd_corpus).select("doc_id")
    )
    with settings(spark, ALTERNATE_SPARK_CONF):
        assert_same_rows(job(spark, odd_corpus), rows)


@parametrize_jobs
def test_empty_input_returns_no_rows(spark, empty_corpus, job):
    assert job(spark, empty_corpus).collect() == []


@pytest.mark.parametrize(
    "job", [jobs.plan_shards, jobs.plan_source_mix, jobs.find_licenses]
)
def test_native_plans_avoid_udfs_single_partitions_and_cross_joins(spark, small, job):
    plan = plan_of(job(spark, small))
    assert not [
        node
        for node in ("Python", "Arrow", "SinglePartition", "Cartesian", "NestedLoop")
        if node in plan
    ]


@pytest.mark.parametrize(
    "job",
    [
        jobs.judge_quality,
        jobs.classify_quality,
        jobs.identify_languages,
        jobs.sample_token_ids,
    ],
)
def test_scoring_plans_have_no_shuffle_and_one_udf_evaluation(spark, small, job):
    plan = plan_of(job(spark, small))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_cli_runs_job(spark, small, tmp_path):
    assert (
        main(
            [
                "measure_repeated_passages",
                small,
                "--length",
                "80",
                "--save",
                str(tmp_path / "out"),
            ],
            jobs.JOBS,
        )
        == 0
    )
    assert (
        spark.read.parquet(str(tmp_path / "out")).count()
        == jobs.read_documents(spark, small).count()
    )
