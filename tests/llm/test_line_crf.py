from __future__ import annotations

from itertools import pairwise, product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import create_documents_df, generate_junk_text, generate_prose
from tests.support import assert_same_rows
from tillhouse.llm import jobs
from tillhouse.llm.line_crf import fit_line_model, forward_backward, score_quality


def test_forward_backward_matches_brute_force_enumeration():
    emissions = np.random.default_rng(0).normal(0, 2, 12)
    self_transition_weights = np.array([0.7, -0.4])
    offsets = np.array([0, 5, 5, 6, 12])
    marginals = []
    self_transition_counts = np.zeros(2)
    log_partition = 0
    for start, end in pairwise(offsets):
        labellings = np.array(list(product((0, 1), repeat=end - start)), int)
        counts = np.array(
            [
                [list(pairwise(labels)).count((state, state)) for state in (0, 1)]
                for labels in labellings
            ]
        )
        weights = np.exp(
            labellings @ emissions[start:end] + counts @ self_transition_weights
        )
        marginals.extend(weights @ labellings / weights.sum())
        self_transition_counts = (
            self_transition_counts + weights @ counts / weights.sum()
        )
        log_partition = log_partition + np.log(weights.sum())
    outputs = forward_backward(emissions, self_transition_weights, offsets)
    for actual, expected in zip(
        outputs, (marginals, self_transition_counts, log_partition), strict=True
    ):
        assert actual == pytest.approx(expected)


def test_classifies_lines_and_weights_scores_by_length(spark):
    rng = Random(11)

    def generate_line(is_clean, variant=0):
        return (
            generate_prose(rng, 40).replace("\n", " ")
            if is_clean
            else generate_junk_text(rng, 40, variant)
        )

    texts = [
        "\n".join(generate_line(index % 2, index) for _ in range(3))
        for index in range(300)
    ]
    labels = spark.createDataFrame(
        [(index, index % 2) for index in range(300)], "doc_id long, quality int"
    )
    lines = [
        generate_line(True),
        generate_line(True),
        generate_line(False),
        generate_line(False),
        generate_line(True),
    ]
    model = fit_line_model(create_documents_df(spark, texts), labels)
    scored_df = score_quality(
        create_documents_df(spark, ["\n \n".join(lines), None, " \n"]), model
    )
    mixed_row, *empty_rows = scored_df.orderBy("doc_id").collect()
    assert [score > 0.5 for score in mixed_row.line_scores] == [
        True,
        True,
        False,
        False,
        True,
    ]
    assert mixed_row.score == pytest.approx(
        np.average(mixed_row.line_scores, weights=list(map(len, lines)))
    )
    assert [(row.score, row.line_scores) for row in empty_rows] == [(0, [])] * 2


def test_score_is_neutral_without_training_labels(spark):
    docs = create_documents_df(spark, ["one\ntwo"])
    model = fit_line_model(
        docs, spark.createDataFrame([(0, None)], "doc_id long, quality int")
    )
    assert score_quality(docs, model).first().score == pytest.approx(0.5)


def test_predicts_holdout_quality_without_label_leakage(spark, medium, tmp_path):
    labels = spark.read.parquet(f"{medium}/labels.parquet")
    result = jobs.classify_quality(spark, medium)
    assert (
        result.filter("held_out")
        .join(labels, "doc_id")
        .selectExpr("avg(int(predicted = quality))")
        .first()[0]
        > 0.97
    )

    flipped_quality = F.when(jobs.held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels.withColumn("quality", flipped_quality).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    text_only_df = jobs.read_documents(spark, medium).select("doc_id", "text")
    text_only_df.repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(jobs.classify_quality(spark, str(tmp_path)), result)
