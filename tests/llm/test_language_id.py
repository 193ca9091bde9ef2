from __future__ import annotations

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import create_documents_df, generate_prose
from tests.support import assert_same_rows
from tillhouse.llm import jobs
from tillhouse.llm.language_id import (
    fit_language_model,
    fit_linear_svm,
    identify_language,
)


def test_linear_svm_maximizes_margin():
    vectors = np.array([[0.6, 0.8], [-0.6, 0.8], [1, 0], [-1, 0]], np.float32)
    assert fit_linear_svm(vectors, np.array([1, -1, 1, -1]), cost=100) == pytest.approx(
        [1 / 0.6, 0], abs=0.03
    )


def test_classifies_language_family_then_language(spark):
    rng = Random(12)
    label_by_lang = {"en": "en", "de": "de", "nl": "nl", "fr": "fr", "es": "unlisted"}

    def create_labelled_df(docs_per_lang, num_words):
        rows = [
            (generate_prose(rng, num_words, lang), label)
            for lang, label in label_by_lang.items()
            for _ in range(docs_per_lang)
        ]
        return spark.createDataFrame(rows, "text string, lang string")

    model = fit_language_model(create_labelled_df(60, 40), max_examples=50)
    assert model.families.rivals == ("germanic", "only unlisted", "romance")
    assert list(model.languages["germanic"].machines) == [
        ("de", "en"),
        ("de", "nl"),
        ("en", "nl"),
    ]
    predictions = identify_language(
        create_labelled_df(20, 12).withColumn("text", F.upper("text")), model
    ).collect()
    assert all(
        row.lang_pred == row.lang and 0.25 < row.score <= 1 for row in predictions
    )

    edge_case_rows = (
        identify_language(
            create_documents_df(spark, [None, "", "12 € 😀 ́ ²", "語"]), model
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.lang_pred, row.score) for row in edge_case_rows[:3]] == [
        ("und", 0)
    ] * 3
    assert edge_case_rows[3].lang_pred in label_by_lang.values()


@pytest.mark.parametrize(
    ("lang", "expected"), [("en", ("en", 1.0)), (None, ("und", 0.0))]
)
def test_zero_or_one_training_language_needs_no_svm(spark, lang, expected):
    docs = create_documents_df(spark, ["some words"]).withColumn(
        "lang", F.lit(lang).cast("string")
    )
    assert_same_rows(
        identify_language(docs, fit_language_model(docs)).select("lang_pred", "score"),
        [expected],
    )


def test_predicts_holdout_languages_without_label_leakage(spark, medium, tmp_path):
    docs = jobs.read_documents(spark, medium)
    result = jobs.identify_languages(spark, medium)
    assert (
        result.filter("held_out")
        .join(docs, "doc_id")
        .selectExpr("avg(int(lang_pred = lang))")
        .first()[0]
        > 0.98
    )

    masked_df = docs.withColumn(
        "lang", F.when(jobs.held_out(), "xx").otherwise(F.col("lang"))
    )
    masked_df.repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(jobs.identify_languages(spark, str(tmp_path)), result)
