from __future__ import annotations

from random import Random

import numpy as np
import pytest

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    query_documents,
    create_documents_df,
    generate_junk_text,
    generate_prose,
)
from tests.support import assert_same_rows
from tillhouse.llm import jobs
from tillhouse.llm.divergence import (
    apply_quality_rules,
    drop_divergent,
    fit_language_profiles,
    jensen_shannon,
)
from tillhouse.llm.jobs_sql import SURFACE_COUNTS


@pytest.mark.parametrize("data", ["medium", "odd_corpus"])
def test_surface_counts_match_sql(spark, request, data):
    data_dir = request.getfixturevalue(data)
    result = jobs.judge_quality(spark, data_dir)
    assert_same_rows(
        result.select(result.columns[:7]), query_documents(data_dir, SURFACE_COUNTS)
    )
    assert result.filter("kept AND base_failed").isEmpty()


def test_jensen_shannon_distance_is_sqrt_of_base_2_divergence():
    distances = jensen_shannon(np.array([[4, 0], [0, 7], [1, 1], [0, 0]]), [1.0, 0.0])
    assert distances[:3] == pytest.approx([0, 1, 0.557923], abs=1e-6) and np.isnan(
        distances[3]
    )


def test_keeps_prose_regardless_of_language_label_and_drops_junk(spark):
    rng = Random(2)
    clean_rows = [
        (generate_prose(rng, rng.choice((50, 90, 600)), lang), lang)
        for lang in ("en", "de", "fr") * 40
    ]
    clean_rows += [
        (generate_prose(rng, 200, "de"), "en"),
        (generate_prose(rng, 200, "fr"), None),
    ]
    junk_rows = [
        (generate_junk_text(rng, 300, variant), "en") for variant in range(6)
    ] + [(" ".join(map(str, range(90))), "en")]
    docs = spark.createDataFrame(
        [(index, *row, "web") for index, row in enumerate(clean_rows + junk_rows)],
        DOCUMENT_SCHEMA,
    )
    assert_same_rows(drop_divergent(docs), docs.filter(f"doc_id < {len(clean_rows)}"))


def test_duplicates_do_not_affect_language_profiles(spark):
    rng = Random(3)
    texts = [
        *(generate_prose(rng, 100) for _ in range(30)),
        generate_junk_text(rng, 100, 0),
    ]
    assert fit_language_profiles(
        create_documents_df(spark, texts + texts[-1:] * 200)
    ) == fit_language_profiles(create_documents_df(spark, texts))


def test_only_base_rules_apply_without_language_profiles(spark):
    rng = Random(4)
    scored_df = apply_quality_rules(
        create_documents_df(
            spark, [generate_prose(rng, 49), generate_prose(rng, 50), None]
        ),
        [],
    )
    actual = scored_df.select("doc_id", "kept", "word_distance")
    assert_same_rows(actual, [(0, False, None), (1, True, None), (2, False, None)])


def test_quality_rules_agree_with_labels(spark, medium):
    labelled_df = jobs.judge_quality(spark, medium).join(
        spark.read.parquet(f"{medium}/labels.parquet"), "doc_id"
    )
    outcomes_df = labelled_df.filter("NOT base_failed").selectExpr(
        "quality", "int(kept)"
    )
    pass_rates = dict(outcomes_df.groupBy("quality").avg("kept").collect())
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.1


def test_filter_preserves_conflicting_columns(spark, odd_corpus):
    docs = jobs.read_documents(spark, odd_corpus)
    filtered_df = drop_divergent(docs)
    assert filtered_df.dtypes == docs.dtypes and {
        row.kept for row in filtered_df.select("kept").collect()
    } == {"mine"}
