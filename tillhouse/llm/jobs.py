"""Jobs that run each operator with production parameters on the ``documents`` table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import (
    divergence,
    hilbert_shards,
    jaccard_join,
    language_id,
    licenses,
    line_crf,
    mixing,
    repeated_passages,
    segmentation,
    spot_signatures,
)
from tillhouse.storage.scratch import materialize

SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_REPEATS = 2.0

NUM_FOLDS = 5


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def held_out() -> Column:
    """Flag the 20% of IDs held out from training for model evaluation. Null IDs are always held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0, F.lit(True)
    ).alias("held_out")


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's surface counts, distances from the nearest language profile and ``kept`` flag."""
    docs = read_documents(spark, data_dir)
    return divergence.apply_quality_rules(
        docs.select("doc_id", "text"), divergence.fit_language_profiles(docs)
    ).drop("text")


def group_near_duplicates(
    spark: SparkSession, data_dir: str, width: int = 4, threshold: float = 0.85
) -> DataFrame:
    """Return each document's near-duplicate component and link count, by Jaccard similarity of word shingles."""
    return jaccard_join.near_duplicate_components(
        read_documents(spark, data_dir), width, threshold
    )


def group_by_spot_signatures(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Assign each document to a near-duplicate cluster using the spot signatures of its prose."""
    signatures = spot_signatures.spot_signatures("text").alias("signatures")
    return spot_signatures.cluster_by_signatures(
        read_documents(spark, data_dir).select("doc_id", signatures), threshold
    )


def find_licenses(
    spark: SparkSession, data_dir: str, license_folder: str | None = None
) -> DataFrame:
    """Detect known license texts and license declarations in each document.

    Each ``<identifier>.txt`` file in ``license_folder`` adds one license to the built-in set.
    """
    known_licenses = licenses.built_in_licenses(spark)
    if license_folder is not None:
        known_licenses = known_licenses.unionByName(
            licenses.read_licenses(spark, license_folder)
        )
    return licenses.scan_licenses(
        read_documents(spark, data_dir), licenses.license_digests(known_licenses)
    )


def classify_quality(
    spark: SparkSession, data_dir: str, cutoff: float = 0.3
) -> DataFrame:
    """Score each document's quality from 0 to 1 with a model trained on the ``labels`` outside the holdout set."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    model = line_crf.fit_line_model(
        docs, spark.read.parquet(f"{data_dir}/labels.parquet").filter(~held_out())
    )
    predicted = (F.col("score") >= cutoff).cast("int").alias("predicted")
    n_bad_lines = F.size(F.filter("line_scores", lambda score: score < 0.5)).alias(
        "n_bad_lines"
    )
    scored = line_crf.score_quality(docs, model)
    return scored.select(
        "doc_id",
        held_out(),
        "score",
        predicted,
        F.size("line_scores").alias("n_lines"),
        n_bad_lines,
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the ``lang`` labels outside the holdout set."""
    docs = read_documents(spark, data_dir)
    model = language_id.fit_language_model(docs.filter(~held_out()))
    predictions = language_id.identify_language(docs.select("doc_id", "text"), model)
    return predictions.select("doc_id", held_out(), "lang_pred", "score")


def plan_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Assign each document a shard and slot along a Hilbert curve over language, source and size.

    Shards are balanced by row count. ``size`` is the text's byte length plus a separator, and ``text_crc32`` is a
    checksum for readers to verify; null text is treated as empty. Adding shards recomputes all range boundaries, so
    ``grown_shard`` is null.
    """
    text = F.coalesce("text", F.lit(""))
    metadata_cols = (F.octet_length(text).cast("long") + 1).alias("size"), F.crc32(
        text
    ).alias("text_crc32")
    metadata = materialize(
        read_documents(spark, data_dir).select(
            "doc_id", "lang", "source", *metadata_cols
        )
    )
    sharded = hilbert_shards.assign_shards(
        metadata, ["lang", "source", "size"], shards, ties=["text_crc32", "doc_id"]
    )
    shard_exprs = (
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
        "curve_index",
    )
    return sharded.selectExpr("doc_id", "size", "text_crc32", *shard_exprs)


def measure_repeated_passages(
    spark: SparkSession, data_dir: str, length: int = repeated_passages.PASSAGE_BYTES
) -> DataFrame:
    """Count the bytes removed from each document as duplicates of earlier documents' passages, and hash the rest."""
    deduplicated = repeated_passages.find_repeated_passages(
        read_documents(spark, data_dir).select("doc_id", "text"), length
    )
    summary_exprs = (
        "CAST(size(removed_spans) AS long) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )
    return deduplicated.selectExpr("doc_id", "n_bytes", "n_removed", *summary_exprs)


def plan_source_mix(
    spark: SparkSession,
    data_dir: str,
    budget: float = MIX_BUDGET,
    max_repeats: float = MAX_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """Plan how many words to sample from each document, weighting the sorted sources 3, 1, 2 round-robin."""
    size = mixing.word_count("text").alias("size")
    doc_sizes = materialize(
        read_documents(spark, data_dir).select("doc_id", "source", size)
    )
    targets = mixing.source_targets(
        doc_sizes,
        mixing.assign_round_robin_weights(doc_sizes, SOURCE_WEIGHTS),
        budget,
        max_repeats,
    )
    mix_plan = mixing.plan_mix(doc_sizes, targets, seed)
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def sample_token_ids(
    spark: SparkSession,
    data_dir: str,
    model_file: str | None = None,
    samples: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Sample distinct SentencePiece segmentations of each document, verifying each with a round-trip decode."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    vocabulary = segmentation.load_vocabulary(model_file)
    return segmentation.sample_segmentations(docs, vocabulary, samples, seed=seed).drop(
        "text"
    )


JOBS = (
    judge_quality,
    group_near_duplicates,
    group_by_spot_signatures,
    find_licenses,
    classify_quality,
    identify_languages,
    plan_shards,
    measure_repeated_passages,
    plan_source_mix,
    sample_token_ids,
)
