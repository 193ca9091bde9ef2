"""Two-stage language identification: predict the language family, then the language within it.

Both stages use voting among one-vs-one linear SVMs on hashed byte n-grams. The SVM for two closely related languages
is trained on only those two, so its weights focus on the features that distinguish them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.annotation import annotate
from tillhouse.llm.arrays import (
    binary_array,
    flatten,
    offsets_to_row_indices,
    byte_windows,
)
from tillhouse.llm.text import CASELESS, MARK, TextBatch
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import leading_rows
from tillhouse.storage.scratch import materialize

UNDETERMINED = "und"

# ISO 639-1 codes by family. An unlisted language is treated as its own family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
}

_FEATURE_BITS = 12
_NUM_FEATURES = 1 << _FEATURE_BITS
_NGRAM_BYTES = (2, 4)
_ALL_FAMILIES = ""
_SVM_SCHEMA = "contest string, first string, second string, weights binary"


def extract_ngram_features(lowercase_texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's unit vector of square-root n-gram frequencies, and whether the text contains a letter.

    Each run of non-letters collapses to one space, so digits and symbols carry no weight.
    """
    texts = TextBatch(lowercase_texts)
    is_letter = texts.classes <= MARK
    positions = np.flatnonzero(is_letter | np.roll(is_letter, 1))
    offsets = np.searchsorted(positions, texts.offsets)
    ngrams = byte_windows(
        np.where(is_letter, texts.data, np.uint8(0x20))[positions], 4
    )[:-1].copy()
    for valid_bytes in (3, 2, 1):
        ngrams[offsets[1:][np.diff(offsets) >= valid_bytes] - valid_bytes] &= (
            1 << 8 * valid_bytes
        ) - 1
    row_offsets = offsets_to_row_indices(offsets) << _FEATURE_BITS
    counts = 0
    for size in _NGRAM_BYTES:
        hashes = (ngrams & np.uint32((1 << 8 * size) - 1)) * np.uint32(
            0x9E3779B1
        ) >> 32 - _FEATURE_BITS
        counts += np.bincount(
            row_offsets + hashes, minlength=len(texts) * _NUM_FEATURES
        ).reshape(-1, _NUM_FEATURES)
    frequencies = counts.astype(np.float32) / np.maximum(
        counts.sum(axis=1, keepdims=True), 1
    ).astype(np.float32)
    return (
        np.sqrt(frequencies),
        np.minimum.reduceat(texts.classes, texts.offsets[:-1]) <= CASELESS,
    )


def fit_linear_svm(
    vectors: np.ndarray, labels: np.ndarray, cost: float, epochs: int = 30
) -> np.ndarray:
    """Fit linear SVM weights on unit vectors, using hinge loss and dual coordinate descent (Hsieh et al., 2008)."""
    weights = np.zeros(vectors.shape[1], np.float32)
    duals = np.zeros(len(vectors))
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        slack = 1 - labels * (vectors @ weights)
        active_indices = np.flatnonzero(
            np.abs(np.clip(duals + slack, 0, cost) - duals) > 0.01
        )
        for index in rng.permutation(active_indices):
            dual = min(
                max(duals[index] + 1 - labels[index] * (vectors[index] @ weights), 0),
                cost,
            )
            weights += (
                np.float32((dual - duals[index]) * labels[index]) * vectors[index]
            )
            duals[index] = dual
    return weights


@dataclass(frozen=True, eq=False)
class OneVsOneClassifier:
    """One linear SVM per pair of class labels in ``rivals``. A positive margin predicts the pair's first class."""

    rivals: tuple[str, ...]
    machines: Mapping[tuple[str, str], np.ndarray]

    def decide(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the class with the most votes and its lowest pairwise confidence, which also breaks ties."""
        votes = np.zeros((len(self.rivals), len(vectors)))
        min_confidence = np.ones((len(self.rivals), len(vectors)))
        for pair, weights in self.machines.items():
            confidence = 1 / (
                1 + np.exp(-3 * np.einsum("ij,j->i", vectors, weights).astype(float))
            )
            for class_index, class_confidence in zip(
                map(self.rivals.index, pair), (confidence, 1 - confidence), strict=True
            ):
                votes[class_index] += class_confidence > 0.5
                min_confidence[class_index] = np.minimum(
                    min_confidence[class_index], class_confidence
                )
        best_indices = (2 * votes + min_confidence).argmax(axis=0)
        return (
            np.array(self.rivals, object)[best_indices],
            min_confidence[best_indices, np.arange(len(vectors))],
        )


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A language family classifier, plus one language classifier per family."""

    families: OneVsOneClassifier
    languages: Mapping[str, OneVsOneClassifier]


def _bottom_k_sample(labeled_docs: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` smallest distinct ``draw`` hashes per language.

    Hashes are uniform, so the cutoff can be estimated from a language's size. After prefiltering on it, a task only
    ranks about ``2 * count`` rows per language.
    """
    hashes = materialize(labeled_docs.select("lang", "draw").distinct())
    with_counts = lookup_join(
        hashes, materialize(hashes.groupBy("lang").count()), "lang"
    )
    candidates = with_counts.filter(
        (F.col("draw") / 2.0**64 + 0.5) * F.col("count") <= 2 * count + 100
    )
    return materialize(
        leading_rows(candidates, ["lang"], ["draw"], count).select("draw")
    )


def _sample_training_examples(
    docs: DataFrame, max_examples: int, families: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Sample up to ``max_examples`` rows of ``(contest, rival, draw, vector)`` per language and per family.

    ``contest`` identifies the classifier, ``rival`` is the class label and ``draw`` is the sampling hash.
    """

    def featurize(lowercase_texts):
        vectors, has_letter = extract_ngram_features(lowercase_texts)
        packed = binary_array(
            vectors.view(np.uint8).ravel(),
            np.arange(len(vectors) + 1) * vectors.strides[0],
        )
        return {"vector": packed, "has_letter": has_letter}

    labeled_docs = docs.filter("lang IS NOT NULL AND text <> ''").selectExpr(
        "lang", "text", "xxhash64(lang, text) AS draw"
    )
    sample = lookup_join(
        labeled_docs, _bottom_k_sample(labeled_docs, max_examples), "draw", "left_semi"
    ).dropDuplicates(["draw"])
    sample = annotate(
        sample, featurize, "vector binary, has_letter boolean", [F.lower("text")]
    ).filter("has_letter")
    family_cases = (
        F.when(F.col("lang").isin(*languages), family)
        for family, languages in families.items()
    )
    sample = sample.withColumn(
        "family", F.coalesce(*family_cases, F.concat(F.lit("only "), "lang"))
    )
    stack_expr = (
        f"stack(2, '{_ALL_FAMILIES}', family, family, lang) AS (contest, rival)"
    )
    examples = sample.selectExpr(stack_expr, "draw", "vector")
    return materialize(
        leading_rows(examples, ["contest", "rival"], ["draw"], max_examples).drop(
            "position"
        )
    )


def fit_language_model(
    docs: DataFrame,
    max_examples: int = 1000,
    cost: float = 10.0,
    families: Mapping[str, Sequence[str]] = FAMILIES,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``. Each class pair is trained independently on the executors.

    Training uses a hash-based sample of at most ``max_examples`` distinct texts per language and per family, so
    neither a majority language nor duplicates can dominate it. Rows with a null ``lang`` or without letters are
    ignored.
    """

    def train_pair(key, table):
        classifier_name, positive_label, negative_label = (part.as_py() for part in key)
        table = table.sort_by("draw")
        vectors = (
            flatten(table["vector"])[0].view(np.float32).reshape(-1, _NUM_FEATURES)
        )
        weights = fit_linear_svm(
            vectors, np.where(table["rival"].to_numpy() == positive_label, 1, -1), cost
        )
        return pa.table(
            {
                "contest": [classifier_name],
                "first": [positive_label],
                "second": [negative_label],
                "weights": [weights.tobytes()],
            }
        )

    examples = _sample_training_examples(docs, max_examples, families)
    label_sets = materialize(
        examples.groupBy("contest").agg(
            F.sort_array(F.collect_set("rival")).alias("rivals")
        )
    )
    pair_examples = lookup_join(examples, label_sets, "contest").withColumn(
        "other", F.explode(F.array_remove("rivals", F.col("rival")))
    )
    pair_examples = pair_examples.withColumns(
        {"first": F.least("rival", "other"), "second": F.greatest("rival", "other")}
    )
    trained = (
        pair_examples.drop("rivals", "other")
        .groupBy("contest", "first", "second")
        .applyInArrow(train_pair, _SVM_SCHEMA)
    )
    svm_weights = {
        tuple(row[:3]): np.frombuffer(row.weights, np.float32)
        for row in trained.collect()
    }
    classifiers = {
        name: OneVsOneClassifier(
            tuple(labels),
            {pair: svm_weights[(name, *pair)] for pair in combinations(labels, 2)},
        )
        for name, labels in label_sets.collect()
    }
    return LanguageModel(
        classifiers.pop(_ALL_FAMILIES, OneVsOneClassifier((), {})), classifiers
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1, the product of the family and language confidences.

    Predictions use the full ``text`` and no other column, so duplicate rows get the same result. Text that is null or
    has no letters gets ``und`` and 0, as does every text if the model has no languages. Exact ties go to the label
    that sorts first.
    """

    def predict_batch(lowercase_texts):
        vectors, has_letter = extract_ngram_features(lowercase_texts)
        languages = np.full(len(vectors), UNDETERMINED, object)
        scores = np.zeros(len(vectors))
        if model.languages:
            families, family_confidence = model.families.decide(vectors)
            for family, classifier in model.languages.items():
                in_family = has_letter & (families == family)
                languages[in_family], scores[in_family] = classifier.decide(
                    vectors[in_family]
                )
            scores *= family_confidence
        return {"lang_pred": languages, "score": scores}

    return annotate(
        docs, predict_batch, "lang_pred string, score double", [F.lower("text")]
    )
