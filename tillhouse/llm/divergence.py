"""Quality filter: reject documents whose character or common-word distribution diverges from every language profile.

Profiles are fitted on the corpus itself, so they match its languages and scripts without any labels. One pass fits
the profiles and a second scores the documents; neither shuffles the text column.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillhouse.llm.annotation import annotate, load_stop_words
from tillhouse.llm.arrays import distinct, list_array, offsets_to_row_indices, row_sums
from tillhouse.llm.text import CHARACTER_CLASSES, TextBatch, hash_vocabulary
from tillhouse.operators.ranking import leading_rows

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_QUALITY_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "kept boolean, reference_lang string, character_distance double, word_distance double"
)
_IS_SYMBOL = bytes(byte in b"#*$%&|<>" for byte in range(256))
_NUM_CLASSES = len(CHARACTER_CLASSES)


@dataclass(frozen=True)
class LanguageProfile:
    """A language's average histograms. The last bin of ``word_shares`` covers all words not in ``common_words``."""

    lang: str | None
    class_shares: tuple[float, ...]
    common_words: tuple[str, ...]
    word_shares: tuple[float, ...]


def jensen_shannon(counts: np.ndarray, reference_probs: Sequence[float]) -> np.ndarray:
    """Return each row's Jensen-Shannon distance (0 to 1) from the reference distribution, or NaN for an empty row."""
    with np.errstate(invalid="ignore"):
        p = counts / counts.sum(axis=1, keepdims=True)

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)

    q = np.array(reference_probs)
    return np.sqrt(np.clip(entropy((p + q) / 2) - (entropy(p) + entropy(q)) / 2, 0, 1))


def _adjust_limit(counts: np.ndarray, limit: float) -> np.ndarray:
    """Widen the distance limit to allow for sampling noise at each row's size, up to three standard deviations."""
    dof = counts.shape[1] - 1
    sampling_noise = (dof + 3 * np.sqrt(2 * dof)) / (
        8 * np.log(2) * np.maximum(counts.sum(axis=1), 1)
    )
    return np.sqrt(limit**2 + sampling_noise)


def _check_length_guards(texts: TextBatch) -> dict[str, np.ndarray]:
    n_words = np.diff(texts.words.offsets)
    n_repeated = row_sums(texts.repeated_words(), texts.words.offsets)
    failed = (n_words < MIN_WORDS) | (100 * n_repeated > MAX_REPEAT_PERCENT * n_words)
    return {"n_words": n_words, "n_repeat_words": n_repeated, "base_failed": failed}


def _surface_counts(texts: TextBatch) -> dict[str, np.ndarray]:
    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), texts.offsets))

    distinct_line_rows = offsets_to_row_indices(texts.lines.offsets)[
        distinct(texts.line_hashes)[0]
    ]
    word_bytes = row_sums(texts.words.ends - texts.words.starts, texts.words.offsets)
    return {
        "word_chars": word_bytes - count_per_text(~texts.starts_character),
        "n_symbols": count_per_text(
            np.frombuffer(texts.data.tobytes().translate(_IS_SYMBOL), bool)
        ),
        "n_dup_lines": np.diff(texts.lines.offsets)
        - np.bincount(distinct_line_rows, minlength=len(texts)),
    }


def _term_counts(texts: TextBatch, vocabulary: np.ndarray) -> np.ndarray:
    """Return the document-term count matrix, with out-of-vocabulary terms counted in the last column."""
    terms, vocab_indices = texts.find_terms(vocabulary)
    n_bins = len(vocabulary) + 1
    flat_indices = (
        offsets_to_row_indices(terms.offsets) * n_bins + vocab_indices % n_bins
    )
    return np.bincount(flat_indices, minlength=len(texts) * n_bins).reshape(-1, n_bins)


def fit_language_profiles(
    docs: DataFrame, n_common_words: int = 16, candidates: Sequence[str] | None = None
) -> list[LanguageProfile]:
    """Fit one profile per ``lang`` value, including null, on the documents that pass the length guards.

    Texts are deduplicated per language and weighted equally, so duplicates and very long texts cannot skew a profile.
    Each profile keeps the ``n_common_words`` most frequent ``candidates``, which default to Spark's stop words for
    fourteen languages.
    """
    candidates = load_stop_words() if candidates is None else sorted(set(candidates))
    vocabulary = hash_vocabulary(candidates)

    def compute_histograms(column):
        texts = TextBatch(column)
        class_counts = texts.class_counts(texts.offsets)
        term_counts = _term_counts(texts, vocabulary)
        counts = np.hstack([class_counts, term_counts[:, :-1]])
        counts[_check_length_guards(texts)["base_failed"]] = 0
        rows, bins = np.nonzero(counts)
        totals = np.where(
            bins < _NUM_CLASSES,
            class_counts.sum(axis=1)[rows],
            term_counts.sum(axis=1)[rows],
        )
        frequencies = pa.StructArray.from_arrays(
            [bins, counts[rows, bins] * 10**6 // totals], ["bin", "millionths"]
        )
        return {
            "votes": list_array(
                frequencies, np.searchsorted(rows, np.arange(len(texts) + 1))
            )
        }

    histograms = annotate(
        docs.select("lang", "text"),
        compute_histograms,
        "votes array<struct<bin: long, millionths: long>>",
    )
    deduplicated = (
        histograms.filter("size(votes) > 0")
        .groupBy("lang", F.xxhash64("text"))
        .agg(F.first("votes").alias("votes"))
    )
    agg_exprs = F.sum("millionths").alias("total"), F.sum(
        F.floor(F.sqrt("millionths"))
    ).alias("roots")
    totals = (
        deduplicated.select("lang", F.inline("votes"))
        .groupBy("lang", "bin")
        .agg(*agg_exprs)
    )
    top_bins = leading_rows(
        totals,
        ["lang"],
        [F.col("bin") >= _NUM_CLASSES, F.desc("total"), "bin"],
        _NUM_CLASSES + n_common_words,
    )
    bins_by_lang = defaultdict(list)
    for row in top_bins.collect():
        bins_by_lang[row.lang].append(row)
    return [
        _build_profile(lang, bins_by_lang[lang], candidates)
        for lang in sorted(bins_by_lang, key=lambda lang: (lang is None, lang))
    ]


def _build_profile(
    lang: str | None, bins: Sequence[Row], candidates: Sequence[str]
) -> LanguageProfile:
    """Build a profile from bin totals, averaging square roots of class frequencies to dampen symbol-heavy outliers."""
    class_weights = np.zeros(_NUM_CLASSES)
    total_weight = sum(row.total for row in bins if row.bin < _NUM_CLASSES)
    word_shares = {}
    for row in sorted(bins, key=lambda row: row.bin):
        if row.bin < _NUM_CLASSES:
            class_weights[row.bin] = row.roots**2
        else:
            word_shares[candidates[row.bin - _NUM_CLASSES]] = row.total / total_weight
    oov_share = max(1 - sum(word_shares.values()), 0)
    return LanguageProfile(
        lang,
        tuple((class_weights / class_weights.sum()).tolist()),
        tuple(word_shares),
        (*word_shares.values(), oov_share),
    )


def apply_quality_rules(
    docs: DataFrame,
    profiles: Sequence[LanguageProfile],
    character_limit: float = 0.16,
    word_limit: float = 0.25,
) -> DataFrame:
    """Add surface counts, distances from the nearest language profile and a ``kept`` flag to every row.

    - ``n_words``: word count; ``word_chars``: code points in words; ``n_symbols``: occurrences of any of ``#*$%&|<>``;
      ``n_dup_lines``: non-blank lines that duplicate an earlier line; ``n_repeat_words``: words covered by a trigram
      that occurs more than once in the text.
    - ``base_failed``: fewer than 50 words, or more than half repeated, which is too little data for a histogram.
    - ``character_distance`` and ``word_distance``: Jensen-Shannon distances from the ``reference_lang`` profile.
      The nearest profile is used, so a document is never rejected for a wrong or missing ``lang``.
    - ``kept``: not ``base_failed``, and both distances within their limits, which are wider for shorter texts.

    Null text is treated as empty and rejected. Text without letters has a null ``word_distance`` and is rejected.
    If ``profiles`` is empty, the distances are null and only the length guards apply. Duplicate rows get the same
    result, and ties between profiles go to the first.
    """
    words = sorted({word for profile in profiles for word in profile.common_words})
    vocabulary = hash_vocabulary(words)

    def score_batch(column):
        texts = TextBatch(column)
        guards = _check_length_guards(texts)
        class_counts = texts.class_counts(texts.offsets)
        term_counts = _term_counts(texts, vocabulary)
        nearest_lang = np.full(len(texts), None)
        best_distances = np.full((2, len(texts)), np.nan)
        best_ratio = np.full(len(texts), np.inf if profiles else 0)
        for profile in profiles:
            common_counts = term_counts[
                :, [words.index(word) for word in profile.common_words]
            ]
            histogram = np.column_stack(
                [common_counts, term_counts.sum(axis=1) - common_counts.sum(axis=1)]
            )
            character_distance = jensen_shannon(class_counts, profile.class_shares)
            distances = np.array(
                [character_distance, jensen_shannon(histogram, profile.word_shares)]
            )
            limit_ratio = (
                distances
                / [
                    _adjust_limit(class_counts, character_limit),
                    _adjust_limit(histogram, word_limit),
                ]
            ).max(axis=0)
            is_closer = limit_ratio < best_ratio
            (
                nearest_lang[is_closer],
                best_distances[:, is_closer],
                best_ratio[is_closer],
            ) = (profile.lang, distances[:, is_closer], limit_ratio[is_closer])
        return {
            **guards,
            **_surface_counts(texts),
            "kept": ~guards["base_failed"] & (best_ratio <= 1),
            "reference_lang": nearest_lang,
            "character_distance": np.ma.masked_invalid(best_distances[0]),
            "word_distance": np.ma.masked_invalid(best_distances[1]),
        }

    return annotate(docs, score_batch, _QUALITY_SCHEMA)


def drop_divergent(docs: DataFrame) -> DataFrame:
    """Fit language profiles on ``docs`` and return the rows that pass the quality rules, unchanged."""
    scored = apply_quality_rules(
        docs.select("text", F.struct("*").alias("row")), fit_language_profiles(docs)
    )
    return scored.filter("kept").select("row.*")
