"""Quality classifier that labels each line good or bad with a linear-chain conditional random field (CRF).

A line's emission score comes from its own surface features and those of both neighbours; two transition weights
encourage adjacent lines to share a label. A document's score is the length-weighted mean probability of "good" over
its lines.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.annotation import annotate, load_stop_words
from tillhouse.llm.arrays import (
    combine_hashes,
    list_array,
    occurrences,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
)
from tillhouse.llm.text import (
    CHARACTER_CLASSES,
    PUNCTUATION,
    UPPER,
    TextBatch,
    hash_vocabulary,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.storage.scratch import materialize

FEATURES = (
    *(f"{name}_share" for name in CHARACTER_CLASSES),
    "log_words",
    "log_word_length",
    "stop_word_share",
    "recurring_word_share",
    "repeated_phrase_share",
    "is_repeated_line",
    "starts_with_capital",
    "ends_with_punctuation",
    "log_document_words",
)

CHAIN_LINES = 16
"""For training, documents are split into chains of at most this many lines."""

_CHAINS_PER_SEQUENCE = 3
_MAX_ITERATIONS = 200


def extract_line_features(
    texts: TextBatch, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the :data:`FEATURES` and character count of each line that contains a word."""
    lines, words = texts.lines, texts.words
    if not len(lines.starts):
        return np.zeros((0, len(FEATURES))), np.zeros(0)
    bounds = np.append(lines.starts, len(texts.data))
    class_counts = texts.class_counts(
        np.column_stack([lines.starts, lines.ends]).ravel()
    )[::2]
    lengths = class_counts.sum(axis=1)
    word_offsets = np.searchsorted(words.starts, bounds)
    word_counts = np.diff(word_offsets)
    terms, term_ids = texts.find_terms(vocabulary)
    term_offsets = np.searchsorted(terms.starts, bounds)
    is_recurring = (
        occurrences(
            combine_hashes(texts.word_hashes, offsets_to_row_indices(word_offsets))
        )
        > 1
    )
    features = np.column_stack(
        [
            np.sqrt(class_counts / lengths[:, None]),
            np.log(word_counts),
            np.log(lengths / word_counts),
            row_sums(term_ids >= 0, term_offsets)
            / np.maximum(np.diff(term_offsets), 1),
            row_sums(is_recurring, word_offsets) / word_counts,
            row_sums(texts.repeated_words(), word_offsets) / word_counts,
            occurrences(texts.line_hashes) > 1,
            texts.classes[words.starts[word_offsets[:-1]]] == UPPER,
            texts.classes[words.ends[word_offsets[1:] - 1] - 1] == PUNCTUATION,
            np.log(np.diff(words.offsets)[offsets_to_row_indices(lines.offsets)]),
        ]
    )
    return features, lengths


def add_context_features(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Append the previous and next lines' features (zero-padded at chain boundaries) and a bias term."""
    chain_ids = offsets_to_row_indices(offsets)
    prev_features = (
        np.roll(features, 1, axis=0) * (np.diff(chain_ids, prepend=-1) == 0)[:, None]
    )
    next_features = (
        np.roll(features, -1, axis=0) * (np.diff(chain_ids, append=-1) == 0)[:, None]
    )
    return np.column_stack(
        [features, prev_features, next_features, np.ones(len(features))]
    )


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Run exact forward-backward inference on a batch of chains.

    A label sequence's score is the sum of the ``emissions`` of its good lines, ``transitions[0]`` for each bad-to-bad
    transition and ``transitions[1]`` for each good-to-good transition. With two labels, a message is a single log ratio.

    Returns each line's marginal probability of being good, the expected counts of both self-transitions, and the sum
    of the chains' log partition functions.
    """
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths)
    starts = offsets[:-1][longest_first]
    ends = offsets[1:][longest_first] - 1
    active_counts = np.searchsorted(
        -lengths[longest_first], -np.arange(1, lengths.max(initial=0))
    )

    def compute_message(log_odds: np.ndarray) -> np.ndarray:
        return np.logaddexp(log_odds + transitions[1], 0) - np.logaddexp(
            log_odds, transitions[0]
        )

    forward = emissions.copy()
    backward = emissions.copy()
    for step, count in enumerate(active_counts, 1):
        forward[starts[:count] + step] += compute_message(
            forward[starts[:count] + step - 1]
        )
        backward[ends[:count] - step] += compute_message(
            backward[ends[:count] - step + 1]
        )

    is_last = np.diff(offsets_to_row_indices(offsets), append=-1) != 0
    left = forward[~is_last]
    right = backward[np.flatnonzero(~is_last) + 1]
    pair_scores = np.array(
        [np.full(len(left), transitions[0]), left + right + transitions[1], left, right]
    )
    expected_counts = np.exp(pair_scores[:2] - np.logaddexp.reduce(pair_scores)).sum(
        axis=1
    )
    log_partition = np.logaddexp(forward, np.where(is_last, 0, transitions[0])).sum()
    return (
        np.exp(-np.logaddexp(0, emissions - forward - backward)),
        expected_counts,
        log_partition,
    )


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], num_params: int
) -> np.ndarray:
    """Run L-BFGS from the origin with a backtracking line search, for a strictly convex objective and its gradient."""
    params = np.zeros(num_params)
    history = deque(maxlen=20)
    loss, gradient = objective(params)
    for _ in range(_MAX_ITERATIONS):
        if np.abs(gradient).max() < 1e-2:
            break
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        step, grad_diff = (
            history[-1] if history else (gradient / np.linalg.norm(gradient), gradient)
        )
        direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        for step, grad_diff in history:
            direction = (
                direction
                + (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
            )
        while (trial := objective(params + direction))[0] > loss + 1e-4 * (
            gradient @ direction
        ):
            direction = direction / 2
        if trial[0] >= loss:
            break
        history.append((direction, trial[1] - gradient))
        params, (loss, gradient) = params + direction, trial
    return params


@dataclass(frozen=True, eq=False)
class LineModel:
    """A fitted CRF. Features are standardised by ``centre`` and ``scale`` before the ``weights`` are applied."""

    vocabulary: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    stay: np.ndarray


def _fit_chains(
    features: np.ndarray, offsets: np.ndarray, labels: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Fit the emission and transition weights by maximising the L2-regularised log-likelihood of the labels.

    Each chain has a single label, so several are concatenated per sequence to let the CRF observe label changes.
    """
    seq_offsets = np.append(offsets[:-1:_CHAINS_PER_SEQUENCE], offsets[-1])
    inputs = add_context_features(features, seq_offsets)
    is_self_transition = (np.diff(offsets_to_row_indices(seq_offsets)) == 0) & (
        labels[1:] == labels[:-1]
    )
    observed = np.append(
        labels @ inputs, np.bincount(labels[1:][is_self_transition], minlength=2)
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        marginals, expected_counts, log_partition = forward_backward(
            inputs @ params[:-2], params[-2:], seq_offsets
        )
        gradient = (
            np.append(marginals @ inputs, expected_counts)
            - observed
            + l2_penalty * params
        )
        return (
            log_partition - observed @ params + l2_penalty * (params @ params) / 2,
            gradient,
        )

    return _minimize(objective, len(observed))


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    l2_penalty: float = 3.0,
) -> LineModel:
    """Fit the CRF on ``labels`` (``doc_id``, ``quality``: 1 good, 0 bad); each line inherits its document's label.

    The training set is bounded: up to ``max_examples`` labelled documents are sampled by hash, then up to that many of
    their chains of :data:`CHAIN_LINES` lines. The sample is independent of partitioning. Null labels are ignored, and
    duplicate labels are resolved by majority vote, with ties counted as bad. With no examples, every line scores 0.5.
    """
    vocabulary = hash_vocabulary(load_stop_words())
    num_features = len(FEATURES)

    def extract_chains(column):
        texts = TextBatch(column)
        line_offsets = texts.lines.offsets
        counts = -(-np.diff(texts.lines.offsets) // CHAIN_LINES)
        starts = np.repeat(line_offsets[:-1], counts) + CHAIN_LINES * concat_ranges(
            np.zeros_like(counts), counts
        )
        chains = list_array(
            extract_line_features(texts, vocabulary)[0].ravel(),
            np.append(starts, line_offsets[-1]) * num_features,
        )
        return {"chains": list_array(chains, lengths_to_offsets(counts))}

    majority_labels = (
        labels.filter("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg((F.avg("quality") > 0.5).alias("good"))
    )
    matched_labels = majority_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_labels = materialize(
        matched_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    )
    labelled_docs = lookup_join(docs.select("doc_id", "text"), sampled_labels, "doc_id")
    examples = annotate(labelled_docs, extract_chains, "chains array<array<double>>")
    chains = examples.select("doc_id", "good", F.explode("chains").alias("chain"))
    sample = chains.orderBy(F.xxhash64("doc_id", "chain")).limit(max_examples).toArrow()
    if not len(sample):
        return LineModel(
            vocabulary,
            np.zeros(num_features),
            np.ones(num_features),
            np.zeros(3 * num_features + 1),
            np.zeros(2),
        )

    values = sample["chain"].combine_chunks()
    features = values.flatten().to_numpy().reshape(-1, num_features)
    lengths = values.value_lengths().to_numpy() // num_features
    mean = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), 0.05)
    line_labels = np.repeat(sample["good"].to_numpy().astype(np.int64), lengths)
    params = _fit_chains(
        (features - mean) / scale, lengths_to_offsets(lengths), line_labels, l2_penalty
    )
    return LineModel(vocabulary, mean, scale, params[:-2], params[-2:])


def score_quality(docs: DataFrame, model: LineModel) -> DataFrame:
    """Add ``line_scores``, the probability of "good" for each line with a word, and their weighted mean ``score``.

    Scores depend only on the full ``text``, so duplicate rows get the same result. A text that is null or has no words
    has no lines and scores 0.
    """

    def score_batch(column):
        texts = TextBatch(column)
        line_offsets = texts.lines.offsets
        features, lengths = extract_line_features(texts, model.vocabulary)
        emissions = (
            add_context_features((features - model.centre) / model.scale, line_offsets)
            * model.weights
        ).sum(axis=1)
        marginals = forward_backward(emissions, model.stay, line_offsets)[0]
        weighted_sum, total_length = (
            np.bincount(offsets_to_row_indices(line_offsets), weights, len(texts))
            for weights in (marginals * lengths, lengths)
        )
        return {
            "score": weighted_sum / np.maximum(total_length, 1),
            "line_scores": list_array(marginals, line_offsets),
        }

    return annotate(docs, score_batch, "score double, line_scores array<double>")
