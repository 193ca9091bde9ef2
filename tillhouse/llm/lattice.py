"""Subword segmentation lattice for a batch of texts, with path sampling."""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence
from functools import cached_property
from itertools import count
from typing import NamedTuple

import numpy as np

from tillhouse.llm.arrays import (
    binary_array,
    combine_hashes,
    flatten,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
    byte_windows,
)

_END_MARKER = b"\xff"
"""Segment terminator. This byte never occurs in UTF-8, so no piece can match across it."""


class PieceVocabulary:
    """Array-backed subword vocabulary with a byte trie for prefix matching.

    Args:
        piece_bytes: the bytes of each piece, indexed by id, with plain spaces; empty for control symbols.
        log_probabilities: the log probability of each piece, indexed by id.
        piece_to_id: maps the bytes of each piece that may be matched in a text to its id.
        byte_fallback_ids: the id to emit for each byte value when a character has no piece.
        leading_space: whether to prepend a space to each text.
    """

    def __init__(
        self,
        piece_bytes: Sequence[bytes],
        log_probabilities: np.ndarray,
        piece_to_id: Mapping[bytes, int],
        byte_fallback_ids: Sequence[int],
        leading_space: bool,
    ):
        self.log_probabilities = log_probabilities
        self.leading_space = leading_space
        self.lengths = np.array([len(piece) for piece in piece_bytes])
        self._starts = lengths_to_offsets(self.lengths)
        self._data = np.frombuffer(b"".join(piece_bytes), np.uint8)

        prefixes = sorted(
            {piece[:end] for piece in piece_to_id for end in range(2, len(piece) + 1)}
        )
        states = {
            prefix: state
            for state, prefix in enumerate(
                [bytes([byte]) for byte in range(256)] + prefixes
            )
        }
        self._arcs = np.array(
            [states[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes], np.int32
        )
        options = []
        for prefix in states:
            matches = [
                prefix[:end]
                for end in range(len(prefix), 0, -1)
                if prefix[:end] in piece_to_id
            ]
            has_char_piece = matches and len(matches[-1].decode()) == 1
            options.append(
                [piece_to_id[piece] for piece in matches]
                + ([] if has_char_piece else [byte_fallback_ids[prefix[0]]])
            )
        self.option_offsets = lengths_to_offsets([len(ids) for ids in options])
        self.options = np.array(
            [piece_id for ids in options for piece_id in ids], np.int32
        )

        self.joinable = np.zeros(1 << 16, bool)
        self.joinable[0x8000:0xC000] = True
        self.joinable[
            [int.from_bytes(prefix[-2:], "little") for prefix in prefixes]
        ] = True

    @cached_property
    def _transitions(self) -> np.ndarray:
        table = np.zeros(
            (len(self._arcs) + 256) << 8, np.min_scalar_type(len(self._arcs) + 256)
        )
        table[self._arcs] = np.arange(256, len(self._arcs) + 256)
        return table

    def deepest_states(self, data: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the deepest trie state reached from each position. Its ``options`` are the pieces that match there."""
        states = data[positions].astype(np.int64)
        indices = np.arange(len(positions))
        current = states
        while len(indices):
            positions = positions + 1
            current = self._transitions[current << 8 | data[positions]].astype(np.int64)
            active = np.flatnonzero(current)
            indices = indices[active]
            positions = positions[active]
            current = current[active]
            states[indices] = current
        return states

    def spell(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Decode rows of ids into rows of bytes."""
        lengths = self.lengths[ids]
        starts = self._starts[ids]
        if self.leading_space:
            non_empty = np.flatnonzero(lengths)
            bounds = np.searchsorted(non_empty, offsets)
            first_pieces = non_empty[bounds[:-1][np.diff(bounds) > 0]]
            first_pieces = first_pieces[self._data[starts[first_pieces]] == 0x20]
            starts[first_pieces] += 1
            lengths[first_pieces] -= 1
        return self._data[concat_ranges(starts, lengths)], lengths_to_offsets(
            row_sums(lengths, offsets)
        )


class SampledPaths(NamedTuple):
    """One sampled path through every segment of every text: its ``edges`` and their start byte offsets (``places``)."""

    edges: np.ndarray
    places: np.ndarray


class Segmentation(NamedTuple):
    ids: np.ndarray
    log_probability: float
    log_inclusion: float


class Lattice:
    """All segmentations of a batch of texts.

    A path's probability is proportional to the product of its piece probabilities, raised to the power ``alpha``.

    Texts are split into *segments* (roughly words) at byte boundaries that no piece spans. Nodes and edges are built
    once per distinct segment. A backward pass then computes each edge's exact probability given its source node.
    """

    def __init__(
        self,
        vocabulary: PieceVocabulary,
        data: np.ndarray,
        offsets: np.ndarray,
        alpha: float,
    ):
        if vocabulary.leading_space:
            non_empty = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][non_empty], 0x20)
            offsets = offsets + lengths_to_offsets(non_empty)
        self._offsets = offsets
        is_boundary = np.append(True, ~vocabulary.joinable[byte_windows(data, 2)[:-1]])
        is_boundary[offsets] = True
        self._bounds = np.flatnonzero(is_boundary)
        segments = binary_array(data, self._bounds).dictionary_encode()
        segment_bytes, starts = flatten(segments.dictionary, after=_END_MARKER)
        self._first_nodes = starts[segments.indices.to_numpy()]

        inner_nodes = np.delete(np.arange(len(segment_bytes)), starts[1:] - 1)
        states = vocabulary.deepest_states(segment_bytes, inner_nodes)
        self._degrees = np.zeros(len(segment_bytes), np.int32)
        self._degrees[inner_nodes] = np.diff(vocabulary.option_offsets)[states]
        self._first_edges = lengths_to_offsets(self._degrees)
        self._ids = vocabulary.options[
            concat_ranges(vocabulary.option_offsets[states], self._degrees[inner_nodes])
        ]
        self._nodes = offsets_to_row_indices(self._first_edges).astype(np.int32)
        self._lengths = np.maximum(vocabulary.lengths, 1).astype(np.int32)[self._ids]

        scores = alpha * vocabulary.log_probabilities[self._ids]
        log_beta = np.zeros(len(segment_bytes))
        nodes = starts[1:] - 2
        while len(nodes):
            degrees = self._degrees[nodes]
            edges = concat_ranges(self._first_edges[nodes], degrees)
            suffix_scores = (
                scores[edges] + log_beta[self._nodes[edges] + self._lengths[edges]]
            )
            log_beta[nodes] = np.logaddexp.reduceat(
                suffix_scores, lengths_to_offsets(degrees)[:-1]
            )
            scores[edges] = suffix_scores - np.repeat(log_beta[nodes], degrees)
            nodes = nodes[self._degrees[nodes - 1] > 0] - 1
        self._log_shares = scores
        self._shares = np.exp(scores)
        with np.errstate(divide="ignore"):
            self._log_others = np.log(-np.expm1(scores))

    def draw(self, seeds: np.ndarray) -> SampledPaths:
        """Sample paths through all segments at once. A text's path depends only on the text and its seed."""
        segment_offsets = np.searchsorted(self._bounds, self._offsets)
        positions = self._bounds[:-1]
        nodes = self._first_nodes
        text_indices = offsets_to_row_indices(segment_offsets)
        random_bits = combine_hashes(
            seeds[text_indices], positions - self._offsets[text_indices]
        )
        sampled_edges = np.full(self._offsets[-1], -1, np.int32)
        while len(nodes):
            edges = self._first_edges[nodes]
            max_steps = self._degrees[nodes] - 1
            residual = (random_bits >> 11) * 2.0**-53 - self._shares[edges]
            pending = np.flatnonzero((residual >= 0) & (max_steps > 0))
            step = 1
            while len(pending):
                edges[pending] += 1
                residual[pending] -= self._shares[edges[pending]]
                pending = pending[
                    (residual[pending] >= 0) & (max_steps[pending] > step)
                ]
                step = step + 1
            sampled_edges[positions], lengths = edges, self._lengths[edges]
            nodes = nodes + lengths
            positions = positions + lengths
            active = np.flatnonzero(self._degrees[nodes])
            nodes = nodes[active]
            positions = positions[active]
            random_bits = mix64(random_bits[active])
        positions = np.flatnonzero(sampled_edges >= 0)
        return SampledPaths(sampled_edges[positions].astype(np.int64), positions)

    def _siblings(self, excluded: tuple[int, ...]) -> list[int]:
        node = self._nodes[excluded[0]]
        return [
            edge
            for edge in range(self._first_edges[node], self._first_edges[node + 1])
            if edge not in excluded
        ]

    def _dive(
        self,
        text_index: int,
        prefix: np.ndarray,
        excluded: tuple[int, ...],
        sample: SampledPaths,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Sample a path that starts with ``prefix``, avoids ``excluded`` edges and takes its suffix from ``sample``."""
        resampled = []
        candidates = self._siblings(excluded) if excluded else []
        while candidates:
            edge = candidates[
                (
                    self._log_shares[candidates] + rng.gumbel(size=len(candidates))
                ).argmax()
            ]
            resampled.append(edge)
            node = self._nodes[edge] + self._lengths[edge]
            candidates = list(
                range(self._first_edges[node], self._first_edges[node + 1])
            )
        head = np.concatenate([prefix, np.array(resampled, np.int64)])
        head_end = self._offsets[text_index] + self._lengths[head].sum()
        start, end = sample.places.searchsorted(
            [head_end, self._offsets[text_index + 1]]
        )
        return np.concatenate([head, sample.edges[start:end]])

    def top_paths(
        self, text_index: int, samples: Sequence[SampledPaths], rng: np.random.Generator
    ) -> list[Segmentation]:
        """Sample up to ``len(samples)`` paths of a text without replacement, using the Gumbel-top-k trick.

        This is A* search with top-down Gumbel sampling (Maddison et al., 2014; Kool et al., 2019). The heap holds
        sets of paths, each ranked by the perturbed score of its best path. That bound is exact, so the search expands
        that path directly. At each of its edges, the paths that branch off form a new set, with noise truncated at
        the parent's. The best score left on the heap is the threshold for the inclusion probabilities.
        """
        tiebreaker, results = count(), []
        heap = [(-rng.gumbel(), next(tiebreaker), np.zeros(0, np.int64), ())]
        while heap and len(results) < len(samples):
            cost, _, prefix, excluded = heapq.heappop(heap)
            path = self._dive(text_index, prefix, excluded, samples[len(results)], rng)
            edge_log_probs = self._log_shares[path]
            remaining = len(samples) - len(results)
            results.append((path, edge_log_probs.sum()))

            branch_log_probs = self._log_others[path[len(prefix) :]]
            if excluded:
                branch_log_probs[0] = np.logaddexp.reduce(
                    self._log_shares[self._siblings((*excluded, path[len(prefix)]))]
                )
            log_masses = (edge_log_probs.cumsum() - edge_log_probs)[
                len(prefix) :
            ] + branch_log_probs
            costs = np.log(rng.standard_exponential(len(log_masses))) - log_masses
            best_branches = (
                costs.argpartition(remaining)[:remaining]
                if len(costs) > remaining
                else range(len(costs))
            )
            for branch in best_branches:
                if costs[branch] < np.inf:
                    depth = len(prefix) + branch
                    child_excluded = (*(excluded if branch == 0 else ()), path[depth])
                    heapq.heappush(
                        heap,
                        (
                            np.logaddexp(cost, costs[branch]),
                            next(tiebreaker),
                            path[:depth],
                            child_excluded,
                        ),
                    )
        threshold = -heap[0][0] if heap else -np.inf
        return [
            Segmentation(
                self._ids[path], log_prob, _log_inclusion(log_prob - threshold)
            )
            for path, log_prob in results
        ]


def _log_inclusion(margin: float) -> float:
    """Return log P(``margin`` + Gumbel noise > 0), using the asymptotic limit for extreme values."""
    return margin if margin < -30 else np.log(-np.expm1(-np.exp(min(margin, 30))))
