"""Batched set similarity search over a trie of ordered sets."""

from __future__ import annotations

from collections.abc import Container, Iterator, Sequence
from fractions import Fraction
from itertools import groupby
from typing import NamedTuple

import numpy as np

from tillhouse.llm.arrays import lengths_to_offsets, offsets_to_row_indices


class WeightedSet(NamedTuple):
    """A set stored as ascending ``tokens``, with ``weights`` giving the number of elements each represents.

    ``size`` also counts the elements that are unique to this set.
    """

    size: int
    tokens: np.ndarray
    weights: np.ndarray


def meets_jaccard_threshold(overlap, size, other_size, threshold: Fraction):
    """Check Jaccard similarity >= ``threshold`` using integer arithmetic. Accepts scalars, arrays or columns."""
    return (
        overlap * threshold.denominator
        >= (size + other_size - overlap) * threshold.numerator
    )


class _ProbeBatch:
    """Probe sets that traverse the trie together, indexed for token membership and remaining weight lookups."""

    def __init__(self, sets: Sequence[WeightedSet]):
        self.sizes = np.array([probe.size for probe in sets])
        self._offsets = lengths_to_offsets([len(probe.tokens) for probe in sets])
        probe_idx = offsets_to_row_indices(self._offsets)
        self._tokens, ranks = np.unique(
            np.concatenate([probe.tokens for probe in sets]), return_inverse=True
        )
        self._holders = np.zeros((len(self._tokens), (len(sets) + 7) // 8), np.uint8)
        np.bitwise_or.at(
            self._holders,
            (ranks, probe_idx >> 3),
            (0x80 >> (probe_idx & 7)).astype(np.uint8),
        )
        self._places = probe_idx * len(self._tokens) + ranks
        self._passed = lengths_to_offsets(
            np.concatenate([probe.weights for probe in sets])
        )

    def holding(self, tokens: np.ndarray, probe_idx: np.ndarray) -> np.ndarray:
        """Return a token-by-probe membership matrix, with 1 where the probe contains the token."""
        ranks = np.searchsorted(self._tokens, tokens, "right") - 1
        bitmaps = self._holders[ranks] * (self._tokens[ranks] == tokens)[:, None]
        return np.unpackbits(bitmaps, axis=1)[:, probe_idx]

    def left_after(self, token: int, probe_idx: np.ndarray) -> np.ndarray:
        rank = np.searchsorted(self._tokens, token, "right")
        suffix_starts = np.searchsorted(
            self._places, probe_idx * len(self._tokens) + rank
        )
        return self._passed[self._offsets[probe_idx + 1]] - self._passed[suffix_starts]


class _Node(NamedTuple):
    """A trie node whose member sets share their first ``depth`` tokens. Its edge starts at ``parent_depth``."""

    members: list[int]
    parent_depth: int
    depth: int


class PrefixTree:
    """A path-compressed trie. Nodes are built lazily during traversal, so pruned subtrees are never materialized."""

    def __init__(self, sets: Sequence[WeightedSet]):
        self._sets = sets
        self._left = [
            token_set.weights.sum() - token_set.weights.cumsum() for token_set in sets
        ]
        self._root = _Node(
            sorted(range(len(sets)), key=lambda member: sets[member].tokens.tolist()),
            0,
            0,
        )

    def _children(self, node: _Node) -> Iterator[_Node]:
        descendants = (
            member
            for member in node.members
            if len(self._sets[member].tokens) > node.depth
        )
        for _, group in groupby(
            descendants, lambda member: self._sets[member].tokens[node.depth]
        ):
            members = list(group)
            first = self._sets[members[0]].tokens
            last = self._sets[members[-1]].tokens
            min_length = min(len(first), len(last))
            mismatches = np.flatnonzero(first[:min_length] != last[:min_length])
            yield _Node(
                members, node.depth, mismatches[0] if len(mismatches) else min_length
            )

    def matches(
        self,
        sets: Sequence[WeightedSet],
        threshold: Fraction,
        owned_tokens: Container[int],
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield trie members with the indices of similar ``sets`` whose first common token is in ``owned_tokens``.

        Each edge's overlap with a probe is computed once for all members below it. A probe is pruned from a subtree
        as soon as its overlap upper bound cannot meet the threshold. That bound is the current overlap plus the
        smaller of the probe's remaining weight and the subtree's maximum remaining weight.
        """
        probes = _ProbeBatch(sets)
        all_probe_idx = np.arange(len(sets))
        stack = [
            (child, all_probe_idx, np.zeros(len(sets), np.int64))
            for child in self._children(self._root)
        ]
        while stack:
            node, active_idx, overlaps = stack.pop()
            path = self._sets[node.members[0]]
            edge = slice(node.parent_depth, node.depth)
            tokens = path.tokens[edge]
            membership = probes.holding(tokens, active_idx)
            had_no_overlap, overlaps = overlaps == 0, overlaps + np.einsum(
                "t,tp->p", path.weights[edge], membership
            )

            max_remaining = max(
                self._left[member][node.depth - 1] for member in node.members
            )
            min_size = min(self._sets[member].size for member in node.members)
            upper_bounds = overlaps + np.minimum(
                probes.left_after(tokens[-1], active_idx), max_remaining
            )
            is_candidate = meets_jaccard_threshold(
                upper_bounds, probes.sizes[active_idx], min_size, threshold
            )
            is_first_match = is_candidate & had_no_overlap & (overlaps > 0)
            is_candidate[is_first_match] = [
                token in owned_tokens
                for token in tokens[
                    membership[:, is_first_match].argmax(axis=0)
                ].tolist()
            ]
            if not is_candidate.any():
                continue
            active_idx, overlaps = active_idx[is_candidate], overlaps[is_candidate]
            for member in node.members:
                if len(self._sets[member].tokens) == node.depth:
                    yield member, active_idx[
                        meets_jaccard_threshold(
                            overlaps,
                            probes.sizes[active_idx],
                            self._sets[member].size,
                            threshold,
                        )
                    ]
            stack += [(child, active_idx, overlaps) for child in self._children(node)]
