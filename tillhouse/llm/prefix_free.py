"""Prefix-free parsing (Boucher et al., 2019) and suffix sorting based on it.

A *trigger* is a fixed-length string selected by a rolling hash of its content alone. A *phrase* runs from the start
of one trigger to the end of the next. Phrase suffixes longer than a trigger form a prefix-free set, so two corpus
suffixes are ordered by their leading phrase suffixes, with ties broken by the parse suffixes that follow.

Triggers here are closed syncmers (Edgar, 2021): strings whose minimum four-byte hash is at the first or last position.
Unlike selecting hashes that are zero modulo p, this bounds the distance between triggers, so every passage of the
target length contains the end of a phrase. Identical passages therefore share a trigger, and each trigger's suffixes
can be sorted independently.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillhouse.llm.arrays import (
    combine_hashes,
    distinct,
    concat_ranges,
    offsets_to_row_indices,
    run_offsets,
    byte_windows,
)

_HASHED_BYTES = 4


class PrefixFreeParse(NamedTuple):
    """The phrases of a batch of texts, each identified by its closing trigger."""

    places: np.ndarray
    triggers: np.ndarray
    texts: np.ndarray
    body_lengths: np.ndarray
    sequel_lengths: np.ndarray

    def take(self, selection: np.ndarray) -> PrefixFreeParse:
        return PrefixFreeParse(*(column[selection] for column in self))


class Parser:
    """Prefix-free parser for finding duplicate passages of ``length`` bytes.

    A phrase consists of a *body* of at most ``gap`` bytes and a closing trigger. Its *sequel* is its right context:
    the part of the following parse that a passage starting in the body can cover.
    """

    def __init__(self, length: int):
        if not 16 <= length <= 255:
            raise ValueError(f"passages must be 16 to 255 bytes long, not {length}")
        self.length = length
        self.trigger = (length + _HASHED_BYTES) // 2
        self.gap = self.trigger - _HASHED_BYTES
        self.sequel = length - self.trigger - 1
        self.occurrence = np.dtype(
            [
                ("trigger", "<u8"),
                ("doc_id", "<i8"),
                ("body_length", "u1"),
                ("sequel_length", "u1"),
                ("body", "u1", self.gap),
                ("sequel", "u1", self.sequel),
            ]
        )

    def trigger_places(self, data: np.ndarray) -> np.ndarray:
        if len(data) < self.trigger:
            return np.zeros(0, np.int64)
        hashes = byte_windows(data, _HASHED_BYTES)[:-_HASHED_BYTES] * np.uint32(
            0x9E3779B1
        )
        min_hashes, window_size = hashes, 1
        while window_size <= self.gap:
            step = min(window_size, self.gap + 1 - window_size)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            window_size = window_size + step
        return np.flatnonzero(
            (min_hashes == hashes[: -self.gap]) | (min_hashes == hashes[self.gap :])
        )

    def parse(self, data: np.ndarray, offsets: np.ndarray) -> PrefixFreeParse:
        """Return the phrases that contain the start of a passage. Phrases never cross text boundaries."""
        positions = self.trigger_places(data)
        text_idx = offsets_to_row_indices(np.searchsorted(positions, offsets))
        body_lengths = np.minimum(
            np.diff(positions, prepend=0), positions - offsets[text_idx]
        )
        sequel_lengths = np.minimum(
            offsets[text_idx + 1] - positions - self.trigger, self.sequel
        )
        is_valid = (sequel_lengths >= 0) & (
            body_lengths + self.trigger + sequel_lengths >= self.length
        )
        positions = positions[is_valid]
        triggers = _hash_strings(data, positions, self.trigger)
        return PrefixFreeParse(
            positions,
            triggers,
            text_idx[is_valid],
            body_lengths[is_valid].astype(np.uint8),
            sequel_lengths[is_valid].astype(np.uint8),
        )

    def split(
        self, data: np.ndarray, parse: PrefixFreeParse, mask: np.ndarray
    ) -> PrefixFreeParse:
        """Explode each phrase selected by ``mask`` into its suffixes, trimming each sequel to span exactly one passage.

        The suffixes are keyed by the passage hash instead of the trigger hash, so only identical passages share a key.
        """
        if not mask.any():
            return parse
        context_length = self.length - self.trigger
        passage_counts = np.where(
            mask,
            parse.body_lengths.astype(np.int64)
            + parse.sequel_lengths
            - context_length
            + 1,
            1,
        )
        phrase_idx = np.repeat(np.arange(len(passage_counts)), passage_counts)
        parse = parse.take(phrase_idx)
        mask = mask[phrase_idx]
        depths = (
            parse.body_lengths
            - concat_ranges(np.zeros_like(passage_counts), passage_counts)
        )[mask]
        parse.body_lengths[mask], parse.sequel_lengths[mask] = (
            depths,
            context_length - depths,
        )
        parse.triggers[mask] = _hash_strings(
            data, parse.places[mask] - depths, self.length
        )
        return parse

    def occurrences(
        self, data: np.ndarray, parse: PrefixFreeParse, doc_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate (phrase, sequel) pairs, keeping the smallest document ID for each.

        Return the distinct records, sorted by trigger, and the record index of each input phrase.
        """
        padded = np.concatenate(
            [np.zeros(self.gap, np.uint8), data, np.zeros(self.length, np.uint8)]
        )
        records = np.zeros(len(parse.places), self.occurrence)
        records["trigger"], records["body_length"], records["sequel_length"] = (
            parse.triggers,
            *parse[-2:],
        )
        records["body"] = sliding_window_view(padded, self.gap)[parse.places]
        records["body"] *= (
            np.arange(self.gap, 0, -1, dtype=np.uint8) <= parse.body_lengths[:, None]
        )
        records["sequel"] = sliding_window_view(padded, self.sequel)[
            parse.places + self.gap + self.trigger
        ]
        records["sequel"] *= (
            np.arange(self.sequel, dtype=np.uint8) < parse.sequel_lengths[:, None]
        )
        first_idx, ranks = _rank_rows(
            _to_big_endian_bytes(parse.triggers),
            records["body"],
            records["sequel"],
            *parse[-2:],
        )
        min_doc_ids = np.full(len(first_idx), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, ranks, doc_ids[parse.texts])
        records = records[first_idx]
        records["doc_id"] = min_doc_ids
        return records, ranks

    def repeats(self, records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return how many bytes before and after each trigger's start match an earlier document, or 0, 0 if none do.

        ``records`` must contain every occurrence of its triggers. Dictionary suffixes are sorted by induction, one
        byte at a time, and parse suffixes are sorted once. Ordering by both gives the corpus suffix order, in which
        suffixes that share a passage are adjacent.
        """
        first_idx, phrase_ids = _rank_rows(
            _to_big_endian_bytes(records["trigger"]),
            records["body"],
            records["body_length"],
        )
        bodies = records["body"][first_idx]
        body_lengths = records["body_length"][first_idx]
        suffix_ranks = distinct(records["trigger"][first_idx])[1]
        parse_order, lcp = self._sorted_sequels(records)
        phrase_ids = phrase_ids[parse_order]
        doc_ids = records["doc_id"][parse_order]

        before, after = np.zeros((2, len(records)), np.uint8)
        for depth in range(1, self.gap + 1):
            long_enough = body_lengths >= depth
            leading_bytes = bodies[long_enough, -depth].astype(np.int64)
            suffix_ranks[long_enough] = distinct(
                leading_bytes << 32 | suffix_ranks[long_enough]
            )[1]

            parse_ranks = np.flatnonzero(long_enough[phrase_ids])
            corpus_order = np.sort(
                suffix_ranks[phrase_ids[parse_ranks]] << 32 | parse_ranks
            )
            parse_ranks = corpus_order & 0xFFFFFFFF
            sequel_group_ids = np.cumsum(lcp < self.length - self.trigger - depth)
            passage_offsets = run_offsets(
                corpus_order - parse_ranks + sequel_group_ids[parse_ranks]
            )

            suffix_doc_ids = doc_ids[parse_ranks]
            min_doc_ids = np.repeat(
                np.minimum.reduceat(suffix_doc_ids, passage_offsets[:-1]),
                np.diff(passage_offsets),
            )
            duplicate_idx = parse_order[parse_ranks[suffix_doc_ids > min_doc_ids]]
            before[duplicate_idx] = depth
            after[duplicate_idx] = np.maximum(after[duplicate_idx], self.length - depth)
        return before, after

    def _sorted_sequels(self, records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the parse's suffix array, sorted up to the sequel length, and its longest common prefix array."""
        order = np.argsort(_rank_rows(records["sequel"], records["sequel_length"])[1])
        sequels = records["sequel"][order]
        lengths = records["sequel_length"][order]
        mismatches = np.ones((len(order), self.sequel + 1), bool)
        mismatches[1:, :-1] = sequels[1:] != sequels[:-1]
        return order, np.minimum(
            mismatches.argmax(axis=1), np.minimum(lengths, np.roll(lengths, 1))
        )


def _hash_strings(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    windows = byte_windows(data, 8)
    for offset in (*range(0, length - 8, 8), length - 8):
        hashes = combine_hashes(hashes, windows[starts + offset])
    return hashes


def _to_big_endian_bytes(hashes: np.ndarray) -> np.ndarray:
    return hashes.astype(">u8").view(np.uint8).reshape(-1, 8)


def _rank_rows(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Apply :func:`distinct` to rows of bytes, ranking them lexicographically."""
    rows = np.ascontiguousarray(np.column_stack(columns))
    return distinct(rows.view(f"S{rows.shape[1]}").reshape(-1))
