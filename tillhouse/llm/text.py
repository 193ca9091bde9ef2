"""Tokenize, split into lines and classify the characters of a batch of texts, using NumPy on their UTF-8 bytes."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import (
    combine_hashes,
    flatten,
    hash_spans,
    occurrences,
    offsets_to_row_indices,
)

CHARACTER_CLASSES = (
    "lower",
    "upper",
    "caseless",
    "mark",
    "digit",
    "space",
    "punctuation",
    "symbol",
    "control",
)
LOWER, UPPER, CASELESS, MARK, DIGIT, SPACE, PUNCTUATION, SYMBOL, CONTROL = range(
    len(CHARACTER_CLASSES)
)

# Prose punctuation that Unicode categorizes as "other punctuation" (Po), along with symbols such as # % & *.
_PROSE_PUNCTUATION = ".,:;!?'\"¡¿…·。、，：；！？،؛؟।"
_CLASS_BY_CATEGORY = {"Ll": LOWER, "Lu": UPPER, "Lt": UPPER, "Po": SYMBOL, "Pc": SYMBOL}
_CLASS_BY_MAJOR_CATEGORY = {
    "L": CASELESS,
    "M": MARK,
    "N": DIGIT,
    "Z": SPACE,
    "P": PUNCTUATION,
    "S": SYMBOL,
    "C": CONTROL,
}

REPEAT_WINDOW = 3


def character_class(code_point: int) -> int:
    character = chr(min(code_point, 0x10FFFF))
    if character in " \t\n\v\f\r":
        return SPACE
    if character in _PROSE_PUNCTUATION:
        return PUNCTUATION
    category = unicodedata.category(character)
    return _CLASS_BY_CATEGORY.get(category, _CLASS_BY_MAJOR_CATEGORY[category[0]])


_ASCII_CLASSES = bytes(
    character_class(byte) if byte < 0x80 else CONTROL for byte in range(256)
)


class Spans(NamedTuple):
    """Byte ranges in text order. ``offsets`` delimits the spans that belong to each text."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class TextBatch:
    """A batch of texts. Each is newline-terminated so that no word or line crosses a text boundary."""

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = flatten(texts, after=b"\n")

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def _runs(self, mask: np.ndarray) -> Spans:
        boundaries = np.flatnonzero(np.diff(mask, prepend=False))
        return Spans(
            boundaries[::2],
            boundaries[1::2],
            np.searchsorted(boundaries[::2], self.offsets),
        )

    @cached_property
    def lowered(self) -> np.ndarray:
        """The bytes with ASCII letters lowercased."""
        return np.frombuffer(self.data.tobytes().lower(), np.uint8)

    @cached_property
    def in_word(self) -> np.ndarray:
        return (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))

    @cached_property
    def starts_character(self) -> np.ndarray:
        return self.data & 0xC0 != 0x80

    @cached_property
    def words(self) -> Spans:
        return self._runs(self.in_word)

    @cached_property
    def word_hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.words.starts, self.words.ends)

    @cached_property
    def lines(self) -> Spans:
        """The spans of non-blank lines."""
        ends = np.flatnonzero(self.data == 0x0A)
        starts = np.concatenate([[0], ends + 1])[:-1]
        non_blank = np.searchsorted(self.words.starts, starts) < np.searchsorted(
            self.words.starts, ends
        )
        return Spans(
            starts[non_blank],
            ends[non_blank],
            np.searchsorted(starts[non_blank], self.offsets),
        )

    @cached_property
    def line_hashes(self) -> np.ndarray:
        """One hash per line. Identical lines within the same text have the same hash."""
        return combine_hashes(
            hash_spans(self.data, self.lines.starts, self.lines.ends),
            offsets_to_row_indices(self.lines.offsets),
        )

    @cached_property
    def classes(self) -> np.ndarray:
        """The character class of each byte. All bytes of a multi-byte character share its class."""
        classes = np.frombuffer(
            bytearray(self.data).translate(_ASCII_CLASSES), np.uint8
        )
        lead_indices = np.flatnonzero(self.data >= 0xC0)
        widths = (
            2
            + (self.data[lead_indices] >= 0xE0).astype(np.int64)
            + (self.data[lead_indices] >= 0xF0)
        )
        code_points = self.data[lead_indices] & (0x7F >> widths)
        is_complete = np.ones(len(lead_indices), bool)
        for offset in (1, 2, 3):
            next_bytes = self.data.take(lead_indices + offset, mode="clip")
            code_points = np.where(
                offset < widths, code_points << 6 | next_bytes & 0x3F, code_points
            )
            is_complete &= (offset >= widths) | (next_bytes & 0xC0 == 0x80)
        unique_code_points, inverse = np.unique(code_points, return_inverse=True)
        char_classes = np.array(
            [character_class(code_point) for code_point in unique_code_points.tolist()],
            np.uint8,
        )[inverse]
        for offset in range(4):
            mask = is_complete & (offset < widths)
            classes[lead_indices[mask] + offset] = char_classes[mask]
        return classes

    def class_counts(self, offsets: np.ndarray) -> np.ndarray:
        """Count the characters of each class (columns) between consecutive byte offsets (rows)."""
        num_classes = len(CHARACTER_CLASSES)
        byte_range = slice(offsets[0], offsets[-1])
        row_starts = np.arange(
            0, (len(offsets) - 1) * num_classes, num_classes, dtype=np.int32
        )
        bins = np.repeat(row_starts, np.diff(offsets)) + self.classes[byte_range]
        return np.bincount(
            bins[self.starts_character[byte_range]],
            minlength=len(row_starts) * num_classes,
        ).reshape(-1, num_classes)

    def repeated_words(self) -> np.ndarray:
        """Return a mask of the words that belong to a trigram occurring more than once in the same text."""
        text_indices = offsets_to_row_indices(self.words.offsets)
        num_windows = max(len(text_indices) - REPEAT_WINDOW + 1, 0)
        hashes = text_indices[:num_windows]
        for offset in range(REPEAT_WINDOW):
            hashes = combine_hashes(
                self.word_hashes[offset : offset + num_windows], hashes
            )
        starts = np.flatnonzero(
            text_indices[:num_windows] == text_indices[REPEAT_WINDOW - 1 :]
        )
        starts = starts[occurrences(hashes[starts]) > 1]
        is_repeated = np.zeros(len(text_indices), bool)
        for offset in range(REPEAT_WINDOW):
            is_repeated[starts + offset] = True
        return is_repeated

    def find_terms(self, vocabulary: np.ndarray) -> tuple[Spans, np.ndarray]:
        """Return runs of letters and their indices in a :func:`hash_vocabulary` array (-1 if absent), ignoring ASCII case."""
        terms = self._runs(self.classes <= MARK)
        hashes = hash_spans(self.lowered, terms.starts, terms.ends)
        return terms, pc.index_in(hashes, pa.array(vocabulary)).fill_null(-1).to_numpy()


def hash_vocabulary(words: Sequence[str]) -> np.ndarray:
    """Hash lowercase words for lookup by :meth:`TextBatch.find_terms`."""
    data, offsets = flatten(pa.array(words, pa.string()))
    return hash_spans(data, offsets[:-1], offsets[1:])
