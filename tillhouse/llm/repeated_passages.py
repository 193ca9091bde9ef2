"""Deduplicate passages across documents using a suffix array built from a prefix-free parse.

Documents are hash-partitioned into blocks, and the suffix array into buckets by trigger (see :mod:`prefix_free`).
Both grow in number with the corpus, not in size. Blocks and buckets exchange packets in two rounds:

1. Blocks send their triggers and learn which ones also occur in another block. All other phrases are unique, so
   their suffixes need no sorting.
2. Blocks send the phrases for the shared triggers. Buckets sort the suffixes and return the duplicate ranges.

A block sends each distinct phrase once, so even a passage shared by a third of all documents costs one record per
block. At that passage's boundaries, however, nearly every document has a different phrase. A trigger with more such
variants than fit in a block is a skewed key (flagged ``crowded``), and its suffixes are redistributed across all
buckets by the hash of their leading passage.

The texts are shuffled once; Spark reuses that shuffle for all three passes over a block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import (
    binary_array,
    distinct,
    flatten,
    list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
)
from tillhouse.llm.frames import column_named
from tillhouse.llm.memory import releasing_memory
from tillhouse.llm.packets import (
    BLOCK_BYTES,
    PACKET_SCHEMA,
    block_count,
    assign_buckets,
    pack,
    build_records,
    unpack,
)
from tillhouse.llm.prefix_free import PrefixFreeParse, Parser

PASSAGE_BYTES = 50

_REMOVAL_SCHEMA = "kept_bytes binary, n_bytes long, n_removed long, removed_spans array<struct<start: long, end: long>>"

_TRIGGER_DTYPE = np.dtype([("short_hash", "<u4"), ("variants", "<u4")])
_FLAGS_DTYPE = np.dtype([("shared", bool), ("crowded", bool)])
_MATCH_EXTENT_DTYPE = np.dtype([("before", "u1"), ("after", "u1")])


class _ParsedBlock:
    """The parsed documents of one block. The records it emits are independent of row order."""

    def __init__(self, docs: pa.Table, parser: Parser):
        self.parser = parser
        self.data, self.offsets = flatten(docs["text"])
        self.doc_ids = docs["precedence"].to_numpy()
        self.parse = parser.parse(self.data, self.offsets)
        self._firsts, self._ranks = distinct(self.parse.triggers)

    def occurrences(self, phrases: PrefixFreeParse) -> tuple[np.ndarray, np.ndarray]:
        return self.parser.occurrences(self.data, phrases, self.doc_ids)

    def triggers(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct triggers in ascending order and their variant counts (distinct phrases minus one)."""
        triggers = self.parse.triggers[self._firsts]
        repeated_triggers = self.occurrences(
            self.parse.take(np.bincount(self._ranks)[self._ranks] > 1)
        )[0]["trigger"]
        variants = repeated_triggers[1:][
            repeated_triggers[1:] == repeated_triggers[:-1]
        ]
        return triggers, np.bincount(
            np.searchsorted(triggers, variants), minlength=len(triggers)
        )

    def shared_phrases(
        self, flag_packets: pa.Table
    ) -> tuple[PrefixFreeParse, PrefixFreeParse]:
        """Return phrases whose trigger occurs in another block (per ``flag_packets``) or another text of this block.

        The first result holds the phrases to send, split if their trigger is skewed. The second holds phrases with a
        skewed trigger that occur in full in an earlier document of this block. These are known duplicates and do not
        need splitting.
        """
        flags = unpack(flag_packets, _FLAGS_DTYPE)[0]
        is_shared = flags["shared"]
        is_skewed = flags["crowded"][self._ranks]
        is_shared[
            self._ranks[self.parse.texts != self.parse.texts[self._firsts][self._ranks]]
        ] = True
        first_occurrences, ranks = self.occurrences(self.parse.take(is_skewed))
        is_local_duplicate = np.zeros_like(is_skewed)
        is_local_duplicate[is_skewed] = (
            self.doc_ids[self.parse.texts[is_skewed]]
            > first_occurrences["doc_id"][ranks]
        )
        should_send = is_shared[self._ranks] & ~is_local_duplicate
        return self.parser.split(
            self.data, self.parse.take(should_send), is_skewed[should_send]
        ), self.parse.take(is_local_duplicate)

    def repeated_spans(
        self, flag_packets: pa.Table, extent_packets: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of duplicate passages, sorted by start. Spans may overlap."""
        phrases, local_duplicates = self.shared_phrases(flag_packets)
        sent_records, ranks = self.occurrences(phrases)
        extents = unpack(extent_packets, _MATCH_EXTENT_DTYPE)[0][ranks]
        has_local_match = self.doc_ids[phrases.texts] > sent_records["doc_id"][ranks]
        before = np.where(has_local_match, phrases.body_lengths, extents["before"])
        after = np.where(
            has_local_match,
            self.parser.trigger + phrases.sequel_lengths,
            extents["after"],
        )
        local_ends = (
            local_duplicates.places
            + self.parser.trigger
            + local_duplicates.sequel_lengths
        )
        starts = np.concatenate(
            [
                (phrases.places - before)[before > 0],
                local_duplicates.places - local_duplicates.body_lengths,
            ]
        )
        ends = np.concatenate([(phrases.places + after)[before > 0], local_ends])
        order = np.argsort(starts, kind="stable")
        return starts[order], ends[order]

    def cut(
        self, starts: np.ndarray, ends: np.ndarray, whole_characters: bool
    ) -> dict[str, pa.Array | np.ndarray]:
        text_idx = np.searchsorted(self.offsets, starts, "right") - 1
        if whole_characters:
            for _ in range(3):
                starts -= (self.data[starts] & 0xC0 == 0x80) & (
                    starts > self.offsets[text_idx]
                )
                ends += (self.data.take(ends, mode="clip") & 0xC0 == 0x80) & (
                    ends < self.offsets[text_idx + 1]
                )
        ends = np.maximum.accumulate(ends)
        is_new_span = (starts > np.roll(ends, 1)) | (np.diff(text_idx, prepend=-1) > 0)
        starts = starts[is_new_span]
        ends = ends[np.roll(is_new_span, -1)]

        span_offsets = np.searchsorted(starts, self.offsets)
        lengths = np.diff(self.offsets)
        removed_counts = row_sums(ends - starts, span_offsets)
        run_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(self.data)
        )
        kept_bytes = self.data[
            np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        ]
        text_starts = self.offsets[offsets_to_row_indices(span_offsets)]
        spans = pa.StructArray.from_arrays(
            [starts - text_starts, ends - text_starts], ["start", "end"]
        )
        return {
            "kept_bytes": binary_array(
                kept_bytes, lengths_to_offsets(lengths - removed_counts)
            ),
            "n_bytes": lengths,
            "n_removed": removed_counts,
            "removed_spans": list_array(spans, span_offsets),
        }


def find_repeated_passages(
    docs: DataFrame,
    length: int = PASSAGE_BYTES,
    whole_characters: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Flag every byte in a passage of ``length`` bytes that also occurs in a document with a smaller ``doc_id``.

    Adds ``n_bytes``, ``n_removed``, ``removed_spans`` (merged spans as zero-based, end-exclusive UTF-8 byte offsets)
    and ``kept_bytes`` (the remaining content). Passages may overlap, never cross document boundaries, and are matched
    against the original input. With ``whole_characters``, a character is removed if any of its bytes is. Triggers are
    compared by 64-bit hash and everything else byte by byte.

    Every input row is returned. Null, empty and short texts are unchanged, as are texts that only repeat themselves.
    Rows with the same ``doc_id`` are not deduplicated against each other, and a null ``doc_id`` sorts last.
    """
    parser = Parser(length)
    num_blocks = block_count(docs, block_bytes)

    @releasing_memory
    def emit_triggers(key, rows):
        triggers, variants = _ParsedBlock(rows, parser).triggers()
        records = build_records(
            _TRIGGER_DTYPE, short_hash=triggers.astype(np.uint32), variants=variants
        )
        return pack(records, key[0].as_py(), assign_buckets(triggers, num_blocks))

    def flag_triggers(key, packets):
        records, senders = unpack(packets, _TRIGGER_DTYPE)
        ranks = distinct(records["short_hash"])[1]
        is_shared = np.bincount(ranks) > 1
        is_skewed = (
            np.bincount(ranks, records["variants"]) * parser.occurrence.itemsize
            > block_bytes
        )
        return pack(
            build_records(
                _FLAGS_DTYPE, shared=is_shared[ranks], crowded=is_skewed[ranks]
            ),
            key[0].as_py(),
            senders,
        )

    @releasing_memory
    def emit_phrases(key, rows, flag_packets):
        block = _ParsedBlock(rows, parser)
        phrases = block.occurrences(block.shared_phrases(flag_packets)[0])[0]
        return pack(
            phrases, key[0].as_py(), assign_buckets(phrases["trigger"], num_blocks)
        )

    @releasing_memory
    def compute_match_extents(key, packets):
        phrases, senders = unpack(packets, parser.occurrence)
        before, after = parser.repeats(phrases)
        return pack(
            build_records(_MATCH_EXTENT_DTYPE, before=before, after=after),
            key[0].as_py(),
            senders,
        )

    @releasing_memory
    def remove_spans(rows, responses):
        block = _ParsedBlock(rows, parser)
        is_final = responses["final"].to_numpy()
        spans = block.repeated_spans(
            responses.filter(~is_final), responses.filter(is_final)
        )
        return pa.table(
            {
                "others": rows["others"],
                "text": rows["text"],
                **block.cut(*spans, whole_characters),
            }
        )

    removal_schema = StructType.fromDDL(_REMOVAL_SCHEMA)
    passthrough_cols = docs.drop(*removal_schema.names).columns
    blocks_df = docs.select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_blocks)).alias("block"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("precedence"),
        F.struct(
            *(column_named(name) for name in passthrough_cols if name != "text")
        ).alias("others"),
        F.col("text").cast("binary"),
    )
    blocks = blocks_df.groupBy("block")
    flags_df = (
        blocks.applyInArrow(emit_triggers, PACKET_SCHEMA)
        .groupBy("receiver")
        .applyInArrow(flag_triggers, PACKET_SCHEMA)
    )
    phrases_df = blocks.cogroup(flags_df.groupBy("receiver")).applyInArrow(
        emit_phrases, PACKET_SCHEMA
    )
    extents_df = phrases_df.groupBy("receiver").applyInArrow(
        compute_match_extents, PACKET_SCHEMA
    )
    responses_df = flags_df.withColumn("final", F.lit(False)).union(
        extents_df.withColumn("final", F.lit(True))
    )
    output_schema = StructType(
        [blocks_df.schema["others"], blocks_df.schema["text"], *removal_schema]
    )
    result_df = blocks.cogroup(responses_df.groupBy("receiver")).applyInArrow(
        remove_spans, output_schema
    )
    flattened_df = result_df.select(
        "others.*", F.col("text").cast("string"), *removal_schema.names
    )
    return flattened_df.select(
        *map(column_named, passthrough_cols), *removal_schema.names
    )


def remove_repeated_passages(
    docs: DataFrame, length: int = PASSAGE_BYTES, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove duplicate passages from ``text`` at character boundaries.

    A document is dropped if the removal leaves it empty or whitespace-only. All other columns are unchanged.
    """
    nested_df = docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("row")
    )
    annotated_df = find_repeated_passages(
        nested_df, length, whole_characters=True, block_bytes=block_bytes
    )
    remaining_text = F.col("kept_bytes").cast("string")
    text = F.when(F.col("n_removed") > 0, remaining_text).otherwise(F.col("text"))
    filtered_df = annotated_df.filter(
        (F.col("n_removed") == 0) | remaining_text.rlike(r"[^\x20\x09-\x0D]")
    )
    return filtered_df.select("row.*", text.alias("text")).select(
        *map(column_named, docs.columns)
    )
