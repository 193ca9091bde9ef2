"""Build each document's set of word shingles, globally ordered and compressed while preserving all overlaps.

Shingles that occur in exactly the same documents are interchangeable, so they are merged into one *token* whose
*weight* is the shingle count. A boilerplate line becomes one token, as does the content shared by two near-duplicates.
Shingles unique to one document are only counted. Tokens are ordered from rare to common.

A block of documents sends each distinct shingle once, with the ID of its *document group* (the ``circle`` field): the
documents in the block that contain it. A shingle therefore costs one record per block regardless of its frequency.
Buckets derive each shingle's token ID from all of its document groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillhouse.llm.annotation import MAX_BATCH_BYTES
from tillhouse.llm.arrays import (
    combine_hashes,
    distinct,
    hash_spans,
    list_array,
    mix64,
    lengths_to_offsets,
    iter_batch_slices,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
)
from tillhouse.llm.memory import release_memory, releasing_memory
from tillhouse.llm.packets import (
    PACKET_SCHEMA,
    block_count,
    assign_buckets,
    pack,
    build_records,
    unpack,
)
from tillhouse.llm.text import TextBatch

_POSTING_DTYPE = np.dtype([("shingle", "<u8"), ("circle", "<u4"), ("documents", "<u4")])
_TOKEN_DTYPE = np.dtype([("token", "<i8"), ("circle", "<u4"), ("weight", "<u4")])

_TOKEN_ID_BITS = 55
_LEVELS_PER_DOUBLING = 6


def shingle_hashes(
    column: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes of all texts, including duplicates, and the shingle count per text."""
    texts = TextBatch(column)
    word_hashes = hash_spans(texts.lowered, texts.words.starts, texts.words.ends)
    word_counts = np.diff(texts.words.offsets)
    shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    starts = lengths_to_offsets(np.maximum(word_counts, shingle_size))
    padded = np.zeros(starts[-1] + shingle_size - 1, np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = word_hashes
    hashes = padded[: starts[-1]]
    for offset in range(1, shingle_size):
        hashes = combine_hashes(hashes, padded[offset : offset + starts[-1]])
    return hashes[concat_ranges(starts[:-1], shingle_counts)], shingle_counts


def _emit_postings(
    docs: pa.RecordBatch, block_id: int, shingle_size: int, num_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield a block's posting packets for the buckets, then a document manifest addressed to the block itself."""
    chunks = [
        shingle_hashes(docs["text"][row_slice], shingle_size)
        for row_slice in iter_batch_slices(docs["text"], MAX_BATCH_BYTES)
    ]
    hashes, shingle_counts = map(np.concatenate, zip(*chunks, strict=True))
    first_idx, ranks = distinct(hashes)
    shingle_ids, doc_idx = _distinct_pairs(
        ranks, offsets_to_row_indices(lengths_to_offsets(shingle_counts))
    )
    posting_offsets = run_offsets(shingle_ids)
    group_ids = distinct(row_sums(mix64(doc_idx), posting_offsets))[1]
    records = build_records(
        _POSTING_DTYPE,
        shingle=hashes[first_idx],
        circle=group_ids,
        documents=np.diff(posting_offsets),
    )
    yield from pack(
        records, block_id, assign_buckets(records["shingle"], num_buckets)
    ).to_batches()

    member_idx, member_group_ids = _distinct_pairs(doc_idx, group_ids[shingle_ids])
    manifest = docs.drop_columns("text").append_column(
        "size", pa.array(np.bincount(doc_idx, minlength=len(docs)))
    )
    manifest = manifest.append_column(
        "circles",
        list_array(
            member_group_ids, np.searchsorted(member_idx, np.arange(len(docs) + 1))
        ),
    )
    ipc_stream = (
        manifest.schema.serialize().to_pybytes() + manifest.serialize().to_pybytes()
    )
    yield pa.record_batch(
        {"sender": [-1], "receiver": [~block_id], "records": [ipc_stream]}
    )


def _distinct_pairs(
    major: np.ndarray, minor: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(major << 32 | minor)
    pairs = pairs[run_offsets(pairs)[:-1]]
    return pairs >> 32, pairs & 0xFFFFFFFF


@releasing_memory
def _assign_token_ids(key, packets):
    """Map one bucket's shared shingles to weighted tokens per document group. Manifests are passed through."""
    bucket_id = key[0].as_py()
    if bucket_id < 0:
        return packets.set_column(1, "receiver", pa.array([~bucket_id]))
    postings, block_ids = unpack(packets, _POSTING_DTYPE)
    group_hashes = combine_hashes(mix64(block_ids), postings["circle"])
    first_idx, ranks = distinct(postings["shingle"])
    fingerprints = np.zeros(len(first_idx), np.uint64)
    np.add.at(fingerprints, ranks, group_hashes)
    doc_frequencies = np.bincount(ranks, postings["documents"])
    frequency_levels = (_LEVELS_PER_DOUBLING * np.log2(doc_frequencies)).astype(
        np.uint64
    )
    shared_idx = np.flatnonzero(doc_frequencies[ranks] > 1)
    tokens = (frequency_levels << _TOKEN_ID_BITS | fingerprints >> 64 - _TOKEN_ID_BITS)[
        ranks[shared_idx]
    ]
    unique_idx, pair_ranks = distinct(combine_hashes(group_hashes[shared_idx], tokens))
    unique_idx = np.sort(unique_idx)
    weights = np.bincount(pair_ranks)[pair_ranks[unique_idx]]
    token_records = build_records(
        _TOKEN_DTYPE,
        token=tokens[unique_idx],
        circle=postings["circle"][shared_idx[unique_idx]],
        weight=weights,
    )
    return pack(token_records, bucket_id, block_ids[shared_idx[unique_idx]])


@releasing_memory
def _assemble_token_sets(packets):
    """Build the token set of each document in a block from the tokens of its document groups."""
    is_manifest = packets["sender"].to_numpy() < 0
    manifest = pa.ipc.open_stream(
        packets.filter(is_manifest)["records"][0].as_buffer()
    ).read_next_batch()
    token_records = unpack(packets.filter(~is_manifest), _TOKEN_DTYPE)[0]
    first_idx, pair_ranks = distinct(
        combine_hashes(mix64(token_records["circle"]), token_records["token"])
    )
    group_tokens = token_records[first_idx]
    group_tokens["weight"] = np.bincount(pair_ranks, token_records["weight"])
    group_tokens = group_tokens[np.argsort(group_tokens["circle"])]

    group_ids = manifest["circles"].values.to_numpy()
    group_offsets = manifest["circles"].offsets.to_numpy()
    starts, ends = (
        np.searchsorted(group_tokens["circle"], group_ids, side)
        for side in ("left", "right")
    )
    doc_tokens = group_tokens[concat_ranges(starts, ends - starts)]
    offsets = lengths_to_offsets(ends - starts)[group_offsets]
    doc_tokens = doc_tokens[
        np.lexsort((doc_tokens["token"], offsets_to_row_indices(offsets)))
    ]
    token_sets = (
        pa.table(manifest)
        .drop_columns("circles")
        .append_column("tokens", list_array(doc_tokens["token"].copy(), offsets))
    )
    return token_sets.append_column(
        "weights", list_array(doc_tokens["weight"].astype(np.int64), offsets)
    )


def build_ordered_token_sets(
    docs: DataFrame, shingle_size: int, block_bytes: int
) -> DataFrame:
    """Replace ``text`` with its shingle set ``size``, its shared ``tokens`` in ascending order, and their ``weights``.

    The other columns must uniquely identify the text, because sorting by them keeps blocks deterministic across task
    retries. The texts themselves are never shuffled.
    """
    num_buckets = block_count(docs, block_bytes)
    key_schema = docs.drop("text").schema

    def emit_partition_postings(batches):
        block_ids = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for row_slice in iter_batch_slices(batch["text"], block_bytes):
                yield from _emit_postings(
                    batch[row_slice], next(block_ids), shingle_size, num_buckets
                )
        release_memory()

    postings_df = docs.sortWithinPartitions(*key_schema.names).mapInArrow(
        emit_partition_postings, PACKET_SCHEMA
    )
    tokens_df = postings_df.groupBy("receiver").applyInArrow(
        _assign_token_ids, PACKET_SCHEMA
    )
    output_schema = StructType(
        [
            *key_schema,
            *StructType.fromDDL("size long, tokens array<long>, weights array<long>"),
        ]
    )
    return tokens_df.groupBy("receiver").applyInArrow(
        _assemble_token_sets, output_schema
    )
