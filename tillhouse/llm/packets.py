"""Shuffle billions of small records as binary packets, with one row per (sender, receiver) pair.

A shingle or phrase record is about ten bytes. Storing each as its own row would take several times the space and far
more time, so all records sent from one document block to one hash bucket are packed into a single row.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import binary_array, flatten, concat_ranges, run_offsets
from tillhouse.operators.joins import get_shuffle_partitions

PACKET_SCHEMA = "sender long, receiver long, records binary"

BLOCK_BYTES = 8 << 20
"""Bytes of text a Python worker processes at a time. Memory usage is about twenty times this size."""


def block_count(docs: DataFrame, block_bytes: int) -> int:
    """Return the number of blocks to split the texts into, with at least one per shuffle partition."""
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(
        ceil(total_bytes / block_bytes), get_shuffle_partitions(docs.sparkSession)
    )


def assign_buckets(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Range-partition hashes evenly on their upper 32 bits, so sorted hashes are also sorted by bucket."""
    return ((hashes >> 32) * np.uint64(num_buckets) >> 32).astype(np.int64)


def build_records(dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    records = np.empty(len(fields[dtype.names[0]]), dtype)
    for name in dtype.names:
        records[name] = fields[name]
    return records


def _byte_shuffle_indices(
    offsets: np.ndarray, record_size: int
) -> Iterator[np.ndarray]:
    """Yield the packed buffer indices for each byte position of the records.

    A packet stores every record's first byte, then every second byte, and so on, so low-entropy bytes compress well.
    """
    lengths = np.diff(offsets)
    indices = concat_ranges(offsets[:-1] * record_size, lengths)
    strides = np.repeat(lengths, lengths)
    for _ in range(record_size):
        yield indices
        indices += strides


def pack(records: np.ndarray, sender: int, receivers: np.ndarray) -> pa.Table:
    """Serialize records into one packet per receiver. The records must be sorted by receiver."""
    offsets = run_offsets(receivers)
    record_size = records.dtype.itemsize
    record_bytes = records.view(np.uint8).reshape(-1, record_size)
    data = np.empty(record_bytes.size, np.uint8)
    for byte_idx, indices in enumerate(_byte_shuffle_indices(offsets, record_size)):
        data[indices] = record_bytes[:, byte_idx]
    senders = np.full(len(offsets) - 1, sender, np.int64)
    payloads = binary_array(data, offsets * record_size)
    return pa.table(
        {"sender": senders, "receiver": receivers[offsets[:-1]], "records": payloads}
    )


def unpack(packets: pa.Table, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize packets into records and their senders, sorted by sender.

    The sort keeps responses in request order, provided every receiver responds to every record.
    """
    packets = packets.sort_by("sender")
    data, offsets = flatten(packets["records"])
    offsets //= dtype.itemsize
    record_bytes = np.empty((offsets[-1], dtype.itemsize), np.uint8)
    for byte_idx, indices in enumerate(_byte_shuffle_indices(offsets, dtype.itemsize)):
        record_bytes[:, byte_idx] = data[indices]
    return record_bytes.reshape(-1).view(dtype), np.repeat(
        packets["sender"].to_numpy(), np.diff(offsets)
    )
