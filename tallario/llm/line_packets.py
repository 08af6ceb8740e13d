"""Pack line index postings into binary packets, so that Spark shuffles and sorts one row instead of hundreds.

Each block of a word's posting list is hashed to a bucket. A packet holds one task's postings for one bucket, and a
bucket's packets are unpacked together. Block size is bounded and the bucket count scales with the number of postings,
so each bucket fits in a single task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa

from tallario.llm.batches import (
    HASH_MULTIPLIERS,
    pack_bytes,
    mark_run_starts,
    hashes_to_slots,
)

BUCKET_POSTINGS = 1 << 16
POSTINGS_PER_BATCH = 1 << 19

PACKET_SCHEMA = "bucket int, postings binary"
LINE_FIELD_DTYPES = {
    "doc_id": "<i8",
    "bitmap_0": "<i8",
    "bitmap_1": "<i8",
    "line": "<i4",
    "size": "<i4",
}
POSTING_DTYPE = np.dtype(
    [("key", "<i8"), *LINE_FIELD_DTYPES.items(), ("position", "<i4")]
)
# NumPy copies raw bytes much faster than structured records.
RAW_POSTING_DTYPE = np.dtype((np.void, POSTING_DTYPE.itemsize))


def pack_postings(
    batches: Iterator[pa.RecordBatch],
    crowded: np.ndarray,
    blocks: np.ndarray,
    buckets: int,
) -> Iterator[pa.RecordBatch]:
    """Index each line by its prefix words and yield the postings as packets.

    ``crowded`` holds the sorted hot keys, and ``blocks`` the number of blocks in each hot key's posting list.
    """
    buffer = []
    for batch in batches:
        buffer.append(_build_postings(batch, crowded, blocks))
        if sum(map(len, buffer)) >= POSTINGS_PER_BATCH:
            yield _build_packets(np.concatenate(buffer), buckets)
            buffer = []
    if buffer:
        yield _build_packets(np.concatenate(buffer), buckets)


def unpack_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unpack packets sorted by bucket into postings grouped by block, each flagged as a probe (``asks``)."""
    packets = (
        row
        for batch in batches
        for row in zip(batch["bucket"].to_pylist(), batch["postings"], strict=True)
    )
    for _, bucket_packets in groupby(packets, itemgetter(0)):
        raw_postings = np.frombuffer(
            b"".join(packet.as_buffer() for _, packet in bucket_packets),
            RAW_POSTING_DTYPE,
        )
        postings = raw_postings.take(
            np.argsort(raw_postings.view(POSTING_DTYPE)["key"])
        ).view(POSTING_DTYPE)
        columns = {
            name: np.ascontiguousarray(postings[name]) for name in POSTING_DTYPE.names
        }
        yield pa.record_batch({**columns, "asks": np.ones(len(postings), bool)})


def _build_postings(
    lines: pa.RecordBatch, crowded: np.ndarray, blocks: np.ndarray
) -> np.ndarray:
    """Build the lines' raw postings. Each key has the word in its high 32 bits and the block index in its low bits."""
    words = lines["prefix"].flatten().to_numpy()
    line_indices = lines["prefix"].value_parent_indices().to_numpy()
    offsets = lines["prefix"].offsets.to_numpy()
    line_records = np.zeros(len(lines), POSTING_DTYPE)
    for name in LINE_FIELD_DTYPES:
        line_records[name] = lines[name].to_numpy()
    postings = (
        line_records.view(RAW_POSTING_DTYPE).take(line_indices).view(POSTING_DTYPE)
    )
    postings["position"] = np.arange(offsets[0], offsets[-1]) - offsets[line_indices]

    keys = words.astype(np.int64) << 32
    if len(crowded):
        hot_key_indices = np.searchsorted(crowded[:-1], words)
        hot_rows = np.flatnonzero(crowded[hot_key_indices] == words)
        line_hashes = postings["doc_id"][hot_rows].view(np.uint64) * HASH_MULTIPLIERS[
            1
        ] + postings["line"][hot_rows].astype(np.uint64)
        keys[hot_rows] |= (
            hashes_to_slots(line_hashes, 31) % blocks[hot_key_indices[hot_rows]]
        )
    postings["key"] = keys
    return postings.view(RAW_POSTING_DTYPE)


def _build_packets(raw_postings: np.ndarray, buckets: int) -> pa.RecordBatch:
    bucket_ids = (
        hashes_to_slots(raw_postings.view(POSTING_DTYPE)["key"].astype(np.uint64), 31)
        % buckets
    )
    order = np.argsort(bucket_ids)
    starts = np.flatnonzero(mark_run_starts(bucket_ids[order]))
    packed = pack_bytes(
        raw_postings.take(order).view(np.uint8),
        np.append(starts, len(raw_postings)) * POSTING_DTYPE.itemsize,
    )
    return pa.record_batch(
        {"bucket": bucket_ids[order[starts]], "postings": packed.cast(pa.binary())}
    )
