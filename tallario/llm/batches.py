"""Executor-side helpers for splitting Arrow batches to a bounded size and viewing their columns as NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 3 << 20

# Odd multipliers for 64-bit hash mixing: the golden ratio constant and a SplitMix64 constant.
HASH_MULTIPLIERS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than ``np.unique`` for large integer arrays."""
    values = np.sort(values)
    return values[mark_run_starts(values)]


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first row and wherever any column differs from the previous row."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def slice_by_cost(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Split items into consecutive slices, each costing at most ``budget`` plus the cost of its last item."""
    boundaries = np.flatnonzero(
        mark_run_starts(lengths_to_offsets(costs)[:-1] // budget)
    )
    return (
        slice(start, end) for start, end in pairwise([*boundaries.tolist(), len(costs)])
    )


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split ``texts`` into slices of about ``target_bytes`` bytes. Individual texts are never split."""
    return slice_by_cost(pc.binary_length(texts).fill_null(0).to_numpy(), target_bytes)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], col_name: str, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``target_bytes`` bytes in ``col_name``."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in slice_by_bytes(batch[col_name], target_bytes)
        )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[dict[str, np.ndarray]]:
    """Rebatch input sorted by ``keys`` into NumPy columns without splitting a group. Group sizes must be bounded."""
    pending = None
    for batch in batches:
        columns = {
            name: batch[name].to_numpy(zero_copy_only=False)
            for name in batch.column_names
        }
        if pending is not None:
            columns = {
                name: np.concatenate([pending[name], column])
                for name, column in columns.items()
            }
        last_group_start = np.flatnonzero(
            mark_run_starts(*(columns[key] for key in keys))
        ).max(initial=0)
        if last_group_start:
            yield {name: column[:last_group_start] for name, column in columns.items()}
        pending = {name: column[last_group_start:] for name, column in columns.items()}
    if pending is not None and len(pending[keys[0]]):
        yield pending


def unpack_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and zero-based offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array with one value per segment of ``data``. ``offsets`` are in elements, not bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def read_prefix_uint64(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Read up to eight bytes from each start offset as a uint64."""
    uint64_view = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    return uint64_view[starts] << (64 - 8 * np.minimum(lengths, 8)).astype(np.uint64)


def compute_fast_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each segment's length and its first and last eight bytes. Use only where collisions are acceptable."""
    suffix = read_prefix_uint64(data, starts + np.maximum(lengths - 8, 0), lengths)
    return (
        read_prefix_uint64(data, starts, lengths)
        + ((suffix ^ suffix >> 29) + lengths.astype(np.uint64)) * HASH_MULTIPLIERS[1]
    )


def hashes_to_slots(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map each hash to a slot in a hash table of size ``2 ** bits``."""
    return ((hashes ^ hashes >> 32) * HASH_MULTIPLIERS[0] >> 64 - bits).astype(np.int32)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return the distinct words, plus each occurrence's text index and word index."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    text_indices = word_lists.value_parent_indices().to_numpy()
    word_indices = encoded.indices.to_numpy()
    empty_index = encoded.dictionary.index("").as_py()
    if empty_index >= 0:
        text_indices = text_indices[word_indices != empty_index]
        word_indices = word_indices[word_indices != empty_index]
    return encoded.dictionary, text_indices, word_indices
