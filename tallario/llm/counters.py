"""Corpus-wide counters in a fixed-size table that can be sent to every task regardless of corpus size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallario.llm.batches import rebatch_by_bytes

SLOTS_PER_PAGE = 1 << 12


def aggregate_counters(
    texts_df: DataFrame,
    update_fn: Callable[[pa.RecordBatch, np.ndarray], None],
    num_slots: int,
) -> np.ndarray:
    """Aggregate ``num_slots`` counters over all rows. ``update_fn(batch, counts)`` increments them in place.

    Each task counts its own partition. The partial counts are then summed by page, so no task receives all of them.
    """
    num_pages = -(-num_slots // SLOTS_PER_PAGE)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_pages * SLOTS_PER_PAGE, np.int64)
        for batch in rebatch_by_bytes(batches, "text"):
            update_fn(batch, counts)
        yield _encode_pages(
            counts.reshape(num_pages, SLOTS_PER_PAGE), np.arange(num_pages)
        )

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _encode_pages(*_merge_pages(batches, num_pages))

    schema = "page int, places binary, counts binary"
    totals_df = (
        texts_df.mapInArrow(count_partition, schema)
        .repartition("page")
        .mapInArrow(merge_partition, schema)
    )
    return _merge_pages(totals_df.toArrow().to_batches(), num_pages)[0].ravel()[
        :num_slots
    ]


def _encode_pages(table: np.ndarray, pages: np.ndarray) -> pa.RecordBatch:
    """Sparse-encode each page's non-zero counters using the smallest dtype that fits them."""
    page_ids, indices, counts = [], [], []
    for page in pages.tolist():
        nonzero_slots = np.flatnonzero(table[page])
        if len(nonzero_slots):
            values = table[page, nonzero_slots]
            page_ids.append(page)
            indices.append(nonzero_slots.astype(np.uint16).tobytes())
            counts.append(values.astype(np.min_scalar_type(values.max())).tobytes())
    columns = [
        pa.array(page_ids, pa.int32()),
        pa.array(indices, pa.binary()),
        pa.array(counts, pa.binary()),
    ]
    return pa.record_batch(columns, ["page", "places", "counts"])


def _merge_pages(
    batches: Iterator[pa.RecordBatch], num_pages: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sum sparse-encoded pages into a dense table and return it with the ids of the pages seen."""
    table = np.zeros((num_pages, SLOTS_PER_PAGE), np.int64)
    seen = np.zeros(num_pages, bool)
    for batch in batches:
        for page, indices, counts in zip(*batch.columns):
            nonzero_slots = np.frombuffer(indices.as_buffer(), np.uint16)
            values = np.frombuffer(
                counts.as_buffer(), f"u{counts.as_buffer().size // len(nonzero_slots)}"
            )
            table[page.as_py(), nonzero_slots] += values.astype(np.int64)
            seen[page.as_py()] = True
    return table, np.flatnonzero(seen)
