"""Task-local filters for the set-similarity join on lines.

Consider two word sets with Jaccard similarity at least ``t``, sorted in the same global order, rarest word first. Their
sizes are within a factor ``t`` (length filter). They share a word among the first ``size - ceil(t * size) + 1`` of each
(prefix filter). From the first shared word on, both have enough words left to reach the required overlap (positional
filter; Xiao, Wang, Lin and Yu, 2008). The Hamming distance between their XOR bitmaps is at most the size of their
symmetric difference (bitmap filter; Sandes, Teodoro and Melo, 2020). None of the four filters produces false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallario.llm.batches import (
    lengths_to_offsets,
    slice_by_cost,
    concat_ranges,
    compute_fast_hashes,
    mark_run_starts,
    hashes_to_slots,
    sorted_distinct,
    split_words,
    rebatch_by_bytes,
    unpack_bytes,
    rebatch_by_group,
)

COUNTER_BITS = 22
BYTES_PER_BATCH = 1 << 20
PAIRS_PER_BATCH = 1 << 17
INITIAL_STRIDE = 16

SKETCH_SCHEMA = "doc_id long, line int, digest_0 long, digest_1 long, size int, bitmap_0 long, bitmap_1 long, prefix array<int>"
CANDIDATE_SCHEMA = "doc_id long, line int, position int, other_doc_id long, other_line int, unfinished boolean"


def count_words(batch: pa.RecordBatch, counts: np.ndarray) -> None:
    """Add the batch's words to hashed counters. Collisions inflate counts, which affects speed but not recall."""
    for chunk in rebatch_by_bytes([batch], "text", BYTES_PER_BATCH // 4):
        data, offsets = unpack_bytes(pc.ascii_lower(chunk["text"]))
        data = np.insert(data, offsets, ord(" "))
        is_space = (data == ord(" ")) | (data - ord("\t") <= ord("\r") - ord("\t"))
        starts, ends = (
            (np.flatnonzero(is_space[1:] != is_space[:-1]) + 1).reshape(-1, 2).T
        )
        np.add.at(
            counts,
            hashes_to_slots(
                compute_fast_hashes(data, starts, ends - starts), COUNTER_BITS
            ),
            1,
        )


def quantise_frequencies(counts: np.ndarray) -> np.ndarray:
    """Quantise each count to one byte on a log scale, with four levels per doubling."""
    return (4 * np.log2(counts + 1, dtype=np.float32)).astype(np.uint8)


def sketch_lines(
    batches: Iterator[pa.RecordBatch], frequencies: np.ndarray, similarity: Fraction
) -> Iterator[pa.RecordBatch]:
    """Yield a sketch of each non-blank line's word set: a 128-bit digest, size, bitmap and prefix of rarest words."""
    for batch in rebatch_by_bytes(batches, "text", BYTES_PER_BATCH):
        lines = pc.split_pattern(pc.ascii_lower(batch["text"]), "\n")
        vocabulary, parent_indices, word_ids = split_words(lines.flatten())
        if not len(word_ids):
            continue
        digests, (data, offsets) = _hash_words(vocabulary), unpack_bytes(vocabulary)
        slots = hashes_to_slots(
            compute_fast_hashes(data, offsets[:-1], np.diff(offsets)), COUNTER_BITS
        )
        # Words that tie in this sort share the same index key, so their relative order does not matter.
        rarity_order = np.argsort(
            frequencies[slots].astype(np.int64) << 32 | digests[:, 1] & 0xFFFFFFFF
        )
        rank_by_word = np.empty_like(rarity_order)
        rank_by_word[rarity_order] = np.arange(len(rarity_order))
        line_word_keys = sorted_distinct(parent_indices << 32 | rank_by_word[word_ids])
        digests, ranks = digests.take(rarity_order, axis=0), line_word_keys & 0xFFFFFFFF

        starts = np.flatnonzero(mark_run_starts(line_word_keys >> 32))
        line_indices = line_word_keys[starts] >> 32
        sizes = np.diff(starts, append=len(line_word_keys))
        doc_indices = lines.value_parent_indices().to_numpy()[line_indices]
        bits = digests[:, 1] >> 32 & 127
        prefix_lengths = sizes - _min_match_size(sizes, similarity) + 1
        prefixes = digests[ranks[concat_ranges(starts, prefix_lengths)], 1].astype(
            np.int32
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "line": (line_indices - lines.offsets.to_numpy()[doc_indices]).astype(
                    np.int32
                ),
                **{
                    f"digest_{half}": np.add.reduceat(digests[:, half][ranks], starts)
                    for half in (0, 1)
                },
                "size": sizes.astype(np.int32),
                **{
                    f"bitmap_{half}": np.bitwise_xor.reduceat(
                        ((bits // 64 == half) << bits % 64)[ranks], starts
                    )
                    for half in (0, 1)
                },
                "prefix": pa.ListArray.from_arrays(
                    lengths_to_offsets(prefix_lengths).astype(np.int32), prefixes
                ),
            }
        )


def find_candidates(
    batches: Iterator[pa.RecordBatch], similarity: Fraction, wanted: int
) -> Iterator[pa.RecordBatch]:
    """For each probe posting (``asks``), yield the first ``wanted`` earlier lines in its block that pass the filters.

    Postings must be sorted by block ``key``. A posting that may have more candidates is flagged as ``unfinished``.
    """
    for postings in rebatch_by_group(batches, ["key"]):
        block_keys = np.cumsum(mark_run_starts(postings["key"])) << 32
        size_order = np.argsort(block_keys | postings["size"], kind="stable")
        postings = {name: column[size_order] for name, column in postings.items()}
        sizes = postings["size"].astype(np.int64)
        # The probe-side positional filter gives an upper bound on candidate size.
        max_sizes = (
            (sizes - postings["position"])
            * (similarity.numerator + similarity.denominator)
            // similarity.numerator
        )
        max_sizes = np.minimum(max_sizes - sizes, 0xFFFFFFFF)
        cursors = np.searchsorted(
            block_keys | sizes, block_keys | _min_match_size(sizes, similarity)
        )
        ends = np.searchsorted(block_keys | sizes, block_keys | max_sizes, side="right")
        candidate_counts = np.zeros(len(sizes), np.int64)

        active = np.flatnonzero(postings["asks"] & (cursors < ends))
        stride = INITIAL_STRIDE
        while len(active):
            steps = np.minimum(ends[active] - cursors[active], stride)
            for chunk in slice_by_cost(steps, PAIRS_PER_BATCH):
                probes, candidates = np.repeat(
                    active[chunk], steps[chunk]
                ), concat_ranges(cursors[active[chunk]], steps[chunk])
                probes, candidates = _filter_candidate_pairs(
                    postings, sizes, probes, candidates, similarity
                )
                ranks = (
                    candidate_counts[probes]
                    + np.arange(len(probes))
                    - np.searchsorted(probes, probes)
                    + 1
                )
                np.add.at(candidate_counts, probes, 1)
                probes, candidates, ranks = (
                    probes[ranks <= wanted],
                    candidates[ranks <= wanted],
                    ranks[ranks <= wanted],
                )
                columns = {
                    name: postings[name][probes]
                    for name in ("doc_id", "line", "position")
                }
                columns |= {
                    f"other_{name}": postings[name][candidates]
                    for name in ("doc_id", "line")
                }
                yield pa.record_batch({**columns, "unfinished": ranks == wanted})
            cursors[active] += steps
            active = active[
                (cursors[active] < ends[active]) & (candidate_counts[active] < wanted)
            ]
            stride = stride * 4


def verify_pairs(
    batches: Iterator[pa.RecordBatch], similarity: Fraction
) -> Iterator[pa.RecordBatch]:
    """Yield ``doc_id`` and ``line`` for pairs whose binary ``text`` and ``other_text`` meet the Jaccard threshold."""

    def is_similar(text: bytes, other_text: bytes) -> bool:
        words = set(text.lower().split())
        other_words = set(other_text.lower().split())
        overlap = len(words & other_words)
        return (
            overlap * similarity.denominator
            >= (len(words) + len(other_words) - overlap) * similarity.numerator
        )

    for batch in rebatch_by_bytes(batches, "text", BYTES_PER_BATCH):
        match_mask = map(
            is_similar, batch["text"].to_pylist(), batch["other_text"].to_pylist()
        )
        yield batch.select(["doc_id", "line"]).filter(pa.array(match_mask, pa.bool_()))


def _filter_candidate_pairs(
    postings: dict[str, np.ndarray],
    sizes: np.ndarray,
    probes: np.ndarray,
    candidates: np.ndarray,
    similarity: Fraction,
) -> tuple[np.ndarray, np.ndarray]:
    """Keep pairs that pass the bitmap and candidate-side positional filters and whose candidate precedes the probe."""
    numerator = similarity.numerator
    denominator = similarity.numerator + similarity.denominator
    size_sums = sizes[probes] + sizes[candidates]
    bitmap_diffs = (
        postings[half][probes] ^ postings[half][candidates]
        for half in ("bitmap_0", "bitmap_1")
    )
    passes_bitmap = (
        size_sums - sum(np.bitwise_count(bits.view(np.uint64)) for bits in bitmap_diffs)
    ) * denominator >= 2 * numerator * size_sums
    probes, candidates, size_sums = (
        probes[passes_bitmap],
        candidates[passes_bitmap],
        size_sums[passes_bitmap],
    )
    doc_ids = postings["doc_id"]
    lines = postings["line"]
    is_earlier = (doc_ids[candidates] < doc_ids[probes]) | (
        doc_ids[candidates] == doc_ids[probes]
    ) & (lines[candidates] < lines[probes])
    keep_mask = is_earlier & (
        (sizes[candidates] - postings["position"][candidates]) * denominator
        >= numerator * size_sums
    )
    return probes[keep_mask], candidates[keep_mask]


def _min_match_size(sizes: np.ndarray, similarity: Fraction) -> np.ndarray:
    return -(-sizes * similarity.numerator // similarity.denominator)


def _hash_words(words: pa.Array) -> np.ndarray:
    """Return each word's 128-bit hash as two 64-bit integers."""
    hashes = b"".join(
        map(
            xxhash.xxh3_128_digest,
            words.cast(pa.binary()).to_numpy(zero_copy_only=False),
        )
    )
    return np.frombuffer(hashes, "<i8").reshape(-1, 2)
