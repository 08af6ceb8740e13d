"""Near-duplicate detection using SimHash and an inverted index of fingerprint bytes.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes. The index has a posting
list of fingerprints for each (position, byte). Scanning these lists counts the matching bytes of each pair; pairs that
reach the guaranteed minimum become candidates, and their Hamming distance is verified.

In a single global index, each posting list would hold 1/256 of the corpus. Fingerprints are therefore first assigned
to small shards, such that every near-duplicate pair shares at least one shard, and each shard is indexed separately.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallario.llm.batches import (
    slice_by_cost,
    concat_ranges,
    mark_run_starts,
    rebatch_by_group,
)
from tallario.llm.components import connected_components
from tallario.llm.corpus import (
    join_groups,
    broadcast_if_few,
    get_texts_by_id,
    split_lowercase_words,
    deduplicate_by_id,
    stage,
    exclude_documents,
)
from tallario.operators.joins import union_all

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SHARD_ROWS = 512
HITS_PER_BATCH = 1 << 20
BYTE_POSITIONS = range(8)


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id`` and a 64-bit ``fingerprint`` with the bits that are set in over half of the shingle hashes.

    Shingles are word n-grams with ASCII letters lowercased, duplicates included, hashed by XXH64 with seed 42. A text
    shorter than ``shingle_words`` is a single shingle. A null, empty or blank text has fingerprint zero.
    """
    words = get_texts_by_id(docs).select(
        "doc_id", split_lowercase_words(F.col("text")).alias("words")
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - (shingle_words - 1), F.lit(1))
    )
    hashes = F.transform(
        starts,
        lambda start: F.xxhash64(
            F.concat_ws(" ", F.slice("words", start, shingle_words))
        ),
    )
    shingles = words.select(
        "doc_id", F.explode_outer(F.when(F.size("words") > 0, hashes)).alias("hash")
    )

    # Each sum counts two bit positions at once, one in each 32-bit half of a long.
    bit_sums = [
        F.expr(f"sum(hash >>> {bit} & {1 << 32 | 1}) AS ones_{bit}")
        for bit in range(32)
    ]
    majority_bits = [
        f"if((ones_{bit % 32} >>> {bit // 32 * 32} & {2**32 - 1}) * 2 > shingles, 1L << {bit}, 0)"
        for bit in range(64)
    ]
    bit_counts = shingles.groupBy("doc_id").agg(
        F.count("hash").alias("shingles"), *bit_sums
    )
    return bit_counts.select(
        "doc_id", F.expr(" | ".join(majority_bits)).alias("fingerprint")
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in the document's connected component.

    Texts without words all have fingerprint zero, which is matched like any other. Rows are deduplicated by id,
    keeping the text that sorts last. Rows with a null id and all other columns are ignored.
    """
    return group_fingerprints(
        stage(compute_fingerprints(docs, shingle_words), "fingerprints"), max_distance
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per near-duplicate group, the one with the minimum id, plus all rows with a null id."""
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    return exclude_documents(
        deduplicate_by_id(docs), groups.filter("doc_id != component_id")
    )


def group_fingerprints(
    df: DataFrame, max_distance: int = MAX_DISTANCE, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Add ``component_id`` to a table of ``doc_id`` and ``fingerprint``. Each distinct fingerprint is searched once."""
    if not 0 <= max_distance < len(BYTE_POSITIONS):
        raise ValueError(
            "fingerprints are only sure to share a byte up to a distance of 7"
        )
    distinct = df.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("size")
    )
    distinct = stage(distinct, "distinct-fingerprints")
    edges = (
        _assign_shards(distinct.select("fingerprint"), max_distance, shard_rows)
        .repartition("mask", "shared")
        .sortWithinPartitions("shared", "mask")
        .mapInArrow(partial(_link_shards, max_distance=max_distance), "a long, b long")
    )
    roots = connected_components(edges).toDF("fingerprint", "root")
    members = distinct.join(broadcast_if_few(roots), "fingerprint", "left")
    members = members.withColumn("root", F.coalesce("root", "fingerprint"))
    components = members.groupBy("root").agg(
        F.min("first_id").alias("component_id"), F.count("*").alias("size")
    )
    components = stage(components.filter("size > 1"), "components")
    labelled = join_groups(
        members.withColumnRenamed("size", "copies"), components, "root", ["fingerprint"]
    )
    duplicates = labelled.filter("copies > 1 OR component_id IS NOT NULL").select(
        "fingerprint",
        F.coalesce("component_id", "first_id").alias("component_id"),
        F.col("copies").alias("size"),
    )
    grouped = join_groups(
        df, stage(duplicates, "shared-fingerprints"), "fingerprint", ["doc_id"]
    )
    return grouped.select(
        "doc_id",
        "fingerprint",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def _assign_shards(
    fingerprints: DataFrame, max_distance: int, shard_rows: int
) -> DataFrame:
    """Return one row per fingerprint and shard. The shard key is ``mask`` and ``shared``, the masked fingerprint.

    Shards larger than ``shard_rows`` are split repeatedly, until at most ``max_distance`` bytes remain unmasked.
    That limit also bounds the shard size, at 65,536 distinct fingerprints for a distance of 2.
    """
    assigned, pending, masks = (
        [],
        fingerprints.withColumn("mask", F.lit(0).cast("long")),
        {0},
    )
    while True:
        refined = {mask: _refine_masks(mask, max_distance) for mask in masks}
        sharded = pending.select(
            "fingerprint",
            F.explode(_lookup_masks(refined, F.col("mask"))).alias("mask"),
        )
        sharded = sharded.withColumn(
            "shared", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        masks = {
            mask
            for children in refined.values()
            for mask in children
            if len(_get_unmasked_positions(mask)) > max_distance
        }
        shard_sizes = (
            sharded.filter(F.col("mask").isin(list(masks)))
            .groupBy("mask", "shared")
            .count()
        )
        oversized = stage(
            shard_sizes.filter(F.col("count") > shard_rows).drop("count"),
            "crowded-shards",
        )
        if oversized.isEmpty():
            return union_all([*assigned, sharded])
        oversized = broadcast_if_few(oversized)
        assigned.append(sharded.join(oversized, ["mask", "shared"], "left_anti"))
        pending = stage(
            sharded.join(oversized, ["mask", "shared"], "left_semi")
            .drop("shared")
            .distinct(),
            "crowd",
        )


def _get_unmasked_positions(mask: int) -> list[int]:
    return [position for position in BYTE_POSITIONS if not mask >> 8 * position & 1]


def _refine_masks(mask: int, max_distance: int) -> list[int]:
    """Extend ``mask`` by each of ``max_distance + 1`` bands of unmasked bytes. Near duplicates share at least one."""
    unmasked = _get_unmasked_positions(mask)
    bands = max_distance + 1
    unsigned = [
        mask % 2**64 | sum(0xFF << 8 * position for position in unmasked[band::bands])
        for band in range(bands)
    ]
    return np.array(unsigned, np.uint64).view(np.int64).tolist()


def _lookup_masks(mapping: dict[int, list[int]], key: Column) -> Column:
    return reduce(
        F.coalesce,
        (
            F.when(key == mask, F.lit(children).cast("array<long>"))
            for mask, children in mapping.items()
        ),
    )


def _link_shards(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges that preserve the near-duplicate components: at most one per row, however many pairs match."""
    for batch in rebatch_by_group(batches, ["mask", "shared"]):
        fingerprints = batch["fingerprint"]
        shards = np.cumsum(mark_run_starts(batch["mask"], batch["shared"]))
        roots = np.arange(len(fingerprints))
        for left, right in _apply_count_filter(
            fingerprints, batch["mask"], shards, len(BYTE_POSITIONS) - max_distance
        ):
            is_match = (
                np.bitwise_count(
                    (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
                )
                <= max_distance
            )
            roots = _union_sets(roots, left[is_match], right[is_match])
        has_edge = fingerprints != fingerprints[roots]
        yield pa.record_batch(
            {"a": fingerprints[has_edge], "b": fingerprints[roots[has_edge]]}
        )


def _apply_count_filter(
    fingerprints: np.ndarray, masks: np.ndarray, shards: np.ndarray, min_overlap: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate pairs of rows in the same shard that match in at least ``min_overlap`` byte positions."""
    byte_values = fingerprints.astype("<i8").view(np.uint8).reshape(-1, 8)
    is_masked = masks.astype("<i8").view(np.uint8).reshape(-1, 8) > 0
    # Masked bytes match across a shard and count without being indexed, but a pair must still share a posting list.
    is_implicit_match = is_masked & (np.cumsum(is_masked, axis=1) < min_overlap)
    required_hits = min_overlap - is_implicit_match.sum(axis=1)

    rows, positions = np.nonzero(~is_implicit_match)
    posting_keys = (shards[rows] * 8 + positions) * 256 + byte_values[rows, positions]
    order = np.argsort(posting_keys, kind="stable")
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))
    fan_out = (
        np.searchsorted(posting_keys[order], posting_keys, side="right") - ranks - 1
    )

    for row_slice in slice_by_cost(
        np.bincount(rows, fan_out).astype(np.int64), HITS_PER_BATCH
    ):
        chunk = slice(*np.searchsorted(rows, [row_slice.start, row_slice.stop]))
        matches = rows[order[concat_ranges(ranks[chunk] + 1, fan_out[chunk])]]
        pairs, hits = np.unique(
            np.repeat(rows[chunk], fan_out[chunk]) * len(fingerprints) + matches,
            return_counts=True,
        )
        left, right = np.divmod(pairs, len(fingerprints))
        is_candidate = hits >= required_hits[left]
        yield left[is_candidate], right[is_candidate]


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each row pair (union-find). ``roots`` maps each row to the minimum row index in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots
