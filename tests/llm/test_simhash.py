"""Test SimHash fingerprints against a per-bit majority count, and near-duplicate groups against an all-pairs search."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tallario.llm import corpus, queries
from tallario.llm.components import connected_components
from tallario.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprints,
    group_fingerprints,
    find_near_duplicate_groups,
)
from tallario.workspace import literal_table
from tests.llm.support import (
    make_documents_df,
    reference_connected_components,
    prose,
    read_shared_rows,
    with_clashing_columns,
    words_of,
)
from tests.support import shared_delivery_path


def fingerprint(text):
    words = words_of(text)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_components(fingerprints, max_distance):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return reference_connected_components(fingerprints, edges)


def test_fingerprints_match_reference_on_edge_cases(spark):
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one\vTWO",
        "É é x\x1cy  z w",
        "a a a a a b",
        prose(random.Random(1), 70_000),
    ]
    actual = compute_fingerprints(
        with_clashing_columns(make_documents_df(spark, enumerate(texts)))
    ).collect()
    assert {row.doc_id: row.fingerprint % 2**64 for row in actual} == dict(
        enumerate(map(fingerprint, texts))
    )


@pytest.mark.parametrize(("distance", "broadcast_rows"), [(2, 0), (3, 10_000)])
def test_groups_match_brute_force_with_skewed_shards(
    spark, monkeypatch, distance, broadcast_rows
):
    monkeypatch.setattr(corpus, "BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(distance)
    values = [0, 3, *[2**64 - 1] * 600]
    for num_bits in (64, 64, 16):
        base_hash = rng.getrandbits(64)
        values += [
            base_hash
            ^ sum(1 << b for b in rng.sample(range(num_bits), rng.randrange(1, 7)))
            for _ in range(120)
        ]
    fingerprints = dict(enumerate(rng.sample(values, len(values))))
    signed_rows = [
        (doc_id, value - (value >> 63 << 64)) for doc_id, value in fingerprints.items()
    ]
    groups_df = group_fingerprints(
        literal_table(spark, signed_rows, "doc_id long, fingerprint long"),
        distance,
        shard_rows=8,
    )
    assert sorted((row.doc_id, row.component_id) for row in groups_df.collect()) == [
        *brute_force_components(fingerprints, distance).items()
    ]


def test_long_chain_forms_one_connected_component(spark):
    edges = [*((n, n + 1) for n in range(200)), (500, 501), (501, 500), (7, 7)]
    roots = dict(
        connected_components(literal_table(spark, edges, "a long, b long")).collect()
    )
    assert (
        len(roots) == 203
        and len({roots[n] for n in range(201)}) == 1
        and roots[500] == roots[501] != roots[0]
    )


def test_query_matches_brute_force(spark):
    fingerprints = {
        row["doc_id"]: fingerprint(row["text"])
        for row in read_shared_rows("sf0.01", "documents")
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in brute_force_components(fingerprints, 2).items()
    ]
    assert sorted(
        map(
            tuple,
            queries.near_duplicates(spark, shared_delivery_path("sf0.01")).collect(),
        )
    ) == sorted(expected)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = prose(random.Random(2), 20_000)
    rows = [
        (5, text),
        (5, text),
        (6, text + " more"),
        (7, "other words entirely"),
        (8, None),
        (9, ""),
        (None, text),
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=str) == [
        5,
        7,
        8,
        None,
    ]


def test_empty_input(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []
