"""Test the filtered similarity join against a brute-force comparison of each line with all earlier lines."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pytest

from tallario.llm import corpus, line_dedup, line_index, line_packets, queries
from tallario.llm.line_dedup import remove_near_duplicate_lines
from tests.llm.support import (
    make_documents_df,
    prose,
    read_shared_rows,
    with_clashing_columns,
    words_of,
)
from tests.support import shared_delivery_path


def brute_force_dedup(rows, similarity=Fraction(4, 5)):
    seen_word_sets, expected = set(), []
    for doc_id, text in sorted(rows):
        lines, removed = (text or "").split("\n"), []
        for line_number, words in enumerate(map(frozenset, map(words_of, lines))):
            jaccard_terms = (
                (len(words & other), len(words | other)) for other in seen_word_sets
            )
            if words and any(
                overlap * similarity.denominator >= union_size * similarity.numerator
                for overlap, union_size in jaccard_terms
            ):
                removed.append(line_number)
            seen_word_sets.add(words)
        deduplicated_text = "\n".join(
            line for line_number, line in enumerate(lines) if line_number not in removed
        )
        expected.append((doc_id, deduplicated_text, len(lines), removed))
    return expected


@pytest.mark.parametrize(
    ("similarity", "broadcast_rows"), [("0.8", 0), ("0.5", 100_000)]
)
def test_high_overlap_lines_in_small_blocks_match_brute_force(
    spark, monkeypatch, similarity, broadcast_rows
):
    monkeypatch.setattr(corpus, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(line_dedup, "MOST_SENT_WORDS", broadcast_rows)
    monkeypatch.setattr(line_packets, "BUCKET_POSTINGS", 100)
    rng = random.Random(1)
    rows = [
        (n, "\n".join(prose(rng, rng.randrange(12), 16) for _ in range(6)))
        for n in range(-20, 100)
    ]
    actual = remove_near_duplicate_lines(
        make_documents_df(spark, rows), float(similarity), block_rows=16
    ).collect()
    assert sorted(actual) == brute_force_dedup(rows, Fraction(similarity))


def test_finds_match_after_many_false_positive_candidates(spark):
    # Lines this long saturate the bitmap filter, and they share their rarest words.
    rng = random.Random(2)
    words = [f"w{n}" for n in range(1_000)]
    lines = [rng.sample(words, 800) for _ in range(40)]
    lines.append(
        lines[-1][:720] + [word for word in words if word not in lines[-1]][:80]
    )
    rows = [(n, " ".join(line)) for n, line in enumerate(lines)]
    actual = remove_near_duplicate_lines(make_documents_df(spark, rows)).collect()
    assert [row.doc_id for row in actual if row.removed_lines] == [40]


def test_handles_edge_case_rows(spark):
    long_text = prose(random.Random(3), 40_000, 10**6)
    texts = [
        None,
        "",
        "\n \n\t",
        "a b c d\r\nA B C D e\n\na b c\nÉ\né",
        long_text,
        long_text + " more",
        "same\n" * 2_000,
    ]
    rows = list(enumerate(texts))
    docs_df = with_clashing_columns(
        make_documents_df(spark, [*rows, rows[3], (None, "a b c d")])
    )
    assert sorted(remove_near_duplicate_lines(docs_df).collect()) == brute_force_dedup(
        rows
    )


def test_limits_candidates_for_near_identical_lines():
    num_lines = 500
    columns = {name: np.zeros(num_lines, np.int32) for name in ("position", "line")}
    columns |= {
        name: np.zeros(num_lines, np.int64) for name in ("key", "bitmap_0", "bitmap_1")
    }
    postings = pa.table(
        {
            **columns,
            "doc_id": np.arange(num_lines),
            "size": np.full(num_lines, 30),
            "asks": [True] * num_lines,
        }
    )
    candidates = line_index.find_candidates(
        postings.to_batches(64), Fraction(4, 5), wanted=2
    )
    assert sum(map(len, candidates)) == 2 * num_lines - 3


def test_packets_preserve_postings_and_split_only_skewed_lists():
    num_lines = 1_000
    columns = {
        name: np.arange(num_lines, dtype=dtype) - 5
        for name, dtype in line_packets.LINE_FIELD_DTYPES.items()
    }
    prefixes = pa.array([[n % 50, -7] for n in range(num_lines)], pa.list_(pa.int32()))
    line_batches = pa.table({**columns, "prefix": prefixes}).to_batches(300)
    packets = pa.Table.from_batches(
        line_packets.pack_postings(
            line_batches, np.array([-7]), np.array([20]), buckets=9
        )
    )
    buckets = [
        batch.to_pylist()
        for batch in line_packets.unpack_postings(
            packets.sort_by("bucket").to_batches(2)
        )
    ]

    postings = [row for bucket in buckets for row in bucket]
    expected = [
        (n - 5, position, word)
        for n in range(num_lines)
        for position, word in enumerate([n % 50, -7])
    ]
    assert (
        sorted((row["doc_id"], row["position"], row["key"] >> 32) for row in postings)
        == expected
    )
    assert all(
        row[name] == row["doc_id"]
        for row in postings
        for name in line_packets.LINE_FIELD_DTYPES
    )
    block_sizes = [
        len(list(rows))
        for bucket in buckets
        for _, rows in groupby(bucket, itemgetter("key"))
    ]
    assert len(block_sizes) == 50 + 20 and max(block_sizes) < 100


def test_empty_input(spark):
    assert remove_near_duplicate_lines(make_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark):
    rows = [
        (row["doc_id"], row["text"]) for row in read_shared_rows("sf0.001", "documents")
    ]
    assert sorted(
        queries.deduplicated_lines(spark, shared_delivery_path("sf0.001")).collect()
    ) == brute_force_dedup(rows)
