"""Test radix-partitioned exact deduplication against a reference that groups by the full text."""

from __future__ import annotations

import random
from collections import defaultdict

from tallario.llm.exact_dedup import drop_exact_duplicates, find_duplicate_groups
from tests.llm.support import TO_LOWER, make_documents_df, with_clashing_columns


def reference_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").translate(TO_LOWER)].append(doc_id)
    return sorted(
        (doc_id, max(ids), len(ids), doc_id == max(ids))
        for ids in groups.values()
        for doc_id in ids
    )


def test_narrow_radix_digits_handle_prefixes_and_split_multibyte_characters(spark):
    rng = random.Random(1)
    rows = [
        (n, "".join(rng.choices("aAéÉ\0", k=rng.randrange(6))))
        for n in range(-200, 700)
    ]
    actual = find_duplicate_groups(
        make_documents_df(spark, rows), first_digit=1, growth=3
    ).collect()
    assert sorted(map(tuple, actual)) == reference_exact_dedup(rows)


def test_handles_long_texts_skewed_group_and_empty_texts(spark):
    long_text = "Word " * 60_000
    texts = [
        long_text,
        long_text.lower(),
        long_text + "x",
        long_text + "y",
        long_text[:-1],
        "a" * 128,
        "A" * 128,
        "a" * 129,
        None,
        "",
        " ",
    ]
    rows = list(enumerate([*texts, *["The same notice. " * 20] * 900]))
    actual = find_duplicate_groups(
        with_clashing_columns(make_documents_df(spark, rows))
    ).collect()
    assert sorted(map(tuple, actual)) == reference_exact_dedup(rows)


def test_drops_duplicates_and_preserves_columns_and_null_id_rows(spark):
    rows = [(1, "a"), (2, "A"), (2, "A"), (3, "b"), (3, "c"), (None, "a"), (None, None)]
    docs_df = with_clashing_columns(make_documents_df(spark, rows)).select(
        "text", "count", "doc_id", "row", "`odd.name`"
    )
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(
        ((row.doc_id, row.text) for row in deduplicated_df.collect()), key=str
    ) == [(2, "A"), (3, "c"), *rows[5:]]


def test_empty_input(spark):
    assert find_duplicate_groups(make_documents_df(spark, [])).collect() == []
