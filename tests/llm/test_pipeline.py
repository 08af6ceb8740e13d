"""Test the corpus pipeline end to end, and compare queries with their SQL equivalents where available."""

from __future__ import annotations

import re

import numpy as np
import pytest

import corpus_pipeline
from tallario.llm import corpus, queries, queries_sql
from tallario.workspace import literal_table
from tests.llm.support import TO_LOWER, read_shared_rows, with_clashing_columns
from tests.llm.test_pii import rule_spans
from tests.llm.test_simhash import brute_force_components, fingerprint
from tests.support import assert_same_rows, run_sql, shared_delivery_path


def test_each_stage_processes_previous_stage_output(spark, monkeypatch, tokenizer):
    stage_outputs = []
    monkeypatch.setattr(
        corpus_pipeline,
        "stage",
        lambda *args: stage_outputs.append(corpus.stage(*args)) or stage_outputs[-1],
    )
    pieces = (
        corpus_pipeline.run(spark, shared_delivery_path("sf0.01"))
        .orderBy("doc_id", "start")
        .collect()
    )
    assert all(
        df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        for df in stage_outputs[:-1]
    )
    non_toxic, exact_deduped, near_deduped, redacted = (
        {row.doc_id: row.text for row in df.collect()} for df in stage_outputs[:-1]
    )

    labels = read_shared_rows("sf0.01", "labels")
    retention_rates = [
        np.mean(
            [
                label["doc_id"] in non_toxic
                for label in labels
                if label["toxic"] == toxic
            ]
        )
        for toxic in (0, 1)
    ]
    assert retention_rates[0] > 0.97 and retention_rates[1] < 0.3
    assert set(exact_deduped) == {
        *{non_toxic[n].translate(TO_LOWER): n for n in sorted(non_toxic)}.values()
    }
    assert set(near_deduped) == {
        *brute_force_components(
            {n: fingerprint(text) for n, text in exact_deduped.items()}, 2
        ).values()
    }
    assert redacted.keys() == near_deduped.keys() and any(
        map(rule_spans, near_deduped.values())
    )
    assert (
        not any(map(rule_spans, redacted.values()))
        and stage_outputs[3].filter("n_chars != length(text)").isEmpty()
    )
    assert all(
        redacted[n] == text
        for n, text in near_deduped.items()
        if not re.search("[0-9@]", text)
    )
    expected_ids = [
        token_id
        for n in sorted(redacted)
        for token_id in [
            *tokenizer.encode(redacted[n], add_special_tokens=False).ids,
            0,
        ]
    ]
    assert (
        b"".join(piece.ids for piece in pieces)
        == np.array(expected_ids, "<u4").tobytes()
    )


# Synthetic test data, including the email address.
EDGE_CASE_ROWS = [
    (-1, None, None, None, None),
    (-2, "", "en", "web", 0),
    *[(-3, "Write to jo@example.org", "en", None, 23)] * 2,
    (None, "Without an id", None, "web", None),
    (-4, "long " * 200_000, "en", "web", 10**6),
]


@pytest.mark.parametrize(
    ("rows", "staying"),
    [(EDGE_CASE_ROWS, [-1, -3, -4, None]), ([], [])],
    ids=["odd", "empty"],
)
def test_stages_handle_edge_case_rows_and_empty_input(spark, rows, staying):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs_df = with_clashing_columns(literal_table(spark, rows, schema))
    input_columns = docs_df.columns
    for stage_name, transform in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        docs_df = corpus.stage(
            transform(spark, docs_df, shared_delivery_path("sf0.001")), stage_name
        )
    assert (
        sorted(
            (piece.doc_id for piece in docs_df.filter("start = 0").collect()), key=str
        )
        == staying
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_duplicates, queries_sql.EXACT_DUPLICATES),
        (queries.nearest_embeddings, queries_sql.NEAREST_EMBEDDINGS),
    ],
    ids=["exact duplicates", "nearest embeddings"],
)
def test_query_matches_sql_equivalent(spark, query, statement):
    assert_same_rows(
        query(spark, shared_delivery_path("sf0.01")),
        run_sql(statement, shared_delivery_path("sf0.01")),
    )
