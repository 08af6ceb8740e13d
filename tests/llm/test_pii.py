"""Test rule-based PII spans against Python regexes, and model-predicted spans on synthetic examples.

All names, addresses and numbers in this module are fictitious.
"""

from __future__ import annotations

import random
import re
from hashlib import sha256

import numpy as np
import pytest

from tallario.llm import queries
from tallario.llm.label_model import fit_label_model, fit_soft_logistic
from tallario.llm.pii import PiiDetector
from tests.llm.support import make_documents_df, read_shared_rows, with_clashing_columns
from tests.support import physical_plan, shared_delivery_path

PII_CASES = {
    "My name is Maria Garcia, hello.": "My name is <NAME>, hello.",
    "Ask Dr. Schmidt about it.": "Ask <NAME> about it.",
    "Please call (415) 555-0134 today.": "Please call <PHONE> today.",
    "SSN: 123-45-6789": "SSN: <NATIONAL_ID>",
    "Pay to IBAN GB82 WEST 1234 5698 7654 32 now.": "Pay to IBAN <IBAN> now.",
    "They were born on 12 March 1984.": "They were born on <BIRTH_DATE>.",
    "Someone lives at 221 Baker Street.": "Someone lives at <ADDRESS>.",
    "Write to jo [at] example [dot] com.": "Write to <EMAIL>.",
    "The client ip 2001:db8::8a2e:370:7334 left.": "The client ip <IP> left.",
    "Mistyped visa card 4111 1111 1111 1112.": "Mistyped visa card <CARD>.",
}
NON_PII_TEXTS = [
    "Licensed under the Apache License, Version 2.0.",
    "Released on 2019-03-04 at 12:30:45.",
    "Order 9807915762804491 and invoice 12345678 cost 1 200 each.",
    "The General Assembly met. New York slept.",
]


def luhn(text):
    digits = [int(digit) for digit in re.findall("[0-9]", text)][::-1]
    return (
        12 <= len(digits) <= 19
        and sum(sum(divmod(d * (1 + n % 2), 10)) for n, d in enumerate(digits)) % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(re.findall("[0-9]", text)) <= 15,
    ),
}


def rule_spans(text):
    matches = (
        (kind, m)
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    )
    return sorted(
        ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
    )


@pytest.fixture(scope="module")
def detector(spark):
    return PiiDetector.fit(
        make_documents_df(spark, enumerate([*PII_CASES] * 3 + NON_PII_TEXTS * 300))
    )


def test_redacts_pii_and_preserves_clean_text(spark, detector):
    edge_cases = {
        None: None,
        "": "",
        "﻿😀 a@b.cd﻿ +1 10.20.30.40 é": "﻿😀 <EMAIL>﻿ <PHONE> é",
    }
    long_cases = {
        "é a@b.cd " * 20_000: "é <EMAIL> " * 20_000,
        **{text: text for text in ("7" * 10**5, "a" * 10**6 + "@")},
    }
    expected = {
        **PII_CASES,
        **edge_cases,
        **long_cases,
        **{text: text for text in NON_PII_TEXTS},
    }
    docs_df = with_clashing_columns(
        make_documents_df(spark, [(None, text) for text in expected] * 2)
    )
    redacted_df = detector.redact(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert [row.text for row in redacted_df.collect()] == [*expected.values()] * 2


def test_rule_spans_match_reference_on_fuzzed_text(spark, detector):
    rng = random.Random(1)
    fragments = [
        *"0123456789..--  @@+()_a\né😀",
        *"255. 256 00 a@b.c 1.2.3.4 4111111111111111".split(),
        "+49 30 1234567",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(1, 200))) for _ in range(800)
    ]
    spans_df = detector.find(make_documents_df(spark, enumerate(texts)).repartition(2))
    assert not re.search("Python|Arrow|Pandas", physical_plan(spans_df))
    for row in spans_df.collect():
        assert [
            (span.kind, span.start, span.end) for span in row.spans if span.by_rule
        ] == rule_spans(row.text)


def test_label_model_recovers_accuracies_without_labels():
    rng = np.random.default_rng(1)
    y_true = rng.random(200_000) < 0.3
    accuracies = np.array([0.95, 0.85, 0.7, 0.55])
    votes = np.where(
        (rng.random((len(y_true), 4)) < accuracies) == y_true[:, None], 1, -1
    )
    patterns, counts = np.unique(
        votes * (rng.random(votes.shape) < 0.8), axis=0, return_counts=True
    )
    model = fit_label_model(patterns, counts, belief_share=0, most_vetoed=1)
    assert model.share == pytest.approx(0.3, abs=0.01)
    assert model.reliabilities[:, 1, 2] / 0.8 == pytest.approx(accuracies, abs=0.02)


def test_frequent_candidates_with_conflicting_votes_stay_negative():
    patterns = np.array([[1, -1, 0], [1, 1, 1]])
    assert fit_label_model(patterns, np.array([10**9, 50])).posterior(
        patterns
    ).round().tolist() == [0, 1]


def test_logistic_regression_recovers_weights_from_soft_labels():
    features = np.c_[np.random.default_rng(2).normal(size=(50, 2)), np.ones(50)]
    weights = np.array([2.0, -1.0, 0.5])
    fitted_weights = fit_soft_logistic(
        features,
        1 / (1 + np.exp(-features @ weights)),
        np.full(50, 1e4),
        np.full(3, 9.0),
    )
    assert fitted_weights == pytest.approx(weights, abs=1e-3)


def test_empty_input(spark):
    docs_df = make_documents_df(spark, [])
    assert PiiDetector.fit(docs_df).find(docs_df).collect() == []


def test_query_matches_reference_rules(spark):
    rows_by_id = {
        row.doc_id: row
        for row in queries.personal_data(
            spark, shared_delivery_path("sf0.01")
        ).collect()
    }
    for doc in read_shared_rows("sf0.01", "documents"):
        row, spans = rows_by_id.pop(doc["doc_id"]), [
            ":".join(map(str, span)) for span in rule_spans(doc["text"])
        ]
        assert row.base_sha256 == sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(row.spans.split(","))
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in spans)
            for kind in REFERENCE_RULES
        )
    assert not rows_by_id
