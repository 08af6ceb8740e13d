"""Test the toxicity classifier's held-out accuracy and the effect of the class prior. Toxic terms are synthetic."""

from __future__ import annotations

import random
import string
import zlib

import numpy as np
import pytest

from tallario.llm import queries, toxicity
from tallario.llm.pu_learning import CooMatrix, fit_nonnegative_pu
from tallario.llm.toxicity import fit_from_labels, fit_toxicity
from tallario.workspace import literal_table
from tests.llm.support import (
    make_documents_df,
    prose,
    read_shared_rows,
    with_clashing_columns,
)
from tests.support import roc_auc, shared_delivery_path


def make_sparse_rows(num_rows, num_nonzero):
    return CooMatrix(
        num_rows,
        np.arange(num_nonzero),
        np.zeros(num_nonzero, int),
        np.ones(num_nonzero),
    )


def test_class_prior_determines_whether_feature_predicts_positive():
    positives = make_sparse_rows(50, 50)
    unlabelled = make_sparse_rows(1_000, 200)
    for prior, expected_positives in ((0.2, 200), (0.05, 0)):
        weights = fit_nonnegative_pu(positives, unlabelled, prior, width=1)
        assert (unlabelled.margins(weights) >= 0).sum() == expected_positives


def test_detects_unlabelled_toxic_documents_across_shards(spark):
    rng = random.Random(1)
    toxic_words = ["Blorg!", "snivelwit", "GRUMP"]
    insults = [
        " ".join(rng.choices(toxic_words, k=3)) if n % 10 == 0 else ""
        for n in range(2_000)
    ]
    rows = [(n, f"{prose(rng, 60)} {insult}") for n, insult in enumerate(insults)]
    rows += [
        (2_001, None),
        (2_002, ""),
        (2_003, " é "),
        (2_004, prose(rng, 300_000)),
        rows[1],
        (None, "plain"),
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    positives_df = literal_table(
        spark,
        [*((n,) for n in range(0, 2_000, 30)), (0,), (None,), (-5,)],
        "doc_id long",
    )
    model = fit_toxicity(
        docs_df, positives_df, prior=0.1, max_positives=60, shard_docs=700
    )
    predictions = (
        model.classify(docs_df).select("doc_id", "score", "predicted").collect()
    )
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert [row.doc_id for row in predictions if row.predicted] == list(
        range(0, 2_000, 10)
    )
    assert (
        model.drop_toxic(docs_df).columns == docs_df.columns
        and model.drop_toxic(docs_df).count() == len(rows) - 200
    )


def test_generalises_to_stem_variants_from_two_positives(spark):
    rng = random.Random(2)

    def make_insults():
        return " ".join(f"grump{rng.randrange(10**6)}" for _ in range(6))

    rows = [
        (n, f"{prose(rng, 60, 300)} {make_insults() if n % 40 == 0 else ''}")
        for n in range(400)
    ]
    docs_df = make_documents_df(spark, rows)
    positives_df = literal_table(spark, [(0,), (40,)], "doc_id long")
    non_toxic_df = fit_toxicity(docs_df, positives_df, prior=0.025).drop_toxic(docs_df)
    assert [row.doc_id for row in non_toxic_df.collect()] == [
        n for n in range(400) if n % 40
    ]


def make_corpus_with_duplicates(spark, num_copies):
    """Build 2,000 documents (every tenth toxic, every third labelled) plus labelled duplicates of a long toxic text."""
    rng = random.Random(3)
    rows = [
        (n, f"{prose(rng, 60)} {'' if n % 10 else 'blorg snivelwit grump'}")
        for n in range(2_000)
    ]
    long_text = f"{prose(rng, 3_000)} {'blorg snivelwit grump ' * 30}"
    rows += [(2_000 + n, long_text) for n in range(num_copies)]
    labels = [
        (n, int(n >= 2_000 or n % 10 == 0)) for n, _ in rows if n >= 2_000 or n % 3 == 0
    ]
    return make_documents_df(spark, rows), literal_table(
        spark, labels, "doc_id long, toxic int"
    )


def test_recall_is_unaffected_by_heavily_duplicated_toxic_text(spark):
    docs_df, labels_df = make_corpus_with_duplicates(spark, 1_000)
    non_toxic_rows = (
        fit_from_labels(docs_df, labels_df)
        .drop_toxic(docs_df)
        .select("doc_id")
        .collect()
    )
    assert [row.doc_id for row in non_toxic_rows] == [n for n in range(2_000) if n % 10]


def test_duplicates_do_not_affect_prior_or_sampled_positives(spark, monkeypatch):
    baseline_model = fit_from_labels(
        *make_corpus_with_duplicates(spark, 1), max_positives=50
    )
    for broadcast_rows in (100, 0):
        monkeypatch.setattr(toxicity, "BROADCAST_ROWS", broadcast_rows)
        model = fit_from_labels(
            *make_corpus_with_duplicates(spark, 200), max_positives=50
        )
        assert (
            len(model.slots) and model.slots.tolist() == baseline_model.slots.tolist()
        )
        assert model.weights == pytest.approx(baseline_model.weights)


def test_feature_selection_keeps_all_informative_features(spark):
    rng = random.Random(4)
    insults = [
        " ".join("".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(50))
        for _ in range(40)
    ]
    # Make the last insult the rarest, so that over 10,000 features have stronger evidence than its features.
    toxic_texts = sorted(insults * 12) + ["9snivelwit " * 20] * 10
    rows = [
        (n, f"{prose(rng, 60)} {insult}")
        for n, insult in enumerate(toxic_texts + [""] * 4_000)
    ]
    docs_df = make_documents_df(spark, rows)
    positives_df = spark.range(0, len(toxic_texts), 2).toDF("doc_id")
    non_toxic_df = fit_toxicity(
        docs_df, positives_df, prior=len(toxic_texts) / len(rows)
    ).drop_toxic(docs_df)
    assert [row.doc_id for row in non_toxic_df.collect()] == list(
        range(len(toxic_texts), len(rows))
    )


def test_keeps_all_documents_without_labelled_positives(spark):
    labels_df = literal_table(
        spark, [(1, 0), (2, None), (3, 1)], "doc_id long, toxic int"
    )
    for rows, train_labels_df in (
        ([], labels_df),
        ([(1, "a b"), (2, None)], labels_df),
        ([(1, "a b")], labels_df.limit(0)),
    ):
        docs_df = make_documents_df(spark, rows)
        assert (
            fit_from_labels(docs_df, train_labels_df).drop_toxic(docs_df).collect()
            == rows
        )


def test_query_on_held_out_labels(spark):
    predictions = {
        row.doc_id: row
        for row in queries.toxicity_scores(
            spark, shared_delivery_path("sf0.1")
        ).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in predictions.items()
    )
    held_out_labels = [
        label
        for label in read_shared_rows("sf0.1", "labels")
        if predictions[label["doc_id"]].held_out
    ]
    is_toxic = np.array([label["toxic"] == 1 for label in held_out_labels])
    scores = np.array([predictions[label["doc_id"]].score for label in held_out_labels])
    assert roc_auc(is_toxic, scores) > 0.95
    assert (scores[is_toxic] >= 0.5).mean() > 0.88 and (
        scores[~is_toxic] >= 0.5
    ).mean() < 0.01
