"""A toxicity classifier trained on confirmed toxic documents and an unlabelled corpus. It needs no negative labels.

Features are hashed words and word prefixes. Corpus-wide counts select those that are strongly overrepresented in the
confirmed documents. A positive-unlabelled classifier is then trained on each shard, and the weights are averaged.
Texts are deduplicated throughout; otherwise the ordinary words of a heavily duplicated toxic text would look toxic.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallario.functions.arithmetic import random_fraction
from tallario.llm.batches import (
    read_prefix_uint64,
    compute_fast_hashes,
    hashes_to_slots,
    sorted_distinct,
    split_words,
    slice_by_bytes,
    rebatch_by_bytes,
    unpack_bytes,
)
from tallario.llm.corpus import stage, text_or_empty
from tallario.llm.counters import aggregate_counters
from tallario.llm.pu_learning import CooMatrix, fit_nonnegative_pu, sigmoid
from tallario.operators.joins import BROADCAST_ROWS

SLOT_BITS = 21
NUM_SLOTS = 1 << SLOT_BITS
PREFIX_BYTES = (3, 4, 5, 6, 7, 8)
MAX_POSITIVES = 20_000
MIN_LOG_LIKELIHOOD_RATIO = 5.0
SHARD_DOCS = 50_000
TYPICAL_WORDS = 200
TOXICITY_THRESHOLD = 0.5
NON_TOXIC_LOG_ODDS = -30.0

PUNCTUATION = string.punctuation + "¡¿«»‘’“”„…–—"


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model whose ``weights`` hold one value for each selected feature in ``slots``, followed by the bias."""

    slots: np.ndarray
    weights: np.ndarray

    def score(self, text: str = "text") -> Column:
        """Return a score from 0 to 1 based only on the full text. Null or empty text is treated as featureless."""

        def score_batch(texts: pa.Array) -> pa.Array:
            columns = _map_slots_to_columns(self.slots)
            margins = [
                _extract_features(texts[rows], columns).margins(self.weights)
                for rows in slice_by_bytes(texts)
            ]
            return pa.array(sigmoid(np.concatenate([[], *margins])))

        return F.arrow_udf(score_batch, "double")(text_or_empty(text))

    def classify(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``score`` and ``predicted`` (1 if the score is 0.5 or more). Rows are scored independently."""
        return docs.withColumn("score", self.score()).withColumn(
            "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
        )

    def drop_toxic(self, docs: DataFrame) -> DataFrame:
        """Filter out the rows that are predicted to be toxic."""
        return docs.filter(self.score() < TOXICITY_THRESHOLD)


def fit_from_labels(
    docs: DataFrame, labels: DataFrame, max_positives: int = MAX_POSITIVES
) -> ToxicityModel:
    """Fit a model using ``labels`` (``doc_id``, ``toxic`` 0, 1 or null) for a random sample of documents.

    The class prior is the mean label over distinct texts. An id missing from ``docs`` counts as a distinct text.
    """
    text_hashes = _hash_texts(docs)
    labelled = labels.select("doc_id", "toxic").join(text_hashes, "doc_id", "left")
    text_labels = labelled.groupBy(F.coalesce("draw", F.xxhash64("doc_id"))).agg(
        F.avg("toxic").alias("toxic")
    )
    prior = text_labels.agg(F.avg("toxic")).first()[0] or 0.0
    return _fit(
        docs, text_hashes, labels.filter("toxic = 1"), prior, max_positives, SHARD_DOCS
    )


def fit_toxicity(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    max_positives: int = MAX_POSITIVES,
    shard_docs: int = SHARD_DOCS,
) -> ToxicityModel:
    """Fit a model on ``docs``, using the ``doc_id`` values in ``confirmed`` as positives.

    ``prior`` is the fraction of distinct texts that are toxic. Texts are deduplicated for counting and training, and a
    text is confirmed if any of its ids is. Every shard needs all the positives, so they are downsampled to about
    ``max_positives`` if there are more. With no positives, the model predicts every text as non-toxic. Null ids never
    confirm a text, and other columns are ignored.
    """
    return _fit(docs, _hash_texts(docs), confirmed, prior, max_positives, shard_docs)


def _hash_texts(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and its text hash, ``draw``."""
    return stage(
        docs.select("doc_id", F.xxhash64(text_or_empty()).alias("draw")),
        "toxicity-draws",
    )


def _deduplicate_texts(docs: DataFrame, text_hashes: DataFrame) -> DataFrame:
    """Return each distinct ``text`` with its hash, ``draw``. If few hashes repeat, only their texts are shuffled."""
    texts = docs.select(text_or_empty().alias("text")).withColumn(
        "draw", F.xxhash64("text")
    )
    duplicate_hashes = stage(
        text_hashes.groupBy("draw").count().filter("count > 1").select("draw"),
        "toxicity-repeats",
    )
    if duplicate_hashes.count() > BROADCAST_ROWS:
        return stage(texts.distinct(), "toxicity-texts")
    deduplicated = stage(
        texts.join(F.broadcast(duplicate_hashes), "draw", "left_semi").distinct(),
        "toxicity-texts",
    )
    return texts.join(F.broadcast(duplicate_hashes), "draw", "left_anti").unionByName(
        deduplicated
    )


def _fit(
    docs: DataFrame,
    text_hashes: DataFrame,
    confirmed: DataFrame,
    prior: float,
    max_positives: int,
    shard_docs: int,
) -> ToxicityModel:
    positive_hashes = (
        text_hashes.join(confirmed.select("doc_id"), "doc_id", "left_semi")
        .select("draw")
        .distinct()
    )
    positive_hashes = stage(positive_hashes, "toxicity-confirmed")
    sampled = positive_hashes.filter(
        random_fraction(0, "positives", "draw") * positive_hashes.count()
        < max_positives
    )
    examples = _deduplicate_texts(docs, text_hashes).join(
        F.broadcast(sampled.withColumn("confirmed", F.lit(True))), "draw", "left"
    )
    examples = examples.selectExpr("draw", "text", "confirmed IS NOT NULL AS confirmed")
    slots = _select_feature_slots(examples, prior)
    if not len(slots):
        return ToxicityModel(slots, np.array([NON_TOXIC_LOG_ODDS]))

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = _map_slots_to_columns(slots)
        for batch in rebatch_by_bytes(batches, "text"):
            features = _extract_features(batch["text"], columns).to_arrow()
            yield pa.record_batch(
                {"draw": batch["draw"], "confirmed": batch["confirmed"], **features}
            )

    feature_rows = examples.mapInArrow(
        featurise,
        "draw long, confirmed boolean, columns array<int>, values array<float>",
    )
    feature_rows = stage(feature_rows, "toxicity-features")
    positives = CooMatrix.from_arrow(
        feature_rows.filter("confirmed").orderBy("draw").limit(max_positives).toArrow()
    )

    def train_shard(shard: pa.Table) -> pa.Table:
        weights = fit_nonnegative_pu(
            positives, CooMatrix.from_arrow(shard.sort_by("draw")), prior, len(slots)
        )
        return pa.table(
            {
                "column": np.arange(len(weights)),
                "weight": weights,
                "docs": [len(shard)] * len(weights),
            }
        )

    shards = feature_rows.withColumn(
        "shard", F.pmod("draw", F.lit(math.ceil(feature_rows.count() / shard_docs)))
    )
    shard_weights = shards.groupBy("shard").applyInArrow(
        train_shard, "column long, weight double, docs long"
    )
    mean_weights = shard_weights.groupBy("column").agg(
        F.sum(F.col("weight") * F.col("docs")) / F.sum("docs")
    )
    return ToxicityModel(
        slots, mean_weights.toArrow().sort_by("column").column(1).to_numpy()
    )


def _select_feature_slots(examples: DataFrame, prior: float) -> np.ndarray:
    """Select feature slots by comparing their counts in the confirmed documents and in the whole corpus."""
    counts = aggregate_counters(
        examples.select("text", "confirmed"),
        _count_feature_occurrences,
        2 * (NUM_SLOTS + 1),
    ).reshape(2, -1)
    return _select_slots_by_likelihood(
        counts[1, :-1],
        counts[0, :-1],
        counts[1, -1] / max(prior * counts[:, -1].sum(), 1),
    )


def _count_feature_occurrences(batch: pa.RecordBatch, counts: np.ndarray) -> None:
    """Accumulate feature counts in place: unlabelled documents in the first half, confirmed ones in the second.

    Each half ends with its document count. A feature is counted once per distinct word in a document, so a stem with
    many inflections stands out even with few confirmed documents, while a repeated word counts only once.
    """
    slots, text_indices, word_indices = _hash_word_features(batch["text"])
    class_offsets = batch["confirmed"].to_numpy(zero_copy_only=False) * (NUM_SLOTS + 1)
    pairs = sorted_distinct(text_indices << 32 | word_indices)
    np.add.at(
        counts,
        (class_offsets[pairs >> 32, None] + slots[pairs & 0xFFFFFFFF]).ravel(),
        1,
    )
    np.add.at(counts, class_offsets + NUM_SLOTS, 1)


def _select_slots_by_likelihood(
    confirmed: np.ndarray, unlabelled: np.ndarray, label_frequency: float
) -> np.ndarray:
    """Select features whose occurrences are confirmed at about the rate of toxic documents, rather than the base rate.

    Each feature is scored by the log-likelihood ratio of those two rates.
    """
    base_rate = confirmed.sum() / max(confirmed.sum() + unlabelled.sum(), 1)
    if not 0 < base_rate < 1:
        return np.zeros(0, np.int64)
    toxic_rate = min(max(label_frequency, base_rate), 0.9 + 0.1 * base_rate)
    log_ratios = confirmed * np.log(toxic_rate / base_rate) + unlabelled * np.log(
        (1 - toxic_rate) / (1 - base_rate)
    )
    return np.flatnonzero(log_ratios >= MIN_LOG_LIKELIHOOD_RATIO)


def _map_slots_to_columns(slots: np.ndarray) -> np.ndarray:
    """Return a lookup array from slot to feature column, with -1 for unselected slots."""
    columns = np.full(NUM_SLOTS, -1, np.int32)
    columns[slots] = np.arange(len(slots))
    return columns


def _extract_features(texts: pa.Array, columns: np.ndarray) -> CooMatrix:
    """Return log-scaled counts of the selected features, length-normalised because long texts match some by chance."""
    slots, text_indices, word_indices = _hash_word_features(texts)
    word_columns = columns[slots]
    hits = np.flatnonzero((word_columns >= 0).any(axis=1)[word_indices])
    hit_columns = word_columns[word_indices[hits]]
    entries, counts = np.unique(
        (text_indices[hits, None] << 32 | hit_columns)[hit_columns >= 0],
        return_counts=True,
    )
    length_norms = 1 + np.bincount(text_indices, minlength=len(texts)) / TYPICAL_WORDS
    rows = entries >> 32
    return CooMatrix(
        len(texts), rows, entries & 0xFFFFFFFF, np.log1p(counts / length_norms[rows])
    )


def _hash_word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a row of feature slots per distinct word, plus the text index and word index of each occurrence."""
    distinct_words, text_indices, word_indices = split_words(texts)
    data, offsets = unpack_bytes(
        pc.utf8_trim(pc.utf8_lower(distinct_words), PUNCTUATION)
    )
    starts, lengths = offsets[:-1], np.diff(offsets)
    prefixes = [
        read_prefix_uint64(data, starts, np.minimum(lengths, size)) + size
        for size in PREFIX_BYTES
    ]
    return (
        hashes_to_slots(
            np.stack([*prefixes, compute_fast_hashes(data, starts, lengths)], axis=1),
            SLOT_BITS,
        ),
        text_indices,
        word_indices,
    )
