"""Queries that run each operator over its full input table with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallario.llm import (
    exact_dedup,
    html_extraction,
    line_dedup,
    packing,
    simhash,
    top_k,
    toxicity,
)
from tallario.llm.bpe import BpeCodec
from tallario.llm.corpus import get_texts_by_id, read_table
from tallario.llm.pii import PiiDetector
from tallario.llm.pii_labelers import RULES
from tallario.llm.vocabulary import Vocabulary

QUERY_SAMPLE_INTERVAL = 100
NUM_FOLDS = 5


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    texts = html_extraction.extract_main_text(read_table(spark, sf_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and a digest of its normalised text for cross-system matching."""
    docs = read_table(spark, sf_dir, "documents")
    digest = F.sha2(exact_dedup.normalise_text(F.col("text")), 256).alias("text_sha256")
    return exact_dedup.find_duplicate_groups(docs).join(
        get_texts_by_id(docs).select("doc_id", digest), "doc_id"
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed 1,024-token sequences and a checksum of its token ids."""
    encoded = BpeCodec(Vocabulary.load()).encode(read_table(spark, sf_dir, "documents"))
    return (
        packing.pack_documents(encoded)
        .withColumn("ids", F.crc32("ids"))
        .withColumnRenamed("ids", "ids_crc32")
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest of the rule-based spans."""

    def format_spans(col_name: str) -> Column:
        return F.array_join(
            F.transform(
                col_name, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_rule_spans(kind: str) -> Column:
        return (
            F.size(F.filter("base", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = read_table(spark, sf_dir, "documents")
    detections = (
        PiiDetector.fit(docs)
        .find(docs)
        .withColumn("base", F.filter("spans", lambda span: span["by_rule"]))
    )
    return detections.select(
        "doc_id",
        *(count_rule_spans(rule.kind) for rule in RULES),
        F.sha2(format_spans("base"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 neighbours by inner product for every hundredth embedding, excluding self-matches."""
    vectors = top_k.quantise(read_table(spark, sf_dir, "embeddings"))
    return top_k.top_inner_products(
        vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), vectors
    )


def token_round_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and its decoded text."""
    docs = read_table(spark, sf_dir, "documents")
    return (
        BpeCodec.for_corpus(docs, Vocabulary.load())
        .round_trip(docs)
        .select(
            "doc_id",
            F.expr(f"length(ids) div {packing.ID_BYTES}").alias("n_tokens"),
            F.sha2("ids", 256).alias("ids_sha256"),
            F.sha2("text", 256).alias("decoded_sha256"),
        )
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document for toxicity. Labels for a fifth of the documents are ``held_out`` for evaluation."""
    docs, labels = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0
    model = toxicity.fit_from_labels(docs, labels.filter(~held_out))
    return model.classify(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove from each document the lines that share 80% of their words with an earlier line in the corpus."""
    return line_dedup.remove_near_duplicate_lines(
        read_table(spark, sf_dir, "documents")
    )
