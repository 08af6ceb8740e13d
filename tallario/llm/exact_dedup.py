"""Exact deduplication using most-significant-digit (MSD) radix partitioning. Compares raw bytes, never hashes.

All documents start in one group. Each round splits every group on the next digit (a chunk of bytes) of its texts. A
group is resolved once it has a single member or its texts are fully compared. The digit width grows each round, so
most documents are resolved after a few bytes and even the longest need only a few rounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallario.llm.corpus import (
    ascii_lower,
    broadcast_if_few,
    get_texts_by_id,
    deduplicate_by_id,
    get_salt_count,
    stage,
    exclude_documents,
)
from tallario.operators.joins import union_all

INITIAL_DIGIT_BYTES = 128
DIGIT_GROWTH_FACTOR = 32
MAX_DIGIT_BYTES = 1 << 20


def normalise_text(text: Column) -> Column:
    """Lowercase ASCII letters and encode the text as UTF-8 bytes for comparison."""
    return ascii_lower(text).cast("binary")


def find_duplicate_groups(
    docs: DataFrame,
    first_digit: int = INITIAL_DIGIT_BYTES,
    growth: int = DIGIT_GROWTH_FACTOR,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id`` (the largest id with the same text), ``group_size`` and ``kept`` per document.

    Comparison is ASCII case-insensitive and treats null as empty. Rows are deduplicated by id, keeping the text that
    sorts last; rows with a null id and all other columns are ignored. ``first_digit`` and ``growth`` control how many
    bytes are compared per round and do not affect the result.
    """
    if first_digit < 1 or growth < 1:
        raise ValueError("a digit must have at least one byte")
    texts = get_texts_by_id(docs)

    # The first round shuffles only each text's prefix, plus one byte to detect whether the text continues.
    prefix = F.substring(
        normalise_text(F.substring("text", 1, first_digit + 1)), 1, first_digit + 1
    )
    initial_columns = {
        "keep_id": F.lit(0).cast("long"),
        "group_size": F.lit(texts.count()),
        "rest": prefix,
    }
    groups = stage(
        _split_groups(texts.withColumns(initial_columns).drop("text"), first_digit),
        "radix-round",
    )
    rounds, digit_bytes = [groups], first_digit
    suffix = F.substr(normalise_text(F.col("text")), F.lit(first_digit + 1))
    unresolved = texts.join(
        broadcast_if_few(groups.filter("rest IS NOT NULL")), "doc_id"
    ).withColumn("rest", suffix)
    unresolved = stage(unresolved.drop("text"), "radix-tails")

    while not unresolved.isEmpty():
        digit_bytes = min(digit_bytes * growth, MAX_DIGIT_BYTES)
        rounds.append(stage(_split_groups(unresolved, digit_bytes), "radix-round"))
        unresolved = rounds[-1].filter("rest IS NOT NULL")
    resolved = union_all(rounds).filter("rest IS NULL")
    return resolved.select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` by text, keeping one row with the largest id per text and all rows with a null id."""
    return exclude_documents(
        deduplicate_by_id(docs), find_duplicate_groups(docs).filter("NOT kept")
    )


def _split_groups(members: DataFrame, digit_bytes: int) -> DataFrame:
    """Split each ``keep_id`` group on the next ``digit_bytes`` bytes of ``rest``, which becomes null once resolved.

    To handle skew, each group is salted in proportion to its size from the previous round. Rows are pre-aggregated
    per salt, so only a group's partial aggregates are shuffled to a single partition.
    """
    digits = members.select(
        "doc_id",
        F.col("keep_id").alias("parent"),
        F.substring("rest", 1, digit_bytes).alias("digit"),
        (F.length("rest") > digit_bytes).alias("goes_on"),
        F.pmod(F.xxhash64("doc_id"), get_salt_count(F.col("group_size"))).alias("salt"),
        F.substr("rest", F.lit(digit_bytes + 1)).alias("rest"),
    )
    keys = ["parent", "digit", "goes_on"]
    partial_aggs = digits.groupBy(*keys, "salt").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    window = Window.partitionBy(*keys)
    subgroups = partial_aggs.withColumns(
        {
            "keep_id": F.max("keep_id").over(window),
            "group_size": F.sum("group_size").over(window),
        }
    )
    suffix = F.when(F.col("goes_on") & (F.col("group_size") > 1), F.col("rest"))
    return digits.join(subgroups, [*keys, "salt"]).select(
        "doc_id", "keep_id", "group_size", suffix.alias("rest")
    )
