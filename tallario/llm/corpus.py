"""DataFrame helpers shared by the corpus operators: deduplication by id, staging, and joins on skewed keys."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallario.operators.joins import BROADCAST_ROWS, broadcast_if_small
from tallario.operators.ranking import first_per_key
from tallario.sources import files
from tallario.workspace import MAX_TASKS, stage_table

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BYTES_PER_CORE = 4 << 20
ROWS_PER_SALT = 256
MAX_SALTED_KEYS = 10_000

ASCII_WHITESPACE = " \t\n\v\f\r"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, repartitioning it if it is a single file too small for Spark to split across cores."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    num_cores = spark.sparkContext.defaultParallelism
    df = spark.read.parquet(path)
    needs_repartition = (
        len(df.inputFiles()) == 1
        and files.total_size(spark, path) < num_cores * BYTES_PER_CORE
    )
    return df.repartition(num_cores) if needs_repartition else df


def stage(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` in the shared directory and let Spark clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return stage_table(df, label)
    finally:
        conf.set(SHUFFLE_CLEANUP, previous_value)


def broadcast_if_few(staged_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, staged table if it has at most ``BROADCAST_ROWS`` rows."""
    return F.broadcast(staged_df) if staged_df.count() <= BROADCAST_ROWS else staged_df


def text_or_empty(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def split_lowercase_words(text: Column) -> Column:
    """Lowercase ASCII letters and split the text into words on ASCII whitespace."""
    return F.regexp_extract_all(ascii_lower(text), F.lit(r"[^\x20\x09-\x0D]+"), 0)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row whose text sorts last. All rows with a null id are kept.

    The id column is checked first to avoid shuffling the full table when there are no duplicates.
    """
    if (
        docs.select("doc_id")
        .dropna()
        .groupBy("doc_id")
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        return docs
    with_id_df = docs.filter(F.col("doc_id").isNotNull()).select(
        F.struct("*").alias("row")
    )
    deduplicated_df = first_per_key(
        with_id_df, ["row.doc_id"], [F.col("row.text").desc_nulls_last()]
    )
    return deduplicated_df.select("row.*").union(docs.filter(F.col("doc_id").isNull()))


def get_texts_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per non-null ``doc_id``, with a non-null ``text``."""
    texts_df = docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    return deduplicate_by_id(texts_df)


def exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``excluded_df`` on ``doc_id``, preserving column order."""
    ids_df = broadcast_if_small(excluded_df.select(F.col("doc_id").alias("dropped_id")))
    return docs.join(ids_df, docs["doc_id"] == ids_df["dropped_id"], "left_anti")


def get_salt_count(size: Column, rows_per_salt: int = ROWS_PER_SALT) -> Column:
    """Return the number of salt buckets for a group of ``size`` rows."""
    return F.least(F.ceil(size / rows_per_salt), F.lit(MAX_TASKS))


def join_groups(
    rows: DataFrame, groups: DataFrame, key: str, salt_cols: Sequence[str]
) -> DataFrame:
    """Left-join each row to its group. ``groups`` must be staged and narrow, with one row and a ``size`` per ``key``.

    Uses a broadcast join if ``groups`` is small. Otherwise, skewed keys are salted by hashing ``salt_cols``.
    """
    if groups.count() <= BROADCAST_ROWS:
        return rows.join(F.broadcast(groups), key, "left")
    return join_salted(rows, groups, groups.select(key, "size"), salt_cols, "left")


def join_salted(
    rows: DataFrame,
    facts: DataFrame,
    sizes: DataFrame,
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to ``facts`` (one row per key). ``sizes`` holds the join keys and their ``size`` in ``rows``.

    Keys with more than 1/10,000 of the rows are treated as skewed, so there are always fewer than 10,000 of them.
    Their rows are salted by hashing ``salt_cols``, and their ``facts`` rows are replicated for each salt value.
    """
    join_keys = sizes.drop("size").columns
    skew_threshold = max(
        ROWS_PER_SALT, (sizes.agg(F.sum("size")).first()[0] or 0) / MAX_SALTED_KEYS
    )
    skewed_keys_df = sizes.filter(F.col("size") > skew_threshold)
    salt_counts_df = F.broadcast(
        skewed_keys_df.select(*join_keys, get_salt_count(F.col("size")).alias("salts"))
    )
    num_salts = F.coalesce("salts", F.lit(1))
    salted_df = rows.join(salt_counts_df, join_keys, "left").withColumn(
        "salt", F.pmod(F.xxhash64(*salt_cols), num_salts)
    )
    replicated_df = facts.join(salt_counts_df, join_keys, "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted_df.drop("salts")
        .join(replicated_df.drop("salts"), [*join_keys, "salt"], how)
        .drop("salt")
    )
