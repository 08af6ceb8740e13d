"""Test the DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallario.llm.corpus import join_salted, deduplicate_by_id, exclude_documents
from tallario.workspace import literal_table
from tests.llm.support import make_documents_df, with_clashing_columns
from tests.support import collect_sorted_rows


def test_salted_join_spreads_skewed_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = session.range(30_000).withColumn(
        "key", F.greatest(F.col("id") - 27_000, F.lit(0))
    )
    lookup_df = session.range(2_000).selectExpr("id AS key", "-id AS fact")
    key_counts_df = skewed_df.groupBy("key").agg(F.count("*").alias("size"))
    for how in ("inner", "left"):
        joined_df = join_salted(skewed_df, lookup_df, key_counts_df, ["id"], how)
        assert collect_sorted_rows(joined_df, "id", "fact") == collect_sorted_rows(
            skewed_df.join(lookup_df, "key", how), "id", "fact"
        )
        assert (
            max(
                row["count"]
                for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
            )
            < 9_000
        )


def test_deduplicate_and_exclude_handle_duplicate_and_null_ids(spark):
    docs_df = with_clashing_columns(
        make_documents_df(
            spark, [(1, "a"), (1, "b"), (1, None), (2, "c"), (None, "d"), (None, "d")]
        )
    )
    filtered_df = exclude_documents(
        deduplicate_by_id(docs_df), literal_table(spark, [(2,), (None,)], "doc_id long")
    )
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == [
        (None, "d"),
        (None, "d"),
        (1, "b"),
    ]
