"""Streaming jobs that score and count form submissions.

A retry can arrive arbitrarily late, so there is no watermark and the state store retains every request ID.
The library's Spark session keeps that state on disk, in RocksDB.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallario.functions.form import LOW_WEIGHT, SHORT_MOTHER
from tallario.models.artifact import RiskModel
from tallario.plans.classifiers import fit_on_all_examples
from tallario.plans.features import load_examples
from tallario.plans.requests import SCORING_REQUESTS, annotate, assess, set_aside
from tallario.streaming.merged_table import MergedTable
from tallario.streaming.running import StreamJob, read_parquet_stream
from tallario.workspace import new_scratch_path


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.take(np.unique_all(batch["request_id"].to_numpy()).indices)


def _deduplicate_requests(df: DataFrame) -> DataFrame:
    """Deduplicate by request ID.

    Streaming deduplication runs only after the shuffle, so a map-side pass first reduces skew from retry storms.
    """
    return df.mapInArrow(_deduplicate_within_batches, df.schema).dropDuplicates(
        ["request_id"]
    )


def score_requests(requests: DataFrame, model: RiskModel, output: str) -> StreamJob:
    """Build a job that writes each submission once: its score to ``status=scored`` or its ID to ``status=rejected``.

    Supports every model except k-nearest neighbours, which requires its own join.
    """
    scored_df = assess(requests, model).withColumn("status", F.lit("scored"))
    rejected_df = set_aside(requests).select(
        "request_id", F.lit("rejected").alias("status")
    )
    results_df = _deduplicate_requests(
        scored_df.unionByName(rejected_df, allowMissingColumns=True)
    )
    path = f"{output}/requests"

    def read_scores() -> DataFrame:
        stored_df = requests.sparkSession.read.schema(results_df.schema).parquet(path)
        return stored_df.filter("status = 'scored'").drop("status")

    writer = (
        results_df.writeStream.format("parquet")
        .partitionBy("status")
        .option("path", path)
    )
    return StreamJob(writer, output, read_scores)


def count_daily_requests(requests: DataFrame, output: str) -> StreamJob:
    """Build a job that counts submissions and warnings per UTC day. Late rows count towards their submission day."""
    utc_day = F.expr(
        "date_from_unix_date(int(floor(unix_seconds(submitted_at) / 86400)))"
    ).alias("request_day")
    count_exprs = {
        "n_requests": F.count("*"),
        "n_valid": F.count_if("valid"),
        "n_low_weight": F.count_if(F.col("peso_banda") == LOW_WEIGHT),
        "n_short_mother": F.count_if(F.col("talla_banda") == SHORT_MOTHER),
    }
    annotated_df = annotate(requests).select(
        "request_id", utc_day, "valid", "peso_banda", "talla_banda"
    )
    daily_df = (
        _deduplicate_requests(annotated_df)
        .groupBy("request_day")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )

    def get_latest_counts(df: DataFrame) -> DataFrame:
        # Counts never decrease, so the maximum is the latest value.
        return df.groupBy("request_day").agg(
            *(F.max(name).alias(name) for name in count_exprs)
        )

    table = MergedTable(
        requests.sparkSession,
        f"{output}/days",
        daily_df.schema,
        ["request_day"],
        get_latest_counts,
    )
    writer = daily_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.merge(batch_df)
    )
    return StreamJob(writer, output, table.read)


def stream_request_scoring(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    model_folder: str | None = None,
) -> DataFrame:
    """Process all available submissions and return the stored scores.

    If ``model_folder`` is omitted, a logistic regression model is first fitted on the delivery and saved.
    """
    if model_folder is None:
        model_folder = new_scratch_path(spark, "model")
        fit_on_all_examples(load_examples(spark, folder), "clf_logistic").save(
            spark, model_folder
        )
    stream_df = read_parquet_stream(spark, f"{folder}/{SCORING_REQUESTS}.parquet")
    output = output or new_scratch_path(spark, "scores")
    return score_requests(
        stream_df, RiskModel.load(spark, model_folder), output
    ).catch_up()


def stream_daily_requests(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Process all available submissions and return the daily total, valid and warning counts."""
    stream_df = read_parquet_stream(spark, f"{folder}/{SCORING_REQUESTS}.parquet")
    return count_daily_requests(
        stream_df, output or new_scratch_path(spark, "days")
    ).catch_up()
