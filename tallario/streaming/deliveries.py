"""Incrementally update child measurements, programme flags and prevalence from module and roster streams."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallario import study
from tallario.operators.cleaning import complete_cases, normalize_module
from tallario.operators.joins import broadcast_if_small
from tallario.operators.ranking import first_per_key
from tallario.plans.analytic import find_complete_children
from tallario.plans.assembly import decode_module
from tallario.plans.dashboard import (
    PREVALENCE_COUNTS_SCHEMA,
    aggregate_prevalence,
    build_stunting_counts,
)
from tallario.plans.master import FLAG_COLUMNS
from tallario.plans.rosters import household_flags, with_flag_total
from tallario.sources.delivery import ROSTER_FILES, Delivery, open_delivery
from tallario.streaming.merged_table import MergedTable, prune_buckets, sort_by_bucket
from tallario.streaming.running import StreamJob, read_parquet_stream
from tallario.study import REC44, ROW_ORDER, Module
from tallario.workspace import materialize, new_scratch_path, stage_table


def _open_deduplicated_table(df: DataFrame, module: Module, path: str) -> MergedTable:
    return MergedTable(
        df.sparkSession,
        path,
        df.schema,
        module.keys,
        partial(first_per_key, keys=module.keys),
    )


def ingest_module(stream_df: DataFrame, module: Module, output: str) -> StreamJob:
    """Build a job that cleans and deduplicates a module. The first row in source order wins, even if it is late."""
    cleaned_df = normalize_module(stream_df, module)
    module_df = cleaned_df.select(*module.keys, *cleaned_df.drop(*module.keys).columns)
    table = _open_deduplicated_table(module_df, module, f"{output}/{module.name}")
    return StreamJob(
        module_df.writeStream.foreachBatch(lambda batch_df, _: table.merge(batch_df)),
        output,
        table.read,
    )


def track_programme_flags(roster_files: DataFrame, output: str) -> StreamJob:
    """Build a job that upserts each household's programme flags. Once set, a flag is never cleared."""

    def merge_flags(flags_df: DataFrame) -> DataFrame:
        max_exprs = [F.max(flag).alias(flag) for flag in study.ROSTER_FLAGS.values()]
        return with_flag_total(flags_df.groupBy("hhid").agg(*max_exprs))

    schema = StructType.fromDDL(
        ", ".join(["hhid string", *(f"{flag} int" for flag in FLAG_COLUMNS)])
    )
    table = MergedTable(
        roster_files.sparkSession, f"{output}/flags", schema, ["hhid"], merge_flags
    )
    writer = roster_files.writeStream.foreachBatch(
        lambda batch_df, _: table.merge(household_flags(batch_df))
    )
    return StreamJob(writer, output, table.read)


def track_prevalence(
    measurements_df: DataFrame, delivery: Delivery, output: str
) -> StreamJob:
    """Build a job that publishes prevalence after each micro-batch of child measurements.

    The other modules are read from ``delivery``. Only children in the batch are recomputed: the counts from their
    stored rows are retracted, and the counts from their current first rows are added. A small batch reads only
    the matching buckets of the stored tables.
    """
    spark, keys = delivery.spark, list(REC44.keys)
    other_modules = [module for module in study.STUDY_MODULES if module != REC44]
    static_df = stage_table(
        sort_by_bucket(find_complete_children(delivery, other_modules), keys),
        "backgrounds",
    )
    decoded_df = decode_module(measurements_df, REC44)
    children_table = _open_deduplicated_table(decoded_df, REC44, f"{output}/children")

    def read_counts(version: int) -> DataFrame:
        return spark.read.schema(PREVALENCE_COUNTS_SCHEMA).parquet(
            *([f"{output}/figures/{version}"] if version else [])
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        version = children_table.version()
        batch_df = materialize(first_per_key(batch_df, keys))
        before_df = children_table.read(broadcast_if_small(batch_df.select(keys)))
        after_df = first_per_key(before_df.unionByName(batch_df), keys)
        changes_df = before_df.withColumn("sign", F.lit(-1)).unionByName(
            after_df.withColumn("sign", F.lit(1))
        )
        pruned_df = prune_buckets(static_df, batch_df.select(keys))
        joined_df = pruned_df.join(
            broadcast_if_small(complete_cases(changes_df).drop(ROW_ORDER)), keys
        )
        updated_df = aggregate_prevalence(
            read_counts(version).unionByName(
                build_stunting_counts(joined_df, weight=F.col("sign"))
            )
        )
        # These counts become visible only when the merge commits the new version, so a crash in between is safe.
        updated_df.write.mode("overwrite").parquet(f"{output}/figures/{version + 1}")
        children_table.merge(batch_df)

    return StreamJob(
        decoded_df.writeStream.foreachBatch(process_batch),
        output,
        lambda: aggregate_prevalence(read_counts(children_table.version())),
    )


def stream_module_ingest(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Process all available measurements and return the cleaned first row for each child."""
    stream_df = read_parquet_stream(spark, f"{folder}/{REC44.name}.parquet")
    return ingest_module(
        stream_df, REC44, output or new_scratch_path(spark, "ingest")
    ).catch_up()


def stream_programme_flags(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Process all available roster files and return each household's programme flags."""
    stream_df = read_parquet_stream(spark, f"{folder}/{ROSTER_FILES}.parquet")
    return track_programme_flags(
        stream_df, output or new_scratch_path(spark, "flags")
    ).catch_up()


def stream_prevalence(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Process all available measurements and return prevalence by zone, education and wealth."""
    stream_df = read_parquet_stream(spark, f"{folder}/{REC44.name}.parquet")
    output = output or new_scratch_path(spark, "prevalence")
    return track_prevalence(stream_df, open_delivery(spark, folder), output).catch_up()
