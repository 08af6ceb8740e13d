"""Test that streaming results match batch results regardless of batch size, arrival order, replays and restarts."""

import random
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallario import cli, study
from tallario.plans.dashboard_sql import PREVALENCE_BY_GROUP
from tallario.plans.features import load_examples
from tallario.plans.rosters_sql import PROGRAMME_FLAGS
from tallario.sources.delivery import open_delivery
from tallario.streaming import deliveries, submissions
from tallario.streaming.deliveries_sql import FIRST_MEASUREMENTS
from tallario.streaming.merged_table import MergedTable, prune_buckets
from tallario.streaming.running import read_parquet_stream
from tallario.streaming.submissions_sql import DAILY_REQUESTS
from tallario.workspace import literal_table
from tests.support import (
    assert_same_rows,
    make_child_tables,
    collect_sorted_rows,
    run_sql,
    concat_deliveries,
    write_delivery,
)


@pytest.fixture
def stream_roughly(spark, dirty_delivery, tmp_path):
    """Stream a table to a job as three shuffled files, simulating a crash that makes Spark replay the second batch."""
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    input_dir.mkdir()

    def run_stream(table_name, build_job):
        table = pq.read_table(f"{dirty_delivery}/{table_name}.parquet")
        shuffled_indices = random.Random(3).sample(range(len(table)), len(table))

        def process_batches(*batch_ids):
            for batch_id in batch_ids:
                pq.write_table(
                    table.take(shuffled_indices[batch_id::3]),
                    input_dir / f"{batch_id}.parquet",
                )
            return build_job(
                read_parquet_stream(spark, str(input_dir), files_per_batch=1),
                str(output_dir),
            ).catch_up()

        process_batches(0, 1)
        for commit_file in (output_dir / "progress" / "commits").glob("*1*"):
            commit_file.unlink()
        return process_batches(2)

    return run_stream


def test_streaming_measurements_keep_first_row_per_child(
    stream_roughly, dirty_delivery
):
    actual_df = stream_roughly(
        "rec44",
        lambda df, output_dir: deliveries.ingest_module(df, study.REC44, output_dir),
    )
    assert_same_rows(actual_df, run_sql(FIRST_MEASUREMENTS, dirty_delivery))


def test_streaming_programme_flags_match_batch_result(stream_roughly, dirty_delivery):
    actual_df = stream_roughly("roster_files", deliveries.track_programme_flags)
    assert_same_rows(actual_df, run_sql(PROGRAMME_FLAGS, dirty_delivery))


def test_streaming_prevalence_matches_batch_result(
    spark, stream_roughly, dirty_delivery
):
    delivery = open_delivery(spark, dirty_delivery)
    actual_df = stream_roughly(
        "rec44",
        lambda df, output_dir: deliveries.track_prevalence(df, delivery, output_dir),
    )
    assert_same_rows(actual_df, run_sql(PREVALENCE_BY_GROUP, dirty_delivery))


def test_daily_counts_use_utc_regardless_of_session_time_zone(
    spark, stream_roughly, dirty_delivery
):
    spark.conf.set("spark.sql.session.timeZone", "America/Lima")
    try:
        actual_df = stream_roughly("scoring_requests", submissions.count_daily_requests)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same_rows(actual_df, run_sql(DAILY_REQUESTS, dirty_delivery))


def test_late_arriving_earlier_row_updates_or_retracts_child(spark, tmp_path):
    tables = concat_deliveries(
        make_child_tables("corrected", hw70="-300"),
        make_child_tables("withdrawn", hv025="2", hw70="9998"),
    )
    delivery_dir = write_delivery(tmp_path / "delivery", **tables)
    input_dir = tmp_path / "inbox"
    first_visits_df = spark.read.parquet(f"{delivery_dir}/rec44.parquet")
    second_visits_df = first_visits_df.withColumns(
        {"src_row": F.col("src_row") + 10, "hw70": F.lit("0")}
    )

    def ingest_and_collect_zone_counts(df):
        df.write.mode("append").parquet(str(input_dir))
        stream_df = read_parquet_stream(spark, str(input_dir))
        job = deliveries.track_prevalence(
            stream_df, open_delivery(spark, delivery_dir), f"{tmp_path}/out"
        )
        return collect_sorted_rows(
            job.catch_up().filter("dimension IN ('zona', 'total')"),
            "category",
            "n_children",
            "n_stunted",
        )

    assert ingest_and_collect_zone_counts(second_visits_df) == [
        ("Rural", 1, 0),
        ("Urbano", 1, 0),
        ("total", 2, 0),
    ]
    assert ingest_and_collect_zone_counts(first_visits_df) == [
        ("Urbano", 1, 1),
        ("total", 1, 1),
    ]


def test_merged_table_reads_compacted_versions_and_ignores_incomplete_writes(
    spark, tmp_path
):
    def make_batch(batch_id):
        return literal_table(spark, [(batch_id % 4, batch_id)], "key int, value int")

    def get_max_per_key(df):
        return df.groupBy("key").agg(F.max("value").alias("value"))

    table = MergedTable(
        spark, str(tmp_path), make_batch(0).schema, ["key"], get_max_per_key
    )
    assert table.read().isEmpty()
    for batch_id in range(6):
        table.merge(make_batch(batch_id))
    make_batch(99).write.parquet(f"{tmp_path}/{7:010d}")
    (tmp_path / f"{7:010d}" / "_SUCCESS").unlink()

    assert collect_sorted_rows(table.read()) == [(0, 4), (1, 5), (2, 2), (3, 3)]
    assert {int(Path(file).parent.name) for file in table.read().inputFiles()} == {4, 6}
    table.merge(make_batch(6))
    assert collect_sorted_rows(
        table.read(literal_table(spark, [(2,), (3,)], "key int"))
    ) == [(2, 6), (3, 3)]
    assert {int(version_dir.name) for version_dir in tmp_path.iterdir()} == {4, 6, 7}


def test_small_batch_scans_only_matching_buckets(spark, tmp_path):
    df = spark.range(400_000).toDF("key")
    MergedTable(
        spark, str(tmp_path), df.schema, ["key"], lambda merged_df: merged_df
    ).merge(df)
    pruned_df = prune_buckets(
        spark.read.parquet(f"{tmp_path}/{1:010d}"), df.filter("key = 7")
    )
    assert (7,) in pruned_df.collect()
    scan = pruned_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() <= 40_000


def test_cli_catch_up_is_idempotent(spark, dirty_delivery, tmp_path):
    for _ in range(2):
        assert (
            cli.main(
                ["catch-up", dirty_delivery, str(tmp_path), "--table", "measurements"]
            )
            == 0
        )
    assert len(list((tmp_path / "rec44").iterdir())) == 1
