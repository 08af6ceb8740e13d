"""Read social programme rosters (many small CSV files with differing headers) and derive household flags."""

from __future__ import annotations

import logging
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallario.operators.cleaning import clean_text
from tallario.operators.joins import presence_flags
from tallario.sources import csv_files
from tallario.sources.csv_tables import write_csv
from tallario.sources.delivery import open_delivery
from tallario.study import FLAG_TOTAL, ROSTER_FLAGS, ROSTERS
from tallario.workspace import run_concurrently, materialize, new_scratch_path

log = logging.getLogger(__name__)

HOUSEHOLD_HEADER = "HHID"
ID_HEADERS = (HOUSEHOLD_HEADER, "QHCLUSTER", "HVIDX")
MAX_WARNINGS = 1_000


def _filter_known_rosters(files: DataFrame) -> DataFrame:
    return files.filter(F.col("roster").isin(*ROSTERS))


def log_unusable_files(files: DataFrame) -> None:
    """Log each roster file with no household key column. Above ``MAX_WARNINGS``, write a CSV list and log its path."""
    invalid_df = csv_files.find_files_missing_columns(
        _filter_known_rosters(files), [HOUSEHOLD_HEADER]
    ).select("file_path")
    invalid_files = invalid_df.orderBy("file_path").limit(MAX_WARNINGS + 1).collect()
    if len(invalid_files) > MAX_WARNINGS:
        write_csv(
            invalid_df, path := new_scratch_path(files.sparkSession, "skipped-rosters")
        )
        log.warning(
            "skipping the files listed in %s: they have no %s column",
            path,
            HOUSEHOLD_HEADER,
        )
        return
    for file in invalid_files:
        log.warning(
            "skipping %s: it has no %s column", file.file_path, HOUSEHOLD_HEADER
        )


def with_flag_total(flags: DataFrame) -> DataFrame:
    """Add the number of programmes each household is enrolled in."""
    return flags.withColumn(FLAG_TOTAL, F.expr(" + ".join(ROSTER_FLAGS.values())))


def household_flags(files: DataFrame) -> DataFrame:
    """Return one row per household listed in any roster file, with a 0/1 flag per programme and their total."""
    log_unusable_files(files)
    roster_df = csv_files.scan_columns(_filter_known_rosters(files), [HOUSEHOLD_HEADER])
    households = clean_text(
        roster_df.select("roster", F.col(HOUSEHOLD_HEADER).alias("hhid")), ["hhid"]
    ).dropna()
    return with_flag_total(presence_flags(households, "hhid", "roster", ROSTER_FLAGS))


def publish_typed_rosters(files: DataFrame, output: str) -> DataFrame:
    """Write each known roster as one Parquet table with trimmed strings, and return the types inferred for all files.

    Each column gets the narrowest type that fits its values across the roster's files. The household key stays a string.
    """
    inferred_df = materialize(
        csv_files.infer_types(files, ["roster"], as_text=[HOUSEHOLD_HEADER])
    )
    schemas = defaultdict(dict)
    columns = (
        _filter_known_rosters(inferred_df).limit(csv_files.MAX_HEADERS + 1).collect()
    )
    if len(columns) > csv_files.MAX_HEADERS:
        raise ValueError(
            f"the rosters have over {csv_files.MAX_HEADERS} different headers; some may lack theirs"
        )
    for column in sorted(columns):
        schemas[column.roster][column.column_name] = column.inferred_type

    def write_roster(roster: str) -> None:
        typed_df = csv_files.scan_typed(
            files.filter(F.col("roster") == roster), schemas[roster]
        )
        typed_df.write.mode("overwrite").parquet(f"{output}/{roster.lower()}.parquet")

    run_concurrently(files.sparkSession, write_roster, schemas)
    return inferred_df


def programme_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Return programme flags for every household in the rosters, whether or not it appears in a module."""
    return household_flags(open_delivery(spark, folder).roster_files())


def csv_scan_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Return every roster cell as a string with its position in the file, preserving padding and leading zeros."""
    return csv_files.scan_cells(
        open_delivery(spark, folder).roster_files().drop("roster")
    )


def csv_scan_projected(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Return each roster record's household, cluster and person ID columns. If ``strict``, raise if a file lacks one."""
    files = open_delivery(spark, folder).roster_files().drop("roster")
    records = csv_files.scan_columns(files, ID_HEADERS, strict)
    rename_map = {header: header.lower() for header in ID_HEADERS}
    return clean_text(records.withColumnsRenamed(rename_map), rename_map.values())


def csv_scan_inferred(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the rosters as typed tables and return each column's inferred type and min/max values."""
    files = open_delivery(spark, folder).roster_files()
    return publish_typed_rosters(files, output or new_scratch_path(spark, "rosters"))
