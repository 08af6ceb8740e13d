"""Read records from large CSV files in parallel, even when quoted fields contain line breaks.

Spark can split a text file at any line. A running count of quotes determines whether a line starts inside a quoted
field, so only the lines of multiline records need to be merged.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallario.operators.joins import broadcast_if_small
from tallario.operators.ranking import with_running_totals
from tallario.workspace import materialize

log = logging.getLogger(__name__)

LEAST_SPLIT_BYTES = 4 << 20
MOST_SPLIT_BYTES = 128 << 20
MAX_BROADCAST_HEADERS = 1_000

BLOCK_KEYS = ["file_path", "block"]
# Sort key that puts records in file order.
POSITION_COLUMNS = [*BLOCK_KEYS, "row"]

_QUOTED_PATTERN = r'"(?:[^"]++|"")*+'
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:{_QUOTED_PATTERN}"|(?!"))[^,]*+,)*+{_QUOTED_PATTERN}\z'
)


def _has_unclosed_quote(line: Column) -> Column:
    return line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN)


def target_task_bytes(spark: SparkSession, total_bytes: int) -> int:
    """Return the size above which an unsplit file would cause a straggler task in a scan of ``total_bytes``."""
    return max(
        LEAST_SPLIT_BYTES,
        min(MOST_SPLIT_BYTES, total_bytes // spark.sparkContext.defaultParallelism),
    )


def to_positioned_lines(text: DataFrame) -> DataFrame:
    """Return each ``line`` from Spark's text source with its ``POSITION_COLUMNS``."""
    position_cols = [
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    ]
    return text.select(*position_cols, "value").toDF(*POSITION_COLUMNS, "line")


def has_multiline_records(lines: DataFrame) -> bool:
    """Return whether any quoted field contains a line break."""
    return not lines.filter(_has_unclosed_quote(F.col("line"))).isEmpty()


def merge_multiline_records(lines: DataFrame) -> DataFrame | None:
    """Merge each multiline record into a single row at the position of its first line.

    Return None if quotes are unclosed or appear in unquoted fields, so counting them cannot find record boundaries.
    """
    quote_parity = F.expr("""(length(line) - length(replace(line, '"'))) % 2""")
    parity_df = materialize(
        with_row_offsets(lines.withColumn("odd", quote_parity), "odd")
    )
    starts_in_quotes = F.expr("before % 2 = 1")
    ends_in_quotes = F.expr("(before + odd) % 2 = 1")
    requoted = F.when(starts_in_quotes, F.concat(F.lit('"'), "line")).otherwise(
        F.col("line")
    )
    if bad_row := parity_df.filter(
        (_has_unclosed_quote(requoted) != ends_in_quotes) | F.expr("total % 2 = 1")
    ).first():
        log.warning(
            "%s has both stray quotes and line breaks in cells, so files are read whole",
            bad_row.file_path,
        )
        return None
    by_record = parity_df.filter(starts_in_quotes | ends_in_quotes).groupBy(
        "file_path", F.expr("(before + odd + 1) div 2")
    )
    fragments = by_record.agg(
        F.sort_array(F.collect_list(F.struct("block", "row", "line"))).alias("pieces")
    )
    merged_df = fragments.selectExpr(
        "file_path",
        "pieces[0].block",
        "pieces[0].row",
        r"array_join(pieces.line, '\n')",
    )
    return (
        parity_df.filter(~starts_in_quotes & ~ends_in_quotes)
        .select(*POSITION_COLUMNS, "line")
        .union(merged_df)
    )


def drop_empty_lines(records: DataFrame) -> DataFrame:
    """Filter out empty lines, which do not count as records."""
    return records.filter(~F.col("line").isin("", "\r"))


def extract_headers(records: DataFrame) -> DataFrame:
    """Return each file's first record as ``header``, with its ``header_place``. Broadcast if there are few files."""
    first_record = F.min(
        F.struct(
            F.struct("block", "row").alias("header_place"),
            F.col("line").alias("header"),
        )
    )
    headers = (
        records.groupBy("file_path")
        .agg(first_record.alias("first"))
        .select("file_path", "first.*")
    )
    return broadcast_if_small(headers, MAX_BROADCAST_HEADERS)


def with_row_offsets(rows: DataFrame, count: str) -> DataFrame:
    """Add the sum of ``count`` over preceding rows in the file as ``before``, and over the whole file as ``total``."""
    blocks = with_running_totals(
        rows.groupBy(BLOCK_KEYS).agg(F.sum(count).alias("own")),
        ["file_path"],
        ["block"],
        ["own"],
    )
    offsets = broadcast_if_small(
        blocks.selectExpr(
            *BLOCK_KEYS, "running_own - own AS before", "total_own AS total"
        )
    )
    offset_in_block = F.sum(count).over(
        Window.partitionBy(BLOCK_KEYS).orderBy("row")
    ) - F.col(count)
    return rows.join(offsets, BLOCK_KEYS).withColumn(
        "before", F.col("before") + offset_in_block
    )
