"""Helpers for reading a Parquet table as a stream and running streaming jobs once or continuously."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallario.sources import files

# Split a backlog into micro-batches of this size, so a restart reprocesses at most one of them.
BATCH_BYTES_PER_CORE = 128 << 20


def read_parquet_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream existing and new Parquet files from ``path``. At least one must exist for schema inference."""
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": batch_bytes}
    )
    reader = spark.readStream.schema(spark.read.parquet(path).schema).options(
        **rate_limit
    )
    if files.is_file(spark, path):
        # The file source accepts a directory or a glob pattern, but not a single file path.
        folder, _, name = path.rpartition("/")
        path = f"{folder or '.'}/{{{name}}}"
    return reader.parquet(path)


@dataclass(frozen=True)
class StreamJob:
    """A streaming query and its sink. It checkpoints under ``output``, so a job with the same output resumes it."""

    writer: DataStreamWriter
    output: str
    stored: Callable[[], DataFrame]

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query in the background with a Spark trigger, such as ``processingTime='5 minutes'``."""
        return (
            self.writer.option("checkpointLocation", f"{self.output}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the stored result."""
        self.start(availableNow=True).awaitTermination()
        return self.stored()
