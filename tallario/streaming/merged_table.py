"""A keyed, merge-on-read Parquet table that supports upserts without a full rewrite for each batch."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallario.sources import files

VERSION_BITS = 30
BUCKET, BUCKETS = "key_bucket", 1 << 16
MAX_FILTER_BUCKETS = 2_048


def _hash_bucket(keys: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)).cast("int")


def sort_by_bucket(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a hash bucket of ``keys`` and sort by it, so Parquet statistics can be used for data skipping."""
    return df.withColumn(BUCKET, _hash_bucket(keys)).orderBy(BUCKET)


def prune_buckets(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter a bucket-sorted table to the buckets that may contain ``keys``, skipping other files and pages."""
    buckets = [
        bucket
        for (bucket,) in keys.select(_hash_bucket(keys.columns))
        .distinct()
        .take(MAX_FILTER_BUCKETS + 1)
    ]
    predicate = (
        f"{BUCKET} IN ({', '.join(map(str, buckets or [-1]))}) OR {BUCKET} IS NULL"
    )
    return (df if len(buckets) > MAX_FILTER_BUCKETS else df.filter(predicate)).drop(
        BUCKET
    )


def _version_parts(version: int) -> set[int]:
    """Return the folder numbers that make up ``version``, found by successively clearing its lowest set bit."""
    return {version >> bit << bit for bit in range(VERSION_BITS)} - {0}


@dataclass(frozen=True)
class MergedTable:
    """A table holding the result of applying ``combine`` to all rows merged so far.

    ``combine`` reduces rows to one per key and must be commutative, associative and idempotent, like "first row"
    or "maximum". Replaying a batch then has no effect, and arbitrarily late rows are handled correctly.

    Each merge writes one new folder, which is committed by Spark's ``_SUCCESS`` marker. Every second merge also
    compacts the previous one, every fourth the previous three, and so on. After ``n`` merges, both the rewrites
    per row and the folders per read are bounded by ``log2(n)``. Superseded folders written by this instance are
    deleted one merge later, so their readers can finish; folders from earlier runs are not deleted.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    combine: Callable[[DataFrame], DataFrame]
    _written: set[int] = field(default_factory=set, init=False)

    def version(self) -> int:
        """Return the number of committed merges."""
        version = 0
        for bit in reversed(range(VERSION_BITS)):
            if files.exists(self.spark, f"{self._folder(version | 1 << bit)}/_SUCCESS"):
                version |= 1 << bit
        return version

    def merge(self, batch_df: DataFrame) -> None:
        """Upsert a batch of rows."""
        current_version = self.version()
        existing_df = self._scan(
            _version_parts(current_version) - _version_parts(current_version + 1)
        ).drop(BUCKET)
        writer = sort_by_bucket(
            self.combine(existing_df.unionByName(batch_df)), self.keys
        ).write.mode("overwrite")
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            self._folder(current_version + 1)
        )
        for stale_version in self._written - _version_parts(current_version):
            files.remove_owned_folder(self.spark, self._folder(stale_version))
            self._written.remove(stale_version)
        self._written.add(current_version + 1)

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the current table. If ``keys`` is given, prune buckets and return only the matching rows."""
        stored_df = self._scan(_version_parts(self.version()))
        if keys is not None:
            stored_df = prune_buckets(stored_df, keys.select(*self.keys)).join(
                keys, list(self.keys), "left_semi"
            )
        return self.combine(stored_df.drop(BUCKET))

    def _folder(self, version: int) -> str:
        return f"{self.path}/{version:010d}"

    def _scan(self, parts: set[int]) -> DataFrame:
        schema = StructType(self.schema.fields[:]).add(BUCKET, "integer")
        return self.spark.read.schema(schema).parquet(*map(self._folder, sorted(parts)))
