"""Read CSV tables as strings, and publish plain and gzip copies with integrity checks."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from json import JSONDecodeError

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallario.errors import CorruptTableError
from tallario.functions.cells import BYTE_ORDER_MARK, WHITESPACE
from tallario.functions.sqltext import quoted
from tallario.sources import csv_records, files
from tallario.study import ROW_ORDER
from tallario.workspace import run_concurrently, materialize

log = logging.getLogger(__name__)

GZIP, PLAIN = "gzip", "plain"
# File suffix for each copy of a published table, in the order readers try them.
SUFFIXES = {GZIP: ".csv.gz", PLAIN: ".csv"}
COPY_FORMATS = tuple(SUFFIXES)
MANIFEST_FILE = "_receipt.json"
# Spark and JVM errors for files that cannot be read or decompressed. Other failures do not indicate corruption.
READ_FAILURE_PATTERN = re.compile(
    "FAILED_READ_FILE|ChecksumException|TextParsingException|ZipException|DecompressorStream"
)


def read_csv(spark: SparkSession, path: str, **options: str | bool) -> DataFrame:
    """Read a CSV file or a folder of part files as string columns with trimmed, lowercase names.

    If ``src_row`` is missing, one is added that sorts in file order. Fields may contain line breaks. Large uncompressed
    files are split across tasks unless ``multiLine`` is given. The read fails if part files have different headers.
    """
    parts = files.list_folder(spark, path)
    settings = {
        "header": True,
        "escape": '"',
        "ignoreCorruptFiles": False,
        "enforceSchema": len(parts) < 2,
        **options,
    }
    split_bytes = csv_records.target_task_bytes(spark, sum(part.size for part in parts))
    position = F.struct(
        "_metadata.file_name",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("row"),
    )
    if "multiLine" not in options and any(
        part.size > split_bytes and not part.name.endswith(".gz") for part in parts
    ):
        lines = csv_records.to_positioned_lines(spark.read.text(path, lineSep="\n"))
        settings["multiLine"] = csv_records.has_multiline_records(lines)
        if (
            settings["multiLine"]
            and (records := csv_records.merge_multiline_records(lines)) is not None
        ):
            return _parse_records(
                csv_records.drop_empty_lines(records),
                spark.read.options(**settings).csv(path).columns,
            )
    raw_df = spark.read.options(**{"multiLine": True, **settings}).csv(path)
    return _to_named_columns(raw_df.select("*", position), raw_df.columns)


def _parse_records(records: DataFrame, header: Sequence[str]) -> DataFrame:
    headers = csv_records.extract_headers(records)
    if headers.select(F.rtrim("header", F.lit("\r"))).distinct().count() > 1:
        raise ValueError(
            f"the parts beside {headers.first().file_path} do not all have the same header"
        )
    data_df = records.join(headers, "file_path").filter(
        "struct(block, row) != header_place"
    )
    schema = ", ".join(f"cell_{index} string" for index in range(len(header)))
    cells = F.from_csv(F.regexp_replace("line", r"\r\z", ""), schema, {"escape": '"'})
    parsed_df = data_df.select(
        F.inline(F.array(cells)), F.struct(*csv_records.POSITION_COLUMNS)
    )
    return _to_named_columns(parsed_df, header)


def _to_named_columns(df: DataFrame, header: Sequence[str]) -> DataFrame:
    """Rename columns from the normalized header. The last column becomes ``src_row``, or is dropped if one exists."""
    names = [name.strip(BYTE_ORDER_MARK + WHITESPACE).lower() for name in header]
    if ROW_ORDER in names:
        return cast_columns(
            df.toDF(*names, "_place").drop("_place"), {ROW_ORDER: "bigint"}
        )
    return df.toDF(*names, ROW_ORDER)


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the string columns listed in ``types``. Integer flags accept values like '1.0', as written by other tools."""
    casts = {}
    for name in set(df.columns) & set(types):
        source_expr = (
            f"try_cast({quoted(name)} AS DOUBLE)"
            if types[name] == "int"
            else quoted(name)
        )
        casts[name] = F.expr(f"try_cast({source_expr} AS {types[name]})")
    return df.withColumns(casts)


def write_csv(
    df: DataFrame, path: str, build: str | None = None, **options: str
) -> None:
    """Write a folder of UTF-8 CSV part files with headers, overwriting existing output.

    Quotes are doubled, padding is preserved, nulls are empty fields and nested values are JSON. A manifest with the
    part count and total size is written last, to mark the output as complete and detect missing or truncated parts.
    It also records the ``build`` ID, which identifies outputs from the same build.
    """
    defaults = {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    nested = {
        name: F.to_json(quoted(name))
        for name, dtype in df.dtypes
        if dtype.startswith(("struct", "array", "map"))
    }
    df.withColumns(nested).write.mode("overwrite").options(
        lineSep="\n", **defaults, **options
    ).csv(path)
    files.write_json(
        df.sparkSession,
        f"{path}/{MANIFEST_FILE}",
        {**_describe_parts(df.sparkSession, path), "build": build},
    )


def write_summary(df: DataFrame, path: str, **options: str) -> None:
    """Write a single part file with ``write_csv``. Use for sorted tables whose row count is independent of the data."""
    write_csv(df.coalesce(1), path, **options)


def write_reports(reports: Mapping[str, DataFrame], folder: str) -> None:
    """Write the reports concurrently, each to ``<folder>/<name>.csv``."""
    spark = next(iter(reports.values())).sparkSession
    run_concurrently(
        spark, lambda name: write_csv(reports[name], f"{folder}/{name}.csv"), reports
    )


def read_output_csv(
    spark: SparkSession, path: str, types: Mapping[str, str], **options: str
) -> DataFrame:
    """Read the output of ``write_csv`` exactly as written and cast columns to ``types``."""
    return cast_columns(
        read_csv(spark, path, lineSep="\n", multiLine=True, **options), types
    )


def _describe_parts(spark: SparkSession, path: str) -> dict[str, int]:
    parts = files.list_folder(spark, path)
    return {"parts": len(parts), "bytes": sum(part.size for part in parts)}


@dataclass(frozen=True)
class LoadedCopy:
    """The rows of a published table, with the format and path of the copy they were loaded from."""

    rows: DataFrame
    copy: str
    path: str


@dataclass(frozen=True)
class PublishedTable:
    """A table published as ``<stem>.csv`` and ``<stem>.csv.gz``. Columns not listed in ``types`` are strings."""

    spark: SparkSession
    stem: str
    types: Mapping[str, str]

    def path(self, fmt: str) -> str:
        """Return the path of the plain or gzip copy."""
        return self.stem + SUFFIXES[fmt]

    def write(
        self,
        df: DataFrame,
        formats: Sequence[str] = COPY_FORMATS,
        build: str | None = None,
    ) -> None:
        """Overwrite the copies in ``formats``. ``df`` is evaluated once per copy, so stage it first if expensive."""
        codecs = {GZIP: "gzip", PLAIN: "none"}
        run_concurrently(
            self.spark,
            lambda fmt: write_csv(df, self.path(fmt), build, compression=codecs[fmt]),
            formats,
        )

    def finished_copies(self) -> list[str]:
        """Return the formats whose write completed. A single file, as published by other tools, also counts."""
        return [
            fmt
            for fmt in COPY_FORMATS
            if files.is_file(self.spark, self.path(fmt)) or self._receipt(fmt)
        ]

    def builds(self) -> set[str | None]:
        """Return the build IDs of the completed copies, with None for a copy that has no build ID."""
        return {
            (self._receipt(fmt) or {}).get("build") for fmt in self.finished_copies()
        }

    def read(self, fmt: str) -> DataFrame:
        """Read one copy lazily, without integrity checks."""
        if files.is_file(self.spark, self.path(fmt)):
            return cast_columns(read_csv(self.spark, self.path(fmt)), self.types)
        return read_output_csv(self.spark, self.path(fmt), self.types)

    def load(self, transform: Callable[[DataFrame], DataFrame]) -> LoadedCopy:
        """Load the gzip copy, falling back to the plain copy if it is missing or corrupt, and apply ``transform``.

        The copy is fully read and the result checkpointed, so corruption is detected before any rows are used,
        and the wide file is parsed only once no matter how often the result is scanned.
        """
        last_error: OSError = FileNotFoundError(f"no finished copy of {self.stem}")
        for fmt in self.finished_copies():
            try:
                df = self._read_through(fmt, transform)
            except CorruptTableError as error:
                log.warning("%s", error)
                last_error = error
            else:
                log.info("loaded the %s copy from %s", fmt, self.path(fmt))
                return LoadedCopy(df, fmt, self.path(fmt))
        raise last_error

    def _read_through(
        self, fmt: str, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        path = self.path(fmt)
        manifest = self._receipt(fmt)
        if (
            manifest
            and not _describe_parts(self.spark, path).items() <= manifest.items()
        ):
            raise CorruptTableError(f"{path} no longer has the parts that were written")
        try:
            return materialize(transform(self.read(fmt)))
        except (Py4JJavaError, PySparkException) as error:
            if not READ_FAILURE_PATTERN.search(str(error)):
                raise
            raise CorruptTableError(f"{path} cannot be read to its end") from error

    def _receipt(self, fmt: str) -> dict | None:
        path = f"{self.path(fmt)}/{MANIFEST_FILE}"
        try:
            return (
                files.read_json(self.spark, path)
                if files.is_file(self.spark, path)
                else None
            )
        except JSONDecodeError:
            return None
