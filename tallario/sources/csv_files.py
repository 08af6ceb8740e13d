"""Read many CSV files with differing headers.

Spark's CSV source applies one header to all files in a scan. Here, files are loaded as ``(file_path, csv_text)``
rows and each is parsed against its own header with built-in string functions, so a million files with different
schemas still take one scan. Extra input columns are passed through. A large file is split into several rows,
each with the header, a chunk of records and the chunk's offset in ``records_before``.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallario.errors import MissingColumnsError
from tallario.functions import cells
from tallario.functions.sqltext import literal, literals, quoted
from tallario.operators.cleaning import clean_text
from tallario.sources import csv_records

RECORDS_PER_CHUNK = 2_000
RECORDS_BEFORE = "records_before"
MAX_HEADERS = 20_000

# All quantifiers are possessive to avoid backtracking and stack growth on long fields.
_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"(?!\r?\n|\z){_CELL_PATTERN}(?:,{_CELL_PATTERN})*+"
_TEXT_WITHOUT_BOM = f"if(startswith(csv_text, {literal(cells.BYTE_ORDER_MARK)}), substr(csv_text, 2), csv_text)"


def read_folder(spark: SparkSession, *paths: str) -> DataFrame:
    """Recursively read the CSV files in ``paths`` as ``(file_path, csv_text, records_before)`` rows.

    Small and gzip files are read whole. Large uncompressed files are split across tasks instead of being loaded whole.
    """

    def scan(file_format: str, **options: str | bool) -> DataFrame:
        reader = spark.read.options(
            recursiveFileLookup=True, pathGlobFilter="*.{csv,CSV,csv.gz}", **options
        )
        return reader.load(list(paths), file_format)

    def read_whole(condition: Column) -> DataFrame:
        text_df = scan("text", wholetext=True).filter(condition)
        return text_df.selectExpr(
            "_metadata.file_path", "value AS csv_text", f"0L AS {RECORDS_BEFORE}"
        )

    is_uncompressed = ~F.col("_metadata.file_name").endswith(".gz")
    total_bytes, max_file_bytes = (
        scan("binaryFile")
        .filter(is_uncompressed)
        .agg(F.sum("length"), F.max("length"))
        .first()
    )
    if not total_bytes or max_file_bytes <= (
        split_bytes := csv_records.target_task_bytes(spark, total_bytes)
    ):
        return read_whole(F.lit(True))
    is_large = is_uncompressed & (F.col("_metadata.file_size") > split_bytes)
    lines = csv_records.to_positioned_lines(scan("text", lineSep="\n").filter(is_large))
    records = (
        csv_records.merge_multiline_records(lines)
        if csv_records.has_multiline_records(lines)
        else lines
    )
    return (
        read_whole(F.lit(True))
        if records is None
        else read_whole(~is_large).union(
            _group_into_chunks(csv_records.drop_empty_lines(records))
        )
    )


def _group_into_chunks(records: DataFrame) -> DataFrame:
    chunk_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("row", "line")))["line"], "\n"
    )
    chunks = records.groupBy(
        *csv_records.BLOCK_KEYS, F.expr(f"row div {RECORDS_PER_CHUNK}")
    )
    chunks = chunks.agg(
        F.min("row").alias("row"),
        F.count("*").alias("records"),
        chunk_text.alias("run"),
    )
    return (
        csv_records.with_row_offsets(chunks, "records")
        .join(csv_records.extract_headers(records), "file_path")
        .select(
            "file_path",
            F.concat_ws(
                "\n", F.when(F.col("before") > 0, F.col("header")), "run", F.lit("")
            ),
            F.greatest(F.col("before") - 1, F.lit(0)),
        )
    )


def _split_cells(record: str) -> str:
    unquote = """if(startswith(cell, '"'), replace(substr(cell, 2, length(cell) - 2), '""', '"'), cell)"""
    quoted_split = f"transform(regexp_extract_all({record} || ',', {literal(f'({_CELL_PATTERN}),')}), cell -> {unquote})"
    return f"""if(contains({record}, '"'), {quoted_split}, split({record}, ','))"""


def with_header(files: DataFrame) -> DataFrame:
    """Add a ``header`` array with the trimmed column names from each file's first record."""
    header_df = files.withColumn(
        "header",
        F.expr(f"regexp_extract({_TEXT_WITHOUT_BOM}, {literal(_RECORD_PATTERN)}, 0)"),
    )
    names = F.transform(
        F.expr(_split_cells("header")),
        lambda name: F.btrim(name, F.lit(cells.WHITESPACE)),
    )
    return header_df.withColumn("header", names)


def parse_records(files: DataFrame, chunk_size: int = RECORDS_PER_CHUNK) -> DataFrame:
    """Return one row per data record, with its file's ``header``, a 1-based ``row_no`` and its unquoted ``cells``.

    Files are split into chunks of records and rebalanced across partitions, so one huge file does not cause skew.
    """
    passthrough_cols = [*files.drop("csv_text", RECORDS_BEFORE).columns, "header"]
    offset = (
        F.col(RECORDS_BEFORE) if RECORDS_BEFORE in files.columns else F.lit(0)
    ).alias("_before")
    lines = with_header(files).withColumn(
        "_lines",
        F.expr(
            f"regexp_extract_all({_TEXT_WITHOUT_BOM}, {literal(_RECORD_PATTERN)}, 0)"
        ),
    )
    chunk_starts = f"sequence(2, greatest(size(_lines), 2), {chunk_size})"
    chunks = F.expr(
        f"transform({chunk_starts}, start -> slice(_lines, start, {chunk_size}))"
    )
    chunks_df = lines.select(
        *passthrough_cols, offset, F.posexplode_outer(chunks).alias("_run_no", "_run")
    ).hint("rebalance")
    parsed_df = chunks_df.selectExpr(
        "*",
        f"posexplode(transform(_run, line -> {_split_cells('line')})) AS (_place, cells)",
    )
    return parsed_df.select(
        *passthrough_cols,
        F.expr(f"_before + _run_no * {chunk_size}L + _place + 1 AS row_no"),
        "cells",
    )


def scan_cells(files: DataFrame) -> DataFrame:
    """Return one row per record and header column, with the value as a string. Empty and missing values are null."""
    exploded_df = parse_records(files).select(
        "*", F.posexplode("header").alias("column_no", "column_name")
    )
    values_df = exploded_df.withColumn(
        "value", F.expr("nullif(get(cells, column_no), '')")
    )
    return values_df.withColumn("column_no", F.col("column_no") + 1).drop(
        "header", "cells"
    )


def headers_by(files: DataFrame, group_col: str) -> dict[str, list[str]]:
    """Return the sorted, distinct, lowercase column names of the files for each value of ``group_col``."""
    names = (
        with_header(files)
        .select(group_col, F.explode("header").alias("name"))
        .select(group_col, F.lower("name"))
    )
    header_rows = names.distinct().take(MAX_HEADERS + 1)
    if len(header_rows) > MAX_HEADERS:
        raise ValueError(
            f"the files have over {MAX_HEADERS} different headers; some may lack theirs"
        )
    return {
        key: [name for _, name in group if name]
        for key, group in groupby(sorted(header_rows), itemgetter(0))
    }


def scan_aligned(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per record with ``cells`` aligned to the lowercase ``columns``. Missing columns are null.

    Column positions are resolved once per file, which matters when there are hundreds of columns.
    """
    # Exploding a single-element array prevents Spark from re-parsing the header for every column.
    header_df = with_header(files).withColumn(
        "header", F.expr("explode(array(transform(header, name -> lower(name))))")
    )
    positions = F.expr(
        f"transform(array({literals(columns)}), name -> int(array_position(header, name)) - 1)"
    )
    aligned_cells = F.expr("transform(_places, place -> get(cells, place))")
    indexed_df = header_df.withColumn("_places", positions).drop("header")
    return (
        parse_records(indexed_df)
        .withColumn("cells", aligned_cells)
        .drop("_places", "header")
    )


def _cell_by_name(column_name: str) -> Column:
    return F.expr(
        f"nullif(get(cells, int(array_position(header, {literal(column_name)})) - 1), '')"
    )


def _missing_columns(columns: Sequence[str]) -> Column:
    return F.array_except(F.lit(list(columns)), "header")


def find_files_missing_columns(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``file_path`` and ``missing_columns`` for each file whose header lacks any of ``columns``."""
    first_chunks = (
        files.filter(F.col(RECORDS_BEFORE) == 0)
        if RECORDS_BEFORE in files.columns
        else files
    )
    checked_df = with_header(first_chunks).select(
        "file_path", _missing_columns(columns).alias("missing_columns")
    )
    return checked_df.filter(F.size("missing_columns") > 0)


def scan_columns(
    files: DataFrame, columns: Sequence[str], strict: bool = False
) -> DataFrame:
    """Return one row per record, selecting ``columns`` by exact name regardless of their position.

    A column missing from a file is null and listed in ``missing_columns``; with ``strict`` it raises an error.
    """
    if strict and (
        invalid_file := find_files_missing_columns(files, columns)
        .orderBy("file_path")
        .first()
    ):
        raise MissingColumnsError(invalid_file.file_path, invalid_file.missing_columns)
    projection = [_cell_by_name(header).alias(header) for header in columns]
    missing = F.nullif(F.array_join(_missing_columns(columns), ","), F.lit("")).alias(
        "missing_columns"
    )
    return (
        parse_records(files).select("*", *projection, missing).drop("header", "cells")
    )


def infer_types(
    files: DataFrame, group_cols: Sequence[str], as_text: Collection[str] = ()
) -> DataFrame:
    """Infer the narrowest type (bigint, double or string) that fits all values of each column, per group of files."""
    values_df = clean_text(scan_cells(files), ["value"])
    parsed_df = values_df.withColumns(
        {"whole": cells.parse_integer("value"), "number": cells.number("value")}
    )
    non_null_count = F.count("value")
    inferred_type = (
        F.when(
            F.col("column_name").isin(list(as_text))
            | (F.count("number") < non_null_count),
            "string",
        )
        .when((non_null_count > 0) & (F.count("whole") == non_null_count), "bigint")
        .otherwise("double")
    )
    return parsed_df.groupBy(*group_cols, "column_name").agg(
        inferred_type.alias("inferred_type"),
        non_null_count.alias("n_values"),
        F.when(inferred_type != "string", F.min("number")).alias("min_value"),
        F.when(inferred_type != "string", F.max("number")).alias("max_value"),
    )


def scan_typed(files: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Parse the files into one table with ``file_path``, ``row_no`` and the cleaned columns cast to ``types``.

    Underscores are appended to any column name that is empty or collides case-insensitively with an earlier one.
    """
    used_names = {"", "file_path", "row_no"}
    projection = []
    casts = {}
    for header, dtype in types.items():
        name = header
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        projection.append(_cell_by_name(header).alias(name))
        casts[name] = F.col(quoted(name)).cast(dtype)
    return clean_text(
        parse_records(files).select("file_path", "row_no", *projection), casts, keys=()
    ).withColumns(casts)
