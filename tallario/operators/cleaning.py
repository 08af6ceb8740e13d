"""Projections that clean, rename, decode and reorder columns. None of them triggers a shuffle."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallario.errors import MissingColumnsError
from tallario.functions import cells
from tallario.functions.sqltext import quoted
from tallario.study import (
    KEY_COLUMNS,
    MISSING_CODES,
    ROW_ORDER,
    SHARED_COLUMNS,
    Module,
    Variable,
)

PACKED_COLUMNS = "packed_columns"


@dataclass(frozen=True)
class MissingCodePolicy:
    """The missing-value codes, and whether to match them numerically ('096' equals 96) or as exact strings."""

    codes: Sequence[float] = MISSING_CODES
    by_spelling: bool = False


MATCH_BY_VALUE = MissingCodePolicy()
MATCH_BY_STRING = MissingCodePolicy(by_spelling=True)
KEEP_MISSING_CODES = MissingCodePolicy(codes=())


def select_required(
    df: DataFrame, columns: Sequence[str], source: str = "the table"
) -> DataFrame:
    """Select ``columns``, or raise ``MissingColumnsError`` listing all that are missing."""
    available = set(df.columns)
    if missing := [name for name in columns if name not in available]:
        raise MissingColumnsError(source, missing)
    return df.selectExpr(*map(quoted, columns))


def clean_text(
    df: DataFrame,
    columns: Iterable[str] | None = None,
    keys: Collection[str] = KEY_COLUMNS,
) -> DataFrame:
    """Trim ``columns`` (default: all string columns), normalize the ``keys`` among them, and convert blanks to null."""
    names = (
        [name for name, dtype in df.dtypes if dtype == "string"]
        if columns is None
        else list(columns)
    )
    trimmed = df.withColumns(
        {
            name: (
                cells.clean_key(name) if name in keys else cells.strip_whitespace(name)
            )
            for name in names
        }
    )
    return trimmed.withColumns(
        {name: cells.blank_as_null(name) for name in names if name not in keys}
    )


def prefix_columns(df: DataFrame, prefix: str, keep: Collection[str]) -> DataFrame:
    """Rename every column not in ``keep`` to ``prefix_name``."""
    return df.toDF(
        *(name if name in keep else f"{prefix}_{name}" for name in df.columns)
    )


def align_child_index(df: DataFrame, module: Module) -> DataFrame:
    """Rename the module's child index column to the name shared by all child tables."""
    return df.withColumnRenamed(module.index, "ninio_idx") if module.index else df


def standardize_columns(df: DataFrame, module: Module) -> DataFrame:
    """Drop shared columns, rename the child index, and prefix all columns except the row order and join keys."""
    aligned = align_child_index(df.drop(*SHARED_COLUMNS), module)
    return prefix_columns(aligned, module.prefix, keep={ROW_ORDER, *module.links})


def normalize_module(raw_df: DataFrame, module: Module) -> DataFrame:
    """Clean a raw module and standardize its column names for joining."""
    return standardize_columns(clean_text(raw_df), module)


def pack_columns(df: DataFrame, columns: Sequence[str], output_col: str) -> DataFrame:
    """Pack cleaned ``columns`` into one string so joins copy a single value. Their names are stored as metadata."""
    array_df = df.withColumn(
        output_col,
        F.expr(f"CAST(array({', '.join(map(quoted, columns))}) AS ARRAY<STRING>)"),
    )
    packed_df = array_df.withColumn(
        output_col, cells.cleaned_line(output_col, len(columns))
    )
    return packed_df.withMetadata(output_col, {PACKED_COLUMNS: list(columns)})


def get_packed_columns(df: DataFrame) -> dict[str, list[str]]:
    """Map each column created by ``pack_columns`` to the names of its source columns."""
    return {
        field.name: field.metadata[PACKED_COLUMNS]
        for field in df.schema
        if PACKED_COLUMNS in field.metadata
    }


def unpack_columns(df: DataFrame, null_columns: Collection[str] = ()) -> DataFrame:
    """Expand the columns created by ``pack_columns``. Those in ``null_columns`` must be null in every row."""
    packed = get_packed_columns(df)
    arrays = {}
    exprs = []
    for column in df.columns:
        if column not in packed:
            exprs.append(quoted(column))
        elif column in null_columns:
            exprs += [f"string(NULL) AS {quoted(name)}" for name in packed[column]]
        else:
            arrays[column] = cells.cells_of_line(column)
            exprs += [
                f"get({quoted(column)}, {i}) AS {quoted(name)}"
                for i, name in enumerate(packed[column])
            ]
    return df.withColumns(arrays).selectExpr(*exprs)


def parse_numeric_columns(
    df: DataFrame, columns: Sequence[str], reading: MissingCodePolicy = MATCH_BY_VALUE
) -> DataFrame:
    """Parse trimmed string ``columns`` as numbers. Invalid values and missing-value codes become null."""
    parsed = {name: cells.number(name) for name in columns}
    codes = (
        cells.get_code_variants(reading.codes) if reading.by_spelling else reading.codes
    )
    masked = {name: cells.null_if_in(name, codes) for name in columns}
    if reading.by_spelling:
        return df.withColumns(masked).withColumns(parsed)
    return df.withColumns(parsed).withColumns(masked)


def derive_variables(
    df: DataFrame,
    variables: Iterable[Variable],
    reading: MissingCodePolicy = MATCH_BY_VALUE,
    prefixed: bool = False,
) -> DataFrame:
    """Add each variable, scaled to its unit or decoded to its label. Skip those whose cleaned source is missing."""
    available = set(df.columns)
    sources, decoded = {}, {}
    for variable in variables:
        name = variable.name
        source = variable.prefixed_source if prefixed else variable.source
        if source in available:
            sources[name] = F.expr(quoted(source))
            scaled = f"{quoted(name)} / {variable.divisor}"
            decoded[name] = (
                cells.lookup_value(name, variable.labels)
                if variable.labels
                else F.expr(scaled)
            )
    return (
        parse_numeric_columns(
            df.withColumns(sources), list(sources), reading
        ).withColumns(decoded)
        if sources
        else df
    )


def is_complete(df: DataFrame, columns: Iterable[str] | None = None) -> Column:
    """Return a predicate that is true if ``columns`` (default: all) are non-null. Columns not in ``df`` are ignored."""
    names = (
        df.columns
        if columns is None
        else [name for name in columns if name in df.columns]
    )
    return F.expr(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in names) or "true"
    )


def complete_cases(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Filter to rows that satisfy ``is_complete``. Spark pushes each null check down below the joins."""
    return df.filter(is_complete(df, columns))


def reorder_columns(df: DataFrame, leading: Sequence[str]) -> DataFrame:
    """Put the ``leading`` columns that exist first, followed by the rest in code-point order."""
    positions = {name: position for position, name in enumerate(leading)}
    return df.selectExpr(
        *map(
            quoted,
            sorted(
                df.columns, key=lambda name: (positions.get(name, len(positions)), name)
            ),
        )
    )
