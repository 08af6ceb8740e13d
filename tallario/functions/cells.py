"""Expressions that parse raw string cells into clean text, numbers and labels. Each takes a column name."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallario.functions.sqltext import literal, literals, quoted

# The characters with Unicode's White_Space property.
WHITESPACE = (
    " \t\n\v\f\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
BYTE_ORDER_MARK = "\ufeff"

# Strings that represent null in the source files.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null")

# Stricter than a cast, which would also accept '13d', 'inf' and hexadecimal floats.
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"


def _strip_whitespace_sql(expr: str) -> str:
    return f"btrim({expr}, {literal(WHITESPACE)})"


def _blank_as_null_sql(expr: str) -> str:
    # One call instead of a comparison per token keeps the code generated for a wide table small enough to compile.
    return (
        f"if(find_in_set({expr}, {literal(','.join(NULL_TOKENS))}) > 0, NULL, {expr})"
    )


def strip_whitespace(col_name: str) -> Column:
    """Strip leading and trailing whitespace."""
    return F.expr(_strip_whitespace_sql(quoted(col_name)))


def blank_as_null(col_name: str) -> Column:
    """Replace null tokens with null in an already stripped column."""
    return F.expr(_blank_as_null_sql(quoted(col_name)))


def cleaned_line(col_name: str, num_cells: int) -> Column:
    """Serialize an array of ``num_cells`` cells as a comma-separated string, stripping each and leaving blanks empty.

    A short value takes a few bytes in this format, versus sixteen in an array. Commas within a cell are escaped as
    '%c' and percent signs as '%p'. The fast path joins and validates a typical row (only numbers and padding) in a
    single pass. It checks the cell count, so a row with an embedded comma falls back to the slow path.
    """
    col_sql = quoted(col_name)
    numeric_pattern = " *+[0-9.-]*+ *+"
    row_pattern = literal(
        rf"\A{numeric_pattern}(?:,{numeric_pattern}){{{max(num_cells - 1, 0)}}}+\z"
    )
    fast_path = (
        f"replace(regexp_substr(array_join({col_sql}, ',', ''), {row_pattern}), ' ')"
    )
    escaped = f"replace(replace({_blank_as_null_sql('cell')}, '%', '%p'), ',', '%c')"
    slow_path = f"array_join(transform(transform({col_sql}, cell -> {_strip_whitespace_sql('cell')}), cell -> {escaped}), ',', '')"
    return F.expr(f"coalesce({fast_path}, {slow_path})")


def cells_of_line(col_name: str) -> Column:
    """Parse a ``cleaned_line`` string back into an array, with null for empty cells."""
    col_sql = quoted(col_name)
    plain, unescaped = (
        f"transform(split({col_sql}, ','), cell -> if(cell = '', NULL, {cell_sql}))"
        for cell_sql in ("cell", "replace(replace(cell, '%c', ','), '%p', '%')")
    )
    return F.expr(f"if(contains({col_sql}, '%'), {unescaped}, {plain})")


def clean_key(col_name: str) -> Column:
    """Normalize a join key: remove byte-order marks, then collapse and trim whitespace. Blank keys become null."""
    # Joins push a null filter down to the scan. In this form, the filter only has to evaluate the blank check.
    without_bom = (
        f"replace(coalesce({quoted(col_name)}, ''), {literal(BYTE_ORDER_MARK)})"
    )
    blank_pattern = (
        rf"\A{WHITESPACE_PATTERN}*+(?:{'|'.join(NULL_TOKENS)}){WHITESPACE_PATTERN}*+\z"
    )
    normalized = (
        f"trim(regexp_replace({without_bom}, {literal(WHITESPACE_PATTERN + '+')}, ' '))"
    )
    return F.expr(
        f"if({without_bom} RLIKE {literal(blank_pattern)}, NULL, {normalized})"
    )


def null_if_in(col_name: str, values: Sequence[str | float]) -> Column:
    """Replace any of ``values`` with null."""
    col_sql = quoted(col_name)
    return F.expr(
        f"if({col_sql} IN ({literals(values)}), NULL, {col_sql})" if values else col_sql
    )


def number(col_name: str) -> Column:
    """Parse a stripped string as a finite double, returning null if it is invalid."""
    col_sql = quoted(col_name)
    parsed = f"try_cast({col_sql} AS DOUBLE)"
    return F.expr(
        f"if({col_sql} RLIKE {literal(DECIMAL_PATTERN)} AND abs({parsed}) < double('inf'), {parsed}, NULL)"
    )


def parse_integer(col_name: str) -> Column:
    """Parse a stripped string as a 64-bit integer, returning null if it is invalid."""
    col_sql = quoted(col_name)
    return F.expr(
        f"if({col_sql} RLIKE {literal(INTEGER_PATTERN)}, try_cast({col_sql} AS BIGINT), NULL)"
    )


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.expr(
        f"if(abs({quoted(col_name)}) < double('inf'), {quoted(col_name)}, NULL)"
    )


def lookup_value(col_name: str, mapping: Mapping) -> Column:
    """Look up each value in a small ``mapping``, such as codes to labels, returning null if there is no entry."""
    return F.expr(
        f"try_element_at(map({literals(chain.from_iterable(mapping.items()))}), {quoted(col_name)})"
    )


def get_code_variants(codes: Sequence[float]) -> list[str]:
    """Return the codes as they appear in source files: as plain strings, plus a trailing '.0' variant for integers."""
    return [*map(str, codes), *(f"{code}.0" for code in codes if isinstance(code, int))]
