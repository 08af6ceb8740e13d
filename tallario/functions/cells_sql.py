"""DuckDB expressions for cleaning and decoding cells, shared by the reference queries used in tests."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from tallario.study import MISSING_CODES

WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]"


def _blank_as_null(expr: str) -> str:
    return f"CASE WHEN {expr} NOT IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null') THEN {expr} END"


def strip(expr: str) -> str:
    """Strip leading and trailing whitespace."""
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def clean_cell(expr: str) -> str:
    """Strip whitespace and replace null tokens with null."""
    return _blank_as_null(strip(expr))


def clean_key(expr: str) -> str:
    """Normalize a join key: remove byte-order marks, then collapse and trim whitespace. Blank keys become null."""
    return _blank_as_null(
        f"trim(regexp_replace(replace({expr}, chr(65279), ''), '{WHITESPACE_PATTERN}+', ' ', 'g'), ' ')"
    )


def number(expr: str) -> str:
    """Parse a cleaned string as a finite double, returning null if it is invalid."""
    is_decimal = rf"regexp_full_match({expr}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
    return f"CASE WHEN {is_decimal} AND isfinite(try_cast({expr} AS DOUBLE)) THEN try_cast({expr} AS DOUBLE) END"


def null_if_missing_code(expr: str) -> str:
    """Parse a number, returning null if its numeric value equals a missing-value code."""
    return f"CASE WHEN {number(expr)} NOT IN ({', '.join(map(str, MISSING_CODES))}) THEN {number(expr)} END"


def by_spelling(expr: str, codes: Sequence[float] = MISSING_CODES) -> str:
    """Parse a number, returning null if its text matches a missing-value code."""
    codes_pattern = "|".join(
        rf"{code}(\.0)?" if code % 1 == 0 else str(code).replace(".", r"\.")
        for code in codes
    )
    return f"CASE WHEN NOT regexp_full_match({expr}, '{codes_pattern}') THEN {number(expr)} END"


def label(code_expr: str, labels: Mapping) -> str:
    """Build a CASE expression that maps codes to labels."""
    branches = " ".join(
        f"WHEN {value!r} THEN '{text}'" for value, text in labels.items()
    )
    return f"CASE {code_expr} {branches} END"


def union_all(statements: Iterable[str]) -> str:
    """Union the statements by column name, keeping duplicates."""
    return "\nUNION ALL BY NAME\n".join(f"({statement})" for statement in statements)
