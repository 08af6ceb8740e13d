"""Quoting helpers for building Spark SQL expression strings.

Every Column API call is a round trip to the JVM. Expressions that are repeated over thousands of columns, or
that contain long lists of literals, are therefore passed as a single SQL string.
"""

from __future__ import annotations

from collections.abc import Iterable

# Escape $ so that Spark does not apply ${...} variable substitution to values from the data.
ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\u0024"})


def quoted(name: str) -> str:
    """Quote a column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float) -> str:
    """Format a value as a SQL string or double literal."""
    if isinstance(value, str):
        return f"'{value.translate(ESCAPES)}'"
    return f"{float(value)!r}D"


def literals(values: Iterable[str | float]) -> str:
    """Format values as a comma-separated list of SQL literals."""
    return ", ".join(map(literal, values))
