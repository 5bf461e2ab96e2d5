"""SQL string helpers. With hundreds of columns, plans build much faster from SQL strings than from Column calls."""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def number(value: float | None) -> str:
    """Build a SQL double literal without loss of precision."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def text(value: str) -> str:
    """Build a SQL string literal. Dollar signs are escaped to prevent variable substitution."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def array(expressions: Iterable[str]) -> str:
    """Build a SQL array from expressions."""
    return f"array({', '.join(expressions)})"


def double_array(columns: Iterable[str]) -> str:
    """Build a SQL array of doubles from numeric columns."""
    return array(f"double({quoted(column)})" for column in columns)


def aliased_columns(expressions: Mapping[str, str]) -> list[Column]:
    """Build aliased Columns from a mapping of names to SQL expressions."""
    return [
        F.expr(f"{expression} AS {quoted(name)}")
        for name, expression in expressions.items()
    ]


def referenced_columns(columns: Iterable[str], expressions: Iterable[str]) -> list[str]:
    """Return the `columns` whose names appear in any of the expressions."""
    tokens = set(re.findall(r"\w+", " ".join(expressions)))
    return [column for column in columns if column in tokens]
