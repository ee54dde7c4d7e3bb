"""SQL text for column expressions built from column names.

Each ``Column`` built in Python costs a round trip to the JVM; an expression with
dozens of fields built from SQL text costs one. The helpers here quote names, so any
column name is safe to splice.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def q(name: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def ref(prefix: str | None, name: str) -> str:
    return f"{q(prefix)}.{q(name)}" if prefix else q(name)


def struct_text(columns, prefix: str | None = None, overrides: dict | None = None) -> str:
    """``named_struct`` of the columns, taken from struct ``prefix`` unless overridden."""
    overrides = overrides or {}
    parts = []
    for c in columns:
        value = overrides.get(c, ref(prefix, c))
        parts.append(f"'{c.replace(chr(39), chr(92) + chr(39))}', {value}")
    return "named_struct(" + ", ".join(parts) + ")"


def same_text(left: str, right: str, columns) -> str:
    """NULL-safe equality of every column between two structs, as SQL text."""
    if not columns:
        return "true"
    return " AND ".join(f"({ref(left, c)} <=> {ref(right, c)})" for c in columns)


def expr(text: str, alias: str | None = None) -> Column:
    col = F.expr(text)
    return col.alias(alias) if alias else col


def select_text(columns, prefix: str | None = None, keep=()) -> list[str]:
    """``selectExpr`` items that unpack struct ``prefix``; names in ``keep`` are taken as they are."""
    return [q(c) if (prefix is None or c in keep) else f"{ref(prefix, c)} AS {q(c)}" for c in columns]
