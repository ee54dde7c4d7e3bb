"""Null-safe comparisons of tracked columns.

Two NULLs are equal and a NULL differs from any value, so a tracked value that
becomes NULL (or stops being NULL) opens a version, and a row is never lost because
an ``=`` test returned NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def same_values(left: str, right: str, columns) -> Column:
    """True when every column of struct ``left`` equals the one of struct ``right``, NULL-safely."""
    from dimhistory.functions.sqltext import same_text
    return F.expr(same_text(left, right, list(columns)))


def differs(left: str, right: str, columns) -> Column:
    """True when any column differs between struct ``left`` and struct ``right``; never NULL."""
    return ~same_values(left, right, columns)


def tracked_struct(columns, prefix: str | None = None) -> Column:
    """A struct of the given columns, for comparing a whole tracked tuple at once."""
    return F.struct(*[F.col(f"{prefix}.{c}" if prefix else c).alias(c) for c in columns])
