"""Operators that prepare a snapshot before it meets the history.

A snapshot is a full extract of the dimension on one date. Before a merge it is
de-duplicated (rows equal except their load time count once) and every key is
checked: a NULL key or a key with two different rows cannot be versioned and is
held back with a reason instead of multiplying rows in the join.

Key checks are aggregations with map-side combining: ``min`` and ``max`` of the whole
row per key. A key has exactly one distinct row when both are equal, so one shuffle
of partial aggregates finds clean keys, repeated rows and conflicts at once, and a hot
key or a large group of copies collapses before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimhistory.functions.casts import cast_columns
from dimhistory.functions.sqltext import q, select_text


def keys_not_null(keys) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def key_summary(df: DataFrame, keys, columns=None) -> DataFrame:
    """One row per key: ``lo`` and ``hi`` (smallest and largest whole row) and ``n`` rows.

    ``lo`` equals ``hi`` exactly when all rows of the key are identical.
    """
    columns = list(columns or df.columns)
    row = "struct(" + ", ".join(q(c) for c in columns) + ")"
    return df.groupBy(*keys).agg(
        F.expr(f"min({row})").alias("lo"), F.expr(f"max({row})").alias("hi"), F.expr("count(1)").alias("n")
    )


def single_row(lo: str = "lo", hi: str = "hi") -> Column:
    """True when a key summary holds one distinct row."""
    return F.col(lo).eqNullSafe(F.col(hi))


def clean_snapshot(snapshot: DataFrame, keys, ignore=()) -> DataFrame:
    """Snapshot rows whose key is not NULL and has one distinct row, columns in ``ignore`` dropped."""
    columns = [c for c in snapshot.columns if c not in ignore]
    summary = key_summary(snapshot.select(*columns), keys, columns)
    return summary.filter(keys_not_null(keys) & single_row()).selectExpr(*unpack_row(columns, keys))


def unpack_row(columns, group_cols, struct: str = "lo"):
    """``selectExpr`` items of a summary row, taking grouping columns from the grouping
    itself so the result keeps the aggregate's partitioning by those columns."""
    return select_text(columns, struct, keep=group_cols)


def snapshot_quarantine(snapshot: DataFrame, keys, group_cols=(), ignore=()) -> DataFrame:
    """Report keys that cannot be versioned, per group (for example per snapshot date).

    One row per reported group and reason: ``null_key`` for the NULL keys of a group,
    ``conflicting_rows`` for a key with two or more distinct rows, ``repeated_rows`` for
    a key whose rows are all identical but more than one. A key with a single row is not
    reported, but a row without a key is. ``row_count`` counts rows and ``distinct_rows``
    distinct rows (columns in ``ignore`` not compared).
    """
    group = list(group_cols) + list(keys)
    columns = [c for c in snapshot.columns if c not in ignore]
    distinct_rows = snapshot.select(*columns).groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    per_key = distinct_rows.groupBy(*group).agg(
        F.sum("copies").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows")
    )
    reason = (
        F.when(~keys_not_null(keys), F.lit("null_key"))
        .when(F.col("distinct_rows") >= 2, F.lit("conflicting_rows"))
        .when(F.col("row_count") >= 2, F.lit("repeated_rows"))
    )
    return (
        per_key.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select(*group, "reason", "row_count", "distinct_rows")
    )


def quarantined_rows(snapshot: DataFrame, report: DataFrame, keys, group_cols=()) -> DataFrame:
    """The rows of ``snapshot`` that a quarantine report names, with their reason.

    NULL keys are matched with a null-safe join so the NULL-key group comes back too.
    """
    group = list(group_cols) + list(keys)
    cond = None
    for c in group:
        term = snapshot[c].eqNullSafe(report[c])
        cond = term if cond is None else cond & term
    return snapshot.join(report.select(*group, "reason"), cond, "inner").select(
        snapshot["*"], report["reason"]
    )


def stamp(df: DataFrame, value, column: str) -> DataFrame:
    """Add a constant column, such as the snapshot date, to every row."""
    return df.withColumn(column, F.lit(value))


def derive(base: DataFrame, overrides: dict) -> DataFrame:
    """Derive a snapshot from a base table by overriding columns on every row.

    Overridden columns keep their type: ``4`` given for a double column stays a double.
    Columns not in the base are added at the end.
    """
    types = dict(base.dtypes)
    cols = {}
    for name, value in overrides.items():
        lit = F.lit(value)
        cols[name] = lit.cast(types[name]) if name in types else lit
    return base.withColumns(cols)


def conform(df: DataFrame, columns, types: dict | None = None, renames: dict | None = None,
            day_first: tuple = ()) -> DataFrame:
    """Select, rename, order and cast columns into a stored layout, matching by name.

    ``columns`` is the target order; ``renames`` maps a target name to its source column.
    A missing source column raises ``ValueError`` instead of shifting data by position.
    """
    renames = renames or {}
    missing = [renames.get(c, c) for c in columns if renames.get(c, c) not in df.columns]
    if missing:
        raise ValueError(f"columns missing from input: {missing}")
    picked = df.select(*[F.col(renames.get(c, c)).alias(c) for c in columns])
    return cast_columns(picked, types or {}, day_first=day_first)
