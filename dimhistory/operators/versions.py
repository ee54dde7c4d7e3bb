"""Operators on version rows: select active or closed rows, open and close versions,
concatenate history parts and list the versions of chosen keys."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimhistory.spec import DimensionSpec


def is_active(spec: DimensionSpec):
    """Predicate of the active version. A NULL end is neither active nor closed."""
    return F.col(spec.exp_col) == F.lit(spec.open_end)


def is_closed(spec: DimensionSpec):
    return F.col(spec.exp_col).isNotNull() & (F.col(spec.exp_col) != F.lit(spec.open_end))


def active(history: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Rows of the active versions. The date literal reaches the Parquet scan as a pushed filter."""
    return history.filter(is_active(spec))


def expired(history: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Rows of closed versions, which a merge passes through untouched."""
    return history.filter(is_closed(spec))


def open_versions(df: DataFrame, spec: DimensionSpec, run_date: dt.date) -> DataFrame:
    """Stamp rows as versions valid from ``run_date`` with no end yet."""
    return df.withColumns({spec.eff_col: F.lit(run_date), spec.exp_col: F.lit(spec.open_end)})


def close_versions(df: DataFrame, spec: DimensionSpec, run_date: dt.date) -> DataFrame:
    """End versions on the day before ``run_date`` (inclusive ends), keeping every other column."""
    return df.withColumn(spec.exp_col, F.date_sub(F.lit(run_date), 1))


def assemble(*parts: DataFrame) -> DataFrame:
    """Concatenate history parts by column name, keeping duplicates."""
    if not parts:
        raise ValueError("nothing to assemble")
    return reduce(lambda a, b: a.unionByName(b), parts)


def key_history(history: DataFrame, keys_df: DataFrame, spec: DimensionSpec, columns=None) -> DataFrame:
    """Every distinct version of the keys in ``keys_df``, with ``version_no`` counted from 1 by start date.

    Identical rows count once. ``version_no`` is one more than the number of distinct
    versions of the same key that start earlier, so two rows with the same start share
    a number. The key list is joined with a semi-join; nothing is collected.
    """
    keys = list(spec.keys)
    rows = history.distinct().join(keys_df.select(*keys), keys, "left_semi")
    w = Window.partitionBy(*keys).orderBy(spec.eff_col)
    out = rows.withColumn("version_no", F.rank().over(w).cast("int"))
    if columns is not None:
        out = out.select(*columns, "version_no")
    return out


def compact_versions(history: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Merge consecutive versions of a key that touch and agree on every tracked column.

    A version joins the previous one when it starts the day after the previous one
    ends and its tracked values equal the previous version's; the merged version keeps
    the first version's columns and the last one's end. Windows run per key, and a key
    has one row per version, so a window group is bounded by the key's versions.
    """
    keys, eff, exp = list(spec.keys), spec.eff_col, spec.exp_col
    w = Window.partitionBy(*keys).orderBy(eff, exp)
    prev = F.lag(F.struct(*[F.col(c) for c in (*spec.tracked, exp)]), 1).over(w)
    rows = history.withColumn("_prev", prev)
    joins = F.col("_prev").isNotNull() & (F.col(eff) == F.date_add(f"_prev.{exp}", 1))
    for c in spec.tracked:
        joins = joins & F.col(f"_prev.{c}").eqNullSafe(F.col(c))
    rows = rows.withColumn("_starts", ~joins)
    rows = rows.withColumn("_is_last", F.coalesce(F.lead("_starts", 1).over(w), F.lit(True)))
    bounds = rows.filter(F.col("_starts") | F.col("_is_last"))
    end = F.when(F.col("_is_last"), F.col(exp)).otherwise(F.lead(exp, 1).over(w))
    return bounds.withColumn("_end", end).filter("_starts").select(
        *[F.col(c) for c in history.columns if c != exp], F.col("_end").alias(exp)
    ).select(*history.columns)
