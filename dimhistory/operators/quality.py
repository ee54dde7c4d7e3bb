"""Data checks that return the offending rows with a reason, and history repair."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimhistory.functions.dates import day_first_date


def base_quarantine(base: DataFrame, key: str = "user_id", date_col: str = "yelping_since") -> DataFrame:
    """Rows of a base extract that cannot be used, one row per row and reason.

    ``null_key``: the key is NULL. ``repeated_key``: the key is on two or more rows
    (every such row is reported). ``bad_date``: the text date is present but is not a
    real day-first ``dd-MM-yyyy`` date once surrounding spaces are removed.
    """
    counts = base.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).filter(F.col(key).isNotNull())
    rows = base.select(key, date_col).join(counts, key, "left")
    reasons = F.array_compact(F.array(
        F.when(F.col(key).isNull(), F.lit("null_key")),
        F.when(F.col("_rows") >= 2, F.lit("repeated_key")),
        F.when(F.col(date_col).isNotNull() & day_first_date(F.col(date_col)).isNull(), F.lit("bad_date")),
    ))
    return rows.select(key, date_col, F.explode(reasons).alias("reason"))


def base_passing_rows(base: DataFrame, key: str = "user_id", date_col: str = "yelping_since") -> DataFrame:
    """Rows of a base extract with none of the problems :func:`base_quarantine` reports."""
    counts = base.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    ok = (
        F.col(key).isNotNull() & (F.col("_rows") == 1)
        & (F.col(date_col).isNull() | day_first_date(F.col(date_col)).isNotNull())
    )
    return base.join(counts, key, "inner").filter(ok).drop("_rows")


def repair_history(history: DataFrame, spec) -> DataFrame:
    """Repair a stored history so every key has consecutive, non-overlapping versions.

    Per key, identical rows count once and versions are taken in start order:

    * a version that runs into the next one (an overlap, or a second active version)
      ends the day before the next one starts;
    * an unknown end becomes the day before the next version starts, or the open end
      for the last version;
    * versions that then touch and agree on every tracked column merge into one.

    ``repair`` lists what was changed on a row (NULL when nothing was). Reversed
    intervals are left as they are, because their true dates cannot be known.
    """
    from pyspark.sql import Window

    from dimhistory.operators.versions import compact_versions

    keys, eff, exp = list(spec.keys), spec.eff_col, spec.exp_col
    rows = history.distinct()
    w = Window.partitionBy(*keys).orderBy(eff, F.col(exp).asc_nulls_last())
    nxt = F.lead(eff, 1).over(w)
    rows = rows.withColumn("_next", nxt)
    open_end = F.lit(spec.open_end)
    settled = F.coalesce(F.col(exp), F.when(F.col("_next").isNotNull(), F.date_sub("_next", 1)).otherwise(open_end))
    capped = F.when(
        F.col("_next").isNotNull() & (settled >= F.col("_next")) & (F.col("_next") > F.col(eff)),
        F.date_sub("_next", 1),
    ).otherwise(settled)
    reasons = F.array_compact(F.array(
        F.when(F.col(exp).isNull(), F.lit("unknown_end")),
        F.when(F.col(exp).isNotNull() & (capped != F.col(exp)),
               F.when(F.col(exp) == open_end, F.lit("extra_active")).otherwise(F.lit("overlap"))),
    ))
    fixed = rows.withColumn("repair", F.when(F.size(reasons) > 0, F.concat_ws(",", reasons))).withColumn(
        exp, capped).drop("_next")
    merged = compact_versions(fixed.drop("repair"), spec)
    notes = fixed.select(*keys, eff, "repair").filter(F.col("repair").isNotNull())
    return merged.join(notes, [*keys, eff], "left")
