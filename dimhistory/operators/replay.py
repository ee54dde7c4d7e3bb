"""Build a whole history from a series of dated snapshots in one pass.

Applying N snapshots one merge at a time gives a plan that grows with every merge.
Here every snapshot is unioned and numbered by its position in the list of run
dates, and one window per key does the work:

* a row opens a version when the key was absent from the previous run (a gap in the
  run numbers) or a tracked value differs from the previous run's row;
* a version ends the day before the first later run where it no longer holds, which
  is the run right after its last row, or stays open after the last run.

The result equals an initial load followed by one merge per date. Each key has at
most one row per run, so a window group is bounded by the number of runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimhistory.spec import DimensionSpec


def _run_index(date_col: str, run_dates):
    """1-based position of the row's date in ``run_dates``, from a literal array (one entry per run)."""
    arr = F.array(*[F.lit(d) for d in run_dates])
    return arr, F.array_position(arr, F.col(date_col)).cast("int")


def _numbered(snapshots: DataFrame, spec: DimensionSpec, date_col: str, run_dates) -> DataFrame:
    keys = list(spec.keys)
    dates, idx = _run_index(date_col, run_dates)
    n_runs = len(run_dates)
    w = Window.partitionBy(*keys).orderBy("_r")
    prev = F.lag(F.struct(*[F.col(c) for c in spec.tracked]), 1).over(w)
    rows = snapshots.withColumn("_r", idx).filter(F.col("_r") > 0)
    rows = rows.withColumn("_prev_r", F.lag("_r", 1).over(w)).withColumn("_prev", prev)
    same = F.lit(True)
    for c in spec.tracked:
        same = same & F.col(f"_prev.{c}").eqNullSafe(F.col(c))
    gap = F.col("_prev_r").isNull() | (F.col("_prev_r") != F.col("_r") - 1)
    rows = rows.withColumn("_gap", gap).withColumn("_opens", gap | ~same)
    # End date a version would get if this row were its last: the day before the next run.
    next_day = F.date_sub(F.element_at(dates, F.col("_r") + 1), 1)
    rows = rows.withColumn(
        "_row_exp", F.when(F.col("_r") == n_runs, F.lit(spec.open_end)).otherwise(next_day)
    )
    return rows.withColumn(
        "_is_last", F.coalesce(F.lead("_opens", 1).over(w), F.lit(True))
    )


def replay(snapshots: DataFrame, spec: DimensionSpec, date_col: str, run_dates,
           columns=None) -> DataFrame:
    """History of all versions from clean snapshots stacked in one frame.

    ``snapshots`` holds at most one row per key and run; ``date_col`` is the run date
    of each row and ``run_dates`` lists every run in order (a run where a key is
    missing closes it). Each version keeps the opening row's columns; ``eff_col`` is
    the opening run date and ``exp_col`` the day before the run that ended it.
    """
    run_dates = sorted(set(run_dates))
    if not run_dates:
        raise ValueError("no run dates")
    columns = list(columns or [c for c in snapshots.columns])
    keys = list(spec.keys)
    w = Window.partitionBy(*keys).orderBy("_r")
    rows = _numbered(snapshots, spec, date_col, run_dates)
    bounds = rows.filter(F.col("_opens") | F.col("_is_last"))
    exp = F.when(F.col("_is_last"), F.col("_row_exp")).otherwise(F.lead("_row_exp", 1).over(w))
    versions = bounds.withColumn("_exp", exp).filter(F.col("_opens"))
    return versions.select(
        *[F.col(c) for c in columns if c not in (spec.eff_col, spec.exp_col)],
        F.col(date_col).cast("date").alias(spec.eff_col),
        F.col("_exp").alias(spec.exp_col),
    )


def replay_counts(snapshots: DataFrame, spec: DimensionSpec, date_col: str, run_dates) -> DataFrame:
    """Per run: snapshot rows and keys new, changed, unchanged and deleted, and versions after it.

    Computed from the same windows as :func:`replay`; the output has one row per run.
    """
    run_dates = sorted(set(run_dates))
    n_runs = len(run_dates)
    rows = _numbered(snapshots, spec, date_col, run_dates)
    present = rows.select(
        F.col("_r").alias("run"),
        F.lit(1).alias("snapshot_rows"),
        F.when(F.col("_gap"), 1).otherwise(0).alias("new_keys"),
        F.when(F.col("_opens") & ~F.col("_gap"), 1).otherwise(0).alias("changed_keys"),
        F.when(~F.col("_opens"), 1).otherwise(0).alias("unchanged_keys"),
        F.lit(0).alias("deleted_keys"),
        F.when(F.col("_opens"), 1).otherwise(0).alias("opened"),
    )
    # A key present at run r and absent at run r + 1 is deleted at r + 1.
    w = Window.partitionBy(*spec.keys).orderBy("_r")
    nxt = F.lead("_r", 1).over(w)
    gone = rows.withColumn("_next_r", nxt).filter(
        (F.col("_r") < n_runs) & (F.col("_next_r").isNull() | (F.col("_next_r") != F.col("_r") + 1))
    ).select(
        (F.col("_r") + 1).alias("run"), F.lit(0).alias("snapshot_rows"), F.lit(0).alias("new_keys"),
        F.lit(0).alias("changed_keys"), F.lit(0).alias("unchanged_keys"), F.lit(1).alias("deleted_keys"),
        F.lit(0).alias("opened"),
    )
    spark = snapshots.sparkSession
    runs = spark.createDataFrame([(i + 1, d) for i, d in enumerate(run_dates)], "run int, run_date date")
    per_run = present.unionByName(gone).groupBy("run").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in
          ("snapshot_rows", "new_keys", "changed_keys", "unchanged_keys", "deleted_keys", "opened")]
    )
    filled = runs.join(F.broadcast(per_run), "run", "left").fillna(0)
    cumulative = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, 0)
    return filled.select(
        "run_date", "snapshot_rows", "new_keys", "changed_keys", "unchanged_keys", "deleted_keys",
        F.sum("opened").over(cumulative).cast("bigint").alias("history_rows"),
    ).orderBy("run_date")


def default_run_dates(snapshots: DataFrame, date_col: str) -> list[dt.date]:
    """Distinct run dates of a stacked snapshot frame, collected to the driver (one per run)."""
    return sorted(r[0] for r in snapshots.select(F.col(date_col).cast("date")).distinct().collect())
