"""The member dimension: snapshot preparation and the history operations applied to it.

Member snapshots are stored stacked in one table with a ``snapshot_date`` text column
and a ``loaded_at`` load time. A snapshot of one date is every row of that date,
whatever its load time, with rows equal except ``loaded_at`` counted once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimhistory.functions.dates import as_date
from dimhistory.operators.snapshots import clean_snapshot, key_summary, keys_not_null, single_row, unpack_row
from dimhistory.operators.versions import open_versions
from dimhistory.spec import (
    LOADED_AT, MEMBER_COLUMNS, MEMBER_HISTORY_COLUMNS, MEMBER_SPEC, SNAPSHOT_DATE, DimensionSpec,
)


def snapshot_rows(snapshots: DataFrame, run_date) -> DataFrame:
    """All stored rows of one snapshot date, late loads included; the filter reaches the scan."""
    return snapshots.filter(F.col(SNAPSHOT_DATE) == F.lit(as_date(run_date).isoformat()))


def as_history_attributes(df: DataFrame) -> DataFrame:
    """Member columns plus ``snapshot_date`` as a date, in history order; ``loaded_at`` dropped."""
    return df.selectExpr(*MEMBER_COLUMNS, f"CAST({SNAPSHOT_DATE} AS DATE) AS {SNAPSHOT_DATE}")


def clean_member_snapshot(snapshots: DataFrame, run_date, spec: DimensionSpec = MEMBER_SPEC) -> DataFrame:
    """The clean snapshot of a date: copies once, NULL keys and keys with two distinct rows removed."""
    rows = snapshot_rows(snapshots, run_date)
    return as_history_attributes(clean_snapshot(rows, spec.keys, ignore=(LOADED_AT,)))


def member_snapshot_for_merge(snapshots: DataFrame, run_date) -> DataFrame:
    """Rows of a date in history layout, copies kept; the merge itself holds back bad keys."""
    return as_history_attributes(snapshot_rows(snapshots, run_date))


def initial_load(snapshot: DataFrame, spec: DimensionSpec, run_date) -> DataFrame:
    """Every row of a clean snapshot as an active version from ``run_date``."""
    return open_versions(snapshot, spec, as_date(run_date)).select(
        *[c for c in snapshot.columns if c not in (spec.eff_col, spec.exp_col)], spec.eff_col, spec.exp_col
    )


def clean_snapshots_all_dates(snapshots: DataFrame, spec: DimensionSpec = MEMBER_SPEC) -> DataFrame:
    """Clean snapshots of every date at once, in history layout, from one aggregation."""
    columns = [c for c in snapshots.columns if c != LOADED_AT]
    summary = key_summary(snapshots.select(*columns), [SNAPSHOT_DATE, *spec.keys], columns)
    clean = summary.filter(keys_not_null(spec.keys) & single_row()).selectExpr(
        *unpack_row(columns, [SNAPSHOT_DATE, *spec.keys]))
    return as_history_attributes(clean)


def snapshot_dates(snapshots: DataFrame) -> list[dt.date]:
    """Distinct snapshot dates, ascending (one value per run, collected to the driver)."""
    return sorted(as_date(r[0]) for r in snapshots.select(SNAPSHOT_DATE).distinct().collect())


def history_in_layout(history: DataFrame) -> DataFrame:
    return history.select(*MEMBER_HISTORY_COLUMNS)
