"""A long replay with a composite key: daily event counts per user and event type.

Each day's snapshot is built from the events table (distinct events per user and
type on that day); the history of those counts over thirty days is kept with the
same one-pass replay as any other dimension.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.operators.replay import replay, replay_counts
from dimhistory.sources.tables import read_table
from dimhistory.spec import DimensionSpec

EVENT_SPEC = DimensionSpec(keys=("user_id", "event_type"), tracked=("events",))
FIRST_DAY = dt.date(2024, 1, 1)
DAYS = 30


def day_range(first: dt.date = FIRST_DAY, days: int = DAYS) -> list[dt.date]:
    return [first + dt.timedelta(days=i) for i in range(days)]


def daily_count_snapshots(events: DataFrame, run_dates, keys=("user_id", "event_type"),
                          ts_col: str = "ts", id_col: str = "event_id") -> DataFrame:
    """One row per key and day: the number of distinct ids whose time falls on that day."""
    first, last = min(run_dates), max(run_dates)
    day = F.to_date(ts_col)
    rows = events.filter(F.col(keys[0]).isNotNull())
    for k in keys[1:]:
        rows = rows.filter(F.col(k).isNotNull())
    rows = rows.filter((day >= F.lit(first)) & (day <= F.lit(last)))
    return rows.groupBy(*keys, day.alias("day")).agg(F.count_distinct(id_col).alias("events"))


def event_count_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    days = day_range()
    snaps = daily_count_snapshots(read_table(spark, tables_dir, "events"), days)
    return replay(snaps, EVENT_SPEC, "day", days, columns=["user_id", "event_type", "events"])


def event_count_run_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    days = day_range()
    snaps = daily_count_snapshots(read_table(spark, tables_dir, "events"), days)
    return replay_counts(snaps, EVENT_SPEC, "day", days).select(
        "run_date", "new_keys", "changed_keys", "unchanged_keys", "deleted_keys", "history_rows"
    )
