"""What readers get from stored tables, compared with the tables and with runs done by hand."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import numpy as np
import pytest

from dimhistory.plans import job_queries, storage_queries, table_jobs
from dimhistory.plans.layouts import history_to_table_layout
from dimhistory.plans.members import snapshot_rows
from dimhistory.sources import workspace
from dimhistory.sources.tables import read_table
from dimhistory.spec import MEMBER_COLUMNS, MEMBER_HISTORY_COLUMNS, MEMBER_TABLE_COLUMNS, MEMBER_TRACKED_TABLE
from tests import test_jobs
from tests.test_jobs import SNAP_DATE, _rows, brute_apply

STARS = MEMBER_HISTORY_COLUMNS.index("average_stars")
FROM = [MEMBER_HISTORY_COLUMNS.index({"proc_dt": "snapshot_date"}.get(c, c)) for c in MEMBER_TABLE_COLUMNS]


def _as_float(row):
    return row if row[STARS] is None else (*row[:STARS], float(np.float32(row[STARS])), *row[STARS + 1 :])


def _history(folder):
    return [_as_float(r) for r in _rows(folder, "SELECT * FROM member_history")]


def _in_table(rows):
    return [tuple(row[i] for i in FROM) for row in rows]


def _snapshots(folder):
    per_date = defaultdict(set)
    for row in _rows(folder, f"SELECT DISTINCT {', '.join(MEMBER_COLUMNS)}, CAST(snapshot_date AS DATE) FROM member_snapshot"):
        per_date[row[SNAP_DATE]].add(_as_float(row))
    return per_date


@pytest.fixture
def table_tracking(monkeypatch):
    """The tables also track two compliments that the Parquet history does not."""
    monkeypatch.setattr(test_jobs, "TRACKED", [MEMBER_HISTORY_COLUMNS.index(c) for c in MEMBER_TRACKED_TABLE])


@pytest.mark.parametrize("query", ["parquet_history_scan", "parquet_history_sink"])
def test_parquet_history_comes_back_whole(spark, data_dir, query):
    rows = getattr(storage_queries, query)(spark, data_dir("odd")).collect()
    assert Counter(map(tuple, rows)) == Counter(_rows(data_dir("odd"), "SELECT * FROM member_history"))


@pytest.mark.parametrize("query", ["table_history_scan", "orc_table_sink"])
def test_table_history_comes_back_whole(spark, data_dir, query):
    rows = getattr(storage_queries, query)(spark, data_dir("odd")).collect()
    assert Counter(map(tuple, rows)) == Counter(_in_table(_history(data_dir("odd"))))


def test_publishing_over_the_history_it_reads(spark, data_dir):
    folder, day = data_dir("odd"), dt.date(2018, 5, 31)
    rows = _rows(folder, f"SELECT DISTINCT {', '.join(MEMBER_COLUMNS)}, CAST(snapshot_date AS DATE) FROM member_snapshot "
                         f"WHERE snapshot_date = '{day}'")
    expected, _ = brute_apply(set(_rows(folder, "SELECT * FROM member_history")), set(rows), day)
    assert Counter(map(tuple, storage_queries.staged_history_publish(spark, folder).collect())) == Counter(expected)


def test_monthly_run_on_a_table(spark, data_dir, table_tracking):
    folder, day = data_dir("odd"), dt.date(2018, 5, 31)
    expected, _ = brute_apply(set(_history(folder)), _snapshots(folder)[day], day)
    found = storage_queries.monthly_run_catalog_table(spark, folder).collect()
    assert Counter(map(tuple, found)) == Counter(set(_in_table(expected)))


def test_all_runs_on_one_table(spark, data_dir, table_tracking):
    per_date, history = _snapshots(data_dir("odd")), set()
    for day in sorted(per_date):
        history, _ = brute_apply(history, per_date[day], day)
    found = job_queries.catalog_run_sequence(spark, data_dir("odd")).collect()
    assert Counter(map(tuple, found)) == Counter(_in_table(history))


def test_all_runs_on_a_bucketed_table(spark, data_dir, table_tracking):
    per_date, history = _snapshots(data_dir("odd")), set(_history(data_dir("odd")))
    for day in sorted(per_date):
        history, _ = brute_apply(history, per_date[day], day)
    found = storage_queries.bucketed_history_runs(spark, data_dir("odd"))
    assert Counter(map(tuple, found.collect())) == Counter(set(_in_table(history)))


def test_a_bucketed_history_is_not_moved_to_be_compared(spark, data_dir):
    name = workspace.table_name("plan")
    snapshots = read_table(spark, data_dir("sf0.01"), "member_snapshot")
    before = snapshots.filter("snapshot_date < '2018-06-01'")
    history = history_to_table_layout(read_table(spark, data_dir("sf0.01"), "member_history"))
    table_jobs.run_bucketed_table(spark, before, name, history)
    day = dt.date(2018, 6, 30)
    merged = table_jobs.merged_table(spark.table(name), snapshot_rows(snapshots, day), day)
    # Joins as they are planned for a history too large to be broadcast.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = merged._jdf.queryExecution().executedPlan().toString().split("\n")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    scans = [i for i, line in enumerate(plan) if "FileScan orc" in line]
    assert scans
    for i in scans:
        level = depth(plan[i])
        for line in reversed(plan[:i]):
            if depth(line) < level:
                level = depth(line)
                assert "Exchange" not in line, line


def test_csv_scans(spark, data_dir):
    folder = data_dir("odd")
    numbers = ["user_id", "useful", "average_stars", "compliment_photos"]
    typed, base = storage_queries.csv_scan_typed(spark, folder), spark.read.parquet(f"{folder}/member_base.parquet")
    assert Counter(map(tuple, typed.select(*numbers).collect())) == Counter(map(tuple, base.select(*numbers).collect()))
    inferred = storage_queries.csv_scan_inferred(spark, folder)
    stored = spark.read.parquet(f"{folder}/member_snapshot.parquet").filter("snapshot_date = '2018-05-31'")
    columns = ["user_id", "review_count", "average_stars", "compliment_photos"]
    assert Counter(map(tuple, inferred.select(*columns).collect())) == Counter(map(tuple, stored.select(*columns).collect()))
