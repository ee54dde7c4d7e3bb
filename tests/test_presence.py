"""Early runs against the reference SQL, and retention against the same by hand."""

from __future__ import annotations

import calendar
import datetime as dt
from collections import defaultdict

import duckdb
import pytest

from dimhistory.plans import presence_queries
from dimhistory.plans.reference_sql import reference_sql
from dimhistory.sources.tables import read_table
from tests.test_jobs import EFF, EXP, KEY, brute_replay


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_early_runs_equal_the_sql(spark, data_dir, sf):
    with duckdb.connect() as db:
        db.execute(f"CREATE VIEW member_snapshot AS FROM '{data_dir(sf)}/member_snapshot.parquet'")
        expected = db.execute(reference_sql()["early_run_impact"]).fetchall()
    found = [tuple(r) for r in presence_queries.early_run_impact(spark, data_dir(sf)).collect()]
    assert sorted(found) == sorted(expected) and found
    last = {day: false for day, _, _, _, false in sorted(found)}
    assert set(last.values()) == {0}


def test_repeated_rows_change_no_early_run(spark, data_dir):
    rows = read_table(spark, data_dir("odd"), "member_snapshot")
    once, twice = (set(presence_queries.early_runs(df).collect()) for df in (rows, rows.union(rows)))
    assert once == twice
    assert presence_queries.early_runs(rows.limit(0)).count() == 0


def _retention(history, until):
    """The same by hand, from (key, start, end)."""
    stays = defaultdict(list)
    for key, eff, exp in history:
        if key is not None and exp is not None:
            stays[key].append((eff, exp))
    counts = defaultdict(lambda: [0, 0, 0])
    for versions in stays.values():
        day, away = min(versions)[0].replace(day=1), False
        cohort = day
        while (end := day.replace(day=calendar.monthrange(day.year, day.month)[1])) <= until:
            present = any(eff <= end <= exp for eff, exp in versions)
            row = counts[cohort, end]
            row[0], row[1], row[2] = row[0] + 1, row[1] + present, row[2] + (present and away)
            away, day = away or not present, end + dt.timedelta(1)
    return {(*k, *v) for k, v in counts.items()}


def test_retention_equals_the_same_by_hand(spark, data_dir):
    history, _ = brute_replay(data_dir("odd"))
    expected = _retention([(r[KEY], r[EFF], r[EXP]) for r in history], dt.date(2018, 10, 31))
    found = presence_queries.member_retention(spark, data_dir("odd")).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_members_who_were_away_return(spark):
    day = dt.date
    rows = [("a", day(2024, 1, 5), day(2024, 2, 28)), ("a", day(2024, 4, 1), day(2099, 12, 31)), ("a", day(2024, 4, 1), day(2099, 12, 31)),
            ("b", day(2024, 1, 31), day(2024, 3, 31)), ("b", day(2024, 3, 1), day(2024, 3, 31)), ("c", day(2024, 1, 9), day(2024, 1, 9)),
            ("d", day(2024, 5, 1), None), (None, day(2024, 5, 1), day(2099, 12, 31)), ("e", day(2025, 1, 1), day(2099, 12, 31)),
            ("f", day(2024, 3, 9), day(2024, 3, 1))]
    history = spark.createDataFrame(rows, "user_id string, eff_dt date, exp_dt date")
    for until in (day(2024, 5, 31), day(2024, 5, 30)):
        assert {tuple(r) for r in presence_queries.retention(history, until).collect()} == _retention(rows, until)
    assert presence_queries.retention(history.limit(0), day(2024, 5, 31)).count() == 0
