"""The history against its snapshots, and departures after friends left."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from dimhistory.plans import audit_queries, members
from dimhistory.sources.tables import read_table
from dimhistory.spec import MEMBER_SPEC, MEMBER_TRACKED, DimensionSpec
from tests.test_jobs import EFF, EXP, KEY, TRACKED, _rows, brute_replay

JAN, FEB, MAR, END = dt.date(2024, 1, 31), dt.date(2024, 2, 29), dt.date(2024, 3, 31), dt.date(2099, 12, 31)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_reconciliation_equals_the_same_by_hand(spark, data_dir, sf):
    history, _ = brute_replay(data_dir(sf))
    given, valid = defaultdict(set), defaultdict(set)
    for day, key, *values in _rows(data_dir(sf), f"SELECT snapshot_date, user_id, {', '.join(MEMBER_TRACKED)} FROM member_snapshot"):
        given[day, key].add(tuple(values))
    for row in history:
        for day in {day for day, _ in given}:
            if row[EXP] and row[EFF] <= dt.date.fromisoformat(day) <= row[EXP]:
                valid[day, row[KEY]].add(tuple(row[i] for i in TRACKED))
    expected = {(*k, "missing" if not valid[k] else "extra" if not given[k] else "different", len(given[k]), len(valid[k]))
                for k in {*given, *valid} if given[k] != valid[k]}
    found = audit_queries.history_source_reconciliation(spark, data_dir(sf)).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_a_planted_fault_is_reported_and_repeats_are_not(spark):
    spec = DimensionSpec(("sku",), ("price",))
    snapshots = spark.createDataFrame([("a", 1, "2024-01-31"), ("a", 1, "2024-01-31"), ("a", 2, "2024-02-29"), ("b", None, "2024-02-29")],
                                      "sku string, price int, snapshot_date string")
    history = spark.createDataFrame([("a", 1, JAN, dt.date(2024, 2, 28)), ("a", 2, FEB, END), ("a", 2, FEB, END), ("b", None, FEB, END)],
                                    "sku string, price int, eff_dt date, exp_dt date")
    assert audit_queries.reconcile(history, snapshots, spec).count() == 0
    faulty = history.filter("sku = 'a'").replace(2, 3, "price").union(spark.createDataFrame([("c", 1, JAN, None), ("d", 1, JAN, FEB)], history.schema))
    assert {tuple(r) for r in audit_queries.reconcile(faulty, snapshots, spec).collect()} == {
        ("2024-02-29", "a", "different", 1, 1), ("2024-02-29", "b", "missing", 1, 0),
        ("2024-01-31", "d", "extra", 0, 1), ("2024-02-29", "d", "extra", 0, 1)}


def test_members_add_up_over_lost_friends(spark, data_dir):
    snapshots = read_table(spark, data_dir("odd"), "member_snapshot")
    totals = defaultdict(int)
    for row in audit_queries.departures_by_lost_friends(snapshots.union(snapshots)).collect():
        totals[row.snapshot_date] += row.members
        assert 0 <= row.departed <= row.members
    dates = members.snapshot_dates(snapshots)[1:-1]
    assert totals == {str(d): snapshots.filter(f"snapshot_date = '{d}' AND user_id IS NOT NULL").select("user_id").distinct().count()
                      for d in dates}
    for few in (snapshots.limit(0), snapshots.filter("snapshot_date < '2018-07-01'")):
        assert audit_queries.departures_by_lost_friends(few).count() == 0
