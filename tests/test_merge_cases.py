"""Merge semantics on small frames built here: every label, NULLs, held keys, returns,
leap days, reordered columns, and values that are not tracked."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from dimhistory.operators.changes import diff, merge
from dimhistory.operators.merge_sql import merge_tables
from dimhistory.operators.replay import replay
from dimhistory.operators.versions import open_versions
from dimhistory.spec import OPEN_END, DimensionSpec

SPEC = DimensionSpec(keys=("k",), tracked=("v",))
D0, D1, D2 = dt.date(2018, 7, 31), dt.date(2018, 8, 31), dt.date(2018, 9, 30)
CLOSED = dt.date(2018, 8, 30)
SNAP = "k int, v int, note string"


class Bag(list):
    """Rows compared as a multiset, so NULLs need no ordering."""

    def __eq__(self, other):
        return Counter(self) == Counter(other)


def _history(spark, rows=((1, 10, "a"),), start=D0):
    return open_versions(spark.createDataFrame(list(rows), SNAP), SPEC, start)


def _run(spark, snapshot_rows, history=None, run_date=D1):
    history = history if history is not None else _history(spark)
    snap = spark.createDataFrame(list(snapshot_rows), SNAP)
    return Bag(tuple(r) for r in merge(history, snap, SPEC, run_date).collect())


def test_unchanged_key_keeps_its_row(spark):
    assert _run(spark, [(1, 10, "a")]) == [(1, 10, "a", D0, OPEN_END)]


def test_tracked_change_closes_and_opens(spark):
    assert _run(spark, [(1, 11, "b")]) == [(1, 10, "a", D0, CLOSED), (1, 11, "b", D1, OPEN_END)]


def test_untracked_change_is_ignored(spark):
    assert _run(spark, [(1, 10, "b")]) == [(1, 10, "a", D0, OPEN_END)]


def test_new_key_opens(spark):
    assert _run(spark, [(1, 10, "a"), (2, 5, "c")]) == [(1, 10, "a", D0, OPEN_END), (2, 5, "c", D1, OPEN_END)]


def test_missing_key_is_closed(spark):
    assert _run(spark, [(2, 5, "c")]) == [(1, 10, "a", D0, CLOSED), (2, 5, "c", D1, OPEN_END)]


def test_returning_key_leaves_a_gap(spark):
    first = merge(_history(spark), spark.createDataFrame([(2, 5, "c")], SNAP), SPEC, D1)
    rows = _run(spark, [(1, 10, "a"), (2, 5, "c")], history=first, run_date=D2)
    key1 = Bag(r for r in rows if r[0] == 1)
    assert key1 == [(1, 10, "a", D0, CLOSED), (1, 10, "a", D2, OPEN_END)]


def test_value_to_null_and_back_opens_versions(spark):
    assert _run(spark, [(1, None, "a")]) == [(1, None, "a", D1, OPEN_END), (1, 10, "a", D0, CLOSED)]
    nulls = _history(spark, [(1, None, "a")])
    assert _run(spark, [(1, None, "a")], history=nulls) == [(1, None, "a", D0, OPEN_END)]
    assert _run(spark, [(1, 3, "a")], history=nulls) == [(1, None, "a", D0, CLOSED), (1, 3, "a", D1, OPEN_END)]


def test_null_and_conflicting_keys_are_held(spark):
    # Key 1 has two different rows and a NULL key appears: nothing opens or closes for them.
    rows = _run(spark, [(1, 10, "a"), (1, 11, "a"), (None, 1, "a")])
    assert rows == [(1, 10, "a", D0, OPEN_END)]
    labels = {tuple(r) for r in diff(_history(spark), spark.createDataFrame(
        [(1, 10, "a"), (1, 11, "a"), (None, 1, "a")], SNAP), SPEC).collect()}
    assert labels == {(1, "held"), (None, "held")}


def test_exact_copies_in_the_snapshot_count_once(spark):
    assert _run(spark, [(1, 11, "b"), (1, 11, "b")]) == [(1, 10, "a", D0, CLOSED), (1, 11, "b", D1, OPEN_END)]


def test_history_with_two_active_rows_is_kept_unchanged(spark):
    hist = _history(spark, [(1, 10, "a"), (1, 12, "z")])
    assert _run(spark, [(1, 11, "b")], history=hist) == [(1, 10, "a", D0, OPEN_END), (1, 12, "z", D0, OPEN_END)]


def test_unknown_end_holds_the_key(spark):
    hist = spark.createDataFrame([(1, 10, "a", D0, None)], "k int, v int, note string, eff_dt date, exp_dt date")
    assert _run(spark, [(1, 11, "b")], history=hist) == [(1, 10, "a", D0, None)]


def test_leap_day_end(spark):
    rows = _run(spark, [(1, 11, "a")], run_date=dt.date(2020, 3, 1))
    assert (1, 10, "a", D0, dt.date(2020, 2, 29)) in rows


def test_reordered_snapshot_columns_give_the_same_result(spark):
    snap = spark.createDataFrame([("b", 11, 1)], "note string, v int, k int")
    rows = sorted(tuple(r) for r in merge(_history(spark), snap, SPEC, D1).collect())
    assert rows == [(1, 10, "a", D0, CLOSED), (1, 11, "b", D1, OPEN_END)]


def test_missing_snapshot_column_is_an_error(spark):
    snap = spark.createDataFrame([(1, 11)], "k int, v int")
    with pytest.raises(ValueError):
        merge(_history(spark), snap, SPEC, D1)


def test_same_date_same_data_changes_nothing(spark):
    once = merge(_history(spark), spark.createDataFrame([(1, 11, "b"), (2, 1, "x")], SNAP), SPEC, D1)
    twice = merge(once, spark.createDataFrame([(1, 11, "b"), (2, 1, "x")], SNAP), SPEC, D1)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_composite_key(spark):
    spec = DimensionSpec(keys=("a", "b"), tracked=("v",))
    hist = open_versions(spark.createDataFrame([(1, "x", 1), (1, "y", 2)], "a int, b string, v int"), spec, D0)
    snap = spark.createDataFrame([(1, "x", 1), (1, "y", 3)], "a int, b string, v int")
    rows = sorted(tuple(r) for r in merge(hist, snap, spec, D1).collect())
    assert rows == [(1, "x", 1, D0, OPEN_END), (1, "y", 2, D0, CLOSED), (1, "y", 3, D1, OPEN_END)]


def test_versions_follow_tracked_values_only(spark):
    # A made-up warehouse stock: the shelf is not tracked, so moving an item opens no version.
    spec = DimensionSpec(keys=("item",), tracked=("pieces",))
    weeks = [(dt.date(2021, 3, 1), 12, "A1"), (dt.date(2021, 3, 8), 12, "C7"), (dt.date(2021, 3, 15), None, "C7"),
             (dt.date(2021, 3, 22), 4, "B2")]
    history = None
    for day, pieces, shelf in weeks:
        snap = spark.createDataFrame([("bolt", pieces, shelf)], "item string, pieces int, shelf string")
        history = open_versions(snap, spec, day) if history is None else merge(history, snap, spec, day)
    assert sorted((str(r.eff_dt), str(r.exp_dt), r.pieces, r.shelf) for r in history.collect()) == [
        ("2021-03-01", "2021-03-14", 12, "A1"),
        ("2021-03-15", "2021-03-21", None, "C7"),
        ("2021-03-22", str(OPEN_END), 4, "B2"),
    ]


def test_history_rows_with_null_keys_stay(spark):
    spec = DimensionSpec(keys=("a", "b"), tracked=("v",))
    schema = "a int, b string, v int, eff_dt date, exp_dt date"
    rows = [(1, None, 5, D0, OPEN_END), (None, None, 6, D0, None), (None, "x", 7, D0, OPEN_END), (2, "x", 8, D0, OPEN_END)]
    snap = spark.createDataFrame([(2, "x", 8), (1, None, 9)], "a int, b string, v int")
    got = merge(spark.createDataFrame(rows, schema), snap, spec, D1).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, rows))


def test_sql_merge_compares_at_stored_precision(spark):
    history = spark.createDataFrame([(1, 3.67, D0, OPEN_END)], "k int, stars float, eff_dt date, exp_dt date")
    history.createOrReplaceTempView("stars_history")
    spark.createDataFrame([(1, 3.67)], "k int, stars double").createOrReplaceTempView("stars_snapshot")
    spec = DimensionSpec(keys=("k",), tracked=("stars",))
    assert merge_tables(spark, "stars_history", "stars_snapshot", spec, D1).count() == 1


def test_replay_equals_load_then_merges(spark):
    snaps = [
        (D0, [(1, 10, "a"), (2, 20, "b"), (3, None, "c")]),
        (D1, [(1, 11, "a"), (3, None, "z"), (4, 1, "n")]),
        (D2, [(1, 11, "a"), (2, 20, "b"), (3, 5, "c")]),
    ]
    history = None
    for day, rows in snaps:
        snap = spark.createDataFrame(rows, SNAP)
        history = open_versions(snap, SPEC, day) if history is None else merge(history, snap, SPEC, day)
    stacked = spark.createDataFrame(
        [(day, *r) for day, rows in snaps for r in rows], "day date, k int, v int, note string")
    one_pass = replay(stacked, SPEC, "day", [d for d, _ in snaps], columns=["k", "v", "note"])
    assert Bag(map(tuple, one_pass.collect())) == Bag(map(tuple, history.collect()))


def test_snapshot_is_cast_to_the_stored_types(spark):
    # The stored rating is a float; the snapshot carries the same rating as a double.
    hist = open_versions(spark.createDataFrame([(1, 3.67)], "k int, v float"), SPEC.with_tracked(["v"]), D0)
    snap = spark.createDataFrame([(1, 3.67)], "k int, v double")
    rows = merge(hist, snap, SPEC.with_tracked(["v"]), D1).collect()
    assert len(rows) == 1 and rows[0].exp_dt == OPEN_END


def test_opened_rows_take_the_stored_types(spark):
    spec = SPEC.with_tracked(["v"])
    hist = open_versions(spark.createDataFrame([(1, 3.5)], "k int, v float"), spec, D0)
    snap = spark.createDataFrame([(1, 4.25), (2, 1.0)], "k int, v double")
    out = merge(hist, snap, spec, D1)
    assert dict(out.dtypes)["v"] == "float"
    assert Bag(tuple(r) for r in out.collect()) == [(1, 3.5, D0, CLOSED), (1, 4.25, D1, OPEN_END),
                                                   (2, 1.0, D1, OPEN_END)]


def test_hot_held_key_keeps_all_its_rows(spark):
    # Key 0 holds a third of all active rows (a dirty history); every one must come back.
    hot = [(0, i, f"n{i}") for i in range(60)]
    rest = [(k, k, "r") for k in range(1, 121)]
    hist = _history(spark, hot + rest)
    snap = [(0, 1, "x")] + [(k, k + (k % 2), "r") for k in range(1, 121)]
    rows = _run(spark, snap, history=hist)
    assert Counter(r[0] for r in rows if r[0] == 0)[0] == 60
    assert all(r[4] == OPEN_END for r in rows if r[0] == 0)
    assert len(rows) == 60 + 120 + 60
