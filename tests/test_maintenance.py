"""Corrections, erasure and compaction against histories computed by hand."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from dimhistory.operators.lists import without_ids
from dimhistory.plans import job_queries, jobs, maintenance
from dimhistory.sources import history_store
from dimhistory.sources.tables import read_table
from dimhistory.spec import MEMBER_HISTORY_COLUMNS, MEMBER_SPEC, OPEN_END, DimensionSpec
from tests.test_jobs import EXP, KEY, SNAP_DATE, _rows, brute_apply

DAYS = [dt.date(2024, 1, 31), dt.date(2024, 2, 29), dt.date(2024, 3, 31)]


def _replayed(folder, late: bool):
    """The history after all dates, with or without the rows that came late."""
    from dimhistory.spec import MEMBER_COLUMNS
    columns = ", ".join(MEMBER_COLUMNS)
    snaps = _rows(folder, f"SELECT {columns}, CAST(snapshot_date AS DATE), loaded_at FROM member_snapshot")
    first = {}
    for r in snaps:
        first[r[SNAP_DATE]] = min(first.get(r[SNAP_DATE], r[-1]), r[-1])
    per_date, late_keys = defaultdict(set), set()
    for r in snaps:
        is_late = any(r[-1] > load for day, load in first.items() if day > r[SNAP_DATE])
        if is_late:
            late_keys.add(r[KEY])
        if late or not is_late:
            per_date[r[SNAP_DATE]].add(r[:-1])
    history = set(_rows(folder, "SELECT * FROM member_history"))
    for day in sorted(per_date):
        history, _ = brute_apply(history, per_date[day], day)
    return history, late_keys


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_restatement_is_the_difference_of_two_replays(spark, data_dir, sf):
    folder = data_dir(sf)
    before, _ = _replayed(folder, late=False)
    after, late_keys = _replayed(folder, late=True)
    rows = job_queries.late_rows_restatement(spark, folder).collect()
    expected = Counter((*r, "removed") for r in before - after) + Counter((*r, "added") for r in after - before)
    assert Counter(map(tuple, rows)) == expected and expected
    assert {r.user_id for r in rows} <= late_keys


def _prices(spark, rows):
    return spark.createDataFrame([(sku, price, str(day)) for sku, price, day in rows], "sku string, price int, snapshot_date string")


def test_second_correction_changes_nothing_and_early_segments_stay(spark, scratch_dir):
    spec, path = DimensionSpec(("sku",), ("price",)), f"{scratch_dir}/prices"
    rows = [("a", 1, DAYS[0]), ("b", 5, DAYS[0]), ("c", 7, DAYS[0]), ("a", 2, DAYS[1]), ("b", 5, DAYS[1]), ("a", 3, DAYS[2]), ("b", 6, DAYS[2])]
    corrected = [r for r in rows if r != ("b", 5, DAYS[2])] + [("c", 7, DAYS[2]), ("a", 3, DAYS[2])]
    jobs.first_run(spark, _prices(spark, rows), path, DAYS[0], spec=spec)
    for day in DAYS[1:]:
        jobs.monthly_run(spark, _prices(spark, rows), path, day, spec=spec)
    early = history_store.committed_runs(spark, path)[1]["closed_segments"]
    keys = spark.createDataFrame([("c",), (None,)], "sku string")
    done = maintenance.restate(spark, _prices(spark, corrected), path, keys, DAYS[2], spec=spec)
    assert done.committed and done.removed.count() == 0
    assert [tuple(r) for r in done.added.collect()] == [("c", 7, DAYS[2], DAYS[2], OPEN_END)]
    assert history_store.latest_commit(spark, path)["closed_segments"][: len(early)] == early
    number = len(history_store.committed_runs(spark, path))
    assert not maintenance.restate(spark, _prices(spark, corrected), path, keys, DAYS[2], spec=spec).committed
    assert len(history_store.committed_runs(spark, path)) == number
    with pytest.raises(jobs.RunRejected):
        maintenance.restate(spark, _prices(spark, corrected), path, keys, dt.date(2024, 3, 1), spec=spec)


def _erased_by_hand(history, before):
    ends = defaultdict(list)
    for r in history:
        ends[r[KEY]].append(r[EXP])
    gone = {k for k, own in ends.items() if k is not None and None not in own and max(own) < before}
    at, kept = MEMBER_HISTORY_COLUMNS.index("friends"), Counter()
    for r in history:
        if r[KEY] in gone:
            continue
        ids = [x.strip(" ") for x in (r[at] or "").split(",")]
        if gone & set(ids):
            r = (*r[:at], ", ".join(x for x in ids if x and x not in gone) or "None", *r[at + 1 :])
        kept[r] += 1
    return gone, kept


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_erasure_equals_the_same_by_hand(spark, data_dir, sf):
    gone, expected = _erased_by_hand(_rows(data_dir(sf), "SELECT * FROM member_history"), dt.date(2018, 1, 1))
    assert gone
    assert Counter(map(tuple, job_queries.departed_member_erasure(spark, data_dir(sf)).collect())) == expected


def test_no_stored_copy_holds_erased_members(spark, data_dir, scratch_dir):
    path, history = f"{scratch_dir}/history", read_table(spark, data_dir("odd"), "member_history")
    jobs.monthly_run(spark, read_table(spark, data_dir("odd"), "member_snapshot"), path, "20180531", initial_history=history)
    published = history_store.read_history(spark, path)
    gone, expected = _erased_by_hand([tuple(r) for r in published.collect()], dt.date(2018, 1, 1))
    done = maintenance.erase_departed(spark, path, dt.date(2018, 1, 1))
    assert (done.members, done.remaining_folders) == (len(gone), [])
    stored = spark.read.option("recursiveFileLookup", "true").parquet(
        *[f"{path}/{history_store.GENERATIONS}/{name}" for name in os.listdir(f"{path}/{history_store.GENERATIONS}")
          if name.startswith("g") and any(files for _, _, files in os.walk(f"{path}/{history_store.GENERATIONS}/{name}"))])
    assert Counter(map(tuple, stored.select(*published.columns).collect())) == expected
    again = maintenance.erase_departed(spark, path, dt.date(2018, 1, 1))
    assert (again.members, again.rows) == (0, 0)
    assert Counter(map(tuple, history_store.read_history(spark, path).collect())) == expected


def test_copies_of_other_processes_are_reported_not_removed(spark, scratch_dir, monkeypatch):
    path = f"{scratch_dir}/history"
    end = dt.date(2017, 1, 1)
    old = spark.createDataFrame([("a", "b", end), ("b", "a ,  c,a", OPEN_END)], "user_id string, friends string, exp_dt date")
    first = history_store.publish(old, path)
    monkeypatch.setattr(history_store, "_written_here", set())
    done = maintenance.erase_departed(spark, path, dt.date(2018, 1, 1), spec=DimensionSpec(("user_id",), ()))
    assert done.remaining_folders == [first["location"]] and os.path.isdir(first["location"])
    assert [tuple(r) for r in history_store.read_history(spark, path).collect()] == [("b", "c", OPEN_END)]


def test_lists_without_ids(spark):
    texts = [None, "", "None", "a", "a, b", " b ,a,b,, c", "A, b", "x,y", "x,y", "b"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n int, friends string")
    found = without_ids(rows, "friends", spark.createDataFrame([("a",), ("b",), ("b",), ("None",)], "id string"))
    assert [r.friends for r in found.orderBy("n").collect()] == [None, "", "None", "None", "None", "c", "A", "x,y", "x,y", "None"]


def test_ids_travel_without_the_text_of_their_list(spark):
    """Otherwise a list of n ids would be moved n times."""
    rows = spark.createDataFrame([("a, b",)], "friends string")
    found = without_ids(rows, "friends", spark.createDataFrame([("a",)], "id string"))
    (carried,) = re.findall(r"Generate .*\[([^\]]*)\], false, \[[^\]]*\]", found._jdf.queryExecution().sparkPlan().toString())
    assert carried and all(re.fullmatch(r"\w+#\d+L", column) for column in carried.split(", "))


def test_compaction_keeps_every_row_in_fewer_files(spark, data_dir, scratch_dir):
    folder, path = data_dir("odd"), f"{scratch_dir}/history"
    history = read_table(spark, folder, "member_history")
    current = F.col("exp_dt").isNull() | (F.col("exp_dt") == F.lit(OPEN_END))
    history_store.commit(spark, path, history_store.stage_closed_by_end(history, path, current, "exp_dt"))
    before = history_store.latest_commit(spark, path)
    ends = history.filter(~current).select("exp_dt").distinct().count()
    assert len(before["closed_segments"]) == ends > 1
    reader = history_store.read_history(spark, path)
    assert maintenance.compact_closed(spark, path)
    after = history_store.latest_commit(spark, path)
    assert after["current"] == before["current"] and len(after["closed_segments"]) == 1
    expected = Counter(map(tuple, history.collect()))
    assert Counter(map(tuple, history_store.read_history(spark, path).collect())) == expected
    assert Counter(map(tuple, reader.collect())) == expected  # a reader that began before still works
    assert not maintenance.compact_closed(spark, path)
    snapshots = read_table(spark, folder, "member_snapshot")
    jobs.monthly_run(spark, snapshots, path, "20180531")
    plain = f"{scratch_dir}/plain"
    jobs.monthly_run(spark, snapshots, plain, "20180531", initial_history=history)
    assert set(map(tuple, history_store.read_history(spark, path).collect())) == set(
        map(tuple, history_store.read_history(spark, plain).collect()))
    assert Counter(map(tuple, job_queries.closed_segment_compaction(spark, folder).collect())) == expected
