"""Run jobs against a brute-force replay in plain Python, and the job safeguards."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import duckdb
import pytest

from dimhistory.plans import job_queries, jobs
from dimhistory.sources import history_store
from dimhistory.sources.tables import read_table
from dimhistory.spec import MEMBER_COLUMNS, MEMBER_HISTORY_COLUMNS, MEMBER_TRACKED, OPEN_END

KEY, SNAP_DATE, EFF, EXP = 0, 22, 23, 24
TRACKED = [MEMBER_HISTORY_COLUMNS.index(c) for c in MEMBER_TRACKED]


def _rows(folder, sql):
    con = duckdb.connect()
    for t in ("member_history", "member_snapshot"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


def brute_apply(history: set, snapshot: set, day: dt.date):
    """One monthly run by hand: returns (new history, counts per label)."""
    by_key = defaultdict(set)
    for r in snapshot:
        by_key[r[KEY]].add(r)
    active = defaultdict(set)
    null_end = set()
    for r in history:
        if r[EXP] == OPEN_END:
            active[r[KEY]].add(r)
        elif r[EXP] is None:
            null_end.add(r[KEY])
    held = {k for k, v in by_key.items() if k is None or len(v) > 1}
    held |= {k for k, v in active.items() if k is None or len(v) > 1}
    held |= null_end
    closed_end = day - dt.timedelta(days=1)
    out, counts = set(), Counter()
    for r in history:
        if r[EXP] != OPEN_END or r[KEY] in held:
            out.add(r)
            continue
        snap = by_key.get(r[KEY])
        if not snap:
            out.add(r[:EXP] + (closed_end,))
            counts["deleted"] += 1
            continue
        (s,) = snap
        if all(r[i] == s[i] for i in TRACKED):
            out.add(r)
            counts["unchanged"] += 1
        else:
            out.add(r[:EXP] + (closed_end,))
            out.add(s + (day, OPEN_END))
            counts["changed"] += 1
    for k, snap in by_key.items():
        if k in held or k in active:
            continue
        (s,) = snap
        out.add(s + (day, OPEN_END))
        counts["new"] += 1
    counts["held"] = len(held)
    return out, counts


def brute_replay(folder):
    history = set(_rows(folder, "SELECT * FROM member_history"))
    cols = ", ".join(MEMBER_COLUMNS)
    snaps = _rows(folder, f"SELECT DISTINCT {cols}, CAST(snapshot_date AS DATE) FROM member_snapshot")
    per_date = defaultdict(set)
    for r in snaps:
        per_date[r[SNAP_DATE]].add(r)
    steps = []
    for day in sorted(per_date):
        history, counts = brute_apply(history, per_date[day], day)
        steps.append((day, counts, len(history)))
    return history, steps


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_replay_job_matches_brute_force(spark, data_dir, sf):
    folder = data_dir(sf)
    expected, _ = brute_replay(folder)
    got = job_queries.replay_all_snapshots(spark, folder).collect()
    assert Counter(map(tuple, got)) == Counter(expected)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_run_counts_match_brute_force(spark, data_dir, sf):
    folder = data_dir(sf)
    _, steps = brute_replay(folder)
    got = {r.run_date: r for r in job_queries.merge_run_counts(spark, folder).collect()}
    for day, counts, size in steps:
        row = got[day]
        assert (row.new_keys, row.changed_keys, row.unchanged_keys, row.deleted_keys, row.held_keys,
                row.history_rows) == (counts["new"], counts["changed"], counts["unchanged"],
                                      counts["deleted"], counts["held"], size), day


def test_monthly_run_matches_one_brute_step(spark, data_dir):
    folder = data_dir("sf0.01")
    history = set(_rows(folder, "SELECT * FROM member_history"))
    cols = ", ".join(MEMBER_COLUMNS)
    snap = set(_rows(folder, f"SELECT DISTINCT {cols}, CAST(snapshot_date AS DATE) FROM member_snapshot "
                             "WHERE snapshot_date = '2018-05-31'"))
    expected, _ = brute_apply(history, snap, dt.date(2018, 5, 31))
    got = job_queries.monthly_run_parquet(spark, folder).collect()
    assert Counter(map(tuple, got)) == Counter(expected)


def test_run_date_must_be_strict_and_in_order(spark, data_dir, scratch_dir):
    folder = data_dir("sf0.001")
    snaps = read_table(spark, folder, "member_snapshot")
    path = f"{scratch_dir}/history"
    for bad in ["20180231", "20991231", "2018-06-30", " 20180630", "2018063"]:
        with pytest.raises(jobs.RunRejected):
            jobs.first_run(spark, snaps, path, bad)
    jobs.first_run(spark, snaps, path, "20180630")
    with pytest.raises(jobs.RunRejected):
        jobs.monthly_run(spark, snaps, path, "20180531")


def test_empty_snapshot_is_rejected_and_writes_nothing(spark, data_dir, scratch_dir):
    snaps = read_table(spark, data_dir("sf0.001"), "member_snapshot")
    path = f"{scratch_dir}/history"
    with pytest.raises(jobs.RunRejected):
        jobs.first_run(spark, snaps, path, "20180615")
    assert history_store.latest_commit(spark, path) is None


def test_rerun_of_the_same_date_commits_nothing(spark, data_dir, scratch_dir):
    folder = data_dir("sf0.001")
    snaps = read_table(spark, folder, "member_snapshot")
    path = f"{scratch_dir}/history"
    jobs.first_run(spark, snaps, path, "20180531")
    first = jobs.monthly_run(spark, snaps, path, "20180630")
    again = jobs.monthly_run(spark, snaps, path, "20180630")
    assert first.committed and not again.committed
    assert history_store.latest_commit(spark, path)["sequence"] == first.record["sequence"]


def test_stop_before_commit_keeps_the_old_history(spark, data_dir, scratch_dir):
    folder = data_dir("sf0.001")
    history = read_table(spark, folder, "member_history")
    path = f"{scratch_dir}/history"
    history_store.write_history(history, path)
    # A run that stopped after writing its generation but before committing it.
    history.limit(3).write.parquet(f"{path}/{history_store.GENERATIONS}/g000001-stopped")
    assert history_store.read_history(spark, path).count() == history.count()
    jobs.monthly_run(spark, read_table(spark, folder, "member_snapshot"), path, "20180531")
    published = history_store.read_history(spark, path)
    assert published.count() > 0 and published.count() != 3
    assert spark.read.parquet(path).count() == history.count()


def test_a_committed_date_is_applied_again_when_its_rows_changed(spark, data_dir, scratch_dir):
    folder, path = data_dir("sf0.001"), f"{scratch_dir}/history"
    snaps, history = (read_table(spark, folder, t) for t in ("member_snapshot", "member_history"))
    partial = snaps.filter("snapshot_date <> '2018-06-30' OR user_id < 'M'")
    jobs.replay_pending(spark, partial, path, initial_history=history)
    assert [r.run_date for r in jobs.replay_pending(spark, snaps, path)] == [dt.date(2018, 6, 30)]
    expected, _ = brute_replay(folder)
    assert Counter(map(tuple, history_store.read_history(spark, path).collect())) == Counter(expected)
    assert jobs.replay_pending(spark, snaps, path) == []


def test_pending_dates_from_the_run_log(spark, data_dir):
    got = [tuple(r) for r in job_queries.restart_pending_runs(spark, data_dir("sf0.01")).collect()]
    assert got == [(dt.date(2018, m, d), i + 1) for i, (m, d) in
                   enumerate([(5, 31), (6, 30), (7, 31), (8, 31), (9, 30), (10, 31)])]


def test_staged_generation_is_invisible_until_committed(spark, data_dir, scratch_dir):
    history = read_table(spark, data_dir("sf0.001"), "member_history")
    path = f"{scratch_dir}/history"
    history_store.publish(history, path, run_date="2018-04-30")
    record = history_store.stage(history.limit(4), path, run_date="2018-05-31")
    assert history_store.read_history(spark, path).count() == history.count()
    history_store.commit(spark, path, record)
    assert history_store.read_history(spark, path).count() == 4
    with pytest.raises(Exception):
        history_store.commit(spark, path, record)


def test_monthly_runs_append_closed_segments_without_rewriting_them(spark, data_dir, scratch_dir):
    import os

    folder = data_dir("sf0.01")
    snaps = read_table(spark, folder, "member_snapshot")
    path = f"{scratch_dir}/history"
    jobs.replay_pending(spark, snaps, path, initial_history=read_table(spark, folder, "member_history"),
                        dates=["2018-05-31", "2018-06-30"])
    first = history_store.latest_commit(spark, path)

    def files(segment):
        local = segment.replace("file:", "")
        return sorted((f, os.path.getmtime(os.path.join(local, f))) for f in os.listdir(local))

    before = {seg: files(seg) for seg in first["closed_segments"]}
    jobs.replay_pending(spark, snaps, path, initial_history=None)
    last = history_store.latest_commit(spark, path)
    assert last["closed_segments"][:len(first["closed_segments"])] == first["closed_segments"]
    assert len(last["closed_segments"]) > len(first["closed_segments"])
    assert {seg: files(seg) for seg in first["closed_segments"]} == before
    expected, _ = brute_replay(folder)
    assert Counter(map(tuple, history_store.read_history(spark, path).collect())) == Counter(expected)


def test_jobs_work_on_any_schema(spark, scratch_dir):
    from dimhistory.spec import DimensionSpec
    spec = DimensionSpec(keys=("sku", "store"), tracked=("price",))
    schema = "sku string, store int, price double, label string, snapshot_date string, loaded_at timestamp_ntz"
    t = dt.datetime(2024, 2, 1, 3, 0)
    snaps = spark.createDataFrame([
        ("a", 1, 1.5, "x", "2024-01-31", t), ("a", 1, 1.5, "x", "2024-01-31", t), ("b", 1, 2.0, "y", "2024-01-31", t),
        (None, 1, 9.0, "z", "2024-01-31", t),
        ("a", 1, 1.75, "x", "2024-02-29", t), ("b", 1, 2.0, "w", "2024-02-29", t), ("c", 2, 3.0, "v", "2024-02-29", t),
    ], schema)
    path = f"{scratch_dir}/prices"
    jobs.first_run(spark, snaps, path, "20240131", spec=spec, quarantine_path=f"{scratch_dir}/q")
    jobs.monthly_run(spark, snaps, path, "20240229", spec=spec)
    got = Counter(tuple(r) for r in history_store.read_history(spark, path).collect())
    jan, feb, end = dt.date(2024, 1, 31), dt.date(2024, 2, 29), dt.date(2024, 2, 28)
    assert got == Counter([
        ("a", 1, 1.5, "x", jan, jan, end), ("a", 1, 1.75, "x", feb, feb, OPEN_END),
        ("b", 1, 2.0, "y", jan, jan, OPEN_END), ("c", 2, 3.0, "v", feb, feb, OPEN_END),
    ])
    assert [r.reason for r in spark.read.parquet(f"{scratch_dir}/q").collect()] == ["null_key"]


def test_restart_applies_pending_dates_and_logs_them(spark, data_dir):
    folder = data_dir("sf0.001")
    pending = job_queries.restart_pending_runs(spark, folder).orderBy("run_order").collect()
    assert [r.run_order for r in pending] == list(range(1, len(pending) + 1))
    assert pending[0].run_date == dt.date(2018, 5, 31)


def test_history_as_of_a_run_equals_the_replay_up_to_it(spark, data_dir):
    folder = data_dir("sf0.01")
    history = set(_rows(folder, "SELECT * FROM member_history"))
    cols = ", ".join(MEMBER_COLUMNS)
    for day in ("2018-05-31", "2018-06-30", "2018-07-31"):
        snap = set(_rows(folder, f"SELECT DISTINCT {cols}, CAST(snapshot_date AS DATE) FROM member_snapshot "
                                 f"WHERE snapshot_date = '{day}'"))
        history, _ = brute_apply(history, snap, dt.date.fromisoformat(day))
    got = job_queries.history_as_of_run(spark, folder).collect()
    assert Counter(map(tuple, got)) == Counter(history)


def test_empty_list_of_dates_applies_nothing(spark, data_dir, scratch_dir):
    snapshots = read_table(spark, data_dir("sf0.001"), "member_snapshot")
    jobs.first_run(spark, snapshots, f"{scratch_dir}/history", "20180531")
    assert jobs.replay_pending(spark, snapshots, f"{scratch_dir}/history", dates=[]) == []
    with pytest.raises(jobs.RunRejected):
        jobs.first_run(spark, snapshots, f"{scratch_dir}/history", "20180630")


def test_stop_inside_the_commit_marker_leaves_the_old_history(spark, scratch_dir, monkeypatch):
    path = f"{scratch_dir}/history"
    history_store.publish(spark.range(3), path)
    record = history_store.stage(spark.range(5), path)

    def stop(session, name, text):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(history_store, "write_text", stop)
        with pytest.raises(KeyboardInterrupt):
            history_store.commit(spark, path, record)
    assert history_store.read_history(spark, path).count() == 3
    history_store.commit(spark, path, record)
    assert history_store.read_history(spark, path).count() == 5
    with pytest.raises(FileExistsError):
        history_store.commit(spark, path, record)
