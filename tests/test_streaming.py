"""Snapshot stream on small files built here: whole dates only, late rows re-applied,
and a restart from the checkpoint applies nothing twice."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from dimhistory.operators.changes import merge
from dimhistory.operators.versions import open_versions
from dimhistory.sources import history_store
from dimhistory.spec import DimensionSpec
from dimhistory.streaming.activity import start_daily_counts, start_dedupe
from dimhistory.streaming.snapshots import SnapshotStreamApplier, start_snapshot_stream

SPEC = DimensionSpec(keys=("user_id",), tracked=("v",))
SCHEMA = "user_id string, v int, snapshot_date string"
D1, D2, D3 = "2020-01-31", "2020-02-29", "2020-03-31"
# Arrival order: January, February (which seals January), a late January row, March.
ARRIVALS = [
    [("a", 1, D1), ("b", 1, D1)],
    [("a", 2, D2), ("b", 1, D2)],
    [("c", 5, D1)],
    [("a", 2, D3), ("c", 6, D3)],
]


def _land_files(spark, folder):
    for i, rows in enumerate(ARRIVALS):
        path = os.path.join(folder, f"part-{i}")
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (1_000_000 + i, 1_000_000 + i))


def _expected(spark):
    full = {}
    for rows in ARRIVALS:
        for r in rows:
            full.setdefault(r[2], []).append(r)
    history = None
    for day in sorted(full):
        snap = spark.createDataFrame(full[day], SCHEMA).selectExpr("user_id", "v", "CAST(snapshot_date AS DATE) AS snapshot_date")
        date = dt.date.fromisoformat(day)
        history = open_versions(snap, SPEC, date) if history is None else merge(history, snap, SPEC, date)
    return Counter(map(tuple, history.collect()))


def _run(spark, scratch, initial):
    applier = SnapshotStreamApplier(spark, f"{scratch}/landing", f"{scratch}/history", initial_history=initial,
                                    spec=SPEC)
    stream = (spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1)
              .parquet(f"{scratch}/arrivals/*"))
    query = start_snapshot_stream(stream, applier, f"{scratch}/checkpoint")
    query.awaitTermination()
    applier.apply_sealed(drained=True)
    return applier


def test_stream_applies_whole_dates_and_late_rows(spark, scratch_dir):
    _land_files(spark, f"{scratch_dir}/arrivals")
    initial = spark.createDataFrame([], "user_id string, v int, snapshot_date date, eff_dt date, exp_dt date")
    applier = _run(spark, scratch_dir, initial)
    got = history_store.read_history(spark, applier.history_path)
    assert Counter(map(tuple, got.collect())) == _expected(spark)
    commits = history_store.committed_runs(spark, applier.history_path)
    # January was applied when February arrived and again after its late row.
    assert [c["run_date"] for c in commits].count(D1) == 2

    before = len(commits)
    _run(spark, scratch_dir, initial)
    assert len(history_store.committed_runs(spark, applier.history_path)) == before


def test_closed_versions_are_written_once(spark, scratch_dir):
    _land_files(spark, f"{scratch_dir}/arrivals")
    closed = [("a", 0, dt.date(2019, 1, 31), dt.date(2019, 1, 31), dt.date(2019, 2, 27))]
    initial = spark.createDataFrame(closed * 2, "user_id string, v int, snapshot_date date, eff_dt date, exp_dt date")
    applier = _run(spark, scratch_dir, initial)
    first, *later = history_store.committed_runs(spark, applier.history_path)
    assert len(later) > 3 and len(first["closed_segments"]) == 1
    assert all(record["closed_segments"][:1] == first["closed_segments"] for record in later)
    rows = [tuple(r) for r in history_store.read_history(spark, applier.history_path).collect()]
    assert Counter(rows) == _expected(spark) + Counter(closed)


def test_daily_counts_run_each_batch_once(spark, scratch_dir):
    """Late activity updates its day, and no row passes through the stream twice."""
    schema = "activity_id long, user_id string, kind string, occurred_at timestamp, received_at timestamp"
    first, late = dt.datetime(2020, 1, 5), dt.datetime(2020, 3, 5)
    for i, rows in enumerate([[(1, "a", "tip", first, first)], [(2, "a", "tip", first, late), (1, "a", "tip", first, late)]]):
        path = f"{scratch_dir}/arrivals/part-{i}"
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (1_000_000 + i, 1_000_000 + i))
    passed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            passed.add(len(batch))
            yield batch

    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch_dir}/arrivals/*")
    start_daily_counts(stream.mapInArrow(count, schema), f"{scratch_dir}/counts", f"{scratch_dir}/checkpoint").awaitTermination()
    got = history_store.read_history(spark, f"{scratch_dir}/counts").select("user_id", "day", "kind", "activities")
    assert [tuple(r) for r in got.collect()] == [("a", first.date(), "tip", 2)]
    assert passed.value == 3


def test_state_has_no_more_partitions_than_cores(spark, scratch_dir):
    schema = "activity_id long, received_at timestamp"
    rows = [(1, dt.datetime(2020, 1, 5)), (2, dt.datetime(2020, 1, 6)), (1, dt.datetime(2020, 2, 5))]
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/arrivals")
    before, cores = spark.conf.get("spark.sql.shuffle.partitions"), spark.sparkContext.defaultParallelism
    spark.conf.set("spark.sql.shuffle.partitions", cores + 5)
    try:
        stream = spark.readStream.schema(schema).parquet(f"{scratch_dir}/arrivals")
        query = start_dedupe(stream, f"{scratch_dir}/sink", f"{scratch_dir}/checkpoint")
        query.awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(cores + 5)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert query.recentProgress[0]["stateOperators"][0]["numShufflePartitions"] == cores
    assert sorted(r.activity_id for r in spark.read.parquet(f"{scratch_dir}/sink").collect()) == [1, 2]
