"""The run jobs as queries over a dataset folder: each runs the job into a fresh
folder (or table) of the session's workspace and returns what a reader then sees."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimhistory.functions.dates import day_first_date
from dimhistory.operators.snapshots import derive
from dimhistory.operators.versions import is_active
from dimhistory.plans import jobs, maintenance, members
from dimhistory.plans.run_log import RunLog
from dimhistory.plans.table_jobs import first_run_table, run_table_sequence
from dimhistory.sources import csv as csv_io
from dimhistory.sources import history_store, workspace
from dimhistory.sources.tables import read_table
from dimhistory.spec import LOADED_AT, MEMBER_COLUMNS, MEMBER_SNAPSHOT_OVERRIDES, MEMBER_SPEC, SNAPSHOT_DATE

FIRST_RUN_ARG = "20180531"


def _snapshots(spark, tables_dir):
    return read_table(spark, tables_dir, "member_snapshot")


def first_run_parquet_history(spark: SparkSession, tables_dir: str, run_arg: str = FIRST_RUN_ARG,
                              num_files: int = 2) -> DataFrame:
    """First run of ``run_arg`` into a new Parquet history; the folder read back."""
    path = workspace.new_dir(spark, "first-run")
    jobs.first_run(spark, _snapshots(spark, tables_dir), path, run_arg, num_files=num_files,
                   quarantine_path=workspace.new_dir(spark, "first-run-quarantine"))
    return history_store.read_history(spark, path)


def first_run_catalog_table(spark: SparkSession, tables_dir: str, run_arg: str = FIRST_RUN_ARG) -> DataFrame:
    """First run into a new ORC catalog table, run twice (the second replaces the rows)."""
    table = workspace.table_name("first_run")
    staging = workspace.new_dir(spark, "table-staging")
    location = workspace.new_dir(spark, "table")
    snaps = _snapshots(spark, tables_dir)
    first_run_table(spark, snaps, table, run_arg, staging, location=location)
    return first_run_table(spark, snaps, table, run_arg, staging, location=location)


def monthly_run_parquet(spark: SparkSession, tables_dir: str, run_arg: str = FIRST_RUN_ARG) -> DataFrame:
    """The stored member history with the snapshot of ``run_arg`` applied and published."""
    path = workspace.new_dir(spark, "monthly-run")
    history = read_table(spark, tables_dir, "member_history")
    jobs.monthly_run(spark, _snapshots(spark, tables_dir), path, run_arg, initial_history=history,
                     quarantine_path=workspace.new_dir(spark, "monthly-run-quarantine"))
    return history_store.read_history(spark, path)


def history_partitioned_write(spark: SparkSession, tables_dir: str, run_arg: str = FIRST_RUN_ARG) -> DataFrame:
    """The monthly run published with ``is_active`` partitions; the whole folder read back."""
    path = workspace.new_dir(spark, "partitioned")
    history = read_table(spark, tables_dir, "member_history")
    jobs.monthly_run(spark, _snapshots(spark, tables_dir), path, run_arg, initial_history=history,
                     partition_active=True)
    return history_store.read_partitioned_history(spark, path, history.schema)


def replay_all_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored history with every snapshot date applied in order, publishing after each."""
    path = workspace.new_dir(spark, "replay")
    history = read_table(spark, tables_dir, "member_history")
    jobs.replay_pending(spark, _snapshots(spark, tables_dir), path, initial_history=history)
    return history_store.read_history(spark, path)


def merge_run_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys per label for each monthly run of the replay, and the history size after it."""
    path = workspace.new_dir(spark, "replay-counts")
    history = read_table(spark, tables_dir, "member_history")
    results = jobs.replay_pending(spark, _snapshots(spark, tables_dir), path, initial_history=history,
                                  with_counts=True)
    rows = []
    for res in results:
        size = history_store.read_record(spark, res.record).count()
        c = res.counts
        rows.append((res.run_date, c["new_keys"], c["changed_keys"], c["unchanged_keys"], c["deleted_keys"],
                     c["held_keys"], size))
    schema = ("run_date date, new_keys bigint, changed_keys bigint, unchanged_keys bigint, "
              "deleted_keys bigint, held_keys bigint, history_rows bigint")
    return spark.createDataFrame(rows, schema)


def history_file_layout(spark: SparkSession, tables_dir: str, num_files: int = 8) -> DataFrame:
    """The history written as exactly ``num_files`` Parquet files; rows per file."""
    path = workspace.new_dir(spark, "layout")
    history_store.write_history(read_table(spark, tables_dir, "member_history"), path, num_files=num_files)
    return history_store.file_row_counts(spark, path).select("file_rows")


def restart_pending_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot dates still to apply after the last committed run of the run log.

    The pending dates are saved first; then they are applied in order to the stored
    history with the monthly run, logging each attempt in a copy of the run log. The
    saved list is returned, since the log no longer shows them as pending afterwards.
    """
    folder = workspace.new_dir(spark, "restart")
    log = RunLog(spark, f"{folder}/run_log")
    read_table(spark, tables_dir, "merge_runs").write.parquet(log.path)
    snaps = _snapshots(spark, tables_dir)
    jobs.pending_dates(log.read(), snaps).write.parquet(f"{folder}/pending")
    pending = spark.read.parquet(f"{folder}/pending")
    dates = [r.run_date for r in pending.orderBy("run_order").collect()]
    jobs.replay_pending(spark, snaps, f"{folder}/history", initial_history=read_table(spark, tables_dir, "member_history"),
                        dates=dates, run_log=log)
    return pending


SNAPSHOT_CSV_SCHEMA = T.StructType(
    [T.StructField(c, t, True) for c, t in [
        ("user_id", T.StringType()), ("name", T.StringType()), ("review_count", T.IntegerType()),
        ("yelping_since", T.DateType()), ("friends", T.StringType()), ("useful", T.IntegerType()),
        ("funny", T.IntegerType()), ("cool", T.IntegerType()), ("fans", T.IntegerType()),
        ("elite", T.StringType()), ("average_stars", T.DoubleType()),
    ]] + [T.StructField(c, T.IntegerType(), True) for c in MEMBER_COLUMNS[11:]]
    + [T.StructField(SNAPSHOT_DATE, T.StringType(), True)]
)


def prepare_snapshots(base: DataFrame, path_template: str, overrides=MEMBER_SNAPSHOT_OVERRIDES) -> list[str]:
    """Derive one snapshot per date from the base extract and write each as a CSV folder.

    The join date is parsed day-first (anything else becomes NULL); each date's
    overrides apply to every row. Returns the written folders.
    """
    typed = base.withColumn("yelping_since", day_first_date(F.col("yelping_since")))
    written = []
    for day, values in overrides.items():
        snap = derive(typed, dict(values, **{SNAPSHOT_DATE: day}))
        written.append(csv_io.write_snapshot(snap, path_template, dt.date.fromisoformat(day)))
    return written


def snapshot_preparation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four derived snapshots written as CSV folders and read back, stacked."""
    template = workspace.new_dir(spark, "prepared") + "/member_snapshot_{run_date}"
    prepare_snapshots(read_table(spark, tables_dir, "member_base"), template)
    parts = [csv_io.read_snapshot_exact(spark, template, dt.date.fromisoformat(d), SNAPSHOT_CSV_SCHEMA)
             for d in MEMBER_SNAPSHOT_OVERRIDES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def history_as_of_run(spark: SparkSession, tables_dir: str, as_of=dt.date(2018, 7, 31)) -> DataFrame:
    """Replay every snapshot date onto the stored history, then read the history as it
    was published after the run of ``as_of``: an audit of what readers saw then."""
    path = workspace.new_dir(spark, "as-of")
    jobs.replay_pending(spark, _snapshots(spark, tables_dir), path,
                        initial_history=read_table(spark, tables_dir, "member_history"))
    return history_store.read_as_of(spark, path, as_of)


def late_rows_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What late snapshot rows change in a history that was published without them.

    Publishes the replay of the rows that came in time, corrects it for the members with late
    rows, and returns the history rows that the correction removed and added.
    """
    snapshots, path = _snapshots(spark, tables_dir), workspace.new_dir(spark, "restated")
    in_time, late = maintenance.late_rows(snapshots)
    jobs.replay_pending(spark, in_time, path, initial_history=read_table(spark, tables_dir, "member_history"))
    since = late.agg(F.min(SNAPSHOT_DATE)).first()[0]
    if since is None:
        return history_store.read_history(spark, path).limit(0).withColumn("change", F.lit(""))
    done = maintenance.restate(spark, snapshots, path, late, since)
    return done.removed.withColumn("change", F.lit("removed")).unionByName(done.added.withColumn("change", F.lit("added")))


def departed_member_erasure(spark: SparkSession, tables_dir: str, before=dt.date(2018, 1, 1)) -> DataFrame:
    """The stored history without the members who had left before a date, also in friends lists."""
    path = workspace.new_dir(spark, "erased")
    history_store.publish(read_table(spark, tables_dir, "member_history"), path)
    maintenance.erase_departed(spark, path, before)
    return history_store.read_history(spark, path)


def closed_segment_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored history after its many closed segments, one per run, were rewritten into fewer files."""
    path = workspace.new_dir(spark, "compacted")
    is_current = F.col("exp_dt").isNull() | is_active(MEMBER_SPEC)
    record = history_store.stage_closed_by_end(read_table(spark, tables_dir, "member_history"), path, is_current, "exp_dt")
    history_store.commit(spark, path, record)
    maintenance.compact_closed(spark, path)
    return history_store.read_history(spark, path)


def csv_run_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history built from dated CSV files alone, one run per file.

    Every snapshot date is exported as a CSV file, as another system would deliver it.
    """
    folder, snapshots = workspace.new_dir(spark, "csv-runs"), _snapshots(spark, tables_dir).drop(LOADED_AT)
    template = folder + "/member_snapshot_{run_date}"
    for day in members.snapshot_dates(snapshots):
        csv_io.write_snapshot(jobs.dated_rows(snapshots, day), template, day)
    for day in members.snapshot_dates(snapshots):
        jobs.run_csv_file(spark, template, f"{folder}/history", f"{day:%Y%m%d}", SNAPSHOT_CSV_SCHEMA,
                          quarantine_path=f"{folder}/quarantine/{day:%Y%m%d}")
    return history_store.read_history(spark, f"{folder}/history")


def catalog_run_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history in one catalog table after a run for every snapshot date."""
    table, folder = workspace.table_name("runs"), workspace.new_dir(spark, "table-runs")
    run_table_sequence(spark, _snapshots(spark, tables_dir), table, folder, RunLog(spark, f"{folder}/run_log"), f"{folder}/table")
    return spark.table(table)
