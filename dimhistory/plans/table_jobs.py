"""First and monthly runs over a catalog table in the table layout (ORC, Snappy).

The table layout drops ``friends``, keeps ``average_stars`` as float and carries the
snapshot date last as ``proc_dt``. The monthly run tracks seventeen columns (the
fifteen of the Parquet run plus ``compliment_note`` and ``compliment_plain``) and
compares ratings as floats after casting the snapshot, so ``3.67`` in the snapshot
equals the stored float. It publishes back into the table it reads through a staged
copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.operators import changes
from dimhistory.operators.snapshots import clean_snapshot, key_summary
from dimhistory.operators.versions import open_versions
from dimhistory.plans import members
from dimhistory.plans.jobs import RunRejected, _require_rows, _run_date, snapshot_quarantine_rows
from dimhistory.plans.layouts import snapshot_to_table_layout
from dimhistory.plans.run_log import RunLog
from dimhistory.sources import catalog
from dimhistory.spec import LOADED_AT, MEMBER_TABLE_COLUMNS, MEMBER_TABLE_SPEC, DimensionSpec


def first_run_table(spark: SparkSession, snapshots: DataFrame, table: str, run_arg, staging_dir: str,
                    location: str | None = None, spec: DimensionSpec = MEMBER_TABLE_SPEC) -> DataFrame:
    """Load the clean snapshot of the run date as active versions into ``table``.

    Creates the table (ORC, Snappy) on first use; on an existing table the rows are
    replaced through a staged copy.
    """
    run_date = _run_date(run_arg)
    rows = members.snapshot_rows(snapshots, run_date)
    _require_rows(rows, f"snapshot of {run_date}")
    clean = snapshot_to_table_layout(clean_snapshot(rows, spec.keys, ignore=(LOADED_AT,)))
    loaded = open_versions(clean, spec, run_date).select(*MEMBER_TABLE_COLUMNS)
    catalog.write_history_table(loaded, table, staging_dir, location=location)
    return spark.table(table)


def merged_table(history: DataFrame, rows: DataFrame, run_date, spec: DimensionSpec = MEMBER_TABLE_SPEC) -> DataFrame:
    """The table's history with the snapshot ``rows`` of a date merged in, in the table's columns."""
    # The table lacks some columns of the snapshot. Rows of one key that differ only there are
    # still two rows, so such keys are found before the layout changes.
    keys = list(spec.keys)
    compared = [c for c in rows.columns if c != LOADED_AT]
    held = key_summary(rows.select(compared), keys, compared).where("NOT (lo <=> hi)").select(*keys)
    snapshot = snapshot_to_table_layout(rows.join(held, keys, "left_anti"))
    merged = changes.merge(history.join(held, keys, "left_anti"), snapshot, spec, run_date, dedupe=True).unionByName(
        history.join(held, keys, "left_semi").distinct())
    return merged.select(*history.columns)


def monthly_run_table(spark: SparkSession, snapshots: DataFrame, table: str, run_arg, staging_dir: str,
                      spec: DimensionSpec = MEMBER_TABLE_SPEC) -> DataFrame:
    """Apply the snapshot of the run date to the history held in ``table`` and write it back."""
    run_date = _run_date(run_arg)
    history = spark.table(table)
    rows = members.snapshot_rows(snapshots, run_date)
    _require_rows(rows, f"snapshot of {run_date}")
    latest_start = history.agg(F.max(spec.eff_col)).first()[0]
    if latest_start is not None and latest_start >= run_date:
        raise RunRejected(f"run date {run_date} is not later than the latest version start {latest_start}")
    catalog.overwrite_history_table(merged_table(history, rows, run_date, spec), table, staging_dir)
    return spark.table(table)


def run_table_sequence(spark: SparkSession, snapshots: DataFrame, table: str, work_dir: str, run_log: RunLog,
                       location: str | None = None, spec: DimensionSpec = MEMBER_TABLE_SPEC) -> list:
    """Apply every snapshot date to ``table``, the first as first run, and resume after a stop.

    A table cannot be replaced in one step, so each date is staged whole under ``work_dir`` and
    logged as staged before the table is overwritten from it. After a stop, the log tells what to
    do: a date that was only started left the table alone and runs again; a staged one is written
    to the table again from its copy, whatever the stop left there. Committed dates are not run
    again unless the last one's rows have changed, which is an error. Rows without a key or with
    several rows for one go to ``work_dir/quarantine/<date>`` with the reason.

    Returns the dates that were applied.
    """
    # The log has a few rows per run.
    states: dict[str, set[str]] = {}
    for row in run_log.read().select("run_arg", "state").collect():
        states.setdefault(row.run_arg, set()).add(row.state)
    dates, applied = members.snapshot_dates(snapshots), []
    committed = [d for d in dates if "committed" in states.get(f"{d:%Y%m%d}", ())]
    if committed and [d for d in dates if d < committed[-1] and d not in committed]:
        raise RunRejected(f"a snapshot before {committed[-1]} was never applied to {table}")
    pending = dates[len(committed):]
    # A stop while a staged date was written leaves the table in no state to compare with.
    half_written = bool(pending) and "staged" in states.get(f"{pending[0]:%Y%m%d}", ())
    if committed and not half_written:
        history, rows = spark.table(table), members.snapshot_rows(snapshots, committed[-1])
        if merged_table(history, rows, committed[-1], spec).exceptAll(history).head(1):
            raise RunRejected(f"the snapshot of {committed[-1]} has changed since it was applied to {table}")
    for day in pending:
        arg, job = f"{day:%Y%m%d}", "first_run" if day == dates[0] else "monthly_run"
        staged = f"{work_dir.rstrip('/')}/staged-{arg}"
        if "staged" not in states.get(arg, ()):
            run_log.log(arg, job, "started")
            rows = members.snapshot_rows(snapshots, day)
            # Overwriting covers what a stopped attempt at this date left in the job's own folder.
            snapshot_quarantine_rows(rows, spec).write.mode("overwrite").parquet(f"{work_dir.rstrip('/')}/quarantine/{arg}")
            if day == dates[0]:
                clean = snapshot_to_table_layout(clean_snapshot(rows, spec.keys, ignore=(LOADED_AT,)))
                result = open_versions(clean, spec, day).select(*MEMBER_TABLE_COLUMNS)
            else:
                result = merged_table(spark.table(table), rows, day, spec)
            result.write.mode("overwrite").parquet(staged)
            run_log.log(arg, job, "staged")
        catalog.replace_rows(spark.read.parquet(staged), table, location)
        run_log.log(arg, job, "committed")
        applied.append(day)
    return applied


def run_bucketed_table(spark: SparkSession, snapshots: DataFrame, table: str, initial_history: DataFrame | None = None,
                       num_buckets: int | None = None, spec: DimensionSpec = MEMBER_TABLE_SPEC) -> None:
    """Apply every snapshot date after the last version start to a table bucketed by the key.

    The merge groups and joins by key, which is how the buckets hold the rows already. So only
    the snapshot is dealt out for the comparison, however long the history is. The table is
    created from ``initial_history`` (in the table's layout, repeated rows counted once) when it
    does not exist. Spark ignores buckets that are fewer than the session's shuffle partitions,
    so there are as many as these unless ``num_buckets`` says otherwise.
    """
    num_buckets = num_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    if not catalog.table_exists(spark, table):
        catalog.create_history_table(initial_history.distinct(), table, bucket_by=spec.keys, num_buckets=num_buckets)
    latest_start = spark.table(table).agg(F.max(spec.eff_col)).first()[0]
    for day in members.snapshot_dates(snapshots):
        if latest_start is None or day > latest_start:
            merged = merged_table(spark.table(table), members.snapshot_rows(snapshots, day), day, spec)
            catalog.replace_bucketed_rows(merged, table, spec.keys, num_buckets)
