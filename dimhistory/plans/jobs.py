"""Run jobs: the first run, the monthly run and the replay of pending snapshot dates.

A job parses its run date strictly, reads the snapshot of that date, holds back keys
that cannot be versioned (writing them with a reason to a quarantine folder), merges,
and publishes the new history as a committed generation (see
:mod:`dimhistory.sources.history_store`). The history it reads is replaced only by
the commit, so a stop at any point leaves a whole history behind.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.functions.dates import as_date, parse_run_arg
from dimhistory.operators import changes
from dimhistory.operators.snapshots import clean_snapshot, key_summary, keys_not_null, single_row
from dimhistory.operators.versions import is_closed, open_versions
from dimhistory.plans.run_log import RunLog
from dimhistory.sources import csv as csv_io
from dimhistory.sources import history_store
from dimhistory.spec import LOADED_AT, MEMBER_SPEC, SNAPSHOT_DATE, DimensionSpec


class RunRejected(ValueError):
    """A run that would corrupt the history: bad date, out of order, empty or unclean input."""


@dataclass
class RunResult:
    run_date: dt.date
    committed: bool
    record: dict | None
    counts: dict | None = None


def _run_date(run_arg) -> dt.date:
    if isinstance(run_arg, dt.date):
        return run_arg
    try:
        return parse_run_arg(run_arg)
    except ValueError as err:
        raise RunRejected(str(err)) from err


def snapshot_quarantine_rows(rows: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Rows of a snapshot that cannot be loaded, with a reason: ``null_key`` or ``repeated_key``."""
    cols = [c for c in rows.columns if c != LOADED_AT]
    summary = key_summary(rows.select(*cols), spec.keys, cols)
    bad = summary.filter(~keys_not_null(spec.keys) | ~single_row()).select(
        *[F.col(k).alias(f"_k_{k}") for k in spec.keys],
        F.when(~keys_not_null(spec.keys), "null_key").otherwise("repeated_key").alias("reason"),
    )
    cond = None
    for k in spec.keys:
        term = rows[k].eqNullSafe(bad[f"_k_{k}"])
        cond = term if cond is None else cond & term
    return rows.join(bad, cond, "inner").select(rows["*"], bad["reason"])


def _require_rows(df: DataFrame, what: str) -> None:
    if df.limit(1).count() == 0:
        raise RunRejected(f"{what} is empty")


def dated_rows(snapshots: DataFrame, run_date: dt.date, date_col: str = SNAPSHOT_DATE) -> DataFrame:
    """Every stored row of one snapshot date, whatever its load time."""
    return snapshots.filter(F.col(date_col) == F.lit(run_date.isoformat()))


def first_run(spark: SparkSession, snapshots: DataFrame, history_path: str, run_arg, *,
              spec: DimensionSpec = MEMBER_SPEC, num_files: int | None = None,
              quarantine_path: str | None = None, run_log: RunLog | None = None,
              date_col: str = SNAPSHOT_DATE, ignore=(LOADED_AT,), replace: bool = False) -> RunResult:
    """Load the snapshot of the run date as the first history at ``history_path``.

    ``snapshots`` holds stacked snapshot rows with a ``date_col`` text date; rows of the
    run date are used whatever the columns in ``ignore`` (load times) say. NULL and
    repeated keys go to ``quarantine_path``; every other key becomes an active version.
    A history that is already published at the path is only replaced if ``replace`` is set.
    """
    run_date = _run_date(run_arg)
    if not replace and history_store.latest_commit(spark, history_path) is not None:
        raise RunRejected(f"{history_path} already holds a history")
    log_arg = run_date.strftime("%Y%m%d")
    if run_log:
        run_log.log(log_arg, "first_run", "started")
    rows = dated_rows(snapshots, run_date, date_col)
    _require_rows(rows, f"snapshot of {run_date}")
    if quarantine_path:
        snapshot_quarantine_rows(rows, spec).write.mode("errorifexists").parquet(quarantine_path)
    clean = clean_snapshot(rows, spec.keys, ignore=tuple(c for c in ignore if c in rows.columns))
    clean = clean.withColumn(date_col, F.col(date_col).cast("date"))
    history = open_versions(clean, spec, run_date)
    record = history_store.stage(history, history_path, run_date=run_date, num_files=num_files,
                                 info={"max_eff": str(run_date), "distinct": True})
    if run_log:
        run_log.log(log_arg, "first_run", "staged")
    history_store.commit(spark, history_path, record)
    if run_log:
        run_log.log(log_arg, "first_run", "committed")
    return RunResult(run_date, True, record)


def run_csv_file(spark: SparkSession, path_template: str, history_path: str, run_arg: str, schema, *,
                 spec: DimensionSpec = MEMBER_SPEC, quarantine_path: str | None = None, run_log: RunLog | None = None,
                 date_col: str = SNAPSHOT_DATE) -> RunResult:
    """Apply the CSV snapshot of one date, given as ``yyyyMMdd`` text, to the history at ``history_path``.

    The file is found by that text in ``path_template``. The first file starts the history and
    later ones are merged into it. A date that is not real, a file that is missing, empty or of
    another date fails the run before anything is written. Records without a key or with several
    rows for one are written to ``quarantine_path`` with the reason. Repeating the last run with
    the same file changes nothing.
    """
    run_date = _run_date(run_arg)
    if not history_store.exists(spark, csv_io.snapshot_path(path_template, run_date)):
        raise RunRejected(f"no snapshot file for {run_date}")
    rows = csv_io.read_snapshot_exact(spark, path_template, run_date, schema)
    _require_rows(rows, f"snapshot file of {run_date}")
    if rows.filter(~F.col(date_col).eqNullSafe(str(run_date))).head(1):
        raise RunRejected(f"the snapshot file of {run_date} holds rows of another date")
    last = history_store.latest_commit(spark, history_path)
    if last is None:
        return first_run(spark, rows, history_path, run_date, spec=spec, quarantine_path=quarantine_path,
                         run_log=run_log, date_col=date_col)
    if quarantine_path and last.get("run_date") != str(run_date):
        snapshot_quarantine_rows(rows, spec).write.mode("errorifexists").parquet(quarantine_path)
    return monthly_run(spark, rows, history_path, run_date, spec=spec, run_log=run_log, check_empty=False, date_col=date_col)


def held_keys(pairs: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Keys of labelled pairs that are held, with the reason they are held."""
    held = pairs.filter(F.col("label") == "held")
    reason = (
        F.when(~keys_not_null(spec.keys), "null_key")
        .when(F.col("s").isNotNull() & ~single_row("s", "s_hi"), "repeated_snapshot_key")
        .when(F.coalesce(F.col("n_active"), F.lit(0)) >= 2, "many_active")
        .otherwise("null_exp_dt")
    )
    return held.select(*spec.keys, reason.alias("reason")).distinct()


def monthly_run(spark: SparkSession, snapshots: DataFrame, history_path: str, run_arg, *,
                spec: DimensionSpec = MEMBER_SPEC, initial_history: DataFrame | None = None,
                num_files: int | None = None, partition_active: bool = False,
                quarantine_path: str | None = None, allow_empty: bool = False,
                run_log: RunLog | None = None, with_counts: bool = False,
                check_empty: bool = True, date_col: str = SNAPSHOT_DATE,
                info: dict | None = None) -> RunResult:
    """Apply the snapshot of the run date to the history at ``history_path`` and publish it.

    ``initial_history`` is the history to start from when nothing is published at the
    path yet. A run date must be later than every version start; running the last
    committed date again with the same data changes nothing and commits nothing. The
    latest version start is kept in each commit record, so only the first run over a
    history scans for it. ``info`` is kept there too.
    """
    run_date = _run_date(run_arg)
    log_arg = run_date.strftime("%Y%m%d")
    if run_log:
        run_log.log(log_arg, "monthly_run", "started")
    last = history_store.latest_commit(spark, history_path)
    segmented_base = last is not None and "current" in last and not partition_active
    if last is None and initial_history is not None:
        history = initial_history
    elif partition_active and last is not None:
        history = history_store.read_history(spark, history_path).drop("is_active")
    elif segmented_base:
        history = history_store.read_record(spark, last, current_only=True)
    else:
        history = history_store.read_history(spark, history_path)
    dedupe = not (last is not None and last.get("distinct"))
    snapshot = dated_rows(snapshots, run_date, date_col)
    if check_empty and not allow_empty:
        _require_rows(snapshot, f"snapshot of {run_date}")

    if last is not None and last.get("max_eff"):
        latest_start = dt.date.fromisoformat(last["max_eff"])
    else:
        latest_start = history.agg(F.max(spec.eff_col)).first()[0]
    counts = None
    if latest_start is not None and latest_start >= run_date:
        if last is not None and last.get("run_date") == str(run_date):
            counts = changes.merge_counts(history, snapshot, spec).first().asDict()
            if counts["new_keys"] == counts["changed_keys"] == counts["deleted_keys"] == 0:
                return RunResult(run_date, False, last, counts)
        raise RunRejected(f"run date {run_date} is not later than the latest version start {latest_start}")

    pairs = changes.pair(history, snapshot, spec, dedupe=dedupe)
    shared = (with_counts and counts is None) or quarantine_path is not None
    if shared:
        # The side outputs and the merge read the same pairs; keep them on disk once.
        pairs = pairs.persist(StorageLevel.DISK_ONLY)
    if with_counts and counts is None:
        counts = changes.label_counts(pairs, spec).first().asDict()
    if quarantine_path:
        held_keys(pairs, spec).write.mode("errorifexists").parquet(quarantine_path)
    info = (info or {}) | {"max_eff": str(max(run_date, latest_start) if latest_start else run_date), "distinct": True}
    if counts:
        info["counts"] = counts
    current = changes.expand(pairs, history.columns, spec, run_date, types=dict(history.dtypes))
    if partition_active:
        closed = (history.distinct() if dedupe else history).filter(is_closed(spec))
        merged = history_store.with_active_flag(closed.unionByName(current), spec.exp_col, spec.open_end)
        record = history_store.stage(merged, history_path, run_date=run_date, num_files=num_files,
                                     partition_by=["is_active"], info=info)
    else:
        base_closed = None
        if not segmented_base:
            base_closed = (history.distinct() if dedupe else history).filter(is_closed(spec))
        still_current = F.col(spec.exp_col).isNull() | (F.col(spec.exp_col) == F.lit(spec.open_end))
        record = history_store.stage_segmented(current, history_path, still_current,
                                               last if segmented_base else None, run_date=run_date,
                                               info=info, base_closed=base_closed, num_files=num_files)
    if shared:
        pairs.unpersist()
    if run_log:
        run_log.log(log_arg, "monthly_run", "staged")
    history_store.commit(spark, history_path, record)
    if run_log:
        run_log.log(log_arg, "monthly_run", "committed")
    return RunResult(run_date, True, record, counts)


def replay_pending(spark: SparkSession, snapshots: DataFrame, history_path: str, *,
                   spec: DimensionSpec = MEMBER_SPEC, initial_history: DataFrame | None = None,
                   dates=None, run_log: RunLog | None = None, with_counts: bool = False,
                   date_col: str = SNAPSHOT_DATE) -> list[RunResult]:
    """Apply every snapshot date not yet committed at ``history_path``, in ascending order.

    Each date is published before the next starts, so a stop between dates resumes at
    the first date that was not committed. A committed date whose rows have changed since is
    corrected (see :func:`dimhistory.plans.maintenance.restate`); if that changes no version,
    nothing is committed for it.
    """
    from dimhistory.plans.maintenance import restate
    compared = [c for c in snapshots.columns if c != LOADED_AT]
    # One row per snapshot date, collected to order the runs and to know their data again.
    marks = {as_date(r[0]): f"{r[1]}-{r[2]}" for r in snapshots.groupBy(date_col).agg(
        F.count("*"), F.sum(F.xxhash64(*compared).cast("decimal(38,0)"))).collect()}
    all_dates = sorted(as_date(d) for d in dates) if dates is not None else sorted(marks)
    applied: dict[str, str | None] = {}
    for rec in history_store.committed_runs(spark, history_path):
        if rec.get("run_date"):
            applied.setdefault(rec["run_date"], None)
        applied.update(rec.get("snapshot_marks", {}))
    results = []
    for day in all_dates:
        info = {"snapshot_marks": {str(day): marks.get(day)}}
        if str(day) not in applied:
            results.append(monthly_run(spark, snapshots, history_path, day, spec=spec,
                                       initial_history=initial_history, run_log=run_log,
                                       with_counts=with_counts, check_empty=dates is not None,
                                       date_col=date_col, info=info))
        elif applied[str(day)] not in (None, marks.get(day)):
            done = restate(spark, snapshots, history_path, None, day, spec=spec, date_col=date_col, info=info)
            if done.committed:
                results.append(RunResult(day, True, history_store.latest_commit(spark, history_path)))
    return results


def pending_dates(run_log: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Snapshot dates later than the latest committed valid run date of a run log, numbered."""
    from dimhistory.functions.dates import run_date_col
    committed = run_log.filter(F.col("state") == "committed").select(run_date_col(F.col("run_arg")).alias("d"))
    last = committed.agg(F.max("d").alias("_last"))
    dates = snapshots.select(F.col(SNAPSHOT_DATE).cast("date").alias("run_date")).distinct()
    pending = dates.crossJoin(F.broadcast(last)).filter(
        F.col("_last").isNull() | (F.col("run_date") > F.col("_last"))
    )
    from pyspark.sql import Window
    return pending.select(
        "run_date", F.row_number().over(Window.orderBy("run_date")).cast("int").alias("run_order")
    )


def quarantine_base(base: DataFrame, clean_path: str, report_path: str) -> DataFrame:
    """Validate a base extract: write the rows that pass to ``clean_path`` and the report
    (one row per problem row and reason) to ``report_path``; return the report read back."""
    from dimhistory.operators.quality import base_passing_rows, base_quarantine
    base_passing_rows(base).write.mode("errorifexists").parquet(clean_path)
    base_quarantine(base).write.mode("errorifexists").parquet(report_path)
    return base.sparkSession.read.parquet(report_path)


def quarantine_snapshots(snapshots: DataFrame, report_path: str, rows_path: str,
                         spec: DimensionSpec = MEMBER_SPEC) -> DataFrame:
    """Report keys that cannot be versioned per snapshot date, and write their rows beside
    the report with the reason; return the report read back."""
    from dimhistory.operators.snapshots import quarantined_rows, snapshot_quarantine
    report = snapshot_quarantine(snapshots, spec.keys, group_cols=[SNAPSHOT_DATE], ignore=(LOADED_AT,))
    report.write.mode("errorifexists").parquet(report_path)
    saved = snapshots.sparkSession.read.parquet(report_path)
    quarantined_rows(snapshots, saved, spec.keys, group_cols=[SNAPSHOT_DATE]).write.mode(
        "errorifexists").parquet(rows_path)
    return saved
