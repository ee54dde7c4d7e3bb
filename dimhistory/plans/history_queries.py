"""Queries over the member history and snapshots of a dataset folder.

Each function takes a Spark session and the folder holding the tables and returns a
lazy DataFrame. Dates and column lists that parameterise a query are keyword
arguments with the values the member jobs use.

``member_history`` promises that rows equal in ``user_id`` and ``eff_dt`` are copies,
so a query that needs a few columns takes distinct rows of a projection that keeps
those two columns: the scan reads only those columns, and the result equals the
projection of the distinct full rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimhistory.functions.compare import same_values
from dimhistory.functions.dates import as_date, month_ends
from dimhistory.operators import changes
from dimhistory.operators.replay import replay
from dimhistory.operators.versions import (
    active, assemble, close_versions, expired, key_history, open_versions,
)
from dimhistory.plans import members
from dimhistory.sources.tables import read_table
from dimhistory.spec import (
    LOADED_AT, MEMBER_COLUMNS, MEMBER_HISTORY_COLUMNS, MEMBER_SPEC, MEMBER_TRACKED,
    MEMBER_TRACKED_TABLE, MEMBER_UNTRACKED, OPEN_END, SNAPSHOT_DATE,
)

FIRST_RUN = dt.date(2018, 5, 31)
SECOND_RUN = dt.date(2018, 6, 30)


def _history(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "member_history")


def _snapshots(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "member_snapshot")


def _known_end(history: DataFrame) -> DataFrame:
    return history.filter(F.col("exp_dt").isNotNull())


# -- loads, merges and replays ---------------------------------------------------------

def scd2_initial_load(spark: SparkSession, tables_dir: str, run_date=FIRST_RUN) -> DataFrame:
    """Every member of the clean snapshot of ``run_date`` as an active version from that date."""
    clean = members.clean_member_snapshot(_snapshots(spark, tables_dir), run_date)
    return members.initial_load(clean, MEMBER_SPEC, run_date)


def scd2_merge(spark: SparkSession, tables_dir: str, first=FIRST_RUN, run_date=SECOND_RUN) -> DataFrame:
    """Initial load of ``first`` followed by the merge of the clean snapshot of ``run_date``."""
    snaps = _snapshots(spark, tables_dir)
    history = scd2_initial_load(spark, tables_dir, first)
    clean = members.clean_member_snapshot(snaps, run_date)
    return changes.merge(history, clean, MEMBER_SPEC, as_date(run_date), dedupe=False)


def scd2_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History of every member over all snapshot dates in one pass over the stacked snapshots."""
    snaps = _snapshots(spark, tables_dir)
    clean = members.clean_snapshots_all_dates(snaps)
    dates = members.snapshot_dates(snaps)
    return replay(clean, MEMBER_SPEC, SNAPSHOT_DATE, dates, columns=list(MEMBER_HISTORY_COLUMNS))


def scd2_key_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions of every member with activity, numbered by start date."""
    history = _history(spark, tables_dir).select(
        "user_id", "name", "yelping_since", "useful", "elite", "average_stars", "eff_dt", "exp_dt"
    )
    acting = read_table(spark, tables_dir, "member_activity").select("user_id").distinct()
    return key_history(history, acting, MEMBER_SPEC)


# -- filters and stamps -------------------------------------------------------------------

def active_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return active(_history(spark, tables_dir), MEMBER_SPEC)


def expired_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return expired(_history(spark, tables_dir), MEMBER_SPEC)


def open_versions_query(spark: SparkSession, tables_dir: str, run_date=dt.date(2018, 7, 31)) -> DataFrame:
    """Every stored row of ``run_date`` (copies and NULL keys kept) stamped as an open version."""
    rows = members.member_snapshot_for_merge(_snapshots(spark, tables_dir), run_date)
    return open_versions(rows, MEMBER_SPEC, as_date(run_date))


def close_versions_query(spark: SparkSession, tables_dir: str, run_date=FIRST_RUN) -> DataFrame:
    """Active rows of the history closed the day before ``run_date``."""
    return close_versions(active(_history(spark, tables_dir), MEMBER_SPEC), MEMBER_SPEC, as_date(run_date))


def history_union_all(spark: SparkSession, tables_dir: str, run_date=FIRST_RUN) -> DataFrame:
    """Stored history plus the rows of ``run_date`` as new versions, unioned by column name."""
    history = _history(spark, tables_dir)
    opened = open_versions_query(spark, tables_dir, run_date)
    reversed_cols = opened.select(*reversed(opened.columns))
    return assemble(history, reversed_cols).select(*MEMBER_HISTORY_COLUMNS)


# -- labels of one comparison ------------------------------------------------------------

def _diff_inputs(spark, tables_dir, run_date, text_date=False):
    history = _history(spark, tables_dir)
    rows = members.snapshot_rows(_snapshots(spark, tables_dir), run_date)
    if text_date:
        snap = rows.drop(LOADED_AT)
    else:
        snap = members.as_history_attributes(rows)
    return history, snap


def snapshot_diff(spark: SparkSession, tables_dir: str, run_date=FIRST_RUN) -> DataFrame:
    history, snap = _diff_inputs(spark, tables_dir, run_date)
    return changes.diff(history, snap, MEMBER_SPEC)


def unchanged_rows(spark: SparkSession, tables_dir: str, run_date=FIRST_RUN) -> DataFrame:
    history, snap = _diff_inputs(spark, tables_dir, run_date)
    return changes.unchanged(history, snap, MEMBER_SPEC)


def new_or_changed_rows(spark: SparkSession, tables_dir: str, run_date=FIRST_RUN) -> DataFrame:
    history, snap = _diff_inputs(spark, tables_dir, run_date, text_date=True)
    return changes.new_or_changed(history, snap, MEMBER_SPEC).select(
        *MEMBER_COLUMNS, SNAPSHOT_DATE, "label"
    )


def changed_or_deleted_rows(spark: SparkSession, tables_dir: str, run_date=FIRST_RUN) -> DataFrame:
    history, snap = _diff_inputs(spark, tables_dir, run_date)
    return changes.changed_or_deleted(history, snap, MEMBER_SPEC)


def tracked_change_predicate(spark: SparkSession, tables_dir: str, run_date=FIRST_RUN) -> DataFrame:
    """Per member in both the clean active history and the clean snapshot: does it differ
    under the 15-column and under the 17-column tracked list?"""
    history, snap = _diff_inputs(spark, tables_dir, run_date)
    pairs, _ = changes._paired(history, snap, MEMBER_SPEC, dedupe=True)
    both = pairs.filter(
        (F.col("label") != "held") & F.col("h").isNotNull() & F.col("s").isNotNull()
    )
    return both.select(
        "user_id",
        (~same_values("h", "s", MEMBER_TRACKED)).alias("differs_15"),
        (~same_values("h", "s", MEMBER_TRACKED_TABLE)).alias("differs_17"),
    )


def untracked_drift(spark: SparkSession, tables_dir: str, run_date=FIRST_RUN) -> DataFrame:
    """Members whose active version matches the snapshot on tracked columns but not on
    untracked ones, with the sorted names of the differing columns."""
    history, snap = _diff_inputs(spark, tables_dir, run_date)
    pairs, _ = changes._paired(history, snap, MEMBER_SPEC, dedupe=True)
    same = pairs.filter(F.col("label") == "unchanged")
    names = F.array_compact(F.array(*[
        F.when(~F.col(f"h.{c}").eqNullSafe(F.col(f"s.{c}")), F.lit(c)) for c in sorted(MEMBER_UNTRACKED)
    ]))
    return same.select("user_id", names.alias("changed_columns")).filter(F.size("changed_columns") > 0)


# -- point-in-time views and summaries ------------------------------------------------------

def point_in_time_members(spark: SparkSession, tables_dir: str, as_of=dt.date(2018, 3, 15)) -> DataFrame:
    """Every member version valid on ``as_of`` (both ends inclusive)."""
    day = F.lit(as_date(as_of))
    cols = ["user_id", "name", "review_count", "fans", "average_stars", "eff_dt", "exp_dt"]
    return (
        _history(spark, tables_dir).select(*cols)
        .filter((F.col("eff_dt") <= day) & (F.col("exp_dt") >= day))
        .distinct()
    )


def versions_per_member(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per member: distinct versions, first start, last known end and active versions."""
    rows = _history(spark, tables_dir).select("user_id", "eff_dt", "exp_dt").distinct()
    act = F.col("exp_dt") == F.lit(OPEN_END)
    return rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("eff_dt").alias("first_eff_dt"),
        F.max("exp_dt").alias("last_exp_dt"),
        F.coalesce(F.max(act), F.lit(False)).alias("is_active"),
        F.count(F.when(act, 1)).alias("active_versions"),
    )


def member_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods between a member's versions in which no version was valid."""
    rows = _known_end(_history(spark, tables_dir)).select("user_id", "eff_dt", "exp_dt").distinct()
    w = Window.partitionBy("user_id").orderBy("eff_dt", "exp_dt").rowsBetween(Window.unboundedPreceding, -1)
    reach = rows.withColumn("_reach", F.max("exp_dt").over(w))
    return reach.filter(F.col("eff_dt") > F.date_add("_reach", 1)).select(
        "user_id", F.date_add("_reach", 1).alias("gap_start"), F.date_sub("eff_dt", 1).alias("gap_end")
    )


def month_end_member_counts(spark: SparkSession, tables_dir: str,
                            first=dt.date(2017, 1, 31), last=dt.date(2018, 4, 30)) -> DataFrame:
    """Members and versions valid at each month end; each version is expanded to the
    month ends it covers (at most one per month of the range), so no join is needed."""
    ends = month_ends(as_date(first), as_date(last))
    lo, hi = F.lit(ends[0]), F.lit(ends[-1])
    rows = _known_end(_history(spark, tables_dir)).select("user_id", "eff_dt", "exp_dt").distinct()
    start = F.greatest(F.col("eff_dt"), lo)
    stop = F.least(F.col("exp_dt"), hi)
    months = F.sequence(F.trunc(start, "month"), F.trunc(stop, "month"), F.expr("INTERVAL 1 MONTH"))
    covered = (
        rows.filter(start <= stop)
        .select("user_id", "eff_dt", "exp_dt", F.explode(months).alias("_m"))
        .select("user_id", "eff_dt", "exp_dt", F.last_day("_m").alias("month_end"))
        .filter((F.col("month_end") >= F.col("eff_dt")) & (F.col("month_end") <= F.col("exp_dt")))
    )
    counts = covered.groupBy("month_end").agg(
        F.count_distinct("user_id").alias("members"), F.count(F.lit(1)).alias("versions")
    )
    calendar = spark.createDataFrame([(d,) for d in ends], "month_end date")
    return calendar.join(counts, "month_end", "left").select(
        "month_end",
        F.coalesce("members", F.lit(0)).cast("bigint").alias("members"),
        F.coalesce("versions", F.lit(0)).cast("bigint").alias("versions"),
    )


def late_snapshot_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot date, rows loaded after a later date had started loading."""
    snaps = _snapshots(spark, tables_dir).select(SNAPSHOT_DATE, LOADED_AT)
    per_date = snaps.groupBy(SNAPSHOT_DATE).agg(
        F.count(F.lit(1)).alias("row_count"), F.max(LOADED_AT).alias("max_loaded_at"),
        F.min(LOADED_AT).alias("_first_load"),
    )
    later = Window.orderBy(F.col(SNAPSHOT_DATE).desc()).rowsBetween(Window.unboundedPreceding, -1)
    cutoffs = per_date.withColumn("_cutoff", F.min("_first_load").over(later))
    late = snaps.join(F.broadcast(cutoffs.select(SNAPSHOT_DATE, "_cutoff")), SNAPSHOT_DATE).groupBy(
        SNAPSHOT_DATE
    ).agg(F.count(F.when(F.col(LOADED_AT) > F.col("_cutoff"), 1)).alias("late_rows"))
    return cutoffs.join(late, SNAPSHOT_DATE).select(
        SNAPSHOT_DATE, "row_count", "late_rows", "max_loaded_at"
    )


def member_latest_profile(spark: SparkSession, tables_dir: str, last_date=dt.date(2018, 10, 31)) -> DataFrame:
    """Each member's latest known profile: the row of the latest date, the latest load
    on ties, then the greatest review count. One partially aggregated ``max`` per member."""
    snaps = _snapshots(spark, tables_dir).filter(F.col("user_id").isNotNull())
    best = F.max(F.struct(
        F.col(SNAPSHOT_DATE).alias("_d"), F.col(LOADED_AT).alias("_l"), F.col("review_count").alias("_rc"),
        *[F.col(c) for c in MEMBER_COLUMNS],
    )).alias("best")
    latest = snaps.groupBy("user_id").agg(best).select("best.*")
    return latest.select(
        *MEMBER_COLUMNS,
        F.col("_d").cast("date").alias(SNAPSHOT_DATE),
        (F.col("_d").cast("date") == F.lit(as_date(last_date))).alias("present_in_last"),
    )


def history_compaction(spark: SparkSession, tables_dir: str, tracked=MEMBER_TRACKED[:6]) -> DataFrame:
    """Rewrite history for a shorter tracked list: consecutive versions of a member that
    touch (next start = previous end + 1) and agree on the new list become one version."""
    from dimhistory.operators.versions import compact_versions
    rows = _known_end(_history(spark, tables_dir)).distinct()
    return compact_versions(rows, MEMBER_SPEC.with_tracked(tracked)).select(*MEMBER_HISTORY_COLUMNS)


def legacy_history_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored history repaired: one active version per member, no overlaps, no unknown ends."""
    from dimhistory.operators.quality import repair_history
    return repair_history(_history(spark, tables_dir), MEMBER_SPEC)


def tracked_column_changes(spark: SparkSession, tables_dir: str,
                           columns=MEMBER_TRACKED + ("compliment_note", "compliment_plain")) -> DataFrame:
    """For each snapshot date after the first, members present in it and in the previous
    date's clean snapshot whose value changed, per column (zeros included)."""
    snaps = _snapshots(spark, tables_dir)
    clean = members.clean_snapshots_all_dates(snaps)
    dates = members.snapshot_dates(snaps)
    arr = F.array(*[F.lit(d) for d in dates])
    idx = F.array_position(arr, F.col(SNAPSHOT_DATE)).cast("int")
    w = Window.partitionBy("user_id").orderBy("_r")
    rows = clean.select("user_id", SNAPSHOT_DATE, *columns).withColumn("_r", idx)
    rows = rows.withColumn("_prev_r", F.lag("_r", 1).over(w)).withColumn(
        "_prev", F.lag(F.struct(*[F.col(c) for c in columns]), 1).over(w)
    )
    paired = rows.filter(F.col("_prev_r") == F.col("_r") - 1)
    stacked = paired.select(
        F.col(SNAPSHOT_DATE).alias("run_date"),
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"),
                     (~F.col(f"_prev.{c}").eqNullSafe(F.col(c))).cast("int").alias("changed"))
            for c in columns
        ])).alias("_c"),
    ).select("run_date", "_c.column_name", "_c.changed")
    counts = stacked.groupBy("run_date", "column_name").agg(F.sum("changed").alias("changed_members"))
    grid = spark.createDataFrame(
        [(d, c) for d in dates[1:] for c in columns], "run_date date, column_name string"
    )
    return grid.join(counts, ["run_date", "column_name"], "left").select(
        "run_date", "column_name", F.coalesce("changed_members", F.lit(0)).cast("bigint").alias("changed_members")
    )


# -- validation ---------------------------------------------------------------------------

def snapshot_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot date, keys without a value, keys with conflicting rows and repeated rows;
    the quarantined rows are written beside the report."""
    from dimhistory.plans.jobs import quarantine_snapshots
    from dimhistory.sources import workspace
    folder = workspace.new_dir(spark, "snapshot-quarantine")
    report = quarantine_snapshots(_snapshots(spark, tables_dir), f"{folder}/report", f"{folder}/rows")
    return report.select(SNAPSHOT_DATE, "user_id", "reason", "row_count", "distinct_rows")


def history_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Problems of the stored history, one row per distinct version and reason.

    Overlaps are found per member from neighbours in start order: a version overlaps an
    earlier one when the furthest earlier end reaches its start, and a later one when
    the next start falls before its end. No pairs of versions are formed.
    """
    rows = _history(spark, tables_dir).select("user_id", "eff_dt", "exp_dt")
    copies = rows.groupBy("user_id", "eff_dt", "exp_dt").agg(F.count(F.lit(1)).alias("copies"))
    repeated = copies.filter(F.col("copies") > 1).select(
        "user_id", "eff_dt", "exp_dt", F.lit("repeated_row").alias("reason"), F.col("copies").alias("row_count")
    )
    act = F.col("exp_dt") == F.lit(OPEN_END)
    per_member = Window.partitionBy("user_id")
    known = F.col("exp_dt").isNotNull()
    # Versions with an unknown end or a reversed interval cover no day; they sort last.
    covers = known & (F.col("exp_dt") >= F.col("eff_dt"))
    ordered = Window.partitionBy("user_id").orderBy(
        F.when(covers, 0).otherwise(1), "eff_dt", "exp_dt"
    )
    earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
    flagged = copies.select(
        "user_id", "eff_dt", "exp_dt",
        F.count(F.when(act, 1)).over(per_member).alias("_n_active"),
        F.max(F.when(covers, F.col("exp_dt"))).over(earlier).alias("_reach"),
        F.lead(F.when(covers, F.col("eff_dt")), 1).over(ordered).alias("_next_eff"),
    )
    overlap = covers & (
        (F.col("_reach").isNotNull() & (F.col("_reach") >= F.col("eff_dt")))
        | (F.col("_next_eff").isNotNull() & (F.col("_next_eff") <= F.col("exp_dt")))
    )
    reasons = F.array_compact(F.array(
        F.when(~known, F.lit("null_exp_dt")),
        F.when(known & (F.col("exp_dt") < F.col("eff_dt")), F.lit("exp_before_eff")),
        F.when(act & (F.col("_n_active") >= 2), F.lit("many_active")),
        F.when(overlap, F.lit("overlap")),
    ))
    per_row = flagged.select(
        "user_id", "eff_dt", "exp_dt", F.explode(reasons).alias("reason"), F.lit(1).cast("bigint").alias("row_count")
    )
    return repeated.unionByName(per_row)


def base_extract_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base rows that cannot be used: no key, a repeated key or an unparseable join date."""
    from dimhistory.plans.jobs import quarantine_base
    from dimhistory.sources import workspace
    folder = workspace.new_dir(spark, "base-quarantine")
    return quarantine_base(read_table(spark, tables_dir, "member_base"), f"{folder}/clean", f"{folder}/report")


# -- layout conversions --------------------------------------------------------------------

def conform_snapshot(spark: SparkSession, tables_dir: str, run_date=SECOND_RUN) -> DataFrame:
    from dimhistory.plans.layouts import snapshot_to_table_layout
    return snapshot_to_table_layout(members.snapshot_rows(_snapshots(spark, tables_dir), run_date))


def stamp_snapshot_date(spark: SparkSession, tables_dir: str, run_date=dt.date(2018, 7, 31)) -> DataFrame:
    from dimhistory.operators.snapshots import stamp
    return stamp(read_table(spark, tables_dir, "member_base"), as_date(run_date).isoformat(), SNAPSHOT_DATE)


def derive_snapshot(spark: SparkSession, tables_dir: str, run_date=dt.date(2018, 9, 30)) -> DataFrame:
    from dimhistory.operators.snapshots import derive
    from dimhistory.spec import MEMBER_SNAPSHOT_OVERRIDES
    day = as_date(run_date).isoformat()
    overrides = dict(MEMBER_SNAPSHOT_OVERRIDES[day], **{SNAPSHOT_DATE: day})
    return derive(read_table(spark, tables_dir, "member_base"), overrides)


def validity_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct run argument of the run log, parsed strictly."""
    from dimhistory.functions.dates import validity_dates as parse
    args = read_table(spark, tables_dir, "merge_runs").select("run_arg").distinct()
    return parse(args).select("run_arg", "valid", "run_date", "run_text", "day_before")


def attribute_casts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base rows with the join date parsed day-first and the rating narrowed to float."""
    from dimhistory.functions.casts import cast_columns
    base = read_table(spark, tables_dir, "member_base").select("user_id", "yelping_since", "average_stars")
    return cast_columns(base, {"average_stars": "float"}, day_first=("yelping_since",))


def scd2_merge_sql(spark: SparkSession, tables_dir: str, first=FIRST_RUN, run_date=SECOND_RUN) -> DataFrame:
    """:func:`scd2_merge` stated as SQL over two temporary views."""
    import uuid

    from dimhistory.operators.merge_sql import merge_tables
    snaps = _snapshots(spark, tables_dir)
    tag = uuid.uuid4().hex[:8]
    history_view, snapshot_view = f"history_{tag}", f"snapshot_{tag}"
    scd2_initial_load(spark, tables_dir, first).createOrReplaceTempView(history_view)
    members.clean_member_snapshot(snaps, run_date).createOrReplaceTempView(snapshot_view)
    return merge_tables(spark, history_view, snapshot_view, MEMBER_SPEC, as_date(run_date))


def version_change_columns(spark: SparkSession, tables_dir: str, tracked=MEMBER_TRACKED) -> DataFrame:
    """For every member version after the first, the tracked columns whose value differs
    from the member's previous version (in start order), sorted by name.

    An audit of why each version opened: an empty list means the version did not open
    on a tracked change (a return after a gap, or a repeated version in a dirty history).
    """
    rows = _known_end(_history(spark, tables_dir)).select("user_id", "eff_dt", *tracked).distinct()
    w = Window.partitionBy("user_id").orderBy("eff_dt")
    prev = rows.withColumn("_prev", F.lag(F.struct(*[F.col(c) for c in tracked]), 1).over(w))
    names = F.array_compact(F.array(*[
        F.when(~F.col(f"_prev.{c}").eqNullSafe(F.col(c)), F.lit(c)) for c in sorted(tracked)
    ]))
    return prev.filter(F.col("_prev").isNotNull()).select("user_id", "eff_dt", names.alias("changed_columns"))
