"""Who is there when: members while a snapshot is still loading, and members months after they joined."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimhistory.functions.dates import as_date
from dimhistory.plans.job_queries import replay_all_snapshots
from dimhistory.plans.members import snapshot_dates
from dimhistory.sources.tables import read_table
from dimhistory.spec import LOADED_AT, SNAPSHOT_DATE


def early_runs(snapshots: DataFrame, key: str = "user_id", date_col: str = SNAPSHOT_DATE,
               loaded_col: str = LOADED_AT) -> DataFrame:
    """What a run in the evening of each loading day of a snapshot would take for departures.

    Returns for each date but the first and each day on which rows of it were loaded:
    ``arrived_members``, ``missing_members`` (keys of the date before that have not arrived) and
    ``false_departures`` (those of them that arrive later). NULL keys are no members, and
    repeated rows count once. Keys are reduced to their first day before they are compared;
    what is summed up day by day afterwards has one row per date and day.
    """
    dates = [r[0] for r in snapshots.select(date_col).distinct().orderBy(date_col).collect()]  # one per run
    days = F.array(*map(F.lit, dates)).cast(f"array<{dict(snapshots.dtypes)[date_col]}>")
    rows = snapshots.select(F.array_position(days, F.col(date_col)).alias("_run"), key, F.to_date(loaded_col).alias("load_day"))
    load_days = rows.select("_run", "load_day").distinct()
    first = rows.filter(F.col(key).isNotNull()).groupBy("_run", key).agg(F.min("load_day").alias("load_day"))
    before = first.select((F.col("_run") + 1).alias("_run"), key, F.lit(True).alias("_known"))
    arrivals = first.join(before, ["_run", key], "left").groupBy("_run", "load_day").agg(
        F.count("*").alias("_new"), F.count("_known").alias("_back"))
    expected = arrivals.groupBy((F.col("_run") + 1).alias("_run")).agg(F.sum("_new").alias("_expected"))
    of_date = Window.partitionBy("_run")
    so_far = of_date.orderBy("load_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    by_day = load_days.join(arrivals, ["_run", "load_day"], "left").fillna(0, ["_new", "_back"])
    counted = by_day.select("*", F.sum("_new").over(so_far).alias("arrived_members"), F.sum("_back").over(so_far).alias("_returned"),
                            F.sum("_back").over(of_date).alias("_all_returned"))
    return counted.filter("_run > 1").join(expected, "_run", "left").select(
        F.element_at(days, F.col("_run").cast("int")).alias(date_col), "load_day", "arrived_members",
        (F.coalesce("_expected", F.lit(0)) - F.col("_returned")).alias("missing_members"),
        (F.col("_all_returned") - F.col("_returned")).alias("false_departures"))


def _month(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def _last_full_month(day: Column) -> Column:
    """The last month that has ended by the evening of a day."""
    return _month(F.date_add(day, 1)) - 1


def _first_day(month: Column) -> Column:
    return F.make_date(F.floor(month / 12).cast("int"), month % 12 + 1, F.lit(1))


def retention(history: DataFrame, until, key: str = "user_id", eff_col: str = "eff_dt", exp_col: str = "exp_dt") -> DataFrame:
    """Members of each joining month that are still there at every later month end up to ``until``.

    Returns ``cohort_month``, ``month_end``, ``cohort_members``, ``present_members`` and
    ``returned_members``, who are present but were away at an earlier month end since they joined.
    Versions without a key or an end are left out; repeated and overlapping ones count once.
    """
    last = _last_full_month(F.lit(as_date(until)))
    start, end = _month(F.col(eff_col)), F.least(_last_full_month(F.col(exp_col)), last)
    months = F.when(end >= start, F.sequence(start, end))
    stays = history.filter(F.col(key).isNotNull() & F.col(exp_col).isNotNull()).select(
        key, start.alias("_cohort"), F.explode_outer(months).alias("_month"))
    # A key has at most one row per month when its months are gathered.
    members = stays.groupBy(key, "_month").agg(F.min("_cohort").alias("_cohort")).groupBy(key).agg(
        F.min("_cohort").alias("_cohort"), F.sort_array(F.collect_list("_month")).alias("_months"))
    present = members.select("_cohort", F.posexplode("_months").alias("_at", "_month")).groupBy("_cohort", "_month").agg(
        F.count("*").alias("present_members"), F.count_if(F.col("_at") < F.col("_month") - F.col("_cohort")).alias("returned_members"))
    cohorts = members.groupBy("_cohort").agg(F.count("*").alias("cohort_members")).filter(F.col("_cohort") <= last)
    grid = cohorts.select("*", F.explode(F.sequence("_cohort", last)).alias("_month"))
    return grid.join(present, ["_cohort", "_month"], "left").fillna(0, ["present_members", "returned_members"]).select(
        _first_day(F.col("_cohort")).alias("cohort_month"), F.last_day(_first_day(F.col("_month"))).alias("month_end"),
        "cohort_members", "present_members", "returned_members")


def early_run_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members that a run would close by mistake if it started before its snapshot was complete."""
    return early_runs(read_table(spark, tables_dir, "member_snapshot"))


def member_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many members of each joining month stay, leave and come back, up to the latest snapshot."""
    until = snapshot_dates(read_table(spark, tables_dir, "member_snapshot"))[-1]
    return retention(replay_all_snapshots(spark, tables_dir), until)
