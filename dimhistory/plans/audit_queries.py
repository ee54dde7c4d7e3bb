"""Checks of the finished history against its sources, and of members against their friends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.functions.sqltext import struct_text
from dimhistory.operators.lists import ids_of
from dimhistory.plans.job_queries import replay_all_snapshots
from dimhistory.sources.tables import read_table
from dimhistory.spec import MEMBER_SPEC, SNAPSHOT_DATE, DimensionSpec


def reconcile(history: DataFrame, snapshots: DataFrame, spec: DimensionSpec, date_col: str = SNAPSHOT_DATE) -> DataFrame:
    """Keys and dates at which a history does not hold the values that the snapshots delivered.

    Compares the different sets of tracked values that a date's snapshot rows have for a key with
    those of the versions valid on that date. Returns the date, the key, ``issue`` (``missing``:
    only the snapshot has any, ``extra``: only the history, ``different``: both) and the number of
    sets on either side. NULL keys count as one key, and repeated rows never matter.

    Both sides are reduced to different sets before they meet in one grouping, so neither repeated
    rows nor a hot key move more than these.
    """
    keys, values = list(spec.keys), F.expr(struct_text(spec.tracked)).alias("_values")
    dates = snapshots.select(date_col).distinct()  # one row per run
    valid_on = F.col(date_col).cast("date").between(F.col(spec.eff_col), F.col(spec.exp_col))
    versions = history.select(*keys, spec.eff_col, spec.exp_col, values).join(F.broadcast(dates), valid_on)
    delivered = snapshots.select(date_col, *keys, values, F.lit(1).alias("_given"), F.lit(0).alias("_valid"))
    valid = versions.select(date_col, *keys, "_values", F.lit(0).alias("_given"), F.lit(1).alias("_valid"))
    sets = delivered.unionByName(valid).groupBy(date_col, *keys, "_values").agg(
        F.max("_given").alias("_given"), F.max("_valid").alias("_valid"))
    found = sets.groupBy(date_col, *keys).agg(
        F.sum("_given").alias("delivered_rows"), F.sum("_valid").alias("valid_rows"),
        F.max(F.col("_given") != F.col("_valid")).alias("_differs"))
    issue = F.when(F.col("valid_rows") == 0, "missing").when(F.col("delivered_rows") == 0, "extra").otherwise("different")
    return found.filter("_differs").select(date_col, *keys, issue.alias("issue"), "delivered_rows", "valid_rows")


def history_source_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members whose replayed history does not reproduce the snapshots it was built from."""
    return reconcile(replay_all_snapshots(spark, tables_dir), read_table(spark, tables_dir, "member_snapshot"), MEMBER_SPEC)


def departures_by_lost_friends(snapshots: DataFrame, key: str = "user_id", list_col: str = "friends",
                               date_col: str = SNAPSHOT_DATE) -> DataFrame:
    """Members per snapshot date by how many of their friends had just left, and how many leave next.

    A friend is lost at a date if the previous snapshot has it and this one does not. Dates without
    a previous or a next one are left out. Friends lists meet only the ids lost at their date, which
    are unique, so a popular friend's many mentions can be split over tasks.
    """
    dates = [r[0] for r in snapshots.select(date_col).distinct().orderBy(date_col).collect()]  # one per run
    days = F.array(*map(F.lit, dates)).cast(f"array<{dict(snapshots.dtypes)[date_col]}>")
    rows = snapshots.filter(F.col(key).isNotNull()).withColumn("_run", F.array_position(days, F.col(date_col)))
    present = rows.groupBy(key).agg(F.collect_set("_run").alias("_runs"))  # as many as there are dates at most
    states = present.select(key, F.explode("_runs").alias("_run"), "_runs").select(
        "_run", key, (~F.array_contains("_runs", F.col("_run") + 1)).alias("_leaves"))
    has_neighbours = F.col("_run").between(2, len(dates) - 1)
    members = states.filter(has_neighbours)
    lost = states.filter("_leaves").select((F.col("_run") + 1).alias("_run"), F.col(key).alias("_friend")).filter(has_neighbours)
    mentions = rows.select("_run", key, F.explode(ids_of(F.col(list_col))).alias("_friend"))
    losses = mentions.join(lost, ["_run", "_friend"]).distinct().groupBy("_run", key).agg(F.count("*").alias("lost_friends"))
    return members.join(losses, ["_run", key], "left").groupBy(
        F.element_at(days, F.col("_run").cast("int")).alias(date_col), F.coalesce("lost_friends", F.lit(0)).alias("lost_friends")
    ).agg(F.count("*").alias("members"), F.count_if("_leaves").alias("departed"))


def friend_departures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether members leave more often after friends of theirs left."""
    return departures_by_lost_friends(read_table(spark, tables_dir, "member_snapshot"))
