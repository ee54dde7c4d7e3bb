"""Queries that relate member activity (reviews, tips, compliments) to the member history.

``member_activity`` is the largest table and is skewed: one member holds about a tenth
of the rows. Each query therefore aggregates activity per member and day (or per
member and month) before it meets the history, so the hot member collapses to one
row per day and the interval join with its versions stays small. Redelivered
copies share an ``activity_id`` and are dropped by a partially aggregated distinct.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimhistory.functions.dates import as_date
from dimhistory.sources.tables import read_table

KINDS = ("review", "tip", "compliment")


def distinct_activity(activity: DataFrame, columns) -> DataFrame:
    """One row per ``activity_id`` (rows sharing it are copies), with the given columns."""
    cols = list(dict.fromkeys(["activity_id", *columns]))
    return activity.select(*cols).distinct()


def _versions(spark, tables_dir, columns) -> DataFrame:
    history = read_table(spark, tables_dir, "member_history")
    return history.filter(F.col("exp_dt").isNotNull()).select(
        "user_id", "eff_dt", "exp_dt", *columns
    ).distinct()


def activity_member_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each activity with the member version valid on its day (latest start if several).

    The version lookup is solved once per (member, day) with activity and then joined
    back on (member, day), which spreads even the hottest member over its days.
    """
    acts = distinct_activity(read_table(spark, tables_dir, "member_activity"),
                             ["user_id", "kind", "occurred_at"])
    acts = acts.withColumn("_day", F.to_date("occurred_at"))
    days = acts.select("user_id", "_day").distinct()
    versions = _versions(spark, tables_dir, ["review_count", "fans", "average_stars"])
    matched = days.join(
        versions,
        (days.user_id == versions.user_id) & (versions.eff_dt <= days._day) & (versions.exp_dt >= days._day),
    ).groupBy(days.user_id, days._day).agg(
        F.max(F.struct("eff_dt", "review_count", "fans", "average_stars")).alias("v")
    )
    return acts.join(matched, ["user_id", "_day"], "left").select(
        "activity_id", "user_id", "kind", "occurred_at",
        F.col("v.eff_dt").alias("version_eff_dt"),
        F.col("v.review_count").alias("version_review_count"),
        F.col("v.fans").alias("version_fans"),
        F.col("v.average_stars").alias("version_average_stars"),
    )


def reviews_per_member_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews and their average stars per member version, over the days it was valid."""
    reviews = distinct_activity(read_table(spark, tables_dir, "member_activity"),
                                ["user_id", "kind", "stars", "occurred_at"]).filter(F.col("kind") == "review")
    daily = reviews.groupBy("user_id", F.to_date("occurred_at").alias("_day")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("stars").alias("_stars"), F.count("stars").alias("_rated")
    )
    versions = _versions(spark, tables_dir, [])
    joined = versions.join(
        daily,
        (versions.user_id == daily.user_id) & (daily._day >= versions.eff_dt) & (daily._day <= versions.exp_dt),
        "left",
    )
    agg = joined.groupBy(versions.user_id, versions.eff_dt).agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("reviews"),
        F.sum("_stars").alias("_stars"), F.sum("_rated").alias("_rated"),
    )
    return agg.select(
        "user_id", "eff_dt", "reviews",
        F.when(F.col("_rated") > 0, F.col("_stars") / F.col("_rated")).alias("avg_stars"),
    )


def activity_counters_by_month(spark: SparkSession, tables_dir: str,
                               first=dt.date(2017, 1, 31), last=dt.date(2018, 10, 31)) -> DataFrame:
    """Cumulative reviews, tips, compliments and useful votes per member at each month end,
    from the member's first active month to ``last``."""
    first_month = F.lit(as_date(first).replace(day=1))
    last_month = F.lit(as_date(last).replace(day=1))
    acts = distinct_activity(read_table(spark, tables_dir, "member_activity"),
                             ["user_id", "kind", "votes_useful", "occurred_at"])
    acts = acts.filter(F.col("kind").isin(*KINDS))
    month = F.trunc(F.to_date("occurred_at"), "month")
    monthly = acts.groupBy("user_id", F.greatest(month, first_month).alias("_month")).agg(
        *[F.count(F.when(F.col("kind") == k, 1)).alias(f"{k}s") for k in KINDS],
        F.sum("votes_useful").cast("bigint").alias("useful_votes"),
    ).filter(F.col("_month") <= last_month)
    starts = monthly.groupBy("user_id").agg(F.min("_month").alias("_from"))
    zeros = starts.select(
        "user_id", F.explode(F.sequence("_from", last_month, F.expr("INTERVAL 1 MONTH"))).alias("_month"),
        *[F.lit(0).cast("bigint").alias(f"{k}s") for k in KINDS], F.lit(0).cast("bigint").alias("useful_votes"),
    )
    dense = monthly.unionByName(zeros).groupBy("user_id", "_month").agg(
        *[F.sum(c).alias(c) for c in ("reviews", "tips", "compliments", "useful_votes")]
    )
    w = Window.partitionBy("user_id").orderBy("_month").rowsBetween(Window.unboundedPreceding, 0)
    return dense.select(
        "user_id", F.last_day("_month").alias("month_end"),
        *[F.sum(c).over(w).cast("bigint").alias(c) for c in ("reviews", "tips", "compliments", "useful_votes")],
    )


def activity_late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month of occurrence: activities, those received after the cut-off (midnight
    starting the second day of the next month) and the longest delay in whole days."""
    acts = distinct_activity(read_table(spark, tables_dir, "member_activity"), ["occurred_at", "received_at"])
    month = F.trunc(F.to_date("occurred_at"), "month")
    cutoff = F.date_add(F.add_months(month, 1), 1).cast("timestamp_ntz")
    return acts.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("activities"),
        F.count(F.when(F.col("received_at") >= cutoff, 1)).alias("late"),
        F.max(F.timestamp_diff("DAY", "occurred_at", "received_at")).cast("int").alias("max_delay_days"),
    )


def approx_heavy_activity_members(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Members holding more than ``share`` of all (de-duplicated) activity, with their counts.

    Counting per member is one partially aggregated pass, so the hottest member costs one
    row per map task; the total comes from the same counts.
    """
    acts = distinct_activity(read_table(spark, tables_dir, "member_activity"), ["user_id"])
    counts = acts.groupBy("user_id").agg(F.count(F.lit(1)).alias("activity_estimate"))
    total = counts.agg(F.sum("activity_estimate").alias("_n"))
    return counts.crossJoin(F.broadcast(total)).filter(
        F.col("activity_estimate") > F.col("_n") * F.lit(share)
    ).select("user_id", "activity_estimate")


def approx_reviewers_per_business(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct reviewers per business from HyperLogLog++ sketches.

    Copies of an activity carry the same member, so they need no removal first.
    """
    acts = read_table(spark, tables_dir, "member_activity").filter(F.col("kind") == "review")
    return acts.groupBy("business_id").agg(
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("reviewers_estimate")
    )


def approx_members_per_snapshot(spark: SparkSession, tables_dir: str, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct members per snapshot date from HyperLogLog++ sketches."""
    snaps = read_table(spark, tables_dir, "member_snapshot")
    return snaps.groupBy("snapshot_date").agg(
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("members_estimate")
    )


def approx_version_length_quantiles(spark: SparkSession, tables_dir: str,
                                    quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of closed version lengths in days (end - start + 1)."""
    history = read_table(spark, tables_dir, "member_history")
    closed = history.filter(
        F.col("exp_dt").isNotNull() & (F.col("exp_dt") != F.lit(dt.date(2099, 12, 31)))
    ).select("user_id", "eff_dt", "exp_dt").distinct()
    lengths = closed.select((F.datediff("exp_dt", "eff_dt") + 1).alias("length_days"))
    qs = list(quantiles)
    approx = lengths.agg(F.percentile_approx("length_days", qs, accuracy).alias("_v"))
    return approx.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_v").alias("length_days")))
        .alias("_z")
    ).select(F.col("_z.q").alias("q"), F.col("_z.length_days").cast("int").alias("length_days"))
