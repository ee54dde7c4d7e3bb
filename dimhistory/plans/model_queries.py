"""How likely an active member is to be missing from the next snapshot.

Each pair of consecutive snapshot dates gives one labelled example per member present
in the first: did the member disappear from the second? The features are the
member's activity in the month ending at the first date and their tenure (months
since their first version started). The model is a table of smoothed departure rates
per feature bucket, learned with one aggregation and applied with a small join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.plans import members
from dimhistory.plans.activity_queries import distinct_activity
from dimhistory.sources.tables import read_table

ACTIVITY_BUCKETS = (0, 1, 3, 10)
TENURE_BUCKETS = (0, 3, 12, 24)


def _bucket(value: Column, edges) -> Column:
    """Index of the highest edge not above ``value``."""
    out = F.lit(0)
    for i, edge in enumerate(edges):
        out = F.when(value >= edge, F.lit(i)).otherwise(out)
    return out


def departure_examples(snapshots: DataFrame, history: DataFrame, activity: DataFrame) -> DataFrame:
    """One row per member and date with a next date: features and ``departed``."""
    dates = members.snapshot_dates(snapshots)
    pairs = snapshots.sparkSession.createDataFrame(
        [(dates[i], dates[i + 1]) for i in range(len(dates) - 1)], "d date, next_d date"
    )
    present = snapshots.filter(F.col("user_id").isNotNull()).select(
        "user_id", F.col("snapshot_date").cast("date").alias("d")
    ).distinct()
    labelled = present.join(F.broadcast(pairs), "d").join(
        present.select("user_id", F.col("d").alias("next_d"), F.lit(True).alias("_stays")),
        ["user_id", "next_d"], "left",
    ).withColumn("departed", F.col("_stays").isNull())
    monthly = distinct_activity(activity, ["user_id", "occurred_at"]).groupBy(
        "user_id", F.last_day(F.to_date("occurred_at")).alias("d")
    ).agg(F.count(F.lit(1)).alias("activities"))
    first = history.groupBy("user_id").agg(F.min("eff_dt").alias("first_eff"))
    first_seen = present.groupBy("user_id").agg(F.min("d").alias("first_seen"))
    out = labelled.join(monthly, ["user_id", "d"], "left").join(first, "user_id", "left").join(
        first_seen, "user_id", "left")
    tenure = F.months_between("d", F.coalesce("first_eff", "first_seen"))
    return out.select(
        "user_id", "d", "departed",
        _bucket(F.coalesce("activities", F.lit(0)), ACTIVITY_BUCKETS).alias("activity_bucket"),
        _bucket(F.floor(tenure), TENURE_BUCKETS).alias("tenure_bucket"),
    )


def fit_departure_rates(examples: DataFrame, prior_weight: float = 2.0) -> DataFrame:
    """Departure rate per feature bucket, shrunk toward the overall rate by ``prior_weight`` examples."""
    overall = examples.agg(F.avg(F.col("departed").cast("double")).alias("_base"))
    rates = examples.groupBy("activity_bucket", "tenure_bucket").agg(
        F.count(F.lit(1)).alias("members"), F.sum(F.col("departed").cast("int")).cast("bigint").alias("departures"),
    )
    return rates.crossJoin(F.broadcast(overall)).select(
        "activity_bucket", "tenure_bucket", "members", "departures",
        ((F.col("departures") + F.lit(prior_weight) * F.col("_base")) / (F.col("members") + F.lit(prior_weight)))
        .alias("p_missing"),
    )


def score(examples: DataFrame, rates: DataFrame) -> DataFrame:
    """Examples with the learned ``p_missing`` of their bucket (the overall rate for unseen buckets)."""
    base = rates.agg((F.sum("departures") / F.sum("members")).alias("_base"))
    return examples.join(F.broadcast(rates.select("activity_bucket", "tenure_bucket", "p_missing")),
                         ["activity_bucket", "tenure_bucket"], "left").crossJoin(F.broadcast(base)).withColumn(
        "p_missing", F.coalesce("p_missing", "_base")).drop("_base")


def member_departure_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The learned departure rates over every pair of consecutive snapshot dates."""
    examples = departure_examples(read_table(spark, tables_dir, "member_snapshot"),
                                  read_table(spark, tables_dir, "member_history"),
                                  read_table(spark, tables_dir, "member_activity"))
    return fit_departure_rates(examples)


