"""Structured Streaming jobs over the member activity feed.

Activity arrives in ``received_at`` order; copies of an activity can be redelivered
up to 130 days apart, and activity can arrive long after it occurred. The jobs keep
bounded state with watermarks on ``received_at`` and write through ``foreachBatch``
sinks that are idempotent per batch id, so a restart from the checkpoint neither
loses nor repeats rows.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.sources import history_store
from dimhistory.spec import OPEN_END

# How long copies of an activity may be apart and still be dropped, and how late
# (after it occurred) an activity may arrive and still update its day.
REDELIVERY_HORIZON = "131 days"


def dedupe_activity(stream: DataFrame, horizon: str = REDELIVERY_HORIZON) -> DataFrame:
    """Drop redelivered copies (same ``activity_id``) arriving within ``horizon`` of each other.

    Watermarks need a zoned timestamp, so the wall-clock ``received_at`` is read as one
    in an extra column used only for the watermark.
    """
    timed = stream.withColumn("_arrival", F.col("received_at").cast("timestamp"))
    return timed.withWatermark("_arrival", horizon).dropDuplicatesWithinWatermark(["activity_id"]).drop("_arrival")


def _start(stream: DataFrame, write, checkpoint: str, trigger: dict | None):
    """Start writing ``stream`` with ``write``, its state in at most one partition per core.

    Every batch stores each partition of the state anew, which takes a fixed time however few
    rows it has, so more partitions than cores only make batches slower. A query keeps the
    number it first started with. The session's own setting is put back.
    """
    conf, name = stream.sparkSession.conf, "spark.sql.shuffle.partitions"
    before = conf.get(name)
    conf.set(name, min(int(before), stream.sparkSession.sparkContext.defaultParallelism))
    try:
        writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
        return writer.trigger(**(trigger or {"availableNow": True})).start()
    finally:
        conf.set(name, before)


def _batch_sink(path: str):
    """A foreachBatch writer that stores each batch once under its batch id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch={batch_id:09d}")
    return write


def start_dedupe(stream: DataFrame, sink_path: str, checkpoint: str, trigger: dict | None = None):
    """Write the de-duplicated activity stream to ``sink_path`` (one folder per batch)."""
    return _start(dedupe_activity(stream), _batch_sink(sink_path), checkpoint, trigger)


def read_batches(spark: SparkSession, sink_path: str) -> DataFrame:
    """Everything a batch sink holds, without the batch column."""
    return spark.read.parquet(sink_path).drop("batch")


def batch_daily_counts(batch: DataFrame) -> DataFrame:
    """Activities of one batch per member, day of occurrence and kind."""
    return batch.groupBy("user_id", F.to_date("occurred_at").alias("day"), "kind").agg(
        F.count(F.lit(1)).alias("activities")
    )


def _additive_sink(path: str, keys, value: str, day_col: str = "day"):
    """Add each batch's values into the stored totals per key; idempotent per batch id.

    Totals are kept per month of ``day_col``, one folder per month, published as
    generations (see :mod:`dimhistory.sources.history_store`). A batch rewrites only the
    months it touches, and the batch id in the commit record makes a batch replayed
    after a restart a no-op instead of a second count.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        last = history_store.latest_commit(spark, path)
        if last is not None and last.get("batch_id", -1) >= batch_id:
            return
        # The months and the totals both read the batch; without the copy, each would run the stream's state again.
        delta = batch.withColumn("_month", F.date_format(day_col, "yyyy-MM")).persist(StorageLevel.DISK_ONLY)
        try:
            # One value per month of occurrence in the batch.
            touched = sorted(r[0] for r in delta.select("_month").distinct().collect())
            if not touched:
                return
            parts = (last or {}).get("parts", {})
            stored = {m: parts[m] for m in touched if m in parts}
            combined = delta
            if stored:
                old = history_store.read_record(spark, {"parts": stored, "schema": last["schema"]})
                combined = old.withColumn("_month", F.date_format(day_col, "yyyy-MM")).unionByName(delta)
            totals = combined.groupBy(*keys, "_month").agg(F.sum(value).cast("bigint").alias(value))
            record = history_store.stage_parts(totals, path, "_month", last, info={"batch_id": batch_id})
            history_store.commit(spark, path, record)
        finally:
            delta.unpersist()
    return write


def start_daily_counts(stream: DataFrame, sink_path: str, checkpoint: str, trigger: dict | None = None):
    """Keep per (member, day, kind) counts of distinct activities at ``sink_path``.

    Copies are dropped in the stream (bounded state); each batch's new activities are
    counted and added to the stored totals, so late activity updates its day.
    """
    sink = _additive_sink(sink_path, ["user_id", "day", "kind"], "activities")
    return _start(dedupe_activity(stream), lambda batch, batch_id: sink(batch_daily_counts(batch), batch_id),
                  checkpoint, trigger)


def enrich_with_current_version(batch: DataFrame, history: DataFrame, columns) -> DataFrame:
    """Activity rows with the member's active version; NULL columns when there is none.

    A member with several active rows (a dirty history) gets the one that started
    last, so an activity is never repeated.
    """
    latest = F.max(F.struct(*[F.col(c) for c in dict.fromkeys(["eff_dt", *columns])])).alias("_v")
    active = history.filter(F.col("exp_dt") == F.lit(OPEN_END)).groupBy("user_id").agg(latest)
    return batch.join(active, "user_id", "left").select(
        *batch.columns, *[F.col(f"_v.{c}").alias(f"version_{c}") for c in columns]
    )


def start_enrichment(stream: DataFrame, history_path: str, sink_path: str, checkpoint: str,
                     columns=("eff_dt", "review_count", "fans", "average_stars"),
                     trigger: dict | None = None):
    """Enrich each micro-batch with the history committed at ``history_path`` at that moment.

    The history is re-read per batch, so a monthly run that commits meanwhile is
    picked up by the next batch without restarting the stream. Of a segmented history
    only the current rows are read.
    """
    sink = _batch_sink(sink_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        record = history_store.latest_commit(spark, history_path)
        if record is not None:
            history = history_store.read_record(spark, record, current_only=True)
        else:
            history = history_store.read_history(spark, history_path)
        sink(enrich_with_current_version(batch, history, columns), batch_id)

    return _start(dedupe_activity(stream), write, checkpoint, trigger)
