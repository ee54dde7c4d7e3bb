"""Keep the history from snapshot rows arriving as a stream.

A merge must see a whole snapshot: applying a micro-batch as if it were the snapshot
would close every key missing from it. Rows are therefore landed first, and a date is
applied only once it is *sealed*, when rows of a later date have started arriving (or
when the stream is drained). Rows that land after their date was applied are late: the
history is rebuilt from the generation committed before that date and every applied
date after it is applied again, so the result equals an in-order replay.

Progress lives in two places that survive a restart: the landing folder (one folder
per batch id, rewritten identically when a batch is replayed) and the commit records
of the published history, which name the date each generation applied and how many
landed rows it saw. The history is published in segments, so a date reads and writes the
current rows only, and versions that were closed before stay where they are.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.functions.dates import as_date
from dimhistory.operators.changes import merge
from dimhistory.operators.versions import is_active
from dimhistory.sources import history_store
from dimhistory.spec import MEMBER_SPEC, SNAPSHOT_DATE, DimensionSpec


class SnapshotStreamApplier:
    """Lands snapshot rows per micro-batch and applies sealed dates to the history."""

    def __init__(self, spark: SparkSession, landing_path: str, history_path: str,
                 initial_history: DataFrame | None = None, spec: DimensionSpec = MEMBER_SPEC):
        self.spark = spark
        self.landing_path = landing_path.rstrip("/")
        self.history_path = history_path
        self.initial_history = initial_history
        self.spec = spec

    # -- landing ---------------------------------------------------------------------

    def land(self, batch: DataFrame, batch_id: int) -> None:
        """Store a batch under its id, with its row count per snapshot date beside it.

        Both are rewritten identically when a batch is replayed after a restart.
        """
        batch.write.mode("overwrite").parquet(f"{self.landing_path}/batch={batch_id:09d}")
        # One value per snapshot date in the batch.
        counts = {r[0]: r[1] for r in batch.groupBy(SNAPSHOT_DATE).count().collect()}
        history_store.write_text(self.spark, f"{self.landing_path}/_counts/batch-{batch_id:09d}.json",
                                 json.dumps(counts))

    def landed(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.landing_path).drop("batch")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def _landed_counts(self) -> dict[str, int]:
        """Rows landed per snapshot date, summed from the per-batch counts (no scan of the rows)."""
        totals: dict[str, int] = {}
        for text in history_store.read_texts(self.spark, f"{self.landing_path}/_counts"):
            for day, n in json.loads(text).items():
                totals[day] = totals.get(day, 0) + n
        return totals

    # -- applying ----------------------------------------------------------------------

    def _applied(self) -> dict[str, dict]:
        """Latest commit record per applied date whose chain is still current."""
        chain: dict[str, dict] = {}
        for rec in history_store.committed_runs(self.spark, self.history_path):
            day = rec.get("run_date")
            if day is None:
                continue
            # A re-applied date invalidates every later date applied before it.
            chain = {d: r for d, r in chain.items() if d < day}
            chain[day] = rec
        return chain

    def _base(self, before: str, applied: dict[str, dict]) -> dict:
        """The record that ``before`` is applied to. The initial history is published once, as the first."""
        earlier = [d for d in applied if d < before]
        if earlier:
            return applied[max(earlier)]
        for record in history_store.committed_runs(self.spark, self.history_path):
            if record.get("run_date") is None:
                return record
        if self.initial_history is None:
            raise ValueError("no history to start from")
        record = history_store.stage_segmented(self.initial_history.distinct(), self.history_path, self._is_current(), None)
        return history_store.commit(self.spark, self.history_path, record)

    def _is_current(self):
        return F.col(self.spec.exp_col).isNull() | is_active(self.spec)

    def _apply(self, landed: DataFrame, day: str, base: dict, seen: int) -> dict:
        # Every landed row of the date; the merge picks the history's columns by name.
        snapshot = landed.filter(F.col(SNAPSHOT_DATE) == F.lit(day))
        # Closed versions stay in the segments of ``base``. One in a single folder is split by this run.
        segmented = "current" in base
        history = history_store.read_record(self.spark, base, current_only=True)
        merged = merge(history, snapshot, self.spec, as_date(day), dedupe=not segmented)
        record = history_store.stage_segmented(merged, self.history_path, self._is_current(), base if segmented else None,
                                               run_date=day, info={"landed_rows": seen})
        return history_store.commit(self.spark, self.history_path, record)

    def apply_sealed(self, drained: bool = False) -> list[str]:
        """Apply every sealed date not yet applied (or with late rows), in date order."""
        counts = self._landed_counts()
        if not counts:
            return []
        landed = self.landed()
        dates = sorted(counts)
        sealed = dates if drained else dates[:-1]
        applied = self._applied()
        redo_from = None
        for day in sealed:
            rec = applied.get(day)
            if rec is None or rec.get("landed_rows") != counts[day]:
                redo_from = day
                break
        if redo_from is None:
            return []
        done = []
        base = self._base(redo_from, applied)
        for day in [d for d in sealed if d >= redo_from]:
            base = self._apply(landed, day, base, counts[day])
            done.append(day)
        return done

    def foreach_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.land(batch, batch_id)
        self.apply_sealed()


def start_snapshot_stream(stream: DataFrame, applier: SnapshotStreamApplier, checkpoint: str,
                          trigger: dict | None = None):
    """Run the snapshot stream through ``applier``; call ``applier.apply_sealed(drained=True)``
    after the stream has stopped to apply the last date."""
    writer = stream.writeStream.foreachBatch(applier.foreach_batch).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def latest_history(spark: SparkSession, history_path: str) -> DataFrame:
    return history_store.read_history(spark, history_path)
