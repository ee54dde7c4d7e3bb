"""Jobs that rewrite a published history: corrections, erasure and compaction.

Each stages its result beside the history and commits it last, so readers have one whole
history at any time and a stop leaves the one before.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.functions.dates import as_date
from dimhistory.operators import changes
from dimhistory.operators.lists import without_ids
from dimhistory.operators.versions import is_active
from dimhistory.plans.jobs import RunRejected, dated_rows
from dimhistory.sources import history_store, workspace
from dimhistory.spec import LOADED_AT, MEMBER_SPEC, SNAPSHOT_DATE, DimensionSpec

#: Size of the files that a compaction aims at.
FILE_BYTES = 256 << 20


def _is_current(spec: DimensionSpec):
    return F.col(spec.exp_col).isNull() | is_active(spec)


# -- late rows ----------------------------------------------------------------------------

def late_rows(snapshots: DataFrame, date_col: str = SNAPSHOT_DATE, loaded_at: str = LOADED_AT) -> tuple[DataFrame, DataFrame]:
    """Snapshot rows in time and late ones: those loaded after a later date had started loading."""
    first_loads = snapshots.groupBy(date_col).agg(F.min(loaded_at).alias("first"))
    # One row per snapshot date on either side.
    later = first_loads.select(F.col(date_col).alias("later"), "first")
    limits = first_loads.select(date_col).join(later, F.col("later") > F.col(date_col)).groupBy(date_col).agg(
        F.min("first").alias("_limit"))
    rows = snapshots.join(F.broadcast(limits), date_col, "left").select(*snapshots.columns, "_limit")
    late = F.coalesce(F.col(loaded_at) > F.col("_limit"), F.lit(False))
    return rows.filter(~late).drop("_limit"), rows.filter(late).drop("_limit")


def rewind(history: DataFrame, spec: DimensionSpec, runs: list[dt.date]) -> DataFrame:
    """The history as it was before ``runs``: versions they opened are gone, those they closed are active."""
    ends = [day - dt.timedelta(days=1) for day in runs]
    reopened = F.when(F.col(spec.exp_col).isin(ends), F.lit(spec.open_end)).otherwise(F.col(spec.exp_col))
    return history.filter(~F.col(spec.eff_col).isin(runs) | F.col(spec.eff_col).isNull()).withColumn(spec.exp_col, reopened)


@dataclass
class Restatement:
    """The history rows that a correction removed and added; ``committed`` is False if there were none."""

    committed: bool
    removed: DataFrame
    added: DataFrame


def restate(spark: SparkSession, snapshots: DataFrame, history_path: str, keys: DataFrame | None, since, *,
            spec: DimensionSpec = MEMBER_SPEC, date_col: str = SNAPSHOT_DATE, info: dict | None = None) -> Restatement:
    """Correct the published history of some keys after their snapshot rows changed from ``since`` on.

    ``snapshots`` holds all snapshot rows as they are now, and ``keys`` the keys whose rows
    changed (None: any may have). Keys do not influence each other, so only these are taken back to the state before
    ``since`` and merged again, date by date. Closed segments of runs before ``since`` cannot
    change and are neither read nor written. A NULL key has no versions and is left out.
    ``info`` is kept in the commit record.
    """
    since, names = as_date(since), list(spec.keys)
    records = history_store.committed_runs(spark, history_path)
    if not records:
        raise RunRejected(f"{history_path} holds no history")
    last = records[-1]
    runs = sorted({as_date(r["run_date"]) for r in records if r.get("run_date") and as_date(r["run_date"]) >= since})
    if since not in runs:
        raise RunRejected(f"the snapshot of {since} was never applied to {history_path}")
    before = [r for r in records if r.get("run_date") and as_date(r["run_date"]) < since]
    fixed = [s for s in (before[-1].get("closed_segments", []) if before else []) if s in last.get("closed_segments", [])]
    open_paths = [p for p in history_store.record_paths(last) if p not in fixed]
    schema = history_store.read_record(spark, last).schema
    history = spark.read.schema(schema).parquet(*open_paths)

    folder = workspace.new_dir(spark, "restatement")
    if keys is None:
        keys = history.select(*names).union(snapshots.select(*names))
    keys.select(*names).dropna().distinct().write.parquet(f"{folder}/keys")
    keys = spark.read.parquet(f"{folder}/keys")
    old = history.join(keys, names, "left_semi").select(*schema.names).distinct()
    state = rewind(old, spec, runs).distinct()
    mine = snapshots.join(keys, names, "left_semi")
    for day in runs:
        # Each date is written, so that the plan does not grow with their number.
        changes.merge(state, dated_rows(mine, day, date_col), spec, day, dedupe=False).write.parquet(f"{folder}/{day}")
        state = spark.read.schema(schema).parquet(f"{folder}/{day}")
    old.exceptAll(state).write.parquet(f"{folder}/removed")
    state.exceptAll(old).write.parquet(f"{folder}/added")
    removed, added = spark.read.parquet(f"{folder}/removed"), spark.read.parquet(f"{folder}/added")
    if not removed.head(1) and not added.head(1):
        return Restatement(False, removed, added)
    others = history.join(keys, names, "left_anti").select(*schema.names)
    info = (info or {}) | {k: last[k] for k in ("max_eff", "distinct") if k in last} | {"restated_from": str(since)}
    record = history_store.stage_segmented(others.unionByName(state), history_path, _is_current(spec),
                                           {"closed_segments": fixed}, run_date=last["run_date"], info=info)
    history_store.commit(spark, history_path, record)
    return Restatement(True, removed, added)


# -- erasure ------------------------------------------------------------------------------

@dataclass
class Erasure:
    """What an erasure removed, without saying whom. ``remaining_folders`` hold earlier copies that
    another process wrote; the owner of the storage has to remove them."""

    members: int
    rows: int
    remaining_folders: list[str] = field(default_factory=list)


def erase_departed(spark: SparkSession, history_path: str, before, *, spec: DimensionSpec = MEMBER_SPEC,
                   list_col: str | None = "friends") -> Erasure:
    """Erase keys whose last version ended before a date, and their ids in the lists of ``list_col``.

    A version with an unknown end keeps its key, and rows with a NULL key stay. The spec has one
    key column. The reduced history is committed first, with the numbers of erased members and
    rows; then the earlier copies are removed. Erasing again changes nothing.
    """
    (key,) = spec.keys
    last = history_store.latest_commit(spark, history_path)
    history = history_store.read_history(spark, history_path)
    ends = history.filter(F.col(key).isNotNull()).groupBy(key).agg(
        F.max(spec.exp_col).alias("end"), F.count("*").alias("rows"), F.count(spec.exp_col).alias("known"))
    folder = workspace.new_dir(spark, "erasure")
    ends.filter((F.col("known") == F.col("rows")) & (F.col("end") < F.lit(as_date(before)))).select(
        key, "rows").write.parquet(f"{folder}/erased")
    erased = spark.read.parquet(f"{folder}/erased")
    members, rows = erased.agg(F.count("*"), F.coalesce(F.sum("rows"), F.lit(0))).first()
    if members:
        kept = history.join(erased.select(key), key, "left_anti").select(*history.columns)
        if list_col:
            kept = without_ids(kept, list_col, erased.select(key))
        info = {k: last[k] for k in ("max_eff", "distinct") if last and k in last}
        record = history_store.stage_segmented(kept, history_path, _is_current(spec), None,
                                               run_date=last and last.get("run_date"),
                                               info=info | {"erased_members": members, "erased_rows": rows})
        history_store.commit(spark, history_path, record)
    # The list of erased ids is a copy of them too; this run made its folder.
    workspace.remove_dir(spark, folder)
    left = history_store.remove_superseded(spark, history_path) if last or members else []
    return Erasure(members, rows, left)


# -- compaction ---------------------------------------------------------------------------

def compact_closed(spark: SparkSession, history_path: str, file_bytes: int = FILE_BYTES) -> bool:
    """Rewrite the small closed segments of a history into fewer files; True if that was possible.

    No row changes, and the files of current rows stay. The old segments stay too, for readers
    that are still using them; :func:`dimhistory.sources.history_store.remove_superseded` clears them.
    """
    record = history_store.stage_compacted(spark, history_path, file_bytes)
    if record:
        history_store.commit(spark, history_path, record)
    return record is not None
