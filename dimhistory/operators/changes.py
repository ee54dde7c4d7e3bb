"""Compare the active history with a snapshot, and merge the snapshot into the history.

Current history rows meet a per-key summary of the snapshot, and every key gets a label:

========== ============================ =============================================
label      condition                    rows the merge writes
========== ============================ =============================================
new        snapshot row, no active row  the snapshot row, opened on the run date
unchanged  tracked values equal         the active row as it was
changed    a tracked value differs      the active row closed the day before, and the
                                        snapshot row opened on the run date
deleted    active row, no snapshot row  the active row closed the day before
held       NULL key, two distinct       every history row of the key unchanged;
           snapshot rows, two active    nothing opens
           rows, or an unknown end
========== ============================ =============================================

Closed versions pass through without joining anything. Tracked values compare
NULL-safely, so a value that turns NULL opens a version instead of dropping a row.

Both sides are summarised per key first: the snapshot by ``min``/``max`` of the
whole row, the current history (active rows and rows with an unknown end) by counts.
Both are partially aggregated before the shuffle, and the current rows are then joined with
both, so no join pairs many rows with many. A held key gets all its rows back unchanged, and
adaptive execution can split a key that holds a large share of them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimhistory.functions.compare import same_values
from dimhistory.functions.sqltext import q, same_text, struct_text
from dimhistory.operators.snapshots import key_summary
from dimhistory.operators.versions import is_active, is_closed
from dimhistory.spec import DimensionSpec

LABELS = ("new", "changed", "unchanged", "deleted", "held")


def attribute_columns(history: DataFrame, spec: DimensionSpec) -> list[str]:
    return [c for c in history.columns if c not in (spec.eff_col, spec.exp_col)]


def _check_layout(history: DataFrame, snapshot: DataFrame, spec: DimensionSpec) -> list[str]:
    attrs = attribute_columns(history, spec)
    missing = [c for c in attrs if c not in snapshot.columns]
    if missing:
        raise ValueError(f"snapshot lacks history columns {missing}; conform it first")
    for c in list(spec.keys) + list(spec.tracked):
        if c not in attrs:
            raise ValueError(f"column {c!r} of the spec is not in the history")
    return attrs


def _paired(history: DataFrame, snapshot: DataFrame, spec: DimensionSpec, dedupe: bool):
    """Current history rows paired with the per-key snapshot summary, labelled.

    Returns ``(pairs, history)``. ``pairs`` has one row per current history row (active
    or with an unknown end) and one row per snapshot key without any: the keys, ``h``
    (the current row or NULL), ``n_active``, ``null_end``, structs ``s`` and ``s_hi``
    (the snapshot summary or NULL) and ``label``.

    Key facts (active rows, unknown ends) come from a hash aggregation and the snapshot
    from a per-key summary, both partially aggregated before their shuffle. Current rows
    meet their key's facts and summary by left joins, so a row with a NULL key, which equals
    no other, stays and is held; snapshot keys without current rows come from an anti join.
    Every join has one row per key on one side, so none pairs many rows with many, and
    adaptive execution can split a hot key.
    """
    keys = list(spec.keys)
    attrs = _check_layout(history, snapshot, spec)
    hist = history.distinct() if dedupe else history
    exp, open_end = q(spec.exp_col), f"DATE'{spec.open_end.isoformat()}'"
    live = hist.filter(F.col(spec.exp_col).isNull() | is_active(spec))
    current = live.selectExpr(
        *[q(k) for k in keys], "struct(" + ", ".join(q(c) for c in history.columns) + ") AS h",
    )
    facts = live.groupBy(*keys).agg(
        F.expr(f"count(CASE WHEN {exp} = {open_end} THEN 1 END)").alias("n_active"),
        F.expr(f"max({exp} IS NULL)").alias("null_end"),
    )
    stored, given = dict(history.dtypes), dict(snapshot.dtypes)
    typed = snapshot.selectExpr(*[
        q(c) if given[c] == stored[c] or c not in spec.tracked else f"CAST({q(c)} AS {stored[c]}) AS {q(c)}"
        for c in attrs
    ])
    summary = key_summary(typed, keys, attrs).selectExpr(*[q(k) for k in keys], "lo AS s", "hi AS s_hi")
    with_rows = current.join(facts, keys, "left").join(summary, keys, "left")
    without_rows = summary.join(facts, keys, "left_anti").selectExpr(
        *[q(k) for k in keys], "CAST(NULL AS BIGINT) AS n_active", "CAST(NULL AS BOOLEAN) AS null_end", "s", "s_hi",
    ).withColumn("h", F.lit(None).cast(current.schema["h"].dataType))
    pairs = with_rows.unionByName(without_rows)
    any_null_key = " OR ".join(f"{q(k)} IS NULL" for k in keys)
    label = F.expr(f"""CASE
        WHEN {any_null_key} OR (s IS NOT NULL AND NOT (s <=> s_hi))
             OR coalesce(n_active, 0) >= 2 OR coalesce(null_end, false) THEN 'held'
        WHEN h IS NULL THEN 'new'
        WHEN s IS NULL THEN 'deleted'
        WHEN {same_text('h', 's', spec.tracked)} THEN 'unchanged'
        ELSE 'changed' END""")
    return pairs.withColumn("label", label), hist


def diff(history: DataFrame, snapshot: DataFrame, spec: DimensionSpec, dedupe: bool = True) -> DataFrame:
    """Label each key of the active history or the snapshot: new, changed, unchanged, deleted or held.

    One row per key found in the snapshot or among active rows; a NULL key of the
    snapshot gives one ``held`` row with NULL key.
    """
    pairs, _ = _paired(history, snapshot, spec, dedupe)
    in_scope = F.col("s").isNotNull() | (F.coalesce(F.col("n_active"), F.lit(0)) > 0)
    return pairs.filter(in_scope).select(*spec.keys, "label").distinct()


def labelled_history_rows(history, snapshot, spec, labels, dedupe: bool = True) -> DataFrame:
    """Active history rows whose key has one of ``labels``, with a ``label`` column."""
    pairs, _ = _paired(history, snapshot, spec, dedupe)
    return pairs.filter(
        F.col("label").isin(list(labels)) & F.col("h").isNotNull() & (F.col(f"h.{spec.exp_col}") == F.lit(spec.open_end))
    ).select("h.*", "label")


def labelled_snapshot_rows(history, snapshot, spec, labels, dedupe: bool = True) -> DataFrame:
    """Snapshot rows (one per key) whose key has one of ``labels``, with a ``label`` column."""
    pairs, _ = _paired(history, snapshot, spec, dedupe)
    return pairs.filter(F.col("label").isin(list(labels)) & F.col("s").isNotNull()).select("s.*", "label").distinct()


def unchanged(history, snapshot, spec, dedupe: bool = True) -> DataFrame:
    """Active rows whose tracked values equal the snapshot's; the history side."""
    return labelled_history_rows(history, snapshot, spec, ["unchanged"], dedupe)


def new_or_changed(history, snapshot, spec, dedupe: bool = True) -> DataFrame:
    """Snapshot rows with no active version or a different one; the snapshot side."""
    return labelled_snapshot_rows(history, snapshot, spec, ["new", "changed"], dedupe)


def changed_or_deleted(history, snapshot, spec, dedupe: bool = True) -> DataFrame:
    """Active rows missing from the snapshot or different in it; the history side."""
    return labelled_history_rows(history, snapshot, spec, ["changed", "deleted"], dedupe)


def differs_columns(spec: DimensionSpec, left: str = "h", right: str = "s") -> Column:
    """Never-NULL test that some tracked column differs between two structs."""
    return ~same_values(left, right, spec.tracked)


def pair(history: DataFrame, snapshot: DataFrame, spec: DimensionSpec, dedupe: bool = True) -> DataFrame:
    """The labelled pairs of current history rows and snapshot summaries that a merge expands.

    Exposed so a job can compute them once and derive the merge, its counts and its
    quarantine from the same rows.
    """
    return _paired(history, snapshot, spec, dedupe)[0]


def expand(pairs: DataFrame, columns, spec: DimensionSpec, run_date: dt.date, types: dict | None = None) -> DataFrame:
    """The history rows of labelled pairs: kept (unchanged or held), closed the day
    before ``run_date``, or opened.

    ``types`` (column -> stored type) casts opened snapshot values to the history's types.
    """
    day = f"DATE'{run_date.isoformat()}'"
    closed_h = struct_text(columns, "h", {spec.exp_col: f"date_sub({day}, 1)"})
    given = {f.name: f.dataType.simpleString() for f in pairs.schema["s"].dataType.fields}
    opened = {spec.eff_col: day, spec.exp_col: f"DATE'{spec.open_end.isoformat()}'"}
    for c, t in (types or {}).items():
        if c in given and given[c] != t:
            opened[c] = f"CAST(`s`.{q(c)} AS {t})"
    opened_s = struct_text(columns, "s", opened)
    kept_h = struct_text(columns, "h")
    rows = F.expr(f"""inline(filter(array(
        CASE WHEN label IN ('held', 'unchanged') AND h IS NOT NULL THEN {kept_h}
             WHEN label IN ('changed', 'deleted') THEN {closed_h} END,
        CASE WHEN label IN ('new', 'changed') THEN {opened_s} END), x -> x IS NOT NULL))""")
    return pairs.select(rows)


def merge(history: DataFrame, snapshot: DataFrame, spec: DimensionSpec, run_date: dt.date,
          dedupe: bool = True, include_closed: bool = True) -> DataFrame:
    """Apply one full snapshot, valid from ``run_date``, to a history.

    ``snapshot`` must carry the history's attribute columns (extra columns are
    ignored; missing ones raise). Identical history rows are written once when
    ``dedupe`` is set. Without ``include_closed`` only the rows derived from current
    versions are returned (kept, closed by this run, opened), for layouts that keep
    closed versions elsewhere. The result is lazy; nothing runs until it is written.
    """
    pairs, hist = _paired(history, snapshot, spec, dedupe)
    current = expand(pairs, history.columns, spec, run_date, types=dict(history.dtypes))
    return hist.filter(is_closed(spec)).unionByName(current) if include_closed else current


def label_counts(pairs: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Keys per label of labelled pairs, as one row with a column per label."""
    keys = pairs.select(*spec.keys, "label").distinct()
    return keys.agg(*[F.count(F.when(F.col("label") == lab, 1)).alias(f"{lab}_keys") for lab in LABELS])


def merge_counts(history: DataFrame, snapshot: DataFrame, spec: DimensionSpec, dedupe: bool = True) -> DataFrame:
    """Number of keys per label for one merge, as one row with a column per label."""
    labelled = diff(history, snapshot, spec, dedupe)
    return labelled.agg(*[
        F.count(F.when(F.col("label") == lab, 1)).alias(f"{lab}_keys") for lab in LABELS
    ])
