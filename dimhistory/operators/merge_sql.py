"""The merge of :mod:`dimhistory.operators.changes` stated in Spark SQL over named tables.

The statement has the same shape as the DataFrame merge: current history rows joined with
facts about their key and a per-key snapshot summary, labelled, and expanded into zero to
two rows per pair, plus closed rows passed through. Every join has one row per key on one
side, so a hot key can be split over tasks. Table names and dates are
bound as parameters; only column names from the spec are spliced into the text.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from dimhistory.spec import DimensionSpec


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def merge_statement(history_columns, spec: DimensionSpec, stored: dict[str, str] | None = None) -> str:
    """SQL text of the merge for a history with ``history_columns``.

    ``stored`` gives the history's column types. Tracked snapshot values are cast to them
    first, so a value stored with less precision does not look like a change.
    """
    keys = list(spec.keys)
    eff, exp = spec.eff_col, spec.exp_col
    attrs = [c for c in history_columns if c not in (eff, exp)]
    key_list = ", ".join(_q(k) for k in keys)
    on, on_facts, new = (" AND ".join(f"{a}.{_q(k)} = {b}.{_q(k)}" for k in keys) for a, b in ("cp", "cf", "pf"))
    key_out = ", ".join(f"c.{_q(k)}" for k in keys)
    any_null_key = " OR ".join(f"{_q(k)} IS NULL" for k in keys)
    same = " AND ".join(f"h.{_q(t)} <=> s.{_q(t)}" for t in spec.tracked) or "true"

    def struct(source: str, overrides: dict) -> str:
        fields = []
        for col in history_columns:
            value = overrides.get(col, f"{source}.{_q(col)}")
            fields.append(f"'{col}', {value}")
        return "named_struct(" + ", ".join(fields) + ")"

    kept = struct("h", {})
    closed = struct("h", {exp: "date_sub(:run_date, 1)"})
    opened = struct("s", {eff: ":run_date", exp: ":open_end"})
    typed = lambda a: f"CAST({_q(a)} AS {stored[a]}) AS {_q(a)}" if stored and a in spec.tracked else _q(a)
    attr_struct = "struct(" + ", ".join(map(typed, attrs)) + ")"
    return f"""
WITH hist AS (
  SELECT DISTINCT * FROM IDENTIFIER(:history)
), live AS (
  SELECT * FROM hist WHERE {_q(exp)} IS NULL OR {_q(exp)} = :open_end
), facts AS (
  SELECT {key_list}, count(CASE WHEN {_q(exp)} = :open_end THEN 1 END) AS n_active, max({_q(exp)} IS NULL) AS null_end
  FROM live GROUP BY {key_list}
), snap AS (
  SELECT {key_list}, min({attr_struct}) AS s, max({attr_struct}) AS s_hi
  FROM IDENTIFIER(:snapshot) GROUP BY {key_list}
), pairs AS (
  SELECT {key_out}, struct(c.*) AS h, f.n_active, f.null_end, p.s, p.s_hi
  FROM live c LEFT JOIN facts f ON {on_facts} LEFT JOIN snap p ON {on}
  UNION ALL
  SELECT {key_list}, NULL, NULL, NULL, s, s_hi FROM snap p LEFT ANTI JOIN facts f ON {new}
), labelled AS (
  SELECT *, CASE
      WHEN {any_null_key} OR (s IS NOT NULL AND NOT (s <=> s_hi))
           OR coalesce(n_active, 0) >= 2 OR coalesce(null_end, false) THEN 'held'
      WHEN h IS NULL THEN 'new'
      WHEN s IS NULL THEN 'deleted'
      WHEN {same} THEN 'unchanged'
      ELSE 'changed' END AS label
  FROM pairs
)
SELECT * FROM hist WHERE {_q(exp)} IS NOT NULL AND {_q(exp)} <> :open_end
UNION ALL
SELECT inline(filter(array(
    CASE WHEN label IN ('held', 'unchanged') AND h IS NOT NULL THEN {kept}
         WHEN label IN ('changed', 'deleted') THEN {closed} END,
    CASE WHEN label IN ('new', 'changed') THEN {opened} END
  ), x -> x IS NOT NULL))
FROM labelled
"""


def merge_tables(spark: SparkSession, history_name: str, snapshot_name: str, spec: DimensionSpec,
                 run_date: dt.date) -> DataFrame:
    """Merge the snapshot table or view into the history table or view, in SQL."""
    history = spark.table(history_name)
    text = merge_statement(history.columns, spec, dict(history.dtypes))
    return spark.sql(text, args={
        "history": history_name, "snapshot": snapshot_name,
        "run_date": run_date, "open_end": spec.open_end,
    })
