"""Conversions between the member snapshot, the Parquet history layout and the
catalog-table layout (no ``friends``, rating as float, snapshot date last as ``proc_dt``)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dimhistory.operators.snapshots import conform
from dimhistory.spec import MEMBER_COLUMNS, MEMBER_TABLE_COLUMNS, MEMBER_TABLE_TYPES, SNAPSHOT_DATE

TABLE_ATTRIBUTES = tuple(c for c in MEMBER_COLUMNS if c != "friends")


def snapshot_to_table_layout(snapshot: DataFrame) -> DataFrame:
    """Snapshot rows as table attributes plus ``proc_dt`` (the snapshot date as a date)."""
    columns = TABLE_ATTRIBUTES + ("proc_dt",)
    return conform(snapshot, columns, types=MEMBER_TABLE_TYPES, renames={"proc_dt": SNAPSHOT_DATE})


def history_to_table_layout(history: DataFrame) -> DataFrame:
    """Parquet-layout history in the catalog-table layout, columns in table order."""
    return conform(history, MEMBER_TABLE_COLUMNS, types=MEMBER_TABLE_TYPES, renames={"proc_dt": SNAPSHOT_DATE})
