"""Lists of ids held as text, such as a member's friends: ``"id, id, id"`` or ``None``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EMPTY_LIST = "None"


def ids_of(text: Column) -> Column:
    """The ids of a list in order, without the spaces around them; none for NULL, empty text and ``None``."""
    ids = F.filter(F.transform(F.split(text, ","), lambda x: F.trim(x)), lambda x: x != "")
    return F.when(text.isNull() | (F.trim(text) == EMPTY_LIST), F.array().cast("array<string>")).otherwise(ids)


def without_ids(df: DataFrame, list_col: str, ids: DataFrame) -> DataFrame:
    """Remove the ids in the one column of ``ids`` from the lists in ``list_col``; all rows stay.

    A list that names one of them becomes its other ids in their old order, or ``None``; other
    texts stay as they are. Both sides may be of any size: ids are joined one by one, each with a
    hash of its list only. Lists with the same hash share the ids to remove, which is harmless,
    since each of these has to go from any list.
    """
    (id_col,) = ids.columns
    gone = ids.select(F.col(id_col).alias("_id")).distinct()
    named = ids_of(F.col(list_col))
    lists = df.select(F.xxhash64(list_col).alias("_list"), F.array_distinct(named).alias("_ids"))
    found = lists.select("_list", F.explode("_ids").alias("_id")).join(gone, "_id").groupBy("_list").agg(F.collect_set("_id").alias("_gone"))
    # Rows without ids need no partner; their own numbers keep them from meeting in one task.
    own = F.when(F.size(named) > 0, F.xxhash64(list_col)).otherwise(F.monotonically_increasing_id())
    left = F.array_join(F.filter(named, lambda x: ~F.array_contains("_gone", x)), ", ")
    new = F.when(F.arrays_overlap(named, "_gone"), F.when(left == "", EMPTY_LIST).otherwise(left)).otherwise(F.col(list_col))
    return df.withColumn("_list", own).join(found, "_list", "left").withColumn(list_col, new).select(*df.columns)
