"""Casts between the snapshot layout and the stored layouts of a history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimhistory.functions.dates import day_first_date


def cast_columns(df: DataFrame, types: dict, day_first: tuple = ()) -> DataFrame:
    """Cast the named columns to Spark SQL types, keeping column order.

    Columns listed in ``day_first`` hold ``dd-MM-yyyy`` text and become dates, NULL
    when the text is not a real day; the others use ``try_cast`` so a bad value
    becomes NULL instead of failing the job.
    """
    out = []
    for name in df.columns:
        if name in day_first:
            out.append(day_first_date(F.col(name)).alias(name))
        elif name in types:
            out.append(F.col(name).try_cast(types[name]).alias(name))
        else:
            out.append(F.col(name))
    return df.select(*out)
