"""Date handling for run arguments and text dates, as column expressions.

Run dates arrive as ``yyyyMMdd`` text. Parsing is strict: the text must be exactly
eight ASCII digits that form a real calendar day before the open end, so an invalid
day such as ``20180231`` is rejected instead of rolling into March. Day-first text
dates of the base extract get the same treatment.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from dimhistory.spec import OPEN_END

_RUN_ARG = re.compile(r"[0-9]{8}")


def _strict_parse(text: Column, pattern: str, shape: str) -> Column:
    """Date of ``text`` under ``pattern``, or NULL unless it formats back to the same text."""
    parsed = F.try_to_date(text, pattern)
    return F.when(text.rlike(shape) & (F.date_format(parsed, pattern) == text), parsed)


def run_date_col(run_arg: Column, open_end: dt.date = OPEN_END) -> Column:
    """The run date of a ``yyyyMMdd`` argument, NULL when it is not a real day before ``open_end``."""
    parsed = _strict_parse(run_arg, "yyyyMMdd", r"^[0-9]{8}$")
    return F.when(parsed < F.lit(open_end), parsed)


def validity_dates(df, run_arg_col: str = "run_arg", open_end: dt.date = OPEN_END):
    """Add ``valid``, ``run_date``, ``run_text`` (yyyy-MM-dd) and ``day_before`` for a run-argument column."""
    run_date = run_date_col(F.col(run_arg_col), open_end)
    return (
        df.withColumn("run_date", run_date)
        .withColumn("valid", F.col("run_date").isNotNull())
        .withColumn("run_text", F.date_format("run_date", "yyyy-MM-dd"))
        .withColumn("day_before", F.date_sub("run_date", 1))
    )


def day_first_date(text: Column) -> Column:
    """A ``dd-MM-yyyy`` date with surrounding spaces ignored; NULL for anything else."""
    trimmed = F.trim(text)
    return _strict_parse(trimmed, "dd-MM-yyyy", r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$")


def parse_run_arg(run_arg: str, open_end: dt.date = OPEN_END) -> dt.date:
    """Parse one run argument on the driver, strictly; raise ``ValueError`` when invalid."""
    if not isinstance(run_arg, str) or not _RUN_ARG.fullmatch(run_arg):
        raise ValueError(f"run date must be eight digits yyyyMMdd, got {run_arg!r}")
    try:
        day = dt.date(int(run_arg[:4]), int(run_arg[4:6]), int(run_arg[6:]))
    except ValueError as err:
        raise ValueError(f"run date {run_arg!r} is not a calendar day") from err
    if day >= open_end:
        raise ValueError(f"run date {run_arg!r} is not before the open end {open_end}")
    return day


def as_date(value) -> dt.date:
    """A ``datetime.date`` from a date, an ISO ``yyyy-MM-dd`` text or a ``yyyyMMdd`` run argument."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    if isinstance(value, str) and _RUN_ARG.fullmatch(value):
        return parse_run_arg(value)
    return dt.date.fromisoformat(value)


def month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    """Every month end from the month of ``first`` to the month of ``last``."""
    out = []
    y, m = first.year, first.month
    while (y, m) <= (last.year, last.month):
        nxt = dt.date(y + (m == 12), m % 12 + 1, 1)
        out.append(nxt - dt.timedelta(days=1))
        y, m = nxt.year, nxt.month
    return out
