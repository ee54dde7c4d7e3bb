"""Column expressions: strict run-date parsing, text dates, casts and null-safe comparison."""

from dimhistory.functions.casts import cast_columns
from dimhistory.functions.compare import differs, same_values, tracked_struct
from dimhistory.functions.dates import (
    as_date, day_first_date, month_ends, parse_run_arg, run_date_col, validity_dates,
)

__all__ = [
    "as_date", "cast_columns", "day_first_date", "differs", "month_ends", "parse_run_arg",
    "run_date_col", "same_values", "tracked_struct", "validity_dates",
]
