"""Reference SQL for the member queries, as DuckDB text over views named after the tables.

Each ``sql/<query>.sql`` file states independently (joins and window functions in
plain SQL, no shared code) what the query of the same name returns. Tests run both
and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL text."""
    folder = resources.files("dimhistory.plans").joinpath("sql")
    out = {}
    for item in sorted(folder.iterdir(), key=lambda p: p.name):
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text()
    return out
