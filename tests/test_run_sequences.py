"""Runs from dated CSV files and on a catalog table, stopped at every step."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from dimhistory.plans import job_queries
from dimhistory.sources import catalog, workspace
from dimhistory.spec import MEMBER_COLUMNS
from tests.test_jobs import SNAP_DATE, _rows, brute_apply


@pytest.mark.parametrize("sf", ["odd"])
def test_csv_files_give_the_history_of_their_snapshots(spark, data_dir, sf):
    rows = _rows(data_dir(sf), f"SELECT DISTINCT {', '.join(MEMBER_COLUMNS)}, CAST(snapshot_date AS DATE) FROM member_snapshot")
    per_date, history = defaultdict(set), set()
    for row in rows:
        per_date[row[SNAP_DATE]].add(row)
    for day in sorted(per_date):
        history, _ = brute_apply(history, per_date[day], day)
    assert Counter(map(tuple, job_queries.csv_run_sequence(spark, data_dir(sf)).collect())) == Counter(history)


class Stopped(Exception):
    pass
