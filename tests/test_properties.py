"""Properties on random snapshot series: the one-pass replay equals a load followed by
merges, the SQL merge equals the DataFrame merge, and the history stays well formed."""

from __future__ import annotations

import datetime as dt
import uuid
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from dimhistory.operators.changes import merge
from dimhistory.operators.merge_sql import merge_tables
from dimhistory.operators.replay import replay
from dimhistory.operators.versions import open_versions
from dimhistory.spec import OPEN_END, DimensionSpec

SPEC = DimensionSpec(keys=("k",), tracked=("v", "w"))
SCHEMA = "k int, v int, w string, note string"
DATES = [dt.date(2020, 1, 31), dt.date(2020, 2, 29), dt.date(2020, 3, 31), dt.date(2020, 4, 30)]

rows = st.dictionaries(
    st.integers(0, 6),
    st.tuples(st.one_of(st.none(), st.integers(0, 2)), st.sampled_from([None, "a", "b"]), st.sampled_from(["x", "y"])),
    max_size=6,
)
series = st.lists(rows, min_size=1, max_size=4)


def _snap(spark, snap):
    return spark.createDataFrame([(k, *vals) for k, vals in snap.items()], SCHEMA)


def _by_merges(spark, snaps):
    history, states = None, []
    for day, snap in zip(DATES, snaps):
        df = _snap(spark, snap)
        history = open_versions(df, SPEC, day) if history is None else merge(history, df, SPEC, day)
        history = spark.createDataFrame(history.collect(), history.schema)
        states.append(history)
    return states


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(series)
def test_replay_equals_load_then_merges(spark, snaps):
    states = _by_merges(spark, snaps)
    stacked = spark.createDataFrame(
        [(day, k, *vals) for day, snap in zip(DATES, snaps) for k, vals in snap.items()],
        "day date, " + SCHEMA,
    )
    one_pass = replay(stacked, SPEC, "day", DATES[:len(snaps)], columns=["k", "v", "w", "note"])
    assert Counter(map(tuple, one_pass.collect())) == Counter(map(tuple, states[-1].collect()))


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(series)
def test_history_is_well_formed(spark, snaps):
    states = _by_merges(spark, snaps)
    previous_closed = set()
    for day, snap, history in zip(DATES, snaps, states):
        rows_ = [tuple(r) for r in history.collect()]
        active = Counter(r[0] for r in rows_ if r[5] == OPEN_END)
        assert all(n == 1 for n in active.values())
        assert all(r[4] <= r[5] for r in rows_)
        by_key = {}
        for r in rows_:
            by_key.setdefault(r[0], []).append((r[4], r[5]))
        for spans in by_key.values():
            spans.sort()
            assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))
        closed = {r for r in rows_ if r[5] != OPEN_END}
        assert previous_closed <= closed
        previous_closed = closed
        valid = {r[0]: (r[1], r[2]) for r in rows_ if r[4] <= day <= r[5]}
        assert valid == {k: (v[0], v[1]) for k, v in snap.items()}


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows, rows)
def test_sql_merge_equals_dataframe_merge(spark, first, second):
    history = open_versions(_snap(spark, first), SPEC, DATES[0])
    snapshot = _snap(spark, second)
    tag = uuid.uuid4().hex[:8]
    history.createOrReplaceTempView(f"h_{tag}")
    snapshot.createOrReplaceTempView(f"s_{tag}")
    by_sql = merge_tables(spark, f"h_{tag}", f"s_{tag}", SPEC, DATES[1])
    by_df = merge(history, snapshot, SPEC, DATES[1])
    assert Counter(map(tuple, by_sql.collect())) == Counter(map(tuple, by_df.collect()))
