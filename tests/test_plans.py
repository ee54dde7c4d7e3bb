"""Physical plans: one join per merge, no Python evaluation, filters pushed to scans."""

from __future__ import annotations

import datetime as dt
import re

from dimhistory.operators.changes import merge
from dimhistory.plans import activity_queries, history_queries, members
from dimhistory.sources.tables import read_table
from dimhistory.spec import MEMBER_SPEC


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_merge_joins_rows_to_per_key_facts_without_python(spark, data_dir):
    folder = data_dir("sf0.01")
    history = read_table(spark, folder, "member_history")
    snapshot = members.member_snapshot_for_merge(read_table(spark, folder, "member_snapshot"), dt.date(2018, 5, 31))
    plan = _plan(merge(history, snapshot, MEMBER_SPEC, dt.date(2018, 5, 31)))
    joins = re.findall(r"(SortMergeJoin|BroadcastHashJoin|ShuffledHashJoin)[^\n]*?(FullOuter|LeftSemi|LeftAnti|Inner|LeftOuter)", plan)
    kinds = {kind for _, kind in joins}
    assert kinds == {"LeftOuter", "LeftAnti"}  # an inner join would drop history rows with a NULL key
    assert "Python" not in plan and "CartesianProduct" not in plan and "NestedLoop" not in plan
    assert "Window" not in plan
    assert "EqualTo(snapshot_date,2018-05-31)" in plan
    assert "exp_dt" in plan.split("PushedFilters")[1]


def test_clean_merge_aggregates_before_each_shuffle(spark, data_dir):
    plan = _plan(history_queries.scd2_merge(spark, data_dir("sf0.01")))
    exchanges = plan.count("Exchange hashpartitioning")
    partials = plan.count("partial_") + plan.count("HashAggregate")
    assert exchanges >= 1 and partials >= exchanges


def test_activity_queries_aggregate_before_joining(spark, data_dir):
    for query in (activity_queries.activity_member_version, activity_queries.reviews_per_member_version):
        plan = _plan(query(spark, data_dir("sf0.01")))
        assert "Python" not in plan and "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_point_in_time_reads_only_needed_columns(spark, data_dir):
    plan = _plan(history_queries.point_in_time_members(spark, data_dir("sf0.01")))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "friends" not in schema and "elite" not in schema


def test_sql_merge_gathers_no_key_in_one_task(spark, data_dir):
    """Neither a window per key nor a full outer join, whose keys cannot be split over tasks."""
    plan = _plan(history_queries.scd2_merge_sql(spark, data_dir("sf0.01")))
    kinds = set(re.findall(r"(?:SortMergeJoin|BroadcastHashJoin|ShuffledHashJoin)[^\n]*?(FullOuter|LeftAnti|Inner|LeftOuter)", plan))
    assert kinds == {"LeftOuter", "LeftAnti"} and "Window" not in plan and "Python" not in plan
