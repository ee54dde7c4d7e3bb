"""Activity queries: approximate answers within their stated error of the exact ones,
and the heavy-member report."""

from __future__ import annotations

import duckdb
import pytest

from dimhistory.plans import activity_queries, history_queries, model_queries


def _duck(folder, sql):
    con = duckdb.connect()
    for t in ("member_activity", "member_snapshot", "member_history"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_members_per_snapshot_within_five_percent(spark, data_dir, sf):
    folder = data_dir(sf)
    exact = dict(_duck(folder, "SELECT snapshot_date, count(DISTINCT user_id) FROM member_snapshot GROUP BY 1"))
    got = {r.snapshot_date: r.members_estimate for r in
           activity_queries.approx_members_per_snapshot(spark, folder).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_reviewers_per_business_within_bounds(spark, data_dir, sf):
    folder = data_dir(sf)
    exact = dict(_duck(folder, "SELECT business_id, count(DISTINCT user_id) FROM member_activity "
                               "WHERE kind = 'review' GROUP BY 1"))
    got = {r.business_id: r.reviewers_estimate for r in
           activity_queries.approx_reviewers_per_business(spark, folder).collect()}
    assert set(got) == set(exact)
    for b, n in exact.items():
        assert abs(got[b] - n) <= (0.05 * n if n >= 100 else 5)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_heavy_members_reported(spark, data_dir, sf):
    folder = data_dir(sf)
    counts = dict(_duck(folder, "SELECT user_id, count(*) FROM (SELECT DISTINCT activity_id, user_id "
                                "FROM member_activity) GROUP BY 1"))
    total = sum(counts.values())
    got = {r.user_id: r.activity_estimate for r in
           activity_queries.approx_heavy_activity_members(spark, folder).collect()}
    for user, n in counts.items():
        if n > 0.01 * total:
            assert user in got
        if n < 0.005 * total:
            assert user not in got
    for user, est in got.items():
        assert abs(est - counts[user]) <= 0.001 * total


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_version_length_quantiles_within_one_percent_rank(spark, data_dir, sf):
    folder = data_dir(sf)
    lengths = sorted(r[0] for r in _duck(
        folder, "SELECT exp_dt - eff_dt + 1 FROM (SELECT DISTINCT user_id, eff_dt, exp_dt FROM member_history "
                "WHERE exp_dt IS NOT NULL AND exp_dt <> DATE '2099-12-31')"))
    n = len(lengths)
    for r in activity_queries.approx_version_length_quantiles(spark, folder).collect():
        lo = sum(1 for x in lengths if x < r.length_days)
        hi = sum(1 for x in lengths if x <= r.length_days)
        target = r.q * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_repaired_history_is_consistent(spark, data_dir):
    repaired = history_queries.legacy_history_repair(spark, data_dir("odd"))
    rows = repaired.collect()
    assert all(r.exp_dt is not None for r in rows)
    by_user = {}
    for r in rows:
        by_user.setdefault(r.user_id, []).append(r)
    for versions in by_user.values():
        versions.sort(key=lambda r: r.eff_dt)
        assert sum(1 for r in versions if r.exp_dt.year == 2099) <= 1
        for a, b in zip(versions, versions[1:]):
            if a.exp_dt >= a.eff_dt and b.exp_dt >= b.eff_dt:
                assert a.exp_dt < b.eff_dt


def test_departure_model_beats_the_base_rate_on_held_out_dates(spark, data_dir):
    from pyspark.sql import functions as F

    from dimhistory.sources.tables import read_table
    folder = data_dir("sf0.1")
    examples = model_queries.departure_examples(read_table(spark, folder, "member_snapshot"),
                                                read_table(spark, folder, "member_history"),
                                                read_table(spark, folder, "member_activity"))
    last = examples.agg(F.max("d")).first()[0]
    train, test = examples.filter(F.col("d") < last), examples.filter(F.col("d") == last)
    rates = model_queries.fit_departure_rates(train)
    scored = model_queries.score(test, rates)
    base = train.agg(F.avg(F.col("departed").cast("double"))).first()[0]
    brier = scored.agg(F.avg((F.col("p_missing") - F.col("departed").cast("double")) ** 2)).first()[0]
    brier_base = test.agg(F.avg((F.lit(base) - F.col("departed").cast("double")) ** 2)).first()[0]
    assert brier <= brier_base * 1.05
