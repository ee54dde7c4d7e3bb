"""Sources and sinks: CSV round trips and scans, Parquet generations, partitions, file
layout and ORC catalog tables."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimhistory.plans import job_queries
from dimhistory.sources import catalog, history_store
from dimhistory.sources.tables import read_table

DAY = dt.date(2018, 6, 30)


def _bag(df):
    return Counter(map(tuple, df.collect()))


def test_history_sink_replaces_earlier_rows(spark, data_dir, scratch_dir):
    history = read_table(spark, data_dir("sf0.001"), "member_history")
    path = scratch_dir + "/h"
    history.limit(2).write.parquet(path)
    history_store.write_history(history, path)
    assert _bag(spark.read.parquet(path)) == _bag(history)


def test_history_file_layout_has_exact_file_count(spark, data_dir):
    rows = job_queries.history_file_layout(spark, data_dir("sf0.01")).collect()
    total = read_table(spark, data_dir("sf0.01"), "member_history").count()
    assert len(rows) == 8 and all(r.file_rows > 0 for r in rows) and sum(r.file_rows for r in rows) == total


def test_partitioned_publish_replaces_every_partition(spark, data_dir):
    folder = data_dir("sf0.01")
    out = job_queries.history_partitioned_write(spark, folder)
    assert dict(out.dtypes)["is_active"] == "boolean"
    merged = job_queries.monthly_run_parquet(spark, folder)
    assert _bag(out.drop("is_active")) == _bag(merged)
    wrong = out.filter(F.col("is_active") != (F.col("exp_dt") == F.lit(dt.date(2099, 12, 31))))
    assert wrong.count() == 0


def test_orc_table_is_snappy_and_overwrites_from_itself(spark, data_dir, scratch_dir):
    history = read_table(spark, data_dir("sf0.001"), "member_history").drop("friends")
    name = "orc_case_table"
    location = scratch_dir + "/table"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    catalog.write_history_table(history, name, scratch_dir + "/staging", location=location)
    catalog.write_history_table(spark.table(name), name, scratch_dir + "/staging", location=location)
    assert _bag(spark.table(name)) == _bag(history)
    files = glob.glob(location + "/*.orc")
    assert files and all(".snappy." in os.path.basename(f) for f in files)
    assert not glob.glob(scratch_dir + "/staging/stage-*")


def test_insert_matches_columns_by_name(spark, scratch_dir):
    name = "orc_order_case"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    df = spark.createDataFrame([(1, "a")], "k int, v string")
    catalog.create_history_table(df, name, location=scratch_dir + "/t")
    catalog.overwrite_history_table(spark.createDataFrame([("b", 2)], "v string, k int"), name, scratch_dir + "/s")
    assert [tuple(r) for r in spark.table(name).collect()] == [(2, "b")]


@pytest.mark.parametrize("sf", ["sf0.01"])
def test_first_runs_load_the_clean_snapshot(spark, data_dir, sf):
    folder = data_dir(sf)
    parquet = job_queries.first_run_parquet_history(spark, folder)
    table = job_queries.first_run_catalog_table(spark, folder)
    assert parquet.count() == table.count() > 0
    assert parquet.groupBy("user_id").count().filter("count > 1").count() == 0
    assert dict(table.dtypes)["average_stars"] == "float" and table.columns[-1] == "proc_dt"
