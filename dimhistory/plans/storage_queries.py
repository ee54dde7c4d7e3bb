"""The sources and sinks as queries over a dataset folder: each stores a table as CSV, as
Parquet or in the catalog, in the session's workspace, and returns what a reader gets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimhistory.plans import jobs
from dimhistory.plans.layouts import history_to_table_layout
from dimhistory.plans.members import snapshot_rows
from dimhistory.plans.table_jobs import monthly_run_table, run_bucketed_table
from dimhistory.sources import catalog, history_store, workspace
from dimhistory.sources import csv as csv_io
from dimhistory.sources.tables import read_table
from dimhistory.sources.workspace import new_dir
from dimhistory.spec import MEMBER_COLUMNS

FIRST = dt.date(2018, 5, 31)

BASE_SCHEMA = T.StructType(
    [T.StructField(c, t, True) for c, t in [
        ("user_id", T.StringType()), ("name", T.StringType()), ("review_count", T.IntegerType()),
        ("yelping_since", T.DateType()), ("friends", T.StringType()), ("useful", T.IntegerType()),
        ("funny", T.IntegerType()), ("cool", T.IntegerType()), ("fans", T.IntegerType()),
        ("elite", T.StringType()), ("average_stars", T.DoubleType()),
    ]] + [T.StructField(c, T.IntegerType(), True) for c in MEMBER_COLUMNS[11:]]
)


def csv_scan_inferred(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot rows of 2018-05-31 written as a plain header CSV, read back with inferred types."""
    template = new_dir(spark, "csv-inferred") + "/member_snapshot_{run_date}"
    rows = snapshot_rows(read_table(spark, tables_dir, "member_snapshot"), FIRST)
    rows.write.options(header="true", quote='"', escape='"', ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false",
                       timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS").csv(csv_io.snapshot_path(template, FIRST))
    return csv_io.read_snapshot(spark, template, "20180531")


def csv_scan_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The base extract written as header CSV, read with the declared day-first schema."""
    path = new_dir(spark, "csv-typed")
    read_table(spark, tables_dir, "member_base").write.options(
        header="true", quote='"', escape='"', ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false").csv(path)
    return csv_io.read_csv(spark, path, BASE_SCHEMA, date_format="dd-MM-yyyy")


def parquet_history_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History published as a committed generation, with a newer uncommitted one beside it."""
    path = new_dir(spark, "history-scan")
    history = read_table(spark, tables_dir, "member_history")
    history_store.publish(history, path, run_date=dt.date(2018, 4, 30))
    history.limit(5).write.parquet(f"{path}/{history_store.GENERATIONS}/g999999-uncommitted")
    return history_store.read_history(spark, path)


def parquet_history_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History written over a folder that already holds other rows, read back."""
    path = new_dir(spark, "history-sink")
    history = read_table(spark, tables_dir, "member_history")
    history.filter(F.col("exp_dt").isNull()).union(history.limit(7)).write.parquet(path)
    history_store.write_history(history, path)
    return spark.read.parquet(path)


def table_history_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History converted to the table layout, saved as a catalog table and read back."""
    ensure = new_dir(spark, "table-scan")
    name = workspace.table_name("history_scan")
    history = history_to_table_layout(read_table(spark, tables_dir, "member_history"))
    catalog.create_history_table(history, name, location=ensure)
    return catalog.read_history_table(spark, name)


def orc_table_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create an ORC table from the history in table layout, then overwrite it from itself."""
    location = new_dir(spark, "orc-sink")
    name = workspace.table_name("orc_sink")
    history = history_to_table_layout(read_table(spark, tables_dir, "member_history"))
    catalog.write_history_table(history, name, new_dir(spark, "orc-staging"), location=location)
    catalog.write_history_table(spark.table(name), name, new_dir(spark, "orc-staging"), location=location)
    return catalog.read_history_table(spark, name)


def staged_history_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history path holds the stored history; the merge of 2018-05-31 is published over it."""
    path = new_dir(spark, "staged")
    history_store.write_history(read_table(spark, tables_dir, "member_history"), path)
    jobs.monthly_run(spark, read_table(spark, tables_dir, "member_snapshot"), path, "20180531")
    return history_store.read_history(spark, path)


def monthly_run_catalog_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored history as a catalog table, with the snapshot of 2018-05-31 applied in place."""
    location = new_dir(spark, "table-run")
    name = workspace.table_name("monthly_run")
    history = history_to_table_layout(read_table(spark, tables_dir, "member_history"))
    catalog.create_history_table(history, name, location=location)
    return monthly_run_table(spark, read_table(spark, tables_dir, "member_snapshot"), name, "20180531",
                             new_dir(spark, "table-run-staging"))


def bucketed_history_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored history in a table bucketed by member, after a run for every snapshot date."""
    name = workspace.table_name("bucketed")
    history = history_to_table_layout(read_table(spark, tables_dir, "member_history"))
    run_bucketed_table(spark, read_table(spark, tables_dir, "member_snapshot"), name, history)
    return spark.table(name)
