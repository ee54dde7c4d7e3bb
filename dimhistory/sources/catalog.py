"""History kept in a catalog table stored as ORC with Snappy compression.

A table cannot be overwritten by a query that reads it. The new rows are therefore
staged to Parquet first, the table is overwritten from the staged copy, and the
staged copy is removed only after the insert succeeded, so a failure leaves the rows
recoverable. Inserts select the table's columns by name before inserting, because
``insertInto`` matches columns by position.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def read_history_table(spark: SparkSession, name: str) -> DataFrame:
    """The rows of a catalog table with its own column names and types."""
    return spark.table(name)


def create_history_table(df: DataFrame, name: str, location: str | None = None,
                         bucket_by=None, num_buckets: int | None = None) -> None:
    """Create (or replace) the table from ``df`` as ORC with Snappy compression.

    ``location`` makes it an external table at that folder. With ``bucket_by`` the rows
    are bucketed by key, so a later join on the key reads the table without a shuffle.
    """
    writer = df.write.mode("overwrite").format("orc").option("compression", "snappy")
    if location:
        writer = writer.option("path", location)
    if bucket_by:
        writer = writer.bucketBy(num_buckets or 8, *bucket_by).sortBy(*bucket_by)
    writer.saveAsTable(name)


def overwrite_history_table(df: DataFrame, name: str, staging_dir: str) -> None:
    """Replace the rows of an existing table with ``df``, which may read that table.

    ``df`` is written to a fresh folder under ``staging_dir``; the table is overwritten
    from that copy with columns matched by name; the copy is removed afterwards.
    """
    spark = df.sparkSession
    columns = spark.table(name).columns
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"rows lack table columns {missing}")
    staged = f"{staging_dir.rstrip('/')}/stage-{uuid.uuid4().hex[:12]}"
    df.select(*columns).write.mode("errorifexists").parquet(staged)
    spark.read.parquet(staged).select(*columns).write.insertInto(name, overwrite=True)
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(staged)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def replace_rows(df: DataFrame, name: str, location: str | None = None) -> None:
    """Fill the table with ``df``, which does not read it; the table is created on first use."""
    if table_exists(df.sparkSession, name):
        df.select(*df.sparkSession.table(name).columns).write.insertInto(name, overwrite=True)
    else:
        create_history_table(df, name, location=location)


def replace_bucketed_rows(df: DataFrame, name: str, bucket_by, num_buckets: int) -> None:
    """Replace the rows of a bucketed table with ``df``, which may read that table.

    The staged copy is a table with the same buckets, so rows are not dealt out again on their
    way back. It is dropped afterwards; if the insert fails, it stays and holds the new rows.
    """
    spark, staged = df.sparkSession, f"{name}_staged_{uuid.uuid4().hex[:8]}"
    create_history_table(df.select(*spark.table(name).columns), staged, bucket_by=bucket_by, num_buckets=num_buckets)
    spark.table(staged).write.insertInto(name, overwrite=True)
    spark.sql(f"DROP TABLE {staged}")


def write_history_table(df: DataFrame, name: str, staging_dir: str, location: str | None = None) -> None:
    """Create the table on first use; afterwards overwrite it through a staged copy."""
    if table_exists(df.sparkSession, name):
        overwrite_history_table(df, name, staging_dir)
    else:
        create_history_table(df, name, location=location)
