"""History storage in Parquet folders, published so that no stop loses data.

Overwriting the folder a job is reading deletes the input before the output exists.
A published history is therefore a set of *generations* under one logical path::

    <path>/_generations/g000007-<id>/     Parquet files of one generation
    <path>/_generations/_commit-000007    commit marker, created last

A generation is written to a fresh folder (never renamed onto another) and becomes
visible only when its commit marker is created; markers are created with
``overwrite=false``, so two writers cannot commit the same number. Readers take the
newest committed generation, or the plain Parquet files of ``<path>`` when nothing
was published yet. A stop before the marker leaves the previous generation current.
Old generations are kept; they are plain folders an operator can expire.

Folders starting with ``_`` are hidden from Spark's file listing, so the plain files
of a legacy folder and the generations can live under the same path.

A generation is either one folder (``location``) or, in the *segmented* layout, a
folder of current rows (active versions and versions with an unknown end) plus the
list of append-only closed segments. A segmented run rewrites only the current rows
and appends one segment with the rows it closed; closed history is never read or
rewritten again, so a run costs in proportion to the dimension, not to its history.
"""

from __future__ import annotations

import json
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

GENERATIONS = "_generations"
# Generation folders written by this process; only these may be removed by it.
_written_here: set[str] = set()
_COMMIT = re.compile(r"_commit-(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    fs, p = _fs(spark, path)
    return fs.exists(p)


def _commits(spark: SparkSession, path: str) -> list[tuple[int, dict]]:
    root = f"{path.rstrip('/')}/{GENERATIONS}"
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        m = _COMMIT.match(name)
        if m:
            found.append((int(m.group(1)), json.loads(_read_text(spark, status.getPath().toString()))))
    return sorted(found, key=lambda x: x[0])


def _read_text(spark, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def _create_text(spark, path: str, text: str) -> None:
    """Create a small text file that readers see whole or not at all; an existing one is an error.

    The text is written under a hidden name first and then renamed, so a stop in between
    leaves only the hidden file, which nothing reads.
    """
    fs, p = _fs(spark, path)
    folder, name = path.rsplit("/", 1)
    hidden = f"{folder}/.{name}-{uuid.uuid4().hex[:12]}"
    write_text(spark, hidden, text)
    if fs.exists(p) or not fs.rename(_fs(spark, hidden)[1], p):
        raise FileExistsError(path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, replacing an earlier one with the same name."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_texts(spark: SparkSession, folder: str) -> list[str]:
    """The contents of every file directly in ``folder`` (none when it does not exist)."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return [_read_text(spark, st.getPath().toString()) for st in fs.listStatus(p) if st.isFile()]


def latest_commit(spark: SparkSession, path: str) -> dict | None:
    """The commit record of the newest published generation, or None."""
    commits = _commits(spark, path)
    return commits[-1][1] if commits else None


def committed_runs(spark: SparkSession, path: str) -> list[dict]:
    """Every commit record, oldest first."""
    return [rec for _, rec in _commits(spark, path)]


def record_paths(rec: dict) -> list[str]:
    """The folders that together hold the history of one commit record."""
    if "current" in rec:
        return [p for p in [rec["current"], *rec.get("closed_segments", [])] if p]
    if "parts" in rec:
        return [rec["parts"][k] for k in sorted(rec["parts"])]
    return [rec["location"]]


def read_record(spark: SparkSession, rec: dict, schema=None, current_only: bool = False) -> DataFrame:
    """The history of one commit record; ``current_only`` reads just the current rows of a
    segmented generation."""
    paths = [rec["current"]] if current_only and "current" in rec else record_paths(rec)
    if schema is None and "schema" in rec:
        schema = T.StructType.fromJson(json.loads(rec["schema"]))
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(*paths)


def read_as_of(spark: SparkSession, path: str, run_date) -> DataFrame:
    """The history as published by the last commit whose run date is on or before ``run_date``.

    Commit records name the folders of their generation, and those folders are never
    rewritten, so any earlier published state can be read back.
    """
    day = str(run_date)
    chosen = None
    for rec in committed_runs(spark, path):
        if rec.get("run_date") is not None and rec["run_date"] <= day:
            chosen = rec
    if chosen is None:
        raise ValueError(f"nothing was published at {path} on or before {day}")
    return read_record(spark, chosen)


def read_history(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """The current history at ``path``: the newest committed generation, else the plain folder."""
    rec = latest_commit(spark, path)
    if rec:
        return read_record(spark, rec, schema)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def write_history(df: DataFrame, path: str, num_files: int | None = None, partition_by=None) -> None:
    """Write history as Parquet, replacing whatever is at ``path``.

    ``num_files`` spreads the rows round-robin over exactly that many tasks, so the
    folder holds that many non-empty files when there are at least as many rows.
    Do not point this at the folder the DataFrame reads; use :func:`publish`.
    """
    out = df.repartition(num_files) if num_files else df
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def stage(df: DataFrame, path: str, run_date=None, num_files: int | None = None, partition_by=None,
          info: dict | None = None) -> dict:
    """Write ``df`` to a fresh generation folder under ``path`` and return its record.

    Nothing changes for readers until :func:`commit` is called with the record.
    """
    spark = df.sparkSession
    commits = _commits(spark, path)
    seq = commits[-1][0] + 1 if commits else 1
    location = f"{path.rstrip('/')}/{GENERATIONS}/g{seq:06d}-{uuid.uuid4().hex[:12]}"
    write_history(df, location, num_files=num_files, partition_by=partition_by)
    _written_here.add(location)
    record = {
        "sequence": seq,
        "location": location,
        "run_date": None if run_date is None else str(run_date),
        "partition_by": list(partition_by or []),
    }
    record.update(info or {})
    return record


def stage_segmented(df: DataFrame, path: str, is_current, base: dict | None, run_date=None,
                    info: dict | None = None, base_closed: DataFrame | None = None,
                    num_files: int | None = None) -> dict:
    """Stage a segmented generation: rows where ``is_current`` holds become the new current
    folder, the others a new closed segment appended to ``base``'s segments.

    Both are written by one job, partitioned by part. ``base_closed`` (the closed rows of a
    history that had no segments yet) is written once as the first segment.
    """
    spark = df.sparkSession
    commits = _commits(spark, path)
    seq = commits[-1][0] + 1 if commits else 1
    root = f"{path.rstrip('/')}/{GENERATIONS}/g{seq:06d}-{uuid.uuid4().hex[:12]}"
    segments = list(base.get("closed_segments", [])) if base else []
    if base_closed is not None:
        first = f"{root}-base"
        base_closed.write.mode("errorifexists").parquet(first)
        _written_here.add(first)
        segments.append(first)
    parts = df.withColumn("_part", F.when(is_current, F.lit("current")).otherwise(F.lit("closed")))
    if num_files:
        parts = parts.repartition(num_files)
    parts.write.mode("errorifexists").partitionBy("_part").parquet(root)
    current, closed = f"{root}/_part=current", f"{root}/_part=closed"
    _written_here.update((current, closed))
    if exists(spark, closed):
        segments.append(closed)
    if not exists(spark, current):
        df.limit(0).write.mode("errorifexists").parquet(current)
    record = {
        "sequence": seq, "current": current, "closed_segments": segments,
        "run_date": None if run_date is None else str(run_date), "schema": df.schema.json(),
    }
    record.update(info or {})
    return record


def stage_closed_by_end(df: DataFrame, path: str, is_current, exp_col: str) -> dict:
    """Stage a segmented generation with one closed segment for each end date in ``exp_col``,
    the layout that a long series of monthly runs leaves behind."""
    spark = df.sparkSession
    record = stage_segmented(df.filter(is_current), path, F.lit(True), None)
    root = record["current"].rsplit("/", 1)[0] + "-closed"
    closed = df.filter(~is_current).withColumn("_end", F.col(exp_col))
    closed.repartition("_end").write.mode("errorifexists").partitionBy("_end").parquet(root)
    fs, p = _fs(spark, root)
    folders = sorted(st.getPath().toString() for st in fs.listStatus(p) if st.isDirectory())
    _written_here.update(folders)
    return record | {"closed_segments": folders}


def stage_compacted(spark: SparkSession, path: str, file_bytes: int) -> dict | None:
    """Stage the current generation with its small closed segments rewritten as one.

    Segments whose files hold at least half of ``file_bytes`` on average stay as they are, and so
    do the files of the current rows. Returns None if fewer files are not possible.
    """
    last = latest_commit(spark, path)
    small, size, files = [], 0, 0
    for segment in last.get("closed_segments", []):
        fs, p = _fs(spark, segment)
        found = [st.getLen() for st in fs.listStatus(p) if st.isFile() and not st.getPath().getName().startswith(("_", "."))]
        if sum(found) < len(found) * file_bytes / 2:
            small.append(segment)
            size, files = size + sum(found), files + len(found)
    needed = max(1, -(-size // file_bytes))
    if files <= needed:
        return None
    seq = _commits(spark, path)[-1][0] + 1
    segment = f"{path.rstrip('/')}/{GENERATIONS}/g{seq:06d}-{uuid.uuid4().hex[:12]}"
    schema = T.StructType.fromJson(json.loads(last["schema"]))
    spark.read.schema(schema).parquet(*small).coalesce(needed).write.mode("errorifexists").parquet(segment)
    _written_here.add(segment)
    kept = [s for s in last["closed_segments"] if s not in small]
    return last | {"sequence": seq, "closed_segments": [*kept, segment]}


def remove_superseded(spark: SparkSession, path: str) -> list[str]:
    """Remove the folders of earlier generations that this process wrote and the newest does not use.

    Returns the folders of earlier generations that are left because another process wrote them;
    whoever owns the storage has to remove those.
    """
    *earlier, last = committed_runs(spark, path)
    old = {folder for record in earlier for folder in record_paths(record)} - set(record_paths(last))
    left = []
    for folder in sorted(old):
        fs, p = _fs(spark, folder)
        if folder in _written_here:
            fs.delete(p, True)
        elif fs.exists(p):
            left.append(folder)
    return left


def stage_parts(df: DataFrame, path: str, part_col: str, base: dict | None, info: dict | None = None) -> dict:
    """Stage a generation that replaces only some parts of a table partitioned by ``part_col``.

    ``df`` holds the complete new rows of every part it touches; parts it does not touch
    keep the folders named by ``base``. The record maps each part value to its folder.
    """
    spark = df.sparkSession
    commits = _commits(spark, path)
    seq = commits[-1][0] + 1 if commits else 1
    root = f"{path.rstrip('/')}/{GENERATIONS}/g{seq:06d}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").partitionBy(part_col).parquet(root)
    parts = dict(base.get("parts", {})) if base else {}
    fs, p = _fs(spark, root)
    prefix = f"{part_col}="
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            parts[name[len(prefix):]] = status.getPath().toString()
    record = {"sequence": seq, "parts": parts, "schema": df.drop(part_col).schema.json()}
    record.update(info or {})
    return record


def commit(spark: SparkSession, path: str, record: dict) -> dict:
    """Make a staged generation current by creating its commit marker (never overwritten)."""
    _create_text(spark, f"{path.rstrip('/')}/{GENERATIONS}/_commit-{record['sequence']:06d}", json.dumps(record))
    return record


def publish(df: DataFrame, path: str, run_date=None, num_files: int | None = None, partition_by=None,
            info: dict | None = None) -> dict:
    """Publish ``df`` as the new history at ``path`` and return its commit record.

    The rows are written to a fresh generation folder first; the commit marker is
    created last. ``df`` may read the current history at the same path.
    """
    record = stage(df, path, run_date=run_date, num_files=num_files, partition_by=partition_by, info=info)
    return commit(df.sparkSession, path, record)


def read_partitioned_history(spark: SparkSession, path: str, schema: T.StructType,
                             active_only: bool = False) -> DataFrame:
    """History written with an ``is_active`` partition, read with a declared boolean type.

    ``active_only`` reads only the active partition (partition pruning), which is all a
    merge needs besides passing closed rows through.
    """
    full = T.StructType(list(schema.fields) + [T.StructField("is_active", T.BooleanType(), True)])
    df = read_history(spark, path, schema=full)
    return df.filter(F.col("is_active")) if active_only else df


def with_active_flag(history: DataFrame, exp_col: str = "exp_dt", open_end=None) -> DataFrame:
    from dimhistory.spec import OPEN_END
    end = open_end or OPEN_END
    return history.withColumn("is_active", F.coalesce(F.col(exp_col) == F.lit(end), F.lit(False)))


def file_row_counts(spark: SparkSession, path: str) -> DataFrame:
    """One row per data file of a Parquet folder with its row count, from a distributed scan."""
    return (
        spark.read.parquet(path).select(F.input_file_name().alias("_file"))
        .groupBy("_file").agg(F.count(F.lit(1)).alias("file_rows"))
    )
