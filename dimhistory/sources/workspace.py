"""Where jobs put the folders they create when the caller gives no path.

The base is the session's checkpoint folder (``spark.checkpoint.dir``), which a
cluster points at shared storage; without one, the session's warehouse folder. Each
call returns a new, unused sub-folder, so concurrent or repeated runs never share
output.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


# Folders handed out by this process; only these may be removed by it.
_handed_out: set[str] = set()


def base_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    base = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/")


def new_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder path (not yet created) under the workspace base."""
    path = f"{base_dir(spark)}/dimhistory-{label}-{uuid.uuid4().hex[:12]}"
    _handed_out.add(path)
    return path


def remove_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder that :func:`new_dir` gave out in this process, and no other."""
    if path not in _handed_out:
        raise ValueError(f"{path} was not made here")
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def table_name(label: str) -> str:
    """A fresh catalog table name for a run."""
    return f"dimhistory_{label}_{uuid.uuid4().hex[:10]}"
