"""Helpers for objects that Python workers build once and keep between batches."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from dimhistory.sources import workspace

_BUILT: dict[str, object] = {}


def once(key: str, build: Callable[[], object]) -> object:
    """The object built for ``key`` in this process; workers are reused between tasks."""
    if key not in _BUILT:
        release_unused()
        _BUILT[key] = build()
    return _BUILT[key]


def release_unused() -> None:
    """Give the memory of finished batches back to the system; otherwise a worker keeps what its largest ones took."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
    if trim:  # glibc has it
        trim(0)


class Memo(dict):
    """A function's results by argument, at most twice ``limit`` of them, so memory stays bounded.

    When full, the results become the older half and are dropped with the next filling unless
    they are asked for again, so frequent ones stay.
    """

    def __init__(self, compute: Callable, limit: int):
        super().__init__()
        self._compute, self._limit, self._older = compute, limit, {}

    def __missing__(self, key):
        value = self._older[key] if key in self._older else self._compute(key)
        if len(self) >= self._limit:
            self._older = dict(self)
            self.clear()
        self[key] = value
        return value


def list_array(rows: Iterable[np.ndarray], kind: pa.DataType) -> pa.Array:
    """An Arrow list column from one numpy array per row."""
    rows = list(rows)
    offsets = np.zeros(len(rows) + 1, np.int32)
    np.cumsum([len(r) for r in rows], out=offsets[1:])
    values = np.concatenate(rows) if rows else np.array([], kind.to_pandas_dtype())
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Leave a checkpoint folder that the session has; set one beside the warehouse only where none is set."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(workspace.new_dir(spark, "checkpoints"))
