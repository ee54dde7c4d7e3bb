"""dimhistory: keep a Type 2 slowly changing dimension from periodic full snapshots on Spark.

Given a business key, the columns to track and a dated snapshot, the package finds
new, changed, unchanged, deleted and held keys, opens and closes validity intervals,
and publishes the history safely to Parquet or to an ORC catalog table. It works on
any schema through :class:`dimhistory.spec.DimensionSpec` and uses only Spark's
DataFrame and SQL APIs.
"""

from dimhistory.spec import OPEN_END, DimensionSpec

__all__ = ["DimensionSpec", "OPEN_END"]
