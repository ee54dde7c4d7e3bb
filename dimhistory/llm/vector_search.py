"""Exact search for the largest inner products, pruned by vector length.

The vectors are sorted by length and cut into buckets. A query first meets the longest
vectors of all; its k-th best product there is a bound that its final results must reach.
In a bucket, that bound means a least cosine between query and vector:

* above 1, nothing in the bucket can reach it and the bucket is skipped;
* high, only vectors whose strongest coordinates resemble the query's can reach it
  (coordinate pruning);
* low, only vectors of a least length can (length pruning).

The products of what is left are computed and compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimhistory.llm.workers import list_array
from dimhistory.sources.tables import read_table

#: Longest vectors that give each query its first bound; vectors in a bucket; queries in a block.
LONGEST, BUCKET, BLOCK = 2048, 2048, 1024
#: Least local cosine at which coordinates prune better than lengths, and the coordinates used.
COORDINATE_COSINE, COORDINATES = 0.6, 3
#: Room for rounding in the bounds; the products themselves are exact.
SLACK = 1e-9

_BLOCK_TYPE = "ids array<long>, vectors array<double>, reach array<double>, longest double"


def is_complete(vector: Column) -> Column:
    """Whether a vector has components and none of them is NULL or not finite."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~odd, F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.stack([row.values.to_numpy(zero_copy_only=False) for row in column])


def _pack(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """Up to ``rows`` successive vectors in one row; ``reach`` is kept, ``longest`` is its maximum."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            part = batch.slice(at, rows)
            reach = part.column("reach").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [list_array([part.column("id").to_numpy()], pa.int64()),
                 list_array([_matrix(part.column("vector")).ravel()], pa.float64()),
                 list_array([reach], pa.float64()), pa.array([reach.max()])],
                ["ids", "vectors", "reach", "longest"])


def best_in_bucket(query_ids, queries, reach, ids, vectors, lengths, k) -> tuple[np.ndarray, ...]:
    """Products in one bucket that may be among a query's ``k`` best: query ids, vector ids, scores.

    ``reach`` is the length a vector needs for a query's bound. ``lengths`` falls.
    """
    found = []
    query_lengths = np.linalg.norm(queries, axis=1)
    cosines = reach / lengths[0] if lengths[0] > 0 else np.where(reach > 0, np.inf, -np.inf)
    units = vectors / np.maximum(lengths, 1e-300)[:, None]
    by_length = np.flatnonzero(cosines < COORDINATE_COSINE)
    products = queries[by_length] @ vectors.T if len(by_length) else None
    row_of = {q: i for i, q in enumerate(by_length.tolist())}
    for q in np.flatnonzero(cosines <= 1 + SLACK).tolist():
        if q in row_of:
            kept = np.arange(np.searchsorted(-lengths, -(reach[q] - SLACK * abs(reach[q])), "right"))
            scores = products[row_of[q], : len(kept)]
        else:
            unit, fits = queries[q] / query_lengths[q], np.ones(len(ids), bool)
            for c in np.argsort(-np.abs(unit))[:COORDINATES]:
                most = unit[c] * units[:, c] + np.sqrt(np.maximum(0, (1 - unit[c] ** 2) * (1 - units[:, c] ** 2)))
                fits &= most >= cosines[q] - 1e-7
            kept = np.flatnonzero(fits)
            scores = vectors[kept] @ queries[q]
        # Without a bound every product counts, also those of a query of length 0.
        least = reach[q] * query_lengths[q] if reach[q] > -np.inf else -np.inf
        mine = (ids[kept] != query_ids[q]) & (scores >= least - SLACK * abs(least))
        kept, scores = kept[mine], scores[mine]
        if len(kept) > k:
            tied = scores >= np.partition(scores, len(scores) - k)[-k]
            kept, scores = kept[tied], scores[tied]
            order = np.lexsort((ids[kept], -scores))[:k]
            kept, scores = kept[order], scores[order]
        found.append((np.full(len(kept), query_ids[q]), ids[kept], scores))
    return tuple(np.concatenate(c) for c in zip(*found)) if found else (np.array([], np.int64),) * 2 + (np.array([]),)


def top_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query, other than the query itself.

    Both have ``id`` (long) and ``vector`` (``array<double>``, all of one length); other columns are
    not kept. Returns ``query_id``, ``rank`` (from 1), ``id`` and ``score``; equal scores go to the
    smaller id. Exact repeats of a row count once. Rows with a NULL id or an incomplete vector
    take no part. Whole-number components give exact scores below 2**53.
    """
    def prepared(rows: DataFrame) -> DataFrame:
        own = rows.select("id", "vector").where(F.col("id").isNotNull() & is_complete(F.col("vector"))).distinct()
        return own.withColumn("reach", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)))

    candidates, asked = prepared(vectors), prepared(queries)
    longest = candidates.orderBy(F.desc("reach"), "id").limit(LONGEST).select("id", "vector").toArrow()
    long_ids = longest.column("id").to_numpy()
    long_vectors = np.stack([np.array(v) for v in longest.column("vector").to_pylist()]) if len(longest) else None

    @F.arrow_udf("double")
    def bound(ids: pa.Array, vector: pa.Array) -> pa.Array:
        own = _matrix(vector)
        products = np.where(ids.to_numpy()[:, None] == long_ids, -np.inf, own @ long_vectors.T)
        if products.shape[1] < k:
            return pa.array(np.full(len(own), -np.inf))
        least = np.partition(products, products.shape[1] - k, axis=1)[:, -k]
        lengths = np.linalg.norm(own, axis=1)
        return pa.array(np.where(lengths > 0, least / np.maximum(lengths, 1e-300), -np.inf))

    blocks = (
        asked.withColumn("reach", bound("id", "vector")).repartitionByRange("reach").sortWithinPartitions("reach")
        .mapInArrow(lambda batches: _pack(batches, BLOCK), _BLOCK_TYPE)
        .selectExpr("ids AS query_ids", "vectors AS queries", "reach", "reach[0] AS least_reach")
    )
    buckets = (
        candidates.repartitionByRange(F.desc("reach")).sortWithinPartitions(F.desc("reach"))
        .mapInArrow(lambda batches: _pack(batches, BUCKET), _BLOCK_TYPE)
        .selectExpr("ids", "vectors", "reach AS lengths", "longest")
    )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                row = {name: batch.column(name)[at].values.to_numpy() for name in
                       ("query_ids", "queries", "reach", "ids", "vectors", "lengths")}
                result = best_in_bucket(row["query_ids"], row["queries"].reshape(len(row["query_ids"]), -1), row["reach"],
                                        row["ids"], row["vectors"].reshape(len(row["ids"]), -1), row["lengths"], k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(result, (pa.int64(), pa.int64(), pa.float64()))],
                    ["query_id", "id", "score"])

    # Blocks of the stated queries meet the buckets that are long enough to hold a result.
    met = buckets.join(blocks, F.col("longest") * (1 + SLACK) >= F.col("least_reach") - SLACK)
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        met.drop("longest", "least_reach").mapInArrow(verify, "query_id long, id long, score double")
        .withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
        .select("query_id", "rank", "id", "score")
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """For every embedding with an id divisible by 50, the ``k`` others with the largest inner product.

    Components are scaled by 256 and rounded down, so scores are whole numbers.
    """
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    complete = read_table(spark, tables_dir, "embeddings").where(is_complete(F.col("embedding")))
    vectors = complete.select(F.col("vec_id").alias("id"), scaled.alias("vector"))
    return top_products(vectors, vectors.where(F.col("id") % 50 == 0), k).select(
        "query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("long").alias("score"))
