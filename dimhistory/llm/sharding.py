"""Shuffling a dataset that fits no machine's memory into shards of equal row counts.

The shuffle takes two passes. The first scatters the records over buckets by a seeded
hash; each bucket is small enough for one task's memory. The second shuffles the records
inside every bucket (Spark's ``shuffle`` is the Fisher-Yates algorithm). The buckets in
order are then one random permutation of all records, which is cut into shards whose row
counts differ by one at most. A bucket touches few shards, so writing needs no third pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimhistory.sources import workspace
from dimhistory.sources.tables import read_table

#: Bytes of the records that one task shuffles in memory.
BUCKET_BYTES = 8 << 20


def assign_shards(records: DataFrame, shards: int, size: str, seed: int = 0,
                  bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Put every record into a shard, in random order.

    Adds ``shard`` (from 0) and ``slot``, the record's place in its shard, without gaps;
    columns that already have these names are replaced. ``size`` names a column with a
    record's bytes. Every record is kept, repeated ones included; an equal or NULL key has no
    influence on where records go, so no key can fill a bucket. No records give no rows.

    The scattered records are written to the workspace once. The bucket counts and the
    shuffle therefore see the same buckets, even if an executor is lost between them.
    """
    spark = records.sparkSession
    total_bytes = records.agg(F.sum(size)).first()[0] or 0
    buckets = int(total_bytes // bucket_bytes) + 1
    path = workspace.new_dir(spark, "scattered")
    records.drop("shard", "slot").select(
        F.struct("*").alias("record"),
        F.pmod(F.xxhash64(F.monotonically_increasing_id(), F.lit(seed)), F.lit(buckets)).alias("bucket"),
    ).write.option("compression", "zstd").parquet(path)
    scattered = spark.read.parquet(path)

    counts = scattered.groupBy("bucket").agg(F.count("*").alias("n"))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    starts = counts.select("bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"),
                           F.sum("n").over(everything).alias("total"))
    shuffled = (
        scattered.groupBy("bucket").agg(F.shuffle(F.collect_list("record"), seed).alias("records"))
        .join(F.broadcast(starts), "bucket")
        .select("start", "total", F.posexplode("records").alias("at", "record"))
        .withColumn("place", F.col("start") + F.col("at"))
        .withColumn("shard", F.expr(f"int(place * {shards} div total)"))
    )
    first_of_shard = F.expr(f"(shard * total + {shards - 1}) div {shards}")
    return shuffled.select("record.*", "shard", (F.col("place") - first_of_shard).alias("slot"))


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write one folder per shard. Reading a shard by ``slot`` gives its shuffled order."""
    assigned.write.partitionBy("shard").option("compression", "zstd").parquet(path)


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """Write all documents into shards; returns each one's place, size and checksum as read back from there."""
    text = F.coalesce(F.col("text"), F.lit(""))
    size = (F.octet_length(text) + 16).cast("long")
    docs, path = read_table(spark, tables_dir, "documents"), workspace.new_dir(spark, "shards")
    assigned = assign_shards(docs.withColumn("size", size), shards, "size").drop("size")
    write_shards(assigned, path)
    return spark.read.schema(assigned.schema).parquet(path).select(
        "doc_id", size.alias("size"), F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
