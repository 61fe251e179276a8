"""Shuffling a corpus that exceeds memory into training shards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.columns import unpack, whole_row


def shuffle_into_shards(docs: DataFrame, shards: int = 8, seed: int = 29, bucket_bytes: int = 16 << 20,
                        partition_bytes: int = 1 << 30, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` in random order, cut into ``shards`` parts: adds shard and slot.

    First pass: a seeded hash scatters the rows uniformly over buckets of about ``bucket_bytes`` of text.
    Second pass: each bucket is brought together, shuffled in memory by Fisher-Yates and laid behind the
    bucket before it. The rows of the whole line are dealt to the shards in turn, so their counts differ by one at
    most; slots count from 0 in each shard. Only one bucket of a task is in memory at a time: a large corpus has many
    buckets to a partition of up to about ``partition_bytes``, a small one as many partitions as the session's shuffles.

    Rows with null text or key take part. Rows that agree in key and text share a bucket, but no more often a shard
    than others. With fewer rows
    than shards the last ones stay empty. An empty table gives an empty table. Columns of ``docs`` named
    shard or slot are replaced.
    """
    size = F.coalesce(F.octet_length(text), F.lit(0)) + 1
    total = docs.agg(F.sum(size)).first()[0] or 0
    buckets = max(1, -(-total // bucket_bytes))
    partitions = min(buckets, max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // partition_bytes)))
    draw = F.xxhash64(F.lit(seed), F.col(key), F.col(text))
    bucket = F.pmod(draw, F.lit(buckets)).alias("bucket")
    counts = docs.select(bucket).groupBy("bucket").agg(F.count("*").alias("n"))
    starts = counts.select(
        "bucket", (F.sum("n").over(Window.orderBy("bucket")) - F.col("n")).alias("start"))
    gathered = (docs.select(bucket, draw.alias("draw"), whole_row(docs).alias("row"))
                .repartition(partitions, "bucket").sortWithinPartitions("bucket", "draw")
                .groupBy("bucket").agg(F.collect_list("row").alias("held")))
    shuffled = (gathered.join(F.broadcast(starts) if buckets < 100_000 else starts, "bucket")
                .select("start", F.posexplode(F.shuffle("held", seed)).alias("place", "row")))
    place = F.col("start") + F.col("place")
    return shuffled.select(*unpack(docs, "row", {
        "shard": (place % shards).cast("int"), "slot": F.floor(place / shards).cast("long")}))


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write a new ``folder`` with one subfolder of Parquet files per shard, rows in slot order."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)
