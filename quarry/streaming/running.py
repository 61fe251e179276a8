"""Running aggregates kept current while rows stream in.

Each job is a Structured Streaming aggregation in update mode: the state store
(in the checkpoint folder) holds the running value of every key, and each
micro-batch emits the keys it changed. ``foreachBatch`` appends those rows to
``<table>/batch_id=<n>``. A batch replayed after a failure recomputes the same
rows from the same state version, so a second copy changes nothing: a key's
current value is its row from the latest batch, and nothing is ever removed. Restarting from the same
checkpoint resumes after the last committed batch: no row is lost or counted
twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.operators import ratings as rt
from quarry.operators import words
from quarry.sources import stores

# How late a row may trail the newest event time and still be counted. None (the
# default) keeps every hour's state, so no row is ever dropped however late: the
# state is one small row per hour seen (under 9,000 a year). A duration such as
# "31 days" sets a watermark that bounds the state and drops rows older than it.
HOURLY_LATENESS: str | None = None


def _write_batch(table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("append").parquet(f"{table}/batch_id={batch_id}"))
    return write


def start_update_table(updates: DataFrame, table: str, checkpoint: str,
                       available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Start writing the changed rows of a streaming aggregate to ``table``."""
    writer = (updates.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_write_batch(table)))
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_current(spark: SparkSession, table: str, keys: Sequence[str], values: Sequence[str],
                 schema: str) -> DataFrame:
    """The current value of every key: its row from the latest batch that emitted it."""
    rows = stores.read_or_empty(spark, table, schema + ", batch_id bigint")
    latest = F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")
    return (rows.groupBy(*keys).agg(latest)
            .select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values]))


def word_count_updates(lines: DataFrame) -> DataFrame:
    """Running count of every cleaned word of a stream of text lines."""
    return words.words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


WORD_COUNT_SCHEMA = "word string, count bigint"


def movie_stats_updates(ratings: DataFrame) -> DataFrame:
    """Running number of usable ratings and their mean, per movie."""
    return (rt.usable(ratings).groupBy("movie_id")
            .agg(F.count(F.lit(1)).alias("n_ratings"),
                 F.avg(F.col("rating").cast("double")).alias("avg_rating")))


MOVIE_STATS_SCHEMA = "movie_id bigint, n_ratings bigint, avg_rating double"


def hourly_updates(ratings: DataFrame, lateness: str | None = HOURLY_LATENESS) -> DataFrame:
    """Running count and mean of usable ratings per UTC hour of ``rated_at``.

    A late row updates its own hour's running values; with ``lateness`` set,
    rows trailing the newest event time by more than it are dropped.
    """
    usable = rt.usable(ratings).where(F.col("rated_at").isNotNull())
    if lateness:
        usable = usable.withWatermark("rated_at", lateness)
    return (usable
            .groupBy(F.window("rated_at", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("n_ratings"),
                 F.avg(F.col("rating").cast("double")).alias("avg_rating"))
            .select(F.col("w.start").alias("window_start"), "n_ratings", "avg_rating"))


HOURLY_SCHEMA = "window_start timestamp, n_ratings bigint, avg_rating double"
