"""Sittings of users and rating bursts of movies, kept current while ratings stream in.

Both jobs reduce each batch by itself and add what they find to a table, so a batch costs what its own rows cost and no
state grows with the ratings seen. A late row counts at its own time, however late it is, so no row is dropped and the
result doesn't depend on the batches. Sittings and bursts follow from the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.operators import ratings as rt
from quarry.sources import stores
from quarry.streaming import running

#: Ratings of a user at most so many minutes apart belong to one sitting.
GAP_MINUTES = 30

SITTING_PARTS_SCHEMA = ("user_id bigint, movie_id bigint, first_at timestamp, last_at timestamp, n_ratings bigint, "
                        "total double")


def _timed(ratings: DataFrame) -> DataFrame:
    return rt.usable(ratings).where(F.col("rated_at").isNotNull())


def sitting_parts(ratings: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Each user's ratings of a movie in each stretch of ``gap_minutes``; such a stretch never spans two sittings."""
    return (_timed(ratings).groupBy("user_id", "movie_id", F.window("rated_at", f"{gap_minutes} minutes").alias("w"))
            .agg(F.min("rated_at").alias("first_at"), F.max("rated_at").alias("last_at"), F.count(F.lit(1)).alias("n_ratings"),
                 F.sum(F.col("rating").cast("double")).alias("total")).drop("w"))


def sittings(parts: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Join each user's parts into sittings, of any length, that a longer gap ends.

    Columns: user_id, session_start, session_end, n_ratings (repeats included), n_movies, avg_rating. Parts of the
    same stretch may come from several batches.
    """
    in_order = Window.partitionBy("user_id").orderBy("first_at")
    until = F.max("last_at").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.col("first_at") > until + F.make_dt_interval(mins=F.lit(gap_minutes))
    numbered = parts.withColumn("opens", F.coalesce(opens, F.lit(True)).cast("int")).withColumn(
        "sitting", F.sum("opens").over(in_order))
    by_movie = numbered.groupBy("user_id", "sitting", "movie_id").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"), F.sum("n_ratings").alias("n_ratings"),
        F.sum("total").alias("total"))
    return by_movie.groupBy("user_id", "sitting").agg(
        F.min("first_at").alias("session_start"), F.max("last_at").alias("session_end"), F.sum("n_ratings").alias("n_ratings"),
        F.count("movie_id").alias("n_movies"), (F.sum("total") / F.sum("n_ratings")).alias("avg_rating")).drop("sitting")


def start_sittings(ratings: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Add the parts behind :func:`read_sittings` to ``table``, one version per batch.

    A batch that runs again after a failure keeps the version that it has already written, so no row counts twice.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        stores.write_version(sitting_parts(batch), table, batch_id)

    return (ratings.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(write).trigger(availableNow=True).start())


def read_sittings(spark: SparkSession, table: str) -> DataFrame:
    """All sittings (see :func:`sittings`) of the ratings that have arrived."""
    return sittings(stores.read_all_versions(spark, table, SITTING_PARTS_SCHEMA))


#: A burst has at least so many raters in a day, and more than so many times the mean of so many days before.
LEAST_RATERS, TIMES_USUAL, USUAL_DAYS = 5, 3, 28

RATERS_SCHEMA = "movie_id bigint, day date, user_id bigint"
ALERTS_SCHEMA = "movie_id bigint, day date, n_raters bigint, usual double, burst boolean"


def daily_raters(ratings: DataFrame) -> DataFrame:
    """Who rated each movie on each UTC day, once: movie_id, day, user_id."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("rated_at") / 86400).cast("int"))
    return _timed(ratings).select("movie_id", day.alias("day"), "user_id").distinct()


def judge_days(daily: DataFrame) -> DataFrame:
    """Each day with enough raters, the ``usual`` number for its movie, and whether it is a burst.

    ``daily`` has movie_id, day, n_raters. Days without ratings count 0 towards the usual number, also those
    before the movie's first rating.
    """
    before = Window.partitionBy("movie_id").orderBy(F.unix_date("day")).rangeBetween(-USUAL_DAYS, -1)
    earlier = F.coalesce(F.sum("n_raters").over(before), F.lit(0))
    return (daily.withColumn("earlier", earlier).where(F.col("n_raters") >= LEAST_RATERS)
            .select("movie_id", "day", "n_raters", (F.col("earlier") / USUAL_DAYS).alias("usual"),
                    (F.col("n_raters") * USUAL_DAYS > F.col("earlier") * TIMES_USUAL).alias("burst")))


def start_burst_alerts(ratings: DataFrame, raters: str, alerts: str, checkpoint: str) -> StreamingQuery:
    """Write burst alerts to ``alerts`` with every batch; ``raters`` keeps who rated each movie on each day.

    A batch judges again every day that its rows can change: their own days and the ``USUAL_DAYS`` after, for
    their movies only. A later verdict on a day replaces the earlier one, so late rows can take an alert back.
    A batch that runs again after a failure writes the same rows again, which changes nothing.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        at = f"batch_id={batch_id}"
        daily_raters(batch).write.mode("append").parquet(f"{raters}/{at}")
        changed = spark.read.schema(RATERS_SCHEMA).parquet(f"{raters}/{at}")
        first, last = changed.agg(F.min("day"), F.max("day")).first()
        if first is None:
            return
        daily = (stores.read_or_empty(spark, raters, RATERS_SCHEMA)
                 .where(F.col("day").between(F.date_sub(F.lit(first), USUAL_DAYS), F.date_add(F.lit(last), USUAL_DAYS)))
                 .join(changed.select("movie_id").distinct(), "movie_id", "left_semi")
                 .select("movie_id", "day", "user_id").distinct()
                 .groupBy("movie_id", "day").agg(F.count(F.lit(1)).alias("n_raters")))
        (judge_days(daily).where(F.col("day") >= F.lit(first)).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("append").parquet(f"{alerts}/{at}"))

    return (ratings.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(write).trigger(availableNow=True).start())


def read_burst_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    """The alerts that stand: movie_id, day, n_raters, usual (raters a day in the 28 days before)."""
    judged = running.read_current(spark, alerts, ["movie_id", "day"], ["n_raters", "usual", "burst"], ALERTS_SCHEMA)
    return judged.where("burst").drop("burst")
