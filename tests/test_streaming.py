"""Streaming jobs stopped and restarted from their checkpoint give the batch answer."""

from __future__ import annotations

import datetime

from quarry.operators import words
from quarry.streaming import activity, running

LINES = "line_id bigint, source string, value string"


def _run(spark, folder, schema, start):
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)
    start(stream).awaitTermination()


def test_word_count_stream_survives_restart(spark, scratch):
    inbox, out, cp = scratch + "/in", scratch + "/out", scratch + "/cp"
    first = spark.createDataFrame(
        [(1, "a", "the cat, the hat"), (2, "a", "Cat  cat\r\ndog")], LINES)
    second = spark.createDataFrame(
        [(3, "b", "dog's [dog] -- cat"), (4, "b", "tab\tseparated stays"), (1, "a", "the cat, the hat")],
        LINES)
    first.coalesce(1).write.mode("append").parquet(inbox)

    def start(stream):
        return running.start_update_table(running.word_count_updates(stream), out, cp)

    _run(spark, inbox, LINES, start)
    second.coalesce(1).write.mode("append").parquet(inbox)
    _run(spark, inbox, LINES, start)
    _run(spark, inbox, LINES, start)   # nothing new: no row counted twice
    got = running.read_current(spark, out, ["word"], ["count"], running.WORD_COUNT_SCHEMA)
    expected = words.word_count(first.unionByName(second))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


RATINGS = "user_id bigint, movie_id bigint, rating float, rated_at timestamp"


def _ratings(spark, *rows):
    """Made-up ratings; times are minutes after a fixed midnight."""
    start = datetime.datetime(2026, 3, 1, tzinfo=datetime.timezone.utc)
    at = lambda m: None if m is None else start + datetime.timedelta(minutes=m)
    return spark.createDataFrame([(u, m, r, at(t)) for u, m, r, t in rows], RATINGS).coalesce(1)


def test_a_late_rating_joins_two_sittings(spark, scratch):
    inbox, out, cp = scratch + "/in", scratch + "/out", scratch + "/cp"
    start = lambda stream: activity.start_sittings(stream, out, cp)
    read = lambda: sorted((r.user_id, r.session_start.minute, r.n_ratings, r.n_movies, r.avg_rating)
                          for r in activity.read_sittings(spark, out).collect())
    _ratings(spark, (1, 10, 4.0, 5), (1, 10, 4.0, 5), (1, 11, 1.0, 36), (2, 10, 5.0, 50), (2, 12, 5.0, 80),
             (2, 12, float("nan"), 81), (3, 10, 3.0, None)).write.mode("append").parquet(inbox)
    _run(spark, inbox, RATINGS, start)
    assert read() == [(1, 5, 2, 1, 4.0), (1, 36, 1, 1, 1.0), (2, 50, 2, 2, 5.0)]  # exactly 30 minutes apart: one sitting
    _ratings(spark, (1, 10, 3.0, 20)).write.mode("append").parquet(inbox)
    _run(spark, inbox, RATINGS, start)
    _run(spark, inbox, RATINGS, start)
    assert read() == [(1, 5, 4, 2, 3.0), (2, 50, 2, 2, 5.0)]


def test_late_ratings_take_a_burst_alert_back(spark, scratch):
    inbox, counts, alerts, cp = scratch + "/in", scratch + "/counts", scratch + "/alerts", scratch + "/cp"
    start = lambda stream: activity.start_burst_alerts(stream, counts, alerts, cp)
    read = lambda: sorted((r.movie_id, r.day.day, r.n_raters, r.usual) for r in activity.read_burst_alerts(spark, alerts).collect())
    day = 24 * 60
    crowd = [(user, 7, 5.0, 20 * day + user) for user in range(6)]
    _ratings(spark, *crowd, *crowd, *[(user, 8, 5.0, 20 * day) for user in range(4)]).write.mode("append").parquet(inbox)
    _run(spark, inbox, RATINGS, start)
    assert read() == [(7, 21, 6, 0.0)]  # repeats don't count, and four raters are too few
    # 56 raters over the days before make 2 a day usual; 6 is not more than 3 times that
    _ratings(spark, *[(100 + i, 7, 4.0, (i % 14 + 1) * day) for i in range(56)]).write.mode("append").parquet(inbox)
    _run(spark, inbox, RATINGS, start)
    assert read() == []
    _ratings(spark, (50, 7, 4.0, 20 * day)).write.mode("append").parquet(inbox)
    _run(spark, inbox, RATINGS, start)
    assert read() == [(7, 21, 7, 2.0)]


def test_activity_streams_keep_no_state(spark, scratch):
    # state would grow with every rating ever seen, and each batch would pay for it
    inbox = scratch + "/in"
    _ratings(spark, (1, 10, 4.0, 5), (2, 10, 5.0, 50)).write.parquet(inbox)
    stream = spark.readStream.schema(RATINGS).parquet(inbox)
    for query in (activity.start_sittings(stream, scratch + "/parts", scratch + "/cp1"),
                  activity.start_burst_alerts(stream, scratch + "/raters", scratch + "/alerts", scratch + "/cp2")):
        query.awaitTermination()
        assert query.recentProgress and not any(p.stateOperators for p in query.recentProgress)


def test_a_repeated_batch_counts_once(spark, scratch):
    inbox, out = scratch + "/in", scratch + "/out"
    _ratings(spark, (1, 10, 4.0, 5), (1, 11, 5.0, 10)).write.parquet(inbox)
    for checkpoint in ("/cp1", "/cp2"):  # a fresh checkpoint runs batch 0 again, as after a failure before its commit
        _run(spark, inbox, RATINGS, lambda stream: activity.start_sittings(stream, out, scratch + checkpoint))
    assert [(r.n_ratings, r.n_movies, r.avg_rating) for r in activity.read_sittings(spark, out).collect()] == [(2, 2, 4.5)]
