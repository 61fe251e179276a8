"""Feed loads and store versions: loading twice or replaying a load adds nothing."""

from __future__ import annotations

from pyspark.sql import functions as F
from quarry.streaming import running


def _lines(spark):
    # made-up delivered lines: two valid, one with a bad rating, one short, one blank
    return spark.createDataFrame(
        [("a.dat", 1, "1::10::4::978300760"), ("a.dat", 2, "1::11::9::978300761"),
         ("b.dat", 1, "2::10::3.5::978300762"), ("b.dat", 2, "2::12"), ("b.dat", 3, "   "),
         ("b.dat", 1, "2::10::3.5::978300762")],
        "file_name string, line_no bigint, value string")


def test_replayed_batch_keeps_current_values(spark, scratch):
    table = scratch + "/counts"
    write = running._write_batch(table)
    batch0 = spark.createDataFrame([("a", 1), ("b", 2)], "word string, count bigint")
    batch1 = spark.createDataFrame([("a", 5)], "word string, count bigint")
    write(batch0, 0)
    write(batch1, 1)
    write(batch1, 1)
    got = running.read_current(spark, table, ["word"], ["count"], running.WORD_COUNT_SCHEMA)
    assert sorted((r.word, r["count"]) for r in got.collect()) == [("a", 5), ("b", 2)]
