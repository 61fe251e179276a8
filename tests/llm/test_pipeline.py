"""The pipeline from end to end on documents made up here, with columns of a user's own."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from quarry.llm import sharding


def test_users_columns_come_out_unchanged(spark, tmp_path):
    draw = random.Random(3)
    own = ["score", "items", "size", "copy", "gone", "a.b", "others", "row"]
    texts = [" ".join(f"w{draw.randrange(3000)}" for _ in range(60)) for _ in range(40)]
    texts += [texts[0], "grumble grumbling " * 20, texts[1] + " one two three four five six seven eight nine ten"]
    rows = [(i, t, draw.choice("ab"), len(t), *[f"{c}{i}" for c in own]) for i, t in enumerate(texts)]
    names = ["doc_id", "text", "source", "n_chars", *own]
    spark.createDataFrame(rows, names).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i == 41)) for i in range(43)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, "one two three four five six seven eight nine ten")], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.columns == [*names, "shard", "slot"]
    found = out.collect()
    assert {r["doc_id"] for r in found} <= set(range(43)) - {40}
    for r in found:
        assert [r[c] for c in own] == [f"{c}{r['doc_id']}" for c in own]
        assert "seven eight" not in r["text"] and r["n_chars"] == len(r["text"])


def test_copies_are_scattered_over_shards(spark):
    docs = spark.range(4000).select((F.col("id") % 2000).alias("doc_id"), F.lit("some text").alias("text"))
    shards = {}
    for r in sharding.shuffle_into_shards(docs, bucket_bytes=4000).collect():
        shards.setdefault(r["doc_id"], []).append(r["shard"])
    together = Counter(a == b for a, b in shards.values())[True] / len(shards)
    assert 0.09 < together < 0.16


def test_partitions_follow_the_session_not_the_buckets(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("some text").alias("text"))
    out = sharding.shuffle_into_shards(docs, bucket_bytes=400)
    assert out.rdd.getNumPartitions() <= 8
