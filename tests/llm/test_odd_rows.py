"""Every operator over odd rows: none is lost, repeated rows agree and added columns win over clashing ones."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quarry.llm import align, bpe, decontaminate, html_text, licenses, manifest, minhash, mixing, quality, queries, sharding, simhash, toxicity, url_filter


def labels(docs):
    return docs.sparkSession.createDataFrame([(4, 1, 0), (5, 0, 1), (10, 1, 1)], "doc_id long, quality int, toxic int")


def benchmark(docs):
    return docs.sparkSession.createDataFrame(
        [(1, "two three FOUR"), (None, "no id"), (3, None), (4, "")], "item_id long, text string")


ADDING = {
    "mixing": lambda d: mixing.mix_sources(d, mixing.word_count(F.col("text"))),
    "quality": lambda d: quality.score_quality(d, labels(d)),
    "decontaminate": lambda d: decontaminate.find_passages(d, benchmark(d)),
    "html_text": lambda d: html_text.extract_text(d, "text"),
    "sharding": lambda d: sharding.shuffle_into_shards(d, bucket_bytes=1000),
    "url_filter": lambda d: url_filter.judge_urls(d, ["net/"], url="text"),
    "toxicity": lambda d: toxicity.score_toxicity(d, labels(d)),
    "minhash": lambda d: minhash.compare_with_edits(d, rows_per_range=3),
    "simhash": simhash.group_near_copies,
    "bpe": lambda d: bpe.encode_texts(d, bpe.read_ranks(queries.tokenizer_file("byte_bpe_50k.tiktoken"))),
    "manifest": lambda d: manifest.prove(d, "text"),
    "align": lambda d: align.rate_links(align.align_tokens(
        d, queries.tokenizer_file("byte_bpe_50k.json"), queries.tokenizer_file("piece_bpe_32k.model"))),
}


@pytest.mark.parametrize("name", ADDING)
def test_keeps_every_row(name, odd, no_rows):
    out = ADDING[name](odd)
    names = [c.lower() for c in out.columns]
    assert len(names) == len(set(names))
    assert Counter(r["doc_id"] for r in out.collect()) == Counter(r["doc_id"] for r in odd.collect())
    assert ADDING[name](no_rows).count() == 0


def test_no_license_in_odd_rows(odd, no_rows):
    assert licenses.find_notices(odd).count() == 0
    assert licenses.find_notices(no_rows).count() == 0


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stages_take_odd_rows(name, stage, spark, odd, no_rows, tmp_path):
    labels(odd).write.parquet(f"{tmp_path}/labels.parquet")
    benchmark(odd).write.parquet(f"{tmp_path}/benchmark.parquet")
    for docs in (odd, no_rows):
        out = stage(spark, docs, str(tmp_path))
        if name != "sharding":
            assert out.columns == docs.columns
        assert out.count() <= 2 * docs.count()
