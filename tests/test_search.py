"""Text search and misspellings against plain computations. The small texts are made up here."""

from __future__ import annotations

from collections import Counter

from quarry.operators import search

STOP = {"", "a", "an", "the", "this", "to", "for", "and", "##", "can", "on", "is", "in", "of", "also", "if", "with", "you", "or"}


def one_slip(a, b):
    if len(a) == len(b):
        off = [i for i in range(len(a)) if a[i] != b[i]]
        return len(off) == 1 or len(off) == 2 and off[1] == off[0] + 1 and (a[off[0]], a[off[1]]) == (b[off[1]], b[off[0]])
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_misspellings_match_a_plain_search(spark, odd_dir):
    lines = spark.read.parquet(f"{odd_dir}/text_lines.parquet")
    counts = Counter()
    for r in lines.collect():
        for token in (r["value"] or "").replace("\r", " ").replace("\n", " ").split(" "):
            counts[token.strip("\"'`,:.![]<>-").lower()] += 1
    expected = {}
    for word, n in counts.items():
        better = [(-m, other) for other, m in counts.items() if m >= 10 * n and other not in STOP and one_slip(word, other)]
        if len(word) >= 4 and word not in STOP and better:
            expected[word] = (n, min(better)[1], -min(better)[0])
    got = {r["word"]: (r["n_word"], r["suggestion"], r["n_suggestion"]) for r in search.likely_misspellings(lines).collect()}
    assert got == expected


def test_phrases_and_repeats(spark, scratch):
    lines = spark.createDataFrame([(1, "Red fish, the blue fish"), (2, "blue red red fish"), (3, "fish red"), (4, ""), (5, "a bird")],
                                  "line_id long, value string")
    search.save_index(lines, f"{scratch}/index")
    found = {r["line_id"]: r["is_phrase"] for r in search.search(spark, f"{scratch}/index", "fish BLUE fish").collect()}
    assert found == {1: True, 2: False, 3: False}
    assert search.search(spark, f"{scratch}/index", "the").count() == 0
