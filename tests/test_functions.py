"""Column functions checked against plain-Python versions on rows built here."""

from __future__ import annotations

import hashlib
from quarry.functions.text import PUNCTUATION, STOP_WORDS
from quarry.operators import ratings as rt
from quarry.operators import words

# odd lines: tabs, CR/LF, leading and trailing separators, punctuation-only tokens,
# inner apostrophes and hyphens, case, the stop words and a line of separators only
LINES = ["The cat sat on the mat.", "  leading and trailing  ", "tab\tinside stays",
         "line one\r\nline two\rthree\nfour", "-- [quoted] 'words' `here`, !", "don't re-use ## this",
         " \r\n ", "", "A a AN an", "dots... and <tags>"]


def python_words(line: str) -> list[str]:
    tokens = line.replace("\r", " ").replace("\n", " ").split(" ")
    while tokens and tokens[-1] == "":
        tokens.pop()            # a JVM split drops empty pieces at the end
    cleaned = [t.strip(PUNCTUATION) for t in tokens]
    return [w for w in cleaned if w not in STOP_WORDS]


def test_word_count_matches_python(spark):
    df = spark.createDataFrame([(i, "s", v) for i, v in enumerate(LINES)],
                               "line_id bigint, source string, value string")
    got = {r["word"]: r["count"] for r in words.word_count(df).collect()}
    expected: dict[str, int] = {}
    for line in LINES:
        for w in python_words(line):
            expected[w] = expected.get(w, 0) + 1
    assert got == expected
    assert "tab\tinside" in got and "don't" in got and "re-use" in got and "The" in got


def test_split_is_a_function_of_the_pair(spark):
    rows = [(u, m, 4.0) for u in range(60) for m in range(30)]
    df = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating float")
    one = {(r.user_id, r.movie_id): r.split for r in rt.labelled(df.coalesce(1)).collect()}
    many = {(r.user_id, r.movie_id): r.split for r in rt.labelled(df.repartition(7)).collect()}
    assert one == many
    counts = {s: list(one.values()).count(s) for s in ("train", "validation", "test")}
    assert 0.7 * len(rows) < counts["train"] < 0.9 * len(rows)
    assert counts["validation"] > 0 and counts["test"] > 0


def test_split_hash_is_seeded_md5(spark):
    from quarry.functions.ratings import split_hash

    df = spark.createDataFrame([(7, 11)], "user_id bigint, movie_id bigint")
    got = df.select(split_hash(42).alias("h")).first()["h"]
    assert got == hashlib.md5(b"42:7:11").hexdigest()[:8]
