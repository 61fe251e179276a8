"""Rows that every corpus operator must take: nulls, blanks, repeats, clashing column names and no rows."""

from __future__ import annotations

import pytest

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "ROW string, score string, Shard string, size string, bucket string, rank string, found string")


def document(doc_id, text, source="a"):
    return (doc_id, text, "en", source, len(text or ""), *"uvwxyz", "q")


@pytest.fixture(scope="session")
def odd_rows():
    long_text = " ".join(f"word{i}" for i in range(30_000))
    same = document(5, "one two three four five six seven", "b")
    return [document(1, None), document(2, ""), document(3, " \t\n "), document(4, "a"), same, same,
            document(None, "no id here at all"), document(7, "no source", None), document(8, long_text),
            document(9, "Ünïcode 你好 😀 \x00 text, with odd characters"), document(10, "one two three four five six seven")]


@pytest.fixture(scope="session")
def odd(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA)


@pytest.fixture(scope="session")
def no_rows(spark):
    return spark.createDataFrame([], SCHEMA)
