"""Neighbouring word pairs against a plain Python count over odd lines built here."""

from __future__ import annotations

import re
from collections import Counter

from quarry.functions.text import PUNCTUATION, STOP_WORDS
from quarry.operators import words

LINES = ["", "   ", "one", "the cat sat on the mat", "cat, sat; the  cat sat\r",
         "\"quoted\" -- words -- here\n", "a an the", "x y x y x", "tab\tinside word"]


def python_pairs(lines):
    out = Counter()
    for line in lines:
        stripped = re.sub(r"[ \r\n]+\Z", "", line)
        toks = [] if re.fullmatch(r"[ \r\n]+", line) else re.split(r"[ \r\n]", stripped)
        kept = [w for w in (t.strip(PUNCTUATION) for t in toks) if w not in STOP_WORDS]
        out.update(zip(kept, kept[1:]))
    return out


def test_word_pairs_match_python(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(LINES)], "line_id long, value string")
    got = {(r["first"], r["second"]): r["count"] for r in words.word_pairs(df).collect()}
    assert got == dict(python_pairs(LINES))
    # ";" is not trimmed, so "sat;" is a word of its own
    assert got[("cat", "sat")] == 2 and got[("cat", "sat;")] == 1 and got[("x", "y")] == 2
