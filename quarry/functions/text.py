"""Tokenising and cleaning words, as the word-frequency job defines them."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens break at a space, a carriage return or a line feed; tabs do not split.
TOKEN_SEPARATORS = "[ \r\n]"

# Characters trimmed from both ends of a token (12): " ' ` , : . ! [ ] < > -
PUNCTUATION = "\"'`,:.![]<>-"

# Stop words (19), compared case-sensitively after trimming; "" removes empty tokens.
STOP_WORDS = ("", "a", "an", "the", "this", "to", "for", "and", "##", "can",
              "on", "is", "in", "of", "also", "if", "with", "you", "or")


def split_tokens(col: str | Column = "value") -> Column:
    """Array of tokens of a line, like a JVM ``split``: empty pieces at the end are dropped.

    A value of only separators gives no token; an empty value gives one empty token.
    """
    c = F.col(col) if isinstance(col, str) else col
    # \z is the very end of the text; $ would also match before a final line terminator
    stripped = F.regexp_replace(c, TOKEN_SEPARATORS + "+\\z", "")
    return (F.when(c.rlike("^" + TOKEN_SEPARATORS + "+\\z"), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, TOKEN_SEPARATORS, -1)))


def trim_punctuation(col: str | Column, punctuation: str = PUNCTUATION) -> Column:
    """Strip every character of ``punctuation`` from both ends of a token."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(punctuation))


def not_stop_word(col: str | Column, stop_words: Iterable[str] = STOP_WORDS) -> Column:
    """True when the cleaned token is kept: not empty and not a stop word."""
    c = F.col(col) if isinstance(col, str) else col
    words = sorted(set(stop_words) | {""})
    return ~c.isin(words)
