"""Word frequencies over a table of text lines.

A word is a token of a line (split at spaces, carriage returns and line feeds)
with punctuation trimmed from both ends, kept when it is not a stop word. All
steps are built-in expressions (``split``, ``posexplode``, ``btrim``, ``isin``), so
they run inside whole-stage code generation; counting is a two-step hash
aggregate (partial counts per task, then one shuffle by word), so a hot word
such as ``the`` adds only one row per task to the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import PUNCTUATION, STOP_WORDS, not_stop_word, split_tokens, trim_punctuation


def tokenize_lines(lines: DataFrame, value: str = "value", keys: Iterable[str] = ("line_id",)) -> DataFrame:
    """One row per token with its 0-based position in the line (``keys..., pos, token``)."""
    keys = list(keys)
    return lines.select(*keys, F.posexplode(split_tokens(value)).alias("pos", "token"))


def clean_tokens(lines: DataFrame, value: str = "value", keys: Iterable[str] = ("line_id",),
                 stop_words: Iterable[str] = STOP_WORDS, punctuation: str = PUNCTUATION) -> DataFrame:
    """Surviving words with their token position (``keys..., pos, word``)."""
    keys = list(keys)
    return (tokenize_lines(lines, value, keys)
            .select(*keys, "pos", trim_punctuation("token", punctuation).alias("word"))
            .where(not_stop_word("word", stop_words)))


def words(lines: DataFrame, value: str = "value", keys: Iterable[str] = (),
          stop_words: Iterable[str] = STOP_WORDS, punctuation: str = PUNCTUATION) -> DataFrame:
    """The cleaned words of every line, one row each, without positions."""
    keys = list(keys)
    tokens = lines.select(*keys, F.explode(split_tokens(value)).alias("token"))
    return (tokens.select(*keys, trim_punctuation("token", punctuation).alias("word"))
            .where(not_stop_word("word", stop_words)))


def word_count(lines: DataFrame, value: str = "value",
               stop_words: Iterable[str] = STOP_WORDS, punctuation: str = PUNCTUATION) -> DataFrame:
    """One row per distinct word with its number of occurrences (``word, count``)."""
    return words(lines, value, (), stop_words, punctuation).groupBy("word").count()


def word_count_by_source(lines: DataFrame, value: str = "value", source: str = "source",
                         stop_words: Iterable[str] = STOP_WORDS,
                         punctuation: str = PUNCTUATION) -> DataFrame:
    """Occurrences of each word within each source document (``source, word, count``)."""
    return words(lines, value, [source], stop_words, punctuation).groupBy(source, "word").count()


def word_pairs(lines: DataFrame, value: str = "value",
               stop_words: Iterable[str] = STOP_WORDS, punctuation: str = PUNCTUATION) -> DataFrame:
    """Occurrences of each pair of neighbouring cleaned words on a line (``first, second, count``).

    Neighbours are consecutive among the words that survive cleaning, so a stop
    word between two words does not separate them. The pairs of a line are
    built inside its row with array functions, one per word after the first,
    so no line is shuffled and a long line costs what its words cost; counting
    combines map-side like :func:`word_count`.
    """
    kept = F.filter(F.transform(split_tokens(value), lambda t: trim_punctuation(t, punctuation)),
                    lambda w: not_stop_word(w, stop_words))
    n = F.greatest(F.size(kept) - 1, F.lit(0))
    pairs = F.zip_with(F.slice(kept, 1, n), F.slice(kept, 2, n),
                       lambda a, b: F.struct(a.alias("first"), b.alias("second")))
    return (lines.select(F.explode(pairs).alias("p"))
            .groupBy(F.col("p.first").alias("first"), F.col("p.second").alias("second")).count())


def source_keywords(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most characteristic words of each source: frequent in it, rare in the others.

    A word's score is its count in the source times ``ln((N + 1) / (n + 1))``, where n of the N sources hold it;
    ties go to the smaller word. The sources of a word are counted from one row per (source, word), and the
    top-k filter on the row number lets each task drop all but its best k words before the last shuffle.
    """
    counts = word_count_by_source(lines)
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_sources"))
    total = lines.agg(F.count_distinct("source").alias("n"))
    score = F.round(F.col("count") * F.log((F.col("n") + 1) / (F.col("n_sources") + 1)), 6)
    scored = counts.join(spread, "word").crossJoin(F.broadcast(total)).withColumn("score", score)
    w = Window.partitionBy("source").orderBy(F.desc("score"), F.asc("word"))
    return (scored.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("source", "rank", "word", "count", "n_sources", "score"))


def top_words(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words ranked 1..k; ties go to the smaller word.

    ``orderBy`` + ``limit`` plan as a per-task top-k and a merge of ``k`` rows per
    task; the rank is numbered over those ``k`` rows only.
    """
    top = counts.orderBy(F.desc("count"), F.asc("word")).limit(k)
    w = Window.orderBy(F.desc("count"), F.asc("word"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "word", "count")


def count_lines(counts: DataFrame) -> DataFrame:
    """Format counts as ``(word,count)`` text lines, with no escaping."""
    return counts.select(F.format_string("(%s,%d)", F.col("word"), F.col("count")).alias("value"))
