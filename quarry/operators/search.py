"""Searching lines of text through a saved index, and words that are a slip away from a common one.

Words are cleaned as in :mod:`quarry.operators.words` but compared in lower case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import not_stop_word, split_tokens, trim_punctuation

# How fast repeats of a word stop adding to a line's score, and how much long lines weigh less.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def lower_words(value: str | Column = "value") -> Column:
    """The cleaned words of a line in lower case, in order."""
    return F.filter(F.transform(split_tokens(value), lambda t: F.lower(trim_punctuation(t))), lambda w: not_stop_word(w))


def save_index(lines: DataFrame, folder: str) -> None:
    """Write the index of ``lines`` (line_id, value) to a new ``folder``: every word's lines and positions.

    ``words`` has a row for each occurrence, sorted by word, so a search reads only the row groups of its words. A
    frequent word fills several files. ``lines`` has the number of lines and their mean length in words.
    """
    cleaned = lines.select("line_id", lower_words().alias("words"))
    (cleaned.select("line_id", F.size("words").alias("length"), F.posexplode("words").alias("pos", "word"))
     .repartitionByRange("word", "line_id").sortWithinPartitions("word", "line_id", "pos").write.parquet(f"{folder}/words"))
    (cleaned.agg(F.count(F.lit(1)).alias("n_lines"), F.avg(F.size("words")).alias("mean_length"))
     .write.parquet(f"{folder}/lines"))


def most_frequent(spark: SparkSession, folder: str, k: int) -> str:
    """The ``k`` most frequent words of an index, ties to the smaller, as a text to search for."""
    counts = spark.read.parquet(f"{folder}/words").groupBy("word").count()
    return " ".join(r["word"] for r in counts.orderBy(F.desc("count"), "word").limit(k).collect())


def search(spark: SparkSession, folder: str, text: str) -> DataFrame:
    """Lines that hold a word of ``text``: ``line_id, score, is_phrase``, from the index alone.

    Each searched word adds to a line's score: more if few lines hold it, if the line repeats it and if the line is
    short (BM25). ``is_phrase`` tells whether all words of ``text`` follow each other in the line in that order; stop
    words in between don't count.
    """
    wanted = spark.range(1).select(lower_words(F.lit(text)).alias("words")).first()["words"]
    hits = spark.read.parquet(f"{folder}/words").where(F.col("word").isin(wanted))
    per_word = hits.groupBy("line_id", "word").agg(F.count(F.lit(1)).alias("f"), F.max("length").alias("length"))
    holding = per_word.groupBy("word").agg(F.count(F.lit(1)).alias("n"))  # a row for each searched word
    rarity = F.log(1 + (F.col("n_lines") - F.col("n") + 0.5) / (F.col("n") + 0.5))
    size = 1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.col("mean_length")
    score = rarity * (SATURATION + 1) * F.col("f") / (F.col("f") + SATURATION * size)
    scores = (per_word.join(F.broadcast(holding), "word").crossJoin(F.broadcast(spark.read.parquet(f"{folder}/lines")))
              .groupBy("line_id").agg(F.sum(score).alias("score")))
    # an occurrence votes for every place at which the phrase would start if this were its k-th word
    places = [F.when(F.col("word") == w, F.col("pos") - k) for k, w in enumerate(wanted)]
    starts = hits.select("line_id", F.explode(F.array_compact(F.array(*places) if places else F.array().cast("array<int>"))).alias("start"))
    phrases = (starts.groupBy("line_id", "start").count().where(F.col("count") == len(wanted))
               .select("line_id", F.lit(True).alias("found")).distinct())
    return scores.join(phrases, "line_id", "left").select("line_id", "score", F.coalesce("found", F.lit(False)).alias("is_phrase"))


def without_one(word: str) -> Column:
    """Hashes of a word and of it with each one of its characters left out: words one slip apart share one."""
    w = F.col(word)
    return F.array_distinct(F.concat(F.array(F.xxhash64(w)), F.transform(
        F.sequence(F.lit(1), F.char_length(w)), lambda i: F.xxhash64(F.concat(w.substr(F.lit(1), i - 1), w.substr(i + 1, F.char_length(w)))))))


def one_slip_apart(a: Column, b: Column) -> Column:
    """Whether inserting, removing or replacing a character, or swapping two neighbours, turns ``a`` into ``b``."""
    swapped = F.exists(F.sequence(F.lit(1), F.char_length(a) - 1), lambda i: F.concat(
        a.substr(F.lit(1), i - 1), a.substr(i + 1, F.lit(1)), a.substr(i, F.lit(1)), a.substr(i + 2, F.char_length(a))) == b)
    apart = F.levenshtein(a, b, 2)
    return (apart == 1) | ((apart == 2) & (F.char_length(a) == F.char_length(b)) & swapped)


def likely_misspellings(lines: DataFrame, times: int = 10, shortest: int = 4) -> DataFrame:
    """Words one slip away from a word at least ``times`` as frequent: ``word, n_word, suggestion, n_suggestion``.

    The most frequent such word is suggested, of equals the smallest. Only words with at least ``shortest`` characters
    are corrected. Both sides are looked up by their hashes with one character left out, so no word meets all others.
    """
    counts = lines.select(F.explode(lower_words()).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    rare = counts.where(F.char_length("word") >= shortest).select("word", F.col("n").alias("n_word"), F.explode(without_one("word")).alias("h"))
    common = counts.where((F.char_length("word") >= shortest - 1) & (F.col("n") >= times)).select(
        F.col("word").alias("suggestion"), F.col("n").alias("n_suggestion"), F.explode(without_one("word")).alias("h"))
    pairs = rare.join(common, "h").where((F.col("n_suggestion") >= times * F.col("n_word")) & (F.col("word") != F.col("suggestion")))
    best = F.min(F.struct((-F.col("n_suggestion")).alias("less"), "suggestion")).alias("best")
    return (pairs.where(one_slip_apart(F.col("word"), F.col("suggestion"))).groupBy("word", "n_word").agg(best)
            .select("word", "n_word", "best.suggestion", (-F.col("best.less")).alias("n_suggestion")))
