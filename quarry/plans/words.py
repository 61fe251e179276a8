"""Word-frequency jobs over the ``text_lines`` table (line_id, source, value).

The ``*_SQL`` constants state the same results in plain SQL over the table
registered under its own name; the tests run them on DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import search, sketches, words
from quarry.session import run_folder
from quarry.sources.tables import read_table


def text_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token of every text line, with its position."""
    return words.tokenize_lines(text_table(spark, data_dir))


def clean_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens trimmed of punctuation with stop words dropped, keeping their positions."""
    return words.clean_tokens(text_table(spark, data_dir))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each cleaned word occurs over all lines."""
    return words.word_count(text_table(spark, data_dir))


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent cleaned words."""
    return words.top_words(words.word_count(text_table(spark, data_dir)), k=10)


def word_count_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned word counts per source document."""
    return words.word_count_by_source(text_table(spark, data_dir))


def word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of neighbouring cleaned words on a line, with how often it occurs."""
    return words.word_pairs(text_table(spark, data_dir))


def distinct_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The estimated number of distinct cleaned words."""
    return sketches.distinct_words_estimate(words.words(text_table(spark, data_dir)))


def frequent_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words reaching a share of all occurrences, with their counts."""
    return sketches.frequent_items(words.words(text_table(spark, data_dir)), "word",
                                   support=0.001, error=0.0005).withColumnRenamed("item", "word")


# Tokens of each line: split at space, CR and LF after dropping trailing separators;
# a value of only separators has no token, an empty value one empty token.
_TOKENS_CTE = r"""
WITH arrs AS (
  SELECT line_id, source,
         CASE WHEN regexp_full_match(value, '[ \r\n]+') THEN []::VARCHAR[]
              ELSE string_split_regex(regexp_replace(value, '[ \r\n]+$', ''), '[ \r\n]')
         END AS toks
  FROM text_lines),
tokens AS (
  SELECT line_id, source, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos,
         unnest(toks) AS token FROM arrs),
cleaned AS (
  SELECT line_id, source, pos, trim(token, '"''`,:.![]<>-') AS word FROM tokens),
kept AS (
  SELECT * FROM cleaned
  WHERE word NOT IN ('', 'a', 'an', 'the', 'this', 'to', 'for', 'and', '##', 'can', 'on', 'is',
                     'in', 'of', 'also', 'if', 'with', 'you', 'or'))
""".replace(r"\r", "' || chr(13) || '").replace(r"\n", "' || chr(10) || '")

TOKENIZE_LINES_SQL = _TOKENS_CTE + "SELECT line_id, pos, token FROM tokens"

CLEAN_TOKENS_SQL = _TOKENS_CTE + "SELECT line_id, pos, word FROM kept"

WORD_COUNT_SQL = _TOKENS_CTE + "SELECT word, COUNT(*) AS count FROM kept GROUP BY word"

WORD_PAIRS_SQL = _TOKENS_CTE + """
, pairs AS (
  SELECT word AS first, LEAD(word) OVER (PARTITION BY line_id ORDER BY pos) AS second FROM kept)
SELECT first, second, COUNT(*) AS count FROM pairs WHERE second IS NOT NULL GROUP BY first, second
"""

TOP_WORDS_SQL = _TOKENS_CTE + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM (SELECT word, COUNT(*) AS count FROM kept GROUP BY word)
ORDER BY count DESC, word LIMIT 10
"""

WORD_COUNT_BY_SOURCE_SQL = _TOKENS_CTE + """
SELECT source, word, COUNT(*) AS count FROM kept GROUP BY source, word
"""

WORD_COUNT_LINES_SQL = _TOKENS_CTE + """
SELECT '(' || word || ',' || CAST(COUNT(*) AS VARCHAR) || ')' AS value FROM kept GROUP BY word
"""


def source_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most characteristic words of every source document."""
    return words.source_keywords(read_table(spark, data_dir, "text_lines"))


SOURCE_KEYWORDS_SQL = _TOKENS_CTE + """
, counts AS (SELECT source, word, COUNT(*) AS count FROM kept GROUP BY source, word),
scored AS (
  SELECT source, word, count, COUNT(*) OVER (PARTITION BY word) AS n_sources,
         round(count * ln(((SELECT COUNT(DISTINCT source) FROM text_lines) + 1)
                          / (COUNT(*) OVER (PARTITION BY word) + 1)), 6) AS score
  FROM counts)
SELECT source, rank, word, count, n_sources, score FROM (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY source ORDER BY score DESC, word) AS INTEGER) AS rank FROM scored)
WHERE rank <= 10
"""


def text_search(spark: SparkSession, data_dir: str, text: str | None = None, index: str | None = None) -> DataFrame:
    """Lines of text that hold a word of ``text``, scored, with whether they hold all of it as a phrase.

    Answers come from the saved ``index`` alone; without one the lines are indexed first. By default the two most
    frequent words are searched for.
    """
    if index is None:
        index = run_folder(spark, "text_index")
        search.save_index(text_table(spark, data_dir), index)
    return search.search(spark, index, search.most_frequent(spark, index, 2) if text is None else text)


def likely_misspellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rare words that are one slip away from a word ten times as frequent, with that word."""
    return search.likely_misspellings(text_table(spark, data_dir))


_LOWER_CTE = _TOKENS_CTE + """
, lowered AS (
  SELECT line_id, pos, lower(word) AS word FROM cleaned
  WHERE lower(word) NOT IN ('', 'a', 'an', 'the', 'this', 'to', 'for', 'and', '##', 'can', 'on', 'is',
                            'in', 'of', 'also', 'if', 'with', 'you', 'or')),
placed AS (SELECT line_id, word, ROW_NUMBER() OVER (PARTITION BY line_id ORDER BY pos) AS pos FROM lowered),
frequent AS (SELECT word, COUNT(*) AS n FROM placed GROUP BY word)
"""

TEXT_SEARCH_SQL = _LOWER_CTE + """
, wanted AS (SELECT word, ROW_NUMBER() OVER (ORDER BY n DESC, word) AS k FROM frequent ORDER BY n DESC, word LIMIT 2),
lengths AS (SELECT line_id, COUNT(*) AS len FROM placed GROUP BY line_id),
total AS (SELECT COUNT(*) AS n_lines, (SELECT COUNT(*) FROM placed) / COUNT(*) AS mean_len FROM text_lines),
hits AS (SELECT line_id, p.word, COUNT(*) AS f FROM placed p JOIN wanted USING (word) GROUP BY line_id, p.word),
holding AS (SELECT word, COUNT(*) AS n FROM hits GROUP BY word),
phrases AS (SELECT DISTINCT a.line_id FROM placed a JOIN placed b ON a.line_id = b.line_id AND b.pos = a.pos + 1
            WHERE a.word = (SELECT word FROM wanted WHERE k = 1) AND b.word = (SELECT word FROM wanted WHERE k = 2))
SELECT line_id, SUM(ln(1 + (n_lines - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * len / mean_len))) AS score,
       line_id IN (SELECT line_id FROM phrases) AS is_phrase
FROM hits JOIN holding USING (word) JOIN lengths USING (line_id), total GROUP BY line_id
"""


def load_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files below ``path``, one ``value`` row each."""
    from quarry.sources.files import read_text_lines
    return read_text_lines(spark, path).select("value")


def save_word_counts(counts: DataFrame, out_path: str) -> DataFrame:
    """Write ``(word,count)`` lines to the new folder ``out_path`` and return them read back.

    The write fails when the folder already exists, so a finished run is never
    overwritten by accident.
    """
    from quarry.sources.files import read_text_lines, write_text_lines
    write_text_lines(words.count_lines(counts), out_path)
    return read_text_lines(counts.sparkSession, out_path)


def word_frequency_job(spark: SparkSession, in_path: str, out_path: str, k: int = 10) -> DataFrame:
    """Read text files, count cleaned words, save every count and show the ``k`` most frequent.

    Returns the counts as read back from ``out_path``'s lines, parsed into
    ``word, count``: a word is everything between the first ``(`` and the last comma.
    """
    saved = save_word_counts(words.word_count(load_text_lines(spark, in_path)), out_path)
    counts = saved.selectExpr(
        "substring(value, 2, length(value) - 2) AS body").selectExpr(
        "substring(body, 1, length(body) - locate(',', reverse(body))) AS word",
        "CAST(substring_index(body, ',', -1) AS BIGINT) AS count")
    words.top_words(counts, k).show(k, truncate=False)
    return counts
