"""Bounded-memory estimates: distinct counts, quantiles and frequent items.

Distinct counts use Spark's HyperLogLog sketches (``hll_sketch_agg``): a group's
sketch starts small and stops growing at a fixed size, and partial sketches merge across tasks, so a movie holding a third of all rows costs no more memory
than any other. Quantiles use ``percentile_approx`` (a Greenwald-Khanna summary
per group, also merged from partial summaries).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct estimates: 1 % (2^14 registers, some
# KB for a large group), which keeps estimates well inside a 5 % error bound.
DISTINCT_RSD = 0.01

# percentile_approx accuracy: rank error at most n / accuracy (0.01 % of n).
QUANTILE_ACCURACY = 10000


def distinct_estimate(df: DataFrame, keys: Sequence[str], column: str, name: str,
                      rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per group of ``keys``, an estimate of the number of distinct non-null ``column`` values."""
    registers = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))
    sketch = F.hll_sketch_agg(column, registers)
    est = F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double").alias(name)
    return df.groupBy(*keys).agg(est) if keys else df.agg(est)


def distinct_words_estimate(words: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """One row: ``est_words``, the estimated number of distinct words."""
    return distinct_estimate(words, [], "word", "est_words", rsd)


def quantiles(df: DataFrame, keys: Sequence[str], column: str, probabilities: Sequence[float],
              names: Sequence[str], accuracy: int = QUANTILE_ACCURACY,
              count_name: str | None = None) -> DataFrame:
    """Per group, values of ``column`` at the given probabilities (rank error <= n / accuracy).

    Each returned value is one of the group's own values.
    """
    q = F.percentile_approx(column, list(probabilities), accuracy)
    aggs = [q.alias("_q")]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [*keys] + ([count_name] if count_name else [])
    return out.select(*cols, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def frequent_items(items: DataFrame, column: str, support: float = 0.001,
                   error: float = 0.0005) -> DataFrame:
    """Items whose share of all occurrences reaches ``support``, with their estimated counts.

    One pass with a sketch of fixed size per task, merged at the end: distinct items are never shuffled. An estimate is
    off by at most about half of ``error`` times the occurrences. Every item with a share of at least ``support`` is
    returned and nothing below ``support - error``.
    """
    tracked = 1 << math.ceil(math.log2(8 / error))
    least = support - error / 2
    found = items.agg(F.count(column).alias("total"), F.expr(f"approx_top_k(`{column}`, {math.ceil(1 / least)}, {tracked})").alias("top"))
    return (found.select("total", F.explode("top").alias("t")).where(F.col("t.count") >= F.col("total") * F.lit(least))
            .select("t.item", F.col("t.count").alias("est_count")))
