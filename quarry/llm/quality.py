"""Quality scores from document statistics: a kernel ridge model, calibrated to probabilities."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.columns import quoted
from quarry.session import ensure_checkpoint_dir

#: Random Fourier features, the kernel's width in standard deviations, the ridge and the calibration bins.
FEATURES, KERNEL, RIDGE, BINS = 128, 3.0, 1e-3, 500

_CLASSES = {
    "upper": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "lower": "abcdefghijklmnopqrstuvwxyz", "digit": "0123456789",
    "stop": ".,;:?'\"()-", "shout": "!", "bar": "|", "symbol": "#$%&*+/<=>@[\\]^_`{}~", "line": "\n", "space": " \t\r"}
_TABLE = np.full(256, len(_CLASSES))
for _i, _chars in enumerate(_CLASSES.values()):
    _TABLE[[ord(c) for c in _chars]] = _i


def statistics(text: str) -> list[float]:
    """What a text looks like: length, kinds of characters, word lengths and repetition of words and lines."""
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    kinds = np.bincount(_TABLE, np.bincount(raw, minlength=256), len(_CLASSES) + 1) / max(1, len(raw))
    words, lines = text.split(), text.split("\n")
    n = max(1, len(words))
    counts = Counter(words)
    pairs = len(set(zip(words, words[1:]))) / max(1, n - 1)
    capital = sum(map(str.isupper, words)) / n
    return [np.log1p(len(text)), np.log1p(n), len(text) / n, *np.sqrt(kinds), capital, len(counts) / n, pairs,
            max(counts.values(), default=0) / n, len(set(lines)) / len(lines)]


STATISTICS = len(statistics(""))


@dataclass(frozen=True)
class Model:
    """Scaling of the statistics, the random features, their ridge weights and the calibration curve."""

    middle: np.ndarray
    spread: np.ndarray
    turns: np.ndarray
    shifts: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        """Cosines whose products average to a Gaussian kernel of the scaled statistics, and a constant."""
        scaled = np.clip((stats - self.middle) / self.spread, -8, 8)
        waves = np.sqrt(2 / FEATURES) * np.cos(scaled @ self.turns + self.shifts)
        return np.hstack([waves, np.ones((len(stats), 1))])

    def ridge(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.ridge(stats), self.raw, self.calibrated)


def rising(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The rising curve nearest to ``values``: neighbours that fall are pooled into their mean."""
    pools: list[list[float]] = []
    for value, weight in zip(values, weights):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            v, w, n = pools.pop()
            last = pools[-1]
            last[0] = (last[0] * last[1] + v * w) / (last[1] + w)
            last[1], last[2] = last[1] + w, last[2] + n
    return np.repeat([p[0] for p in pools], [int(p[2]) for p in pools])


def fit_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 7) -> Model:
    """A model of ``labels`` (key, quality: 0 or 1) over all labelled texts of ``docs``.

    Each task sums the normal equations of its rows, so what reaches the driver has a fixed size. The ridge
    scores are then calibrated on the same rows by isotonic regression over ``BINS`` score bins. Without
    labels every text scores 0.5.
    """
    ensure_checkpoint_dir(docs.sparkSession)

    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(t) for t in texts.fillna("")])

    known = labels.where(F.col("quality").isin(0, 1)).select(F.col(key).alias("id"), F.col("quality").cast("double"))
    # measured before the join, so that it may shuffle statistics but never texts
    rows = (docs.select(F.col(key).alias("id"), measured(text).alias("stats")).join(known, "id")
            .select("stats", "quality").checkpoint())
    moments = rows.select(F.posexplode("stats").alias("i", "x")).groupBy("i").agg(
        F.avg("x").alias("middle"), F.stddev_pop("x").alias("spread")).collect()
    draw = np.random.default_rng(seed)
    middle, spread = np.zeros(STATISTICS), np.ones(STATISTICS)
    for r in moments:
        middle[r["i"]], spread[r["i"]] = r["middle"], max(r["spread"], 1e-3)
    model = Model(middle, spread, draw.normal(0, 1 / KERNEL, (STATISTICS, FEATURES)),
                  draw.uniform(0, 2 * np.pi, FEATURES), np.zeros(FEATURES + 1), np.zeros(1), np.full(1, 0.5))
    if not moments:
        return model

    def equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            if len(batch):
                x = model.features(np.stack(batch["stats"]))
                total += x.T @ np.column_stack([x, batch["quality"]])
        yield pd.DataFrame({"cell": np.arange(total.size), "value": total.ravel()})

    total = np.zeros((FEATURES + 1) * (FEATURES + 2))
    for r in rows.mapInPandas(equations, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value")).collect():
        total[r["cell"]] = r["value"]
    total = total.reshape(FEATURES + 1, FEATURES + 2)
    penalty = RIDGE * total[-1, -2] * np.diag([1.0] * FEATURES + [0.0])
    weights = np.linalg.solve(total[:, :-1] + penalty + 1e-9 * np.eye(FEATURES + 1), total[:, -1])
    model = Model(middle, spread, model.turns, model.shifts, weights, model.raw, model.calibrated)

    @F.pandas_udf("double")
    def ridge(stats: pd.Series) -> pd.Series:
        return pd.Series(model.ridge(np.stack(stats))) if len(stats) else pd.Series([], dtype=float)

    scored = rows.select(ridge("stats").alias("raw"), "quality")
    bins = sorted(scored.groupBy(F.round(F.least(F.greatest("raw", F.lit(-1.0)), F.lit(2.0)) * (BINS // 3)).alias("bin")).agg(
        F.avg("raw").alias("raw"), F.avg("quality").alias("quality"), F.count("*").alias("n")).collect())
    curve = rising(np.array([b["quality"] for b in bins]), np.array([float(b["n"]) for b in bins]))
    return Model(middle, spread, model.turns, model.shifts, weights, np.array([b["raw"] for b in bins]), curve)


def quality(text: Column, model: Model) -> Column:
    """Score of each whole text from 0 to 1, higher if more likely good. A null text counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([statistics(t) for t in texts.fillna("")]).reshape(-1, STATISTICS)))

    return score(text)


def score_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with a quality score, learned from ``labels`` (see :func:`fit_quality` and :func:`quality`).

    Repeated rows score alike. An empty table gives an empty table. A column of ``docs`` named score is replaced.
    """
    model = fit_quality(docs, labels, key, text)
    kept = [F.col(quoted(c)) for c in docs.columns if c.lower() != "score"]
    return docs.select(*kept, quality(F.col(text), model).alias("score"))
