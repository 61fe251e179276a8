"""Toxicity scores from subword vectors averaged into a linear softmax."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.columns import quoted

#: Hashed character n-grams, vector length, n-gram lengths and words to a passage.
SLOTS, WIDTH, GRAMS, PASSAGE = 1 << 18, 8, (3, 4, 5, 6, 7), 2
#: About so many clean and toxic labelled texts are learned from, of at most so many characters each.
SAMPLE, SAMPLE_CHARS = (2500, 1000), 4000
#: Rounds that learn from passages drawn at random, and the step size.
START, RATE = 30, 0.3
#: Characters scored at once, which bounds a task's memory.
BLOCK = 1 << 20


@dataclass(frozen=True)
class Model:
    """``slots``: what each n-gram adds to the log-odds of "toxic"; ``bias``: where they start."""

    slots: np.ndarray
    bias: float

    def score(self, texts: list[str]) -> np.ndarray:
        """Toxicity of each text from 0 to 1: that of its most toxic passage."""
        words = Words(texts)
        passages, owner = words.passages()
        odds = words.passage_means(self.slots, passages) + self.bias
        top = np.full(len(texts), min(0.0, self.bias))
        if len(odds):
            first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            top[owner[first]] = np.maximum.reduceat(odds, first)
        return 1 / (1 + np.exp(-np.clip(top, -30, 30)))


class Words:
    """The words of some texts with their hashed character n-grams.

    All texts are laid out as one row of characters in which everything but letters and digits is one mark,
    so an n-gram that starts or ends with the mark stands for the start or end of a word.
    """

    def __init__(self, texts: list[str]):
        lowered = [t.lower() for t in texts]
        chars = np.frombuffer(("\n" + "\n".join(lowered) + "\n").encode("utf-32-le", "replace"), np.uint32)
        inside = ((chars >= 97) & (chars <= 122)) | ((chars >= 48) & (chars <= 57)) | (
            (chars >= 0xAA) & ((chars < 0x2000) | (chars > 0x206F)))
        self.chars = np.where(inside, chars, 1).astype(np.uint32)
        self.marks = np.cumsum(~inside, dtype=np.int32)
        edges = np.diff(inside.astype(np.int8))
        self.starts, self.ends = np.flatnonzero(edges == 1) + 1, np.flatnonzero(edges == -1) + 1
        texts_at = np.cumsum([1, *(len(t) + 1 for t in lowered)])
        self.owner = np.searchsorted(texts_at, self.starts, "right") - 1

    def grams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram length: the slot at every position, and whether the n-gram lies in one word."""
        hashed = self.chars.copy()
        for n in range(2, max(GRAMS) + 1):
            if len(self.chars) < n:
                return
            hashed = hashed[:-1] * np.uint32(0x9E3779B1) + self.chars[n - 1:]
            if n in GRAMS:
                # the characters between the first and the last are all of one word
                whole = self.marks[n - 2:len(self.marks) - 1] == self.marks[1:len(self.marks) - n + 2]
                whole &= self.chars[1:len(self.chars) - n + 2] != 1
                yield (hashed ^ (hashed >> np.uint32(15))) % np.uint32(SLOTS), whole

    def passages(self) -> tuple[np.ndarray, np.ndarray]:
        """The first word of every passage, and the text that it belongs to."""
        if not len(self.owner):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        first = np.flatnonzero(np.r_[True, self.owner[1:] != self.owner[:-1]])
        place = np.arange(len(self.owner)) - np.repeat(first, np.diff(np.r_[first, len(self.owner)]))
        begins = np.flatnonzero(place % PASSAGE == 0)
        return begins, self.owner[begins]

    def passage_means(self, slots: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """The mean over a passage's words of the mean of ``slots`` over a word's n-grams."""
        if not len(begins):
            return np.zeros(0)
        total, count = np.zeros(len(self.chars) + 1), np.zeros(len(self.chars) + 1)
        for slot, whole in self.grams():
            total[1:len(slot) + 1] += np.where(whole, slots[slot], 0)
            count[1:len(slot) + 1] += whole
        bounds = np.stack([self.starts, self.ends], 1).ravel()
        word = np.add.reduceat(total, bounds)[::2] / np.maximum(np.add.reduceat(count, bounds)[::2], 1)
        return np.add.reduceat(word, begins) / np.diff(np.r_[begins, len(word)])

    def passage_grams(self, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Passage, slot and weight of every n-gram, by passage; a passage's weights add up to 1."""
        slots = np.zeros((len(self.chars), len(GRAMS)), np.int32)
        held = np.zeros(slots.shape, bool)
        for k, (slot, whole) in enumerate(self.grams()):
            slots[1:len(slot) + 1, k], held[1:len(slot) + 1, k] = slot, whole
        counts = held.sum(1, dtype=np.int32)
        word = np.repeat(np.arange(len(self.starts), dtype=np.int32), np.add.reduceat(counts, self.starts))
        passage_of = np.repeat(np.arange(len(begins), dtype=np.int32), np.diff(np.r_[begins, len(self.starts)]))
        each = 1 / np.maximum(np.bincount(word, minlength=len(self.starts)), 1) / np.bincount(passage_of)[passage_of]
        return passage_of[word], slots[held], each.astype(np.float32)[word]


def fit(texts: list[str], toxic: np.ndarray, rounds: int = 100, seed: int = 3) -> Model:
    """Train n-gram vectors and the softmax over them together, by gradient steps on labelled texts.

    A label holds for a text; mostly a few words make it toxic. So after a start on all passages, every
    round learns from the passage of each text that the model finds most toxic.
    """
    draw = np.random.default_rng(seed)
    words = Words(texts)
    begins, owner = words.passages()
    if not len(begins) or len(set(toxic)) < 2:
        share = float(np.clip(np.mean(toxic) if len(toxic) else 0.0, 1e-3, 1 - 1e-3))
        return Model(np.zeros(SLOTS), float(np.log(share / (1 - share))))
    passage, slot, weight = words.passage_grams(begins)
    filled = np.flatnonzero(np.r_[True, passage[1:] != passage[:-1]])
    owner, span = owner[passage[filled]], np.r_[filled, len(passage)]  # one-letter words may have no n-gram
    begins = begins[passage[filled]]
    del passage, words
    vectors = draw.normal(0, 0.1, (SLOTS, WIDTH))
    softmax, bias = draw.normal(0, 0.1, (WIDTH, 2)), np.zeros(2)
    steps = [np.full(SLOTS, 1e-6), np.full((WIDTH, 2), 1e-6), np.full(2, 1e-6)]
    label = np.eye(2)[toxic.astype(int)]
    share = np.bincount(toxic.astype(int), minlength=2) / len(toxic)
    first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
    for turn in range(rounds):
        if turn < START:
            chosen = np.unique(draw.integers(first, np.r_[first[1:], len(begins)], (2, len(first))))
        else:
            pulls = (vectors @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32)[slot]
            pulls *= weight
            odds = np.add.reduceat(pulls, span[:-1])
            top = np.maximum.reduceat(odds, first)
            ties = np.flatnonzero(odds == np.repeat(top, np.diff(np.r_[first, len(begins)])))
            chosen = ties[np.unique(owner[ties], return_index=True)[1]]
        lengths = span[chosen + 1] - span[chosen]
        rows = np.repeat(np.arange(len(chosen)), lengths)
        at = np.arange(lengths.sum()) + np.repeat(span[chosen] - np.r_[0, np.cumsum(lengths)[:-1]], lengths)
        s, w = slot[at], weight[at][:, None]
        mean = np.stack([np.bincount(rows, (w[:, 0] * vectors[s, k]), len(chosen)) for k in range(WIDTH)], 1)
        logits = mean @ softmax + bias
        p = np.exp(logits - logits.max(1, keepdims=True))
        p /= p.sum(1, keepdims=True)
        wrong = (p - label[owner[chosen]]) / len(chosen) / (2 * share[toxic[owner[chosen]].astype(int)])[:, None]
        back = wrong @ softmax.T
        used, where = np.unique(s, return_inverse=True)
        pull = np.stack([np.bincount(where, w[:, 0] * back[rows, k], len(used)) for k in range(WIDTH)], 1)
        for values, grad, kept, rate in ((softmax, mean.T @ wrong, steps[1], 0.3), (bias, wrong.sum(0), steps[2], 0.1)):
            kept += grad ** 2
            values -= rate * grad / np.sqrt(kept)
        steps[0][used] += (pull ** 2).mean(1)
        vectors[used] -= RATE * pull / np.sqrt(steps[0][used])[:, None]
    return Model((vectors @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def blocks(texts: list[str], most: int = BLOCK) -> Iterator[tuple[list[int], list[str]]]:
    """``texts`` in groups of about ``most`` characters, with the place of each; longer ones are cut at a space."""
    owners: list[int] = []
    held: list[str] = []
    room = most
    for i, text in enumerate(texts):
        at = 0
        while at < len(text):
            end = len(text)
            if end - at > room:
                end = text.rfind(" ", at, at + room) + 1 or at + room
                end = at + room if end <= at else end
            if end - at <= room or not held:
                owners.append(i)
                held.append(text[at:end])
                room -= end - at
                at = end
            if room < most // 8:
                yield owners, held
                owners, held, room = [], [], most
    if held:
        yield owners, held


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> Model:
    """A model of ``labels`` (key, toxic: 0 or 1) over the texts of ``docs``.

    It learns from a bounded sample of the labelled texts, drawn by a hash of the key: about ``SAMPLE`` clean
    and toxic ones of at most ``SAMPLE_CHARS`` characters. Without labels of both kinds it scores every text
    alike, by the share of toxic labels.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).select(F.col(key).alias("id"), "toxic")
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    draw = F.pmod(F.xxhash64(F.lit(11), "id"), F.lit(1 << 30)) / float(1 << 30)
    share = F.when(F.col("toxic") == 1, SAMPLE[1] / counts.get(1, 1)).otherwise(SAMPLE[0] / counts.get(0, 1))
    drawn = known.where(draw < share)
    rows = (docs.select(F.col(key).alias("id"), F.col(text).alias("text")).where(F.length("text") <= SAMPLE_CHARS)
            .join(F.broadcast(drawn), "id").select("id", "text", "toxic").collect())
    rows.sort(key=lambda r: (r["id"], r["text"], r["toxic"]))
    return fit([r["text"] for r in rows], np.array([r["toxic"] for r in rows], int))


def toxicity(text: Column, model: Model) -> Column:
    """Score of each whole text from 0 to 1, higher if more likely toxic. Null and wordless texts have no toxic
    passage and score at most 0.5."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts = batch.fillna("").tolist()
            top = np.full(len(texts), model.score([""])[0])
            seen = np.zeros(len(texts), bool)
            for owners, held in blocks(texts):
                for i, value in zip(owners, model.score(held)):
                    top[i] = max(top[i], value) if seen[i] else value
                    seen[i] = True
            yield pd.Series(top)

    return score(text)


def score_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with a toxicity score, learned from ``labels`` (see :func:`fit_toxicity` and :func:`toxicity`).

    Repeated rows score alike. An empty table gives an empty table. A column of ``docs`` named score is replaced.
    """
    model = fit_toxicity(docs, labels, key, text)
    kept = [F.col(quoted(c)) for c in docs.columns if c.lower() != "score"]
    return docs.select(*kept, toxicity(F.col(text), model).alias("score"))
