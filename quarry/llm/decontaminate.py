"""Finding and cutting benchmark passages in training texts with an FM-index per shard."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.columns import unpack, whole_row
from quarry.session import ensure_checkpoint_dir

#: Words of a test phrase, words indexed at once, and the distance of sampled suffix positions.
PHRASE, SHARD_WORDS, SAMPLED = 10, 1 << 20, 8
#: A larger benchmark is searched for in parts of so many words, since every task holds a part's phrases.
MOST_BENCHMARK_WORDS = 5_000_000

#: Runs of digits, letters and bytes of non-ASCII characters, in lower-cased UTF-8.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def words_of(text: str) -> list[bytes]:
    return WORD.findall(text.encode("utf-8", "replace").lower())


@dataclass(frozen=True)
class Phrases:
    """Test phrases by length: rows of word numbers, with the items that each phrase comes from."""

    numbers: dict[bytes, int]
    by_length: dict[int, tuple[np.ndarray, list[list[str]]]]

    @staticmethod
    def of(items: list[tuple[str, str]], length: int = PHRASE) -> Phrases:
        numbers: dict[bytes, int] = {}
        found: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            row = [numbers.setdefault(w, len(numbers) + 1) for w in words_of(text)]
            for i in range(max(1, len(row) - length + 1) if row else 0):
                found.setdefault(tuple(row[i:i + length]), set()).add(item)
        by_length = {}
        for n in sorted({len(p) for p in found}):
            own = [p for p in found if len(p) == n]
            by_length[n] = np.array(own), [sorted(found[p]) for p in own]
        return Phrases(numbers, by_length)


class Wavelet:
    """Ranks in a sequence of numbers: one row of bits per binary digit, each sorted by the digits before."""

    def __init__(self, values: np.ndarray):
        self.digits = int(values.max(initial=0)).bit_length() or 1
        self.ones, self.zeros = [], []
        for d in reversed(range(self.digits)):
            bits = (values >> d) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(bits)]).astype(np.int32))
            self.zeros.append(len(values) - int(self.ones[-1][-1]))
            values = np.concatenate([values[bits == 0], values[bits == 1]])

    def rank(self, value: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often ``value`` stands before ``end``."""
        start = np.zeros_like(end)
        for d, ones, zeros in zip(reversed(range(self.digits)), self.ones, self.zeros):
            one = ((value >> d) & 1).astype(bool)
            start = np.where(one, zeros + ones[start], start - ones[start])
            end = np.where(one, zeros + ones[end], end - ones[end])
        return end - start


class FmIndex:
    """Backward search in ``words`` (numbers from 1; 0 separates), which must start and end with 0."""

    def __init__(self, words: np.ndarray):
        n = len(words)
        breaks = np.flatnonzero(words == 0)
        order_key = words.astype(np.int64) + len(breaks)
        order_key[breaks] = np.arange(len(breaks))  # no two separators are equal: no match runs across one
        suffixes, span = np.argsort(order_key, kind="stable"), 1
        rank = np.empty(n, np.int64)
        while True:
            sorted_keys = order_key[suffixes]
            rank[suffixes] = np.cumsum(np.r_[0, sorted_keys[1:] != sorted_keys[:-1]])
            if rank[suffixes[-1]] == n - 1:
                break
            order_key = rank * (n + 1)
            order_key[:-span] += rank[span:] + 1
            suffixes = np.argsort(order_key, kind="stable")
            span *= 2
        before = words[suffixes - 1]
        self.before, self.wavelet = before, Wavelet(before)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(words))])
        self.known = (suffixes % SAMPLED == 0) | (before == 0)
        self.sample = suffixes[self.known]
        self.samples = np.cumsum(self.known) - 1

    def step(self, word: np.ndarray, row: np.ndarray) -> np.ndarray:
        return self.first[word] + self.wavelet.rank(word, row)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence of every phrase: its row in ``phrases`` and its position."""
        alive = np.flatnonzero((phrases < len(self.first) - 1).all(1))
        low, high = np.zeros(len(alive), np.int64), np.full(len(alive), len(self.before))
        for column in reversed(range(phrases.shape[1])):
            word = phrases[alive, column]
            low, high = self.step(word, low), self.step(word, high)
            left = low < high
            alive, low, high = alive[left], low[left], high[left]
        count = high - low
        row = np.repeat(low - np.r_[0, np.cumsum(count)[:-1]], count) + np.arange(count.sum())
        return np.repeat(alive, count), self.locate(row)

    def locate(self, row: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: walk back to the nearest one whose position was kept."""
        row, walked = row.copy(), np.zeros(len(row), np.int64)
        todo = np.flatnonzero(~self.known[row])
        while len(todo):
            row[todo] = self.step(self.before[row[todo]], row[todo])
            walked[todo] += 1
            todo = todo[~self.known[row[todo]]]
        return self.sample[self.samples[row]] + walked


def benchmark_parts(items: list[tuple[str, str]], length: int, most: int) -> Iterator[list[tuple[str, str]]]:
    """``items`` in parts of about ``most`` words, at least one; a longer item is cut so that no phrase is lost."""
    held: list[tuple[str, str]] = []
    size = 0
    for item, text in items:
        words = words_of(text)
        for at in range(0, max(1, len(words) - length + 1), most):
            piece = words[at:at + most + length - 1]
            if held and size + len(piece) > most:
                yield held
                held, size = [], 0
            held.append((item, b" ".join(piece).decode()))
            size += len(piece)
    yield held


def search_texts(texts: list[str], phrases: Phrases, earlier: Iterable[tuple[list[str], list[tuple[int, int]]]] = (),
                 ) -> list[tuple[int, int, list[str], list[tuple[int, int]]]]:
    """For every text: its words, the words hit, the items found and the character spans to cut.

    Only runs of benchmark words that are long enough for the shortest phrase can hold one; the index is built
    over those, with a separator between them. ``earlier`` has the items and spans already found in each text, which
    are merged with the new ones.
    """
    found = [words_of(t) for t in texts]
    sizes = np.array([len(w) for w in found], np.int64)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    number = np.concatenate([np.fromiter(map(phrases.numbers.get, w, repeat(0)), np.int32, len(w)) for w in found]
                            + [np.zeros(0, np.int32)])
    doc = np.repeat(np.arange(len(texts)), sizes)
    edge = np.r_[True, (number[1:] == 0) | (number[:-1] == 0) | (doc[1:] != doc[:-1])] if len(number) else np.zeros(0, bool)
    run_at = np.flatnonzero(edge)
    length = np.diff(np.r_[run_at, len(number)])
    held = (length >= min(phrases.by_length, default=1)) & (number[run_at] > 0) if len(run_at) else np.zeros(0, bool)
    run_at, length = run_at[held], length[held]
    change, pairs = np.zeros(len(number) + 1, np.int64), []
    if len(run_at) and phrases.by_length:
        # each run is laid out behind a separator; ``place`` leads back to the word in the texts
        place = np.repeat(run_at - np.r_[0, np.cumsum(length + 1)[:-1]] - 1, length + 1) + np.arange((length + 1).sum())
        separators = np.r_[0, np.cumsum(length + 1)[:-1]]
        laid = number[np.maximum(place, 0)]
        laid[separators] = 0
        index = FmIndex(np.r_[laid, 0].astype(np.int64))
        for n, (rows, items) in phrases.by_length.items():
            phrase, at = index.search(rows)
            at = place[at]
            np.add.at(change, at, 1)
            np.add.at(change, at + n, -1)
            pairs += [(d, p, items) for d, p in np.unique(np.stack([doc[at], phrase], 1), axis=0).tolist()]
    owned: dict[int, set[str]] = {}
    for i, (items, spans) in enumerate(earlier):
        for begin, end in spans:
            change[starts[i] + len(words_of(texts[i][:begin]))] += 1
            change[starts[i] + len(words_of(texts[i][:end]))] -= 1
        if len(items):
            owned[i] = set(items)
    hit = np.cumsum(change[:-1]) > 0
    for d, p, items in pairs:
        owned.setdefault(d, set()).update(items[p])
    out = []
    for i, text in enumerate(texts):
        spans: list[tuple[int, int]] = []
        if i in owned:
            own = np.flatnonzero(np.diff(np.r_[0, hit[starts[i]:starts[i + 1]], 0])).reshape(-1, 2).tolist()
            raw = text.encode("utf-8", "replace")
            at = [m.span() for m in WORD.finditer(raw.lower())]
            spans = [(len(raw[:at[a][0]].decode()), len(raw[:at[b - 1][1]].decode())) for a, b in own]
        out.append((int(sizes[i]), int(hit[starts[i]:starts[i + 1]].sum()), sorted(owned.get(i, ())), spans))
    return out


def shards(texts: list[str]) -> Iterator[list[str]]:
    """``texts`` in groups of about ``SHARD_WORDS`` words, judged by their length."""
    held: list[str] = []
    size = 0
    for text in texts:
        held.append(text)
        size += len(text) // 6
        if size >= SHARD_WORDS:
            yield held
            held, size = [], 0
    if held:
        yield held


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                  item_text: str = "text", length: int = PHRASE) -> DataFrame:
    """``docs`` with n_words, n_hit, items (found item ids as sorted strings) and spans (begin, end) to cut.

    Words are compared in lower case (A-Z). A test phrase is any ``length`` words in a row of an item, or a
    whole shorter item. Every text is searched whole; overlapping occurrences merge into one span of
    characters, counted from 0 and without the end. A benchmark of over ``MOST_BENCHMARK_WORDS`` words is searched
    for in parts, one after another, with ``docs`` and the finds so far checkpointed in between.

    Null and empty texts have no words, and items without words no phrases. An item without id is found as "".
    Repeated rows are marked alike. An empty table gives an empty table. Columns of ``docs`` named like an
    added one are replaced.
    """
    rows = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("item"),
                            F.coalesce(F.col(item_text), F.lit("")).alias("text"))
    spark = docs.sparkSession

    def searched(part: list[tuple[str, str]]) -> Callable[..., Column]:
        phrases = spark.sparkContext.broadcast(Phrases.of(part, length))

        @F.pandas_udf("n_words long, n_hit long, items array<string>, spans array<struct<begin: int, end: int>>")
        def search(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
            for batch, items, begins, ends in batches:
                earlier = zip(items, map(zip, begins, ends))
                found = [row for texts in shards(batch.fillna("").tolist())
                         for row in search_texts(texts, phrases.value, islice(earlier, len(texts)))]
                frame = pd.DataFrame(found, columns=["n_words", "n_hit", "items", "spans"])
                frame["spans"] = [[{"begin": a, "end": b} for a, b in spans] for spans in frame["spans"]]
                yield frame

        # not deterministic, to Spark: else a filter on the result would search every text a second time
        return search.asNondeterministic()

    found = None
    for part in benchmark_parts([tuple(r) for r in rows.collect()], length, MOST_BENCHMARK_WORDS):
        if found is None:
            none = [F.array().cast(f"array<{kind}>") for kind in ("string", "int", "int")]
            found = docs.select(whole_row(docs).alias("row"), searched(part)(F.col(text), *none).alias("found"))
        else:
            ensure_checkpoint_dir(spark)
            found = found.checkpoint()
            found = found.select("row", searched(part)(
                F.col("row")[text], "found.items", "found.spans.begin", "found.spans.end").alias("found"))
    return found.select(*unpack(docs, "row", {c: F.col(f"found.{c}") for c in ("n_words", "n_hit", "items", "spans")}))


def cut_spans(text: Column, spans: Column) -> Column:
    """``text`` without its ``spans``."""
    begins = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s["end"]))
    ends = F.concat(F.transform(spans, lambda s: s["begin"]), F.array(F.length(text)))
    left = F.zip_with(begins, ends, lambda a, b: F.substring(text, a + 1, b - a))
    return F.when(F.size(spans) > 0, F.array_join(left, "")).otherwise(text)
