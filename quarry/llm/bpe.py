"""Byte-level BPE: texts to token ids and back, by a transducer that is compiled from the merges as texts need it."""

from __future__ import annotations

import base64
import codecs
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.columns import spelled, text_blocks, unpack, whole_row

#: How texts are cut before merging: English contractions, words, numbers, other signs and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CUT = regex.compile(PATTERN).findall

#: Remembered states, neighbours and pieces; a worker that has met more forgets them all and starts anew.
MOST_STATES, MOST_PIECES = 120_000, 250_000
#: Bytes read before certain tokens are emitted.
AHEAD = 4096
#: Bytes decoded at once.
BUFFER = 1 << 16


class Transducer:
    """Reads the bytes of a piece of text and emits the tokens that merging by rank gives.

    Merging a text splits it into the one row of tokens in which every two neighbours, merged on their own, stay
    apart. So a text can be read from left to right, trying every token that fits behind the one before it. A state
    holds all readings that are still open: the start of a token, and the token before it. With each byte a state
    gives the next one and the token that ends here if the text does. Where the open readings lead back to the same
    place, the tokens before it are certain and are emitted. States and their steps are built when a text first
    needs them, and kept.
    """

    def __init__(self, ranks: dict[bytes, int]):
        if missing := [b for b in range(256) if bytes([b]) not in ranks]:
            raise ValueError(f"the vocabulary lacks single bytes: {missing[:5]}")
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.merged: dict[int, tuple[int, int] | None] = {}
        # the vocabulary as a tree: the node after a node and a byte, the token that ends at a node, and whether more follow
        self.after: dict[int, int] = {}
        self.token_at: list[int | None] = [None]
        self.depth, self.goes_on = [0], [True]
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                self.goes_on[node] = True
                way = node << 8 | byte
                if way not in self.after:
                    self.after[way] = len(self.token_at)
                    self.token_at.append(None)
                    self.depth.append(self.depth[node] + 1)
                    self.goes_on.append(False)
                node = self.after[way]
            self.token_at[node] = rank
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[tuple, int] = {}
        self.states: list[tuple[tuple[int | None, int], ...]] = []
        self.steps: dict[int, int] = {}
        self.apart: dict[tuple[int, int], bool] = {}
        self.number(((None, 0),))

    def number(self, readings: tuple[tuple[int | None, int], ...]) -> int:
        """The state of ``readings``: the token before, and the node that the start of a further one leads to."""
        found = self.numbers.get(readings)
        if found is None:
            self.numbers[readings] = found = len(self.states)
            self.states.append(readings)
        return found

    def halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens that ``token`` is merged from; None for a single byte."""
        if token not in self.merged:
            text = self.tokens[token]
            parts = [text[i:i + 1] for i in range(len(text))]
            while len(parts) > 2:  # always the pair of the lowest rank, the first of equals
                _, i = min((self.ranks.get(a + b, len(self.ranks) + 256), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            self.merged[token] = (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) > 1 else None
        return self.merged[token]

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether no merge ever joins the last bytes of ``left`` to the first of ``right``.

        Seen backwards: undo the later merge of the two beside the border, and look whether the parts that met
        there until then had an earlier merge of their own. Of equal merges the left one comes first.
        """
        if (left, right) not in self.apart:
            one, other, until = left, right, len(self.ranks) + 256
            while self.ranks.get(self.tokens[one] + self.tokens[other], until) >= until:
                first, second = self.halves(one), self.halves(other)
                if first and (one > other or not second):
                    one, until = first[1], one
                elif second:
                    other, until = second[0], other + 1
                else:
                    self.apart[left, right] = True
                    return True
            self.apart[left, right] = False
        return self.apart[left, right]

    def step(self, state: int, byte: int) -> int:
        """The state after one more byte, times 2^40, plus the last token of the text up to here."""
        grown, last = [], None
        for before, node in self.states[state]:
            node = self.after.get(node << 8 | byte)
            if node is None:
                continue
            token = self.token_at[node]
            if last is None and token is not None and (before is None or self.stay_apart(before, token)):
                last = token
            if self.goes_on[node]:
                grown.append((before, node))
        grown.append((last, 0))
        self.steps[state << 8 | byte] = found = self.number(tuple(grown)) << 40 | last
        return found

    def encode(self, piece: bytes) -> list[int]:
        if len(self.states) > MOST_STATES:
            self.forget()
        steps, tokens = self.steps, self.tokens
        row, out = 0, []  # the state times 2^8: with a byte added, the key of its step
        last: list[int] = []  # steps since the last certain token; each holds the last token of the text up to it
        for at in range(0, len(piece), AHEAD):
            for byte in piece[at:at + AHEAD]:
                try:
                    found = steps[row | byte]
                except KeyError:
                    found = self.step(row >> 8, byte)
                last.append(found)
                row = found >> 32
            sure = len(last)
            if at + AHEAD < len(piece):
                # go back from the open readings until they meet
                places = {len(last) - self.depth[node] for _, node in self.states[row >> 8]}
                while len(places) > 1:
                    place = max(places)
                    places.remove(place)
                    places.add(place - len(tokens[last[place - 1] & 0xFFFFFFFF]))
                sure = places.pop()
            certain, place = [], sure
            while place:
                token = last[place - 1] & 0xFFFFFFFF
                certain.append(token)
                place -= len(tokens[token])
            out += reversed(certain)
            del last[:sure]
        return out


class Pieces(dict):
    """The ids of pieces of text as bytes, looked up in a transducer when first asked for."""

    def __init__(self, transducer: Transducer):
        super().__init__()
        self.transducer = transducer

    def __missing__(self, piece: str) -> bytes:
        self[piece] = ids = self.fresh(piece)
        return ids

    def fresh(self, piece: str) -> bytes:
        """The ids of ``piece``, not remembered here."""
        return array("i", self.transducer.encode(piece.encode())).tobytes()


class Words(dict):
    """The ids of a space and the word behind it. A word runs to the next space and may hold several pieces."""

    def __init__(self, pieces: Pieces):
        super().__init__()
        self.pieces = pieces

    def __missing__(self, word: str) -> bytes:
        self[word] = ids = self.pieces.fresh(" " + word) if word.isalpha() else b"".join(map(self.pieces.__getitem__, CUT(" " + word)))
        return ids


class Decoder:
    """UTF-8 bytes to text as they arrive. The state is the start of a character whose other bytes are still to come."""

    def __init__(self):
        self.held = b""

    def feed(self, data: bytes, final: bool = False) -> str:
        """The characters that ``data`` completes. With ``final``, a character that stays cut short reads U+FFFD."""
        text, used = codecs.utf_8_decode(self.held + data, "replace", final)
        self.held = (self.held + data)[used:]
        return text


class Tokenizer:
    """A vocabulary with what a worker has learned from it so far."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.transducer = Transducer(ranks)
        self.pieces = Pieces(self.transducer)
        self.words = Words(self.pieces)

    def __reduce__(self):
        return Tokenizer, (self.ranks,)

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as 32-bit integers.

        A single space always starts a piece, so a text without double spaces is cut there first, and only words not
        met before are cut by the pattern.
        """
        if len(self.pieces) + len(self.words) > MOST_PIECES:
            self.pieces.clear()
            self.words.clear()
        if "  " in text:
            return b"".join(map(self.pieces.__getitem__, CUT(text)))
        first, *words = text.split(" ")
        return b"".join([*map(self.pieces.__getitem__, CUT(first)), *map(self.words.__getitem__, words)])


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], text: str = "text") -> DataFrame:
    """``docs`` with ids: the tokens of every whole text.

    Each match of ``PATTERN`` is merged on its own. There are no special tokens: their strings in a text are ordinary
    text. Null and empty texts have no ids. Repeated rows are encoded alike. An empty table gives an empty table. A
    column of ``docs`` named ids is replaced.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(Tokenizer(ranks))

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in text_blocks(batch):
                packed = [tokenizer.value.encode(t) for t in texts]
                ends = np.cumsum([0, *map(len, packed)]) // 4
                yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), np.int32)))
            pa.default_memory_pool().release_unused()

    # not deterministic, to Spark: else each use of the ids would encode the text again
    encoded = docs.select(whole_row(docs).alias("row"), encode.asNondeterministic()(F.col(text)).alias("ids"))
    return encoded.select(*unpack(docs, "row", {"ids": F.col("ids")}))


def decoding(spark: SparkSession, ranks: dict[bytes, int]) -> Callable[[str], Column]:
    """A function from a column of ids to the text that they stand for; null reads as an empty text."""
    tokens = spark.sparkContext.broadcast({rank: token for token, rank in ranks.items()})

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        listed = pa.array([tokens.value.get(i, b"") for i in range(max(tokens.value) + 1)], pa.binary())
        for batch in batches:
            starts = np.cumsum([0, *pc.fill_null(pc.list_value_length(batch), 0).to_pylist()])
            texts = []
            for data in spelled(batch.flatten(), listed, starts):
                stream, data = Decoder(), data.as_py()
                texts.append("".join(stream.feed(data[at:at + BUFFER], at + BUFFER >= len(data)) for at in range(0, len(data), BUFFER)))
            yield pa.array(texts, pa.string())
            pa.default_memory_pool().release_unused()

    return decode
