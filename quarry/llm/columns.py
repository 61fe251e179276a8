"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def long_array(values: Iterable[int]) -> Column:
    """A constant array<bigint>; parsed once when the query is planned."""
    listed = ",".join(map(str, values))
    if not listed:
        return F.array().cast("array<bigint>")
    return F.split(F.lit(listed), ",").cast("array<bigint>")


def split_words(text: Column) -> Column:
    """The runs of characters of ``text`` other than ASCII white space; none for null or blank text."""
    spaced = F.coalesce(text, F.lit(""))
    for other in "\t\n\x0b\x0c\r":
        spaced = F.replace(spaced, F.lit(other), F.lit(" "))
    return F.array_remove(F.split(spaced, " "), "")


def whole_row(docs: DataFrame) -> Column:
    """Every column of a row in one struct, so that no helper column can clash with them."""
    return F.struct(*[F.col(quoted(c)) for c in docs.columns])


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def unpack(docs: DataFrame, row: str, added: dict[str, Column]) -> list[Column]:
    """The fields of the struct ``row`` that held ``docs``, then ``added``.

    A column of ``docs`` with the name of an added one, in any case, gives way to it.
    """
    taken = {name.lower() for name in added}
    kept = [F.col(row)[c].alias(c) for c in docs.columns if c.lower() not in taken]
    return kept + [column.alias(name) for name, column in added.items()]


def text_blocks(batch: pa.Array, most: int = 1 << 20) -> Iterator[list[str]]:
    """The texts of ``batch`` in groups of about ``most`` characters, in order; null reads as an empty text."""
    held: list[str] = []
    size = 0
    for text in batch:
        held.append(text.as_py() or "")
        size += len(held[-1])
        if size >= most:
            yield held
            held, size = [], 0
    if held:
        yield held


def spelled(ids: pa.Array, tokens: pa.Array, starts: np.ndarray) -> pa.Array:
    """The bytes of each text's tokens, joined; ``starts`` says where each text's tokens begin in ``ids``."""
    data = tokens.take(ids)
    ends = np.frombuffer(data.buffers()[1], np.int32)[:len(data) + 1] if len(data) else np.zeros(1, np.int32)
    return pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, pa.py_buffer(ends[starts]), data.buffers()[2] or pa.py_buffer(b"")])
