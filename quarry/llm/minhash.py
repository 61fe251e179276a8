"""Document fingerprints by one-permutation MinHash."""

from __future__ import annotations

import math
import random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.columns import let, long_array, split_words, unpack, whole_row

#: Bins of a fingerprint; one hexadecimal digit (four low-order bits) is kept of each.
BINS = 256
#: Bins that an empty bin asks in turn before it ranks all filled ones.
PROBES = 8

_EMPTY = (1 << 56) - 1  # the last value of a bin stands for "no shingle"


def shingle_hashes(text: Column) -> Column:
    """Hashes of all runs of five words of the lower-cased text; a shorter text is one run."""
    rest = F.lit(1 << 30)

    def both(a: Column, b: Column) -> Column:
        """Hashes of neighbours; past the end of ``b`` they are null."""
        return F.zip_with(a, b, lambda x, y: F.xxhash64(x, y))

    def runs(w: Column) -> Column:
        """Runs of two words, from them of four, from them of five; the last ones, cut short, go."""
        fives = let(both(w, F.slice(w, 2, rest)), lambda two: let(
            both(two, F.slice(two, 3, rest)), lambda four: both(four, F.slice(w, 5, rest))))
        return F.slice(fives, 1, F.greatest(F.size(w) - 4, F.least(F.size(w), F.lit(1))))

    return let(split_words(F.lower(text)), runs)


def probe_order() -> list[Column]:
    """For each probe, the bin that every bin asks: constant arrays drawn once from a fixed seed."""
    draw = random.Random(5)
    return [long_array(draw.randrange(BINS) for _ in range(BINS)) for _ in range(PROBES)]


def fingerprint(text: Column) -> Column:
    """The packed fingerprint of ``text``: 256 hexadecimal digits, or "" for a text without words.

    Each shingle is hashed once. The hash's first byte picks a bin; the least hash in a bin is its value, of
    which the low four bits are kept. An empty bin takes over the digit of the first filled bin in an order
    of its own, the same for every text, so equal digits stay as likely as the texts' similarity however
    short they are. One marker per bin is sorted in with the hashes: every bin then has a least value, and
    an empty one shows its marker.
    """
    markers = long_array((b << 56) + _EMPTY for b in range(-BINS // 2, BINS // 2))
    probes = probe_order()

    def digits(s: Column) -> Column:
        """The digit of each bin in order, null for an empty one."""
        ahead = F.concat(F.array(F.lit(None).cast("long")), s)
        first = F.filter(F.zip_with(s, ahead, lambda h, last: F.when(
            last.isNull() | (F.shiftright(h, 56) != F.shiftright(last, 56)), h)), lambda h: h.isNotNull())
        return F.transform(first, lambda h: F.when(h.bitwiseAND(_EMPTY) != _EMPTY, F.hex(h.bitwiseAND(15))))

    def dense(d: Column) -> Column:
        numbered = F.filter(F.transform(d, lambda x, i: F.struct(i.alias("bin"), x.alias("digit"))),
                            lambda x: x["digit"].isNotNull())

        def fill(full: Column) -> Column:
            def digit(own: Column, i: Column) -> Column:
                asked = [F.get(d, F.get(p, i).cast("int")) for p in probes]
                ranked = F.array_min(F.transform(full, lambda x: F.struct(
                    F.xxhash64(i, x["bin"]).alias("rank"), x["digit"].alias("digit"))))["digit"]
                return F.coalesce(own, *asked, ranked)

            return F.lower(F.array_join(F.transform(d, digit), ""))

        return let(numbered, fill)

    return let(shingle_hashes(text), lambda h: F.when(F.size(h) == 0, F.lit("")).otherwise(
        let(let(F.sort_array(F.concat(h, markers)), digits), dense)))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two fingerprinted texts, from 0 to 1.

    Four-bit digits of different values agree once in sixteen times; that share is taken out. Texts without
    words are like each other and like no other text.
    """
    agree = F.size(F.array_remove(F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: x == y), False))
    return (F.when(a == b, F.lit(1.0)).when((a == "") | (b == ""), F.lit(0.0))
            .otherwise(F.greatest(F.lit(0.0), (agree / float(BINS) - 1 / 16) / (1 - 1 / 16))))


def with_next(docs: DataFrame, key: str = "doc_id", text: str = "text",
              rows_per_range: int = 2000) -> tuple[DataFrame, Window]:
    """Each row (row, key, text) with next_text: the text of the next row by ascending key, the first after the last.

    Keys are cut into ranges at some of the keys themselves. A row at the start of a range is copied to the
    end of the range before it, so every range has all it needs and none is more than a share of the table.
    Copies are marked ``extra``; the window returned runs over a range in order.
    """
    order_key = F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63)))
    rows = docs.select(whole_row(docs).alias("row"), order_key.alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    ranges = min(1 << 16, math.ceil(docs.count() / rows_per_range))
    starts = [0]
    if ranges:
        found = docs.select(order_key.alias("key")).agg(
            F.min("key"), F.percentile_approx("key", [i / ranges for i in range(1, ranges)] or [0.5], 10 * ranges)).first()
        starts = sorted({found[0], *(found[1] if ranges > 1 else [])})
    cuts, steps = long_array(starts), [1 << i for i in reversed(range(len(starts).bit_length()))]
    at = F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), lambda low, step: F.when(
        F.get(cuts, low + step) <= F.col("key"), low + step).otherwise(low))
    placed = rows.withColumn("range", at)
    before = F.pmod(F.col("range") - 1, F.lit(len(starts)))
    copies = F.when(F.get(cuts, F.col("range")) == F.col("key"), F.array(
        F.struct(F.col("range").alias("range"), F.lit(0).alias("extra")),
        F.struct(before.alias("range"), F.lit(1).alias("extra")))).otherwise(
        F.array(F.struct(F.col("range").alias("range"), F.lit(0).alias("extra"))))
    spread = placed.withColumn("place", F.explode(copies)).select(
        "row", "key", "text", F.col("place.range").alias("range"), F.col("place.extra").alias("extra"))
    line = Window.partitionBy("range").orderBy("extra", "key", "text")
    return spread.withColumn("next_text", F.lead("text").over(line)), line


def compare_with_edits(docs: DataFrame, key: str = "doc_id", text: str = "text",
                       rows_per_range: int = 2000) -> DataFrame:
    """Fingerprints of every text and of an edited version, to see how well they tell likeness.

    The edited version ends, for its last quarter, in the beginning of the next document. Adds n_chars,
    edited_text, fingerprint, edited_fingerprint, near_edited and near_next, the last for the next document.

    A null text counts as empty. Null keys come first; rows with one key are ordered by text. A single
    row is its own next. An empty table gives an empty table. Columns of ``docs`` named like an added one
    are replaced.
    """
    rows, line = with_next(docs, key, text, rows_per_range)
    n = F.length("text")
    quarter = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), n - quarter), F.substring("next_text", F.lit(1), quarter))
    printed = (rows.withColumn("edited", F.coalesce(edited, F.lit("")))
               .withColumn("print", fingerprint(F.col("text")))
               .withColumn("next_print", F.lead("print").over(line))
               .where("extra = 0")
               .withColumn("edited_print", fingerprint(F.col("edited"))))
    return printed.select(*unpack(docs, "row", {
        "n_chars": n.cast("long"), "edited_text": F.col("edited"), "fingerprint": F.col("print"),
        "edited_fingerprint": F.col("edited_print"),
        "near_edited": likeness(F.col("print"), F.col("edited_print")),
        "near_next": likeness(F.col("print"), F.col("next_print"))}))
