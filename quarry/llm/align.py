"""Aligning the tokens of two tokenizers over the same texts, and counting which tokens belong together."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from quarry.llm.columns import quoted, spelled, text_blocks
from quarry.session import run_folder

#: Characters of text whose links are counted together, and that are aligned at once.
BLOCK_CHARS, PART_CHARS = 1 << 20, 1 << 17
#: Words whose tokens a worker remembers before it forgets those not met since.
MOST_WORDS = 150_000


def byte_alphabet() -> dict[str, int]:
    """The sign for each byte in byte-level vocabularies: itself if it is printable, else the next from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


def cut_words(texts: list[str]) -> tuple[pa.Array, pa.Array, pa.Array]:
    """The different words of ``texts``, the place among them of every word, and where each text's words begin.

    Words are cut at spaces. A text with a double space, a space at one end or one between no-break spaces is one word,
    since tokens may hold several spaces.
    """
    whole = pa.array(texts, pa.string())
    single = pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1), pa.int32()), whole)
    cut = pc.if_else(pc.match_substring_regex(whole, "^ | $|  |\u00a0 \u00a0"), single, pc.split_pattern(whole, " "))
    found = cut.flatten().dictionary_encode()
    return found.dictionary, found.indices, cut.offsets


class Words(dict):
    """The token ids, as bytes, that both vocabularies have for a word with a space before it.

    No token reaches over a space into the next word.
    """

    def __init__(self, one: ByteLevel | PieceLevel, other: ByteLevel | PieceLevel):
        super().__init__()
        self.sides, self.old = (one, other), {}

    def encode(self, words: list[str]) -> list[pa.ListArray]:
        """The ids of each of ``words``, which are all different, on both sides. Only words not met before are encoded."""
        if len(self) > MOST_WORDS:  # words that still come are taken over from the old ones
            self.old = dict(self)
            self.clear()
        new = [w for w in words if w not in self]
        self.update({w: self.old[w] for w in new if w in self.old})
        new = [w for w in new if w not in self.old]
        for some in ([w for w in new if " " not in w], [w for w in new if " " in w]):
            for at in range(0, len(some), 10_000):
                part = some[at:at + 10_000]
                self.update(zip(part, zip(*[side.encode(part) for side in self.sides])))
        both = []
        for packed in zip(*map(self.get, words)):
            ends = np.cumsum([0, *map(len, packed)]) // 4
            both.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), np.int32))))
        return both


class ByteLevel:
    """A byte-level vocabulary of the tokenizers library, given as the text of its file."""

    def __init__(self, file: str):
        from tokenizers import Tokenizer

        # Spark's tasks share out the cores already; threads in each of them would only take memory
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(file)
        self.tokenizer.encode_special_tokens = True
        signs = byte_alphabet()
        self.tokens = [bytes(signs.get(c, 0) for c in self.tokenizer.id_to_token(i) or "") for i in range(self.tokenizer.get_vocab_size())]
        self.spaced = np.array([t.startswith(b" ") for t in self.tokens])

    def encode(self, words: list[str]) -> list[bytes]:
        """The ids of each word with a space before it. Either all or none of ``words`` hold spaces themselves.

        If none does, they are encoded as one text, which takes half the time, and cut where a token begins with a space.
        """
        if " " not in words[0]:
            [text] = self.tokenizer.encode_batch_fast([" " + " ".join(words)], add_special_tokens=False)
            ids = np.array(text.ids, np.int32)
            starts = np.flatnonzero(self.spaced[ids])
            if len(starts) == len(words):
                packed, at = ids.tobytes(), [*(starts * 4).tolist(), len(ids) * 4]
                return [packed[i:j] for i, j in pairwise(at)]
        return [array("i", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast([" " + w for w in words], add_special_tokens=False)]


class PieceLevel:
    """A sentencepiece vocabulary, given as the bytes of its file. It puts a space before a text by itself."""

    def __init__(self, file: bytes):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=file)
        pieces = [self.processor.id_to_piece(i) for i in range(self.processor.get_piece_size())]
        self.tokens = [bytes([int(p[3:5], 16)]) if self.processor.is_byte(i) else p.replace("▁", " ").encode()
                       for i, p in enumerate(pieces)]

    def encode(self, words: list[str]) -> list[bytes]:
        """The ids of each word with a space before it."""
        return [array("i", ids).tobytes() for ids in self.processor.encode(words, num_threads=1)]


def joined(ids: pa.Array, starts: np.ndarray) -> pa.Array:
    """The ids of each run as one text with commas."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(starts, pa.int32()), ids.cast(pa.string())), ",")


def align_block(texts: list[str], words: Words) -> pa.Table:
    """(n_a, n_b, n_groups, n_links, groups, links) of each text.

    Groups end at the byte offsets where a token of both sides ends. Offsets run on over the texts, so an offset is a key
    of its own and a text's last one closes its last group.
    """
    sides, whole = [], np.ones(len(texts), bool)
    different, places, starts = cut_words(texts)
    for side, found in zip(words.sides, words.encode(different.to_pylist())):
        found = found.take(places)
        lists = pa.ListArray.from_arrays(found.offsets.take(starts), found.flatten())
        sides.append((lists, pa.array(side.tokens, pa.binary())))
        spelling = spelled(lists.flatten(), sides[-1][1], lists.offsets.to_numpy())
        whole &= np.fromiter((s.as_py() == b" " + t.encode() for s, t in zip(spelling, texts)), bool, len(texts))
    whole &= np.fromiter(map(bool, texts), bool, len(texts))
    kept = pa.array(np.flatnonzero(whole), pa.int32())
    tables, counts, flat, bounds = [], [], [], []
    for name, (lists, tokens) in zip("ab", sides):
        own = lists.take(kept)
        ids, doc = own.flatten(), pc.list_parent_indices(own)
        end = pc.cumulative_sum(pc.binary_length(tokens).take(ids).cast(pa.int64()))
        tables.append(pa.table({"doc": doc, name: ids, "end": end}))
        counts.append(pc.list_value_length(own).to_numpy(zero_copy_only=False))
        flat.append(ids)
    all_ends = [t["end"].to_numpy() for t in tables]
    ends = np.intersect1d(*all_ends, assume_unique=True)
    doc_of = tables[1]["doc"].to_numpy()[np.searchsorted(all_ends[1], ends)]
    grouped = []
    for name, table, own_ends in zip("ab", tables, all_ends):
        group = np.searchsorted(ends, own_ends)
        bounds.append(np.searchsorted(group, np.arange(len(ends) + 1)))
        # an id counts once in a group that repeats it, so long runs of one sign make few pairs
        long = np.diff(bounds[-1])[group] > 4
        once = pa.table({"group": group, name: table[name], "n": np.ones(len(group), np.int64)})
        some = once.filter(pa.array(long)).group_by(["group", name], use_threads=False).aggregate([("n", "sum")])
        grouped.append(pa.concat_tables([once.filter(pa.array(~long)), some.rename_columns(["group", name, "n"])]).sort_by("group")
                       if long.any() else once)
    # every id of one side with every id of the other side in its group
    one_group, other_group = (t["group"].to_numpy() for t in grouped)
    first = np.searchsorted(other_group, np.arange(len(ends) + 1))
    partners = np.diff(first)[one_group]
    left = np.repeat(np.arange(len(one_group)), partners)
    right = np.arange(len(left)) + np.repeat(first[one_group] - np.r_[0, np.cumsum(partners)[:-1]], partners) if len(left) else left
    per_doc = pa.table({"doc": doc_of[one_group[left]], "a": grouped[0]["a"].to_numpy()[left], "b": grouped[1]["b"].to_numpy()[right],
                        "times": grouped[0]["n"].to_numpy()[left] * grouped[1]["n"].to_numpy()[right]}).group_by(
        ["doc", "a", "b"], use_threads=False).aggregate([("times", "sum")]).sort_by("doc")
    at = np.searchsorted(per_doc["doc"].to_numpy(), np.arange(len(kept) + 1)).astype(np.int32)
    text_at = np.searchsorted(doc_of, np.arange(len(kept) + 1)).astype(np.int32)
    groups = pc.binary_join_element_wise(joined(flat[0], bounds[0]), joined(flat[1], bounds[1]), "|")
    out = pa.table({
        "n_a": pa.array(counts[0], pa.int64()), "n_b": pa.array(counts[1], pa.int64()), "n_groups": pa.array(np.diff(text_at), pa.int64()),
        "n_links": pa.array(np.diff(np.r_[0, np.cumsum(per_doc["times_sum"].to_numpy())][at]), pa.int64()),
        "groups": pc.binary_join(pa.ListArray.from_arrays(pa.array(text_at), groups), ";"),
        "links": pa.ListArray.from_arrays(pa.array(at), pa.StructArray.from_arrays(
            [pc.cast(per_doc[c].combine_chunks(), pa.int32()) for c in ("a", "b", "times_sum")], ["a", "b", "times"]))})
    none = pa.table({c.name: pa.array([0 if pa.types.is_integer(c.type) else "" if c.name == "groups" else []], c.type) for c in out.schema})
    place = np.where(whole, np.cumsum(whole) - 1, len(kept))
    return pa.concat_tables([out, none]).take(pa.array(place))


FOUND = ("n_a long, n_b long, n_groups long, n_links long, groups string, links array<struct<a: int, b: int, times: int>>, "
         "block long")


def align_tokens(docs: DataFrame, byte_level: str, piece_level: str, text: str = "text") -> DataFrame:
    """``docs`` with the tokens of two vocabulary files laid side by side: byte-level (a) and sentencepiece (b).

    Both encode a space and the whole text. Byte offsets where tokens of both end cut them into groups: ``groups`` lists
    the ids as ``a1,a2|b1;a3|b2,b3``. Two tokens are linked if they share a group. n_links counts all linked
    occurrences, ``links`` has each pair of ids with how often it is linked. ``block`` names the batch of texts that a row
    was aligned in.

    A text has no tokens, and all counts are 0, if it is null or empty or if a tokenizer changes it, so that its tokens
    don't spell a space and the text. Repeated rows are aligned alike. An empty table gives an empty table. Columns of
    ``docs`` named like an added one are replaced.
    """
    with open(byte_level, encoding="utf-8") as one, open(piece_level, "rb") as other:
        files = docs.sparkSession.sparkContext.broadcast((one.read(), other.read()))

    @F.arrow_udf(FOUND)
    def aligned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = Words(ByteLevel(files.value[0]), PieceLevel(files.value[1]))
        number, size = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            for texts in text_blocks(batch, PART_CHARS):
                table = align_block(texts, words).append_column("block", pa.array(np.full(len(texts), number)))
                yield from table.combine_chunks().to_struct_array().chunks
                size += sum(map(len, texts))
                if size >= BLOCK_CHARS:
                    number, size = number + 1, 0
            pa.default_memory_pool().release_unused()

    # not deterministic, to Spark: else each use of a field would align the text again
    found = docs.select(*[F.col(quoted(c)) for c in docs.columns], aligned.asNondeterministic()(F.col(text)).alias("found aligned"))
    names = ["n_a", "n_b", "n_groups", "n_links", "groups", "links", "block"]
    return found.select(*[F.col(quoted(c)) for c in docs.columns if c.lower() not in names],
                        *[F.col("`found aligned`")[n].alias(n) for n in names])


def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(block, a, b, n): how many rows of each block hold a pair of ids, as far as a batch goes.

    The rows of a block follow one another and are counted by themselves, which bounds the memory. Each block has a row
    with ids of -1 as well, so that one without links isn't missing.
    """
    for batch in batches:
        if not len(batch):
            continue
        blocks = batch.column("block").to_numpy()
        starts = np.flatnonzero(np.r_[True, blocks[1:] != blocks[:-1]])
        for start, end in zip(starts, np.r_[starts[1:], len(blocks)]):
            pairs = batch.column("links").slice(start, end - start).flatten()
            counts = pa.table({"a": pairs.field("a"), "b": pairs.field("b")}).group_by(["a", "b"], use_threads=False).aggregate(
                [([], "count_all")]).combine_chunks()
            columns = [np.r_[counts[c].to_numpy(), last] for c, last in (("a", -1), ("b", -1), ("count_all", 0))]
            yield pa.record_batch([pa.array(np.full(len(columns[0]), blocks[start])), pa.array(columns[0], pa.int32()),
                                   pa.array(columns[1], pa.int32()), pa.array(columns[2], pa.int64())], ["block", "a", "b", "n"])


def rate_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` with n_best and count_sum, which say how common the links of a row are in all rows.

    A pair's count is the number of rows that hold it linked. count_sum adds the counts of all links of a row; n_best is
    how many of them have the highest count that their id of the first side has with any of the second.

    Pairs are counted by block before they are shuffled, so a pair that every text holds costs a row for each block, and a
    block gets back the counts of its own pairs only. The rows are written to the checkpoint folder in between. Keep
    only the columns that you need. Columns of ``aligned`` named like an added one are replaced.
    """
    spark = aligned.sparkSession
    folder = run_folder(spark, "aligned")
    names = [c for c in aligned.columns if c.lower() not in ("n_best", "count_sum", "links", "block")]
    kept = F.struct(*[F.col(quoted(c)) for c in names])
    aligned.select(kept.alias("kept"), "block", "links").write.parquet(folder)
    rows = spark.read.parquet(folder)
    rows.select("block", "links").mapInArrow(count_pairs, "block long, a int, b int, n long").write.parquet(f"{folder}-pairs")
    partial = spark.read.parquet(f"{folder}-pairs")
    totals = partial.groupBy("a", "b").agg(F.sum("n").alias("count"))
    highest = totals.groupBy("a").agg(F.max("count").alias("highest"))
    rated = totals.join(highest, "a").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best"))
    looked_up = partial.drop("n").join(rated, ["a", "b"]).select("block", "a", "b", "count", "best")
    schema = StructType([*rows.schema["kept"].dataType.fields, StructField("n_best", LongType()), StructField("count_sum", LongType())])

    def rate(own: pa.Table, counts: pa.Table) -> pa.Table:
        links = own["links"].combine_chunks()
        pairs = [pc.bit_wise_or(pc.shift_left(t["a"].cast(pa.int64()), 32), t["b"].cast(pa.int64())).to_numpy()
                 for t in (pa.Table.from_struct_array(links.flatten()), counts)]
        order = np.argsort(pairs[1])
        place = order[np.searchsorted(pairs[1], pairs[0], sorter=order)] if len(order) else np.zeros(0, np.int64)
        times = pc.struct_field(links.flatten(), "times").to_numpy().astype(np.int64)
        ends = np.cumsum(np.r_[0, pc.list_value_length(links).to_numpy()])
        out = pa.Table.from_struct_array(own["kept"].combine_chunks())
        for name, values in (("n_best", counts["best"].to_numpy()), ("count_sum", counts["count"].to_numpy())):
            out = out.append_column(name, pa.array(np.diff(np.r_[0, np.cumsum(times * values[place])][ends]), pa.int64()))
        return out

    return rows.groupBy("block").cogroup(looked_up.groupBy("block")).applyInArrow(rate, schema)
