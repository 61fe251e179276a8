"""A Merkle tree over a corpus: one root names every document, and a short proof shows that a document belongs to it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.columns import unpack, whole_row
from quarry.session import ensure_checkpoint_dir

#: Nodes under one parent, and the levels that are built inside one row of nodes.
FAN, LEVELS = 3, 6
#: Bits of an id that one word of a bitmap and one entry of a directory stand for.
WORD_BITS, ENTRY_BITS = 6, 12


def digest(text: Column) -> Column:
    """SHA-256 as lower-case hex."""
    return F.sha2(text.cast("binary"), 256)


def leaf_digest(columns: list[Column]) -> Column:
    """The digest of some values: each as its length in UTF-8 bytes, a colon and the value, or ``-`` for null."""
    parts = [F.coalesce(F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")), F.lit("-"))
             for c in columns]
    return digest(F.concat(*parts))


def bitmap_index(docs: DataFrame) -> DataFrame:
    """(source, entry, start, total, words) of ``docs`` (source, id): where each id stands among those of its source.

    An entry covers 4096 ids of a source. Its bitmap keeps only words of 64 ids that are not empty, each with the ids
    before it, and ``start`` has the ids in all entries before this one. The starts come from a tree of directories:
    each window sums at most 4096 entries, however many ids a source has and however far apart they are.
    """
    word, entry = F.shiftright("id", WORD_BITS), F.shiftright("id", ENTRY_BITS)
    bits = docs.groupBy("source", word.alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("id").bitwiseAND(63).cast("int"))).alias("bits"))
    entries = bits.groupBy("source", F.shiftright("word", ENTRY_BITS - WORD_BITS).alias("entry")).agg(
        F.array_sort(F.collect_list(F.struct("word", "bits"))).alias("words"), F.sum(F.bit_count("bits")).alias("n")).checkpoint()
    low, high = entries.agg(F.coalesce(F.min("entry"), F.lit(0)), F.coalesce(F.max("entry"), F.lit(0))).first()
    level, starts, last = entries.select("source", F.col("entry").alias("at"), "n"), [], False
    while not last:
        last = high - low < 1 << ENTRY_BITS
        above = F.lit(0).cast("long") if last else F.shiftright("at", ENTRY_BITS)
        level = level.withColumn("above", above)
        order = Window.partitionBy("source", "above").orderBy("at")
        starts.append(level.select("source", "at", "above", (F.sum("n").over(order) - F.col("n")).alias("before")))
        level = level.groupBy("source", F.col("above").alias("at")).agg(F.sum("n").alias("n"))
        low, high = low >> ENTRY_BITS, high >> ENTRY_BITS
    placed = level.select("source", F.col("at").alias("above"), F.lit(0).cast("long").alias("start"), F.col("n").alias("total"))
    for own in reversed(starts):
        placed = own.withColumn("name", F.col("source")).join(
            placed.withColumnRenamed("source", "other").withColumnRenamed("above", "over"),
            F.col("name").eqNullSafe(F.col("other")) & (F.col("above") == F.col("over"))).select(
            "source", F.col("at").alias("above"), (F.col("start") + F.col("before")).alias("start"), "total")
    return (entries.join(placed.withColumnRenamed("source", "other"),
                         F.col("source").eqNullSafe(F.col("other")) & (F.col("entry") == F.col("above")))
            .select("source", "entry", "start", "total", "words"))


def rank(words: Column, id_: Column) -> Column:
    """The ids before ``id_`` in an entry's ``words``: whole words before its own, and the lower bits of that."""
    word, below = F.shiftright(id_, WORD_BITS), F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("long"), id_.bitwiseAND(63).cast("int")))
    return F.aggregate(words, F.lit(0).cast("long"), lambda n, w: n + F.when(w["word"] < word, F.bit_count(w["bits"])).when(
        w["word"] == word, F.bit_count(w["bits"].bitwiseAND(below))).otherwise(0))


def depth(total: Column) -> Column:
    """Levels above ``total`` nodes until one is left."""
    sizes = F.array(*[F.lit(FAN ** i) for i in range(39)])
    return F.size(F.filter(sizes, lambda size: size < total))


def climb(nodes: DataFrame) -> DataFrame:
    """Rows of nodes with their way up: (tree, row, ids, levels, root, onward) for ``nodes`` (tree, id, at, total, digest).

    ``at`` counts the ``total`` nodes of a tree from 0. Nodes are laid into rows of 729 slots by their place, so a row
    builds six levels on its own; the tops of the rows are the nodes of the next turn, and ``onward`` is the path from
    the row's top to the root. No row grows with its tree.
    """
    width = FAN ** LEVELS
    rows = nodes.groupBy("tree", F.floor(F.col("at") / width).alias("row")).agg(
        F.max("total").alias("total"), F.array_sort(F.collect_list(F.struct("at", "id", "digest"))).alias("slots"))
    levels = F.aggregate(
        F.sequence(F.lit(1), F.lit(LEVELS)), F.array(F.col("slots.digest")),
        lambda built, level: F.when(depth(F.col("total")) < level, built).otherwise(F.concat(built, F.array(F.transform(
            F.sequence(F.lit(0), F.floor((F.size(F.element_at(built, -1)) - 1) / FAN).cast("int")),
            lambda i: digest(F.array_join(F.slice(F.element_at(built, -1), i * FAN + 1, F.lit(FAN)), "")))))))
    rows = rows.select("tree", "row", "total", F.col("slots.id").alias("ids"), levels.alias("levels")).checkpoint()
    top = F.element_at("levels", -1)[0]
    if (rows.agg(F.max("total")).first()[0] or 0) <= width:
        none = F.array().cast("array<struct<left: array<string>, right: array<string>>>")
        return rows.select("tree", "row", "ids", "levels", top.alias("root"), none.alias("onward"))
    above = paths(climb(rows.select("tree", F.col("row").alias("id"), F.col("row").alias("at"),
                                    F.ceil(F.col("total") / width).alias("total"), top.alias("digest"))))
    above = above.select(F.col("tree").alias("other"), F.col("id").alias("over"), "root", F.col("path").alias("onward"))
    return rows.join(above, F.col("tree").eqNullSafe(F.col("other")) & (F.col("row") == F.col("over"))).select(
        "tree", "row", "ids", "levels", "root", "onward")


def paths(rows: DataFrame) -> DataFrame:
    """(tree, id, root, path) of every node in ``rows``: for each level the digests left and right of it under one parent."""

    def beside(nodes: Column, slot: Column, level: Column) -> Column:
        place = F.floor(slot / F.pow(F.lit(FAN), level)).cast("int")
        first = place - place % FAN
        return F.struct(F.slice(nodes, first + 1, place - first).alias("left"),
                        F.slice(nodes, place + 2, first + FAN - 1 - place).alias("right"))

    below = F.slice("levels", 1, F.size("levels") - 1)
    ways = F.transform("ids", lambda id_, slot: F.struct(id_.alias("id"), F.concat(
        F.transform(below, lambda nodes, level: beside(nodes, slot, level)), "onward").alias("path")))
    return rows.select("tree", "root", F.explode(ways).alias("way")).select("tree", "way.id", "root", "way.path")


def prove(leaves: DataFrame, leaf: str = "leaf", key: str = "doc_id", source: str = "source") -> DataFrame:
    """``leaves`` with subroot, root and path: how each row's ``leaf`` leads to the root of its source and of all.

    The documents of a source stand in the order of their keys. While a level has several nodes, every three in a row
    become their digest, also fewer at the end. The roots of the sources, null first and then in byte order, become the
    root of all in the same way; one row per source is sorted for that. ``path`` has for each level the digests
    (left, right) that :func:`fold` joins with a row's own.

    A null source is a source of its own. Rows without a key share one place before all others. Of different rows that
    share a place, that with the least leaf stands there; the others don't lead to the root, which shows that their
    key isn't unique. Repeated rows do lead there. An empty table gives an empty table. Columns of ``leaves`` named like
    an added one are replaced.
    """
    ensure_checkpoint_dir(leaves.sparkSession)
    rows = leaves.select(whole_row(leaves).alias("held"), F.col(source).alias("source"), F.col(leaf).alias("leaf"),
                         F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63))).alias("id")).checkpoint()
    nodes = rows.groupBy("source", "id").agg(F.min("leaf").alias("digest"))
    index = bitmap_index(rows.select("source", "id")).withColumnRenamed("source", "other")
    placed = nodes.join(index, F.col("source").eqNullSafe(F.col("other")) & (F.shiftright("id", ENTRY_BITS) == F.col("entry")))
    trees = climb(placed.select(F.col("source").alias("tree"), "id", (F.col("start") + rank(F.col("words"), F.col("id"))).alias("at"),
                                "total", "digest"))
    order = Window.orderBy(F.col("tree").asc_nulls_first())
    tops = trees.where("row = 0").select(F.lit("all").alias("tree"), F.col("tree").alias("id"), (F.row_number().over(order) - 1).alias("at"),
                                         F.count("*").over(Window.partitionBy()).alias("total"), F.col("root").alias("digest"))
    above = paths(climb(tops)).select(F.col("id").alias("name"), F.col("root").alias("whole"), F.col("path").alias("further"))
    ways = paths(trees).join(above, F.col("tree").eqNullSafe(F.col("name"))).select(
        "tree", F.col("id").alias("node"), "root", "whole", F.concat("path", "further").alias("path"))
    return rows.join(ways, F.col("source").eqNullSafe(F.col("tree")) & (F.col("id") == F.col("node"))).select(
        *unpack(leaves, "held", {"subroot": F.col("root"), "root": F.col("whole"), "path": F.col("path")}))


def fold(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to by ``path``."""
    return F.aggregate(path, leaf, lambda own, level: digest(F.array_join(F.concat(level["left"], F.array(own), level["right"]), "")))


def siblings(path: Column) -> Column:
    """All digests of ``path`` from the leaf up, left to right."""
    return F.flatten(F.transform(path, lambda level: F.concat(level["left"], level["right"])))
