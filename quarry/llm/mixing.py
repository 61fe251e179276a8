"""Mixing the sources of a corpus to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.columns import split_words, unpack, whole_row

#: Rows of one source and size level are ranked in this many independent parts.
PARTS = 64


def word_count(text: Column) -> Column:
    """Words of ``text`` as a long; 0 for null."""
    return F.size(split_words(text)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Target size of every source of ``sizes`` (source, source_size).

    Sources in code-point order, null last, take ``weights`` in turn and divide ``share`` of the total
    size. A target stops at ``most`` times its source's size; the excess goes to the others by weight.

    The targets are ``min(cap, level * weight)`` for one common level. Sources that fill up first have the
    smallest cap per weight, so in that order the level follows from running sums, without iteration.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    listed = F.array(*[F.lit(float(w)) for w in weights])
    weighed = sizes.select(
        "source", "source_size",
        listed[(F.row_number().over(order) - 1) % len(weights)].alias("weight"),
        (F.col("source_size") * float(most)).alias("cap"))
    by_fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    filled = F.coalesce(F.sum("cap").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy())
    levels = weighed.withColumn("level", (total * float(share) - filled) / rest)
    level = F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(
        Window.partitionBy())
    return (levels.withColumn("common", level)
            .select("source", "source_size",
                    F.coalesce(F.least("cap", F.col("common") * F.col("weight")), "cap").alias("target")))


def mix_sources(docs: DataFrame, size: Column, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                most: float = 2.0, seed: int = 17, key: str = "doc_id", source: str = "source") -> DataFrame:
    """``docs`` with size, source_size, target and copies: how often the mix takes each row.

    Every document of a source is expected ``target / source_size`` times. The expected copies are summed
    in an order of rising size, one random offset per source is added, and a row is taken once for each
    integer that the sum crosses on it. So copies are the expected number rounded down or up, and since
    neighbours in the order have like sizes, the words taken stay close to the target.

    The running sum needs only a row's rank. Ranks come from counts per (source, size level, hashed part)
    and a row number within such a group, so one large source is spread over many tasks.

    A null source is a source of its own. Rows of size 0 take part and add nothing. Repeated rows are ranked
    one after the other. An empty table gives an empty table. Columns of ``docs`` named like an added one are
    replaced.
    """
    rows = docs.select(whole_row(docs).alias("row"), F.col(source).alias("source"),
                       F.coalesce(size, F.lit(0)).cast("long").alias("size"),
                       F.xxhash64(F.lit(seed), F.col(key)).alias("draw"))
    rows = rows.select("*", F.coalesce("source", F.lit("")).alias("name"), F.col("source").isNull().alias("unnamed"),
                       F.floor(4 * F.log2(F.col("size") + 1)).cast("int").alias("band"),
                       F.pmod("draw", F.lit(PARTS)).cast("int").alias("part"))
    group = ["name", "unnamed", "band", "part"]
    counts = rows.groupBy(*group).agg(F.count("*").alias("n"), F.sum("size").alias("words"))
    named = F.when(~F.col("unnamed"), F.col("name"))
    targets = source_targets(
        counts.groupBy("name", "unnamed").agg(F.sum("words").alias("source_size"))
        .select(named.alias("source"), "source_size"), weights, share, most)
    targets = targets.select(F.coalesce("source", F.lit("")).alias("name"),
                             F.col("source").isNull().alias("unnamed"), "source_size", "target")
    before = Window.partitionBy("name", "unnamed").orderBy("band", "part")
    groups = (counts.withColumn("before", F.sum("n").over(before) - F.col("n")).drop("n", "words")
              .join(targets, ["name", "unnamed"]))
    within = Window.partitionBy(*group).orderBy("size", "draw")
    ranked = (rows.join(groups, group)
              .withColumn("rank", F.col("before") + F.row_number().over(within)))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), "name", "unnamed"), F.lit(1 << 30)) / float(1 << 30)
    crossed = F.floor(F.col("rank") * rate + offset) - F.floor((F.col("rank") - 1) * rate + offset)
    return ranked.select(*unpack(docs, "row", {
        "size": F.col("size"), "source_size": F.col("source_size"), "target": F.col("target"),
        "copies": crossed.cast("int")}))


def take_copies(mixed: DataFrame, columns: list[str]) -> DataFrame:
    """The mix itself: ``columns`` of every row, repeated ``copies`` times."""
    return (mixed.where(F.col("copies") > 0)
            .select(*columns, F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).drop("copy"))
