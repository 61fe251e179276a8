"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): nodes that links connect share their smallest node as root.

    Each turn first hangs every node's larger neighbours on its smallest one, then does the same for its
    smaller neighbours. The links shrink towards stars and stay no more than they were; a long chain takes
    a number of turns that grows with the logarithm of its length.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    mark = F.struct(F.count("*"), F.bit_xor(F.xxhash64("a", "b")))
    before = links.agg(mark).first()[0]
    while before[0]:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("l"))
        links = small.select("l.a", "l.b").where("a != b").distinct().checkpoint()
        after = links.agg(mark).first()[0]
        if after == before:
            break
        before = after
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
