"""URL filtering with block and allow lists held in Bloom filter cascades."""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.columns import long_array, unpack, whole_row

#: Lists beyond this many entries need a filter too large to send with every task.
MOST_ENTRIES = 5_000_000


@dataclass(frozen=True)
class Level:
    """One Bloom filter: ``words`` holds its bits, 64 to a long; ``salt`` tells its hashes from other levels'."""

    words: tuple[int, ...]
    hashes: int
    salt: int

    def places(self, key: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(F.lit(self.salt + i), key), F.lit(64 * len(self.words)))
                for i in range(self.hashes)]

    def may_hold(self, key: Column) -> Column:
        held = [F.getbit(F.get(long_array(self.words), F.shiftright(p, 6).cast("int")), p.bitwiseAND(63)) == 1
                for p in self.places(key)]
        out = held[0]
        for bit in held[1:]:
            out = out & bit
        return out


def fill_level(keys: DataFrame, n: int, rate: float, salt: int) -> Level:
    """A Bloom filter of the ``n`` rows of ``keys`` (key) with about ``rate`` false positives."""
    bits = max(64, math.ceil(n * -math.log(rate) / math.log(2) ** 2))
    blank = Level((0,) * math.ceil(bits / 64), max(1, round(-math.log2(rate))), salt)
    places = keys.select(F.explode(F.array(*blank.places(F.col("key")))).alias("p"))
    set_bits = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("p").bitwiseAND(63).cast("int")))
    words = [0] * len(blank.words)
    for row in places.groupBy(F.shiftright("p", 6).alias("at")).agg(set_bits.alias("word")).collect():
        words[row["at"]] = row["word"]
    return Level(tuple(words), blank.hashes, salt)


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[Level]:
    """Levels that tell the keys in ``listed`` from all others of ``universe``, without error.

    The first level encodes the listed keys. Keys of the universe that it takes for listed go into the
    second, listed keys that the second takes for those go into the third, and so on until a level errs on
    no key. The first level's error rate follows the ratio of both sets, which keeps every level about as
    small as the list, however large the universe is.
    """
    n = listed.count()
    if n > MOST_ENTRIES:
        raise ValueError(f"the list has {n} entries; split it into lists of at most {MOST_ENTRIES}")
    if not n:
        return []
    other = universe.join(listed, "key", "left_anti")
    rate = min(0.5, n / max(1, universe.count()))
    levels: list[Level] = []
    inside, outside = listed, other
    while n:
        level = fill_level(inside, n, rate, salt=1000 * len(levels))
        levels.append(level)
        inside, outside = outside.where(level.may_hold(F.col("key"))).checkpoint(), inside
        n, rate = inside.count(), 0.5
    return levels


def is_listed(levels: list[Level], key: Column) -> Column:
    """Whether ``key``, of the universe that the cascade was built for, is listed."""
    out = F.lit(len(levels) % 2 == 1)
    for i in reversed(range(len(levels))):
        out = F.when(~levels[i].may_hold(key), F.lit(i % 2 == 1)).otherwise(out)
    return out


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def rule_keys(host: Column, path: Column, depths: list[int]) -> Column:
    """Every rule that would fit: the host or a parent domain, then the first characters of the path."""
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    heads = F.array(*[F.when(F.length(path) >= d, F.substring(path, 1, d)) for d in depths])
    return F.filter(F.flatten(F.transform(domains, lambda d: F.transform(heads, lambda h: F.concat(d, h)))),
                    lambda key: key.isNotNull())


def judge_urls(pages: DataFrame, block: Iterable[str], allow: Iterable[str] = (), url: str = "url") -> DataFrame:
    """``pages`` with host, path, rule and verdict ("allow" or "block").

    A rule is a domain followed by the start of a path, like ``example.com/de/``. It fits the domain and all
    its subdomains where the url's path starts with the rule's. The longest fitting rule decides; one in both
    lists blocks. A url that no rule fits is on no block list and is allowed.

    Each list is a Bloom filter cascade over every rule that could fit some url of ``pages``, so the
    filters answer exactly and no url is joined with a list.

    The host is lower-cased (A-Z). A null url, or one without ``://``, has an empty host and path and is
    allowed. Repeated rows are judged alike. An empty table gives an empty table. Columns of ``pages`` named
    like an added one are replaced.
    """
    lists = {"block": sorted(set(block)), "allow": sorted(set(allow) - set(block))}
    rules = [r for rules in lists.values() for r in rules]
    depths = sorted({len(r) - len(r.partition("/")[0]) for r in rules}) or [0]
    address = F.coalesce(F.col(url), F.lit(""))
    part = lambda i: F.regexp_extract(address, "://([^/?#]*)([^?#]*)", i)
    parts = pages.select(whole_row(pages).alias("page"), lower_ascii(part(1)).alias("host"), part(2).alias("path"))
    keyed = parts.withColumn("keys", rule_keys(F.col("host"), F.col("path"), depths))
    universe = keyed.select(F.explode("keys").alias("key")).distinct()
    spark = pages.sparkSession
    cascades = {kind: build_cascade(spark.createDataFrame([(r,) for r in listed], "key string"), universe)
                for kind, listed in lists.items()}

    def fitting(kind: str) -> Column:
        return F.transform(F.filter("keys", lambda key: is_listed(cascades[kind], key)),
                           lambda key: F.struct(F.length(key).alias("n"), key.alias("rule"), F.lit(kind).alias("verdict")))

    best = keyed.withColumn("best", F.array_max(F.concat(fitting("block"), fitting("allow"))))
    return best.select(*unpack(pages, "page", {
        "host": F.col("host"), "path": F.col("path"), "rule": F.col("best.rule"),
        "verdict": F.coalesce("best.verdict", F.lit("allow"))}))
