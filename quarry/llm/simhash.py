"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.columns import unpack, whole_row
from quarry.operators.graph import connected
from quarry.session import ensure_checkpoint_dir

#: Words to a shingle and the most bits that linked fingerprints differ in.
SHINGLE, DISTANCE = 3, 3


def simhash(text: str, shingle: int = SHINGLE) -> int:
    """The 64-bit fingerprint of a text, as a signed number; 0 without words.

    Each run of ``shingle`` lower-cased (A-Z) words is hashed, repeats included; a shorter text is one run. A
    bit is set if it is in over half of the hashes.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.r_[0, ends[:-1] + 1]
    last = ends[shingle - 1:] if len(words) >= shingle else ends[-1:]
    runs = list(zip(starts.tolist(), last.tolist()))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(runs), 1 << 16):
        part = runs[at:at + (1 << 16)]
        hashes = np.fromiter((xxhash.xxh64_intdigest(line[a:b], 42) for a, b in part), np.uint64, len(part))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    bits = np.packbits(ones * 2 > len(runs), bitorder="little")
    return int(bits.view(np.int64)[0])


def fingerprints(text: Column, shingle: int = SHINGLE) -> Column:
    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts.fillna("")], dtype="int64")

    return hashed(text)


def variants(fingerprint: Column, distance: int) -> Column:
    """Keys of which two fingerprints share one if they differ in at most ``distance`` bits.

    Cut into half as many segments as bits, and one more, two such fingerprints differ by at most one bit in one of them. Each
    segment is keyed once for each of its bits, with that bit left out.
    """
    count = distance // 2 + 1
    cuts = [64 * i // count for i in range(count + 1)]
    keys = []
    for low, high in zip(cuts, cuts[1:]):
        mask = ((1 << (high - low)) - 1) << low
        for bit in range(low, high):
            left = mask & ~(1 << bit)
            keys.append(F.struct(F.lit(bit).cast("byte").alias("bit"), fingerprint.bitwiseAND(
                left - (1 << 64) if left >> 63 else left).alias("rest")))
    return F.array(*keys)


def near(one: np.ndarray, other: np.ndarray, distance: int) -> np.ndarray:
    return np.bitwise_count((one ^ other).view(np.uint64)) <= distance


def link_group(group: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what any near pair of ``group`` connects: each member to the one it was reached from.

    Every member reached is compared with those not reached yet, so a dense group costs little more than
    its size and yields fewer links than members.
    """
    rest, one, other = group, [], []
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            close = near(rest, at, distance)
            if close.any():
                found = rest[close]
                one.append(found)
                other.append(np.full(len(found), at))
                reached += found.tolist()
                rest = rest[~close]
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *one]), np.concatenate([none, *other])


def link_sorted(rows: pd.DataFrame, distance: int, small: int = 32) -> pd.DataFrame:
    """Links within each run of equal keys of ``rows`` (bit, rest, fingerprint), sorted by key."""
    bit, rest, prints = (rows[c].to_numpy() for c in ("bit", "rest", "fingerprint"))
    first = np.flatnonzero(np.r_[True, (bit[1:] != bit[:-1]) | (rest[1:] != rest[:-1])])
    size = np.diff(np.r_[first, len(prints)])
    one, other = [], []
    few = (size > 1) & (size <= small)
    group = np.repeat(np.where(few, np.arange(len(size)), -1), size)
    inside = np.flatnonzero(group >= 0)
    for apart in range(1, int(size[few].max(initial=1))):
        a, b = inside[:-apart], inside[apart:]
        pair = group[a] == group[b]
        a, b = prints[a[pair]], prints[b[pair]]
        close = near(a, b, distance)
        one.append(a[close])
        other.append(b[close])
    for i in np.flatnonzero(size > small):
        a, b = link_group(prints[first[i]:first[i] + size[i]], distance)
        one.append(a)
        other.append(b)
    none = np.zeros(0, np.int64)
    return pd.DataFrame({"a": np.concatenate([none, *one]), "b": np.concatenate([none, *other])}).drop_duplicates()


def link_fingerprints(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links (a, b) between the distinct fingerprints of ``prints`` (fingerprint), enough to connect all near ones."""

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []  # rows of the last key so far: its run may go on in the next batch
        for batch in batches:
            if not len(batch):
                continue
            if held and (held[-1].iloc[-1][["bit", "rest"]] == batch.iloc[-1][["bit", "rest"]]).all():
                held.append(batch)
                continue
            last = ((batch["bit"] == batch["bit"].iloc[-1]) & (batch["rest"] == batch["rest"].iloc[-1])).to_numpy()
            yield link_sorted(pd.concat([*held, batch[~last]]), distance)
            held = [batch[last]]
        if held:
            yield link_sorted(pd.concat(held), distance)

    keyed = prints.select("fingerprint", F.explode(variants(F.col("fingerprint"), distance)).alias("key"))
    return (keyed.select("key.bit", "key.rest", "fingerprint").repartition("bit", "rest")
            .sortWithinPartitions("bit", "rest").mapInPandas(link, "a long, b long").distinct())


def group_near_copies(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE, key: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row: documents linked directly or through others share a component.

    Two documents are linked if their fingerprints differ in at most ``distance`` bits. A component is named by
    its smallest key. Equal fingerprints are looked up once, however many documents share them.

    Null, empty and blank texts have fingerprint 0 and are linked like others. Rows without a key belong to
    their component; it is null only if no row of it has one. Repeated rows are returned as often as they
    occur. An empty table gives an empty table. Other columns are not returned.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    printed = docs.select(F.col(key).alias("doc_id"), fingerprints(F.col(text), shingle).alias("fingerprint")).checkpoint()
    nodes = printed.groupBy("fingerprint").agg(F.min("doc_id").alias("least")).checkpoint()
    roots = connected(link_fingerprints(nodes, distance))
    placed = nodes.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    named = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    return printed.join(placed.join(named, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE, key: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """``docs`` with one document of each component, that with the smallest key.

    Rows that repeat a key are one document and stay or go together. A component without any key stays whole.
    """
    groups = group_near_copies(docs, shingle, distance, key, text)
    gone = groups.where("doc_id is null or doc_id != component_id").where("component_id is not null").select(
        F.coalesce("doc_id", F.lit(0)).alias("gone"), F.col("doc_id").isNull().alias("unnamed"), "fingerprint").distinct()
    ids = gone.where("not unnamed").select("gone").distinct()
    named = docs.where(F.col(key).isNotNull()).join(ids, F.col(key) == F.col("gone"), "left_anti")
    unnamed = docs.where(F.col(key).isNull())
    if gone.where("unnamed").isEmpty():
        return named.unionByName(unnamed)
    marked = unnamed.select(whole_row(unnamed).alias("row"), fingerprints(F.col(text), shingle).alias("own"))
    left = marked.join(gone.where("unnamed"), F.col("own") == F.col("fingerprint"), "left_anti")
    return named.unionByName(left.select(*unpack(docs, "row", {})))
