"""Byte-level BPE against tiktoken, token alignment and Merkle proofs against plain computations. All texts are made up here."""

from __future__ import annotations

import hashlib
import os
import random
import subprocess
import sys
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from quarry.llm import align, bpe, manifest, queries

DRAW = random.Random(11)
SIGNS = ["a", "b", "e", "in", "th", " ", "\n", "=", "==", "0", "é", "你", "😀", "́", " ", "'s", "!", "er", "\t", "\x85", "​", "  "]
TEXTS = ["", " ", "a  b ", "<|endoftext|> <s>", "x" * 9000, " " * 300, "=" * 700, "it's 2 o'clock\r\n"] + [
    "".join(DRAW.choice(SIGNS) for _ in range(DRAW.randrange(60))) for _ in range(400)]


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(queries.tokenizer_file("byte_bpe_50k.tiktoken"))


def test_ids_are_those_of_tiktoken(spark, ranks):
    known = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = spark.createDataFrame(list(enumerate([*TEXTS, None])), "doc_id long, text string")
    out = bpe.encode_texts(docs, ranks).withColumn("decoded", bpe.decoding(spark, ranks)("ids")).collect()
    assert len(out) == len(TEXTS) + 1
    for r in out:
        assert r["ids"] == known.encode_ordinary(r["text"] or "")
        assert r["decoded"] == (r["text"] or "")


def test_forgetting_and_blocks_change_nothing(ranks, monkeypatch):
    whole = [bpe.Tokenizer(ranks).encode(t) for t in TEXTS[:100]]
    for name, value in (("AHEAD", 7), ("MOST_STATES", 50), ("MOST_PIECES", 3)):
        monkeypatch.setattr(bpe, name, value)
    tokenizer = bpe.Tokenizer(ranks)
    assert [tokenizer.encode(t) for t in TEXTS[:100]] == whole


def test_decoder_waits_for_whole_characters():
    stream = bpe.Decoder()
    assert [stream.feed(bytes([b])) for b in "é😀a".encode()] == ["", "é", "", "", "", "😀", "a"]
    assert stream.feed("你".encode()[:2]) + stream.feed(b"", True) == "�"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes):
    """The root of ``nodes`` and for each the digests beside it, level by level."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            first = place // 3 * 3
            ways[i].append((nodes[first:place], nodes[place + 1:first + 3]))
            at[i] = place // 3
        nodes = [sha("".join(nodes[i:i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0], ways


def test_proofs_lead_to_the_plain_root(spark):
    ids = [*range(1500), -5, 10 ** 15, -(10 ** 14), 70_000]
    rows = [(i, "big" if i not in (3, 4, 5, 9) else DRAW.choice(["é", None, "small"]), sha(str(i))) for i in ids]
    DRAW.shuffle(rows)
    out = manifest.prove(spark.createDataFrame(rows, "doc_id long, source string, leaf string")).withColumn(
        "folded", manifest.fold(F.col("leaf"), F.col("path"))).collect()
    sources = defaultdict(list)
    for i, source, leaf in sorted(rows):
        sources[source].append((i, leaf))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([leaf for _, leaf in sources[s]]) for s in order}
    root, above = plain_tree([trees[s][0] for s in order])
    expected = {i: (trees[s][0], root, way + above[k]) for k, s in enumerate(order)
                for (i, _), way in zip(sources[s], trees[s][1])}
    assert len(out) == len(rows)
    for r in out:
        assert (r["subroot"], r["root"], [(p["left"], p["right"]) for p in r["path"]]) == expected[r["doc_id"]]
        assert r["folded"] == root


def test_rows_that_share_a_key_show(spark):
    rows = [(1, "a", sha("x")), (1, "a", sha("x")), (2, "a", sha("y")), (2, "a", sha("z")), (None, "a", sha("n"))]
    out = manifest.prove(spark.createDataFrame(rows, "doc_id long, source string, leaf string")).select(
        "doc_id", "leaf", (manifest.fold(F.col("leaf"), F.col("path")) == F.col("root")).alias("held")).collect()
    assert Counter(r["held"] for r in out) == {True: 4, False: 1}
    assert [r["leaf"] for r in out if not r["held"]] == [max(sha("y"), sha("z"))]


def plain_alignment(text, one, other):
    """The groups of token ids of both sides, cut wherever both end a token."""
    sides = [one.tokenizer.encode(" " + text, add_special_tokens=False).ids, other.processor.encode(text)]
    spelled = [[v.tokens[i] for i in ids] for v, ids in zip((one, other), sides)]
    if not text or any(b"".join(s) != b" " + text.encode() for s in spelled):
        return []
    ends = [np.cumsum([len(t) for t in s]).tolist() for s in spelled]
    groups, at = [], [0, 0]
    for end in sorted(set(ends[0]) & set(ends[1])):
        to = [e.index(end) + 1 for e in ends]
        groups.append((sides[0][at[0]:to[0]], sides[1][at[1]:to[1]]))
        at = to
    return groups


def test_aligned_tokens_and_their_counts(spark, monkeypatch):
    monkeypatch.setattr(align, "BLOCK_CHARS", 500)
    files = queries.tokenizer_file("byte_bpe_50k.json"), queries.tokenizer_file("piece_bpe_32k.model")
    texts = [*TEXTS[:150], "the cat", "the cat and the dog", "the cat", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    aligned = align.align_tokens(docs, *files)
    found = {r["doc_id"]: r for r in align.rate_links(aligned).collect()}
    with open(files[0], encoding="utf-8") as a, open(files[1], "rb") as b:
        sides = align.ByteLevel(a.read()), align.PieceLevel(b.read())
    links, groups = {}, {}
    for i, text in enumerate(texts):
        groups[i] = plain_alignment(text or "", *sides)
        links[i] = Counter((a, b) for g in groups[i] for a in g[0] for b in g[1])
    counts = Counter(pair for own in links.values() for pair in own)
    highest = defaultdict(int)
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    assert set(found) == set(links)
    for i, r in found.items():
        assert r["groups"] == ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups[i])
        assert (r["n_a"], r["n_b"]) == (sum(len(a) for a, _ in groups[i]), sum(len(b) for _, b in groups[i]))
        assert (r["n_groups"], r["n_links"]) == (len(groups[i]), links[i].total())
        assert r["count_sum"] == sum(n * counts[p] for p, n in links[i].items())
        assert r["n_best"] == sum(n for p, n in links[i].items() if counts[p] == highest[p[0]])


def test_plain_words_are_remembered_once():
    tokenizer = bpe.Tokenizer({bytes([b]): b for b in range(256)})
    assert tokenizer.encode("ab cd ef!") == tokenizer.encode("ab cd ef!") == np.frombuffer(b"ab cd ef!", np.uint8).astype(np.int32).tobytes()
    assert set(tokenizer.words) == {"cd", "ef!"} and " cd" not in tokenizer.pieces


def test_new_words_are_encoded_together_like_whole_texts():
    with open(queries.tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as a, \
            open(queries.tokenizer_file("piece_bpe_32k.model"), "rb") as b:
        sides = align.ByteLevel(a.read()), align.PieceLevel(b.read())
    texts = ["the cat, the\n dog\n \tran", "two  spaces here", " the cat ", "a \u00a0 \u00a0 \u00a0 b", "it's \u2581 9\u00e9t\u00e9 \n x", "dog"]
    asked = []
    encode = sides[0].tokenizer.encode_batch_fast
    sides[0].tokenizer = SimpleNamespace(encode=sides[0].tokenizer.encode, encode_batch_fast=lambda some, **how: asked.append(some) or encode(some, **how))
    found = align.align_block(texts, align.Words(*sides)).to_pylist()
    assert [r["groups"] for r in found] == [
        ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in plain_alignment(t, *sides)) for t in texts]
    assert [len(some) for some in asked] == [1, 3]  # all words without spaces at once, then the texts that stay whole


def test_byte_level_tokens_start_no_threads():
    code = """
import os
from quarry.llm import align, queries
side = align.ByteLevel(open(queries.tokenizer_file("byte_bpe_50k.json"), encoding="utf-8").read())
before = len(os.listdir("/proc/self/task"))
side.encode([" ".join(f"word{i}" for i in range(5000))])
print(len(os.listdir("/proc/self/task")) - before)
"""
    env = {k: v for k, v in os.environ.items() if k != "TOKENIZERS_PARALLELISM"}
    done = subprocess.run([sys.executable, "-c", code], env=env | {"PYTHONPATH": os.pathsep.join(sys.path)},
                          capture_output=True, text=True, check=True)
    assert done.stdout.strip() == "0"
