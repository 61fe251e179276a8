"""Each corpus operator against a plain computation over small rows. All texts and labels are made up here."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from quarry.llm import decontaminate, html_text, licenses, minhash, mixing, quality, sharding, simhash, toxicity, url_filter
from quarry.operators.graph import connected


def sentence(draw, n, words=400):
    return " ".join(f"w{draw.randrange(words)}" for _ in range(n))


def test_mix_meets_targets(spark):
    draw = random.Random(1)
    rows = [(i, s, draw.randrange(1, 400)) for i, s in enumerate(["a"] * 3000 + ["b"] * 500 + ["c"] * 500 + [None] * 40)]
    out = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, words long"), F.col("words")).toPandas()
    size = {s: sum(w for _, x, w in rows if x == s) for s in ("a", "b", "c", None)}
    # fill to the caps by hand: shares of 5, 2, 1, 5
    total, weight, full = 1.5 * sum(size.values()), {"a": 5, "b": 2, "c": 1, None: 5}, set()
    while True:
        left = total - sum(2 * size[s] for s in full)
        open_ = [s for s in size if s not in full]
        target = {s: 2 * size[s] if s in full else left * weight[s] / sum(weight[o] for o in open_) for s in size}
        over = {s for s in open_ if target[s] > 2 * size[s]}
        if not over:
            break
        full |= over
    for source, part in out.groupby("source", dropna=False):
        source = source if isinstance(source, str) else None
        assert part["source_size"].iloc[0] == size[source]
        assert part["target"].iloc[0] == pytest.approx(target[source])
        assert abs((part["size"] * part["copies"]).sum() - target[source]) < 800
    assert out["copies"].max() <= 2


def test_quality_and_toxicity_on_held_out_texts(spark):
    draw = random.Random(2)
    rows = []
    for i in range(600):
        words = sentence(draw, draw.randrange(20, 120)).split()
        bad, rude = draw.random() < 0.4, draw.random() < 0.4
        if rude:
            for _ in range(3):
                words.insert(draw.randrange(len(words)), "grumbl" + draw.choice(["er", "ing", "y", "ish", "o", "ax"]))
        rows.append((i, " ".join(w.upper() + "!!" if bad else w for w in words), int(not bad), int(rude)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    known = table.where("doc_id < 450").drop("text")
    for score, label in ((quality.score_quality, "quality"), (toxicity.score_toxicity, "toxic")):
        out = score(table, known).where("doc_id >= 450").toPandas()
        assert out["score"].between(0, 1).all()
        assert ((out["score"] >= 0.5) == (out[label] == 1)).mean() > 0.9


def test_isotonic_curve_rises_and_keeps_the_mean():
    values, weights = np.array([0.1, 0.5, 0.3, 0.2, 0.9]), np.array([1.0, 2, 1, 1, 3])
    curve = quality.rising(values, weights)
    assert (np.diff(curve) >= 0).all() and np.average(curve, weights=weights) == pytest.approx(np.average(values, weights=weights))


def test_passages_match_plain_search():
    draw = random.Random(3)
    items = [(str(i), sentence(draw, n, 30)) for i, n in enumerate([1, 3, 10, 12, 25, 25, 40])] + [("again", "x y Z.")]
    texts = [sentence(draw, draw.randrange(0, 80), 40) for _ in range(60)] + ["", "x, y z", "x y z x y z"]
    texts += [sentence(draw, 5) + " " + items[4][1][:60] + "; " + items[5][1].upper() + " end"] * 3
    phrases = decontaminate.Phrases.of(items)
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    for text, (n_words, n_hit, found, spans) in zip(texts, decontaminate.search_texts(texts, phrases)):
        words, hit, expected = word.findall(text.lower()), set(), set()
        for item, item_text in items:
            own = word.findall(item_text.lower())
            for i in range(max(1, len(own) - 9)):
                phrase = own[i:i + 10]
                for at in range(len(words) - len(phrase) + 1):
                    if words[at:at + len(phrase)] == phrase:
                        hit.update(range(at, at + len(phrase)))
                        expected.add(item)
        assert (n_words, n_hit, found) == (len(words), len(hit), sorted(expected))
        assert sum(len(word.findall(text[a:b].lower())) for a, b in spans) == len(hit)


def test_spans_are_cut(spark):
    rows = [("añb cd ef", [(1, 3), (6, 9)]), ("all", [(0, 3)]), ("none", [])]
    out = spark.createDataFrame(rows, "t string, s array<struct<begin: int, end: int>>").select(
        decontaminate.cut_spans(F.col("t"), F.col("s"))).collect()
    assert [r[0] for r in out] == ["a cd", "", "none"]


PAGE = """<html><head><title>No</title><style>p{}</style></head><body><header>Site</header><nav><a href=x>Menu</a></nav>
<div class="cookie-notice">We use cookies, really, yes</div><article><h1>Title &amp; more</h1><p>First,   part<br>goes on, with
<a href=y>a link</a>.<p>Second <b>bold paragraph, unclosed<div class="ad">Buy</div><ul><li>One<li>Two</ul>
<script>var a = "</p><p>no";</script><section class="comments"><p>Nice read, thanks, a lot</p></section></article>
<aside><p>Other, news, here, too</p></aside><form>Sign up</form><footer>&copy;</footer></body></html>"""


def test_main_text_of_a_page():
    assert html_text.main_text(PAGE).split("\n\n") == [
        "Title & more", "First, part goes on, with a link.", "Second bold paragraph, unclosed", "One", "Two"]
    assert html_text.main_text("") == ""
    assert html_text.main_text("just text") == "just text"
    assert html_text.main_text("<div><p>One, two</p><p>Three</p></div><div class='sidebar'>No</div>") == "One, two\n\nThree"


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    runs = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_is_the_bit_majority():
    draw = random.Random(4)
    for text in ["", " ", "One", "a b", "É Ab c\x85d e"] + [sentence(draw, n) for n in (3, 4, 50)]:
        assert simhash.simhash(text) % (1 << 64) == plain_simhash(text)


def roots_of(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_near_fingerprints_are_all_connected(spark):
    draw, prints = random.Random(5), set()
    for _ in range(12):  # a few dense groups and loose chains around random centres
        value = draw.getrandbits(64)
        for _ in range(60):
            other = value
            for _ in range(draw.randrange(5)):
                other ^= 1 << draw.randrange(64)
            prints.add(other)
            value = other if draw.random() < 0.3 else value
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash.link_fingerprints(spark.createDataFrame([(p,) for p in signed], "fingerprint long"))
    near = [(a, b) for a, b in combinations(signed, 2) if bin((a ^ b) % (1 << 64)).count("1") <= 3]
    expected = roots_of(signed, near)
    assert roots_of(signed, [tuple(r) for r in links.collect()]) == expected
    found = {r["node"]: r["root"] for r in connected(links).collect()}
    assert {n: found.get(n, n) for n in signed} == expected


def test_one_of_each_group_stays(spark):
    draw = random.Random(6)
    text = sentence(draw, 2000, 10_000)
    rows = [(3, text), (1, text + " end"), (2, sentence(draw, 50)), (None, text), (4, text)]
    out = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(r["doc_id"] for r in out.collect()) == [1, 2]


def test_shards_are_a_balanced_permutation(spark):
    docs = spark.range(1003).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), F.lit(20)).alias("text"))
    out = sharding.shuffle_into_shards(docs, shards=8, bucket_bytes=3000).toPandas()
    assert sorted(out["doc_id"]) == list(range(1003))
    sizes = out.groupby("shard")["slot"].agg(["count", "min", "max", "nunique"])
    assert len(sizes) == 8 and sizes["count"].max() - sizes["count"].min() <= 1
    assert (sizes["min"] == 0).all() and (sizes["max"] + 1 == sizes["count"]).all() and (sizes["nunique"] == sizes["count"]).all()
    assert abs(np.corrcoef(out.sort_values(["shard", "slot"])["doc_id"], np.arange(1003))[0, 1]) < 0.15


def test_written_shards_keep_their_order(spark, tmp_path):
    docs = spark.range(100).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"))
    sharded = sharding.shuffle_into_shards(docs, shards=3)
    sharding.write_shards(sharded, f"{tmp_path}/shards")
    assert spark.read.parquet(f"{tmp_path}/shards").select("shard").distinct().count() == 3
    with pytest.raises(Exception, match="exists"):
        sharding.write_shards(sharded, f"{tmp_path}/shards")


def test_urls_match_a_plain_rule_search(spark):
    draw, block, allow = random.Random(7), ["net/", "example.com/de/", "b.org/x"], ["example.net/en/", "org/fr/"]
    hosts = ["a.net", "Example.net", "www.example.NET", "example.com", "myexample.com", "b.org", "c.b.org", "org", "net"]
    urls = [f"https://{draw.choice(hosts)}{draw.choice(['', '/', '/en/a', '/de/', '/de', '/fr/x/y', '/xyz', '?a=/en/', '#://'])}"
            for _ in range(300)] + [None, "", "a.net/en/", "://net/"]
    table = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    for r in url_filter.judge_urls(table, block, allow).collect():
        host, path = "", ""
        if r["url"] and "://" in r["url"]:
            host, path = re.match(r"([^/?#]*)([^?#]*)", r["url"].split("://", 1)[1]).groups()
        host = host.lower()
        fits = [x for x in block + allow if path.startswith("/" + x.split("/", 1)[1])
                and ("." + host).endswith("." + x.split("/")[0])]
        best = max(fits, key=len, default=None)
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == (host, path, best, "block" if best in block else "allow")


def test_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(5000).select(F.col("id").cast("string").alias("key"))
    levels = url_filter.build_cascade(universe.where("key % 7 = 0"), universe)
    told = universe.select("key", url_filter.is_listed(levels, F.col("key")).alias("listed")).collect()
    assert len(levels) > 1 and all(r["listed"] == (int(r["key"]) % 7 == 0) for r in told)


def test_fingerprints_estimate_similarity(spark):
    draw, rows = random.Random(8), []
    for n in (8, 30, 300, 2000):
        for kept in (0.0, 0.5, 0.8, 1.0):
            a = [f"w{draw.randrange(10**6)}" for _ in range(n)]
            b = a[:int(n * kept)] + [f"w{draw.randrange(10**6)}" for _ in range(n - int(n * kept))]
            runs = [{tuple(x[i:i + 5]) for i in range(n - 4)} for x in (a, b)]
            rows.append((" ".join(a), "\n".join(b), len(runs[0] & runs[1]) / len(runs[0] | runs[1])))
    out = spark.createDataFrame(rows, "a string, b string, exact double").select(
        minhash.likeness(minhash.fingerprint(F.col("a")), minhash.fingerprint(F.col("b"))).alias("near"), "exact").collect()
    assert all(abs(r["near"] - r["exact"]) < (0.0001 if r["exact"] == 1 else 0.25) for r in out)
    assert np.mean([abs(r["near"] - r["exact"]) for r in out]) < 0.05


def test_edits_take_from_the_next_document(spark):
    draw = random.Random(9)
    texts = {i: sentence(draw, draw.randrange(0, 30)) + "é" for i in draw.sample(range(-500, 500), 60)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    ids = sorted(texts)
    for r in minhash.compare_with_edits(docs, rows_per_range=7).collect():
        own, after = r["text"], texts[ids[(ids.index(r["doc_id"]) + 1) % len(ids)]]
        assert r["edited_text"] == own[:len(own) - len(own) // 4] + after[:len(own) // 4]
        assert r["n_chars"] == len(own)


def test_notices_are_found_where_they_stand(spark):
    draw = random.Random(10)
    rows = [(0, sentence(draw, 40))]
    for i, (name, notice) in enumerate(licenses.NOTICES.items(), 1):
        rows.append((i, f"{sentence(draw, 33)} * {notice.upper()}\n{sentence(draw, 500)}"))
    changed = licenses.NOTICES["MIT"].replace("free of charge", "free of cost")
    rows += [(50, changed), (51, "released under the mit licence")]
    found = {(r["doc_id"], r["license"]): r for r in licenses.find_notices(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, name in enumerate(licenses.NOTICES, 1):
        assert found[i, name]["containment"] == 1 and found[i, name]["first_word"] == 33
    assert 0.8 <= found[50, "MIT"]["containment"] < 1
    assert not {0, 51} & {doc for doc, _ in found}


def test_short_notices_are_found(spark):
    notices = {"one": "Copyleft", "three": "All rights reserved.", "four": "In the public domain", "five": "Free for any lawful use"}
    rows = [(1, "all rights are reserved"), (2, "ALL RIGHTS RESERVED"), (3, "so it is: copyleft, all rights\nreserved"),
            (4, "now in the public domain. free for any lawful use"), (5, "rights reserved all")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {tuple(r) for r in licenses.find_notices(docs, notices).collect()}
    assert found == {(2, "three", 1.0, 0, 2), (3, "one", 1.0, 3, 3), (3, "three", 1.0, 4, 6), (4, "four", 1.0, 1, 4),
                     (4, "five", 1.0, 5, 9)}
    assert {r["license"] for r in licenses.find_notices(docs).collect()} == {"All rights reserved (line)"}
    with pytest.raises(ValueError, match="without words"):
        licenses.find_notices(docs, {"none": "..."})


def test_short_sections_beside_a_long_one_stay():
    line = "<p>A sentence of some length, with commas, that says a thing.</p>"
    beside = ["<div><p>A short end.</p></div>", "<ul><li>one point</li></ul>", "<table><tr><td>a cell</td></tr></table>",
              "<blockquote>a quote</blockquote>", "<h3>a heading</h3>", "bare words"]
    links = "<div><a href='/a'>Elsewhere</a> <a href='/b'>More</a></div>"
    for page in (f"<body><div>{line * 20}</div>{links}{''.join(beside)}</body>",
                 f"<body><div><div>{line * 20}</div></div>{links}{''.join(beside)}</body>"):
        text = html_text.main_text(page).split("\n\n")
        assert len(text) == 26
        assert text[20:] == ["A short end.", "one point", "a cell", "a quote", "a heading", "bare words"]


def test_a_large_benchmark_is_searched_in_parts(spark, monkeypatch):
    draw = random.Random(5)
    items = [(f"i{i}", sentence(draw, n)) for i, n in enumerate([300, 40, 12, 4, 25, 60])]
    words = [text.split() for _, text in items]
    docs = [(0, sentence(draw, 50)), (1, None), (2, " ".join(["é", *words[0][95:130], "x", *words[4], *words[5][:30], "y"])),
            (3, " ".join([*words[1][5:30], *words[1][3:20], "z", *words[3]])), (4, items[0][1])]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    whole = sorted(decontaminate.find_passages(docs, benchmark).collect())
    assert [len(r["items"]) for r in whole] == [0, 0, 3, 2, 1]
    monkeypatch.setattr(decontaminate, "MOST_BENCHMARK_WORDS", 50)
    assert sorted(decontaminate.find_passages(docs, benchmark).collect()) == whole


LINES = "<p>A sentence of some length, with commas, that says a thing.</p>" * 4


@pytest.mark.parametrize("page", [
    f"<html><head><title>No</title><meta charset=utf-8><body>{LINES}</body></html>",
    f"<html><head><title>No</title>{LINES}",
    f"<body><div class='content has-sidebar'>{LINES}</div></body>",
    f"<body><div class='sidebar'>{LINES}</div><p class=menu>no</p></body>",
    f"<body><div title='the hidden cost'>{LINES}</div></body>",
    f"<article>{LINES[:65]}<section id='notice-periods'>{LINES[65:]}</section></article>",
    f"<article>{LINES[:65]}<svg width=1 /><div>{LINES[65:]}</div></article>",
    f"<article>{LINES[:65]}<p><a name='s2'></p><section>{LINES[65:]}</section></article>",
    f"<body><div>{LINES[:65]}<p><a name='s2'></div><div>{LINES[65:]}</div></body>",
    f"<article>{LINES}<ol class='commentlist'><li>Nice read, thanks, a lot</ol></article>",
    f"<article>{LINES}</article><div class='comments-area'><p>{'Nice read, thanks, a lot. ' * 40}</p></div>",
    f"<article>{LINES}<div hidden>no</div><div style='display: none'>no</div><svg><text>no</text></svg></article>",
])
def test_whole_articles_stay(page):
    assert html_text.main_text(page) == "\n\n".join(["A sentence of some length, with commas, that says a thing."] * 4)
