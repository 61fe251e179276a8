"""Bounded-memory estimates checked against exact answers computed by DuckDB."""

from __future__ import annotations

from quarry.plans import ratings, words, zips
from tests.conftest import duck

USABLE = "rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5"


def _by_key(rows, key):
    return {r[key]: r for r in rows}


def test_movie_raters_within_five_percent(spark, data_dir):
    got = _by_key(ratings.movie_raters_approx(spark, data_dir).collect(), "movie_id")
    exact = dict(duck(data_dir).execute(
        f"SELECT movie_id, COUNT(DISTINCT user_id) FROM ratings WHERE {USABLE} GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for m, n in exact.items():
        assert abs(got[m]["est_users"] - n) <= 0.05 * n


def test_state_distinct_cities_within_five_percent(spark, data_dir):
    got = _by_key(zips.state_distinct_cities_approx(spark, data_dir).collect(), "state")
    exact = dict(duck(data_dir).execute(
        "SELECT state, COUNT(DISTINCT city) FROM zip_codes "
        "WHERE state IS NOT NULL AND city IS NOT NULL GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for s, n in exact.items():
        assert abs(got[s]["est_cities"] - n) <= 0.05 * n


def test_distinct_words_within_five_percent(spark, data_dir):
    est = words.distinct_words_approx(spark, data_dir).first()["est_words"]
    exact = words.word_count(spark, data_dir).count()
    assert abs(est - exact) <= 0.05 * exact


def _rank_ok(values, v, q, slack=0.01):
    n = len(values)
    below = sum(x < v for x in values)
    above = sum(x > v for x in values)
    return v in values and below <= q * n + slack * n and above <= (1 - q) * n + slack * n


def test_zip_quantiles_rank_error(spark, data_dir):
    got = _by_key(zips.zip_pop_quantiles_approx(spark, data_dir).collect(), "state")
    pops: dict[str, list[int]] = {}
    for s, p in duck(data_dir).execute(
            "SELECT state, pop FROM zip_codes WHERE state IS NOT NULL AND pop IS NOT NULL").fetchall():
        pops.setdefault(s, []).append(p)
    assert set(got) == set(pops)
    for s, values in pops.items():
        assert got[s]["n"] == len(values)
        assert _rank_ok(values, got[s]["p50"], 0.5)
        assert _rank_ok(values, got[s]["p90"], 0.9)


def test_movie_median_rank_error(spark, data_dir):
    got = _by_key(ratings.movie_median_rating_approx(spark, data_dir).collect(), "movie_id")
    values: dict[int, list[float]] = {}
    for m, r in duck(data_dir).execute(
            f"SELECT movie_id, rating FROM ratings WHERE {USABLE}").fetchall():
        values.setdefault(m, []).append(r)
    assert set(got) == set(values)
    for m, vs in values.items():
        assert _rank_ok(vs, got[m]["median_rating"], 0.5)


def test_frequent_words_support(spark, data_dir):
    exact = {r["word"]: r["count"] for r in words.word_count(spark, data_dir).collect()}
    total = sum(exact.values())
    got = {r["word"]: r["est_count"] for r in words.frequent_words_approx(spark, data_dir).collect()}
    for w, c in exact.items():
        if c >= 0.001 * total:
            assert w in got
        if c < 0.0005 * total:
            assert w not in got
    for w, c in got.items():
        assert abs(c - exact[w]) <= 0.0005 * total
