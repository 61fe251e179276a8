"""Recommender building blocks checked against brute force on small ratings built here."""

from __future__ import annotations

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from quarry.operators import recommend as rec
from quarry.session import ensure_checkpoint_dir


@pytest.fixture(scope="module")
def small_model(spark):
    # 30 users x 40 movies; user 0 rated almost every movie, user 1 rated none
    # of the catalogue beyond one movie, some pairs are rated twice
    rnd = random.Random(7)
    rows = []
    for u in range(2, 30):
        for m in rnd.sample(range(40), rnd.randint(3, 25)):
            rows.append((u, m, float(rnd.randint(1, 5))))
    rows += [(0, m, float(1 + m % 5)) for m in range(37)]
    rows += [(1, 3, 4.0), (5, 7, 2.0), (5, 7, 3.0)]
    ratings = spark.createDataFrame(rows, "user_id int, movie_id int, rating float")
    model = rec.fit(ratings, rec.Params(4, 5, 0.1), num_blocks=2)
    return ratings, model


def brute_force_top_k(spark, model, ratings, k):
    users = ratings.select("user_id").distinct()
    items = model.itemFactors.select(F.col("id").alias("movie_id"))
    pairs = users.crossJoin(items).join(ratings.select("user_id", "movie_id").distinct(),
                                        ["user_id", "movie_id"], "left_anti")
    scored = rec.score(model, pairs).where(~F.isnan("prediction")).collect()
    by_user: dict[int, list[tuple[float, int]]] = {}
    for r in scored:
        by_user.setdefault(r["user_id"], []).append((r["prediction"], r["movie_id"]))
    return {u: sorted(v, key=lambda t: (-t[0], t[1]))[:k] for u, v in by_user.items()}


@pytest.mark.parametrize("block_bytes", [100, 300, 1 << 20])
def test_top_k_per_user_matches_brute_force(spark, small_model, block_bytes):
    # 40 items of 16 bytes: seven blocks, three and one
    ratings, model = small_model
    k = 5
    got = rec.top_k_per_user(model, ratings.select("user_id"), ratings, k, block_bytes).collect()
    expected = brute_force_top_k(spark, model, ratings, k)
    by_user: dict[int, list] = {}
    for r in got:
        by_user.setdefault(r["user_id"], []).append(r)
    assert set(by_user) == set(expected)
    rated = {(r["user_id"], r["movie_id"]) for r in ratings.collect()}
    for u, want in expected.items():
        have = sorted(by_user[u], key=lambda r: r["rank"])
        assert [r["rank"] for r in have] == list(range(1, len(want) + 1))
        assert all((u, r["movie_id"]) not in rated for r in have)
        # the block search and the per-pair dot product may round the last bit differently
        for r, (p, _m) in zip(have, want):
            assert math.isclose(r["prediction"], p, rel_tol=1e-5, abs_tol=1e-5)
    # user 0 rated 37 of 40 movies: exactly the 3 unrated ones come back
    assert len(by_user[0]) == 3


def test_ties_do_not_depend_on_blocks(spark):
    left = spark.createDataFrame([(1, [1.0, 0.0], [2])], "user_id int, features array<float>, rated array<int>")
    items = spark.createDataFrame([(i, [3.0, float(i)]) for i in range(60)], "id int, features array<float>")
    for blocks in (1, 3, 7):
        got = rec._top_k_by_blocks(left, items, 2, 4, -(-480 // blocks)).orderBy("rank").collect()
        assert [r["movie_id"] for r in got] == [0, 1, 3, 4]


def test_top_k_orders_and_drops_nan(spark):
    scored = spark.createDataFrame(
        [(1, 0.5), (2, float("nan")), (3, 0.9), (4, 0.9), (5, 0.1)],
        "movie_id int, prediction float")
    got = [(r["rank"], r["movie_id"]) for r in rec.top_k(scored, 3).orderBy("rank").collect()]
    assert got == [(1, 3), (2, 4), (3, 1)]


def test_grid_search_marks_one_winner(spark, small_model):
    ratings, _ = small_model
    grid = rec.grid_search(ratings, ratings, [(3, 3, 0.1), (3, 3, 0.01)], num_blocks=2).collect()
    assert sum(r["is_best"] for r in grid) == 1
    best = min(grid, key=lambda r: r["validation_rmse"])
    assert best["is_best"]


def test_scored_rmse_is_exact(spark):
    scored = spark.createDataFrame(
        [(3.0, 2.0), (4.0, 4.0), (1.0, float("nan")), (5.0, 3.0)], "rating double, prediction float")
    r = rec.scored_rmse(scored).first()
    assert r["n_scored"] == 3
    assert math.isclose(r["rmse"], math.sqrt((1 + 0 + 4) / 3))


def test_masked_top_k_slices_and_ties():
    import numpy as np
    import pandas as pd

    rnd = np.random.default_rng(3)
    item_ids = np.array([2, 5, 7, 8, 11, 13, 20], dtype=np.int64)
    item_mat = rnd.integers(-2, 3, size=(7, 2)).astype(np.float32)   # small integers: many ties
    item_mat[4] = np.nan                                             # an item that cannot score
    users = rnd.integers(-2, 3, size=(5, 2)).astype(np.float32)
    rated = [[5, 99], None, [], [2, 5, 7, 8, 11, 13], [20]]          # 99 has no factors
    pdf = pd.DataFrame({"user_id": np.arange(5), "features": list(users), "rated": rated})
    got = rec._masked_top_k(pdf, item_ids, item_mat, k=3, rows=2, cols=3)
    for u in range(5):
        cand = []
        for j, m in enumerate(item_ids):
            p = float(users[u] @ item_mat[j])
            if not np.isnan(p) and int(m) not in (rated[u] or []):
                cand.append((-p, int(m)))
        want = [m for _, m in sorted(cand)[:3]]
        have = got[got.user_id == u].sort_values("rank")
        assert list(have.movie_id) == want
        assert list(have["rank"]) == list(range(1, len(want) + 1))


def test_saved_recommendations_replace_earlier_ones(spark, scratch):
    from quarry.plans.recommend import save_recommendations

    store = scratch + "/recs"
    first = spark.createDataFrame([(1, 4.5), (2, 3.0)], "movie_id int, prediction float")
    second = spark.createDataFrame([(3, 2.5)], "movie_id int, prediction float")
    save_recommendations(first, store)
    got = save_recommendations(second, store)
    assert [(r["movie_id"], r["prediction"]) for r in got.collect()] == [(3, 2.5)]
    assert dict(got.dtypes)["prediction"] == "double"


@pytest.mark.parametrize("max_bytes", [1 << 20, 300, 100])
def test_similar_items_match_brute_force(spark, small_model, max_bytes):
    # 40 items x rank 4 x 4 bytes = 640 bytes: 1 MiB broadcasts them; 300 and 100 bytes cut 3 and 7 blocks
    import numpy as np

    _, model = small_model
    k = 4
    factors = {r["id"]: np.array(r["features"], dtype=np.float64)
               for r in model.itemFactors.collect()}
    got: dict[int, list] = {}
    for r in rec.similar_items(model, k, max_bytes).collect():
        got.setdefault(r["movie_id"], []).append(r)
    unit = {i: v / np.linalg.norm(v) for i, v in factors.items() if np.linalg.norm(v) > 0}
    assert set(got) == set(unit)
    for i, v in unit.items():
        ranked = sorted((-float(v @ w), j) for j, w in unit.items() if j != i)
        have = sorted(got[i], key=lambda r: r["rank"])
        assert [r["rank"] for r in have] == list(range(1, k + 1))
        assert all(r["similar_movie_id"] != i for r in have)
        for pos, r in enumerate(have):
            score, j = -ranked[pos][0], ranked[pos][1]
            assert math.isclose(r["similarity"], score, rel_tol=1e-4, abs_tol=1e-5)
            # float32 and float64 may order near-ties differently; ids must agree where scores differ clearly
            gaps = [abs(-ranked[q][0] - score) for q in (pos - 1, pos + 1) if 0 <= q < len(ranked)]
            if all(g > 1e-4 for g in gaps):
                assert r["similar_movie_id"] == j


def test_catalogue_coverage_counts_distinct_shown_movies(spark):
    top = spark.createDataFrame([(1, 1, 10), (1, 2, 11), (2, 1, 10), (3, 1, 12)],
                                "user_id int, rank int, movie_id int")
    pool = spark.createDataFrame([(m,) for m in (10, 11, 12, 13, 14, 14)], "movie_id int")
    r = rec.catalogue_coverage(top, pool).first()
    assert (r["n_movies"], r["n_recommended"]) == (5, 3)
    assert math.isclose(r["coverage"], 0.6)
    empty = rec.catalogue_coverage(top.limit(0), pool.limit(0)).first()
    assert (empty["n_movies"], empty["n_recommended"], empty["coverage"]) == (0, 0, None)


def test_few_item_blocks_share_out_the_users(spark, small_model, monkeypatch):
    # a user's factors are shuffled once per item block and iteration, so a fit keeps these few
    ratings, _ = small_model
    used = []
    whole = rec.estimator

    def noted(params, blocks):
        als = whole(params, blocks)
        used.append((als.getNumUserBlocks(), als.getNumItemBlocks()))
        return als

    monkeypatch.setattr(rec, "estimator", noted)
    rec.fit(ratings, rec.Params(2, 1, 0.1))
    rec.fit_grid(ratings, ratings, [(2, 1, 0.1)])
    rec.fit(ratings, rec.Params(2, 1, 0.1), num_blocks=5)
    assert used == [(10, 3), (10, 2), (5, 5)]


def test_fitted_model_keeps_few_shuffles(spark):
    # shuffle files stay on disk while the model's lineage names their shuffles; 20 iterations have 40
    ensure_checkpoint_dir(spark)
    ratings = spark.createDataFrame([(u, m, float(1 + u * m % 5)) for u in range(20) for m in range(8)],
                                    "user_id int, movie_id int, rating float")
    model = rec.fit(ratings, rec.Params(2, 20, 0.1))
    lineage = model.userFactors.rdd.toDebugString().decode()
    assert len(set(re.findall(r"ShuffledRDD\[(\d+)\]", lineage))) < 10


def test_every_iteration_frees_the_shuffles_before_it(spark):
    ensure_checkpoint_dir(spark)
    ratings = spark.createDataFrame([(u, m, float(1 + u * m % 5)) for u in range(20) for m in range(8)],
                                    "user_id int, movie_id int, rating float")

    def kept(iterations):
        lineage = rec.fit(ratings, rec.Params(2, iterations, 0.1)).userFactors.rdd.toDebugString().decode()
        return len(set(re.findall(r"ShuffledRDD\[(\d+)\]", lineage)))

    assert kept(1) == kept(6) == kept(20)
