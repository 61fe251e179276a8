"""The factorisation that shuffles sums per movie, checked against the equations that it solves and against MLlib's."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import als_sums
from quarry.operators import recommend as rec
from quarry.session import ensure_checkpoint_dir


@pytest.fixture(scope="module")
def ratings(spark):
    # made-up stars of 200 users for 30 movies; some pairs are rated twice, user 7 has one rating only
    ensure_checkpoint_dir(spark)
    rnd = random.Random(5)
    rows = [(u, m * 3, float(1 + (u * m + rnd.randint(0, 1)) % 5)) for u in range(200) if u != 7
            for m in rnd.choices(range(30), k=rnd.randint(1, 25))] + [(7, 3, 2.0)]
    return spark.createDataFrame(rows, "user_id int, movie_id int, rating float").persist()


def test_users_solve_their_equations(ratings):
    model = als_sums.fit(ratings, 3, 4, 0.1, tasks=3, seed=1, per_part=7)
    items = {r["id"]: np.array(r["features"]) for r in model.itemFactors.collect()}
    users = {r["id"]: np.array(r["features"]) for r in model.userFactors.collect()}
    own: dict[int, list] = {}
    for r in ratings.collect():
        own.setdefault(r["user_id"], []).append((items[r["movie_id"]], r["rating"]))
    assert set(users) == set(own) and len(items) == ratings.select("movie_id").distinct().count()
    for u, rated in own.items():
        x, y = np.array([f for f, _ in rated]), np.array([s for _, s in rated])
        want = np.linalg.solve(x.T @ x + 0.1 * len(y) * np.eye(3), x.T @ y)
        assert np.allclose(users[u], want, atol=1e-4)


def test_error_is_that_of_the_other_method(ratings):
    params = rec.Params(3, 20, 0.1)
    ours, n = rec.evaluate(als_sums.fit(ratings, 3, 20, 0.1, tasks=2, seed=1), ratings)
    theirs, _ = rec.evaluate(rec.estimator(params).fit(ratings), ratings)
    assert n == ratings.count()
    assert abs(ours - theirs) < 0.05 * theirs


def test_model_scores_and_is_saved_like_any_other(spark, ratings, scratch):
    model = als_sums.fit(ratings, 2, 2, 0.1, tasks=2, seed=1)
    pairs = spark.createDataFrame([(7, 3), (7, 1), (999, 3)], "user_id int, movie_id int")
    scored = {(r["user_id"], r["movie_id"]): r["prediction"] for r in rec.score(model, pairs).collect()}
    assert not np.isnan(scored[7, 3]) and np.isnan(scored[7, 1]) and np.isnan(scored[999, 3])
    rec.save_model(model, rec.Params(2, 2, 0.1), scratch)
    again, _ = rec.load_model(spark, scratch)
    assert rec.score(again, pairs.limit(1)).first()["prediction"] == scored[7, 3]


def test_shuffled_bytes_stop_growing_with_the_users(ratings, monkeypatch):
    for blocks in (rec.BLOCKS_ALONE, rec.BLOCKS_TOGETHER):
        assert rec.sums_are_smaller(5_000_000, 43_000, 12, blocks)
        assert not rec.sums_are_smaller(50_000, 4_000, 12, blocks)      # small: quick either way
        assert not rec.sums_are_smaller(500_000_000, 5_000_000, 12, blocks)  # too many movies for one array
    monkeypatch.setattr(rec, "FEW_FACTOR_BYTES", 0)
    monkeypatch.setattr(rec, "estimator", None)
    model = rec.fit(ratings.where(F.col("movie_id") < 9), rec.Params(2, 1, 0.1))
    assert model.itemFactors.count() == 3
