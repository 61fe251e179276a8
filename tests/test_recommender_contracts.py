"""What the recommender promises, on the small tables: one tuned and one fixed model, shared by all tests here."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from quarry.operators import ratings as rt
from quarry.operators import recommend as rec
from quarry.plans import recommend


@pytest.fixture(scope="module")
def inputs(spark, small_dir):
    ratings, personal, labelled = recommend._inputs(spark, small_dir)
    return ratings, personal, labelled.cache()


@pytest.fixture(scope="module")
def fixed(inputs):
    """The model with fixed settings, and the ids of users and movies that it learned from."""
    _, personal, labelled = inputs
    train = rt.training_input(labelled, personal).cache()
    known = [{r[0] for r in train.select(c).distinct().collect()} for c in ("user_id", "movie_id")]
    return rec.fit(train, recommend.FIXED), *known


@pytest.fixture(scope="module")
def tuned(inputs):
    return recommend.tune_models(*inputs)


def test_every_trained_id_has_factors(fixed):
    model, users, movies = fixed
    found = rec.factors(model).collect()
    assert {r["id"] for r in found if r["side"] == "user"} == users
    assert {r["id"] for r in found if r["side"] == "item"} == movies
    assert all(len(r["features"]) == recommend.FIXED.rank for r in found)


def test_predictions_are_missing_exactly_for_unseen_ids(fixed, inputs):
    model, users, movies = fixed
    test = rt.split_rows(inputs[2], "test")
    scored = rec.score(model, test).collect()
    assert len(scored) == test.count()
    for r in scored:
        assert math.isnan(r["prediction"]) == (r["user_id"] not in users or r["movie_id"] not in movies)


def test_grid_counts_scored_rows_and_marks_the_best(fixed, inputs, tuned):
    _, users, movies = fixed
    rows = tuned[0].collect()
    seen = sum(r["user_id"] in users and r["movie_id"] in movies for r in rt.split_rows(inputs[2], "validation").collect())
    assert [(r["rank"], r["max_iter"], r["reg_param"]) for r in rows] == list(rec.GRID)
    assert {r["n_scored"] for r in rows} == {seen}
    assert [r["is_best"] for r in rows].index(True) == min(range(4), key=lambda i: rows[i]["validation_rmse"])
    assert sum(r["is_best"] for r in rows) == 1


def test_first_of_equal_grid_points_wins_and_none_is_an_error(spark, monkeypatch):
    rows = spark.createDataFrame([(u, m, float(1 + (u + m) % 5)) for u in range(6) for m in range(6)], "user_id int, movie_id int, rating float")
    errors = {1: float("nan"), 2: 0.5, 3: 0.5}
    monkeypatch.setattr(rec, "evaluate", lambda model, _: (errors[model.rank], 1))
    grid = rec.grid_search(rows, rows, [(1, 1, 0.1), (2, 1, 0.1), (3, 1, 0.1)], num_blocks=1)
    assert rec.best_params(grid).rank == 2
    monkeypatch.undo()
    with pytest.raises(ValueError, match="no grid point"):
        rec.grid_search(rows, rows.withColumn("user_id", F.lit(99)), [(1, 1, 0.1)], num_blocks=1)


def test_holdout_beats_the_baseline(inputs, tuned):
    r = recommend.holdout(*inputs, *tuned).first()
    base = rt.mean_baseline(inputs[2]).first()
    assert (r["n_test"], r["baseline_rmse"]) == (base["n_test"], base["baseline_rmse"])
    assert r["test_rmse"] < r["baseline_rmse"] and r["n_scored"] <= r["n_test"]
    assert r["improvement_pct"] == pytest.approx((r["baseline_rmse"] - r["test_rmse"]) / r["baseline_rmse"] * 100)


def test_conforming_rejects_ids_that_do_not_fit(spark):
    for user in (None, 2 ** 31):
        rows = spark.createDataFrame([(user, 1, 3.0)], "user_id long, movie_id long, rating float")
        with pytest.raises(Exception, match="user_id (is null|does not fit)"):
            rt.conform(rows).collect()
