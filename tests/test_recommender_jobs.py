"""Whole recommender jobs on the small tables, held against plain computations over their inputs."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from quarry.operators import population, ratings as rt
from quarry.operators import recommend as rec
from quarry.plans import recommend
from quarry.session import run_folder


@pytest.fixture(scope="module")
def store(spark):
    return run_folder(spark, "model")


@pytest.fixture(scope="module")
def saved(spark, small_dir, store):
    return recommend.recommend_from_saved_model(spark, small_dir, store).collect()


def test_saved_model_predicts_the_same(spark, small_dir, store, saved):
    ratings, personal, _ = recommend._inputs(spark, small_dir)
    candidates = {r["movie_id"] for r in rt.unrated_candidates(ratings, personal, 0).collect()}
    assert {r["movie_id"] for r in saved} == candidates and len(saved) == len(candidates)
    assert all(r["prediction"] == r["fitted_prediction"] and not math.isnan(r["prediction"]) for r in saved)


def test_saved_model_serves_other_jobs(spark, small_dir, store, saved):
    model, params = rec.load_model(spark, store)
    assert params.rank == model.rank
    top = recommend.recommend_for_user(spark, small_dir, 0, 5, model).collect()
    best = sorted(saved, key=lambda r: (-r["prediction"], r["movie_id"]))[:5]
    assert [r["movie_id"] for r in sorted(top, key=lambda r: r["rank"])] == [r["movie_id"] for r in best]


def test_saving_again_replaces_the_model(spark, store, saved):
    model, params = rec.load_model(spark, store)
    rec.save_model(model, rec.Params(params.rank, 3, 0.5), store)
    assert rec.load_model(spark, store)[1].max_iter == 3


def test_most_rated_and_their_ranking_quality(spark):
    rows = [(1, 10), (2, 10), (3, 10), (1, 11), (2, 11), (3, 12), (2, 13), (3, 13), (4, 12)]
    rated = spark.createDataFrame(rows, "user_id int, movie_id int")
    top = rec.most_rated_per_user(rated, rated, 2, block_bytes=8)
    got = {(r["user_id"], r["rank"]): r["movie_id"] for r in top.collect()}
    # rows per movie: 10 has 3; 11, 12 and 13 have 2 each
    assert got == {(1, 1): 12, (1, 2): 13, (2, 1): 12, (3, 1): 11, (4, 1): 10, (4, 2): 11}
    relevant = spark.createDataFrame([(1, 13), (2, 99), (4, 10), (4, 11), (4, 12)], "user_id int, movie_id int")
    r = rec.ranking_quality(top, relevant, "m", 2).first()
    assert (r["n_users"], r["m_precision"]) == (3, pytest.approx((1 / 2 + 0 + 1) / 3))
    assert r["m_recall"] == pytest.approx((1 + 0 + 2 / 3) / 3)
    assert r["m_ndcg"] == pytest.approx((1 / math.log2(3) + 0 + 1) / 3)


def test_backtest_learns_from_earlier_years_only(spark, small_dir):
    out = recommend.recommender_backtest(spark, small_dir).collect()
    rows = rt.usable(spark.read.parquet(f"{small_dir}/ratings.parquet")).where("rated_at is not null").select(
        "user_id", "movie_id", F.col("rating").cast("double"), F.year("rated_at").alias("year")).toPandas()
    years = sorted(rows["year"].unique())
    assert sorted(r["year"] for r in out) == years[1:]
    for r in out:
        train, test = rows[rows["year"] < r["year"]], rows[rows["year"] == r["year"]]
        assert (r["n_train"], r["n_test"]) == (len(train), len(test))
        known = test["user_id"].isin(train["user_id"]) & test["movie_id"].isin(train["movie_id"])
        assert r["n_scored"] == known.sum()
        assert r["baseline_rmse"] == pytest.approx(((test["rating"] - train["rating"].mean()) ** 2).mean() ** 0.5)


def test_reach_crosses_the_date_line_and_the_pole(spark):
    rows = [("a", [179.9, 0.0], 1), ("b", [-179.9, 0.0], 2), ("c", [0.0, 89.9], 4), ("d", [180.0, 89.9], None),
            ("e", [200.0, 0.0], 8), ("f", None, 16), ("g", [179.9, 0.0], 32), ("h", [float("nan"), 1.0], 64)]
    out = population.population_within_reach(
        spark.createDataFrame(rows, "_id string, loc array<double>, pop long")).collect()
    assert {r["zip"]: (r["n_zips"], r["population"]) for r in out} == {
        "a": (3, 35), "b": (3, 35), "g": (3, 35), "c": (2, 4), "d": (2, 4), "e": (None, None), "f": (None, None),
        "h": (None, None)}
