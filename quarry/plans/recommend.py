"""Recommender jobs: fit, score, tune, test, refit and rank unseen movies.

Functions of (spark, data_dir) read ``ratings`` and ``personal_ratings`` from
the folder. The split is the seeded key hash of :mod:`quarry.operators.ratings`,
so every job sees the same train, validation and test rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.metrics import percent_improvement
from quarry.operators import ratings as rt
from quarry.operators import recommend as rec
from quarry.plans import feeds
from quarry.session import ensure_checkpoint_dir, run_folder
from quarry.sources import stores
from quarry.sources.files import overwrite_store, read_store
from quarry.sources.tables import read_table

FIXED = rec.Params(rec.DEFAULT_RANK, rec.DEFAULT_MAX_ITER, rec.DEFAULT_REG)


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    ensure_checkpoint_dir(spark)
    ratings = read_table(spark, data_dir, "ratings")
    personal = read_table(spark, data_dir, "personal_ratings")
    return ratings, personal, rt.labelled(ratings)


def all_usable_input(ratings: DataFrame, personal: DataFrame) -> DataFrame:
    """Every usable rating of every split plus the personal ratings: the refit input."""
    return rt.conformed_usable(ratings).unionByName(rt.conform(personal, "personal_ratings"))


def als_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """User and movie factors of ALS with fixed settings, fitted on the training input."""
    ratings, personal, labelled = _inputs(spark, data_dir)
    return rec.factors(rec.fit(rt.training_input(labelled, personal), FIXED))


def als_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions for every test pair, NaN where the model cannot score."""
    ratings, personal, labelled = _inputs(spark, data_dir)
    model = rec.fit(rt.training_input(labelled, personal), FIXED)
    return rec.score(model, rt.split_rows(labelled, "test")).select(
        "user_id", "movie_id", "rating", "prediction")


def tune(ratings: DataFrame, personal: DataFrame, labelled: DataFrame) -> DataFrame:
    return tune_models(ratings, personal, labelled)[0]


def tune_models(ratings: DataFrame, personal: DataFrame, labelled: DataFrame):
    """(grid table, winning model) of the grid fitted on train plus personal ratings."""
    return rec.fit_grid(rt.training_input(labelled, personal),
                        rt.split_rows(labelled, "validation"))


def als_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation RMSE of each grid point, with the winner marked."""
    return tune(*_inputs(spark, data_dir))


def holdout(ratings: DataFrame, personal: DataFrame, labelled: DataFrame,
            grid: DataFrame, model=None, baseline=None) -> DataFrame:
    """One row: the winner's parameters, baseline and test RMSE, and the percent gain.

    ``model`` is the winner already fitted by the grid; without it the winner
    is fitted again from the grid's parameters. ``baseline`` is the row of
    :func:`rt.mean_baseline` when the caller has it already.
    """
    spark = ratings.sparkSession
    best = rec.best_params(grid)
    if model is None:
        model = rec.fit(rt.training_input(labelled, personal), best)
    test_rmse, n_scored = rec.evaluate(model, rt.split_rows(labelled, "test"))
    base = baseline if baseline is not None else rt.mean_baseline(labelled).first()
    row = spark.createDataFrame(
        [(best.rank, best.max_iter, best.reg_param, base["baseline_rmse"], test_rmse,
          int(base["n_test"]), n_scored)],
        "rank int, max_iter int, reg_param double, baseline_rmse double, test_rmse double, "
        "n_test bigint, n_scored bigint")
    return row.select("rank", "max_iter", "reg_param", "baseline_rmse", "test_rmse",
                      percent_improvement(F.col("baseline_rmse"), F.col("test_rmse"))
                      .alias("improvement_pct"), "n_test", "n_scored")


def holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tuned model's test RMSE against the mean baseline, with the gain."""
    ratings, personal, labelled = _inputs(spark, data_dir)
    grid, model = tune_models(ratings, personal, labelled)
    return holdout(ratings, personal, labelled, grid, model)


def refit(ratings: DataFrame, personal: DataFrame, params: rec.Params):
    return rec.fit(all_usable_input(ratings, personal), params)


def _refit_model(spark: SparkSession, data_dir: str, model=None):
    """(ratings, personal ratings, model): the tuned and refitted model, or the one given."""
    ratings, personal, labelled = _inputs(spark, data_dir)
    if model is not None:
        return ratings, personal, model
    best = rec.best_params(tune(ratings, personal, labelled))
    return ratings, personal, refit(ratings, personal, best)


def als_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factors of the winning settings refitted on all usable and personal ratings."""
    _, _, model = _refit_model(spark, data_dir)
    return rec.factors(model)


def scored_candidates(model, ratings: DataFrame, personal: DataFrame, user_id: int = 0) -> DataFrame:
    """Every candidate of ``user_id`` scored by ``model``, NaN predictions dropped."""
    cands = rt.unrated_candidates(ratings, personal, user_id)
    return rec.score(model, cands).where(~F.isnan("prediction"))


def recommend_for_user(spark: SparkSession, data_dir: str, user_id: int = 0, k: int = 50, model=None) -> DataFrame:
    """``user_id``'s top ``k`` unrated movies by the refit model."""
    ratings, personal, model = _refit_model(spark, data_dir, model)
    top = rec.top_k(scored_candidates(model, ratings, personal, user_id), k)
    return top.select("rank", "movie_id", "user_id", "prediction")


def save_recommendations(scored: DataFrame, store: str, fmt: str = "parquet", view: str = "recommendations",
                         **options: str) -> DataFrame:
    """Replace the stored recommendations with ``movie_id, prediction double`` rows; return them read back.

    With Parquet (the default) the rows are published under the name ``view``: readers of it get the last write only.
    Any other ``fmt`` (a document-store connector, JDBC, ...) is written through the data source's
    own overwrite, which replaces the table or collection its options name.
    """
    out = scored.select("movie_id", F.col("prediction").cast("double").alias("prediction"))
    if fmt == "parquet" and not options:
        return stores.publish(out, store, view)
    overwrite_store(out, store, fmt, **options)
    return read_store(scored.sparkSession, store, fmt, **options)


def recommendations_sink(spark: SparkSession, data_dir: str, store: str | None = None, model=None) -> DataFrame:
    """Replace the stored recommendations with every scored candidate of user 0."""
    ratings, personal, model = _refit_model(spark, data_dir, model)
    store = store or run_folder(spark, "recommendations")
    return save_recommendations(scored_candidates(model, ratings, personal, 0), store)


def _rated_pairs(ratings: DataFrame, personal: DataFrame) -> DataFrame:
    return (ratings.select(rt.int_id("user_id"), rt.int_id("movie_id"))
            .unionByName(personal.select(rt.int_id("user_id", "personal_ratings"),
                                         rt.int_id("movie_id", "personal_ratings"))))


def recommend_top_k_all_users(spark: SparkSession, data_dir: str, k: int = 10, model=None) -> DataFrame:
    """Every user's ``k`` best unrated movies by the refit model."""
    ratings, personal, model = _refit_model(spark, data_dir, model)
    users = all_usable_input(ratings, personal).select("user_id")
    return rec.top_k_per_user(model, users, _rated_pairs(ratings, personal), k)


def recommendation_coverage(spark: SparkSession, data_dir: str, k: int = 10, model=None) -> DataFrame:
    """The share of rated movies that reach at least one user's top ``k``: how much of the catalogue the model surfaces."""
    ratings, personal, model = _refit_model(spark, data_dir, model)
    users = all_usable_input(ratings, personal).select("user_id")
    top = rec.top_k_per_user(model, users, _rated_pairs(ratings, personal), k)
    return rec.catalogue_coverage(top, rt.rated_movies(ratings, personal))


def recommend_personal_users(spark: SparkSession, data_dir: str, k: int = 10, model=None) -> DataFrame:
    """The ``k`` best unrated movies of every user with personal ratings."""
    ratings, personal, model = _refit_model(spark, data_dir, model)
    users = rt.personal_users(personal)
    return rec.top_k_per_user(model, users, _rated_pairs(ratings, personal), k)


def similar_movies(spark: SparkSession, data_dir: str, k: int = 10, model=None) -> DataFrame:
    """Every movie's ``k`` nearest movies by cosine of the refit model's item factors."""
    _, _, model = _refit_model(spark, data_dir, model)
    return rec.similar_items(model, k)


def recommend_from_saved_model(spark: SparkSession, data_dir: str, store: str | None = None,
                               user_id: int = 0) -> DataFrame:
    """Tune, refit and save the model, then score ``user_id``'s candidates with the saved copy.

    ``fitted_prediction`` is the prediction of the model before it was saved. Other jobs take the saved copy as
    their ``model`` and fit nothing.
    """
    ratings, personal, labelled = _inputs(spark, data_dir)
    params = rec.best_params(tune(ratings, personal, labelled))
    model = refit(ratings, personal, params)
    store = store or run_folder(spark, "model")
    rec.save_model(model, params, store)
    saved, _ = rec.load_model(spark, store)
    fitted = scored_candidates(model, ratings, personal, user_id).withColumnRenamed("prediction", "fitted_prediction")
    return rec.score(saved, fitted).select("movie_id", "prediction", "fitted_prediction")


def recommendation_ranking_report(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """How often the tuned model's top ``k`` holds movies that users went on to like, beside the most-rated movies."""
    ratings, personal, labelled = _inputs(spark, data_dir)
    train = rt.training_input(labelled, personal)
    _, model = tune_models(ratings, personal, labelled)
    relevant = (rt.split_rows(labelled, "test").where(F.col("rating") >= 4).select("user_id", "movie_id").distinct()
                .join(train.select("user_id").distinct(), "user_id", "left_semi").checkpoint())
    popular = rec.ranking_quality(rec.most_rated_per_user(relevant, train, k), relevant, "popular", k)
    tuned = rec.ranking_quality(rec.top_k_per_user(model, relevant, train, k), relevant, "model", k)
    return popular.crossJoin(tuned.drop("n_users"))


def recommender_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year by year, the error on that year's ratings of a model and a mean that know only earlier years."""
    ensure_checkpoint_dir(spark)
    timed = rt.usable(read_table(spark, data_dir, "ratings")).where(F.col("rated_at").isNotNull())
    utc_year = F.year(F.to_utc_timestamp("rated_at", F.current_timezone()))
    return rec.backtest(timed.select(rt.int_id("user_id"), rt.int_id("movie_id"), "rating", utc_year.alias("year")), FIXED)


def recommendations_with_titles(spark: SparkSession, data_dir: str, user_id: int = 0,
                                k: int = 50) -> DataFrame:
    """``user_id``'s top ``k`` recommendations with titles and genres."""
    movies = read_table(spark, data_dir, "movies")
    top = recommend_for_user(spark, data_dir, user_id, k)
    return (rt.with_titles(top, movies, "left")
            .select("rank", "movie_id", "user_id", "prediction", "title", "genres"))


def movie_recommendation_job(spark: SparkSession, data_dir: str, store: str | None = None,
                             k: int = 50) -> DataFrame:
    """The whole recommender; prints each step's report and returns the saved store."""
    ratings, personal, labelled = _inputs(spark, data_dir)
    rt.split_counts(labelled).show()
    baseline = rt.mean_baseline(labelled).first()
    spark.createDataFrame([baseline], "train_mean double, baseline_rmse double, n_test bigint").show()
    grid, best_model = tune_models(ratings, personal, labelled)
    grid.show()
    holdout(ratings, personal, labelled, grid, best_model, baseline).show(truncate=False)
    model = refit(ratings, personal, rec.best_params(grid))
    store = store or run_folder(spark, "recommendations")
    saved = save_recommendations(scored_candidates(model, ratings, personal, 0), store)
    saved.orderBy(F.desc("prediction"), F.asc("movie_id")).show(k, truncate=False)
    return saved


def recommender_refresh_job(spark: SparkSession, data_dir: str, store: str | None = None, k: int = 10,
                            view: str = "user_recommendations") -> DataFrame:
    """Merge delivered rating files into the store, retune and refit on it, and publish ``k`` titled movies per user.

    Without ``store`` a fresh one is started from the usable ``ratings`` rows. Invalid lines go to its quarantine, a file
    that it has loaded counts once, and every step after the merge reads the merged store. The recommendations replace
    those that ``view`` showed before.
    """
    ensure_checkpoint_dir(spark)
    personal, movies = read_table(spark, data_dir, "personal_ratings"), read_table(spark, data_dir, "movies")
    if store is None:
        store = run_folder(spark, "rating_store")
        feeds.seed_store(store, read_table(spark, data_dir, "ratings"))
    feeds.upsert(spark, store, read_table(spark, data_dir, "rating_lines"))
    merged = feeds.current_ratings(spark, store)
    labelled = rt.labelled(merged)
    grid, best_model = tune_models(merged, personal, labelled)
    holdout(merged, personal, labelled, grid, best_model).show(truncate=False)
    model = refit(merged, personal, rec.best_params(grid))
    users = all_usable_input(merged, personal).select("user_id")
    top = rec.top_k_per_user(model, users, _rated_pairs(merged, personal), k)
    titles = movies.select(F.col("id").alias("movie_id"), "title")
    titled = top.join(titles, "movie_id", "left").select("user_id", "rank", "movie_id", "title", "prediction")
    return stores.publish(titled, f"{store}/recommendations", view)
