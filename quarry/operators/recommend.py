"""Matrix-factorisation recommendations with Spark MLlib's alternating least squares.

ALS partitions the rating matrix into user and item blocks and solves each
block on its own task, shuffling only factor vectors between iterations; the
checkpoint interval cuts the lineage of those iterations into the session's
checkpoint folder, so a lost executor costs a few iterations, not the fit, and
the shuffle files of earlier iterations are removed while the fit goes on.
With far more users than movies, a fit shuffles sums per movie instead of the
users' factors (:mod:`quarry.operators.als_sums`).
Only per-model metrics (a handful of numbers) and, when a size check allows,
the item factors for broadcast scoring are brought to the driver.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.metrics import rmse
from quarry.operators import als_sums
from quarry.sources import stores

DEFAULT_RANK = 10
DEFAULT_MAX_ITER = 20
DEFAULT_REG = 0.1
ALS_SEED = 42

# ALS user blocks and item blocks. Fixed numbers keep the fitted model the same on every cluster; only the user blocks
# bear on it. In each iteration a user's factors go once to every item block that holds a movie of the user, and there
# are far more users than movies: with few item blocks much less is shuffled. Users take most of the work, so their
# blocks spread it over more tasks. Fits that run side by side share the cluster's cores and do with fewer item blocks.
BLOCKS_ALONE, BLOCKS_TOGETHER = (10, 3), (10, 2)

# Iterations between checkpoints. What an iteration shuffles stays on disk until the next checkpoint, and after the last
# one as long as the model is in use. A checkpoint holds the movies' factors only, which are few beside the users'.
CHECKPOINT_INTERVAL = 1

# A fit shuffles sums per movie when that is less than the users' factors and these come to more than the first number
# of bytes in an iteration; smaller fits are quick either way. Every Python worker holds the sums of the whole
# catalogue, at most the second number of bytes.
FEW_FACTOR_BYTES, MOST_SUM_BYTES = 64 * 1024 * 1024, 128 * 1024 * 1024

# Grid of the tuning job, in tie-break order: rank 10 or 12, regParam 0.1 or 0.01.
GRID = ((10, 20, 0.1), (10, 20, 0.01), (12, 20, 0.1), (12, 20, 0.01))

# Item factors are broadcast in blocks of this size (items x rank x 4 bytes): about 1.4 million items at
# rank 12. Every Python worker of an executor holds a copy of the block that it scores.
ITEM_BLOCK_BYTES = 64 * 1024 * 1024


@dataclass(frozen=True)
class Params:
    rank: int
    max_iter: int
    reg_param: float


def estimator(params: Params, blocks: tuple[int, int] = BLOCKS_ALONE,
              checkpoint_interval: int = CHECKPOINT_INTERVAL) -> ALS:
    """Explicit-feedback ALS on (user_id, movie_id, rating); unknown ids predict NaN."""
    return ALS(userCol="user_id", itemCol="movie_id", ratingCol="rating",
               rank=params.rank, maxIter=params.max_iter, regParam=params.reg_param,
               numUserBlocks=blocks[0], numItemBlocks=blocks[1],
               implicitPrefs=False, coldStartStrategy="nan", seed=ALS_SEED,
               checkpointInterval=checkpoint_interval,
               intermediateStorageLevel="MEMORY_AND_DISK", finalStorageLevel="MEMORY_AND_DISK")


def fit(train: DataFrame, params: Params, num_blocks: int | None = None,
        blocks: tuple[int, int] = BLOCKS_ALONE) -> ALSModel:
    """A model of ``train``, fitted in so many user and item ``blocks``.

    ``num_blocks``, or else the session's ``quarry.als.blocks``, sets both numbers instead.
    """
    both = int(num_blocks or train.sparkSession.conf.get("quarry.als.blocks", "0"))
    blocks = (both, both) if both else blocks
    users, movies = train.agg(F.approx_count_distinct("user_id"), F.approx_count_distinct("movie_id")).first()
    if sums_are_smaller(users, movies, params.rank, blocks):
        return als_sums.fit(train, params.rank, params.max_iter, params.reg_param, blocks[0], ALS_SEED)
    return estimator(params, blocks).fit(train)


def sums_are_smaller(users: int, movies: int, rank: int, blocks: tuple[int, int]) -> bool:
    """Whether an iteration shuffles less as sums per movie and user block than as users' factors per item block."""
    factors = users * blocks[1] * (4 * rank + 10)
    sums = movies * blocks[0] * 4 * als_sums.sums_width(rank)
    return factors > max(sums, FEW_FACTOR_BYTES) and movies * (rank + 1) ** 2 * 8 <= MOST_SUM_BYTES


def save_model(model: ALSModel, params: Params, store: str) -> None:
    """Save a fitted model with its parameters; it takes the place of the store's earlier model.

    The model goes to a folder of its own, then a new version of the store names it, so a failed save leaves
    the earlier model in place.
    """
    spark = model.userFactors.sparkSession
    path = f"{store}/models/{uuid.uuid4().hex}"
    model.save(path)
    stores.write_version(spark.createDataFrame(
        [(path, params.rank, params.max_iter, params.reg_param)],
        "path string, rank int, max_iter int, reg_param double"), store)


def load_model(spark: SparkSession, store: str) -> tuple[ALSModel, Params]:
    """The model last saved in ``store``, ready to score, and the parameters it was fitted with."""
    r = stores.read_current(spark, store).first()
    return ALSModel.load(r["path"]), Params(r["rank"], r["max_iter"], r["reg_param"])


def factors(model: ALSModel) -> DataFrame:
    """User and item factor vectors: ``side, id, features``."""
    return (model.userFactors.select(F.lit("user").alias("side"), "id", "features")
            .unionByName(model.itemFactors.select(F.lit("item").alias("side"), "id", "features")))


def score(model: ALSModel, pairs: DataFrame) -> DataFrame:
    """``pairs`` with a float ``prediction``: the factor dot product, NaN for unknown ids."""
    return model.transform(pairs)


def scored_rmse(scored: DataFrame) -> DataFrame:
    """One row: RMSE over rows with a prediction and the number of such rows."""
    ok = scored.where(~F.isnan("prediction"))
    return ok.agg(rmse().alias("rmse"), F.count(F.lit(1)).alias("n_scored"))


def evaluate(model: ALSModel, rows: DataFrame) -> tuple[float | None, int]:
    r = scored_rmse(score(model, rows)).first()
    return r["rmse"], int(r["n_scored"])


def fit_grid(train: DataFrame, validation: DataFrame, grid: Iterable[Sequence] = GRID,
             num_blocks: int | None = None, parallelism: int = 4) -> tuple[DataFrame, ALSModel]:
    """Fit each grid point on ``train`` and score ``validation``: (one row per point, best model).

    Up to ``parallelism`` points are fitted at once as concurrent Spark jobs,
    so the cluster stays busy while one fit waits on its stragglers. The
    winner (``is_best``) has the lowest validation RMSE; a point without a
    score never wins and the earlier point wins a tie. Raises when no point has
    a validation score.
    """
    spark = train.sparkSession
    points = [Params(int(rank), int(max_iter), float(reg)) for rank, max_iter, reg in grid]
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    validation = validation.persist(StorageLevel.MEMORY_AND_DISK)

    def run(p: Params) -> tuple[ALSModel, float | None, int]:
        model = fit(train, p, num_blocks, BLOCKS_TOGETHER)
        err, n = evaluate(model, validation)
        return model, err, n

    try:
        with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(points)))) as pool:
            results = list(pool.map(run, points))
    finally:
        train.unpersist()
        validation.unpersist()
    scored = [i for i, (_, err, _) in enumerate(results) if err is not None and err == err]
    if not scored:
        raise ValueError("no grid point produced a validation score: the validation split "
                         "shares no user and movie with the training input")
    best = min(scored, key=lambda i: (results[i][1], i))
    out = [(p.rank, p.max_iter, p.reg_param, err, n, i == best)
           for i, (p, (_, err, n)) in enumerate(zip(points, results))]
    table = spark.createDataFrame(
        out, "rank int, max_iter int, reg_param double, validation_rmse double, "
             "n_scored bigint, is_best boolean")
    return table, results[best][0]


def grid_search(train: DataFrame, validation: DataFrame, grid: Iterable[Sequence] = GRID,
                num_blocks: int | None = None, parallelism: int = 4) -> DataFrame:
    """Fit each grid point on ``train`` and score ``validation``; one row per point (see :func:`fit_grid`)."""
    return fit_grid(train, validation, grid, num_blocks, parallelism)[0]


def best_params(grid: DataFrame) -> Params:
    r = grid.where("is_best").first()
    return Params(r["rank"], r["max_iter"], r["reg_param"])


def top_k(scored: DataFrame, k: int) -> DataFrame:
    """The ``k`` best non-NaN predictions, ranked 1..k by prediction then movie_id."""
    order = [F.desc("prediction"), F.asc("movie_id")]
    top = scored.where(~F.isnan("prediction")).orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_user(model: ALSModel, users: DataFrame, rated: DataFrame, k: int = 10,
                   block_bytes: int = ITEM_BLOCK_BYTES) -> DataFrame:
    """Each user's ``k`` best movies that the user has not rated: ``user_id, rank, movie_id, prediction``.

    ``rated`` holds the (user_id, movie_id) pairs to leave out; ties in prediction go to the smaller movie_id
    and NaN predictions never rank. Each user row carries its factor vector and its distinct rated movies and
    is scored by :func:`_top_k_by_blocks`.
    """
    known = users.select("user_id").distinct()
    rated_lists = (rated.select("user_id", "movie_id").join(known, "user_id", "left_semi")
                   .groupBy("user_id").agg(F.collect_set("movie_id").alias("rated")))
    left = (known.join(model.userFactors.select(F.col("id").alias("user_id"), "features"), "user_id")
            .join(rated_lists, "user_id", "left"))
    return _top_k_by_blocks(left, model.itemFactors, model.rank, k, block_bytes)


_SCORED_SCHEMA = "user_id int, rank int, movie_id int, prediction float"


def _top_k_by_blocks(left: DataFrame, items: DataFrame, rank: int, k: int, block_bytes: int) -> DataFrame:
    """The ``k`` best of ``items`` (id, features) for each row of ``left`` (user_id, features, rated).

    The items are cut into blocks of at most about ``block_bytes``. Each block is broadcast and ``mapInPandas``
    multiplies batches of users with it, so the multiply-adds are spread over all tasks without a pair table.
    A window merges the blocks' candidates; a small catalogue is one block and needs none.
    """
    import math

    import numpy as np

    spark = left.sparkSession
    blocks = max(1, math.ceil(items.count() * rank * 4 / block_bytes))
    parts = []
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).orderBy("id").toArrow()
        ids = own.column("id").to_numpy().astype(np.int64)
        mat = (own.column("features").combine_chunks().flatten().to_numpy()
               .astype(np.float32).reshape(len(ids), rank))
        shared = spark.sparkContext.broadcast((ids, mat))

        def score(batches, shared=shared):
            item_ids, item_mat = shared.value
            for pdf in batches:
                yield _masked_top_k(pdf, item_ids, item_mat, k)

        parts.append(left.mapInPandas(score, _SCORED_SCHEMA))
    if blocks == 1:
        return parts[0]
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    w = Window.partitionBy("user_id").orderBy(F.desc("prediction"), F.asc("movie_id"))
    return found.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def _masked_top_k(pdf, item_ids, item_mat, k: int, rows: int = 256, cols: int = 16384):
    """The k best unrated items of each user in ``pdf`` as a pandas frame.

    Users are taken ``rows`` at a time and items ``cols`` at a time, so one
    score block holds at most rows x cols floats whatever the catalogue size.
    """
    import numpy as np
    import pandas as pd

    n_items = len(item_ids)
    frames = []
    for lo in range(0, len(pdf), rows):
        part = pdf.iloc[lo:lo + rows]
        n = len(part)
        users = np.stack(part["features"].to_numpy()).astype(np.float32)
        rated_r, rated_c = _rated_positions(part["rated"].to_numpy(), item_ids)
        best_s = np.empty((n, 0), dtype=np.float32)
        best_i = np.empty((n, 0), dtype=np.int64)
        for c0 in range(0, n_items, cols):
            c1 = min(c0 + cols, n_items)
            s = users @ item_mat[c0:c1].T
            s[np.isnan(s)] = -np.inf
            hit = (rated_c >= c0) & (rated_c < c1)
            s[rated_r[hit], rated_c[hit] - c0] = -np.inf
            best_s, best_i = _keep_best(
                np.concatenate([best_s, s], axis=1),
                np.concatenate([best_i, np.broadcast_to(item_ids[c0:c1], s.shape)], axis=1), k)
        ok = np.isfinite(best_s)
        width = best_s.shape[1]
        frames.append(pd.DataFrame({
            "user_id": np.repeat(part["user_id"].to_numpy().astype(np.int32), width)[ok.ravel()],
            "rank": np.tile(np.arange(1, width + 1, dtype=np.int32), n)[ok.ravel()],
            "movie_id": best_i[ok].astype(np.int32),
            "prediction": best_s[ok].astype(np.float32)}))
    if not frames:
        return pd.DataFrame({"user_id": pd.Series(dtype="int32"), "rank": pd.Series(dtype="int32"),
                             "movie_id": pd.Series(dtype="int32"),
                             "prediction": pd.Series(dtype="float32")})
    return pd.concat(frames, ignore_index=True)


def _rated_positions(rated_lists, item_ids):
    """(row, column) positions in the score block of every rated item that has factors."""
    import numpy as np

    rows, cols = [], []
    for r, rated in enumerate(rated_lists):
        if rated is None or len(rated) == 0:
            continue
        rated = np.asarray(rated, dtype=np.int64)
        pos = np.searchsorted(item_ids, rated)
        inside = pos < len(item_ids)
        pos, rated = pos[inside], rated[inside]
        pos = pos[item_ids[pos] == rated]
        rows.append(np.full(len(pos), r, dtype=np.int64))
        cols.append(pos)
    if not rows:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    return np.concatenate(rows), np.concatenate(cols)


def _keep_best(s, ids, k: int):
    """Each row's k best (score desc, id asc) entries of ``s`` and ``ids``, in that order."""
    import numpy as np

    if s.shape[1] > k:
        part = np.argpartition(-s, k - 1, axis=1)[:, :k]
        top_s = np.take_along_axis(s, part, axis=1)
        top_i = np.take_along_axis(ids, part, axis=1)
        kth = top_s.min(axis=1)
        # where the k-th score is shared, argpartition picked arbitrarily among the tied entries
        for r in np.nonzero((s >= kth[:, None]).sum(axis=1) > k)[0]:
            cand = np.nonzero(s[r] >= kth[r])[0]
            pick = cand[np.lexsort((ids[r, cand], -s[r, cand]))[:k]]
            top_s[r], top_i[r] = s[r, pick], ids[r, pick]
        s, ids = top_s, top_i
    order = np.lexsort((ids, -s), axis=1)
    return np.take_along_axis(s, order, axis=1), np.take_along_axis(ids, order, axis=1)


def most_rated_per_user(users: DataFrame, rated: DataFrame, k: int = 10,
                        block_bytes: int = ITEM_BLOCK_BYTES) -> DataFrame:
    """Each user's ``k`` most-rated movies of ``rated`` that the user has not rated: ``user_id, rank, movie_id``.

    Movies are placed in one order, by rows descending and then by movie_id; one row per movie is sorted for it.
    The place is a movie's only factor, so the search of :func:`top_k_per_user` serves, exact to 16 million movies.
    """
    order = Window.orderBy(F.desc("count"), F.asc("movie_id"))
    items = rated.groupBy("movie_id").count().select(
        F.col("movie_id").alias("id"), F.array((-F.row_number().over(order)).cast("float")).alias("features"))
    known = users.select("user_id").distinct()
    lists = (rated.join(known, "user_id", "left_semi").groupBy("user_id")
             .agg(F.collect_set("movie_id").alias("rated")))
    left = known.join(lists, "user_id").select("user_id", F.array(F.lit(1.0).cast("float")).alias("features"), "rated")
    return _top_k_by_blocks(left, items, 1, k, block_bytes).drop("prediction")


def ranking_quality(top: DataFrame, relevant: DataFrame, name: str, k: int = 10) -> DataFrame:
    """One row: users with relevant movies, and the mean precision, recall and NDCG of their ``top`` lists.

    ``relevant`` holds distinct (user_id, movie_id). A user without a list or a hit counts as 0.
    """
    gain = 1 / F.log2(F.col("rank") + 1)
    hits = (top.join(relevant, ["user_id", "movie_id"]).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("hits"), F.sum(gain).alias("gain")))
    best = F.aggregate(F.sequence(F.lit(1), F.least("n", F.lit(k)).cast("int")), F.lit(0.0),
                       lambda total, rank: total + 1 / F.log2(rank + 1))
    per_user = (relevant.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).join(hits, "user_id", "left")
                .select("n", F.coalesce("hits", F.lit(0)).alias("hits"),
                        (F.coalesce("gain", F.lit(0.0)) / best).alias("ndcg")))
    return per_user.agg(F.count(F.lit(1)).alias("n_users"), F.avg(F.col("hits") / k).alias(f"{name}_precision"),
                        F.avg(F.col("hits") / F.col("n")).alias(f"{name}_recall"), F.avg("ndcg").alias(f"{name}_ndcg"))


def backtest(rows: DataFrame, params: Params, parallelism: int = 4) -> DataFrame:
    """One row per year with earlier ratings: the errors of a model and of the mean, both fitted on earlier years.

    ``rows`` holds user_id, movie_id, rating and year. Only sums per year reach the driver; the mean's error
    follows from them. Up to ``parallelism`` years are fitted at once.
    """
    spark = rows.sparkSession
    r = F.col("rating").cast("double")
    years = sorted(rows.groupBy("year").agg(F.count(r).alias("n"), F.sum(r).alias("s"), F.sum(r * r).alias("q")).collect())

    def test(i: int) -> tuple:
        year, n, s, q = years[i]
        n_train = sum(y["n"] for y in years[:i])
        mean = sum(y["s"] for y in years[:i]) / n_train
        model = fit(rows.where(F.col("year") < year).drop("year"), params, blocks=BLOCKS_TOGETHER)
        error, n_scored = evaluate(model, rows.where(F.col("year") == year))
        return year, n_train, n, n_scored, max(0.0, (q - 2 * mean * s + n * mean * mean) / n) ** 0.5, error

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        out = list(pool.map(test, range(1, len(years))))
    return spark.createDataFrame(out, "year int, n_train bigint, n_test bigint, n_scored bigint, "
                                      "baseline_rmse double, model_rmse double")


def catalogue_coverage(top: DataFrame, pool: DataFrame) -> DataFrame:
    """One row: movies in ``pool``, how many appear in at least one list of ``top``, and their share.

    Both sides are reduced to distinct movie ids before a join on movie_id, so
    the shuffle carries at most one row per movie and task whatever the users.
    """
    shown = top.select("movie_id").distinct().withColumn("shown", F.lit(1))
    return (pool.select("movie_id").distinct().join(shown, "movie_id", "left")
            .agg(F.count(F.lit(1)).alias("n_movies"), F.count("shown").alias("n_recommended"))
            .withColumn("coverage", F.when(F.col("n_movies") > 0,
                                           F.col("n_recommended") / F.col("n_movies"))))


def unit_item_factors(model: ALSModel) -> DataFrame:
    """Item factors scaled to unit length: ``id, features``; all-zero vectors have no direction and are left out."""
    norm = F.sqrt(F.aggregate("features", F.lit(0.0), lambda acc, x: acc + x * x))
    return (model.itemFactors.withColumn("norm", norm).where(F.col("norm") > 0)
            .select("id", F.transform("features", lambda x: (x / F.col("norm")).cast("float"))
                    .alias("features")))


def similar_items(model: ALSModel, k: int = 10, block_bytes: int = ITEM_BLOCK_BYTES) -> DataFrame:
    """Each item's ``k`` most similar other items by cosine of their factors.

    Columns ``movie_id, rank, similar_movie_id, similarity``; ties in similarity go to the smaller id. Cosine is
    the dot product of unit vectors, so the per-user search serves, with each item masking only itself. Every
    pair of items is scored, so the work grows with the square of the catalogue.
    """
    unit = unit_item_factors(model)
    left = unit.select(F.col("id").alias("user_id"), "features", F.array("id").alias("rated"))
    return _top_k_by_blocks(left, unit, model.rank, k, block_bytes).select(
        F.col("user_id").alias("movie_id"), "rank", F.col("movie_id").alias("similar_movie_id"),
        F.col("prediction").alias("similarity"))
