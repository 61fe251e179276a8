"""Alternating least squares for far more users than movies.

The ratings are dealt out by user once and stay where they are. An iteration sends the movies' factors to every task,
which solves its users and adds up, for each movie, what the movie's equations need of them. Only these sums are
shuffled: their size follows the number of movies and tasks, not the number of users or ratings. The movies' ids,
factors and rating counts pass through Spark's driver, so this is for catalogues that fit a small array.
"""

from __future__ import annotations

import uuid

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.recommendation import ALSModel
from pyspark.ml.wrapper import JavaParams
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir

# Ratings are sorted by user in so many parts per task, one after the other, so that a sort fits memory.
SORTS_PER_TASK = 8

# Ratings that a task works on at once, or all of one user's.
CHUNK = 400_000

# Movies whose sums are shuffled and solved together.
MOVIES_PER_PART = 4096


def sums_width(rank: int) -> int:
    """Numbers that a movie's equations need: the products, in pairs, of its users' factors and ratings."""
    return (rank + 1) * (rank + 2) // 2


def fit(train: DataFrame, rank: int, max_iter: int, reg_param: float, tasks: int, seed: int,
        per_part: int = MOVIES_PER_PART) -> ALSModel:
    """Explicit-feedback ALS on (user_id, movie_id, rating), with regularisation scaled by each id's ratings."""
    spark = train.sparkSession
    ensure_checkpoint_dir(spark)
    movies = train.groupBy("movie_id").count().orderBy("movie_id").toArrow()
    ids, counts = (movies.column(c).to_numpy() for c in ("movie_id", "count"))
    ratings = _by_user(train, ids, tasks).persist(StorageLevel.MEMORY_AND_DISK)
    factors = np.random.default_rng(seed).standard_normal((len(ids), rank))
    factors = (factors / np.linalg.norm(factors, axis=1, keepdims=True)).astype(np.float32)
    parts = -(-len(ids) // per_part)

    def solve_movies(part):
        k, sums = part
        i, j = np.tril_indices(rank + 1)
        squares = np.empty((len(sums), rank + 1, rank + 1))
        squares[:, i, j] = squares[:, j, i] = sums
        return k, _solve(squares, counts[k * per_part:(k + 1) * per_part], reg_param)

    try:
        for _ in range(max_iter):
            shared = spark.sparkContext.broadcast(factors)
            sums = ratings.mapPartitions(
                lambda chunks, shared=shared: _movie_sums(chunks, shared.value, reg_param, per_part))
            solved = dict(sums.reduceByKey(np.add, min(parts, tasks)).map(solve_movies).collect())
            factors = np.concatenate([solved[k] for k in range(parts)])
            shared.destroy()
        shared = spark.sparkContext.broadcast(factors)
        users = spark.createDataFrame(
            ratings.mapPartitions(lambda chunks: _user_rows(chunks, shared.value, reg_param)),
            "id int, features array<float>", verifySchema=False).checkpoint()
    finally:
        ratings.unpersist()
    items = spark.createDataFrame(zip(ids.tolist(), factors.tolist()), "id int, features array<float>")
    model = ALSModel(JavaParams._new_java_obj("org.apache.spark.ml.recommendation.ALSModel", f"als_{uuid.uuid4().hex}",
                                              rank, users._jdf, items._jdf))
    return model.setUserCol("user_id").setItemCol("movie_id").setColdStartStrategy("nan")


def _by_user(train: DataFrame, ids: np.ndarray, tasks: int):
    """An RDD of chunks of whole users: their ids, where each one's ratings begin, the movies' places, the ratings."""
    import pyarrow as pa

    schema = pa.schema([(c, pa.binary()) for c in ("users", "starts", "places", "ratings")])

    def pack(batches):
        kept = []
        for batch in batches:
            kept.append([c.to_numpy() for c in batch.columns])
            if sum(len(k[0]) for k in kept) >= CHUNK:
                rows = [np.concatenate(c) for c in zip(*kept)]
                end = np.searchsorted(rows[0], rows[0][-1])  # the last user's ratings may go on in the next batch
                yield from chunk(*(c[:end] for c in rows))
                kept = [[c[end:] for c in rows]]
        if kept:
            yield from chunk(*(np.concatenate(c) for c in zip(*kept)))

    def chunk(user, movie, rating):
        if len(user):
            users, starts = np.unique(user, return_index=True)
            columns = users, starts, np.searchsorted(ids, movie).astype(np.int32), rating
            yield pa.RecordBatch.from_arrays([pa.array([c.tobytes()], pa.binary()) for c in columns], schema=schema)

    return (train.select(F.col("user_id").cast("int"), F.col("movie_id").cast("int"), F.col("rating").cast("float"))
            .repartition(tasks * SORTS_PER_TASK, "user_id").sortWithinPartitions("user_id")
            .mapInArrow(pack, "users binary, starts binary, places binary, ratings binary")
            .coalesce(tasks).rdd.map(tuple))


def _unpack(chunk):
    return [np.frombuffer(c, t) for c, t in zip(chunk, (np.int32, np.int64, np.int32, np.float32))]


def _squares(factors: np.ndarray, which: np.ndarray, ratings: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each run of ``counts`` ratings, the sums of products in pairs of the rating and the factors ``which`` names."""
    width = factors.shape[1] + 1
    out = np.empty((len(counts), width, width), np.float32)
    starts = np.cumsum(counts) - counts
    by_length = np.argsort(counts, kind="stable")
    for own in np.split(by_length, np.flatnonzero(np.diff(counts[by_length])) + 1):  # runs of one length together
        at = starts[own][:, None] + np.arange(counts[own[0]])
        runs = np.empty((*at.shape, width), np.float32)
        runs[..., :-1] = factors[which[at]]
        runs[..., -1] = ratings[at]
        # numpy takes twice as long with the same array on both sides
        out[own] = runs.transpose(0, 2, 1) @ runs.copy()
    return out


def _solve(squares: np.ndarray, counts: np.ndarray, reg_param: float) -> np.ndarray:
    """The factors that fit best, from the squares of the other side's factors with the ratings as last column."""
    a = squares[:, :-1, :-1] + reg_param * counts[:, None, None] * np.eye(squares.shape[1] - 1)
    return np.linalg.solve(a, squares[:, :-1, -1:])[:, :, 0].astype(np.float32)


def _solved_users(chunks, factors: np.ndarray, reg_param: float):
    """Each chunk with its users' factors."""
    for users, starts, places, ratings in map(_unpack, chunks):
        counts = np.diff(starts, append=len(places))
        yield users, counts, places, ratings, _solve(_squares(factors, places, ratings, counts), counts, reg_param)


def _movie_sums(chunks, factors: np.ndarray, reg_param: float, per_part: int):
    """What the movies' equations need of these users, by parts of the catalogue."""
    width = factors.shape[1] + 1
    total = np.zeros((len(factors), width, width))
    for _, counts, places, ratings, solved in _solved_users(chunks, factors, reg_param):
        order = np.argsort(places, kind="stable")
        movies, n = np.unique(places, return_counts=True)
        user = np.repeat(np.arange(len(counts)), counts)
        total[movies] += _squares(solved, user[order], ratings[order], n)
    half = np.tril_indices(width)
    for k in range(0, len(total), per_part):
        yield k // per_part, total[k:k + per_part][:, *half].astype(np.float32)


def _user_rows(chunks, factors: np.ndarray, reg_param: float):
    for users, _, _, _, solved in _solved_users(chunks, factors, reg_param):
        yield from zip(users.tolist(), solved.tolist())
