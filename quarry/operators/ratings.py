"""Rating-store hygiene and the keyed train/validation/test split.

Input tables:

* ratings: user_id bigint, movie_id bigint, rating float, rated_at timestamp
* personal_ratings: user_id bigint, movie_id bigint, rating float (hand-entered)
* movies: id bigint, title string, genre_concat string

Every function is a declarative plan over built-in expressions. Aggregations
keyed by movie pre-aggregate per task, so the onboarding movie that holds a
large share of all ratings does not end up as one oversized shuffle partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.genres import genre_set, split_genres
from quarry.functions.ratings import (DEFAULT_SEED, DEFAULT_WEIGHTS, SPLIT_NAMES, int_id, split_label,
                                      usable_rating)

# A side of a pairing is broadcast only when a count shows it has at most this many rows.
BROADCAST_ROWS = 1_000_000


def usable(ratings: DataFrame) -> DataFrame:
    """Rows with a present, non-NaN rating from 0.5 to 5 stars (repeats kept)."""
    return ratings.where(usable_rating("rating"))


def unusable(ratings: DataFrame) -> DataFrame:
    """Rows with a missing, NaN or out-of-range rating: the quarantine of the store."""
    return ratings.where(~usable_rating("rating"))


def conform(ratings: DataFrame, table: str = "ratings") -> DataFrame:
    """The typed rating record: ``user_id int, movie_id int, rating float``.

    Fails the job with a clear message when an id is null or does not fit the
    32-bit integers that ALS keys on.
    """
    return ratings.select(int_id("user_id", table), int_id("movie_id", table),
                          F.col("rating").cast("float").alias("rating"))


def conformed_usable(ratings: DataFrame) -> DataFrame:
    """Usable rows as typed records."""
    return conform(usable(ratings))


def labelled(ratings: DataFrame, seed: int = DEFAULT_SEED,
             weights: Sequence[float] = DEFAULT_WEIGHTS) -> DataFrame:
    """Usable typed rows with their ``split`` (train, validation or test).

    The split is a function of the seeded hash of (user_id, movie_id) only, so it
    is the same on every run, whatever the partitioning or arrival order, and all
    copies of a pair share a split.
    """
    return conformed_usable(ratings).withColumn("split", split_label(seed, weights))


def split_counts(labelled_rows: DataFrame, names: Sequence[str] = SPLIT_NAMES) -> DataFrame:
    """Rows per split plus a ``total`` row, from one aggregate (0 for an empty split)."""
    aggs = [F.count(F.when(F.col("split") == n, 1)).alias(n) for n in names]
    aggs.append(F.count(F.lit(1)).alias("total"))
    wide = labelled_rows.agg(*aggs)
    labels = list(names) + ["total"]
    stack = "stack({}, {}) as (split, n)".format(
        len(labels), ", ".join(f"'{n}', `{n}`" for n in labels))
    return wide.selectExpr(stack)


def split_rows(labelled_rows: DataFrame, name: str) -> DataFrame:
    """Typed rows of one split, without the label."""
    return labelled_rows.where(F.col("split") == name).select("user_id", "movie_id", "rating")


def training_input(labelled_rows: DataFrame, personal: DataFrame) -> DataFrame:
    """Train rows plus every personal rating, duplicates kept: what the model is tuned on."""
    return split_rows(labelled_rows, "train").unionByName(conform(personal, "personal_ratings"))


def mean_rating(rows: DataFrame, name: str = "mean_rating") -> DataFrame:
    """One row: the arithmetic mean rating, in double precision."""
    return rows.agg(F.avg(F.col("rating").cast("double")).alias(name))


def mean_baseline(labelled_rows: DataFrame) -> DataFrame:
    """One row: train mean, test RMSE of predicting it, and the number of test rows.

    Computed in a single pass: with m the train mean and, over test rows, n rows,
    s = sum of ratings and q = sum of squared ratings, the squared error of
    predicting m is (q - 2 m s + n m^2) / n.
    """
    r = F.col("rating").cast("double")
    is_train, is_test = F.col("split") == "train", F.col("split") == "test"
    sums = labelled_rows.agg(
        F.avg(F.when(is_train, r)).alias("train_mean"),
        F.sum(F.when(is_test, r)).alias("_s"),
        F.sum(F.when(is_test, r * r)).alias("_q"),
        F.count(F.when(is_test, 1)).alias("n_test"))
    m, n = F.col("train_mean"), F.col("n_test")
    mse = F.greatest((F.col("_q") - 2 * m * F.col("_s") + n * m * m) / n, F.lit(0.0))
    return sums.select("train_mean",
                       F.when((n > 0) & m.isNotNull(), F.sqrt(mse)).alias("baseline_rmse"), "n_test")


def cold_start_pairs(labelled_rows: DataFrame, personal: DataFrame) -> DataFrame:
    """Test rows whose user or movie never occurs in the training input, with which one."""
    train = training_input(labelled_rows, personal)
    users = train.select("user_id").distinct().withColumn("_u", F.lit(True))
    movies = train.select("movie_id").distinct().withColumn("_m", F.lit(True))
    test = split_rows(labelled_rows, "test")
    flagged = test.join(users, "user_id", "left").join(movies, "movie_id", "left")
    u_new, m_new = F.col("_u").isNull(), F.col("_m").isNull()
    return (flagged.where(u_new | m_new)
            .select("user_id", "movie_id", "rating",
                    F.when(u_new & m_new, "both").when(u_new, "user").otherwise("movie")
                    .alias("unseen")))


def rated_movies(ratings: DataFrame, personal: DataFrame) -> DataFrame:
    """Each movie with a usable rating or a personal rating, once: the candidate pool."""
    ids = (usable(ratings).select(int_id("movie_id"))
           .unionByName(personal.select(int_id("movie_id", "personal_ratings"))))
    return ids.distinct()


def rated_by(ratings: DataFrame, personal: DataFrame, users: DataFrame) -> DataFrame:
    """Every (user_id, movie_id) the given users rated in either table, whatever the value."""
    pairs = (ratings.select("user_id", "movie_id")
             .unionByName(personal.select("user_id", "movie_id")))
    return (pairs.join(users.select(F.col("user_id").cast("bigint").alias("user_id")), "user_id",
                       "left_semi")
            .select(int_id("user_id"), int_id("movie_id")))


def unrated_candidates(ratings: DataFrame, personal: DataFrame, user_id: int = 0) -> DataFrame:
    """Pool movies the user has not rated in either table, paired with the user."""
    rated = (ratings.where(F.col("user_id") == F.lit(user_id)).select("movie_id")
             .unionByName(personal.where(F.col("user_id") == F.lit(user_id)).select("movie_id"))
             .select(int_id("movie_id")))
    return (rated_movies(ratings, personal).join(rated, "movie_id", "left_anti")
            .select("movie_id", F.lit(user_id).cast("int").alias("user_id")))


def personal_users(personal: DataFrame) -> DataFrame:
    """Distinct users who entered personal ratings."""
    return personal.select(int_id("user_id", "personal_ratings")).distinct()


def personal_candidates(ratings: DataFrame, personal: DataFrame) -> DataFrame:
    """Every (personal user, pool movie) pair the user has not rated.

    The output is all such pairs by definition, so its size is users x pool.
    The side proven small by a count (at most ``BROADCAST_ROWS`` rows; usually
    the hand-entered accounts) is broadcast to the other; when neither is,
    Spark pairs them without a broadcast.
    """
    users = personal_users(personal)
    pool = rated_movies(ratings, personal)
    n_users = users.count()
    if n_users <= BROADCAST_ROWS:
        pairs = pool.crossJoin(F.broadcast(users))
    elif pool.count() <= BROADCAST_ROWS:
        pairs = users.crossJoin(F.broadcast(pool))
    else:
        pairs = pool.crossJoin(users)
    return (pairs.join(rated_by(ratings, personal, users), ["user_id", "movie_id"], "left_anti")
            .select("user_id", "movie_id"))


def latest_ratings(rows: DataFrame) -> DataFrame:
    """One row per (user_id, movie_id): the latest ``rated_at`` wins, null being oldest;
    ties on time go to the larger rating.

    A ``max`` over a struct, so Spark aggregates partially per task and shuffles
    one row per pair and task; arrival order plays no part.
    """
    t = F.col("rated_at")
    best = F.max(F.struct(t.isNotNull().alias("has_t"), t.alias("t"), F.col("rating").alias("r")))
    return (rows.groupBy("user_id", "movie_id").agg(best.alias("_b"))
            .select("user_id", "movie_id", F.col("_b.r").alias("rating"),
                    F.col("_b.t").alias("rated_at")))


def changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """What turns one version of a rating store into another: a row per pair that differs.

    ``change`` is insert, delete or update; the old and new values are null where that version lacks the pair. Both
    versions hold a pair once. Two nulls are equal.
    """
    before = old.select("user_id", "movie_id", F.col("rating").alias("old_rating"), F.col("rated_at").alias("old_rated_at"),
                        F.lit(True).alias("in_old"))
    after = new.select("user_id", "movie_id", "rating", "rated_at", F.lit(True).alias("in_new"))
    same = F.col("rating").eqNullSafe(F.col("old_rating")) & F.col("rated_at").eqNullSafe(F.col("old_rated_at"))
    change = F.when(F.col("in_old").isNull(), "insert").when(F.col("in_new").isNull(), "delete").when(~same, "update")
    return (before.join(after, ["user_id", "movie_id"], "full").withColumn("change", change).where(F.col("change").isNotNull())
            .select("user_id", "movie_id", "change", "old_rating", "old_rated_at", "rating", "rated_at"))


def apply_changes(old: DataFrame, changed: DataFrame) -> DataFrame:
    """The new version of a store from its old one and :func:`changes`."""
    kept = old.join(changed, ["user_id", "movie_id"], "left_anti").select("user_id", "movie_id", "rating", "rated_at")
    return kept.unionByName(changed.where(F.col("change") != "delete").select("user_id", "movie_id", "rating", "rated_at"))


def _earlier(rows: DataFrame, key: str, name: str) -> DataFrame:
    """``rows`` with the number and mean of the ratings of the same ``key`` made strictly before each.

    Ratings are summed by hour first. The hours before a rating's own come from those sums, so only the ratings of one
    key and hour are ever sorted together, however many a key has.
    """
    hour = F.floor(F.col("micros") / 3_600_000_000)
    rating = F.col("rating").cast("double")
    hours = rows.groupBy(key, hour.alias("hour")).agg(F.count(F.lit(1)).alias("n"), F.sum(rating).alias("s"))
    past = Window.partitionBy(key).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select(key, "hour", F.coalesce(F.sum("n").over(past), F.lit(0)).alias("n"), F.coalesce(F.sum("s").over(past), F.lit(0.0)).alias("s"))
    within = Window.partitionBy(key, "hour").orderBy("micros").rangeBetween(Window.unboundedPreceding, -1)
    count = F.col("n") + F.count(F.lit(1)).over(within)
    total = F.col("s") + F.coalesce(F.sum(rating).over(within), F.lit(0.0))
    return (rows.withColumn("hour", hour).join(hours, [key, "hour"])
            .withColumns({f"{name}_n": count, f"{name}_avg": F.try_divide(total, count)}).drop("hour", "n", "s"))


def with_history(ratings: DataFrame) -> DataFrame:
    """Usable timed ratings with what was known just before each: earlier ratings of its movie and of its user.

    ``movie_n, movie_avg`` and ``user_n, user_avg`` count strictly earlier ratings, repeats included; without any the mean
    is null. Nothing later leaks in, whatever the order of arrival.
    """
    rows = usable(ratings).where(F.col("rated_at").isNotNull()).select(
        "user_id", "movie_id", "rating", "rated_at", F.unix_micros("rated_at").alias("micros"))
    return _earlier(_earlier(rows, "movie_id", "movie"), "user_id", "user").drop("micros").select(
        "user_id", "movie_id", "rating", "rated_at", "movie_n", "movie_avg", "user_n", "user_avg")


def top_movies_per_genre(ratings: DataFrame, movies: DataFrame, k: int = 10, prior: int = 10) -> DataFrame:
    """The ``k`` best-rated movies of every genre: ``genre, rank, movie_id, title, n_ratings, score``.

    Each user's current rating counts. A score is the mean with ``prior`` more ratings of the overall mean, so few
    ratings weigh less. Ratings become one row per movie before the catalogue is joined.
    """
    per_movie = latest_ratings(usable(ratings)).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.sum(F.col("rating").cast("double")).alias("total"))
    overall = per_movie.agg((F.sum("total") / F.sum("n_ratings")).alias("mean"))
    score = F.round((F.col("total") + prior * F.col("mean")) / (F.col("n_ratings") + prior), 6)
    scored = per_movie.crossJoin(F.broadcast(overall)).select("movie_id", "n_ratings", score.alias("score"))
    listed = movies.select(F.col("id").alias("movie_id"), "title", F.explode(genre_set("genre_concat")).alias("genre"))
    order = Window.partitionBy("genre").orderBy(F.desc("score"), "movie_id")
    return (listed.join(scored, "movie_id").withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
            .select("genre", "rank", "movie_id", "title", "n_ratings", "score"))


def duplicate_pairs(ratings: DataFrame) -> DataFrame:
    """(user_id, movie_id) pairs with two or more rows, valid or not."""
    r = F.col("rating")
    return (ratings.groupBy("user_id", "movie_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct(F.when(~F.isnan(r), r)).alias("n_distinct_ratings"),
                 F.max("rated_at").alias("last_rated_at"))
            .where(F.col("n_rows") >= 2))


def conform_movies(movies: DataFrame) -> DataFrame:
    """The catalogue as ``id int, title string, genres array<string>`` (title untouched)."""
    return movies.select(int_id("id", "movies"), F.col("title").cast("string").alias("title"),
                         split_genres("genre_concat").alias("genres"))


def with_titles(df: DataFrame, movies: DataFrame, how: str = "inner") -> DataFrame:
    """Attach ``title`` and ``genres`` of the catalogue row with ``id = movie_id``."""
    cat = conform_movies(movies).withColumnRenamed("id", "movie_id")
    return df.join(cat, "movie_id", how)


def movie_rating_summary(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per rated movie: usable ratings, distinct raters, mean rating and catalogue title."""
    per_movie = (usable(ratings).groupBy("movie_id")
                 .agg(F.count(F.lit(1)).alias("n_ratings"),
                      F.count_distinct("user_id").alias("n_users"),
                      F.avg(F.col("rating").cast("double")).alias("avg_rating")))
    titles = movies.select(F.col("id").alias("movie_id"), "title")
    return (per_movie.join(titles, "movie_id", "left")
            .select("movie_id", "title", "n_ratings", "n_users", "avg_rating"))


def rating_distribution(ratings: DataFrame) -> DataFrame:
    """Per movie and rating value: usable ratings of that value and their share of the movie's.

    Ratings are counted as the store holds them, repeats included, like
    :func:`movie_rating_summary`. The first aggregation combines map-side, so
    even the hottest movie leaves each task as at most one row per value; the
    per-movie total is a window over those few rows, not over the ratings.
    """
    counts = usable(ratings).groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("n_ratings"))
    total = F.sum("n_ratings").over(Window.partitionBy("movie_id"))
    return counts.select("movie_id", "rating", "n_ratings",
                         (F.col("n_ratings") / total).alias("share"))


def movie_rating_trend(ratings: DataFrame) -> DataFrame:
    """Per movie and calendar month (``yyyy-MM`` in the session time zone): usable ratings and their mean.

    Ratings without a time belong to no month and are left out. One hash
    aggregation with map-side combining: a movie holding a third of all
    ratings adds one partial row per month per task to the shuffle.
    """
    return (usable(ratings).where(F.col("rated_at").isNotNull())
            .groupBy("movie_id", F.date_format("rated_at", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_ratings"),
                 F.avg(F.col("rating").cast("double")).alias("avg_rating")))


def user_activity(ratings: DataFrame) -> DataFrame:
    """Per user: usable ratings, distinct movies, mean rating, first and last rating time."""
    return (usable(ratings).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("n_ratings"),
                 F.count_distinct("movie_id").alias("n_movies"),
                 F.avg(F.col("rating").cast("double")).alias("avg_rating"),
                 F.min("rated_at").alias("first_rated_at"),
                 F.max("rated_at").alias("last_rated_at")))


def genre_rating_summary(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per genre: rated movies carrying it, their usable ratings and the mean rating.

    Ratings are reduced to one row per movie before the catalogue join, so the
    genre explode and the join see movie-level rows only.
    """
    per_movie = (usable(ratings).groupBy("movie_id")
                 .agg(F.count(F.lit(1)).alias("n"),
                      F.sum(F.col("rating").cast("double")).alias("s")))
    genres = movies.select(F.col("id").alias("movie_id"),
                           F.explode(genre_set("genre_concat")).alias("genre"))
    return (per_movie.join(genres, "movie_id")
            .groupBy("genre")
            .agg(F.count(F.lit(1)).alias("n_movies"),
                 F.sum("n").alias("n_ratings"),
                 (F.sum("s") / F.sum("n")).alias("avg_rating")))


def liked_together(ratings: DataFrame, like: float = 4.0, support: float = 0.001) -> DataFrame:
    """Movies that the same users like: ``movie_id, other_movie_id, n_both, support, confidence, lift``.

    A user likes a movie whose current rating is at least ``like``. Pairs need a share ``support`` of all users
    who like anything, so a movie that fewer like can be in none and goes before any pair is made. A user's
    pairs are made from the list of the movies left and counted map-side.
    """
    liked = latest_ratings(usable(ratings)).where(F.col("rating") >= like).select("user_id", "movie_id")
    total = liked.agg(F.count_distinct("user_id").alias("n"))
    fans = (liked.groupBy("movie_id").agg(F.count(F.lit(1)).alias("fans")).crossJoin(F.broadcast(total))
            .where(F.col("fans") / F.col("n") >= support))
    lists = (liked.join(fans.select("movie_id"), "movie_id", "left_semi")
             .groupBy("user_id").agg(F.sort_array(F.collect_list("movie_id")).alias("movies")))
    first = lists.select("movies", F.posexplode("movies").alias("i", "a"))
    pairs = (first.select("a", F.explode(F.slice("movies", F.col("i") + 2, F.size("movies"))).alias("b"))
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_both")))
    both = pairs.select("n_both", F.explode(F.array(
        F.struct(F.col("a").alias("movie_id"), F.col("b").alias("other_movie_id")),
        F.struct(F.col("b").alias("movie_id"), F.col("a").alias("other_movie_id")))).alias("p"))
    other = fans.select(F.col("movie_id").alias("other_movie_id"), F.col("fans").alias("other_fans"))
    return (both.select("p.*", "n_both").join(fans, "movie_id").join(other, "other_movie_id")
            .where(F.col("n_both") / F.col("n") >= support)
            .select("movie_id", "other_movie_id", "n_both", (F.col("n_both") / F.col("n")).alias("support"),
                    (F.col("n_both") / F.col("fans")).alias("confidence"),
                    (F.col("n_both") / F.col("fans") / (F.col("other_fans") / F.col("n"))).alias("lift")))
