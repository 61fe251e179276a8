"""Rating-store jobs: typed records, the keyed split, candidates and summaries.

Functions take a SparkSession and the folder holding ``ratings``,
``personal_ratings`` and ``movies``. The ``*_SQL`` constants state the results in
plain SQL over the tables registered under their own names (the tests run them
on DuckDB).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import ratings as rt
from quarry.operators import sketches
from quarry.sources.tables import read_table


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def ratings_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable typed ratings, each labelled train, validation or test by its keyed hash."""
    (ratings,) = _tables(spark, data_dir, "ratings")
    return rt.labelled(ratings)


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in each split and their total."""
    (ratings,) = _tables(spark, data_dir, "ratings")
    return rt.split_counts(rt.labelled(ratings))


def train_plus_personal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows plus every personal rating: the input the model is tuned on."""
    ratings, personal = _tables(spark, data_dir, "ratings", "personal_ratings")
    return rt.training_input(rt.labelled(ratings), personal)


def train_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mean training rating, the baseline's prediction."""
    (ratings,) = _tables(spark, data_dir, "ratings")
    return rt.mean_rating(rt.split_rows(rt.labelled(ratings), "train"))


def mean_baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE of predicting the training mean for every test row."""
    (ratings,) = _tables(spark, data_dir, "ratings")
    return rt.mean_baseline(rt.labelled(ratings))


def cold_start_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows whose user or movie never occurs in the training input."""
    ratings, personal = _tables(spark, data_dir, "ratings", "personal_ratings")
    return rt.cold_start_pairs(rt.labelled(ratings), personal)


def rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every movie with a usable or personal rating, once: the recommendation pool."""
    ratings, personal = _tables(spark, data_dir, "ratings", "personal_ratings")
    return rt.rated_movies(ratings, personal)


def unrated_candidates(spark: SparkSession, data_dir: str, user_id: int = 0) -> DataFrame:
    """Pool movies ``user_id`` has not rated, paired with the user."""
    ratings, personal = _tables(spark, data_dir, "ratings", "personal_ratings")
    return rt.unrated_candidates(ratings, personal, user_id)


def candidates_with_titles(spark: SparkSession, data_dir: str, user_id: int = 0) -> DataFrame:
    """``user_id``'s candidate movies with catalogue titles and genres."""
    ratings, personal, movies = _tables(spark, data_dir, "ratings", "personal_ratings", "movies")
    return rt.with_titles(rt.unrated_candidates(ratings, personal, user_id), movies, "inner")


def personal_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every user with personal ratings, the pool movies they have not rated."""
    ratings, personal = _tables(spark, data_dir, "ratings", "personal_ratings")
    return rt.personal_candidates(ratings, personal)


def ratings_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's current rating of each movie: the latest one wins."""
    (ratings,) = _tables(spark, data_dir, "ratings")
    return rt.latest_ratings(rt.usable(ratings))


def movies_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue as typed records with the genre string split into a list."""
    (movies,) = _tables(spark, data_dir, "movies")
    return rt.conform_movies(movies)


def ratings_duplicate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user, movie) pairs stored more than once, with their number of rows."""
    (ratings,) = _tables(spark, data_dir, "ratings")
    return rt.duplicate_pairs(ratings)


def ratings_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Any ``n`` rows of the rating store, unordered."""
    (ratings,) = _tables(spark, data_dir, "ratings")
    return ratings.limit(n)


def movie_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie: ratings, distinct raters, mean rating and title."""
    ratings, movies = _tables(spark, data_dir, "ratings", "movies")
    return rt.movie_rating_summary(ratings, movies)


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie, how many usable ratings fall on each star value and what share they make."""
    (ratings,) = _tables(spark, data_dir, "ratings")
    return rt.rating_distribution(ratings)


def movie_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie and month, the usable ratings and their mean: how a movie's reception moves."""
    (ratings,) = _tables(spark, data_dir, "ratings")
    return rt.movie_rating_trend(ratings)


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: ratings, distinct movies, mean rating and first and last rating time."""
    (ratings,) = _tables(spark, data_dir, "ratings")
    return rt.user_activity(ratings)


def genre_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre: rated movies carrying it, their ratings and the mean rating."""
    ratings, movies = _tables(spark, data_dir, "ratings", "movies")
    return rt.genre_rating_summary(ratings, movies)


def movie_raters_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie, the estimated number of distinct raters (HyperLogLog++)."""
    (ratings,) = _tables(spark, data_dir, "ratings")
    return sketches.distinct_estimate(rt.usable(ratings), ["movie_id"], "user_id", "est_users")


def movie_median_rating_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie, an approximate median rating from a mergeable quantile summary."""
    (ratings,) = _tables(spark, data_dir, "ratings")
    return sketches.quantiles(rt.usable(ratings), ["movie_id"], "rating", [0.5], ["median_rating"])


_USABLE = "rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5"

# Usable ratings with their split: the first 8 hex digits of md5('42:<user>:<movie>').
LABELLED_CTE = f"""
WITH labelled AS (
  SELECT CAST(user_id AS INTEGER) AS user_id, CAST(movie_id AS INTEGER) AS movie_id, rating,
         CASE WHEN substr(md5('42:' || user_id || ':' || movie_id), 1, 8) < 'cccccccd' THEN 'train'
              WHEN substr(md5('42:' || user_id || ':' || movie_id), 1, 8) < 'e6666666' THEN 'validation'
              ELSE 'test' END AS split
  FROM ratings WHERE {_USABLE}),
train_input AS (
  SELECT user_id, movie_id, rating FROM labelled WHERE split = 'train'
  UNION ALL
  SELECT CAST(user_id AS INTEGER), CAST(movie_id AS INTEGER), rating FROM personal_ratings),
pool AS (
  SELECT DISTINCT CAST(movie_id AS INTEGER) AS movie_id FROM ratings WHERE {_USABLE}
  UNION
  SELECT DISTINCT CAST(movie_id AS INTEGER) FROM personal_ratings)
"""

RATINGS_SPLIT_SQL = LABELLED_CTE + "SELECT user_id, movie_id, rating, split FROM labelled"

SPLIT_COUNTS_SQL = LABELLED_CTE + """
SELECT s.split, COUNT(l.split) AS n
FROM (VALUES ('train'), ('validation'), ('test')) s(split) LEFT JOIN labelled l ON l.split = s.split
GROUP BY s.split
UNION ALL SELECT 'total', COUNT(*) FROM labelled
"""

TRAIN_PLUS_PERSONAL_SQL = LABELLED_CTE + "SELECT user_id, movie_id, rating FROM train_input"

TRAIN_MEAN_SQL = LABELLED_CTE + """
SELECT AVG(CAST(rating AS DOUBLE)) AS mean_rating FROM labelled WHERE split = 'train'
"""

MEAN_BASELINE_RMSE_SQL = LABELLED_CTE + """
, m AS (SELECT AVG(CAST(rating AS DOUBLE)) AS train_mean FROM labelled WHERE split = 'train')
SELECT m.train_mean, SQRT(AVG(POWER(CAST(l.rating AS DOUBLE) - m.train_mean, 2))) AS baseline_rmse,
       COUNT(l.rating) AS n_test
FROM m LEFT JOIN labelled l ON l.split = 'test'
GROUP BY m.train_mean
"""

COLD_START_PAIRS_SQL = LABELLED_CTE + """
SELECT user_id, movie_id, rating,
       CASE WHEN u_new AND m_new THEN 'both' WHEN u_new THEN 'user' ELSE 'movie' END AS unseen
FROM (SELECT t.*, t.user_id NOT IN (SELECT user_id FROM train_input) AS u_new,
             t.movie_id NOT IN (SELECT movie_id FROM train_input) AS m_new
      FROM labelled t WHERE split = 'test')
WHERE u_new OR m_new
"""

RATED_MOVIES_SQL = LABELLED_CTE + "SELECT movie_id FROM pool"

UNRATED_CANDIDATES_SQL = LABELLED_CTE + """
SELECT movie_id, 0 AS user_id FROM pool
WHERE movie_id NOT IN (SELECT movie_id FROM ratings WHERE user_id = 0
                       UNION SELECT movie_id FROM personal_ratings WHERE user_id = 0)
"""

CANDIDATES_WITH_TITLES_SQL = LABELLED_CTE + r"""
SELECT p.movie_id, 0 AS user_id, m.title,
       CASE WHEN m.genre_concat IS NULL THEN NULL
            WHEN regexp_full_match(m.genre_concat, '\|+') THEN []::VARCHAR[]
            ELSE string_split(regexp_replace(m.genre_concat, '\|+$', ''), '|') END AS genres
FROM pool p JOIN movies m ON m.id = p.movie_id
WHERE p.movie_id NOT IN (SELECT movie_id FROM ratings WHERE user_id = 0
                         UNION SELECT movie_id FROM personal_ratings WHERE user_id = 0)
"""

PERSONAL_CANDIDATES_SQL = LABELLED_CTE + """
, users AS (SELECT DISTINCT CAST(user_id AS INTEGER) AS user_id FROM personal_ratings),
rated AS (SELECT CAST(user_id AS INTEGER) AS user_id, CAST(movie_id AS INTEGER) AS movie_id FROM ratings
          UNION SELECT CAST(user_id AS INTEGER), CAST(movie_id AS INTEGER) FROM personal_ratings)
SELECT u.user_id, p.movie_id FROM users u CROSS JOIN pool p
WHERE NOT EXISTS (SELECT 1 FROM rated r WHERE r.user_id = u.user_id AND r.movie_id = p.movie_id)
"""

def movies_liked_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules "who likes A also likes B", from every user's current ratings."""
    return rt.liked_together(read_table(spark, data_dir, "ratings"))


RATINGS_LATEST_SQL = f"""
SELECT user_id, movie_id, rating, rated_at FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id, movie_id
                               ORDER BY rated_at DESC NULLS LAST, rating DESC) AS rn
  FROM ratings WHERE {_USABLE})
WHERE rn = 1
"""

MOVIES_LIKED_TOGETHER_SQL = f"""
WITH liked AS (SELECT user_id, movie_id FROM ({RATINGS_LATEST_SQL}) WHERE rating >= 4),
fans AS (SELECT movie_id, COUNT(*) AS fans FROM liked GROUP BY movie_id),
n AS (SELECT COUNT(DISTINCT user_id) AS n FROM liked),
pairs AS (SELECT a.movie_id, b.movie_id AS other_movie_id, COUNT(*) AS n_both
          FROM liked a JOIN liked b ON a.user_id = b.user_id AND a.movie_id != b.movie_id GROUP BY 1, 2)
SELECT p.movie_id, other_movie_id, n_both, n_both / n AS support, n_both / f.fans AS confidence,
       n_both / f.fans / (g.fans / n) AS lift
FROM pairs p JOIN fans f ON f.movie_id = p.movie_id JOIN fans g ON g.movie_id = other_movie_id, n
WHERE n_both * 1000 >= n
"""

MOVIES_CONFORM_SQL = r"""
SELECT CAST(id AS INTEGER) AS id, title,
       CASE WHEN genre_concat IS NULL THEN NULL
            WHEN regexp_full_match(genre_concat, '\|+') THEN []::VARCHAR[]
            ELSE string_split(regexp_replace(genre_concat, '\|+$', ''), '|') END AS genres
FROM movies
"""

RATINGS_DUPLICATE_PAIRS_SQL = """
SELECT user_id, movie_id, COUNT(*) AS n_rows,
       COUNT(DISTINCT rating) FILTER (WHERE NOT isnan(rating)) AS n_distinct_ratings,
       MAX(rated_at) AS last_rated_at
FROM ratings GROUP BY user_id, movie_id HAVING COUNT(*) >= 2
"""

MOVIE_RATING_SUMMARY_SQL = f"""
SELECT r.movie_id, m.title, COUNT(*) AS n_ratings, COUNT(DISTINCT r.user_id) AS n_users,
       AVG(CAST(r.rating AS DOUBLE)) AS avg_rating
FROM ratings r LEFT JOIN movies m ON m.id = r.movie_id
WHERE {_USABLE}
GROUP BY r.movie_id, m.title
"""

RATING_DISTRIBUTION_SQL = f"""
SELECT movie_id, rating, COUNT(*) AS n_ratings,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY movie_id) AS share
FROM ratings WHERE {_USABLE} GROUP BY movie_id, rating
"""

MOVIE_RATING_TREND_SQL = f"""
SELECT movie_id, strftime(rated_at, '%Y-%m') AS month, COUNT(*) AS n_ratings,
       AVG(CAST(rating AS DOUBLE)) AS avg_rating
FROM ratings WHERE {_USABLE} AND rated_at IS NOT NULL GROUP BY movie_id, month
"""

USER_ACTIVITY_SQL = f"""
SELECT user_id, COUNT(*) AS n_ratings, COUNT(DISTINCT movie_id) AS n_movies,
       AVG(CAST(rating AS DOUBLE)) AS avg_rating, MIN(rated_at) AS first_rated_at,
       MAX(rated_at) AS last_rated_at
FROM ratings WHERE {_USABLE} GROUP BY user_id
"""

GENRE_RATING_SUMMARY_SQL = f"""
WITH g AS (SELECT DISTINCT id, unnest(string_split(genre_concat, '|')) AS genre FROM movies),
r AS (SELECT movie_id, COUNT(*) AS n, SUM(CAST(rating AS DOUBLE)) AS s
      FROM ratings WHERE {_USABLE} GROUP BY movie_id)
SELECT g.genre, COUNT(*) AS n_movies, CAST(SUM(r.n) AS BIGINT) AS n_ratings, SUM(r.s) / SUM(r.n) AS avg_rating
FROM r JOIN g ON g.id = r.movie_id WHERE g.genre <> ''
GROUP BY g.genre
"""


def rating_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered rating lines that fail validation, with the reason."""
    from quarry.operators import feed
    (lines,) = _tables(spark, data_dir, "rating_lines")
    return feed.rejected_lines(lines)


def rating_lines_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid delivered lines, each (file_name, line_no) once, as typed rating rows."""
    from quarry.operators import feed
    (lines,) = _tables(spark, data_dir, "rating_lines")
    return feed.valid_ratings(lines)


# Delivered lines parsed: BOM and trailing CR dropped, split on '::', fields trimmed.
FEED_CTE = r"""
WITH once AS (SELECT DISTINCT ON (file_name, line_no) * FROM rating_lines),
parsed AS (
  SELECT file_name, line_no, value,
         list_transform(string_split(regexp_replace(regexp_replace(value, '^\x{FEFF}', ''), '\r$', ''), '::'),
                        lambda x: trim(x, ' ')) AS f
  FROM once WHERE NOT regexp_full_match(value, '[ \t\n\r\f\x{0B}]*')),
checked AS (
  SELECT *, CASE
    WHEN len(f) <> 4 THEN 'fields'
    WHEN NOT (regexp_full_match(f[1], '[0-9]+') AND regexp_full_match(f[2], '[0-9]+')
              AND regexp_full_match(f[4], '[0-9]+') AND regexp_full_match(f[3], '[0-9]+(\.[0-9]+)?'))
      THEN 'format'
    WHEN TRY_CAST(f[3] AS DOUBLE) NOT BETWEEN 0.5 AND 5
         OR COALESCE(TRY_CAST(f[1] AS DECIMAL(38,0)), 2147483648) >= 2147483648
         OR COALESCE(TRY_CAST(f[2] AS DECIMAL(38,0)), 2147483648) >= 2147483648 THEN 'range'
    END AS reason
  FROM parsed)
""".replace(r"\r$", "' || chr(13) || '$")

RATING_LINE_REJECTS_SQL = FEED_CTE + """
SELECT file_name, line_no, value, reason FROM checked WHERE reason IS NOT NULL
"""

_VALID_LINES = """
SELECT file_name, line_no, CAST(f[1] AS BIGINT) AS user_id, CAST(f[2] AS BIGINT) AS movie_id,
       CAST(CAST(f[3] AS DOUBLE) AS FLOAT) AS rating, to_timestamp(CAST(f[4] AS BIGINT)) AS rated_at
FROM checked WHERE reason IS NULL
"""

RATING_LINES_VALID_SQL = FEED_CTE + _VALID_LINES


def ratings_conform(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Typed usable ratings; rows with a missing, NaN or out-of-range rating are
    written to ``quarantine_path`` (a fresh folder below the checkpoint root by default)."""
    from quarry.session import run_folder
    (ratings,) = _tables(spark, data_dir, "ratings")
    quarantine_path = quarantine_path or run_folder(spark, "ratings_quarantine")
    rt.unusable(ratings).write.mode("errorifexists").parquet(quarantine_path)
    return rt.conformed_usable(ratings)


RATING_DOCUMENT_SCHEMA = "user_id bigint, movie_id bigint, rating float"


def load_rating_documents(spark: SparkSession, collections: dict[str, str], fmt: str = "json",
                          schema: str = RATING_DOCUMENT_SCHEMA, **options: str) -> DataFrame:
    """Rating documents of several ``collections`` (name to path) from any data source, as typed records.

    They are read under the declared ``schema``, so no pass infers one and fields it lacks are skipped. An id
    that does not fit 32 bits fails the job with a clear error. Every document is kept, whatever its rating.
    """
    from quarry.sources.files import read_store
    parts = [rt.conform(read_store(spark, path, fmt, schema, **options), name)
             .select(F.lit(name).alias("collection"), "user_id", "movie_id", "rating")
             for name, path in collections.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def load_movie_documents(spark: SparkSession, path: str) -> DataFrame:
    """Movie documents from JSON lines under the declared schema ``id int, title string,
    genre_concat string``: a title stored as a JSON number comes back as its digits."""
    from quarry.sources.files import read_json_lines
    return read_json_lines(spark, path, MOVIE_DOCUMENT_SCHEMA)


MOVIE_DOCUMENT_SCHEMA = "id int, title string, genre_concat string"


def rating_lines_ingest(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Load the delivered rating lines into ``store`` (new files only) and return the loaded rows."""
    from quarry.plans import feeds
    from quarry.session import run_folder
    (lines,) = _tables(spark, data_dir, "rating_lines")
    return feeds.ingest(lines, store or run_folder(spark, "rating_store"))


def ratings_upsert(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Merge the delivered lines into the rating store, one current row per (user, movie).

    Without ``store`` a fresh store is started from the usable ``ratings`` rows.
    """
    from quarry.plans import feeds
    from quarry.session import run_folder
    ratings, lines = _tables(spark, data_dir, "ratings", "rating_lines")
    if store is None:
        store = run_folder(spark, "rating_store")
        feeds.seed_store(store, ratings)
    feeds.upsert(spark, store, lines)
    return feeds.current_ratings(spark, store)


RATINGS_CONFORM_SQL = f"""
SELECT CAST(user_id AS INTEGER) AS user_id, CAST(movie_id AS INTEGER) AS movie_id, rating
FROM ratings WHERE {_USABLE}
"""

RATINGS_UPSERT_SQL = FEED_CTE + ", valid AS (" + _VALID_LINES + ")" + f"""
SELECT user_id, movie_id, rating, rated_at FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id, movie_id
                               ORDER BY rated_at DESC NULLS LAST, rating DESC) AS rn
  FROM (SELECT user_id, movie_id, rating, rated_at FROM ratings WHERE {_USABLE}
        UNION ALL SELECT user_id, movie_id, rating, rated_at FROM valid))
WHERE rn = 1
"""


def ratings_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable rating with the number and mean of the earlier ratings of its movie and of its user."""
    return rt.with_history(*_tables(spark, data_dir, "ratings"))


def top_movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-rated movies of every genre, few ratings weighing less."""
    return rt.top_movies_per_genre(*_tables(spark, data_dir, "ratings", "movies"))


def rating_store_changes(spark: SparkSession, data_dir: str, copy: str | None = None) -> DataFrame:
    """Merge the delivered lines into the rating store and return what that changed.

    The changes are written to a table of their own. A stored copy of the old version is brought up to date from them
    alone, as a new version in the folder ``copy``.
    """
    from quarry.plans import feeds
    from quarry.session import run_folder
    from quarry.sources import stores
    ratings, lines = _tables(spark, data_dir, "ratings", "rating_lines")
    store, copy = run_folder(spark, "rating_store"), copy or run_folder(spark, "rating_copy")
    feeds.seed_store(store, ratings)
    old = feeds.current_ratings(spark, store)
    stores.write_version(old, copy)
    feeds.upsert(spark, store, lines)
    stores.write_version(rt.changes(old, feeds.current_ratings(spark, store)), f"{store}/changes")
    changed = stores.read_current(spark, f"{store}/changes")
    stores.write_version(rt.apply_changes(stores.read_current(spark, copy), changed), copy)
    return changed


RATINGS_WITH_HISTORY_SQL = f"""
SELECT user_id, movie_id, rating, rated_at, COUNT(*) OVER m AS movie_n, AVG(CAST(rating AS DOUBLE)) OVER m AS movie_avg,
       COUNT(*) OVER u AS user_n, AVG(CAST(rating AS DOUBLE)) OVER u AS user_avg
FROM ratings WHERE {_USABLE} AND rated_at IS NOT NULL
WINDOW m AS (PARTITION BY movie_id ORDER BY epoch_us(rated_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       u AS (PARTITION BY user_id ORDER BY epoch_us(rated_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

TOP_MOVIES_PER_GENRE_SQL = f"""
WITH latest AS ({RATINGS_LATEST_SQL}),
scored AS (
  SELECT movie_id, COUNT(*) AS n_ratings,
         round((SUM(CAST(rating AS DOUBLE)) + 10 * (SELECT AVG(CAST(rating AS DOUBLE)) FROM latest)) / (COUNT(*) + 10), 6) AS score
  FROM latest GROUP BY movie_id),
genres AS (SELECT DISTINCT id AS movie_id, title, unnest(string_split(genre_concat, '|')) AS genre FROM movies)
SELECT genre, rank, movie_id, title, n_ratings, score FROM (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY genre ORDER BY score DESC, movie_id) AS INTEGER) AS rank
  FROM genres JOIN scored USING (movie_id) WHERE genre != '')
WHERE rank <= 10
"""

RATING_STORE_CHANGES_SQL = f"""
SELECT user_id, movie_id, CASE WHEN o.user_id IS NULL THEN 'insert' WHEN n.user_id IS NULL THEN 'delete' ELSE 'update' END AS change,
       o.rating AS old_rating, o.rated_at AS old_rated_at, n.rating, n.rated_at
FROM ({RATINGS_LATEST_SQL}) o FULL JOIN ({RATINGS_UPSERT_SQL}) n USING (user_id, movie_id)
WHERE o.user_id IS NULL OR n.user_id IS NULL OR o.rating IS DISTINCT FROM n.rating OR o.rated_at IS DISTINCT FROM n.rated_at
"""
