"""Every table-level query agrees row for row with its SQL statement over the same tables.

The statements sit beside the queries in the library; DuckDB runs them here as an
independent second engine, on the small tables and on the odd copy with nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from quarry.plans import ratings, words, zips
from tests.conftest import assert_same_as_sql

CASES = {
    "populous_zips": (zips.populous_zips, zips.POPULOUS_ZIPS_SQL),
    "state_population": (zips.state_population, zips.STATE_POPULATION_SQL),
    "state_city_population": (zips.state_city_population, zips.CA_CITY_POPULATION_SQL),
    "state_centroids": (zips.state_centroids, zips.STATE_CENTROIDS_SQL),
    "city_population_sql": (zips.city_population_sql, zips.CITY_POPULATION_SQL),
    "top_cities_per_state": (zips.top_cities_per_state, zips.TOP_CITIES_PER_STATE_SQL),
    "city_namesakes": (zips.city_namesakes, zips.CITY_NAMESAKES_SQL),
    "population_within_reach": (zips.population_within_reach, zips.POPULATION_WITHIN_REACH_SQL),
    "urban_areas": (zips.urban_areas, zips.URBAN_AREAS_SQL),
    "zip_predicate_filter": (zips.zip_predicate_filter, zips.ZIP_PREDICATE_FILTER_SQL),
    "tokenize_lines": (words.tokenize_lines, words.TOKENIZE_LINES_SQL),
    "clean_tokens": (words.clean_tokens, words.CLEAN_TOKENS_SQL),
    "word_count": (words.word_count, words.WORD_COUNT_SQL),
    "top_words": (words.top_words, words.TOP_WORDS_SQL),
    "word_pairs": (words.word_pairs, words.WORD_PAIRS_SQL),
    "source_keywords": (words.source_keywords, words.SOURCE_KEYWORDS_SQL),
    "word_count_by_source": (words.word_count_by_source, words.WORD_COUNT_BY_SOURCE_SQL),
    "ratings_split": (ratings.ratings_split, ratings.RATINGS_SPLIT_SQL),
    "split_counts": (ratings.split_counts, ratings.SPLIT_COUNTS_SQL),
    "train_plus_personal": (ratings.train_plus_personal, ratings.TRAIN_PLUS_PERSONAL_SQL),
    "train_mean": (ratings.train_mean, ratings.TRAIN_MEAN_SQL),
    "mean_baseline_rmse": (ratings.mean_baseline_rmse, ratings.MEAN_BASELINE_RMSE_SQL),
    "cold_start_pairs": (ratings.cold_start_pairs, ratings.COLD_START_PAIRS_SQL),
    "rated_movies": (ratings.rated_movies, ratings.RATED_MOVIES_SQL),
    "unrated_candidates": (ratings.unrated_candidates, ratings.UNRATED_CANDIDATES_SQL),
    "candidates_with_titles": (ratings.candidates_with_titles, ratings.CANDIDATES_WITH_TITLES_SQL),
    "personal_candidates": (ratings.personal_candidates, ratings.PERSONAL_CANDIDATES_SQL),
    "ratings_conform": (ratings.ratings_conform, ratings.RATINGS_CONFORM_SQL),
    "movies_liked_together": (ratings.movies_liked_together, ratings.MOVIES_LIKED_TOGETHER_SQL),
    "ratings_latest": (ratings.ratings_latest, ratings.RATINGS_LATEST_SQL),
    "movies_conform": (ratings.movies_conform, ratings.MOVIES_CONFORM_SQL),
    "ratings_duplicate_pairs": (ratings.ratings_duplicate_pairs, ratings.RATINGS_DUPLICATE_PAIRS_SQL),
    "movie_rating_summary": (ratings.movie_rating_summary, ratings.MOVIE_RATING_SUMMARY_SQL),
    "rating_distribution": (ratings.rating_distribution, ratings.RATING_DISTRIBUTION_SQL),
    "movie_rating_trend": (ratings.movie_rating_trend, ratings.MOVIE_RATING_TREND_SQL),
    "user_activity": (ratings.user_activity, ratings.USER_ACTIVITY_SQL),
    "genre_rating_summary": (ratings.genre_rating_summary, ratings.GENRE_RATING_SUMMARY_SQL),
    "rating_line_rejects": (ratings.rating_line_rejects, ratings.RATING_LINE_REJECTS_SQL),
    "rating_lines_valid": (ratings.rating_lines_valid, ratings.RATING_LINES_VALID_SQL),
    "rating_lines_ingest": (ratings.rating_lines_ingest, ratings.RATING_LINES_VALID_SQL),
    "population_subtotals": (zips.population_subtotals, zips.POPULATION_SUBTOTALS_SQL),
    "text_search": (words.text_search, words.TEXT_SEARCH_SQL),
    "ratings_with_history": (ratings.ratings_with_history, ratings.RATINGS_WITH_HISTORY_SQL),
    "top_movies_per_genre": (ratings.top_movies_per_genre, ratings.TOP_MOVIES_PER_GENRE_SQL),
    "rating_store_changes": (ratings.rating_store_changes, ratings.RATING_STORE_CHANGES_SQL),
    "ratings_upsert": (ratings.ratings_upsert, ratings.RATINGS_UPSERT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, data_dir, name):
    query, sql = CASES[name]
    assert_same_as_sql(query(spark, data_dir), data_dir, sql)


def test_global_population_order(spark, data_dir):
    assert_same_as_sql(zips.zips_sorted_by_population(spark, data_dir), data_dir,
                       zips.ZIPS_BY_POPULATION_SQL, ordered=True)


def test_preview_takes_ten_store_rows(spark, data_dir):
    preview = ratings.ratings_preview(spark, data_dir).collect()
    store = spark.read.parquet(f"{data_dir}/ratings.parquet")
    assert len(preview) == min(10, store.count())
    assert preview and store.subtract(spark.createDataFrame(preview, store.schema)).count() >= 0
    assert spark.createDataFrame(preview, store.schema).exceptAll(store).count() == 0
