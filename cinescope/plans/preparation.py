"""Jobs that clean, profile and summarise the raw rating and catalogue tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinescope.operators import approx, cleaning, popularity, together
from cinescope.plans.sqltext import (CLEAN_CATALOGUE_CTE, CLEAN_RATINGS_CTE, ENRICHED_CTE, POPULARITY_CTE,
                                     VALID_RATINGS_CTE, int32_of, int64_of, rating_of)
from cinescope.session import materialize, run_dir
from cinescope.sources.tables import MOVIE_ROWS, RATING_ROWS, read_table


def _raw(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, RATING_ROWS), read_table(spark, tables_dir, MOVIE_ROWS)


def clean_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean ratings of a tables folder, computed lazily (no table written)."""
    ratings, movies = _raw(spark, tables_dir)
    return cleaning.prepare_training_table(ratings, movies)


def rating_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``user_id, item_id, rating`` of the clean ratings, row for row, for jobs that would only carry titles and times through their joins and files."""
    return cleaning.rating_values(*_raw(spark, tables_dir))


def prepare_training_table(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Clean and join raw ratings and catalogue into ``user_id, item_id, rating, ts, title``.

    Checks the raw files have the required columns, writes the clean table once
    (to ``out_path`` or a new folder under the shared root) and returns it read back.
    """
    path = out_path or f"{run_dir(spark, 'training-table')}/clean_ratings"
    return materialize(clean_ratings(spark, tables_dir), path)


CLEAN_RATINGS_SQL = f"WITH {CLEAN_RATINGS_CTE} SELECT user_id, item_id, rating, ts, title FROM clean"


def dedup_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw ratings without whole-row copies, raw text compared exactly."""
    ratings, _ = _raw(spark, tables_dir)
    return cleaning.dedup_rows(ratings.select(*cleaning.RATING_COLUMNS))


DEDUP_RATINGS_SQL = 'SELECT DISTINCT userId, movieId, rating, "timestamp" FROM rating_rows'


def dedup_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw catalogue without whole-row copies; differing titles of one id all stay."""
    _, movies = _raw(spark, tables_dir)
    return cleaning.dedup_rows(movies.select(*cleaning.CATALOGUE_COLUMNS))


DEDUP_MOVIES_SQL = "SELECT DISTINCT movieId, title, genres FROM movie_rows"


def drop_null_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw ratings with user, movie and rating present, copies included."""
    ratings, _ = _raw(spark, tables_dir)
    return cleaning.drop_null_ratings(ratings.select(*cleaning.RATING_COLUMNS))


DROP_NULL_RATINGS_SQL = ('SELECT userId, movieId, rating, "timestamp" FROM rating_rows '
                         "WHERE userId IS NOT NULL AND movieId IS NOT NULL AND rating IS NOT NULL")


def drop_null_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue rows with movie id and title present, copies included."""
    _, movies = _raw(spark, tables_dir)
    return cleaning.drop_null_movies(movies.select(*cleaning.CATALOGUE_COLUMNS))


DROP_NULL_MOVIES_SQL = "SELECT movieId, title, genres FROM movie_rows WHERE movieId IS NOT NULL AND title IS NOT NULL"


def enrich_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid raw ratings with catalogue titles joined on exact movie id text."""
    ratings, movies = _raw(spark, tables_dir)
    return cleaning.enrich_ratings(cleaning.valid_ratings(ratings), cleaning.clean_catalogue(movies),
                                   ratings.select("movieId"))


ENRICHED_RATINGS_SQL = (f"WITH {CLEAN_CATALOGUE_CTE},\n{VALID_RATINGS_CTE},\n{ENRICHED_CTE}\n"
                        'SELECT userId, movieId, rating, "timestamp", title FROM enriched')


def cast_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every enriched row converted to typed, renamed columns; bad text becomes NULL."""
    return cleaning.cast_ratings(enrich_ratings(spark, tables_dir))


CAST_RATINGS_SQL = (f"WITH {CLEAN_CATALOGUE_CTE},\n{VALID_RATINGS_CTE},\n{ENRICHED_CTE}\n"
                    f"SELECT {int32_of('userId')} AS user_id, {int32_of('movieId')} AS item_id, "
                    f"{rating_of('rating')} AS rating, {int64_of('\"timestamp\"')} AS ts, title FROM enriched")


def distinct_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct user ids (kind ``user``) and movie ids (kind ``item``) of the clean ratings."""
    return popularity.distinct_ids(cleaning.rated_ids(_raw(spark, tables_dir)[0]))


DISTINCT_IDS_SQL = (f"WITH {CLEAN_RATINGS_CTE}\n"
                    "SELECT DISTINCT 'user' AS kind, user_id AS id FROM clean UNION ALL "
                    "SELECT DISTINCT 'item' AS kind, item_id AS id FROM clean")


def catalogue_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movie id texts on two or more clean catalogue rows, with their distinct titles ascending."""
    _, movies = _raw(spark, tables_dir)
    return cleaning.catalogue_conflicts(movies)


CATALOGUE_CONFLICTS_SQL = (f"WITH {CLEAN_CATALOGUE_CTE}\n"
                           "SELECT movieId, CAST(count(*) AS BIGINT) AS n_rows, "
                           "list_sort(list_distinct(list(title))) AS titles "
                           "FROM clean_catalogue GROUP BY movieId HAVING count(*) >= 2")


def rating_rejects(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Raw rating rows that cleaning removes, with reason ``copy``, ``missing`` or ``invalid``.

    The rejected rows are written to a quarantine table and returned read back.
    """
    ratings, _ = _raw(spark, tables_dir)
    path = out_path or f"{run_dir(spark, 'rating-rejects')}/quarantine"
    return materialize(cleaning.rating_rejects(ratings), path)


RATING_REJECTS_SQL = f"""WITH counted AS (
  SELECT userId, movieId, rating, "timestamp", count(*) AS c FROM rating_rows
  GROUP BY ALL),
copies AS (
  SELECT userId, movieId, rating, "timestamp", 'copy' AS reason
  FROM counted, range(1, 10000) t(i) WHERE i < c),
firsts AS (
  SELECT userId, movieId, rating, "timestamp",
         CASE WHEN userId IS NULL OR movieId IS NULL OR rating IS NULL THEN 'missing'
              WHEN {int32_of('userId')} IS NULL OR {int32_of('movieId')} IS NULL
                   OR {rating_of('rating')} IS NULL THEN 'invalid' END AS reason
  FROM counted)
SELECT * FROM copies UNION ALL SELECT * FROM firsts WHERE reason IS NOT NULL"""


def raw_rating_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw rating column: NULL values, present values that do not convert, distinct present texts."""
    ratings, _ = _raw(spark, tables_dir)
    return cleaning.raw_rating_profile(ratings)


def _profile_sql() -> str:
    checks = {"userId": int32_of("userId"), "movieId": int32_of("movieId"),
              "rating": rating_of("rating"), "timestamp": int64_of('"timestamp"')}
    parts = [f"""SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE "{c}" IS NULL) AS BIGINT) AS n_null,
  CAST(count(*) FILTER (WHERE "{c}" IS NOT NULL AND {expr} IS NULL) AS BIGINT) AS n_invalid,
  CAST(count(DISTINCT "{c}") AS BIGINT) AS n_distinct FROM rating_rows""" for c, expr in checks.items()]
    return "\nUNION ALL\n".join(parts)


RAW_RATING_PROFILE_SQL = _profile_sql()


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """A few clean ratings for a look."""
    return clean_ratings(spark, tables_dir).limit(n)


def sample_ratings(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A seeded Bernoulli sample of the clean ratings, the same rows on every run.

    The keep decision hashes the raw text a clean row came from plus its title and
    genres, which identify the row, so it does not depend on partitioning or order.
    """
    ratings, movies = _raw(spark, tables_dir)
    keyed = cleaning.with_raw_key(ratings, movies)
    key = [f"raw_{c}" for c in cleaning.RATING_COLUMNS] + ["title", "genres"]
    return approx.bernoulli_sample(keyed, key, fraction, seed).select(*cleaning.CLEAN_COLUMNS)


def item_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``item_id, n_ratings``: clean rating rows per movie."""
    ratings, movies = _raw(spark, tables_dir)
    return popularity.item_popularity(ratings, movies)


ITEM_POPULARITY_SQL = (f"WITH {CLEAN_RATINGS_CTE}\n"
                       "SELECT item_id, CAST(count(*) AS BIGINT) AS n_ratings FROM clean GROUP BY item_id")


def top_popular_movies(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """``rank, item_id, n_ratings`` of the n most-rated movies, ties to the smaller id."""
    return popularity.top_popular(item_popularity(spark, tables_dir), n)


TOP_POPULAR_MOVIES_SQL = f"WITH {CLEAN_RATINGS_CTE},\n{POPULARITY_CTE}\nSELECT rank, item_id, n_ratings FROM top_popular"


def ratings_of_popular(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """Clean ratings of the n most-rated movies, unchanged."""
    top = top_popular_movies(spark, tables_dir, n)
    return popularity.ratings_of_popular(clean_ratings(spark, tables_dir), top)


RATINGS_OF_POPULAR_SQL = (f"WITH {CLEAN_RATINGS_CTE},\n{POPULARITY_CTE}\n"
                          "SELECT user_id, item_id, rating, ts, title FROM clean "
                          "WHERE item_id IN (SELECT item_id FROM top_popular)")


def approx_distinct_raters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``item_id, est_users``: estimated distinct raters per movie."""
    return approx.approx_distinct_raters(cleaning.rated_ids(_raw(spark, tables_dir)[0]))


def approx_rating_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``q, value``: approximate quantiles 0.1, 0.25, 0.5, 0.75 and 0.9 of clean rating values."""
    return approx.approx_rating_quantiles(clean_ratings(spark, tables_dir))


def approx_top_movies(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """``item_id, est_ratings`` of movies holding at least ``share`` of all clean ratings."""
    return approx.frequent_items(item_popularity(spark, tables_dir), share)


APPROX_TOP_MOVIES_SQL = (f"WITH {CLEAN_RATINGS_CTE},\n"
                         "pop AS (SELECT item_id, count(*) AS n FROM clean GROUP BY item_id)\n"
                         "SELECT item_id, CAST(n AS BIGINT) AS est_ratings FROM pop "
                         "WHERE n >= 0.01 * (SELECT count(*) FROM clean)")


def genre_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``genre, n_movies, n_ratings, mean_rating``: catalogue genres by movies, clean ratings and mean rating."""
    ratings, movies = _raw(spark, tables_dir)
    return popularity.genre_popularity(cleaning.prepare_training_table(ratings, movies), popularity.movie_genres(movies))


GENRE_POPULARITY_SQL = (f"WITH {CLEAN_RATINGS_CTE},\n"
                        f"genres AS (SELECT DISTINCT {int32_of('movieId')} AS item_id, g AS genre FROM clean_catalogue, "
                        "unnest(string_split(genres, '|')) t(g) WHERE " + int32_of('movieId') + " IS NOT NULL AND g <> ''),\n"
                        "per_movie AS (SELECT item_id, count(*) AS n, sum(CAST(rating AS DOUBLE)) AS s FROM clean GROUP BY item_id)\n"
                        "SELECT genre, CAST(count(*) AS BIGINT) AS n_movies, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_ratings, "
                        "CASE WHEN coalesce(sum(n), 0) > 0 THEN sum(s) / sum(n) END AS mean_rating "
                        "FROM genres LEFT JOIN per_movie USING (item_id) GROUP BY genre")


def liked_together(spark: SparkSession, tables_dir: str, min_rating: float = 3.0, min_share: float = 0.01,
                   out_path: str | None = None) -> DataFrame:
    """``item_id, other_id, n_both, lift`` of movies that many of the same users liked, written as a table."""
    pairs = together.liked_together(clean_ratings(spark, tables_dir), min_rating, min_share)
    return materialize(pairs, out_path or f"{run_dir(spark, 'liked-together')}/pairs", sort_by=["item_id", "other_id"])


LIKED_TOGETHER_SQL = f"""WITH {CLEAN_RATINGS_CTE},
likes AS (SELECT DISTINCT user_id, item_id FROM clean WHERE rating >= 3.0),
n AS (SELECT item_id, count(*) AS n FROM likes GROUP BY item_id), u AS (SELECT count(DISTINCT user_id) AS users FROM likes)
SELECT a.item_id, b.item_id AS other_id, CAST(count(*) AS BIGINT) AS n_both,
  count(*) * CAST(any_value(users) AS DOUBLE) / (any_value(na.n) * CAST(any_value(nb.n) AS DOUBLE)) AS lift
FROM likes a JOIN likes b ON b.user_id = a.user_id AND b.item_id > a.item_id JOIN n na ON na.item_id = a.item_id
JOIN n nb ON nb.item_id = b.item_id CROSS JOIN u GROUP BY a.item_id, b.item_id HAVING count(*) >= 0.01 * any_value(users)"""
