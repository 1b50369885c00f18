"""Popularity of movies over clean ratings, and the most-rated candidates.

Popularity counts clean rows, so a rating of a movie listed under k catalogue
rows counts k times.  Instead of joining every rating to the catalogue, the
valid raw ratings are first counted per movie id text (a map-side combined
aggregate whose output is one row per id text), and only those counts meet the
catalogue's per-id row multiplicity.  The heavy join becomes a join of two
small tables, and a movie holding a large share of ratings costs no more than
any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinescope.functions.convert import to_int32
from cinescope.operators.cleaning import clean_catalogue, usable, valid_ratings

DEFAULT_CANDIDATES = 100


def item_popularity(rating_rows: DataFrame, movie_rows: DataFrame) -> DataFrame:
    """``item_id, n_ratings``: clean rating rows per movie, equal to counting the clean table."""
    per_text = usable(valid_ratings(rating_rows)).groupBy("movieId").agg(F.count(F.lit(1)).alias("n"))
    titles_per_text = clean_catalogue(movie_rows).groupBy("movieId").agg(F.count(F.lit(1)).alias("k"))
    joined = per_text.join(titles_per_text, "movieId", "left")
    return (joined.groupBy(to_int32("movieId").alias("item_id"))
            .agg(F.sum(F.col("n") * F.coalesce(F.col("k"), F.lit(1))).cast("bigint").alias("n_ratings")))


def popularity_of(clean: DataFrame) -> DataFrame:
    """``item_id, n_ratings`` counted directly on a clean ratings table."""
    return clean.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_ratings"))


def top_popular(popularity: DataFrame, n: int = DEFAULT_CANDIDATES) -> DataFrame:
    """``rank, item_id, n_ratings`` of the n most-rated movies, ties to the smaller id.

    The sort and limit run as a distributed top-k; only the n kept rows are
    numbered.
    """
    order = [F.desc("n_ratings"), F.asc("item_id")]
    top = popularity.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "item_id", "n_ratings")


def ratings_of_popular(clean: DataFrame, top: DataFrame) -> DataFrame:
    """Clean ratings of the top movies, unchanged; the top list is at most n rows and broadcast."""
    return clean.join(F.broadcast(top.select("item_id")), "item_id", "left_semi").select(*clean.columns)


def distinct_ids(clean: DataFrame) -> DataFrame:
    """``kind, id``: each distinct user id (kind ``user``) and movie id (kind ``item``) of clean ratings."""
    users = clean.select(F.lit("user").alias("kind"), F.col("user_id").alias("id")).distinct()
    items = clean.select(F.lit("item").alias("kind"), F.col("item_id").alias("id")).distinct()
    return users.unionByName(items)


def movie_genres(movie_rows: DataFrame) -> DataFrame:
    """``item_id, genre``: each genre of the clean catalogue's pipe-separated lists, once per movie."""
    cat = clean_catalogue(movie_rows)
    return (cat.select(to_int32("movieId").alias("item_id"), F.explode(F.split("genres", r"\|")).alias("genre"))
            .where(F.col("item_id").isNotNull() & (F.col("genre") != "")).distinct())


def genre_popularity(clean: DataFrame, genres: DataFrame) -> DataFrame:
    """``genre, n_movies, n_ratings, mean_rating`` per catalogue genre.

    Ratings are summed per movie first (a map-side combined aggregate), so only
    one row per movie meets the genre list.
    """
    per_movie = clean.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("rating").cast("double")).alias("s"))
    joined = genres.join(per_movie, "item_id", "left")
    return (joined.groupBy("genre")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_movies"),
                 F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_ratings"), F.sum("s").alias("_s"))
            .select("genre", "n_movies", "n_ratings", F.try_divide(F.col("_s"), F.col("n_ratings")).alias("mean_rating")))
