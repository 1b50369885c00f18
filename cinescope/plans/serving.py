"""Jobs that score and rank movies with the saved factor model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinescope.functions.convert import to_epoch_seconds, to_int32, to_rating
from cinescope.operators import cleaning, metrics, recommend, scoring
from cinescope.operators.joins import bounded_join
from cinescope.operators.model import factors, load
from cinescope.operators.popularity import top_popular
from cinescope.operators.scoring import FactorModel
from cinescope.plans.preparation import clean_ratings, item_popularity, rating_values
from cinescope.plans.sqltext import CANDIDATES_CTE, CLEAN_RATINGS_CTE, POPULARITY_CTE, TITLES_CTE, dot_of
from cinescope.session import materialize, run_dir
from cinescope.sources.models import served_version
from cinescope.sources.tables import MOVIE_FACTORS, MOVIE_ROWS, RATING_ROWS, USER_FACTORS, id_table, read_table

DEFAULT_USER = 10
DEFAULT_K = 10


def factor_model(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> FactorModel:
    """The factor model saved at ``model_path``, else the one of the tables folder.

    ``model_path`` may also be a folder of model versions, of which the served one is taken.
    """
    version = served_version(spark, model_path) if model_path else tables_dir
    if version is None:
        return factors(load(model_path))
    return FactorModel(users=read_table(spark, version, USER_FACTORS),
                       items=read_table(spark, version, MOVIE_FACTORS))


def popular_candidates(spark: SparkSession, tables_dir: str, model: FactorModel, n: int = 100,
                       top_path: str | None = None) -> DataFrame:
    """The n most-rated movies that have factors, with their factors and catalogue titles.

    The top-n list is computed once and written under the shared folder, so the
    popularity pipeline is not run again for each place that uses it.  A list written
    earlier (``rank, item_id``) is taken from ``top_path``, and no rating is read.
    """
    top = spark.read.parquet(top_path).where(F.col("rank") <= n) if top_path else materialize(top_popular(item_popularity(spark, tables_dir), n), f"{run_dir(spark, 'top-popular')}/top")
    titles = cleaning.catalogue_titles(read_table(spark, tables_dir, MOVIE_ROWS))
    return recommend.candidate_table(top, model, titles)


def candidate_pairs(spark: SparkSession, tables_dir: str, users: list[int] | None = None, n: int = 100) -> DataFrame:
    """``user_id, item_id``: each given user (default every rated user) with each of the n popular movies."""
    top = top_popular(item_popularity(spark, tables_dir), n)
    ids = top.agg(F.collect_list("item_id")).scalar()
    if users is None:
        rated = cleaning.rated_ids(read_table(spark, tables_dir, RATING_ROWS)).select("user_id").distinct()
    else:
        rated = id_table(spark, users, type_name="int").distinct()
    return rated.withColumn("_ids", ids).select("user_id", F.explode("_ids").alias("item_id"))


CANDIDATE_PAIRS_SQL = (f"WITH {CLEAN_RATINGS_CTE},\n{POPULARITY_CTE}\n"
                       "SELECT u.user_id, t.item_id FROM (SELECT DISTINCT user_id FROM clean) u CROSS JOIN top_popular t")


def title_predictions(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """``user_id, item_id, title, prediction`` for every rated user with factors and every popular movie with factors."""
    model = factor_model(spark, tables_dir)
    rated = cleaning.rated_ids(read_table(spark, tables_dir, RATING_ROWS)).select(F.col("user_id").cast("bigint")).distinct()
    ranked = recommend.recommend_popular(model, popular_candidates(spark, tables_dir, model, n), rated, n_bound=n)
    return ranked.select(F.col("user_id").cast("int"), "item_id", "title", "prediction")


TITLE_PREDICTIONS_SQL = (f"WITH {CLEAN_RATINGS_CTE},\n{POPULARITY_CTE},\n{TITLES_CTE},\n{CANDIDATES_CTE}\n"
                         f"SELECT CAST(u.id AS INTEGER) AS user_id, c.item_id, ti.title, "
                         f"{dot_of('u.features', 'c.features')} AS prediction\n"
                         "FROM user_factors u JOIN (SELECT DISTINCT user_id FROM clean) r ON r.user_id = u.id\n"
                         "CROSS JOIN cands c LEFT JOIN titles ti ON ti.item_id = c.item_id")


def recommend_popular_for_user(spark: SparkSession, tables_dir: str, user: int = DEFAULT_USER, n: int = 100,
                               model_path: str | None = None, top_path: str | None = None) -> DataFrame:
    """``user_id, item_id, title, prediction`` for one user over the n most-rated movies, best first."""
    model = factor_model(spark, tables_dir, model_path)
    candidates = popular_candidates(spark, tables_dir, model, n, top_path)
    ranked = recommend.recommend_popular(model, candidates, [user], n_bound=n)
    return (ranked.select(F.col("user_id").cast("int"), "item_id", "title", "prediction")
            .orderBy(F.desc("prediction"), "item_id", "title"))


RECOMMEND_POPULAR_FOR_USER_SQL = (f"WITH {CLEAN_RATINGS_CTE},\n{POPULARITY_CTE},\n{TITLES_CTE},\n{CANDIDATES_CTE}\n"
                                  f"SELECT CAST(u.id AS INTEGER) AS user_id, c.item_id, ti.title, "
                                  f"{dot_of('u.features', 'c.features')} AS prediction\n"
                                  "FROM (SELECT * FROM user_factors WHERE id = 10) u CROSS JOIN cands c "
                                  "LEFT JOIN titles ti ON ti.item_id = c.item_id\n"
                                  "ORDER BY prediction DESC, item_id, title")


def popular_for_all_users(spark: SparkSession, tables_dir: str, k: int | None = DEFAULT_K, n: int = 100,
                          users: DataFrame | None = None, model_path: str | None = None, top_path: str | None = None) -> DataFrame:
    """``user_id, item_id, title, prediction, rank`` of each model user's top k popular movies (lazy)."""
    model = factor_model(spark, tables_dir, model_path)
    candidates = popular_candidates(spark, tables_dir, model, n, top_path)
    return recommend.recommend_popular(model, candidates, users, k, n_bound=n)


def recommend_popular_all_users(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K, n: int = 100,
                                out_path: str | None = None, model_path: str | None = None,
                                top_path: str | None = None) -> DataFrame:
    """Each model user's top k of the n most-rated movies, titles attached after ranking; written as a table."""
    path = out_path or f"{run_dir(spark, 'popular-recommendations')}/recommendations"
    return materialize(popular_for_all_users(spark, tables_dir, k, n, None, model_path, top_path), path, sort_by=["user_id", "rank"])


RECOMMEND_POPULAR_ALL_USERS_SQL = (f"WITH {CLEAN_RATINGS_CTE},\n{POPULARITY_CTE},\n{TITLES_CTE},\n{CANDIDATES_CTE},\n"
                                   f"scored AS (SELECT u.id AS user_id, c.item_id, "
                                   f"{dot_of('u.features', 'c.features')} AS prediction "
                                   "FROM user_factors u CROSS JOIN cands c),\n"
                                   "ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY user_id "
                                   "ORDER BY prediction DESC, item_id) AS INTEGER) AS rank FROM scored)\n"
                                   "SELECT r.user_id, r.item_id, ti.title, r.prediction, r.rank FROM ranked r "
                                   "LEFT JOIN titles ti ON ti.item_id = r.item_id WHERE r.rank <= 10")


def recommend_catalogue_top_k(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K,
                              out_path: str | None = None) -> DataFrame:
    """``user_id, rank, item_id, prediction``: each model user's top k over the whole modelled catalogue."""
    path = out_path or f"{run_dir(spark, 'catalogue-recommendations')}/recommendations"
    return materialize(recommend.recommend_catalogue(factor_model(spark, tables_dir), k), path,
                       sort_by=["user_id", "rank"])


RECOMMEND_CATALOGUE_TOP_K_SQL = (f"WITH scored AS (SELECT u.id AS user_id, m.id AS item_id, "
                                 f"{dot_of('u.features', 'm.features')} AS prediction "
                                 "FROM user_factors u CROSS JOIN movie_factors m),\n"
                                 "ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY user_id "
                                 "ORDER BY prediction DESC, item_id) AS INTEGER) AS rank FROM scored)\n"
                                 "SELECT user_id, rank, item_id, prediction FROM ranked WHERE rank <= 10")


def _id_probe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.id_probe(read_table(spark, tables_dir, RATING_ROWS))


def predict_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean ratings the model can score, with ``prediction``; the rest are dropped.

    Each rated movie's title and factors are joined first, so that ratings meet both at once and no title moves with a rating.
    """
    model = factor_model(spark, tables_dir)
    ratings, movies = read_table(spark, tables_dir, RATING_ROWS), read_table(spark, tables_dir, MOVIE_ROWS)
    rank, probe = model.rank(), _id_probe(spark, tables_dir)
    texts = ratings.select("movieId", to_int32("movieId").alias("item_id")).where("item_id is not null").distinct()
    titles = cleaning.clean_catalogue(movies).select("movieId", "title")
    listed = (texts.join(model.item_side().where("item_features is not null"), "item_id")
              .join(titles, "movieId", "left").select("movieId", "item_id", "title", "item_features"))
    values = cleaning.usable(cleaning.valid_ratings(ratings)).select("movieId", to_int32("userId").alias("user_id"), to_rating("rating").alias("rating"),
                                                                     to_epoch_seconds("timestamp").alias("ts"))
    known = bounded_join(values, model.user_side().where("user_features is not null"), "user_id", probe=probe.select("user_id"))
    return (bounded_join(known, listed, "movieId", probe=ratings.select("movieId"))
            .select(*cleaning.CLEAN_COLUMNS, scoring.dot("user_features", "item_features", rank).alias("prediction")))


PREDICT_RATINGS_SQL = (f"WITH {CLEAN_RATINGS_CTE}\n"
                       f"SELECT c.user_id, c.item_id, c.rating, c.ts, c.title, {dot_of('u.features', 'm.features')} "
                       "AS prediction FROM clean c JOIN user_factors u ON u.id = c.user_id "
                       "JOIN movie_factors m ON m.id = c.item_id")


def cold_start_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean ratings the model cannot score, with ``missing`` = ``user``, ``item`` or ``both``."""
    rejects = scoring.cold_start(clean_ratings(spark, tables_dir).drop("title"), factor_model(spark, tables_dir),
                                 probe=_id_probe(spark, tables_dir))
    return rejects.select("user_id", "item_id", "rating", "ts", "missing")


COLD_START_REJECTS_SQL = (f"WITH {CLEAN_RATINGS_CTE}\n"
                          "SELECT c.user_id, c.item_id, c.rating, c.ts, CASE WHEN u.id IS NULL AND m.id IS NULL "
                          "THEN 'both' WHEN u.id IS NULL THEN 'user' ELSE 'item' END AS missing "
                          "FROM clean c LEFT JOIN user_factors u ON u.id = c.user_id "
                          "LEFT JOIN movie_factors m ON m.id = c.item_id WHERE u.id IS NULL OR m.id IS NULL")


def _predicted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of ``predict_ratings`` without titles and times."""
    return scoring.predict(rating_values(spark, tables_dir), factor_model(spark, tables_dir), probe=_id_probe(spark, tables_dir))


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``n, rmse, mae, r2, explained_variance`` of the saved model over all scorable clean ratings."""
    return metrics.regression_metrics(_predicted_values(spark, tables_dir))


REGRESSION_METRICS_SQL = (f"WITH {CLEAN_RATINGS_CTE},\n"
                          f"p AS (SELECT CAST(c.rating AS DOUBLE) AS y, CAST({dot_of('u.features', 'm.features')} "
                          "AS DOUBLE) AS p FROM clean c JOIN user_factors u ON u.id = c.user_id "
                          "JOIN movie_factors m ON m.id = c.item_id)\n"
                          "SELECT CAST(count(*) AS BIGINT) AS n, sqrt(avg((y - p) * (y - p))) AS rmse, "
                          "avg(abs(y - p)) AS mae, CASE WHEN var_pop(y) > 0 THEN 1 - sum((y - p) * (y - p)) / "
                          "(var_pop(y) * count(*)) END AS r2, var_pop(p) + (avg(p) - avg(y)) ^ 2 AS explained_variance "
                          "FROM p")


def ranking_quality(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """``ordering, n_users, ndcg``: how well the saved model orders what each user rated, and how well plain popularity does."""
    return metrics.ranking_quality(_predicted_values(spark, tables_dir), item_popularity(spark, tables_dir), k)


RANKING_QUALITY_SQL = f"""WITH {CLEAN_RATINGS_CTE},
{POPULARITY_CTE},
m AS (SELECT c.user_id, c.item_id, avg(CAST(c.rating AS DOUBLE)) AS rating, max({dot_of('u.features', 'm.features')}) AS prediction
  FROM clean c JOIN user_factors u ON u.id = c.user_id JOIN movie_factors m ON m.id = c.item_id GROUP BY ALL),
o AS (SELECT user_id, rating, unnest(['model', 'popularity', 'best']) AS ordering, unnest([
    row_number() OVER (PARTITION BY user_id ORDER BY prediction DESC, item_id), row_number() OVER (PARTITION BY user_id ORDER BY n_ratings DESC, item_id),
    row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, item_id)]) AS place FROM m JOIN popularity USING (item_id)),
g AS (SELECT user_id, ordering, count(*) AS n, sum(CASE WHEN place <= 10 THEN rating / log2(place + 1) END) AS gain FROM o GROUP BY ALL)
SELECT w.ordering, CAST(count(g.user_id) AS BIGINT) AS n_users, avg(g.gain / b.gain) AS ndcg
FROM (VALUES ('model'), ('popularity')) w(ordering)
LEFT JOIN (g JOIN g b ON b.user_id = g.user_id AND b.ordering = 'best' AND b.n > 1 AND b.gain > 0) ON g.ordering = w.ordering GROUP BY w.ordering"""
