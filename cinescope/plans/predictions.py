"""Jobs over the prediction store: reading, filtering, ranking, reporting and maintaining it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinescope.operators import report, runs
from cinescope.plans.serving import factor_model, popular_candidates
from cinescope.operators import recommend
from cinescope.session import run_dir
from cinescope.sources import store
from cinescope.sources.tables import SCORE_RUNS, SCORE_STORE, id_table, read_table, table_path

STORE_ORDER_SQL = 'prediction DESC, "user", movie, title NULLS FIRST, _id'


def _store(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """The store at ``store_path``, else the dump in the tables folder."""
    return store.scan(spark, store_path or table_path(tables_dir, SCORE_STORE))


def dump_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored prediction with the fixed store schema."""
    return _store(spark, tables_dir)


DUMP_STORE_SQL = 'SELECT _id, "user", movie, title, prediction FROM score_store'


def filter_user_predictions(spark: SparkSession, tables_dir: str, user: int | None = 16) -> DataFrame:
    """Stored predictions of one user (all when ``user`` is None)."""
    return report.filter_user(_store(spark, tables_dir), user)


FILTER_USER_PREDICTIONS_SQL = DUMP_STORE_SQL + ' WHERE "user" = 16'


def filter_min_score(spark: SparkSession, tables_dir: str, minimum: float = 3.0) -> DataFrame:
    """Stored predictions at or above ``minimum`` when it is above 0."""
    return report.filter_min_score(_store(spark, tables_dir), minimum)


FILTER_MIN_SCORE_SQL = DUMP_STORE_SQL + " WHERE prediction >= 3.0"


def sort_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``position, _id, user, movie, title, prediction`` in the store's total order, best first."""
    ranked = report.global_positions(_store(spark, tables_dir), report.store_order())
    return ranked.select("position", *store.STORE_COLUMNS)


SORT_PREDICTIONS_SQL = (f"SELECT CAST(row_number() OVER (ORDER BY {STORE_ORDER_SQL}) AS BIGINT) AS position, "
                        '_id, "user", movie, title, prediction FROM score_store')


def query_recommendations(spark: SparkSession, tables_dir: str, user: int | None = None, minimum: float = 0.0,
                          limit: int = 100) -> DataFrame:
    """The top ``limit`` stored predictions after the optional user and minimum-score filters."""
    return report.query_recommendations(_store(spark, tables_dir), user, minimum, limit)


QUERY_RECOMMENDATIONS_SQL = (f"SELECT CAST(row_number() OVER (ORDER BY {STORE_ORDER_SQL}) AS INTEGER) AS rank, "
                             '_id, "user", movie, title, prediction FROM score_store '
                             f"ORDER BY {STORE_ORDER_SQL} LIMIT 100")


def report_page(spark: SparkSession, tables_dir: str, user: int | None = None, threshold: float = 3.0,
                limit: int = 20, store_path: str | None = None) -> DataFrame:
    """One report page: ``rank, user_id, item_id, title, score`` with scores rounded to hundredths."""
    return report.report_page(_store(spark, tables_dir, store_path), user, threshold, limit)


PAGE_CTE = (f"page AS (SELECT CAST(row_number() OVER (ORDER BY {STORE_ORDER_SQL}) AS INTEGER) AS rank, "
            '"user" AS user_id, movie AS item_id, title, round_even(prediction * 100, 0) / 100 AS score '
            f"FROM score_store WHERE prediction >= 3.0 ORDER BY {STORE_ORDER_SQL} LIMIT 20)")

REPORT_PAGE_SQL = f"WITH {PAGE_CTE} SELECT rank, user_id, item_id, title, score FROM page"


def report_histogram(spark: SparkSession, tables_dir: str, user: int | None = None, threshold: float = 3.0,
                     limit: int = 20) -> DataFrame:
    """``band, label, n``: the page's rounded scores in five one-point bands (empty under 5 rows)."""
    return report.page_histogram(report_page(spark, tables_dir, user, threshold, limit))


REPORT_HISTOGRAM_SQL = (f"WITH {PAGE_CTE}, bands AS (SELECT CAST(b AS INTEGER) AS band FROM range(1, 6) t(b))\n"
                        "SELECT band, CAST(band - 1 AS VARCHAR) || '-' || CAST(band AS VARCHAR) AS label, "
                        "CAST(count(score) AS BIGINT) AS n FROM bands LEFT JOIN page "
                        "ON score > band - 1 AND score <= band WHERE (SELECT count(*) FROM page) >= 5 GROUP BY band")


def report_stats(spark: SparkSession, tables_dir: str, user: int | None = None, threshold: float = 3.0,
                 limit: int = 20) -> DataFrame:
    """``statistic, value``: mean, min, max and stddev of the page's scores, rounded to hundredths."""
    return report.page_stats(report_page(spark, tables_dir, user, threshold, limit))


REPORT_STATS_SQL = (f"WITH {PAGE_CTE}, s AS (SELECT avg(score) AS mean, min(score) AS min, max(score) AS max, "
                    "stddev_samp(score) AS stddev FROM page WHERE (SELECT count(*) FROM page) >= 5)\n"
                    "SELECT statistic, round_even(value * 100, 0) / 100 AS value FROM ("
                    "SELECT 'mean' AS statistic, mean AS value FROM s UNION ALL SELECT 'min', min FROM s "
                    "UNION ALL SELECT 'max', max FROM s UNION ALL SELECT 'stddev', stddev FROM s)")


def round_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``_id, score``: each stored prediction rounded to hundredths, ties to even."""
    return report.rounded_scores(_store(spark, tables_dir))


ROUND_SCORES_SQL = "SELECT _id, round_even(prediction * 100, 0) / 100 AS score FROM score_store"


def score_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``_id, score, band, label``: rounded scores in one-point bands closed on the right."""
    return report.banded_scores(_store(spark, tables_dir))


SCORE_BANDS_SQL = ("WITH r AS (" + ROUND_SCORES_SQL + "), b AS (SELECT _id, score, CASE WHEN score > 0 AND score <= 5 "
                   "THEN CAST(ceil(score) AS INTEGER) END AS band FROM r)\n"
                   "SELECT _id, score, band, CAST(band - 1 AS VARCHAR) || '-' || CAST(band AS VARCHAR) AS label FROM b")


def score_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``n, mean, min, max, stddev`` of every stored prediction, unrounded."""
    return report.score_stats(_store(spark, tables_dir))


SCORE_STATS_SQL = ("SELECT CAST(count(*) AS BIGINT) AS n, avg(prediction) AS mean, min(prediction) AS min, "
                   "max(prediction) AS max, stddev_samp(prediction) AS stddev FROM score_store")


def list_users(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """Users that have stored predictions, ascending."""
    return report.list_users(_store(spark, tables_dir, store_path))


LIST_USERS_SQL = 'SELECT DISTINCT "user" AS user_id FROM score_store ORDER BY user_id'


def store_summary(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """The store's row count and one stored row, to explain an empty report."""
    return report.store_summary(_store(spark, tables_dir, store_path))


def store_duplicate_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored predictions appended more than once: ``user, movie, title, prediction, n_copies``."""
    return report.duplicate_runs(_store(spark, tables_dir))


STORE_DUPLICATE_RUNS_SQL = ('SELECT "user", movie, title, prediction, CAST(count(*) AS BIGINT) AS n_copies '
                            'FROM score_store GROUP BY "user", movie, title, prediction HAVING count(*) >= 2')


def compact_store(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """A new store snapshot keeping, of rows equal apart from their id, the one with the smallest id."""
    path = out_path or f"{run_dir(spark, 'compacted-store')}/store"
    return store.write_snapshot(report.compacted(_store(spark, tables_dir)), path)


COMPACT_STORE_SQL = ('SELECT min(_id) AS _id, "user", movie, title, prediction FROM score_store '
                     'GROUP BY "user", movie, title, prediction')


def delete_user_predictions(spark: SparkSession, tables_dir: str, users: tuple[int, ...] = (29,),
                            out_path: str | None = None) -> DataFrame:
    """A new store snapshot without the given users' predictions.

    The number of deleted rows is written beside it, as ``n_deleted`` in ``<snapshot>-deleted``.
    """
    path = out_path or f"{run_dir(spark, 'store-without-users')}/store"
    after, deleted = store.delete_users(spark, table_path(tables_dir, SCORE_STORE), list(users), path)
    spark.createDataFrame([(deleted,)], "n_deleted bigint").write.mode("overwrite").parquet(f"{path}-deleted")
    return after


DELETE_USER_PREDICTIONS_SQL = DUMP_STORE_SQL + ' WHERE "user" NOT IN (29)'


def run_for_users(spark: SparkSession, tables_dir: str, users: DataFrame | list, n: int = 100) -> DataFrame:
    """Fresh runs ``user_id, item_id, title, prediction`` (all n popular candidates) for the given users."""
    model = factor_model(spark, tables_dir)
    return (recommend.recommend_popular(model, popular_candidates(spark, tables_dir, model, n), users, n_bound=n)
            .select("user_id", "item_id", "title", "prediction"))


def store_predictions(spark: SparkSession, tables_dir: str, user: int = 10, store_path: str | None = None) -> DataFrame:
    """Append one run of ranked predictions for ``user`` to the store and return the store afterwards.

    Without ``store_path`` a new store is started from the tables folder's
    store dump.  A plain append: running it twice adds the run twice.
    """
    path = store_path or f"{run_dir(spark, 'store')}/store"
    if store_path is None:
        store.import_dump(spark, table_path(tables_dir, SCORE_STORE), path)
    current = store.scan(spark, path)
    run = run_for_users(spark, tables_dir, [user])
    store.append(store.as_documents(run, current), path)
    return store.scan(spark, path)


def store_and_report(spark: SparkSession, tables_dir: str, user: int = 10, threshold: float = 3.0, limit: int = 20,
                     store_path: str | None = None) -> DataFrame:
    """Append a fresh run for ``user`` to the store and return the user's report page from the store just written."""
    return report.report_page(store_predictions(spark, tables_dir, user, store_path), user, threshold, limit)


def store_user_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored run of every user, with its size, what is new in it and its best score."""
    return runs.user_history(read_table(spark, tables_dir, SCORE_RUNS))


STORE_USER_HISTORY_SQL = """WITH m AS (SELECT DISTINCT "user", run_ts, movie FROM score_runs),
r AS (SELECT "user", run_ts, CAST(row_number() OVER (PARTITION BY "user" ORDER BY run_ts) AS INTEGER) AS run_no, best_score
      FROM (SELECT "user", run_ts, max(prediction) AS best_score FROM score_runs GROUP BY ALL)),
p AS (SELECT m.*, r.run_no, r.best_score FROM m JOIN r USING ("user", run_ts))
SELECT p."user" AS user_id, p.run_ts, p.run_no, count(*) AS n_movies,
       CASE WHEN p.run_no > 1 THEN count(*) FILTER (q.movie IS NULL) END AS n_new, p.best_score
FROM p LEFT JOIN p q ON q."user" = p."user" AND q.run_no = p.run_no - 1 AND q.movie = p.movie
GROUP BY p."user", p.run_ts, p.run_no, p.best_score"""


def upsert_predictions(spark: SparkSession, tables_dir: str, users: list[int] | None = None,
                       out_path: str | None = None) -> DataFrame:
    """A new store snapshot where each served user with factors has exactly one fresh run.

    Served users default to every user with stored rows; a served user without
    factors keeps the old rows, and other users' rows are unchanged.
    """
    source = table_path(tables_dir, SCORE_STORE)
    current = store.scan(spark, source)
    if users is None:
        wanted = current.select(F.col("user").alias("user_id")).distinct()
    else:
        wanted = id_table(spark, users)
    model = factor_model(spark, tables_dir)
    served = recommend.user_factors_of(model, wanted).select("user_id")
    runs = run_for_users(spark, tables_dir, served)
    path = out_path or f"{run_dir(spark, 'upserted-store')}/store"
    return store.upsert_runs(spark, source, runs, served, path)
