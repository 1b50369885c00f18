"""The physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io

from cinescope.operators import scoring
from cinescope.plans import predictions, preparation, serving
from tests.conftest import tables


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_store_filters_reach_the_parquet_scan(spark):
    folder = tables("sf0.001")
    plan = _plan(predictions.filter_user_predictions(spark, folder, user=16))
    assert "PushedFilters: [IsNotNull(user), EqualTo(user,16)]" in plan
    page = _plan(predictions.report_page(spark, folder, user=16, threshold=3.0))
    assert "EqualTo(user,16)" in page and "GreaterThanOrEqual(prediction,3.0)" in page
    assert "TakeOrderedAndProject" in page


def test_one_user_is_read_by_a_pushed_filter(spark):
    plan = _plan(serving.recommend_popular_for_user(spark, tables("sf0.001"), user=10))
    assert "EqualTo(id,10)" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_cleaning_reads_only_raw_columns_and_filters_before_the_shuffle(spark):
    plan = _plan(preparation.clean_ratings(spark, tables("sf0.001")))
    assert "ReadSchema: struct<userId:string,movieId:string,rating:string,timestamp:string>" in plan
    assert "PushedFilters: [IsNotNull(userId), IsNotNull(movieId)" in plan
    assert "BroadcastHashJoin" in plan


def test_popularity_joins_counts_not_ratings(spark):
    plan = _plan(preparation.item_popularity(spark, tables("sf0.001")))
    join_line = next(line for line in plan.splitlines() if "BroadcastHashJoin" in line or "SortMergeJoin" in line)
    below = plan.split(join_line, 1)[1]
    # The ratings side of the join is an aggregate (counts per movie id text), not raw rows.
    assert below.lstrip(" :+-\n").startswith("HashAggregate")


def _small_tables(spark, folder) -> str:
    """One rating that the model can score and one that it cannot."""
    for name, rows, schema in (("rating_rows", [("1", "1", "3.0", "5"), ("2", "1", "2.0", "6")], "userId string, movieId string, rating string, timestamp string"),
                               ("movie_rows", [("1", "A", "Drama")], "movieId string, title string, genres string"),
                               ("user_factors", [(1, [1.0, 2.0])], "id int, features array<float>"),
                               ("movie_factors", [(1, [0.5, 1.0])], "id int, features array<float>")):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def _joined_with_factors(monkeypatch) -> list:
    """Collects the pairs and the model of every later join with factors."""
    seen, attach = [], scoring.attach_factors
    monkeypatch.setattr(scoring, "attach_factors", lambda pairs, model, *more: seen.append((pairs, model)) or attach(pairs, model, *more))
    return seen


def test_unscorable_ratings_are_found_without_moving_vectors_or_titles(spark, tmp_path, monkeypatch):
    seen = _joined_with_factors(monkeypatch)
    assert [tuple(row) for row in serving.cold_start_rejects(spark, _small_tables(spark, tmp_path)).collect()] == [(2, 1, 2.0, 6, "user")]
    (pairs, model), = seen
    assert "title" not in pairs.columns
    assert dict(model.users.dtypes)["features"] == dict(model.items.dtypes)["features"] == "boolean"


def test_errors_are_computed_without_moving_titles(spark, tmp_path, monkeypatch):
    seen = _joined_with_factors(monkeypatch)
    result = serving.regression_metrics(spark, _small_tables(spark, tmp_path)).first()
    assert (result.n, result.mae) == (1, 0.5)
    assert [pairs.columns for pairs, _ in seen] == [["user_id", "item_id", "rating"]]


def test_orders_are_compared_without_moving_titles(spark, tmp_path, monkeypatch):
    seen = _joined_with_factors(monkeypatch)
    assert serving.ranking_quality(spark, _small_tables(spark, tmp_path)).count() == 2
    assert [pairs.columns for pairs, _ in seen] == [["user_id", "item_id", "rating"]]


def test_ratings_are_scored_without_moving_titles(spark, tmp_path, monkeypatch):
    seen, join = [], serving.bounded_join
    monkeypatch.setattr(serving, "bounded_join", lambda left, *more, **named: seen.append(left.columns) or join(left, *more, **named))
    assert [tuple(row) for row in serving.predict_ratings(spark, _small_tables(spark, tmp_path)).collect()] == [(1, 1, 3.0, 5, "A", 2.5)]
    assert len(seen) == 2 and not any("title" in columns for columns in seen)


def test_raw_columns_are_profiled_one_at_a_time(spark):
    # Spark counts distinct texts of several columns in one pass by copying every row, and keeps all columns' texts in memory together.
    assert "Expand" not in _plan(preparation.raw_rating_profile(spark, tables("sf0.001")))
