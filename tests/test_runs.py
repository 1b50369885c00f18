"""Stored runs over time, on made-up rows worked out by hand and on the test tables."""

from __future__ import annotations

from cinescope.operators.runs import rating_outcomes, user_history
from cinescope.plans import predictions
from tests.compare import assert_same_rows
from tests.conftest import tables

RUNS = "run_ts long, user long, movie long, title string, prediction double"
ROWS = [(10, 1, 5, "a", 4.0), (10, 1, 5, "b", 4.5), (10, 1, 6, None, 3.0), (10, 1, 6, None, 3.0),
        (20, 1, 6, None, 2.0), (30, 1, 5, "a", 1.0), (30, 1, 6, None, 2.5), (15, 2, 7, "c", 5.5)]


def test_history(spark):
    got = sorted(map(tuple, user_history(spark.createDataFrame(ROWS, RUNS)).collect()))
    assert got == [(1, 10, 1, 2, None, 4.5), (1, 20, 2, 1, 0, 2.0), (1, 30, 3, 2, 1, 2.5), (2, 15, 1, 1, None, 5.5)]


def test_history_matches_sql(spark):
    for name in ("sf0.001", "odd"):
        assert_same_rows(predictions.store_user_history(spark, tables(name)), predictions.STORE_USER_HISTORY_SQL, tables(name))


def test_outcomes_use_the_latest_run_only(spark):
    events = spark.createDataFrame([(1, 5, 4.0, 9), (1, 5, 4.0, 10), (1, 5, 3.0, 25), (1, 5, 3.0, 99), (3, 5, 1.0, 50)],
                                   "user_id int, item_id int, rating float, ts long")
    got = sorted(map(tuple, rating_outcomes(events, spark.createDataFrame(ROWS, RUNS)).collect()), key=str)
    assert got == [(1, 5, 3.0, 25, 20, None), (1, 5, 3.0, 99, 30, 1.0), (1, 5, 4.0, 10, 10, 4.5), (1, 5, 4.0, 9, None, None), (3, 5, 1.0, 50, None, None)]


def test_a_run_just_stored_is_on_the_report_page(spark, tmp_path):
    folder = tables("sf0.001")
    page = predictions.store_and_report(spark, folder, user=10, threshold=0.0, limit=10_000).collect()
    stored = predictions.report_page(spark, folder, user=10, threshold=0.0, limit=10_000).count()
    assert len(page) > stored and {r.user_id for r in page} == {10}
    assert [r["rank"] for r in page] == list(range(1, len(page) + 1))
