"""Score rounding, bands and page summaries on hand-written scores."""

from __future__ import annotations

import math

import pandas as pd

from cinescope.operators import report
from cinescope.functions.scores import round_score

SCORES = [0.0, 0.004, 1.0, 1.004, 2.5, 3.0, 3.125, 5.0, 5.004, 5.5]


def _page(spark, scores):
    return spark.createDataFrame([(i, float(s)) for i, s in enumerate(scores)], "rank int, prediction double") \
        .select("rank", round_score("prediction").alias("score"))


def test_rounding_is_to_even_hundredths(spark):
    got = [r.score for r in _page(spark, SCORES).orderBy("rank").collect()]
    assert got == [0.0, 0.0, 1.0, 1.0, 2.5, 3.0, 3.12, 5.0, 5.0, 5.5]
    assert got == [round(x, 2) for x in pd.Series(SCORES).round(2)]


def test_histogram_counts_closed_right_bands(spark):
    hist = report.page_histogram(_page(spark, SCORES)).orderBy("band").collect()
    assert [(r.band, r.label, r.n) for r in hist] == [(1, "0-1", 2), (2, "1-2", 0), (3, "2-3", 2), (4, "3-4", 1),
                                                      (5, "4-5", 2)]


def test_stats_of_the_page(spark):
    stats = {r.statistic: r.value for r in report.page_stats(_page(spark, SCORES)).collect()}
    rounded = pd.Series([0.0, 0.0, 1.0, 1.0, 2.5, 3.0, 3.12, 5.0, 5.0, 5.5])
    assert stats == {"mean": 2.61, "min": 0.0, "max": 5.5, "stddev": 2.08}
    assert math.isclose(stats["stddev"], round(rounded.std(), 2))


def test_small_page_has_no_summaries(spark):
    page = _page(spark, SCORES[:4])
    assert report.page_histogram(page).count() == 0
    assert report.page_stats(page).count() == 0


def test_store_summary_of_an_empty_store(spark):
    empty = spark.createDataFrame([], "_id string, user bigint, movie bigint, title string, prediction double")
    row = report.store_summary(empty).collect()
    assert len(row) == 1 and row[0].n_rows == 0 and row[0].sample_id is None


def test_store_summary_sample_is_one_real_row(spark):
    from tests.conftest import tables
    from cinescope.plans import predictions
    summary = predictions.store_summary(spark, tables("sf0.001")).collect()[0]
    store = predictions.dump_store(spark, tables("sf0.001"))
    assert summary.n_rows == store.count()
    match = store.where((store._id == summary.sample_id) & (store.user == summary.sample_user)
                        & (store.movie == summary.sample_movie) & (store.prediction == summary.sample_prediction))
    assert match.count() == 1


def test_global_positions_over_many_partitions(spark):
    from pyspark.sql import functions as F
    # Keys repeat (k) and are broken by id, over many input partitions.
    df = spark.range(0, 20000, 1, 13).select((F.col("id") * 7919 % 20000).alias("id"), (F.col("id") % 5).alias("k"))
    got = report.global_positions(df, [F.desc("k"), F.asc("id")]).collect()
    want = sorted(((r.k, r.id) for r in df.collect()), key=lambda t: (-t[0], t[1]))
    by_pos = sorted(got, key=lambda r: r.position)
    assert [r.position for r in by_pos] == list(range(1, 20001))
    assert [(r.k, r.id) for r in by_pos] == want
