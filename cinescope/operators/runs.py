"""Stored recommendation runs over time: a run is one user's rows with one run time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def run_movies(score_runs: DataFrame) -> DataFrame:
    """``user, run_ts, movie, prediction``: each movie of a run once, with its highest score.

    Several titles of a movie and runs appended again fall together here, before anything is joined.
    """
    return score_runs.groupBy("user", "run_ts", "movie").agg(F.max("prediction").alias("prediction"))


def user_history(score_runs: DataFrame) -> DataFrame:
    """``user_id, run_ts, run_no, n_movies, n_new, best_score`` of every run.

    A movie is new if its last appearance for the user is not the run just before.
    """
    movies = run_movies(score_runs)
    by_time, by_movie = Window.partitionBy("user").orderBy("run_ts"), Window.partitionBy("user", "movie").orderBy("run_ts")
    numbered = movies.select("user", "run_ts").distinct().withColumn("run_no", F.row_number().over(by_time))
    placed = movies.join(numbered, ["user", "run_ts"]).withColumn("_before", F.lag("run_no").over(by_movie))
    is_new = (F.coalesce("_before", F.lit(0)) < F.col("run_no") - 1).cast("long")
    return (placed.groupBy(F.col("user").alias("user_id"), "run_ts", "run_no")
            .agg(F.count("*").alias("n_movies"), F.sum(is_new).alias("_new"), F.max("prediction").alias("best_score"))
            .select("user_id", "run_ts", "run_no", "n_movies", F.when(F.col("run_no") > 1, F.col("_new")).alias("n_new"), "best_score"))


def rating_outcomes(events: DataFrame, score_runs: DataFrame) -> DataFrame:
    """Each rating event with the user's latest run up to its time and what that run predicted for the movie.

    Events and runs of a user are merged in time order, so the latest run is carried forward
    to the events after it and no event meets more than one run.
    """
    movies = run_movies(score_runs)
    columns = ["user_id", "item_id", "rating", "ts"]
    runs = movies.select(F.col("user").alias("user_id"), F.col("run_ts").alias("ts"), F.col("run_ts").alias("_run")).distinct()
    merged = events.select(*columns).withColumn("_is_event", F.lit(1)).unionByName(runs.withColumn("_is_event", F.lit(0)), allowMissingColumns=True)
    so_far = Window.partitionBy("user_id").orderBy("ts", "_is_event").rowsBetween(Window.unboundedPreceding, 0)
    dated = merged.withColumn("run_ts", F.last("_run", ignorenulls=True).over(so_far)).where("_is_event = 1").select(*columns, "run_ts")
    scores = movies.toDF("user_id", "run_ts", "item_id", "prediction")
    return (dated.join(scores, ["user_id", "run_ts", "item_id"], "left")
            .select(F.col("user_id").cast("int"), "item_id", "rating", "ts", "run_ts", "prediction"))


def latest_unseen(runs: DataFrame, rated: DataFrame) -> DataFrame:
    """``user_id, item_id, title, prediction, run_ts, rank``: each user's latest run without the movies in ``rated``.

    A movie that the run holds several times counts once, with its highest prediction.
    """
    latest = runs.groupBy("user").agg(F.max("run_ts").alias("run_ts"))
    movies = (runs.join(latest, ["user", "run_ts"]).groupBy(F.col("user").alias("user_id"), F.col("movie").alias("item_id"), "run_ts")
              .agg(F.max("title").alias("title"), F.max("prediction").alias("prediction")))
    unseen = movies.join(rated.select(F.col("user_id").cast("bigint"), F.col("item_id").cast("bigint")).distinct(), ["user_id", "item_id"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("prediction"), "item_id"))
    return unseen.select("user_id", "item_id", "title", "prediction", "run_ts", rank.alias("rank"))
