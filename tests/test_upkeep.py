"""Jobs that keep tables current: counts from the stream, shelves, erased users and broken files."""

from __future__ import annotations

import json
import os
from collections import Counter

import pytest

from cinescope.operators.runs import latest_unseen
from cinescope.plans import erasure, streams
from cinescope.plans.preparation import item_popularity
from cinescope.sources.tables import read_table
from cinescope.streaming.topic import TOPIC_SCHEMA
from tests.conftest import tables
from tests.test_stream_batches import cut, records


@pytest.mark.parametrize("share", [None, {0: (0.4, 0.8), 1: (0.2, 0.6)}])
def test_counts_follow_the_stream_whatever_the_batches(spark, tmp_path, share):
    folder = str(tmp_path / "tables")
    ratings = [("1", str(k % 4), "3.0", str(k)) for k in range(9)] + [("1", "77", "3.0", None)]
    spark.createDataFrame(ratings, "userId string, movieId string, rating string, timestamp string").write.parquet(f"{folder}/rating_rows.parquet")
    movies = [("1", "One", "a"), ("1", "Uno", "a"), ("2", "Two", "b")]
    spark.createDataFrame(movies, "movieId string, title string, genres string").write.parquet(f"{folder}/movie_rows.parquet")
    before = {r.item_id: r.n_ratings for r in item_popularity(spark, folder).collect()}
    for k, part in enumerate([records()] if share is None else cut(records(), share)):
        spark.createDataFrame(part, TOPIC_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/part{k}")
        file, = (f for f in os.listdir(f"{tmp_path}/part{k}") if f.endswith(".parquet"))
        os.rename(f"{tmp_path}/part{k}/{file}", f"{folder}/topic_records.parquet" + (f".{k}" if k else ""))
        got = streams.update_popularity(spark, folder, root=f"{tmp_path}/root", n=2).collect()
    events = Counter(json.loads(body)["movieId"] for body in {r[1] for r in records() if r[1] and b"} x" not in r[1] and b"999" not in r[1]})
    total = {k: before.get(k, 0) + events[k] for k in {*before, *events}}
    top = lambda counts: sorted(counts, key=lambda k: (-counts[k], k))[:2]
    assert sorted(map(tuple, got)) == sorted((k, n, events[k], k in top(before), k in top(total)) for k, n in total.items())


def test_shelves_hold_the_latest_run_without_rated_movies(spark):
    runs = spark.createDataFrame([
        ("a", 1, 5, "Old", 9.0, 10), ("b", 1, 1, None, 2.0, 20), ("c", 1, 1, "One", 2.5, 20), ("d", 1, 2, "Two", 2.5, 20), ("e", 1, 3, "Seen", 9.0, 20),
        ("f", 1, 4, None, 1.0, 20), ("g", 2, 3, "Seen", 1.0, 5), ("h", 2, 1, "One", 1.0, 4)], "entry_id string, user bigint, movie bigint, title string, prediction double, run_ts bigint")
    rated = spark.createDataFrame([(1, 3), (1, 3), (2, 3)], "user_id int, item_id int")
    got = sorted(map(tuple, latest_unseen(runs, rated).collect()))
    assert got == [(1, 1, "One", 2.5, 20, 1), (1, 2, "Two", 2.5, 20, 2), (1, 4, None, 1.0, 20, 3)]


def test_erased_users_leave_no_row_and_nobody_else_goes(spark, tmp_path):
    folder, users = tables("odd"), (10, 16)
    report = {r.table_name: r for r in erasure.erase_users(spark, folder, users, str(tmp_path / "once")).collect()}
    assert len(report) == 5 and sum(r.n_deleted for r in report.values()) > 0

    def is_named(body):
        try:
            message = json.loads(bytes(body or b"").decode())
        except ValueError:
            return False
        return isinstance(message, dict) and any(type(message.get(k)) is int and message[k] in users for k in ("user", "userId"))

    of = {"rating_rows": lambda r: (r.userId or "").strip().lstrip("+0") in {"10", "16"}, "user_factors": lambda r: r.id in users,
          "topic_records": lambda r: is_named(r.value), "score_store": lambda r: r.user in users, "score_runs": lambda r: r.user in users}
    for name, row in report.items():
        rows = read_table(spark, folder, name).collect()
        kept = [r for r in rows if not of[name](r)]
        assert (row.n_deleted, row.n_kept) == (len(rows) - len(kept), len(kept))
        assert Counter(map(str, kept)) == Counter(map(str, read_table(spark, str(tmp_path / "once"), name).collect()))
    again = erasure.erase_users(spark, str(tmp_path / "once"), users, str(tmp_path / "twice")).collect()
    assert {(r.table_name, r.n_deleted, r.n_kept) for r in again} == {(name, 0, r.n_kept) for name, r in report.items()}


def test_shelves_need_only_the_ids_of_ratings(spark, tmp_path):
    for name in ("score_runs", "rating_rows", "topic_records"):  # no catalogue
        (tmp_path / f"{name}.parquet").symlink_to(f"{tables('sf0.001')}/{name}.parquet")
    assert streams.unseen_recommendations(spark, str(tmp_path)).count() == streams.unseen_recommendations(spark, tables("sf0.001")).count() > 0
