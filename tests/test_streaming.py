"""Streaming jobs against plain-Python versions, and restarts from the checkpoint."""

from __future__ import annotations

import calendar
import math
import os
import shutil
from collections import Counter, defaultdict
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from cinescope.plans import streams
from tests import brute
from tests.conftest import tables

HOUR = timedelta(hours=1)


def _landed_by_python(folder):
    firsts = {}
    for r in brute.records(f"{folder}/topic_records.parquet"):
        ev = brute.rating_event(r["value"])
        if ev is not None and (ev not in firsts or r["timestamp"] < firsts[ev]):
            firsts[ev] = r["timestamp"]
    return firsts


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_landed_events_match_python(spark, scale):
    folder = tables(scale)
    want = _landed_by_python(folder)
    got = streams.land_rating_events(spark, folder).collect()
    assert len(got) == len(want)
    for r in got:
        assert want[(r.user_id, r.item_id, float(r.rating), r.ts)] == r.first_seen


def test_windows_and_late_events_split_the_landed_events(spark):
    folder = tables("sf0.001")
    landed = _landed_by_python(folder)
    counts, sums, late = Counter(), defaultdict(float), {}
    for (u, m, rating, ts), first in landed.items():
        start = ts - ts % 3600
        # Parquet gives broker times as naive UTC datetimes.
        first_s = calendar.timegm(first.timetuple()) + first.microsecond / 1e6
        if first_s > start + 3600 + 3600:
            late[(u, m, rating, ts)] = math.floor(first_s - (start + 3600))
        else:
            counts[(start, m)] += 1
            sums[(start, m)] += rating
    windows = streams.stream_popularity_windows(spark, folder).collect()
    # Spark gives timestamps as naive local datetimes.
    got = {(int(r.window_start.timestamp()), r.item_id): r for r in windows}
    assert set(got) == set(counts)
    for key, r in got.items():
        assert r.n_events == counts[key] and math.isclose(r.mean_rating, sums[key] / counts[key], rel_tol=1e-9)
    late_rows = streams.stream_late_events(spark, folder).collect()
    assert {(r.user_id, r.item_id, float(r.rating), r.ts): r.lateness_s for r in late_rows} == late


def test_redeliveries_match_python(spark):
    folder = tables("odd")
    recs = sorted(brute.records(f"{folder}/topic_records.parquet"),
                  key=lambda r: (r["timestamp"], r["partition"], r["offset"]))
    last, kept = {}, set()
    for r in recs:
        k = (r["key"], r["value"])
        if r["value"] is None or k not in last or r["timestamp"] - last[k] > HOUR:
            kept.add((r["partition"], r["offset"]))
        if r["value"] is not None:
            last[k] = r["timestamp"]
    got = [(r.partition, r.offset) for r in streams.stream_dedup_redeliveries(spark, folder).collect()]
    assert len(got) == len(set(got))
    assert set(got) == kept


def test_rejects_and_model_error_match_python(spark):
    folder = tables("sf0.001")
    users, items = brute.factors(f"{folder}/user_factors.parquet"), brute.factors(f"{folder}/movie_factors.parquet")
    by_hour, errs = Counter(), defaultdict(list)
    for r in brute.records(f"{folder}/topic_records.parquet"):
        s = brute.score(r["value"], users, items)
        ts = r["timestamp"]
        by_hour[(ts.replace(minute=0, second=0, microsecond=0), s["status"])] += 1
        if s["status"] == "scored" and s["rating"] is not None:
            errs[ts.date()].append(s["rating"] - s["prediction"])
    got = {(r.hour_start.replace(tzinfo=None), r.status): r.n_records
           for r in streams.stream_rejects_by_reason(spark, folder).collect()}
    assert got == {(h.replace(tzinfo=None), s): n for (h, s), n in by_hour.items()}
    for r in streams.stream_model_error(spark, folder).collect():
        e = errs[r.day]
        assert r.n == len(e)
        assert math.isclose(r.rmse, math.sqrt(sum(x * x for x in e) / len(e)), rel_tol=1e-9)
        assert math.isclose(r.mae, sum(abs(x) for x in e) / len(e), rel_tol=1e-9)


def _split_topic(src_folder, dst_folder):
    os.makedirs(dst_folder, exist_ok=True)
    for name in ("user_factors", "movie_factors", "rating_rows", "movie_rows"):
        shutil.copy(f"{src_folder}/{name}.parquet", f"{dst_folder}/{name}.parquet")
    table = pq.read_table(f"{src_folder}/topic_records.parquet")
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), f"{dst_folder}/topic_records.parquet")
    return table.slice(half), table.num_rows


def test_restart_continues_without_loss_or_repeats(spark, tmp_path):
    folder = str(tmp_path / "tables")
    rest, total = _split_topic(tables("sf0.001"), folder)
    root = str(tmp_path / "scores")
    first = streams.stream_score_requests(spark, folder, root=root).count()
    assert first == total // 2
    pq.write_table(rest, f"{folder}/topic_records.parquet.part2")
    again = streams.stream_score_requests(spark, folder, root=root).collect()
    keys = [(r.partition, r.offset) for r in again]
    assert len(keys) == total and len(set(keys)) == total
    landed_root = str(tmp_path / "landed")
    streams.land_rating_events(spark, folder, root=landed_root)
    landed = streams.land_rating_events(spark, folder, root=landed_root).collect()
    assert len(landed) == len(_landed_by_python(tables("sf0.001")))
    for job in (streams.stream_console_echo, streams.stream_publish_scores):
        job_root = str(tmp_path / job.__name__)
        once = job(spark, folder, root=job_root).count()
        again = job(spark, folder, root=job_root).collect()
        keys = [(r.partition, r.offset) for r in again]
        assert len(keys) == len(set(keys)) == once


def test_recommendations_for_stream_users(spark):
    folder = tables("sf0.001")
    from cinescope.plans import serving
    users, items = brute.factors(f"{folder}/user_factors.parquet"), brute.factors(f"{folder}/movie_factors.parquet")
    served = set()
    for r in brute.records(f"{folder}/topic_records.parquet"):
        s = brute.score(r["value"], users, items)
        obj = brute.body(r["value"])
        if s["status"] == "scored" and obj.get("user") is not None and obj.get("movie") is not None:
            served.add(s["user_id"])
    got = streams.recommend_for_stream_users(spark, folder).collect()
    assert {r.user_id for r in got} == served
    batch = serving.popular_for_all_users(spark, folder).collect()
    want = Counter((r.user_id, r.item_id, r.title, r.prediction, r.rank) for r in batch if r.user_id in served)
    assert Counter((r.user_id, r.item_id, r.title, r.prediction, r.rank) for r in got) == want


def test_a_hot_message_is_marked_like_any_other(spark):
    from cinescope.streaming.redeliveries import mark_redeliveries
    from datetime import datetime
    base = datetime(2026, 6, 1)
    # Made-up records: one body sent 300 times a minute apart, plus a few others.
    rows = [(None, b'{"movie": 1, "user": 7}', "t", i % 3, i, base + timedelta(minutes=i), 0) for i in range(300)]
    rows += [(b"k", b"x", "t", 0, 1000, base, 0), (b"k", b"x", "t", 1, 1001, base + timedelta(hours=2), 0),
             (None, None, "t", 0, 1002, base, 0), (None, None, "t", 0, 1003, base, 0)]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, "
                                     "timestamp timestamp, timestampType int")
    marked = {r.offset: r.redelivery for r in mark_redeliveries(df).collect()}
    assert not marked[0] and all(marked[i] for i in range(1, 300))
    assert not marked[1000] and not marked[1001] and not marked[1002] and not marked[1003]


def test_jobs_on_an_empty_topic(spark, tmp_path):
    folder = str(tmp_path / "tables")
    os.makedirs(folder)
    src = tables("sf0.001")
    for name in ("user_factors", "movie_factors", "rating_rows", "movie_rows"):
        shutil.copy(f"{src}/{name}.parquet", f"{folder}/{name}.parquet")
    table = pq.read_table(f"{src}/topic_records.parquet")
    pq.write_table(table.slice(0, 0), f"{folder}/topic_records.parquet")
    for job in (streams.land_rating_events, streams.stream_popularity_windows, streams.stream_late_events,
                streams.stream_dedup_redeliveries, streams.stream_rejects_by_reason, streams.stream_model_error,
                streams.recommend_for_stream_users, streams.stream_score_requests):
        assert job(spark, folder).count() == 0
