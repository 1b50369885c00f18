"""The same records give the same results however they are cut into micro-batches."""

from __future__ import annotations

import os
from datetime import UTC, datetime, timedelta

import pytest

from cinescope.plans import streams
from cinescope.streaming.topic import TOPIC_SCHEMA

DAY = datetime(2026, 6, 1, tzinfo=UTC)


def event(movie, rating, at):
    return f'{{"userId":1,"movieId":{movie},"rating":{rating},"timestamp":{at}}}'.encode()


def records():
    """Made-up records of two partitions, the second running late: copies ten minutes and eight days apart,
    an earlier sighting that arrives later, late events, and timestamps in microseconds or beyond any date."""
    start = int(DAY.timestamp())
    rows = []
    for hour in range(0, 12):
        rows.append((0, DAY + timedelta(hours=hour), event(hour % 3, 4.0, start + 3600 * hour)))
        rows.append((1, DAY + timedelta(hours=hour, minutes=10), event(hour % 3, 4.0, start + 3600 * hour)))
        rows.append((1, DAY + timedelta(hours=hour, minutes=20), event(5, 2.5, start + 3600 * hour - 4 * 3600)))
    rows.append((0, DAY + timedelta(hours=13), event(7, 1.0, start + 9 * 3600)))
    rows.append((1, DAY + timedelta(hours=10, minutes=30), event(7, 1.0, start + 9 * 3600)))
    rows += [(p, DAY + timedelta(days=8, minutes=p), event(0, 4.0, start)) for p in (0, 1)]
    rows += [(0, DAY + timedelta(days=8, hours=1), event(9, 3.0, at)) for at in (start * 1_000_000, 2**63 - 1, -2**63, -5)]
    rows += [(1, DAY + timedelta(days=8, hours=2), body) for body in (None, None, b"{} x", b'{"userId":1,"movieId":2,"rating":1e999,"timestamp":5}')]
    offsets, out = {0: 0, 1: 0}, []
    for partition, time, value in sorted(rows, key=lambda r: (r[0], r[1])):
        out.append((None, value, "t", partition, offsets[partition], time, 0))
        offsets[partition] += 1
    return out


def cut(rows, share):
    """Three parts in offset order, in which the second partition is read less far than the first."""
    sizes = {p: sum(r[3] == p for r in rows) for p in (0, 1)}
    part = lambda r: sum(r[4] >= sizes[r[3]] * s for s in share[r[3]])
    return [[r for r in rows if part(r) == k] for k in range(3)]


def results(spark, folder, parts, **more):
    """Run each job over the parts, one micro-batch after another."""
    out = {}
    for job in (streams.land_rating_events, streams.stream_popularity_windows, streams.stream_late_events, streams.stream_dedup_redeliveries):
        tables = f"{folder}/{job.__name__}"
        os.makedirs(tables)
        for k, part in enumerate(parts):
            name = "topic_records.parquet" + (f".{k}" if k else "")
            spark.createDataFrame(part, TOPIC_SCHEMA).coalesce(1).write.parquet(f"{tables}/part{k}")
            file, = (f for f in os.listdir(f"{tables}/part{k}") if f.endswith(".parquet"))
            os.rename(f"{tables}/part{k}/{file}", f"{tables}/{name}")
            given = more if job in (streams.stream_popularity_windows, streams.stream_dedup_redeliveries) else {}
            got = job(spark, tables, root=f"{tables}/root", **given).collect()
        out[job.__name__] = sorted(map(str, got))
    return out


@pytest.fixture(scope="module")
def in_one_batch(spark, tmp_path_factory):
    return results(spark, str(tmp_path_factory.mktemp("one")), [records()])


def test_one_batch_follows_the_rules(in_one_batch):
    landed, kept = in_one_batch["land_rating_events"], in_one_batch["stream_dedup_redeliveries"]
    assert len(landed) == len(set(landed)) == 12 + 12 + 1 + 4
    assert len(in_one_batch["stream_late_events"]) == 12 + 2
    assert any("window_start=None" in row for row in in_one_batch["stream_popularity_windows"])
    assert len(kept) == len(records()) - 12 - 1


@pytest.mark.parametrize("share", [{0: (0.4, 0.8), 1: (0.2, 0.6)}, {0: (0.9, 0.95), 1: (0.1, 0.5)}])
def test_three_batches_give_the_same(spark, tmp_path, in_one_batch, share):
    assert results(spark, str(tmp_path), cut(records(), share)) == in_one_batch


def test_a_partition_may_first_be_read_after_another(spark, tmp_path, in_one_batch):
    parts = [[r for r in records() if r[3] == p] for p in (0, 1)]
    assert results(spark, str(tmp_path), parts, partitions=2) == in_one_batch
