"""Message decoding, parsing and scoring against plain-Python rules, record by record."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import functions as F

from cinescope.functions.convert import to_rating
from cinescope.functions.messages import body, parsed_columns, rating_event_columns, utf8_text
from cinescope.operators.scoring import FactorModel
from cinescope.plans import messages, streams
from cinescope.streaming.scoring import score_messages, scored_messages_out
from tests import brute
from tests.conftest import tables

# Made-up messages for the test; the model is user 16 = [1.0, 0.5], movie 1 = [2.0, 3.0].
HAND_MESSAGES = [
    (b'{"movie": 1, "user": 16}', "scored", 3.5),
    (b'{"userId": 16, "movieId": 1, "rating": 4.2, "timestamp": 1700000000}', "scored", 3.5),
    (b'{"movie": 1, "user": 999}', "cold_start", None),
    (b'{"movie": 1}', "missing_id", None),
    (b'{"movie": 1, "user": "16"}', "malformed", None),
    (b'{"movie": 1, "user": 3000000000}', "malformed", None),
    (b'{"movie": 1.0, "user": 16}', "malformed", None),
    (b'{bad', "malformed", None),
    (b'\xff\xfe{"movie": 1}', "malformed", None),
    (None, "malformed", None),
    (b'[1, 2]', "malformed", None),
    (b'{\n  "user": 16,\n  "movie": 1,\n  "extra": [1]\n}', "scored", 3.5),
    (b'{"user": null, "movie": 1}', "missing_id", None),
]


def _records(spark, bodies):
    rows = [(None, b, "t", 0, i, None, 0) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, "
                                       "timestamp timestamp, timestampType int")


def _model(spark):
    users = spark.createDataFrame([(16, [1.0, 0.5])], "id bigint, features array<float>")
    items = spark.createDataFrame([(1, [2.0, 3.0])], "id bigint, features array<float>")
    return FactorModel(users, items)


def test_hand_written_messages(spark):
    got = score_messages(_records(spark, [m for m, _, _ in HAND_MESSAGES]), _model(spark)).orderBy("offset").collect()
    assert [r.status for r in got] == [s for _, s, _ in HAND_MESSAGES]
    assert [r.prediction for r in got] == [p for _, _, p in HAND_MESSAGES]
    assert got[1].rating == 4.2 and got[1].event_ts == 1700000000
    assert got[3].item_id == 1 and got[3].user_id is None


def test_published_scores_carry_body_fields(spark):
    out = scored_messages_out(_records(spark, [m for m, _, _ in HAND_MESSAGES]), _model(spark)).orderBy("offset")
    values = [json.loads(bytes(r.value)) for r in out.collect()]
    assert values[0] == {"movie": 1, "user": 16, "prediction": 3.5}
    assert values[1] == {"userId": 16, "movieId": 1, "rating": 4.2, "timestamp": 1700000000, "prediction": 3.5}
    assert values[2] == {"user": 16, "movie": 1, "prediction": 3.5}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_parse_matches_python_rules(spark, scale):
    folder = tables(scale)
    want = {(r["partition"], r["offset"]): brute.parse(r["value"]) for r in brute.records(f"{folder}/topic_records.parquet")}
    got = messages.parse_messages(spark, folder).collect()
    assert len(got) == len(want)
    for r in got:
        w = want[(r.partition, r.offset)]
        assert (r.shape, r.user_id, r.item_id, r.status, r.event_ts) == (
            w["shape"], w["user_id"], w["item_id"], w["status"], w["event_ts"]), (r, w)
        assert (r.rating is None and w["rating"] is None) or math.isclose(r.rating, w["rating"])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stream_scores_match_python_scoring(spark, scale):
    folder = tables(scale)
    users, items = brute.factors(f"{folder}/user_factors.parquet"), brute.factors(f"{folder}/movie_factors.parquet")
    want = {(r["partition"], r["offset"]): brute.score(r["value"], users, items)
            for r in brute.records(f"{folder}/topic_records.parquet")}
    got = streams.stream_score_requests(spark, folder).collect()
    assert len(got) == len(want)
    for r in got:
        w = want[(r.partition, r.offset)]
        assert (r.status, r.user_id, r.item_id, r.prediction) == (w["status"], w["user_id"], w["item_id"],
                                                                   w["prediction"]), (r, w)


def test_decode_replaces_invalid_bytes(spark):
    folder = tables("odd")
    want = {(r["partition"], r["offset"]): (None if r["key"] is None else r["key"].decode("utf-8", "replace"),
                                           None if r["value"] is None else r["value"].decode("utf-8", "replace"))
            for r in brute.records(f"{folder}/topic_records.parquet")}
    for r in messages.decode_records(spark, folder).collect():
        assert (r.key_text, r.value_text) == want[(r.partition, r.offset)]
    df = spark.createDataFrame([(b"ok \xe2\x82",), (b"\xff\xfeabc",), (None,)], "v binary")
    assert [r[0] for r in df.select(utf8_text("v")).collect()] == ["ok �", "��abc", None]


def test_serialized_predictions_round_trip(spark):
    folder = tables("sf0.001")
    rows = {r["_id"]: r for r in brute.records(f"{folder}/score_store.parquet")}
    for r in messages.serialize_messages(spark, folder).collect():
        doc = json.loads(bytes(r.value).decode("utf-8"))
        src = rows[r._id]
        expected = {"user": src["user"], "movie": src["movie"], "prediction": src["prediction"]}
        if src["title"] is not None:
            expected["title"] = src["title"]
        assert doc == expected


def test_published_rating_events(spark):
    folder = tables("sf0.001")
    out = messages.publish_rating_events(spark, folder).collect()
    assert len(out) == __import__("cinescope.plans.preparation", fromlist=["x"]).clean_ratings(spark, folder).count()
    for r in out[:500]:
        assert r.key is None
        doc = json.loads(bytes(r.value))
        assert set(doc) <= {"userId", "movieId", "rating", "timestamp"}
        assert doc["userId"] == r.user_id and doc["movieId"] == r.item_id
        assert math.isclose(doc["rating"], r.rating, rel_tol=1e-6) and doc.get("timestamp") == r.ts


def test_odd_bodies_and_numbers(spark):
    # Made-up bodies: text after the object, two objects, and ratings beyond any float.
    bodies = {'{"user":16,"movie":1} junk': "malformed", '{"user":16,"movie":1}{"b":1}': "malformed", ' {"user":16,"movie":1}\n': "ok",
              '{"userId":1,"movieId":2,"rating":1e999,"timestamp":5}': "ok", "1,2": "malformed", "": "malformed"}
    rows = spark.createDataFrame([(b,) for b in bodies], "value string").select("value", body("value").alias("v"))
    parsed = rows.select("value", parsed_columns(F.col("v"))["status"].alias("status"),
                         rating_event_columns(F.col("v"))["is_event"].alias("is_event")).collect()
    assert {r["value"]: r.status for r in parsed} == bodies
    assert not any(r.is_event for r in parsed)
    assert spark.createDataFrame([("9" * 50,)], "x string").select(to_rating("x")).first()[0] is None
