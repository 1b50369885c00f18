"""Plain-Python versions of the message rules, used to check the Spark jobs record by record."""

from __future__ import annotations

import json

import numpy as np
import pyarrow.parquet as pq

INT32 = (-(2 ** 31), 2 ** 31 - 1)


def is_int(x) -> bool:
    return isinstance(x, int) and not isinstance(x, bool)


def is_number(x) -> bool:
    return (isinstance(x, (int, float)) and not isinstance(x, bool))


def body(value):
    if value is None:
        return None
    try:
        obj = json.loads(bytes(value).decode("utf-8"), parse_constant=lambda _: (_ for _ in ()).throw(ValueError()))
    except (UnicodeDecodeError, ValueError):
        return None
    return obj if isinstance(obj, dict) else None


def parse(value) -> dict:
    obj = body(value)
    if obj is None:
        return dict(shape=None, user_id=None, item_id=None, rating=None, event_ts=None, status="malformed")
    shape = "request" if ("user" in obj or "movie" in obj) else ("event" if ("userId" in obj or "movieId" in obj) else None)

    def pick(a, b):
        if obj.get(a) is not None:
            return obj[a]
        return obj.get(b)

    u, m = pick("user", "userId"), pick("movie", "movieId")
    ok = lambda x: is_int(x) and INT32[0] <= x <= INT32[1]
    rating = float(obj["rating"]) if is_number(obj.get("rating")) else None
    ts = obj.get("timestamp") if is_int(obj.get("timestamp")) and -2 ** 63 <= obj["timestamp"] < 2 ** 63 else None
    if (u is not None and not ok(u)) or (m is not None and not ok(m)):
        return dict(shape=shape, user_id=None, item_id=None, rating=rating, event_ts=ts, status="malformed")
    status = "missing_id" if (u is None or m is None) else "ok"
    return dict(shape=shape, user_id=u, item_id=m, rating=rating, event_ts=ts, status=status)


def factors(path: str) -> dict:
    t = pq.read_table(path).to_pydict()
    return {i: np.asarray(f, dtype=np.float32) for i, f in zip(t["id"], t["features"])}


def score(value, users: dict, items: dict) -> dict:
    row = parse(value)
    row["prediction"] = None
    if row["status"] == "ok":
        u, v = users.get(row["user_id"]), items.get(row["item_id"])
        if u is None or v is None:
            row["status"] = "cold_start"
        else:
            row["status"] = "scored"
            row["prediction"] = float(np.float32(np.dot(u, v)))
    return row


def rating_event(value):
    obj = body(value)
    if obj is None:
        return None
    u, m, r, ts = obj.get("userId"), obj.get("movieId"), obj.get("rating"), obj.get("timestamp")
    if not (is_int(u) and INT32[0] <= u <= INT32[1] and is_int(m) and INT32[0] <= m <= INT32[1]):
        return None
    if not is_number(r) or not np.isfinite(r) or not is_int(ts):
        return None
    return (u, m, float(np.float32(r)), ts)


def records(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()
