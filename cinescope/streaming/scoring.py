"""Scoring topic messages with a factor model, for batch and streaming input alike.

Every record yields one row with a status instead of stopping the stream:
``malformed``, ``missing_id``, ``cold_start`` or ``scored``.  The factor tables
join as static sides of stream-static left joins; no state is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinescope.functions.messages import (COLD_START, OK, SCORED, field, body, has_value, parsed_columns,
                                          scored_message_json)
from cinescope.operators.joins import MAX_BROADCAST_ROWS, has_at_most
from cinescope.operators.scoring import FactorModel, dot

SCORED_COLUMNS = ["topic", "partition", "offset", "user_id", "item_id", "rating", "event_ts", "status", "prediction"]


def with_body(records: DataFrame) -> DataFrame:
    """Records plus ``body``, the value parsed once into a VARIANT."""
    return records.withColumn("body", body("value"))


def parse_records(records: DataFrame) -> DataFrame:
    """Record identity, broker time and body, plus the typed columns of the body and its status."""
    parsed = with_body(records)
    v = F.col("body")
    cols = parsed_columns(v)
    request_ids = has_value(field(v, "user")) & has_value(field(v, "movie"))
    return parsed.select("topic", "partition", "offset", "timestamp", "value", "body",
                         *[c.alias(n) for n, c in cols.items()],
                         F.coalesce(request_ids, F.lit(False)).alias("request_ids"))


def static_side(stream: DataFrame, static: DataFrame, key: str,
                max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Left-join a static table to a stream (or batch) on ``key``, broadcasting it when proven small."""
    if has_at_most(static, max_broadcast_rows):
        static = F.broadcast(static)
    return stream.join(static, key, "left")


def score_records(records: DataFrame, model: FactorModel) -> DataFrame:
    """Parsed records with final ``status`` and ``prediction`` (float dot product when scored)."""
    parsed = parse_records(records)
    rank = model.rank()
    joined = static_side(static_side(parsed, model.user_side(), "user_id"), model.item_side(), "item_id")
    known = F.col("user_features").isNotNull() & F.col("item_features").isNotNull()
    ok = F.col("status") == OK
    status = F.when(ok & known, SCORED).when(ok, COLD_START).otherwise(F.col("status"))
    prediction = F.when(ok & known, dot("user_features", "item_features", rank))
    keep = [c for c in parsed.columns if c != "status"]
    return joined.select(*keep, status.alias("status"), prediction.alias("prediction"))


def score_messages(records: DataFrame, model: FactorModel) -> DataFrame:
    """One row per record: ``topic, partition, offset, user_id, item_id, rating, event_ts, status, prediction``."""
    return score_records(records, model).select(*SCORED_COLUMNS)


def scored_messages_out(records: DataFrame, model: FactorModel) -> DataFrame:
    """``topic, partition, offset, value``: JSON messages for scored records, carrying their fields and prediction."""
    scored = score_records(records, model).where(F.col("status") == SCORED)
    return scored.select("topic", "partition", "offset",
                         scored_message_json(F.col("body"), "prediction", "shape").alias("value"))
