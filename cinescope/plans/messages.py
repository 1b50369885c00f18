"""Batch jobs over messages: decoding and parsing topic records, and writing message bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinescope.functions.messages import prediction_json, rating_event_json, utf8_text
from cinescope.plans.preparation import clean_ratings
from cinescope.session import run_dir
from cinescope.streaming.scoring import parse_records
from cinescope.streaming.topic import read_topic
from cinescope.sources import store
from cinescope.sources.tables import SCORE_STORE, TOPIC_RECORDS, table_path


def decode_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``topic, partition, offset, key_text, value_text``: key and value bytes decoded as UTF-8."""
    records = read_topic(spark, table_path(tables_dir, TOPIC_RECORDS))
    return records.select("topic", "partition", "offset", utf8_text("key").alias("key_text"),
                          utf8_text("value").alias("value_text"))


def parse_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per record with its body's shape, typed ids, rating, event time and status (no model used)."""
    records = read_topic(spark, table_path(tables_dir, TOPIC_RECORDS))
    return parse_records(records).select("topic", "partition", "offset", "shape", "user_id", "item_id", "rating",
                                         "event_ts", "status")


def publish_rating_events(spark: SparkSession, tables_dir: str, kafka_out: dict | None = None,
                          out_path: str | None = None) -> DataFrame:
    """Clean ratings as keyless JSON rating-event messages, written to a topic or to files.

    Returns ``key, value, user_id, item_id, rating, ts`` of every message.
    """
    clean = clean_ratings(spark, tables_dir)
    messages = clean.select(F.lit(None).cast("binary").alias("key"), rating_event_json().alias("value"),
                            "user_id", "item_id", "rating", "ts")
    if kafka_out:
        writer = messages.select("key", "value").write.format("kafka")
        for k, v in kafka_out.items():
            writer = writer.option(k, v)
        writer.save()
        return messages
    path = out_path or f"{run_dir(spark, 'published-events')}/messages"
    messages.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def serialize_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``_id, value``: each stored prediction as a JSON message body (NULL titles left out)."""
    rows = store.scan(spark, table_path(tables_dir, SCORE_STORE))
    return rows.select("_id", prediction_json().alias("value"))
