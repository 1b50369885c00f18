"""Dropping topic records that repeat an earlier message within an hour.

A record is a redelivery when the closest earlier record with the same key
and the same non-NULL value has a broker time at most the window before it.
A record is decided once every partition has been read past its broker time, as
until then an earlier copy may still arrive.  The records not decided yet and those of the
window before them are the only history kept; the rest falls away batch by batch.

Records are numbered in the order (key, value, broker time, partition,
offset) by range partitioning, and each is compared with the record numbered
just before it through an equi-join on the number.  A message repeated so
often that it holds a large share of all records therefore spreads over many
tasks instead of forming one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinescope.operators.report import global_positions
from cinescope.streaming.progress import advance
from cinescope.streaming.sinks import BatchTable
from cinescope.streaming.topic import TOPIC_COLUMNS, TOPIC_SCHEMA

REDELIVERY_WINDOW_SECONDS = 3600


def mark_redeliveries(records: DataFrame, window_seconds: int = REDELIVERY_WINDOW_SECONDS) -> DataFrame:
    """Records with ``redelivery``: an earlier equal (key, value) lies within the window (NULL keys equal)."""
    order = [F.asc_nulls_first("key"), F.asc("value"), F.asc("timestamp"), F.asc("partition"), F.asc("offset")]
    numbered = global_positions(records.where(F.col("value").isNotNull()), order, "_pos")
    previous = numbered.select((F.col("_pos") + 1).alias("_pos"), F.col("key").alias("_pkey"),
                               F.col("value").alias("_pvalue"), F.col("timestamp").alias("_pts"))
    same = F.col("_pkey").eqNullSafe(F.col("key")) & (F.col("_pvalue") == F.col("value"))
    recent = F.col("_pts") >= F.col("timestamp") - F.expr(f"INTERVAL {window_seconds} SECONDS")
    with_value = (numbered.join(previous, "_pos", "left")
                  .withColumn("redelivery", F.coalesce(same & recent, F.lit(False)))
                  .drop("_pos", "_pkey", "_pvalue", "_pts"))
    tombstones = records.where(F.col("value").isNull()).withColumn("redelivery", F.lit(False))
    return with_value.unionByName(tombstones)


HISTORY_SCHEMA = TOPIC_SCHEMA + ", decided boolean, redelivery boolean"


def redelivery_handler(kept: BatchTable, history: BatchTable, progress: BatchTable, partitions: int = 0,
                       window_seconds: int = REDELIVERY_WINDOW_SECONDS):
    """``foreachBatch`` handler writing the records that are decided not to be redeliveries."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        read_up_to = F.lit(advance(progress, batch, batch_id, partitions)[1]).cast("timestamp")
        records = batch.select(*TOPIC_COLUMNS).withColumn("decided", F.lit(False))
        previous = history.latest_before(spark, batch_id, HISTORY_SCHEMA)
        if previous is not None:
            records = records.unionByName(previous.select(*TOPIC_COLUMNS, "decided"))
        marked = mark_redeliveries(records, window_seconds).persist()
        ready = F.col("value").isNull() | F.coalesce(F.col("timestamp") < read_up_to, F.lit(False))
        kept.write(marked.where(~F.col("decided") & ready & ~F.col("redelivery")).select(*TOPIC_COLUMNS), batch_id)
        recent = F.coalesce(F.col("timestamp") >= read_up_to - F.expr(f"INTERVAL {window_seconds} SECONDS"), F.lit(True))
        history.write(marked.where(F.col("value").isNotNull() & recent)
                      .select(*TOPIC_COLUMNS, (F.col("decided") | ready).alias("decided"), "redelivery"), batch_id)
        marked.unpersist()

    return handle


def undecided(history: DataFrame) -> DataFrame:
    """Records of the newest history that would be kept if nothing more arrived."""
    return history.where(~F.col("decided") & ~F.col("redelivery")).select(*TOPIC_COLUMNS)
