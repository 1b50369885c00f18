"""Reading the rating topic, from Kafka or from files of records in the same shape.

Both give ``key, value, topic, partition, offset, timestamp, timestampType``.
Kafka needs the Spark Kafka connector on the classpath; files need nothing and
serve replays and tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TOPIC_SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, "
                "timestamp timestamp, timestampType int")
TOPIC_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]


def _folder_and_glob(path: str) -> tuple[str, str]:
    """A file source watches a folder; a single file is read through a glob with its folder as base."""
    if path.endswith(".parquet"):
        folder = path.rsplit("/", 1)[0]
        return folder, f"{path}*"
    return path, path


def read_topic_stream(spark: SparkSession, path: str | None = None, kafka: dict[str, str] | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic as an unbounded table, from Kafka options or from Parquet files of records.

    A Kafka stream stops if records expired before they were read, unless ``failOnDataLoss`` says otherwise.
    """
    if kafka is not None:
        reader = spark.readStream.format("kafka")
        opts = {"startingOffsets": "earliest", "failOnDataLoss": "true"}
        opts.update(kafka)
        for k, v in opts.items():
            reader = reader.option(k, v)
        return reader.load().select(*TOPIC_COLUMNS)
    if path is None:
        raise ValueError("give a records path or Kafka options")
    base, pattern = _folder_and_glob(path)
    reader = spark.readStream.schema(TOPIC_SCHEMA).option("basePath", base)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(pattern).select(*TOPIC_COLUMNS)


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """Topic records at rest, as a bounded table."""
    return spark.read.schema(TOPIC_SCHEMA).parquet(path).select(*TOPIC_COLUMNS)
