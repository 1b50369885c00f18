"""Versions of the factor model, and a log that names the one being served.

A version is a folder with the two factor tables, and is never changed.  The log has one
row for every switch, and the last one holds.  A switch adds one small file, so jobs see either
the old version or the new one, and an earlier version can be served again at any time.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinescope.sources.tables import MOVIE_FACTORS, USER_FACTORS, table_path

LOG_SCHEMA = "number bigint, version string"


def save_version(users: DataFrame, items: DataFrame, registry: str) -> str:
    """Write the factor tables as a new version, which is not served yet, and return its folder."""
    version = f"{registry}/versions/{uuid.uuid4().hex[:12]}"
    for table, name in ((users, USER_FACTORS), (items, MOVIE_FACTORS)):
        table.select("id", "features").write.parquet(table_path(version, name))
    return version


def switches(spark: SparkSession, registry: str) -> DataFrame | None:
    """``number, version`` of every switch, or None if the folder has no versions."""
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(f"{registry}/log")
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _last(log: DataFrame | None) -> tuple[int, str | None]:
    row = None if log is None else log.orderBy(F.desc("number")).first()
    return (0, None) if row is None else (row.number, row.version)


def served_version(spark: SparkSession, registry: str) -> str | None:
    """The folder of the version being served, or None if there is none."""
    return _last(switches(spark, registry))[1]


def serve(spark: SparkSession, registry: str, version: str) -> None:
    """Switch to a version; one job at a time may do so."""
    number = _last(switches(spark, registry))[0] + 1
    spark.createDataFrame([(number, version)], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{registry}/log")


def restore_previous(spark: SparkSession, registry: str) -> str:
    """Serve the version again that was served before the present one, and return its folder."""
    log = switches(spark, registry)
    present = _last(log)[1]
    previous = None if log is None else _last(log.where(F.col("version") != present))[1]
    if previous is None:
        raise ValueError(f"no earlier model version in {registry}")
    serve(spark, registry, previous)
    return previous
