"""Session helpers: building a session and finding shared storage for job output.

Jobs that must write (clean tables, models, store snapshots, stream sinks and
checkpoints) write below the folder named by ``spark.checkpoint.dir``.  On a
cluster that folder is shared storage set by the deployment.  Only a local
session with no such setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

# Settings every job relies on: adaptive execution re-plans joins and splits
# skewed partitions at run time, and all times are read and written in UTC.
BASE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app_name: str = "cinescope", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the engine's base settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(BASE_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in BASE_CONF.items():
        spark.conf.set(key, value)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job output, from ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh temporary folder, which is
    then registered as its checkpoint folder.  A cluster session without it is
    an error, because a machine-local folder would not survive executor loss.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a shared folder before running cinescope jobs")
    root = tempfile.mkdtemp(prefix="cinescope-")
    spark.conf.set(CHECKPOINT_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``; runs never share or reuse a folder."""
    return f"{shared_root(spark)}/cinescope/{job}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, path: str, sort_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` once as Parquet and read it back, cutting its lineage.

    Used where a result feeds several later steps, so it is computed once and a
    lost executor re-reads files instead of recomputing the whole plan.  With
    ``sort_by`` each file is sorted by those columns, so filters on them skip
    row groups by their min/max statistics.
    """
    out = df.sortWithinPartitions(*sort_by) if sort_by else df
    out.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
