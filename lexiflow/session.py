"""Spark session settings and shared-folder helpers.

Jobs that stage tables, write reports or keep streaming state need a folder
every executor can reach.  That folder is the session's checkpoint directory
(``spark.checkpoint.dir``); the library never invents a machine-local one.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for: adaptive execution re-plans joins (a small
# side becomes a broadcast only when its measured size is under the threshold),
# coalesces small shuffle partitions and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    # A window or aggregate keeps its own exchange on all of its keys instead
    # of reusing a join's coarser partitioning: the line de-duplication then
    # spreads one very large file over all tasks, and the join before it
    # stays free to split a skewed file.
    "spark.sql.requireAllClusterKeysForDistribution": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "lexiflow",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by the session for checkpoints and staging."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; lexiflow needs a shared folder for "
            "staged tables, reports and streaming state")
    return root.rstrip("/")


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared root for one run of a job."""
    return f"{shared_root(spark)}/lexiflow/{name}-{uuid.uuid4().hex}"


@dataclass(frozen=True)
class StagedTable:
    """A table that this process wrote under the shared root."""

    df: DataFrame
    path: str

    def discard(self) -> None:
        """Delete its files, once nothing that is still to run reads it."""
        spark = self.df.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def stage(df: DataFrame, name: str) -> StagedTable:
    """Write ``df`` once as a parquet table under the shared root, to be read back and discarded later.

    Cuts the lineage of iterative jobs with a single job per step (a
    DataFrame checkpoint would compute the step twice unless cached) and
    survives the loss of executors, unlike a local checkpoint.
    """
    path = fresh_location(df.sparkSession, name)
    df.write.parquet(path)
    return StagedTable(df.sparkSession.read.parquet(path), path)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """A staged copy of ``df`` that stays, for results that are read lazily."""
    return stage(df, name).df
