"""A path-keyed table of word counts kept current by upserts.

The table holds one row per (path, word) for the current version of every
corpus file.  An upsert compares the table's (path, file_id) pairs with the
current catalog: rows of paths whose file was replaced or deleted are
removed, and only new or replaced files are counted.  Each upsert writes a
complete new snapshot folder next to the previous ones and the newest
complete snapshot is the table, so a stopped run leaves the previous
snapshot intact and a rerun recomputes the same snapshot (no double
counting).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from lexiflow.plans.corpus import Corpus
from lexiflow.plans.reports import file_counts
from lexiflow.session import fresh_location
from lexiflow.sources.sinks import path_exists

TARGET_SCHEMA = StructType([
    StructField("path", StringType()),
    StructField("file_id", LongType()),
    StructField("version", IntegerType()),
    StructField("word", StringType()),
    StructField("cnt", LongType()),
])

# Snapshot folders are numbered; a snapshot is complete once its marker exists.
SNAPSHOT = "snapshot={:08d}"


def _snapshots(spark: SparkSession, target: str) -> tuple[int | None, int]:
    """(newest complete snapshot or None, first unused snapshot number)."""
    n, complete = 0, None
    while path_exists(spark, f"{target}/{SNAPSHOT.format(n)}"):
        if path_exists(spark, f"{target}/{SNAPSHOT.format(n)}/_SUCCESS"):
            complete = n
        n += 1
    return complete, n


def _latest(spark: SparkSession, target: str) -> int | None:
    return _snapshots(spark, target)[0]


def read_target(spark: SparkSession, target: str) -> DataFrame:
    """The newest complete snapshot, or an empty table."""
    latest = _latest(spark, target)
    if latest is None:
        return spark.createDataFrame([], TARGET_SCHEMA)
    return spark.read.schema(TARGET_SCHEMA).parquet(f"{target}/{SNAPSHOT.format(latest)}")


def upsert_file_counts(c: Corpus, target: str) -> DataFrame:
    """Apply the current catalog to the count table at ``target``; return the new table."""
    spark = c.spark
    _, unused = _snapshots(spark, target)
    old = read_target(spark, target)
    current = c.files().select("path", "file_id", "version")
    held = old.select("path", "file_id").distinct()
    fresh = current.join(held, ["path", "file_id"], "left_anti")
    stale_paths = held.join(current.select("path", "file_id"), ["path", "file_id"], "left_anti").select("path")
    changed_paths = stale_paths.unionByName(fresh.select("path"))
    kept = old.join(changed_paths, "path", "left_anti")
    counted = (file_counts(c, fresh).join(fresh, "file_id")
               .select("path", "file_id", "version", "word", "cnt"))
    snapshot = f"{target}/{SNAPSHOT.format(unused)}"
    kept.unionByName(counted).write.mode("errorifexists").parquet(snapshot)
    return spark.read.schema(TARGET_SCHEMA).parquet(snapshot)


def current_file_counts_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Build the path-keyed count table, then apply the same catalog again.

    The second application finds nothing to change and yields the same rows.
    """
    c = Corpus(spark, root)
    target = fresh_location(spark, "file_counts")
    upsert_file_counts(c, target)
    return upsert_file_counts(c, target)
