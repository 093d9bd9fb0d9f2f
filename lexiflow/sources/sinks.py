"""Tab-separated report files: ``word<TAB>count`` lines in rank order.

Reports are written with the text writer, never the CSV writer, so words
holding quotes, commas or the text ``null`` are written unchanged.  Every
sink refuses an existing output path.  Sinks only ever receive ranked,
already cut lists (k rows per group), so the single-partition steps below
move at most k rows per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexiflow.functions.text import count_line


class OutputExists(FileExistsError):
    """The output location of a report already exists."""


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def refuse_existing(spark: SparkSession, path: str) -> None:
    if path_exists(spark, path):
        raise OutputExists(f"output location {path!r} already exists")


def write_counts(ranked: DataFrame, path: str, rank_col: str = "rnk") -> None:
    """Write one headerless ``word<TAB>count`` file, lines in rank order."""
    refuse_existing(ranked.sparkSession, path)
    (ranked.repartition(1).sortWithinPartitions(rank_col)
     .select(count_line().alias("value"))
     .write.mode("errorifexists").text(path))


def write_counts_by(ranked: DataFrame, path: str, by: list[str], rank_col: str = "rnk") -> None:
    """One folder per value of ``by`` (null included), each file in rank order."""
    refuse_existing(ranked.sparkSession, path)
    (ranked.repartition(*by).sortWithinPartitions(*by, rank_col)
     .select(*by, count_line().alias("value"))
     .write.mode("errorifexists").partitionBy(*by).text(path))


def read_written_lines(spark: SparkSession, path: str, by: dict[str, str] | None = None) -> DataFrame:
    """Read report files back: ``*by, line_no, line`` with line_no in file order.

    ``by`` maps partition columns to their types.  Line order is taken from
    the position of each line in its file (split start, then read order).
    """
    by = by or {}
    schema = ", ".join(["value string"] + [f"`{k}` {t}" for k, t in by.items()])
    raw = (spark.read.schema(schema).text(path)
           .select(*by.keys(), F.col("value").alias("line"),
                   F.col("_metadata.file_path").alias("_file"),
                   F.col("_metadata.file_block_start").alias("_start"),
                   F.monotonically_increasing_id().alias("_seq")))
    order = Window.partitionBy("_file").orderBy("_start", "_seq")
    return raw.withColumn("line_no", F.row_number().over(order).cast("long")).select(
        *by.keys(), "line_no", "line")
