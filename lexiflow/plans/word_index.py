"""A stored concordance: for every word, the files and lines where it occurs.

The index is sorted by word over all its files, and a small table says which
words each file spans, so a lookup opens only the files that can hold its word.
A new index is built beside the old one, which stays readable until then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiflow.plans import sql_common as S
from lexiflow.plans.corpus import Corpus
from lexiflow.session import fresh_location
from lexiflow.sources.versions import Versions


class NoIndex(LookupError):
    """No index has been published yet."""


def concordance(c: Corpus) -> DataFrame:
    """``word, file_id, cnt, lines``: occurrences in a file, and the numbers of the lines that hold the word."""
    # One aggregate only: one by line before it would hold nearly every occurrence of a task in memory.
    return c.words(positions=True).groupBy("word", "file_id").agg(
        F.count(F.lit(1)).alias("cnt"), F.sort_array(F.collect_set("line_no")).alias("lines"))


def build_index(c: Corpus, store: Versions) -> None:
    """Build a new index from the current corpus and switch readers to it."""
    folder = store.new()
    # Both columns set the ranges, so a word in very many files spreads over several.
    (concordance(c).repartitionByRange("word", "file_id").sortWithinPartitions("word", "file_id")
     .write.parquet(f"{folder}/index"))
    (c.spark.read.parquet(f"{folder}/index").select("word", F.col("_metadata.file_path").alias("path"))
     .groupBy("path").agg(F.min("word").alias("first"), F.max("word").alias("last"))
     .write.parquet(f"{folder}/spans"))
    store.publish(folder)


def read_index(store: Versions) -> DataFrame:
    """The whole current index."""
    if (folder := store.current()) is None:
        raise NoIndex(store.root)
    return store.spark.read.parquet(f"{folder}/index")


def look_up(store: Versions, word: str) -> DataFrame:
    """The index rows of one word, read from the files that can hold it."""
    if (folder := store.current()) is None:
        raise NoIndex(store.root)
    spans = store.spark.read.parquet(f"{folder}/spans").where(F.lit(word).between(F.col("first"), F.col("last")))
    paths = [row.path for row in spans.select("path").collect()]
    index = store.spark.read.schema("word string, file_id bigint, cnt bigint, lines array<bigint>")
    return (index.parquet(*paths) if paths else store.spark.createDataFrame([], read_index(store).schema)).where(F.col("word") == word)


def word_index(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the concordance of the current corpus; returns the stored rows."""
    store = Versions(spark, fresh_location(spark, "word-index"))
    build_index(Corpus(spark, root), store)
    return read_index(store)


# ---------------------------------------------------------------- reference SQL (DuckDB)

WORD_INDEX_SQL = S.WORDS_CTE + """
SELECT word, file_id, count(*)::BIGINT AS cnt, list(DISTINCT line_no ORDER BY line_no) AS lines
FROM kept GROUP BY word, file_id"""
