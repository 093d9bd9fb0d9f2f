"""Word counts, count sums, document frequency and count buckets.

Every count is a hash aggregate with a map-side partial step, so what
crosses the network is at most one row per (key, word) per map partition.
Counts are 64-bit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_words(words: DataFrame, by: tuple[str, ...] | list[str] = (), word_col: str = "word") -> DataFrame:
    """Occurrences of each word (per ``by`` group): ``*by, word, cnt``."""
    return (words.groupBy(*by, word_col)
            .agg(F.count(F.lit(1)).cast("long").alias("cnt")))


def sum_counts(counts: DataFrame, by: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Add up partial counts per word (per ``by`` group); no cut-off."""
    return counts.groupBy(*by, "word").agg(F.sum("cnt").cast("long").alias("cnt"))


def document_frequency(file_counts: DataFrame, file_col: str = "file_id") -> DataFrame:
    """Per word: the number of files holding it and its total count."""
    return (file_counts.groupBy("word")
            .agg(F.count(F.col(file_col)).cast("long").alias("files"),
                 F.sum("cnt").cast("long").alias("cnt")))


# Leading characters that split one count's words into word-ordered parts.
BUCKET_PREFIX_CHARS = 2


def words_by_count(counts: DataFrame) -> DataFrame:
    """One row per distinct count with its words sorted by UTF-8 bytes.

    The bucket of rare counts can hold a large share of the vocabulary, so
    words are first grouped by (count, leading characters) and sorted in
    those smaller groups; the parts are then concatenated in prefix order,
    which is word order, without sorting the whole bucket in one task.
    """
    parts = (counts.withColumn("prefix", F.substring("word", 1, BUCKET_PREFIX_CHARS))
             .groupBy("cnt", "prefix")
             .agg(F.array_sort(F.collect_list("word")).alias("part")))
    return (parts.groupBy("cnt")
            .agg(F.array_sort(F.collect_list(F.struct("prefix", "part"))).alias("parts"))
            .select("cnt", F.flatten(F.col("parts.part")).alias("words"))
            .withColumn("n_words", F.size("words").cast("long")))
