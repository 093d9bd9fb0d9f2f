"""Approximate reports: bounded-memory top words, distinct counts, quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiflow.operators.counts import sum_counts
from lexiflow.operators.ranking import top_words
from lexiflow.operators.sketches import approx_distinct, approx_quantiles, frequent_words
from lexiflow.plans.audits import file_stats
from lexiflow.plans.corpus import TOP_K, Corpus
from lexiflow.plans.reports import file_counts

# Summary size: the over-count is at most N / 2048 < 0.0005 N.
COUNTERS = 2047


def approx_corpus_top_words(spark: SparkSession, root: str) -> DataFrame:
    """Corpus top 100 by Misra-Gries estimates (never below the true count)."""
    est = frequent_words(Corpus(spark, root).words(), COUNTERS)
    return top_words(est, TOP_K, count_col="est_cnt").select("word", "est_cnt", "rnk")


def approx_vocabulary_size(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct words (HyperLogLog++) and the exact number of occurrences."""
    words = Corpus(spark, root).words()
    return words.agg(F.approx_count_distinct("word", 0.01).cast("long").alias("distinct_words"),
                     F.count(F.lit(1)).cast("long").alias("occurrences"))


def approx_file_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Per current file: exact kept tokens and estimated distinct words."""
    c = Corpus(spark, root)
    words = c.words()
    per_file = words.groupBy("file_id").agg(
        F.count(F.lit(1)).cast("long").alias("kept_tokens"),
        F.approx_count_distinct("word", 0.01).cast("long").alias("distinct_words"))
    return (c.files().select("file_id").join(per_file, "file_id", "left")
            .select("file_id", F.coalesce("kept_tokens", F.lit(0)).cast("long").alias("kept_tokens"),
                    F.coalesce("distinct_words", F.lit(0)).cast("long").alias("distinct_words")))


def approx_file_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of kept words per file (zeros included)."""
    stats = file_stats(Corpus(spark, root))
    return approx_quantiles(stats, "kept_tokens", [0.5, 0.9, 0.99], ["p50", "p90", "p99"])


def approx_document_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of files holding each corpus top-2000 word."""
    c = Corpus(spark, root)
    per_file = file_counts(c)
    top = top_words(sum_counts(per_file), 2000).select("word")
    hits = per_file.join(top, "word", "left_semi")
    return approx_distinct(hits, "file_id", ["word"], 0.01, "est_files").select("word", "est_files")
