"""Word-count reports over any DataFrame with a text column.

These are the same jobs as the catalog reports, for inputs that are not a
catalog: a folder read with ``sources.textfiles.read_corpus``, a table of
documents, or any frame with one row per line.  ``by`` names the column that
identifies a document (for example ``doc``); every step is a DataFrame
transformation, so the plan is one scan, the text steps, one partial and
final aggregation and the ranking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiflow.operators.counts import count_words, sum_counts
from lexiflow.operators.ranking import top_words, top_words_by
from lexiflow.operators.tokens import words
from lexiflow.sources.sinks import refuse_existing, write_counts, write_counts_by
from lexiflow.sources.lists import read_pattern_file, read_stop_file, stop_words_from
from lexiflow.sources.textfiles import read_corpus


def _stop_frame(df: DataFrame, stop_words) -> DataFrame | None:
    if stop_words is None or isinstance(stop_words, DataFrame):
        return stop_words
    return stop_words_from(df.sparkSession, list(stop_words))


def text_words(df: DataFrame, text_col: str = "text", patterns: list[str] = (), stop_words=None,
               min_len: int = 3, case_sensitive: bool = False) -> DataFrame:
    """Kept word occurrences of ``df``: one ``word`` row per token, other columns carried.

    ``stop_words`` is a DataFrame with a ``word`` column or a list of words.
    """
    pieces = df.withColumnRenamed(text_col, "text") if text_col != "text" else df
    return words(pieces, list(patterns), _stop_frame(df, stop_words), min_len, case_sensitive)


def corpus_report(df: DataFrame, k: int = 100, **opts) -> DataFrame:
    """Top k words of all rows of ``df`` together: ``word``, ``cnt``, ``rnk``."""
    return top_words(count_words(text_words(df, **opts)), k).select("word", "cnt", "rnk")


def document_report(df: DataFrame, by: str, k: int = 100, **opts) -> DataFrame:
    """An independent top k for every value of ``by``: ``by``, ``word``, ``cnt``, ``rnk``."""
    counts = count_words(text_words(df.select(by, opts.get("text_col", "text")), **opts), by=(by,))
    return top_words_by(counts, [by], k).select(by, "word", "cnt", "rnk")


def full_report(df: DataFrame, by: str, out: str | None = None, k: int = 100, **opts) -> DataFrame:
    """Both reports from one count per (document, word), with a ``scope`` column.

    The corpus list is the sum of the per-document counts, so the text is
    tokenized once.  When ``out`` is given the rows are staged there as
    parquet and written as ``word<TAB>count`` files: ``out/documents/<by>=<value>/``
    and ``out/total/``.  ``out`` must not exist.
    """
    per_doc = count_words(text_words(df.select(by, opts.get("text_col", "text")), **opts), by=(by,))
    documents = top_words_by(per_doc, [by], k).select(
        F.lit("document").alias("scope"), F.col(by).cast("string").alias("doc"), "word", "cnt", "rnk")
    total = top_words(sum_counts(per_doc), k).select(
        F.lit("total").alias("scope"), F.lit(None).cast("string").alias("doc"), "word", "cnt", "rnk")
    both = documents.unionByName(total)
    if out is None:
        return both
    spark = df.sparkSession
    refuse_existing(spark, out)
    both.write.mode("errorifexists").parquet(f"{out}/report")
    staged = spark.read.parquet(f"{out}/report")
    write_counts_by(staged.where(F.col("scope") == "document")
                    .select(F.col("doc").alias(by), "word", "cnt", "rnk"), f"{out}/documents", [by])
    write_counts(staged.where(F.col("scope") == "total").select("word", "cnt", "rnk"), f"{out}/total")
    return staged


def folder_report(spark: SparkSession, folder: str, pattern_file: str, stop_file: str, out: str, k: int = 100) -> DataFrame:
    """Both reports for the ``.txt`` files of a folder, with the word lists read from files.

    Fails before it writes anything when the folder is missing or has no
    document, when a list file can't be read and when ``out`` exists.
    """
    refuse_existing(spark, out)
    return full_report(read_corpus(spark, folder), "doc", out=out, k=k, patterns=read_pattern_file(spark, pattern_file),
                       stop_words=read_stop_file(spark, stop_file))
