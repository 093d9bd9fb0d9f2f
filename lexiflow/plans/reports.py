"""Word-count reports: corpus, per file, per group, and their variants.

Each public function takes ``(spark, tables_dir)`` and returns the report as
a DataFrame.  The corpus top 100 is the flagship: scan, pieces, text steps,
anti-join with the stop list, partial and final count per word, then a
``TakeOrderedAndProject`` of 100 rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiflow.operators import catalog as cat
from lexiflow.operators.counts import count_words, sum_counts, words_by_count
from lexiflow.operators.lines import union_corpora
from lexiflow.operators.ranking import label_ranks, positions, top_words, top_words_by
from lexiflow.plans import sql_common as S
from lexiflow.plans.corpus import TOP_K, Corpus, month_start

# Instant of the dated report (UTC wall clock).
AS_OF = "2025-01-01 00:00:00"


# ---------------------------------------------------------------- corpus-wide

def corpus_counts(c: Corpus, **opts) -> DataFrame:
    return count_words(c.words(**opts))


def corpus_top_words(spark: SparkSession, root: str) -> DataFrame:
    """Top 100 words of the current corpus by exact occurrence count."""
    return top_words(corpus_counts(Corpus(spark, root)), TOP_K).select("word", "cnt", "rnk")


def corpus_top_2000(spark: SparkSession, root: str) -> DataFrame:
    """Corpus top 2000, the same order and cut as the top 100."""
    return top_words(corpus_counts(Corpus(spark, root)), 2000).select("word", "cnt", "rnk")


def case_sensitive_top_words(spark: SparkSession, root: str) -> DataFrame:
    """Corpus top 100 without case folding."""
    counts = corpus_counts(Corpus(spark, root), case_sensitive=True)
    return top_words(counts, TOP_K).select("word", "cnt", "rnk")


def possessive_pattern_top_words(spark: SparkSession, root: str) -> DataFrame:
    """Corpus top 100 with the possessive pattern list, applied in list order."""
    counts = corpus_counts(Corpus(spark, root), patterns="possessive")
    return top_words(counts, TOP_K).select("word", "cnt", "rnk")


def margin_pattern_top_words(spark: SparkSession, root: str) -> DataFrame:
    """Corpus top 100 after the line-anchored margin list, then the punctuation list."""
    c = Corpus(spark, root)
    counts = corpus_counts(c, patterns=c.patterns("margins") + c.patterns("punct"))
    return top_words(counts, TOP_K).select("word", "cnt", "rnk")


def labelled_corpus_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Corpus top 100 with ``label`` = '<rnk>: <word>'."""
    return label_ranks(corpus_top_words(spark, root)).select("word", "cnt", "rnk", "label")


def corpus_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """The whole vocabulary with exact counts."""
    return corpus_counts(Corpus(spark, root)).select("word", "cnt")


def sorted_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """The whole vocabulary with its 1-based position in report order."""
    return positions(corpus_counts(Corpus(spark, root))).select("word", "cnt", "pos")


def count_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Words grouped by shared count, sorted by UTF-8 bytes."""
    return words_by_count(corpus_counts(Corpus(spark, root))).select("cnt", "words", "n_words")


def corpus_top_words_as_of(spark: SparkSession, root: str, at: str = AS_OF) -> DataFrame:
    """Corpus top 100 as the folder stood at instant ``at``."""
    c = Corpus(spark, root)
    files = cat.files_as_of(c.catalog, at, c.corpus_root)
    return top_words(count_words(c.words(files=files)), TOP_K).select("word", "cnt", "rnk")


def union_collections_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Top 100 over the comedies and the comedies plus tragedies, as one corpus.

    Each input is its own set of lines; the union keeps both copies of
    shared lines, and lines never run together.
    """
    c = Corpus(spark, root)
    files = c.files()
    a = c.words(files=files.where(F.col("collection") == "comedies"))
    b = c.words(files=files.where(F.col("collection").isin("comedies", "tragedies")))
    return top_words(count_words(union_corpora(a, b)), TOP_K).select("word", "cnt", "rnk")


def stop_list_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Corpus top 100 under every stop list, ``rnk`` per list.

    The text is counted once without any stop list.  Each word then goes to
    every list that does not hold it, and one ranking by list follows.
    """
    c = Corpus(spark, root)
    entries = c.table("stop_words").select("list_name", "word")
    holding = entries.groupBy("word").agg(F.collect_set("list_name").alias("held_by"))
    names = F.array(*(F.lit(r.list_name) for r in entries.select("list_name").distinct().orderBy("list_name").collect()))
    free = F.array_except(names, F.coalesce("held_by", F.array().cast("array<string>")))
    counts = count_words(c.words(stop=None)).join(holding, "word", "left")
    return top_words_by(counts.select(F.explode(free).alias("list_name"), "word", "cnt"), ["list_name"], TOP_K).select(
        "list_name", "word", "cnt", "rnk")


# ---------------------------------------------------------------- per file

def file_counts(c: Corpus, files: DataFrame | None = None, **opts) -> DataFrame:
    return count_words(c.words(files=files, **opts), by=("file_id",))


def per_file_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Exact counts of every word in every current file."""
    return file_counts(Corpus(spark, root)).select("file_id", "word", "cnt")


def per_file_top_words(spark: SparkSession, root: str) -> DataFrame:
    """Top 100 words of every current file, ``rnk`` per file."""
    return top_words_by(file_counts(Corpus(spark, root)), ["file_id"], TOP_K).select(
        "file_id", "word", "cnt", "rnk")


# ---------------------------------------------------------------- per group

def _group_top(c: Corpus, key: str, k: int = TOP_K, **opts) -> DataFrame:
    counts = count_words(c.words(attrs=(key,), **opts), by=(key,))
    return top_words_by(counts, [key], k).select(key, "word", "cnt", "rnk")


def per_collection_top_words(spark: SparkSession, root: str) -> DataFrame:
    """Top 100 words of each collection (null collection is its own group)."""
    return _group_top(Corpus(spark, root), "collection")


def per_language_top_words(spark: SparkSession, root: str) -> DataFrame:
    """Top 100 words per catalog language with the four-language stop list."""
    return _group_top(Corpus(spark, root), "lang", stop="multi")


def monthly_top_words(spark: SparkSession, root: str) -> DataFrame:
    """Top 20 words per calendar month of file modification."""
    c = Corpus(spark, root)
    files = c.files().withColumn("month", month_start("modified_at"))
    counts = count_words(c.words(files=files, attrs=("month",)), by=("month",))
    return top_words_by(counts, ["month"], 20).select("month", "word", "cnt", "rnk")


def collection_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Collection totals as sums of per-file counts (64-bit)."""
    c = Corpus(spark, root)
    per_file = file_counts(c).join(c.files().select("file_id", "collection"), "file_id")
    return sum_counts(per_file, by=("collection",)).select("collection", "word", "cnt")



# ---------------------------------------------------------------- reference SQL (DuckDB)

CORPUS_TOP_WORDS_SQL = S.WORDS_CTE + S.top_k_tail(100)
CORPUS_TOP_2000_SQL = S.WORDS_CTE + S.top_k_tail(2000)
CASE_SENSITIVE_TOP_WORDS_SQL = S.WORDS_CASE_SENSITIVE_CTE + S.top_k_tail(100)
POSSESSIVE_PATTERN_TOP_WORDS_SQL = S.WORDS_POSSESSIVE_CTE + S.top_k_tail(100)
MARGIN_PATTERN_TOP_WORDS_SQL = S.WORDS_MARGINS_CTE + S.top_k_tail(100)
LABELLED_CORPUS_RANKS_SQL = S.WORDS_CTE + """,
top AS (""" + S.top_k_tail(100) + """)
SELECT word, cnt, rnk, rnk::VARCHAR || ': ' || word AS label FROM top"""
CORPUS_WORD_COUNTS_SQL = S.WORDS_CTE + """
SELECT word, count(*)::BIGINT AS cnt FROM kept GROUP BY word"""
SORTED_VOCABULARY_SQL = S.WORDS_CTE + """
SELECT word, cnt, row_number() OVER (ORDER BY cnt DESC, word) AS pos
FROM (SELECT word, count(*)::BIGINT AS cnt FROM kept GROUP BY word)"""
COUNT_BUCKETS_SQL = S.WORDS_CTE + """
SELECT cnt, list(word ORDER BY word) AS words, count(*)::BIGINT AS n_words
FROM (SELECT word, count(*)::BIGINT AS cnt FROM kept GROUP BY word) GROUP BY cnt"""
CORPUS_TOP_WORDS_AS_OF_SQL = S.WORDS_AS_OF_CTE + S.top_k_tail(100)
UNION_COLLECTIONS_CORPUS_SQL = S.WORDS_CTE + """,
both_inputs AS (
  SELECT k.word FROM kept k JOIN c USING (file_id) WHERE c.collection = 'comedies'
  UNION ALL
  SELECT k.word FROM kept k JOIN c USING (file_id) WHERE c.collection IN ('comedies', 'tragedies')
)""" + S.top_k_tail(100, "both_inputs")
STOP_LIST_COMPARISON_SQL = S.LONG_TOKENS_CTE + """,
lists AS (SELECT DISTINCT list_name FROM stop_words),
per_list AS (
  SELECT l.list_name, k.word FROM kept k, lists l
  WHERE NOT EXISTS (SELECT 1 FROM stop_words s WHERE s.list_name = l.list_name AND s.word = k.word)
)""" + S.group_top_tail("list_name", 100, "per_list")
PER_FILE_WORD_COUNTS_SQL = S.WORDS_CTE + """
SELECT file_id, word, count(*)::BIGINT AS cnt FROM kept GROUP BY file_id, word"""
PER_FILE_TOP_WORDS_SQL = S.WORDS_CTE + S.group_top_tail("file_id", 100, "kept")
PER_COLLECTION_TOP_WORDS_SQL = S.WORDS_CTE + """,
grouped AS (SELECT c.collection, k.word FROM kept k JOIN c USING (file_id))""" + S.group_top_tail(
    "collection", 100, "grouped")
PER_LANGUAGE_TOP_WORDS_SQL = S.WORDS_MULTI_CTE + """,
grouped AS (SELECT c.lang, k.word FROM kept k JOIN c USING (file_id))""" + S.group_top_tail(
    "lang", 100, "grouped")
MONTHLY_TOP_WORDS_SQL = S.WORDS_CTE + """,
grouped AS (SELECT date_trunc('month', c.modified_at)::DATE AS month, k.word FROM kept k JOIN c USING (file_id))
""" + S.group_top_tail("month", 20, "grouped")
COLLECTION_WORD_COUNTS_SQL = S.WORDS_CTE + """
SELECT c.collection, k.word, count(*)::BIGINT AS cnt FROM kept k JOIN c USING (file_id)
GROUP BY c.collection, k.word"""
