"""Report runs that write ``word<TAB>count`` files, and the path-keyed count table.

A full run counts every (file, word) once, derives both the per-file and
the corpus list from that single aggregate, stages the combined result as a
parquet table in the output location (cutting the lineage, so the text is
read once however many sinks follow), then writes the text files from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiflow.operators import catalog as cat
from lexiflow.operators.counts import sum_counts
from lexiflow.operators.ranking import top_words, top_words_by
from lexiflow.plans import sql_common as S
from lexiflow.plans.corpus import TOP_K, Corpus
from lexiflow.plans.reports import corpus_counts, file_counts, per_collection_top_words
from lexiflow.session import fresh_location
from lexiflow.sources.sinks import (read_written_lines, refuse_existing, write_counts,
                                    write_counts_by)

REPORT_COLS = ["scope", "file_id", "word", "cnt", "rnk"]
COMEDIES = "/srv/corpus/comedies"


class NoEligibleFiles(ValueError):
    """A report folder holds no current corpus file."""


def both_reports(c: Corpus, files: DataFrame | None = None, k: int = TOP_K) -> DataFrame:
    """Per-file and corpus top-k from one per-file count."""
    per_file = file_counts(c, files)
    documents = top_words_by(per_file, ["file_id"], k).select(
        F.lit("document").alias("scope"), "file_id", "word", "cnt", "rnk")
    total = top_words(sum_counts(per_file), k).select(
        F.lit("total").alias("scope"), F.lit(None).cast("long").alias("file_id"), "word", "cnt", "rnk")
    return documents.unionByName(total)


def write_full_report(c: Corpus, out: str, files: DataFrame | None = None) -> DataFrame:
    """Run both reports and write them under ``out``.

    Layout: ``out/report`` (parquet, all rows), ``out/documents/file_id=<id>/``
    and ``out/total/``, each text file in rank order.  Fails when ``out``
    exists.  Returns the staged rows.
    """
    spark = c.spark
    refuse_existing(spark, out)
    both_reports(c, files).write.mode("errorifexists").parquet(f"{out}/report")
    staged = spark.read.parquet(f"{out}/report")
    write_counts_by(staged.where(F.col("scope") == "document").select("file_id", "word", "cnt", "rnk"),
                    f"{out}/documents", ["file_id"])
    write_counts(staged.where(F.col("scope") == "total").select("word", "cnt", "rnk"), f"{out}/total")
    return staged.select(*REPORT_COLS)


def full_word_report(spark: SparkSession, root: str) -> DataFrame:
    """Both reports of one run from one read of the text, written as word/count files."""
    return write_full_report(Corpus(spark, root), fresh_location(spark, "full_report"))


def run_folder_report(c: Corpus, folder: str, out: str) -> DataFrame:
    """Both reports for the current files of one folder, written under ``out``."""
    files = cat.files_in_folder(c.files(), folder)
    if files.limit(1).count() == 0:
        raise NoEligibleFiles(f"no current corpus file in {folder!r}")
    return write_full_report(c, out, files)


def folder_full_report(spark: SparkSession, root: str, folder: str = COMEDIES) -> DataFrame:
    """Both reports for one corpus folder named at launch."""
    return run_folder_report(Corpus(spark, root), folder, fresh_location(spark, "folder_report"))


def export_corpus_top(c: Corpus, out: str) -> DataFrame:
    """Write the corpus top 100 as one file; return the file read back."""
    write_counts(top_words(corpus_counts(c), TOP_K), out)
    return read_written_lines(c.spark, out)


def export_corpus_top_tsv(spark: SparkSession, root: str) -> DataFrame:
    """The corpus top 100 as one headerless word<TAB>count file, read back."""
    return export_corpus_top(Corpus(spark, root), fresh_location(spark, "corpus_top"))


def export_per_collection(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Each collection's top 100 in its own folder; the files read back."""
    tops = per_collection_top_words(spark, root)
    write_counts_by(tops, out, ["collection"])
    return read_written_lines(spark, out, {"collection": "string"})


def export_per_collection_tsv(spark: SparkSession, root: str) -> DataFrame:
    """Each collection's top 100 as its own folder of word<TAB>count lines."""
    return export_per_collection(spark, root, fresh_location(spark, "collection_top"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_REPORT_TAIL = """,
pf AS (SELECT file_id, word, count(*)::BIGINT AS cnt FROM kept WHERE file_id IN (SELECT file_id FROM chosen)
       GROUP BY file_id, word),
docs AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY cnt DESC, word) AS rnk FROM pf)
         WHERE rnk <= 100),
total AS (SELECT * FROM (SELECT word, cnt, row_number() OVER (ORDER BY cnt DESC, word) AS rnk
                         FROM (SELECT word, sum(cnt)::BIGINT AS cnt FROM pf GROUP BY word)) WHERE rnk <= 100)
SELECT 'document' AS scope, file_id, word, cnt, rnk FROM docs
UNION ALL
SELECT 'total', NULL::BIGINT, word, cnt, rnk FROM total"""
FULL_WORD_REPORT_SQL = S.WORDS_CTE + """,
chosen AS (SELECT file_id FROM c)""" + _REPORT_TAIL
FOLDER_FULL_REPORT_SQL = S.WORDS_CTE + """,
chosen AS (SELECT file_id FROM c WHERE ndir = '/srv/corpus/comedies')""" + _REPORT_TAIL
EXPORT_CORPUS_TOP_TSV_SQL = S.WORDS_CTE + """,
top AS (""" + S.top_k_tail(100) + """)
SELECT rnk AS line_no, word || chr(9) || cnt::VARCHAR AS line FROM top"""
EXPORT_PER_COLLECTION_TSV_SQL = S.WORDS_CTE + """,
grouped AS (SELECT c.collection, k.word FROM kept k JOIN c USING (file_id)),
tops AS (""" + S.group_top_tail("collection", 100, "grouped") + """)
SELECT collection, rnk AS line_no, word || chr(9) || cnt::VARCHAR AS line FROM tops"""
CURRENT_FILE_COUNTS_UPSERT_SQL = S.WORDS_CTE + """
SELECT c.path, c.file_id, c.version, k.word, count(*)::BIGINT AS cnt
FROM kept k JOIN c USING (file_id) GROUP BY c.path, c.file_id, c.version, k.word"""
