"""Word-count reports over a table of whole documents.

A documents table holds one row per document with its full text and a
``source``.  The reports apply the same rules as the catalog reports: the
text is split into lines first (CRLF, CR or LF), so patterns anchor to a
line, then folded, stripped with the chosen pattern list, tokenized and
filtered by length and stop list.  The pattern and stop lists come from the
same folder of tables.

Plan shape: one scan of the text column, a generator per line and per
token, a partial count per word before the only shuffle, and the top-k
(a ``TakeOrderedAndProject`` for the corpus, a partial ``WindowGroupLimit``
for the per-source lists, so a source holding most rows still sends at most
k rows per map partition to its final task).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexiflow.operators.lines import to_lines
from lexiflow.plans import sql_common as S
from lexiflow.plans.corpus import DEFAULT_PATTERNS, DEFAULT_STOP, TOP_K, Corpus
from lexiflow.plans.text_reports import corpus_report, document_report


def document_lines(c: Corpus) -> DataFrame:
    """Every line of every document, with ``doc_id`` and ``source``."""
    docs = c.table("documents").select("doc_id", "source", "text")
    return to_lines(docs, "text").drop("line_pos")


def _rules(c: Corpus) -> dict:
    return {"patterns": c.patterns(DEFAULT_PATTERNS), "stop_words": c.stop(DEFAULT_STOP)}


def documents_top_words(spark: SparkSession, root: str) -> DataFrame:
    """Top 100 words over the text of all documents together."""
    c = Corpus(spark, root)
    return corpus_report(document_lines(c), k=TOP_K, **_rules(c))


def per_source_top_words(spark: SparkSession, root: str) -> DataFrame:
    """An independent top 100 for every source of the documents table."""
    c = Corpus(spark, root)
    return document_report(document_lines(c), "source", k=TOP_K, **_rules(c))


# ---------------------------------------------------------------- reference SQL (DuckDB)

DOCUMENTS_TOP_WORDS_SQL = S.DOCUMENT_WORDS_CTE + S.top_k_tail(TOP_K)

PER_SOURCE_TOP_WORDS_SQL = S.DOCUMENT_WORDS_CTE + """,
by_source AS (
  SELECT d.source, k.word FROM kept k JOIN (SELECT DISTINCT src_id, source FROM docs) d ON d.src_id = k.file_id
)""" + S.group_top_tail("source", TOP_K, "by_source")
