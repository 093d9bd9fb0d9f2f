"""Pipeline stages over a table of documents, each ``(spark, docs, tables_dir)`` to documents.

A stage works on all rows it gets and returns whole rows with the columns it
got, except the last, which returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiflow.llm.byte_bpe import encode_and_decode
from lexiflow.llm.columns import free_name
from lexiflow.llm.decontamination import without_benchmark
from lexiflow.llm.jobs import byte_ranks, table
from lexiflow.llm.near_duplicates import keep_one_of_each
from lexiflow.llm.secret_scan import find_secrets, fit_string_model, ordinary_identifiers, random_strings, redact
from lexiflow.llm.toxicity import TOXIC_SCORE, fit_toxicity, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted to all labels, doesn't reject; all of them if no label fits a text."""
    score, model = free_name(docs, "toxicity"), fit_toxicity(docs, table(spark, tables_dir, "labels"))
    if not model.fitted:
        return docs
    scored = score_toxicity(docs, model, score_col=score)
    return scored.where(F.col(score) < TOXIC_SCORE).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates (five-word shingles, 80 per cent)."""
    return keep_one_of_each(docs, shingle_words=5, percent=80)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that repeat no passage of the benchmark."""
    return without_benchmark(docs, table(spark, tables_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by ``<secret>`` and ``n_chars`` brought up to date."""
    model = fit_string_model(random_strings(spark), ordinary_identifiers(docs))
    secrets = free_name(docs, "secrets")
    masked = find_secrets(docs, model, secrets_col=secrets).withColumn("text", redact(F.col("text"), F.col(secrets)))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, and whether decoding them gives its text back."""
    # Workers of the other stages stay alive beside these, so each keeps less.
    encoded = encode_and_decode(docs.select("doc_id", "lang", "source", "text"), byte_ranks(), cached=300_000)
    return encoded.select("doc_id", "lang", "source", F.expr("length(ids) div 4").alias("n_tokens"), "ids",
                          (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"))
