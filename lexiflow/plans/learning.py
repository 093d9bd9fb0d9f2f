"""Jobs that learn from word counts: language and collection prediction,
topic clusters of files, and word centrality in the co-occurrence graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiflow.operators.models import (page_rank, predict_naive_bayes, spherical_kmeans, tfidf_vectors,
                                       train_naive_bayes)
from lexiflow.operators.ranking import positions
from lexiflow.plans.corpus import Corpus
from lexiflow.plans.reports import file_counts
from lexiflow.session import materialize

# Files with fewer word occurrences than this get no language prediction.
MIN_WORDS_FOR_LANGUAGE = 20
TOPIC_CLUSTERS = 8


def _doc_counts(per_file: DataFrame) -> DataFrame:
    return per_file.select(F.col("file_id").alias("doc"), "word", "cnt")


def classify_files(per_file: DataFrame, labels: DataFrame, min_words: int = 1) -> DataFrame:
    """Train on (file_id, label) rows and predict a label for every file of ``per_file``.

    Training and prediction read the counts several times, so they are written once.
    """
    docs = materialize(_doc_counts(per_file), "classified_counts")
    model = train_naive_bayes(docs, labels.select(F.col("file_id").alias("doc"), "label"))
    sizes = docs.groupBy("doc").agg(F.sum("cnt").alias("n")).where(F.col("n") >= min_words)
    return predict_naive_bayes(docs.join(sizes.select("doc"), "doc", "left_semi"), model)


def language_identification(spark: SparkSession, root: str) -> DataFrame:
    """Predict a language for every current file with at least 20 words (naive Bayes)."""
    c = Corpus(spark, root)
    per_file = file_counts(c, stop="multi")
    labels = c.files().where(F.col("lang").isNotNull()).select("file_id", F.col("lang").alias("label"))
    return classify_files(per_file, labels, MIN_WORDS_FOR_LANGUAGE).select(
        F.col("doc").alias("file_id"), F.col("label").alias("predicted_lang"))


def collection_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Predict each current file's collection from its word counts.

    Trained on files with a known collection; files of the unsorted inbox
    (null collection) get a prediction too.
    """
    c = Corpus(spark, root)
    files = c.files()
    labels = files.where(F.col("collection").isNotNull()).select(
        "file_id", F.col("collection").alias("label"))
    predicted = classify_files(file_counts(c), labels)
    return (predicted.select(F.col("doc").alias("file_id"), F.col("label").alias("predicted_collection"),
                             F.col("score"))
            .join(files.select("file_id", "collection"), "file_id")
            .select("file_id", "collection", "predicted_collection", "score"))


def file_topic_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Group current files into topic clusters by spherical k-means on tf-idf vectors."""
    c = Corpus(spark, root)
    clusters = spherical_kmeans(tfidf_vectors(_doc_counts(file_counts(c))), TOPIC_CLUSTERS)
    # Files without words are in the first cluster, like files unlike all clusters.
    return c.files().select("file_id").join(clusters.withColumnRenamed("doc", "file_id"), "file_id", "left").select(
        "file_id", F.coalesce("cluster", F.lit(0)).alias("cluster"), F.coalesce("similarity", F.lit(0.0)).alias("similarity"))


def word_cooccurrence_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Words ranked by PageRank centrality; all words on a line are linked with each other."""
    c = Corpus(spark, root)
    scores = page_rank(c.words(positions=True).withColumnRenamed("word", "node").withColumn("n", F.lit(1)),
                       by=("file_id", "line_no", "piece_no"))
    # Only the columns that decide the order: both reads of the ranges in ``positions`` are then one exchange.
    ranked = positions(scores.select(F.col("node").alias("word"), "score"), pos_col="rnk", count_col="score")
    counts = scores.select(F.col("node").alias("word"), F.col("n").alias("cnt"))
    return ranked.join(counts, "word").select("word", "score", "cnt", "rnk")
