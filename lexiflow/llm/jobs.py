"""The steps applied to the tables of a folder, each a function of ``(spark, tables_dir)``.

A job names its step's production settings and reduces real outputs (token ids,
spans, item lists) to counts and digests, so that two runs can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiflow.llm.byte_bpe import encode_and_decode, read_ranks
from lexiflow.llm.centroids import centroid_digest, cluster_vectors
from lexiflow.llm.chat_format import canonical_turns, format_turns, read_spans, read_turns
from lexiflow.llm.decontamination import benchmark_hits
from lexiflow.llm.languages import fit_languages, label_languages
from lexiflow.llm.lexical_search import search
from lexiflow.llm.license_scan import find_licenses
from lexiflow.llm.line_quality import line_quality
from lexiflow.llm.near_duplicates import near_duplicates
from lexiflow.llm.repeated_passages import remove_repeats
from lexiflow.llm.secret_scan import find_secrets, fit_string_model, ordinary_identifiers, random_strings
from lexiflow.llm.toxicity import TOXIC_SCORE, fit_toxicity, score_toxicity

from lexiflow.llm.url_filter import judge_urls

# Hosts and folders judged by hand; the longest fitting rule decides.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def id_remainder(id_col: str, folds: int) -> Column:
    """The fold of a row: a checksum of its id as text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def byte_ranks() -> dict[bytes, int]:
    """The 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def _span_list(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds secrets, with counts by rule and a digest of the rules' spans."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs, fit_string_model(random_strings(spark), ordinary_identifiers(docs)))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")
    by_rule = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(_span_list(by_rule).cast("binary"), 256).alias("base_sha256"),
                        _span_list(F.col("secrets")).alias("spans"))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document, decode the ids, and give a digest of both."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return encode_and_decode(docs, byte_ranks()).select(
        "doc_id", F.expr("length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document repeat a benchmark passage, and of which items."""
    hits = benchmark_hits(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit", "n_items",
                       F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                       (F.col("n_hit") > 0).alias("contaminated"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of each document, on four-word shingles at 80 per cent."""
    return near_duplicates(table(spark, tables_dir, "documents"), shingle_words=4, percent=80)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a model that never saw the labels of a fourth of them."""
    docs, held_out = table(spark, tables_dir, "documents"), id_remainder("doc_id", 4) == 2
    model = fit_toxicity(docs, table(spark, tables_dir, "labels").where(~held_out))
    scored = score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations given one turn a row, and give digests of what reads back from the result.

    ``turns`` has ``conv_id, turn, role, text``.  Turns of a conversation are
    ordered by number, equal numbers by role and text; repeated rows stay.
    """
    ordered = F.transform(F.sort_array(F.collect_list(F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                                                               F.coalesce("text", F.lit("")).alias("content")))),
                          lambda t: F.struct(t["role"].alias("role"), t["content"].alias("content")))
    records = turns.groupBy("conv_id").agg(F.to_variant_object(F.struct(ordered.alias("messages"))).alias("record"))
    read = format_turns(canonical_turns(records)).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        read_spans(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page's URL, by rule or by its host's reputation.

    A page counts as bad when the labels mark the record of its id as toxic or of low quality.
    """
    labels = table(spark, tables_dir, "labels").groupBy(F.col("doc_id").alias("page_id")).agg(
        F.max((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("bad"))
    pages = table(spark, tables_dir, "pages").select("page_id", "url").join(labels, "page_id", "left")
    return judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts of every document, whether it stays, and a digest of its cleaned text; its source is its host."""
    found = line_quality(table(spark, tables_dir, "documents"))
    return found.withColumn("clean_sha256", F.sha2(F.col("clean_text").cast("binary"), 256)).drop("clean_text")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language with a model that never saw a fifth of them."""
    docs, held_out = table(spark, tables_dir, "documents"), F.coalesce(id_remainder("doc_id", 5) == 0, F.lit(False))
    model = fit_languages(docs.where(~held_out).select("text", "lang"))
    return label_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses named or quoted in every document, with the best coverage."""
    found = find_licenses(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.size("licenses").cast("bigint").alias("n_licenses"),
                        F.array_sort(F.array_distinct("licenses.license")).alias("licenses"),
                        F.coalesce(F.array_max("licenses.coverage"), F.lit(0.0)).alias("coverage"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every usable embedding, with the squared distances summed over clusters and over all."""
    found = cluster_vectors(table(spark, tables_dir, "embeddings"))
    sums = {r.cluster: r.inertia for r in found.vectors.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    clusters = spark.createDataFrame([(c, inertia, sum(sums.values()), centroid_digest(found.centroids[c]))
                                      for c, inertia in sums.items()],
                                     "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return found.vectors.withColumnRenamed("id", "vec_id").join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that fit each benchmark item best."""
    return search(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), k=20)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is left without strings of 200 bytes that occur again."""
    found = remove_repeats(table(spark, tables_dir, "documents").select("doc_id", "text"), length=200)
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                        F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
