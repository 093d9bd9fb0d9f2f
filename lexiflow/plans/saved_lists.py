"""Jobs over word/count lists saved by earlier runs.

Saved lists let a corpus ranking be estimated without re-reading the text.
Lists are truncated top-k lists, so merged counts are lower bounds of the
true counts: a word missing from a file's list may still occur there.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexiflow.operators.ranking import top_words
from lexiflow.plans import sql_common as S
from lexiflow.plans.corpus import TOP_K, Corpus
from lexiflow.session import fresh_location
from lexiflow.sources.saved import parse_saved_lines, read_count_files, split_saved_lines


def merge_saved(parsed: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top k of per-word sums of valid saved counts, with the number of lists.

    Two aggregates instead of a distinct count: per (word, list) first,
    then per word, both with map-side partial aggregation.
    """
    valid = parsed.where(F.col("status") == "valid")
    per_list = valid.groupBy("word", "list_id").agg(F.sum("cnt").alias("cnt"))
    per_word = per_list.groupBy("word").agg(
        F.sum("cnt").cast("long").alias("cnt"), F.count(F.lit(1)).cast("long").alias("lists"))
    return top_words(per_word, k).select("word", "cnt", "lists", "rnk")


def merge_saved_counts(spark: SparkSession, paths: list[str] | str, k: int = TOP_K) -> DataFrame:
    """Top k of per-word sums over saved ``word<TAB>count`` files, one list per file.

    Reads only the saved lists, never the text.  When the lists are truncated
    top-k lists the sums are lower bounds; ``lists`` tells how many files
    named each word.  Lines that are not ``word<TAB>count`` are left out.
    """
    parsed = read_count_files(spark, paths).withColumnRenamed("path", "list_id")
    return merge_saved(parsed, k)


def merge_saved_top_lists(spark: SparkSession, root: str) -> DataFrame:
    """Corpus top 100 from saved per-file lists (lower bounds), without the text."""
    saved = Corpus(spark, root).table("saved_lists").where(F.col("scope") == "document")
    return merge_saved(parse_saved_lines(saved))


def quarantine(saved: DataFrame, location: str) -> DataFrame:
    """Write valid lines to ``location/valid`` and the rest to ``location/quarantine``.

    Returns the classification of every line.
    """
    valid, bad = split_saved_lines(saved)
    valid.write.mode("errorifexists").parquet(f"{location}/valid")
    bad.write.mode("errorifexists").parquet(f"{location}/quarantine")
    return parse_saved_lines(saved).select("list_id", "line_no", "status", "word", "cnt")


def quarantine_saved_lines(spark: SparkSession, root: str) -> DataFrame:
    """Classify every saved line; keep valid ones typed and set the others aside."""
    saved = Corpus(spark, root).table("saved_lists")
    return quarantine(saved, fresh_location(spark, "saved_lines"))


def common_factor(counts: dict[int, int], share: float = 0.9) -> int | None:
    """The largest whole number that divides at least ``share`` of the positive counts, given with their repeats.

    It is the greatest common divisor of the counts it divides.  Taking the
    counts one by one, only divisors of those so far matter, each with the
    fewest counts left out on the way to it.
    """
    allowed = sum(counts.values()) - math.ceil(round(share * sum(counts.values()), 9))
    found = {0: 0}
    for count, times in sorted(counts.items()):
        after: dict[int, int] = {}
        for divisor, left_out in found.items():
            for new, out in ((math.gcd(divisor, count), left_out), (divisor, left_out + times)):
                if out <= allowed and out < after.get(new, allowed + 1):
                    after[new] = out
        found = after
    return max(found, default=0) or None


def audit_lists(parsed: DataFrame) -> DataFrame:
    """Whether each saved list is in report order, repeats words, or holds counts of text repeated n times.

    One row per ``list_id``, also for lists without a valid line.  ``factor`` is
    the largest number that divides nine tenths of the counts.
    """
    valid = F.col("status") == "valid"
    lists = parsed.groupBy("list_id").agg(F.count_if(valid).alias("entries"))
    repeats = (parsed.where(valid).groupBy("list_id", "word").count().where("count > 1")
               .groupBy("list_id").agg(F.count("*").alias("repeated_words")))
    before = Window.partitionBy("list_id").orderBy("line_no")
    last = parsed.where(valid).select("list_id", "word", "cnt", F.lag(F.struct("cnt", "word")).over(before).alias("last"))
    wrong = (last.where((F.col("cnt") > F.col("last.cnt")) | ((F.col("cnt") == F.col("last.cnt")) & (F.col("word") < F.col("last.word"))))
             .select("list_id").distinct().withColumn("in_order", F.lit(False)))

    def factors(batches):
        for batch in batches:
            found = [common_factor(dict(counts)) for counts in batch.column("counts").to_pylist(maps_as_pydicts=None)]
            yield pa.RecordBatch.from_arrays([batch.column("list_id"), pa.array(found, pa.int64())], ["list_id", "factor"])

    counts = parsed.where(valid & (F.col("cnt") > 0)).groupBy("list_id", "cnt").agg(F.count("*").alias("times"))
    factor = (counts.groupBy("list_id").agg(F.map_from_entries(F.collect_list(F.struct("cnt", "times"))).alias("counts"))
              .mapInArrow(factors, "list_id bigint, factor bigint"))
    return (lists.join(repeats, "list_id", "left").join(wrong, "list_id", "left").join(factor, "list_id", "left")
            .select("list_id", "entries", F.coalesce("repeated_words", F.lit(0)).cast("bigint").alias("repeated_words"),
                    F.coalesce("in_order", F.lit(True)).alias("in_order"), "factor"))


def audit_saved_reports(spark: SparkSession, root: str) -> DataFrame:
    """Check every saved list before it is used again."""
    return audit_lists(parse_saved_lines(Corpus(spark, root).table("saved_lists")))


# ---------------------------------------------------------------- reference SQL (DuckDB)

MERGE_SAVED_TOP_LISTS_SQL = "WITH" + S.SAVED_PARSE_CTE + """
SELECT word, cnt, lists, rnk FROM (
  SELECT word, cnt, lists, row_number() OVER (ORDER BY cnt DESC, word) AS rnk
  FROM (SELECT word, sum(cnt)::BIGINT AS cnt, count(DISTINCT list_id)::BIGINT AS lists
        FROM saved WHERE status = 'valid' AND scope = 'document' GROUP BY word))
WHERE rnk <= 100"""
QUARANTINE_SAVED_LINES_SQL = "WITH" + S.SAVED_PARSE_CTE + """
SELECT list_id, line_no, status, word, cnt FROM saved"""
