"""The exact corpus top words from saved per-file top lists, with as little of the text as possible.

A full list hides only words that its file holds at most as often as its last
one, which bounds every count from above.  Three steps follow from that:

1. The saved counts give each word a lower bound, and the k-th of them a bar.
2. Files whose lists end at high counts are counted anew, as many as it takes
   until a word that no other list names stays under the bar.
3. Words that can still pass the bar are looked for in the files whose lists
   leave them open, and only those words are counted there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiflow.operators.counts import count_words
from lexiflow.operators.ranking import top_words
from lexiflow.plans.corpus import TOP_K, Corpus
from lexiflow.plans.reports import file_counts
from lexiflow.session import materialize


def _bar(counts: DataFrame, k: int) -> int:
    """The k-th largest count, or 1 with fewer words."""
    best = [row.cnt for row in counts.orderBy(F.desc("cnt")).limit(k).select("cnt").collect()]
    return best[-1] if len(best) == k else 1


def files_to_recount(ends: DataFrame, bar: int) -> int:
    """The end count above which files are counted anew: what all other lists can hide stays under the bar."""
    hidden, limit = 0, 0
    for row in ends.groupBy("last").count().orderBy("last").collect():
        hidden += row["last"] * row["count"]
        if hidden >= bar:
            break
        limit = row["last"]
    return limit


def exact_top(c: Corpus, lists: DataFrame, k: int = TOP_K, size: int = TOP_K) -> DataFrame:
    """``word, cnt, rnk, saved_cnt, open_files`` of the corpus top k.

    ``lists`` has ``file_id, word, cnt``: the ``size`` most frequent words of
    every current file, or all its words if there are fewer.  ``saved_cnt`` sums
    a word's saved counts, and ``open_files`` counts the full lists without it.
    """
    ends = materialize(lists.groupBy("file_id").agg(F.count("*").alias("n"), F.min("cnt").alias("last"))
                       .where(F.col("n") == size).select("file_id", "last"), "list-ends")
    saved = materialize(lists.join(ends, "file_id", "left").groupBy("word").agg(
        F.sum("cnt").alias("cnt"), F.count("last").alias("in_full")), "saved-counts")
    limit = files_to_recount(ends, _bar(saved, k))

    recounted, rest = ends.where(F.col("last") > limit), ends.where(F.col("last") <= limit)
    fresh = file_counts(c, c.files().join(recounted, "file_id", "left_semi"))
    known = materialize(lists.join(recounted, "file_id", "left_anti").join(rest, "file_id", "left")
                        .select("word", "cnt", F.coalesce("last", F.lit(0)).alias("last"))
                        .union(fresh.select("word", "cnt", F.lit(0)))
                        .groupBy("word").agg(F.sum("cnt").alias("cnt"), F.sum("last").alias("named")), "known-counts")
    hidden = rest.agg(F.sum("last")).first()[0] or 0
    open_words = materialize(known.where(F.col("cnt") + hidden - F.col("named") >= _bar(known, k)), "open-words")

    in_text = c.words(files=c.files().join(rest, "file_id", "left_semi")).join(open_words, "word", "left_semi")
    missed = count_words(in_text, by=("file_id",)).join(lists, ["file_id", "word"], "left_anti")
    counts = open_words.select("word", "cnt").union(missed.select("word", "cnt")).groupBy("word").agg(F.sum("cnt").alias("cnt"))
    return (top_words(counts, k).join(saved.withColumnRenamed("cnt", "saved_cnt"), "word", "left")
            .select("word", "cnt", "rnk", F.coalesce("saved_cnt", F.lit(0)).cast("bigint").alias("saved_cnt"),
                    (F.lit(ends.count()) - F.coalesce("in_full", F.lit(0))).cast("bigint").alias("open_files")))
