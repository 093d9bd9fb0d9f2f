"""Bounded-memory summaries: heavy hitters, distinct counts, quantiles.

``frequent_words`` keeps a Misra-Gries summary of at most ``counters`` words
per partition, updated batch by batch with vectorized pandas counts (memory
is the summary plus one Arrow batch, whatever the partition size).  The
summaries are merged with one small aggregation.  Each compression step
lowers at least ``counters + 1`` counters by the same amount, so the total
amount taken off any word is at most N / (counters + 1) over all partitions;
adding that amount back gives an estimate that never undercounts:
``c(w) <= est(w) <= c(w) + N / (counters + 1)``.

Reference: Misra and Gries, "Finding repeated elements" (1982); Agarwal et
al., "Mergeable summaries" (PODS 2012).

Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``) and
quantiles its Greenwald-Khanna summary (``percentile_approx``).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiflow.session import materialize

SUMMARY_SCHEMA = "word string, cnt long, taken long"


def _summarize(counters: int, spare: int):
    """The per-partition summary step.

    Built as a closure over plain pandas so that executors need only pandas,
    not this package, to run it.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        taken = 0
        for batch in batches:
            counts = batch["word"].value_counts()
            summary = summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > counters + spare:
                # lower every counter by the (counters+1)-th largest; a few of those used up stay as zeros,
                # as no other word can have a larger count than they may have had
                cut = int(summary.nlargest(counters + 1).iloc[-1])
                lowered = summary - cut
                summary = pd.concat([lowered[lowered > 0], 0 * lowered[lowered <= 0].nlargest(spare)])
                taken += cut
        out = pd.DataFrame({"word": summary.index.astype(object), "cnt": summary.values.astype("int64"),
                            "taken": 0})
        marker = pd.DataFrame({"word": [None], "cnt": [0], "taken": [taken]})
        yield pd.concat([out, marker], ignore_index=True)
    return run


def frequent_words(words: DataFrame, counters: int = 2047, word_col: str = "word", spare: int = 100) -> DataFrame:
    """Over-estimated counts ``est_cnt`` of the words kept by the summary.

    Every word whose true count exceeds N / (counters + 1) is present, and at
    least ``spare`` words are (all, if there are fewer).
    """
    summaries = words.select(F.col(word_col).alias("word")).mapInPandas(_summarize(counters, spare), SUMMARY_SCHEMA)
    # The merged summaries hold at most ``counters`` rows per input partition;
    # staging them once lets both the slack and the estimates read the result
    # instead of running the text pipeline twice.
    merged = materialize(
        summaries.groupBy("word").agg(F.sum("cnt").alias("cnt"), F.sum("taken").alias("taken")),
        "frequent-words")
    slack = merged.where(F.col("word").isNull()).select(F.coalesce(F.sum("taken"), F.lit(0))).scalar()
    return (merged.where(F.col("word").isNotNull())
            .select("word", (F.col("cnt") + slack).cast("long").alias("est_cnt")))


def approx_distinct(df: DataFrame, col: str, by: list[str] | None = None, rsd: float = 0.01,
                    out: str = "distinct_words") -> DataFrame:
    """HyperLogLog++ estimate of the distinct values of ``col`` (per group)."""
    agg = F.approx_count_distinct(col, rsd).cast("long").alias(out)
    return df.groupBy(*(by or [])).agg(agg)


def approx_quantiles(df: DataFrame, col: str, probs: list[float], names: list[str],
                     accuracy: int = 10_000) -> DataFrame:
    """One row with approximate quantiles of ``col`` (rank error about 1/accuracy)."""
    q = F.percentile_approx(col, probs, accuracy)
    return df.agg(q.alias("_q")).select(*[F.col("_q")[i].cast("long").alias(n) for i, n in enumerate(names)])
