"""Report order, top-k cuts and positions.

* Global top-k is ``orderBy(...).limit(k)``, planned as a
  ``TakeOrderedAndProject``: every partition keeps its own k best rows and
  only those reach the final merge.
* Per-group top-k is ``row_number`` over a window partitioned by the group,
  filtered to ``<= k``; for k up to the planner's threshold Spark inserts a
  partial ``WindowGroupLimit`` before the exchange, so each map partition
  sends at most k rows per group.
* Positions over the whole vocabulary use a range-partitioned sort and
  per-partition offsets, never a single-partition window.
The cut is by rows and falls inside ties (``row_number``, not ``rank``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexiflow.functions.order import rank_order


def sort_counts(counts: DataFrame, count_col: str = "cnt", word_col: str = "word") -> DataFrame:
    """Counts in report order (a distributed range sort)."""
    return counts.orderBy(*rank_order(count_col, word_col))


def top_words(counts: DataFrame, k: int = 100, count_col: str = "cnt", word_col: str = "word",
              rank_col: str = "rnk") -> DataFrame:
    """The first k rows of the report order with ``rnk`` 1..n."""
    order = rank_order(count_col, word_col)
    best = counts.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("long"))


def top_words_by(counts: DataFrame, by: list[str] | tuple[str, ...], k: int = 100,
                 count_col: str = "cnt", word_col: str = "word", rank_col: str = "rnk") -> DataFrame:
    """An independent top-k per group of ``by``, ``rnk`` restarting at 1."""
    window = Window.partitionBy(*by).orderBy(*rank_order(count_col, word_col))
    return (counts.withColumn(rank_col, F.row_number().over(window).cast("long"))
            .where(F.col(rank_col) <= k))


def top_by_score(df: DataFrame, by: list[str], score_col: str, k: int, word_col: str = "word",
                 rank_col: str = "rnk") -> DataFrame:
    """Per group, the k rows of highest score, ties by word ascending."""
    window = Window.partitionBy(*by).orderBy(F.col(score_col).desc(), F.col(word_col).asc())
    return (df.withColumn(rank_col, F.row_number().over(window).cast("long"))
            .where(F.col(rank_col) <= k))


def positions(counts: DataFrame, pos_col: str = "pos", count_col: str = "cnt",
              word_col: str = "word", partitions: int | None = None) -> DataFrame:
    """Every row with its 1-based position in report order.

    The rows are range-partitioned on the order keys, numbered inside each
    partition, and shifted by the row count of all earlier partitions.  The
    offsets table has one row per partition, so it is tiny and broadcast.
    """
    order = rank_order(count_col, word_col)
    spark = counts.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (counts.repartitionByRange(n, *order)
              .withColumn("_part", F.spark_partition_id()))
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
    return (local.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
            .withColumn(pos_col, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_part", "_local", "_offset"))


def label_ranks(ranked: DataFrame, rank_col: str = "rnk", word_col: str = "word",
                label_col: str = "label") -> DataFrame:
    """Adds ``label`` = rank, a colon, one space, the word (as in ``1: thou``)."""
    return ranked.withColumn(label_col, F.concat_ws(": ", F.col(rank_col).cast("string"), F.col(word_col)))
