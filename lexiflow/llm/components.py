"""Connected components of a link table, by alternating large and small stars.

Every pass is two grouped minimums and two joins over links, written to the
shared folder, so nothing about the graph reaches the driver but a count and a
checksum.  Chains of n links need about log2(n) passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiflow.session import materialize


def _checksum(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low")),
                           F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Label each linked node with the smallest node it can reach.

    ``links`` has two columns of one orderable type, in any order and with
    repeats; rows with a null or with equal ends are ignored.  Returns
    ``node, component``; a component's smallest node has no row of its own.
    """
    first, second = (F.col(c) for c in links.columns[:2])
    links = materialize(links.where(first != second).select(
        F.greatest(first, second).alias("high"), F.least(first, second).alias("low")).distinct(), "links")
    before = _checksum(links)
    while True:
        ends = links.union(links.select("low", "high")).toDF("node", "other")
        lowest = ends.groupBy("node").agg(F.min("other").alias("least")).select(
            "node", F.least("node", "least").alias("least"))
        large = (ends.where("other > node").join(lowest, "node")
                 .select(F.col("other").alias("high"), F.col("least").alias("low")).distinct())
        parent = large.groupBy("high").agg(F.min("low").alias("least"))
        small = (large.join(parent, "high")
                 .select(F.explode(F.array(F.struct("high", F.col("least").alias("low")),
                                           F.struct(F.col("low").alias("high"), F.col("least").alias("low"))))
                         .alias("link")).select("link.*").where("high != low").distinct())
        links = materialize(small, "links")
        after = _checksum(links)
        if after == before:
            return links.toDF("node", "component")
        before = after
