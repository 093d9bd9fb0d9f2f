"""Exact set-similarity join (Jaccard) by small sketches of the sets.

Every pair of sets with Jaccard >= t is found, none missed.  Two such sets
differ in at most ``(1 - t) / (1 + t) * (|a| + |b|)`` words.  The sketch of a
set has one bit per bucket of word hashes, set when the bucket holds an odd
number of its words, so two sketches never differ in more bits than their sets
do in words.  Pairs whose sketches differ too much are dropped without a look
at their words; the words of the few others are then counted exactly.

Sketches are about as many bits long as their sets have words.  They are
compared in blocks of bounded size, one pair of blocks at a time, and only with
those of sets of similar size.  The number of comparisons is still the square
of the number of sets, but one costs well under a microsecond, however common
the words are.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiflow.session import materialize

# Sketches in a block, and the bits that all of them may have together.
BLOCK_SETS = 4096
BLOCK_BITS = 1 << 24


def similar_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``set_a < set_b`` with Jaccard >= threshold over distinct words.

    ``sets`` holds one row per (set_id, word); repeats are ignored.  Exact
    copies are collapsed first (see ``copy_groups``), so only distinct sets are
    compared; a large group of copies then costs no more than its output pairs.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be in (0, 1]")
    members = sets.select("set_id", "word").distinct()
    prints = fingerprints(members)
    shared = prints.groupBy(*FINGERPRINT).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    if shared.limit(1).count() == 0:
        # No two sets can be copies: skip the collapse and its joins.
        return _similar_distinct(members, threshold)
    groups = copy_groups(members, prints)
    distinct_members = members.join(groups.where(F.col("set_id") == F.col("rep")).select("set_id"),
                                    "set_id", "left_semi")
    rep_pairs = _similar_distinct(distinct_members, threshold)
    ga = groups.select(F.col("rep").alias("set_a"), F.col("set_id").alias("id_a"))
    gb = groups.select(F.col("rep").alias("set_b"), F.col("set_id").alias("id_b"))
    across = (rep_pairs.join(ga, "set_a").join(gb, "set_b")
              .select(F.least("id_a", "id_b").alias("set_a"), F.greatest("id_a", "id_b").alias("set_b"),
                      "jaccard"))
    a, b = groups.alias("a"), groups.alias("b")
    within = (a.join(b, (F.col("a.rep") == F.col("b.rep")) & (F.col("a.set_id") < F.col("b.set_id")))
              .select(F.col("a.set_id").alias("set_a"), F.col("b.set_id").alias("set_b"),
                      F.lit(1.0).alias("jaccard")))
    return across.unionByName(within)


FINGERPRINT = ["size", "h1", "h2"]


def fingerprints(members: DataFrame) -> DataFrame:
    """Per set: its size and two XOR-folded 64-bit hashes of its words."""
    return members.groupBy("set_id").agg(
        F.count(F.lit(1)).alias("size"),
        F.bit_xor(F.xxhash64("word")).alias("h1"),
        F.bit_xor(F.xxhash64(F.lit("#"), "word")).alias("h2"))


def copy_groups(members: DataFrame, prints: DataFrame | None = None) -> DataFrame:
    """(set_id, rep) for every set: ``rep`` is the smallest id holding exactly the same words.

    Sets are bucketed by their fingerprint with a partial aggregation, and
    every set is then checked word by word against its bucket's smallest id,
    so a fingerprint collision never merges different sets: a set that
    fails the check is its own representative.
    """
    prints = fingerprints(members) if prints is None else prints
    keys = FINGERPRINT
    smallest = prints.groupBy(*keys).agg(F.min("set_id").alias("rep"))
    assigned = prints.join(smallest, keys).select("set_id", "rep", "size")
    rep_words = members.select(F.col("set_id").alias("rep"), "word")
    same = (members.join(assigned.where(F.col("set_id") != F.col("rep")), "set_id")
            .join(rep_words, ["rep", "word"])
            .groupBy("set_id", "rep", "size").agg(F.count(F.lit(1)).alias("_shared"))
            .where(F.col("_shared") == F.col("size"))
            .select("set_id", "rep"))
    return (prints.select("set_id").join(same, "set_id", "left")
            .select("set_id", F.coalesce(F.col("rep"), F.col("set_id")).alias("rep")))


def sketches(members: DataFrame, threshold: float) -> DataFrame:
    """``set_id, size, level, bits``: the sketches of every set, one for each level it is compared at.

    A set of 2^n words or more, but fewer than 2^(n + 1), is at home on level n.
    Two sets are compared on the higher of their home levels.
    """
    above = math.ceil(-math.log2(threshold))

    def draw(batches):
        for sets in batches:
            drawn = []
            for set_id, hashes in zip(sets["set_id"], sets["hashes"]):
                home = len(hashes).bit_length() - 1
                for level in range(home, home + above + 1):
                    buckets = max(64, 2 << level)
                    held = np.bincount(hashes & (buckets - 1), minlength=buckets)
                    drawn.append((set_id, len(hashes), level, np.packbits(held & 1).tobytes()))
            yield pd.DataFrame(drawn, columns=["set_id", "size", "level", "bits"])

    kind = members.schema["set_id"].dataType.simpleString()
    return (members.groupBy("set_id").agg(F.collect_list(F.xxhash64("word")).alias("hashes"))
            .mapInPandas(draw, f"set_id {kind}, size bigint, level int, bits binary"))


def close_sketches(drawn: DataFrame, threshold: float) -> DataFrame:
    """``set_a, set_b, size_a, size_b``: all pairs that can reach the threshold by their sizes and sketches."""
    levels = drawn.groupBy("level").agg(F.count(F.lit(1)).alias("sets"), F.sum(8 * F.octet_length("bits")).alias("held")).select(
        "level", F.ceil(F.greatest(F.col("sets") / BLOCK_SETS, F.col("held") / BLOCK_BITS)).alias("blocks"))
    dealt = (drawn.join(F.broadcast(levels), "level")
             .withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))

    def compare(key, sets):
        level, low, high = key
        signs = 1 - 2 * np.unpackbits(np.frombuffer(b"".join(sets["bits"]), np.uint8)).reshape(len(sets), -1).astype(np.float32)
        ids, size, first = sets["set_id"].to_numpy(), sets["size"].to_numpy(), sets["block"].to_numpy() == low
        right = np.flatnonzero(sets["block"].to_numpy() == high)
        found = []
        for left in np.array_split(np.flatnonzero(first), max(1, first.sum() // 512)):
            a, b = size[left][:, None], size[right][None, :]
            differ = (signs.shape[1] - signs[left] @ signs[right].T) / 2
            close = ((differ <= (1 - threshold) / (1 + threshold) * (a + b) + 1e-6)
                     & (np.minimum(a, b) >= threshold * np.maximum(a, b) - 1e-6) & (np.maximum(a, b) >= 1 << level))
            if low == high:
                close &= ids[left][:, None] < ids[right][None, :]
            i, j = np.nonzero(close)
            found.append(pd.DataFrame({"a": ids[left[i]], "b": ids[right[j]], "size_a": size[left[i]], "size_b": size[right[j]]}))
        return pd.concat(found)

    kind = drawn.schema["set_id"].dataType.simpleString()
    pairs = dealt.select("set_id", "size", "bits", "level", "block", "low", "high").groupBy("level", "low", "high").applyInPandas(
        compare, f"a {kind}, b {kind}, size_a bigint, size_b bigint")
    return pairs.select(F.least("a", "b").alias("set_a"), F.greatest("a", "b").alias("set_b"), "size_a", "size_b")


def _similar_distinct(members: DataFrame, threshold: float) -> DataFrame:
    """The similarity join over sets with distinct word lists."""
    candidates = materialize(close_sketches(materialize(sketches(members, threshold), "set_sketches"), threshold), "close_sets")
    ma = members.select(F.col("set_id").alias("set_a"), "word")
    mb = members.select(F.col("set_id").alias("set_b"), "word")
    inter = (candidates.join(ma, "set_a").join(mb, ["set_b", "word"])
             .groupBy("set_a", "set_b", "size_a", "size_b").agg(F.count(F.lit(1)).alias("inter")))
    jaccard = F.col("inter") / (F.col("size_a") + F.col("size_b") - F.col("inter"))
    return (inter.withColumn("jaccard", jaccard)
            .where(F.col("jaccard") >= F.lit(threshold) - F.lit(1e-12))
            .select("set_a", "set_b", "jaccard"))
