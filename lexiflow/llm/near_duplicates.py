"""Near-duplicate documents by one-permutation MinHash.

Each text's set of word shingles is hashed once.  The hash range is cut into
slots and each slot keeps its smallest value; an empty slot copies a full one
picked by a fixed random probe (optimal densification).  Runs of slots form
bands, and texts that agree on a band meet in a bucket.

A bucket gives star-shaped pairs only: one of its texts, picked by a hash, with
each other one.  Pairs are confirmed on the full shingle sets, and links join
texts into classes.  A star can miss a link between two of its outer texts, so
texts that share a bucket but not a class are compared once more.  There a
prefix filter forms the pairs: with shingles in one fixed order, rare ones
first, similar sets must share a shingle near the start of both.
Texts with equal sets are one node throughout, so a group of copies costs one
row a copy, whatever its size.

With 24 bands of 4 slots, a pair at similarity 0.8 misses every bucket with a
chance of about 3 in a million.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiflow.llm.columns import free_name
from lexiflow.llm.components import connected_components
from lexiflow.llm.id_filter import key_filter
from lexiflow.llm.text_arrays import BASE, mix, shingle_set, text_bytes
from lexiflow.session import materialize

BANDS, BAND_SLOTS = 24, 4
SLOTS = BANDS * BAND_SLOTS
COUNT_SLOTS = 1 << 17
BITMAP = tuple(f"bits{i}" for i in range(8))
SLOT_STARTS = np.array([-(-(k << 64) // SLOTS) for k in range(SLOTS)], dtype=np.uint64)
PROBES = (mix(np.arange(1024 * SLOTS, dtype=np.uint64) + np.uint64(1)) % np.uint64(SLOTS)).astype(np.intp).reshape(1024, SLOTS)
SLOT_WEIGHTS = np.array([pow(BASE, i, 1 << 64) for i in range(BAND_SLOTS)], dtype=np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash of each slot of a non-empty sorted set, empty slots densified."""
    first = np.searchsorted(shingles, SLOT_STARTS)
    full = np.diff(first, append=len(shingles)) > 0
    slots = shingles[np.minimum(first, len(shingles) - 1)]
    for probes in (PROBES[:32], PROBES):
        empty = np.flatnonzero(~full)
        if not len(empty):
            return slots
        hits = full[probes[:, empty]]
        found = hits.any(axis=0)
        source = probes[hits.argmax(axis=0), empty]
        source[~found] = np.flatnonzero(full)[0]
        if found.all() or probes is PROBES:
            slots[empty] = slots[source]
            return slots
    return slots


def band_keys(slots: np.ndarray) -> np.ndarray:
    """One bucket key for each band of a signature."""
    sums = (slots.reshape(BANDS, BAND_SLOTS) * SLOT_WEIGHTS).sum(axis=1, dtype=np.uint64)
    return mix(sums + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _sketches(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``id, row_key, n_shingles, node, bands``; node and bands are null for an empty set."""

    def sketch(batches):
        for batch in batches:
            sizes, nodes, bands = [], [], []
            for data in text_bytes(batch.column("text")):
                shingles = shingle_set(data, shingle_words) if data is not None else ()
                sizes.append(len(shingles))
                nodes.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                bands.append(band_keys(signature(shingles)) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("row_key"), pa.array(sizes, pa.int64()),
                 pa.array(nodes, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["id", "row_key", "n_shingles", "node", "bands"])

    return docs.mapInArrow(sketch, "id bigint, row_key bigint, n_shingles bigint, node binary, bands array<bigint>")


def _sets(docs: DataFrame, wanted: DataFrame, shingle_words: int) -> DataFrame:
    """``node, shingles`` of the rows whose ``row_key`` is wanted, and of few others."""
    keys = key_filter(wanted, "row_key")

    def gather(batches):
        for batch in batches:
            batch = batch.filter(pa.array(keys.might_hold(batch.column("row_key").to_numpy())))
            sets = [shingle_set(data, shingle_words).tobytes() if data is not None else b""
                    for data in text_bytes(batch.column("text"))]
            nodes = [hashlib.blake2b(s, digest_size=16).digest() for s in sets]
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(sets, pa.binary())],
                                             ["node", "shingles"])

    return docs.select("row_key", "text").mapInArrow(gather, "node binary, shingles binary")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full sets are similar enough."""

    def compare(batches):
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("left"), batch.column("right")):
                left, right = (np.frombuffer(x.as_buffer(), np.uint64) for x in (left, right))
                at = np.searchsorted(right, left)
                shared = int((right[np.minimum(at, len(right) - 1)] == left).sum())
                keep.append(100 * shared >= percent * (len(left) + len(right) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
            .mapInArrow(compare, "a binary, b binary"))


def _comparable(n: str, m: str, percent: int) -> Column:
    """Sets of such sizes can reach the similarity."""
    return 100 * F.least(n, m) >= percent * F.greatest(n, m)


def _shingle_counts(sets: DataFrame) -> np.ndarray:
    """How often shingles occur, in a table of fixed size that hash values share."""

    def count(batches):
        total = np.zeros(COUNT_SLOTS, dtype=np.int64)
        for batch in batches:
            for shingles in batch.column("shingles"):
                np.add.at(total, np.frombuffer(shingles.as_buffer(), np.uint64) % np.uint64(COUNT_SLOTS), 1)
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(total[slots])], ["slot", "n"])

    rows = (sets.select("shingles").mapInArrow(count, "slot bigint, n bigint")
            .groupBy("slot").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(COUNT_SLOTS, dtype=np.int32)
    counts[rows["slot"].to_numpy(dtype=np.int64)] = rows["n"].to_numpy(dtype=np.int64)
    return counts


def _prefix_pairs(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` of ``node, class`` rows in different classes that may reach the similarity.

    If two sets share at least ``need`` shingles, the first shared one has at
    least ``need - 1`` others behind it in both.  Each set also has a bitmap in
    which every shingle flips one bit: sets differ in at least as many shingles
    as their bitmaps in bits.
    """
    sets = materialize(placed.join(sets, "node"), "apart-sets")
    counts = _shingle_counts(sets)

    def prefixes(batches):
        for batch in batches:
            for node, group, shingles in zip(*(batch.column(c) for c in ("node", "class", "shingles"))):
                shingles = np.frombuffer(shingles.as_buffer(), np.uint64)
                n = len(shingles)
                order = np.lexsort((shingles, counts[shingles % np.uint64(COUNT_SLOTS)]))
                flips = np.bincount((shingles >> np.uint64(40)).astype(np.intp) % (64 * len(BITMAP)), minlength=64 * len(BITMAP))
                bits = np.packbits((flips & 1).astype(bool)).view(np.int64)
                first = shingles[order[:n - -(-percent * n // 100) + 1]].view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([node.as_py()] * len(first), pa.binary()), pa.array([group.as_py()] * len(first), pa.binary()),
                     pa.array(np.full(len(first), n)), pa.array(np.arange(n, n - len(first), -1)), pa.array(first),
                     *(pa.array(np.full(len(first), b)) for b in bits)],
                    ["node", "class", "n", "left", "shingle", *BITMAP])

    rows = materialize(sets.mapInArrow(prefixes, "node binary, class binary, n bigint, left bigint, shingle bigint, "
                                           + ", ".join(f"{b} bigint" for b in BITMAP)), "prefixes")
    other = rows.select("shingle", *(F.col(c).alias(f"other_{c}") for c in ("node", "class", "n", "left", *BITMAP)))
    together = F.col("n") + F.col("other_n")
    differ = sum((F.bit_count(F.col(b).bitwiseXOR(F.col(f"other_{b}"))) for b in BITMAP), F.lit(0))
    return (rows.join(other, "shingle").where("node < other_node and class != other_class")
            .where(F.least("left", "other_left") * (100 + percent) >= percent * together)
            .where((together - differ) * (100 + percent) >= 2 * percent * together)
            .select(F.col("node").alias("a"), F.col("other_node").alias("b")).distinct())


def _row_key(id_col: str, text_col: str) -> Column:
    return F.xxhash64(id_col, text_col)


def _classified(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, percent: int) -> DataFrame:
    """``id, row_key, n_shingles, class, component_id`` of each row; class is null for an empty set."""
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"),
                       _row_key(id_col, text_col).alias("row_key"))
    sketches = materialize(_sketches(docs, shingle_words), "sketches")
    nodes = materialize(sketches.where("node is not null").groupBy("node").agg(
        F.min("id").alias("id"), F.min("row_key").alias("row_key"), F.first("n_shingles").alias("n"),
        F.first("bands").alias("bands")), "nodes")

    rows = nodes.select("node", "n", F.explode("bands").alias("bucket"))
    centres = (rows.groupBy("bucket").agg(F.min(F.struct(F.xxhash64("node", "bucket"), "node", "n")).alias("centre"), F.count("*").alias("members"))
               .where("members > 1").select("bucket", "centre"))
    shared = materialize(rows.join(centres, "bucket"), "buckets")
    stars = (shared.where(F.col("node") != F.col("centre.node")).where(_comparable("n", "centre.n", percent))
             .select(F.col("centre.node").alias("a"), F.col("node").alias("b")).distinct())
    members = shared.select("node").distinct()
    sets = materialize(_sets(docs, nodes.join(members, "node", "left_semi"), shingle_words), "sets")
    links = materialize(_confirmed(stars, sets, percent), "links")

    # What the stars left apart although it shares a bucket.
    classes = connected_components(links)
    placed = materialize(shared.select("bucket", "node", "n").join(classes, "node", "left").select(
        "bucket", "node", "n", F.coalesce("component", "node").alias("class")), "buckets")
    split = placed.groupBy("bucket").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    apart = placed.join(split.select("bucket"), "bucket", "left_semi").select("node", "class").distinct()
    rest = _prefix_pairs(apart, sets, percent).join(stars, ["a", "b"], "left_anti")
    classes = connected_components(classes.toDF("a", "b").union(_confirmed(rest, sets, percent)))

    placed = nodes.select("node", "id").join(classes, "node", "left").select(
        "node", "id", F.coalesce("component", "node").alias("class"))
    smallest = placed.groupBy("class").agg(F.min("id").alias("component_id"))
    placed = materialize(placed.join(smallest, "class").select("node", "class", "component_id"), "classes")
    found = sketches.select("id", "row_key", "n_shingles", "node")
    return (found.where("node is not null").join(placed, "node")
            .select("id", "row_key", "n_shingles", "class", "component_id")
            .union(found.where("node is null").select("id", "row_key", "n_shingles", "node", "id")))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Class of near-duplicate texts for each row.

    Two texts are linked when their sets of ``shingle_words``-word shingles
    (ASCII letters folded, words between ASCII white space) share at least
    ``percent`` per cent of their union; classes are the connected components.

    Returns one row per input row: ``<id_col>, n_shingles, component_id,
    kept``.  ``component_id`` is the smallest id of the class and ``kept``
    says that the row holds it.  A text of fewer words than a shingle is one
    shingle.  A null text or one without words has 0 shingles and is a class
    of its own.  Repeated rows are all returned and share a class.  An id that
    is null never names a class unless all its ids are null.  Other columns
    are ignored; an empty table gives an empty result.
    """
    rows = _classified(docs, id_col, text_col, shingle_words, percent)
    return rows.select(F.col("id").alias(id_col), "n_shingles", "component_id",
                       F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each class, the row with the smallest id.

    Rows that repeat an id with its text stay once.  Texts that are null or
    without words have no duplicates.  All columns are kept.
    """
    rows = _classified(docs, id_col, text_col, shingle_words, percent)
    first = (rows.where("class is not null").groupBy("class").agg(F.min(F.struct("id", "row_key")).alias("row"))
             .select("row.*").union(rows.where("class is null").select("id", "row_key")).distinct())
    # The id stands beside the hash: among very many texts some share a hash.
    first = materialize(first.toDF("_id", "_key"), "kept-rows")
    key = free_name(docs, "row_key")
    docs = docs.withColumn(key, _row_key(id_col, text_col))
    same = (docs[key] == first["_key"]) & docs[id_col].cast("bigint").eqNullSafe(first["_id"])
    return docs.join(first, same, "left_semi").dropDuplicates([id_col, key]).drop(key)
