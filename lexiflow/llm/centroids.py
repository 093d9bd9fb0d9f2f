"""Exact k-means over integer vectors, with distances kept up to date between rounds.

Every vector is stored with its integer components and its dot product with
each centroid.  When centroids move, only the components that changed are
multiplied with their change and added to the stored products; distances follow
from these, so every assignment is exact.  A round reads the stored table twice:
once to sum the clusters and once to write the updated products.

Sums are combined inside each task, so a task sends one row a cluster and what
reaches the driver has the size of the centroids.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiflow.session import stage

SCALE = 64
LARGEST = 1 << 27  # of a scaled component's absolute value; any distance then fits 64 bits


@dataclass(frozen=True)
class Clustering:
    """``vectors`` has ``id, cluster, distance``; a centroid is a tuple of integers."""

    vectors: DataFrame
    centroids: list[tuple[int, ...]]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """The fixed-width binary values of a column as rows of 32-bit integers."""
    values = b"".join(value.as_buffer() for value in column)
    return np.frombuffer(values, dtype="<i4").reshape(-1, width).astype(np.int64)


def _scaled(vectors: DataFrame, width: int) -> DataFrame:
    """``id, components`` of the usable vectors, components packed as 32-bit integers."""

    def scale(batches):
        for batch in batches:
            rows, packed = [], []
            for row, vector in enumerate(batch.column("vector")):
                values = vector.values
                if values is None or len(values) != width or values.null_count:
                    continue
                with np.errstate(over="ignore"):
                    values = np.floor(SCALE * values.to_numpy(zero_copy_only=False).astype(np.float64))
                if (np.abs(values) <= LARGEST).all():  # false for an undefined or infinite component
                    rows.append(row)
                    packed.append(values.astype("<i4").tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(rows, pa.int64())),
                                              pa.array(packed, pa.binary())], ["id", "components"])

    return vectors.mapInArrow(scale, f"id {dict(vectors.dtypes)['id']}, components binary")


def _nearest(products: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cluster of each vector and its distance, less the vector's own square."""
    distances = (centroids ** 2).sum(axis=1) - 2 * products
    nearest = distances.argmin(axis=1)
    return nearest, distances[np.arange(len(nearest)), nearest]


def _moved(table: DataFrame, before: np.ndarray, after: np.ndarray) -> DataFrame:
    """The table with products brought up to date: only changed components are touched."""
    k, width = after.shape
    changes = [(c, np.flatnonzero(after[c] != before[c])) for c in range(k)]

    def update(batches):
        for batch in batches:
            vectors = _matrix(batch.column("components"), width)
            products = np.frombuffer(b"".join(v.as_buffer() for v in batch.column("products")), "<i8").reshape(-1, k).copy()
            for c, at in changes:
                products[:, c] += vectors[:, at] @ (after[c, at] - before[c, at])
            yield batch.set_column(2, "products", pa.array([row.tobytes() for row in products], pa.binary()))

    return table.mapInArrow(update, table.schema)


def _sums(table: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, np.ndarray]]:
    """Number and componentwise sum of each non-empty cluster's vectors."""
    k, width = centroids.shape

    def add(batches):
        counts, sums = np.zeros(k, dtype=np.int64), np.zeros((k, width), dtype=np.int64)
        for batch in batches:
            if batch.num_rows:
                products = np.frombuffer(b"".join(v.as_buffer() for v in batch.column("products")), "<i8").reshape(-1, k)
                nearest, _ = _nearest(products, centroids)
                counts += np.bincount(nearest, minlength=k)
                np.add.at(sums, nearest, _matrix(batch.column("components"), width))
        full = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(counts[full]), pa.array(sums[full].tolist(), pa.list_(pa.int64()))],
                                         ["cluster", "n", "sums"])

    rows = (table.mapInArrow(add, "cluster bigint, n bigint, sums array<bigint>")
            .groupBy("cluster").agg(F.sum("n").alias("n"), *(F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(width))))
    return {row[0]: (row[1], np.array(row[2:], dtype=np.int64)) for row in rows.collect()}


def cluster_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", width: int = 64,
                    k: int = 16, rounds: int = 3, seed: str = "1") -> Clustering:
    """Group vectors around ``k`` centroids, in exact integer arithmetic.

    A component x counts as ``floor(64 * x)``.  The first centroids are the
    vectors with the smallest SHA-256 of ``<seed>:<id>``.  Each round gives
    every vector to its nearest centroid (squared Euclidean distance, the lower
    number of equals) and moves each centroid with vectors to the floor of
    their mean.

    Left out are vectors that are null or of another width and those with a
    component that is null, infinite, undefined or beyond two million, where
    distances outgrow 64 bits.  Repeated rows count as often as they occur.  A
    row without an id is grouped but starts no centroid.  With fewer than ``k``
    rows there are as many centroids as rows; an empty table gives an empty result.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    scaled = stage(_scaled(rows, width), "scaled-vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)
    first = (scaled.df.where("id is not null").select(order.alias("order"), "components").orderBy("order", "components")
             .limit(k).collect())
    if not first:
        return Clustering(scaled.df.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")).limit(0), [])
    centroids = np.array([np.frombuffer(row.components, "<i4") for row in first]).astype(np.int64)

    empty = F.lit(bytes(8 * len(centroids)))
    table = stage(_moved(scaled.df.withColumn("products", empty), np.zeros_like(centroids), centroids), "centroid-products")
    scaled.discard()
    for _ in range(rounds):
        moved = centroids.copy()
        for cluster, (n, sums) in _sums(table.df, centroids).items():
            moved[cluster] = sums // n
        before, table = table, stage(_moved(table.df, centroids, moved), "centroid-products")
        before.discard()
        centroids = moved

    def assign(batches):
        for batch in batches:
            products = np.frombuffer(b"".join(v.as_buffer() for v in batch.column("products")), "<i8").reshape(-1, len(centroids))
            nearest, rest = _nearest(products, centroids)
            squares = (_matrix(batch.column("components"), width) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(nearest.astype(np.int32)), pa.array(squares + rest)],
                                             ["id", "cluster", "distance"])

    assigned = table.df.mapInArrow(assign, f"id {dict(rows.dtypes)['id']}, cluster int, distance bigint")
    return Clustering(assigned, [tuple(c) for c in centroids.tolist()])


def centroid_digest(centroid: tuple[int, ...]) -> str:
    """SHA-256 of a centroid's components, joined by commas."""
    return hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
