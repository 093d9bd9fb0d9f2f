"""Toxicity scores by logistic regression with FTRL-proximal updates.

A text's features are the hashed words, pairs of neighbouring words and
skip-grams (pairs with one word between) that occur in it.  Each weight has its
own learning rate, and the L1 term keeps weights of uninformative features at
exactly zero, so the model is a short list of bucket numbers and weights that
every task can hold.

The features of the training rows are computed where the rows are.  The updates
run over a bounded sample of them in one task, as they are sequential.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexiflow.llm.text_arrays import ALPHANUMERIC, BASE, FOLD_ASCII, mix, span_hashes, text_bytes, word_bounds

BUCKETS = 1 << 20
MAX_TRAINING_ROWS = 10_000
EPOCHS = 6
ALPHA, BETA, L1, L2 = 1.0, 1.0, 8.0, 0.1
TOXIC_SCORE = 0.3


def features(data: np.ndarray | None) -> np.ndarray:
    """Distinct feature buckets of a text's bytes."""
    if data is None:
        return np.empty(0, dtype=np.int32)
    data = FOLD_ASCII[data]
    words = span_hashes(data, *word_bounds(data, ALPHANUMERIC))
    pairs = words[:-1] * np.uint64(BASE) + words[1:]
    skips = (words[:-2] + np.uint64(1)) * np.uint64(BASE) + words[2:]
    return np.unique((mix(np.concatenate([words, pairs, skips])) % np.uint64(BUCKETS)).astype(np.int32))


def _probability(score: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(score, -35, 35))))


@dataclass(frozen=True)
class ToxicityModel:
    """The non-zero weights and the bias."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float
    fitted: bool = True

    def scorer(self):
        """A function from a text's bytes to its score, for use inside a task."""
        dense = np.zeros(BUCKETS, dtype=np.float32)
        dense[self.buckets] = self.weights
        return lambda data: _probability(dense[features(data)].sum() + self.bias)


def ftrl(rows: list[tuple[np.ndarray, int]], epochs: int = EPOCHS) -> ToxicityModel:
    """Fit weights to (buckets, label) rows, in the given order."""
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)  # the last entry is the bias, which has no L1 term

    def weights(at):
        over = np.abs(z[at]) - L1 * (at < BUCKETS)
        return np.where(over > 0, -np.sign(z[at]) * over / ((BETA + np.sqrt(n[at])) / ALPHA + L2), 0.0)

    rows = [(np.append(buckets, np.int32(BUCKETS)), label) for buckets, label in rows]
    for _ in range(epochs):
        for at, label in rows:
            w = weights(at)
            gradient = _probability(w.sum()) - label
            z[at] += gradient - (np.sqrt(n[at] + gradient ** 2) - np.sqrt(n[at])) / ALPHA * w
            n[at] += gradient ** 2
    w = weights(np.arange(BUCKETS + 1))
    kept = np.flatnonzero(w[:-1])
    return ToxicityModel(kept.astype(np.int32), w[kept].astype(np.float32), float(w[-1]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Fit the model to the texts of ``docs`` that ``labels`` marks 0 or 1.

    At most ``max_rows`` labels are used, picked by a hash of their id; that
    bound also holds for what is broadcast to find their texts.  Rows with a
    null id, text or label are ignored.  Without any rows every text scores 0.5.
    """

    def extract(batches):
        for batch in batches:
            buckets = [features(data).tobytes() for data in text_bytes(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("order"), batch.column("label"), pa.array(buckets, pa.binary())],
                                             ["order", "label", "buckets"])

    def fit(batches):
        rows = sorted(row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        if not rows:
            return
        model = ftrl([(np.frombuffer(buckets, np.int32), label) for _, label, buckets in rows[:max_rows]])
        yield pa.RecordBatch.from_arrays(
            [pa.array([model.buckets.tobytes()]), pa.array([model.weights.tobytes()]), pa.array([model.bias])],
            ["buckets", "weights", "bias"])

    picked = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
              .where("id is not null and label in (0, 1)").distinct()
              .select("id", "label", F.xxhash64("id").alias("order")).orderBy("order", "id", "label").limit(max_rows))
    sample = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
              .join(F.broadcast(picked), "id").select("order", "label", "text"))
    fitted = (sample.mapInArrow(extract, "order bigint, label int, buckets binary").repartition(1)
              .mapInArrow(fit, "buckets binary, weights binary, bias double").first())
    if fitted is None:
        return ToxicityModel(np.empty(0, np.int32), np.empty(0, np.float32), 0.0, fitted=False)
    return ToxicityModel(np.frombuffer(fitted.buckets, np.int32), np.frombuffer(fitted.weights, np.float32),
                         fitted.bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text",
                   score_col: str = "score") -> DataFrame:
    """Add a score from 0 to 1; a text without words gets the model's base rate.

    All rows and columns are kept; a column already named ``score_col`` is replaced.
    """
    kept = [c for c in docs.columns if c != score_col]
    frame = docs.select(*(f"`{c}`" for c in kept))

    def add(batches):
        score = model.scorer()
        for batch in batches:
            scores = [score(data) for data in text_bytes(batch.column(kept.index(text_col)))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*kept, score_col])

    return frame.mapInArrow(add, T.StructType([*frame.schema, T.StructField(score_col, T.DoubleType())]))
