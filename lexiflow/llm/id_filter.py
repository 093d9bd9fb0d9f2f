"""A Bloom filter of fixed size over 64-bit keys, built by a Spark aggregation.

It lets a scan drop most rows that a later join would drop, before they are
shuffled.  Its size is a parameter, so what reaches the driver and the
executors does not grow with the data; with more keys than it was sized for it
only lets more rows through, and the join after it stays exact.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiflow.llm.text_arrays import mix

PROBES = 3


class KeyFilter:
    """Membership test that may say yes wrongly, and never no wrongly."""

    def __init__(self, words: np.ndarray):
        self.words = words

    def __contains__(self, key: int) -> bool:
        return bool(self.might_hold(np.array([key], dtype=np.int64))[0])

    def might_hold(self, keys: np.ndarray) -> np.ndarray:
        out = np.ones(len(keys), dtype=bool)
        bits = np.uint64(64 * len(self.words))
        for probe in range(PROBES):
            at = mix(keys.astype(np.uint64) + np.uint64(probe + 1)) % bits
            out &= (self.words[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1
        return out


def key_filter(keys: DataFrame, column: str, bits: int = 1 << 23) -> KeyFilter:
    """Build the filter from a bigint column; at most ``bits / 64`` rows reach the driver."""

    def positions(batches):
        import pyarrow as pa
        for batch in batches:
            values = batch.column(0).drop_null().to_numpy(zero_copy_only=False).astype(np.uint64)
            at = np.concatenate([mix(values + np.uint64(p + 1)) % np.uint64(bits) for p in range(PROBES)])
            at = np.unique(at).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(at >> 6), pa.array(np.left_shift(np.int64(1), at & 63))],
                                             ["word", "bit"])

    rows = (keys.select(column).mapInArrow(positions, "word bigint, bit bigint")
            .groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas())
    words = np.zeros(bits // 64, dtype=np.uint64)
    words[rows["word"].to_numpy(dtype=np.int64)] = rows["bits"].to_numpy(dtype=np.int64).astype(np.uint64)
    return KeyFilter(words)


def join_some(rows: DataFrame, other: DataFrame, key: str, how: str) -> DataFrame:
    """Inner or left join on a bigint key that shuffles only the rows that may have a match.

    ``other`` has one row a key.  Meant for wide rows, such as whole texts, of which many have none.
    """
    keys = key_filter(other, key)

    def those(matching: bool) -> DataFrame:
        def choose(batches):
            import pyarrow as pa
            for batch in batches:
                yield batch.filter(pa.array(keys.might_hold(batch.column(key).to_numpy()) == matching))
        return rows.mapInArrow(choose, rows.schema)

    joined = those(True).join(other.hint("merge"), key, how)
    return joined if how == "inner" else joined.unionByName(those(False), allowMissingColumns=True)
