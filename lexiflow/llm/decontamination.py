"""Benchmark passages inside documents, found by winnowing.

Every text is reduced to fingerprints: the smallest k-gram hash of each run of
w consecutive k-grams.  Two texts that share k + w - 1 words share a whole run
and so its fingerprint.  With k = 5 and w = 6 no shared span of ten words is
missed.  A fixed-size filter of the benchmark's fingerprints runs inside the
scan of the documents; only around its hits are the ten-word windows hashed,
and those are joined with the benchmark's windows to extend each hit to exactly
the words that occur in an item.

An item shorter than a window is looked for as a whole.  There are at most nine
such lengths, each winnowed with k = its length and w = 1.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiflow.llm.columns import free_name
from lexiflow.llm.id_filter import key_filter
from lexiflow.llm.text_arrays import ALPHANUMERIC, FOLD_ASCII, ngram_hashes, span_hashes, text_bytes, word_bounds
from lexiflow.session import materialize

GRAM = 5


def _words(data: np.ndarray | None) -> np.ndarray:
    if data is None:
        return np.empty(0, dtype=np.uint64)
    data = FOLD_ASCII[data]
    return span_hashes(data, *word_bounds(data, ALPHANUMERIC))


def winnow(grams: np.ndarray, run: int) -> np.ndarray:
    """Positions of the smallest hash in each ``run`` of consecutive hashes, the rightmost of equals."""
    if run == 1 or len(grams) < run:
        return np.arange(len(grams)) if run == 1 else np.empty(0, dtype=np.intp)
    least, at = grams[run - 1:].copy(), np.arange(run - 1, len(grams))
    for back in range(1, run):
        other = grams[run - 1 - back:len(grams) - back]
        smaller = other < least
        at = np.where(smaller, np.arange(run - 1 - back, len(grams) - back), at)
        least = np.minimum(other, least)
    return at[np.concatenate([[True], at[1:] != at[:-1]])]


def _fingerprints(words: np.ndarray, length: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the fingerprints that find spans of ``length`` words."""
    gram = min(GRAM, length) if length == window else length
    grams = ngram_hashes(words, gram)
    at = winnow(grams, length - gram + 1)
    return at, grams[at]


def _item_windows(items: DataFrame, window: int) -> DataFrame:
    """``item, length, window, prints``: each item's window hashes and fingerprints."""

    def cut(batches):
        for batch in batches:
            out = []
            for item, data in zip(batch.column("item").to_pylist(), text_bytes(batch.column("text"))):
                words = _words(data)
                if len(words):
                    length = min(window, len(words))
                    out.append((item, length, ngram_hashes(words, length).view(np.int64),
                                _fingerprints(words, length, window)[1].view(np.int64)))
            items, lengths, windows, prints = zip(*out) if out else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(items, pa.string()), pa.array(lengths, pa.int64()),
                 pa.array(windows, pa.list_(pa.int64())), pa.array(prints, pa.list_(pa.int64()))],
                ["item", "length", "windows", "prints"])

    return items.mapInArrow(cut, "item string, length bigint, windows array<bigint>, prints array<bigint>")


def _scanned(docs: DataFrame, benchmark: DataFrame, id_col: str, text_col: str, item_col: str, item_text_col: str,
             window: int) -> tuple[DataFrame, DataFrame]:
    """``id, row_key, n_words`` of all rows, and ``row_key, spans, n_items, items`` of those with hits."""
    if window <= GRAM:
        raise ValueError(f"window must be over {GRAM} words")
    items = materialize(_item_windows(
        benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text")), window),
        "benchmark-windows")
    known = key_filter(items.select(F.explode("prints").alias("print")), "print")
    lengths = sorted(r.length for r in items.select("length").distinct().collect())

    def scan(batches):
        for batch in batches:
            counts, found = [], []
            for data in text_bytes(batch.column("text")):
                words = _words(data)
                counts.append(len(words))
                hits = []
                for length in lengths:
                    at, prints = _fingerprints(words, length, window)
                    at = at[known.might_hold(prints.view(np.int64))]
                    if len(at):
                        gram = min(GRAM, length) if length == window else length
                        starts = np.unique(at[:, None] - np.arange(length - gram + 1))
                        starts = starts[(starts >= 0) & (starts <= len(words) - length)]
                        hashes = ngram_hashes(words, length)[starts].view(np.int64)
                        hits += [{"start": s, "length": length, "window": h}
                                 for s, h in zip(starts.tolist(), hashes.tolist())]
                found.append(hits)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("row_key"), pa.array(counts, pa.int64()), pa.array(found, hit_type)],
                ["id", "row_key", "n_words", "hits"])

    hit_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("window", pa.int64())]))
    scanned = materialize(
        docs.select(F.col(id_col).alias("id"), _row_key(id_col, text_col).alias("row_key"),
                    F.col(text_col).alias("text"))
        .mapInArrow(scan, f"id {dict(docs.dtypes)[id_col]}, row_key struct<a:bigint,b:bigint>, n_words bigint, "
                          "hits array<struct<start:bigint,length:bigint,window:bigint>>"), "document-windows")

    windows = materialize(items.select("item", "length", F.explode("windows").alias("window")).distinct(),
                          "benchmark-windows")
    hits = (scanned.where(F.size("hits") > 0).select("row_key", F.explode("hits").alias("hit"))
            .select("row_key", "hit.*").join(windows, ["length", "window"]))
    # One row per document and start first: a passage of many items marks its words once.
    spans = (hits.groupBy("row_key", "start").agg(F.max("length").alias("length"))
             .groupBy("row_key").agg(F.sort_array(F.collect_list(F.struct("start", "length"))).alias("starts")))
    names = (hits.select("row_key", "item").distinct().groupBy("row_key")
             .agg(F.count("item").alias("n_items"), F.sort_array(F.collect_list("item")).alias("items")))
    merged = F.expr("""aggregate(starts, cast(array() as array<struct<start:bigint,end:bigint>>), (done, s) ->
        if(size(done) > 0 and element_at(done, -1).end >= s.start,
           concat(slice(done, 1, size(done) - 1), array(struct(element_at(done, -1).start as start,
                  greatest(element_at(done, -1).end, s.start + s.length) as end))),
           concat(done, array(struct(s.start as start, s.start + s.length as end)))))""")
    found = materialize(spans.select("row_key", merged.alias("spans")).join(names, "row_key"), "hits")
    return scanned, found


def _row_key(id_col: str, text_col: str) -> Column:
    # Two hashes: among very many texts some share one of 64 bits.
    return F.struct(F.xxhash64(id_col, text_col).alias("a"), F.xxhash64(text_col, id_col).alias("b"))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text", window: int = 10) -> DataFrame:
    """Document words that repeat a passage of a benchmark item.

    Words are runs of ASCII letters and digits (letters folded) and non-ASCII
    characters.  A passage is ``window`` consecutive words of an item, or a
    whole item that is shorter.

    Returns one row per document row: ``<id_col>, n_words, n_hit`` (words
    inside any occurrence of a passage), ``n_items`` and ``items`` (ids, as
    sorted strings, of items with an occurring passage) and ``spans`` (merged
    hit spans as word offsets, end exclusive).  A null text has no words, and
    a text or item without words hits nothing.  Repeated document rows each get their row;
    repeated items count once.  Items without an id hit words but are not
    listed.  Other columns are ignored.
    """
    scanned, found = _scanned(docs, benchmark, id_col, text_col, item_col, item_text_col, window)
    return (scanned.select("id", "row_key", "n_words").join(found, "row_key", "left")
            .select(F.col("id").alias(id_col), "n_words",
                    F.expr("coalesce(aggregate(spans, 0L, (n, s) -> n + s.end - s.start), 0L)").alias("n_hit"),
                    F.coalesce("n_items", F.lit(0)).cast("bigint").alias("n_items"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    F.coalesce("spans", F.array().cast("array<struct<start:bigint,end:bigint>>")).alias("spans")))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text", window: int = 10) -> DataFrame:
    """The rows of ``docs`` that repeat no passage of the benchmark, with all their columns."""
    _, found = _scanned(docs, benchmark, id_col, text_col, item_col, item_text_col, window)
    key = free_name(docs, "row_key")
    return (docs.withColumn(key, _row_key(id_col, text_col))
            .join(found.select(F.col("row_key").alias(key)), key, "left_anti").drop(key))
