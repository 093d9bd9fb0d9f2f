"""Quality rules for documents, with boilerplate found by cross-document line frequency.

Each line with a word is normalised (ASCII letters folded, runs of anything but
words and digits dropped) and hashed.  Per host, distinct documents are counted
for each line.  Long lines in more than a few documents, and short ones in more
than a share of the host's documents, are boilerplate and are dropped from the
text; a document that loses most of its words with them is rejected.

Line hashes, not texts, are shuffled, and counts are combined before the
exchange, so a line that a third of all documents share is one row a task.  The
boilerplate lines go to the tasks that scan the texts as a sorted array of
hashes.  If there are too many for that, texts are joined with their lines to drop.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiflow.llm.text_arrays import (ALPHANUMERIC, FOLD_ASCII, SPACED, mix, ngram_hashes, span_hashes, text_bytes,
                                      word_bounds)
from lexiflow.session import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_LINE_SHARE = 0.01
MIN_LINE_DOCS = 10
LONG_LINE_WORDS = 10  # so many words in a row don't recur by chance, however large the host
MAX_LOST_SHARE = 0.5
MAX_SENT_LINES = 1 << 22  # 32 MB in every executor

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[list(b"#*$%&|<>")] = True
CHARACTER = (np.arange(256) & 0xC0) != 0x80  # bytes that start a code point
NOT_LF = np.ones(256, dtype=bool)
NOT_LF[0x0A] = False


def repeated_words(words: np.ndarray, run: int = 3) -> int:
    """Words inside any run of ``run`` words that the text has twice or more."""
    runs = ngram_hashes(words, run)
    if not len(runs):
        return 0
    _, which, counts = np.unique(runs, return_inverse=True, return_counts=True)
    inside = np.zeros(len(words), dtype=bool)
    starts = np.flatnonzero(counts[which] > 1)
    for i in range(run):
        inside[starts + i] = True
    return int(inside.sum())


def _line_words(starts: np.ndarray, line_starts: np.ndarray, line_ends: np.ndarray) -> np.ndarray:
    return np.searchsorted(starts, line_ends) - np.searchsorted(starts, line_starts)


def normalised_lines(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end, hash and number of words of each line that has letters or digits, normalised."""
    data = FOLD_ASCII[data]
    (line_starts, line_ends), (starts, ends) = word_bounds(data, NOT_LF), word_bounds(data, ALPHANUMERIC)
    counts = _line_words(starts, line_starts, line_ends)
    words = span_hashes(data, starts, ends)
    first, full = np.cumsum(counts) - counts, counts > 0
    # The place of a word in its line goes into the sum, so order counts.
    place = np.arange(len(words)) - np.repeat(first, counts)
    hashes = np.add.reduceat(mix(words + mix(place + 1)), first[full]) if len(words) else words
    return line_starts[full], line_ends[full], hashes.view(np.int64), counts[full]


def drop_lines(data: np.ndarray, gone: np.ndarray, host: int = 0) -> np.ndarray:
    """A text, as bytes, without the lines whose hash, salted by the host's, is in a sorted array."""
    starts, ends, hashes, _ = normalised_lines(data)
    hashes = hashes ^ np.int64(host)
    stays = np.ones(len(data), dtype=bool)
    for k in np.flatnonzero(gone[np.minimum(np.searchsorted(gone, hashes), len(gone) - 1)] == hashes) if len(gone) else ():
        stays[starts[k]:ends[k] + 1] = False
    return data[stays]


def _host_hash(host: str) -> int:
    return int.from_bytes(hashlib.blake2b(host.encode(), digest_size=8).digest(), "little", signed=True)


def measure(data: np.ndarray | None) -> dict:
    """The counts of one text, given as bytes."""
    if data is None or not len(data):
        return dict.fromkeys(COUNTS, 0)
    starts, ends = word_bounds(data, SPACED)
    line_starts, line_ends = word_bounds(data, NOT_LF)
    full = _line_words(starts, line_starts, line_ends) > 0
    n_lines = int(full.sum())
    lines = span_hashes(data, line_starts[full], line_ends[full])
    return {"n_words": len(starts), "word_chars": int((SPACED[data] & CHARACTER[data]).sum()),
            "n_symbols": int(SYMBOLS[data].sum()), "n_dup_lines": n_lines - len(np.unique(lines)),
            "n_repeat_words": repeated_words(span_hashes(data, starts, ends))}


def _lines(batches):
    """One row per document and distinct line."""
    for batch in batches:
        found, long = [np.zeros(0, np.int64)], [np.zeros(0, bool)]
        for data in text_bytes(batch.column("text")):
            _, _, hashes, words = normalised_lines(np.zeros(0, np.uint8) if data is None else data)
            hashes, at = np.unique(hashes, return_index=True)
            found.append(hashes)
            long.append(words[at] >= LONG_LINE_WORDS)
        of = pa.array(np.repeat(np.arange(len(found) - 1), [len(lines) for lines in found[1:]]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id").take(of), batch.column("host").take(of), pa.array(np.concatenate(found)),
             pa.array(np.concatenate(long))], ["id", "host", "line", "long"])


def _sent_lines(common: DataFrame) -> np.ndarray:
    """The (host, line) pairs as a sorted array of hashes."""

    def salt(batches):
        for batch in batches:
            hosts = np.array([_host_hash(host) for host in batch.column("host").to_pylist()], dtype=np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(batch.column("line").to_numpy() ^ hosts)], ["line"])

    return np.sort(common.mapInArrow(salt, "line bigint").toPandas()["line"].to_numpy(np.int64))


def _cleaner(lines: np.ndarray | None):
    """Counts of each text, the text without its common lines, and the words lost with them.

    The lines to drop are ``lines`` for all texts, or a column of sorted hashes.
    """
    def clean(batches):
        for batch in batches:
            rows, texts, lost = [], [], []
            for data, host, gone in zip(text_bytes(batch.column("text")), batch.column("host").to_pylist(), batch.column("gone")):
                rows.append(measure(data))
                before = rows[-1]["n_words"]
                if data is not None and lines is not None:
                    data = drop_lines(data, lines, _host_hash(host))
                elif data is not None and gone.is_valid:
                    data = drop_lines(data, gone.values.to_numpy())
                lost.append(before - (len(word_bounds(data, SPACED)[0]) if data is not None else 0))
                texts.append(None if data is None else data.tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array([r[c] for r in rows], pa.int64()) for c in COUNTS), pa.array(lost, pa.int64()),
                 pa.array(texts, pa.binary()).cast(pa.string())], ["id", *COUNTS, "lost", "clean_text"])
    return clean


def line_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                 max_line_share: float = MAX_LINE_SHARE, min_line_docs: int = MIN_LINE_DOCS,
                 max_lost_share: float = MAX_LOST_SHARE, max_sent_lines: int = MAX_SENT_LINES) -> DataFrame:
    """Measure every document, drop its boilerplate lines and decide whether to keep it.

    A line is boilerplate on a host when more than ``min_line_docs`` of the
    host's documents have it and, if it has fewer than 10 words, also more than
    ``max_line_share`` of them.  Rows are kept
    unless they have fewer than 50 words, over half of their words in repeated
    runs of three, or lost over ``max_lost_share`` of their words with boilerplate.

    Returns one row per input row: the id, ``n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed, kept, n_boilerplate_words,
    clean_text``.  The first five counts are those of the text as it came.  A
    null text has no words and stays null.  Rows without a host are one host.
    Repeated rows and rows with one id are one document for the counts.  An
    empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(host_col).cast("string").alias("host"),
                       F.col(text_col).alias("text"))
    id_type = dict(docs.dtypes)[id_col]
    rows = rows.withColumn("host", F.coalesce("host", F.lit("")))
    lines = materialize(rows.mapInArrow(_lines, f"id {id_type}, host string, line bigint, long boolean"), "document-lines")
    limits = rows.groupBy("host").agg(F.count_distinct("id").alias("docs")).select(
        "host", (F.col("docs") * max_line_share).alias("share"))
    common = materialize(lines.groupBy("host", "line", "long").agg(F.count_distinct("id").alias("docs"))
                         .where(F.col("docs") > min_line_docs).join(limits, "host").where("long OR docs > share")
                         .select("host", "line"), "common-lines")
    sent = None
    if common.count() <= max_sent_lines:
        sent, rows = _sent_lines(common), rows.withColumn("gone", F.lit(None).cast("array<bigint>"))
    else:
        gone = materialize(lines.join(common, ["host", "line"]).groupBy(F.col("id").alias("gone_id"), F.col("host").alias("gone_host"))
                           .agg(F.sort_array(F.collect_set("line")).alias("gone")), "lines-to-drop")
        rows = rows.join(gone, F.col("id").eqNullSafe(F.col("gone_id")) & (F.col("host") == F.col("gone_host")), "left")
    cleaned = rows.select("id", "host", "text", "gone").mapInArrow(
        _cleaner(sent), f"id {id_type}, {', '.join(f'{c} bigint' for c in COUNTS)}, lost bigint, clean_text string")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return cleaned.select(F.col("id").alias(id_col), *COUNTS, failed.alias("base_failed"),
                          (~failed & (F.col("lost") <= max_lost_share * F.col("n_words"))).alias("kept"),
                          F.col("lost").alias("n_boilerplate_words"), "clean_text")
