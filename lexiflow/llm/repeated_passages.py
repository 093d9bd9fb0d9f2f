"""Removal of byte strings that occur more than once in a corpus.

Every window of 200 bytes has an anchor, the smallest of its 72-byte hashes, and
equal windows have equal anchors.  An anchor with the text of its windows is a
context.  Contexts that occur again as a whole are repeated throughout; the
others are compared with all contexts of the same anchor.

For that, the Burrows-Wheeler transforms of the contexts are merged.  Contexts
are aligned at their anchor, so a transform has one character a column: the one
before the column's suffix.  The merge refines the interleave of the contexts
from the last column to the first.  A step splits it by the characters in front,
stably, which leaves the longer suffixes in order without comparing them; the
length each suffix shares with its neighbour is carried along.  Neighbours that
share 200 bytes are repeated strings.

A filter of fixed size keeps anchors that occur once out of all later steps, and
another keeps texts without repeats out of the joins.  Both only save work.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiflow.llm.id_filter import join_some, key_filter
from lexiflow.llm.text_arrays import hash_sums, mix, text_bytes
from lexiflow.session import materialize

GRAM = 72
BLOCK = 1 << 20
PLACE = np.uint64(BLOCK - 1)
MAX_GROUP = 50_000
FILTER_BITS = 1 << 25
NO_BYTE = 0xFF  # never part of UTF-8


def window_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` bytes of at most a block."""
    sums, factors = hash_sums(data)
    return mix((sums[length:] - sums[:-length]) * factors[:len(data) - length + 1])


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchors of a text's windows: gram hash, context hash, first window, number of windows, place after the first."""
    run, parts = length - GRAM + 1, []
    for begin in range(0, len(data) - length + 1, BLOCK - length):
        block = data[begin:begin + BLOCK - 1]
        sums, factors = hash_sums(block)
        grams = mix((sums[GRAM:] - sums[:-GRAM]) * factors[:len(block) - GRAM + 1])
        # Smallest hash first, of equal ones the last place.
        least, reach = (grams & ~PLACE) | (PLACE - np.arange(len(grams), dtype=np.uint64)), 1
        while reach < run:
            step = min(reach, run - reach)
            least = np.minimum(least[:-step], least[step:])
            reach += step
        owner = (PLACE - (least & PLACE)).astype(np.int64)
        first = np.flatnonzero(np.diff(owner, prepend=-1))
        windows = np.diff(first, append=len(owner))
        ends = first + windows + length - 1
        context = mix((sums[ends] - sums[first]) * factors[first] + windows.astype(np.uint64))
        parts.append((grams[owner[first]], context, first + begin, windows, owner[first] - first))
    return tuple(np.concatenate(part) for part in zip(*parts)) if parts else (np.empty(0, np.uint64),) * 2 + (np.empty(0, np.int64),) * 3


def shared_windows(text: np.ndarray, groups: np.ndarray, length: int, n_starts: int) -> np.ndarray:
    """Which windows of aligned texts occur in another text of the group.

    ``text`` has a text a row, filled up with ``NO_BYTE``, and ``groups``
    ascends.  Returns a flag for each row and each of the first ``n_starts`` columns.
    """
    n, columns = len(text), np.ascontiguousarray(text.T)
    shared = np.zeros((n, n_starts), dtype=bool)
    order, common = np.arange(n), np.zeros(n + 1, dtype=np.int32)
    same_group = np.concatenate([[False], groups[1:] == groups[:-1]])
    bases = groups.astype(np.int64) << 8
    for column in range(text.shape[1] - 1, -1, -1):
        front = bases + columns[column][order]
        if (front[1:] < front[:-1]).any():
            by = np.argsort(front, kind="stable")
            order, front = order[by], front[by]
            # The length shared across a gap is the least of those inside it.
            low = np.concatenate([[0], by[:-1] + 1])
            apart = np.flatnonzero((low != by) & (low < by + 1))
            after = common[by]
            if len(apart):
                after[apart] = np.minimum.reduceat(common, np.stack([low[apart], by[apart] + 1], axis=1).ravel())[::2]
        else:
            after = common[:-1]
        alike = same_group & np.concatenate([[False], front[1:] == front[:-1]]) & ((front & 0xFF) != NO_BYTE)
        common[:-1] = np.where(alike, after + 1, 0)
        if column < n_starts:
            found = np.flatnonzero(common[:-1] >= length)
            shared[order[found], column] = shared[order[found - 1], column] = True
    return shared


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(flags.astype(np.int8), prepend=0, append=0))
    return edges[::2], edges[1::2]


def _anchor_rows(rows: DataFrame, length: int, repeated) -> DataFrame:
    """``gram, context, row_key, place`` of anchors whose gram may be repeated; place packs start, windows and anchor."""

    def scan(batches):
        for batch in batches:
            found, counts = [], []
            for data in text_bytes(batch.column("text")):
                gram, context, start, windows, at = anchors(data if data is not None else np.empty(0, np.uint8), length)
                keep = repeated.might_hold(gram.view(np.int64))
                found.append((gram[keep], context[keep], (start << 16 | windows << 8 | at)[keep]))
                counts.append(int(keep.sum()))
            gram, context, place = (np.concatenate(part) for part in zip(*found))
            yield pa.RecordBatch.from_arrays(
                [pa.array(gram.view(np.int64)), pa.array(context.view(np.int64)),
                 pa.array(np.repeat(batch.column("row_key").to_numpy(), counts)), pa.array(place)],
                ["gram", "context", "row_key", "place"])

    return rows.select("row_key", "text").mapInArrow(scan, "gram bigint, context bigint, row_key bigint, place bigint")


def _repeated_grams(rows: DataFrame, length: int) -> DataFrame:
    def scan(batches):
        for batch in batches:
            grams = [anchors(data, length)[0] for data in text_bytes(batch.column("text")) if data is not None]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.empty(0, np.uint64), *grams]).view(np.int64))], ["gram"])

    return rows.select("text").mapInArrow(scan, "gram bigint").groupBy("gram").count().where("count > 1").select("gram")


def _context_texts(rows: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """``gram, crowded, row_key, start, at, context``: the bytes of each wanted context."""

    def cut(batches):
        for batch in batches:
            out = []
            for data, key, places in zip(text_bytes(batch.column("text")), batch.column("row_key").to_pylist(),
                                         batch.column("places").to_pylist()):
                for gram, crowded, place in ((p["gram"], p["crowded"], p["place"]) for p in places):
                    start, windows, at = place >> 16, place >> 8 & 0xFF, place & 0xFF
                    out.append((gram, crowded, key, start, at, data[start:start + windows + length - 1].tobytes()))
            columns = zip(*out) if out else [()] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    types = (pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.int32(), pa.binary())
    names = ["gram", "crowded", "row_key", "start", "at", "context"]
    places = wanted.groupBy("row_key").agg(F.collect_list(F.struct("gram", "crowded", "place")).alias("places"))
    return (join_some(rows, places, "row_key", "inner").select("row_key", "text", "places")
            .mapInArrow(cut, "gram bigint, crowded boolean, row_key bigint, start bigint, at int, context binary"))


def _merged(contexts: DataFrame, length: int) -> DataFrame:
    """``row_key, start, end`` of the bytes of contexts that another context of the same anchor has too."""
    run = length - GRAM + 1

    def repeats(table: pa.Table) -> pa.RecordBatch:
        grams, at = table["gram"].to_numpy(), table["at"].to_numpy().astype(np.int64)
        context = table["context"].combine_chunks()
        lengths = pc.binary_length(context).to_numpy().astype(np.int64)
        text = np.full((len(grams), run - 1 + length), NO_BYTE, dtype=np.uint8)
        row = np.repeat(np.arange(len(grams)), lengths)
        column = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths - (run - 1 - at), lengths)
        text[row, column] = np.frombuffer(b"".join(v.as_buffer() for v in context), np.uint8)
        shared = shared_windows(text, np.cumsum(np.diff(grams, prepend=grams[:1]) != 0), length, run)
        # A free column on the right keeps the runs of two rows apart.
        first, last = _runs(np.pad(shared, ((0, 0), (0, 1))).ravel())
        row, first = np.divmod(first, run + 1)
        start = table["start"].to_numpy()[row] + first - (run - 1 - at[row])
        return pa.RecordBatch.from_arrays(
            [table["row_key"].combine_chunks().take(pa.array(row)), pa.array(start),
             pa.array(start + last - row * (run + 1) - first + length - 1)], ["row_key", "start", "end"])

    def merge(batches):
        held = None
        for batch in batches:
            if batch.num_rows:
                table = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
                grams = table["gram"].to_numpy()
                whole = int(np.searchsorted(grams, grams[-1]))  # the last group may go on in the next batch
                if whole:
                    yield repeats(table.slice(0, whole))
                held = table.slice(whole)
        if held is not None:
            yield repeats(held)

    return (contexts.select("gram", "row_key", "start", "at", "context").repartition("gram").sortWithinPartitions("gram")
            .mapInArrow(merge, "row_key bigint, start bigint, end bigint"))


def _counted(contexts: DataFrame, length: int) -> DataFrame:
    """The same for anchors with so many contexts that no task should hold them: each window is counted by its hash."""

    def windows(batches):
        for batch in batches:
            hashes = [window_hashes(data, length).view(np.int64) for data in text_bytes(batch.column("context"))]
            counts = [len(h) for h in hashes]
            starts = np.repeat(batch.column("start").to_numpy(), counts) + np.concatenate([np.arange(n) for n in counts] or [[]])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(batch.column("gram").to_numpy(), counts)), pa.array(np.concatenate(hashes or [np.empty(0, np.int64)])),
                 pa.array(np.repeat(batch.column("row_key").to_numpy(), counts)), pa.array(starts.astype(np.int64))],
                ["gram", "window", "row_key", "start"])

    rows = contexts.mapInArrow(windows, "gram bigint, window bigint, row_key bigint, start bigint")
    repeated = rows.groupBy("gram", "window").count().where("count > 1").drop("count")
    return rows.join(repeated, ["gram", "window"], "left_semi").select("row_key", "start", (F.col("start") + length).alias("end"))


def repeated_spans(rows: DataFrame, length: int, max_group: int = MAX_GROUP) -> DataFrame:
    """``row_key, spans``: where the texts of ``row_key, text`` hold strings of ``length`` bytes that start anywhere else too."""
    found = materialize(_anchor_rows(rows, length, key_filter(_repeated_grams(rows, length), "gram", FILTER_BITS)), "anchors")
    contexts = materialize(found.groupBy("gram", "context").agg(
        F.count("*").alias("n"), F.min(F.struct("row_key", "place")).alias("first")), "contexts")
    several = contexts.groupBy("gram").count().where("count > 1").select("gram", (F.col("count") > max_group).alias("crowded"))
    wanted = materialize(contexts.join(several, "gram").select("gram", "crowded", "first.*"), "open-contexts")
    texts = _context_texts(rows, wanted, length)

    whole = found.join(contexts.where("n > 1").select("gram", "context"), ["gram", "context"], "left_semi").select(
        "row_key", F.shiftright("place", 16).alias("start"),
        (F.shiftright("place", 16) + F.shiftright("place", 8).bitwiseAND(0xFF) + length - 1).alias("end"))
    spans = whole.union(_merged(texts.where("not crowded"), length))
    if not wanted.where("crowded").isEmpty():
        spans = spans.union(_counted(texts.where("crowded"), length))
    # Spans that start within one length of each other overlap.
    cells = spans.groupBy("row_key", F.expr(f"start div {length}")).agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return materialize(cells.groupBy("row_key").agg(F.collect_list(F.struct("start", "end")).alias("spans")), "repeated-spans")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200,
                   max_group: int = MAX_GROUP) -> DataFrame:
    """Every text without the bytes of strings that the corpus holds more than once.

    A byte is removed when a string of ``length`` UTF-8 bytes (73 to 300) over
    it also starts at another place, in the same text or another.  Strings are
    judged on the texts as they came and never reach across texts.

    Returns one row per input row: ``<id_col>, n_bytes, removed`` (maximal
    spans of removed bytes, end exclusive) and ``kept``, the remaining bytes,
    which may begin or end inside a character.  A null text counts as empty.
    Repeated rows repeat each other's texts.  Other columns are ignored; an
    empty table gives an empty result.
    """
    if not GRAM < length <= 300:
        raise ValueError(f"length must be from {GRAM + 1} to 300")

    def remove(batches):
        for batch in batches:
            sizes, removed, kept = [], [], []
            for data, spans in zip(text_bytes(batch.column("text")), batch.column("spans")):
                data = np.empty(0, np.uint8) if data is None else data
                edges = np.zeros(len(data) + 1, dtype=np.int32)
                if spans.is_valid:
                    np.add.at(edges, spans.values.field("start").to_numpy(), 1)
                    np.add.at(edges, spans.values.field("end").to_numpy(), -1)
                gone = np.cumsum(edges[:-1]) > 0
                sizes.append(len(data))
                removed.append([{"start": a, "end": b} for a, b in zip(*(x.tolist() for x in _runs(gone)))])
                kept.append(data[~gone].tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes, pa.int64()), pa.array(removed, span_type),
                                              pa.array(kept, pa.binary())], ["id", "n_bytes", "removed", "kept"])

    span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(id_col, text_col).alias("row_key"))
    found = join_some(rows, repeated_spans(rows, length, max_group), "row_key", "left").select("id", "text", "spans")
    return found.mapInArrow(remove, f"id {dict(rows.dtypes)['id']}, n_bytes bigint, "
                                    "removed array<struct<start:bigint,end:bigint>>, kept binary").withColumnRenamed("id", id_col)
