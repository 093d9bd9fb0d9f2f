"""Languages of texts, also of texts that switch between several.

Each word gets a score for every language from its hashed byte trigrams.  The
script of its letters narrows the candidates first.  Viterbi's algorithm then
finds the best sequence of languages when every switch costs a penalty, so a
lone word that looks foreign doesn't break a span.

Trigrams are counted over all labelled texts, where the texts are; the model is
one row of counts per language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexiflow.llm.text_arrays import BLOCK_BYTES, FOLD_ASCII, text_bytes, word_bounds

SWITCH_PENALTY = 12.0
BLOCK_WORDS = 1 << 17
GRAMS = 1 << 16
UNKNOWN = "und"
RULED_OUT = -100.0

# ASCII letters and all non-ASCII characters make up a word here.
LETTERS = np.zeros(256, dtype=bool)
LETTERS[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

# Code points of the scripts that tell languages apart; other letters say nothing.
SCRIPT_RANGES = (
    ((0x41, 0x5A), (0x61, 0x7A), (0xC0, 0x2BF), (0x1E00, 0x1EFF)),       # Latin
    ((0x380, 0x3FF), (0x1F00, 0x1FFF)),                                  # Greek
    ((0x400, 0x53F),),                                                   # Cyrillic
    ((0x540, 0x57F),),                                                   # Armenian
    ((0x5C0, 0x5FF),),                                                   # Hebrew
    ((0x600, 0x6FF), (0x740, 0x77F)),                                    # Arabic
    ((0x900, 0x97F),),                                                   # Devanagari
    ((0x980, 0x9FF),),                                                   # Bengali
    ((0xA00, 0xA7F),),                                                   # Gurmukhi
    ((0xA80, 0xAFF),),                                                   # Gujarati
    ((0xB80, 0xBFF),),                                                   # Tamil
    ((0xC00, 0xC7F),),                                                   # Telugu
    ((0xC80, 0xCFF),),                                                   # Kannada
    ((0xD00, 0xD7F),),                                                   # Malayalam
    ((0xE00, 0xE7F),),                                                   # Thai
    ((0x1080, 0x10FF),),                                                 # Georgian, and the end of Myanmar
    ((0x1200, 0x137F),),                                                 # Ethiopic
    ((0x3040, 0x30FF),),                                                 # kana
    ((0x3400, 0x9FFF),),                                                 # Han
    ((0xAC00, 0xD7BF),),                                                 # Hangul
)
N_SCRIPTS = len(SCRIPT_RANGES) + 1


def _script_table() -> np.ndarray:
    """Script number by the first two bytes of a character, which tell up to 64 code points apart."""
    table = np.zeros((256, 256), dtype=np.int8)
    for script, ranges in enumerate(SCRIPT_RANGES, 1):
        for low, high in ranges:
            for point in [*range(low, high + 1, 64), high]:
                first, *rest = chr(point).encode()
                if len(rest) == 2:
                    table[first, rest[0]] = script
                elif rest:
                    table[first] = script
            table[low:min(high, 0x7F) + 1] = script
    return table.ravel()


SCRIPTS = _script_table()
SLOTS = GRAMS + N_SCRIPTS


def _words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigram slot at each byte, and start and end of each word.

    The word from byte s to e owns the slots from s to e, which take in a space on either side.
    """
    folded = np.full(len(data) + 2, 0x20, dtype=np.uint32)
    folded[1:-1] = np.where(LETTERS[data], FOLD_ASCII[data], 0x20)
    codes = folded[:-2] * np.uint32(0x9E3779B1) + folded[1:-1] * np.uint32(0x85EBCA6B) + folded[2:] * np.uint32(0xC2B2AE35)
    return (codes >> np.uint32(16)).astype(np.intp), *word_bounds(data, LETTERS)


def _parts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[np.ndarray]:
    """A text in blocks cut between words, as the arrays over a block take many bytes for each of its own."""
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + BLOCK_BYTES, side="right")))
        yield data[starts[first]:ends[last - 1]]
        first = last


def _word_scripts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    pairs = data.astype(np.uint16) << np.uint16(8)
    pairs[:-1] |= data[1:]
    # Bytes inside a character are none of the table's first bytes.
    return np.maximum.reduceat(np.where(LETTERS[data], SCRIPTS[pairs], 0), starts)


def has_letter(data: np.ndarray) -> bool:
    return bool((LETTERS & (np.arange(256) < 0x80))[data].any()) or any(map(str.isalpha, data.tobytes().decode()))


@dataclass(frozen=True)
class LanguageModel:
    """Languages in order, their trigram scores and the scripts that each is written in."""

    languages: tuple[str, ...]
    weights: np.ndarray  # trigram slot x language
    written_in: np.ndarray  # script x language

    def word_scores(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores by word and language, and the words' bounds; long texts are scored in blocks cut between words."""
        starts, ends = word_bounds(data, LETTERS)
        scores = np.empty((len(starts), len(self.languages)), dtype=np.float32)
        first = 0
        for part in _parts(data, starts, ends):
            codes, lows, highs = _words(part)
            sums = np.zeros((len(part) + 1, len(self.languages)))
            np.cumsum(self.weights[codes], axis=0, dtype=np.float64, out=sums[1:])
            block = sums[highs] - sums[lows]
            block[~self.written_in[_word_scripts(part, lows)]] = RULED_OUT
            scores[first:first + len(lows)] = block
            first += len(lows)
        return scores, starts, ends


def _one_language(scores: np.ndarray, best: int, penalty: float) -> bool:
    """Whether no stretch gains enough in another language to pay for its share of the switches."""
    total, lowest = np.zeros(scores.shape[1]), np.zeros(scores.shape[1])
    for first in range(0, len(scores), BLOCK_WORDS):
        block = scores[first:first + BLOCK_WORDS]
        gains = total + np.cumsum(block - block[:, [best]], axis=0, dtype=np.float64)
        before = np.minimum.accumulate(np.vstack([np.minimum(lowest, total), gains[:-1]]), axis=0)
        if (gains - before).max() > penalty / 2:
            return False
        total, lowest = gains[-1], before[-1]
    return True


def best_path(scores: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The best language of each word when a switch costs ``penalty``."""
    best = int(scores.sum(axis=0, dtype=np.float64).argmax())
    if _one_language(scores, best, penalty):
        return np.full(len(scores), best, dtype=np.int16)
    came = np.empty(scores.shape, dtype=np.int16)
    total, stay = np.zeros(scores.shape[1]), np.arange(scores.shape[1])
    for i, row in enumerate(scores):
        top = int(total.argmax())
        switch = total < total[top] - penalty
        came[i] = np.where(switch, top, stay)
        total = np.where(switch, total[top] - penalty, total) + row
    path = np.empty(len(scores), dtype=np.int16)
    path[-1] = total.argmax()
    for i in range(len(scores) - 1, 0, -1):
        path[i - 1] = came[i, path[i]]
    return path


def label_text(data: np.ndarray | None, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> tuple[str, float, list]:
    """Main language, confidence from 0 to 1, and spans as (start, end, language) in code points."""
    if data is None or not len(data) or not model.languages or not has_letter(data):
        return UNKNOWN, 0.0, []
    scores, starts, ends = model.word_scores(data)
    path = best_path(scores, penalty)
    sizes = np.bincount(path, weights=ends - starts, minlength=len(model.languages))
    main = int(sizes.argmax())
    own = scores[path == main].sum(axis=0, dtype=np.float64)
    margin = own[main] - np.delete(own, main).max(initial=-np.inf)
    score = float(sizes[main] / sizes.sum() / (1 + np.exp(-np.clip(margin, -30, 30))))
    first = np.flatnonzero(np.diff(path, prepend=-1))
    last = np.append(first[1:], len(path)) - 1
    places = np.zeros(len(data) + 1, dtype=np.int32)
    np.cumsum((data & 0xC0) != 0x80, dtype=np.int32, out=places[1:])
    spans = [{"start": int(places[starts[a]]), "end": int(places[ends[b]]), "lang": model.languages[path[a]]}
             for a, b in zip(first, last)]
    return model.languages[main], score, spans


def fit_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit the model to all texts with a language; rows with a null in either column are ignored."""

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, data in zip(batch.column("lang").to_pylist(), text_bytes(batch.column("text"))):
                for part in _parts(data, *word_bounds(data, LETTERS)):
                    codes, starts, ends = _words(part)
                    inside = np.zeros(len(part) + 1, dtype=np.int8)
                    inside[starts], inside[ends] = 1, -1
                    total = totals.setdefault(lang, np.zeros(SLOTS, dtype=np.int64))
                    total += np.bincount(codes[np.cumsum(inside[:-1], dtype=np.int8) > 0], minlength=SLOTS)
                    total[GRAMS:] += np.bincount(_word_scripts(part, starts), minlength=N_SCRIPTS)
        for lang, total in totals.items():
            slots = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(slots)), pa.array(slots), pa.array(total[slots])],
                                             ["lang", "slot", "n"])

    rows = (docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
            .where("lang is not null and text is not null")
            .mapInArrow(count, "lang string, slot bigint, n bigint").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas())
    languages = tuple(sorted(rows["lang"].unique()))
    counts = np.zeros((SLOTS, len(languages)))
    counts[rows["slot"].to_numpy(dtype=np.intp), [languages.index(lang) for lang in rows["lang"]]] = rows["n"]
    grams, scripts = counts[:GRAMS] + 0.1, counts[GRAMS:]
    weights = np.log(grams / grams.sum(axis=0))
    written_in = scripts >= 0.01 * scripts.sum(axis=0)
    written_in[~written_in.any(axis=1)] = True
    written_in[0] = True
    return LanguageModel(languages, (weights - weights.mean(axis=1, keepdims=True)).astype(np.float32)
                         if languages else weights, written_in)


def label_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                    penalty: float = SWITCH_PENALTY) -> DataFrame:
    """Add ``lang_pred, score, lang_spans`` to texts.

    ``lang_pred`` is the language of most of the text's letters.  A text that is
    null or has no letter gets ``und``, score 0 and no spans.  All rows are
    kept; columns of those names are replaced.
    """
    added = T.StructType([
        T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
        T.StructField("lang_spans", T.ArrayType(T.StructType([
            T.StructField("start", T.LongType()), T.StructField("end", T.LongType()), T.StructField("lang", T.StringType())])))])
    frame = docs.drop(*added.names)
    at, names = frame.columns.index(text_col), [*frame.columns, *added.names]
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())]))
    shared = frame.sparkSession.sparkContext.broadcast(model)

    def add(batches):
        for batch in batches:
            found = [label_text(data, shared.value, penalty) for data in text_bytes(batch.column(at))]
            columns = list(zip(*found)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(c, kind) for c, kind in zip(columns, (pa.string(), pa.float64(), spans)))], names)

    return frame.mapInArrow(add, T.StructType([*frame.schema, *added]))
