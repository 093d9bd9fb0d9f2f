"""License texts and notices inside documents, found by patience alignment.

A template is aligned with the part of a text where its words are dense.  Words
that occur once in both are anchors; the longest increasing subsequence of them
is kept, and the gaps between are aligned in the same way.  The share of the
template's words that found a partner is its coverage, so edited names, changed
punctuation and reflowed lines lower it only a little.

Licenses often differ in a name or a version alone.  A template lists the
phrases that tell it from its neighbours; each must be in the text as a whole,
with no other word inside.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from lexiflow.llm.license_texts import TEMPLATES
from lexiflow.llm.text_arrays import ALPHANUMERIC, FOLD_ASCII, span_hashes, text_bytes, word_bounds

MIN_COVERAGE = 0.8
DENSITY_BLOCK = 4096


@dataclass(frozen=True)
class Template:
    """A license's word hashes, and where its distinguishing phrases start and end."""

    license: str
    words: np.ndarray
    phrases: tuple[tuple[int, int], ...]

    def told_apart(self, pairs: list[tuple[int, int]]) -> bool:
        """Whether every phrase found all its words side by side."""
        place = {j: i for i, j in pairs}
        return all(place.get(j, -1) == place.get(start, -2) + j - start
                   for start, end in self.phrases for j in range(start, end))


def _increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence of pairs, sorted by the first place, in which the second ascends too."""
    ends, tops, before = [], [], []
    for k, (_, place) in enumerate(pairs):
        pile = bisect_left(ends, place)
        before.append(tops[pile - 1] if pile else -1)
        ends[pile:pile + 1], tops[pile:pile + 1] = [place], [k]
    out, k = [], tops[-1] if tops else -1
    while k >= 0:
        out.append(pairs[k])
        k = before[k]
    return out[::-1]


def align(text: Sequence, template: Sequence) -> list[tuple[int, int]]:
    """Pairs of places in both sequences that hold the same word, ascending in both."""
    out, open_parts = [], [(0, len(text), 0, len(template))]
    while open_parts:
        a, b, c, d = open_parts.pop()
        while a < b and c < d and text[a] == template[c]:
            out.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            out.append((b - 1, d - 1))
            b, d = b - 1, d - 1
        in_text, in_template = Counter(text[a:b]), Counter(template[c:d])
        where = {word: c + i for i, word in enumerate(template[c:d]) if in_template[word] == 1}
        anchors = _increasing([(a + i, where[word]) for i, word in enumerate(text[a:b])
                               if in_text[word] == 1 and word in where])
        if anchors:
            out += anchors
            edges = [(a - 1, c - 1), *anchors, (b, d)]
            open_parts += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:]) if i + 1 < k and j + 1 < m]
    return sorted(out)


def _words(data: np.ndarray) -> np.ndarray:
    data = FOLD_ASCII[data]
    return span_hashes(data, *word_bounds(data, ALPHANUMERIC))


def read_template(name: str, text: str, *phrases: str) -> Template:
    """A template from its text and the phrases in it that no similar license has."""
    words = _words(np.frombuffer(text.encode(), dtype=np.uint8))
    places = []
    for phrase in phrases:
        part = _words(np.frombuffer(phrase.encode(), dtype=np.uint8))
        at = [i for i in range(len(words) - len(part) + 1) if np.array_equal(words[i:i + len(part)], part)]
        if not at:
            raise ValueError(f"{name}: the template lacks its phrase {phrase!r}")
        places.append((at[0], at[0] + len(part)))
    return Template(name, words, tuple(places))


class Templates:
    """Templates with their word counts side by side, to find those that a text can cover at all."""

    def __init__(self, templates: Sequence[Template]) -> None:
        self.templates = list(templates)
        counted = [np.unique(t.words, return_counts=True) for t in self.templates]
        self.vocabulary = np.unique(np.concatenate([words for words, _ in counted]))
        self.places = np.searchsorted(self.vocabulary, np.concatenate([words for words, _ in counted]))
        self.counts = np.concatenate([counts for _, counts in counted])
        self.starts = np.cumsum([0, *(len(words) for words, _ in counted[:-1])])

    def within_reach(self, words: np.ndarray, min_coverage: float) -> list[Template]:
        """Templates of which the text has enough words, each as often as it can find a partner."""
        at = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        held = np.bincount(at[self.vocabulary[at] == words], minlength=len(self.vocabulary))
        most = np.add.reduceat(np.minimum(held[self.places], self.counts), self.starts)
        return [t for t, n in zip(self.templates, most.tolist()) if n >= min_coverage * len(t.words)]


class Density:
    """How many words of a template follow each place of a text, within the template's length.

    The best place is looked up among the maxima of blocks, and a change updates
    only the blocks that it reaches, so many notices in one text cost no more each.
    """

    def __init__(self, shared: np.ndarray, size: int) -> None:
        self.shared, self.size = shared, size
        self.sums = np.zeros(-(-len(shared) // DENSITY_BLOCK) * DENSITY_BLOCK, dtype=np.int32)
        self.best = np.zeros(len(self.sums) // DENSITY_BLOCK, dtype=np.int32)
        self._update(0, len(shared))

    def _update(self, start: int, end: int) -> None:
        sums = np.concatenate([[0], np.cumsum(self.shared[start:end + self.size], dtype=np.int32)])
        self.sums[start:end] = sums[np.minimum(np.arange(end - start) + self.size, len(sums) - 1)] - sums[:end - start]
        first, last = start // DENSITY_BLOCK, -(-end // DENSITY_BLOCK)
        self.best[first:last] = self.sums[first * DENSITY_BLOCK:last * DENSITY_BLOCK].reshape(-1, DENSITY_BLOCK).max(axis=1)

    def densest(self) -> tuple[int, int]:
        """The first place with the most words, and their number."""
        block = int(self.best.argmax()) * DENSITY_BLOCK
        at = block + int(self.sums[block:block + DENSITY_BLOCK].argmax())
        return at, int(self.sums[at])

    def clear(self, start: int, end: int) -> None:
        """Take the words from ``start`` to ``end`` out of the count."""
        end = min(end, len(self.shared))
        self.shared[start:end] = False
        self._update(max(0, start - self.size + 1), end)


def _without_overlaps(hits: list[dict]) -> list[dict]:
    """Of overlapping hits the best one, in order of place."""
    starts: list[int] = []
    kept: list[dict] = []
    for hit in sorted(hits, key=lambda h: (-h["coverage"] * h["words"], h["start"], h["license"])):
        at = bisect_left(starts, hit["start"])
        if (at == 0 or kept[at - 1]["end"] <= hit["start"]) and (at == len(kept) or hit["end"] <= starts[at]):
            starts.insert(at, hit["start"])
            kept.insert(at, hit)
    return kept


def scan_text(words: np.ndarray, templates: Templates, min_coverage: float) -> list[dict]:
    """Places of all templates in a text's word hashes, the best one where several overlap."""
    found = []
    for known in templates.within_reach(words, min_coverage) if len(words) else ():
        template, size = known.words, len(known.words)
        density = Density(np.isin(words, template), size)
        while True:
            at, most = density.densest()
            if most < 0.75 * min_coverage * size:
                break
            low, high = max(0, at - size // 4), at + size + size // 4 + 1
            pairs = align(words[low:high].tolist(), template.tolist())
            if len(pairs) >= min_coverage * size and known.told_apart(pairs):
                found.append({"license": known.license, "coverage": len(pairs) / size, "start": low + pairs[0][0],
                              "end": low + pairs[-1][0] + 1, "words": len(pairs)})
                density.clear(low + pairs[0][0], low + pairs[-1][0] + 1)
            density.clear(at, at + size)
    return _without_overlaps(found)


def find_licenses(docs: DataFrame, text_col: str = "text", licenses_col: str = "licenses",
                  templates: Sequence[tuple[str, ...]] = TEMPLATES, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """Add the licenses found in each text, as ``license, coverage, start, end`` in order of place.

    Places are word numbers, end exclusive; words are runs of ASCII letters and
    digits or non-ASCII characters.  A null text, or one without words, has no
    licenses.  All rows and columns are kept; a column already named
    ``licenses_col`` is replaced.  A template is an SPDX name, a text and any
    number of phrases of that text that a document must have unbroken.
    """
    frame = docs.drop(licenses_col)
    at, names = frame.columns.index(text_col), [*frame.columns, licenses_col]
    fields = [("license", pa.string(), T.StringType()), ("coverage", pa.float64(), T.DoubleType()),
              ("start", pa.int64(), T.LongType()), ("end", pa.int64(), T.LongType())]
    hashed = Templates([read_template(*template) for template in templates])

    def add(batches):
        for batch in batches:
            hits = [[] if data is None else scan_text(_words(data), hashed, min_coverage)
                    for data in text_bytes(batch.column(at))]
            kind = pa.list_(pa.struct([(name, kind) for name, kind, _ in fields]))
            rows = [[{name: hit[name] for name, _, _ in fields} for hit in row] for row in hits]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rows, kind)], names)

    kind = T.ArrayType(T.StructType([T.StructField(name, kind) for name, _, kind in fields]))
    return frame.mapInArrow(add, T.StructType([*frame.schema, T.StructField(licenses_col, kind)]))
