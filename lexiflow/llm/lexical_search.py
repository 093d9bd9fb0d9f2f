"""Ranked lexical search for a set of items over all documents, by a dual-tree search.

Items and documents are vectors over the items' terms.  Both are put in trees
whose nodes hold the largest value of each coordinate below them, so the product
of an item node and a document node bounds every score between them.  Where that
bound is under the weakest k-th score of the node's items, the whole batch of
pairs is skipped; the rest is scored exactly.

Each task searches the documents it has read and sends on at most k rows an
item.  A first search of a sample gives every item a k-th score to start from,
which only raises what can be skipped.  All scores are integers.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexiflow.llm.text_arrays import ALPHANUMERIC, FOLD_ASCII, span_hashes, text_bytes, word_bounds
from lexiflow.session import materialize

ITEM_BLOCK = 1000  # items searched at once; their vectors are held by every task
SAMPLE_DOCS = 20_000
TREE_CELLS = 1 << 23  # of the document vectors held in one tree
FANOUT = 8
LEVELS = 3
LARGEST_PART = 1_000_000  # of one term's share of a score before its weight


def _terms(data: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct term hashes of a text and how often each occurs."""
    if data is None:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    data = FOLD_ASCII[data]
    return np.unique(span_hashes(data, *word_bounds(data, ALPHANUMERIC)), return_counts=True)


def _similar_first(points: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Rows in an order that keeps near points together: halved along the widest axis, again and again."""
    if len(at) <= FANOUT:
        return at
    inside = points[at]
    by = at[np.argsort(inside[:, np.ptp(inside, axis=0).argmax()], kind="stable")]
    half = -(-len(at) // 2 // FANOUT) * FANOUT
    return np.concatenate([_similar_first(points, by[:half]), _similar_first(points, by[half:])])


def _directions(n_terms: int) -> np.ndarray:
    return np.random.default_rng(1).choice([-1.0, 1.0], size=(n_terms, 16))


def _children(nodes: np.ndarray, below: int) -> np.ndarray:
    found = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
    return found[found < below]


class ItemTree:
    """Items as sparse vectors, given as (item, term, value) arrays with ascending items.

    Each node of a level holds the terms below it with their largest values.
    The last level holds the items; node i of a level has the nodes from
    ``i * FANOUT`` of the next as children.
    """

    def __init__(self, item: np.ndarray, term: np.ndarray, value: np.ndarray, n_terms: int, dtype=np.float64):
        starts = np.flatnonzero(np.diff(item, prepend=-1))
        points = np.add.reduceat(value[:, None] * _directions(n_terms)[term], starts)
        rows = [*zip(np.split(term, starts[1:]), np.split(value.astype(dtype), starts[1:]))]
        self.order = _similar_first(points, np.arange(len(rows)))
        self.levels = [[rows[i] for i in self.order]]
        for _ in range(LEVELS - 1):
            below = self.levels[0]
            self.levels.insert(0, [self._peaks(below[i:i + FANOUT]) for i in range(0, len(below), FANOUT)])

    @staticmethod
    def _peaks(nodes: list) -> tuple[np.ndarray, np.ndarray]:
        terms, values = (np.concatenate(part) for part in zip(*nodes))
        by = np.lexsort((values, terms))
        last = np.flatnonzero(np.diff(terms[by], append=-1))
        return terms[by][last], values[by][last]


class DocumentTree:
    """Documents as rows of a matrix; nodes hold the largest value of each column below them."""

    def __init__(self, rows: np.ndarray):
        self.order = _similar_first(rows @ _directions(rows.shape[1]), np.arange(len(rows)))
        self.levels = [rows[self.order]]
        for _ in range(LEVELS - 1):
            below = self.levels[0]
            self.levels.insert(0, np.maximum.reduceat(below, np.arange(0, len(below), FANOUT), axis=0))


def search_trees(items: ItemTree, docs: DocumentTree, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Item row, document row and score of every pair that scores above 0 and at least the item's ``least``."""
    weakest = [least[items.order]]
    for _ in range(LEVELS - 1):
        weakest.insert(0, np.minimum.reduceat(weakest[0], np.arange(0, len(weakest[0]), FANOUT)))
    found = [(np.empty(0, np.intp), np.empty(0, np.intp), np.empty(0, np.int64))]

    def visit(level: int, item: int, doc_nodes: np.ndarray) -> None:
        terms, values = items.levels[level][item]
        bounds = docs.levels[level][doc_nodes[:, None], terms] @ values
        may = (bounds > 0) & (bounds >= weakest[level][item])
        if level == LEVELS - 1:
            found.append((np.full(may.sum(), items.order[item]), docs.order[doc_nodes[may]], bounds[may].astype(np.int64)))
        elif may.any():
            below = _children(doc_nodes[may], len(docs.levels[level + 1]))
            for child in _children(np.array([item]), len(items.levels[level + 1])):
                visit(level + 1, child, below)

    for root in range(len(items.levels[0])):
        visit(0, root, np.arange(len(docs.levels[0])))
    item, doc, score = (np.concatenate(part) for part in zip(*found))
    return item, doc, score


def _item_terms(items: DataFrame) -> DataFrame:
    """``item, term, n``: how often an item holds a term."""

    def cut(batches):
        for batch in batches:
            rows, terms, counts = [], [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
            for row, data in enumerate(text_bytes(batch.column("text"))):
                found, times = _terms(data)
                rows += [row] * len(found)
                terms.append(found)
                counts.append(times)
            yield pa.RecordBatch.from_arrays(
                [batch.column("item").take(pa.array(rows, pa.int64())), pa.array(np.concatenate(terms).view(np.int64)),
                 pa.array(np.concatenate(counts))], ["item", "term", "n"])

    return (items.distinct().mapInArrow(cut, f"item {dict(items.dtypes)['item']}, term bigint, n bigint")
            .groupBy("item", "term").agg(F.sum("n").alias("n")))


def _term_vectors(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """``id, n_terms, at, times`` of documents with a term: places in ``terms`` and occurrences, packed."""

    def count(batches):
        for batch in batches:
            rows, totals, at, times = [], [], [], []
            for row, data in enumerate(text_bytes(batch.column("text"))):
                found, counts = _terms(data)
                if len(found):
                    place = np.minimum(np.searchsorted(terms, found), len(terms) - 1)
                    known = terms[place] == found
                    rows.append(row)
                    totals.append(int(counts.sum()))
                    at.append(place[known].astype("<i4").tobytes())
                    times.append(counts[known].astype("<i4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(rows, pa.int64())), pa.array(totals, pa.int64()),
                 pa.array(at, pa.binary()), pa.array(times, pa.binary())], ["id", "n_terms", "at", "times"])

    return docs.mapInArrow(count, f"id {dict(docs.dtypes)['id']}, n_terms bigint, at binary, times binary")


def _document_frequencies(vectors: DataFrame, n_terms: int) -> np.ndarray:
    """In how many documents each term occurs, summed inside every task first."""

    def count(batches):
        total = np.zeros(n_terms, dtype=np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(v.as_buffer() for v in batch.column("at")), "<i4"), minlength=n_terms)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["term", "docs"])

    rows = (vectors.select("at").mapInArrow(count, "term bigint, docs bigint").groupBy("term").agg(F.sum("docs").alias("docs"))
            .toPandas())
    out = np.zeros(n_terms, dtype=np.int64)
    out[rows["term"].to_numpy(np.int64)] = rows["docs"].to_numpy(np.int64)
    return out


def _best(found: pa.Table, k: int, n_items: int) -> tuple[pa.Table, np.ndarray]:
    """The k best rows of each item, by score and then id, and each item's k-th score (0 with fewer rows)."""
    found = found.take(pc.sort_indices(found, sort_keys=[("row", "ascending"), ("score", "descending"), ("id", "ascending")]))
    rows = found["row"].to_numpy()
    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
    found, rows = found.filter(pa.array(place < k)), rows[place < k]
    least = np.zeros(n_items, dtype=np.int64)
    last = np.flatnonzero(place[place < k] == k - 1)
    least[rows[last]] = found["score"].to_numpy()[last]
    return found, least


def _searched(vectors: DataFrame, item: np.ndarray, term: np.ndarray, value: np.ndarray, least: np.ndarray,
              n_terms: int, n_docs: int, length: int, k: int) -> DataFrame:
    """``row, id, score``: the k best documents of each item in every task."""
    # Scores are summed as doubles while those hold them exactly.
    exact = np.float64 if int(np.bincount(item, value).max()) * LARGEST_PART < 1 << 53 else np.int64
    step = max(1, TREE_CELLS // n_terms)

    def search(batches):
        items, weakest, best = ItemTree(item, term, value, n_terms, exact), least, None
        for whole in batches:
            for start in range(0, whole.num_rows, step):
                batch = whole.slice(start, step)
                at, times = (np.frombuffer(b"".join(v.as_buffer() for v in batch.column(c)), "<i4").astype(np.int64)
                             for c in ("at", "times"))
                doc = np.repeat(np.arange(batch.num_rows), [len(v.as_buffer()) // 4 for v in batch.column("at")])
                m = np.array([75 + 25 * n * n_docs // length for n in batch.column("n_terms").to_pylist()])
                parts = np.zeros((batch.num_rows, n_terms), dtype=exact)
                parts[doc, at] = 1_000_000_000 * times // (1000 * times + 12 * m[doc])
                row, doc, score = search_trees(items, DocumentTree(parts), weakest)
                found = pa.table([pa.array(row), batch.column("id").take(pa.array(doc)), pa.array(score)], ["row", "id", "score"])
                best, reached = _best(found if best is None else pa.concat_tables([best, found]), k, len(least))
                weakest = np.maximum(weakest, reached)
        if best is not None:
            yield from best.combine_chunks().to_batches()

    return vectors.mapInArrow(search, f"row bigint, id {dict(vectors.dtypes)['id']}, score bigint")


def _search_block(docs: DataFrame, terms: DataFrame, k: int) -> DataFrame:
    """``item, rank, id, score`` for a block of items given by their terms."""
    rows = terms.orderBy("item", "term").toPandas()
    names, item = np.unique(rows["item"].to_numpy(), return_inverse=True)
    known, term = np.unique(rows["term"].to_numpy(np.int64).view(np.uint64), return_inverse=True)
    vectors = materialize(_term_vectors(docs, known), "term-vectors")
    n_docs, length = vectors.agg(F.count("*"), F.sum("n_terms")).first()
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                        for df in _document_frequencies(vectors, len(known)).tolist()])
    value = rows["n"].to_numpy(np.int64) * weights[term]

    rank = F.row_number().over(Window.partitionBy("row").orderBy(F.desc("score"), F.asc_nulls_last("id")))
    best = lambda some, least: _searched(some, item, term, value, least, len(known), n_docs, length, k).withColumn("rank", rank)
    least = np.zeros(len(names), dtype=np.int64)
    if n_docs > SAMPLE_DOCS:
        for row, score in best(vectors.sample(SAMPLE_DOCS / n_docs, seed=1), least).where(F.col("rank") == k).select(
                "row", "score").collect():
            least[row] = score
    items = docs.sparkSession.createDataFrame(list(enumerate(names.tolist())), f"row bigint, item {dict(terms.dtypes)['item']}")
    return (best(vectors, least).where(F.col("rank") <= k).join(F.broadcast(items), "row")
            .select("item", "rank", "id", "score"))


def search(docs: DataFrame, items: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
           item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``k`` documents that fit each item best, of all documents.

    Terms are runs of ASCII letters and digits (letters folded) and non-ASCII
    characters.  A document's score sums, over the item's terms with repeats,
    the term's weight ``floor(1000 ln((2N + 2) / (2 df + 1)))`` times
    ``10^9 tf div (1000 tf + 12 m)``, where m grows from 75 with the document's
    length (100 at average length).  Equal scores go by ascending id.

    Returns ``<item_col>, rank, <id_col>, score``, for scores above 0 only.
    Documents and items without a term, or with a null text, are in no result
    and documents without a term don't count for N.  Repeated documents are
    ranked each by itself; repeated items are one, and different texts of one
    item id are searched as one text.  Items without an id are left out.
    Other columns are ignored; an empty table on either side gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    terms = materialize(_item_terms(items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text"))
                                    .where("item is not null")), "item-terms")
    blocks = max(1, -(-terms.select("item").distinct().count() // ITEM_BLOCK))
    number = F.pmod(F.xxhash64("item"), F.lit(blocks))
    found = docs.sparkSession.createDataFrame(
        [], f"item {dict(terms.dtypes)['item']}, rank int, id {dict(rows.dtypes)['id']}, score bigint")
    for block in [r.block for r in terms.select(number.alias("block")).distinct().collect()]:
        found = found.union(_search_block(rows, terms.where(number == block), k))
    return found.toDF(item_col, "rank", id_col, "score")
