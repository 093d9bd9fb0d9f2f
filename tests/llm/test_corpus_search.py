"""Clustering, ranked search and repeated strings against brute force, on small rows made up for the test."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from lexiflow.llm import lexical_search
from lexiflow.llm.centroids import cluster_vectors
from lexiflow.llm.lexical_search import search
from lexiflow.llm.repeated_passages import remove_repeats, shared_windows


def brute_clusters(vectors, k, rounds):
    points = np.array([[math.floor(64 * x) for x in v] for _, v in vectors])
    first = sorted(range(len(vectors)), key=lambda i: hashlib.sha256(f"1:{vectors[i][0]}".encode()).hexdigest())[:k]
    centroids = points[first]
    nearest = lambda: ((points[:, None] - centroids) ** 2).sum(axis=2)
    for _ in range(rounds):
        at = nearest().argmin(axis=1)
        centroids = np.array([points[at == c].sum(axis=0) // (at == c).sum() if (at == c).any() else old
                              for c, old in enumerate(centroids)])
    found = nearest()
    return sorted((i, int(d.argmin()), int(d.min())) for (i, _), d in zip(vectors, found)), [tuple(c) for c in centroids.tolist()]


def test_clusters_equal_brute_force(spark):
    numbers = random.Random(2)
    vectors = [(i, [numbers.uniform(-1, 1) + (i % 3) for _ in range(4)]) for i in range(200)]
    vectors += [(300, [1e6, -1e6, 0.0, 0.0]), (5, vectors[5][1]), (301, [0.0] * 4), (302, [0.0] * 4)]
    odd = [(400, None), (401, [1.0]), (402, [1.0, None, 1.0, 1.0]), (403, [math.nan] * 4), (404, [math.inf] * 4), (405, [])]
    df = spark.createDataFrame([(*v, 1, 2) for v in vectors + odd], "vec_id bigint, embedding array<double>, id int, cluster int")
    got = cluster_vectors(df, width=4, k=7, rounds=3)
    assert (sorted(tuple(r) for r in got.vectors.collect()), got.centroids) == brute_clusters(vectors, 7, 3)
    assert len(cluster_vectors(df.where("vec_id < 3"), width=4, k=7).centroids) == 3
    assert cluster_vectors(df.where("vec_id >= 400"), width=4).vectors.count() == 0


def brute_search(docs, items, k):
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    bags = [(i, Counter(terms(text))) for i, text in docs]
    bags = [(i, bag) for i, bag in bags if bag]
    n, length, df = len(bags), sum(sum(bag.values()) for _, bag in bags), Counter(t for _, bag in bags for t in bag)
    out = []
    for item, text in dict(items).items():
        scores = []
        for i, bag in bags:
            m = 75 + 25 * sum(bag.values()) * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10 ** 9 * bag[t] // (1000 * bag[t] + 12 * m))
                        for t in terms(text) if t in bag)
            scores += [(-score, i)] if score else []
        out += [(item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k])]
    return sorted(out)


@pytest.mark.parametrize("sample", [20_000, 50])
def test_search_equals_brute_force(spark, monkeypatch, sample):
    monkeypatch.setattr(lexical_search, "SAMPLE_DOCS", sample)
    monkeypatch.setattr(lexical_search, "ITEM_BLOCK", 30)
    words = random.Random(3)
    text = lambda n: " ".join(words.choices(["É", "the", "The", "x_1", *map(str, range(300))], k=n))
    docs = [(i, text(words.randint(1, 60))) for i in range(600)]
    docs += [(600 + i, docs[0][1]) for i in range(40)] + [(700, None), (701, ""), (702, "!?"), (703, "7 " * 30_000)]
    items = [(i, text(words.randint(1, 12))) for i in range(70)] + [(80, None), (81, "unheard"), (82, ""), (83, docs[0][1])]
    df = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id bigint, text string, score int, row string").repartition(5)
    queries = spark.createDataFrame([*items, items[0]], "item_id int, text string")
    assert sorted(tuple(r) for r in search(df, queries, k=5).collect()) == brute_search(docs, items, 5)
    assert search(df.limit(0), queries).count() == search(df, queries.limit(0)).count() == 0


def brute_repeats(docs, length):
    texts = [(i, (text or "").encode()) for i, text in docs]
    seen = Counter(data[at:at + length] for _, data in texts for at in range(len(data) - length + 1))
    out = []
    for i, data in texts:
        gone = bytearray(len(data))
        for at in range(len(data) - length + 1):
            if seen[data[at:at + length]] > 1:
                gone[at:at + length] = b"\1" * length
        out.append((i, len(data), [m.span() for m in re.finditer(b"\1+", gone)], bytes(b for b, g in zip(data, gone) if not g)))
    return sorted(out)


@pytest.mark.parametrize("max_group", [50_000, 5])
def test_repeated_strings_equal_brute_force(spark, max_group):
    letters = random.Random(4)
    text = lambda n: "".join(letters.choices("abcdé ", k=n))
    passage, near = text(400), list(text(900))
    docs = [(i, text(letters.randint(0, 300)) + passage[letters.randint(0, 250):letters.randint(250, 400)] + text(50)) for i in range(80)]
    for i in range(30):
        near[letters.randrange(len(near))] = "X"
        docs.append((100 + i, "".join(near)))
    docs += [(200, None), (201, ""), (202, "a" * 700), (203, "ab" * 100), (203, "ab" * 100), (204, text(199)), (205, "a" * 99 + "é" * 60)]
    df = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id bigint, text string, row_key int, spans string").repartition(4)
    got = sorted((r.doc_id, r.n_bytes, [tuple(s) for s in r.removed], bytes(r.kept)) for r in remove_repeats(df, max_group=max_group).collect())
    assert got == brute_repeats(docs, 200)
    assert remove_repeats(df.limit(0)).count() == 0


def test_repeats_across_blocks_of_a_long_text(spark):
    letters = random.Random(5)
    part = "".join(letters.choices("abcdefgh", k=(1 << 20) - 150))
    passage = "".join(letters.choices("abcdefgh", k=300))
    df = spark.createDataFrame([(1, part + passage + part[:5000]), (2, f"x{passage}")], "doc_id int, text string")
    got = {r.doc_id: [tuple(s) for s in r.removed] for r in remove_repeats(df).collect()}
    n = len(part)
    assert got[2][-1][1] == 301 and got[2][-1][0] <= 1
    assert got[1][0][0] == 0 and got[1][0][1] >= 5000 and got[1][1] == (n, n + 300 + 5000)


def test_shared_windows_of_aligned_texts():
    rows = [b"xxabcdef\xff", b"yyabcdeg\xff", b"xxabcdeh\xff", b"xxabcdef\xff"]
    found = shared_windows(np.array([list(r) for r in rows], np.uint8), np.array([0, 0, 0, 1]), 5, 4)
    assert found.tolist() == [[True, True, True, False], [False, False, True, False], [True, True, True, False], [False] * 4]
