"""Approximate summaries and the set-similarity join against brute force."""

import itertools
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from lexiflow.operators.similarity import close_sketches, similar_sets, sketches
from lexiflow.operators.sketches import approx_quantiles, frequent_words


def test_frequent_words_error_bounds(spark):
    rng = random.Random(3)
    # skewed made-up vocabulary: a few heavy words and a long tail
    words = [f"w{int(rng.paretovariate(1.1))}" for _ in range(60_000)]
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(6)
    counters = 63
    est = {r.word: r.est_cnt for r in frequent_words(df, counters).collect()}
    exact = {}
    for w in words:
        exact[w] = exact.get(w, 0) + 1
    n = len(words)
    bound = n / (counters + 1)
    for w, e in est.items():
        assert exact[w] <= e <= exact[w] + bound
    for w, c in exact.items():
        if c > bound:
            assert w in est


def test_quantiles_close_to_exact(spark):
    values = list(range(1000))
    df = spark.createDataFrame([(v,) for v in values], "v long")
    row = approx_quantiles(df, "v", [0.5, 0.9, 0.99], ["p50", "p90", "p99"]).first()
    for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        assert abs(got - (q * 1000 - 1)) <= 10


@settings(max_examples=6, deadline=None)
@given(st.lists(st.sets(st.integers(0, 12), min_size=1, max_size=8), min_size=2, max_size=12),
       st.sampled_from([0.5, 0.8, 1.0]))
def test_similar_sets_match_brute_force(spark, sets, threshold):
    rows = [(i, f"w{x}") for i, s in enumerate(sets) for x in s]
    df = spark.createDataFrame(rows, "set_id long, word string")
    got = {(r.set_a, r.set_b): r.jaccard for r in similar_sets(df, threshold).collect()}
    expected = {}
    for (i, a), (j, b) in itertools.combinations(enumerate(sets), 2):
        jac = len(a & b) / len(a | b)
        if jac >= threshold - 1e-12:
            expected[(i, j)] = jac
    assert set(got) == set(expected)
    for key, value in got.items():
        assert abs(value - expected[key]) < 1e-12


def test_similar_sets_with_a_large_group_of_copies(spark):
    # Made-up sets: 40 exact copies, a near copy, a different set, and two
    # sets whose word lists differ but share size and most words.
    copy = {f"w{i}" for i in range(10)}
    sets = [copy] * 40 + [copy | {"extra"}, {"a", "b", "c"}, copy - {"w0"} | {"x"}, copy - {"w1"} | {"x"}]
    rows = [(i, w) for i, s in enumerate(sets) for w in s] + [(0, "w3")]  # a repeated row
    got = {(r.set_a, r.set_b): r.jaccard for r in similar_sets(spark.createDataFrame(rows, "set_id long, word string"),
                                                               0.8).collect()}
    expected = {}
    for (i, a), (j, b) in itertools.combinations(enumerate(sets), 2):
        jac = len(a & b) / len(a | b)
        if jac >= 0.8 - 1e-12:
            expected[(i, j)] = jac
    assert len(expected) > 40 * 39 // 2
    assert set(got) == set(expected)
    for key, value in got.items():
        assert abs(value - expected[key]) < 1e-12


def test_frequent_words_keeps_words_that_all_occur_once(spark):
    words = spark.range(5000).selectExpr("concat('w', id) AS word")
    got = frequent_words(words, 63).collect()
    assert len(got) >= 100 and all(1 <= r.est_cnt <= 1 + 5000 / 64 for r in got)


def test_only_close_sets_are_compared_word_by_word(spark):
    # Made-up sets that all share half of their words, so that common words tell nothing; sets 0 and 1 are close.
    rng = random.Random(5)
    sets = [set(range(150)) | set(rng.sample(range(150, 900), 150)) for _ in range(120)]
    sets[1] = set(sorted(sets[0])[5:])
    members = spark.createDataFrame([(i, f"w{w}") for i, s in enumerate(sets) for w in s], "set_id long, word string")
    pairs = [(r.set_a, r.set_b) for r in close_sketches(sketches(members, 0.8), 0.8).collect()]
    assert (0, 1) in pairs and len(pairs) == len(set(pairs)) < 20
