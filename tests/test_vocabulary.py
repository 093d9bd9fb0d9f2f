"""Spelling variants, printed forms, phrases and the audit of saved lists against brute force on small inputs."""

import math
import random
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from lexiflow.plans.saved_lists import common_factor
from lexiflow.plans.vocabulary import keywords, phrases, variants, word_display_forms


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_variants_equal_brute_force(spark):
    letters = random.Random(1)
    counts = {"".join(letters.choices("abé\U0001F600", k=letters.randint(1, 5))): letters.choice([1, 2, 9, 10, 30, 400]) for _ in range(400)}
    expected = []
    for word, cnt in counts.items():
        near = [(-n, other) for other, n in counts.items() if n >= 10 * cnt and one_apart(word, other)]
        if near:
            n, other = min(near, key=lambda x: (x[0], x[1].encode()))
            expected.append((word, cnt, other, -n))
    got = variants(spark.createDataFrame([*counts.items()], "word string, cnt bigint"))
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected) != []


def test_lift_counts_rare_pairs_in_the_totals(spark):
    pairs = [("old", "king")] * 6 + [("old", "man")] * 2 + [("a", "king")] + [("x", "y")] * 3
    rows = phrases(spark.createDataFrame(pairs, "first string, second string")).collect()
    assert [(r.first, r.second, r.cnt) for r in rows] == [("old", "king", 6)]
    assert math.isclose(rows[0].lift, 6 * 12 / (8 * 7))
    assert phrases(spark.createDataFrame([], "first string, second string")).count() == 0


def test_keywords_judge_words_that_a_group_lacks(spark):
    counts = [("a", "common", 5000), ("b", "common", 5000), (None, "common", 50), ("a", "only", 60), ("b", "rare", 1)]
    rows = keywords(spark.createDataFrame(counts, "g string, word string, cnt bigint"), "g").collect()
    assert {(r.g, r.word, r.cnt, r.overused) for r in rows} == {("a", "only", 60, True), ("b", "only", 0, False)}
    assert keywords(spark.createDataFrame(counts[:1], "g string, word string, cnt bigint"), "g").count() == 0


def test_printed_forms_keep_their_laws(spark, data_root):
    rows = word_display_forms(spark, f"{data_root}/sf0.001").collect()
    assert rows and len({r.word for r in rows}) == len(rows)
    assert all(r.form_cnt * r.forms >= r.cnt and (r.form_cnt == r.cnt) == (r.forms == 1) for r in rows)


def brute_factor(counts):
    counts = [c for c in counts if c]
    return max((d for d in range(1, max(counts) + 1) if 10 * sum(c % d == 0 for c in counts) >= 9 * len(counts)), default=None) if counts else None


@settings(deadline=None)
@given(st.lists(st.integers(1, 60), max_size=40), st.integers(1, 700))
def test_factor_equals_brute_force_and_follows_repeats(counts, n):
    factor = common_factor(Counter(counts))
    assert factor == brute_factor(counts)
    assert common_factor(Counter(n * c for c in counts)) == (factor and n * factor)
