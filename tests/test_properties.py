"""Laws of the reports on the stored tables and on generated rows."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lexiflow.operators.counts import count_words, sum_counts
from lexiflow.operators.lines import union_corpora
from lexiflow.operators.ranking import positions, top_words
from lexiflow.plans import reports
from lexiflow.plans.corpus import Corpus


@pytest.fixture(scope="module")
def corpus(spark, data_root):
    return Corpus(spark, f"{data_root}/sf0.001")


def test_counts_sum_to_kept_tokens(corpus):
    words = corpus.words()
    assert count_words(words).agg(F.sum("cnt")).first()[0] == words.count()


def test_file_counts_add_up_to_corpus_counts(corpus):
    per_file = count_words(corpus.words(), by=("file_id",))
    total = count_words(corpus.words())
    diff = sum_counts(per_file).exceptAll(total).count() + total.exceptAll(sum_counts(per_file)).count()
    assert diff == 0


def test_result_does_not_depend_on_partitioning(corpus):
    words = corpus.words()
    a = top_words(count_words(words), 100).collect()
    b = top_words(count_words(words.repartition(7, "word")), 100).collect()
    c = top_words(count_words(words.coalesce(1)), 100).collect()
    assert sorted(a) == sorted(b) == sorted(c)


def test_top_k_is_prefix_of_top_k_plus_one(corpus):
    counts = count_words(corpus.words())
    k = [tuple(r) for r in top_words(counts, 50).orderBy("rnk").collect()]
    k1 = [tuple(r) for r in top_words(counts, 51).orderBy("rnk").collect()]
    assert k1[:50] == k


def test_repeating_the_corpus_multiplies_counts(corpus):
    words = corpus.words()
    once = {r.word: r.cnt for r in count_words(words).collect()}
    thrice = {r.word: r.cnt for r in count_words(union_corpora(words, words, words)).collect()}
    assert thrice == {w: 3 * n for w, n in once.items()}


def test_case_of_input_does_not_matter(spark, data_root):
    root = f"{data_root}/sf0.001"
    c = Corpus(spark, root)
    upper = c.file_lines.withColumn("line", F.upper("line"))
    c._cache["file_lines"] = upper
    shouted = top_words(count_words(c.words()), 100).collect()
    assert sorted(shouted) == sorted(reports.corpus_top_words(spark, root).collect())


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c", "d", "é", "Z"]), st.integers(1, 5)),
                min_size=1, max_size=40))
def test_positions_are_contiguous_and_in_order(spark, rows):
    counts = spark.createDataFrame(list({w + str(i): n for i, (w, n) in enumerate(rows)}.items()),
                                   "word string, cnt long")
    got = sorted((r.pos, r.cnt, r.word) for r in positions(counts, partitions=3).collect())
    expected = sorted(counts.collect(), key=lambda r: (-r.cnt, r.word.encode()))
    assert [p for p, _, _ in got] == list(range(1, len(expected) + 1))
    assert [(c, w) for _, c, w in got] == [(r.cnt, r.word) for r in expected]


def test_top_words_against_brute_force(spark):
    rng = random.Random(7)
    words = [rng.choice(["ab", "abc", "b", "zz", "Ω", "aa"]) + str(rng.randint(0, 30)) for _ in range(2000)]
    df = spark.createDataFrame([(w,) for w in words], "word string")
    counts = {}
    for w in words:
        counts[w] = counts.get(w, 0) + 1
    expected = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:25]
    got = [(r.word, r.cnt) for r in top_words(count_words(df), 25).orderBy("rnk").collect()]
    assert got == expected
