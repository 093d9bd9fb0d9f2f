"""Text rules on small rows built by the tests, odd cases included."""

import pytest
from pyspark.sql import functions as F

from lexiflow.functions.patterns import effective_patterns, fused_regexes
from lexiflow.operators.counts import count_words, sum_counts, words_by_count
from lexiflow.operators.lines import line_pieces, to_lines, union_corpora
from lexiflow.operators.ranking import label_ranks, top_words, top_words_by
from lexiflow.operators.tokens import drop_short_words, drop_stop_words, fold_case, strip_patterns, tokenize, words
from lexiflow.sources.lists import stop_words_from

PUNCT = r"[!-/:-@\[-`{-~]"


def texts(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "text string")


def tokens_of(df, col="token"):
    return [r[col] for r in df.collect()]


def run_words(spark, values, patterns=(), stop=(), min_len=3, case_sensitive=False):
    df = texts(spark, *values)
    stop_df = stop_words_from(spark, list(stop)) if stop else None
    out = words(df, list(patterns), stop_df, min_len, case_sensitive, positions=True)
    return [r.word for r in out.orderBy("token_no").collect()]


def test_anchors_see_one_line(spark):
    lines = to_lines(texts(spark, "act one\nact two"))
    assert sorted(run_words(spark, [r.text for r in lines.collect()], [r"^act"], min_len=0)) == ["one", "two"]


def test_case_folding_and_sensitivity(spark):
    assert run_words(spark, ["KING"], ["KING"], min_len=0) == ["king"]
    assert run_words(spark, ["KING"], ["KING"], min_len=0, case_sensitive=True) == []


def test_unicode_lower_case(spark):
    df = fold_case(texts(spark, "İSTANBUL ΟΔΟΣ'S ΟΔΟΣ. ß"))
    assert df.first().text == "İSTANBUL ΟΔΟΣ'S ΟΔΟΣ. ß".lower()


def test_dot_pattern_blanks_everything(spark):
    assert run_words(spark, ["king"], ["."], min_len=0) == []


def test_pattern_order_matters(spark):
    assert run_words(spark, ["king'sman"], ["'s", "'"], min_len=0) == ["king", "man"]
    assert run_words(spark, ["king'sman"], ["'", "'s"], min_len=0) == ["king", "sman"]


def test_delimiters_are_exact(spark):
    # vertical tab and no-break space stay inside tokens; form feed splits
    assert run_words(spark, ["aaa\x0bbbb\xa0ccc\fddd"], min_len=0) == ["aaa\x0bbbb\xa0ccc", "ddd"]


def test_stop_words_match_bytes(spark):
    df = spark.createDataFrame([("The",), ("the",), ("king",)], "token string")
    stop = spark.createDataFrame([(None,), ("the",), ("the",), ("KING",), ("king ",)], "word string")
    assert sorted(tokens_of(drop_stop_words(df, stop))) == ["The", "king"]


def test_length_counts_utf16_units(spark):
    assert run_words(spark, ["go bed né a\U0001F600"]) == ["bed", "a\U0001F600"]


def test_ties_by_utf8_bytes(spark):
    counts = spark.createDataFrame([(w, 1) for w in ["été", "zoo", "Zoo", "abc", "123"]], "word string, cnt long")
    assert [r.word for r in top_words(counts, 10).orderBy("rnk").collect()] == ["123", "Zoo", "abc", "zoo", "été"]


def test_limit_counts_rows(spark):
    counts = spark.createDataFrame([(f"w{i:03d}", 1) for i in range(150)], "word string, cnt long")
    got = [r.word for r in top_words(counts, 100).orderBy("rnk").collect()]
    assert got == [f"w{i:03d}" for i in range(100)]


def test_counts_are_exact_across_partitions(spark):
    rows = [(f"a{i}",) for i in range(100) for _ in range(3)] + [("shared",), ("shared",)]
    rows += [(f"b{i}",) for i in range(100) for _ in range(3)] + [("shared",), ("shared",)]
    df = spark.createDataFrame(rows, "word string").repartition(2)
    top = top_words(count_words(df), 1).first()
    assert (top.word, top.cnt) == ("shared", 4)


def test_sums_are_64_bit(spark):
    parts = spark.createDataFrame([("w", 2_147_483_647), ("w", 1)], "word string, cnt long")
    assert sum_counts(parts).first().cnt == 2_147_483_648


def test_separate_inputs_never_fuse(spark):
    union = union_corpora(texts(spark, "foo"), texts(spark, "bar"))
    assert sorted(run_words(spark, [r.text for r in union.collect()])) == ["bar", "foo"]


def test_comma_token_stays_whole(spark):
    assert run_words(spark, ["aaa,bbb"]) == ["aaa,bbb"]


def test_empty_and_null_text(spark):
    df = spark.createDataFrame([(None,), ("",), ("  ",)], "text string")
    assert tokenize(df).count() == 0


def test_pieces_split_at_cr_and_drop_bom(spark):
    lines = spark.createDataFrame(
        [(1, 1, "﻿one\rtwo"), (1, 2, "tail\r"), (1, 3, ""), (1, 4, None)],
        "file_id long, line_no long, line string")
    got = [(r.line_no, r.piece_no, r.text) for r in line_pieces(lines).orderBy("line_no", "piece_no").collect()]
    assert got == [(1, 1, "one"), (1, 2, "two"), (2, 1, "tail"), (2, 2, ""), (3, 1, "")]


def test_bom_kept_after_first_line(spark):
    lines = spark.createDataFrame([(1, 2, "﻿x")], "file_id long, line_no long, line string")
    assert line_pieces(lines).first().text == "﻿x"


def test_effective_patterns_skip_blank_and_repeats():
    assert effective_patterns(["\\.", "", ",", "\\.", "'"]) == ["\\.", ",", "'"]


def test_fused_patterns_keep_order_around_multi_char():
    assert fused_regexes(["\\.", ",", "'s", "'", "-"]) == ["[\\.\\,]", "'s", "[\\'\\-]"]


def test_buckets_and_labels(spark):
    counts = spark.createDataFrame([("king", 3), ("queen", 3), ("sword", 3), ("crown", 2), ("bed", 1)],
                                   "word string, cnt long")
    buckets = {r.cnt: list(r.words) for r in words_by_count(counts).collect()}
    assert buckets == {3: ["king", "queen", "sword"], 2: ["crown"], 1: ["bed"]}
    labels = [r.label for r in label_ranks(top_words(counts, 2)).orderBy("rnk").collect()]
    assert labels == ["1: king", "2: queen"]


def test_per_group_top_cuts_inside_ties(spark):
    counts = spark.createDataFrame([("a", "x", 2), ("a", "y", 2), ("a", "z", 2), ("b", "x", 1)],
                                   "doc string, word string, cnt long")
    got = sorted((r.doc, r.word, r.rnk) for r in top_words_by(counts, ["doc"], 2).collect())
    assert got == [("a", "x", 1), ("a", "y", 2), ("b", "x", 1)]


@pytest.mark.parametrize("min_len,expected", [(0, 5), (3, 3), (4, 1)])
def test_drop_short(spark, min_len, expected):
    df = spark.createDataFrame([(w,) for w in ["a", "bb", "ccc", "dddd", "e\U0001F600"]], "token string")
    assert drop_short_words(df, min_len).count() == expected


def test_strip_replaces_with_space(spark):
    df = strip_patterns(texts(spark, "a.b,c"), ["\\.", ","])
    assert df.first().text == "a b c"
