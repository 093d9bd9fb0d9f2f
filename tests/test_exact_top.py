"""The corpus top list from saved lists equals the one counted from the text, with part of the files recounted."""

import pytest
from pyspark.sql import functions as F

from lexiflow.operators.ranking import top_words_by
from lexiflow.plans.corpus import Corpus
from lexiflow.plans.exact_top import exact_top, files_to_recount
from lexiflow.plans.reports import corpus_counts, file_counts
from lexiflow.operators.ranking import top_words


@pytest.mark.parametrize("k,size", [(100, 100), (5, 20), (30, 3)])
def test_equals_the_list_counted_from_the_text(spark, data_root, k, size):
    c = Corpus(spark, f"{data_root}/sf0.001")
    lists = top_words_by(file_counts(c), ["file_id"], size).select("file_id", "word", "cnt")
    got = exact_top(c, lists, k, size).orderBy("rnk").collect()
    assert [(r.word, r.cnt, r.rnk) for r in got] == [(r.word, r.cnt, r.rnk) for r in top_words(corpus_counts(c), k).orderBy("rnk").collect()]
    assert all(r.saved_cnt <= r.cnt and (r.open_files or r.saved_cnt == r.cnt) for r in got)


def test_only_lists_that_end_high_are_recounted(spark):
    ends = spark.createDataFrame([(i, 1) for i in range(50)] + [(100, 7), (101, 90)], "file_id bigint, last bigint")
    assert files_to_recount(ends, 58) == 7 and files_to_recount(ends, 57) == 1 and files_to_recount(ends, 20) == 0
    assert files_to_recount(ends.where(F.lit(False)), 20) == 0
