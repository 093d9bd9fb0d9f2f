"""Held-out accuracy of the language model, PageRank against power iteration, and plan shapes."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lexiflow.operators.counts import count_words
from lexiflow.plans import reports
from lexiflow.plans.corpus import Corpus
from lexiflow.plans.learning import (classify_files, collection_classifier, language_identification,
                                     word_cooccurrence_ranking)


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_language_model_held_out_accuracy(spark, data_root):
    # sf0.1: the smaller tables hold too few labelled files per language for
    # a half of them to train on (two French files at sf0.01).
    c = Corpus(spark, f"{data_root}/sf0.1")
    per_file = count_words(c.words(stop="multi"), by=("file_id",))
    labelled = c.files().where(F.col("lang").isNotNull()).select("file_id", F.col("lang").alias("label"))
    # A random half of every language, so each language has training files.
    draw = F.row_number().over(Window.partitionBy("label").orderBy(F.xxhash64("file_id")))
    split = labelled.withColumn("_train", draw % 2 == 0)
    train = split.where("_train").drop("_train")
    test = split.where("not _train").drop("_train")
    test_counts = per_file.join(test.select("file_id"), "file_id", "left_semi")
    model_input = per_file.join(train.select("file_id"), "file_id", "left_semi").unionByName(test_counts)
    predicted = classify_files(model_input, train, 20).withColumnRenamed("doc", "file_id")
    scored = predicted.join(test.withColumnRenamed("label", "truth"), "file_id").collect()
    assert len(scored) >= 20
    correct = sum(1 for r in scored if r.label == r.truth)
    assert correct / len(scored) >= 0.95


@pytest.mark.parametrize("job", [language_identification, collection_classifier])
def test_text_is_not_read_again_to_predict(spark, data_root, job):
    assert not [path for path in job(spark, f"{data_root}/sf0.001").inputFiles() if "file_lines" in path]


def test_labels_are_learned_once(spark, scratch):
    counts = spark.createDataFrame([(1, "sea", 5), (2, "bread", 5), (3, "sea", 1)], "file_id int, word string, cnt bigint")
    spark.createDataFrame([(1, "ships"), (2, "food")], "file_id int, label string").write.parquet(f"{scratch}/labels")
    predicted = classify_files(counts, spark.read.parquet(f"{scratch}/labels"))
    assert {r.doc: r.label for r in predicted.collect()} == {1: "ships", 2: "food", 3: "ships"}
    assert not [path for path in predicted.inputFiles() if "/labels/" in path]


def test_flagship_plan_is_jvm_only_and_pruned(spark, data_root):
    df = reports.corpus_top_words(spark, f"{data_root}/sf0.001")
    plan = plan_of(df)
    assert "TakeOrderedAndProject" in plan
    assert "Python" not in plan
    formatted = df._jdf.queryExecution().simpleString()
    assert "ReadSchema: struct<file_id:bigint,line_no:bigint,line:string,loaded_at:timestamp_ntz>" in formatted


def test_per_file_top_uses_window_group_limit(spark, data_root):
    df = reports.per_file_top_words(spark, f"{data_root}/sf0.001")
    df.collect()
    assert "WindowGroupLimit" in plan_of(df)


def test_page_rank_links_all_words_of_a_line(spark):
    from itertools import permutations

    import numpy as np

    from lexiflow.operators.models import page_rank
    lines = ["a b a c", "c d", "b", "e f e", "d a a a"]
    nodes = sorted({w for line in lines for w in line.split()})
    links = np.zeros((len(nodes), len(nodes)))
    for line in lines:
        for w, v in permutations(line.split(), 2):
            links[nodes.index(v), nodes.index(w)] += w != v
    rank = np.full(len(nodes), 1 / len(nodes))
    for _ in range(300):
        rank = 0.15 / len(nodes) + 0.85 * (links / links.sum(axis=0)) @ rank
    members = [(i, w, line.split().count(w)) for i, line in enumerate(lines) for w in set(line.split())]
    got = {r.node: r.score for r in page_rank(
        spark.createDataFrame(members, "group int, node string, n bigint"), 1e-3).collect()}
    assert set(got) == set(nodes)
    assert all(abs(got[w] - rank[i]) < 1e-2 for i, w in enumerate(nodes))


def test_central_words_are_numbered_in_order(spark, data_root):
    ranked = word_cooccurrence_ranking(spark, f"{data_root}/sf0.01").orderBy("rnk").collect()
    assert [r.rnk for r in ranked] == list(range(1, len(ranked) + 1))
    assert all(a.score >= b.score for a, b in zip(ranked, ranked[1:]))


def test_page_rank_packs_lines_into_a_row_for_each_block(monkeypatch):
    import pyarrow as pa

    from lexiflow.operators import models
    line = [{"node": "sea", "n": 1}, {"node": "ship", "n": 1}, {"node": "sea", "n": 1}]
    batch = pa.record_batch({"members": pa.array([line] * 999 + [[{"node": "calm", "n": 4}]])})
    block = models._pack_groups(iter([batch, batch]))
    assert [b.column("nodes").to_pylist() for b in block] == [[[
        {"node": "sea", "n": 3996, "links": 3996}, {"node": "ship", "n": 1998, "links": 3996}, {"node": "calm", "n": 8, "links": 0}]]]
    monkeypatch.setattr(models, "BLOCK_MEMBERS", 2000)
    assert len(list(models._pack_groups(iter([batch, batch])))) == 2


def test_page_rank_counts_nodes_and_leaves_out_those_alone_in_every_group(spark):
    from lexiflow.operators.models import page_rank
    rows = [(1, "a", 1), (1, "b", 1), (1, "a", 1), (2, "a", 3), (3, "c", 5)]
    got = {r.node: (r.n, round(r.score, 6)) for r in page_rank(
        spark.createDataFrame(rows, "group int, node string, n bigint").repartition(3, "group")).collect()}
    assert got == {"a": (5, 0.5), "b": (1, 0.5)}


def test_every_document_gets_a_label(spark):
    from lexiflow.operators.models import predict_naive_bayes, train_naive_bayes
    counts = spark.createDataFrame([(1, "the", 5), (2, "der", 5), (3, "der", 1), (4, "xyzzy", 9), (5, "the", 2), (6, "the", 1)],
                                   "doc int, word string, cnt bigint")
    labels = spark.createDataFrame([(1, "en"), (5, "en"), (2, "de")], "doc int, label string")
    got = {r.doc: r.label for r in predict_naive_bayes(counts, train_naive_bayes(counts, labels)).collect()}
    assert got == {1: "en", 2: "de", 3: "de", 4: "en", 5: "en", 6: "en"}


def test_clusters_hold_every_document(spark):
    from lexiflow.operators.models import spherical_kmeans, tfidf_vectors
    topics = (["sea", "ship", "sail"], ["bread", "oven", "flour"])
    counts = [(10 * t + i, word, 1 + (i + j) % 3) for t, words in enumerate(topics) for i in range(6) for j, word in enumerate(words)]
    vectors = tfidf_vectors(spark.createDataFrame(counts, "doc int, word string, cnt bigint"))
    got = {r.doc: r.cluster for r in spherical_kmeans(vectors, 2).collect()}
    assert len(got) == 12 and None not in got.values()


