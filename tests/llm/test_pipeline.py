"""The document pipeline on a small folder of tables made up for the test."""

import random

import pytest

import corpus_pipeline


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, scratch):
    words = random.Random(4)
    prose = lambda n: " ".join("".join(words.choices("abcdefghij", k=6)) for _ in range(n))
    clean = [prose(60) for _ in range(300)]
    item = prose(20)
    # The insult and the credential are made up.
    texts = clean + [f"{prose(20)} blorpface {prose(20)}" for _ in range(150)]
    texts += [clean[0], clean[0] + " more", f"{prose(30)} {item}", f"{prose(30)} password=hunter22 end", None, ""]
    docs = [(i, text, "en", None if i % 9 == 0 else "src", 1, "x") for i, text in enumerate(texts)]
    tables = {
        "documents": (docs + docs[5:6], "doc_id bigint, text string, lang string, source string, n_chars bigint, row_key string"),
        "labels": ([(i, 1, int(300 <= i < 450)) for i in range(450)], "doc_id bigint, quality int, toxic int"),
        "benchmark": ([(1, item)], "item_id bigint, text string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert {*range(300), 453, 454, 455} == set(got)
    assert all(r.round_trip for r in got.values()) and got[454].n_tokens == 0
    masked = corpus_pipeline.stages.mask_secrets(spark, spark.read.parquet(f"{scratch}/documents.parquet"), scratch)
    row = masked.where("doc_id = 453").first()
    assert row.text.endswith("<secret> end") and row.n_chars == len(row.text)


@pytest.mark.parametrize("empty", ["labels", "benchmark", "documents"])
def test_an_empty_table_loses_no_document(spark, scratch, empty):
    words = random.Random(5)
    tables = {
        "documents": ([(i, " ".join(words.choices("abcdefghij", k=60)), "en", "src", 1) for i in range(20)],
                      "doc_id bigint, text string, lang string, source string, n_chars bigint"),
        "labels": ([(i, 1, 0) for i in range(20)], "doc_id bigint, quality int, toxic int"),
        "benchmark": ([(1, "some words of an item that no document has in it")], "item_id bigint, text string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame([] if name == empty else rows, schema).write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == (0 if empty == "documents" else 20)
