"""Folder reading, the text pipeline on the mini corpus, and the report files."""

import os

import pytest
from pyspark.sql import functions as F

from lexiflow.operators.counts import count_words, sum_counts
from lexiflow.operators.ranking import top_words, top_words_by
from lexiflow.operators.tokens import words
from lexiflow.plans.saved_lists import merge_saved_counts
from lexiflow.sources.lists import stop_words_from
from lexiflow.sources.sinks import OutputExists, read_written_lines, write_counts, write_counts_by
from lexiflow.sources.textfiles import CorpusNotFound, read_corpus

PUNCT = r"[!-/:-@\[-`{-~]"
MINI = {
    "a.txt": "The King's crown, the KING's sword!\n'Tis well-met; go to bed.\n\nking queen queen\n",
    "b.txt": "Queen and crown\r\nsword\tsword 1599",
    "empty.txt": "",
    "notes.md": "ignored\n", "UPPER.TXT": "ignored\n", "_hidden.txt": "ignored\n", ".dot.txt": "ignored\n",
    "sub/deep.txt": "ignored\n", "k=1/p.txt": "ignored\n", "dir.txt/inner.txt": "ignored\n",
}


def make_folder(root, files):
    for name, text in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="", encoding="utf-8") as fh:
            fh.write(text)
    return root


@pytest.fixture
def mini(scratch):
    return make_folder(os.path.join(scratch, "corpus"), MINI)


def mini_words(spark, folder):
    lines = read_corpus(spark, folder)
    return words(lines, [PUNCT], stop_words_from(spark, ["the", "and"]))


def as_pairs(df):
    return [(r.word, r.cnt) for r in df.orderBy("rnk").collect()]


def test_read_corpus_keeps_only_direct_txt_files(spark, mini):
    lines = read_corpus(spark, mini)
    assert sorted(r.doc for r in lines.select("doc").distinct().collect()) == ["a.txt", "b.txt"]
    assert lines.count() == 6
    assert lines.where(F.col("text") == "ignored").count() == 0


def test_mini_corpus_reports(spark, mini):
    w = mini_words(spark, mini)
    per_doc = top_words_by(count_words(w, by=("doc",)), ["doc"], 100)
    a = [(r.word, r.cnt) for r in per_doc.where("doc = 'a.txt'").orderBy("rnk").collect()]
    assert a == [("king", 3), ("queen", 2), ("bed", 1), ("crown", 1), ("met", 1), ("sword", 1), ("tis", 1),
                 ("well", 1)]
    b = [(r.word, r.cnt) for r in per_doc.where("doc = 'b.txt'").orderBy("rnk").collect()]
    assert b == [("sword", 2), ("1599", 1), ("crown", 1), ("queen", 1)]
    assert as_pairs(top_words(count_words(w), 100)) == [
        ("king", 3), ("queen", 3), ("sword", 3), ("crown", 2), ("1599", 1), ("bed", 1), ("met", 1),
        ("tis", 1), ("well", 1)]
    assert as_pairs(top_words(count_words(w), 2)) == [("king", 3), ("queen", 3)]
    merged = top_words(sum_counts(top_words_by(count_words(w, by=("doc",)), ["doc"], 2)), 2)
    assert as_pairs(merged) == [("king", 3), ("queen", 2)]


def test_written_file_bytes_and_refusal(spark, mini, scratch):
    out = os.path.join(scratch, "total")
    write_counts(top_words(count_words(mini_words(spark, mini)), 2), out)
    parts = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(out, parts[0]), "rb") as fh:
        assert fh.read() == b"king\t3\nqueen\t3\n"
    with pytest.raises(OutputExists):
        write_counts(top_words(count_words(mini_words(spark, mini)), 2), out)


def test_per_group_folders_include_null(spark, scratch):
    ranked = spark.createDataFrame([("x", "a", 2, 1), ("x", "b", 1, 2), (None, "c", 5, 1)],
                                   "grp string, word string, cnt long, rnk long")
    out = os.path.join(scratch, "groups")
    write_counts_by(ranked, out, ["grp"])
    assert sorted(d for d in os.listdir(out) if "=" in d) == ["grp=__HIVE_DEFAULT_PARTITION__", "grp=x"]
    back = read_written_lines(spark, out, {"grp": "string"})
    assert sorted(((r.grp, r.line_no, r.line) for r in back.collect()), key=repr) == sorted(
        [("x", 1, "a\t2"), ("x", 2, "b\t1"), (None, 1, "c\t5")], key=repr)


def test_missing_folder_raises(spark, scratch):
    with pytest.raises(CorpusNotFound):
        read_corpus(spark, os.path.join(scratch, "nope"))
    empty = make_folder(os.path.join(scratch, "only_md"), {"x.md": "a\n"})
    with pytest.raises(CorpusNotFound):
        read_corpus(spark, empty)


def test_undecodable_bytes_and_name(spark, scratch):
    folder = os.path.join(scratch, "bytes")
    os.makedirs(folder)
    with open(os.path.join(folder, "my file+1.txt"), "wb") as fh:
        fh.write(b"\xef\xbb\xbfone\rtwo\r\nbad\xff\n")
    rows = read_corpus(spark, folder).collect()
    assert {r.doc for r in rows} == {"my file+1.txt"}
    assert [r.text for r in rows][-1] == "bad�"


def test_text_report_api_matches_operator_chain(spark, mini, scratch):
    from lexiflow.plans.text_reports import corpus_report, document_report, full_report
    lines = read_corpus(spark, mini)
    opts = dict(patterns=[PUNCT], stop_words=["the", "and"])
    assert as_pairs(corpus_report(lines, **opts)) == as_pairs(top_words(count_words(mini_words(spark, mini)), 100))
    b = [(r.word, r.cnt) for r in document_report(lines, "doc", **opts).where("doc = 'b.txt'").orderBy("rnk").collect()]
    assert b == [("sword", 2), ("1599", 1), ("crown", 1), ("queen", 1)]
    out = os.path.join(scratch, "full")
    staged = full_report(lines, "doc", out=out, k=2, **opts)
    assert staged.where("scope = 'total'").count() == 2
    total = [r.line for r in read_written_lines(spark, f"{out}/total").orderBy("line_no").collect()]
    assert total == ["king\t3", "queen\t3"]
    docs = read_written_lines(spark, f"{out}/documents", {"doc": "string"})
    assert sorted((r.doc, r.line_no, r.line) for r in docs.collect()) == [
        ("a.txt", 1, "king\t3"), ("a.txt", 2, "queen\t2"), ("b.txt", 1, "sword\t2"), ("b.txt", 2, "1599\t1")]
    with pytest.raises(OutputExists):
        full_report(lines, "doc", out=out, **opts)


def test_merge_saved_counts_sums_written_lists(spark, scratch):
    first = spark.createDataFrame([("king", 5), ("queen", 3), ("crown", 1)], "word string, cnt long")
    second = spark.createDataFrame([("queen", 4), ("sword", 2), ("crown", 1)], "word string, cnt long")
    paths = []
    for name, counts in (("first", first), ("second", second)):
        path = os.path.join(scratch, "saved", name)
        write_counts(top_words(counts, 10), path)
        paths.append(path)
    # A stray line that is not word<TAB>count is left out of the sums.
    with open(os.path.join(paths[1], "part-stray"), "w", encoding="utf-8") as fh:
        fh.write("not a count line\n")
    merged = merge_saved_counts(spark, paths, k=3)
    assert [(r.word, r.cnt, r.lists, r.rnk) for r in merged.orderBy("rnk").collect()] == [
        ("queen", 7, 2, 1), ("king", 5, 1, 2), ("crown", 2, 2, 3)]


def test_read_corpus_in_a_folder_with_spaces_and_accents(spark, scratch):
    import os

    from lexiflow.sources.textfiles import read_corpus
    folder = f"{scratch}/my pläys +1"
    os.makedirs(f"{folder}/sub.txt")
    for name, text in (("a b.txt", "one\ntwo\n"), ("é+%25.txt", "three"), ("sub.txt/c.txt", "no"), ("d.md", "no")):
        with open(f"{folder}/{name}", "w", encoding="utf-8") as out:
            out.write(text)
    got = sorted((r.doc, r.text) for r in read_corpus(spark, folder).collect())
    assert got == [("a b.txt", "one"), ("a b.txt", "two"), ("é+%25.txt", "three")]
