"""Documents reports on small tables written by the test, against a brute-force count."""

import collections
import os
import re

from lexiflow.plans.documents import documents_top_words, per_source_top_words

PUNCT = r"[!-/:-@\[-`{-~]"
STOP = ["the", "and"]
# Made-up documents: CRLF and lone CR line ends, a null text, a null source,
# a repeated doc_id, tabs, form feeds and a vertical tab inside a token.
DOCS = [
    (1, "The King's crown,\r\nthe KING's sword!\rking queen", "en", "a"),
    (2, "queen and crown\n\nsword\tsword\fsword", "en", "a"),
    (2, "repeated id, other text: crown crown", "en", "b"),
    (3, None, "en", "b"),
    (4, "swo\u000brd sword Queen", "fr", None),
    (5, "", "de", "c"),
]


def write_tables(spark, root):
    spark.createDataFrame(DOCS, "doc_id bigint, text string, lang string, source string") \
        .write.parquet(os.path.join(root, "documents.parquet"))
    spark.createDataFrame([(1, "punct", 1, PUNCT)], "pattern_id bigint, list_name string, line_no int, pattern string") \
        .write.parquet(os.path.join(root, "skip_patterns.parquet"))
    spark.createDataFrame([(i, "default", i, w) for i, w in enumerate(STOP, 1)],
                          "entry_id bigint, list_name string, line_no int, word string") \
        .write.parquet(os.path.join(root, "stop_words.parquet"))
    return root


def brute_words(text):
    out = []
    for line in re.split(r"\r\n|\r|\n", text):
        cleaned = re.sub(PUNCT, " ", line.lower())
        out += [t for t in re.split(r"[ \t\n\r\f]+", cleaned) if len(t) >= 3 and t not in STOP]
    return out


def brute_top(counter, k=100):
    ranked = sorted(counter.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:k]
    return [(w, c, i) for i, (w, c) in enumerate(ranked, 1)]


def test_documents_reports_match_brute_force(spark, scratch):
    root = write_tables(spark, os.path.join(scratch, "tables"))
    total = collections.Counter()
    by_source = collections.defaultdict(collections.Counter)
    for _, text, _, source in DOCS:
        if text is not None:
            total.update(brute_words(text))
            by_source[source].update(brute_words(text))
    got = [(r.word, r.cnt, r.rnk) for r in documents_top_words(spark, root).orderBy("rnk").collect()]
    assert got == brute_top(total)
    assert ("swo\u000brd", 1) in [(w, c) for w, c, _ in got]
    per_source = per_source_top_words(spark, root).collect()
    expected = {(s, w, c, r) for s, cnt in by_source.items() for w, c, r in brute_top(cnt) if cnt}
    assert {(r.source, r.word, r.cnt, r.rnk) for r in per_source} == expected
    assert "c" not in {r.source for r in per_source}
