"""The jobs over a folder of tables, against plain Python on every row of the tables."""

import hashlib
import random
import re
import string
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexiflow.llm import jobs
from lexiflow.llm.languages import SCRIPT_RANGES, _word_scripts
from lexiflow.llm.license_scan import find_licenses
from lexiflow.llm.secret_scan import TOKEN, find_secrets, fit_string_model, random_strings, redact
from lexiflow.llm.url_filter import host_suffix, registered_domain

SPACED_WORD = r"[^\x20\x09-\x0D]+"
LETTER_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}


def rule_spans(text):
    """Start, order of the rule, its name and end of each secret that a fixed rule finds."""
    assign = r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|(?i:passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [(m.start(), 0, "assign", m.end()) for m in re.finditer(assign, text) if len(m[1]) >= 6]
    spans += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return sorted(spans + [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])


def test_secrets_of_every_document(spark, folder, texts):
    rows = jobs.secret_spans(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        spans = rule_spans(texts[r.doc_id])
        kinds = Counter(kind for _, _, kind, _ in spans)
        listed = [f"{kind}:{start}:{end}" for start, _, kind, end in spans]
        assert (r.n_assign, r.n_access, r.n_hex) == (kinds["assign"], kinds["access"], kinds["hex"])
        assert r.base_sha256 == digest(",".join(listed))
        assert [s for s in r.spans.split(",") if s and not s.startswith("random")] == listed


def test_quality_counts_of_every_document(spark, folder, texts):
    for r in jobs.document_quality(spark, folder).collect():
        text = texts[r.doc_id]
        words = re.findall(SPACED_WORD, text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(SPACED_WORD, line)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words)) and not (r.base_failed and r.kept)


def test_benchmark_overlap_of_every_document(spark, folder, texts):
    items = [(str(r.item_id), re.findall(LETTER_WORD, (r.text or "").translate(UPPER)))
             for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    windows = {}
    for item, words in items:
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[i:i + size]), set()).add(item)
    sizes = {len(w) for w in windows}
    for r in jobs.benchmark_overlap(spark, folder).collect():
        words = re.findall(LETTER_WORD, texts[r.doc_id].translate(UPPER))
        at = [(i, size) for size in sizes for i in range(len(words) - size + 1) if tuple(words[i:i + size]) in windows]
        found = sorted(set().union(*(windows[tuple(words[i:i + size])] for i, size in at)))
        hit = {i + k for i, size in at for k in range(size)}
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (
            len(words), len(hit), len(found), digest(",".join(found)), bool(hit))


def test_conversations_read_back(spark, folder):
    turns = spark.read.parquet(f"{folder}/conversations.parquet")
    expected = {}
    for r in sorted(turns.collect(), key=lambda r: (r.conv_id, r.turn)):
        expected.setdefault(r.conv_id, []).append((r.role, r.text or ""))
    rows = jobs.chat_digests(turns).collect()
    assert {r.conv_id for r in rows} == set(expected)
    for r in rows:
        learned = "".join(text for role, text in expected[r.conv_id] if role == "assistant")
        assert (r.n_turns, r.loss_chars, r.loss_sha256) == (len(expected[r.conv_id]), len(learned), digest(learned))
        assert r.turns_sha256 == digest("".join(f"{role}\n{text}\n" for role, text in expected[r.conv_id]))


def test_host_path_and_rule_of_every_page(spark, folder):
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url").collect()}
    for r in jobs.url_verdicts(spark, folder).collect():
        _, found, rest = (urls[r.page_id] or "").partition("://")
        host, path = re.match(r"([^/?#]*)([^?#]*)", rest if found else "", re.S).groups()
        host = host.translate(UPPER)
        fits = [rule for rule in jobs.URL_RULES if f".{host}".endswith("." + rule.partition("/")[0])
                and path.startswith("/" + rule.partition("/")[2])]
        rule = max(fits, key=len, default=None)
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == jobs.URL_RULES[rule] if rule else r.verdict in ("allow", "block")


def test_toxicity_covers_every_document_and_holds_out_its_fold(spark, folder, texts):
    rows = jobs.toxicity_scores(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3) for r in rows)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows)


def test_a_text_of_many_secrets(spark):
    # The credentials are made up.
    letters = random.Random(4)
    name = lambda n: "".join(letters.choices(string.ascii_letters + string.digits, k=n))
    text = "é " + "\n".join(f"password: {name(16)} then {name(30)} or secret={name(22)}/x" for _ in range(1500))
    # Without a limit every long token outside the rules' spans counts as random.
    model = fit_string_model(random_strings(spark, 10), random_strings(spark, 10))
    found = find_secrets(spark.createDataFrame([(text,)], "text string"), model, min_log_ratio=-1e9)
    row = found.select("secrets", redact(F.col("text"), F.col("secrets"), "#").alias("masked")).first()
    rules = [(start, end) for start, _, _, end in rule_spans(text)]
    assert [(s.start, s.end) for s in row.secrets if s.kind != "random"] == rules
    taken = {i for start, end in rules for i in range(start, end)}
    assert [(s.start, s.end) for s in row.secrets if s.kind == "random"] == [
        m.span() for m in re.finditer(TOKEN, text) if taken.isdisjoint(range(*m.span()))]
    masked, at = [], 0
    for s in row.secrets:
        masked += [text[at:s.start], "#"]
        at = s.end
    assert row.masked == "".join(masked) + text[at:]


def test_a_text_of_many_notices(spark):
    text = "".join(f"part {i} Licensed under the Apache License, Version 2.0. see file {i} for more of it\n" for i in range(1500))
    row = find_licenses(spark.createDataFrame([(text,)], "text string")).first()
    assert len(row.licenses) == 1500 and {x.license for x in row.licenses} == {"Apache-2.0"}
    assert all(a.end <= b.start for a, b in zip(row.licenses, row.licenses[1:]))


def test_scripts_of_words():
    words = ["word", "ñandú", "Việt", "ἀρχή", "слово", "שלום", "كلمة", "शब्द", "คำ", "სიტყვა", "かな", "漢字", "단어"]
    expected = [next(n for n, ranges in enumerate(SCRIPT_RANGES, 1) if any(a <= ord(w[-1]) <= b for a, b in ranges)) for w in words]
    data = " ".join(words).encode()
    starts = np.cumsum([0, *(len(w.encode()) + 1 for w in words[:-1])])
    assert _word_scripts(np.frombuffer(data, np.uint8), starts).tolist() == expected
    assert len(set(expected)) == len(words) - 2  # three of them are Latin


def test_registered_domains(spark):
    hosts = {"a.b.example.com": ("example.com", "com"), "www.shop.co.uk": ("shop.co.uk", "co.uk"), "co.uk": ("co.uk", "co.uk"),
             "x.gov.br:8080": ("x.gov.br", "gov.br"), "10.0.0.7:80": ("10.0.0.7", ""), "localhost": ("localhost", "localhost"),
             "t.co": ("t.co", "co"), "": ("", "")}
    df = spark.createDataFrame([(h,) for h in hosts], "host string")
    rows = df.select("host", registered_domain(F.col("host")).alias("domain"), host_suffix(F.col("host")).alias("suffix")).collect()
    assert {r.host: (r.domain, r.suffix) for r in rows} == hosts
