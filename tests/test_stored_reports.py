"""Stored results: what a later run recounts, what readers see meanwhile, and what a lookup reads."""

import datetime

import pytest
from pyspark.sql import functions as F

from lexiflow.plans.corpus import Corpus
from lexiflow.plans.reports import corpus_counts, per_file_top_words
from lexiflow.plans.stored_reports import (REFRESH_SINCE, refresh_reports, resume_reports, save_lists, stored_reports,
                                           update_reports)
from lexiflow.plans.word_index import NoIndex, build_index, concordance, look_up, read_index
from lexiflow.session import fresh_location
from lexiflow.sources.file_store import FileStore
from lexiflow.sources.versions import Versions
from lexiflow.streaming.exact_top import WrongTop, add_batch, check_top, published_top


@pytest.fixture
def versions(spark):
    return Versions(spark, fresh_location(spark, "test-store"))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def small_corpus(spark, scratch, lines, files=3):
    """A folder with files 1, 2, ... and the given (file_id, line_no, line, hour loaded), made up for the test."""
    hour = lambda h: datetime.datetime(2025, 1, 1) + datetime.timedelta(hours=h)
    spark.createDataFrame([(i, "/srv/corpus/a", f"{i}.txt", None, "en", 1, hour(0), None) for i in range(1, files + 1)],
                          "file_id bigint, dir string, file_name string, collection string, lang string, version int, "
                          "modified_at timestamp_ntz, deleted_at timestamp_ntz").write.parquet(f"{scratch}/corpus_files.parquet")
    spark.createDataFrame([(*line[:3], hour(line[3])) for line in lines],
                          "file_id bigint, line_no bigint, line string, loaded_at timestamp_ntz").write.parquet(f"{scratch}/file_lines.parquet")
    spark.createDataFrame([(1, "punct", 1, ",")], "pattern_id bigint, list_name string, line_no int, pattern string").write.parquet(
        f"{scratch}/skip_patterns.parquet")
    spark.createDataFrame([(1, "default", 1, "and")], "entry_id bigint, list_name string, line_no int, word string").write.parquet(
        f"{scratch}/stop_words.parquet")
    return Corpus(spark, scratch)


def test_a_night_recounts_only_grown_and_new_files(spark, scratch, versions):
    store = FileStore(versions)
    c = small_corpus(spark, scratch, [(1, 1, "king queen", 1), (2, 1, "king", 1), (2, 2, "sword", 9), (1, 1, "king queen", 9), (3, 1, None, 1)])
    update_reports(c, store, until="2025-01-01 05:00:00")
    first = store.current().files().collect()
    assert {r.file_id: r.run for r in first} == {1: 1, 2: 1, 3: 1}
    update_reports(c, store)
    assert {r.file_id: (r.run, r.part == first[0].part) for r in store.current().files().collect()} == {
        1: (1, True), 2: (2, False), 3: (1, True)}
    assert rows(stored_reports(store).where("scope = 'total'").select("word", "cnt", "run")) == [
        ("king", 2, 2), ("queen", 1, 2), ("sword", 1, 2)]


def test_stored_rows_find_their_run_without_a_regular_expression(spark, scratch, versions):
    store = FileStore(versions)
    update_reports(small_corpus(spark, scratch, [(1, 1, "king", 1)]), store)
    counts = store.current().rows("counts")
    assert rows(counts.select("file_id", "word", "run")) == [(1, "king", 1)]
    assert "regexp" not in counts._jdf.queryExecution().optimizedPlan().toString()


def test_a_stopped_run_leaves_the_last_version_readable(spark, scratch, versions, monkeypatch):
    store = FileStore(versions)
    c = small_corpus(spark, scratch, [(1, 1, "king", 1), (2, 1, "queen", 9)])
    update_reports(c, store, until="2025-01-01 05:00:00")
    before = rows(stored_reports(store))
    with monkeypatch.context() as stop:
        stop.setattr(FileStore, "publish", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            update_reports(c, store)
    assert rows(stored_reports(store)) == before
    update_reports(c, store)
    assert [r[2] for r in rows(stored_reports(store)) if r[0] == "total"] == ["king", "queen"]


def test_resumed_lists_are_saved_once(spark, data_root, versions):
    c, store = Corpus(spark, f"{data_root}/sf0.001"), FileStore(versions)
    none = spark.createDataFrame([], "file_id bigint")
    every = rows(per_file_top_words(spark, f"{data_root}/sf0.001"))
    some = c.files().where("file_id % 2 = 0")
    saved = rows(save_lists(c, store, some))
    rest = rows(resume_reports(c, store, none))
    assert saved and rest and sorted(saved + rest, key=repr) == every
    assert resume_reports(c, store, none).count() == 0
    assert rows(store.current().rows("lists").select("file_id", "word", "cnt", "rnk")) == every


def test_a_refresh_leaves_other_lists_untouched(spark, data_root, versions):
    c, store = Corpus(spark, f"{data_root}/sf0.001"), FileStore(versions)
    save_lists(c, store, c.files())
    recent = {r.file_id for r in c.files().where(F.col("modified_at") > F.lit(REFRESH_SINCE).cast("timestamp_ntz")).collect()}
    assert {r[0] for r in rows(refresh_reports(c, store, REFRESH_SINCE))} <= recent
    assert {r.file_id: r.run for r in store.current().files().collect()} == {
        r.file_id: 2 if r.file_id in recent else 1 for r in c.files().collect()}


def test_a_concordance_lists_each_line_once(spark, scratch):
    index = concordance(small_corpus(spark, scratch, [(1, 2, "king king", 1), (1, 1, "king, queen", 1), (2, 1, "king", 1)]))
    assert rows(index.select("word", "file_id", "cnt", "lines")) == [
        ("king", 1, 3, [1, 2]), ("king", 2, 1, [1]), ("queen", 1, 1, [1])]
    # A second aggregate, by line, would hold nearly every occurrence of a task in memory.
    assert index._jdf.queryExecution().optimizedPlan().toString().count("Aggregate [word") == 1


def test_a_lookup_reads_few_files_and_the_old_index_stays(spark, data_root, versions):
    c = Corpus(spark, f"{data_root}/sf0.01")
    with pytest.raises(NoIndex):
        read_index(versions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "12")
    try:
        build_index(c, versions)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    word = concordance(c).orderBy(F.desc("cnt")).first().word
    found = look_up(versions, word)
    assert rows(found) == rows(read_index(versions).where(F.col("word") == word)) != []
    assert len(found.inputFiles()) <= 2 < len(read_index(versions).inputFiles())
    read_index(versions).limit(1).write.parquet(f"{versions.new()}/index")  # a build that has not been published
    assert rows(look_up(versions, word)) == rows(found)
    assert look_up(versions, "\U0010ffff").count() == 0


def test_a_repeated_batch_replaces_its_version(spark, scratch, versions):
    c = small_corpus(spark, scratch, [(1, 1, "king queen", 1), (1, 2, "king", 2), (2, 1, "sword, and", 3), (1, 1, "king queen", 4)])
    part = lambda *hours: c.file_lines.where(F.hour("loaded_at").isin(*hours))
    add_batch(c, versions, part(1), 1)
    with pytest.raises(WrongTop):
        check_top(c, published_top(versions))
    for _ in range(3):
        add_batch(c, versions, part(2, 3), 2)
    add_batch(c, versions, part(4), 3)
    check_top(c, published_top(versions))
    assert rows(published_top(versions).select("word", "cnt")) == rows(corpus_counts(c)) == [("king", 2), ("queen", 1), ("sword", 1)]
