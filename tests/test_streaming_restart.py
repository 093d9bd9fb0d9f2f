"""A streaming corpus report stopped and restarted from its checkpoint equals the batch report."""

import datetime as dt
import os

from lexiflow.plans.reports import corpus_top_words
from lexiflow.streaming import jobs

PUNCT = r"[!-/:-@\[-`{-~]"
T0 = dt.datetime(2025, 3, 1)

CATALOG = [
    (1, "/srv/corpus/plays", "a.txt", "plays", "en", 1, T0, None),
    (2, "/srv/corpus/plays/", "b.txt", "plays", "en", 1, T0, None),
    (3, "/srv/other", "c.txt", "misc", "en", 1, T0, None),  # outside the corpus folder
]
# Made-up deliveries.  The second part re-sends two lines of the first (one
# with other text, which must not win) and adds lines of an excluded file.
FIRST = [
    (1, 1, "The King's crown, the king's sword!", T0),
    (1, 2, "king queen queen", T0),
    (2, 1, "Queen and crown\rsword", T0),
]
SECOND = [
    (1, 2, "resent text that must not count", T0 + dt.timedelta(hours=1)),
    (2, 1, "Queen and crown\rsword", T0 + dt.timedelta(hours=2)),
    (2, 2, "sword sword crown", T0 + dt.timedelta(hours=2)),
    (3, 1, "excluded excluded excluded", T0 + dt.timedelta(hours=2)),
]
LINES_SCHEMA = "file_id bigint, line_no bigint, line string, loaded_at timestamp_ntz"


def write_tables(spark, root):
    spark.createDataFrame(CATALOG, "file_id bigint, dir string, file_name string, collection string, lang string, "
                                   "version int, modified_at timestamp_ntz, deleted_at timestamp_ntz") \
        .write.parquet(os.path.join(root, "corpus_files.parquet"))
    spark.createDataFrame(FIRST + SECOND, LINES_SCHEMA).write.parquet(os.path.join(root, "file_lines.parquet"))
    spark.createDataFrame([(1, "punct", 1, PUNCT)], "pattern_id bigint, list_name string, line_no int, pattern string") \
        .write.parquet(os.path.join(root, "skip_patterns.parquet"))
    spark.createDataFrame([(1, "default", 1, "the"), (2, "default", 2, "and")],
                          "entry_id bigint, list_name string, line_no int, word string") \
        .write.parquet(os.path.join(root, "stop_words.parquet"))
    return root


def test_restart_from_checkpoint_counts_each_line_once(spark, scratch):
    from lexiflow.plans.corpus import Corpus
    root = write_tables(spark, os.path.join(scratch, "tables"))
    landing = os.path.join(scratch, "landing")
    run = jobs.StreamRun(os.path.join(scratch, "run"))

    spark.createDataFrame(FIRST, LINES_SCHEMA).coalesce(1).write.parquet(f"{landing}/slice=0000")
    jobs.run_to_end(jobs.start_corpus_top_words(Corpus(spark, root), jobs.line_stream(spark, landing, 1), run))
    after_first = [(r.word, r.cnt) for r in jobs.published_top(spark, run).orderBy("rnk").collect()]
    assert after_first == [("king", 3), ("queen", 3), ("crown", 2), ("sword", 2)]

    # A new query over the same checkpoint resumes after the committed batch.
    spark.createDataFrame(SECOND, LINES_SCHEMA).coalesce(1).write.parquet(f"{landing}/slice=0001")
    jobs.run_to_end(jobs.start_corpus_top_words(Corpus(spark, root), jobs.line_stream(spark, landing, 1), run))
    streamed = [(r.word, r.cnt, r.rnk) for r in jobs.published_top(spark, run).orderBy("rnk").collect()]
    batch = [(r.word, r.cnt, r.rnk) for r in corpus_top_words(spark, root).orderBy("rnk").collect()]
    assert streamed == batch == [("sword", 4, 1), ("crown", 3, 2), ("king", 3, 3), ("queen", 3, 4)]


def test_a_line_sent_again_days_later_is_not_late(spark):
    from lexiflow.streaming.jobs import late_lines
    kept = spark.sql("""SELECT 1L AS file_id, 1L AS line_no, timestamp_ntz'2025-01-01 00:00:00' AS modified_at,
                        min(loaded_at) AS arrived FROM VALUES (timestamp_ntz'2025-01-04 00:00:00'),
                        (timestamp_ntz'2025-01-01 01:00:00') AS t(loaded_at)""")
    assert late_lines(kept).count() == 0
    assert [tuple(r) for r in late_lines(kept, "30 minutes").collect()] == [(1, 1, 3600)]


def test_hourly_counts_hold_the_newest_hour_and_each_line_once(spark, scratch):
    from lexiflow.plans.corpus import Corpus
    root = write_tables(spark, os.path.join(scratch, "tables"))
    landing, run = os.path.join(scratch, "landing"), jobs.StreamRun(os.path.join(scratch, "run"))
    hour = dt.timedelta(hours=1)
    # Made-up deliveries: a line sent again three days later, and one whose earlier delivery is read last.
    slices = [[(1, 1, "king king", T0), (1, 2, "queen", T0 + 5 * hour)],
              [(1, 1, "king king", T0 + 72 * hour), (2, 1, "sword", T0 + 72 * hour)],
              [(1, 2, "queen crown", T0 + 2 * hour), (3, 1, "excluded", T0)]]
    for i, rows in enumerate(slices):
        spark.createDataFrame(rows, LINES_SCHEMA).coalesce(1).write.parquet(f"{landing}/slice={i:04d}")
        jobs.run_to_end(jobs.start_hourly_word_counts(Corpus(spark, root), jobs.line_stream(spark, landing, 1), run))
    got = {(r.hour, r.word): r.cnt for r in jobs.hourly_log(run).current(spark).where("cnt > 0").collect()}
    assert got == {(T0, "king"): 2, (T0 + 72 * hour, "sword"): 1, (T0 + 2 * hour, "queen"): 1, (T0 + 2 * hour, "crown"): 1}


def test_hourly_counts_keep_no_line_in_stream_state(spark, scratch):
    from lexiflow.plans.corpus import Corpus
    root = write_tables(spark, os.path.join(scratch, "tables"))
    landing, run = os.path.join(scratch, "landing"), jobs.StreamRun(os.path.join(scratch, "run"))
    # Made-up deliveries of one line at the same time: the smaller text counts.
    spark.createDataFrame([(1, 1, "queen", T0), (1, 1, "king", T0)], LINES_SCHEMA).write.parquet(f"{landing}/slice=0")
    query = jobs.start_hourly_word_counts(Corpus(spark, root), jobs.line_stream(spark, landing), run)
    jobs.run_to_end(query)
    assert not query.lastProgress.stateOperators
    log = jobs.hourly_log(run)
    assert [(r.word, r.cnt) for r in log.current(spark).collect()] == [("king", 1)]
    assert not log.current(spark, among=spark.createDataFrame([("queen",)], "word string")).collect()
