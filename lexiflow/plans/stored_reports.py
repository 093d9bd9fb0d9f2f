"""Per-file reports that are stored, so that a later run counts only what is new.

The nightly run keeps every file's full counts.  A file is counted again when
lines of it arrived that were not there at the last run; files that left the
corpus are dropped, and the corpus list is summed from the stored counts.  The
other two jobs keep top lists only: one adds the files that have none yet, the
other replaces those of recently modified files.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiflow.operators import catalog as cat
from lexiflow.operators.counts import count_words, sum_counts
from lexiflow.operators.lines import corpus_lines, line_pieces
from lexiflow.operators.ranking import top_words, top_words_by
from lexiflow.operators.tokens import words
from lexiflow.plans import sql_common as S
from lexiflow.plans.corpus import MIN_LEN, TOP_K, Corpus
from lexiflow.plans.reports import file_counts
from lexiflow.session import fresh_location
from lexiflow.sources.file_store import FileStore
from lexiflow.sources.versions import Versions

FIRST_NIGHT = "2025-06-01 00:00:00"
REFRESH_SINCE = "2025-06-01 00:00:00"


def _store(spark: SparkSession, name: str) -> FileStore:
    return FileStore(Versions(spark, fresh_location(spark, name)))


# ---------------------------------------------------------------- nightly run

def grown_files(lines: DataFrame, since: datetime) -> DataFrame:
    """``file_id`` of files with a line that was not there yet at ``since``.

    Only keys of lines are compared, and only for files with new deliveries.
    """
    new = F.col("loaded_at") > F.lit(since).cast("timestamp_ntz")
    late = lines.where(new).select("file_id", "line_no").distinct()
    before = (lines.where(~new).select("file_id", "line_no")
              .join(late.select("file_id").distinct(), "file_id", "left_semi"))
    return late.join(before, ["file_id", "line_no"], "left_anti").select("file_id").distinct()


def update_reports(c: Corpus, store: FileStore, until: str | None = None, k: int = TOP_K) -> None:
    """Bring the stored reports up to date with all that was there at ``until`` (default: now).

    Nothing changes for readers before all results are written.  A run that
    stopped midway can simply be repeated.
    """
    files, lines = c.files(), c.file_lines
    if until is not None:
        files = cat.files_as_of(c.catalog, until, c.corpus_root)
        lines = lines.where(F.col("loaded_at") <= F.lit(until).cast("timestamp_ntz"))
    files, last, kept = files.select("file_id"), store.current(), None
    if last is not None:
        kept = (last.files().join(files, "file_id", "left_semi")
                .join(grown_files(lines, last.table("seen").first().seen_until), "file_id", "left_anti"))
    draft = store.draft(files if kept is None else files.join(kept, "file_id", "left_anti"), kept)
    new = draft.files().where(F.col("part") == draft.folder.rsplit("/", 1)[1]).select("file_id")
    pieces = line_pieces(corpus_lines(lines, new)).drop("line_no", "piece_no")
    draft.write("counts", count_words(words(pieces, c.patterns(), c.stop(), MIN_LEN), by=("file_id",)))
    draft.write("lists", top_words_by(draft.table("counts"), ["file_id"], k))
    draft.write("total", top_words(sum_counts(draft.rows("counts").drop("run")), k))
    draft.write("seen", lines.agg(F.max("loaded_at").alias("seen_until")))
    store.publish(draft)


def stored_reports(store: FileStore) -> DataFrame:
    """The lists of all files and of the whole corpus, with the run that made each."""
    current = store.current()
    documents = current.rows("lists").select(F.lit("document").alias("scope"), "file_id", "word", "cnt", "rnk", "run")
    return documents.union(current.table("total").select(
        F.lit("total"), F.lit(None).cast("bigint"), "word", "cnt", "rnk", F.lit(store.versions.number())))


def nightly_report_run(spark: SparkSession, root: str) -> DataFrame:
    """Two nights in a row: the second counts only files that are new or have grown."""
    c, store = Corpus(spark, root), _store(spark, "nightly")
    update_reports(c, store, until=FIRST_NIGHT)
    update_reports(c, store)
    return stored_reports(store)


# ---------------------------------------------------------------- stored top lists

def save_lists(c: Corpus, store: FileStore, files: DataFrame, k: int = TOP_K) -> DataFrame:
    """Count the given files, store their lists in place of older ones, and return the new lists."""
    last = store.current()
    draft = store.draft(files.select("file_id"), last and last.files().join(files, "file_id", "left_anti"))
    draft.write("lists", top_words_by(file_counts(c, files), ["file_id"], k).select("file_id", "word", "cnt", "rnk"))
    store.publish(draft)
    return draft.table("lists")


def resume_reports(c: Corpus, store: FileStore, saved: DataFrame) -> DataFrame:
    """Store and return the lists of current files without one, neither in ``saved`` (``file_id``) nor in the store."""
    last = store.current()
    done = saved.select("file_id") if last is None else saved.select("file_id").union(last.files().select("file_id"))
    return save_lists(c, store, c.files().join(done, "file_id", "left_anti"))


def resume_per_file_reports(spark: SparkSession, root: str) -> DataFrame:
    """Go on after a stop: top 100 of the files that no saved list covers."""
    c = Corpus(spark, root)
    saved = c.table("saved_lists").where((F.col("scope") == "document") & F.col("file_id").isNotNull())
    return resume_reports(c, _store(spark, "resumed-lists"), saved)


def refresh_reports(c: Corpus, store: FileStore, since: str) -> DataFrame:
    """Replace the stored lists of files modified after ``since``; all others stay as they are."""
    return save_lists(c, store, c.files().where(F.col("modified_at") > F.lit(since).cast("timestamp_ntz")))


def incremental_report_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Per-file top 100 of the files modified since the last run."""
    return refresh_reports(Corpus(spark, root), _store(spark, "refreshed-lists"), REFRESH_SINCE)


# ---------------------------------------------------------------- reference SQL (DuckDB)

NIGHTLY_REPORT_RUN_SQL = S.WORDS_CTE + """,
old_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY version DESC, modified_at DESC, file_id DESC) AS old_vr
  FROM cf WHERE modified_at <= TIMESTAMP '2025-06-01 00:00:00'
),
first_seen AS (SELECT file_id, line_no, min(loaded_at) AS t FROM file_lines GROUP BY ALL),
late AS (SELECT DISTINCT file_id FROM first_seen WHERE t > TIMESTAMP '2025-06-01 00:00:00'),
runs AS (
  SELECT c.file_id, CASE WHEN c.file_id IN (SELECT file_id FROM old_ranked WHERE old_vr = 1)
                          AND c.file_id NOT IN (SELECT file_id FROM late WHERE file_id IS NOT NULL) THEN 1 ELSE 2 END AS run FROM c
),
pf AS (SELECT file_id, word, count(*)::BIGINT AS cnt FROM kept GROUP BY ALL),
docs AS (SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY cnt DESC, word) AS rnk FROM pf)
SELECT 'document' AS scope, file_id, word, cnt, rnk, run FROM docs JOIN runs USING (file_id) WHERE rnk <= 100
UNION ALL
SELECT 'total', NULL, word, cnt, rnk, 2 FROM (""" + S.top_k_tail(100) + ")"

INCREMENTAL_REPORT_REFRESH_SQL = S.WORDS_CTE + """,
recent AS (
  SELECT k.file_id, k.word FROM kept k JOIN c USING (file_id)
  WHERE c.modified_at > TIMESTAMP '2025-06-01 00:00:00'
)""" + S.group_top_tail("file_id", 100, "recent")
RESUME_PER_FILE_REPORTS_SQL = S.WORDS_CTE + """,
todo AS (
  SELECT file_id, word FROM kept
  WHERE file_id NOT IN (SELECT file_id FROM saved_lists WHERE scope = 'document' AND file_id IS NOT NULL)
)""" + S.group_top_tail("file_id", 100, "todo")
