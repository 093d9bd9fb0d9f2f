"""Structured Streaming jobs over arriving lines and saved lists.

Every job reads a folder that new parquet files land in, joins the stream
with the static catalog tables, and keeps its result in an ``UpsertLog``
through ``foreachBatch``.  Progress and operator state live in the job's
checkpoint folder, so a restarted job resumes after the last committed
batch: no line is lost and none is counted twice.

Exactly-once counting needs every (file_id, line_no) ever seen in the
de-duplication state (late re-sends are never dropped), so the state grows
with the number of distinct lines; on large inputs run the jobs with the
RocksDB state store (``STATE_STORE_CONF``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (DateType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

from lexiflow.operators.counts import count_words
from lexiflow.operators.lines import line_pieces
from lexiflow.operators.ranking import top_words
from lexiflow.operators.tokens import words as text_words
from lexiflow.plans.corpus import DEFAULT_PATTERNS, DEFAULT_STOP, MIN_LEN, TOP_K, Corpus
from lexiflow.session import stage
from lexiflow.sources.saved import parse_saved_lines
from lexiflow.sources.tables import FILE_LINES_SCHEMA, SAVED_LISTS_SCHEMA
from lexiflow.streaming.upsert_log import UpsertLog

STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


# ---------------------------------------------------------------- sources


def line_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """Delivered lines arriving as parquet files under ``landing`` (oldest first)."""
    reader = spark.readStream.schema(FILE_LINES_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing)


def saved_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """Saved word/count lines arriving as parquet files under ``landing``."""
    reader = spark.readStream.schema(SAVED_LISTS_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing)


def first_arrivals(lines: DataFrame, files: DataFrame, attrs: tuple[str, ...] = ()) -> DataFrame:
    """Lines of the given files, each (file_id, line_no) once: its first delivery."""
    joined = lines.join(files.select("file_id", *attrs), "file_id")
    return joined.dropDuplicates(["file_id", "line_no"])


def stream_words(c: Corpus, lines: DataFrame, attrs: tuple[str, ...] = (),
                 patterns: str = DEFAULT_PATTERNS, stop: str | None = DEFAULT_STOP,
                 min_len: int = MIN_LEN) -> DataFrame:
    """Word occurrences W(patterns, stop, min_len) of the arriving corpus lines."""
    first = first_arrivals(lines.select("file_id", "line_no", "line"), c.files(), attrs)
    pieces = line_pieces(first).drop("line_no", "piece_no")
    return text_words(pieces, c.patterns(patterns), c.stop(stop), min_len)


# ---------------------------------------------------------------- running


@dataclass
class StreamRun:
    """Where one streaming job keeps its checkpoint and its result table."""

    location: str

    @property
    def checkpoint(self) -> str:
        return f"{self.location}/checkpoint"

    def table(self, name: str = "table") -> str:
        return f"{self.location}/{name}"


def _start(df: DataFrame, run: StreamRun, handler, mode: str = "update", name: str = "main",
           available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    writer = (df.writeStream.outputMode(mode).foreachBatch(handler)
              .option("checkpointLocation", f"{run.checkpoint}/{name}"))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait until a query started with the available-now trigger has drained its input."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- per-file counts

PER_FILE_SCHEMA = StructType([StructField("file_id", LongType()), StructField("word", StringType()),
                              StructField("cnt", LongType())])


def per_file_counts_log(run: StreamRun) -> UpsertLog:
    return UpsertLog(run.table(), ["file_id", "word"], PER_FILE_SCHEMA)


def start_per_file_counts(c: Corpus, lines: DataFrame, run: StreamRun, **trigger) -> StreamingQuery:
    """Keep (file_id, word) counts of the arriving lines; changed rows are upserted per batch."""
    counts = count_words(stream_words(c, lines), by=("file_id",))
    log = per_file_counts_log(run)
    return _start(counts, run, lambda df, batch: log.append(df, batch), **trigger)


# ---------------------------------------------------------------- corpus top words

CORPUS_SCHEMA = StructType([StructField("word", StringType()), StructField("cnt", LongType())])
TOP_SCHEMA = StructType([StructField("word", StringType()), StructField("cnt", LongType()),
                         StructField("rnk", LongType())])


def corpus_counts_log(run: StreamRun) -> UpsertLog:
    return UpsertLog(run.table("counts"), ["word"], CORPUS_SCHEMA)


def published_top(spark: SparkSession, run: StreamRun) -> DataFrame:
    """The top list published by the newest batch."""
    full = UpsertLog(run.table("published"), ["word"], TOP_SCHEMA).history(spark)
    newest = full.agg(F.max("batch")).scalar()
    one = full.where(F.col("batch") == newest).agg(F.min("attempt")).scalar()
    return full.where((F.col("batch") == newest) & (F.col("attempt") == one)).select("word", "cnt", "rnk")


def start_corpus_top_words(c: Corpus, lines: DataFrame, run: StreamRun, k: int = TOP_K,
                           **trigger) -> StreamingQuery:
    """Keep corpus counts and publish the top k after every batch.

    Counts only grow, so a word can enter the top k only in a batch that
    changed its count: the new list is the top k of the previous list
    (with updated counts) and the batch's changed rows, which costs
    O(k + changed words) per batch instead of a pass over the vocabulary.
    """
    spark = c.spark
    counts_log = corpus_counts_log(run)
    published = UpsertLog(run.table("published"), ["word"], TOP_SCHEMA)

    def handle(changed: DataFrame, batch: int) -> None:
        counts_log.append(changed, batch)
        previous = published_top(spark, run).select("word", "cnt")
        fresh = changed.select("word", "cnt")
        merged = previous.join(fresh.select("word"), "word", "left_anti").unionByName(fresh)
        top = top_words(merged, k).select("word", "cnt", "rnk")
        published.append(top, batch)

    return _start(count_words(stream_words(c, lines)), run, handle, **trigger)


# ---------------------------------------------------------------- daily counts

DAILY_SCHEMA = StructType([StructField("day", DateType()), StructField("word", StringType()),
                           StructField("cnt", LongType())])


def daily_counts_log(run: StreamRun) -> UpsertLog:
    return UpsertLog(run.table(), ["day", "word"], DAILY_SCHEMA)


def start_daily_word_counts(c: Corpus, lines: DataFrame, run: StreamRun, **trigger) -> StreamingQuery:
    """Word counts per UTC day of file modification; late lines update their day."""
    files = c.files().withColumn("day", F.to_date("modified_at"))
    first = first_arrivals(lines.select("file_id", "line_no", "line"), files, ("day",))
    words = text_words(line_pieces(first).drop("line_no", "piece_no"), c.patterns(), c.stop(), MIN_LEN)
    log = daily_counts_log(run)
    return _start(count_words(words, by=("day",)), run, lambda df, batch: log.append(df, batch), **trigger)


# ---------------------------------------------------------------- late lines

ARRIVAL_SCHEMA = StructType([
    StructField("file_id", LongType()), StructField("line_no", LongType()),
    StructField("modified_at", TimestampNTZType()), StructField("arrived", TimestampNTZType())])


def arrivals_log(run: StreamRun) -> UpsertLog:
    return UpsertLog(run.table(), ["file_id", "line_no"], ARRIVAL_SCHEMA)


def start_line_arrivals(c: Corpus, lines: DataFrame, run: StreamRun, **trigger) -> StreamingQuery:
    """Keep the earliest delivery of every corpus line, also when a later one is read first."""
    files = c.files().select("file_id", "modified_at")
    first = lines.join(files, "file_id").groupBy("file_id", "line_no", "modified_at").agg(F.min("loaded_at").alias("arrived"))
    log = arrivals_log(run)
    return _start(first, run, lambda df, batch: log.append(df, batch), **trigger)


def late_lines(arrivals: DataFrame, lateness: str = "24 hours") -> DataFrame:
    """Per file, lines whose first delivery came more than ``lateness`` after the file's modification."""
    delay = F.expr("(unix_micros(cast(arrived AS timestamp)) - "
                   "unix_micros(cast(modified_at AS timestamp))) div 1000000")
    late = arrivals.where(F.col("arrived") > F.col("modified_at") + F.expr(f"INTERVAL {lateness}"))
    return late.groupBy("file_id").agg(F.count(F.lit(1)).cast("long").alias("late_lines"),
                                       F.max(delay).cast("long").alias("max_delay_s"))


# ---------------------------------------------------------------- de-duplicated lines

DEDUP_STATS_SCHEMA = StructType([
    StructField("file_id", LongType()), StructField("line_no", LongType()),
    StructField("first_loaded", TimestampNTZType()), StructField("copies", LongType()),
    StructField("line", StringType())])


def dedup_stats_log(run: StreamRun) -> UpsertLog:
    return UpsertLog(run.table("stats"), ["file_id", "line_no"], DEDUP_STATS_SCHEMA)


def start_dedup_lines(spark: SparkSession, lines: DataFrame, run: StreamRun,
                      **trigger) -> tuple[StreamingQuery, StreamingQuery]:
    """Write every (file_id, line_no) once to a de-duplicated table, and keep delivery statistics.

    The de-duplicated table is a file sink: its commit log makes each line
    appear exactly once across restarts.
    """
    once = lines.dropDuplicates(["file_id", "line_no"])
    writer = (once.writeStream.format("parquet").outputMode("append")
              .option("path", run.table("lines"))
              .option("checkpointLocation", f"{run.checkpoint}/lines"))
    writer = writer.trigger(availableNow=True) if trigger.get("available_now", True) else writer
    sink = writer.start()
    stats = lines.groupBy("file_id", "line_no").agg(
        F.min("loaded_at").alias("first_loaded"), F.count(F.lit(1)).cast("long").alias("copies"),
        F.max("line").alias("line"))
    log = dedup_stats_log(run)
    return sink, _start(stats, run, lambda df, batch: log.append(df, batch), name="stats", **trigger)


# ---------------------------------------------------------------- saved-list ingest

INGEST_SCHEMA = StructType([
    StructField("list_id", LongType()), StructField("file_id", LongType()), StructField("scope", StringType()),
    StructField("valid_lines", LongType()), StructField("bad_lines", LongType())])
VALID_SCHEMA = StructType([
    StructField("list_id", LongType()), StructField("file_id", LongType()), StructField("scope", StringType()),
    StructField("line_no", LongType()), StructField("word", StringType()), StructField("cnt", LongType())])
BAD_SCHEMA = StructType([
    StructField("list_id", LongType()), StructField("file_id", LongType()), StructField("scope", StringType()),
    StructField("line_no", LongType()), StructField("status", StringType()), StructField("raw_line", StringType())])


def ingest_logs(run: StreamRun) -> tuple[UpsertLog, UpsertLog, UpsertLog]:
    return (UpsertLog(run.table("lists"), ["list_id"], INGEST_SCHEMA),
            UpsertLog(run.table("valid"), ["list_id", "line_no"], VALID_SCHEMA),
            UpsertLog(run.table("quarantine"), ["list_id", "line_no"], BAD_SCHEMA))


def start_saved_list_ingest(saved: DataFrame, run: StreamRun, **trigger) -> tuple[StreamingQuery, StreamingQuery]:
    """Classify arriving saved lines into typed and quarantine tables, and count per list."""
    parsed = parse_saved_lines(saved).withColumn("line_no", F.col("line_no").cast("long"))
    lists, valid, bad = ingest_logs(run)

    def split(batch_rows: DataFrame, batch: int) -> None:
        valid.append(batch_rows.where(F.col("status") == "valid"), batch)
        bad.append(batch_rows.where(F.col("status") != "valid"), batch)

    rows = _start(parsed, run, split, mode="append", name="rows", **trigger)
    per_list = parsed.groupBy("list_id", "file_id", "scope").agg(
        F.count_if(F.col("status") == "valid").cast("long").alias("valid_lines"),
        F.count_if(F.col("status") != "valid").cast("long").alias("bad_lines"))
    return rows, _start(per_list, run, lambda df, batch: lists.append(df, batch), name="lists", **trigger)


# ---------------------------------------------------------------- hourly trending words

HOURLY_SCHEMA = StructType([StructField("hour", TimestampNTZType()), StructField("word", StringType()),
                            StructField("cnt", LongType())])
DELIVERY_SCHEMA = StructType([
    StructField("file_id", LongType()), StructField("line_no", LongType()),
    StructField("arrived", TimestampNTZType()), StructField("line", StringType())])


def hourly_log(run: StreamRun) -> UpsertLog:
    return UpsertLog(run.table("hourly"), ["hour", "word"], HOURLY_SCHEMA)


def deliveries_log(run: StreamRun) -> UpsertLog:
    return UpsertLog(run.table("deliveries"), ["file_id", "line_no"], DELIVERY_SCHEMA)


def start_hourly_word_counts(c: Corpus, lines: DataFrame, run: StreamRun, **trigger) -> StreamingQuery:
    """Word occurrences per arrival hour (``loaded_at``), with each line in the hour of its earliest delivery.

    Every batch upserts the counts it changes, those of the newest hour too.
    A line sent again changes nothing, however late; if an earlier delivery is
    read after a later one, the line's words move to the earlier hour, which
    can leave a count of 0.  Deliveries without a time belong to no hour.
    """
    spark, deliveries, hourly, line = c.spark, deliveries_log(run), hourly_log(run), ["file_id", "line_no"]
    corpus = (lines.where(F.col("loaded_at").isNotNull()).join(c.files().select("file_id"), "file_id", "left_semi")
              .withColumnRenamed("loaded_at", "arrived"))

    def handle(arrived: DataFrame, batch: int) -> None:
        now = deliveries.append(_earliest(arrived), batch)
        # Only earlier batches count as known, so a replayed batch finds what it found before.
        known = deliveries.history(spark).where(F.col("batch") < batch).select(*now.columns)
        again = stage(now.select(*line).join(known.select(*line), line, "left_semi"), "lines-sent-again")
        old = known.join(again.df, line, "left_semi")
        moved = (now.join(again.df, line, "left_anti").unionByName(
            _earliest(old.unionByName(now.join(again.df, line, "left_semi")))).withColumn("sign", F.lit(1))
            .unionByName(_earliest(old).withColumn("sign", F.lit(-1)))
            .withColumn("hour", F.date_trunc("hour", "arrived").cast("timestamp_ntz")).drop("arrived"))
        words = text_words(line_pieces(moved).drop("line_no", "piece_no"), c.patterns(), c.stop(), MIN_LEN)
        change = words.groupBy("hour", "word").agg(F.sum("sign").alias("change")).where("change != 0")
        counts = hourly.current(spark, before=batch, among=moved.select("hour").distinct())
        hourly.append(change.join(counts, ["hour", "word"], "left").select(
            "hour", "word", (F.coalesce("cnt", F.lit(0)) + F.col("change")).alias("cnt")), batch)
        again.discard()

    return _start(corpus, run, handle, mode="append", **trigger)


def _earliest(deliveries: DataFrame) -> DataFrame:
    """The earliest delivery of each line; equal times are decided by the smaller text, as in the batch reports."""
    first = F.min(F.struct("arrived", F.col("line").isNull().alias("empty"), "line"))
    return (deliveries.groupBy("file_id", "line_no").agg(first.alias("first"))
            .select("file_id", "line_no", "first.arrived", "first.line"))


def trending_words(hourly: DataFrame, history_hours: int = 24, min_count: int = 3,
                   min_ratio: float = 3.0) -> DataFrame:
    """Per hour, words whose count is at least ``min_ratio`` times their average
    over the previous ``history_hours`` hours (hours without the word count 0).

    The history is a range window over each word's hourly rows, so the work
    per word is proportional to the hours it occurs in.
    """
    secs = F.unix_seconds(F.col("hour").cast("timestamp"))
    past = (Window.partitionBy("word").orderBy(secs)
            .rangeBetween(-history_hours * 3600, -1))
    avg = F.coalesce(F.sum("cnt").over(past), F.lit(0)) / F.lit(history_hours)
    ratio = F.col("cnt") / F.greatest(F.col("avg_cnt"), F.lit(1.0 / history_hours))
    return (hourly.withColumn("avg_cnt", avg).withColumn("ratio", ratio)
            .where((F.col("cnt") >= min_count) & (F.col("ratio") >= min_ratio))
            .select("hour", "word", "cnt", "avg_cnt", "ratio"))
