"""The corpus top words from arriving lines, exact however often the run is interrupted.

Every batch publishes a complete version: the keys of the lines it saw first,
the word counts of all lines so far and the top list.  A version is built only
from the one before it and the batch's own rows.  If the run stops between
publishing and Spark's record of the finished batch, the batch is processed
again after the restart and its version is replaced, not added to.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lexiflow.operators.counts import count_words, sum_counts
from lexiflow.operators.lines import first_delivery, line_pieces
from lexiflow.operators.ranking import top_words
from lexiflow.operators.tokens import words
from lexiflow.plans.corpus import MIN_LEN, TOP_K, Corpus
from lexiflow.plans.reports import corpus_counts
from lexiflow.sources.versions import Versions


class WrongTop(AssertionError):
    """The published list differs from the one counted in a single pass."""


def add_batch(c: Corpus, store: Versions, lines: DataFrame, number: int, k: int = TOP_K) -> None:
    """Publish version ``number`` (1, 2, ...): all versions below it plus the given deliveries."""
    below = {n: folder for n, folder in store.folders().items() if n < number}
    lines = lines.join(c.files().select("file_id"), "file_id", "left_semi")
    new, spark = first_delivery(lines), c.spark
    if below:
        # Only keys of the batch's own files are looked up.
        seen = spark.read.parquet(*(f"{folder}/keys" for folder in below.values()))
        seen = seen.join(lines.select("file_id").distinct(), "file_id", "left_semi")
        new = new.join(seen, ["file_id", "line_no"], "left_anti")
    folder = store.new(number)
    new.select("file_id", "line_no", "line").write.parquet(f"{folder}/lines")
    new = spark.read.parquet(f"{folder}/lines")
    new.select("file_id", "line_no").write.parquet(f"{folder}/keys")
    counts = count_words(words(line_pieces(new).drop("line_no", "piece_no"), c.patterns(), c.stop(), MIN_LEN))
    if below:
        counts = sum_counts(counts.union(spark.read.parquet(f"{below[max(below)]}/counts")))
    counts.write.parquet(f"{folder}/counts")
    top_words(spark.read.parquet(f"{folder}/counts"), k).select("word", "cnt", "rnk").write.parquet(f"{folder}/top")
    store.publish(folder)


def start_exact_top(c: Corpus, lines: DataFrame, store: Versions, checkpoint: str,
                    on_published: Callable[[int], None] | None = None) -> StreamingQuery:
    """Process all lines that have arrived; a query with the same checkpoint goes on where the last one stopped.

    ``on_published`` is called with the number of each version that readers can
    see now; an error in it stops the query before the batch counts as done.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            add_batch(c, store, batch, batch_id + 1)
        finally:
            batch.unpersist()
        if on_published:
            on_published(batch_id + 1)

    return (lines.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def published_top(store: Versions) -> DataFrame:
    """The top list of the newest version."""
    return store.spark.read.parquet(f"{store.current()}/top")


def check_top(c: Corpus, published: DataFrame, k: int = TOP_K) -> None:
    """Fail unless the list equals the one counted from the whole tables at once."""
    whole = top_words(corpus_counts(c), k).select("word", "cnt", "rnk")
    if not (whole.exceptAll(published).isEmpty() and published.exceptAll(whole).isEmpty()):
        raise WrongTop("the streamed top words differ from those of the whole tables")
