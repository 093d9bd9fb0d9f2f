"""When each word was in fashion: runs of days whose files use it far more than usual.

Every day of a word is either calm, at the word's usual share of all words, or a
burst at twice that share, and starting a burst has a price.  The cheapest
sequence of states is found for many words at once, day by day.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiflow.operators.counts import count_words
from lexiflow.plans.corpus import Corpus
from lexiflow.session import materialize

CELLS = 1 << 21  # of the words x days held at once


def burst_days(counts: np.ndarray, totals: np.ndarray, share: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which days of each word (a row of ``counts``) are bursts, and what each day gains by being one.

    Of equally cheap sequences the one with the fewest burst days counts.
    ``share`` is each word's part of all words, under one half.
    """
    price, share = np.log(counts.shape[1]), share[:, None]
    gain = counts * np.log(2) + (totals - counts) * (np.log1p(-2 * share) - np.log1p(-share))
    # Cost and number of burst days so far, when the last day was calm or a burst.
    calm, burst = np.zeros((2, len(counts))), np.full((2, len(counts)), np.inf)
    cheaper = lambda a, b: (a[0] < b[0]) | ((a[0] == b[0]) & (a[1] < b[1]))
    ended, went_on = np.zeros((2, *counts.shape), dtype=bool)
    for day in range(counts.shape[1]):
        begun = calm + [[price], [0]]
        ended[:, day], went_on[:, day] = cheaper(burst, calm), cheaper(burst, begun)
        calm, burst = np.where(ended[:, day], burst, calm), np.where(went_on[:, day], burst, begun)
        burst = burst + np.stack([-gain[:, day], np.ones(len(counts))])
    states, state = np.zeros(counts.shape, dtype=bool), cheaper(burst, calm)
    for day in range(counts.shape[1] - 1, -1, -1):
        states[:, day] = state
        state = np.where(state, went_on[:, day], ended[:, day])
    return states, gain


def find_bursts(daily: DataFrame) -> DataFrame:
    """``word, first_day, last_day, cnt, weight`` of each run of burst days.

    ``daily`` has ``day, word, cnt``.  Days without any word are skipped.
    ``weight`` is how much cheaper the run is as a burst.  A word that makes up
    half of the text or more has no bursts.
    """
    daily = materialize(daily, "daily-counts")
    days = daily.groupBy("day").agg(F.sum("cnt").alias("cnt")).orderBy("day").collect()  # one row a calendar day
    totals, calendar = np.array([r.cnt for r in days], dtype=np.float64), pa.array([r.day for r in days], pa.date32())
    place = {r.day: i for i, r in enumerate(days)}

    def search(batches):
        for whole in batches:
            for start in range(0, whole.num_rows, step := max(1, CELLS // max(1, len(totals)))):
                batch = whole.slice(start, step)
                counts = np.zeros((batch.num_rows, len(totals)))
                for row, uses in enumerate(batch.column("uses").to_pylist()):
                    for use in uses:
                        counts[row, place[use["day"]]] = use["cnt"]
                share = counts.sum(axis=1) / totals.sum()
                rare = np.flatnonzero(share < 0.5)
                states, gain = burst_days(counts[rare], totals, share[rare])
                edges = np.diff(np.pad(states, ((0, 0), (1, 1))).astype(np.int8), axis=1)
                (row, first), last = np.nonzero(edges == 1), np.nonzero(edges == -1)[1] - 1
                within = lambda values: [float(values[r, a:b + 1].sum()) for r, a, b in zip(row, first, last)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("word").take(pa.array(rare[row])), calendar.take(pa.array(first)), calendar.take(pa.array(last)),
                     pa.array(within(counts[rare]), pa.float64()).cast(pa.int64()), pa.array(within(gain), pa.float64())],
                    ["word", "first_day", "last_day", "cnt", "weight"])

    uses = daily.groupBy("word").agg(F.collect_list(F.struct("day", "cnt")).alias("uses"))
    return uses.mapInArrow(search, "word string, first_day date, last_day date, cnt bigint, weight double")


def word_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Bursts of corpus words over the days on which their files were modified."""
    c = Corpus(spark, root)
    files = c.files().withColumn("day", F.col("modified_at").cast("date"))
    return find_bursts(count_words(c.words(files=files, attrs=("day",)), by=("day",)))
