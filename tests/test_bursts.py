"""Bursts against all possible sequences of states, and planted ones on rows made up for the test."""

import datetime
import math
from itertools import groupby, product

import numpy as np

from lexiflow.plans.bursts import burst_days, find_bursts, word_bursts


def cheapest(counts, totals, share):
    def cost(states):
        days = sum(-r * math.log(q) - (d - r) * math.log(1 - q) for r, d, q in zip(counts, totals, (share * (1 + s) for s in states)))
        return round(days + math.log(len(counts)) * sum(s > before for before, s in zip((0, *states), states)), 9), sum(states)
    return min(product((0, 1), repeat=len(counts)), key=cost)


def test_states_are_the_cheapest_of_all():
    numbers = np.random.default_rng(1)
    totals = numbers.integers(20, 90, size=9).astype(float)
    counts = np.minimum(numbers.poisson(4, size=(60, 9)) * numbers.choice([0, 1, 4], size=(60, 9)), totals - 1)
    share = counts.sum(axis=1) / totals.sum()
    counts, share = counts[(share > 0) & (share < 0.5)], share[(share > 0) & (share < 0.5)]
    states, _ = burst_days(counts, totals, share)
    assert states.any() and [tuple(s) for s in states.astype(int)] == [cheapest(*row) for row in zip(counts, [totals] * len(counts), share)]


def test_planted_bursts_are_found_and_steady_words_left_alone(spark):
    day = lambda i: datetime.date(2025, 1, 1) + datetime.timedelta(days=2 * i)
    rows = [(day(i), "rest", 900) for i in range(30)] + [(day(i), "steady", 10) for i in range(30)]
    rows += [(day(i), "comet", 40 if 10 <= i < 13 or i == 20 else 1) for i in range(30)]
    got = sorted(tuple(r)[:4] for r in find_bursts(spark.createDataFrame(rows, "day date, word string, cnt bigint")).collect())
    assert got == [("comet", day(10), day(12), 120), ("comet", day(20), day(20), 40)]
    assert find_bursts(spark.createDataFrame([], "day date, word string, cnt bigint")).count() == 0


def test_runs_of_a_word_never_touch(spark, data_root):
    rows = sorted(word_bursts(spark, f"{data_root}/sf0.001").collect())
    assert rows and all(r.first_day <= r.last_day and r.weight > 0 and r.cnt > 0 for r in rows)
    for _, runs in groupby(rows, key=lambda r: r.word):
        runs = list(runs)
        assert all(a.last_day < b.first_day for a, b in zip(runs, runs[1:]))
