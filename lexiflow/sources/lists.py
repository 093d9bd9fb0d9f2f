"""Punctuation-pattern and stop-word lists.

Pattern lists are configuration: a few dozen regexes that become literal
expressions of the cleaning step, so the chosen list (and only it) is brought
to the driver.  Stop-word lists stay
DataFrames and are applied with an anti-join, which the planner broadcasts
when the list's measured size is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiflow.functions.patterns import effective_patterns


class InvalidPatternList(ValueError):
    """A named pattern list is missing or holds an invalid regex."""


class MissingStopList(ValueError):
    """A named stop-word list has no entries."""


def regex_check(col_name: str) -> F.Column:
    """Per row: 'true' or 'false' for whether a valid Java regex matches the
    empty string, or null when the string does not compile as a Java regex.

    Evaluated on the executors by the JVM's own regex engine, the engine
    that later applies the patterns.
    """
    return F.expr(f"try_reflect('java.util.regex.Pattern', 'matches', `{col_name}`, '')")


def pattern_list(skip_patterns: DataFrame, list_name: str) -> list[str]:
    """The usable patterns of one list in ``line_no`` order.

    Fails when the list does not exist or any entry is not a valid Java regex,
    so a report never runs with a list that the text step would reject.
    """
    rows = (skip_patterns.where(F.col("list_name") == list_name)
            .select("line_no", "pattern_id", "pattern",
                    regex_check("pattern").isNotNull().alias("ok"))
            .orderBy("line_no", "pattern_id")
            .collect())
    if not rows:
        raise InvalidPatternList(f"pattern list {list_name!r} has no entries")
    bad = [r.pattern for r in rows if r.pattern != "" and not r.ok]
    if bad:
        raise InvalidPatternList(f"pattern list {list_name!r} holds invalid regexes: {bad!r}")
    return effective_patterns([r.pattern for r in rows])


def stop_list(stop_words: DataFrame, list_name: str) -> DataFrame:
    """Entries of one stop-word list as a one-column ``word`` DataFrame.

    Fails when the list does not exist, so a report never runs without the
    words it was meant to drop.  Repeats are harmless: the list is used as the
    right side of an anti-join.
    """
    entries = stop_words.where(F.col("list_name") == list_name)
    if entries.isEmpty():
        raise MissingStopList(f"stop list {list_name!r} has no entries")
    return entries.select("word").where(F.col("word").isNotNull())


def read_pattern_file(spark, path: str) -> list[str]:
    """The usable patterns of a text file with one Java regex a line; fails if one is invalid."""
    lines = (spark.read.text(path, wholetext=True).select(F.posexplode(F.split("value", "\r?\n")).alias("line_no", "pattern"))
             .select(F.lit("file").alias("list_name"), "line_no", F.col("line_no").alias("pattern_id"), "pattern"))
    return pattern_list(lines, "file")


def read_stop_file(spark, path: str) -> DataFrame:
    """A stop-word DataFrame from a text file with one literal word a line; fails if it cannot be read."""
    return spark.read.text(path).select(F.col("value").alias("word"))


def stop_words_from(spark, entries) -> DataFrame:
    """A stop-word DataFrame from a Python list of literal words."""
    return spark.createDataFrame([(w,) for w in entries if w is not None], "word string")
