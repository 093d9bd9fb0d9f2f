"""Text steps of a run: fold case, strip patterns, tokenize, filter.

Each step maps a DataFrame to a DataFrame and passes every other column
through, so the same code serves pieces of catalog files, lines of a folder
of text files or any table with a text column.  All work is built-in
expressions plus one generator; there is no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiflow.functions import text as T
from lexiflow.functions.patterns import effective_patterns, fused_regexes


def fold_case(df: DataFrame, case_sensitive: bool = False, col: str = "text") -> DataFrame:
    """Lower-case ``col`` (full Unicode, locale-free) unless case-sensitive."""
    if case_sensitive:
        return df
    return df.withColumn(col, T.fold_case(F.col(col)))


def strip_patterns(df: DataFrame, patterns: list[str], col: str = "text") -> DataFrame:
    """Replace every match of each pattern, in list order, with one space.

    Empty and repeated entries are skipped; runs of single-character
    literal patterns are applied as one character class (same result).
    """
    regexes = fused_regexes(effective_patterns(list(patterns)))
    if not regexes:
        return df
    return df.withColumn(col, T.strip_regexes(F.col(col), regexes))


def tokenize(df: DataFrame, col: str = "text", out: str = "token",
             position: str | None = "token_no") -> DataFrame:
    """One row per token of ``col``; ``position`` numbers tokens 1, 2, ... per row."""
    keep = [c for c in df.columns if c != col]
    tokens = T.token_array(F.col(col))
    if position is None:
        return df.select(*keep, F.explode(tokens).alias(out))
    return (df.select(*keep, F.posexplode(tokens).alias("_pos", out))
            .withColumn(position, (F.col("_pos") + 1).cast("int"))
            .select(*keep, position, out))


def drop_short_words(df: DataFrame, min_len: int = 3, col: str = "token") -> DataFrame:
    """Keep tokens of at least ``min_len`` UTF-16 code units."""
    return df.where(T.long_enough(F.col(col), min_len))


def drop_stop_words(df: DataFrame, stop: DataFrame | None, col: str = "token") -> DataFrame:
    """Remove tokens exactly equal to an entry of ``stop`` (a ``word`` column).

    A left anti-join against the entries; the planner broadcasts the list
    when its size is under the broadcast threshold.  The columns keep their
    order.
    """
    if stop is None:
        return df
    entries = stop.select(F.col("word").alias(col)).where(F.col(col).isNotNull())
    return df.join(entries, col, "left_anti").select(*df.columns)


def words(pieces: DataFrame, patterns: list[str], stop: DataFrame | None, min_len: int = 3,
          case_sensitive: bool = False, positions: bool = False) -> DataFrame:
    """Word occurrences of pieces: the whole text pipeline, ``word`` column out."""
    cleaned = strip_patterns(fold_case(pieces, case_sensitive), patterns)
    tokens = tokenize(cleaned, out="word", position="token_no" if positions else None)
    return drop_stop_words(drop_short_words(tokens, min_len, "word"), stop, "word")
