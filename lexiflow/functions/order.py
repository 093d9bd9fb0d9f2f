"""The report order: count descending, then word ascending.

Spark compares strings of the default ``UTF8_BINARY`` collation byte by byte
in UTF-8, which is the tie order of the original reports (upper-case ASCII
before lower-case, accented letters after ``z``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rank_order(count_col: str = "cnt", word_col: str = "word") -> list[Column]:
    """Sort keys of the report order for the given count and word columns."""
    return [F.col(count_col).desc(), F.col(word_col).asc()]

