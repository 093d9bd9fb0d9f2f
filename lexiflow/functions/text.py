"""Column expressions for the text rules of a word-count run.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token delimiters: space, tab, LF, CR and form feed only.  Vertical tab and
# no-break space belong to tokens.
TOKEN_REGEX = r"[^ \t\n\r\f]+"

# Line ends inside a multi-line text value: CRLF, lone CR, LF.
EOL_REGEX = r"\r\n|\r|\n"

BOM = "﻿"


def fold_case(col: Column, case_sensitive: bool = False) -> Column:
    """Full Unicode lower-casing (locale-free), or the column unchanged."""
    return col if case_sensitive else F.lower(col)


def strip_regexes(col: Column, regexes: list[str]) -> Column:
    """Replace every match of each regex, in order, with a single space."""
    for regex in regexes:
        col = F.regexp_replace(col, F.lit(regex), F.lit(" "))
    return col


def token_array(col: Column) -> Column:
    """The maximal runs of non-delimiter characters, in order; never empty."""
    return F.regexp_extract_all(col, F.lit(TOKEN_REGEX), 0)


def utf16_length(col: Column) -> Column:
    """Length in UTF-16 code units: a character above U+FFFF counts two."""
    return (F.octet_length(F.encode(col, "UTF-16BE")) / 2).cast("int")


def long_enough(col: Column, min_len: int) -> Column:
    """True when the string has at least ``min_len`` UTF-16 code units.

    Code points never exceed UTF-16 units, so the cheap code-point test
    decides most tokens and only short ones are encoded.
    """
    if min_len <= 0:
        return F.lit(True)
    return (F.length(col) >= min_len) | (F.octet_length(F.encode(col, "UTF-16BE")) >= 2 * min_len)


def count_line(word_col: str = "word", count_col: str = "cnt") -> Column:
    """The saved-list line ``word<TAB>count``."""
    return F.concat_ws("\t", F.col(word_col), F.col(count_col).cast("string"))
