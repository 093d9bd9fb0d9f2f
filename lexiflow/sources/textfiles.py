"""Folders of plain-text files as a corpus.

``read_corpus`` reads the regular files directly inside one folder whose
name ends in a suffix: one row per line with the file name as ``doc``.  The
glob is expanded by Spark's file index (in parallel on large folders); rows
from files in sub-folders are dropped by comparing each row's file path with
the folder, so a sub-folder named like a partition (``k=1``) or like a file
(``x.txt``) never leaks in.  Undecodable bytes become U+FFFD.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class CorpusNotFound(FileNotFoundError):
    """The corpus folder is missing or holds no matching file."""


def read_corpus(spark: SparkSession, folder: str, suffix: str = ".txt") -> DataFrame:
    """Lines of the files ``folder/*suffix`` (not recursive, case-sensitive).

    Columns: ``doc`` (file name, decoded), ``text``.  Raises when the folder
    is missing or no file matches.  Names starting with '_' or '.' are
    skipped by Spark's file listing.
    """
    base, tail = folder.rstrip("/"), _path_part(folder.rstrip("/"))
    # Matches of the glob are the folder's files and the files of sub-folders
    # named like ``x.txt``; only the former have the folder as their parent.
    try:
        lines = spark.read.text(f"{base}/*{suffix}")
        names = spark.read.format("binaryFile").load(f"{base}/*{suffix}").select("path")
    except AnalysisException as err:
        raise CorpusNotFound(f"no file matching *{suffix} in {folder!r}") from err
    if names.where(F.endswith(F.regexp_replace("path", "/[^/]*$", ""), F.lit(tail))).isEmpty():
        raise CorpusNotFound(f"no file matching *{suffix} directly in {folder!r}")
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return (lines.select(F.regexp_replace(path, "/[^/]*$", "").alias("_parent"),
                         F.regexp_extract(path, "[^/]*$", 0).alias("doc"), "value")
            .where(F.endswith("_parent", F.lit(tail)))
            .select("doc", F.make_valid_utf8(F.col("value")).alias("text")))


def _path_part(path: str) -> str:
    """The path of a URI or plain path, without scheme, authority or trailing '/'."""
    if "://" in path:
        path = "/" + path.split("://", 1)[1].split("/", 1)[-1]
    elif ":" in path.split("/", 1)[0]:
        path = path.split(":", 1)[1]
    return "/" + path.strip("/")


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """One row per line of the given text files or globs (LF, CR or CRLF end a line)."""
    return spark.read.text(paths).select(F.make_valid_utf8(F.col("value")).alias("text"))
