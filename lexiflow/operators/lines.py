"""From delivered lines to the pieces every text step sees.

Plan shape: the delivered lines are semi-joined (or joined, when file
attributes are carried) with the current files, then de-duplicated on
``(file_id, line_no)``, keeping the first arrival (earliest ``loaded_at``,
then the smaller text).  The de-duplication is a window over an exchange that is
keyed by both columns, so one very large file
spreads over all partitions instead of landing in one task.  The join side is the current
catalog: adaptive execution broadcasts it when its measured size is small and
otherwise runs a sort-merge join, splitting skewed partitions.  With a
sort-merge join, the session setting
``spark.sql.requireAllClusterKeysForDistribution`` (on in
``session.RECOMMENDED_CONF``) keeps the de-duplication exchange on both keys
rather than reusing the join's ``file_id`` partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexiflow.functions.text import BOM, EOL_REGEX


def corpus_lines(file_lines: DataFrame, files: DataFrame, attrs: tuple[str, ...] = ()) -> DataFrame:
    """Lines of the given files, once per ``(file_id, line_no)``, nulls kept.

    ``attrs`` are columns of ``files`` carried onto every line (for example
    ``collection``), so later group-bys need no second join.
    """
    lines = file_lines.select("file_id", "line_no", "line", "loaded_at")
    if attrs:
        lines = lines.join(files.select("file_id", *attrs), "file_id", "inner")
    else:
        lines = lines.join(files.select("file_id"), "file_id", "left_semi")
    # Dealt out by line, not by file: a join above may have left all lines of a very large file in one task.
    return first_delivery(lines.repartition("file_id", "line_no")).drop("loaded_at")


def first_delivery(lines: DataFrame) -> DataFrame:
    """One row per ``(file_id, line_no)``: the earliest delivery."""
    window = Window.partitionBy("file_id", "line_no").orderBy(
        F.col("loaded_at").asc(), F.col("line").asc_nulls_last())
    return (lines.withColumn("_copy", F.row_number().over(window))
            .where(F.col("_copy") == 1).drop("_copy"))


def line_pieces(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """Cut lines into CR-separated pieces.

    A null line gives no piece; a U+FEFF at the start of line 1 is removed;
    a line ending in CR yields a final empty piece and an empty line one
    empty piece.  Output keeps the other columns and adds ``piece_no``
    (1, 2, ...) and ``text``.
    """
    keep = [c for c in lines.columns if c != text_col]
    line = F.col(text_col)
    unbommed = F.when((F.col("line_no") == 1) & F.startswith(line, F.lit(BOM)),
                      F.substr(line, F.lit(2))).otherwise(line)
    return (lines.where(line.isNotNull())
            .select(*keep, F.posexplode(F.split(unbommed, "\r", -1)).alias("pos", "text"))
            .withColumn("piece_no", (F.col("pos") + 1).cast("int"))
            .select(*keep, "piece_no", "text"))


def to_lines(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Split a multi-line text column into one row per line (CRLF, CR or LF)."""
    keep = [c for c in df.columns if c != text_col]
    return (df.where(F.col(text_col).isNotNull())
            .select(*keep, F.posexplode(F.split(F.col(text_col), EOL_REGEX, -1)).alias("line_pos", text_col)))


def union_corpora(*frames: DataFrame) -> DataFrame:
    """Several inputs as one corpus, duplicates kept (UNION ALL by column name)."""
    if not frames:
        raise ValueError("union_corpora needs at least one input")
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
