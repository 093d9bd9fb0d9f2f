"""Which catalog rows make up the current corpus.

A file belongs to the corpus when it sits directly in a folder one level
below the corpus root, has a visible ``.txt`` name, is the newest version of
its path and has not been deleted.  The catalog grows with the data, so the
newest-version pick is a window over ``path`` (one shuffle of the catalog's
few columns), never a driver-side step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Folder whose direct sub-folders hold the corpus files.
CORPUS_ROOT = "/srv/corpus"
SUFFIX = ".txt"


def normalized_dir(dir_col: str = "dir") -> Column:
    """The folder without one trailing '/'."""
    return F.regexp_replace(F.col(dir_col), "/$", "")


def file_path(dir_col: str = "dir", name_col: str = "file_name") -> Column:
    """``dir`` without its trailing '/', then '/', then the file name."""
    return F.concat(normalized_dir(dir_col), F.lit("/"), F.col(name_col))


def folder_ok(root: str = CORPUS_ROOT) -> Column:
    """The folder is the root plus exactly one non-empty segment."""
    prefix = root.rstrip("/") + "/"
    rest = F.substr(normalized_dir(), F.lit(len(prefix) + 1))
    return (F.startswith(normalized_dir(), F.lit(prefix))
            & (F.length(rest) > 0) & (F.instr(rest, "/") == 0))


def name_ok(suffix: str = SUFFIX) -> Column:
    """Name ends in the suffix (case matters) and is not hidden."""
    name = F.col("file_name")
    return (F.endswith(name, F.lit(suffix))
            & ~F.startswith(name, F.lit("_")) & ~F.startswith(name, F.lit(".")))


def _newest_first() -> Window:
    return Window.partitionBy("path").orderBy(
        F.col("version").desc(), F.col("modified_at").desc(), F.col("file_id").desc())


def with_version_rank(catalog: DataFrame) -> DataFrame:
    """Adds ``path`` and ``version_rank`` (1 = newest version of the path)."""
    return (catalog.withColumn("path", file_path())
            .withColumn("version_rank", F.row_number().over(_newest_first())))


def current_files(catalog: DataFrame, root: str = CORPUS_ROOT, suffix: str = SUFFIX) -> DataFrame:
    """Catalog rows of the current corpus, with their ``path``."""
    eligible = catalog.where(folder_ok(root) & name_ok(suffix))
    return (with_version_rank(eligible)
            .where((F.col("version_rank") == 1) & F.col("deleted_at").isNull())
            .drop("version_rank"))


def files_as_of(catalog: DataFrame, at: str, root: str = CORPUS_ROOT) -> DataFrame:
    """The corpus as the folder stood at instant ``at`` (UTC wall clock)."""
    ts = F.lit(at).cast("timestamp_ntz")
    past = (catalog.where(F.col("modified_at") <= ts)
            .withColumn("deleted_at", F.when(F.col("deleted_at") <= ts, F.col("deleted_at"))))
    return current_files(past, root)


def files_in_folder(files: DataFrame, folder: str) -> DataFrame:
    """Current files whose folder (without one trailing '/') equals ``folder``."""
    return files.where(normalized_dir() == F.lit(folder.rstrip("/") if folder != "/" else folder))


def exclusion_reasons(catalog: DataFrame, root: str = CORPUS_ROOT, suffix: str = SUFFIX) -> DataFrame:
    """One row per catalog row outside the corpus with the first reason that applies."""
    ranked = with_version_rank(catalog)
    reason = (F.when(~folder_ok(root), "nested_dir")
              .when(~F.endswith(F.col("file_name"), F.lit(suffix)), "not_txt")
              .when(F.startswith(F.col("file_name"), F.lit("_"))
                    | F.startswith(F.col("file_name"), F.lit(".")), "hidden")
              .when(F.col("version_rank") > 1, "superseded")
              .when(F.col("deleted_at").isNotNull(), "deleted"))
    return (ranked.select("file_id", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))
