"""Shared inputs of the corpus jobs: tables, current files, pieces, words.

``Corpus`` binds a session to a folder of corpus tables and builds the
common sub-plans lazily.  Each job composes them; Spark sees one logical plan
per job, from the parquet scans (column-pruned, filters pushed) to the result.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiflow.operators import catalog as cat
from lexiflow.operators.lines import corpus_lines, line_pieces
from lexiflow.operators.tokens import words as text_words
from lexiflow.sources.lists import pattern_list, stop_list
from lexiflow.sources.tables import read_table

DEFAULT_PATTERNS = "punct"
DEFAULT_STOP = "default"
MIN_LEN = 3
TOP_K = 100


@dataclass
class Corpus:
    spark: SparkSession
    root: str
    corpus_root: str = cat.CORPUS_ROOT
    staged: str | None = None  # where ``stages.stage_corpus_lines`` has written the clean pieces
    _cache: dict = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    @property
    def catalog(self) -> DataFrame:
        return self.table("corpus_files")

    @property
    def file_lines(self) -> DataFrame:
        return self.table("file_lines")

    def files(self) -> DataFrame:
        """Current corpus files C."""
        return cat.current_files(self.catalog, self.corpus_root)

    def patterns(self, list_name: str = DEFAULT_PATTERNS) -> list[str]:
        key = ("patterns", list_name)
        if key not in self._cache:
            self._cache[key] = pattern_list(self.table("skip_patterns"), list_name)
        return self._cache[key]

    def stop(self, list_name: str | None = DEFAULT_STOP) -> DataFrame | None:
        if list_name is None:
            return None
        return stop_list(self.table("stop_words"), list_name)

    def lines(self, files: DataFrame | None = None, attrs: tuple[str, ...] = ()) -> DataFrame:
        """Lines L of the given (default: current) files, one per (file_id, line_no)."""
        return corpus_lines(self.file_lines, self.files() if files is None else files, attrs)

    def pieces(self, files: DataFrame | None = None, attrs: tuple[str, ...] = ()) -> DataFrame:
        """Pieces of lines; those of the current files come from the staged table if there is one."""
        if self.staged and files is None and set(attrs) <= {"collection"}:
            return self.spark.read.parquet(self.staged).select("file_id", "line_no", *attrs, "piece_no", "text")
        return line_pieces(self.lines(files, attrs))

    def words(self, files: DataFrame | None = None, attrs: tuple[str, ...] = (),
              patterns: str | list[str] = DEFAULT_PATTERNS, stop: str | None = DEFAULT_STOP,
              min_len: int = MIN_LEN, case_sensitive: bool = False,
              positions: bool = False) -> DataFrame:
        """Word occurrences W(patterns, stop, min_len) with file_id and ``attrs``."""
        regexes = self.patterns(patterns) if isinstance(patterns, str) else list(patterns)
        pieces = self.pieces(files, attrs)
        if not positions:
            pieces = pieces.drop("line_no", "piece_no")
        return text_words(pieces, regexes, self.stop(stop), min_len, case_sensitive, positions)


def corpus(spark: SparkSession, root: str) -> Corpus:
    return Corpus(spark, root)


def month_start(col: str) -> F.Column:
    return F.trunc(F.col(col), "month").cast("date")
