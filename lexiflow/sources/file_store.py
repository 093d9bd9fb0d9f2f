"""Stored per-file results of which a run replaces only some files.

A version lists every file with the version that holds its rows, so rows of
files that did not change stay where an earlier run wrote them.  Readers see a
version only after it is complete (``sources.versions``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiflow.sources.versions import Versions

FILES_SCHEMA = "file_id bigint, run int, part string"


@dataclass(frozen=True)
class StoredVersion:
    """One version of a store, published or in the making."""

    spark: SparkSession
    folder: str

    def files(self) -> DataFrame:
        """``file_id, run, part``: every file, the run that counted it and the version that holds its rows."""
        return self.spark.read.parquet(f"{self.folder}/files")

    def rows(self, table: str) -> DataFrame:
        """The rows of all files in a per-file table, with the ``run`` that wrote them."""
        files = self.files()
        root = self.folder.rsplit("/", 1)[0]
        parts = [row.part for row in files.select("part").distinct().collect()]
        if not parts:
            return self.table(table).withColumn("run", F.lit(0)).limit(0)
        stored = self.spark.read.parquet(*(f"{root}/{part}/{table}" for part in parts))
        # Evaluated for every row: cutting at slashes is far cheaper than a regular expression on a long path.
        part = F.substring_index(F.substring_index(F.col("_metadata.file_path"), "/", -3), "/", 1)
        return stored.withColumn("part", part).join(files, ["file_id", "part"]).drop("part")

    def table(self, name: str) -> DataFrame:
        """A table of this version alone."""
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def write(self, name: str, rows: DataFrame) -> None:
        rows.write.parquet(f"{self.folder}/{name}")


@dataclass(frozen=True)
class FileStore:
    versions: Versions

    def current(self) -> StoredVersion | None:
        folder = self.versions.current()
        return StoredVersion(self.versions.spark, folder) if folder else None

    def draft(self, new: DataFrame, kept: DataFrame | None) -> StoredVersion:
        """Start a version in which ``new`` files (``file_id``) get rows of their own and ``kept`` ones keep theirs."""
        draft = StoredVersion(self.versions.spark, self.versions.new())
        files = new.select("file_id", F.lit(self.versions.number() + 1).alias("run"), F.lit(draft.folder.rsplit("/", 1)[1]).alias("part"))
        draft.write("files", files if kept is None else files.union(kept.select("file_id", "run", "part")))
        return draft

    def publish(self, draft: StoredVersion) -> None:
        self.versions.publish(draft.folder)
