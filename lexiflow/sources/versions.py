"""A stored result whose readers always see one complete version.

Each version is written to a new folder and becomes current with one small
marker file, created last.  A run that stops before that leaves the version
before it current and readable; its own folder is never read.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from lexiflow.sources.sinks import path_exists


@dataclass(frozen=True)
class Versions:
    spark: SparkSession
    root: str

    def _published(self) -> list[str]:
        """Names of the published versions, oldest first."""
        folder = f"{self.root}/published"
        if not path_exists(self.spark, folder):
            return []
        jvm, conf = self.spark._jvm, self.spark._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(folder)
        return sorted(status.getPath().getName() for status in path.getFileSystem(conf).listStatus(path))

    def folders(self) -> dict[int, str]:
        """Folder of each published version by number, oldest first; of one published again, either."""
        return {int(name.split("-")[0]): f"{self.root}/{name}" for name in self._published()}

    def current(self) -> str | None:
        """Folder of the newest published version, or None before the first."""
        return next(reversed(self.folders().values()), None)

    def number(self) -> int:
        """Number of the newest published version, 0 before the first."""
        return next(reversed(self.folders()), 0)

    def new(self, number: int | None = None) -> str:
        """An unused folder for a version, by default the one after the newest."""
        return f"{self.root}/{number or self.number() + 1:09d}-{uuid.uuid4().hex}"

    def publish(self, folder: str) -> None:
        """Make a version written to a folder from ``new`` the current one."""
        jvm, conf = self.spark._jvm, self.spark._jsc.hadoopConfiguration()
        marker = jvm.org.apache.hadoop.fs.Path(f"{self.root}/published/{folder.rsplit('/', 1)[-1]}")
        marker.getFileSystem(conf).create(marker, False).close()
