"""The order lines in few files, while small batches keep arriving.

Every batch adds a folder of its own.  As soon as there are enough folders of about the same
size, they are merged into one, so even thousands of batches leave a few dozen folders, and a
line is rewritten only a few times however large the table grows.

A *version* lists the folders that make up the table.  It is written last, so readers always see
a complete table, a stop at any step changes nothing, and a merge never disturbs a reader.
Replaced folders stay until the longest read must have ended.
"""

from __future__ import annotations

import math
import os
import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tezgah.plans.commit_log import new_attempt
from tezgah.schemas import ORDER_LINE_FIELDS, ORDER_LINES

#: Folders of one size class that are merged; each class is this many times the one below.
FAN_IN = 4
#: Seconds that a replaced folder stays for readers that began before.
KEEP_SECONDS = 24 * 3600

VERSIONS = "version string, last_batch long, folder string, bytes long"


class StoredLines:
    """The table below ``<root>/order_lines``, for one writer and any number of readers.

    Only folders that this object wrote are ever removed: what a stopped run has left behind
    is not read, but stays.
    """

    def __init__(self, spark: SparkSession, root: str, fan_in: int = FAN_IN, keep_seconds: float = KEEP_SECONDS):
        self.spark = spark
        self.path = os.path.join(root, "order_lines")
        self.fan_in = fan_in
        self.keep_seconds = keep_seconds
        self.written: set[str] = set()
        self.replaced: list[tuple[float, str]] = []

    def _data(self, folder: str) -> str:
        return os.path.join(self.path, "data", folder)

    def _version(self, version: str) -> str:
        return os.path.join(self.path, "versions", version)

    def _current(self) -> tuple[str | None, int | None, dict[str, int]]:
        """The latest version, its last batch, and the bytes of each of its folders."""
        try:
            versions = self.spark.read.schema(VERSIONS).parquet(self._version("*"))
        except AnalysisException:
            return None, None, {}
        latest = versions.groupBy("version", "last_batch").agg(
            F.map_from_entries(F.collect_list(F.struct("folder", "bytes"))).alias("folders")
        ).orderBy(F.desc("version")).first()
        return (latest.version, latest.last_batch, latest.folders) if latest else (None, None, {})

    def _hadoop_path(self, path: str):
        found = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return found, found.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _write(self, lines: DataFrame) -> tuple[str, int]:
        folder = new_attempt()
        lines.select(*ORDER_LINE_FIELDS).write.parquet(self._data(folder))
        self.written.add(self._data(folder))
        path, files = self._hadoop_path(self._data(folder))
        return folder, files.getContentSummary(path).getLength()

    def _commit(self, before: str | None, last_batch: int, folders: dict[str, int], gone: list[str]) -> str:
        version = new_attempt()
        rows = [(version, last_batch, folder, size) for folder, size in folders.items()]
        self.spark.createDataFrame(rows, VERSIONS).coalesce(1).write.parquet(self._version(version))
        self.written.add(self._version(version))
        old = [self._data(folder) for folder in gone] + ([self._version(before)] if before else [])
        self.replaced += [(time.time(), path) for path in old if path in self.written]
        return version

    def add(self, lines: DataFrame, batch_id: int) -> None:
        """Add a batch of order lines, then merge what is due.  Batches come in ascending order;
        one that is part of the table already changes nothing."""
        version, last_batch, folders = self._current()
        if last_batch is None or batch_id > last_batch:
            folder, size = self._write(lines)
            folders = folders | {folder: size}
            version, last_batch = self._commit(version, batch_id, folders, []), batch_id
        while due := self._due(folders):
            rows = self.spark.read.schema(ORDER_LINES).parquet(*map(self._data, due))
            folder, size = self._write(rows.hint("rebalance"))
            folders = {f: n for f, n in folders.items() if f not in due} | {folder: size}
            version = self._commit(version, last_batch, folders, due)
        self._remove_replaced()

    def _due(self, folders: dict[str, int]) -> list[str]:
        """The folders of the smallest size class that is full, if any."""
        classes: dict[int, list[str]] = {}
        for folder, size in folders.items():
            classes.setdefault(int(math.log(max(size, 1), self.fan_in)), []).append(folder)
        full = [size for size, held in classes.items() if len(held) >= self.fan_in]
        return classes[min(full)] if full else []

    def _remove_replaced(self) -> None:
        until = time.time() - self.keep_seconds
        for since, path in [entry for entry in self.replaced if entry[0] <= until]:
            found, files = self._hadoop_path(path)
            files.delete(found, True)
            self.replaced.remove((since, path))
            self.written.discard(path)

    def read(self) -> DataFrame:
        """The table as of now; later batches and merges don't change what is returned."""
        folders = self._current()[2]
        if not folders:
            return self.spark.createDataFrame([], ORDER_LINES)
        return self.spark.read.schema(ORDER_LINES).parquet(*map(self._data, folders))
