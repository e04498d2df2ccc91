"""Merging the small files that a stream leaves for each micro-batch, while it and its readers go on.

Batches lie in folders by their number. A compaction writes all finished batches into one new set of files and
then names it in a manifest, whose newest version is what readers follow: the merged files up to a
batch, and the folders of later batches. So they see the old files or the new ones, never both. Files that
were merged stay where they are until their owner removes them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from dockwatch.session import finished_folders, stored_bytes
from dockwatch.streaming.common import BATCH_COLUMN
from dockwatch.streaming.serving import VersionedTable

# Size of the files that a compaction aims at.
FILE_BYTES = 32 << 20


class BatchedTable:
    """A table written by numbered batches. ``merge`` turns the rows of many batches into what one would hold."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, merge: Callable[[DataFrame], DataFrame] | None = None):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self.merge = merge
        self.manifest = VersionedTable(spark, f"{self.root}/manifest")

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Store one batch, over what an earlier attempt of it left. A batch that has been merged is not stored again."""
        if int(batch_id) > self._state()[1]:
            rows.write.mode("overwrite").parquet(f"{self.root}/batches/{BATCH_COLUMN}={int(batch_id):012d}")

    def _state(self) -> tuple[str | None, int]:
        """The folder of merged files and the last batch in them."""
        current = self.manifest.latest()
        row = None if current is None else current.first()
        return (row["folder"], row["last_batch"]) if row else (None, -1)

    def _later(self, last: int) -> list[str]:
        """Folders of finished batches after ``last``."""
        return [name for name in finished_folders(self.spark, f"{self.root}/batches") if int(name.split("=")[1]) > last]

    def _read(self, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def _folders(self) -> list[str]:
        folder, last = self._state()
        return ([folder] if folder else []) + [f"{self.root}/batches/{name}" for name in self._later(last)]

    def stored(self) -> DataFrame:
        """The rows as they are stored now."""
        return self._read(self._folders())

    def read(self) -> DataFrame:
        """The table's content: the stored rows, merged."""
        return self.merge(self.stored()) if self.merge else self.stored()

    def compacted(self) -> DataFrame:
        """The content in few partitions. Rows that need no merging are read file after file, without a shuffle."""
        if self.merge:
            return self.read().hint("rebalance")
        return self.stored().coalesce(1 + sum(stored_bytes(self.spark, folder) for folder in self._folders()) // FILE_BYTES)

    def compact(self) -> None:
        """Merge all finished batches into few files. Without new ones nothing is written."""
        later = self._later(self._state()[1])
        if later:
            version = self.manifest.next_version()
            folder = f"{self.root}/merged/{version:012d}"
            self.compacted().write.mode("overwrite").parquet(folder)
            self.manifest.write(self.spark.createDataFrame(
                [(folder, int(later[-1].split("=")[1]))], "folder string, last_batch bigint"), version)
