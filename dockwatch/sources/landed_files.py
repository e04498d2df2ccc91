"""Read snapshot files landed one JSON document per file as landed polls.

Older landing areas hold one ``data.json`` per fetch date and hour, with the
poll clock only in the folder names (and without the minute). Each file
becomes one poll row: its path as the url, status 200, its whole text as the
body, and a fetch time that the caller gives, or else the file's
modification time.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwatch.functions.timekeys import utc


def read_snapshot_files(spark: SparkSession, path: str, fetched_at: datetime | None = None,
                        recursive: bool = True) -> DataFrame:
    files = (spark.read.option("wholetext", "true").option("recursiveFileLookup", str(recursive).lower())
             .text(path).select("value", "_metadata.file_path", "_metadata.file_modification_time"))
    clock = F.lit(utc(fetched_at)) if fetched_at is not None else F.col("file_modification_time")
    return files.select(F.col("file_path").alias("url"), F.lit(200).alias("status"),
                        F.col("value").alias("body"), clock.alias("fetched_at"))
