"""A stream of the times at which feeds are due to be polled.

Its offsets are poll times, so a stopped job goes on where it stopped, whatever its batches were.
"""

from __future__ import annotations

import time
from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from dockwatch.functions.timekeys import MARK_STEP_MINUTES, from_micros, to_micros

STEP_SECONDS = 60 * MARK_STEP_MINUTES


class PollClockReader(DataSourceStreamReader):
    def __init__(self, options: dict[str, str]):
        now = int(time.time())
        self.start = int(options.get("start", now)) // STEP_SECONDS * STEP_SECONDS
        self.until = options.get("until")

    def initialOffset(self) -> dict:
        return {"polled": self.start}

    def latestOffset(self) -> dict:
        last = int(self.until or time.time()) // STEP_SECONDS * STEP_SECONDS
        return {"polled": max(last, self.start)}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [InputPartition((start["polled"], end["polled"]))]

    def read(self, partition: InputPartition) -> Iterator[tuple[datetime]]:
        after, last = partition.value
        for seconds in range(after + STEP_SECONDS, last + 1, STEP_SECONDS):
            yield (from_micros(seconds * 1_000_000),)

    def commit(self, end: dict) -> None:
        pass


class PollClock(DataSource):
    """Five-minute marks as they pass, from ``start`` (not included) to ``until``, both in seconds since 1970.

    Without them the stream begins with the next mark and never ends.
    """

    @classmethod
    def name(cls) -> str:
        return "poll_clock"

    def schema(self) -> str:
        return "mark timestamp"

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return PollClockReader(self.options)


def poll_marks(spark: SparkSession, start: datetime | None = None, until: datetime | None = None) -> DataFrame:
    """The marks after ``start`` up to ``until`` as a stream; without them, those that pass from now on."""
    spark.dataSource.register(PollClock)
    reader = spark.readStream.format(PollClock.name())
    for name, value in (("start", start), ("until", until)):
        if value is not None:
            reader = reader.option(name, str(to_micros(value) // 1_000_000))
    return reader.load()
