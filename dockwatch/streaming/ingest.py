"""Continuous loads: land polls and load them into the base tables as they arrive.

The landing stream uses the file sink, whose commit log makes it exactly-once.
The two table loads check and flatten each micro-batch once and write two
outputs (accepted rows, rejected polls) with batch-keyed overwrites, so a
replayed batch replaces its own output. These tables are written only by the
stream; batch appends go elsewhere.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from dockwatch.operators import loads
from dockwatch.operators.snapshots import landing_rows
from dockwatch.schemas import CAPACITY, STATIONS
from dockwatch.sinks.landing import LANDING_PARTITIONS
from dockwatch.sinks.tables import conform, with_date_partition
from dockwatch.streaming.common import read_batches, start, write_batch


def load_batch(polls: DataFrame, batch_id: int, mode: str, table_path: str, rejects_path: str,
               counts_path: str | None = None) -> None:
    """Check one micro-batch of polls, then write accepted rows and rejected polls for it.

    ``counts_path`` also gets the number of rows that each poll gave.
    """
    schema = STATIONS if mode == "stations" else CAPACITY
    checked = loads.check_polls(polls, mode).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = with_date_partition(conform(loads.accepted_rows(checked, mode), schema))
        write_batch(rows, table_path, batch_id, ["ingestion_date"])
        write_batch(loads.rejected_polls(checked), rejects_path, batch_id)
        if counts_path:
            write_batch(loads.loaded_rows(checked, mode), counts_path, batch_id)
    finally:
        checked.unpersist()


def start_load_stream(polls: DataFrame, mode: str, table_path: str, rejects_path: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Keep loading newly landed polls into a stations or capacity table."""
    writer = polls.writeStream.foreachBatch(
        lambda batch, batch_id: load_batch(batch, batch_id, mode, table_path, rejects_path))
    return start(writer, checkpoint, trigger)


def read_loaded(spark: SparkSession, table_path: str, mode: str) -> DataFrame:
    schema = STATIONS if mode == "stations" else CAPACITY
    stored = T.StructType([*schema.fields, T.StructField("ingestion_date", T.DateType())])
    return read_batches(spark, table_path, stored).select(*schema.fieldNames())


def start_landing_stream(polls: DataFrame, landing_path: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Land every arriving poll unchanged under date and hour keys (file sink, exactly once)."""
    writer = (landing_rows(polls).writeStream.format("parquet").outputMode("append")
              .partitionBy(*LANDING_PARTITIONS).option("path", landing_path))
    return start(writer, checkpoint, trigger)
