"""Extend the availability table hour by hour as loads arrive, repairing hours late loads change.

A windowed aggregate cannot emit the zero rows the availability needs, so the
stream instead drives recomputation. Each micro-batch of station ids and
vehicle rows (one stream, so batches apply in order) is stored first; then
these run hours are recomputed from the stored rows and replaced:

* hours whose twelve marks received rows in the batch;
* hours that entered the loaded span [lo, hi] with this batch.

A station id never seen before adds rows to every other hour as well. Only its
own rows are computed, and they are stored beside those hours. All writes carry
the batch's number, so replaying a batch leaves each row exactly once.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dockwatch.functions.timekeys import is_aligned, run_hour_of_mark, time_bounds, truncate_hour
from dockwatch.operators.availability import fill_station_hours, station_hours
from dockwatch.session import exists
from dockwatch.sinks.run_hours import RunHours
from dockwatch.sinks.tables import kept_rows
from dockwatch.streaming.common import BATCH_COLUMN, read_batches, start, write_batch
from dockwatch.streaming.serving import VersionedTable

HOUR = timedelta(hours=1)


def rollup_events(stations: DataFrame, capacity: DataFrame) -> DataFrame:
    """Station listings and vehicle rows as one stream of events, in the columns the rollup reads."""
    listed = stations.select(F.lit("station").alias("kind"), "station_id", F.lit(None).cast("string")
                             .alias("vehicle_type_id"), "ingestion_time")
    parked = capacity.select(F.lit("vehicle").alias("kind"), "station_id", "vehicle_type_id", "ingestion_time")
    return listed.unionByName(parked)


def first_whole_hour(lo: datetime) -> datetime:
    hour = truncate_hour(lo)
    return hour if hour == lo else hour + HOUR


class RollupStore:
    """Folders of the stream: each station id once, the vehicle rows by load date, the loaded span
    and the availability table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.capacity = f"{self.root}/capacity_seen"
        self.stations = f"{self.root}/stations_seen"
        self.table = RunHours(spark, f"{self.root}/availability")
        self.bounds = VersionedTable(spark, f"{self.root}/bounds")

    def seen(self, path: str, schema: str, before_batch: int | None = None) -> DataFrame:
        """Stored rows, optionally only those of micro-batches before ``before_batch``."""
        if not exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        if before_batch is None:
            return read_batches(self.spark, path)
        stored = self.spark.read.parquet(path)
        return stored.where(F.col(BATCH_COLUMN) < F.lit(int(before_batch))).drop(BATCH_COLUMN)


def rollup_batch(spark: SparkSession, store: RollupStore, batch: DataFrame, batch_id: int) -> None:
    """Store one micro-batch of events and write every run hour and row it can change."""
    batch = batch.persist()
    try:
        parked = batch.where(F.col("kind") == "vehicle").select("station_id", "vehicle_type_id", "ingestion_time")
        listed = batch.where(F.col("kind") == "station").select("station_id", "ingestion_time")
        # Ids stored by earlier batches only: a replay of this batch must find the same new ids.
        before = store.seen(store.stations, "station_id string", before_batch=batch_id)
        new_ids = kept_rows(listed.select("station_id").distinct().subtract(before), "new_station_ids")
        write_batch(parked.withColumn("ingestion_date", F.to_date("ingestion_time")), store.capacity, batch_id,
                    ["ingestion_date"])
        write_batch(new_ids, store.stations, batch_id)

        previous = store.bounds.latest(before=batch_id)
        spans = parked.agg(F.min("ingestion_time").alias("lo"), F.max("ingestion_time").alias("hi"))
        lo, hi = time_bounds(spans if previous is None else spans.unionByName(previous), "lo", "hi")
        if lo is None:
            return
        store.bounds.write(spark.createDataFrame([(lo, hi)], "lo timestamp, hi timestamp"), batch_id)
        first, last = first_whole_hour(lo), truncate_hour(hi)
        if first > last:
            return
        span = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last), F.lit(HOUR))).alias("run_hour"))
        stored = store.table.hours(before=batch_id).select("run_hour")
        touched = (parked.where(is_aligned(F.col("ingestion_time")))
                   .select(run_hour_of_mark(F.col("ingestion_time")).alias("run_hour")).distinct())
        changed = kept_rows(span.join(stored, "run_hour", "left_anti")
                            .union(span.join(touched, "run_hour", "left_semi")).distinct(), "changed_hours")
        capacity = store.seen(store.capacity,
                              "station_id string, vehicle_type_id string, ingestion_time timestamp, ingestion_date date")
        ids = store.seen(store.stations, "station_id string")
        replaced = fill_station_hours(station_hours(ids, changed), changed, capacity)
        added = None
        if not new_ids.isEmpty():  # the new stations' own rows in hours that stay as they are
            others = kept_rows(stored.join(changed, "run_hour", "left_anti"), "other_hours")
            added = fill_station_hours(station_hours(new_ids, others), others, capacity)
        store.table.update(batch_id, replaced=replaced, added=added)
    finally:
        batch.unpersist()


def start_rollup_stream(spark: SparkSession, events: DataFrame, root: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    store = RollupStore(spark, root)
    writer = events.writeStream.foreachBatch(lambda batch, batch_id: rollup_batch(spark, store, batch, batch_id))
    return start(writer, checkpoint, trigger)


def read_rollup(spark: SparkSession, root: str) -> DataFrame:
    return RollupStore(spark, root).table.read()
