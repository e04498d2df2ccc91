"""Stored availability that can be repaired hour by hour and extended station by station.

Each run hour has a folder of its own, which a repair replaces whole. Rows for stations that were listed
after an hour had been stored are added beside the folders, so that nothing stored is written again; an
addition counts until its hour is next replaced. A small ledger keeps, for each run hour, when it was last
replaced and a checksum of the bikes it counts, which tells stale hours without reading any stored row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockwatch.functions.timekeys import is_aligned, run_hour_of_mark
from dockwatch.operators.availability import (ELECTRIC, ELECTRIC_TYPE, MECHANIC, MECHANIC_TYPE, TOTAL, counted_rows,
                                              distinct_stations)
from dockwatch.session import exists
from dockwatch.sinks.tables import kept_rows, read_availability, replace_run_hours
from dockwatch.streaming.common import BATCH_COLUMN, write_batch
from dockwatch.streaming.serving import VersionedTable

SUMS = ["bikes", "checksum"]


def bike_hash(type_id: Column) -> Column:
    """31 bits for a bike of a type at a row's station and mark; their sum doesn't depend on order."""
    return F.pmod(F.xxhash64("station_id", "ingestion_time", type_id), F.lit(1 << 31))


def sums_of_rows(rows: DataFrame) -> DataFrame:
    """Per run hour of availability rows: the bikes counted and their checksum."""
    hashes = F.col(MECHANIC) * bike_hash(F.lit(MECHANIC_TYPE)) + F.col(ELECTRIC) * bike_hash(F.lit(ELECTRIC_TYPE))
    return rows.groupBy("run_hour").agg(F.sum(TOTAL).alias("bikes"), F.sum(hashes).alias("checksum"))


def sums_of_loads(stations: DataFrame, capacity: DataFrame) -> DataFrame:
    """The same sums from the loaded vehicles that count. They are added up before anything is shuffled."""
    rows = capacity.where(counted_rows(capacity) & is_aligned(F.col("ingestion_time")))
    known = rows.join(distinct_stations(stations), "station_id", "left_semi")
    return known.groupBy(run_hour_of_mark(F.col("ingestion_time")).alias("run_hour")).agg(
        F.count(F.lit(1)).alias("bikes"), F.sum(bike_hash(F.col("vehicle_type_id"))).alias("checksum"))


class RunHours:
    """The availability table under ``root``. Each write has a version; repeating one replaces what it wrote.

    A write that was cut off must be repeated before others follow.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.table, self.additions = f"{self.root}/hours", f"{self.root}/additions"
        self.ledger = VersionedTable(spark, f"{self.root}/ledger")

    def hours(self, before: int | None = None) -> DataFrame:
        """One row per stored run hour: the version that replaced it last, and its sums."""
        stored = self.ledger.latest(before)
        return self.spark.createDataFrame([], "run_hour timestamp, replaced int, bikes bigint, checksum bigint") \
            if stored is None else stored

    def update(self, version: int, replaced: DataFrame | None = None, added: DataFrame | None = None) -> None:
        """Write whole run hours over what is stored of them, and add rows of other hours whose stations have none there."""
        before = self.hours(before=version)
        kept = before
        if replaced is not None:
            rows = kept_rows(replaced, "replaced_hours")
            replace_run_hours(rows, self.table)
            new = sums_of_rows(rows).withColumn("replaced", F.lit(int(version)))
            kept = before.join(new.select("run_hour"), "run_hour", "left_anti").unionByName(new)
        if added is not None:
            rows = kept_rows(added, "added_rows")
            write_batch(rows, self.additions, version)
            more = sums_of_rows(rows).withColumn("replaced", F.lit(None).cast("int"))
            kept = kept.unionByName(more).groupBy("run_hour").agg(
                F.max("replaced").alias("replaced"), *(F.sum(c).alias(c) for c in SUMS))  # sums of different rows add up
        self.ledger.write(kept.coalesce(1), version)

    def read(self) -> DataFrame:
        """All availability rows, each once."""
        rows = read_availability(self.spark, self.table)
        if not exists(self.spark, self.additions):
            return rows
        schema = T.StructType([*rows.schema.fields, T.StructField(BATCH_COLUMN, T.LongType())])
        added = self.spark.read.schema(schema).parquet(self.additions)
        current = added.join(self.hours().select("run_hour", "replaced"), "run_hour").where(F.col(BATCH_COLUMN) > F.col("replaced"))
        return rows.unionByName(current.select(*rows.columns))

    def stale_hours(self, stations: DataFrame, capacity: DataFrame) -> DataFrame:
        """Stored run hours whose bikes are no longer those that the tables hold."""
        now = sums_of_loads(stations, capacity).select("run_hour", *(F.col(c).alias(f"{c}_now") for c in SUMS))
        differs = [F.col(c) != F.coalesce(F.col(f"{c}_now"), F.lit(0)) for c in SUMS]
        return self.hours().join(now, "run_hour", "left").where(differs[0] | differs[1]).select("run_hour")
