"""Keeping the stored availability right: late loads and newly listed stations, without a full recomputation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwatch.operators.availability import distinct_stations, fill_station_hours, station_hours
from dockwatch.sinks.run_hours import RunHours
from dockwatch.sinks.tables import kept_rows


def refill_stale_hours(store: RunHours, stations: DataFrame, capacity: DataFrame) -> DataFrame:
    """Replace the stored run hours whose bikes have changed since, and return these hours."""
    hours = kept_rows(store.stale_hours(stations, capacity), "stale_hours")
    if not hours.isEmpty():
        store.update(store.ledger.next_version(), replaced=fill_station_hours(station_hours(stations, hours), hours, capacity))
    return hours


def add_new_stations(store: RunHours, stations: DataFrame, capacity: DataFrame) -> DataFrame:
    """Add the rows that listed stations lack in stored run hours, and return these rows.

    A station counts as stored for an hour when it has a row at the hour itself, the last mark of its run.
    """
    hours = store.hours().select("run_hour")
    every = hours.agg(F.sort_array(F.collect_set("run_hour")).alias("hours")).scalar()
    stored = (store.read().where("ingestion_time = run_hour").groupBy(F.col("station_id").alias("stored_id"))
              .agg(F.collect_set("run_hour").alias("stored")))
    lacking = (distinct_stations(stations).join(stored, F.col("station_id").eqNullSafe(F.col("stored_id")), "left")
               .withColumn("hours", every)
               .select("station_id", F.explode(F.when(F.col("stored").isNull(), F.col("hours"))
                                               .otherwise(F.array_except("hours", "stored"))).alias("run_hour")))
    pairs = kept_rows(lacking, "lacking_hours")
    added = kept_rows(fill_station_hours(pairs, hours.join(pairs.select("run_hour"), "run_hour", "left_semi"), capacity), "new_stations")
    if not added.isEmpty():
        store.update(store.ledger.next_version(), added=added)
    return added
