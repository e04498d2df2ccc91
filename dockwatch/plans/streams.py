"""Streaming jobs run to completion over a folder of tables.

Each job streams a table of ``base_dir`` with ``trigger(availableNow=True)``
(all landed files, then stop), with its checkpoint and outputs in a fresh
folder under the session's checkpoint root, and returns what the stream
wrote. In production the same ``start_*`` calls run with the five-minute
trigger against the landing folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockwatch.schemas import CAPACITY, FEED_POLLS, STATIONS
from dockwatch.session import scratch_path
from dockwatch.sinks.landing import read_landing
from dockwatch.streaming import ingest, outages, rollup, serving, windows
from dockwatch.streaming.common import table_stream


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _load(spark: SparkSession, base_dir: str, mode: str) -> DataFrame:
    root = scratch_path(spark, f"stream_{mode}")
    polls = table_stream(spark, base_dir, "feed_polls", FEED_POLLS)
    _run(ingest.start_load_stream(polls, mode, f"{root}/table", f"{root}/rejected", f"{root}/checkpoint"))
    return ingest.read_loaded(spark, f"{root}/table", mode)


def stream_ingest_capacity(spark: SparkSession, base_dir: str) -> DataFrame:
    return _load(spark, base_dir, "capacity")


def stream_ingest_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    return _load(spark, base_dir, "stations")


def stream_raw_landing(spark: SparkSession, base_dir: str) -> DataFrame:
    root = scratch_path(spark, "stream_landing")
    polls = table_stream(spark, base_dir, "feed_polls", FEED_POLLS)
    _run(ingest.start_landing_stream(polls, f"{root}/landing", f"{root}/checkpoint"))
    return read_landing(spark, f"{root}/landing")


def stream_windowed_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    root = scratch_path(spark, "stream_windows")
    counts = windows.window_table(spark, f"{root}/counts")
    _run(windows.start_windowed_counts(table_stream(spark, base_dir, "capacity", CAPACITY), counts, f"{root}/checkpoint"))
    return counts.read()


def feed_outages(spark: SparkSession, base_dir: str) -> DataFrame:
    root = scratch_path(spark, "stream_outages")
    outcomes = outages.outcome_table(spark, f"{root}/outcomes")
    _run(outages.start_outcome_stream(table_stream(spark, base_dir, "feed_polls", FEED_POLLS), outcomes, f"{root}/checkpoint"))
    return outages.feed_outages(outcomes.read())


def stream_latest_availability(spark: SparkSession, base_dir: str) -> DataFrame:
    root = scratch_path(spark, "stream_latest")
    table = serving.VersionedTable(spark, f"{root}/serving")
    capacity = table_stream(spark, base_dir, "capacity", CAPACITY)
    _run(serving.start_versioned(capacity, table, serving.merge_latest, f"{root}/checkpoint"))
    return table.latest()


def stream_station_current(spark: SparkSession, base_dir: str) -> DataFrame:
    root = scratch_path(spark, "stream_current")
    table = serving.VersionedTable(spark, f"{root}/serving")
    stations = table_stream(spark, base_dir, "stations", STATIONS)
    _run(serving.start_versioned(stations, table, serving.merge_current, f"{root}/checkpoint"))
    return table.latest()


def stream_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    root = scratch_path(spark, "stream_rollup")
    events = rollup.rollup_events(table_stream(spark, base_dir, "stations", STATIONS),
                                  table_stream(spark, base_dir, "capacity", CAPACITY))
    _run(rollup.start_rollup_stream(spark, events, f"{root}/state", f"{root}/checkpoint"))
    return rollup.read_rollup(spark, f"{root}/state")


STREAM_WINDOWED_COUNTS_SQL = """
SELECT station_id, vehicle_type_id, time_bucket(INTERVAL 5 MINUTE, ingestion_time) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, ingestion_time) + INTERVAL 5 MINUTE AS window_end, count(*) AS vehicles
FROM capacity GROUP BY ALL
"""

STREAM_LATEST_AVAILABILITY_SQL = """
WITH last AS (SELECT station_id, max(ingestion_time) AS last_load FROM capacity WHERE station_id IS NOT NULL
              GROUP BY station_id)
SELECT c.station_id, l.last_load, count(*) FILTER (WHERE vehicle_type_id = '1') AS mechanic,
       count(*) FILTER (WHERE vehicle_type_id = '2') AS electric,
       count(*) FILTER (WHERE vehicle_type_id IS NULL OR vehicle_type_id NOT IN ('1', '2')) AS others
FROM capacity c JOIN last l ON c.station_id = l.station_id AND c.ingestion_time = l.last_load
GROUP BY c.station_id, l.last_load
"""

STREAM_ROLLUP_SQL = """
WITH span AS (SELECT min(ingestion_time) AS lo, max(ingestion_time) AS hi FROM capacity),
hours AS (SELECT unnest(generate_series(
            CASE WHEN date_trunc('hour', lo) = lo THEN lo ELSE date_trunc('hour', lo) + INTERVAL 1 HOUR END,
            date_trunc('hour', hi), INTERVAL 1 HOUR)) AS run_hour FROM span),
marks AS (SELECT run_hour, unnest(generate_series(run_hour - INTERVAL 55 MINUTE, run_hour, INTERVAL 5 MINUTE))
                 AS ingestion_time FROM hours),
counts AS (SELECT station_id, ingestion_time,
                  count(*) FILTER (WHERE vehicle_type_id = '1') AS m,
                  count(*) FILTER (WHERE vehicle_type_id = '2') AS e
           FROM capacity GROUP BY station_id, ingestion_time)
SELECT ids.station_id, marks.ingestion_time,
       coalesce(c.m, 0) AS nb_bikes_available_mechanic, coalesce(c.e, 0) AS nb_bikes_available_electric,
       coalesce(c.m, 0) + coalesce(c.e, 0) AS nb_bikes_available, marks.run_hour
FROM (SELECT DISTINCT station_id FROM stations) ids CROSS JOIN marks
LEFT JOIN counts c ON ids.station_id = c.station_id AND marks.ingestion_time = c.ingestion_time
"""
