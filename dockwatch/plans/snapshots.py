"""Jobs over the landed polls of a folder: inspect, key, check, land and load them."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwatch.functions.snapshot import LOAD_MODES
from dockwatch.functions.timekeys import from_micros, prune_dates, time_bounds, truncate_hour
from dockwatch.operators import loads
from dockwatch.operators import snapshots as ops
from dockwatch.operators.availability import availability_backfill
from dockwatch.operators.requests import polls_with_calls
from dockwatch.schemas import CAPACITY, FEED_POLLS, STATIONS
from dockwatch.session import scratch_path
from dockwatch.sinks.landing import BODY_ROW_GROUPS, land_polls, read_landing
from dockwatch.sinks.tables import append_table, read_availability, read_partitioned, replace_run_hours
from dockwatch.sources.feed_fetch import fetch_feeds
from dockwatch.sources.tables import read_table

EPOCH = from_micros(0)


def _polls(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "feed_polls")


def snapshot_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.snapshot_scan(_polls(spark, base_dir))


def snapshot_top_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.snapshot_top_keys(_polls(spark, base_dir))


def flatten_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.flatten_stations(_polls(spark, base_dir))


def flatten_vehicles(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.flatten_vehicles(_polls(spark, base_dir))


def snapshot_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.snapshot_violations(_polls(spark, base_dir))


def ingestion_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.ingestion_keys(_polls(spark, base_dir))


def latest_per_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.latest_per_hour(_polls(spark, base_dir))


def raw_landing(spark: SparkSession, base_dir: str, landing_path: str | None = None) -> DataFrame:
    """Land every poll under date and hour keys; returns the landing area read back."""
    path = landing_path or scratch_path(spark, "raw_landing")
    land_polls(_polls(spark, base_dir), path)
    return read_landing(spark, path)


def run_load(polls: DataFrame, mode: str, table_path: str, rejects_path: str, clock: datetime | None = None,
             counts_path: str | None = None) -> None:
    """Check polls, append accepted rows to the table and list the rejected polls.

    Rows carry the minute of ``clock``, or else of their poll. ``counts_path`` also gets the number of
    rows that each poll gave. The checked polls are kept for the writes so each body is parsed once.
    """
    schema = STATIONS if mode == "stations" else CAPACITY
    checked = loads.check_polls(polls, mode, clock).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        append_table(loads.accepted_rows(checked, mode), table_path, schema)
        loads.rejected_polls(checked).write.mode("append").parquet(rejects_path)
        if counts_path:
            loads.loaded_rows(checked, mode).write.parquet(counts_path)
    finally:
        checked.unpersist()


def _etl(spark: SparkSession, base_dir: str, mode: str, table_path: str | None,
         rejects_path: str | None) -> DataFrame:
    schema = STATIONS if mode == "stations" else CAPACITY
    table_path = table_path or scratch_path(spark, f"{mode}_table")
    rejects_path = rejects_path or scratch_path(spark, f"{mode}_rejected")
    run_load(_polls(spark, base_dir), mode, table_path, rejects_path)
    return read_partitioned(spark, table_path, schema).drop("ingestion_date")


def etl_stations(spark: SparkSession, base_dir: str, table_path: str | None = None,
                 rejects_path: str | None = None) -> DataFrame:
    """Load every landed poll into a stations table; returns the table's rows."""
    return _etl(spark, base_dir, "stations", table_path, rejects_path)


def etl_capacity(spark: SparkSession, base_dir: str, table_path: str | None = None,
                 rejects_path: str | None = None) -> DataFrame:
    """Load every landed poll into a capacity table; returns the table's rows."""
    return _etl(spark, base_dir, "capacity", table_path, rejects_path)


def run_entry_calls(spark: SparkSession, requests: DataFrame, polls: DataFrame, stations_path: str,
                    capacity_path: str, rejects_path: str) -> None:
    """Run the load each accepted call asks for over the polls landed in the call's minute.

    Calls whose body is not a JSON object load nothing. Each call appends its rows, also a retried one,
    but a poll that several calls load is parsed and checked once.
    """
    for mode, path in (("stations", stations_path), ("capacity", capacity_path)):
        run_load(polls_with_calls(requests, polls, mode), mode, path, f"{rejects_path}/{mode}")


def load_both(polls: DataFrame, root: str) -> None:
    """Load polls into the ``stations`` and ``capacity`` tables under ``root``, each with its rejected polls beside it."""
    for mode in LOAD_MODES:
        run_load(polls, mode, f"{root}/{mode}", f"{root}/{mode}_rejected")


def load_rejections(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Load every landed poll into both tables and return what the loads listed as rejected, with all reasons."""
    root = root or scratch_path(spark, "loads")
    load_both(_polls(spark, base_dir), root)
    return loads.rejections({mode: spark.read.parquet(f"{root}/{mode}_rejected") for mode in LOAD_MODES})


def availability_from_polls(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Load every landed poll into both tables, then fill the availability table for the hours they span."""
    root = root or scratch_path(spark, "from_polls")
    load_both(_polls(spark, base_dir), root)
    stations = read_partitioned(spark, f"{root}/stations", STATIONS)
    capacity = read_partitioned(spark, f"{root}/capacity", CAPACITY)
    first, last = time_bounds(capacity)
    path = f"{root}/availability"
    if first is None:  # no vehicle was loaded, so there is no hour to fill
        hours = availability_backfill(stations, capacity, EPOCH, EPOCH).limit(0)
    else:
        hours = availability_backfill(stations, capacity, truncate_hour(first), truncate_hour(last))
    replace_run_hours(hours, path)
    return read_availability(spark, path)


def fetch_land_load(spark: SparkSession, feeds: DataFrame, root: str, timeout: float = 30.0) -> DataFrame:
    """Fetch every active feed once, land the answers and load both tables from what was landed.

    Tables, landed answers and rejected polls lie under ``root``; each run adds to them. All rows of a
    run carry its own clock. Returns each landed answer with the rows it gave. An address that cannot be
    reached is landed without a status and stops no other.
    """
    clock = datetime.now(timezone.utc).replace(second=0, microsecond=0)
    answers, run = f"{root}/landing", scratch_path(spark, "fetch-run")
    fetch_feeds(feeds, timeout=timeout).write.options(**BODY_ROW_GROUPS).parquet(f"{run}/answers")
    fetched = spark.read.parquet(f"{run}/answers").select(*FEED_POLLS.fieldNames())
    land_polls(fetched, answers)
    span = time_bounds(fetched, "fetched_at")
    landed = read_landing(spark, answers)
    if span[0] is not None:
        landed = prune_dates(landed, *span).where(F.col("fetched_at").between(*[F.lit(t) for t in span]))
    result = landed.select("url", "status", "body", "fetched_at")
    for mode, name in (("stations", "station_rows"), ("capacity", "vehicle_rows")):
        run_load(landed, mode, f"{root}/{mode}", f"{root}/{mode}_rejected", clock, f"{run}/{mode}")
        counts = spark.read.parquet(f"{run}/{mode}").groupBy("url", "fetched_at").agg(F.sum("loaded_rows").alias(name))
        result = result.join(counts, ["url", "fetched_at"])
    return result.withColumn("ingestion_time", F.lit(clock))
