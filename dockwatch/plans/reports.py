"""Report jobs over a folder of tables: data quality, feed health and entry-point calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockwatch.operators import feeds, quality, rebalancing, requests
from dockwatch.sources.tables import read_table


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def duplicate_loads(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.duplicate_loads(_t(spark, base_dir, "stations"), _t(spark, base_dir, "capacity"))


def off_grid_polls(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.off_grid_polls(_t(spark, base_dir, "capacity"))


def poll_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.poll_gaps(spark, _t(spark, base_dir, "capacity"))


def unknown_station_vehicles(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.unknown_station_vehicles(_t(spark, base_dir, "stations"), _t(spark, base_dir, "capacity"))


def vehicle_double_parked(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.vehicle_double_parked(_t(spark, base_dir, "capacity"))


def vehicle_type_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.vehicle_type_mix(_t(spark, base_dir, "capacity"))


def table_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.table_stats(_t(spark, base_dir, "stations"), _t(spark, base_dir, "capacity"))


def column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.column_profile(_t(spark, base_dir, "stations"), _t(spark, base_dir, "capacity"))


def preview(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.preview(_t(spark, base_dir, "capacity"))


def feed_health(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.feed_health(_t(spark, base_dir, "feed_polls"))


def feed_freshness(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.feed_freshness(_t(spark, base_dir, "feeds"), _t(spark, base_dir, "feed_polls"))


def feed_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.feed_fields(_t(spark, base_dir, "feed_polls"))


def nearest_bikes(spark: SparkSession, base_dir: str) -> DataFrame:
    return rebalancing.nearest_bikes(_t(spark, base_dir, "stations"), _t(spark, base_dir, "capacity"))


def rebalancing_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    return rebalancing.rebalancing_plan(_t(spark, base_dir, "stations"), _t(spark, base_dir, "capacity"))


def etl_entry(spark: SparkSession, base_dir: str, stations_path: str | None = None,
              capacity_path: str | None = None) -> DataFrame:
    """Decide each call's load, run the chosen loads over the polls of the calls' minutes, return the decisions."""
    from dockwatch.plans.snapshots import run_entry_calls
    from dockwatch.session import scratch_path

    calls = _t(spark, base_dir, "etl_requests")
    run_entry_calls(spark, calls, _t(spark, base_dir, "feed_polls"),
                    stations_path or scratch_path(spark, "entry_stations"),
                    capacity_path or scratch_path(spark, "entry_capacity"), scratch_path(spark, "entry_rejected"))
    return requests.etl_entry(calls)


def request_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return requests.request_mix(_t(spark, base_dir, "etl_requests"))
