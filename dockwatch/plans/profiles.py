"""Profile jobs over a folder of tables: shares, summaries, quantiles and group views."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dockwatch.operators import profiles as pr
from dockwatch.plans.params import latest_run
from dockwatch.session import scratch_path
from dockwatch.sources.tables import read_table


def _base(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, "stations"), read_table(spark, base_dir, "capacity")


def empty_station_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.empty_station_share(*_base(spark, base_dir))


def empty_spells(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.empty_spells(*_base(spark, base_dir))


def daily_station_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.daily_station_summary(*_base(spark, base_dir))


def hourly_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.hourly_profile(*_base(spark, base_dir))


def approx_availability_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.availability_quantiles(*_base(spark, base_dir))


def network_availability(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.network_availability(*_base(spark, base_dir))


def city_availability(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.city_availability(*_base(spark, base_dir))


def full_station_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.full_station_share(*_base(spark, base_dir))


def station_occupancy(spark: SparkSession, base_dir: str, as_of: datetime | None = None) -> DataFrame:
    stations, capacity = _base(spark, base_dir)
    return pr.station_occupancy(stations, capacity, as_of or latest_run(capacity))


def weekly_availability_quantiles(spark: SparkSession, base_dir: str, summary_path: str | None = None, days: int = 7) -> DataFrame:
    """Store a histogram for each station and day, and answer every span of days from those."""
    path = summary_path or scratch_path(spark, "daily_histograms")
    pr.daily_histograms(*_base(spark, base_dir)).write.parquet(path)
    return pr.span_quantiles(spark.read.parquet(path), days)
