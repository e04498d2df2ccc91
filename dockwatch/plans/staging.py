"""Staging and plumbing jobs: CSV round trips, stored SQL into a table, and feed fetching."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwatch.plans.params import latest_run, run_hour_span
from dockwatch.schemas import CAPACITY, STATIONS
from dockwatch.session import scratch_path
from dockwatch.sinks.staged_csv import write_csv
from dockwatch.sources.feed_fetch import fetch_feeds
from dockwatch.sources.staged_csv import read_csv
from dockwatch.sources.tables import read_table


def csv_roundtrip(spark: SparkSession, rows: DataFrame, schema, path: str) -> DataFrame:
    """Stage rows as CSV in ``path`` and read them back under the declared schema."""
    write_csv(rows, path, schema)
    return read_csv(spark, path, schema)


def csv_stations_roundtrip(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    return csv_roundtrip(spark, read_table(spark, base_dir, "stations"), STATIONS,
                         path or scratch_path(spark, "stations_csv"))


def csv_capacity_roundtrip(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    return csv_roundtrip(spark, read_table(spark, base_dir, "capacity"), CAPACITY,
                         path or scratch_path(spark, "capacity_csv"))


def stored_sql(name: str) -> str:
    """Text of a SQL file shipped with this package, e.g. ``availability_rollup``."""
    return resources.files("dockwatch.plans").joinpath(f"{name}.sql").read_text(encoding="utf-8")


@contextmanager
def named_tables(spark: SparkSession, tables: dict[str, DataFrame]) -> Iterator[None]:
    """The tables as temporary views for a while; views of the session that they hide come back afterwards."""
    hidden = {name: spark.table(name) for name in tables
              if spark.catalog.tableExists(name) and spark.catalog.getTable(name).isTemporary}
    try:
        for name, df in tables.items():
            df.createOrReplaceTempView(name)
        yield
    finally:
        for name in tables:
            if name in hidden:
                hidden[name].createOrReplaceTempView(name)
            else:
                spark.catalog.dropTempView(name)


def sql_to_table(spark: SparkSession, sql_text: str, tables: dict[str, DataFrame], destination: str,
                 args: dict | None = None, catalog_table: bool = False) -> DataFrame:
    """Run parameterised Spark SQL over named tables and append the result to ``destination``.

    Tables are visible to the text, and only to it, under their names; parameters are bound by
    name (``:last_run``), never pasted into the text. ``destination`` is a folder,
    or, with ``catalog_table``, the name of a table in the session's
    (persistent) catalog. Returns the rows appended.
    """
    with named_tables(spark, tables):
        result = spark.sql(sql_text, args=args or {})
    if catalog_table:
        result.write.mode("append").saveAsTable(destination)
    else:
        result.write.mode("append").parquet(destination)
    return result


def availability_sql_to_table(spark: SparkSession, base_dir: str, as_of: datetime | None = None,
                              destination: str | None = None) -> DataFrame:
    """The stored availability SQL for the latest run, appended to an availability table."""
    stations, capacity = read_table(spark, base_dir, "stations"), read_table(spark, base_dir, "capacity")
    as_of = as_of or latest_run(capacity)
    destination = destination or scratch_path(spark, "stations_capacity_aggregated_sql")
    sql_to_table(spark, stored_sql("availability_rollup"), {"stations": stations, "capacity": capacity},
                 destination, {"first_run": as_of, "last_run": as_of})
    return spark.read.parquet(destination)


def publish_availability(spark: SparkSession, base_dir: str, station: str = "10", database: str | None = None) -> DataFrame:
    """Append every run hour to the table ``stations_capacity_aggregated`` and read one station's series from it.

    The table is in the catalog under ``database``; without one, a new database is made in the scratch
    folder. Vehicle rows that arrive later change nothing until their hour is published again.
    """
    if database is None:
        path = scratch_path(spark, "published")
        database = path.rsplit("/", 1)[1].replace("-", "_")
        spark.sql(f"CREATE DATABASE `{database}` LOCATION '{path}'")
    stations, capacity = read_table(spark, base_dir, "stations"), read_table(spark, base_dir, "capacity")
    first, last = run_hour_span(capacity)
    table = f"`{database}`.stations_capacity_aggregated"
    sql_to_table(spark, stored_sql("availability_rollup"), {"stations": stations, "capacity": capacity}, table,
                 {"first_run": first, "last_run": last}, catalog_table=True)
    return spark.table(table).where(F.col("station_id") == station).orderBy("ingestion_time")


def feed_fetch(spark: SparkSession, base_dir: str, landing: str | None = None,
               timeout: float = 10.0) -> DataFrame:
    """Fetch every active registered feed once, land the answers, and return them as landed."""
    path = landing or scratch_path(spark, "feed_fetch")
    fetch_feeds(read_table(spark, base_dir, "feeds"), timeout=timeout).write.mode("append").parquet(path)
    return spark.read.parquet(path)


# A round trip gives back the table itself.
CSV_STATIONS_ROUNDTRIP_SQL = "SELECT * FROM stations"
CSV_CAPACITY_ROUNDTRIP_SQL = "SELECT * FROM capacity"
