"""Availability jobs over a folder of base tables.

Each job reads ``stations`` and ``capacity`` from ``base_dir``; run times that
are not given come from the capacity table itself (its latest load, or the
whole span it covers).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwatch.functions.timekeys import floor_to_mark, from_micros, run_bounds
from dockwatch.operators import availability as av
from dockwatch.plans.params import latest_run, run_hour_span
from dockwatch.schemas import CAPACITY
from dockwatch.session import scratch_path
from dockwatch.sinks.tables import (append_run_hours, append_table, kept_rows, merge_rows, read_availability,
                                    read_partitioned, replace_run_hours)
from dockwatch.sources.tables import read_table


def _base(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, "stations"), read_table(spark, base_dir, "capacity")


def availability_rollup(spark: SparkSession, base_dir: str, as_of: datetime | None = None,
                        table_path: str | None = None, station_ids_path: str | None = None) -> DataFrame:
    """Run the availability rollup for ``as_of`` and append it to the availability table.

    ``station_ids_path`` may name a Parquet table holding each loaded station id
    once (such as the current-stations table), which spares the hourly run a
    pass over the whole stations history. Returns the run's rows ordered by
    station, newest mark first.
    """
    stations, capacity = _base(spark, base_dir)
    as_of = as_of or latest_run(capacity)
    ids = spark.read.parquet(station_ids_path).select("station_id") if station_ids_path else None
    result = kept_rows(av.availability_rollup(stations, capacity, as_of, station_ids=ids), "rollup_run")
    _, hour = run_bounds(as_of)
    append_run_hours(result.withColumn("run_hour", F.lit(hour)),
                     table_path or scratch_path(spark, "stations_capacity_aggregated"))
    return result.orderBy(F.col("station_id").asc(), F.col("ingestion_time").desc())


def time_slots(spark: SparkSession, base_dir: str, as_of: datetime | None = None) -> DataFrame:
    """The run's twelve marks; by default for the run at the latest capacity load."""
    capacity = read_table(spark, base_dir, "capacity")
    return av.time_slots(spark, as_of or latest_run(capacity))


def station_time_grid(spark: SparkSession, base_dir: str, as_of: datetime | None = None) -> DataFrame:
    stations, capacity = _base(spark, base_dir)
    return av.run_grid(stations, as_of or latest_run(capacity))


def distinct_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    return av.distinct_stations(read_table(spark, base_dir, "stations"))


def count_mechanic(spark: SparkSession, base_dir: str) -> DataFrame:
    return av.count_mechanic(read_table(spark, base_dir, "capacity"))


def count_electric(spark: SparkSession, base_dir: str) -> DataFrame:
    return av.count_electric(read_table(spark, base_dir, "capacity"))


def gap_fill(spark: SparkSession, base_dir: str, start: datetime | None = None,
             stop: datetime | None = None, step_minutes: int = 5) -> DataFrame:
    """Zero-filled counts over a range; by default from the first load's mark to the last load."""
    stations, capacity = _base(spark, base_dir)
    if start is None or stop is None:
        row = capacity.agg(F.unix_micros(floor_to_mark(F.min("ingestion_time"))).alias("lo"),
                           F.unix_micros(F.max("ingestion_time")).alias("hi")).first()
        if row["lo"] is None:
            raise ValueError("the capacity table is empty; give start and stop")
        start = start or from_micros(row["lo"])
        stop = stop or from_micros(row["hi"])
    return av.gap_fill(stations, capacity, start, stop, step_minutes)


def station_series(spark: SparkSession, base_dir: str, station: str = "10",
                   first_hour: datetime | None = None, last_hour: datetime | None = None) -> DataFrame:
    """One station's series; by default over every run hour the capacity table spans."""
    stations, capacity = _base(spark, base_dir)
    if first_hour is None or last_hour is None:
        lo, hi = run_hour_span(capacity)
        first_hour, last_hour = first_hour or lo, last_hour or hi
    return av.station_series(stations, capacity, station, first_hour, last_hour)


def availability_backfill(spark: SparkSession, base_dir: str, first_hour: datetime | None = None,
                          last_hour: datetime | None = None, table_path: str | None = None) -> DataFrame:
    """Fill every run hour of a range in one job, replacing those hours in the table.

    Rerunning replaces the same run-hour partitions, so the table never holds a
    run twice. Returns the table's rows for the range, read back after the write.
    """
    stations, capacity = _base(spark, base_dir)
    if first_hour is None or last_hour is None:
        lo, hi = run_hour_span(capacity)
        first_hour, last_hour = first_hour or lo, last_hour or hi
    rows = av.availability_backfill(stations, capacity, first_hour, last_hour)
    path = table_path or scratch_path(spark, "availability_backfill")
    replace_run_hours(rows, path)
    return read_availability(spark, path, first_hour, last_hour)


def availability_carried(spark: SparkSession, base_dir: str) -> DataFrame:
    return av.carried_availability(*_base(spark, base_dir))


def station_histories(spark: SparkSession, base_dir: str, table: str | None = None, buckets: int = 16) -> DataFrame:
    """Store each station's whole availability in one row of a catalog table, and return that table.

    The table is bucketed and sorted by station: a filter on ``station_id`` opens one bucket's files, and
    joins on it need no shuffle. Without a name, a new one is made whose files lie in the scratch folder.
    """
    stations, capacity = _base(spark, base_dir)
    rows = av.station_histories(stations, capacity, *run_hour_span(capacity))
    writer = rows.repartition(buckets, "station_id").write.bucketBy(buckets, "station_id").sortBy("station_id").mode("overwrite")
    if table is None:
        path = scratch_path(spark, "station_histories")
        table, writer = path.rsplit("/", 1)[1].replace("-", "_"), writer.option("path", path)
    writer.saveAsTable(table)
    return spark.table(table)


def merge_late_loads(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge the folder's late vehicle loads into a capacity table stored by date, and return the table.

    Without a table, a new one is made from the folder's own capacity rows.
    """
    if table_path is None:
        table_path = scratch_path(spark, "capacity_merged")
        append_table(read_table(spark, base_dir, "capacity"), table_path, CAPACITY)
    merge_rows(spark, read_table(spark, base_dir, "capacity_late"), table_path, CAPACITY,
               scratch_path(spark, "capacity_merge"))
    return read_partitioned(spark, table_path, CAPACITY)


MERGE_LATE_LOADS_SQL = """
SELECT *, CAST(ingestion_time AS DATE) AS ingestion_date
FROM (SELECT * FROM capacity UNION SELECT * FROM capacity_late)
"""

