"""Data-quality reports over the base tables: repeats, gaps, strays and the type mix.

Each report aggregates map-side before it shuffles: per-load and per-station
groups collapse to one partial row per task, so a hub station holding a large
share of the rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwatch.functions.timekeys import MARK_STEP_MINUTES, floor_to_mark, is_aligned
from dockwatch.operators.availability import ELECTRIC_TYPE, MECHANIC_TYPE
from dockwatch.schemas import CAPACITY, STATIONS, column_names, type_name


def repeated_rows(table: DataFrame, table_name: str, time_column: str = "ingestion_time") -> DataFrame:
    """Load times of one table at which some row is stored more than once.

    A first pass counts rows and distinct 64-bit row fingerprints per load
    time; only where the two differ can a row repeat (or two rows share a
    fingerprint), and only those load times are grouped on every column to
    count distinct rows exactly.
    """
    cols = table.columns
    fingerprint = F.xxhash64(*[F.col(c) for c in cols])
    per_print = table.groupBy(time_column, fingerprint.alias("fp")).agg(F.count(F.lit(1)).alias("n"))
    suspects = (per_print.groupBy(time_column)
                .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("prints"))
                .where(F.col("rows") > F.col("prints"))
                .select(time_column))
    exact = (table.join(suspects, time_column, "left_semi")
             .groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
             .groupBy(time_column)
             .agg(F.sum("copies").alias("row_count"), F.count(F.lit(1)).alias("distinct_count")))
    return (exact.where(F.col("row_count") > F.col("distinct_count"))
            .select(F.lit(table_name).alias("table_name"), F.col(time_column).alias("ingestion_time"),
                    "row_count", "distinct_count"))


def duplicate_loads(stations: DataFrame, capacity: DataFrame) -> DataFrame:
    """Load times whose rows were stored more than once, in either base table."""
    return repeated_rows(stations, "stations").unionByName(repeated_rows(capacity, "capacity"))


def off_grid_polls(capacity: DataFrame) -> DataFrame:
    """Vehicle load times off the five-minute grid, with their rows and the mark before them."""
    off = capacity.where(~is_aligned(F.col("ingestion_time")))
    return (off.groupBy("ingestion_time").agg(F.count(F.lit(1)).alias("row_count"))
            .select("ingestion_time", "row_count",
                    floor_to_mark(F.col("ingestion_time")).alias("previous_mark")))


def poll_gaps(spark: SparkSession, capacity: DataFrame) -> DataFrame:
    """Five-minute marks inside the loaded span with no vehicle load stored exactly there.

    The marks come from ``spark.range`` so they are generated in parallel,
    then the stored load times are removed with an anti join.
    """
    step = MARK_STEP_MINUTES * 60_000_000
    bounds = capacity.agg(F.unix_micros(floor_to_mark(F.min("ingestion_time"))).alias("lo"),
                          F.unix_micros(floor_to_mark(F.max("ingestion_time"))).alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return spark.createDataFrame([], "missing_mark timestamp")
    lo, hi = bounds["lo"], bounds["hi"]
    marks = spark.range(0, (hi - lo) // step + 1).select(
        F.timestamp_micros(F.lit(lo) + F.col("id") * F.lit(step)).alias("missing_mark"))
    loaded = (capacity.where(is_aligned(F.col("ingestion_time")))
              .select(F.col("ingestion_time").alias("missing_mark")).distinct())
    return marks.join(loaded, "missing_mark", "left_anti")


def unknown_station_vehicles(stations: DataFrame, capacity: DataFrame) -> DataFrame:
    """Vehicles parked at station ids the stations table never lists.

    Rows are first reduced to one per station and vehicle, so the anti join
    and the final grouping see far fewer rows than the fact table holds.
    """
    per_vehicle = (capacity.where(F.col("station_id").isNotNull())
                   .groupBy("station_id", "vehicle_id")
                   .agg(F.count(F.lit(1)).alias("n"), F.min("ingestion_time").alias("lo"),
                        F.max("ingestion_time").alias("hi")))
    known = stations.where(F.col("station_id").isNotNull()).select("station_id").distinct()
    stray = per_vehicle.join(known, "station_id", "left_anti")
    return stray.groupBy("station_id").agg(
        F.sum("n").alias("row_count"), F.count("vehicle_id").alias("distinct_vehicles"),
        F.min("lo").alias("first_seen"), F.max("hi").alias("last_seen"))


def vehicle_double_parked(capacity: DataFrame) -> DataFrame:
    """Vehicles reported at two or more stations in the same load.

    The (vehicle, load) pairs with differing stations are found with a
    fixed-size aggregate; only the rows of those few pairs are then gathered
    into sorted station lists.
    """
    from dockwatch.operators.vehicles import station_range_per_load

    twice = (station_range_per_load(capacity).where(F.col("lo") != F.col("hi"))
             .select("vehicle_id", "ingestion_time"))
    rows = (capacity.where(F.col("station_id").isNotNull())
            .join(twice, ["vehicle_id", "ingestion_time"], "left_semi"))
    return (rows.groupBy("vehicle_id", "ingestion_time")
            .agg(F.sort_array(F.collect_set("station_id")).alias("stations"))
            .select("vehicle_id", "ingestion_time", F.size("stations").cast("bigint").alias("station_count"),
                    "stations"))


def vehicle_type_mix(capacity: DataFrame) -> DataFrame:
    """Rows, vehicles and stations per vehicle type, and whether the availability counts it."""
    return (capacity.groupBy("vehicle_type_id", "vehicle_type_name")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_distinct("vehicle_id").alias("distinct_vehicles"),
                 F.count_distinct("station_id").alias("distinct_stations"))
            .withColumn("counted_by_rollup",
                        F.coalesce(F.col("vehicle_type_id").isin(MECHANIC_TYPE, ELECTRIC_TYPE), F.lit(False))))


def table_stats(stations: DataFrame, capacity: DataFrame) -> DataFrame:
    """Rows and declared columns of each whole base table."""
    def one(df, name, schema):
        return df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(schema.fields)).alias("column_count"))
    return one(stations, "stations", STATIONS).unionByName(one(capacity, "capacity", CAPACITY))


def column_profile(stations: DataFrame, capacity: DataFrame) -> DataFrame:
    """Declared type and non-null count of every column of both base tables, one scan each."""
    def one(df, name, schema):
        names = column_names(schema)
        counts = df.agg(*[F.count(F.col(c)).alias(c) for c in names])
        pairs = ", ".join(f"'{c}', '{type_name(schema[c].dataType)}', `{c}`" for c in names)
        return counts.selectExpr(
            f"'{name}' AS table_name",
            f"stack({len(names)}, {pairs}) AS (column_name, data_type, non_null_count)")
    return one(stations, "stations", STATIONS).unionByName(one(capacity, "capacity", CAPACITY))


def preview(capacity: DataFrame, n: int = 5) -> DataFrame:
    """The first rows in station, vehicle, load-time order: a distributed top-k, not a sort."""
    return capacity.orderBy(F.col("station_id").asc_nulls_first(), F.col("vehicle_id").asc_nulls_first(),
                            F.col("ingestion_time").asc_nulls_first()).limit(n)


DUPLICATE_LOADS_SQL = """
SELECT 'stations' AS table_name, ingestion_time, count(*) AS row_count, count(DISTINCT s) AS distinct_count
FROM (SELECT ingestion_time, (SELECT list_value(station_id, CAST(latitude AS VARCHAR), CAST(longitude AS VARCHAR),
       state_id, state_name, name, address, zip, city, network_id, network_name,
       CAST(is_virtual_station AS VARCHAR), CAST(capacity AS VARCHAR))) AS s FROM stations)
GROUP BY ingestion_time HAVING count(*) > count(DISTINCT s)
UNION ALL
SELECT 'capacity', ingestion_time, count(*), count(DISTINCT s)
FROM (SELECT ingestion_time, (SELECT list_value(station_id, vehicle_id, vehicle_name,
       CAST(vehicle_ebike_battery_level AS VARCHAR), vehicle_type_id, vehicle_type_name)) AS s FROM capacity)
GROUP BY ingestion_time HAVING count(*) > count(DISTINCT s)
"""

OFF_GRID_POLLS_SQL = """
SELECT ingestion_time, count(*) AS row_count, time_bucket(INTERVAL 5 MINUTE, ingestion_time) AS previous_mark
FROM capacity WHERE epoch_us(ingestion_time) % 300000000 <> 0 GROUP BY ingestion_time
"""

POLL_GAPS_SQL = """
WITH span AS (SELECT time_bucket(INTERVAL 5 MINUTE, min(ingestion_time)) AS lo,
                     time_bucket(INTERVAL 5 MINUTE, max(ingestion_time)) AS hi FROM capacity),
marks AS (SELECT unnest(generate_series(lo, hi, INTERVAL 5 MINUTE)) AS missing_mark FROM span)
SELECT missing_mark FROM marks WHERE missing_mark NOT IN (SELECT ingestion_time FROM capacity)
"""

UNKNOWN_STATION_VEHICLES_SQL = """
SELECT station_id, count(*) AS row_count, count(DISTINCT vehicle_id) AS distinct_vehicles,
       min(ingestion_time) AS first_seen, max(ingestion_time) AS last_seen
FROM capacity
WHERE station_id IS NOT NULL
  AND station_id NOT IN (SELECT station_id FROM stations WHERE station_id IS NOT NULL)
GROUP BY station_id
"""

VEHICLE_DOUBLE_PARKED_SQL = """
SELECT vehicle_id, ingestion_time, count(DISTINCT station_id) AS station_count,
       list_sort(list_distinct(list(station_id))) AS stations
FROM capacity WHERE vehicle_id IS NOT NULL AND station_id IS NOT NULL
GROUP BY vehicle_id, ingestion_time HAVING count(DISTINCT station_id) >= 2
"""

VEHICLE_TYPE_MIX_SQL = """
SELECT vehicle_type_id, vehicle_type_name, count(*) AS row_count, count(DISTINCT vehicle_id) AS distinct_vehicles,
       count(DISTINCT station_id) AS distinct_stations, coalesce(vehicle_type_id IN ('1', '2'), false) AS counted_by_rollup
FROM capacity GROUP BY vehicle_type_id, vehicle_type_name
"""

TABLE_STATS_SQL = """
SELECT 'stations' AS table_name, count(*) AS row_count, 14 AS column_count FROM stations
UNION ALL SELECT 'capacity', count(*), 7 FROM capacity
"""

COLUMN_PROFILE_SQL = """
SELECT 'stations' AS table_name, column_name, data_type, non_null_count FROM (
  SELECT unnest(['station_id','latitude','longitude','state_id','state_name','name','address','zip','city',
                 'network_id','network_name','is_virtual_station','capacity','ingestion_time']) AS column_name,
         unnest(['string','double','double','string','string','string','string','string','string',
                 'string','string','boolean','bigint','timestamp']) AS data_type,
         unnest([count(station_id), count(latitude), count(longitude), count(state_id), count(state_name),
                 count(name), count(address), count(zip), count(city), count(network_id), count(network_name),
                 count(is_virtual_station), count(capacity), count(ingestion_time)]) AS non_null_count
  FROM stations)
UNION ALL
SELECT 'capacity', column_name, data_type, non_null_count FROM (
  SELECT unnest(['station_id','vehicle_id','vehicle_name','vehicle_ebike_battery_level','vehicle_type_id',
                 'vehicle_type_name','ingestion_time']) AS column_name,
         unnest(['string','string','string','double','string','string','timestamp']) AS data_type,
         unnest([count(station_id), count(vehicle_id), count(vehicle_name), count(vehicle_ebike_battery_level),
                 count(vehicle_type_id), count(vehicle_type_name), count(ingestion_time)]) AS non_null_count
  FROM capacity)
"""
