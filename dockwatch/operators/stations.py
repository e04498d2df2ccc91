"""Station history: the current row of every station and the changes between loads.

Both reduce the history per (station, load time) first, so repeated loads and
a station listed many times collapse map-side before the per-station step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockwatch.schemas import STATIONS, column_names

# Attribute columns, and the order that breaks ties between rows of one load:
# name, then capacity, then state id, then the rest in table order.
ATTRIBUTES = [c for c in column_names(STATIONS) if c not in ("station_id", "ingestion_time")]
TIE_ORDER = ["name", "capacity", "state_id"] + [c for c in ATTRIBUTES if c not in ("name", "capacity", "state_id")]

# Columns whose changes between consecutive loads are recorded.
TRACKED = ["name", "state_id", "capacity", "is_virtual_station", "address"]


def latest_per_load(stations: DataFrame) -> DataFrame:
    """One row per station and load time: the row that sorts first in tie order (nulls first)."""
    return (stations.where(F.col("station_id").isNotNull())
            .groupBy("station_id", "ingestion_time")
            .agg(F.min(F.struct(*TIE_ORDER)).alias("attrs")))


def station_current(stations: DataFrame) -> DataFrame:
    """Each station's attributes from its latest load, with its first and last sighting."""
    per_load = latest_per_load(stations)
    current = per_load.groupBy("station_id").agg(
        F.max_by("attrs", "ingestion_time").alias("attrs"),
        F.min("ingestion_time").alias("first_seen"), F.max("ingestion_time").alias("last_seen"))
    return current.select("station_id", *[F.col(f"attrs.{c}").alias(c) for c in ATTRIBUTES],
                          "first_seen", "last_seen")


def _as_text(column: str) -> F.Column:
    return F.col(column).cast("string")


def station_changes(stations: DataFrame) -> DataFrame:
    """One row per tracked column that differs between consecutive loads listing a station.

    Loads at which a station has two different rows are ambiguous and skipped.
    """
    distinct_rows = stations.where(F.col("station_id").isNotNull()).distinct()
    per_load = (distinct_rows.groupBy("station_id", "ingestion_time")
                .agg(F.count(F.lit(1)).alias("versions"),
                     F.first(F.struct(*[_as_text(c).alias(c) for c in TRACKED])).alias("v"))
                .where(F.col("versions") == 1))
    w = Window.partitionBy("station_id").orderBy("ingestion_time")
    paired = per_load.select("station_id", "ingestion_time", "v",
                             F.lag("ingestion_time").over(w).alias("previous_load"),
                             F.lag("v").over(w).alias("p")).where(F.col("previous_load").isNotNull())
    changes = F.array(*[
        F.when(~F.col(f"p.{c}").eqNullSafe(F.col(f"v.{c}")),
               F.struct(F.lit(c).alias("column_name"), F.col(f"p.{c}").alias("old_value"),
                        F.col(f"v.{c}").alias("new_value")))
        for c in TRACKED])
    return (paired.select("station_id", F.col("ingestion_time").alias("changed_at"), "previous_load",
                          F.explode(F.filter(changes, lambda x: x.isNotNull())).alias("c"))
            .select("station_id", "changed_at", "previous_load", "c.column_name", "c.old_value", "c.new_value"))


def station_capacity_changes(stations: DataFrame) -> DataFrame:
    """Intervals over which each station's dock count held; the last one is open.

    The docks at a load are the largest capacity listed for the station there. Loads that do not list
    the station change nothing.
    """
    loads = (stations.where(F.col("station_id").isNotNull())
             .groupBy("station_id", "ingestion_time").agg(F.max("capacity").alias("docks")))
    w = Window.partitionBy("station_id").orderBy("ingestion_time")
    starts = (loads.withColumn("before", F.lag(F.struct("docks")).over(w))
              .where(F.col("before").isNull() | ~F.col("before.docks").eqNullSafe(F.col("docks"))))
    return starts.select("station_id", F.col("ingestion_time").alias("valid_from"),
                         F.lead("ingestion_time").over(w).alias("valid_to"), "docks")


STATION_CAPACITY_CHANGES_SQL = """
WITH loads AS (SELECT station_id, ingestion_time, max(capacity) AS docks FROM stations
               WHERE station_id IS NOT NULL GROUP BY ALL),
starts AS (SELECT * FROM loads
           QUALIFY docks IS DISTINCT FROM lag(docks) OVER (PARTITION BY station_id ORDER BY ingestion_time))
SELECT station_id, ingestion_time AS valid_from,
       lead(ingestion_time) OVER (PARTITION BY station_id ORDER BY ingestion_time) AS valid_to, docks
FROM starts
"""

STATION_CURRENT_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY ingestion_time DESC,
           name ASC NULLS FIRST, capacity ASC NULLS FIRST, state_id ASC NULLS FIRST, latitude ASC NULLS FIRST,
           longitude ASC NULLS FIRST, state_name ASC NULLS FIRST, address ASC NULLS FIRST, zip ASC NULLS FIRST,
           city ASC NULLS FIRST, network_id ASC NULLS FIRST, network_name ASC NULLS FIRST,
           is_virtual_station ASC NULLS FIRST) AS rn,
         min(ingestion_time) OVER (PARTITION BY station_id) AS first_seen,
         max(ingestion_time) OVER (PARTITION BY station_id) AS last_seen
  FROM stations WHERE station_id IS NOT NULL)
SELECT station_id, latitude, longitude, state_id, state_name, name, address, zip, city, network_id, network_name,
       is_virtual_station, capacity, first_seen, last_seen
FROM ranked WHERE rn = 1
"""

STATION_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT * FROM stations WHERE station_id IS NOT NULL),
one AS (SELECT station_id, ingestion_time, any_value(name) AS name, any_value(state_id) AS state_id,
               any_value(CAST(capacity AS VARCHAR)) AS capacity,
               any_value(CASE WHEN is_virtual_station THEN 'true' WHEN NOT is_virtual_station THEN 'false' END) AS is_virtual_station,
               any_value(address) AS address
        FROM d GROUP BY station_id, ingestion_time HAVING count(*) = 1),
p AS (SELECT *, lag(ingestion_time) OVER w AS previous_load, lag(name) OVER w AS p_name,
             lag(state_id) OVER w AS p_state_id, lag(capacity) OVER w AS p_capacity,
             lag(is_virtual_station) OVER w AS p_is_virtual_station, lag(address) OVER w AS p_address
      FROM one WINDOW w AS (PARTITION BY station_id ORDER BY ingestion_time))
SELECT station_id, ingestion_time AS changed_at, previous_load, column_name, old_value, new_value FROM (
  SELECT station_id, ingestion_time, previous_load, 'name' AS column_name, p_name AS old_value, name AS new_value FROM p WHERE previous_load IS NOT NULL AND p_name IS DISTINCT FROM name
  UNION ALL SELECT station_id, ingestion_time, previous_load, 'state_id', p_state_id, state_id FROM p WHERE previous_load IS NOT NULL AND p_state_id IS DISTINCT FROM state_id
  UNION ALL SELECT station_id, ingestion_time, previous_load, 'capacity', p_capacity, capacity FROM p WHERE previous_load IS NOT NULL AND p_capacity IS DISTINCT FROM capacity
  UNION ALL SELECT station_id, ingestion_time, previous_load, 'is_virtual_station', p_is_virtual_station, is_virtual_station FROM p WHERE previous_load IS NOT NULL AND p_is_virtual_station IS DISTINCT FROM is_virtual_station
  UNION ALL SELECT station_id, ingestion_time, previous_load, 'address', p_address, address FROM p WHERE previous_load IS NOT NULL AND p_address IS DISTINCT FROM address)
"""
