"""Where riders and trucks find bikes at the latest load: the nearest stocked station, and a carrying plan."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockwatch.operators.availability import ELECTRIC_TYPE, MECHANIC_TYPE, counted_rows
from dockwatch.operators.stations import station_current

EARTH_RADIUS_M = 6_371_000.0
ACTIVE_STATE = "1"
# Cubes that space is cut into have edges of four earth radii at level 0 and half as much at each next one,
# down to about 400 m.
LEVELS = 17


def latest_load(capacity: DataFrame) -> DataFrame:
    return capacity.where(F.col("ingestion_time") == capacity.agg(F.max("ingestion_time")).scalar())


def angle(latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column) -> Column:
    """Great-circle angle between two places given in degrees."""
    north = F.sin(F.radians(other_latitude - latitude) / 2)
    east = F.sin(F.radians(other_longitude - longitude) / 2)
    share = north * north + F.cos(F.radians(latitude)) * F.cos(F.radians(other_latitude)) * east * east
    return 2 * F.asin(F.sqrt(F.least(F.lit(1.0), share)))


def _scaled(level: Column) -> list[Column]:
    return [F.col(axis) * F.pow(F.lit(2.0), level) / 4 for axis in ("x", "y", "z")]


def _cube(level: Column) -> Column:
    return F.array(*[F.floor(v) for v in _scaled(level)])


def _cubes_around(level: Column) -> Column:
    """The eight cubes that hold everything within half an edge of a point."""
    low = [F.floor(v - 0.5) for v in _scaled(level)]
    return F.array(*[F.array(*[v + step for v, step in zip(low, steps)]) for steps in product((0, 1), repeat=3)])


def nearest_bikes(stations: DataFrame, capacity: DataFrame) -> DataFrame:
    """For each station without a bike at the latest load, the nearest one with bikes.

    Stations are points in space, in cubes of many sizes. One stocked place of each cube nearby bounds
    the distance; the nearest station then lies in the cubes around a ball of that radius, so no
    station is compared with all others.
    """
    bikes = latest_load(capacity).where(counted_rows(capacity)).groupBy("station_id").agg(
        F.count(F.lit(1)).alias("bikes"))
    lat, lon = F.radians("latitude"), F.radians("longitude")
    places = (station_current(stations).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
              .select("station_id", "latitude", "longitude", (F.cos(lat) * F.cos(lon)).alias("x"),
                      (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"))
              .join(bikes, "station_id", "left"))
    levels = F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))).alias("level")
    stocked = (places.where(F.col("bikes").isNotNull()).groupBy("latitude", "longitude", "x", "y", "z")
               .agg(F.min(F.struct("station_id", "bikes")).alias("station"))
               .select("*", levels)
               .select(F.col("latitude").alias("to_latitude"), F.col("longitude").alias("to_longitude"), "station",
                       "level", _cube(F.col("level")).alias("cube")))
    empty = places.where(F.col("bikes").isNull()).drop("bikes")
    apart = angle(F.col("latitude"), F.col("longitude"), F.col("to_latitude"), F.col("to_longitude"))

    one_each = (stocked.groupBy("level", "cube").agg(F.min(F.struct("to_latitude", "to_longitude")).alias("place"))
                .select("level", "cube", "place.*"))
    bounded = (empty.select("*", levels).select("*", F.explode(_cubes_around(F.col("level"))).alias("cube"))
               .join(one_each, ["level", "cube"])
               .groupBy(*empty.columns).agg(F.min(apart).alias("bound")))
    # The smallest cubes whose half edge is at least the bound, with room for rounding.
    fit = F.floor(F.log2(2 / (F.col("bound") * 1.001 + 1e-9))).cast("int")
    found = (bounded.withColumn("level", F.greatest(F.lit(0), F.least(F.lit(LEVELS - 1), fit)))
             .select("*", F.explode(_cubes_around(F.col("level"))).alias("cube"))
             .join(stocked, ["level", "cube"])
             .groupBy("station_id").agg(F.min(F.struct(apart.alias("angle"), "station")).alias("nearest")))
    return empty.join(found, "station_id", "left").select(
        "station_id", F.col("nearest.station.station_id").alias("nearest_station_id"),
        (F.col("nearest.angle") * EARTH_RADIUS_M).alias("distance_m"), F.col("nearest.station.bikes").alias("nearest_bikes"))


def rebalancing_plan(stations: DataFrame, capacity: DataFrame, full_share: float = 0.8) -> DataFrame:
    """Which bikes to carry from full to empty stations of each network, one row per bike.

    At the latest load, an active station with ``full_share`` of its docks taken gives bikes until half its
    docks are free; one without bikes takes them until half its free docks are used. Both sides are served
    from south to north, which keeps most trips short. Bikes without a taker stay where they are.
    """
    parked = (latest_load(capacity).where(F.col("vehicle_id").isNotNull() & F.col("station_id").isNotNull())
              .groupBy("vehicle_id").agg(F.min(F.struct("station_id", "vehicle_type_id")).alias("v"))
              .select("vehicle_id", "v.*"))
    is_bike = F.coalesce(F.col("vehicle_type_id").isin(MECHANIC_TYPE, ELECTRIC_TYPE), F.lit(False))
    stock = parked.groupBy("station_id").agg(F.count(F.lit(1)).alias("vehicles"), F.count_if(is_bike).alias("bikes"))
    docks = F.col("capacity")
    active = (station_current(stations)
              .where((F.col("state_id") == ACTIVE_STATE) & (docks > 0) & F.col("network_id").isNotNull())
              .join(stock, "station_id", "left").fillna(0, ["vehicles", "bikes"]))
    spare = F.when(F.col("vehicles") >= full_share * docks, F.least("bikes", F.col("vehicles") - F.floor(docks / 2)))
    wanted = F.when(F.col("bikes") == 0, F.ceil((docks - F.col("vehicles")) / 2))
    order = Window.partitionBy("network_id").orderBy("latitude", "station_id").rowsBetween(Window.unboundedPreceding, 0)

    def queue(amount: Column) -> DataFrame:
        some = active.withColumn("amount", amount).where(F.col("amount") > 0)
        return some.select("network_id", "station_id", "amount", (F.sum("amount").over(order) - F.col("amount")).alias("ahead"))

    in_station = Window.partitionBy("station_id").orderBy("vehicle_id")
    given = (parked.where(is_bike).withColumn("i", F.row_number().over(in_station)).join(queue(spare), "station_id")
             .where(F.col("i") <= F.col("amount"))
             .select("network_id", (F.col("ahead") + F.col("i")).alias("n"), "vehicle_id", "vehicle_type_id",
                     F.col("station_id").alias("from_station_id")))
    taken = (queue(wanted).select("*", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("amount"))).alias("i"))
             .select("network_id", (F.col("ahead") + F.col("i")).alias("n"), F.col("station_id").alias("to_station_id")))
    return given.join(taken, ["network_id", "n"]).select(
        "network_id", "vehicle_id", "vehicle_type_id", "from_station_id", "to_station_id")


# Every station without bikes against every station with some.
NEAREST_BIKES_SQL = """
WITH here AS (SELECT station_id, arg_max({'lat': latitude, 'lon': longitude},
                                         (ingestion_time, -row_order)) AS p
              FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY name NULLS FIRST, capacity NULLS FIRST,
                           state_id NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST) AS row_order FROM stations)
              WHERE station_id IS NOT NULL GROUP BY station_id),
bikes AS (SELECT station_id, count(*) AS n FROM capacity
          WHERE vehicle_type_id IN ('1', '2') AND ingestion_time = (SELECT max(ingestion_time) FROM capacity) GROUP BY station_id),
places AS (SELECT station_id, radians(p.lat) AS lat, radians(p.lon) AS lon, n FROM here LEFT JOIN bikes USING (station_id)
           WHERE p.lat IS NOT NULL AND p.lon IS NOT NULL)
SELECT a.station_id, b.station_id AS nearest_station_id,
       2 * 6371000 * asin(sqrt(pow(sin((b.lat - a.lat) / 2), 2)
                               + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2))) AS distance_m,
       b.n AS nearest_bikes
FROM places a LEFT JOIN places b ON b.n IS NOT NULL
WHERE a.n IS NULL
QUALIFY row_number() OVER (PARTITION BY a.station_id ORDER BY distance_m, b.station_id) = 1
"""
