"""Declared schemas of the base tables, the landed polls and the raw snapshot."""

from __future__ import annotations

from pyspark.sql import types as T

# One row per station per stations load.
STATIONS = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("state_id", T.StringType()),
    T.StructField("state_name", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("zip", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("network_id", T.StringType()),
    T.StructField("network_name", T.StringType()),
    T.StructField("is_virtual_station", T.BooleanType()),
    T.StructField("capacity", T.LongType()),
    T.StructField("ingestion_time", T.TimestampType()),
])

# One row per parked vehicle per capacity load.
CAPACITY = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("vehicle_name", T.StringType()),
    T.StructField("vehicle_ebike_battery_level", T.DoubleType()),
    T.StructField("vehicle_type_id", T.StringType()),
    T.StructField("vehicle_type_name", T.StringType()),
    T.StructField("ingestion_time", T.TimestampType()),
])

# One row per landed feed answer.
FEED_POLLS = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

# Registry of polled feeds.
FEEDS = T.StructType([
    T.StructField("feed_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("network_id", T.StringType()),
    T.StructField("network_name", T.StringType()),
    T.StructField("active", T.BooleanType()),
    T.StructField("added_at", T.TimestampType()),
])

# Calls of the load entry point.
ETL_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

# The availability table: zero-filled counts per station and five-minute mark.
AVAILABILITY = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("ingestion_time", T.TimestampType()),
    T.StructField("nb_bikes_available_mechanic", T.LongType()),
    T.StructField("nb_bikes_available_electric", T.LongType()),
    T.StructField("nb_bikes_available", T.LongType()),
])

TABLE_SCHEMAS = {
    "stations": STATIONS,
    "capacity": CAPACITY,
    "capacity_late": CAPACITY,
    "feed_polls": FEED_POLLS,
    "feeds": FEEDS,
    "etl_requests": ETL_REQUESTS,
}

# Ids are kept as text whatever JSON type the feed used, so that a number 10
# and a string "10" both read as "10".
_ID = T.StringType()
_TYPED_REF = T.StructType([T.StructField("id", _ID), T.StructField("name", T.StringType())])

VEHICLE_RAW = T.StructType([
    T.StructField("id", _ID),
    T.StructField("name", T.StringType()),
    T.StructField("ebike_battery_level", T.DoubleType()),
    T.StructField("type", _TYPED_REF),
])

STATION_RAW = T.StructType([
    T.StructField("id", _ID),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("state", _TYPED_REF),
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("zip", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("network", _TYPED_REF),
    T.StructField("is_virtual_station", T.BooleanType()),
    T.StructField("capacity", T.DoubleType()),  # some feeds send 20.0 for 20
    T.StructField("vehicles", T.ArrayType(VEHICLE_RAW)),
])

def _narrow_station(keep: list[str]) -> T.StructType:
    return T.StructType([f for f in STATION_RAW.fields if f.name in keep])


# Narrow parse schemas per load: the JSON reader skips what it is not asked for.
SNAPSHOT_FOR_STATIONS = T.StructType([T.StructField("stations", T.ArrayType(_narrow_station(
    [f.name for f in STATION_RAW.fields if f.name != "vehicles"])))])
SNAPSHOT_FOR_CAPACITY = T.StructType([T.StructField("stations", T.ArrayType(_narrow_station(["id", "vehicles"])))])
SNAPSHOT_FOR_COUNTS = T.StructType([T.StructField("stations", T.ArrayType(T.StructType([
    T.StructField("vehicles", T.ArrayType(T.StructType([T.StructField("id", _ID)])))])))])


def column_names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]


def type_name(data_type: T.DataType) -> str:
    """Short SQL name of a column type, as reported in profiles."""
    return data_type.simpleString()
