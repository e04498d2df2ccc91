"""Column expressions over landed feed bodies: parse, inspect and check a snapshot.

A body is parsed with ``from_json`` against a schema narrowed to what the
caller reads, so the JSON reader skips everything else. ``from_json`` is
lenient (a body ``{"error": ...}`` parses to a null ``stations``), so the
checks below are explicit and decide which polls a load accepts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockwatch.schemas import STATION_RAW, VEHICLE_RAW

GOOD_STATUS = 200

# Rules a landed poll can break, per load. Shared rules come first.
COMMON_RULES = ["not_200", "not_json", "no_stations"]
STATIONS_RULES = ["state_missing", "network_missing", "virtual_missing", "capacity_missing"]
CAPACITY_RULES = ["vehicles_missing", "type_missing"]
LOAD_MODES = ("stations", "capacity")

# What each load needs to check, in one narrow parse schema.
_CHECK_STATION = T.StructType([
    T.StructField("state", STATION_RAW["state"].dataType),
    T.StructField("network", STATION_RAW["network"].dataType),
    T.StructField("is_virtual_station", T.BooleanType()),
    T.StructField("capacity", T.DoubleType()),
    T.StructField("vehicles", T.ArrayType(T.StructType([VEHICLE_RAW["type"]]))),
])
SNAPSHOT_FOR_CHECKS = T.StructType([T.StructField("stations", T.ArrayType(_CHECK_STATION))])


# Strict JSON: no names in single quotes, no NaN.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _closed_by(body: Column) -> Column:
    """Text that follows a body where it ends. It depends on the body, which so cannot hold it."""
    return F.xxhash64(body).cast("string")


def _parse_alone(body: Column, schema: T.StructType) -> Column:
    """A body parsed as the first of two elements of an array, the second of which says that the first has ended.

    Spark's reader stops at the end of the first value and would take no notice of what follows.
    """
    element = T.StructType([*schema.fields, T.StructField("closed_by", T.StringType())])
    text = F.concat(F.lit("["), body, F.lit(',{"closed_by":"'), _closed_by(body), F.lit('"}]'))
    return F.from_json(text, T.ArrayType(element), _STRICT)


def _is_whole(parts: Column, body: Column) -> Column:
    last = F.get(parts, F.lit(1))["closed_by"]
    return F.coalesce((F.size(parts) == 2) & F.get(parts, F.lit(0)).isNotNull() & (last == _closed_by(body)), F.lit(False))


def is_json_object(body: Column) -> Column:
    """True when the whole text is one JSON object. Repeated keys are allowed, as JSON does."""
    return _is_whole(_parse_alone(body, T.StructType([])), body)


def parse_bodies(polls: DataFrame, schema: T.StructType) -> DataFrame:
    """``polls`` with ``is_object``, whether the whole body is one JSON object, and its ``stations``.

    Each body is parsed once. ``stations`` is null when the object has none, or no array of that name.
    """
    parsed = polls.withColumn("parts", _parse_alone(F.col("body"), schema))
    return (parsed.withColumn("is_object", _is_whole(F.col("parts"), F.col("body")))
            .withColumn("stations", F.when(F.col("is_object"), F.get("parts", F.lit(0))["stations"])).drop("parts"))


def station_vehicle_count(station: Column) -> Column:
    return F.when(station["vehicles"].isNull(), F.lit(0)).otherwise(F.size(station["vehicles"]))


def vehicle_total(stations: Column) -> Column:
    """Sum of the sizes of the stations' vehicles arrays; a missing one counts 0."""
    return F.aggregate(stations, F.lit(0).cast("bigint"),
                       lambda acc, s: acc + station_vehicle_count(s).cast("bigint"))


def _any(stations: Column, predicate) -> Column:
    return F.coalesce(F.exists(stations, predicate), F.lit(False))


def rule_flags(status: Column, is_object: Column, stations: Column) -> dict:
    """Each rule as a function giving its boolean column.

    ``stations`` must carry the fields the rules of the chosen load read; rules
    are only built when asked for, so a narrow parse schema is enough.
    """
    has_array = is_object & stations.isNotNull()

    def any_station(predicate):
        return lambda: has_array & _any(stations, predicate)

    return {
        "not_200": lambda: F.coalesce(status != GOOD_STATUS, F.lit(True)),
        "not_json": lambda: ~is_object,
        "no_stations": lambda: is_object & stations.isNull(),
        "state_missing": any_station(lambda s: s["state"].isNull()),
        "network_missing": any_station(lambda s: s["network"].isNull()),
        "virtual_missing": any_station(lambda s: s["is_virtual_station"].isNull()),
        "capacity_missing": any_station(lambda s: s["capacity"].isNull()),
        "vehicles_missing": any_station(lambda s: s["vehicles"].isNull()),
        "type_missing": any_station(lambda s: F.coalesce(
            F.exists(s["vehicles"], lambda v: v["type"].isNull()), F.lit(False))),
    }


def rules_for(mode: str) -> list[str]:
    if mode == "stations":
        return COMMON_RULES + STATIONS_RULES
    if mode == "capacity":
        return COMMON_RULES + CAPACITY_RULES
    raise ValueError(f"unknown load mode {mode!r}; expected one of {LOAD_MODES}")


def broken_rules(flags: dict, mode: str) -> Column:
    """Array of the rule names a poll breaks for one load (empty when it is valid)."""
    names = rules_for(mode)
    return F.filter(F.array(*[F.when(flags[n](), F.lit(n)) for n in names]), lambda r: r.isNotNull())


def load_time(fetched_at: Column) -> Column:
    """Load time of a poll: its fetch clock truncated to the minute."""
    return F.date_trunc("minute", fetched_at)


def station_columns(s: Column) -> list[Column]:
    """A raw station struct as the 13 flat attribute columns of the stations table."""
    return [
        s["id"].alias("station_id"), s["latitude"].alias("latitude"), s["longitude"].alias("longitude"),
        s["state"]["id"].alias("state_id"), s["state"]["name"].alias("state_name"),
        s["name"].alias("name"), s["address"].alias("address"), s["zip"].alias("zip"),
        s["city"].alias("city"), s["network"]["id"].alias("network_id"),
        s["network"]["name"].alias("network_name"), s["is_virtual_station"].alias("is_virtual_station"),
        s["capacity"].cast("bigint").alias("capacity"),
    ]


def vehicle_columns(station_id: Column, v: Column) -> list[Column]:
    """A raw vehicle struct as the 6 flat attribute columns of the capacity table."""
    return [
        station_id.alias("station_id"), v["id"].alias("vehicle_id"), v["name"].alias("vehicle_name"),
        v["ebike_battery_level"].alias("vehicle_ebike_battery_level"),
        v["type"]["id"].alias("vehicle_type_id"), v["type"]["name"].alias("vehicle_type_name"),
    ]


def is_good_snapshot() -> Column:
    """Of parsed polls, those a load can read: status 200 and an object body with a stations array."""
    return F.coalesce((F.col("status") == GOOD_STATUS) & F.col("stations").isNotNull(), F.lit(False))
