"""The two loads: check landed polls, then flatten the accepted ones into table rows.

A poll is checked and flattened from one parse of its body. The checks follow
the loads' rules: a stations load needs every station to carry state, network,
the virtual flag and capacity; a capacity load needs every station to carry a
vehicles array and every vehicle a type. A poll that breaks a rule gives no
rows at all and is listed with its reasons instead, so an outage can never
look like an empty station.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwatch.functions import snapshot as snap
from dockwatch.functions.timekeys import utc
from dockwatch.schemas import SNAPSHOT_FOR_CAPACITY, SNAPSHOT_FOR_STATIONS

# Polls may carry this column: how many calls load each of them, 1 without it.
CALLS = "calls"

_SCHEMAS = {"stations": SNAPSHOT_FOR_STATIONS, "capacity": SNAPSHOT_FOR_CAPACITY}


def for_each_call(rows: DataFrame) -> DataFrame:
    """Each row once for every call that its ``calls`` counts; rows without that column stay as they are."""
    if CALLS not in rows.columns:
        return rows
    return rows.withColumn("call", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col(CALLS)))).drop("call", CALLS)


def check_polls(polls: DataFrame, mode: str, clock: datetime | None = None) -> DataFrame:
    """Parse each landed row once for a load and attach the rules it breaks.

    Rows are stamped with the minute of ``clock``, or else of the poll's own fetch time.
    """
    snap.rules_for(mode)
    parsed = snap.parse_bodies(polls, _SCHEMAS[mode]).withColumn(
        "ingestion_time", snap.load_time(F.col("fetched_at") if clock is None else F.lit(utc(clock))))
    flags = snap.rule_flags(F.col("status"), F.col("is_object"), F.col("stations"))
    return parsed.select("url", "fetched_at", "ingestion_time", "stations",
                         snap.broken_rules(flags, mode).alias("reasons"), *_calls(polls))


def _calls(polls: DataFrame) -> list[str]:
    return [CALLS] if CALLS in polls.columns else []


def accepted_rows(checked: DataFrame, mode: str) -> DataFrame:
    """Flat table rows of the polls that break no rule, once for each call. Only flat rows are repeated, never bodies."""
    calls = _calls(checked)
    good = checked.where(F.size("reasons") == 0)
    stations = good.select("ingestion_time", *calls, F.explode("stations").alias("s"))
    if mode == "stations":
        return for_each_call(stations.select(*snap.station_columns(F.col("s")), "ingestion_time", *calls))
    vehicles = stations.select("ingestion_time", *calls, F.col("s.id").alias("sid"), F.explode("s.vehicles").alias("v"))
    return for_each_call(vehicles.select(*snap.vehicle_columns(F.col("sid"), F.col("v")), "ingestion_time", *calls))


def loaded_rows(checked: DataFrame, mode: str) -> DataFrame:
    """Per landed row: how many table rows it gives, none when it breaks a rule."""
    rows = F.size("stations").cast("bigint") if mode == "stations" else snap.vehicle_total(F.col("stations"))
    return for_each_call(checked.select(
        "url", "fetched_at", "ingestion_time", *_calls(checked),
        F.when(F.size("reasons") == 0, rows).otherwise(F.lit(0)).cast("bigint").alias("loaded_rows")))


def rejected_polls(checked: DataFrame) -> DataFrame:
    """One row per rejected poll and reason, once for each call."""
    return for_each_call(checked.where(F.size("reasons") > 0)
                         .select("url", "fetched_at", *_calls(checked), F.explode("reasons").alias("reason")))


def rejections(rejected: dict[str, DataFrame]) -> DataFrame:
    """The lists of rejected polls of several loads as one: a row per load and poll, with all its reasons."""
    listed = [rows.select(F.lit(load).alias("load"), "url", "fetched_at", "reason") for load, rows in rejected.items()]
    return (reduce(DataFrame.unionByName, listed).groupBy("load", "url", "fetched_at")
            .agg(F.sort_array(F.collect_set("reason")).alias("reasons")))


def stations_load(polls: DataFrame) -> DataFrame:
    """Station rows of every poll a stations load accepts."""
    return accepted_rows(check_polls(polls, "stations"), "stations")


def capacity_load(polls: DataFrame) -> DataFrame:
    """Vehicle rows of every poll a capacity load accepts."""
    return accepted_rows(check_polls(polls, "capacity"), "capacity")


_GOOD = """
WITH p AS (
  SELECT url, fetched_at, body FROM feed_polls
  WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.stations') = 'ARRAY'),
s AS (SELECT url, fetched_at, body, unnest(json_extract(body, '$.stations[*]')) AS s FROM p)
"""

# Polls whose every station has state, network, virtual flag and capacity.
ETL_STATIONS_SQL = _GOOD + """,
bad AS (SELECT DISTINCT url, fetched_at FROM s
        WHERE coalesce(json_type(s, '$.state'), 'NULL') <> 'OBJECT'
           OR coalesce(json_type(s, '$.network'), 'NULL') <> 'OBJECT'
           OR coalesce(json_type(s, '$.is_virtual_station'), 'NULL') = 'NULL'
           OR coalesce(json_type(s, '$.capacity'), 'NULL') = 'NULL')
SELECT s->>'id' AS station_id, (s->>'latitude')::DOUBLE AS latitude, (s->>'longitude')::DOUBLE AS longitude,
       s->'state'->>'id' AS state_id, s->'state'->>'name' AS state_name, s->>'name' AS name,
       s->>'address' AS address, s->>'zip' AS zip, s->>'city' AS city,
       s->'network'->>'id' AS network_id, s->'network'->>'name' AS network_name,
       (s->>'is_virtual_station')::BOOLEAN AS is_virtual_station, (s->>'capacity')::BIGINT AS capacity,
       date_trunc('minute', fetched_at) AS ingestion_time
FROM s WHERE NOT EXISTS (SELECT 1 FROM bad WHERE bad.fetched_at = s.fetched_at AND bad.url = s.url)
"""

# Polls whose every station has a vehicles array and every vehicle a type.
ETL_CAPACITY_SQL = _GOOD + """,
v AS (SELECT url, fetched_at, s->>'id' AS station_id, unnest(json_extract(s, '$.vehicles[*]')) AS v
      FROM s WHERE json_type(s, '$.vehicles') = 'ARRAY'),
bad AS (SELECT DISTINCT url, fetched_at FROM s WHERE coalesce(json_type(s, '$.vehicles'), 'NULL') <> 'ARRAY'
        UNION SELECT DISTINCT url, fetched_at FROM v WHERE coalesce(json_type(v, '$.type'), 'NULL') <> 'OBJECT')
SELECT station_id, v->>'id' AS vehicle_id, v->>'name' AS vehicle_name,
       (v->>'ebike_battery_level')::DOUBLE AS vehicle_ebike_battery_level,
       v->'type'->>'id' AS vehicle_type_id, v->'type'->>'name' AS vehicle_type_name,
       date_trunc('minute', fetched_at) AS ingestion_time
FROM v WHERE NOT EXISTS (SELECT 1 FROM bad WHERE bad.fetched_at = v.fetched_at AND bad.url = v.url)
"""
