"""Landed polls: inspect, key, check and flatten raw snapshots.

Every operator works row by row on the landed bodies, so it parallelises
across polls with no shuffle; only the distinct and de-duplicating reports
shuffle, and then only small per-poll rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwatch.functions import snapshot as snap
from dockwatch.functions.timekeys import ingestion_keys as time_keys
from dockwatch.schemas import SNAPSHOT_FOR_CAPACITY, SNAPSHOT_FOR_COUNTS, SNAPSHOT_FOR_STATIONS


def snapshot_scan(polls: DataFrame) -> DataFrame:
    """Per landed row: whether the body is a JSON object, and its station and vehicle counts."""
    return snap.parse_bodies(polls, SNAPSHOT_FOR_COUNTS).select(
        "url", "fetched_at", "status", F.col("is_object").alias("parsed"),
        F.size("stations").cast("bigint").alias("station_count"),
        snap.vehicle_total(F.col("stations")).alias("vehicle_count"))


def snapshot_top_keys(polls: DataFrame) -> DataFrame:
    """Top-level keys of each body that is a JSON object, once per poll and key."""
    return (polls.where(snap.is_json_object(F.col("body")))
            .select("url", "fetched_at", F.explode(F.json_object_keys("body")).alias("key_name")).distinct())


def ingestion_keys(polls: DataFrame) -> DataFrame:
    """Per distinct poll: load time, date/hour/minute keys and the raw storage path."""
    keys = time_keys(F.col("fetched_at"))
    return (polls.select("url", "fetched_at").distinct()
            .select("url", "fetched_at", *[c.alias(n) for n, c in keys.items()]))


def _parsed(polls: DataFrame, schema) -> DataFrame:
    return snap.parse_bodies(polls, schema).select(
        "url", "fetched_at", "status", snap.load_time(F.col("fetched_at")).alias("ingestion_time"), "is_object", "stations")


def flatten_stations(polls: DataFrame) -> DataFrame:
    """Every station element of every good-status object body, nothing rejected."""
    parsed = _parsed(polls.where(F.col("status") == snap.GOOD_STATUS), SNAPSHOT_FOR_STATIONS)
    rows = parsed.where(F.col("stations").isNotNull())
    return (rows.select("ingestion_time", F.explode("stations").alias("s"))
            .select(*snap.station_columns(F.col("s")), "ingestion_time"))


def flatten_vehicles(polls: DataFrame) -> DataFrame:
    """Every vehicle element of every station of every good-status object body."""
    parsed = _parsed(polls.where(F.col("status") == snap.GOOD_STATUS), SNAPSHOT_FOR_CAPACITY)
    rows = parsed.where(F.col("stations").isNotNull())
    stations = rows.select("ingestion_time", F.explode("stations").alias("s"))
    return (stations.select("ingestion_time", F.col("s.id").alias("sid"), F.explode("s.vehicles").alias("v"))
            .select(*snap.vehicle_columns(F.col("sid"), F.col("v")), "ingestion_time"))


def checked_polls(polls: DataFrame) -> DataFrame:
    """Each landed row with the rules it breaks for each load (parsed once)."""
    parsed = _parsed(polls, snap.SNAPSHOT_FOR_CHECKS)
    flags = snap.rule_flags(F.col("status"), F.col("is_object"), F.col("stations"))
    return parsed.select(
        "url", "fetched_at",
        snap.broken_rules(flags, "stations").alias("stations_rules"),
        snap.broken_rules(flags, "capacity").alias("capacity_rules"))


def snapshot_violations(polls: DataFrame) -> DataFrame:
    """One row per poll, load mode and rule the poll breaks for that load."""
    checked = checked_polls(polls)
    per_mode = checked.select(
        "url", "fetched_at",
        F.explode(F.array(
            F.struct(F.lit("stations").alias("mode"), F.col("stations_rules").alias("rules")),
            F.struct(F.lit("capacity").alias("mode"), F.col("capacity_rules").alias("rules")))).alias("m"))
    return (per_mode.select("url", "fetched_at", F.col("m.mode").alias("mode"),
                            F.explode("m.rules").alias("rule"))
            .distinct())


def latest_per_hour(polls: DataFrame) -> DataFrame:
    """The last body fetched per feed and hour: what hour-keyed storage would have kept.

    Each task keeps its own latest body per feed and hour, so at most that one is shuffled.
    """
    latest = polls.groupBy("url", F.date_trunc("hour", "fetched_at").alias("fetch_hour")).agg(
        F.max_by(F.struct("status", "body", "fetched_at"), "fetched_at").alias("poll"))
    return latest.select("url", "fetch_hour", "poll.*")


def landing_rows(polls: DataFrame) -> DataFrame:
    """Landed rows keyed by UTC fetch date and hour, bodies unchanged."""
    return polls.select("url", "status", "body", "fetched_at",
                        F.to_date("fetched_at").alias("ingestion_date"),
                        F.hour("fetched_at").alias("ingestion_hour"))


SNAPSHOT_SCAN_SQL = """
SELECT url, fetched_at, status,
       coalesce(json_type(body) = 'OBJECT', false) AS parsed,
       CASE WHEN json_type(body) = 'OBJECT' AND json_type(body, '$.stations') = 'ARRAY'
            THEN json_array_length(body, '$.stations') END::BIGINT AS station_count,
       CASE WHEN json_type(body) = 'OBJECT' AND json_type(body, '$.stations') = 'ARRAY'
            THEN coalesce((SELECT sum(CASE WHEN json_type(s, '$.vehicles') = 'ARRAY'
                                           THEN json_array_length(s, '$.vehicles') ELSE 0 END)
                           FROM (SELECT unnest(json_extract(body, '$.stations[*]')) AS s)), 0) END::BIGINT AS vehicle_count
FROM (SELECT url, fetched_at, status, CASE WHEN json_valid(body) THEN body END AS body FROM feed_polls)
"""

SNAPSHOT_TOP_KEYS_SQL = """
SELECT DISTINCT url, fetched_at, unnest(json_keys(body)) AS key_name
FROM feed_polls WHERE json_valid(body) AND json_type(body) = 'OBJECT'
"""

INGESTION_KEYS_SQL = """
SELECT url, fetched_at, date_trunc('minute', fetched_at) AS ingestion_time,
       strftime(fetched_at, '%Y-%m-%d') AS ingestion_ymd,
       strftime(fetched_at, '%H:00:00') AS ingestion_hour,
       strftime(fetched_at, '%H:%M:00') AS ingestion_minute,
       'raw_data/' || strftime(fetched_at, '%Y-%m-%d') || '/' || strftime(fetched_at, '%H:00:00') || '/data.json' AS raw_path
FROM (SELECT DISTINCT url, fetched_at FROM feed_polls)
"""

# Station elements of good-status object bodies.
FLATTEN_STATIONS_SQL = """
WITH good AS (
  SELECT fetched_at, body FROM feed_polls
  WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.stations') = 'ARRAY'),
s AS (SELECT date_trunc('minute', fetched_at) AS ingestion_time,
             unnest(json_extract(body, '$.stations[*]')) AS s FROM good)
SELECT s->>'id' AS station_id, (s->>'latitude')::DOUBLE AS latitude, (s->>'longitude')::DOUBLE AS longitude,
       s->'state'->>'id' AS state_id, s->'state'->>'name' AS state_name, s->>'name' AS name,
       s->>'address' AS address, s->>'zip' AS zip, s->>'city' AS city,
       s->'network'->>'id' AS network_id, s->'network'->>'name' AS network_name,
       (s->>'is_virtual_station')::BOOLEAN AS is_virtual_station, (s->>'capacity')::BIGINT AS capacity,
       ingestion_time
FROM s
"""

FLATTEN_VEHICLES_SQL = """
WITH good AS (
  SELECT fetched_at, body FROM feed_polls
  WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.stations') = 'ARRAY'),
s AS (SELECT date_trunc('minute', fetched_at) AS ingestion_time,
             unnest(json_extract(body, '$.stations[*]')) AS s FROM good),
v AS (SELECT ingestion_time, s->>'id' AS station_id, unnest(json_extract(s, '$.vehicles[*]')) AS v
      FROM s WHERE json_type(s, '$.vehicles') = 'ARRAY')
SELECT station_id, v->>'id' AS vehicle_id, v->>'name' AS vehicle_name,
       (v->>'ebike_battery_level')::DOUBLE AS vehicle_ebike_battery_level,
       v->'type'->>'id' AS vehicle_type_id, v->'type'->>'name' AS vehicle_type_name, ingestion_time
FROM v
"""

LATEST_PER_HOUR_SQL = """
SELECT url, date_trunc('hour', fetched_at) AS fetch_hour,
       arg_max(status, fetched_at) AS status, arg_max(body, fetched_at) AS body, max(fetched_at) AS fetched_at
FROM feed_polls GROUP BY url, date_trunc('hour', fetched_at)
"""

RAW_LANDING_SQL = """
SELECT url, status, body, fetched_at, CAST(fetched_at AS DATE) AS ingestion_date,
       CAST(hour(fetched_at) AS INTEGER) AS ingestion_hour
FROM feed_polls
"""

# Per station element: which fields a load needs are missing or null.
SNAPSHOT_VIOLATIONS_SQL = """
WITH j AS (SELECT url, fetched_at, status, CASE WHEN json_valid(body) THEN body END AS body FROM feed_polls),
p AS (
  SELECT url, fetched_at, status, coalesce(json_type(body) = 'OBJECT', false) AS is_object,
         CASE WHEN json_type(body) = 'OBJECT' THEN json_type(body, '$.stations') END AS st_type, body
  FROM j),
s AS (
  SELECT url, fetched_at, unnest(json_extract(body, '$.stations[*]')) AS s FROM p WHERE st_type = 'ARRAY'),
sflags AS (
  SELECT url, fetched_at,
         bool_or(coalesce(json_type(s, '$.state'), 'NULL') <> 'OBJECT') AS state_missing,
         bool_or(coalesce(json_type(s, '$.network'), 'NULL') <> 'OBJECT') AS network_missing,
         bool_or(coalesce(json_type(s, '$.is_virtual_station'), 'NULL') = 'NULL') AS virtual_missing,
         bool_or(coalesce(json_type(s, '$.capacity'), 'NULL') = 'NULL') AS capacity_missing,
         bool_or(coalesce(json_type(s, '$.vehicles'), 'NULL') <> 'ARRAY') AS vehicles_missing,
         bool_or(json_type(s, '$.vehicles') = 'ARRAY' AND EXISTS (
             SELECT 1 FROM (SELECT unnest(json_extract(s, '$.vehicles[*]')) AS v)
             WHERE coalesce(json_type(v, '$.type'), 'NULL') <> 'OBJECT')) AS type_missing
  FROM s GROUP BY url, fetched_at),
f AS (
  SELECT p.url, p.fetched_at, coalesce(p.status <> 200, true) AS not_200, NOT p.is_object AS not_json,
         p.is_object AND coalesce(p.st_type, 'NULL') <> 'ARRAY' AS no_stations,
         coalesce(state_missing, false) AS state_missing, coalesce(network_missing, false) AS network_missing,
         coalesce(virtual_missing, false) AS virtual_missing, coalesce(capacity_missing, false) AS capacity_missing,
         coalesce(vehicles_missing, false) AS vehicles_missing, coalesce(type_missing, false) AS type_missing
  FROM p LEFT JOIN sflags USING (url, fetched_at)),
r AS (
  SELECT url, fetched_at, m.mode, m.rule, m.hit FROM f,
  LATERAL (VALUES ('stations', 'not_200', not_200), ('capacity', 'not_200', not_200),
                  ('stations', 'not_json', not_json), ('capacity', 'not_json', not_json),
                  ('stations', 'no_stations', no_stations), ('capacity', 'no_stations', no_stations),
                  ('stations', 'state_missing', state_missing), ('stations', 'network_missing', network_missing),
                  ('stations', 'virtual_missing', virtual_missing), ('stations', 'capacity_missing', capacity_missing),
                  ('capacity', 'vehicles_missing', vehicles_missing), ('capacity', 'type_missing', type_missing))
          AS m(mode, rule, hit))
SELECT DISTINCT url, fetched_at, mode, rule FROM r WHERE hit
"""
