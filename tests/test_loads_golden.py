import json
import os
from datetime import datetime, timezone

from pyspark.sql import functions as F

from dockwatch.operators import loads, snapshots
from dockwatch.plans.snapshots import run_entry_calls
from dockwatch.schemas import CAPACITY, ETL_REQUESTS, FEED_POLLS, STATIONS
from dockwatch.sinks.tables import read_partitioned
from dockwatch.sources.landed_files import read_snapshot_files

URL = "https://feeds.example.test/stations"

# A made-up snapshot: three stations, ids as JSON numbers, one unknown field.
GOLDEN = {"stations": [
    {"id": 10, "latitude": 46.5, "longitude": 6.625, "state": {"id": 1, "name": "Active"},
     "name": "Gare \"Nord\", quai 1", "address": "Rue du Marché 1", "zip": "0123", "city": "Aville",
     "network": {"id": 4, "name": "West"}, "is_virtual_station": False, "capacity": 20, "unread_field": 1,
     "vehicles": [
         {"id": 101, "name": "M-101", "ebike_battery_level": None, "type": {"id": 1, "name": "Bike"}},
         {"id": 102, "name": "M-102", "type": {"id": 1, "name": "Bike"}},
         {"id": 201, "name": "E-201", "ebike_battery_level": 80.5, "type": {"id": 2, "name": "E-Bike"}},
         {"id": 301, "name": "X-301", "ebike_battery_level": None, "type": {"id": 3, "name": "Other"}}]},
    {"id": 2, "latitude": 47.25, "longitude": 8.5, "state": {"id": 1, "name": "Active"},
     "name": "Brücke", "address": None, "zip": "8000", "city": "NA",
     "network": {"id": 5, "name": "East"}, "is_virtual_station": False, "capacity": 12,
     "vehicles": [{"id": 202, "name": "E-202", "ebike_battery_level": 40, "type": {"id": 2, "name": "E-Bike"}}]},
    {"id": 7, "latitude": 46.0, "longitude": 9.0, "state": {"id": 2, "name": "Inactive"},
     "name": "Lago", "address": "Via Lago 7", "zip": "6900", "city": "Cittadina",
     "network": {"id": 6, "name": "South"}, "is_virtual_station": True, "capacity": 0, "vehicles": []}]}


def at(minute, second=0):
    return datetime(2024, 12, 1, 9, minute, second, tzinfo=timezone.utc)


def polls(spark, rows):
    return spark.createDataFrame(rows, FEED_POLLS)


def variant(change):
    doc = json.loads(json.dumps(GOLDEN))
    change(doc)
    return json.dumps(doc)


def test_golden_snapshot_loads(spark):
    p = polls(spark, [(URL, 200, json.dumps(GOLDEN), at(5, 42))])
    st = loads.stations_load(p).orderBy("station_id").collect()
    assert [r.station_id for r in st] == ["10", "2", "7"]
    assert st[0].name == 'Gare "Nord", quai 1' and st[0].zip == "0123" and st[0].state_id == "1"
    assert st[1].city == "NA" and st[1].address is None
    assert all(r.ingestion_time == at(5).replace(tzinfo=None) for r in st)
    cap = loads.capacity_load(p).orderBy("vehicle_id").collect()
    assert [(r.station_id, r.vehicle_id, r.vehicle_type_id) for r in cap] == [
        ("10", "101", "1"), ("10", "102", "1"), ("10", "201", "2"), ("2", "202", "2"), ("10", "301", "3")]
    assert cap[3].vehicle_ebike_battery_level == 40.0 and cap[1].vehicle_ebike_battery_level is None


def _reasons(spark, body, status=200):
    checked = {m: loads.check_polls(polls(spark, [(URL, status, body, at(10))]), m).first().reasons
               for m in ("stations", "capacity")}
    return checked


def test_each_rule(spark):
    assert _reasons(spark, json.dumps(GOLDEN)) == {"stations": [], "capacity": []}
    no_state = variant(lambda d: d["stations"][1].update(state=None))
    assert _reasons(spark, no_state) == {"stations": ["state_missing"], "capacity": []}
    no_type = variant(lambda d: d["stations"][0]["vehicles"][0].update(type=None))
    assert _reasons(spark, no_type) == {"stations": [], "capacity": ["type_missing"]}
    no_vehicles = variant(lambda d: d["stations"][2].pop("vehicles"))
    assert _reasons(spark, no_vehicles) == {"stations": [], "capacity": ["vehicles_missing"]}
    no_flag = variant(lambda d: d["stations"][0].pop("is_virtual_station"))
    assert _reasons(spark, no_flag)["stations"] == ["virtual_missing"]
    assert _reasons(spark, '{"error": "x"}') == {"stations": ["no_stations"], "capacity": ["no_stations"]}
    assert _reasons(spark, '{"stations": []}') == {"stations": [], "capacity": []}
    assert _reasons(spark, json.dumps(GOLDEN)[:200]) == {"stations": ["not_json"], "capacity": ["not_json"]}
    html = "<html><body>Service unavailable</body></html>"
    assert _reasons(spark, html, 503) == {"stations": ["not_200", "not_json"], "capacity": ["not_200", "not_json"]}


def test_rejected_poll_loads_nothing_and_empty_gives_typed_empty(spark):
    no_type = variant(lambda d: d["stations"][0]["vehicles"][0].update(type=None))
    p = polls(spark, [(URL, 200, no_type, at(10)), (URL, 200, '{"stations": []}', at(15))])
    out = loads.capacity_load(p)
    assert out.count() == 0 and out.schema == CAPACITY
    assert loads.stations_load(p).count() == 3


def test_twice_landed_poll_loads_twice(spark):
    row = (URL, 200, json.dumps(GOLDEN), at(5))
    assert loads.capacity_load(polls(spark, [row, row])).count() == 10
    assert snapshots.snapshot_violations(polls(spark, [row, row])).count() == 0


def test_entry_calls_run_their_loads(spark, fresh_dir):
    p = polls(spark, [(URL, 200, json.dumps(GOLDEN), at(5, 3))])
    # Made-up calls: one stations call, one capacity call, one failing call, all in minute 09:05.
    calls = spark.createDataFrame([(1, at(5, 1), '{"mode": "stations"}'), (2, at(5, 2), '{"mode": "capacity"}'),
                                   (3, at(5, 2), "not json")], ETL_REQUESTS)
    st, cap = os.path.join(fresh_dir, "st"), os.path.join(fresh_dir, "cap")
    run_entry_calls(spark, calls, p, st, cap, os.path.join(fresh_dir, "rej"))
    assert read_partitioned(spark, st, STATIONS).count() == 3
    assert read_partitioned(spark, cap, CAPACITY).count() == 5


def test_snapshot_files_read_as_polls(spark, fresh_dir):
    folder = os.path.join(fresh_dir, "raw_data", "2024-12-01", "09")
    os.makedirs(folder)
    with open(os.path.join(folder, "data.json"), "w", encoding="utf-8") as handle:
        json.dump(GOLDEN, handle)
    p = read_snapshot_files(spark, os.path.join(fresh_dir, "raw_data"), fetched_at=at(5))
    assert p.count() == 1
    assert loads.capacity_load(p).where(F.col("ingestion_time") == F.lit(at(5))).count() == 5
