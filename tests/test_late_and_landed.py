"""Jobs from landed answers to availability, late loads, and the reports that follow stations over time."""

import json
import os
from datetime import datetime, timedelta, timezone

import pytest
from dockwatch.operators import loads, rebalancing, requests, stations
from dockwatch.plans import availability, reports, snapshots
from dockwatch.schemas import CAPACITY, ETL_REQUESTS, FEED_POLLS, STATIONS
from dockwatch.sinks.tables import append_table, loads_to_compare, merge_rows, read_partitioned
from helpers import assert_same_rows, data_dir, duck_rows, spark_rows

NINE = datetime(2026, 5, 5, 9, tzinfo=timezone.utc)


def at(minutes):
    return NINE + timedelta(minutes=minutes)


def vehicle(station, name, minutes, kind="1"):
    return (station, name, name, None, kind, "Bike", at(minutes))


def station(name, minutes, docks=10, latitude=46.0, longitude=7.0):
    return (name, latitude, longitude, "1", "Active", name, None, None, "Town", "4", "West", False, docks, at(minutes))


def naive(time):
    return time.replace(tzinfo=None)


@pytest.mark.parametrize("job,sql", [
    (availability.merge_late_loads, availability.MERGE_LATE_LOADS_SQL),
    (reports.nearest_bikes, rebalancing.NEAREST_BIKES_SQL),
])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_sql(spark, tables, job, sql):
    base = data_dir(tables)
    assert_same_rows(spark_rows(job(spark, base)), duck_rows(base, sql))


def test_merge_writes_only_changed_dates_and_repeats_nothing(spark, fresh_dir):
    table = os.path.join(fresh_dir, "capacity")
    kept, repeated = vehicle("10", "a", 0), vehicle("10", "b", 24 * 60)
    append_table(spark.createDataFrame([kept, repeated, repeated], CAPACITY), table, CAPACITY)
    untouched = os.listdir(f"{table}/ingestion_date=2026-05-05")
    late = spark.createDataFrame([repeated, vehicle(None, None, 24 * 60), vehicle("2", "c", 48 * 60)], CAPACITY)
    for attempt in ("first", "again"):
        merge_rows(spark, late, table, CAPACITY, os.path.join(fresh_dir, attempt))
        rows = read_partitioned(spark, table, CAPACITY).collect()
        assert sorted((r.vehicle_id or "", str(r.ingestion_date)) for r in rows) == [
            ("", "2026-05-06"), ("a", "2026-05-05"), ("b", "2026-05-06"), ("c", "2026-05-07")]
    assert os.listdir(f"{table}/ingestion_date=2026-05-05") == untouched


def test_merge_compares_only_loads_that_arrive_or_hold_repeats(spark):
    stored = spark.createDataFrame([vehicle("10", "a", 0), vehicle("10", "b", 5), vehicle("10", "b", 5), vehicle("10", "c", 10),
                                    ("10", None, "d", None, "1", "Bike", at(15)), (None, "10", "d", None, "1", "Bike", at(15))], CAPACITY)
    late = spark.createDataFrame([vehicle("10", "c", 10), vehicle("10", "e", 20)], CAPACITY)
    got = loads_to_compare(stored, late, CAPACITY.fieldNames(), "ingestion_time")
    assert sorted(r.load_time for r in got.collect()) == [naive(at(n)) for n in (5, 10, 20)]


def test_later_merges_read_only_the_dates_concerned(spark, fresh_dir):
    table, day = os.path.join(fresh_dir, "capacity"), 24 * 60
    untimed = vehicle("10", "z", 0)[:-1] + (None,)

    def rows(*found):
        return spark.createDataFrame(list(found), CAPACITY)

    def held():
        return sorted((r.vehicle_id, str(r.ingestion_date)) for r in read_partitioned(spark, table, CAPACITY).collect())

    append_table(rows(*(vehicle("10", "a", n * day) for n in range(4)), untimed, untimed), table, CAPACITY)
    merge_rows(spark, rows(vehicle("10", "b", 0)), table, CAPACITY, os.path.join(fresh_dir, "1"))
    days = [f"2026-05-0{5 + n}" for n in range(4)]
    want = [("a", d) for d in days] + [("b", days[0]), ("z", "None")]
    assert held() == want
    # A merge that read the second day again would fail on this file, which holds no Parquet any more.
    folder = f"{table}/ingestion_date={days[1]}"
    [name] = [f for f in os.listdir(folder) if f.startswith("part-")]
    with open(f"{folder}/{name}", "rb") as file:
        whole = file.read()
    os.remove(f"{folder}/.{name}.crc")
    with open(f"{folder}/{name}", "wb") as file:
        file.write(b"made unreadable for the test")
    # Repeats that were appended since, on a date that the late rows don't carry, still go.
    append_table(rows(vehicle("10", "a", 2 * day), vehicle("10", "c", 2 * day)), table, CAPACITY)
    merge_rows(spark, rows(vehicle("10", "d", 3 * day), untimed), table, CAPACITY, os.path.join(fresh_dir, "2"))
    with open(f"{folder}/{name}", "wb") as file:
        file.write(whole)
    assert held() == sorted([*want, ("c", days[2]), ("d", days[3])])


# Made-up answers of two feeds and a server error.
BODIES = {
    "good": json.dumps({"stations": [{"id": 10, "state": {"id": 1}, "network": {"id": 4}, "is_virtual_station": False, "capacity": 20.0,
                                      "vehicles": [{"id": 1, "type": {"id": 1}}, {"id": 2, "type": {"id": 2}}]}]}),
    "no_type": json.dumps({"stations": [{"id": 2, "state": {"id": 1}, "network": {"id": 4}, "is_virtual_station": False, "capacity": 3,
                                         "vehicles": [{"id": 3, "type": None}]}]}),
    "broken": "<html>Try later</html>",
}


def test_polls_to_availability_and_rejections(spark, fresh_dir):
    polls = [("good", 200, BODIES["good"], at(0)), ("good", 200, BODIES["good"], at(0)), ("good", 200, BODIES["good"], at(61)),
             ("no_type", 200, BODIES["no_type"], at(0)), ("broken", 503, BODIES["broken"], at(0)), ("broken", 503, BODIES["broken"], at(0))]
    spark.createDataFrame(polls, FEED_POLLS).write.parquet(f"{fresh_dir}/feed_polls.parquet")
    rows = snapshots.availability_from_polls(spark, fresh_dir).collect()
    assert len(rows) == 12 * 2 * 2 and {r.run_hour for r in rows} == {naive(NINE), naive(at(60))}
    assert [tuple(r)[:5] for r in rows if r.nb_bikes_available] == [("10", naive(NINE), 2, 2, 4)]
    rejected = {(r.load, r.url): r.reasons for r in snapshots.load_rejections(spark, fresh_dir).collect()}
    assert rejected == {("capacity", "no_type"): ["type_missing"], ("capacity", "broken"): ["not_200", "not_json"],
                        ("stations", "broken"): ["not_200", "not_json"]}


def test_no_vehicle_gives_an_empty_availability_table(spark, fresh_dir):
    spark.createDataFrame([("u", 200, '{"stations": []}', NINE)], FEED_POLLS).write.parquet(f"{fresh_dir}/feed_polls.parquet")
    assert snapshots.availability_from_polls(spark, fresh_dir).count() == 0


def test_fetch_land_load_chains_and_appends(spark, fresh_dir):
    for name, body in BODIES.items():
        with open(f"{fresh_dir}/{name}", "w", encoding="utf-8") as file:
            file.write(body)
    names = [*BODIES, "absent"]
    registered = spark.createDataFrame([(i, f"file://{fresh_dir}/{n}", True) for i, n in enumerate(names)],
                                       "feed_id long, url string, active boolean")
    root = f"{fresh_dir}/tables"
    for run in (1, 2):
        got = {os.path.basename(r.url): r for r in snapshots.fetch_land_load(spark, registered, root).collect()}
        assert {n: (r.station_rows, r.vehicle_rows) for n, r in got.items()} == {
            "good": (1, 2), "no_type": (1, 0), "broken": (0, 0), "absent": (0, 0)}
        assert {n: got[n].body for n in BODIES} == BODIES and len({r.ingestion_time for r in got.values()}) == 1
        assert read_partitioned(spark, f"{root}/capacity", CAPACITY).count() == 2 * run
        assert read_partitioned(spark, f"{root}/stations", STATIONS).count() == 2 * run


def test_every_call_runs_its_load(spark):
    polls = spark.createDataFrame([("u", 200, "{}", at(0)), ("u", 200, "{}", at(0)), ("u", 200, "{}", at(1))], FEED_POLLS)
    # Made-up calls: one retried after some seconds, one for the other load, one that fails.
    calls = spark.createDataFrame([(1, at(0), "{}"), (2, at(0) + timedelta(seconds=9), "{}"), (3, at(1), '{"mode": "stations"}'),
                                   (4, at(1), "[]")], ETL_REQUESTS)
    assert requests.polls_to_load(calls, polls, "capacity").count() == 4
    assert requests.polls_to_load(calls, polls, "stations").count() == 1


def test_a_poll_of_many_calls_is_parsed_once(spark, fresh_dir):
    polls = spark.createDataFrame([("u", 200, BODIES["good"], at(0)), ("v", 200, "{", at(0)), ("u", 200, BODIES["good"], at(1))], FEED_POLLS)
    calls = spark.createDataFrame([(n, at(0), "{}") for n in range(30)], ETL_REQUESTS)  # made up for the test
    checked = loads.check_polls(requests.polls_with_calls(calls, polls, "capacity"), "capacity")
    assert sorted((r.url, r.calls) for r in checked.collect()) == [("u", 30), ("v", 30)]
    snapshots.run_entry_calls(spark, calls, polls, f"{fresh_dir}/stations", f"{fresh_dir}/capacity", f"{fresh_dir}/rejected")
    stored = read_partitioned(spark, f"{fresh_dir}/capacity", CAPACITY)
    assert sorted((r.vehicle_id, r["count"]) for r in stored.groupBy("vehicle_id").count().collect()) == [("1", 30), ("2", 30)]
    assert spark.read.parquet(f"{fresh_dir}/rejected/capacity").count() == 30


def test_nearest_bikes_across_the_date_line_and_without_any(spark):
    places = [("far", 0.0, 170.0), ("west", 0.0, -179.9), ("east", 0.0, 179.9), ("pole", 90.0, 0.0), ("same", 0.0, -179.9)]
    known = spark.createDataFrame([station(n, 0, latitude=a, longitude=b) for n, a, b in places], STATIONS)
    parked = spark.createDataFrame([vehicle("far", "a", 0), vehicle("west", "b", 0), vehicle("west", "b", 0)], CAPACITY)
    got = {r.station_id: r for r in rebalancing.nearest_bikes(known, parked).collect()}
    assert {n: r.nearest_station_id for n, r in got.items()} == {"east": "west", "same": "west", "pole": "far"}
    assert got["same"].distance_m == 0 and got["same"].nearest_bikes == 2
    assert got["east"].distance_m == pytest.approx(6_371_000 * 0.2 * 3.141592653589793 / 180)
    none = rebalancing.nearest_bikes(known, spark.createDataFrame([vehicle("far", "a", 0, "3")], CAPACITY)).collect()
    assert len(none) == 5 and all(r.nearest_station_id is None and r.distance_m is None for r in none)


def test_rebalancing_plan_fills_empty_stations_from_full_ones(spark):
    known = spark.createDataFrame([station("full", 0, 4), station("empty", 0, 6), station("some", 0, 9)], STATIONS)
    parked = [vehicle("full", n, 0) for n in "abcd"] + [vehicle("some", "e", 0), vehicle("full", "a", 0)]
    got = rebalancing.rebalancing_plan(known, spark.createDataFrame(parked, CAPACITY)).collect()
    assert sorted(tuple(r) for r in got) == [("4", "a", "1", "full", "empty"), ("4", "b", "1", "full", "empty")]


def test_rejections_merge_the_lists_of_loads(spark):
    rows = spark.createDataFrame([("u", NINE, "b"), ("u", NINE, "a"), ("u", NINE, "b")], "url string, fetched_at timestamp, reason string")
    assert [tuple(r) for r in loads.rejections({"stations": rows}).collect()] == [("stations", "u", naive(NINE), ["a", "b"])]
