"""Hand-worked cases of what counts as a JSON body, a number and a dock count."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockwatch.functions.casting import cast_text_rows
from dockwatch.functions.snapshot import is_json_object, parse_bodies, station_columns
from dockwatch.plans.snapshots import run_load
from dockwatch.schemas import FEED_POLLS, SNAPSHOT_FOR_STATIONS
from dockwatch.streaming import ingest
from dockwatch.streaming.common import table_stream

BODIES = {
    '{"mode": "stations"}': True, ' {"a": 1, "a": 2} ': True, "{}": True, '{"a": {"b": [1, 2]}}\n': True,
    "{'mode': 'stations'}": False, '{"mode": "stations"} trailing': False, '{"a": 1}, {"b": 2}': False,
    '[{"a": 1}]': False, '"text"': False, "": False, '{"a": 1': False, "null": False, "7": False, "[]": False,
    '{"a": 1}]': False, '{"a": 1}] trailing': False, '{"a": 1},{"closed_by":"1"}]': False, '{"a": "tab\there"}': False,
    '{"a": NaN}': False, '{"a": 1},': False, '{"a": 1}{"b": 2}': False, '{"stations": {"id": 1}}': True,
}

# Made up for the test: a body with one vehicle at one station, and texts that only begin with such a body.
GOOD = '{"stations":[{"id":7,"vehicles":[{"id":"v","type":{"id":1}}]}]}'
BAD = [GOOD + "]", GOOD + "] Service restarted", GOOD + " x", GOOD.replace('"', "'"), GOOD[:-1]]


@pytest.fixture
def odd_polls(spark, fresh_dir):
    rows = [(str(i), 200, body, datetime(2026, 5, 1, i)) for i, body in enumerate([GOOD, *BAD])]
    spark.createDataFrame(rows, FEED_POLLS).write.parquet(f"{fresh_dir}/feed_polls.parquet")
    return spark.read.parquet(f"{fresh_dir}/feed_polls.parquet")


def test_loads_take_nothing_from_text_that_only_begins_as_a_snapshot(spark, odd_polls, fresh_dir):
    run_load(odd_polls, "capacity", f"{fresh_dir}/batch", f"{fresh_dir}/batch_rejected")
    stream = table_stream(spark, fresh_dir, "feed_polls", FEED_POLLS)
    ingest.start_load_stream(stream, "capacity", f"{fresh_dir}/stream", f"{fresh_dir}/stream_rejected",
                             f"{fresh_dir}/checkpoint").awaitTermination()
    for name in ("batch", "stream"):
        assert [r["vehicle_id"] for r in spark.read.parquet(f"{fresh_dir}/{name}").collect()] == ["v"]
        rejected = spark.read.parquet(f"{fresh_dir}/{name}_rejected").collect()
        assert sorted((r["url"], r["reason"]) for r in rejected) == [(str(i + 1), "not_json") for i in range(len(BAD))]


def test_only_whole_json_objects_count(spark):
    rows = spark.createDataFrame([(b,) for b in BODIES], "body string")
    assert {r[0]: r[1] for r in rows.select("body", is_json_object(F.col("body"))).collect()} == BODIES


@pytest.mark.parametrize("sent,stored", [("20", 20), ("20.0", 20), ("null", None)])
def test_dock_counts_in_any_numeric_form(spark, sent, stored):
    body = spark.createDataFrame([(f'{{"stations": [{{"id": 1, "capacity": {sent}}}]}}',)], "body string")
    assert parse_bodies(body, SNAPSHOT_FOR_STATIONS).select(*station_columns(F.col("stations")[0])).first()["capacity"] == stored


@pytest.mark.parametrize("text,fits", [("97.5", True), ("-1e2", True), (".5", True), ("97.5d", False), ("1e2f", False)])
def test_numbers_are_strict(spark, text, fits):
    rows = cast_text_rows(spark.createDataFrame([(text,)], "x string"), T.StructType([T.StructField("x", T.DoubleType())]))
    if fits:
        assert rows.first()["x"] == float(text)
    else:
        with pytest.raises(Exception, match="does not fit"):
            rows.collect()
