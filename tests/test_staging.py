import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.errors import PySparkException

from helpers import assert_same_rows, data_dir, spark_rows
from dockwatch.functions.casting import cast_text_rows
from dockwatch.plans import staging as jobs
from dockwatch.plans.availability import availability_rollup
from dockwatch.schemas import CAPACITY, STATIONS
from dockwatch.sinks import staged_csv
from dockwatch.sinks.staged_csv import write_csv
from dockwatch.sinks.tables import SchemaMismatch, append_table, read_partitioned
from dockwatch.sources.feed_fetch import fetch_feeds
from dockwatch.sources.staged_csv import read_csv
from dockwatch.sources.tables import read_table


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job", [("stations", jobs.csv_stations_roundtrip),
                                      ("capacity", jobs.csv_capacity_roundtrip)])
def test_csv_roundtrip_changes_nothing(spark, tables, name, job, fresh_dir):
    base = data_dir(tables)
    back = job(spark, base, path=os.path.join(fresh_dir, "csv"))
    assert_same_rows(spark_rows(back), spark_rows(read_table(spark, base, name)))


def test_csv_keeps_awkward_text(spark, fresh_dir):
    t = datetime(2026, 5, 4, 10, 5, tzinfo=timezone.utc)
    awkward = ['Gare "Nord", quai 1', "two\nlines", "  edges  ", "", "NA", "null", "Brücke", "x" * 5000, None]
    rows = [("10", 46.5, 6.6, "1", "Active", text, text, "0123", text, "4", "West", False, 20, t)
            for text in awkward]
    df = spark.createDataFrame(rows, STATIONS)
    back = jobs.csv_roundtrip(spark, df, STATIONS, os.path.join(fresh_dir, "s"))
    assert sorted(spark_rows(back).fillna("<null>").values.tolist()) == \
        sorted(spark_rows(df).fillna("<null>").values.tolist())


def test_csv_header_must_match(spark, fresh_dir):
    t = datetime(2026, 5, 4, 10, 5, tzinfo=timezone.utc)
    df = spark.createDataFrame([("10", "v", "n", 1.0, "1", "Bike", t)], CAPACITY)
    path = os.path.join(fresh_dir, "c")
    write_csv(df.withColumnRenamed("vehicle_name", "label").select(*[c if c != "vehicle_name" else "label"
                                                                      for c in CAPACITY.fieldNames()]),
              path, CAPACITY.__class__([f if f.name != "vehicle_name" else f.__class__("label", f.dataType)
                                        for f in CAPACITY.fields]))
    with pytest.raises(Exception):
        read_csv(spark, path, CAPACITY).collect()


def test_strict_cast_fails_on_bad_values(spark):
    # Staged text values made up for the test.
    good = [("10", "v1", "n", "97.5", "2", "E-Bike", "2026-05-04 10:05:00"),
            ("10", "v2", None, None, None, None, "2026-05-04 10:05:00")]
    out = cast_text_rows(spark.createDataFrame(good, "station_id string, vehicle_id string, vehicle_name string, "
                         "vehicle_ebike_battery_level string, vehicle_type_id string, vehicle_type_name string, "
                         "ingestion_time string"), CAPACITY).collect()
    assert out[0].vehicle_ebike_battery_level == 97.5 and out[1].vehicle_ebike_battery_level is None
    for bad in [("10", "v", "n", "abc", "2", "E", "2026-05-04 10:05:00"), ("10", "v", "n", "1", "2", "E", "12:05")]:
        df = spark.createDataFrame([bad], "a string, b string, c string, d string, e string, f string, g string")
        df = df.toDF(*CAPACITY.fieldNames())
        with pytest.raises(PySparkException):
            cast_text_rows(df, CAPACITY).collect()


def test_append_checks_columns_and_appends(spark, fresh_dir):
    base = data_dir("sf0.001")
    capacity = read_table(spark, base, "capacity")
    path = os.path.join(fresh_dir, "capacity")
    append_table(capacity, path, CAPACITY)
    append_table(capacity, path, CAPACITY)
    for bad in (capacity.drop("vehicle_name"), capacity.withColumn("extra", F.lit(1)),
                capacity.withColumnRenamed("vehicle_name", "name")):
        with pytest.raises(SchemaMismatch):
            append_table(bad, path, CAPACITY)
    stored = read_partitioned(spark, path, CAPACITY)
    assert stored.count() == 2 * capacity.count()
    assert stored.where(F.col("ingestion_date") != F.to_date("ingestion_time")).count() == 0
    assert any(name.startswith("ingestion_date=") for name in os.listdir(path))


def test_stored_sql_matches_rollup(spark, fresh_dir):
    base = data_dir("sf0.01")
    via_sql = jobs.availability_sql_to_table(spark, base, destination=os.path.join(fresh_dir, "agg"))
    direct = availability_rollup(spark, base, table_path=os.path.join(fresh_dir, "agg2"))
    assert_same_rows(spark_rows(via_sql), spark_rows(direct))


def test_stored_sql_leaves_the_views_of_the_session_alone(spark, fresh_dir):
    spark.range(3).createOrReplaceTempView("stations")
    try:
        tables = {"stations": spark.range(5), "listed": spark.range(2)}
        text = "SELECT s.id FROM stations s LEFT ANTI JOIN listed l ON s.id = l.id"
        added = jobs.sql_to_table(spark, text, tables, os.path.join(fresh_dir, "out"))
        assert sorted(r.id for r in added.collect()) == [2, 3, 4]
        assert spark.table("stations").count() == 3
        assert not spark.catalog.tableExists("listed")
        with pytest.raises(PySparkException):
            jobs.sql_to_table(spark, "SELECT missing FROM stations", tables, os.path.join(fresh_dir, "none"))
        assert spark.table("stations").count() == 3
    finally:
        spark.catalog.dropTempView("stations")


def test_fetch_reads_local_feeds(spark, fresh_dir):
    body = '{"stations": []}'
    feed = os.path.join(fresh_dir, "feed.json")
    with open(feed, "w") as handle:
        handle.write(body)
    feeds = spark.createDataFrame(
        [(1, f"file://{feed}", "1", "A", True, datetime(2026, 1, 1, tzinfo=timezone.utc)),
         (2, "file:///no/such/feed.json", "2", "B", True, datetime(2026, 1, 1, tzinfo=timezone.utc)),
         (3, f"file://{feed}", "3", "C", False, datetime(2026, 1, 1, tzinfo=timezone.utc))],
        "feed_id bigint, url string, network_id string, network_name string, active boolean, added_at timestamp")
    got = {r.feed_id: r for r in fetch_feeds(feeds, timeout=5).collect()}
    assert set(got) == {1, 2}
    assert got[1].status == 200 and got[1].body == body and got[1].error is None
    assert got[2].status is None and got[2].error


def test_feed_fetch_job_lands_answers_once(spark, fresh_dir):
    body = '{"stations": [{"id": 1, "vehicles": []}]}'
    feed = os.path.join(fresh_dir, "feed.json")
    with open(feed, "w") as handle:
        handle.write(body)
    tables = os.path.join(fresh_dir, "tables")
    spark.createDataFrame(
        [(1, f"file://{feed}", "1", "A", True, datetime(2026, 1, 1, tzinfo=timezone.utc)),
         (2, f"file://{feed}", "2", "B", False, datetime(2026, 1, 1, tzinfo=timezone.utc))],
        "feed_id bigint, url string, network_id string, network_name string, active boolean, added_at timestamp",
    ).write.parquet(os.path.join(tables, "feeds.parquet"))
    landed = jobs.feed_fetch(spark, tables, landing=os.path.join(fresh_dir, "landing"))
    rows = landed.collect()
    assert [(r.feed_id, r.status, r.body) for r in rows] == [(1, 200, body)]
    assert landed.collect()[0].fetched_at == rows[0].fetched_at  # read back, not fetched again


def test_csv_goes_to_files_of_limited_length(spark, fresh_dir, monkeypatch):
    monkeypatch.setattr(staged_csv, "ROWS_PER_FILE", 10)
    rows = spark.createDataFrame([("10", str(n), "two\nlines", None, "1", "Bike", None) for n in range(35)], CAPACITY).coalesce(1)
    back = jobs.csv_roundtrip(spark, rows, CAPACITY, os.path.join(fresh_dir, "long"))
    assert len(back.inputFiles()) == 4
    assert_same_rows(spark_rows(back), spark_rows(rows))
