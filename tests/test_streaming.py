import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, data_dir, duck_rows, spark_rows
from dockwatch.operators import loads, snapshots, stations as st
from dockwatch.plans import streams as jobs
from dockwatch.schemas import CAPACITY, FEED_POLLS, STATIONS
from dockwatch.streaming import ingest, rollup, serving
from dockwatch.streaming.common import table_stream


@pytest.mark.parametrize("job,sql", [
    (jobs.stream_ingest_capacity, loads.ETL_CAPACITY_SQL),
    (jobs.stream_ingest_stations, loads.ETL_STATIONS_SQL),
    (jobs.stream_raw_landing, snapshots.RAW_LANDING_SQL),
    (jobs.stream_windowed_counts, jobs.STREAM_WINDOWED_COUNTS_SQL),
    (jobs.stream_latest_availability, jobs.STREAM_LATEST_AVAILABILITY_SQL),
    (jobs.stream_station_current, st.STATION_CURRENT_SQL),
    (jobs.stream_rollup, jobs.STREAM_ROLLUP_SQL),
])
def test_stream_equals_batch(spark, job, sql):
    base = data_dir("odd")
    assert_same_rows(spark_rows(job(spark, base)), duck_rows(base, sql))


def _split(source: str, name: str, target: str, parts: int, reverse: bool = False) -> list[str]:
    """Cut a table into part files of a folder in stored order (or reversed, to make loads late)."""
    table = pq.read_table(os.path.join(source, f"{name}.parquet"))
    step = -(-table.num_rows // parts)
    chunks = [table.slice(i, step) for i in range(0, table.num_rows, step)]
    if reverse:
        chunks = chunks[::-1]
    paths = []
    for i, chunk in enumerate(chunks):
        path = os.path.join(target, f"{name}.parquet", f"part-{i:03d}.parquet")
        os.makedirs(os.path.dirname(path), exist_ok=True)
        paths.append(path)
        pq.write_table(chunk, path + ".tmp")
        os.rename(path + ".tmp", path)
    return paths


def _hidden(path):
    return os.path.join(os.path.dirname(path), "_" + os.path.basename(path))


def _hide(paths):
    for p in paths:
        os.rename(p, _hidden(p))


def _show(paths):
    for p in paths:
        os.rename(_hidden(p), p)


def test_load_stream_survives_restart_and_replay(spark, fresh_dir):
    base = data_dir("odd")
    src = os.path.join(fresh_dir, "in")
    os.makedirs(src)
    files = _split(base, "feed_polls", src, 6)
    _hide(files[3:])
    out, rej, ck = (os.path.join(fresh_dir, d) for d in ("table", "rejected", "ck"))
    stream = table_stream(spark, src, "feed_polls", FEED_POLLS, max_files_per_trigger=1)
    ingest.start_load_stream(stream, "capacity", out, rej, ck).awaitTermination()
    _show(files[3:])
    stream = table_stream(spark, src, "feed_polls", FEED_POLLS, max_files_per_trigger=2)
    ingest.start_load_stream(stream, "capacity", out, rej, ck).awaitTermination()
    # Replaying an already written batch replaces its output instead of adding to it.
    first = spark.read.parquet(files[0])
    ingest.load_batch(first, 0, "capacity", out, rej)
    assert_same_rows(spark_rows(ingest.read_loaded(spark, out, "capacity")),
                     duck_rows(base, loads.ETL_CAPACITY_SQL))


def test_rollup_stream_repairs_late_hours(spark, fresh_dir):
    base = data_dir("odd")
    src = os.path.join(fresh_dir, "in")
    os.makedirs(src)
    _split(base, "stations", src, 3)
    late = _split(base, "capacity", src, 5, reverse=True)
    _hide(late[2:])
    root, ck = os.path.join(fresh_dir, "state"), os.path.join(fresh_dir, "ck")

    def run():
        events = rollup.rollup_events(table_stream(spark, src, "stations", STATIONS, 1),
                                      table_stream(spark, src, "capacity", CAPACITY, 1))
        rollup.start_rollup_stream(spark, events, root, ck).awaitTermination()
    run()
    _show(late[2:])
    run()
    expected = duck_rows(base, jobs.STREAM_ROLLUP_SQL)
    assert_same_rows(spark_rows(rollup.read_rollup(spark, root)), expected)
    # Replaying the first batch (stations listed for the first time) leaves the table as it was.
    events = rollup.rollup_events(spark.read.parquet(os.path.join(src, "stations.parquet", "part-000.parquet")),
                                  spark.read.parquet(late[0]))
    rollup.rollup_batch(spark, rollup.RollupStore(spark, root), events, 0)
    assert_same_rows(spark_rows(rollup.read_rollup(spark, root)), expected)


def test_current_stations_ignore_late_older_loads(spark, fresh_dir):
    base = data_dir("odd")
    src = os.path.join(fresh_dir, "in")
    os.makedirs(src)
    _split(base, "stations", src, 4, reverse=True)
    table = serving.VersionedTable(spark, os.path.join(fresh_dir, "serving"))
    stream = table_stream(spark, src, "stations", STATIONS, max_files_per_trigger=1)
    serving.start_versioned(stream, table, serving.merge_current, os.path.join(fresh_dir, "ck")).awaitTermination()
    assert_same_rows(spark_rows(table.latest()), duck_rows(base, st.STATION_CURRENT_SQL))
    versions = [d for d in os.listdir(os.path.join(fresh_dir, "serving")) if d.startswith("version=")]
    assert len(versions) == serving.VersionedTable.KEEP


@pytest.mark.parametrize("layout", ["file", "parts", "dates"])
def test_streams_read_tables_however_they_are_stored(spark, fresh_dir, layout):
    """The same rows from one file, part files or date folders, and none of a table beside it."""
    rows = spark.read.schema(CAPACITY).parquet(os.path.join(data_dir("sf0.001"), "capacity.parquet"))
    path = os.path.join(fresh_dir, "capacity.parquet")
    if layout == "file":
        pq.write_table(pq.read_table(os.path.join(data_dir("sf0.001"), "capacity.parquet")), path)
    elif layout == "parts":
        rows.repartition(3).write.parquet(path)
    else:
        rows.withColumn("ingestion_date", F.to_date("ingestion_time")).write.partitionBy("ingestion_date").parquet(path)
    pq.write_table(pq.read_table(os.path.join(data_dir("odd"), "capacity.parquet")),
                   os.path.join(fresh_dir, "capacity_old.parquet"))
    name = f"read_{layout}"
    query = (table_stream(spark, fresh_dir, "capacity", CAPACITY).writeStream.format("memory").queryName(name)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.table(name).columns == rows.columns
    assert spark.table(name).exceptAll(rows).isEmpty() and spark.table(name).count() == rows.count()


def test_unfinished_versions_are_passed_over(spark, fresh_dir):
    table = serving.VersionedTable(spark, f"{fresh_dir}/table")
    assert table.latest() is None and table.next_version() == 0
    os.makedirs(f"{fresh_dir}/table/version=000000000000")  # a first write that was cut short
    assert table.latest() is None
    table.write(spark.range(3), table.next_version())
    os.makedirs(f"{fresh_dir}/table/version=000000000001")
    restarted = serving.VersionedTable(spark, f"{fresh_dir}/table")
    assert restarted.latest().count() == 3 and restarted.next_version() == 1 and restarted.latest(before=0) is None
