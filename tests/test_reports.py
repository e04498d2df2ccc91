import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, data_dir, duck_rows, spark_rows
from dockwatch.operators import quality, requests
from dockwatch.plans import reports as jobs
from dockwatch.schemas import ETL_REQUESTS


@pytest.mark.parametrize("job,sql", [
    (jobs.duplicate_loads, quality.DUPLICATE_LOADS_SQL),
    (jobs.off_grid_polls, quality.OFF_GRID_POLLS_SQL),
    (jobs.poll_gaps, quality.POLL_GAPS_SQL),
    (jobs.unknown_station_vehicles, quality.UNKNOWN_STATION_VEHICLES_SQL),
    (jobs.vehicle_double_parked, quality.VEHICLE_DOUBLE_PARKED_SQL),
    (jobs.vehicle_type_mix, quality.VEHICLE_TYPE_MIX_SQL),
    (jobs.table_stats, quality.TABLE_STATS_SQL),
    (jobs.column_profile, quality.COLUMN_PROFILE_SQL),
    (jobs.etl_entry, requests.ETL_ENTRY_SQL),
    (jobs.request_mix, requests.REQUEST_MIX_SQL),
])
@pytest.mark.parametrize("tables", ["sf0.1", "odd"])
def test_matches_sql(spark, tables, job, sql):
    base = data_dir(tables)
    assert_same_rows(spark_rows(job(spark, base)), duck_rows(base, sql))


def test_preview_is_first_five_in_key_order(spark):
    base = data_dir("odd")
    got = jobs.preview(spark, base).collect()
    capacity = spark.read.parquet(f"{base}/capacity.parquet")
    keys = sorted(((r.station_id is not None, r.station_id or ""), (r.vehicle_id is not None, r.vehicle_id or ""),
                   r.ingestion_time) for r in capacity.select("station_id", "vehicle_id", "ingestion_time").collect())
    assert [((r.station_id is not None, r.station_id or ""), (r.vehicle_id is not None, r.vehicle_id or ""),
             r.ingestion_time) for r in got] == keys[:5]


def test_entry_modes(spark):
    from datetime import datetime
    t = datetime(2026, 5, 5, 9, 35)
    # Request bodies made up for the test.
    bodies = ['{"mode": "stations"}', '{"mode":"Stations"}', '{"mode": " stations"}', '{"mode": 1}',
              '{"other": 1}', '{"mode": null}', '[1]', 'not json', '', None, '{"mode": "stations", "x": [1]}']
    df = spark.createDataFrame([(i, t, b) for i, b in enumerate(bodies)], ETL_REQUESTS)
    got = {r.request_id: r.load for r in requests.etl_entry(df).collect()}
    assert [got[i] for i in range(len(bodies))] == [
        "stations", "capacity", "capacity", "capacity", "capacity", "capacity", None, None, None, None, "stations"]
