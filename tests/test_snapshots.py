import pytest

from helpers import assert_same_rows, data_dir, duck_rows, spark_rows
from dockwatch.operators import loads, snapshots as ops
from dockwatch.plans import snapshots as jobs


@pytest.mark.parametrize("job,sql", [
    (jobs.snapshot_scan, ops.SNAPSHOT_SCAN_SQL),
    (jobs.snapshot_top_keys, ops.SNAPSHOT_TOP_KEYS_SQL),
    (jobs.ingestion_keys, ops.INGESTION_KEYS_SQL),
    (jobs.flatten_stations, ops.FLATTEN_STATIONS_SQL),
    (jobs.flatten_vehicles, ops.FLATTEN_VEHICLES_SQL),
    (jobs.latest_per_hour, ops.LATEST_PER_HOUR_SQL),
    (jobs.raw_landing, ops.RAW_LANDING_SQL),
    (jobs.snapshot_violations, ops.SNAPSHOT_VIOLATIONS_SQL),
    (jobs.etl_stations, loads.ETL_STATIONS_SQL),
    (jobs.etl_capacity, loads.ETL_CAPACITY_SQL),
])
@pytest.mark.parametrize("tables", ["sf0.1", "odd"])
def test_matches_sql(spark, tables, job, sql):
    base = data_dir(tables)
    assert_same_rows(spark_rows(job(spark, base)), duck_rows(base, sql))
