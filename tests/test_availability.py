from datetime import datetime, timezone

import pytest

from helpers import data_dir
from dockwatch.plans import availability as jobs
from dockwatch.schemas import CAPACITY, STATIONS
from dockwatch.sources.tables import read_table


def ts(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def _golden(spark):
    """A hand-made snapshot loaded a few times; expected counts are worked out by hand."""
    def srow(sid, t):
        return (sid, 46.5, 6.6, "1", "Active", f"S{sid}", None, "0123", "Aville", "4", "West", False, 20, ts(t))
    stations = spark.createDataFrame(
        [srow(s, t) for t in ("2024-12-01T08:00", "2024-12-01T09:00") for s in ("10", "2", "7")], STATIONS)

    def load(t):
        return [("10", "101", "M-101", None, "1", "Bike", ts(t)), ("10", "102", "M-102", None, "1", "Bike", ts(t)),
                ("10", "201", "E-201", 80.5, "2", "E-Bike", ts(t)), ("10", "301", "X-301", None, "3", "Other", ts(t)),
                ("2", "202", "E-202", 40.0, "2", "E-Bike", ts(t))]
    rows = []
    for t in ("2024-12-01T09:00", "2024-12-01T09:05", "2024-12-01T09:11", "2024-12-01T09:30",
              "2024-12-01T09:30", "2024-12-01T10:00", "2024-12-01T10:05"):
        rows += load(t)
    rows.append(("99", "901", "M-901", None, "1", "Bike", ts("2024-12-01T09:05")))
    return stations, spark.createDataFrame(rows, CAPACITY)


def test_backfill_rerun_replaces_hours(spark, fresh_dir):
    base = data_dir("sf0.01")
    first = jobs.availability_backfill(spark, base, table_path=fresh_dir).count()
    again = jobs.availability_backfill(spark, base, table_path=fresh_dir).count()
    assert first == again


def test_series_filter_reaches_both_scans(spark):
    plan = jobs.station_series(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("EqualTo(station_id,10)") == 2


def test_empty_capacity_gives_zero_rows_for_every_station(spark, tmp_path):
    base = data_dir("sf0.001")
    stations = spark.read.parquet(f"{base}/stations.parquet")
    folder = str(tmp_path)
    stations.write.parquet(f"{folder}/stations.parquet")
    spark.read.parquet(f"{base}/capacity.parquet").limit(0).write.parquet(f"{folder}/capacity.parquet")
    out = jobs.availability_rollup(spark, folder, table_path=f"{folder}/agg").collect()
    assert len(out) == 12 * stations.select("station_id").distinct().count()
    assert all(r.nb_bikes_available == 0 for r in out)
