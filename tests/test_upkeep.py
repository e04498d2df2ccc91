"""Jobs that keep stored tables right, or store them for other readers, against DuckDB statements and their own laws."""

import os
from datetime import datetime, timedelta

import pytest

from helpers import assert_same_rows, data_dir, duck_rows, spark_rows
from dockwatch.plans import  streams
from dockwatch.schemas import CAPACITY, FEED_POLLS
from dockwatch.sinks.ledger import append_with_ledger, read_ledger
from dockwatch.sources.tables import read_table
from dockwatch.streaming import outages


@pytest.mark.parametrize("job,sql", [
    (streams.feed_outages, outages.FEED_OUTAGES_SQL),
])
def test_matches_sql(spark, job, sql):
    base = data_dir("odd")
    assert_same_rows(spark_rows(job(spark, base)), duck_rows(base, sql), tol=1e-6)


def test_the_ledger_counts_single_loads_while_they_are_written(spark, fresh_dir):
    clock = datetime(2026, 5, 1, 8)
    def load(minutes):
        rows = [("s", "v", None, None, "1", None, clock + timedelta(minutes=m)) for m in minutes]
        append_with_ledger(spark.createDataFrame(rows, CAPACITY), "capacity", f"{fresh_dir}/t", CAPACITY, f"{fresh_dir}/ledger")
    for minutes in ([0, 0, 0], [], [10, 5, 5], [2]):
        load(minutes)
    found = read_ledger(spark, f"{fresh_dir}/ledger").orderBy("table_rows").collect()
    assert [(r["ingestion_time"].minute, r["loaded_rows"], r["table_rows"]) for r in found] == [(0, 3, 3), (5, 2, 5), (10, 1, 6), (2, 1, 7)]


def test_outages_last_until_a_poll_delivers_and_late_polls_mend_them(spark, fresh_dir):
    # Made up for the test: feed "a" answers at :00 and :20, "b" at :00 only; a's poll of :10 arrives a run later.
    def polls(*rows):
        found = [(url, status, '{"stations":[]}', datetime(2026, 5, 1, 8, minute, 7)) for url, status, minute in rows]
        spark.createDataFrame(found, FEED_POLLS).coalesce(1).write.mode("append").parquet(f"{fresh_dir}/in")
        stream = spark.readStream.schema(FEED_POLLS).parquet(f"{fresh_dir}/in")
        outages.start_outcome_stream(stream, table, f"{fresh_dir}/checkpoint").awaitTermination()
        return sorted((r["url"], r["down_from"].minute, r["back_at"] and r["back_at"].minute, r["missed"], r["failed_polls"])
                      for r in outages.feed_outages(table.read()).collect())
    table = outages.outcome_table(spark, f"{fresh_dir}/outcomes")
    assert polls(("a", 200, 0), ("b", 200, 0), ("a", 503, 5), ("a", 503, 5), ("a", 200, 20)) == [("a", 5, 20, 3, 1), ("b", 5, None, 4, 0)]
    assert polls(("a", 200, 10), ("a", 200, 0)) == [("a", 5, 10, 1, 1), ("a", 15, 20, 1, 0), ("b", 5, None, 4, 0)]
