"""Merging streamed batches while readers and the stream go on."""

import os

from pyspark.sql import functions as F

from helpers import data_dir
from dockwatch.schemas import CAPACITY
from dockwatch.streaming import windows
from dockwatch.streaming.common import table_stream


def bag(rows):
    return sorted(map(str, rows.collect()))


def test_nothing_changes_for_readers(spark, fresh_dir):
    rows = spark.read.schema(CAPACITY).parquet(os.path.join(data_dir("odd"), "capacity.parquet"))
    rows = rows.where("hash(vehicle_id) % 8 = 0")
    whole = bag(rows.groupBy("station_id", "vehicle_type_id", F.window("ingestion_time", "5 minutes")).count()
                .select("station_id", "vehicle_type_id", "window.start", "count"))
    counts, vehicles = windows.window_table(spark, f"{fresh_dir}/counts"), windows.vehicle_table(spark, f"{fresh_dir}/vehicles")
    parts = rows.repartition(4).withColumn("part", F.spark_partition_id()).cache()
    for part in range(4):  # each part arrives after a compaction of those before it
        parts.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(f"{fresh_dir}/in/capacity.parquet")
        stream = table_stream(spark, f"{fresh_dir}/in", "capacity", CAPACITY, max_files_per_trigger=1)
        windows.start_windowed_counts(stream, counts, f"{fresh_dir}/checkpoint", vehicles).awaitTermination()
        if part == 2:
            continue
        early_reader, before = counts.read(), bag(counts.read())
        counts.compact()
        vehicles.compact()
        assert bag(counts.read()) == before == bag(counts.stored()) == bag(early_reader)
    counts.write(counts.stored().limit(5), 1)  # a merged batch that is repeated
    counts.compact()
    assert bag(counts.stored().select("station_id", "vehicle_type_id", F.col("window_start").alias("start"),
                                      F.col("vehicles").alias("count"))) == whole
    assert bag(vehicles.read()) == bag(rows)
    assert len(os.listdir(f"{fresh_dir}/counts/merged")) == 3


def test_rows_without_merging_are_compacted_without_a_shuffle(spark, fresh_dir):
    vehicles = windows.vehicle_table(spark, fresh_dir)
    rows = spark.createDataFrame([("10", str(n), None, None, "1", "Bike", None) for n in range(8)], CAPACITY)
    for batch in range(4):
        vehicles.write(rows.repartition(2), batch)
    assert "Exchange" not in vehicles.compacted()._jdf.queryExecution().executedPlan().toString()
    vehicles.compact()
    assert len(vehicles.stored().inputFiles()) == 1 and vehicles.stored().count() == 32
