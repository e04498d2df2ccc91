"""A ledger of loads: the rows each one added and the size of its table right after it.

The sizes come from the writes themselves, so no loaded table is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockwatch.functions.timekeys import from_micros
from dockwatch.session import exists
from dockwatch.sinks.tables import append_table

LEDGER = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("ingestion_time", T.TimestampType()),
    T.StructField("loaded_rows", T.LongType()),
    T.StructField("table_rows", T.LongType()),
    T.StructField("column_count", T.IntegerType()),
])


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LEDGER).parquet(path) if exists(spark, path) else spark.createDataFrame([], LEDGER)


def append_with_ledger(batch: DataFrame, name: str, path: str, schema: T.StructType, ledger_path: str) -> None:
    """Append a batch to a table and note its loads, in the order of their times.

    A batch of one load is counted while it is written. One of several is read again to count each.
    """
    spark, seen = batch.sparkSession, Observation()
    micros = F.unix_micros("ingestion_time")
    append_table(batch.observe(seen, F.count(F.lit(1)).alias("rows"), F.min(micros).alias("first"), F.max(micros).alias("last")),
                 path, schema)
    found = seen.get
    if not found["rows"]:
        return
    if found["first"] == found["last"]:
        loads = spark.createDataFrame([(from_micros(found["first"]), found["rows"])], "ingestion_time timestamp, loaded_rows bigint")
    else:
        loads = batch.groupBy("ingestion_time").agg(F.count(F.lit(1)).alias("loaded_rows"))
    before = read_ledger(spark, ledger_path).where(F.col("table_name") == name).agg(F.max("table_rows")).first()[0] or 0
    so_far = F.sum("loaded_rows").over(Window.orderBy("ingestion_time"))  # one row for each load of the batch
    loads.select(F.lit(name).alias("table_name"), "ingestion_time", "loaded_rows", (so_far + before).alias("table_rows"),
                 F.lit(len(schema)).alias("column_count")).coalesce(1).write.mode("append").parquet(ledger_path)
