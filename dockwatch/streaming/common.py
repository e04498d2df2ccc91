"""Stream sources, triggers and idempotent batch writes shared by the streaming jobs.

Every ``foreachBatch`` write here is keyed by the micro-batch id: a batch that
is replayed after a failure (its output written, its commit not yet recorded)
overwrites exactly what its first attempt wrote, so each input row is loaded
once across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from dockwatch.session import is_folder
from dockwatch.sources.tables import table_path

BATCH_COLUMN = "load_batch"

# Production cadence: one micro-batch per five-minute poll.
FIVE_MINUTES = {"processingTime": "5 minutes"}
# Catch up on everything that has landed, then stop.
AVAILABLE_NOW = {"availableNow": True}


def table_stream(spark: SparkSession, folder: str, name: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The table ``name.parquet`` of ``folder`` as a stream of its files, in arrival order.

    A table that is a folder of part files, by date or not, is watched itself, so files that arrive
    later are read too. A table that is a single file is the only one read of those beside it.
    """
    reader = spark.readStream.schema(schema)
    path = table_path(folder, name)
    if not is_folder(spark, path):
        reader, path = reader.option("pathGlobFilter", f"{name}.parquet"), folder
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path).select(*schema.fieldNames())


def write_batch(rows: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows, replacing whatever an earlier attempt of the same batch wrote."""
    keyed = rows.withColumn(BATCH_COLUMN, F.lit(int(batch_id)))
    (keyed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*(partition_by or []), BATCH_COLUMN).parquet(path))


def read_batches(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Every batch written by :func:`write_batch`, without the batch key."""
    reader = spark.read
    if schema is not None:
        full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COLUMN, T.LongType())])
        reader = reader.schema(full)
    return reader.parquet(path).drop(BATCH_COLUMN)


def start(query_writer, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    return query_writer.option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)).start()
