"""Append-only base tables and the hour-partitioned availability table.

Every write conforms the batch to the declared schema first: a batch whose
column names differ (missing, extra or renamed) is rejected before anything is
written. Base tables are partitioned by the UTC date of the load so that time
filters prune whole folders, and each load adds files without touching others.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockwatch.functions.timekeys import utc
from dockwatch.schemas import AVAILABILITY, column_names
from dockwatch.session import exists, scratch_path

DATE_PARTITION = "ingestion_date"
RUN_HOUR_PARTITION = "run_hour_key"
# Folder inside a merged table that lists the files without repeats; readers pass over names that start so.
MERGED_FILES = "_merged_files"
# Dates that one task writes side by side. A task with more of them sorts the rest of its rows by date.
OPEN_DATES = 16


class SchemaMismatch(ValueError):
    """A batch does not carry exactly the declared columns."""


def conform(batch: DataFrame, schema: T.StructType) -> DataFrame:
    """Check column names against the declared schema, then order and type them.

    Casts go through ``DataFrame.to``, which refuses lossy conversions instead
    of writing nulls.
    """
    declared = column_names(schema)
    got = batch.columns
    missing = [c for c in declared if c not in got]
    extra = [c for c in got if c not in declared]
    if missing or extra or len(got) != len(declared):
        raise SchemaMismatch(f"batch columns differ from the declared ones: missing={missing} extra={extra}")
    return batch.to(schema)


def with_date_partition(batch: DataFrame, time_column: str = "ingestion_time") -> DataFrame:
    return batch.withColumn(DATE_PARTITION, F.to_date(F.col(time_column)))


@contextmanager
def dates_side_by_side(spark: SparkSession) -> Iterator[None]:
    """Writes in this block keep a file open for each date of a task, so that rows need no sort by date first.

    Sorting would hold or spill every row of a load. The session's own setting comes back afterwards.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(OPEN_DATES))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def append_table(batch: DataFrame, path: str, schema: T.StructType,
                 time_column: str = "ingestion_time") -> None:
    """Append one batch to a date-partitioned table; never overwrites earlier loads."""
    rows = with_date_partition(conform(batch, schema), time_column)
    with dates_side_by_side(rows.sparkSession):
        rows.write.mode("append").partitionBy(DATE_PARTITION).parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table written by :func:`append_table`, with its ``ingestion_date`` column."""
    full = T.StructType(list(schema.fields) + [T.StructField(DATE_PARTITION, T.DateType())])
    return spark.read.schema(full).parquet(path)


def kept_rows(rows: DataFrame, name: str) -> DataFrame:
    """Rows written to a new scratch folder and read back, so that several writes agree on them."""
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_hour_key(run_hour: F.Column) -> F.Column:
    """Folder-safe text key of a run hour (no colons), e.g. 20260505T09."""
    return F.date_format(run_hour, "yyyyMMdd'T'HH")


def _by_run_hour(rows: DataFrame) -> DataFrame:
    """Key rows by run hour and bring each hour together: few files for small hours, several tasks for large ones."""
    keyed = rows.withColumn(RUN_HOUR_PARTITION, run_hour_key(F.col("run_hour")))
    return keyed.hint("rebalance", RUN_HOUR_PARTITION)


def replace_run_hours(rows: DataFrame, path: str) -> None:
    """Write availability rows, replacing the stored rows of every run hour they carry.

    Dynamic partition overwrite touches only the run hours present in ``rows``,
    so rerunning an hour replaces it and leaves every other hour alone.
    """
    keyed = _by_run_hour(rows)
    (keyed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(RUN_HOUR_PARTITION).parquet(path))


def append_run_hours(rows: DataFrame, path: str) -> None:
    """Append availability rows by run hour, as the original job did: reruns add rows."""
    _by_run_hour(rows).write.mode("append").partitionBy(RUN_HOUR_PARTITION).parquet(path)


def read_availability(spark: SparkSession, path: str, first_hour: datetime | None = None,
                      last_hour: datetime | None = None) -> DataFrame:
    """Read the availability table, or only the folders of the run hours from the first to the last one given."""
    stored = T.StructType([*AVAILABILITY.fields, T.StructField("run_hour", T.TimestampType()),
                           T.StructField(RUN_HOUR_PARTITION, T.StringType())])
    rows = spark.read.schema(stored).parquet(path)
    if first_hour is not None:
        rows = rows.where(F.col(RUN_HOUR_PARTITION) >= run_hour_key(F.lit(utc(first_hour))))
    if last_hour is not None:
        rows = rows.where(F.col(RUN_HOUR_PARTITION) <= run_hour_key(F.lit(utc(last_hour))))
    return rows.drop(RUN_HOUR_PARTITION)


def _files_of_dates(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """``file`` and its ``ingestion_date`` for every file that ``rows`` of a date-partitioned table are read from."""
    files = spark.createDataFrame([("/".join(f.split("/")[-2:]),) for f in rows.inputFiles()], "file string")
    day = F.substring_index(F.substring_index("file", "/", 1), "=", -1)
    return files.select("file", F.try_to_date(day, "yyyy-MM-dd").alias(DATE_PARTITION))


def loads_to_compare(stored: DataFrame, arrived: DataFrame, columns: list[str], time_column: str) -> DataFrame:
    """``load_time`` of every load that may hold a row twice: those that arrive, and stored ones with a repeated checksum.

    Checksums tell nulls in different columns apart. Two rows that share one by chance only add a load to compare.
    """
    checksum = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])
    sums = stored.select(F.col(time_column).alias("load_time"), checksum.alias("checksum"))
    # Nearly all are different, so they are dealt out as they are instead of being gathered in each task first.
    repeated = sums.repartition("load_time", "checksum").groupBy("load_time", "checksum").count().where("count > 1")
    return repeated.select("load_time").union(arrived.select(F.col(time_column))).distinct()


def merge_rows(spark: SparkSession, late: DataFrame, path: str, schema: T.StructType, staging_path: str,
               time_column: str = "ingestion_time") -> None:
    """Merge late rows into a date-partitioned table so that it holds each distinct row once.

    Only dates that gain rows or lose repeats are written. Their rows are stored in ``staging_path``
    first, so a merge that is stopped while it replaces dates can be finished from there, and merging
    the same rows again changes nothing. Nothing else may write to the table meanwhile.

    Each merge records the table's files, which now hold no repeats. The next one reads only the dates
    that late rows carry or that got other files since, not the whole history. Equal rows are of one load,
    so only loads that arrive or hold repeats are compared row by row; the others are copied as they are.
    """
    stored = read_partitioned(spark, path, schema)
    arrived = with_date_partition(conform(late, schema), time_column)
    record = f"{path}/{MERGED_FILES}"
    known = spark.read.schema("file string").parquet(record) if exists(spark, record) else None
    if known is not None:
        changed = _files_of_dates(spark, stored).join(known, "file", "left_anti")
        dates = changed.select(DATE_PARTITION).union(arrived.select(DATE_PARTITION)).distinct().collect()
        day = F.col(DATE_PARTITION)  # one folder holds all rows without a time, and is always read
        stored = stored.where(day.isNull() | day.isin([r[0] for r in dates if r[0] is not None]))
    columns = column_names(schema)
    compared = kept_rows(loads_to_compare(stored, arrived, columns, time_column), "merge_loads")
    of_compared = F.col(time_column).eqNullSafe(F.col("load_time"))
    rows = kept_rows(
        stored.withColumn("stored", F.lit(1)).unionByName(arrived.withColumn("stored", F.lit(0)))
        .join(compared, of_compared, "left_semi")
        .groupBy(*columns, DATE_PARTITION).agg(F.sum("stored").alias("copies")), "merge_rows")
    changed = rows.where(F.col("copies") != 1).select(F.col(DATE_PARTITION).alias("changed_date")).distinct()
    merged = (stored.join(compared, of_compared, "left_anti").unionByName(rows.drop("copies").hint("rebalance", DATE_PARTITION))
              .join(changed, F.col(DATE_PARTITION).eqNullSafe(F.col("changed_date")), "left_semi"))
    with dates_side_by_side(spark):
        merged.write.partitionBy(DATE_PARTITION).parquet(staging_path)
        (read_partitioned(spark, staging_path, schema).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(DATE_PARTITION).parquet(path))
    files = _files_of_dates(spark, read_partitioned(spark, path, schema)).select("file")
    if known is not None:
        files = files.join(known, "file", "left_anti")
    files.coalesce(1).write.mode("append").parquet(record)
