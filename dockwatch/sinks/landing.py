"""Landing area for raw feed answers, keyed by UTC fetch date and hour.

Every poll is kept: a second poll in the same hour adds a file next to the
first instead of replacing it. Bodies are stored byte for byte.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from dockwatch.operators.snapshots import landing_rows
from dockwatch.schemas import FEED_POLLS

LANDING = T.StructType(list(FEED_POLLS.fields) + [
    T.StructField("ingestion_date", T.DateType()),
    T.StructField("ingestion_hour", T.IntegerType()),
])
LANDING_PARTITIONS = ["ingestion_date", "ingestion_hour"]
# Readers take up to 4,096 rows of a row group into memory at once, which may be gigabytes of bodies.
BODY_ROW_GROUPS = {"parquet.block.row.count.limit": "100"}


def land_polls(polls: DataFrame, path: str) -> None:
    """Append landed answers under ``ingestion_date=.../ingestion_hour=...`` folders."""
    landing_rows(polls).write.mode("append").options(**BODY_ROW_GROUPS).partitionBy(*LANDING_PARTITIONS).parquet(path)


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LANDING).parquet(path)
