"""Storing what later steps read more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockwatch.session import scratch_path


def stored(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to the shared scratch folder and read back, so that no later step repeats them."""
    path = scratch_path(spark, name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
