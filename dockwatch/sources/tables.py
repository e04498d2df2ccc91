"""Read the base tables of a folder under their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockwatch.schemas import TABLE_SCHEMAS
from dockwatch.session import ensure_utc


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` in ``base_dir`` (one Parquet file or folder per table)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table; its declared columns and types, without those of partition folders.

    The session clock is pinned to UTC first, since every date, hour and mark
    derived from these tables is a UTC one.
    """
    ensure_utc(spark)
    path, schema = table_path(base_dir, name), TABLE_SCHEMAS.get(name)
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
