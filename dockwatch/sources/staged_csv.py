"""Read staged CSV files back under a declared schema, strictly.

The header must name exactly the declared columns in order (a reordered or
renamed header fails the read instead of silently shifting values), quoted
values may span lines, and a malformed value fails the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from dockwatch.sinks.staged_csv import CSV_OPTIONS


# The writer stores null as an unquoted empty field and "" as a quoted one. On
# reading, the parser hands an unquoted empty field over as this marker, which
# no text value holds, so only true nulls become null and "" stays "".
UNQUOTED_EMPTY = "\u0000\u2400null\u0000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return (spark.read.schema(schema).options(**CSV_OPTIONS)
            .option("multiLine", "true").option("nullValue", UNQUOTED_EMPTY).option("enforceSchema", "false").option("mode", "FAILFAST")
            .csv(path))
