"""Strict casts of staged text into declared types.

A value that does not fit its type (or its time pattern) fails the job with
an error naming the column, whatever the session's ANSI setting; a null stays
null. Text columns pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"
# What a number looks like; Spark's casts also take type suffixes such as the d of 97.5d.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def strict_cast(text: Column, name: str, data_type: T.DataType, time_pattern: str = TIME_PATTERN) -> Column:
    if isinstance(data_type, T.StringType):
        return text.alias(name)
    if isinstance(data_type, T.TimestampType):
        parsed = F.try_to_timestamp(text, F.lit(time_pattern))
    elif isinstance(data_type, T.NumericType):
        parsed = F.when(text.rlike(NUMBER_PATTERN), text.try_cast(data_type))
    else:
        parsed = text.try_cast(data_type)
    bad = text.isNotNull() & parsed.isNull()
    message = F.concat(F.lit(f"value of {name} does not fit {data_type.simpleString()}: "), text)
    return F.when(bad, F.raise_error(message)).otherwise(parsed).cast(data_type).alias(name)


def cast_text_rows(rows: DataFrame, schema: T.StructType, time_pattern: str = TIME_PATTERN) -> DataFrame:
    """Cast every column of a text batch to its declared type, failing on the first bad value."""
    return rows.select(*[strict_cast(F.col(f.name), f.name, f.dataType, time_pattern) for f in schema.fields])
