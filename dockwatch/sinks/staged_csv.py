"""Stage table rows as CSV files with a header, in declared column order.

The writer keeps every value as it is: quotes are doubled rather than
backslash-escaped, edge spaces are not trimmed, an empty string is written
quoted so that it stays distinct from null, and times use one fixed pattern.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from dockwatch.sinks.tables import conform

TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "timestampFormat": TIME_PATTERN,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

# Values may span lines, so a file is read whole by one task; more rows than this go to further files.
ROWS_PER_FILE = 500_000


def write_csv(rows: DataFrame, path: str, schema: T.StructType, mode: str = "errorifexists") -> None:
    """Write rows under the declared schema as header-led CSV files in ``path``."""
    conform(rows, schema).write.mode(mode).options(**CSV_OPTIONS).option("maxRecordsPerFile", ROWS_PER_FILE).csv(path)
