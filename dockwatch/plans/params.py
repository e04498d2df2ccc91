"""Run parameters derived from the tables when a caller does not give them."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame

from dockwatch.functions.timekeys import time_bounds, truncate_hour


def latest_run(capacity: DataFrame) -> datetime:
    """The clock of a run over the latest capacity load: its last load time.

    With no load stored yet, the run is the current UTC clock, read once.
    """
    _, hi = time_bounds(capacity)
    return hi if hi is not None else datetime.now(timezone.utc)


def run_hour_span(capacity: DataFrame) -> tuple[datetime, datetime]:
    """First and last run hour the capacity table spans (the current hour when it is empty)."""
    lo, hi = time_bounds(capacity)
    if lo is None:
        now = truncate_hour(datetime.now(timezone.utc))
        return now, now
    return truncate_hour(lo), truncate_hour(hi)
