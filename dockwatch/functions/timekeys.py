"""Time keys: run hours, five-minute marks and the text keys that name a poll.

All times are UTC. Python datetimes handed to Spark are made timezone-aware
first, so a driver in another zone cannot shift them.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The rollup's grid: marks five minutes apart, twelve per run, the run hour last.
MARK_STEP_MINUTES = 5
MARKS_PER_RUN = 12
RUN_SPAN = timedelta(minutes=MARK_STEP_MINUTES * (MARKS_PER_RUN - 1))

_MICROS_PER_MINUTE = 60_000_000


def utc(ts: datetime) -> datetime:
    """Return ``ts`` as an aware UTC datetime (naive values are taken as UTC)."""
    if ts.tzinfo is None:
        return ts.replace(tzinfo=timezone.utc)
    return ts.astimezone(timezone.utc)


def from_micros(micros: int) -> datetime:
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=int(micros))


def to_micros(ts: datetime) -> int:
    delta = utc(ts) - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def truncate_hour(ts: datetime) -> datetime:
    return utc(ts).replace(minute=0, second=0, microsecond=0)


def run_bounds(as_of: datetime) -> tuple[datetime, datetime]:
    """First and last mark of the run at ``as_of``: H-55min and H, H the hour of as_of."""
    hour = truncate_hour(as_of)
    return hour - RUN_SPAN, hour


def step_interval(step_minutes: int) -> Column:
    return F.expr(f"INTERVAL {int(step_minutes)} MINUTES")


def mark_sequence(start: datetime, stop: datetime, step_minutes: int = MARK_STEP_MINUTES) -> Column:
    """Array column of the marks start, start+step, ... up to stop (included when on a mark)."""
    if utc(stop) < utc(start):
        raise ValueError(f"mark range is reversed: {start} > {stop}")
    return F.sequence(F.lit(utc(start)), F.lit(utc(stop)), step_interval(step_minutes))


def is_aligned(ts: Column, step_minutes: int = MARK_STEP_MINUTES, origin: datetime | None = None) -> Column:
    """True when ``ts`` lies exactly on a mark of the given step (seconds and fraction zero)."""
    offset = to_micros(origin) if origin is not None else 0
    step = int(step_minutes) * _MICROS_PER_MINUTE
    return ((F.unix_micros(ts) - F.lit(offset)) % F.lit(step)) == 0


def floor_to_mark(ts: Column, step_minutes: int = MARK_STEP_MINUTES) -> Column:
    """Truncate ``ts`` down to the five-minute (or ``step``) mark at or before it."""
    step = int(step_minutes) * _MICROS_PER_MINUTE
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def run_hour_of_mark(ts: Column) -> Column:
    """The run hour whose twelve marks include ``ts``: the hour of ts + 55 minutes."""
    return F.date_trunc("hour", ts + F.expr(f"INTERVAL {int(RUN_SPAN.total_seconds() // 60)} MINUTES"))


def ingestion_keys(ts: Column) -> dict[str, Column]:
    """Load time and the text keys that name a poll's storage paths."""
    minute = F.date_trunc("minute", ts)
    ymd = F.date_format(ts, "yyyy-MM-dd")
    hour = F.date_format(ts, "HH:00:00")
    return {
        "ingestion_time": minute,
        "ingestion_ymd": ymd,
        "ingestion_hour": hour,
        "ingestion_minute": F.date_format(ts, "HH:mm:00"),
        "raw_path": F.concat(F.lit("raw_data/"), ymd, F.lit("/"), hour, F.lit("/data.json")),
    }


def time_bounds(df: DataFrame, column: str = "ingestion_time",
                last_column: str | None = None) -> tuple[datetime | None, datetime | None]:
    """Smallest value of a timestamp column and greatest of it (or of another), read with one small aggregate."""
    row = df.agg(F.unix_micros(F.min(column)).alias("lo"), F.unix_micros(F.max(last_column or column)).alias("hi")).first()
    if row is None or row["lo"] is None:
        return None, None
    return from_micros(row["lo"]), from_micros(row["hi"])


def prune_dates(df: DataFrame, lo: datetime, hi: datetime, date_column: str = "ingestion_date") -> DataFrame:
    """Add a partition filter on a date column when the table is stored by date.

    A filter on the timestamp alone does not prune date partitions, so jobs
    that read a narrow time range add this one as well.
    """
    if date_column not in df.columns:
        return df
    return df.where(F.col(date_column).between(F.lit(utc(lo).date()), F.lit(utc(hi).date())))
