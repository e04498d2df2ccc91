"""Feeds polled on schedule: fetch, land and load as one continuous job.

Each micro-batch makes the polls that fell due since the last one, lands the answers under date and hour,
and loads both tables from what was landed. An answer cannot be fetched twice, so a batch that is repeated
after a crash goes on from its landed answers if they are complete; all its writes carry its number and
replace what its first attempt left.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dockwatch.functions.snapshot import LOAD_MODES
from dockwatch.functions.timekeys import MARK_STEP_MINUTES, time_bounds
from dockwatch.operators.snapshots import landing_rows
from dockwatch.session import exists
from dockwatch.sinks.landing import LANDING_PARTITIONS, read_landing
from dockwatch.sources.feed_fetch import DEFAULT_TIMEOUT_SECONDS, fetch_polls
from dockwatch.streaming.common import BATCH_COLUMN, read_batches, start
from dockwatch.streaming.ingest import load_batch

# Gives the polls due after one time and up to another: columns url, address and polled_at.
DuePolls = Callable[[datetime, datetime], DataFrame]


def every_active_feed(feeds: DataFrame) -> DuePolls:
    """Each active registered feed once, at the time it is fetched. Polls missed while stopped are not made up for."""
    active = feeds.where("active").select("url", F.col("url").alias("address"), F.lit(None).cast("timestamp").alias("polled_at"))
    return lambda after, until: active


def scheduled_polls(schedule: DataFrame) -> DuePolls:
    """The rows of ``schedule`` whose ``polled_at`` falls due; their answers are stamped with that time."""
    return lambda after, until: schedule.where((F.col("polled_at") > F.lit(after)) & (F.col("polled_at") <= F.lit(until)))


def poll_batch(spark: SparkSession, marks: DataFrame, batch_id: int, due: DuePolls, root: str, timeout: float) -> None:
    """Make the polls due at the batch's marks, unless an earlier attempt has landed them, and load the answers."""
    first, last = time_bounds(marks, "mark")
    if first is None:
        return
    landing = f"{root}/landing/{BATCH_COLUMN}={int(batch_id)}"
    if not exists(spark, f"{landing}/_SUCCESS"):
        answers = fetch_polls(due(first - timedelta(minutes=MARK_STEP_MINUTES), last), timeout)
        landing_rows(answers).write.mode("overwrite").partitionBy(*LANDING_PARTITIONS).parquet(landing)
    landed = read_landing(spark, landing)
    for mode in LOAD_MODES:
        load_batch(landed, batch_id, mode, f"{root}/{mode}", f"{root}/{mode}_rejected", f"{root}/{mode}_polls")


def start_feed_stream(spark: SparkSession, marks: DataFrame, due: DuePolls, root: str, checkpoint: str,
                      trigger: dict | None = None, timeout: float = DEFAULT_TIMEOUT_SECONDS) -> StreamingQuery:
    """Keep the tables ``stations`` and ``capacity`` under ``root`` loaded with the polls due at ``marks``.

    Beside them lie the landed answers, the rejected polls with their reasons, and what each poll gave.
    """
    writer = marks.writeStream.foreachBatch(
        lambda batch, batch_id: poll_batch(spark, batch, batch_id, due, root, timeout))
    return start(writer, checkpoint, trigger)


def polls_made(spark: SparkSession, root: str) -> DataFrame:
    """Every landed answer with its load time and the rows it gave each table."""
    result = read_landing(spark, f"{root}/landing").select("url", "fetched_at", "body")
    for mode, name in (("stations", "station_rows"), ("capacity", "vehicle_rows")):
        given = read_batches(spark, f"{root}/{mode}_polls").select("url", "fetched_at", "ingestion_time",
                                                                   F.col("loaded_rows").alias(name))
        result = result.join(given if mode == "stations" else given.drop("ingestion_time"), ["url", "fetched_at"])
    return result.select("url", "fetched_at", "ingestion_time", "body", "station_rows", "vehicle_rows")
