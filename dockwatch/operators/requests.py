"""Entry-point calls: which load each request body asks for.

A body must be a JSON object; its ``mode`` picks the stations load only when
it is exactly the string "stations", and the capacity load for any other
object. Anything else (null, empty, not JSON, not an object) fails the call.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockwatch.functions.snapshot import is_json_object
from dockwatch.operators.loads import CALLS, for_each_call

FAILED = "failed"


def chosen_load(payload: Column) -> Column:
    """"stations", "capacity", or null when the call fails."""
    mode = F.from_json(payload, "mode string")["mode"]
    is_stations = F.coalesce(mode == F.lit("stations"), F.lit(False))
    return F.when(is_json_object(payload),
                  F.when(is_stations, F.lit("stations")).otherwise(F.lit("capacity")))


def etl_entry(requests: DataFrame) -> DataFrame:
    """Per call: the load it runs (null for a failed call)."""
    return requests.select("request_id", "received_at", chosen_load(F.col("payload")).alias("load"))


def accepted_runs(requests: DataFrame) -> DataFrame:
    """Accepted calls stamped once with their minute-truncated clock: what each one loads, and when."""
    return (etl_entry(requests).where(F.col("load").isNotNull())
            .withColumn("run_time", F.date_trunc("minute", "received_at")))


def polls_with_calls(requests: DataFrame, polls: DataFrame, load: str) -> DataFrame:
    """Each poll landed in the minute of an accepted call of one load, once, with the number of ``calls`` that read it.

    Calls are counted per minute and sent to the polls, one small row a minute, so bodies stay where they are.
    """
    calls = accepted_runs(requests).where(F.col("load") == load).groupBy("run_time").agg(F.count(F.lit(1)).alias(CALLS))
    landed = polls.withColumn("run_time", F.date_trunc("minute", "fetched_at")).join(F.broadcast(calls), "run_time")
    return landed.select(*polls.columns, CALLS)


def polls_to_load(requests: DataFrame, polls: DataFrame, load: str) -> DataFrame:
    """The polls that the accepted calls of one load read: all those landed in a call's minute.

    Every call runs its load, so a minute with several calls (such as a retried one) gives its polls
    once for each.
    """
    return for_each_call(polls_with_calls(requests, polls, load))


def request_mix(requests: DataFrame) -> DataFrame:
    """Calls per UTC day and chosen load, failed calls included."""
    load = F.coalesce(chosen_load(F.col("payload")), F.lit(FAILED))
    return (requests.groupBy(F.to_date("received_at").alias("day"), load.alias("load"))
            .agg(F.count(F.lit(1)).alias("calls")))


_LOAD = """CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
         THEN CASE WHEN json_type(payload, '$.mode') = 'VARCHAR' AND payload->>'$.mode' = 'stations'
                   THEN 'stations' ELSE 'capacity' END END"""

ETL_ENTRY_SQL = f"""
SELECT request_id, received_at, {_LOAD} AS load
FROM (SELECT request_id, received_at, CASE WHEN json_valid(payload) THEN payload END AS payload FROM etl_requests)
"""

REQUEST_MIX_SQL = f"""
SELECT CAST(received_at AS DATE) AS day, coalesce({_LOAD}, 'failed') AS load, count(*) AS calls
FROM (SELECT received_at, CASE WHEN json_valid(payload) THEN payload END AS payload FROM etl_requests)
GROUP BY ALL
"""
