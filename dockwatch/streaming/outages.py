"""Outages of feeds, as polls stream in: a missed poll looks like an empty station, so somebody must be told."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from dockwatch.functions.timekeys import MARK_STEP_MINUTES
from dockwatch.operators.feeds import poll_flags
from dockwatch.sinks.compaction import BatchedTable
from dockwatch.streaming.common import start

OUTCOMES = T.StructType([T.StructField("url", T.StringType()), T.StructField("fetched_at", T.TimestampType()),
                         T.StructField("good", T.BooleanType())])
STEP_MICROS = MARK_STEP_MINUTES * 60_000_000


def outcome_table(spark: SparkSession, root: str) -> BatchedTable:
    """Whether each poll delivered, once per poll however often it was landed."""
    return BatchedTable(spark, root, OUTCOMES, lambda rows: rows.groupBy("url", "fetched_at").agg(F.bool_or("good").alias("good")))


def start_outcome_stream(polls: DataFrame, outcomes: BatchedTable, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep noting how each poll went. ``feed_outages`` of the table then lists all outages, lasting ones too."""
    writer = polls.writeStream.foreachBatch(
        lambda batch, batch_id: outcomes.write(poll_flags(batch).select(*OUTCOMES.fieldNames()), batch_id))
    return start(writer, checkpoint, trigger)


def feed_outages(outcomes: DataFrame) -> DataFrame:
    """Each unbroken run of five-minute intervals in which a feed delivered nothing, from its start to the next delivery.

    Feeds are due in every interval from the first to the last that holds any poll. An outage that lasts has no
    end yet; a late poll that did deliver splits or ends the outage it falls in.
    """
    slot = F.floor(F.unix_micros("fetched_at") / STEP_MICROS)
    bounds = outcomes.agg(F.struct(F.min(slot).alias("first"), F.max(slot).alias("last"))).scalar()
    slots = outcomes.groupBy("url", slot.alias("slot")).agg(F.bool_or("good").alias("delivered"), F.count(F.lit(1)).alias("polls"))
    # A delivery before the first interval gives every feed something that its first outage follows.
    origin = outcomes.select("url").distinct().select("url", (bounds["first"] - 1).alias("slot"), F.lit(True).alias("delivered"),
                                                      F.lit(0).cast("bigint").alias("polls"))
    by_url = Window.partitionBy("url").orderBy("slot")
    runs = (slots.unionByName(origin).withColumn("run", F.count_if("delivered").over(by_url)).groupBy("url", "run")
            .agg(F.min("slot").alias("slot"), F.sum(F.when(~F.col("delivered"), F.col("polls")).otherwise(0)).alias("failed_polls")))
    back = F.lead("slot").over(by_url)
    missed = F.coalesce("back", bounds["last"] + 1) - F.col("slot") - 1

    def time(at) -> F.Column:
        return F.timestamp_micros(at * STEP_MICROS)

    return runs.withColumn("back", back).withColumn("missed", missed).where("missed > 0").select(
        "url", time(F.col("slot") + 1).alias("down_from"), time(F.col("back")).alias("back_at"), "missed", "failed_polls")


FEED_OUTAGES_SQL = """
WITH p AS (SELECT url, fetched_at, floor(epoch_us(fetched_at) / 300000000)::BIGINT AS slot,
                  bool_or(coalesce(status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
                                   AND json_type(body, '$.stations') = 'ARRAY' END, false)) AS good
           FROM feed_polls GROUP BY url, fetched_at),
grid AS (SELECT url, unnest(range(lo, hi + 1)) AS slot FROM (SELECT DISTINCT url FROM p), (SELECT min(slot) AS lo, max(slot) AS hi FROM p)),
s AS (SELECT g.url, g.slot, coalesce(bool_or(good), false) AS up, count(p.url) AS polls
      FROM grid g LEFT JOIN p ON p.url = g.url AND p.slot = g.slot GROUP BY g.url, g.slot),
r AS (SELECT *, slot - row_number() OVER (PARTITION BY url, up ORDER BY slot) AS island, max(slot) OVER () AS hi FROM s)
SELECT url, make_timestamp(min(slot) * 300000000) AS down_from,
       CASE WHEN max(slot) < max(hi) THEN make_timestamp((max(slot) + 1) * 300000000) END AS back_at,
       count(*) AS missed, sum(polls)::BIGINT AS failed_polls
FROM r WHERE NOT up GROUP BY url, island
"""
