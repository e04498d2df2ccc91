"""The continuous feed job over local files that stand for feeds: stops, restarts and repeated batches."""

from datetime import datetime, timedelta, timezone

import pandas as pd
from pyspark.sql import functions as F

from dockwatch.sources import feed_fetch
from dockwatch.sources.poll_clock import poll_marks
from dockwatch.streaming import feeds

START = datetime(2026, 5, 1, 8, 0, 30, tzinfo=timezone.utc)
# Made up for the test: one station with one vehicle, and an outage page.
GOOD = '{"stations":[{"id":7,"state":{"id":1},"network":{"id":2},"is_virtual_station":false,"capacity":3,' \
       '"vehicles":[{"id":"v","type":{"id":1}}]}]}'
DOWN = "<html>503</html>"


def schedule(spark, folder):
    rows = []
    for i in range(8):
        for url, body in (("a", GOOD), ("b", DOWN if i % 2 else GOOD)):
            path = f"{folder}/{url}{i}"
            with open(path, "w") as file:
                file.write(body)
            rows.append((url, f"file://{path}", START + timedelta(minutes=5 * i)))
    rows.append(("gone", f"file://{folder}/missing", START))
    return spark.createDataFrame(rows, "url string, address string, polled_at timestamp")


def run(spark, polls, root, last, first=START - timedelta(minutes=5)):
    marks = poll_marks(spark, first, last)
    feeds.start_feed_stream(spark, marks, feeds.scheduled_polls(polls), f"{root}/loaded", f"{root}/checkpoint").awaitTermination()
    return sorted(tuple(r) for r in feeds.polls_made(spark, f"{root}/loaded").withColumn("fetched_at", F.unix_seconds("fetched_at"))
                  .drop("ingestion_time").collect())


def test_stops_restarts_and_repeats_lose_and_double_nothing(spark, fresh_dir):
    polls = schedule(spark, fresh_dir)
    part = run(spark, polls, f"{fresh_dir}/x", START + timedelta(minutes=17))
    assert len(part) == 3 * 2 + 1  # the last mark is 08:15
    assert run(spark, polls, f"{fresh_dir}/x", START + timedelta(minutes=17)) == part  # nothing new is due
    split = run(spark, polls, f"{fresh_dir}/x", START + timedelta(hours=1))
    assert split == run(spark, polls, f"{fresh_dir}/y", START + timedelta(hours=1))
    assert [(r[0], r[3], r[4]) for r in split] == (
        [("a", 1, 1)] * 8 + [("b", 0 if i % 2 else 1, 0 if i % 2 else 1) for i in range(8)] + [("gone", 0, 0)])
    assert spark.read.parquet(f"{fresh_dir}/x/loaded/capacity").count() == 12
    assert spark.read.parquet(f"{fresh_dir}/x/loaded/capacity_rejected").groupBy("url").count().count() == 2


def test_a_repeated_batch_lands_nothing_again(spark, fresh_dir):
    due = feeds.every_active_feed(spark.createDataFrame([(f"file://{fresh_dir}/feed", True), ("off", False)], "url string, active boolean"))
    marks = spark.createDataFrame([(START,)], "mark timestamp")
    for body in (GOOD, DOWN):  # the feed changes before the batch is repeated
        with open(f"{fresh_dir}/feed", "w") as file:
            file.write(body)
        feeds.poll_batch(spark, marks, 0, due, f"{fresh_dir}/loaded", 5)
    made = feeds.polls_made(spark, f"{fresh_dir}/loaded").collect()
    assert [(r["body"], r["vehicle_rows"]) for r in made] == [(GOOD, 1)]
    assert spark.read.parquet(f"{fresh_dir}/loaded/capacity").count() == 1


def test_a_task_holds_few_answers_at_a_time(fresh_dir, monkeypatch):
    monkeypatch.setattr(feed_fetch, "PART_CHARS", 3 * len(GOOD))
    with open(f"{fresh_dir}/feed", "w") as file:
        file.write(GOOD)
    feeds_due = pd.DataFrame({"feed_id": range(8), "url": [f"file://{fresh_dir}/feed"] * 7 + [f"file://{fresh_dir}/missing"]})
    parts = list(feed_fetch._fetch_batches(5)([feeds_due]))
    assert [len(part) for part in parts] == [3, 3, 2]
    assert [n for part in parts for n in part["feed_id"]] == list(range(8))
