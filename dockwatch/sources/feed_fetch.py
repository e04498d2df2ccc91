"""Fetch the current body of every registered feed, in parallel on the executors.

Feeds are spread over tasks and each task fetches its share with a timeout,
stamping every answer with its status and the clock when it arrived. A
failed fetch gives a row with a null status and the error text, so one dead
feed never fails the others. Every action on the result fetches again, so
callers land the answers once and work from what was landed.
"""

from __future__ import annotations

import urllib.error
import urllib.request
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FETCH_SCHEMA = "feed_id bigint, url string, status int, body string, fetched_at timestamp, error string"
DEFAULT_TIMEOUT_SECONDS = 30.0
# Answers leave a task in parts of about so many characters of text, however many feeds it fetches.
PART_CHARS = 4_000_000


def fetch_one(url: str, timeout: float) -> tuple[int | None, str | None, str | None]:
    """Status, body text and error of one request (the body is kept whatever the status)."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as answer:
            raw = answer.read()
            status = getattr(answer, "status", None) or 200
    except urllib.error.HTTPError as err:
        raw, status = err.read(), err.code
    except Exception as err:
        return None, None, f"{type(err).__name__}: {err}"
    return status, raw.decode("utf-8", errors="replace"), None


def in_parts(answers: Iterable[dict]) -> Iterator[pd.DataFrame]:
    """The answers as data frames whose bodies have about ``PART_CHARS`` characters together."""
    part, size = [], 0
    for answer in answers:
        part.append(answer)
        size += len(answer["body"] or "")
        if size >= PART_CHARS:
            yield pd.DataFrame(part)
            part, size = [], 0
    if part:
        yield pd.DataFrame(part)


def _fetch_batches(timeout: float):
    def answer(feed_id: int, url: str) -> dict:
        status, body, error = fetch_one(url, timeout)
        return {"feed_id": feed_id, "url": url, "status": status, "body": body, "fetched_at": datetime.now(timezone.utc), "error": error}

    def run(batches):
        for batch in batches:
            yield from in_parts(answer(*feed) for feed in zip(batch["feed_id"], batch["url"]))
    return run


def fetch_feeds(feeds: DataFrame, partitions: int | None = None,
                timeout: float = DEFAULT_TIMEOUT_SECONDS) -> DataFrame:
    """One answer per active registered feed, fetched by the executors."""
    active = feeds.where(F.col("active")).select("feed_id", "url")
    parts = partitions or active.sparkSession.sparkContext.defaultParallelism
    return active.repartition(parts).mapInPandas(_fetch_batches(timeout), FETCH_SCHEMA)


def fetch_polls(polls: DataFrame, timeout: float = DEFAULT_TIMEOUT_SECONDS) -> DataFrame:
    """The answer to each poll: what its ``address`` gives now, as ``url``, ``status``, ``body`` and ``fetched_at``.

    An answer is stamped with the poll's ``polled_at``, or with the clock where that is null.
    """
    def answer(url: str, address: str, polled_at: pd.Timestamp) -> dict:
        status, body, _ = fetch_one(address, timeout)
        return {"url": url, "status": status, "body": body,
                "fetched_at": pd.Timestamp.now(timezone.utc) if pd.isna(polled_at) else polled_at}

    def run(batches):
        for batch in batches:
            polled_at = pd.to_datetime(batch["polled_at"], utc=True)
            for part in in_parts(answer(*poll) for poll in zip(batch["url"], batch["address"], polled_at)):
                yield part.assign(status=part["status"].astype("Int32"), fetched_at=pd.to_datetime(part["fetched_at"], utc=True))

    spread = polls.repartition(polls.sparkSession.sparkContext.defaultParallelism)
    return spread.mapInPandas(run, "url string, status int, body string, fetched_at timestamp")
