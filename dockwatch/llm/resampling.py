"""Drawing the documents that look most like a target collection (importance resampling).

Runs of one to three words are counted in hashed buckets, once over all documents and once over the
target. What a bucket is worth is how much more common it is in the target; a document's weight is the
worth of all its runs. Random noise on the weights makes taking the highest ones a draw without
replacement.

Runs are never spelled out. An Aho-Corasick automaton over the different words of a slice of texts, each
bounded by spaces, gives every word's CRC-32 and length as it passes, and the checksum of a run follows
from those of its words.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockwatch.llm.segments import byte_slices
from dockwatch.llm.storage import stored
from dockwatch.llm.word_scan import BREAK, text_bytes, word_bytes

BUCKETS = 10_000
MAX_WORDS = 3
SLICE_BYTES = 4 << 20
# Longer words go through the automaton under a short stand-in, so that its size has a bound.
LONG_WORD = re.compile(rb"[^ \n]{200,}")


def shift(tables: np.ndarray, crcs: np.ndarray, which: np.ndarray | int = 0) -> np.ndarray:
    """Checksums after the zero bytes that the chosen tables stand for."""
    flat, base = tables.reshape(-1), np.asarray(which, np.int64) * 1024
    parts = [flat[base + (256 * k) + (crcs >> np.uint32(8 * k) & np.uint32(255))] for k in range(4)]
    return parts[0] ^ parts[1] ^ parts[2] ^ parts[3]


def one_zero_byte() -> np.ndarray:
    """What appending a zero byte makes of each value of each of a checksum's four bytes."""
    values = (np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None])
    for _ in range(8):
        values = np.where(values & 1, values >> 1 ^ np.uint32(0xEDB88320), values >> 1)
    return values


@lru_cache(maxsize=2048)
def zero_bytes(n: int) -> np.ndarray:
    """Tables for appending ``n`` zero bytes: crc(a + b) = shift(crc(a), bytes in b) ^ crc(b)."""
    if n == 1:
        return one_zero_byte()
    half = zero_bytes(n // 2)
    tables = shift(half, half)
    return shift(zero_bytes(1), tables) if n % 2 else tables


def scan_words(texts: pa.Array) -> tuple[np.ndarray, list[bytes]]:
    """Every word of the texts in order, as numbers from 1 into a list of words, and 0 after each text."""
    joined = word_bytes(text_bytes(texts))
    words = sorted(set(joined.split()) - {BREAK.encode()})
    spelled = [w.decode("latin-1") for w in words]
    if any(len(w) >= 200 for w in words):
        short = {w: b"\x01%d" % i for i, w in enumerate(words) if len(w) >= 200}
        joined = LONG_WORD.sub(lambda m: short[m.group()], joined)
        spelled = [short.get(w, w).decode("latin-1") for w in words]
    automaton = ahocorasick.Automaton()
    for number, word in enumerate([BREAK, *spelled]):
        automaton.add_word(f" {word} ", number)
    automaton.make_automaton()
    return np.fromiter(map(itemgetter(1), automaton.iter(joined.decode("latin-1"))), np.int32), [b"", *words]


def run_buckets(passed: np.ndarray, words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of one, two and three words: the place of each run's last word and its bucket."""
    alone = np.array([zlib.crc32(w) for w in words], np.uint32)
    after = np.array([zlib.crc32(b" " + w) for w in words], np.uint32)
    sizes, which = np.unique(np.array([len(w) + 1 for w in words]), return_inverse=True)
    tables = np.stack([zero_bytes(int(n)) for n in sizes])
    whole, crcs = passed > 0, alone[passed]
    for n in range(1, MAX_WORDS + 1):
        if n > 1:
            last = passed[n - 1:]
            crcs = shift(tables, crcs[:-1], which[last]) ^ after[last]
            whole = whole[:-1] & (last > 0)
        at = np.flatnonzero(whole)
        yield at + n - 1, crcs[at] % np.uint32(BUCKETS)


def count_runs(rows: DataFrame, text_col: str = "text") -> DataFrame:
    """How many runs of all whole texts fall in each ``bucket`` (``runs``). Each task adds up its own first."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(BUCKETS, np.int64)
        for batch in byte_slices(batches, "text", SLICE_BYTES):
            for _, buckets in run_buckets(*scan_words(batch.column("text"))):
                totals += np.bincount(buckets, minlength=BUCKETS)
        found = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(totals[found])], ["bucket", "runs"])

    return (rows.select(F.col(text_col).alias("text")).mapInArrow(count, "bucket bigint, runs bigint")
            .groupBy("bucket").agg(F.sum("runs").alias("runs")))


def bucket_gains(spark: SparkSession, source: DataFrame, target: DataFrame) -> list[int]:
    """What each bucket is worth: 1000 times the log of its share in the target over that in the source.

    Both are counts as of ``count_runs``. One run is added to every bucket. There is one gain for each
    of the fixed number of buckets, whatever was counted.
    """
    counts = (spark.range(BUCKETS).withColumnRenamed("id", "bucket")
              .join(source.withColumnRenamed("runs", "s"), "bucket", "left")
              .join(target.withColumnRenamed("runs", "t"), "bucket", "left").fillna(0))
    every = Window.partitionBy()
    totals = [F.sum(c).over(every).cast("double") + BUCKETS for c in ("s", "t")]
    gain = F.floor(1000 * F.log((F.col("t") + 1) * totals[0] / ((F.col("s") + 1) * totals[1])))
    return [r["gain"] for r in counts.select("bucket", gain.alias("gain")).orderBy("bucket").collect()]


def weigh_documents(docs: DataFrame, gains: list[int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's ``doc_id``, ``n_words``, ``n_features`` (its runs) and ``weight`` (the gains of all its runs).

    Null texts and those without a word weigh 0. Repeated rows are all kept; other columns are not.
    """
    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worth = np.array(gains, np.float64)
        for batch in byte_slices(batches, "text", SLICE_BYTES):
            passed, words = scan_words(batch.column("text"))
            owner = np.cumsum(passed == 0)
            runs, weight, n_words = np.zeros((3, len(batch)))
            for at, buckets in run_buckets(passed, words):
                found = np.bincount(owner[at], minlength=len(batch))
                n_words = n_words if runs.any() else found
                runs = runs + found
                weight += np.bincount(owner[at], worth[buckets], minlength=len(batch))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(x.astype(np.int64)) for x in (n_words, runs, weight))], names)

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    names = ["doc_id", "n_words", "n_features", "weight"]
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(weigh, f"doc_id {kind}, n_words bigint, n_features bigint, weight bigint")


def with_noise(weighed: DataFrame, seed: int) -> DataFrame:
    """``weighed`` with a ``score``: the weight and Gumbel noise that follows from the seed and the id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0 ** 32
    return weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(share))))


def draw_highest(spark: SparkSession, scored: DataFrame, percent: int, min_words: int) -> DataFrame:
    """``scored`` with a ``rank`` for the given percentage of rows that have enough words, null for all others.

    Higher scores come first, ties by smaller id, nulls last. Ranges of scores are numbered side by side,
    each from where the one before it ends. Finding the ranges takes a pass of its own, so ``scored``
    should be a stored table.
    """
    order = [F.desc("able"), F.desc("score"), F.asc_nulls_last("doc_id")]
    able = scored.withColumn("able", F.col("n_words") >= min_words)
    ranges = stored(spark, able.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "score-ranges")
    # One row for each range: the rows before it, and how many are drawn from all.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranges.groupBy("part").agg(F.count_if("able").alias("n"))
    starts = sizes.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
                          F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100).alias("drawn"))
    place = F.row_number().over(Window.partitionBy("part").orderBy(*order)) + F.col("before")
    return (ranges.join(starts, "part").withColumn("place", place)
            .select(*scored.columns, F.when(F.col("able") & (F.col("place") <= F.col("drawn")), F.col("place")).alias("rank")))
