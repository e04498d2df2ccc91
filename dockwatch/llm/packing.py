"""Packing documents into as few training sequences of a fixed length as possible.

Pieces of equal length are interchangeable, so the packing is worked out on how many pieces there
are of each length: a table no longer than a sequence, whatever the number of documents. Its
result says where the n-th piece of a length goes, and Spark deals the pieces out by that.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockwatch.llm.segments import append_id, byte_slices, known_segments


class Placement(NamedTuple):
    """Pieces ``first`` to ``stop`` of a length: ``each`` to a sequence from ``sequence`` on, from ``offset`` on."""

    length: int
    first: int
    stop: int
    sequence: int
    each: int
    offset: int


def plan_sequences(counts: dict[int, int], capacity: int) -> list[Placement]:
    """Place ``counts[length]`` pieces of each length into sequences of at most ``capacity``.

    Of pieces above a third of the capacity, two fit at most: the longest left is matched with the
    longest that still fits beside it. Shorter pieces then fill the gaps, longest first, each into
    the smallest gap that holds it, and open a new sequence only when none does.
    """
    plan: list[Placement] = []
    used: dict[int, int] = defaultdict(int)
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap: ranges of sequences that have it
    widths: list[int] = []  # the gaps there are, ascending
    new = 0

    def leave(gap: int, first: int, stop: int) -> None:
        if gap and first < stop:
            if not gaps[gap]:
                insort(widths, gap)
            gaps[gap].append((first, stop))

    def place(length: int, n: int, sequence: int, each: int, offset: int) -> None:
        plan.append(Placement(length, used[length], used[length] + n, sequence, each, offset))
        used[length] += n

    left = {length: n for length, n in counts.items() if n and 3 * length > capacity}
    large = sorted(left)
    while large:
        length = large[-1]
        at = bisect_right(large, capacity - length) - 1
        other = large[at] if at >= 0 else 0
        n = left[length] if not other else left[length] // 2 if other == length else min(left[length], left[other])
        if other == length and not n:  # one is left, without an equal
            other = large[at - 1] if at else 0
            n = min(1, left[other]) if other else 1
        place(length, n, new, 1, 0)
        left[length] -= n
        if other:
            place(other, n, new, 1, length)
            left[other] -= n
        leave(capacity - length - other, new, new + n)
        new += n
        large = [x for x in large if left[x]] if not left[length] or other and not left[other] else large

    for length in sorted((x for x in counts if 3 * x <= capacity), reverse=True):
        n = counts[length]
        while n:
            at = bisect_left(widths, length)
            if at == len(widths):
                bins = -(-n // (capacity // length))
                leave(capacity, new, new + bins)
                new += bins
                continue
            gap = widths[at]
            first, stop = gaps[gap].pop()
            if not gaps[gap]:
                del widths[at]
            each = min(gap // length, n)
            bins = min(stop - first, n // each)
            place(length, bins * each, first, each, capacity - gap)
            n -= bins * each
            leave(gap, first + bins, stop)
            leave(gap - each * length, first, first + bins)
    return plan


def token_pieces(docs: DataFrame, definition: str, end_id: int, capacity: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Every whole text's ids and ``end_id``, in pieces of ``capacity`` ids, the last as long as is left.

    Columns ``doc_id``, ``piece`` (from 0), ``start``, ``length``, ``ids_crc32`` (of unsigned 32-bit
    little-endian ids) and ``ids``; ``part`` and ``nth`` number the pieces of a length within each task's
    share. A null text counts as empty: one piece, the end id.
    """
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, encoder, seen = TaskContext.get().partitionId(), known_segments(definition), Counter()
        for batch in byte_slices(batches, "text"):
            ids, ends = append_id(*encoder.encode_texts(batch.column("text")), end_id)
            pieces = -(-np.diff(ends) // capacity)
            owner = np.repeat(np.arange(len(pieces)), pieces)
            piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            first = ends[owner] + piece * capacity
            bounds = np.append(first, ends[-1])
            little = ids.astype("<u4", copy=False)
            nth = []
            for length in np.diff(bounds).tolist():
                nth.append(seen[length])
                seen[length] += 1
            columns = [batch.column("doc_id").take(pa.array(owner)), pa.array(piece.astype(np.int32)),
                       pa.array(piece * capacity), pa.array(np.diff(bounds)),
                       pa.array([zlib.crc32(little[a:b]) for a, b in zip(bounds, bounds[1:])], pa.int64()),
                       pa.array(np.full(len(owner), part, np.int32)), pa.array(nth, pa.int64()),
                       pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), ids)]
            yield pa.RecordBatch.from_arrays(columns, names)

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth", "ids"]
    kinds = [rows.schema["doc_id"].dataType.simpleString(), "int", "bigint", "bigint", "bigint", "int", "bigint", "array<int>"]
    return rows.mapInArrow(encode, ", ".join(map(" ".join, zip(names, kinds))))


def pack_pieces(spark: SparkSession, pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with the sequence each goes to (``sequence_id``) and its place there (``offset``).

    ``pieces`` is as ``token_pieces`` gives it and is read three times, so it should be a stored table.
    Repeated rows are packed one by one. Token ids take no part in any sort or count.
    """
    # A row for each share and length: how many pieces of that length the shares before it hold.
    sizes = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    plan = spark.createDataFrame(
        [tuple(map(int, p)) for p in plan_sequences(counts, capacity)],
        "length bigint, first bigint, stop bigint, sequence bigint, each bigint, place bigint")
    ranked = pieces.join(bases, ["length", "part"]).withColumn("rank", F.col("base") + F.col("nth"))
    # The plan has a few rows for each length up to the capacity, however many pieces there are.
    here = (ranked["length"] == plan["length"]) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("stop"))
    nth = F.col("rank") - F.col("first")
    return ranked.join(F.broadcast(plan), here).select(
        *(ranked[f"`{c}`"] for c in pieces.columns if c not in ("part", "nth")),
        (F.col("sequence") + F.floor(nth / F.col("each"))).alias("sequence_id"),
        (F.col("place") + nth % F.col("each") * ranked["length"]).alias("offset"))


def describe_pieces(packed: DataFrame) -> DataFrame:
    """Packed pieces without their ``ids``: ``length`` and ``ids_crc32`` tell what each really holds."""
    rows = packed.drop("ids")

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            ends, flat = ids.offsets.to_numpy(), ids.values.to_numpy().astype("<u4", copy=False)
            told = {"length": pa.array(np.diff(ends), pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(flat[a:b]) for a, b in zip(ends, ends[1:])], pa.int64())}
            yield pa.RecordBatch.from_arrays([told.get(c, batch.column(c)) for c in names], names)

    names = rows.columns
    return packed.mapInArrow(describe, rows.schema)


def join_sequences(packed: DataFrame) -> DataFrame:
    """The token ids of every sequence, from packed pieces that carry their ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))
