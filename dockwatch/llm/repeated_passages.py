"""Removing passages that occur more than once in a collection of documents, to the byte.

A passage of ``span`` bytes counts as repeated if it also starts anywhere else. Its place in a
suffix array would show that, but few suffixes are worth sorting. Every passage has an anchor that its
own bytes decide: the 32 bytes inside it with the smallest hash. Only passages whose anchor occurs
twice can repeat. If all that surrounds an anchor has one checksum wherever it occurs, all of its
passages repeat. Otherwise those with the same anchor meet in one task. There the texts after the
anchors, and those before them read backwards, are sorted deep-shallow: by a multikey quicksort of their
first bytes, and then each group that still ties by a blind trie. Both orders tell which passages are equal.

Where an anchor is so common that its passages would crowd one task, they are counted by checksum
instead, which Spark adds up before and after the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwatch.llm.segments import byte_slices
from dockwatch.llm.storage import stored

ANCHOR = 32
SHALLOW_BYTES = 16
SMALL_PART = 32
# Passages around one anchor that are still sorted in one task, and rows that a task sorts at once.
GROUP_ROWS = 20_000
# At most so many anchors count as crowded, whatever the size of the collection.
CROWDED_KEYS = 1_000
PLACE_BITS = 24
BLOCK = 1 << 22
SLICE_BYTES = 8 << 20


def anchor_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the 32 bytes from each place on, built from those of 1, 2, 4, ... bytes."""
    hashes = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    width = 1
    while width < ANCHOR:
        hashes = (hashes[:-width] ^ (hashes[:-width] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + hashes[width:]
        width *= 2
    hashes ^= hashes >> np.uint64(32)
    return hashes * np.uint64(0x94D049BB133111EB)


def find_anchors(data: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all passages: their hash, first and last passage start, and place of the anchor."""
    found = []
    window = span - ANCHOR + 1
    for at in range(0, max(0, len(data) - span + 1), BLOCK):
        hashes = anchor_hashes(data[at:at + BLOCK + span - 1])
        # The least of each window of hashes, the leftmost of equal ones, by doubling the window.
        least = (hashes >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)) | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while 2 * width <= window:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        rest = window - width
        least = np.minimum(least[:len(least) - rest], least[rest:]) if rest else least
        place = (least & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
        first = np.flatnonzero(np.diff(place, prepend=-1))
        last = np.append(first[1:], len(place)) - 1
        found.append((hashes[place[first]].view(np.int64), at + first, at + last, at + place[first]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64),) * 4


def common_length(one: bytes, other: bytes) -> int:
    """Bytes that two strings have in common from their start."""
    n = min(len(one), len(other))
    apart = int.from_bytes(one[:n], "big") ^ int.from_bytes(other[:n], "big")
    return n - (apart.bit_length() + 7) // 8


def trie_order(strings: list[bytes]) -> tuple[list[int], list[int]]:
    """The order of different strings, and the length that each has in common with the one before.

    A blind trie keeps only the places where strings part. A new string follows the branches that
    its bytes name, wrongly or not, to some leaf; one comparison with that leaf shows where it parts.
    A node is ``[place, branches]`` and a leaf the string's number; -1 stands for a string's end.
    """
    def byte(string: bytes, place: int) -> int:
        return string[place] if place < len(string) else -1

    root: list | int = 0
    for number, string in enumerate(strings[1:], 1):
        node = root
        while isinstance(node, list):
            node = node[1].get(byte(string, node[0])) if byte(string, node[0]) in node[1] else next(iter(node[1].values()))
        leaf = strings[node]
        place = common_length(string, leaf)
        above, node = None, root
        while isinstance(node, list) and node[0] < place:
            above, node = node, node[1][byte(string, node[0])]
        if isinstance(node, list) and node[0] == place:
            node[1][byte(string, place)] = number
            continue
        fork = [place, {byte(leaf, place): node, byte(string, place): number}]
        if above is None:
            root = fork
        else:
            above[1][byte(string, above[0])] = fork
    order, common, stack = [], [], [(root, 0)]
    while stack:
        node, shared = stack.pop()
        if isinstance(node, list):
            branches = sorted(node[1].items(), reverse=True)
            stack += [(child, node[0]) for _, child in branches[:-1]] + [(branches[-1][1], shared)]
        else:
            order.append(node)
            common.append(shared)
    return order, common


def shallow_groups(strings: list[bytes]) -> list[list[int]]:
    """The strings' numbers, those with the same first bytes together, in the order of these bytes.

    A multikey quicksort: strings are parted by their next eight bytes into those below, at and above
    the median, and only those at it go on to the eight bytes after. Small parts are sorted at once.
    """
    heads = [s[:SHALLOW_BYTES].ljust(SHALLOW_BYTES, b"\0") for s in strings]
    words = np.frombuffer(b"".join(heads), ">u8").astype(np.uint64).reshape(-1, SHALLOW_BYTES // 8)
    groups, parts = [], [(np.arange(len(strings)), 0)]
    while parts:
        rows, depth = parts.pop()
        if depth == words.shape[1]:
            groups.append(rows.tolist())
        elif len(rows) <= SMALL_PART:
            ordered = sorted(rows.tolist(), key=heads.__getitem__)
            groups += [list(group) for _, group in groupby(ordered, key=heads.__getitem__)]
        else:
            keys = words[rows, depth]
            median = np.partition(keys, len(keys) // 2)[len(keys) // 2]
            parts += [(rows[keys > median], depth), (rows[keys == median], depth + 1), (rows[keys < median], depth)]
    return groups


def sort_strings(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Deep-shallow order of the strings, and the length that each has in common with the one before.

    Equal strings have at least ``len`` bytes in common, which is given as 2**30.
    """
    numbers: dict[bytes, int] = {}
    which = np.array([numbers.setdefault(s, len(numbers)) for s in strings])
    different = list(numbers)
    ranked, common = [], []
    for group in shallow_groups(different):
        inside, shared = trie_order([different[i] for i in group]) if len(group) > 1 else ([0], [0])
        if ranked:
            shared[0] = common_length(different[ranked[-1]], different[group[inside[0]]])
        ranked += [group[i] for i in inside]
        common += shared
    rank = np.empty(len(different), np.int64)
    rank[ranked] = np.arange(len(different))
    places = np.argsort(rank[which], kind="stable")
    sorted_ranks = rank[which][places]
    again = np.concatenate(([False], sorted_ranks[1:] == sorted_ranks[:-1]))
    return places, np.where(again, 1 << 30, np.array(common)[sorted_ranks])


def repeated_starts(contexts: list[bytes], before: np.ndarray, span: int) -> Iterator[tuple[int, int, int]]:
    """Passages that occur twice or more among ``contexts``, as (context, first start, last start).

    A context holds all passages of one anchor, which stands ``before`` bytes into it.
    """
    after_order, after_common = sort_strings([c[b:] for c, b in zip(contexts, before)])
    back_order, back_common = sort_strings([c[:b][::-1] for c, b in zip(contexts, before)])
    lasts = np.array([len(c) - span for c in contexts])
    repeated = np.zeros((len(contexts), int(lasts.max()) + 2), bool)
    groups = np.empty((2, len(contexts)), np.int64)
    for reach in range(int(before.max()) + 1):  # bytes of the passage before its anchor
        rows = np.flatnonzero((before >= reach) & (before - lasts <= reach))
        if len(rows) > 1:
            groups[0, after_order] = np.cumsum(after_common < span - reach)
            groups[1, back_order] = np.cumsum(back_common < reach)
            same = groups[0, rows] * (len(contexts) + 1) + groups[1, rows]
            _, which, counts = np.unique(same, return_inverse=True, return_counts=True)
            rows = rows[counts[which] > 1]
            repeated[rows, before[rows] - reach] = True
    edges = np.diff(repeated.astype(np.int8), axis=1, prepend=0)
    starts, stops = np.nonzero(edges == 1), np.nonzero(edges == -1)
    yield from zip(starts[0].tolist(), starts[1].tolist(), (stops[1] - 1).tolist())


def batch_of(columns: dict[str, tuple[list, pa.DataType]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in columns.values()], list(columns))


def with_counts(places: DataFrame, counts: DataFrame, key: str, crowd: int) -> DataFrame:
    """``places`` whose ``key`` is in ``counts``, with its columns there: ``n``, the number of such places, among them.

    Keys with more than ``crowd`` places are few, no more than all places divided by ``crowd``. They are
    sent to every task, so that their places stay where they are; only the others are gathered by key.
    """
    crowded = F.broadcast(counts.where(F.col("n") > crowd))
    others = places.join(crowded.select(key), key, "left_anti")
    return places.join(crowded, key).unionByName(others.join(counts.where(F.col("n") <= crowd), key))


def remove_repeated_passages(docs: DataFrame, span: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without the bytes that some repeated passage of ``span`` bytes covers.

    Columns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes) and ``kept``
    (binary, as a cut can fall inside a character). All copies of a passage go. Passages never reach
    across documents, may overlap, and are judged on the input. A null text is empty. Rows that
    repeat an id and text count as so many documents. ``span`` is at least 32 and at most 287.
    """
    if not ANCHOR <= span <= ANCHOR + 255:
        raise ValueError("span must be from 32 to 287 bytes")
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("data"))
    texts = texts.select("doc_id", "data", F.xxhash64("doc_id", "data").alias("row"))
    kind = texts.schema["doc_id"].dataType.simpleString()

    def anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches, "data", SLICE_BYTES):
            found = []
            for row, data in zip(batch.column("row").to_pylist(), batch.column("data")):
                key, first, last, place = find_anchors(np.frombuffer(data.as_buffer(), np.uint8), span)
                text = memoryview(data.as_buffer())
                around = np.array([xxhash.xxh3_64_intdigest(text[a:b]) for a, b in zip(first.tolist(), (last + span).tolist())],
                                  np.uint64).view(np.int64)
                found.append((key, around, np.full(len(key), row), first << 16 | (last - first) << 8 | (place - first)))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)],
                                             ["key", "around", "row", "place"])

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches, "data", SLICE_BYTES // 4):
            cuts = []
            for row, data, places in zip(batch.column("row").to_pylist(), batch.column("data"),
                                         batch.column("places").to_pylist()):
                data = memoryview(data.as_buffer())
                for p in places:
                    first, more, before = p["place"] >> 16, p["place"] >> 8 & 255, p["place"] & 255
                    cuts.append((p["key"], p["n"], row, first, before, bytes(data[first:first + more + span])))
            names = ["key", "n", "row", "first", "before", "context"]
            yield batch_of({name: (list(x), pa.binary() if name == "context" else pa.int64())
                            for name, x in zip(names, zip(*cuts))})

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in with_end(batches):
            if batch is not None:
                held.append(batch)
                if sum(map(len, held)) < GROUP_ROWS:
                    continue
            if not held:
                continue
            rows = pa.Table.from_batches(held).combine_chunks()
            keys = rows["key"].to_numpy()
            # The last key's rows may go on in the next batch.
            ready = len(keys) if batch is None else int(np.searchsorted(keys, keys[-1]))
            held = rows.slice(ready).to_batches()
            if ready:
                rows = rows.slice(0, ready)
                starts = list(repeated_starts(rows["context"].to_pylist(), rows["before"].to_numpy(), span))
                owner, first = rows["row"].to_numpy(), rows["first"].to_numpy()
                yield batch_of({"row": ([int(owner[i]) for i, _, _ in starts], pa.int64()),
                                "start": ([int(first[i]) + a for i, a, _ in starts], pa.int64()),
                                "stop": ([int(first[i]) + b + span for i, _, b in starts], pa.int64())})

    def spell(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, first, context in zip(*(batch.column(c).to_pylist() for c in ("row", "first", "context"))):
                n = len(context) - span + 1
                yield batch_of({"passage": ([xxhash.xxh3_128_digest(context[i:i + span]) for i in range(n)], pa.binary()),
                                "row": ([row] * n, pa.int64()), "start": (list(range(first, first + n)), pa.int64())})

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for data, ranges in zip(batch.column("data"), batch.column("ranges").to_pylist()):
                data, stop, removed, runs, kept = memoryview(data.as_buffer()), 0, 0, 0, []
                for r in sorted(ranges or [], key=lambda r: r["start"]):
                    if r["start"] > stop or not runs:
                        kept.append(data[stop:r["start"]])
                        runs, stop = runs + 1, r["start"]
                    removed += max(0, r["stop"] - stop)
                    stop = max(stop, r["stop"])
                out.append((len(data), removed, runs, b"".join([*kept, data[stop:]])))
            sizes, removed, runs, kept = zip(*out) if out else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in (sizes, removed, runs)), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    def contexts(places: DataFrame) -> DataFrame:
        by_row = places.groupBy("row").agg(F.collect_set(F.struct("key", "n", "place")).alias("places"))
        # With all columns of the texts, so that they are shuffled once for this and for the removal.
        return texts.join(by_row, "row").select("doc_id", "row", "data", "places").mapInArrow(
            cut, "key bigint, n bigint, row bigint, first bigint, before bigint, context binary")

    found = stored(docs.sparkSession, texts.select("row", "data").mapInArrow(
        anchors, "key bigint, around bigint, row bigint, place bigint"), "anchors")
    common = stored(docs.sparkSession, found.groupBy("key").agg(
        F.count("*").alias("n"), (F.min("around") == F.max("around")).alias("same")).where("n > 1"), "common-anchors")
    crowd = max(GROUP_ROWS, found.count() // CROWDED_KEYS)
    places = with_counts(found.drop("around"), common, "key", crowd)
    first, more = F.shiftright("place", 16), F.shiftright("place", 8).bitwiseAND(F.lit(255))
    alike = places.where("same").select("row", first.alias("start"), (first + more + span).alias("stop"))
    sorted_rows = contexts(places.where(~F.col("same") & (F.col("n") <= GROUP_ROWS))).repartition("key").sortWithinPartitions("key")
    ranges = sorted_rows.mapInArrow(compare, "row bigint, start bigint, stop bigint")
    gone = alike.union(ranges)
    if not common.where(~F.col("same") & (F.col("n") > GROUP_ROWS)).isEmpty():
        spelled = contexts(places.where(~F.col("same") & (F.col("n") > GROUP_ROWS))).mapInArrow(
            spell, "passage binary, row bigint, start bigint")
        twice = spelled.groupBy("passage").agg(F.count("*").alias("n")).where("n > 1")
        # An anchor has at most 256 passages, which bounds the crowded ones as well.
        counted = with_counts(spelled, twice, "passage", crowd)
        gone = gone.union(counted.select("row", "start", (F.col("start") + span).alias("stop")))
    gone = gone.groupBy("row").agg(F.collect_set(F.struct("start", "stop")).alias("ranges"))
    return texts.join(gone, "row", "left").select("doc_id", "data", "ranges").mapInArrow(
        remove, f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def with_end(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    """The batches, and None after the last."""
    yield from batches
    yield None
