"""Near-duplicate documents by SimHash fingerprints, searched through a Gray-ordered index.

Fingerprints that differ in at most d bits agree on all but d of d + 4 bit blocks. The index has an
upper node for each way to choose those blocks and each pattern that fingerprints share on them, so
the differences of a pair all lie in the few free bits below some node. Within a node the
fingerprints stand in Gray order, and each run of neighbours that share the first half of the free
bits is a lower node. Two lower nodes whose patterns already differ in more than d bits are passed
over as a whole; otherwise only the differences left over count for their members.

Only different fingerprints enter the index, so no node holds more of them than its free bits can
tell apart, however many copies a document has.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwatch.operators.graph import connected_components

BITS = 64
SEED = 42
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
# Shingles whose hashes are summed at once, to bound the memory of a very long text.
HASH_BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text's word shingles: a bit is set if more than half of their hashes have it.

    Letters A to Z are lower-cased and words end at ASCII white space. Fewer words than a shingle
    has count as one shingle; a text without words, or null, has fingerprint zero.
    """
    words = (text or "").encode().translate(LOWER).split()
    n = max(1, len(words) - shingle_words + 1) if words else 0
    if not n:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts, stops = np.concatenate(([0], ends[:n - 1])).tolist(), (ends[-n:] - 1).tolist()
    counts = np.zeros(BITS, np.int64)
    for at in range(0, n, HASH_BLOCK):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED)
                           for a, b in zip(starts[at:at + HASH_BLOCK], stops[at:at + HASH_BLOCK])], ">u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, BITS // 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``code``, the fingerprint as a signed 64-bit number, of every document."""
    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.array([fingerprint(x.as_py(), shingle_words) for x in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(codes.view(np.int64))], ["doc_id", "code"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(compute, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, code bigint")


def upper_masks(max_bits: int) -> list[tuple[int, int]]:
    """For each choice of the blocks that may differ: the mask of the others, and of the first half of its own bits."""
    bounds = np.linspace(0, BITS, max_bits + 5).astype(int)
    blocks = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(bounds, bounds[1:])]
    full = (1 << BITS) - 1
    masks = []
    for free in combinations(blocks, max_bits):
        bits = sum(free)
        places = [i for i in range(BITS) if bits >> i & 1]
        masks.append((full ^ bits, sum(1 << i for i in places[len(places) // 2:])))
    return masks or [(full, 0)]


def node_links(codes: np.ndarray, half: int, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of one upper node's codes that differ in at most ``max_bits`` bits.

    ``codes`` are in Gray order. It keeps codes with the same first bits together, so a lower node is
    a run of neighbours and ends where the pattern of ``half`` changes.
    """
    shared = codes & np.uint64(half)
    bounds = np.concatenate(([0], np.flatnonzero(shared[1:] != shared[:-1]) + 1, [len(codes)]))
    patterns = shared[bounds[:-1]]
    for a, pattern in enumerate(patterns):
        apart = np.bitwise_count(patterns[a:] ^ pattern)
        for b in np.flatnonzero(apart <= max_bits):
            left, right = codes[bounds[a]:bounds[a + 1]], codes[bounds[a + b]:bounds[a + b + 1]]
            # The lower nodes differ in apart[b] bits, so that many fewer are left for their members.
            rest = np.bitwise_count((left[:, None] ^ right[None, :]) & ~np.uint64(half))
            i, j = np.nonzero(rest <= max_bits - apart[b])
            yield left[i], right[j]


def code_links(codes: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``src``, ``dst`` of different codes within ``max_bits`` bits, enough to connect all that are.

    ``codes`` has a column ``code`` without repeats.
    """
    masks = upper_masks(max_bits)

    def signed(x: int) -> int:
        return x - (1 << BITS) if x >> (BITS - 1) else x

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The rows of a node follow each other; its last rows may come with the next batch.
        held = [np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.uint64)]
        for batch in (*batches, None):
            if batch is not None:
                new = [batch.column("way").to_numpy(), batch.column("node").to_numpy(),
                       batch.column("code").to_numpy().view(np.uint64)]
                held = [np.concatenate(x) for x in zip(held, new)]
            way, node, code = held
            first = np.flatnonzero(np.concatenate(([True], (np.diff(way) != 0) | (np.diff(node) != 0)))[:len(way)])
            stop = np.append(first[1:], len(way))
            ready = len(first) if batch is None else max(0, len(first) - 1)
            pairs = [(np.minimum(a, b)[a != b], np.maximum(a, b)[a != b]) for k in np.flatnonzero(stop[:ready] - first[:ready] > 1)
                     for a, b in node_links(code[first[k]:stop[k]], masks[way[first[k]]][1], max_bits)]
            if pairs:
                src, dst = (np.concatenate(x).view(np.int64) for x in zip(*pairs))
                yield pa.RecordBatch.from_arrays([pa.array(src), pa.array(dst)], ["src", "dst"])
            at = first[ready] if ready < len(first) else len(way)
            held = [x[at:] for x in held]

    nodes = codes.select("code", F.posexplode(F.array(
        *(F.col("code").bitwiseAND(F.lit(signed(mask))) for mask, _ in masks))).alias("way", "node"))
    for shift in (1, 2, 4, 8, 16, 32):
        rank = F.col("gray") if shift > 1 else F.col("code")
        nodes = nodes.withColumn("gray", rank.bitwiseXOR(F.shiftrightunsigned(rank, shift)))
    ordered = nodes.repartition("way", "node").sortWithinPartitions("way", "node", "gray")
    return ordered.select("way", "node", "code").mapInArrow(search, "src bigint, dst bigint")


def near_copy_groups(spark: SparkSession, coded: DataFrame, max_bits: int) -> DataFrame:
    """``coded`` (``doc_id`` and ``code``) with ``component_id``, the smallest id of the document's group.

    Documents are in one group if a chain of fingerprints links them, each within ``max_bits`` bits
    of the next. Null ids count last: a group has a null id only if all its documents do. ``coded``
    is read several times, so it should be a stored table.
    """
    codes = coded.groupBy("code").agg(F.min("doc_id").alias("least_id"))
    groups = connected_components(spark, code_links(codes.select("code"), max_bits))
    linked = codes.join(groups.withColumnRenamed("node", "code"), "code")
    least = linked.groupBy("label").agg(F.min("least_id").alias("component_id"))
    members = linked.join(least, "label").select("code", F.col("component_id").alias("linked_id"))
    named = codes.join(members, "code", "left").select(
        "code", F.coalesce("linked_id", "least_id").alias("component_id"))
    return coded.join(named, "code")
