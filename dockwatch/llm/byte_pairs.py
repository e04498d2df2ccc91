"""Byte-level byte-pair encoding and decoding by a file of ranked pieces.

Ranked merges are folded over the bytes of words, and only over the different words of a batch of
texts: a text's ids are those of its words in order. No word is shuffled, so a lost task is simply
run again. Decoding joins the pieces that the ids stand for.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwatch.llm.segments import byte_slices, encode_texts

# Contractions, words, numbers and runs of other characters, each with the space before it, and white space.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# From this many bytes on, a heap finds the next merge faster than a look at every pair.
LONG_WORD = 400
UNRANKED = 2**31 - 1


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks by piece from a file with a base64 piece and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one word: its own rank, or those of the pieces left when no two neighbours have one.

    Each step merges the neighbours whose joined piece ranks lowest, the leftmost of equal ones.
    """
    if word in ranks:
        return [ranks[word]]
    if len(word) >= LONG_WORD:
        return merge_long_word(word, ranks)
    pieces = [word[i:i + 1] for i in range(len(word))]
    joined = [ranks.get(word[i:i + 2], UNRANKED) for i in range(len(word) - 1)]
    while joined and (least := min(joined)) < UNRANKED:
        at = joined.index(least)
        piece = pieces[at] = pieces[at] + pieces.pop(at + 1)
        del joined[at]
        if at:
            joined[at - 1] = ranks.get(pieces[at - 1] + piece, UNRANKED)
        if at < len(joined):
            joined[at] = ranks.get(piece + pieces[at + 1], UNRANKED)
    return [ranks[piece] for piece in pieces]


def merge_long_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """As ``merge_word``, in time that grows little faster than the word."""
    end = list(range(1, len(word) + 1))  # by a piece's first byte; 0 for bytes inside a piece
    start = list(range(-1, len(word)))  # of the piece that ends before this byte
    heap = [(rank, i, i + 2) for i in range(len(word) - 1) if (rank := ranks.get(word[i:i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, i, stop = heapq.heappop(heap)
        middle = end[i]
        if not middle or middle >= len(word) or end[middle] != stop:
            continue
        end[i], end[middle], start[stop] = stop, 0, i
        if i and (rank := ranks.get(word[start[i]:stop])) is not None:
            heapq.heappush(heap, (rank, start[i], stop))
        if stop < len(word) and (rank := ranks.get(word[i:end[stop]])) is not None:
            heapq.heappush(heap, (rank, i, end[stop]))
    return [ranks[word[i:stop]] for i, stop in enumerate(end) if stop]


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Token ids of every whole text, as columns ``doc_id`` and ``ids`` (array of int).

    Each match of the split pattern is encoded separately, without special tokens. A null text has
    no ids, as an empty one. Repeated rows and null document ids pass through, one row for each.
    ``ranks`` must hold all 256 single bytes.
    """
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = regex.compile(SPLIT_PATTERN)

        def segments(strings: list[str]) -> list[list[int]]:
            return [[x for word in words.findall(s) for x in merge_word(word.encode(), ranks)] for s in strings]

        for batch in byte_slices(batches, "text", 16 << 20):
            ids, ends = encode_texts(batch.column("text"), segments)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids)], ["doc_id", "ids"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int], ids_col: str = "ids") -> DataFrame:
    """``encoded`` with the bytes that each row's ids stand for in a column ``decoded`` (null ids: none)."""
    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_id: list[bytes | None] = [None] * (max(ranks.values()) + 1)
        for piece, rank in ranks.items():
            by_id[rank] = piece
        pieces = pa.array(by_id, pa.binary())
        for batch in batches:
            ids = pc.fill_null(batch.column(ids_col), pa.scalar([], pa.list_(pa.int32())))
            spelled = pa.ListArray.from_arrays(pc.subtract(ids.offsets, ids.offsets[0]), pieces.take(ids.flatten()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pc.binary_join(spelled, b"")],
                                             [*batch.schema.names, "decoded"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(decode, f"{fields}, decoded binary")
