"""Token ids of documents as ORC files, in document order, and reading them back.

ORC stores the ids as run-length encoded integers in stripes. Row indexes and a Bloom filter on the
document id let a reader skip the stripes that don't hold the documents it asks for.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockwatch.llm.segments import append_id, byte_slices, known_segments

ORC_OPTIONS = {
    "compression": "zstd",
    "orc.stripe.size": str(64 << 20),
    "orc.row.index.stride": "1000",
    "orc.create.index": "true",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Encode every whole text, end it with ``end_id`` and write the ids to ``path`` in document order.

    ``definition`` is the JSON text of a tokenizers library tokenizer. Files follow each other in
    ascending document id (nulls first; rows of one id by text), and so do their rows. Each row
    also says which part it is in and how many ids stand before it there. A null text counts as
    empty, so its document holds the end id alone. Repeated rows are all kept.
    """
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, encoder = TaskContext.get().partitionId(), 0, known_segments(definition)
        for batch in byte_slices(batches, "text"):
            ids, ends = append_id(*encoder.encode_texts(batch.column("text")), end_id)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.full(len(batch), part, np.int32)), pa.array(before + ends[:-1]),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids)],
                ["doc_id", "part", "part_start", "ids"])
            before += int(ends[-1])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    encoded = ordered.mapInArrow(encode, f"doc_id {kind}, part int, part_start bigint, ids array<int>")
    encoded.write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str, doc_ids: list | None = None) -> DataFrame:
    """Rows of token files: ``doc_id``, ``part``, ``part_start`` and ``ids``.

    With ``doc_ids``, stripes whose statistics or Bloom filter rule these documents out are not read.
    """
    rows = spark.read.orc(path)
    return rows if doc_ids is None else rows.where(F.col("doc_id").isin(doc_ids))


def describe_tokens(rows: DataFrame) -> DataFrame:
    """Where each document's ids begin in all files together, how many they are, and their checksum.

    Columns ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` (of unsigned 32-bit little-endian ids).
    """
    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            ends, flat = ids.offsets.to_numpy(), ids.values.to_numpy().astype("<u4", copy=False)
            sums = [zlib.crc32(flat[a:b]) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "part", "part_start")),
                 pa.array(np.diff(ends).astype(np.int64)), pa.array(sums, pa.int64())],
                ["doc_id", "part", "part_start", "n_tokens", "ids_crc32"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    measured = rows.mapInArrow(
        measure, f"doc_id {kind}, part int, part_start bigint, n_tokens bigint, ids_crc32 bigint")
    # One row for each file: the ids in it, summed over the files before.
    totals = rows.groupBy("part").agg(F.max(F.col("part_start") + F.size("ids")).alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("part_offset"))
    return measured.join(starts, "part").select(
        "doc_id", (F.col("part_offset") + F.col("part_start")).alias("start"), "n_tokens", "ids_crc32")
