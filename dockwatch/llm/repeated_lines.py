"""Removing lines that many documents share, such as menus, notices and licence lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """What makes two lines the same: their text without white space at the ends, A to Z lower-cased."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), UPPER, LOWER)


def shared_lines(docs: DataFrame, min_chars: int, min_docs: int) -> DataFrame:
    """Checksums of the keys that enough documents hold, and the largest id among those documents.

    ``docs`` has ``doc_id`` and ``lines``. A document counts once for a key however often it holds
    it, so each sends a key on once, and counts are added up before and after the shuffle.
    """
    keys = F.array_distinct(F.transform("lines", line_key))
    long = F.transform(F.filter(keys, lambda k: F.length(k) >= min_chars), lambda k: F.unhex(F.md5(k.cast("binary"))))
    return (docs.select("doc_id", F.explode(long).alias("key"))
            .groupBy("key").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper"))
            .where(F.col("n_docs") >= min_docs).select("key", "keeper"))


def drop_shared_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``docs`` with shared lines removed from the text, and the columns ``n_lines`` and ``n_dropped``.

    A line whose key has ``min_chars`` characters and is in ``min_docs`` documents goes from all of
    them but the one with the largest id. The other lines stay in their order, joined by line
    breaks. A null text is one empty line. Rows without an id are documents too and never keep a
    shared line while another document does. Rows that repeat an id count as so many documents, and
    all of them keep what that id keeps. Other columns pass through, whatever their names.
    """
    whole = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
                        F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"),
                        F.split(F.coalesce(F.col(text_col), F.lit("")), "\n").alias("lines"))
    shared = shared_lines(whole, min_chars, min_docs)
    # Only places and checksums of lines are matched; texts move once, to meet the places to drop.
    placed = (whole.select("doc_id", "text_hash", F.posexplode("lines").alias("at", "line"))
              .withColumn("line", line_key("line")).where(F.length("line") >= min_chars)
              .select("doc_id", "text_hash", "at", F.unhex(F.md5(F.col("line").cast("binary"))).alias("key")))
    gone = (placed.join(shared, "key").where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
            .groupBy("doc_id", "text_hash").agg(F.collect_set("at").alias("gone"))
            .withColumnsRenamed({"doc_id": "gone_id", "text_hash": "gone_hash"}))
    joined = whole.join(gone, F.col("doc_id").eqNullSafe(F.col("gone_id"))
                        & (F.col("text_hash") == F.col("gone_hash")), "left")
    dropped = F.coalesce("gone", F.array().cast("array<int>"))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), dropped)
    text = F.array_join(F.transform(left, lambda at: F.get("lines", at)), "\n")
    return joined.select(
        *(F.when(F.size(dropped) > 0, text).otherwise(F.col(f"row.`{c}`")).alias(c) if c == text_col
          else F.col(f"row.`{c}`").alias(c) for c in docs.columns),
        F.size("lines").cast("long").alias("n_lines"), F.size(dropped).cast("long").alias("n_dropped"))
