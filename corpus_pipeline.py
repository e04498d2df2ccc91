"""From raw documents to packed training sequences, in stages that each store their result.

Stages take (spark, docs, folder of tables) and return what they keep. All but the last return the
columns of the documents they were given, so stages can be left out or added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwatch.llm import queries, repeated_lines, secrets


def with_length(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The columns asked for, with ``n_chars`` (if among them) as long as the text now is."""
    return docs.select(*(F.length("text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else F.col(f"`{c}`")
                         for c in columns))


def keep_good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that pass the quality limits and the rules learned from the folder's labels."""
    return queries.judge_documents(spark, docs, base_dir).where("kept").select("row.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, without lines that many of them share; one copy of each such line stays."""
    return with_length(repeated_lines.drop_shared_lines(docs), docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One row of each group of near copies: that with the smallest id, and of one id the smallest text hash.

    Null ids count last. Rows are told apart by id and text, so rows that share an id, or have none,
    stay or go each by itself.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"))
    grouped = queries.group_near_copies(spark, docs.select(key.alias("doc_id"), "text"))
    copies = grouped.where("doc_id <> component_id").select(F.col("doc_id").alias("copy_key")).distinct()
    same = [F.col("row_key")[c].eqNullSafe(F.col("copy_key")[c]) for c in ("id", "text_hash")]
    kept = docs.withColumn("row_key", key).join(copies, same, "left_anti")
    if not docs.groupBy(key.alias("row_key")).count().where("count > 1").isEmpty():
        kept = kept.dropDuplicates(["row_key"])  # sends all texts, so only if some row is repeated
    return kept.drop("row_key")


def mask_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, with every secret in their texts replaced by its kind."""
    found = secrets.find_secrets(docs)
    masked = found.withColumn("text", secrets.mask(F.col("text"), F.col("secrets")))
    return with_length(masked, docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The token ids of all documents, in pieces that tell where they go in training sequences of a fixed length.

    ``packing.join_sequences`` puts the pieces of each sequence together.
    """
    return queries.pack_documents(spark, docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_shared_lines),
    ("near dedup", keep_one_of_near_copies),
    ("secret scans", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``; each reads what the one before it stored."""
    docs = queries.read_documents(spark, base_dir)
    for name, stage in STAGES:
        docs = queries.stored(spark, stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
