"""The document operators as jobs over the ``documents`` table of a folder, one row for each result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwatch.llm import (anchors, byte_pairs, licenses, near_copies, packing, quality, repeated_lines,
                           repeated_passages, resampling, secrets, shards, token_files)
from dockwatch.llm.storage import stored
from dockwatch.session import scratch_path

PACKED_TOKENS = 4096
SHINGLE_WORDS = 3
NEAR_BITS = 2
SHARDS = 24
DRAWN_PERCENT = 5
DRAWN_MIN_WORDS = 20
DRAW_SEED = 42
COUNTED_NOTICES = ("under the mit license", "apache license version 2", "cc by nc")


def read_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, or else in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    with open(tokenizer_file(name, folder), encoding="utf-8") as file:
        return file.read()


def near_copy_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id among its near copies and theirs."""
    return group_near_copies(spark, read_documents(spark, base_dir)).select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def group_near_copies(spark: SparkSession, docs: DataFrame) -> DataFrame:
    coded = stored(spark, near_copies.fingerprints(docs, SHINGLE_WORDS), "fingerprints")
    return near_copies.near_copy_groups(spark, coded, NEAR_BITS)


def edit_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint every document and an edited form of it, and compare it with that and with the next."""
    return anchors.edited_pairs(spark, read_documents(spark, base_dir))


def byte_pair_round_trip(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document with ranked byte pairs, decode the ids and give checksums of both."""
    ranks = byte_pairs.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir))
    encoded = byte_pairs.encode_documents(read_documents(spark, base_dir), ranks)
    return byte_pairs.decode_documents(encoded, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def token_file_index(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write every document's token ids to ORC files and tell from them where each document's ids are."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(read_documents(spark, base_dir), path,
                                  tokenizer_definition("byte_bpe_50k.json", tokenizer_dir), end_id=0)
    return token_files.describe_tokens(token_files.read_token_files(spark, path))


def packed_sequences(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack every document's tokens into sequences of 4096 and tell where each piece went."""
    return packing.describe_pieces(pack_documents(spark, read_documents(spark, base_dir), tokenizer_dir))


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's token ids in pieces, each with its sequence of 4096 and its place there."""
    pieces = packing.token_pieces(docs, tokenizer_definition("word_bpe_49k.json", tokenizer_dir), end_id=1,
                                  capacity=PACKED_TOKENS)
    return packing.pack_pieces(spark, stored(spark, pieces, "token-pieces"), PACKED_TOKENS)


def repeated_passages_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Remove every passage of 200 bytes that occurs twice and tell what each document lost."""
    kept = repeated_passages.remove_repeated_passages(read_documents(spark, base_dir), 200)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def shared_lines_dropped(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drop lines that many documents share and tell what each document lost."""
    kept = repeated_lines.drop_shared_lines(read_documents(spark, base_dir))
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Find secrets in every document: counts and a checksum of the basic kinds, and all spans."""
    found = secrets.find_secrets(read_documents(spark, base_dir).select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["kind"].isin(*secrets.BASE_KINDS))
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [(F.size("secrets") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in secrets.BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(secrets.spell_spans(base).cast("binary"), 256).alias("base_sha256"),
                        secrets.spell_spans(F.col("secrets")).alias("spans"))


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measure every document and judge it by fixed limits and rules learned from labelled documents."""
    return judge_documents(spark, read_documents(spark, base_dir), base_dir).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def judge_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    measured = stored(spark, quality.labelled_statistics(docs, labels), "labelled-statistics")
    return quality.judge_documents(docs, quality.learn_rules(measured))


def even_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deal all documents into shards of nearly equal size through a stored map of virtual slots."""
    records = stored(spark, shards.slot_records(read_documents(spark, base_dir)), "slot-records")
    totals = {r["virtual_slot"]: r["bytes"] for r in shards.slot_totals(records).collect()}
    maps = scratch_path(spark, "slot-map")
    shards.write_slot_map(spark, maps, 0, shards.assign_slots(totals, SHARDS))
    return shards.place_records(records, shards.read_slot_map(spark, maps, 0)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def target_like_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weigh every document by its likeness to the benchmark texts and draw those to train on."""
    docs, target = read_documents(spark, base_dir), spark.read.parquet(f"{base_dir}/benchmark.parquet")
    gains = resampling.bucket_gains(spark, resampling.count_runs(docs), resampling.count_runs(target))
    scored = resampling.with_noise(resampling.weigh_documents(docs, gains), DRAW_SEED)
    return resampling.draw_highest(spark, stored(spark, scored, "scored-documents"), DRAWN_PERCENT, DRAWN_MIN_WORDS).drop("n_words")


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Find licence notices in every document: where the three common phrases stand, and all licences named."""
    found = licenses.find_notices(read_documents(spark, base_dir))
    base = F.filter("notices", lambda n: n["phrase"].isin(*COUNTED_NOTICES))
    places = F.transform(base, lambda n: n["word"])
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"), F.array_join(licenses.license_names(base), ",").alias("base_labels"),
        F.array_join(licenses.license_names(F.col("notices")), ",").alias("labels"),
        licenses.joint_openness(F.col("notices")).alias("score"))
