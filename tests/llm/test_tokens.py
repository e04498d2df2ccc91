"""Encoding, token files and packing against the tokenizer libraries and exact round trips."""

import hashlib
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dockwatch.llm import byte_pairs, packing, queries, token_files


def rows_by_text(docs):
    return sorted((r["doc_id"] or 0, r["text"] or "") for r in docs.collect())


def whole(definition, texts, end_id):
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    return [[*x.ids, end_id] for x in tokenizer.encode_batch(texts, add_special_tokens=False)]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.read_ranks(queries.tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def test_byte_pairs_equal_the_library(spark, odd_docs, ranks, sf_small):
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = odd_docs.select("doc_id", "text").union(queries.read_documents(spark, sf_small).select("doc_id", "text"))
    found = byte_pairs.decode_documents(byte_pairs.encode_documents(docs, ranks), ranks).collect()
    want = rows_by_text(docs)
    assert sorted((r["doc_id"] or 0, bytes(r["decoded"]).decode()) for r in found) == want
    assert sorted((r["doc_id"] or 0, r["ids"]) for r in found) == sorted(
        (i, library.encode_ordinary(text)) for i, text in want)


def test_long_words_merge_as_short_ones(ranks):
    library = tiktoken.Encoding("own", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(5)
    for size in (1, 2, 9, 60, 399, 400, 3000):
        word = "".join(draw.choice("aeinrst é") for _ in range(size)).encode()[:size].decode(errors="ignore").encode()
        assert byte_pairs.merge_word(word, ranks) == library.encode_ordinary(word.decode())
        if word not in ranks:
            assert byte_pairs.merge_long_word(word, ranks) == library.encode_ordinary(word.decode())


def test_round_trip_query(spark, sf_small):
    texts = {r["doc_id"]: r["text"] or "" for r in queries.read_documents(spark, sf_small).collect()}
    for r in queries.byte_pair_round_trip(spark, sf_small).collect():
        assert r["decoded_sha256"] == hashlib.sha256(texts[r["doc_id"]].encode()).hexdigest()


def test_token_files_hold_all_ids_in_order(spark, odd_docs, byte_tokenizer, tmp_path):
    path = str(tmp_path / "ids")
    token_files.write_token_files(odd_docs, path, byte_tokenizer, end_id=0)
    found = sorted(token_files.describe_tokens(token_files.read_token_files(spark, path)).collect(),
                   key=lambda r: r["start"])
    texts = rows_by_text(odd_docs)
    ids = whole(byte_tokenizer, [t for _, t in texts], 0)
    assert [(r["doc_id"] or 0, r["n_tokens"], r["ids_crc32"]) for r in found] == [
        (i, len(x), crc(x)) for (i, _), x in zip(texts, ids)]
    assert [r["start"] for r in found] == np.cumsum([0, *map(len, ids)])[:-1].tolist()
    assert [r["doc_id"] for r in token_files.read_token_files(spark, path, [4]).collect()] == [4]


def test_packing_keeps_every_id_and_leaves_no_gap(spark, odd_docs, word_tokenizer):
    pieces = packing.token_pieces(odd_docs, word_tokenizer, end_id=1, capacity=64).cache()
    packed = packing.pack_pieces(spark, pieces, 64).collect()
    ends = {}
    for r in sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert ends.get(r["sequence_id"], 0) == r["offset"]
        ends[r["sequence_id"]] = r["offset"] + r["length"]
        assert len(r["ids"]) == r["length"] and crc(r["ids"]) == r["ids_crc32"]
    assert max(ends.values()) <= 64
    texts = rows_by_text(odd_docs)
    assert sum(ends.values()) == sum(map(len, whole(word_tokenizer, [t for _, t in texts], 1)))
    by_doc = {}
    for r in sorted(packed, key=lambda r: r["piece"]):
        by_doc.setdefault(r["doc_id"], []).extend(r["ids"])
    for (i, text) in texts:
        if i != 7:
            assert by_doc[i or None] == whole(word_tokenizer, [text], 1)[0]
    told = packing.describe_pieces(packing.pack_pieces(spark, pieces.withColumn("ids_crc32", F.lit(0).cast("long")), 64))
    assert sorted(r["ids_crc32"] for r in told.collect()) == sorted(crc(r["ids"]) for r in packed)
    joined = {r["sequence_id"]: r["ids"] for r in packing.join_sequences(packing.pack_pieces(spark, pieces, 64)).collect()}
    assert {s: len(ids) for s, ids in joined.items()} == ends


@pytest.mark.parametrize("seed", range(30))
def test_plan_is_gapless_and_near_the_bound(seed):
    draw = random.Random(seed)
    capacity = draw.choice([1, 7, 30, 100])
    counts = {draw.randint(1, capacity): draw.randint(0, 40) for _ in range(draw.randint(0, 60))}
    bins, seen = {}, {}
    for p in packing.plan_sequences(counts, capacity):
        assert p.first == seen.get(p.length, 0)
        seen[p.length] = p.stop
        for k in range(p.stop - p.first):
            bins.setdefault(p.sequence + k // p.each, []).append((p.offset + k % p.each * p.length, p.length))
    assert seen == {length: n for length, n in counts.items() if n}
    for parts in bins.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    total = sum(length * n for length, n in counts.items())
    large = sum(n for length, n in counts.items() if 2 * length > capacity)
    assert len(bins) <= 1.25 * max(-(-total // capacity), large) + 1


def fewest_bins(lengths, capacity):
    """The least number of bins that hold all lengths, by trying every way to fill them."""
    lengths, best = sorted(lengths, reverse=True), len(lengths)

    def fill(at, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if at == len(lengths):
            best = len(rooms)
            return
        for room in sorted({r for r in rooms if r >= lengths[at]}):
            left = list(rooms)
            left.remove(room)
            fill(at + 1, [*left, room - lengths[at]])
        fill(at + 1, [*rooms, capacity - lengths[at]])

    fill(0, [])
    return best


@pytest.mark.parametrize("least", [1, 11])
def test_small_plans_against_the_true_minimum(least):
    """Lengths above a third of the capacity are paired as well as can be; with shorter ones it takes one bin more at most."""
    draw, more = random.Random(least), 0
    for _ in range(300):
        lengths = [draw.randint(least, 30) for _ in range(draw.randint(1, 9))]
        plan = packing.plan_sequences(Counter(lengths), 30)
        bins = {p.sequence + k // p.each for p in plan for k in range(p.stop - p.first)}
        beyond = len(bins) - fewest_bins(lengths, 30)
        assert 0 <= beyond <= (least == 1)
        more += beyond
    assert more <= 15


def test_empty_table(spark, odd_docs, word_tokenizer, byte_tokenizer, ranks, tmp_path):
    none = odd_docs.where("false")
    assert not byte_pairs.encode_documents(none, ranks).count()
    pieces = packing.token_pieces(none, word_tokenizer, end_id=1, capacity=64)
    assert not packing.pack_pieces(spark, pieces, 64).count()
    token_files.write_token_files(none, str(tmp_path / "none"), byte_tokenizer, end_id=0)
    assert not token_files.describe_tokens(token_files.read_token_files(spark, str(tmp_path / "none"))).count()
