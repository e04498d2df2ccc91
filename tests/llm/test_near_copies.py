"""SimHash fingerprints and their groups against a comparison of every pair."""

import random

import numpy as np
import pytest
import xxhash

from dockwatch.llm import near_copies, queries


def plain_fingerprint(text):
    words, word = [], ""
    for c in (text or "") + " ":
        if c in " \t\n\v\f\r":
            words, word = words + [word] * bool(word), ""
        else:
            word += c.lower() if "A" <= c <= "Z" else c
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), seed=42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(codes, bits):
    """The smallest member reachable from each of the codes."""
    label = {c: c for c in codes}
    changed = True
    while changed:
        changed = False
        for a in codes:
            for b in codes:
                if (a ^ b).bit_count() <= bits and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_fingerprints_and_groups(spark, odd_docs, sf_small):
    docs = odd_docs.select("doc_id", "text").union(
        queries.read_documents(spark, sf_small).selectExpr("doc_id + 100", "text"))
    rows = docs.collect()
    coded = near_copies.fingerprints(docs, 3).cache()
    codes = {}
    for r in rows:
        codes.setdefault(plain_fingerprint(r["text"]), []).append(r["doc_id"])
    assert sorted(r["code"] % 2**64 for r in coded.collect()) == sorted(c for c, ids in codes.items() for _ in ids)
    label = plain_groups(list(codes), 2)
    want = {}
    for code, ids in codes.items():
        want.setdefault(label[code], []).extend(i for i in ids if i is not None)
    found = near_copies.near_copy_groups(spark, coded, 2).collect()
    assert sorted((r["code"] % 2**64, r["component_id"]) for r in found) == sorted(
        (c, min(want[label[c]], default=None)) for c, ids in codes.items() for _ in ids)


@pytest.mark.parametrize("bits", [0, 1, 2, 3])
def test_links_connect_all_close_codes(spark, bits):
    draw = random.Random(bits)
    codes = {draw.getrandbits(64) for _ in range(60)}
    for code in list(codes):
        for _ in range(draw.randint(0, 5)):
            for _ in range(draw.randint(1, 3)):
                code ^= 1 << draw.randrange(64)
            codes.add(code)
    codes = sorted(codes)
    signed = np.array(codes, np.uint64).view(np.int64).tolist()
    rows = near_copies.code_links(spark.createDataFrame([(c,) for c in signed], "code bigint"), bits).collect()
    links = {frozenset((r["src"] % 2**64, r["dst"] % 2**64)) for r in rows}
    assert links == {frozenset((a, b)) for a in codes for b in codes if a < b and (a ^ b).bit_count() <= bits}


def test_empty_table(spark, odd_docs):
    coded = near_copies.fingerprints(odd_docs.where("false"), 3)
    assert not near_copies.near_copy_groups(spark, coded, 2).count()
