"""Document fingerprints and likeness against a plain version that compares whole sequences of anchors."""

import random
import struct

import pytest
import xxhash

from dockwatch.llm import anchors


def signed(number):
    return number - (1 << 64) if number >> 63 else number


def hash_numbers(*numbers):
    """Spark's ``xxhash64`` of several numbers: each is hashed with the hash so far as its seed."""
    seed = 42
    for number in numbers:
        seed = xxhash.xxh64_intdigest(struct.pack("<q", number), seed)
    return signed(seed)


def plain_anchors(text):
    words = [signed(xxhash.xxh64_intdigest(w.encode(), 42)) for w in text.split()]
    if len(words) < 4:
        return [hash_numbers(*words)] if words else []
    found = []
    for i in range(len(words) - 3):
        one, two, three = (hash_numbers(words[i + k], words[i + k + 1]) for k in range(3))
        if min(one, three) <= two:
            found.append(hash_numbers(one, three))
    return found


def plain_likeness(one, other):
    """Twice the longest common subsequence's share, where an anchor's n-th place matches only its n-th."""
    def numbered(hashes):
        return [(h, hashes[:i].count(h)) for i, h in enumerate(hashes)]

    one, other = numbered(one), numbered(other)
    if not one and not other:
        return 1.0
    best = [0] * (len(other) + 1)
    for a in one:
        row = [0]
        for j, b in enumerate(other):
            row.append(best[j] + 1 if a == b else max(best[j + 1], row[j]))
        best = row
    return 2 * best[-1] / (len(one) + len(other))


def spelled(hashes):
    return "".join(f"{h & 0xFFFFFFFF:08x}" for h in hashes)


def test_fingerprints_and_likeness_equal_the_plain_version(spark):
    draw = random.Random(3)
    blocks = [" ".join(draw.choice(["a", "bé", "c", "dd", "e", "f🎉"]) for _ in range(draw.randint(1, 30))) for _ in range(9)]
    texts = [" ".join(draw.sample(blocks, draw.randint(0, 9)) + draw.choices(blocks, k=draw.randint(0, 2))) for _ in range(60)]
    texts += ["", " \n ", "one", "one two three", "same words again " * 40, "same words again " * 41, None]
    rows = {r["doc_id"]: r for r in anchors.edited_pairs(
        spark, spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert sorted(rows) == list(range(len(texts)))
    texts = [t or "" for t in texts]
    for i, text in enumerate(texts):
        after, quarter = texts[(i + 1) % len(texts)], len(text) // 4
        edited = text[:len(text) - quarter] + after[:quarter]
        own, changed = plain_anchors(text), plain_anchors(edited)
        assert (rows[i]["fingerprint"], rows[i]["edited_fingerprint"]) == (spelled(own), spelled(changed))
        assert rows[i]["near_edited"] == pytest.approx(plain_likeness(own, changed))
        assert rows[i]["near_next"] == pytest.approx(plain_likeness(own, plain_anchors(after)))
