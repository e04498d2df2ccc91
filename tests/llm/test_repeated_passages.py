"""Removed passages against a count of every passage there is."""

import random
from collections import Counter

import numpy as np
import pytest

from dockwatch.llm import queries, repeated_passages


def plain_removal(texts, span):
    counts = Counter(t[i:i + span] for t in texts for i in range(len(t) - span + 1))
    out = []
    for text in texts:
        gone = np.zeros(len(text) + 1, np.int8)
        for i in range(len(text) - span + 1):
            if counts[text[i:i + span]] > 1:
                gone[i:i + span] = 1
        out.append((len(text), int(gone.sum()), int((np.diff(gone, prepend=0) == 1).sum()),
                    bytes(b for b, g in zip(text, gone) if not g)))
    return sorted(out)


def found_removal(docs, span):
    rows = repeated_passages.remove_repeated_passages(docs, span).collect()
    return sorted((r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in rows)


def test_small_table_and_odd_rows(spark, odd_docs, sf_small):
    docs = odd_docs.select("doc_id", "text").union(
        queries.read_documents(spark, sf_small).selectExpr("doc_id + 100", "text"))
    want = plain_removal([(r["text"] or "").encode() for r in docs.collect()], 200)
    assert sum(w[1] for w in want)
    assert found_removal(docs, 200) == want
    assert not repeated_passages.remove_repeated_passages(odd_docs.where("false")).count()


@pytest.mark.parametrize("group_rows", [20_000, 3])
def test_shared_pieces_of_any_length(spark, monkeypatch, group_rows):
    """Pieces around the length that counts, in new surroundings, by sorting and by counting."""
    monkeypatch.setattr(repeated_passages, "GROUP_ROWS", group_rows)
    draw = random.Random(group_rows)
    pool = ["".join(draw.choice("abcdé ") for _ in range(draw.randint(60, 200))) for _ in range(12)]
    texts = ["".join(draw.choice(pool) if draw.random() < 0.6 else "".join(draw.choice("xyz") for _ in range(40))
                     for _ in range(draw.randint(0, 12))) for _ in range(80)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert found_removal(docs, 100) == plain_removal([t.encode() for t in texts], 100)


def test_strings_sort_with_common_lengths():
    draw = random.Random(1)
    strings = [bytes(draw.choice(b"ab\0") for _ in range(draw.randint(0, 40))) for _ in range(300)]
    strings += [b"a" * 30 + s for s in strings[:100]]
    groups = repeated_passages.shallow_groups(strings)
    heads = [{strings[i][:16].ljust(16, b"\0") for i in group} for group in groups]
    assert sorted(i for group in groups for i in group) == list(range(len(strings)))
    assert all(len(h) == 1 for h in heads) and [h.pop() for h in heads] == sorted({s[:16].ljust(16, b"\0") for s in strings})
    order, common = repeated_passages.sort_strings(strings)
    for i in range(1, len(order)):
        a, b = strings[order[i - 1]], strings[order[i]]
        assert common[i] == (1 << 30 if a == b else repeated_passages.common_length(a, b))
    groups = np.cumsum(common < 5)
    heads = [strings[i][:5] for i in order if len(strings[i]) >= 5]
    assert len(set(heads)) == len({g for g, i in zip(groups, order) if len(strings[i]) >= 5})
