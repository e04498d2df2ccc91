"""Drawing documents towards a target, licence notices and hard negatives against plain versions."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from dockwatch.llm import hard_negatives, licenses, queries, resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m.group().lower(), text or ""))


def runs_of(text):
    words = words_of(text)
    return [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def draw_plainly(docs, target, percent, min_words):
    """(id, runs, weight, score, rank) of each document, as the definition of each says."""
    s, t = (Counter(b for text in texts for b in runs_of(text)) for texts in ([d[1] for d in docs], target))
    n_s, n_t = sum(s.values()) + 10_000, sum(t.values()) + 10_000
    rows = []
    for i, text in docs:
        runs = runs_of(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * n_s / ((s[b] + 1) * n_t))) for b in runs)
        h = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append((i, len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))))
    able = sorted((r for r, d in zip(rows, docs) if len(words_of(d[1])) >= min_words),
                  key=lambda r: (-r[3], r[0] is None, r[0]))
    ranks = Counter(dict((r, n) for n, r in reversed(list(enumerate(able[:percent * len(able) // 100], 1)))))
    return [(*r, ranks.get(r)) for r in rows]


def test_target_query_equals_a_plain_count(spark, sf_small):
    docs = [tuple(r) for r in queries.read_documents(spark, sf_small).select("doc_id", "text").collect()]
    target = [r["text"] for r in spark.read.parquet(f"{sf_small}/benchmark.parquet").collect()]
    found = queries.target_like_documents(spark, sf_small)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, found.collect())) == sorted(draw_plainly(docs, target, 5, 20))


def test_odd_rows_are_weighed_and_drawn(spark, odd_docs):
    runs = resampling.count_runs(odd_docs)
    gains = resampling.bucket_gains(spark, runs, resampling.count_runs(odd_docs.where("false")))
    scored = resampling.with_noise(resampling.weigh_documents(odd_docs, gains), 42)
    found = resampling.draw_highest(spark, scored, 50, 1).drop("n_words").collect()
    docs = [tuple(r) for r in odd_docs.select("doc_id", "text").collect()]
    want = draw_plainly(docs, [], 50, 1)
    assert sorted(repr(tuple(r)[:4]) for r in found) == sorted(repr(r[:4]) for r in want)
    assert sorted(r["rank"] for r in found if r["rank"]) == list(range(1, 5))  # repeated rows get a rank each
    assert not resampling.draw_highest(spark, scored.where("false"), 50, 1).count()


def test_checksums_of_runs_follow_from_those_of_words():
    texts = ["One two, " + "x" * 5_000 + " é two", None, "one"]
    passed, words = resampling.scan_words(pa.array(texts))
    found = [bucket for _, buckets in resampling.run_buckets(passed, words) for bucket in buckets.tolist()]
    assert sorted(found) == sorted(bucket for text in texts for bucket in runs_of(text))


@pytest.mark.parametrize("expression,names,value", [
    ("MIT", ["mit"], 0.9), ("(MIT OR GPL-3.0) AND CC-BY-NC-4.0", ["mit", "gpl-3.0", "cc-by-nc-4.0"], 0.2),
    ("MIT OR GPL-3.0 AND CC-BY-NC-4.0", ["mit", "gpl-3.0", "cc-by-nc-4.0"], 0.9),
    ("GPL-2.0 WITH Classpath-exception-2.0 AND MIT", ["gpl-2.0", "mit"], 0.75), ("gpl-2.0 or", ["gpl-2.0"], 0.5),
    ("(MIT AND (", ["mit"], 0.9), ("MIT) OR GPL", ["mit"], 0.9), ("", [], 0.0), ("AND MIT", [], 0.0), ("((((", [], 0.0),
    ("GPL-3.0 \n OR MIT", ["gpl-3.0"], 0.5), ("Own-1.0", ["own-1.0"], 0.1),
])
def test_expressions(expression, names, value):
    assert licenses.evaluate(expression) == (names, pytest.approx(value))


def test_notices_stand_where_their_words_do(spark):
    # Texts made up for the test; a notice never runs over the end of one.
    texts = ["Released UNDER the\n mit -- License.", "cc by nc cc by nc", None, "", "under the mit", "license",
             "x SPDX-License-Identifier: (MIT OR GPL-2.0)\nx", "spdx license identifier MIT", "under the mit licenses"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = {r["doc_id"]: r for r in licenses.find_notices(docs).collect()}
    assert [found[i]["n_words"] for i in range(len(texts))] == [len(words_of(t)) for t in texts]
    places = {i: [(n["word"], n["licenses"]) for n in found[i]["notices"]] for i in found}
    assert places == {i: [] for i in range(len(texts))} | {
        0: [(1, ["mit"])], 1: [(0, ["cc-by-nc"]), (3, ["cc-by-nc"])], 6: [(1, ["mit", "gpl-2.0"])]}


def test_license_query_equals_a_plain_search(spark, sf_small):
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    texts = {r["doc_id"]: r["text"] for r in queries.read_documents(spark, sf_small).collect()}
    for r in queries.license_notices(spark, sf_small).collect():
        words = words_of(texts[r["doc_id"]])
        at = [(i, name) for phrase, name in phrases.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) == (
            len(words), len(at), min(at, default=(None,))[0], max(at, default=(None,))[0], ",".join(sorted({n for _, n in at})))
        assert set(r["base_labels"].split(",")) <= {*r["labels"].split(","), ""} and 0 <= r["score"] <= 1


def mine_plainly(rows):
    clean = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label in rows
             if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for i, label, vector in clean:
        if i % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), j, own) for j, own, v in clean if j != i)
        for positive, j, own in [s for s in scored if s[2] == label][:5]:
            fits = [(n, k) for n, k, own in scored if own != label and 30 * -positive <= 100 * -n <= 90 * -positive][:10]
            found += [(i, j, rank, k, -positive, -n) for rank, (n, k) in enumerate(fits, 1)]
    return sorted(found)


@pytest.mark.parametrize("trees", [1, 3])
def test_hard_negatives_equal_a_full_comparison(spark, monkeypatch, trees):
    draw = random.Random(trees)
    rows = [(i, [draw.choice([-0.5, 0.0, 0.25, draw.random()]) for _ in range(6)], draw.randrange(3)) for i in range(300)]
    rows += [(1000 + i, rows[i][1], draw.randrange(3)) for i in range(50)]  # ties
    rows += [(None, [1.0] * 6, 1), (2000, None, 1), (2010, [1.0, None], 1), (2020, [math.nan] * 6, 1), (2030, [math.inf] * 6, 0),
             (2040, [1.0, 0.5], 1), (2050, [], 2), (2060, [0.5] * 6, None)]
    monkeypatch.setattr(hard_negatives, "TREE_ROWS", len(rows) // trees)
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, tree string")
    found = hard_negatives.mine_negatives(spark, table, "vec_id % 10 = 0")
    assert sorted(map(tuple, found.collect())) == mine_plainly(rows)
    assert not hard_negatives.mine_negatives(spark, table.where("false"), "vec_id % 10 = 0").count()


@pytest.mark.parametrize("same_label", [True, False])
def test_search_finds_the_best_rows_of_each_window(monkeypatch, same_label):
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", 8)
    monkeypatch.setattr(hard_negatives, "FANOUT", 3)
    draw = np.random.default_rng(1)
    vectors, labels, ids = draw.integers(-9, 9, (900, 3)).astype(float), draw.integers(0, 4, 900), np.arange(900)
    order = hard_negatives.tile_order(vectors, labels)
    assert sorted(order) == list(range(900))
    vectors, labels, ids = vectors[order], labels[order], ids[order]
    levels = hard_negatives.build_levels(vectors, labels)
    windows = [(-50, 20), (10, 12), (500, 900), hard_negatives.ANY_SCORE]
    for anchor, label in zip(draw.integers(-9, 9, (40, 3)), draw.integers(0, 5, 40)):
        scored = [(int(s), -int(i)) for s, i, own in zip(vectors @ anchor, ids, labels) if i != 7 and (own == label) == same_label]
        want = [sorted((x for x in scored if low <= x[0] <= high), reverse=True)[:6] for low, high in windows]
        assert hard_negatives.search(levels, vectors, ids, labels, anchor, 7, label, same_label, windows, 6) == want
