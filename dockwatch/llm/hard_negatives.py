"""Hard negatives: rows of other labels that score almost as high for an anchor as rows of its own.

Vectors are packed into trees (sort-tile-recursive R-trees), one for each range of rows. A node's
bounding box gives the least and the greatest inner product that an anchor can have with any row in it. A
best-first search opens the most promising node and passes over those whose rows must fall outside
the scores looked for, or below the last one already found.

Anchors meet trees in blocks: each task searches one tree for one share of the anchors, and
sends only the best rows for each anchor on.
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockwatch.llm.storage import stored

SCALE = 256
# Greater components count as this much, so that an inner product always fits 64 bits.
LARGEST = 1 << 26
# Rows of a tree, rows of a leaf, nodes under another, and anchors that one task takes.
TREE_ROWS = 16_384
LEAF_ROWS = 256
FANOUT = 8
SHARE_ANCHORS = 4_096

ANY_SCORE = (-(1 << 62), 1 << 62)


class Level(NamedTuple):
    """Bounding boxes of nodes side by side: the least and greatest value of each component, and the labels."""

    low: np.ndarray
    high: np.ndarray
    first_label: np.ndarray
    last_label: np.ndarray


def tile_order(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """An order of rows in which each run of ``LEAF_ROWS`` is close together.

    Rows are sorted by label and cut into slabs; each slab is sorted by the next component and cut again,
    until a slab is one leaf. Components that vary most come first.
    """
    keys = [labels, *vectors.T[np.argsort(-vectors.astype(np.float64).var(axis=0), kind="stable")]]
    slabs = [np.arange(len(labels))]
    for key in keys:
        if max(map(len, slabs)) <= LEAF_ROWS:
            break
        cut = []
        for slab in slabs:
            leaves = -(-len(slab) // LEAF_ROWS)
            width = -(-leaves // min(leaves, FANOUT)) * LEAF_ROWS
            ordered = slab[np.argsort(key[slab], kind="stable")]
            cut += [ordered[i:i + width] for i in range(0, len(slab), width)]
        slabs = cut
    return np.concatenate(slabs)


def build_levels(vectors: np.ndarray, labels: np.ndarray) -> list[Level]:
    """Boxes of the leaves, of the nodes above them, and so on up to the root."""
    every = np.arange(0, len(labels), LEAF_ROWS)
    levels = [Level(np.minimum.reduceat(vectors, every), np.maximum.reduceat(vectors, every),
                    np.minimum.reduceat(labels, every), np.maximum.reduceat(labels, every))]
    while len(levels[-1].low) > 1:
        below = levels[-1]
        every = np.arange(0, len(below.low), FANOUT)
        levels.append(Level(np.minimum.reduceat(below.low, every), np.maximum.reduceat(below.high, every),
                            np.minimum.reduceat(below.first_label, every), np.maximum.reduceat(below.last_label, every)))
    return levels


def search(levels: list[Level], vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray, anchor: np.ndarray,
           anchor_id: int, label: int, same_label: bool, windows: list[tuple[int, int]], k: int) -> list[list[tuple[int, int]]]:
    """For each window of scores: the ``k`` best rows in it, as (score, -id), of the anchor's label or of others."""
    up, down = np.maximum(anchor, 0), np.minimum(anchor, 0)
    best: list[list[tuple[int, int]]] = [[] for _ in windows]
    floors = np.array([low for low, _ in windows])  # the least score that still counts in each window
    tops = np.array([high for _, high in windows])

    queue = [(0, len(levels) - 1, 0)]
    while queue:
        bound, height, node = heapq.heappop(queue)
        if height < len(levels) - 1 and -bound < floors.min():
            break  # the best node left is below all that is wanted
        if height:
            below = levels[height - 1]
            part = slice(node * FANOUT, (node + 1) * FANOUT)
            most = below.high[part] @ up + below.low[part] @ down
            least = below.low[part] @ up + below.high[part] @ down
            first, last = below.first_label[part], below.last_label[part]
            fits = (first <= label) & (label <= last) if same_label else (first != label) | (last != label)
            fits &= ((most[:, None] >= floors) & (least[:, None] <= tops)).any(axis=1)
            for i in np.flatnonzero(fits):
                heapq.heappush(queue, (-int(most[i]), height - 1, node * FANOUT + int(i)))
            continue
        rows = slice(node * LEAF_ROWS, (node + 1) * LEAF_ROWS)
        scores = vectors[rows] @ anchor
        wanted = ((labels[rows] == label) == same_label) & (ids[rows] != anchor_id)
        for w, (floor, top) in enumerate(zip(floors, tops)):
            at = np.flatnonzero(wanted & (scores >= floor) & (scores <= top))
            if len(at):
                hits = zip(scores[at].astype(np.int64).tolist(), (-ids[rows][at]).tolist())
                best[w] = heapq.nlargest(k, [*best[w], *hits])
                if len(best[w]) == k:
                    floors[w] = best[w][-1][0]
    return best


def matrices(*lists: pa.ChunkedArray) -> list[np.ndarray]:
    """Lists of components as matrices of one width; shorter vectors end in zeros.

    Whole numbers are held as doubles where every inner product is exact in them, since those multiply faster.
    """
    arrays = [x.combine_chunks() for x in lists]
    sizes = [np.diff(a.offsets.to_numpy()) for a in arrays]
    width = max(int(s.max(initial=0)) for s in sizes)
    values = [a.flatten().to_numpy() for a in arrays]
    largest = max(int(np.abs(v.astype(np.int64)).max(initial=0)) for v in values)
    found = []
    for size, flat in zip(sizes, values):
        full = np.zeros((len(size), width), np.float64 if largest ** 2 * width < 1 << 53 else np.int64)
        full[np.arange(width) < size[:, None]] = flat
        found.append(full)
    return found


def quantised(rows: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """``vec_id``, ``label`` and ``vector`` in whole steps of 1/256, of the rows that have all of them in full."""
    def step(x):
        return F.floor(F.least(F.greatest(x.cast("double") * SCALE, F.lit(float(-LARGEST))), F.lit(float(LARGEST))))

    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & finite).select(
        F.col(id_col).cast("bigint").alias("vec_id"), F.col(label_col).cast("bigint").alias("label"),
        F.transform(vector_col, lambda x: step(x).cast("int")).alias("vector"))


def best_hits(trees: DataFrame, anchors: DataFrame, shares: int, same_label: bool, k: int) -> DataFrame:
    """The best ``k`` rows for each anchor and window of scores: ``anchor_id``, ``nth`` window, ``rank``, ``hit_id``, ``score``.

    ``anchors`` has a row for each anchor and each ``tree`` to search, with its ``windows``.
    """
    def search_tree(asked: pa.Table, rows: pa.Table) -> pa.Table:
        found: list[tuple[int, int, int, int]] = []
        if len(asked) and len(rows):
            wanted, vectors = matrices(asked["vector"], rows["vector"])
            labels, ids = rows["label"].to_numpy(), rows["vec_id"].to_numpy()
            order = tile_order(vectors, labels)
            vectors, labels, ids = vectors[order], labels[order], ids[order]
            levels = build_levels(vectors, labels)
            for anchor, anchor_id, label, windows in zip(
                    wanted, asked["vec_id"].to_pylist(), asked["label"].to_pylist(), asked["windows"].to_pylist()):
                best = search(levels, vectors, ids, labels, anchor, anchor_id, label, same_label,
                              [(w["low"], w["high"]) for w in windows], k)
                found += [(anchor_id, nth, -hit, score) for nth, hits in enumerate(best) for score, hit in hits]
        columns = list(zip(*found)) or [()] * 4
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "nth", "hit_id", "score"])

    every_share = F.explode(F.sequence(F.lit(0), F.lit(shares - 1)))
    blocks = trees.withColumn("share", every_share).groupBy("tree", "share")
    asked = anchors.withColumn("share", F.pmod(F.xxhash64("vec_id"), F.lit(shares)).cast("int")).groupBy("tree", "share")
    hits = asked.cogroup(blocks).applyInArrow(search_tree, "anchor_id bigint, nth bigint, hit_id bigint, score bigint")
    place = Window.partitionBy("anchor_id", "nth").orderBy(F.desc("score"), "hit_id")
    return hits.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)


def mine_negatives(spark: SparkSession, rows: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 10,
                   low_percent: int = 30, high_percent: int = 90, id_col: str = "vec_id",
                   vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """For each anchor and each of its best rows of its own label, the best rows of other labels a step below.

    ``is_anchor`` is a condition on ``vec_id``. A negative's score is from ``low_percent`` to ``high_percent`` of
    the positive's. Higher scores come first, ties by smaller id. Rows without an id, a label or a whole and
    finite vector take no part. Of anchors that share an id, the one with the smallest label (then vector) is used;
    all other repeated rows count each. Components are cut to whole multiples of 1/256.
    """
    clean = stored(spark, quantised(rows, id_col, vector_col, label_col), "vectors")
    n_trees = max(1, -(-clean.count() // TREE_ROWS))
    near = F.coalesce(F.try_element_at("vector", F.lit(1)), F.lit(0))
    trees = stored(spark, clean.repartitionByRange(n_trees, "label", near, "vec_id")
                   .withColumn("tree", F.spark_partition_id()), "vector-trees")
    n_trees = trees.agg(F.coalesce(F.max("tree"), F.lit(0)).alias("last")).first()["last"] + 1
    anchors = stored(spark, clean.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
                     .select("vec_id", "row.*"), "anchors")
    shares = max(1, -(-anchors.count() // SHARE_ANCHORS))

    any_score = F.array(F.struct(*(F.lit(x).alias(n) for x, n in zip(ANY_SCORE, ("low", "high")))))
    holders = trees.select(F.col("tree").alias("holder"), "label").distinct()
    own = (anchors.join(holders, "label").withColumnRenamed("holder", "tree").withColumn("windows", any_score))
    alike = stored(spark, best_hits(trees, own, shares, True, positives), "positives")

    window = F.struct("rank", F.ceil(F.col("score") * low_percent / 100).alias("low"),
                      F.floor(F.col("score") * high_percent / 100).alias("high"))
    asked = alike.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.array_sort(F.collect_list(window)).alias("windows"))
    others = anchors.join(asked, "vec_id").withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(n_trees - 1))))
    found = best_hits(trees, others, shares, False, negatives)
    pairs = alike.select("anchor_id", (F.col("rank") - 1).cast("bigint").alias("nth"), F.col("hit_id").alias("positive_id"),
                         F.col("score").alias("positive_score"))
    return found.join(pairs, ["anchor_id", "nth"]).select(
        "anchor_id", "positive_id", "rank", F.col("hit_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
