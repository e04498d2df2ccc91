"""The trip graph: stations linked by inferred vehicle moves.

Both algorithms iterate DataFrame joins and aggregates over the edge list,
one row per linked station pair, so every round is a distributed job. The
driver only loops over rounds and reads one number per convergence check.
Lineage is cut with ``checkpoint()`` into the session's checkpoint folder,
which keeps plans short and lets a lost executor recompute from the last
checkpoint instead of from the first round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwatch.operators.vehicles import vehicle_moves
from dockwatch.session import checkpoint_root

DAMPING = 0.85


def trip_edges(capacity: DataFrame) -> DataFrame:
    """Directed station pairs with the number of moves from one to the other."""
    return (vehicle_moves(capacity).groupBy(F.col("from_station").alias("src"), F.col("to_station").alias("dst"))
            .agg(F.count(F.lit(1)).alias("moves")))


def _checkpointed(spark: SparkSession, df: DataFrame) -> DataFrame:
    checkpoint_root(spark)
    return df.checkpoint(eager=True)


def connected_components(spark: SparkSession, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Label each node with the smallest node id reachable from it, ignoring direction.

    Each round takes the smallest label among a node and its neighbours, then
    jumps every label to its own label's label, which shortens long chains
    geometrically. It stops when a round changes no label.
    """
    links = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    links = _checkpointed(spark, links.where(F.col("src") != F.col("dst")).distinct())
    labels = _checkpointed(spark, links.select(F.col("src").alias("node")).distinct()
                           .withColumn("label", F.col("node")))
    for _ in range(max_rounds):
        offered = links.join(labels, links.src == labels.node).select(F.col("dst").alias("node"), "label")
        spread = offered.unionByName(labels).groupBy("node").agg(F.min("label").alias("label"))
        parent = spread.select(F.col("node").alias("p"), F.col("label").alias("pl"))
        jumped = (spread.join(parent, spread.label == parent.p, "left")
                  .select("node", F.least("label", F.coalesce("pl", "label")).alias("label")))
        jumped = _checkpointed(spark, jumped)
        changed = (jumped.alias("n").join(labels.alias("o"), "node")
                   .where(F.col("n.label") != F.col("o.label")).limit(1).count())
        labels = jumped
        if changed == 0:
            break
    else:
        raise RuntimeError(f"connected components did not settle in {max_rounds} rounds")
    return labels


def station_components(spark: SparkSession, capacity: DataFrame) -> DataFrame:
    """Connected components of the trip graph: each station's component and its size."""
    labels = connected_components(spark, trip_edges(capacity))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return (labels.join(sizes, "label")
            .select(F.col("node").alias("station_id"), F.col("label").alias("component_id"), "component_size"))


def pagerank(spark: SparkSession, edges: DataFrame, damping: float = DAMPING, tol: float = 1e-9,
             max_rounds: int = 1000, rounds_per_check: int = 10) -> DataFrame:
    """Stationary ranks of a random walk over weighted edges, with restarts and dangling nodes.

    r(v) = (1-d)/N + d * (sum_a r(a) w(a,v)/out(a) + sum over dangling a of r(a)/N).
    Restart and dangling mass are the same for every node, so r is
    proportional to the fixed point of x = 1 + d P'^T x, where P' leaves
    dangling rows empty. Iterating x needs no global sum per round; the ranks
    are x divided by its total, read once at the end. A round is one join of
    the edge shares with x (broadcast when Spark finds it small) and one
    aggregate. Rounds run in blocks, each block checkpointed and compared with
    the previous one until the relative L1 change is below ``tol``.
    """
    nodes = edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node"))).distinct()
    nodes = _checkpointed(spark, nodes)
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "node string, rank double")
    out = edges.groupBy("src").agg(F.sum("moves").alias("out"))
    # Each node also gets a zero-weight self edge so that it appears as a
    # destination; the shares are stored hash-partitioned by destination, so a
    # round's aggregate needs no shuffle when x is small enough to broadcast.
    shares = (edges.join(out, "src").select("src", "dst", (F.col("moves") / F.col("out")).alias("p"))
              .unionByName(nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"),
                                        F.lit(0.0).alias("p"))))
    share = _checkpointed(spark, shares.repartition("dst"))
    # Start from the fixed point's mean, 1 / (1 - d), so only the deviation from uniform remains.
    x = _checkpointed(spark, nodes.withColumn("x", F.lit(1.0 / (1.0 - damping))))
    done = 0
    while done < max_rounds:
        previous = x
        for _ in range(rounds_per_check):
            x = (share.join(x, share.src == x.node)
                 .groupBy(F.col("dst").alias("node"))
                 .agg((F.lit(1.0) + F.lit(damping) * F.sum(F.col("x") * F.col("p"))).alias("x")))
        x = _checkpointed(spark, x)
        done += rounds_per_check
        change = (x.alias("a").join(previous.alias("b"), "node")
                  .agg(F.sum(F.abs(F.col("a.x") - F.col("b.x"))).alias("d"), F.sum("a.x").alias("t")).first())
        if change["d"] <= tol * change["t"]:
            break
    else:
        raise RuntimeError(f"ranks did not settle in {max_rounds} rounds")
    total = x.agg(F.sum("x")).scalar()
    return x.select("node", (F.col("x") / total).alias("rank"))


def station_rank(spark: SparkSession, capacity: DataFrame) -> DataFrame:
    """PageRank of stations over the trip graph, with the number of moves ending at each."""
    edges = _checkpointed(spark, trip_edges(capacity))
    ranks = pagerank(spark, edges)
    arrivals = edges.groupBy(F.col("dst").alias("node")).agg(F.sum("moves").alias("in_moves"))
    return (ranks.join(arrivals, "node", "left")
            .select(F.col("node").alias("station_id"), "rank",
                    F.coalesce("in_moves", F.lit(0)).cast("bigint").alias("in_moves")))
