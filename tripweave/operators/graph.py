"""Iterative graph algorithms as rounds of DataFrame joins and aggregates.

Each round is a distributed join plus a grouped aggregate; the driver only
decides whether to run another round from one number per round. Lineage is
cut with reliable checkpoints in the session's checkpoint directory, so a
lost executor recomputes at most a few rounds and plans stay small.
"""

from __future__ import annotations

import itertools
import posixpath
import random
import uuid

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tripweave.operators.enrich import guarded_broadcast
from tripweave.session import checkpoint_dir

CHECKPOINT_EVERY = 4


def _cut(df: DataFrame, observe: Column | None = None) -> DataFrame | tuple[DataFrame, int]:
    """Write ``df`` as a table in the checkpoint folder and read it back.

    One pass computes the round; the read-back starts a fresh lineage. With
    ``observe`` (an aggregate), its value is measured during the same write.
    """
    path = posixpath.join(checkpoint_dir(df.sparkSession), "tripweave-rounds", uuid.uuid4().hex)
    if observe is None:
        df.write.parquet(path)
        return df.sparkSession.read.parquet(path)
    obs = Observation()
    df.observe(obs, observe.alias("value")).write.parquet(path)
    return df.sparkSession.read.parquet(path), int(obs.get["value"] or 0)


def shortest_hops(edges: DataFrame) -> DataFrame:
    """``src, dst, hops``: least number of edges from ``src`` to each reachable ``dst != src``.

    Breadth-first search from every node at once: each round extends the
    newest frontier by one edge and keeps the pairs not reached before.
    """
    arcs = edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct()
    arcs = _cut(arcs)
    step = guarded_broadcast(arcs.select(F.col("src").alias("_via"), F.col("dst").alias("_next")))
    reached = arcs.withColumn("hops", F.lit(1))
    frontier = reached
    hops = 1
    while True:
        hops += 1
        candidates = (
            frontier.join(step, frontier["dst"] == step["_via"])
            .select(F.col("src"), F.col("_next").alias("dst"))
            .where(F.col("src") != F.col("dst"))
            .distinct()
        )
        frontier, size = _cut(
            candidates.join(reached, ["src", "dst"], "left_anti").withColumn("hops", F.lit(hops)),
            F.count(F.lit(1)),
        )
        if size == 0:
            break
        reached = _cut(reached.unionByName(frontier))
    return reached.select("src", "dst", F.col("hops").cast("int"))


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-8,
) -> DataFrame:
    """``node, rank`` for a weighted directed graph given as ``src, dst, weight``.

    Rank mass of nodes without out-edges (sinks) is spread evenly over all
    nodes, so ranks sum to 1. Rounds stop once no rank moves by more than
    ``tolerance`` relative to its value; the distance left to the fixed point
    is then at most ``damping / (1 - damping)`` times that (about 5.7x).
    """
    weights = edges.groupBy("src", "dst").agg(F.sum("weight").alias("w"))
    out = weights.groupBy("src").agg(F.sum("w").alias("_out"))
    nodes = _cut(
        weights.select(F.col("src").alias("node"))
        .union(weights.select(F.col("dst").alias("node")))
        .distinct()
        .join(out, F.col("node") == F.col("src"), "left")
        .select("node", F.col("_out").isNull().alias("sink"))
    )
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    share = _cut(
        weights.join(out, "src").select(F.col("src"), F.col("dst"), (F.col("w") / F.col("_out")).alias("p"))
    )
    ranks = _cut(nodes.select("node", "sink", F.lit(1.0 / n).alias("rank")))
    for round_no in itertools.count(1):
        sink_mass = ranks.where("sink").agg(F.sum("rank")).first()[0] or 0.0
        inflow = (
            share.join(ranks.select(F.col("node").alias("src"), F.col("rank").alias("_r")), "src")
            .groupBy("dst")
            .agg(F.sum(F.col("_r") * F.col("p")).alias("_in"))
        )
        base = (1.0 - damping) / n + damping * sink_mass / n
        new_ranks = ranks.join(inflow, ranks["node"] == inflow["dst"], "left").select(
            "node", "sink", (F.lit(base) + F.lit(damping) * F.coalesce(F.col("_in"), F.lit(0.0))).alias("rank"),
            F.col("rank").alias("_old"),
        )
        if round_no % CHECKPOINT_EVERY == 0:
            new_ranks = _cut(new_ranks)
            moved = new_ranks.agg(F.max(F.abs(F.col("rank") - F.col("_old")) / F.col("_old"))).first()[0]
            ranks = new_ranks.drop("_old")
            if moved is not None and moved < tolerance:
                break
        else:
            ranks = new_ranks.drop("_old")
    return ranks.select("node", "rank")


def connected_components(memberships: DataFrame) -> DataFrame:
    """``node, component``: nodes linked through shared groups, labelled by their smallest node.

    ``memberships`` holds ``node, grp`` pairs; ``grp`` may be NULL for a node
    that belongs to no group (it becomes its own component). Nodes are numbered
    and every group becomes links to one of its nodes. Each round moves every
    node to the least of its neighbours and itself, and keeps only the links
    between different nodes that are left. The links thus shrink from round to
    round, and all rounds together move about as much data as the first few.
    """
    pairs = _cut(memberships.select("node", "grp").distinct())
    nodes = _cut(pairs.select("node").distinct().withColumn("id", F.monotonically_increasing_id()))
    members = pairs.where(F.col("grp").isNotNull()).join(nodes, "node").select("grp", "id")
    first = members.groupBy("grp").agg(F.min("id").alias("first"))
    links = members.join(first, "grp").where("id <> first").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct()
    moves = []
    order = random.Random(0)
    while True:
        links, left = _cut(links, F.count(F.lit(1)))
        if left == 0:
            break
        # Another order of the ids in every round, so that no long chain is sorted by it and loses one node a round.
        mask = F.lit(order.getrandbits(63))
        ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = ends.groupBy("a").agg(F.min(F.col("b").bitwiseXOR(mask)).alias("least"))
        move = _cut(least.select(F.col("a").alias("id"), F.least("least", F.col("a").bitwiseXOR(mask)).bitwiseXOR(mask).alias("root")))
        moves.append(move)
        moved = links.join(move.select(F.col("id").alias("a"), F.col("root").alias("x")), "a").join(
            move.select(F.col("id").alias("b"), F.col("root").alias("y")), "b"
        )
        links = moved.where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
    rooted = nodes.withColumn("root", F.col("id"))
    if moves:
        roots = moves.pop()
        for move in reversed(moves):
            later = roots.select(F.col("id").alias("root"), F.col("root").alias("_later"))
            roots = move.join(later, "root", "left").select("id", F.coalesce("_later", "root").alias("root"))
        rooted = _cut(nodes.join(roots, "id", "left").select("node", F.coalesce("root", "id").alias("root")))
    # Stored, so that the join shuffles it anew and a root with very many nodes can be split.
    smallest = _cut(rooted.groupBy("root").agg(F.min("node").alias("component")))
    return _cut(rooted.join(smallest, "root").select("node", "component"))
