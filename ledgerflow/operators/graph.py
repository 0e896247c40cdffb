"""Walks over a functional graph (each node points to at most one parent) with DataFrame joins.

Management chains are such a graph: employee -> manager.  Two walks are provided.

* ``resolve_chains`` finds, for every node, where its upward walk ends, by pointer doubling: each
  round every unresolved node replaces its pointer by its pointer's pointer, so after k rounds it
  has looked 2^k steps ahead.  A walk ends at a terminal node; nodes still unresolved once 2^k
  exceeds the node count lie on or lead into a loop.  The number of rounds is logarithmic in the
  longest chain, not linear.
* ``ancestor_pairs`` lists every (node, ancestor) pair by semi-naive expansion: each round extends
  only the pairs found in the previous round by one edge.  Its size is nodes x chain depth.

Every round is checkpointed to the shared checkpoint folder, so lineage stays short and a lost
executor only recomputes the current round.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.relational import materialize


def resolve_chains(nodes: DataFrame) -> DataFrame:
    """Resolve the walk of every node.

    ``nodes`` has columns ``node`` (unique), ``parent`` (the next node, or NULL for a terminal),
    and for terminals ``status``, ``top`` and ``depth`` (the terminal's own contribution).  A
    non-terminal must have ``status`` NULL.  Returns ``node, status, depth, top``; nodes whose walk
    never reaches a terminal get status ``loop`` and NULL depth and top.

    The walk stops early once a round resolves no node.  Round k resolves exactly the nodes whose
    chain ends at a distance in [2^(k-1), 2^k); a pending node whose chain ends further away has
    such a node on its way, so a round without resolutions leaves only nodes whose walk loops.
    """
    total = nodes.count()
    limit = max(1, math.ceil(math.log2(max(total, 2)))) + 1
    state = materialize(nodes.select(
        "node", "parent", "status", "top", F.col("depth").cast("int").alias("depth"),
        F.when(F.col("status").isNull(), F.lit(1)).alias("dist")))
    pending_before = None
    for _ in range(limit):
        pending = state.where(F.col("status").isNull())
        pending_now = pending.count()
        # Nothing pending: done.  Nothing resolved in the last round: every node on a chain that
        # ends had a nearer node resolve in that round, so all pending nodes lie on or lead into
        # a loop.
        if pending_now == 0 or pending_now == pending_before:
            break
        pending_before = pending_now
        target = state.select(
            F.col("node").alias("parent"), F.col("parent").alias("t_parent"),
            F.col("status").alias("t_status"), F.col("top").alias("t_top"),
            F.col("depth").alias("t_depth"), F.col("dist").alias("t_dist"))
        stepped = pending.drop("status", "top", "depth").join(target, on="parent", how="left")
        resolved_now = F.col("t_status").isNotNull()
        stepped = stepped.select(
            "node",
            F.when(resolved_now, F.lit(None)).otherwise(F.col("t_parent")).alias("parent"),
            F.col("t_status").alias("status"),
            F.col("t_top").alias("top"),
            F.when(resolved_now, F.col("dist") + F.col("t_depth")).alias("depth"),
            F.when(resolved_now, F.lit(None)).otherwise(F.col("dist") + F.col("t_dist")).alias("dist"))
        done = state.where(F.col("status").isNotNull())
        state = materialize(done.unionByName(stepped))
    return state.select(
        "node", F.coalesce(F.col("status"), F.lit("loop")).alias("status"),
        F.when(F.col("status").isNotNull(), F.col("depth")).cast("int").alias("depth"),
        F.when(F.col("status").isNotNull(), F.col("top")).alias("top"))


def ancestor_pairs(edges: DataFrame) -> DataFrame:
    """All distinct ``(node, ancestor)`` pairs reachable in one or more steps, never ``node`` itself.

    ``edges`` has columns ``node`` and ``parent`` (non-NULL); a node may have several parents.
    """
    edges = materialize(edges.select("node", "parent").distinct())
    step = edges.select(F.col("node").alias("via"), F.col("parent").alias("next"))
    pairs = materialize(edges.where(F.col("node") != F.col("parent"))
                        .select("node", F.col("parent").alias("ancestor")))
    delta = pairs
    while True:
        grown = (delta.join(step, delta["ancestor"] == step["via"])
                 .select("node", F.col("next").alias("ancestor"))
                 .where(F.col("node") != F.col("ancestor"))
                 .distinct())
        new = materialize(grown.join(pairs, on=["node", "ancestor"], how="left_anti"))
        if new.limit(1).count() == 0:
            return pairs
        pairs = materialize(pairs.unionByName(new))
        delta = new
