"""Connected components of an edge list, by alternating star contractions.

Each round points every node's neighbours at the smallest node among them, first the larger
neighbours, then the smaller ones, until every component is a star around its smallest node.  The
number of rounds grows with the logarithm of the component size.  Rounds are written to the
session's checkpoint folder, so no links pass through the driver and a lost executor costs one
round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.relational import materialize

# Into how many parts the rows of one key are dealt.
PARTS = 256


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of ``edges`` (``a``, ``b``) to the smallest node it can reach.

    Returns ``node, component``, one row per node that has an edge to another node.  Loops and
    repeated edges change nothing; edges with a null end are ignored.
    """
    edges = materialize(edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        edges = materialize(_small_star(_large_star(edges)))
        # Equal sets of edges have equal counts and sums of hashes; a star forest no longer moves.
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now


def with_least(rows: DataFrame, key: str, value: str) -> DataFrame:
    """Put the smallest ``value`` of all rows with the same ``key`` on each of them, as ``least``.

    Rows meet by key and part, so that a key which holds a large share of all rows spreads over tasks.
    """
    rows = rows.withColumn("part", F.pmod(F.xxhash64(value), F.lit(PARTS)))
    parts = rows.groupBy(key, "part").agg(F.min(value).alias("least"))
    least = parts.groupBy(key).agg(F.min("least").alias("least"), F.collect_list("part").alias("parts"))
    return rows.join(least.select(key, "least", F.explode("parts").alias("part")), [key, "part"]).drop("part")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return with_least(both, "a", "b").where("b > a").select(
        F.col("b").alias("a"), F.least("least", "a").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    return with_least(edges, "a", "b").select(
        F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"),
        F.col("least").alias("b")).distinct()
