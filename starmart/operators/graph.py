"""Connected components, by alternating star contractions.

A large-star step links every node's larger neighbours to the smallest node it
can see; a small-star step does the same for its smaller neighbours and itself.
Together they keep the components and shorten every path, so the number of
steps grows with the logarithm of the longest chain, not with its length. Each
step is a map-side combined minimum and a join, and the shrunken edges are
checkpointed to the shared folder, so a lost executor costs one step at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import shared_folder


def link_components(edges: DataFrame) -> DataFrame:
    """Components of the nodes in ``edges``, which has the long columns ``a`` and ``b``.

    Returns ``node`` and ``component``, the smallest node of its component.
    Edges from a node to itself, in both directions or repeated do no harm.
    """
    shared_folder(edges.sparkSession)
    edges = _edges(edges, F.greatest("a", "b"), F.least("a", "b")).checkpoint()
    state = _fingerprint(edges)
    while True:
        # Large star: larger neighbours move to the smallest node in sight.
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        edges = _edges(both.where("b > a").join(least, "a"), F.col("b"), F.least("a", "m"))
        # Small star: a node and its smaller neighbours move to the smallest of them.
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        pairs = edges.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = _edges(pairs, F.col("e.a"), F.col("e.b")).checkpoint()
        before, state = state, _fingerprint(edges)
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )


def _edges(rows: DataFrame, a: Column, b: Column) -> DataFrame:
    return rows.select(a.alias("a"), b.alias("b")).where("a != b").distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Components of nodes linked through shared keys.

    ``links`` has columns ``node`` (long) and ``key``; a node with a NULL key
    is still a node. Returns ``node`` and ``component`` (the smallest node
    id in its component).
    """
    firsts = links.where(F.col("key").isNotNull()).groupBy("key").agg(F.min("node").alias("b"))
    linked = link_components(links.join(firsts, "key").select(F.col("node").alias("a"), "b"))
    return links.select("node").distinct().join(linked, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
