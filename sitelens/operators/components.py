"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.session import ensure_checkpoint_dir


def _durable(edges: DataFrame) -> DataFrame:
    """The edges, computed once and kept in the shared checkpoint folder."""
    ensure_checkpoint_dir(edges.sparkSession)
    return edges.checkpoint()


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Point each node's larger (or smaller) neighbours at its least neighbour."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
    least = both.groupBy("a").agg(F.min("b").alias("m")).select(
        F.col("a").alias("u"), F.least("a", "m").alias("m"))
    joined = both.join(least, F.col("a") == F.col("u"))
    if larger:
        out = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        out = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select(F.col("u").alias("a"), F.col("m").alias("b")))
    return out.where(F.col("a") != F.col("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least node) for every node with an edge.

    ``edges`` has long columns ``a`` and ``b``; direction, repeats and loops do
    not matter. Edges are moved towards the least node of each component until
    nothing changes, which takes few steps for paths of any length, and each step
    joins and groups edges only.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = _durable(edges.where(F.col("a") != F.col("b")).distinct())
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(state) == seen or not state[0]:
            break
        seen = tuple(state)
        edges = _durable(_stars(_stars(edges, True), False))
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(nodes.select(F.col("component").alias("node"), "component").distinct())
