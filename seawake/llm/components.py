"""Connected components of a link table, as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seawake.session import checkpoint_dir


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node it reaches.

    Each step hangs all neighbours of a node that are larger than it, and the
    node itself, under the smallest of them, in turn for larger and smaller
    neighbours; long chains shorten by half each time.  It ends when a step
    changes nothing.  Links are checkpointed, so a lost executor costs only
    its share of the current step.
    """
    checkpoint_dir(links.sparkSession)
    edges = (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .filter("a <> b").distinct().checkpoint())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _hang(both, "neighbour > node")
        edges = _hang(edges, "true").checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    tops = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(tops)


def _hang(edges: DataFrame, which: str) -> DataFrame:
    """Per node a: links from its neighbours b that pass ``which`` to the least of a and all b."""
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = (edges.join(least, "a")
             .select(F.col("a").alias("node"), F.col("b").alias("neighbour"), "least"))
    kept = moved.filter(which).select(F.col("neighbour").alias("a"), F.col("least").alias("b"))
    own = least.select("a", F.col("least").alias("b"))
    return kept.unionByName(own).filter("a <> b").distinct()
