"""Connected components of a graph of links, found by joins; no component is gathered in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubspark.session import checkpoint_dir


def _nearest(edges: DataFrame) -> DataFrame:
    """Both directions of each edge, with `low`, the smallest node that `a` touches (or `a` itself)."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.join(low, "a")


def components(edges: DataFrame) -> DataFrame:
    """node, component for every node of `edges` (columns a, b); the component is its smallest node.

    Alternates two rewrites until nothing changes: each node hands its larger
    neighbours, then its smaller ones, to the smallest node it touches.
    """
    checkpoint_dir(edges.sparkSession)
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    before = None
    while True:
        far = _nearest(edges).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
        near = _nearest(far.distinct()).where("b < a")
        edges = (
            near.select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(near.select("a", F.col("low").alias("b")))
            .where("a <> b").distinct().checkpoint()
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            roots = edges.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
        before = now
