"""Groups of linked values: connected components without collecting any of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubspark.session import checkpoint_dir


def _are_stars(edges: DataFrame) -> bool:
    """Whether every member has one root, and no root is itself a member."""
    if not edges.join(edges.select(F.col("member").alias("root")), "root", "left_semi").isEmpty():
        return False
    return edges.groupBy("member").count().where("count > 1").isEmpty()


def linked_groups(links: DataFrame) -> DataFrame:
    """``member``, ``root`` for each value of ``links`` (columns a, b) that is not the lowest of its group.

    Links chain, in either direction and over any length.  Each round hooks the
    neighbours of every value to the lowest one among them, first the higher
    neighbours, then the lower ones.  The groups shrink to stars around their lowest
    value in a number of rounds that grows with the logarithm of the longest chain.
    NULLs link nothing.
    """
    checkpoint_dir(links.sparkSession)
    edges = links.select(F.greatest("a", "b").alias("member"), F.least("a", "b").alias("root")).where(
        "a <> b").distinct().checkpoint()
    while not _are_stars(edges):
        near = edges.toDF("value", "near").union(edges.select("root", "member"))
        lowest = near.groupBy("value").agg(F.least(F.min("near"), F.col("value")).alias("root"))
        edges = near.join(lowest, "value").where("near > value").select(F.col("near").alias("member"), "root").distinct()
        lowest = edges.groupBy("member").agg(F.min("root").alias("lowest"))
        edges = edges.join(lowest, "member").select(F.explode(F.array("member", "root")).alias("member"), F.col("lowest").alias("root"))
        edges = edges.where("member <> root").distinct().checkpoint()
    return edges
