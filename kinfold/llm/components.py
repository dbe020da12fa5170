"""Connected components of a graph that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinfold.sources.storage import ensure_context_checkpoint


def roots(links: DataFrame) -> DataFrame:
    """node and root, the least node that it reaches, for every node of the links (a long, b long).

    Alternates two steps until nothing changes: each node's larger neighbours
    are linked to its least neighbour, then each node and its smaller
    neighbours are.  The links end as stars around the roots, after a number of
    rounds that grows with the logarithm of the longest chain.  A node with
    very many links costs one row per link and is never gathered in one place;
    every round is checkpointed, so that a lost executor repeats one round.
    """
    ensure_context_checkpoint(links.sparkSession)
    pair = [F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")]
    links = links.where("a <> b").select(*pair).distinct().checkpoint()
    before = None
    while (now := _summary(links)) != before and now[0]:
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        wide = _with_least(both, least).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        wide = wide.distinct()
        least = wide.groupBy("a").agg(F.min("b").alias("low"))
        near = _with_least(wide, least).where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = near.unionByName(least.withColumnRenamed("low", "b")).distinct().checkpoint()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )


def _with_least(links: DataFrame, least: DataFrame) -> DataFrame:
    """Links with the `low` of their node a.

    The join is on the inverted node, for which both sides are shuffled: so Spark
    can split the links of a node that has very many over several tasks.
    """
    least = least.select(F.bitwise_not("a").alias("inverted"), "low")
    return links.join(least, F.bitwise_not("a") == F.col("inverted")).select("a", "b", "low")


def _summary(links: DataFrame) -> tuple:
    """Count and content hash of the links: equal sets of links give equal summaries."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
