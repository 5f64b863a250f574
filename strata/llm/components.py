"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.staging import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns node and component (its smallest reachable node) for every node of ``edges`` (a, b).

    Large-star and small-star steps in turn: each node hands its neighbours on to the smallest
    one, until every component is a star. A node with very many neighbours is only grouped by
    mergeable minima and joined, so it needs no task of its own.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        edges = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .where("a <> b").distinct())
        edges = staged(edges, "large-star")
        least = edges.groupBy("a").agg(F.min("b").alias("low"))
        edges = (edges.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
                 .unionByName(least.select("a", F.col("low").alias("b"))).distinct())
        edges = staged(edges, "small-star")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
