"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Per linked node: node and component, the smallest node reachable from it.

    `links` has the columns a and b. Alternates two steps until nothing
    changes (Kiveris et al., 2014): every node ties its larger neighbours,
    then its smaller ones, to the smallest node next to it. That node is a
    minimum by key, combined before the shuffle and stored, so the join that
    follows has plain tables on both sides. Adaptive execution can then split a
    node with very many neighbours over several tasks. Each round is
    written to the checkpoint folder.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = materialize(edges, "components"), None
    while True:
        edges = _tie_smaller(_tie_larger(edges))
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    # Every tie now leads straight to the smallest node of its component.
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())


def _tie_larger(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    least = materialize(both.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), "least-neighbours")
    # Neighbours larger than a are those whose edge leads to a.
    ties = edges.join(least.withColumnRenamed("a", "b"), "b").select("a", F.col("least").alias("b"))
    return materialize(ties.distinct(), "components")


def _tie_smaller(edges: DataFrame) -> DataFrame:
    least = materialize(edges.groupBy("a").agg(F.min("b").alias("least")), "least-neighbours")
    others = edges.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return materialize(others.union(least).distinct(), "components")
