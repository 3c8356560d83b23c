"""Connected components of a link table, by alternating stars.

Each pass links every node's neighbours to the smallest of them, first among
larger and then among smaller neighbours, until only stars are left.  Passes
are kept in the shared folder; their number grows with the logarithm of the
nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from wattflow.llm.ordering import written


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours (a: node, b: neighbour) to the smallest of node and neighbours."""
    smallest = links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    joined = links.join(smallest, "a")
    if larger_only:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return joined.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")).union(
        smallest.select("a", F.col("low").alias("b")))


def components(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node of links (a, b) that has a neighbour."""
    first, second = links.columns
    links = links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b")).where("a <> b").distinct()
    links, before = written(links, "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = _to_smallest(_to_smallest(both, True).distinct(), False).distinct()
        links = written(links, "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
