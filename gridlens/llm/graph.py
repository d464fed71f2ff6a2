"""Connected components of a graph of links that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.shared import stored


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of each node of ``links`` (a, b): columns node, component.

    Alternates two steps until nothing changes: each node hangs its larger neighbours, then
    its smaller ones, on the smallest node it knows.  Every step is a grouped minimum, which
    is combined before the shuffle, and a join that adaptive execution can split, so a node
    with very many neighbours is no bottleneck.  Nulls and links of a node to itself are ignored.
    """
    links = _down(links.select("a", "b"))
    known = None
    while True:
        links = stored(_small_star(_large_star(links)), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == known:
            break
        known = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def _down(links: DataFrame) -> DataFrame:
    """Distinct links that lead from the larger node ``a`` to the smaller node ``b``."""
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return _down(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _down(moved.unionByName(least.select("a", F.col("m").alias("b"))))
