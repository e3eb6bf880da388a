"""Connected components of a graph whose links never leave the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.stored import stored


def beside_least(pairs: DataFrame) -> DataFrame:
    """Every pair (u, v) beside the smallest v of its u.

    The minima are stored first: adaptive execution splits a hot u only in a join of two plain tables.
    """
    return pairs.join(stored(pairs.groupBy("u").agg(F.min("v").alias("least")), "components_least"), "u")


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (``a``, ``b``, longs) with the smallest node it can reach.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours, then its smaller ones, over to the smallest node it knows
    (large-star and small-star).  The links turn into stars around the smallest
    nodes after about log(n) turns.  Nodes' minima are combined before the
    shuffle, and adaptive execution splits the links of a node that has very many.

    Returns ``node`` and ``component``, one row per node that has a link to
    another node.  Links with a null end and links of a node to itself are ignored.
    """
    def state(stars: DataFrame) -> tuple:
        return tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    down = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    stars = stored(down.distinct(), "components")
    before = None
    while (now := state(stars)) != before:
        before = now
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = beside_least(both).where("v > u").select(F.col("v").alias("u"), F.least("u", "least").alias("v")).distinct()
        small = beside_least(stored(large, "components"))
        ends = F.array(*(F.struct(F.col(end).alias("u"), F.col("least").alias("v")) for end in ("u", "v")))
        stars = stored(small.select(F.inline(F.filter(ends, lambda link: link["u"] > link["v"]))).distinct(), "components")
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
