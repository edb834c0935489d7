"""Connected components of a graph given by its links, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabindex.llm.staging import staged


def _towards_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link every neighbour of a node to the smallest of the node and its neighbours.

    ``both_ways``: neighbours on both sides count and those larger than the node are
    moved; otherwise only smaller neighbours count, and they and the node are moved.
    """
    if both_ways:
        one, two = (F.struct(F.col(a).alias("node"), F.col(b).alias("other")) for a, b in (("high", "low"), ("low", "high")))
        pairs = links.select(F.inline(F.array(one, two)))
    else:
        pairs = links.select(F.col("high").alias("node"), F.col("low").alias("other"))
    # The added exchange lets adaptive execution split the rows of a node with very many neighbours.
    smallest = pairs.groupBy("node").agg(F.least("node", F.min("other")).alias("smallest")).hint("rebalance")
    moved = pairs.join(smallest, "node")
    if both_ways:
        moved = moved.where("other > node").select(F.col("other").alias("high"), F.col("smallest").alias("low"))
    else:
        ends = F.array("node", "other")
        moved = moved.select(F.explode(ends).alias("high"), F.col("smallest").alias("low"))
    return moved.where("high != low").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has two columns of node numbers. Returns ``node, component`` for every
    node with a link to another one. The links turn into stars around the smallest
    node of each component by two alternating steps, in a number of rounds that
    grows with the logarithm of the graph. Links with a null end are left out.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    links = staged(
        links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "links"
    )
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                links.select("low", "low").distinct()
            )
        before = state
        links = staged(_towards_smallest(_towards_smallest(links, True), False), "links")
