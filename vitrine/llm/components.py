"""Connected components of a large graph, with the links kept in distributed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.session import Stash


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node: node, component.

    `links` has two integer columns; direction, repeats and self-links do not matter.
    Nodes without a link to another node do not appear. Alternates large-star and
    small-star steps: each links every node's neighbours to the smallest of them, so
    even long chains settle in a logarithmic number of rounds. Per-node minima combine
    before the shuffle, and every round is written out, which cuts the lineage.
    """
    stash = Stash(links.sparkSession)
    a, b = (F.col(f"`{c}`") for c in links.columns)
    edges = stash.put("links-0", links.filter(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    state, k = _signature(edges), 0
    while state[0]:
        k += 1
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(F.struct("u", "m"), F.struct(F.col("v").alias("u"), "m"))).alias("e"))
        edges = stash.put(f"links-{k}", small.select("e.u", F.col("e.m").alias("v")).filter("u != v").distinct())
        stash.drop(f"links-{k - 1}")
        before, state = state, _signature(edges)
        if state == before:
            break
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
