"""Connected components of a graph that no single machine has to hold."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.llm.words import stored


def _merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Union-find over the links of each batch: the same groups with fewer links."""
    for batch in batches:
        parent: dict[int, int] = {}

        def root(x: int) -> int:
            top = x
            while parent.get(top, top) != top:
                top = parent[top]
            while parent.get(x, x) != top:
                parent[x], x = top, parent[x]
            return top

        for a, b in zip(batch["a"].tolist(), batch["b"].tolist()):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
        nodes = [x for x in parent if parent[x] != x]
        yield pd.DataFrame({"a": [root(x) for x in nodes], "b": nodes}, dtype="int64")


def _lesser_to_least(links: DataFrame) -> DataFrame:
    """Link every node to its least neighbour, and its other lesser neighbours to that one.

    However many links a node has to lesser ones, one of its own is left; what
    the others say is kept between the lesser nodes, which the members of a
    group have in common.
    """
    # Written first, so that the join below reads plain rows and Spark can split a node with many links.
    least = stored(links.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("least")), "component-least")
    rest = links.join(least, F.col("b") == F.col("node")).where("a > least").select(
        F.col("least").alias("a"), F.col("a").alias("b"))
    return rest.unionAll(least.select(F.col("least").alias("a"), F.col("node").alias("b"))).distinct()


def _greater_to_least(links: DataFrame) -> DataFrame:
    """Link the greater neighbours of every node to the least among the node and all its neighbours."""
    ends = F.array(F.struct(F.col("b").alias("node"), F.col("a").alias("next")),
                   F.struct(F.col("a").alias("node"), F.col("b").alias("next")))
    seen = links.select(F.explode(ends).alias("e")).select("e.node", "e.next")
    least = stored(seen.groupBy(F.col("node").alias("of"))
                   .agg(F.least(F.min("next"), F.col("of")).alias("least")), "component-least")
    return seen.where("next > node").join(least, F.col("node") == F.col("of")).select(
        F.col("least").alias("a"), F.col("next").alias("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (integers ``a``, ``b``).

    The component is its least node. Links of a node to itself and links with a
    null end are ignored. The two steps of a round, taken in turn, make each group
    a star around its least node. Each round writes its links to shared storage;
    the number of rounds grows with the logarithm of the longest chain.
    """
    links = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")) \
        .where("a < b").distinct().mapInPandas(_merged, "a long, b long")
    state = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
    # Most links of a large group say the same: they are thinned before the rounds, which handle each link twice.
    links = stored(_lesser_to_least(stored(links, "component-links")), "component-links")
    known = state(links)
    while known[0]:
        links = stored(_lesser_to_least(_greater_to_least(links)), "component-links")
        now = state(links)
        if now == known:
            break
        known = now
    return links.select(F.col("b").alias("node"), F.col("a").alias("component")).unionAll(
        links.select(F.col("a"), F.col("a")).distinct())
