"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.llm.stored import stored


def _hooked(links: DataFrame, name: str) -> DataFrame:
    """Links every ``a``'s neighbours ``b`` to the smallest of them and ``a`` itself.

    The minima are stored before they are joined, so that the join can split the
    links of a node that has very many.
    """
    least = stored(links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("to")), name)
    return links.join(least, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """Every linked node with the smallest node of its component: columns ``node`` and ``component``.

    ``links`` has columns ``a`` and ``b``. Alternates two steps until nothing
    changes: each node's larger neighbours, then its smaller ones, are linked to
    its smallest neighbour. The graph ends as one star per component.
    """
    pair = [F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")]
    edges = stored(links.select(*pair).where("a != b").distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _hooked(both, "large-star").where("b > a").select(F.col("b").alias("a"), F.col("to").alias("b"))
        large = stored(large.distinct(), "links")
        small = _hooked(large, "small-star")
        small = small.select("b", "to").union(small.select("a", "to")).toDF("a", "b").where("a != b")
        edges = stored(small.distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.toDF("node", "component")
        state = now
