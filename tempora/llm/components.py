"""Connected components of a graph given by its edges.

Alternating star contraction: every node's larger neighbours, then its
smaller ones, are hung on the smallest node among them.  The number of
rounds grows with the logarithm of the graph, not with its longest path, and
no step gathers a node's neighbours: a node that most edges touch is reduced
map-side and joined back, where Spark can split it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.session import cut_lineage


def _hang(edges: DataFrame, roots: DataFrame, both_ends: bool) -> DataFrame:
    """Edges from nodes to the root chosen for ``a``, without loops or repeats."""
    joined = edges.join(cut_lineage(roots), "a")
    hung = joined.select(F.col("b").alias("a"), F.col("root").alias("b"))
    if both_ends:
        hung = hung.union(joined.select("a", F.col("root").alias("b")))
    return hung.filter("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of the ``a``-``b`` edges but the
    smallest of each component, which is its ``component`` value.

    Edges with a NULL end and loops are ignored; repeats do no harm.
    """
    stars = cut_lineage(edges.select("a", "b").filter("a <> b").distinct())
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        both = stars.select("a", "b").union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("root")).select("a", F.least("a", "root").alias("root"))
        large = cut_lineage(_hang(both.filter("b > a"), smallest, both_ends=False))
        stars = cut_lineage(_hang(large, large.groupBy("a").agg(F.min("b").alias("root")), both_ends=True))
