"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.corpus import written


def _attach(edges: DataFrame, smaller_only: bool) -> DataFrame:
    """Link neighbours of each node to the smallest of them and the node itself."""
    both = edges.select("a", "b") if smaller_only else edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    linked = both.join(least, "a")
    if smaller_only:
        # Edges run from the larger node to smaller ones; the node itself is linked as well.
        linked = linked.select("b", "least").union(least.select(F.col("a").alias("b"), "least"))
    else:
        linked = linked.where("b > a").select("b", "least")
    return linked.where("b <> least").select(F.greatest("b", "least").alias("a"), F.least("b", "least").alias("b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """Rows (node, root) for all nodes of ``edges`` (columns a and b): the smallest node they are linked to.

    Alternates linking larger neighbours and smaller neighbours to the smallest one, until every node
    hangs on its root directly.  The number of passes grows with the logarithm of the longest chain.
    """
    edges = written(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    seen = None
    while True:
        edges = written(_attach(_attach(edges, False), True), "edges")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots.select("node", F.col("node").alias("root")))
