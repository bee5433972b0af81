"""Connected components of an undirected graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)`` but the components' smallest ones.

    The component is the smallest node that can be reached; a node that is missing from
    the result is its own component. Every round hangs each node's neighbours on the
    smallest node nearby, first the larger neighbours, then the smaller ones. Distances
    shrink by a factor, so that a long chain settles in few rounds. Each round is cut with
    a checkpoint, and rounds end when the edges no longer change. Nulls link nothing.
    """
    up, down = F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")
    now = edges.where(F.col("a") != F.col("b")).select(up, down).distinct().checkpoint()
    mark = None
    while True:
        seen = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == mark or not seen[0]:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component"))
        mark = seen
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        far = both.join(least, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        root = far.groupBy("u").agg(F.min("v").alias("m"))
        near = far.join(root, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        now = near.unionByName(root.withColumnRenamed("m", "v")).distinct().checkpoint()
