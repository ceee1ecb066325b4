"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import stored


def _nearest(edges: DataFrame, name: str) -> DataFrame:
    """Edges (u, v) with the smallest v of each u added.

    The minimum is stored before it is joined back, so that the join can split the edges of a node
    with very many neighbours over several tasks.
    """
    return edges.join(stored(edges.groupBy("u").agg(F.min("v").alias("low")), name), "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """One row (node, root) for every node of the undirected edges (u, v), both long.

    The root is the smallest node that edges lead to. Loops and repeated edges do no harm; a node
    whose only edges are loops is not returned, and rows with a null end are ignored.

    Each round hangs every node's larger neighbours on its smallest neighbour, then does the same
    with its smaller ones, until only stars around the roots remain. The rounds grow with the
    logarithm of the graph's size, and no round holds a node's neighbours together in memory.
    """
    spark = edges.sparkSession
    found = stored(edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "edges")
    before = None
    while True:
        both = found.select("u", "v").unionByName(found.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _nearest(both, "large-star").where("v > u").select(F.col("v").alias("u"), F.least("u", "low").alias("v"))
        large = stored(large.where("u <> v").distinct(), "large-star-edges")
        small = _nearest(large, "small-star")
        found = stored(
            small.select("u", F.col("low").alias("v"))
            .unionByName(small.where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))).distinct(), "small-star-edges")
        now = found.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before or not now[0]:
            break
        before = now
    roots = found.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct()) if now[0] else \
        spark.createDataFrame([], "node long, root long")
