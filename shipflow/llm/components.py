"""Connected components of a graph of links, found by joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipflow.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (its smallest reachable node) for every node of the links a, b.

    Each round hangs all neighbours of a node on the smallest of them, first
    the larger ones, then the smaller ones. The rounds needed grow with the
    logarithm of the longest chain, and no node's neighbours are ever gathered
    in one place. Links with a null end or from a node to itself are ignored.
    """
    ordered = links.filter(F.col("a") != F.col("b"))
    edges = materialize(ordered.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    state = None
    while True:
        # The smallest neighbour of each node, written out so that the join can split a busy node's rows.
        both = edges.union(edges.select("v", "u"))
        least = materialize(both.groupBy("u").agg(F.min("v").alias("m")), "least")
        larger = both.join(least, "u").filter(F.col("v") > F.col("u")).select("v", F.least("u", "m").alias("m"))
        edges = materialize(larger.filter(F.col("v") != F.col("m")).distinct().toDF("u", "v"), "links")

        least = materialize(edges.groupBy("u").agg(F.min("v").alias("m")), "least")
        smaller = edges.join(least, "u").filter(F.col("v") != F.col("m")).select("v", "m")
        edges = materialize(smaller.union(least).distinct().toDF("u", "v"), "links")

        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component")).union(
                edges.select("v", "v").distinct()
            )
        state = now
