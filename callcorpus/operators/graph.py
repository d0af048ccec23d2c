"""Connected components of an edge list, for families of duplicates of any shape."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from callcorpus.session import store


def connected_components(edges: DataFrame) -> DataFrame:
    """node, component: the smallest node reachable from each node of ``edges`` (columns a, b).

    Nodes may be of any ordered type. Rows with a null end are ignored, and so are loops.

    Two steps alternate until the edges stop changing. First every node hands its larger
    neighbours to its smallest neighbour, then its smaller ones. Long chains fold up in about
    log(n) rounds, and the edge list never outgrows the first one. A node's neighbours are
    only ever reduced with ``min``, which combines a hub's very many neighbours before the shuffle. The
    minima are written before they are joined back, so that Spark can split the hub's partition there.
    """
    pairs = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current = store(pairs.where("a <> b").distinct(), "components")
    before = None
    while True:
        both = current.union(current.select("b", "a"))
        least = store(both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")), "components")
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = store(large.groupBy("a").agg(F.min("b").alias("m")), "components")
        small = (large.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(smallest).distinct())
        current = store(small, "components")
        after = tuple(current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if after == before:
            break
        before = after
    return (current.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(current.select("b", "b")).distinct())
