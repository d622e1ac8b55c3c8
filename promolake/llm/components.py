"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolake.session import shared_root


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of the edges (``a``, ``b``) to the smallest node it is connected with.

    Rounds of hooking every node's larger neighbours, then its smaller ones, to its
    smallest neighbour turn each component into a star.  Returns ``node`` and ``root``
    for all nodes but the roots.
    """
    shared_root(edges.sparkSession)

    def hooked(pairs: DataFrame, keep_smallest: bool) -> DataFrame:
        least = pairs.groupBy("node").agg(F.min("other").alias("least"))
        if keep_smallest:
            moved = pairs.join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("other"))
            return moved.unionByName(least.select("node", F.col("least").alias("other"))).where("node != other").distinct()
        least = least.withColumn("least", F.least("node", "least"))
        return pairs.where("other > node").join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()

    def summary(links: DataFrame):
        return links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()

    links = edges.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct().checkpoint()
    before, now = None, summary(links)
    while now != before:
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        links = hooked(hooked(both, False), True).checkpoint()
        before, now = now, summary(links)
    return links.withColumnRenamed("other", "root")
