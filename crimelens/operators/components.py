"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crimelens.sources.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` for every id in ``links`` (``a, b``); the component is its smallest id.

    Two steps alternate until nothing changes. First every node hands its larger
    neighbours to the smallest node that it knows, then every node moves its
    smaller neighbours and itself there. Long chains fold up in a logarithmic
    number of rounds, and the links of one node are only ever reduced to their
    minimum. Each round is stored, which cuts the lineage.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.shiftright(F.xxhash64("b", "a"), 32))).first()
        if now == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        before = now
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        handed = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        # Every node's smallest neighbour is already smaller than itself here.
        low = handed.groupBy("a").agg(F.min("b").alias("low"))
        moved = handed.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(moved.union(low.select("a", "low")).distinct(), "links")
