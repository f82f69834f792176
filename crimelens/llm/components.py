"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crimelens.llm.common import stored
from crimelens.operators.joins import broadcast_if_small


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from every id in ``links`` (columns ``a``, ``b``).

    In each step every node points at the neighbour (or itself) with the
    smallest hash, and links are redrawn between the targets. Hash order, unlike
    id order, shrinks even a long chain by a constant share per step, so the
    number of steps grows with the logarithm of the nodes. Neighbours are only
    ever reduced to a minimum, never gathered, so a hub with a third of all
    links is merged where it is read. Nothing is collected to the driver.

    Returns ``id, component`` for ids that have a link to another id.
    """
    links = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    steps: list[DataFrame] = []
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min(F.struct(F.xxhash64("b").alias("h"), "b")).alias("n"))
        here = F.struct(F.xxhash64("a").alias("h"), F.col("a").alias("b"))
        target = stored(nearest.select(F.col("a").alias("id"), F.least("n", here)["b"].alias("target")), "targets")
        steps.append(target)
        small = broadcast_if_small(target)
        links = stored(
            links.join(small.select(F.col("id").alias("a"), F.col("target").alias("__a")), "a")
            .join(small.select(F.col("id").alias("b"), F.col("target").alias("__b")), "b")
            .where("__a <> __b")
            .select(F.least("__a", "__b").alias("a"), F.greatest("__a", "__b").alias("b"))
            .distinct(),
            "links",
        )
    if not steps:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    labels = steps[-1]
    for step in reversed(steps[:-1]):
        later = broadcast_if_small(labels.select(F.col("id").alias("target"), F.col("target").alias("__next")))
        labels = step.join(later, "target", "left").select("id", F.coalesce("__next", "target").alias("target"))
    labels = stored(labels, "labels")
    smallest = labels.groupBy("target").agg(F.min("id").alias("component"))
    return labels.join(broadcast_if_small(smallest), "target").select("id", "component")
