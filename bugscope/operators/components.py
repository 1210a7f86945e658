"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bugscope.workspace import scratch_table


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of ``links`` (a, b) to its component's smallest node.

    Each round points neighbours at the smallest node next to them, first those
    above a node, then those below, until only stars are left. Every round is
    stored, so a lost executor costs one round at most. Returns ``node`` and
    ``component``; links from a node to itself and repeated links don't matter.
    """
    links = scratch_table(links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                          .filter("high != low").distinct(), "links")
    before = None
    while True:
        both = links.union(links.select("low", "high")).toDF("node", "next")
        least = both.groupBy("node").agg(F.min("next").alias("least")) \
            .select("node", F.least("node", "least").alias("least"))
        larger = (both.filter("next > node").join(least, "node")
                  .select(F.col("next").alias("high"), F.col("least").alias("low")).distinct())
        least = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = (larger.join(least, "high")
                   .select(F.explode(F.array(F.struct("high", F.col("least").alias("low")),
                                             F.struct(F.col("low").alias("high"), F.col("least").alias("low"))))
                           .alias("link")).select("link.*").filter("high != low").distinct())
        links = scratch_table(smaller, "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    # In a star forest every other node has one link, to the smallest of its component.
    return (links.select(F.col("high").alias("node"), F.col("low").alias("component"))
            .union(links.select("low", "low").distinct()))
