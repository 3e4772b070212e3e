"""Connected components of a graph of links, as repeated joins that converge in few steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verselab.llm.stored import stored

MOST_STEPS = 60


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: ``node`` and ``component``.

    ``links`` has ``a`` and ``b``. Each step ties every node's larger neighbours to its smallest
    neighbour, then its smaller ones, until only stars are left. Both need one aggregation and one
    join; a node with very many links is aggregated in parts. Each step's links are written to the
    work folder, so a lost executor costs one step at most.
    """
    pairs = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    for _ in range(MOST_STEPS):
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        # large star: neighbours above a node move to the lowest node around it
        wide = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        # small star: a node and its neighbours below it move to the lowest of them
        lowest = wide.groupBy("a").agg(F.min("b").alias("low"))
        moved = wide.join(lowest, "a")
        pairs = stored(
            moved.select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(lowest.select("a", F.col("low").alias("b"))).where("a != b").distinct()
        )
        now = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    else:
        raise RuntimeError(f"no stable components after {MOST_STEPS} steps")
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
