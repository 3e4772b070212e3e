"""Deal rows into numbered blocks that follow a key's order and fit in a task's memory."""

from __future__ import annotations

import math
import sys

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 8 << 20
FINEST = 4096


def with_blocks(rows: DataFrame, key: str, text: str, block_bytes: int = BLOCK_BYTES, into: str = "block", most_blocks: int | None = None) -> DataFrame:
    """Add a block number that never falls as ``key`` grows; equal keys share a block.

    Blocks hold about ``block_bytes`` bytes of ``text`` each. One aggregation over the table finds
    the bounds, at most ``FINEST`` quantiles of the key; in tables with more blocks than that,
    each range is cut evenly between its bounds. ``most_blocks`` lets blocks grow instead. A null
    key counts as the lowest.
    """
    steps = [i / FINEST for i in range(FINEST + 1)]
    found = rows.agg(
        F.sum(F.octet_length(text)).alias("bytes"),
        F.percentile_approx(F.col(key).cast("double"), steps, 100_000).alias("bounds"),
    ).first()
    wanted = max(1, min(math.ceil((found["bytes"] or 0) / block_bytes), most_blocks or sys.maxsize))
    bounds = found["bounds"] or []
    inner = sorted({bounds[round(i * FINEST / min(wanted, FINEST))] for i in range(1, min(wanted, FINEST))} if bounds else set())
    per_range = math.ceil(wanted / FINEST)
    if not inner:
        return rows.withColumn(into, F.lit(0))
    ranged = Bucketizer(splits=[-math.inf, *inner, math.inf], inputCol="_key", outputCol="_range").transform(
        rows.withColumn("_key", F.coalesce(F.col(key).cast("double"), F.lit(-math.inf)))
    )
    block = F.col("_range").cast("int")
    if per_range > 1:
        lows = F.array(*[F.lit(float(x)) for x in [bounds[0], *inner, bounds[-1]]])
        low, high = F.get(lows, block), F.get(lows, block + 1)
        within = F.floor(F.try_divide(F.col("_key") - low, high - low) * per_range)
        block = block * per_range + F.coalesce(F.greatest(F.lit(0), F.least(F.lit(per_range - 1), within)), F.lit(0)).cast("int")
    return ranged.withColumn(into, block).drop("_key", "_range")
