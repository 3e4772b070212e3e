"""Assign records to weighted shards by rendezvous hashing, with row-wise expressions only.

Each shard draws a number from the record's key and its own number; the lowest draw, divided by
the shard's weight, wins. A new shard only takes records that draw lower for it, so no record
moves between the old ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verselab.sources.tables import table_path

SHARDS = 16
SLOT_GROUPS = 4096


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard of each key: 0 to ``len(weights) - 1``, in proportion to the weights.

    A null key is a key like any other. The draws follow an exponential distribution, so shard i
    wins with probability ``weights[i] / sum(weights)``. A weight of 0 takes nothing.
    """
    def draw(shard: int, weight: float) -> Column:
        # 2 ** 53 steps strictly between 0 and 1
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11).cast("double") + 0.5) / float(2**53)
        return F.struct((-F.log(uniform) / float(weight)).alias("draw"), F.lit(shard).alias("shard"))

    entries = [draw(i, w) for i, w in enumerate(weights) if w > 0]
    if not entries:
        raise ValueError("at least one shard needs a positive weight")
    return F.array_min(F.array(*entries))["shard"]


def number_slots(rows: DataFrame, shard: str, order: Sequence[str], into: str = "slot", groups: int = SLOT_GROUPS) -> DataFrame:
    """Number the rows of each shard from 0 without gaps, however large the shard.

    Rows are dealt into ``groups`` hashed groups a shard; each is numbered by itself and shifted
    by the sizes of the groups before it. Rows equal in ``order`` may swap their numbers.
    """
    dealt = rows.withColumn("_group", F.pmod(F.xxhash64(*order), F.lit(groups)).cast("int"))
    sizes = dealt.groupBy(shard, "_group").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(shard).orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select(shard, "_group", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    own = Window.partitionBy(shard, "_group").orderBy(*order)
    numbered = dealt.withColumn("_row", F.row_number().over(own))
    return (
        numbered.join(shifts, [shard, "_group"])
        .withColumn(into, (F.col("_before") + F.col("_row") - 1).cast("long"))
        .drop("_group", "_row", "_before")
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents into 16 equal shards by their id, for training readers.

    Also gives the shard each document would have among 17. Sizes are the text's UTF-8 bytes plus
    1; a null text counts as empty, a null id as a key of its own.
    """
    text = F.coalesce("text", F.lit(""))
    rows = spark.read.parquet(table_path(data_dir, "documents")).select(
        "doc_id",
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(F.col("doc_id"), [1] * SHARDS).alias("shard"),
        rendezvous_shard(F.col("doc_id"), [1] * (SHARDS + 1)).alias("grown_shard"),
    )
    return number_slots(rows, "shard", ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )
