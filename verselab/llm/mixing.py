"""Mix sources to target weights with Pareto order sampling.

A source whose target is f times its size gives every document floor(f) whole copies. The rest is
a sample without replacement: documents are ranked by random odds over inclusion odds, and the
lowest ranks are taken until the source's remaining words are filled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verselab.llm.stored import stored
from verselab.sources.tables import table_path

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
STEPS = 65_536


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most_repeats: float = MOST_REPEATS) -> DataFrame:
    """Share the total size of all sources among them by weight.

    ``sizes`` has one row for each source: ``source`` and ``source_size``. Sources in code point
    order, null last, take the weights in turn. No target exceeds ``most_repeats`` times its
    source's size; what is cut off goes to the others by weight, until none is above. Adds
    ``target``. The windows see one row for each source, not the documents.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    in_turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1)
    rows = sizes.withColumn("_weight", in_turn).withColumn("_most", F.col("source_size") * float(most_repeats))
    # sources reach their limit in the order of limit over weight; once one stays below, so do all after it
    by_limit = Window.orderBy(F.col("_most") / F.col("_weight"), F.col("source").asc_nulls_last())
    rows = (
        rows.withColumn("_total", F.sum("source_size").over(everything).cast("double"))
        .withColumn("_limited", F.coalesce(F.sum("_most").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("_open", F.sum("_weight").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
        .withColumn("_level", (F.col("_total") - F.col("_limited")) / F.col("_open"))
        .withColumn("_stays", F.when(F.col("_level") * F.col("_weight") <= F.col("_most"), F.col("_level")))
        .withColumn("_final", F.first("_stays", ignorenulls=True).over(by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    )
    target = F.coalesce(F.least(F.col("_most"), F.col("_final") * F.col("_weight")), F.col("_most"))
    return rows.select("source", "source_size", target.alias("target"))


def draw(columns: Sequence[str], seed: int) -> Column:
    """A number strictly between 0 and 1 that depends on the row's values and the seed only."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11).cast("double") + 0.5) / float(2**53)


def choose_copies(rows: DataFrame, targets: DataFrame, key: str = "doc_id", size: str = "size", seed: int = 42) -> DataFrame:
    """How often the mix takes each document: ``source``, ``key``, ``source_size``, ``target``, ``copies``.

    ``rows`` need ``source``, ``key`` and ``size``; rows that share source and key are taken
    together. Inclusion odds differ by source, as its target does. Ranks are first counted in
    ``STEPS`` steps for each source, so only the documents of the one step in which a source's
    words are filled get sorted. The gap that is left goes to the document, of those not sampled,
    whose size comes nearest to it. Documents of size 0 get the whole copies only.
    """
    by_source = targets.select(F.col("source").alias("_source"), "source_size", "target")
    same_source = F.col("source").eqNullSafe(F.col("_source"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    whole = F.floor(rate + F.lit(1e-12))
    part = F.greatest(F.lit(0.0), rate - whole)
    u = draw([key], seed)
    units = (
        rows.groupBy("source", key).agg(F.sum(size).alias("_size"))
        .join(by_source, same_source, "left").drop("_source")
        .withColumn("_whole", F.coalesce(whole, F.lit(0)).cast("int"))
        .withColumn("_wanted", F.col("target") - whole * F.col("source_size"))
        .withColumn("_rank", F.when((part > 1e-9) & (F.col("_size") > 0), (u / (1 - u)) / (part / (1 - part))))
        # within a source, ranks rise with the draw
        .withColumn("_step", F.when(F.col("_rank").isNotNull(), F.floor(u * STEPS).cast("int")))
    )
    before = Window.partitionBy("_source").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    steps = (
        units.where("_step is not null").groupBy(F.col("source").alias("_source"), F.col("_step").alias("_at"))
        .agg(F.sum("_size").alias("_words"))
        .withColumn("_before", F.coalesce(F.sum("_words").over(before), F.lit(0)))
    )
    placed = units.join(steps, same_source & (F.col("_step") == F.col("_at")), "left").drop("_source", "_at")
    all_of_step = F.coalesce(F.col("_before") + F.col("_words") <= F.col("_wanted"), F.lit(False))
    cut = F.coalesce(~all_of_step & (F.col("_before") < F.col("_wanted")), F.lit(False))
    within = Window.partitionBy("source").orderBy("_rank", key).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    edge = placed.where(cut).withColumn("_more", F.col("_before") + F.sum("_size").over(within) <= F.col("_wanted"))
    sampled = placed.where(~cut).withColumn("_more", all_of_step).unionByName(edge)

    gaps = sampled.groupBy(F.col("source").alias("_source")).agg(
        (F.first("_wanted") - F.sum(F.when(F.col("_more"), F.col("_size")).otherwise(0))).alias("_gap")
    )
    sampled = sampled.join(gaps, same_source, "left").drop("_source")
    left_over = F.when(~F.col("_more") & F.col("_rank").isNotNull(), F.abs(F.col("_size") - F.col("_gap")))
    last = (
        sampled.withColumn("_off", left_over).where(F.col("_off") < F.col("_gap"))
        .groupBy(F.col("source").alias("_source")).agg(F.min(F.struct("_off", "_rank", key)).alias("_last"))
    )
    more = F.col("_more") | F.coalesce(F.col(key).eqNullSafe(F.col("_last")[key]) & F.col("_last").isNotNull(), F.lit(False))
    return sampled.join(last, same_source, "left").select(
        "source", key, "source_size", "target", (F.col("_whole") + more.cast("int")).alias("copies")
    )


def plan_mix(documents: DataFrame, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """(``doc_id``, ``source`` and ``size`` of each document, copies of each).

    A size is a number of words, 0 for a null text. Sizes are written to the checkpoint folder, as
    several steps read them.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = stored(documents.select("doc_id", "source", words.alias("size")))
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    return sized, choose_copies(sized, targets, seed=seed)


def with_copies(rows: DataFrame, copies: DataFrame) -> DataFrame:
    names = copies.select(F.col("source").alias("_source"), F.col("doc_id").alias("_id"), "source_size", "target", "copies")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_source"))
    return rows.join(names, same).drop("_source", "_id")


def mix_documents(documents: DataFrame, seed: int = 42) -> DataFrame:
    """The mix itself: each document as often as it is taken, its columns unchanged."""
    _, copies = plan_mix(documents, seed)
    taken = copies.where("copies > 0").select(
        F.col("source").alias("_source"), F.col("doc_id").alias("_id"), F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("_copy")
    )
    # columns are named through their tables, as documents may have any others
    same = documents["doc_id"].eqNullSafe(taken["_id"]) & documents["source"].eqNullSafe(taken["_source"])
    return documents.join(taken, same).select(*[documents[c] for c in documents.columns])


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix with source weights 5, 2, 1 in turn takes.

    The mix is as large as the corpus; no source is repeated more than three times.
    """
    sized, copies = plan_mix(spark.read.parquet(table_path(data_dir, "documents")))
    return with_copies(sized, copies).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )
