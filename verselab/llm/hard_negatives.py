"""Hard negatives: vectors of another label that are nearly as close to an anchor as its positives.

Vectors are compared in blocks that hold one array for each dimension. An anchor reads the
dimensions in the order of its own components' size, largest first. What the unread ones can still
add lies between bounds known from their least and largest values, so after every few dimensions the
vectors whose score can no longer matter are dropped; few are read to the end.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verselab.llm.arrays import runs
from verselab.llm.stored import stored

SCALE = 256
BLOCK_ROWS = 1 << 15
GROUP_ANCHORS = 1 << 12
DIMENSIONS_AT_ONCE = 8
MOST_TASKS = 20_000
POSITIVE = "struct<id:long,score:long>"


def as_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """One row for each dimension; shorter vectors end in zeros."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return np.ascontiguousarray(matrix.T)


def vertical_scan(columns: np.ndarray, anchor: np.ndarray, candidates: np.ndarray, matters: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The candidates that still matter once all dimensions are read, and their scores.

    ``matters`` gets the least and the largest score each one can have.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = np.stack([anchor * columns.min(axis=1), anchor * columns.max(axis=1)])[:, order]
    rest = np.cumsum(np.stack([ends.min(axis=0), ends.max(axis=0)])[:, ::-1], axis=1)[:, ::-1]
    rest = np.append(rest, np.zeros((2, 1), rest.dtype), axis=1)
    score = np.zeros(len(candidates), columns.dtype)
    for at in range(0, len(order), DIMENSIONS_AT_ONCE):
        some = order[at:at + DIMENSIONS_AT_ONCE]
        for d in some:
            score += anchor[d] * columns[d][candidates]
        least, most = rest[:, at + len(some)]
        keep = matters(score + least, score + most)
        candidates, score = candidates[keep], score[keep]
    return candidates, score


def highest(values: np.ndarray, n: int) -> float:
    """The n-th highest value, or minus infinity if there are fewer."""
    return np.partition(values, len(values) - n)[len(values) - n] if len(values) >= n else -np.inf


def compare(vectors: DataFrame, anchors: DataFrame, judge: Callable[..., Iterator[tuple]], fields: str) -> DataFrame:
    """Hand each anchor to ``judge`` once for every block of ``vectors``.

    Both have ``vec_id``, ``label``, ``vector`` and ``positives``. Each block of vectors meets each
    group of anchors in one task's memory, so both are copied as often as the other side has blocks.
    """
    n_vectors, n_anchors = vectors.count(), anchors.count()
    blocks = max(1, math.ceil(n_vectors / BLOCK_ROWS))
    # small tables are cut further, so that all cores have work
    groups = max(1, math.ceil(n_anchors / GROUP_ANCHORS), min(math.ceil(n_anchors / 64), math.ceil(2 * vectors.sparkSession.sparkContext.defaultParallelism / blocks)))
    block, group = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)), F.pmod(F.xxhash64("vec_id"), F.lit(groups))
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    sides = (
        vectors.withColumns({"_block": block, "_group": each(groups)}).withColumn("anchor", F.lit(False))
        .unionByName(anchors.withColumns({"_group": group, "_block": each(blocks)}).withColumn("anchor", F.lit(True)))
    )
    types = {name: kind for name, kind in (f.split() for f in fields.split(", "))}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in runs(batches, "unit"):
            unit = unit.combine_chunks()
            is_anchor = unit.column("anchor").to_numpy()
            vectors_ = unit.column("vector").combine_chunks()
            columns = as_matrix(vectors_, max(int(vectors_.value_lengths().to_numpy().max()), 1))
            # floats are exact, and faster, where no sum can reach 2 ** 53
            peak = float((np.abs(columns).max(axis=1).astype(float) ** 2).sum()) * 100
            columns = columns.astype(np.float64) if peak < 2**53 else columns
            ids, labels = unit.column("vec_id").to_numpy(), unit.column("label").to_numpy()
            own, block_ids, block_labels = np.ascontiguousarray(columns[:, ~is_anchor]), ids[~is_anchor], labels[~is_anchor]
            if not own.shape[1]:
                continue
            found = []
            for i in np.flatnonzero(is_anchor):
                found += judge(own, block_ids, block_labels, ids[i], labels[i], columns[:, i], unit.column("positives")[int(i)].as_py())
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(map(int, c), pa.int64()) for c in zip(*found)], list(types))

    unit = (F.col("_block") * groups + F.col("_group")).alias("unit")
    dealt = sides.select(unit, "anchor", "vec_id", "label", "vector", "positives").repartition(min(blocks * groups, MOST_TASKS), "unit")
    return dealt.sortWithinPartitions("unit").mapInArrow(run, fields)


def hard_negatives(vectors: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """The hardest negatives of each anchor and positive: ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; other columns are ignored. Components are
    scaled by ``SCALE`` and rounded down, so that scores, the inner products, are whole and exact;
    they must fit 64 bits. An anchor's positives are the ``n_positives`` closest other rows with its
    label; a positive's negatives the closest rows of other labels that score at least
    ``least_percent`` of the positive's score and no more than it. Ties go by ``vec_id``. Rows
    without an id or label, and those with a missing or non-finite component, take no part. Of
    rows that share an id, the one with the lowest label and vector counts. Shorter vectors count as
    ending in zeros.
    """
    whole = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < math.inf), F.lit(False)))
    usable = stored(
        vectors.where("vec_id is not null and label is not null").where(whole)
        .select(F.col("vec_id").cast("long"), F.struct(F.col("label").cast("long").alias("label"), F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("vector")).alias("row"))
        .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.label", "row.vector")
        .withColumn("positives", F.lit(None).cast(f"array<{POSITIVE}>"))
    )

    def closest(columns, ids, labels, anchor_id, label, anchor, _) -> Iterator[tuple]:
        found, score = vertical_scan(columns, anchor, np.flatnonzero((labels == label) & (ids != anchor_id)), lambda low, high: high >= highest(low, n_positives))
        for i in np.lexsort((ids[found], -score))[:n_positives]:
            yield anchor_id, ids[found[i]], score[i]

    def in_reach(columns, ids, labels, anchor_id, label, anchor, positives) -> Iterator[tuple]:
        windows = np.unique([p["score"] for p in positives])

        def matters(low: np.ndarray, high: np.ndarray) -> np.ndarray:
            near = (100 * high >= least_percent * windows[0]) & (low <= windows[-1])
            at = np.flatnonzero(near)
            low, high, wanted = low[at], high[at], np.zeros(len(at), bool)
            for top in windows:
                surely = (100 * low >= least_percent * top) & (high <= top)
                wanted |= (100 * high >= least_percent * top) & (low <= top) & (high >= highest(low[surely], n_negatives))
            near[at] = wanted
            return near

        found, score = vertical_scan(columns, anchor, np.flatnonzero(labels != label), matters)
        order = np.lexsort((ids[found], -score))
        found, score = found[order], score[order]
        for p in positives:
            inside = np.flatnonzero((100 * score >= least_percent * p["score"]) & (score <= p["score"]))[:n_negatives]
            for i in inside:
                yield anchor_id, p["id"], p["score"], ids[found[i]], score[i]

    anchors = usable.where(is_anchor)
    by_score = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    positives = (
        compare(usable, anchors, closest, "anchor_id long, id long, score long")
        .withColumn("_n", F.row_number().over(by_score)).where(F.col("_n") <= n_positives)
        .groupBy("anchor_id").agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    )
    known = stored(anchors.drop("positives").join(positives.withColumnRenamed("anchor_id", "vec_id"), "vec_id"))
    by_hardness = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (
        compare(usable, known, in_reach, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
        .withColumn("rank", F.row_number().over(by_hardness)).where(F.col("rank") <= n_negatives)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
