"""Hard negatives against all pairs, on small random vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from verselab.llm import hard_negatives as H

SCHEMA = "vec_id long, embedding array<float>, label int, anchor string, positives int"


def made_up_rows(size: float) -> list[tuple]:
    rng = np.random.default_rng(11)
    base = rng.normal(0, size, (12, 20))
    vectors = [(base[i % 12] + rng.normal(0, size / 3, 20)).astype(np.float32).tolist() for i in range(400)]
    rows = [(i, v, i % 12 % 4, "clash", 0) for i, v in enumerate(vectors)]
    rows += [(400 + i, vectors[i], 3 - i % 4, None, None) for i in range(40)]  # ties
    odd = [None, [], [None] * 20, [math.nan] * 20, [math.inf] * 20, [0.5] * 7]
    return rows + [(500 + i, v, 1, None, None) for i, v in enumerate(odd)] + [(510, vectors[0], None, None, None), (None, vectors[1], 1, None, None)]


def plain(rows: list[tuple]) -> set[tuple]:
    used = {i: (label, [math.floor(256 * x) for x in v] + [0] * (20 - len(v))) for i, v, label, *_ in rows
            if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)}
    found = set()
    for anchor, (label, q) in used.items():
        if anchor % 20:
            continue
        scores = sorted((-sum(a * b for a, b in zip(q, v)), i, own) for i, (own, v) in used.items() if i != anchor)
        for p, positive, _ in [s for s in scores if s[2] == label][:5]:
            near = [(n, i) for n, i, own in scores if own != label and 80 * -p <= 100 * -n <= 100 * -p][:5]
            found |= {(anchor, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(near, 1)}
    return found


@pytest.mark.parametrize("size, block", [(0.2, 1 << 15), (0.2, 64), (30_000.0, 100)])
def test_equals_all_pairs(spark, monkeypatch, size, block):
    monkeypatch.setattr(H, "BLOCK_ROWS", block)
    monkeypatch.setattr(H, "GROUP_ANCHORS", block // 8)
    rows = made_up_rows(size)
    result = H.hard_negatives(spark.createDataFrame(rows + rows[:30], SCHEMA).repartition(3), F.col("vec_id") % 20 == 0)
    assert {tuple(r) for r in result.collect()} == plain(rows)
    assert len(plain(rows)) > 100


def test_empty_table(spark):
    assert H.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []
