"""Source divergence against plain loops over small made-up texts."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from verselab.llm.divergence import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "text string, lang string, source string, term string, n int"


def made_up_rows() -> list[tuple]:
    rng = np.random.default_rng(3)
    words = np.array([f"{a}{b}" for a in ("Ab", "é", "zu") for b in "abcdefghij"] + ["ÉA", "x1y", " ", "\u0085ok"])
    weights = 1 / np.arange(1, len(words) + 1)
    texts = [" ".join(rng.choice(rng.permutation(words) if i % 7 == 0 else words, 30 + i % 50, p=weights / weights.sum())) for i in range(90)]
    rows = [(t, [None, "en", "de"][i % 3], [None, "a", "b", "ä", "c"][i % 5], "clash", i) for i, t in enumerate(texts)]
    # a source without terms, a language without a vocabulary, a very long text
    return rows + [("12 34", "en", "digits", None, None), (None, "en", "digits", None, None), ("once", "fr", "a", None, 1), (None, "fr", "b", None, 1), ("ab " * 40_000, "de", "b", None, 1)]


def plain(rows: list[tuple]) -> list[tuple]:
    texts = [((lang or "", source or ""), Counter("".join(c.lower() if c.isascii() else c for c in w) for w in TERM.findall(text or ""))) for text, lang, source, *_ in rows]
    found = []
    for lang in {g[0] for g, _ in texts}:
        own = [(g, c) for g, c in texts if g[0] == lang]
        seen = Counter(w for _, c in own for w in c)
        kept = [w for w, n in seen.items() if n >= 3]
        groups = {g[1]: Counter() for g, _ in own} | {None: Counter()}
        for (_, source), c in own:
            for name in (source, None):
                groups[name].update({w: n for w, n in c.items() if w in kept})
        size = {s: sum(c.values()) + len(kept) for s, c in groups.items()}
        p = {s: {w: 1 + 10**9 * (groups[s][w] + 1) // size[s] for w in kept} for s in groups}
        apart = lambda a, b: (a - b) ** 2 // b
        for s in groups.keys() - {None}:
            pairs = [(o, sum(apart(p[s][w], p[o][w]) for w in kept)) for o in groups if o not in (s, None)]
            terms = [(w, apart(p[s][w], p[None][w])) for w in kept if groups[s][w] and p[s][w] > p[None][w]]
            for part, items in (("pair", pairs), ("term", terms)):
                items.sort(key=lambda x: (-x[1], x[0].encode()))
                found += [(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(items, 1) if part == "pair" or rank <= 5]
    return found


@pytest.mark.parametrize("repeats", [1, 3])
def test_equals_plain_loops(spark, repeats):
    rows = made_up_rows() * repeats
    result = source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(5), top_terms=5)
    assert sorted(map(tuple, result.collect())) == sorted(plain(rows))


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []
