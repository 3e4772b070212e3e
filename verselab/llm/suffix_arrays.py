"""Remove repeated byte passages with suffix arrays built by induced sorting.

Each shard of shared passages gets one suffix array. Suffixes are classed as smaller or larger than
the one after them; the leftmost of each run of smaller ones are sorted first, by the substrings
between them, and the order of all others follows in two passes over the first bytes. numpy moves
all suffixes of a first byte at once. Common prefixes of neighbours, computed in text order, then
show which suffixes share a passage.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verselab.llm.arrays import Texts, pieces
from verselab.llm.passages import Scheme, byte_units, covered, repeated_windows
from verselab.sources.tables import table_path

PASSAGE_BYTES = 50
SYMBOLS_AT_ONCE = 7


def smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one; the last one never is."""
    step = np.sign(np.diff(text.astype(np.int64), append=-1))
    at = np.where(step != 0, np.arange(len(text)), len(text))
    return step[np.minimum.accumulate(at[::-1])[::-1]] > 0


def refine(rank: np.ndarray, chosen: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Reorder groups of equal rank by a key of their members; gives those still not alone.

    A rank is the number of members sorted before the group. ``chosen`` holds whole groups.
    """
    combined = rank[chosen] * (len(rank) + 2) + key
    order = np.argsort(combined, kind="stable")
    chosen, combined = chosen[order], combined[order]
    old = rank[chosen]
    at = np.arange(len(chosen))
    new_group = np.append(True, old[1:] != old[:-1])[:len(at)]
    new_key = np.append(True, combined[1:] != combined[:-1])[:len(at)]
    rank[chosen] = old + np.maximum.accumulate(np.where(new_key, at, 0)) - np.maximum.accumulate(np.where(new_group, at, 0))
    alone = new_key & np.append(new_key[1:], True)[:len(at)]
    return chosen[~alone]


def sort_leftmost(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray, depth: int | None) -> np.ndarray:
    """The leftmost smaller suffixes in sorted order.

    Substrings up to the next leftmost one are ranked, and the sequence of their ranks, at most half
    as long as the text, is sorted in turn, over twice the length each time. With ``depth``,
    suffixes that share as many bytes may stay in any order.
    """
    n = len(leftmost)
    symbols = np.zeros(len(text) + SYMBOLS_AT_ONCE, np.uint64)
    symbols[:len(text)] = text.astype(np.uint64) * 2 + smaller + np.uint64(1)
    length = np.diff(leftmost, append=len(text)) + 1  # the last one ends with the 0 after the text
    rank, together = np.zeros(n, np.int64), np.arange(n)
    for at in range(0, int(length.max(initial=0)), SYMBOLS_AT_ONCE):
        # substrings that are equal so far end together or not at all
        longer = together[length[together] > at]
        key = np.zeros(len(longer), np.uint64)
        for k in range(at, at + SYMBOLS_AT_ONCE):
            symbol = symbols[np.minimum(leftmost[longer] + k, len(symbols) - 1)]
            key = key << np.uint64(9) | np.where(k < length[longer], symbol, np.uint64(0))
        ended = together[length[together] <= at]
        together = np.append(ended, refine(rank, longer, np.unique(key, return_inverse=True)[1]))
    width = 1
    while len(together) and (depth is None or width < depth):  # a substring takes one new byte at least
        follows = np.where(together + width < n, rank[np.minimum(together + width, n - 1)] + 1, 0)
        together = refine(rank, together, follows)
        width *= 2
    return leftmost[np.argsort(rank, kind="stable")]


def induce(text: np.ndarray, chosen: np.ndarray, seeds: list[list[np.ndarray]], others: list[np.ndarray], order: Iterable[int]) -> list[np.ndarray]:
    """One pass over the first bytes: each sorted suffix puts the one before it in place.

    ``chosen`` marks the suffixes that the pass sorts, ``seeds`` holds those known by first byte,
    ``others`` the suffixes of the other class, which come after the chosen ones of a byte.
    """
    done = []
    waiting = seeds
    for byte in order:
        mine = waiting[byte]
        front = np.concatenate(mine) if mine else np.zeros(0, np.int64)
        sorted_ = [front]
        scanned = [front]
        while len(front):
            before = front[front > 0] - 1
            before = before[chosen[before]]
            front = before[text[before] == byte]
            sorted_.append(front)
            scanned.append(front)
        before = np.concatenate([*scanned, others[byte]])
        before = before[before > 0] - 1
        first = text[before]
        use = chosen[before] & (first != byte)
        before, first = before[use], first[use]
        arranged = before[np.argsort(first, kind="stable")]
        counts = np.bincount(first, minlength=256)
        ends = np.cumsum(counts)
        for other in np.flatnonzero(counts):
            waiting[other].append(arranged[ends[other] - counts[other]:ends[other]])
        done.append(np.concatenate(sorted_))
    return done


def suffix_array(text: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Start places of all suffixes of some bytes in sorted order, at least by ``depth`` bytes."""
    n = len(text)
    if n < 2:
        return np.arange(n)
    smaller = smaller_than_next(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    ordered = sort_leftmost(text, smaller, leftmost, depth) if len(leftmost) else leftmost
    cuts = np.searchsorted(text[ordered], np.arange(257))
    by_byte = [ordered[cuts[b]:cuts[b + 1]] for b in range(256)]
    seeds: list[list[np.ndarray]] = [[] for _ in range(256)]
    seeds[text[-1]].append(np.array([n - 1]))  # the end of the text is smaller than any byte
    larger = induce(text, ~smaller, seeds, by_byte, range(256))
    downwards = [x[::-1] for x in larger]
    found = induce(text, smaller, [[] for _ in range(256)], downwards, range(255, -1, -1))[::-1]
    return np.concatenate([part for b in range(256) for part in (larger[b], found[b][::-1])])


def shares_prefix(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For each suffix in text order, whether it shares ``length`` bytes with the one sorted before it.

    Eight bytes are compared at a time, and only where all before them are equal.
    """
    padded = np.zeros(len(text) + length + 8, np.uint8)
    padded[:len(text)] = text
    eight = np.lib.stride_tricks.as_strided(padded.view(np.uint8)[:8].view(np.uint64), (len(padded) - 7,), (1,))
    before = np.full(len(text), -1)
    before[order[1:]] = order[:-1]
    alive = np.flatnonzero((before >= 0) & (np.arange(len(text)) + length <= len(text)) & (before + length <= len(text)))
    for at in [*range(0, length - 7, 8), *([length - 8] if length % 8 else [])]:
        alive = alive[eight[alive + at] == eight[before[alive] + at]]
    shared = np.zeros(len(text), bool)
    shared[alive] = True
    return shared


def lowest_by_suffix_array(texts: Texts, low: np.ndarray, scheme: Scheme) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of some fragments the lowest document with the passage that starts there."""
    owner = np.repeat(np.arange(len(texts)), np.diff(texts.offsets))
    order = suffix_array(texts.data, scheme.window)
    whole = np.arange(len(owner)) + scheme.window <= texts.offsets[1:][owner]
    own = np.where(whole, low[owner], np.iinfo(np.int64).max)
    begins = np.flatnonzero(~shares_prefix(texts.data, order, scheme.window)[order])
    lows = np.empty(len(owner), np.int64)
    if len(order):
        lows[order] = np.repeat(np.minimum.reduceat(own[order], begins), np.diff(np.append(begins, len(order))))
    return lows, texts.offsets


def without_repeats(documents: DataFrame, window: int = PASSAGE_BYTES) -> DataFrame:
    """``doc_id``, ``n_removed``, ``n_spans`` and ``kept`` of each document with a repeated passage.

    Every byte in a run of ``window`` bytes that also starts in a document with a smaller
    ``doc_id`` goes; runs are judged on the texts as given. ``kept`` is binary, as a cut may fall
    inside a character. Null texts and ids have no passages.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in pieces(batch, "text"):
                out = []
                for i, repeats in enumerate(part.column("repeats")):
                    data = texts.data[texts.offsets[i]:texts.offsets[i + 1]]
                    gone = covered(repeats, window, len(data))
                    spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].any())
                    out.append((int(gone.sum()), spans, data[~gone].tobytes()))
                removed, spans, kept = zip(*out)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"), "n_removed": pa.array(removed, pa.int64()),
                    "n_spans": pa.array(spans, pa.int64()), "kept": pa.array(kept, pa.binary()),
                })

    rows = documents.select("doc_id", "text").where("doc_id is not null and text is not null")
    found = repeated_windows(rows, Scheme(byte_units, window, window // 2 - 1), lowest_by_suffix_array)
    # copies of texts shorter than a passage lose nothing
    return found.mapInArrow(run, "doc_id long, n_removed long, n_spans long, kept binary").where("n_removed > 0")


def remove_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 50 bytes that an earlier one has."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    text = F.coalesce("text", F.lit(""))
    whole = documents.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text.cast("binary"), 256).alias("_whole"))
    changed = without_repeats(documents).select("doc_id", "n_removed", "n_spans", F.sha2("kept", 256).alias("_kept")).dropDuplicates(["doc_id"])
    return whole.join(changed, "doc_id", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).cast("long").alias("n_spans"), F.coalesce("_kept", "_whole").alias("kept_sha256"),
    )
