"""Find passages that an earlier document already has, without comparing documents pairwise.

Texts are sequences of units (bytes or words), and a passage is any window of a given number of
units. Each window is filed under an anchor: of the short n-grams in it, the one with the lowest
hash. Equal windows have equal anchors, so only anchors that several documents share matter, and
consecutive windows with one anchor travel as one fragment. Equal fragments are merged where they
are cut, so that copies cost the method that sorts the suffixes little. Where an anchor has more
fragments than one task should hold, its windows are dealt into groups by ever longer prefixes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verselab.llm.arrays import BYTE_CODES, STEP, Texts, as_texts, find_words, mix, pieces
from verselab.llm.stored import stored

SHARD_BYTES = 4 << 20
GROUP_FRAGMENTS = 1 << 15  # most fragments that one anchor or prefix brings into a shard
FRAGMENTS_AT_ONCE = 1 << 19
LOWS = "array<struct<low:long,first:int,last:int>>"


@dataclass
class Units:
    """The units of some texts: hashes, text numbers and the bytes each unit spans."""

    hash: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def byte_units(texts: Texts) -> Units:
    at = np.arange(len(texts.data))
    text = np.repeat(np.arange(len(texts)), np.diff(texts.offsets))
    return Units(BYTE_CODES[texts.data], text, at, at + 1, texts.offsets)


def word_units(texts: Texts) -> Units:
    words = find_words(texts)
    return Units(words.hash, words.text, words.start, words.end, words.first)


@dataclass(frozen=True)
class Scheme:
    """``window`` units make a passage, ``anchor`` units an anchor."""

    units: Callable[[Texts], Units]
    window: int
    anchor: int


def gram_hashes(values: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n values from each place on, from hashes of half as many; past the end: of fewer."""
    power, total, length, done = STEP, None, 0, values
    size = 1
    while n:
        if n & 1:
            if total is None:
                total, length = done.copy(), size
            else:
                joined = done * STEP ** np.uint64(length)
                joined[:-size or None] += total[size:] if size < len(total) else 0
                total, length = joined, length + size
        n >>= 1
        if n:
            longer = done * power
            longer[:-size] += done[size:] if size < len(done) else 0
            done, power, size = longer, power * power, size * 2
    return mix(total)


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def fragments(units: Units, scheme: Scheme) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, first window, last window) of each run of windows with one anchor in one text."""
    count = len(units.hash) - scheme.window + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    with np.errstate(over="ignore"):
        grams = gram_hashes(units.hash, scheme.anchor)
    low = np.uint64((1 << 32) - 1)
    ranked = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
    place = (sliding_least(ranked, scheme.window - scheme.anchor + 1)[:count] & low).astype(np.int64)
    valid = units.text[:count] == units.text[scheme.window - 1:]
    changes = np.flatnonzero((place[1:] != place[:-1]) | (valid[1:] != valid[:-1])) + 1
    first = np.append(0, changes)
    last = np.append(changes, count) - 1
    used = valid[first]
    # the upper 48 bits tell anchors apart well enough, and the zeros take no room in a shuffle
    return grams[place[first[used]]] >> np.uint64(16), first[used], last[used]


def shared_anchors(documents: DataFrame, scheme: Scheme) -> DataFrame:
    """``doc_id``, ``anchors`` and ``crowded``: the anchors of each document that another one has as well.

    Those with more than ``GROUP_FRAGMENTS`` fragments are in ``crowded``. Equal fragments in one batch
    count once, as they are merged where they are cut.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in pieces(batch, "text"):
                units = scheme.units(texts)
                anchor, first, last = fragments(units, scheme)
                text = units.text[first]
                # all windows of a fragment hold its anchor, so the first and the last cover it
                with np.errstate(over="ignore"):
                    windows = gram_hashes(units.hash, scheme.window)
                    kind = windows[first] * STEP + windows[last]
                fresh = np.zeros(len(first), np.int64)
                fresh[np.unique(kind, return_index=True)[1]] = 1
                order = np.lexsort((anchor, text))
                text, anchor, fresh = text[order], anchor[order], fresh[order]
                new = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (anchor[1:] != anchor[:-1]))[:len(text)])
                ids = part.column("doc_id").to_numpy(zero_copy_only=False)[text[new]]
                yield pa.RecordBatch.from_pydict({
                    "n": pa.array(np.add.reduceat(fresh, new) if len(new) else new, pa.int64()), "anchor": pa.array(anchor[new].view(np.int64)), "doc_id": pa.array(ids, pa.int64()),
                })

    by_anchor = Window.partitionBy("anchor")
    rows = documents.mapInArrow(run, "n long, anchor long, doc_id long").withColumns(
        {"_low": F.min("doc_id").over(by_anchor), "_high": F.max("doc_id").over(by_anchor), "_n": F.sum("n").over(by_anchor)}
    )
    crowded = F.col("_n") > GROUP_FRAGMENTS
    return rows.where("_low < _high").groupBy("doc_id").agg(
        F.collect_list(F.when(~crowded, F.col("anchor"))).alias("anchors"), F.collect_list(F.when(crowded, F.col("anchor"))).alias("crowded")
    )


def exact_copies(documents: DataFrame) -> DataFrame:
    """``doc_id`` of each document whose whole text a lower one has."""
    rows = documents.select("doc_id", F.xxhash64("text").alias("a"), F.hash("text").alias("b"), F.octet_length("text").alias("c"))
    lowest = rows.groupBy("a", "b", "c").agg(F.min("doc_id").alias("_low"), F.max("doc_id").alias("_high")).where("_low < _high")
    return rows.join(lowest, ["a", "b", "c"]).where("doc_id > _low").select("doc_id").distinct()


def cut_fragments(documents: DataFrame, scheme: Scheme, which: str = "anchors", distinct: bool = False) -> DataFrame:
    """The fragments with shared anchors: ``anchor``, ``content``, ``doc_id``, ``start``.

    ``which`` names the column with the anchors to use; for ``crowded`` ones each window is a
    fragment of its own. With ``distinct``, of equal fragments in one batch only that of the lowest
    document.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in pieces(batch, "text"):
                units = scheme.units(texts)
                anchor, first, last = fragments(units, scheme)
                use = np.isin(anchor, part.column(which).flatten().to_numpy().view(np.uint64))
                anchor, first, last = anchor[use], first[use], last[use]
                if which == "crowded":
                    windows = last - first + 1
                    anchor = np.repeat(anchor, windows)
                    first = np.arange(len(anchor)) + np.repeat(first - np.cumsum(windows) + windows, windows)
                    last = first
                data, doc_ids = texts.data.tobytes(), part.column("doc_id").to_numpy(zero_copy_only=False)
                for at in range(0, len(anchor), FRAGMENTS_AT_ONCE):
                    some = slice(at, at + FRAGMENTS_AT_ONCE)
                    yield as_rows(units, data, doc_ids, anchor[some], first[some], last[some])

    def as_rows(units: Units, data: bytes, doc_ids: np.ndarray, anchor: np.ndarray, first: np.ndarray, last: np.ndarray) -> pa.RecordBatch:
        content = [data[a:b] for a, b in zip(units.start[first], units.end[last + scheme.window - 1])]
        text = units.text[first]
        ids = doc_ids[text]
        rows = pa.RecordBatch.from_pydict({
            "anchor": pa.array(anchor.view(np.int64)), "content": pa.array(content, pa.binary()),
            "doc_id": pa.array(ids, pa.int64()), "start": pa.array(first - units.first[text], pa.int64()),
        })
        if distinct:
            downwards = np.argsort(-ids, kind="stable")
            rows = rows.take(pa.array(list({content[i]: i for i in downwards}.values()), pa.int64()))
        return rows

    return documents.mapInArrow(run, "anchor long, content binary, doc_id long, start long")


def split_by_prefix(windows: DataFrame, scheme: Scheme) -> DataFrame:
    """Deal single windows into groups that fit: ``anchor``, now the group, ``content`` and ``doc_id``.

    Windows with the same prefix form a group. Where it has more than ``GROUP_FRAGMENTS`` distinct
    windows, the prefix grows, at most to the whole window, so equal windows always stay together.
    """
    lengths = sorted({max(scheme.window * k // 8, 1) for k in range(1, 9)})

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in pieces(batch, "content"):
                units = scheme.units(texts)
                with np.errstate(over="ignore"):
                    prefixes = np.stack([gram_hashes(units.hash, n)[units.first[:-1]] for n in lengths], axis=1)
                offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(lengths)
                yield pa.RecordBatch.from_pydict({
                    "content": part.column("content"), "doc_id": part.column("doc_id"),
                    "prefixes": pa.ListArray.from_arrays(pa.array(offsets), pa.array(prefixes.ravel().view(np.int64))),
                })

    merged = windows.groupBy("content").agg(F.min("doc_id").alias("doc_id"))
    rows = stored(merged.mapInArrow(run, "content binary, doc_id long, prefixes array<long>").withColumn("anchor", F.col("prefixes")[0]))
    for longer in range(1, len(lengths)):
        # few groups are too large, as each has many windows
        large = stored(rows.groupBy("anchor").count().where(F.col("count") > GROUP_FRAGMENTS).select("anchor", F.lit(True).alias("large")))
        if large.isEmpty():
            break
        group = F.when(F.col("large"), F.col("prefixes")[longer]).otherwise(F.col("anchor"))
        rows = rows.join(F.broadcast(large), "anchor", "left").select("content", "doc_id", "prefixes", group.alias("anchor"))
    return rows.select("anchor", "content", "doc_id")


def earliest(found: DataFrame, scheme: Scheme, method: Callable[[Texts, np.ndarray, Scheme], np.ndarray]) -> DataFrame:
    """For each distinct fragment the lowest document that has each of its windows.

    ``method`` gets the fragments of one shard and the lowest document of each, and returns the
    lowest document for each unit that starts a window. Shards hold whole anchors, or groups of a
    crowded one, and about ``SHARD_BYTES``. Gives ``fragment`` and ``lows``: runs of windows with one lowest document.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            while batch.num_rows:
                lengths = np.diff(as_texts(batch.column("content")).offsets)
                anchors = batch.column("anchor").to_numpy()
                if held and size >= SHARD_BYTES and held[-1].column("anchor")[-1].as_py() != anchors[0]:
                    yield from solve(pa.Table.from_batches(held))
                    held, size = [], 0
                ends = np.append(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, len(anchors))
                filled = size + np.cumsum(lengths)[ends - 1]
                end = int(ends[min(np.searchsorted(filled, SHARD_BYTES), len(ends) - 1)])
                held.append(batch.slice(0, end))
                size += int(lengths[:end].sum())
                batch = batch.slice(end)
        if held:
            yield from solve(pa.Table.from_batches(held))

    def solve(shard: pa.Table) -> Iterator[pa.RecordBatch]:
        names, example, which = np.unique(shard.column("fragment").to_numpy(), return_index=True, return_inverse=True)
        low = np.full(len(names), np.iinfo(np.int64).max)
        np.minimum.at(low, which, shard.column("doc_id").to_numpy())
        _, kind, count = np.unique(shard.column("anchor").to_numpy()[example], return_inverse=True, return_counts=True)
        # the lowest document of an anchor's only fragment has all its windows; the others are sorted
        for chosen, look_up in ((count[kind] == 1, lambda texts, own, _: own_low(texts, own)), (count[kind] > 1, method)):
            texts = as_texts(shard.column("content").take(pa.array(example[chosen])))
            if len(texts):
                yield as_runs(names[chosen], *look_up(texts, low[chosen], scheme))

    def own_low(texts: Texts, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first = scheme.units(texts).first
        return np.repeat(low, np.diff(first)), first

    def as_runs(names: np.ndarray, lows: np.ndarray, first: np.ndarray) -> pa.RecordBatch:
        windows = np.maximum(np.diff(first) - scheme.window + 1, 0)
        owner = np.repeat(np.arange(len(names)), windows)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
        values = lows[first[owner] + place]
        begins = np.append(True, (values[1:] != values[:-1]) | (owner[1:] != owner[:-1]))[:len(owner)]
        at = np.flatnonzero(begins)
        last = place[np.append(at[1:], len(owner)) - 1] if len(at) else at
        runs_ = pa.StructArray.from_arrays([pa.array(values[at], pa.int64()), pa.array(place[at], pa.int32()), pa.array(last, pa.int32())], ["low", "first", "last"])
        offsets = np.searchsorted(owner[at], np.arange(len(names) + 1)).astype(np.int32)
        return pa.RecordBatch.from_pydict({"fragment": pa.array(names), "lows": pa.ListArray.from_arrays(pa.array(offsets), runs_)})

    rows = found.select("anchor", "doc_id", "content").repartition("anchor").sortWithinPartitions("anchor")
    return rows.withColumn("fragment", F.xxhash64("content")).mapInArrow(run, f"fragment long, lows {LOWS}")


def repeated_windows(documents: DataFrame, scheme: Scheme, method: Callable[[Texts, np.ndarray, Scheme], np.ndarray]) -> DataFrame:
    """``doc_id``, ``text`` and ``repeats`` of each document with a window that a lower one has.

    ``documents`` has a whole ``doc_id`` and ``text``, both without nulls; rows that share an id are
    judged together. ``repeats`` lists the runs of such windows by the units they start at.
    """
    # a copy repeats its original from end to end and adds nothing that the original lacks
    copies = stored(exact_copies(documents))
    anchors = stored(shared_anchors(documents, scheme).join(copies, "doc_id", "left_anti"))
    # the texts are joined by id three times; Spark shuffles them once and reuses that
    in_question = documents.join(anchors, "doc_id")
    kinds, every = cut_fragments(in_question, scheme, distinct=True).select("anchor", "content", "doc_id"), cut_fragments(in_question, scheme)
    crowded = F.size("crowded") > 0
    if not anchors.where(crowded).isEmpty():
        windows = cut_fragments(in_question.where(crowded), scheme, "crowded", distinct=True)
        kinds = kinds.unionByName(split_by_prefix(windows, scheme))
        every = every.unionByName(cut_fragments(in_question.where(crowded), scheme, "crowded"))
    lows = earliest(kinds, scheme, method)
    hits = (
        every.select(F.xxhash64("content").alias("fragment"), "doc_id", "start").join(lows, "fragment")
        .withColumn("lows", F.filter("lows", lambda x: x["low"] < F.col("doc_id"))).where(F.size("lows") > 0)
        .select("doc_id", F.transform("lows", lambda x: F.struct((F.col("start") + x["first"]).alias("first"), (F.col("start") + x["last"]).alias("last"))).alias("runs"))
    )
    everything = F.array(F.struct(F.lit(0).cast("long").alias("first"), F.lit(1 << 40).alias("last")))
    hits = hits.unionByName(copies.select("doc_id", everything.alias("runs")))
    repeats = hits.groupBy("doc_id").agg(F.flatten(F.collect_list("runs")).alias("repeats"))
    return documents.join(repeats, "doc_id").select("doc_id", "text", "repeats")


def covered(repeats: pa.Scalar, window: int, total: int) -> np.ndarray:
    """Which of a text's units lie in a window of ``repeats``; runs may go past the text's end."""
    if total < window:
        return np.zeros(total, bool)
    change = np.zeros(total + 1, np.int64)
    runs_ = repeats.values
    np.add.at(change, np.minimum(runs_.field("first").to_numpy(), total), 1)
    np.add.at(change, np.minimum(runs_.field("last").to_numpy() + window, total), -1)
    return np.cumsum(change[:total]) > 0
