"""Remove repeated word passages with suffix trees that are split by prefix.

Suffixes of the shared passages are dealt into groups by prefixes of variable length, each longer
until its group fits in memory. A group's subtree is grown level by level; branches with one leaf
are dropped at once. The nodes left at the passage length are the repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verselab.llm.arrays import STEP, Texts, find_words, mix, pieces
from verselab.llm.passages import Scheme, covered, repeated_windows, word_units
from verselab.sources.tables import table_path

PASSAGE_WORDS = 13
GROUP_SUFFIXES = 1 << 18


def prefix_groups(words: np.ndarray, suffixes: np.ndarray, depth: int, most: int = GROUP_SUFFIXES) -> Iterator[np.ndarray]:
    """Split suffixes by ever longer prefixes until a group has about ``most``, or the prefix
    ``depth`` words. Suffixes that share ``depth`` words stay together; lone ones are left out.
    """
    waiting = [(suffixes, 0)]
    while waiting:
        group, shared = waiting.pop()
        if len(group) <= most or shared == depth:
            yield group
            continue
        group = group[np.argsort(words[group + shared], kind="stable")]
        cuts = np.flatnonzero(np.diff(words[group + shared]) != 0) + 1
        small, size = [], 0
        for branch in np.split(group, cuts):
            if len(branch) > most:
                waiting.append((branch, shared + 1))
            elif len(branch) > 1:
                small.append(branch)
                size += len(branch)
                if size > most:
                    yield np.concatenate(small)
                    small, size = [], 0
        if small:
            yield np.concatenate(small)


def deep_nodes(words: np.ndarray, suffixes: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Grow the subtree of some suffixes: those with a twin at ``depth`` words, and their nodes."""
    node = np.zeros(len(suffixes), np.uint64)
    for level in range(depth):
        node = mix(node * STEP + words[suffixes + level])
        _, which, leaves = np.unique(node, return_inverse=True, return_counts=True)
        inner = leaves[which] > 1
        suffixes, node = suffixes[inner], node[inner]
    return suffixes, node


def lowest_by_subtree(texts: Texts, low: np.ndarray, scheme: Scheme) -> tuple[np.ndarray, np.ndarray]:
    """For each word of some fragments the lowest document with the passage that starts there."""
    found = find_words(texts)
    lows = low[found.text].copy()
    count = max(len(found.hash) - scheme.window + 1, 0)
    suffixes = np.flatnonzero(found.text[:count] == found.text[len(found.text) - count:])
    for group in prefix_groups(found.hash, suffixes, scheme.window):
        group, node = deep_nodes(found.hash, group, scheme.window)
        if len(group):
            order = np.argsort(node, kind="stable")
            begins = np.flatnonzero(np.append(True, np.diff(node[order]) != 0))
            least = np.minimum.reduceat(low[found.text[group[order]]], begins)
            lows[group[order]] = np.repeat(least, np.diff(np.append(begins, len(order))))
    return lows, found.first


def without_repeats(documents: DataFrame, window: int = PASSAGE_WORDS, layout: bool = False) -> DataFrame:
    """``doc_id``, ``n_removed`` and ``kept`` of each document that has a passage of an earlier one.

    Every word in a run of ``window`` words that also starts in a document with a smaller
    ``doc_id`` goes; runs are judged on the texts as given. ``kept`` has the other words, joined by
    single spaces, or with ``layout`` the text as it was but for the removed words and the space
    after each run of them. Null texts and ids have no passages.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in pieces(batch, "text"):
                words, data = find_words(texts), texts.data.tobytes()
                kept, removed = [], []
                for i, repeats in enumerate(part.column("repeats")):
                    a, b = words.first[i], words.first[i + 1]
                    gone = covered(repeats, window, b - a)
                    removed.append(int(gone.sum()))
                    if layout:
                        # each kept stretch runs to the start of the next removed word
                        edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]])))
                        cuts = np.append(words.start[a:b], texts.offsets[i + 1])[edges]
                        ends = np.concatenate([[texts.offsets[i]], cuts, [texts.offsets[i + 1]]])
                        kept.append(b"".join(data[x:y] for x, y in zip(ends[::2], ends[1::2])).decode())
                    else:
                        left = np.flatnonzero(~gone) + a
                        kept.append(b" ".join([data[x:y] for x, y in zip(words.start[left], words.end[left])]).decode())
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "n_removed": pa.array(removed, pa.int64()), "kept": pa.array(kept, pa.string())})

    rows = documents.select("doc_id", "text").where("doc_id is not null and text is not null")
    found = repeated_windows(rows, Scheme(word_units, window, 5), lowest_by_subtree)
    # copies of texts shorter than a passage lose nothing
    return found.mapInArrow(run, "doc_id long, n_removed long, kept string").where("n_removed > 0")


def drop_repeated_passages(documents: DataFrame, window: int = PASSAGE_WORDS) -> DataFrame:
    """Documents without the passages that an earlier one has; the other columns are unchanged.

    The words that stay keep the line breaks and spaces around them, and texts without repeats stay
    as they are. ``n_chars``, where present, follows the new text.
    """
    changed = without_repeats(documents, window, layout=True).select(F.col("doc_id").alias("_id"), "kept").dropDuplicates(["_id"])
    # columns are named through their tables, as documents may have any others
    kept = changed["kept"]
    joined = documents.join(changed, documents["doc_id"] == changed["_id"], "left")
    new = {"text": F.coalesce(kept, documents["text"])}
    if "n_chars" in documents.columns:
        new["n_chars"] = F.when(kept.isNotNull(), F.length(kept).cast(documents.schema["n_chars"].dataType)).otherwise(documents["n_chars"])
    return joined.select(*[new[c].alias(c) if c in new else documents[c] for c in documents.columns])


def count_words(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words`` and the digest of all words joined by single spaces."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [(t.as_py() or "").encode().split() for t in batch.column("text")]
            digests = [hashlib.sha256(b" ".join(w)).hexdigest() for w in words]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "n_words": pa.array(list(map(len, words)), pa.int64()), "sha256": pa.array(digests)})

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, n_words long, sha256 string")


def remove_repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 13 words that an earlier one has."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    changed = without_repeats(documents).select("doc_id", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("_sha256")).dropDuplicates(["doc_id"])
    return count_words(documents).join(changed, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"), F.coalesce("_sha256", "sha256").alias("kept_sha256")
    )
