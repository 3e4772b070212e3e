"""Learn an ordered list of quality rules from labelled documents and apply it as one expression.

Rules are conjunctions of thresholds on text statistics, such as "many symbols and few words". Each
is grown on two thirds of the labelled rows until it covers hardly any good text, then pruned on
the last third; the rows it covers are set aside and the next rule is grown on the rest.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verselab.llm.arrays import BYTE_CODES, IS_SPACE, Texts, cover, find_words, ngrams, pieces, segment_hashes
from verselab.llm.stored import stored
from verselab.sources.tables import table_path

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SHARES = ["symbol_share", "mean_word_chars", "dup_line_share", "repeat_share", "upper_share", "mark_share", "bare_share"]
LABELLED_ROWS = 20_000
FEWEST_WORDS = 50
MOST_REPEATED = 0.5

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_UPPER = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))
_LOWER = np.isin(np.arange(256), np.arange(ord("a"), ord("z") + 1))
_MARKS = np.isin(np.arange(256), list(b"!?;:=@/\\^~{}[]()_+"))
_NEWLINE = 10
_LINE_CODES = np.where(np.arange(256) == _NEWLINE, np.uint64(0), BYTE_CODES)


def within(text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Keys that are equal for equal hashes in the same text (of at most 65,536 texts)."""
    return text.astype(np.uint64) << np.uint64(48) | hashes >> np.uint64(16)


def text_statistics(texts: Texts) -> dict[str, np.ndarray]:
    """The counts and shares of each text. Shares of an empty text are 0.

    ``n_dup_lines``: lines with a word that are equal to an earlier line. ``n_repeat_words``: words
    in a window of three words that occurs twice or more in the text. ``mark_share``: exclamation
    marks, brackets and the like; ``bare_share``: words without an ASCII letter.
    """
    def per_text(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(mask))[texts.offsets])

    def share(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return a / np.maximum(b, 1)

    data, n = texts.data, len(texts)
    words = find_words(texts)
    n_words = np.diff(words.first)
    word_chars = per_text(~IS_SPACE[data] & ((data & 0xC0) != 0x80))
    n_symbols = per_text(_SYMBOLS[data])
    upper, lower = per_text(_UPPER[data]), per_text(_LOWER[data])

    starts = np.unique(np.concatenate([np.flatnonzero(data == _NEWLINE) + 1, texts.offsets[:-1]]))
    starts = starts[starts < len(data)]
    filled = np.diff(np.searchsorted(words.start, np.append(starts, len(data)))) > 0
    line_text = texts.text_of(starts[filled])
    lines = within(line_text, segment_hashes(data, starts, _LINE_CODES)[filled])
    n_lines = np.bincount(line_text, minlength=n)
    n_dup_lines = n_lines - np.bincount((np.unique(lines) >> np.uint64(48)).astype(np.int64), minlength=n)

    at, grams = ngrams(words.hash, words.text, 3)
    _, which, count = np.unique(within(words.text[at], grams), return_inverse=True, return_counts=True)
    repeated = cover(at[count[which] > 1], 3, len(words.start)) if len(at) else np.zeros(len(words.start), bool)
    n_repeat_words = np.bincount(words.text[repeated], minlength=n)

    letters = np.append(0, np.cumsum((_UPPER | _LOWER)[data] | (data >= 0x80)))
    bare = letters[words.end] == letters[words.start]
    return {
        "n_words": n_words, "word_chars": word_chars, "n_symbols": n_symbols, "n_dup_lines": n_dup_lines,
        "n_repeat_words": n_repeat_words,
        "symbol_share": share(n_symbols, word_chars), "mean_word_chars": share(word_chars, n_words),
        "dup_line_share": share(n_dup_lines, n_lines), "repeat_share": share(n_repeat_words, n_words),
        "upper_share": share(upper, upper + lower), "mark_share": share(per_text(_MARKS[data]), word_chars),
        "bare_share": share(np.bincount(words.text[bare], minlength=n), n_words),
    }


def with_statistics(documents: DataFrame, text: str = "text", into: str = "statistics", keep: Sequence[str] | None = None) -> DataFrame:
    """Add the statistics of each text as one struct column; a null text counts as empty.

    ``keep`` names the other columns wanted, by default all.
    """
    keep = documents.columns if keep is None else list(keep)
    types = [pa.int64()] * len(COUNTS) + [pa.float64()] * len(SHARES)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in pieces(batch, into):
                found = text_statistics(texts)
                values = pa.StructArray.from_arrays([pa.array(found[c], t) for c, t in zip(COUNTS + SHARES, types)], COUNTS + SHARES)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], values], [*part.schema.names[:-1], into])

    fields = [T.StructField(c, T.LongType()) for c in COUNTS] + [T.StructField(c, T.DoubleType()) for c in SHARES]
    chosen = documents.select(*keep)
    schema = T.StructType([*(T.StructField(f.name, f.dataType) for f in chosen.schema.fields), T.StructField(into, T.StructType(fields))])
    return documents.select(*keep, F.col(text).alias(into)).mapInArrow(run, schema)


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def holds(self, values: np.ndarray) -> np.ndarray:
        return values >= self.threshold if self.above else values < self.threshold

    def expression(self, struct: str) -> Column:
        value = F.col(struct)[self.statistic]
        return value >= self.threshold if self.above else value < self.threshold


Rule = tuple[Condition, ...]


def covers(rule: Rule, table: dict[str, np.ndarray], among: np.ndarray) -> np.ndarray:
    for condition in rule:
        among = among & condition.holds(table[condition.statistic])
    return among


def grow(table: dict[str, np.ndarray], bad: np.ndarray, among: np.ndarray, most: int = 4) -> Rule:
    """Add the condition with the best information gain until hardly any good row is covered."""
    rule: Rule = ()
    while len(rule) < most:
        p, n = (among & bad).sum(), (among & ~bad).sum()
        if not p or n <= 0.002 * p:
            break
        best, gain = None, 1e-9
        for name in ["n_words", *SHARES]:
            values = table[name]
            for threshold in np.unique(np.quantile(values[among & bad], np.linspace(0, 1, 41))):
                for above in (True, False):
                    held = among & (values >= threshold if above else values < threshold)
                    p1, n1 = (held & bad).sum(), (held & ~bad).sum()
                    new = p1 * (np.log2(p1 / (p1 + n1)) - np.log2(p / (p + n))) if p1 else 0
                    if new > gain:
                        best, gain = Condition(name, above, float(threshold)), new
        if best is None:
            break
        rule += (best,)
        among = among & best.holds(table[best.statistic])
    return rule


def learn_rules(table: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.95, fewest: int = 5, most: int = 12) -> list[Rule]:
    """Rules for bad text, in the order found. A rule counts if, on rows it was not grown on, it
    covers one bad row at least and ``precision`` of what it covers is bad.
    """
    growing = np.arange(len(bad)) % 3 != 2
    left = np.ones(len(bad), bool)
    rules: list[Rule] = []
    while len(rules) < most and (left & bad & growing).sum() >= fewest:
        rule = grow(table, bad, left & growing)
        scores = []
        for length in range(1, len(rule) + 1):
            held = covers(rule[:length], table, left & ~growing)
            p, n = (held & bad).sum(), (held & ~bad).sum()
            scores.append(((p - n) / max(p + n, 1), p, length, p / max(p + n, 1)))
        if not scores or max(scores)[3] < precision:
            break
        rules.append(rule[:max(scores)[2]])
        left &= ~covers(rules[-1], table, left)
    return rules


def rejects(rules: Sequence[Rule], struct: str = "statistics") -> Column:
    """The number of the first rule that a text meets, from 1; null if it meets none."""
    verdict = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        held = F.lit(True)
        for condition in rule:
            held = held & condition.expression(struct)
        verdict = F.when(held, F.lit(number)).otherwise(verdict)
    return verdict


def fit_rules(statistics: DataFrame, labels: DataFrame, most_rows: int = LABELLED_ROWS) -> list[Rule]:
    """Learn rules from labelled documents: ``labels`` has ``doc_id`` and ``quality`` (0: bad).

    At most ``most_rows`` labelled rows are used, drawn by a hash of their id; the learner runs
    on the driver. Rows without a label or id are left out.
    """
    known = labels.where("doc_id is not null and quality is not null").select("doc_id", "quality")
    drawn = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(most_rows)
    rows = statistics.select("doc_id", "statistics").join(F.broadcast(drawn), "doc_id").orderBy(F.xxhash64("doc_id"), "quality").limit(most_rows)
    found = rows.select("statistics.*", "quality").toPandas()
    return learn_rules({c: found[c].to_numpy() for c in COUNTS + SHARES}, found["quality"].to_numpy() == 0)


def base_fails(struct: str = "statistics") -> Column:
    s = F.col(struct)
    return (s["n_words"] < FEWEST_WORDS) | (s["n_repeat_words"] > MOST_REPEATED * s["n_words"])


def keep_good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass the base limits and the learned rules, with their columns unchanged."""
    known = documents.join(F.broadcast(labels.select("doc_id").distinct().orderBy(F.xxhash64("doc_id")).limit(LABELLED_ROWS)), "doc_id", "left_semi")
    rules = fit_rules(with_statistics(known, keep=["doc_id"]), labels)
    into = "_statistics"
    while into in (c.lower() for c in documents.columns):
        into += "_"
    judged = with_statistics(documents, into=into)
    return judged.where(~base_fails(into) & rejects(rules, into).isNull()).drop(into)


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of all documents and whether rules learned from the labels keep them.

    ``rule`` is the number of the learned rule that rejects the document.
    """
    statistics = stored(with_statistics(spark.read.parquet(table_path(data_dir, "documents")), keep=["doc_id"]))
    rules = fit_rules(statistics, spark.read.parquet(table_path(data_dir, "labels")))
    return statistics.select(
        "doc_id", *[F.col("statistics")[c].alias(c) for c in COUNTS], base_fails().alias("base_failed"),
        (~base_fails() & rejects(rules).isNull()).alias("kept"), rejects(rules).alias("rule"),
    )
