"""Judge URLs by host rules and, where none fits, by two character models.

One variable-order Markov model is counted on accepted URLs and one on rejected ones. A URL's score
is the difference of its log-likelihoods under the two, divided by its length; it passes above a
threshold that is calibrated on URLs left out of the counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verselab.llm.arrays import Texts, as_texts, pieces
from verselab.llm.stored import stored
from verselab.sources.tables import table_path

ORDERS = 6  # contexts of 0 to 5 characters
START = 0xFF  # no byte of UTF-8
PART_ROWS = 1024
SMOOTHING = 3.0
HELD_OUT = 5  # one URL in five calibrates the threshold
SCORE_STEP = 0.02
# (host, start of path, verdict)
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_parts(url: Column) -> tuple[Column, Column]:
    """(host, path): both empty for a null or a URL without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    known = F.coalesce(F.contains(url, F.lit("://")), F.lit(False))
    host = F.when(known, lower_ascii(F.regexp_extract(url, parts, 1))).otherwise(F.lit(""))
    return host, F.when(known, F.regexp_extract(url, parts, 2)).otherwise(F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, or null.

    A rule fits its host and all subdomains, if the path starts with the rule's path.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | F.endswith(host, F.lit("." + rule_host))) & F.startswith(path, F.lit(rule_path))
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def with_order(gram: Column, order: int) -> Column:
    """The last ``order + 1`` characters of a gram, marked with their number."""
    one = 1 << 8 * (order + 1)
    return gram.bitwiseAND(F.lit(one - 1)).bitwiseOR(F.lit(one)).cast("long")


def grams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """For all characters of some texts: the text's number, and the character with its longest context.

    A gram holds the characters themselves, eight bits each, below a bit that marks their number.
    Before the first character of a text stands ``START``.
    """
    data = texts.data.astype(np.int64)
    lengths = np.diff(texts.offsets)
    place = np.arange(len(data)) - np.repeat(texts.offsets[:-1], lengths)
    gram = data | 1 << 8 * ORDERS
    for order in range(1, ORDERS):
        earlier = np.full(len(data), START)
        earlier[order:] = data[:-order]
        gram |= np.where(place >= order, earlier, START) << 8 * order
    return np.repeat(np.arange(len(texts)), lengths), gram


def count_grams(urls: DataFrame) -> DataFrame:
    """``part``, ``gram`` and how often accepted and rejected texts of the part have it: ``good``, ``bad``.

    ``urls`` has ``part``, ``text`` and ``teaches``: 1 for accepted, -1 for rejected, 0 for neither.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in pieces(batch, "text"):
                text, gram = grams(texts)
                part, teaches = rows.column("part").to_numpy()[text], rows.column("teaches").to_numpy()[text]
                order = np.lexsort((gram, part))
                part, gram, teaches = part[order], gram[order], teaches[order]
                begins = np.flatnonzero(np.append(True, (part[1:] != part[:-1]) | (gram[1:] != gram[:-1]))[:len(gram)])
                good, bad = (np.add.reduceat((teaches == sign).astype(np.int64), begins) if len(begins) else begins for sign in (1, -1))
                yield pa.RecordBatch.from_pydict({"part": part[begins], "gram": gram[begins], "good": good, "bad": bad})

    return urls.select("part", "text", "teaches").mapInArrow(run, "part long, gram long, good long, bad long")


def gram_weights(counts: DataFrame) -> DataFrame:
    """``gram`` and ``weight``: log-likelihood of its last character, accepted minus rejected.

    Each order's share of a character among those that follow a context is smoothed with the share
    that the next shorter context gives. A key has at most 257 partners in each join, since grams
    that share a context or an end differ in one character.
    """
    sums = [F.sum(c).alias(c) for c in ("good", "bad")]
    longest = counts.groupBy("gram").agg(*sums)
    every = stored(
        longest.select(F.explode(F.array(*[with_order(F.col("gram"), k) for k in range(ORDERS)])).alias("gram"), "good", "bad").groupBy("gram").agg(*sums)
    )
    context = F.shiftright("gram", 8).alias("context")
    totals = every.groupBy(context).agg(F.sum("good").alias("all_good"), F.sum("bad").alias("all_bad"))
    shares = stored(every.withColumn("context", context).join(totals, "context").drop("context"))
    known = None
    for order in range(ORDERS):
        one = 1 << 8 * (order + 1)
        rows = shares.where((F.col("gram") >= one) & (F.col("gram") < 2 * one))
        if known is None:
            rows = rows.withColumns({"p_good": F.lit(1 / 256), "p_bad": F.lit(1 / 256)})
        else:
            rows = rows.withColumn("end", with_order(F.col("gram"), order - 1)).join(known.withColumnRenamed("gram", "end"), "end")
        known = rows.select("gram", *[
            ((F.col(c) + SMOOTHING * F.col(f"p_{c}")) / (F.col(f"all_{c}") + SMOOTHING)).alias(f"p_{c}") for c in ("good", "bad")
        ])
    return known.select("gram", (F.log("p_good") - F.log("p_bad")).alias("weight"))


def with_scores(urls: DataFrame) -> DataFrame:
    """Add ``score``, the log-likelihood difference by character, and ``held_out``.

    ``urls`` has ``text`` and ``accepted``; rows where ``accepted`` is null teach nothing, nor do those
    held out. Counts are exact and stay in tables that grow with the URLs. Texts are scored in parts
    of ``PART_ROWS``, and each part asks once for each of its grams, so that common ones weigh little.
    An empty or null text has score 0.
    """
    held_out = F.coalesce(F.pmod(F.xxhash64("text"), F.lit(HELD_OUT)) == 0, F.lit(False))
    teaches = F.when(F.col("held_out") | F.col("accepted").isNull(), 0).when(F.col("accepted"), 1).otherwise(-1)
    part = F.floor(F.monotonically_increasing_id() / PART_ROWS)
    rows = stored(urls.withColumn("held_out", held_out).withColumns({"teaches": teaches, "part": part}))
    counts = stored(count_grams(rows))
    weights = counts.select("part", "gram").join(gram_weights(counts), "gram")
    fields = [f for f in rows.schema.fields if f.name not in ("teaches", "part")]

    def run(part: pa.Table, known: pa.Table) -> pa.Table:
        text, gram = grams(as_texts(part.column("text")))
        total = np.zeros(part.num_rows)
        if len(gram):
            names, first = np.unique(known.column("gram").to_numpy(), return_index=True)
            weight = known.column("weight").to_numpy()[first][np.searchsorted(names, gram)]
            total = np.bincount(text, weight, minlength=part.num_rows)
        scores = total / np.maximum(np.bincount(text, minlength=part.num_rows), 1)
        return part.select([f.name for f in fields]).append_column("score", pa.array(scores, pa.float64()))

    schema = T.StructType([*fields, T.StructField("score", T.DoubleType())])
    return rows.groupBy("part").cogroup(weights.groupBy("part")).applyInArrow(run, schema)


def best_threshold(scored: DataFrame) -> float:
    """The score that gives the best mean of the shares of accepted and rejected held-out URLs judged right.

    Without examples of both kinds, all pass.
    """
    steps = (
        scored.where("held_out and accepted is not null").groupBy(F.round(F.col("score") / SCORE_STEP).cast("int").alias("step"))
        .agg(F.sum(F.col("accepted").cast("int")).alias("good"), F.count(F.lit(1)).alias("n")).orderBy("step").toPandas()
    )
    good, bad = steps["good"].to_numpy(float), (steps["n"] - steps["good"]).to_numpy(float)
    if not good.sum() or not bad.sum():
        return -np.inf
    right = (good[::-1].cumsum()[::-1] / good.sum() + np.append(0, bad.cumsum()[:-1]) / bad.sum()) / 2
    best, step = int(right.argmax()), steps["step"].to_numpy(float)
    return float((step[best] + step[max(best - 1, 0)]) / 2 * SCORE_STEP)  # halfway to the next lower score seen


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL.

    URLs that a rule allows or blocks teach the models, which judge the others. Digits count as 0,
    so that page numbers carry no weight.
    """
    host, path = url_parts(F.col("url"))
    pages = spark.read.parquet(table_path(data_dir, "pages")).select("page_id", host.alias("host"), path.alias("path"))
    judged = pages.withColumn("found", matching_rule(F.col("host"), F.col("path"))).select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"), (F.col("found.verdict") == "allow").alias("accepted"),
        F.translate(F.concat("host", "path"), "123456789", "000000000").alias("text"),
    )
    scored = stored(with_scores(judged))
    allowed = F.coalesce("accepted", F.col("score") >= best_threshold(scored))
    return scored.select("page_id", "host", "path", "rule", F.when(allowed, "allow").otherwise("block").alias("verdict"), "score")
