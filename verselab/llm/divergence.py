"""How far the sources of each language differ in their choice of words.

Each text becomes a sparse count vector over its language's vocabulary: all terms in at least
``MIN_TEXTS`` of its texts, however many those are. The vectors are summed per source, so everything
after that works on (source, term) counts. The vocabulary is a table: collected in one place, it
would outgrow any memory as the corpus grows. All arithmetic is on whole numbers.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verselab.llm.stored import stored
from verselab.sources.tables import table_path

MIN_TEXTS = 3
TOP_TERMS = 200
TERMS_AT_ONCE = 400_000
PAIRS_AT_ONCE = 1 << 21
# terms are runs of letters: A-Z, lower-cased, a-z and everything beyond ASCII
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def source_vectors(documents: DataFrame) -> DataFrame:
    """Sums of the texts' count vectors: ``lang``, ``term``, ``source``, ``n`` and ``texts``, the
    number of texts with the term. Nulls count as empty strings. A source has several rows for a
    term, each for some of its texts.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, texts = defaultdict(Counter), defaultdict(Counter)
        held = 0
        for batch in batches:
            for text, *group in zip(batch.column(0), *(batch.column(i).to_pylist() for i in (1, 2))):
                terms = text.as_py().encode().translate(TERM_BYTES).split()
                total = counts[tuple(group)]
                held -= len(total)
                total.update(terms)
                held += len(total)
                texts[tuple(group)].update(set(terms))
                if held > TERMS_AT_ONCE:
                    yield from as_rows(counts, texts)
                    counts.clear(), texts.clear()
                    held = 0
        yield from as_rows(counts, texts)

    def as_rows(counts: dict, texts: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), total in counts.items():
            yield pa.RecordBatch.from_pydict({
                "lang": pa.repeat(lang, len(total)), "term": pa.array(list(total), pa.binary()).cast(pa.string()), "source": pa.repeat(source, len(total)),
                "n": pa.array(total.values(), pa.int64()), "texts": pa.array(map(texts[lang, source].__getitem__, total), pa.int64()),
            })

    rows = documents.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")))
    return rows.mapInArrow(run, "lang string, term string, source string, n long, texts long")


def share(count: Column, size: Column) -> Column:
    """``1 + floor(1e9 * count / size)`` in three steps, as the product may not fit 64 bits."""
    scaled, total = count * 1000, F.lit(0).cast("long")
    for _ in range(3):
        total = total * 1000 + int_div(scaled, size)
        scaled = scaled % size * 1000
    return total + 1


def int_div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def divergence(p: Column, q: Column) -> Column:
    return int_div((p - q) * (p - q), q)


def shared_terms(entries: DataFrame) -> DataFrame:
    """What terms used by both sources of a pair add to its divergence: ``lang``, ``source``, ``item``, ``value``.

    ``entries`` has ``lang``, ``term``, ``source``, the source's share ``p`` of the term and ``rare``,
    its share of a term it never uses. The value replaces what both sources' own terms add on the
    assumption that the other lacks them.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column("found")
            sizes = np.diff(found.offsets.to_numpy())
            name = pc.dictionary_encode(pc.struct_field(found.flatten(), "source"))
            lang = pc.dictionary_encode(batch.column("lang"))
            # the language and source of each entry, and the entries of its term
            owner = np.repeat(np.arange(len(sizes)), sizes)
            source, of_lang = name.indices.to_numpy().astype(np.int64), lang.indices.to_numpy().astype(np.int64)[owner]
            p, rare = (pc.struct_field(found.flatten(), c).to_numpy() for c in ("p", "rare"))
            first, width = (np.cumsum(sizes) - sizes)[owner], sizes[owner]
            before = np.cumsum(width) - width
            at = 0
            while at < len(owner):
                end = max(at + 1, int(np.searchsorted(before, before[at] + PAIRS_AT_ONCE)))
                a = np.repeat(np.arange(at, end), width[at:end])
                b = first[a] + np.arange(len(a)) - (before[a] - before[at])
                a, b = a[source[a] != source[b]], b[source[a] != source[b]]
                value = apart(p[a], p[b]) - apart(p[a], rare[b]) - apart(rare[a], p[b]) + apart(rare[a], rare[b])
                pair, which = np.unique((of_lang[a] * len(name.dictionary) + source[a]) * len(name.dictionary) + source[b], return_inverse=True)
                total = np.zeros(len(pair), np.int64)
                np.add.at(total, which, value)
                rest, item = np.divmod(pair, max(len(name.dictionary), 1))
                yield pa.RecordBatch.from_pydict({
                    "lang": lang.dictionary.take(pa.array(rest // max(len(name.dictionary), 1))), "source": name.dictionary.take(pa.array(rest % max(len(name.dictionary), 1))),
                    "item": name.dictionary.take(pa.array(item)), "value": pa.array(total),
                })
                at = end

    def apart(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // q

    by_term = entries.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "p", "rare")).alias("found"))
    return by_term.where(F.size("found") > 1).select("lang", "found").mapInArrow(run, "lang string, source string, item string, value long")


def source_divergence(documents: DataFrame, min_texts: int = MIN_TEXTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Rank, for each source of a language, the other sources and its own typical terms.

    ``documents`` has ``text``, ``lang`` and ``source``; nulls count as empty strings, other columns
    are ignored. A term's share in a source is smoothed by one and scaled to 1e9. Rows with ``part``
    ``pair`` have another source as ``item`` and as ``value`` the divergence summed over the whole
    vocabulary; those with ``term`` the terms that are more frequent in the source than in its
    language, the ``top_terms`` most divergent ones. Ties go by ``item``. A source without terms
    is compared like any other; an empty table gives no rows.
    """
    counts = source_vectors(documents).groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("texts").alias("texts"))
    by_term = counts.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "n")).alias("found"), F.sum("n").alias("all"), F.sum("texts").alias("texts"))
    vocabulary = stored(by_term.where(F.col("texts") >= min_texts).select("lang", "term", "all", "found"))

    entries = vocabulary.select("lang", "term", "all", F.inline("found"))
    terms = vocabulary.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("all").alias("words"))
    own = entries.groupBy("lang", "source").agg(F.sum("n").alias("own"))
    groups = documents.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source"))).distinct()
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    sizes = stored(
        groups.join(terms, "lang", "left").join(own, ["lang", "source"], "left")
        .select("lang", "source", F.coalesce("terms", zero).alias("terms"), (F.coalesce("own", zero) + F.coalesce("terms", zero)).alias("size"), (F.coalesce("words", zero) + F.coalesce("terms", zero)).alias("lang_size"))
        .withColumn("rare", F.when(F.col("terms") > 0, share(one, F.col("size"))).otherwise(one))
    )
    shares = entries.join(sizes, ["lang", "source"]).select("lang", "term", "source", share(F.col("n") + 1, F.col("size")).alias("p"), "rare", share(F.col("all") + 1, F.col("lang_size")).alias("q"))

    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    typical = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), divergence(F.col("p"), F.col("q")).alias("value"))
    typical = typical.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top_terms)

    # each source's own terms, as if no other source used them, by how many have the same share
    other = sizes.select("lang", F.col("source").alias("item"), F.col("rare").alias("other_rare"), "terms")
    alone = shares.groupBy("lang", "source", "p", "rare").agg(F.count(F.lit(1)).alias("n")).join(other, "lang").where("source != item")
    p, rare, other_rare = F.col("p"), F.col("rare"), F.col("other_rare")
    seen_from_both = F.array(
        F.struct("source", "item", (F.col("n") * (divergence(p, other_rare) - divergence(rare, other_rare))).alias("value")),
        F.struct(F.col("item").alias("source"), F.col("source").alias("item"), (F.col("n") * (divergence(other_rare, p) - divergence(other_rare, rare))).alias("value")),
    )
    neither = sizes.join(other.drop("terms"), "lang").where("source != item").select("lang", "source", "item", (F.col("terms") * divergence(rare, other_rare)).alias("value"))
    parts = neither.unionByName(alone.select("lang", F.inline(seen_from_both))).unionByName(shared_terms(shares))
    pairs = parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    return pairs.withColumn("rank", F.row_number().over(ranked)).unionByName(typical)


def audit_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the words of all sources in ``documents``, language by language."""
    return source_divergence(spark.read.parquet(table_path(data_dir, "documents")))
