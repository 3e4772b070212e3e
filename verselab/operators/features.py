"""Text features in long form: labels, tokens, vocabulary, term counts, TF-IDF, feature rows.

These are the same features the model bundle feeds to MLlib, expressed as plain rows
``(song_id, term, value)`` so they can be inspected, joined and checked without vectors.

Scale notes: a song is one row, so its terms are counted inside the row and never shuffled;
document frequencies group by term with map-side partial counts, so common words cost a
partial count per task. The vocabulary is capped (262,144 terms by default) and is the only
table joined back to the per-song counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verselab.functions import text

MIN_DF = 3
MAX_DF_FRACTION = 0.8
VOCAB_SIZE = 1 << 18


def index_labels(prepared: DataFrame, label: str = "genre") -> DataFrame:
    """Class id per label: 0.0 for the most frequent, ties by label in code-point order."""
    counts = prepared.groupBy(label).agg(F.count(F.lit(1)).alias("songs"))
    # the window runs over one row per class
    w = Window.orderBy(F.desc("songs"), F.asc(label))
    return counts.where(F.col(label).isNotNull()).withColumn(
        "label_id", (F.row_number().over(w) - 1).cast("double")
    )


def apply_labels(df: DataFrame, labels: DataFrame, label: str = "genre", out: str = "label") -> DataFrame:
    """Attach class ids; a label not in ``labels`` gets K, the number of known classes."""
    k = labels.agg(F.count(F.lit(1)).cast("double")).scalar()
    # the label map has one row per class
    m = F.broadcast(labels.select(F.col(label).alias("_lbl"), F.col("label_id").alias("_lid")))
    joined = df.join(m, df[label] == m["_lbl"], "left")
    return joined.withColumn(out, F.coalesce(F.col("_lid"), k)).drop("_lbl", "_lid")


def filtered_tokens(df: DataFrame, source: str = "lyrics", out: str = "filtered_words") -> DataFrame:
    """Adds the lower-cased tokens of the lyrics without stop words."""
    return df.withColumn(out, text.remove_stop_words(text.tokenize(source)))


@dataclass
class Vocabulary:
    """Terms kept for counting, with document frequency, and the document count N."""

    terms: DataFrame  # term, df, total
    documents: Column  # scalar subquery: N


def _once(df: DataFrame, into: str, value: Column) -> DataFrame:
    """Add a column that is computed once per row, however often later columns use it.

    The optimizer copies an expression into every place that uses it, but never one out of a generator.
    """
    return df.select("*", F.explode_outer(F.array(value)).alias(into))


def term_occurrences(docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """(song_id, *carry, term, count) for every term in a song's filtered tokens.

    A row's tokens are sorted; a term's count is the distance from its first place to the next term's.
    """
    tokens, starts = F.col("_tokens"), F.col("_starts")
    ordered = _once(docs.select("song_id", *carry, "filtered_words"), "_tokens", F.sort_array("filtered_words")).drop("filtered_words")
    is_start = lambda i: (i == 0) | (F.get(tokens, i) != F.get(tokens, i - 1))
    places = F.when(F.size(tokens) > 0, F.sequence(F.lit(0), F.size(tokens) - 1))
    placed = _once(ordered, "_starts", F.filter(places, is_start))
    term = F.transform(starts, lambda i, k: F.struct(F.get(tokens, i).alias("term"), (F.coalesce(F.get(starts, k + 1), F.size(tokens)) - i).cast("long").alias("count")))
    # an outer explode and a filter, as for a plain one the optimizer adds a filter on the array's
    # size, which would compute the array a second time
    counted = placed.select("song_id", *carry, F.explode_outer(term).alias("_term"))
    return counted.where(F.col("_term.term").isNotNull()).select("song_id", *carry, "_term.term", "_term.count")


def vocabulary(
    docs: DataFrame,
    occurrences: DataFrame,
    min_df: int = MIN_DF,
    max_df_fraction: float = MAX_DF_FRACTION,
    vocab_size: int = VOCAB_SIZE,
) -> Vocabulary:
    """Terms with min_df <= df <= max_df_fraction * N, at most ``vocab_size`` by total count.

    The cut-off comes from a histogram of the totals, which has a few thousand bins at most: totals
    below 1000 have one each, larger ones share the three leading digits. Terms in the bin that does
    not fit as a whole are left out together.
    """
    n = docs.agg(F.count(F.lit(1))).scalar()
    stats = occurrences.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("count").alias("total"))
    kept = stats.where((F.col("df") >= min_df) & (F.col("df") <= F.lit(max_df_fraction) * n))
    digits = F.greatest(F.length(F.col("total").cast("string")) - 3, F.lit(0))
    binned = kept.withColumn("_bin", (digits * 1000 + F.substring(F.col("total").cast("string"), 1, 3).cast("int")).cast("int"))
    # the window runs over the bins
    above = F.sum("terms").over(Window.orderBy(F.desc("_bin")))
    bins = binned.groupBy("_bin").agg(F.count(F.lit(1)).alias("terms")).withColumn("_above", above)
    lowest = bins.where(F.col("_above") <= vocab_size).agg(F.min("_bin")).scalar()
    return Vocabulary(binned.where(F.col("_bin") >= lowest).drop("_bin"), n)


def idf(df_col: Column, n: Column) -> Column:
    """Inverse document frequency ln((N + 1) / (df + 1))."""
    return F.log((n + F.lit(1.0)) / (df_col + F.lit(1.0)))


def vocabulary_counts(occurrences: DataFrame, vocab: Vocabulary, carry: tuple[str, ...] = ()) -> DataFrame:
    """(song_id, *carry, term, count, df) for the occurrences of vocabulary terms.

    The vocabulary is broadcast: it is capped at ``VOCAB_SIZE`` terms, the same table MLlib's
    count vectoriser ships to every executor, while the occurrences are as large as the corpus.
    """
    terms = F.broadcast(vocab.terms.select("term", "df"))
    return occurrences.join(terms, "term").select("song_id", *carry, "term", "count", "df")


def term_counts(docs: DataFrame, carry: tuple[str, ...] = ()) -> tuple[DataFrame, Vocabulary]:
    """Vocabulary of ``docs`` and its per-song term counts, from one pass of term counting."""
    occ = term_occurrences(docs, carry)
    vocab = vocabulary(docs, occ)
    return vocabulary_counts(occ, vocab, carry), vocab


def tf_idf(counts: DataFrame, n: Column, carry: tuple[str, ...] = ()) -> DataFrame:
    """TF-IDF weight of each counted vocabulary term."""
    return counts.select(
        "song_id", *carry, "term", (F.col("count") * idf(F.col("df").cast("double"), n.cast("double"))).alias("tf_idf")
    )


def feature_rows(weights: DataFrame, prepared: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """TF-IDF rows plus one 'text_length' and one 'year' row (NaN for an unknown year) per song."""
    term_rows = weights.where(F.col("tf_idf") != 0).select(
        "song_id", *carry, F.col("term").alias("feature"), F.col("tf_idf").alias("value")
    )
    extra = prepared.select(
        "song_id",
        *carry,
        F.explode(
            F.array(
                F.struct(F.lit("text_length").alias("feature"), F.col("text_length").cast("double").alias("value")),
                F.struct(
                    F.lit("year").alias("feature"),
                    F.coalesce(F.col("year").cast("double"), F.lit(float("nan"))).alias("value"),
                ),
            )
        ).alias("_f"),
    ).select("song_id", *carry, "_f.feature", "_f.value")
    return term_rows.unionByName(extra)


def top_terms_per_group(counts: DataFrame, n: Column, group: str = "genre", k: int = 20) -> DataFrame:
    """Per group, the k terms with the largest summed TF-IDF weight (ties by term).

    A term's weight in a group is idf(term) times its summed integer count, which equals the
    sum of its TF-IDF values but does not depend on the order of floating-point additions, so
    equal weights stay exactly equal and the tie-break by term is stable.
    """
    summed = counts.groupBy(group, "term").agg(F.sum("count").alias("_count"), F.first("df").alias("_df"))
    weight = F.col("_count") * idf(F.col("_df").cast("double"), n.cast("double"))
    summed = summed.select(group, "term", weight.alias("weight"))
    w = Window.partitionBy(group).orderBy(F.desc("weight"), F.asc("term"))
    ranked = summed.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select(group, "rank", "term", "weight")
