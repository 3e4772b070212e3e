"""Corpus profiling: class sizes, nulls, years, topics, quality problems, approximate stats.

Every profile is one aggregation whose partial (map-side) phase collapses the rows before
any shuffle, so a hot genre or artist costs no more than a cold one. Ranks are computed over
the aggregated result, which has one row per group value.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verselab.functions import text
from verselab.sources.tables import CORE_COLUMNS


def counts_ranked(df: DataFrame, key: str, count_as: str = "songs") -> DataFrame:
    """Rows per distinct non-null ``key`` with rank 1 for the largest (ties by key)."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(count_as))
    w = Window.orderBy(F.desc(count_as), F.asc(key))
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def class_distribution(prepared: DataFrame, label: str = "genre") -> DataFrame:
    """Songs per genre with rank 1 for the largest."""
    return counts_ranked(prepared, label).select(label, "songs", "rank")


def null_profile(df: DataFrame, columns: Iterable[str] = CORE_COLUMNS) -> DataFrame:
    """Nulls per column from one aggregation, unpivoted to (column_name, nulls)."""
    columns = list(columns)
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return wide.unpivot([], columns, "column_name", "nulls")


def corpus_summary(prepared: DataFrame) -> DataFrame:
    """Songs, distinct artists, first and last year and mean word count."""
    return prepared.agg(
        F.count(F.lit(1)).alias("songs"),
        F.count_distinct("artist_name").alias("artists"),
        F.min("year").cast("int").alias("first_year"),
        F.max("year").cast("int").alias("last_year"),
        F.avg("text_length").alias("mean_words"),
    )


def year_distribution(prepared: DataFrame) -> DataFrame:
    """Songs per known year."""
    return (
        prepared.where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("songs"))
    )


def topic_distribution(corpus: DataFrame) -> DataFrame:
    """Songs per non-null topic with rank 1 for the largest."""
    return counts_ranked(corpus, "topic").select("topic", "songs", "rank")


def quality_report(tables: Mapping[str, DataFrame], as_of_year: int = 2025) -> DataFrame:
    """Per table: rows, blank lyrics, lyrics under 10 words, implausible years."""
    parts = []
    for name, df in tables.items():
        year = text.derive_year("release_date")
        lyrics = F.col("lyrics")
        parts.append(
            df.agg(
                F.lit(name).alias("table_name"),
                F.count(F.lit(1)).alias("rows"),
                F.count_if(lyrics.isNotNull() & (text.strip_ws(lyrics) == "")).alias("blank_lyrics"),
                F.count_if(lyrics.isNotNull() & (text.word_count(lyrics) < 10)).alias("short_lyrics"),
                F.count_if(year.isNotNull() & ((year < 1900) | (year > as_of_year + 1))).alias("bad_years"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_distinct_artists(corpus: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact songs and HyperLogLog++ distinct artists per genre (relative error ``rsd``)."""
    return (
        corpus.where(F.col("genre").isNotNull())
        .groupBy("genre")
        .agg(
            F.count(F.lit(1)).alias("songs"),
            F.approx_count_distinct("artist_name", rsd).alias("artists"),
        )
    )


def word_count_quantiles(prepared: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile word counts per genre (Greenwald-Khanna)."""
    q = F.percentile_approx("text_length", [0.1, 0.5, 0.9], accuracy)
    return (
        prepared.groupBy("genre")
        .agg(F.count(F.lit(1)).alias("songs"), q.alias("_q"))
        .select(
            "genre",
            "songs",
            F.col("_q")[0].cast("int").alias("p10"),
            F.col("_q")[1].cast("int").alias("p50"),
            F.col("_q")[2].cast("int").alias("p90"),
        )
    )


def stage_rows(stages: Iterable[tuple[str, DataFrame, int]]) -> DataFrame:
    """(stage, rows, columns) per named stage, each counted by its own global aggregate."""
    parts = [
        df.agg(F.lit(name).alias("stage"), F.count(F.lit(1)).alias("rows"), F.lit(ncols).cast("int").alias("columns"))
        for name, df, ncols in stages
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
