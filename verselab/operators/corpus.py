"""Corpus preparation: projection, completeness, years, word counts, merging and dedup."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verselab.functions import text
from verselab.sources.tables import CORE_COLUMNS, LYRIC_CORPUS


class MissingColumnsError(ValueError):
    """A source lacks required columns; the message names every missing one."""


def observe_rows(df: DataFrame, name: str, sink: dict | None) -> DataFrame:
    """Count rows as a side effect of the job's own pass (no extra scan).

    When ``sink`` is a dict, an ``Observation`` is stored under ``name``; its ``rows`` value
    is available once an action has run on the returned DataFrame.
    """
    if sink is None:
        return df
    obs = Observation(name)
    sink[name] = obs
    return df.observe(obs, F.count(F.lit(1)).alias("rows"))


def missing_columns(df: DataFrame, required: Iterable[str] = CORE_COLUMNS) -> list[str]:
    """Required columns that ``df`` lacks, in the order given."""
    present = set(df.columns)
    return [c for c in required if c not in present]


def require_columns(sources: Mapping[str, DataFrame], required: Iterable[str] = CORE_COLUMNS) -> None:
    """Fail once, naming every required column each source lacks (exact, case-sensitive)."""
    required = list(required)
    problems = {name: missing_columns(df, required) for name, df in sources.items()}
    problems = {name: cols for name, cols in problems.items() if cols}
    if problems:
        detail = "; ".join(f"{name} lacks {', '.join(cols)}" for name, cols in problems.items())
        raise MissingColumnsError(f"missing required columns: {detail}")


def column_presence(sources: Mapping[str, DataFrame], required: Iterable[str] = CORE_COLUMNS):
    """Rows of (table_name, column_name, present) from the schemas alone; reads no data."""
    return [
        (name, col, col in df.columns) for name, df in sources.items() for col in list(required)
    ]


def project_core(df: DataFrame, id_col: str = "song_id") -> DataFrame:
    """The row id and the five core corpus columns."""
    return df.select(id_col, *CORE_COLUMNS)


def drop_incomplete(df: DataFrame, columns: Iterable[str] = CORE_COLUMNS) -> DataFrame:
    """Drop rows with a null in any of ``columns``; blank strings count as present."""
    return df.dropna(how="any", subset=list(columns))


def with_year(df: DataFrame, source: str = "release_date", target: str = "year") -> DataFrame:
    """Adds the integer year derived from the release date text."""
    return df.withColumn(target, text.derive_year(source))


def with_word_count(df: DataFrame, source: str = "lyrics", target: str = "text_length") -> DataFrame:
    """Adds the whitespace-separated word count of the lyrics."""
    return df.withColumn(target, text.word_count(source))


def prepare_corpus(df: DataFrame, id_col: str = "song_id", observations: dict | None = None) -> DataFrame:
    """Core columns, complete rows only, integer ``year`` and ``text_length``."""
    core = observe_rows(project_core(df, id_col), "loaded", observations)
    cleaned = with_word_count(with_year(drop_incomplete(core)))
    return observe_rows(cleaned, "cleaned", observations)


def merge_corpora(
    base: DataFrame,
    contributed: DataFrame,
    base_name: str = "lyric_corpus",
    contributed_name: str = "contributed_songs",
    base_id: str = "song_id",
    contributed_id: str = "entry_id",
) -> DataFrame:
    """UNION ALL of two corpora on the five core columns, tagged with origin and origin id."""
    require_columns({base_name: base, contributed_name: contributed})

    def tagged(df: DataFrame, name: str, id_col: str) -> DataFrame:
        return df.select(
            F.lit(name).alias("origin"), F.col(id_col).cast("long").alias("origin_id"), *CORE_COLUMNS
        )

    return tagged(base, base_name, base_id).unionByName(tagged(contributed, contributed_name, contributed_id))


def merge_aligned(
    base: DataFrame,
    contributed: DataFrame,
    as_of_year: int = 2025,
    base_name: str = "lyric_corpus",
    contributed_name: str = "contributed_songs",
    contributed_id: str = "entry_id",
    wide_schema: T.StructType = LYRIC_CORPUS,
) -> DataFrame:
    """Conform the contributed corpus to the wide base schema with typed defaults, then union.

    A missing text column gets 'unknown', a missing ``release_date`` the ``as_of_year``, and
    every other missing column 0; existing values (nulls included) are copied as they are.
    """
    text_defaults = {"artist_name", "track_name", "genre", "lyrics", "topic"}
    fields = [f for f in wide_schema.fields]

    def conformed(f: T.StructField) -> Column:
        if f.name == "song_id":
            return F.lit(None).cast(f.dataType).alias(f.name)
        if f.name in contributed.columns:
            return F.col(f.name).cast(f.dataType).alias(f.name)
        if f.name in text_defaults:
            return F.lit("unknown").cast(f.dataType).alias(f.name)
        if f.name == "release_date":
            return F.lit(str(as_of_year)).cast(f.dataType).alias(f.name)
        return F.lit(0).cast(f.dataType).alias(f.name)

    left = base.select(F.lit(base_name).alias("origin"), F.col("song_id").alias("origin_id"), *[f.name for f in fields])
    right = contributed.select(
        F.lit(contributed_name).alias("origin"),
        F.col(contributed_id).cast("long").alias("origin_id"),
        *[conformed(f) for f in fields],
    )
    return left.unionByName(right)


def tag_batch(df: DataFrame, genre: str = "genre") -> DataFrame:
    """Trim artist and track names; trim and lower-case the typed genre tag."""
    return df.withColumns(
        {
            "artist_name": text.strip_ws("artist_name"),
            "track_name": text.strip_ws("track_name"),
            "genre": F.lower(text.strip_ws(genre)),
        }
    )


def fill_missing_year(df: DataFrame, source: str = "release_date", target: str = "year") -> DataFrame:
    """Adds the integer year, with 0 where it cannot be derived."""
    return df.withColumn(target, F.coalesce(text.derive_year(source), F.lit(0)))


def first_per_key(df: DataFrame, keys: list[str], order: list[Column], count_as: str | None = None) -> DataFrame:
    """Keep the first row of each key group by ``order``; optionally count the group's rows.

    Implemented as an aggregate of ``min_by``/``max_by`` over a struct rather than a window,
    so a hot key (for example a compilation artist holding a tenth of the corpus) is reduced
    by map-side partial aggregation instead of being sorted in a single task.
    """
    # null-safe grouping: groupBy treats nulls as equal, as the key comparison requires
    order_key = F.struct(*order)
    aggs = [F.min_by(F.struct(*[F.col(c) for c in df.columns]), order_key).alias("_row")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    grouped = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(f"_row.{c}").alias(c) for c in df.columns if c not in keys]
    return grouped.select(*keys, *cols, *([count_as] if count_as else []))


def dedupe_songs(df: DataFrame, keys=("artist_name", "track_name"), id_col: str = "song_id") -> DataFrame:
    """One row per (artist, track), the smallest id, with the group's row count as ``copies``."""
    slim = df.select(id_col, *keys, "genre")
    return first_per_key(slim, list(keys), [F.col(id_col)], count_as="copies").select(
        id_col, *keys, "genre", "copies"
    )


def preview(df: DataFrame, n: int = 5, id_col: str = "song_id", columns=CORE_COLUMNS) -> DataFrame:
    """The ``n`` rows with the smallest id, numbered from 1 (a top-n, not a full sort)."""
    top = df.select(id_col, *columns).orderBy(id_col).limit(n)
    w = Window.orderBy(id_col)
    return top.select(F.row_number().over(w).cast("int").alias("position"), id_col, *columns)
