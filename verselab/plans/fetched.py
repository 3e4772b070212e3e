"""Jobs over songs fetched from a lyrics service: cleaning, years, filters and per-artist quotas.

Per-artist top-N uses ``row_number() <= N`` over an artist window; Spark plans this with a
group limit before the shuffle, so each task sends at most N rows per artist and one very
prolific artist does not overload a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verselab.functions import text
from verselab.operators import corpus as C
from verselab.plans.contributions import APPENDED_SCHEMA, append_batches
from verselab.plans.sql_text import clean_footer_sql, clean_strict_sql, extract_year_sql, trim_sql, word_count_sql
from verselab.sources import storage
from verselab.sources.tables import read_table

# Hangul syllables U+AC00 to U+D7A3
HANGUL = r"[\uAC00-\uD7A3]"


def _fetched(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fetched_songs")


def clean_footer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetched lyrics without site boilerplate, line structure kept."""
    return _fetched(spark, data_dir).select("fetch_id", text.clean_footer("lyrics").alias("clean"))


CLEAN_FOOTER_SQL = f"SELECT fetch_id, {clean_footer_sql('lyrics')} AS clean FROM fetched_songs"


def extract_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year from the song's mixed-format date, falling back to the album's date."""
    df = _fetched(spark, data_dir)
    song = text.extract_year("release_date")
    album = text.extract_year(F.col("album.release_date"))
    return df.select("fetch_id", song.alias("song_year"), album.alias("album_year")).withColumn(
        "year", F.coalesce("song_year", "album_year")
    )


EXTRACT_YEAR_SQL = f"""
SELECT fetch_id, song_year, album_year, coalesce(song_year, album_year) AS year FROM (
  SELECT fetch_id, {extract_year_sql('release_date')} AS song_year,
         {extract_year_sql('album.release_date')} AS album_year
  FROM fetched_songs)
"""


def strict_year(spark: SparkSession, data_dir: str, as_of_year: int = 2025) -> DataFrame:
    """Year only when the date is exactly four digits, else the current year."""
    return _fetched(spark, data_dir).select("fetch_id", text.strict_year("release_date", as_of_year).alias("year"))


STRICT_YEAR_SQL = """
SELECT fetch_id, CASE WHEN regexp_full_match(release_date, '[0-9]{4}') THEN CAST(release_date AS INTEGER)
                      ELSE 2025 END AS year
FROM fetched_songs
"""


def has_hangul(c: Column) -> Column:
    """Whether the text contains a Hangul syllable (false for null)."""
    return F.coalesce(c.rlike(HANGUL), F.lit(False))


def language_condition(lyrics: Column, language: Column, languages=("ko", "en")) -> Column:
    """Non-empty lyrics that contain Hangul or carry one of ``languages``."""
    return lyrics.isNotNull() & (lyrics != "") & (has_hangul(lyrics) | language.isin(*languages))


def language_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetched songs with lyrics that contain Hangul or are tagged Korean or English."""
    df = _fetched(spark, data_dir)
    kept = df.where(language_condition(F.col("lyrics"), F.col("language")))
    return kept.select("fetch_id", "language", has_hangul(F.col("lyrics")).alias("has_hangul"))


LANGUAGE_FILTER_SQL = """
SELECT fetch_id, language, regexp_matches(lyrics, '[가-힣]') AS has_hangul
FROM fetched_songs
WHERE lyrics IS NOT NULL AND lyrics <> ''
  AND (regexp_matches(lyrics, '[가-힣]') OR language IN ('ko', 'en'))
"""


def long_enough(songs: DataFrame, minimum: int = 20) -> DataFrame:
    """Songs with at least ``minimum`` words before and after strict cleaning.

    Adds ``raw_words``, ``clean_words`` and ``clean_lyrics``.
    """
    raw = songs.where(F.col("lyrics").isNotNull()).withColumn("raw_words", text.word_count("lyrics")).where(F.col("raw_words") >= minimum)
    # the optimizer copies an expression into the filters that use it, but never one out of a
    # generator, so the cleaner runs once per song; an outer explode adds no filter of its own
    cleaned = raw.select("*", F.explode_outer(F.array(text.clean_strict("lyrics"))).alias("clean_lyrics"))
    return cleaned.withColumn("clean_words", text.word_count("clean_lyrics")).where(F.col("clean_words") >= minimum)


def min_words_filter(spark: SparkSession, data_dir: str, minimum: int = 20) -> DataFrame:
    """Fetched songs with at least ``minimum`` words before and after strict cleaning."""
    cleaned = long_enough(_fetched(spark, data_dir), minimum)
    return cleaned.select("fetch_id", "raw_words", "clean_words")


MIN_WORDS_FILTER_SQL = f"""
SELECT fetch_id, raw_words, clean_words FROM (
  SELECT fetch_id, CAST({word_count_sql('lyrics')} AS INTEGER) AS raw_words,
         CAST({word_count_sql(clean_strict_sql('lyrics'))} AS INTEGER) AS clean_words
  FROM fetched_songs WHERE lyrics IS NOT NULL)
WHERE raw_words >= 20 AND clean_words >= 20
"""


def popularity_rank(partition: str = "artist_name") -> Column:
    """Position within the artist by pageviews (nulls last), ties by fetch id."""
    w = Window.partitionBy(partition).orderBy(F.desc_nulls_last("pageviews"), F.asc("fetch_id"))
    return F.row_number().over(w)


def top_per_artist(df: DataFrame, quota: int) -> DataFrame:
    """Rows ranked 1 to ``quota`` within their artist, with their ``position``."""
    ranked = df.withColumn("position", popularity_rank().cast("int"))
    return ranked.where(F.col("position") <= quota)


def artist_quota(spark: SparkSession, data_dir: str, quota: int = 25) -> DataFrame:
    """Each artist's most popular fetched songs, up to ``quota``."""
    df = _fetched(spark, data_dir).select("fetch_id", "artist_name", "pageviews")
    return top_per_artist(df, quota).select("fetch_id", "artist_name", "pageviews", "position")


ARTIST_QUOTA_SQL = """
SELECT fetch_id, artist_name, pageviews, CAST(position AS INTEGER) AS position FROM (
  SELECT fetch_id, artist_name, pageviews,
         row_number() OVER (PARTITION BY artist_name ORDER BY pageviews DESC NULLS LAST, fetch_id) AS position
  FROM fetched_songs) WHERE position <= 25
"""


FETCHED_BATCH = -1  # the ids of entered batches are positive
CONTRIBUTED_ROW_COLUMNS = ["fetch_id", "artist_name", "track_name", "release_date", "genre", "lyrics"]


def api_songs(fetched: DataFrame, genre_tag: str = " K-pop ", quota: int = 50, as_of_year: int = 2025, minimum: int = 20) -> DataFrame:
    """Contributed-corpus rows from fetched songs: top ``quota`` per artist, length, year, tag."""
    kept = long_enough(top_per_artist(fetched, quota), minimum)
    return kept.select(
        "fetch_id",
        text.strip_ws("artist_name").alias("artist_name"),
        text.strip_ws("title").alias("track_name"),
        text.strict_year("release_date", as_of_year).alias("release_date"),
        F.lower(text.strip_ws(F.lit(genre_tag))).alias("genre"),
        F.col("clean_lyrics").alias("lyrics"),
    )


def collect_api_songs(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Build contributed rows from fetched songs and append them, without dedup, to the contributed corpus.

    They form one batch of that table, ``FETCHED_BATCH``, with ``fetch_id`` as the entry's id. Collecting
    the same fetches again adds nothing.
    """
    path = table_path or storage.new_folder(spark, "contributed-corpus")
    songs = api_songs(_fetched(spark, data_dir))
    entries = songs.select(
        F.col("fetch_id").alias("entry_id"), F.lit(FETCHED_BATCH).cast("long").alias("batch_id"),
        "artist_name", "track_name", F.col("release_date").cast("string"), "genre", "lyrics",
    )
    append_batches(spark, entries, path)
    stored = spark.read.schema(APPENDED_SCHEMA).parquet(f"{path}/data").where(F.col("batch_id") == FETCHED_BATCH)
    return stored.select(F.col("entry_id").alias("fetch_id"), "artist_name", "track_name", F.col("release_date").cast("int"), "genre", "lyrics")


_RANKED_SQL = """
SELECT *, row_number() OVER (PARTITION BY artist_name ORDER BY pageviews DESC NULLS LAST, fetch_id) AS pos
FROM fetched_songs
"""

COLLECT_API_SONGS_SQL = f"""
SELECT fetch_id, {trim_sql('artist_name')} AS artist_name, {trim_sql('title')} AS track_name,
       CASE WHEN regexp_full_match(release_date, '[0-9]{{4}}') THEN CAST(release_date AS INTEGER) ELSE 2025 END
         AS release_date,
       'k-pop' AS genre, c AS lyrics
FROM (SELECT *, {clean_strict_sql('lyrics')} AS c FROM ({_RANKED_SQL}) WHERE pos <= 50 AND lyrics IS NOT NULL)
WHERE {word_count_sql('lyrics')} >= 20 AND {word_count_sql('c')} >= 20
"""


def artist_songs(fetched: DataFrame, quota: int = 25, genre: str = "K-pop") -> DataFrame:
    """K-pop corpus rows: top ``quota`` per artist, language filter, years, footer cleaning, dedup."""
    top = top_per_artist(fetched, quota)
    kept = top.where(language_condition(F.col("lyrics"), F.col("language")))
    year = F.coalesce(
        text.extract_year("release_date"), text.extract_year(F.col("album.release_date")), F.lit(0)
    )
    shaped = kept.where(F.col("title").isNotNull()).select(
        "fetch_id",
        "artist_name",
        F.col("title").alias("track_name"),
        year.alias("release_date"),
        F.lit(genre).alias("genre"),
        text.clean_footer("lyrics").alias("lyrics"),
        "pageviews",
    )
    best = C.first_per_key(
        shaped,
        ["artist_name", "track_name"],
        [F.col("pageviews").isNull(), -F.col("pageviews"), F.col("fetch_id")],
    )
    return best.select(*CONTRIBUTED_ROW_COLUMNS)


def collect_artist_songs(spark: SparkSession, data_dir: str, report_path: str | None = None) -> DataFrame:
    """K-pop corpus rows built from fetched songs.

    The number of songs and artists and the first and last year are written to ``report_path`` (a new
    work folder by default).
    """
    songs = artist_songs(_fetched(spark, data_dir))
    collection_summary(songs).write.mode("overwrite").parquet(report_path or storage.new_folder(spark, "collected-songs"))
    return songs


COLLECT_ARTIST_SONGS_SQL = f"""
WITH k AS (
  SELECT fetch_id, artist_name, title AS track_name,
         coalesce({extract_year_sql('release_date')}, {extract_year_sql('album.release_date')}, 0) AS release_date,
         'K-pop' AS genre, {clean_footer_sql('lyrics')} AS lyrics, pageviews
  FROM ({_RANKED_SQL})
  WHERE pos <= 25 AND title IS NOT NULL AND lyrics IS NOT NULL AND lyrics <> ''
    AND (regexp_matches(lyrics, '[가-힣]') OR language IN ('ko', 'en')))
SELECT fetch_id, artist_name, track_name, release_date, genre, lyrics FROM (
  SELECT *, row_number() OVER (PARTITION BY artist_name, track_name
                               ORDER BY pageviews DESC NULLS LAST, fetch_id) AS keep
  FROM k) WHERE keep = 1
"""


def collection_summary(rows: DataFrame) -> DataFrame:
    """Songs, distinct artists, first and last year of collected rows."""
    return rows.agg(
        F.count(F.lit(1)).alias("songs"),
        F.count_distinct("artist_name").alias("artists"),
        F.min("release_date").alias("first_year"),
        F.max("release_date").alias("last_year"),
    )
