"""When to retrain: how far incoming lyrics have moved away from the training corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verselab.operators import features as FE
from verselab.plans import models, requests
from verselab.plans.features import STOP_LIST_SQL, TOKENS_SQL
from verselab.plans.sql_text import derive_year_sql, word_count_sql
from verselab.sources.tables import read_table

KNOWN_IN = 3  # songs that must hold a word before the models can be said to know it
LENGTH_STEP = 50
YEAR_STEP = 10


def utc_week(moment: str) -> Column:
    """The Monday of a timestamp's week in UTC, whatever the session's time zone."""
    day = F.floor(F.unix_seconds(moment) / 86400).cast("int")
    return F.date_from_unix_date(day - F.pmod(day + 3, F.lit(7)))  # day 0 was a Thursday


def unknown_words(arrived: DataFrame, songs: DataFrame, known_in: int = KNOWN_IN) -> DataFrame:
    """``week`` and ``unknown_share``: the share of the week's tokens found in fewer than ``known_in`` songs.

    Both sides are counted by word before they meet. Weeks without tokens have no row.
    """
    song_words = FE.filtered_tokens(songs).select(F.explode(F.array_distinct("filtered_words")).alias("word"))
    known = song_words.groupBy("word").agg(F.count(F.lit(1)).alias("songs")).where(F.col("songs") >= known_in)
    words = FE.filtered_tokens(arrived).select("week", F.explode("filtered_words").alias("word"))
    counts = words.groupBy("week", "word").agg(F.count(F.lit(1)).alias("n")).join(known, "word", "left")
    unknown = F.sum(F.when(F.col("songs").isNull(), F.col("n")).otherwise(0))
    return counts.groupBy("week").agg((unknown / F.sum("n")).alias("unknown_share"))


def histogram(rows: DataFrame, *by: str) -> DataFrame:
    """``rows`` counted by kind (``length`` or ``year``) and group."""
    kinds = {"length": F.floor(F.col("text_length") / LENGTH_STEP), "year": F.floor(F.col("year") / YEAR_STEP)}
    groups = F.array(*[F.struct(F.lit(k).alias("kind"), g.alias("group")) for k, g in kinds.items()])
    return rows.select(*by, F.inline(groups)).groupBy(*by, "kind", "group").agg(F.count(F.lit(1)).alias("n"))


def weekly_drift(arrived: DataFrame, songs: DataFrame, known_in: int = KNOWN_IN) -> DataFrame:
    """One row for each ``week`` of ``arrived``: its requests, unknown words, and distances from ``songs``.

    Both inputs have ``lyrics``, ``year`` and ``text_length``. A distance is half the sum of the
    differences between two histograms' shares, which is what their common part leaves of 1. Without
    songs there are no distances and all words are unknown.
    """
    total = songs.agg(F.count(F.lit(1)))
    weeks = arrived.groupBy("week").agg(F.count(F.lit(1)).alias("requests"))
    corpus = histogram(songs).withColumnRenamed("n", "songs").withColumn("total", total.scalar())
    both = histogram(arrived, "week").join(corpus, ["kind", "group"]).join(weeks, "week")
    common = F.least(F.col("n") / F.col("requests"), F.col("songs") / F.col("total"))
    shared = both.groupBy("week").agg(*[F.sum(F.when(F.col("kind") == k, common)).alias(k) for k in ("length", "year")])

    def distance(kind: str) -> Column:
        return F.when(F.col("total") > 0, F.greatest(F.lit(0.0), 1 - F.coalesce(kind, F.lit(0.0)))).alias(f"{kind}_distance")

    found = weeks.join(unknown_words(arrived, songs, known_in), "week", "left").join(shared, "week", "left")
    return found.withColumn("total", total.scalar()).select("week", "requests", "unknown_share", distance("length"), distance("year"))


def request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words, lengths and years of each week's valid requests against the merged training corpus."""
    log = requests.distinct_requests(read_table(spark, data_dir, "score_requests"))
    parsed = requests.parsed_requests(log.withColumn("week", utc_week("received_at")), carry=("week",))
    return weekly_drift(requests.framed_requests(parsed, carry=("week",)), models.merged_rows(spark, data_dir))


def _songs_sql(table: str) -> str:
    whole = " AND ".join(f"{c} IS NOT NULL" for c in ("artist_name", "track_name", "release_date", "genre", "lyrics"))
    return f"SELECT lyrics, {derive_year_sql('release_date')} AS year, {word_count_sql('lyrics')} AS text_length FROM {table} WHERE {whole}"


_WORDS_SQL = f"list_filter({TOKENS_SQL}, lambda w: NOT list_contains({STOP_LIST_SQL}, lower(w)))"


def _distance_sql(group: str) -> str:
    """``week`` and half the summed differences of two histograms' shares, over the groups of either."""
    return f"""(
  SELECT week, CASE WHEN (SELECT count(*) FROM songs) > 0 THEN sum(abs(coalesce(p, 0) - coalesce(q, 0))) / 2 END AS d
  FROM (SELECT week, g FROM w, (SELECT {group} AS g FROM songs UNION SELECT {group} FROM r)) x
  LEFT JOIN (SELECT week, {group} AS g, count(*) / any_value(requests) AS p FROM r JOIN w USING (week) GROUP BY ALL) a USING (week, g)
  LEFT JOIN (SELECT {group} AS g, count(*) / (SELECT count(*) FROM songs) AS q FROM songs GROUP BY ALL) b USING (g)
  GROUP BY week)"""


REQUEST_DRIFT_SQL = f"""
WITH songs AS (SELECT * FROM ({_songs_sql('lyric_corpus')} UNION ALL {_songs_sql('contributed_songs')}) WHERE year IS NOT NULL),
arrived AS (SELECT DISTINCT request_id, CAST(date_trunc('week', received_at AT TIME ZONE 'UTC') AS DATE) AS week FROM score_requests),
r AS (SELECT week, f.lyrics, f.year, f.text_length FROM ({requests.REQUEST_FRAME_SQL}) f JOIN arrived USING (request_id)),
known AS (SELECT word FROM (SELECT unnest(list_distinct({_WORDS_SQL})) AS word FROM songs) GROUP BY word HAVING count(*) >= {KNOWN_IN}),
words AS (SELECT week, unnest({_WORDS_SQL}) AS word FROM r),
unknown AS (SELECT week, avg(CASE WHEN word IN (SELECT word FROM known) THEN 0 ELSE 1 END) AS unknown_share FROM words GROUP BY week),
w AS (SELECT week, count(*) AS requests FROM r GROUP BY week)
SELECT w.week, w.requests, unknown_share, l.d AS length_distance, y.d AS year_distance
FROM w LEFT JOIN unknown USING (week)
JOIN {_distance_sql(f'floor(text_length / {LENGTH_STEP})')} l USING (week) JOIN {_distance_sql(f'floor(year / {YEAR_STEP})')} y USING (week)
"""
