"""Explicit schemas of the input tables and a reader that applies them.

Reading with a declared schema avoids a pass for inference. A column that the files lack reads as
null; jobs that must not accept that check the stored schema first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CORE_COLUMNS = ["artist_name", "track_name", "release_date", "genre", "lyrics"]

# The 16 theme scores and 6 audio scores of the wide base corpus, in export order.
THEME_SCORES = [
    "dating", "violence", "world_life", "night_time", "shake_the_audience", "family_gospel",
    "romantic", "communication", "obscene", "music", "movement_places",
    "light_visual_perceptions", "family_spiritual", "like_girls", "sadness", "feelings",
]
AUDIO_SCORES = ["danceability", "loudness", "acousticness", "instrumentalness", "valence", "energy"]
SCORE_COLUMNS = THEME_SCORES + AUDIO_SCORES

LYRIC_CORPUS = T.StructType(
    [
        T.StructField("song_id", T.LongType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("track_name", T.StringType()),
        T.StructField("release_date", T.StringType()),
        T.StructField("genre", T.StringType()),
        T.StructField("lyrics", T.StringType()),
        T.StructField("len", T.IntegerType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in SCORE_COLUMNS]
    + [T.StructField("topic", T.StringType()), T.StructField("age", T.DoubleType())]
)

CONTRIBUTED_SONGS = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("entered_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("track_name", T.StringType()),
        T.StructField("release_date", T.StringType()),
        T.StructField("genre", T.StringType()),
        T.StructField("lyrics", T.StringType()),
    ]
)

FETCHED_SONGS = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("lyrics", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("release_date", T.StringType()),
        T.StructField(
            "album",
            T.StructType(
                [T.StructField("name", T.StringType()), T.StructField("release_date", T.StringType())]
            ),
        ),
        T.StructField("pageviews", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

SCORE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("route", T.StringType()),
        T.StructField("lyrics", T.StringType()),
        T.StructField("year", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

REQUEST_LABELS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("genre", T.StringType()),
        T.StructField("labelled_at", T.TimestampType()),
    ]
)

STORED_PREDICTIONS = T.StructType(
    [
        T.StructField("song_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("label", T.DoubleType()),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("probability", T.ArrayType(T.DoubleType())),
        T.StructField("raw_margins", T.ArrayType(T.DoubleType())),
        T.StructField("scored_at", T.TimestampType()),
    ]
)

CLASS_LABELS = T.StructType(
    [T.StructField("label_id", T.DoubleType()), T.StructField("genre", T.StringType())]
)

SCHEMAS = {
    "lyric_corpus": LYRIC_CORPUS,
    "contributed_songs": CONTRIBUTED_SONGS,
    "fetched_songs": FETCHED_SONGS,
    "score_requests": SCORE_REQUESTS,
    "request_labels": REQUEST_LABELS,
    "stored_predictions": STORED_PREDICTIONS,
    "class_labels": CLASS_LABELS,
}


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of ``data_dir`` as Parquet with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_table_as_read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with the schema stored in its files (for raw sources checked by name)."""
    return spark.read.parquet(table_path(data_dir, name))
