"""Jobs over the base corpus: preparation, profiling, merging and exact CSV copies.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds the input tables as Parquet,
and returns a lazy DataFrame. Jobs that must write (merged corpus, CSV copy) do so under the
session's work folder and return the rows read back from what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verselab.functions import text
from verselab.operators import corpus as C
from verselab.operators import metrics as M
from verselab.operators import profiling as PR
from verselab.plans.sql_text import CORE, PREPARED_SQL, derive_year_sql, metrics_sql, trim_sql, word_count_sql
from verselab.sources import csv_io, storage
from verselab.sources.tables import CORE_COLUMNS, SCORE_COLUMNS, read_table, read_table_as_read


def prepared_corpus(spark: SparkSession, data_dir: str, observations: dict | None = None) -> DataFrame:
    """The prepared base corpus of ``data_dir``."""
    return C.prepare_corpus(read_table(spark, data_dir, "lyric_corpus"), observations=observations)


# --- projection and cleaning ------------------------------------------------------------------

def project_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """The row id and the five core columns of the wide base corpus."""
    return C.project_core(read_table(spark, data_dir, "lyric_corpus"))


PROJECT_CORE_SQL = f"SELECT song_id, {CORE} FROM lyric_corpus"


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base-corpus rows with all five core columns present (blank text counts as present)."""
    return C.drop_incomplete(C.project_core(read_table(spark, data_dir, "lyric_corpus")))


DROP_INCOMPLETE_SQL = f"""
SELECT song_id, {CORE} FROM lyric_corpus
WHERE artist_name IS NOT NULL AND track_name IS NOT NULL AND release_date IS NOT NULL
  AND genre IS NOT NULL AND lyrics IS NOT NULL
"""


def derive_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer year from the text release date of every base-corpus row."""
    df = read_table(spark, data_dir, "lyric_corpus")
    return df.select("song_id", "release_date", text.derive_year("release_date").alias("year"))


DERIVE_YEAR_SQL = f"SELECT song_id, release_date, {derive_year_sql('release_date')} AS year FROM lyric_corpus"


def prepare_corpus(spark: SparkSession, data_dir: str, observations: dict | None = None) -> DataFrame:
    """Core columns of complete rows plus integer year and word count.

    Pass a dict as ``observations`` to receive ``Observation`` objects named 'loaded' and
    'cleaned'; once the result has been computed, ``observations['loaded'].get['rows']`` is the
    row count as read and ``observations['cleaned'].get['rows']`` after cleaning, counted during
    the same pass.
    """
    return prepared_corpus(spark, data_dir, observations)


PREPARE_CORPUS_SQL = PREPARED_SQL


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitespace-separated word count of every base-corpus lyric."""
    df = read_table(spark, data_dir, "lyric_corpus")
    return df.select("song_id", text.word_count("lyrics").alias("text_length"))


WORD_COUNT_SQL = f"SELECT song_id, CAST({word_count_sql('lyrics')} AS INTEGER) AS text_length FROM lyric_corpus"


# --- profiling ---------------------------------------------------------------------------------

def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared songs per genre with rank 1 for the largest."""
    return PR.class_distribution(prepared_corpus(spark, data_dir))


CLASS_DISTRIBUTION_SQL = f"""
WITH p AS ({PREPARED_SQL})
SELECT genre, count(*) AS songs,
       CAST(row_number() OVER (ORDER BY count(*) DESC, genre ASC) AS INTEGER) AS rank
FROM p GROUP BY genre
"""


def corpus_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs, distinct artists, first and last year, mean word count of the prepared corpus."""
    return PR.corpus_summary(prepared_corpus(spark, data_dir))


CORPUS_SUMMARY_SQL = f"""
WITH p AS ({PREPARED_SQL})
SELECT count(*) AS songs, count(DISTINCT artist_name) AS artists,
       min(year) AS first_year, max(year) AS last_year, avg(text_length) AS mean_words
FROM p
"""


def year_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared songs per known year."""
    return PR.year_distribution(prepared_corpus(spark, data_dir))


YEAR_DISTRIBUTION_SQL = f"""
WITH p AS ({PREPARED_SQL})
SELECT year, count(*) AS songs FROM p WHERE year IS NOT NULL GROUP BY year
"""


def topic_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base-corpus songs per source topic, largest first."""
    return PR.topic_distribution(read_table(spark, data_dir, "lyric_corpus"))


TOPIC_DISTRIBUTION_SQL = """
SELECT topic, count(*) AS songs,
       CAST(row_number() OVER (ORDER BY count(*) DESC, topic ASC) AS INTEGER) AS rank
FROM lyric_corpus WHERE topic IS NOT NULL GROUP BY topic
"""


def dedupe_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (artist, track), the earliest exported, with its number of copies."""
    return C.dedupe_songs(read_table(spark, data_dir, "lyric_corpus"))


DEDUPE_SONGS_SQL = """
SELECT min(song_id) AS song_id, artist_name, track_name,
       arg_min(genre, song_id) AS genre, count(*) AS copies
FROM lyric_corpus GROUP BY artist_name, track_name
"""


def corpus_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five base-corpus rows by id."""
    return C.preview(read_table(spark, data_dir, "lyric_corpus"))


CORPUS_PREVIEW_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY song_id) AS INTEGER) AS position, song_id, {CORE}
FROM lyric_corpus ORDER BY song_id LIMIT 5
"""


def approx_distinct_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs and approximate distinct artists per genre."""
    return PR.approx_distinct_artists(read_table(spark, data_dir, "lyric_corpus"))


def word_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile word counts per genre."""
    return PR.word_count_quantiles(prepared_corpus(spark, data_dir))


def keyword_rule_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based baseline genre of every base-corpus lyric."""
    df = read_table(spark, data_dir, "lyric_corpus")
    return df.select("song_id", text.keyword_rule_label("lyrics").alias("rule_genre"))


def _rule_case_sql(expr: str) -> str:
    low = f"lower(coalesce({expr}, ''))"
    parts = []
    for genre, words in text.KEYWORD_RULES:
        cond = " OR ".join(f"contains({low}, '{w}')" for w in words)
        parts.append(f"WHEN {cond} THEN '{genre}'")
    return f"CASE {' '.join(parts)} ELSE '{text.DEFAULT_RULE_GENRE}' END"


KEYWORD_RULE_LABEL_SQL = f"SELECT song_id, {_rule_case_sql('lyrics')} AS rule_genre FROM lyric_corpus"


def rule_baseline_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and weighted metrics of the keyword rules against the corpus genres."""
    p = prepared_corpus(spark, data_dir).select(
        F.lit("rules").alias("_g"), F.col("genre").alias("label"), text.keyword_rule_label("lyrics").alias("prediction")
    )
    return M.evaluate(p, "_g").select("rows", "accuracy", "weighted_precision", "weighted_recall", "f1")


RULE_BASELINE_REPORT_SQL = f"""
WITH p AS ({PREPARED_SQL}),
r AS (SELECT 'rules' AS grp, genre AS label, {_rule_case_sql('lyrics')} AS prediction FROM p),
{metrics_sql('r', 'grp')}
SELECT rows, accuracy, weighted_precision, weighted_recall, f1 FROM m
"""


# --- sources, merging and quality -------------------------------------------------------------

RAW_SOURCES = ("lyric_corpus", "contributed_songs", "fetched_songs")


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each raw source carries each of the five required columns (schema check only)."""
    sources = {name: read_table_as_read(spark, data_dir, name) for name in RAW_SOURCES}
    rows = C.column_presence(sources)
    return spark.createDataFrame(rows, "table_name string, column_name string, present boolean")


REQUIRE_COLUMNS_SQL = """
SELECT r.table_name, r.column_name,
       EXISTS (SELECT 1 FROM information_schema.columns i
               WHERE i.table_name = r.table_name AND i.column_name = r.column_name) AS present
FROM (VALUES ('lyric_corpus', 'artist_name'),
       ('lyric_corpus', 'track_name'),
       ('lyric_corpus', 'release_date'),
       ('lyric_corpus', 'genre'),
       ('lyric_corpus', 'lyrics'),
       ('contributed_songs', 'artist_name'),
       ('contributed_songs', 'track_name'),
       ('contributed_songs', 'release_date'),
       ('contributed_songs', 'genre'),
       ('contributed_songs', 'lyrics'),
       ('fetched_songs', 'artist_name'),
       ('fetched_songs', 'track_name'),
       ('fetched_songs', 'release_date'),
       ('fetched_songs', 'genre'),
       ('fetched_songs', 'lyrics')) r(table_name, column_name)
"""


def merged_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """All songs of both corpora on the core columns; fails naming every column an input lacks."""
    # as stored: with the declared schema a missing column would read as nulls
    C.require_columns({name: read_table_as_read(spark, data_dir, name) for name in ("lyric_corpus", "contributed_songs")})
    return C.merge_corpora(read_table(spark, data_dir, "lyric_corpus"), read_table(spark, data_dir, "contributed_songs"))


MERGED_SCHEMA = (
    "origin string, origin_id long, artist_name string, track_name string, "
    "release_date string, genre string, lyrics string"
)


def merge_corpora(spark: SparkSession, data_dir: str, output_path: str | None = None, report_path: str | None = None) -> DataFrame:
    """UNION ALL of base and contributed corpora, written as headed CSV and read back.

    The merge fails once, naming every missing column, if either input lacks a core column. The rows
    and columns of both inputs and of the output, and the output's nulls, are written to
    ``report_path`` (a new work folder by default).
    """
    merged = merged_corpus(spark, data_dir)
    path = output_path or storage.new_folder(spark, "merged-corpus")
    csv_io.write_csv(merged, path)
    merge_report(spark, data_dir).write.mode("overwrite").parquet(report_path or storage.new_folder(spark, "merge-report"))
    return csv_io.read_csv(spark, path, MERGED_SCHEMA)


MERGE_CORPORA_SQL = f"""
SELECT 'lyric_corpus' AS origin, song_id AS origin_id, {CORE} FROM lyric_corpus
UNION ALL
SELECT 'contributed_songs' AS origin, entry_id AS origin_id, {CORE} FROM contributed_songs
"""


def merge_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """``rows`` and ``columns`` of each merge input and of the output, and ``nulls`` per column of the output."""
    inputs = {name: read_table_as_read(spark, data_dir, name) for name in ("lyric_corpus", "contributed_songs")}
    merged = merged_corpus(spark, data_dir)
    nulls = F.create_map(*[x for c in CORE_COLUMNS for x in (F.lit(c), F.count_if(F.col(c).isNull()))])
    # one pass over the merged rows counts both inputs as well
    counts = merged.agg(*[F.count_if(F.col("origin") == name).alias(name) for name in inputs], F.count(F.lit(1)).alias("merged"), nulls.alias("_nulls"))
    columns = {name: len(table.columns) for name, table in inputs.items()} | {"merged": len(CORE_COLUMNS)}
    stages = [
        F.struct(F.lit(name).alias("stage"), F.col(name).alias("rows"), F.lit(n).alias("columns"), F.when(F.lit(name == "merged"), F.col("_nulls")).alias("nulls"))
        for name, n in columns.items()
    ]
    return counts.select(F.inline(F.array(*stages)))


def merge_aligned_corpora(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contributed songs conformed to the wide base schema, unioned with the base corpus."""
    return C.merge_aligned(read_table(spark, data_dir, "lyric_corpus"), read_table(spark, data_dir, "contributed_songs"))


MERGE_ALIGNED_CORPORA_SQL = f"""
SELECT 'lyric_corpus' AS origin, song_id AS origin_id, * FROM lyric_corpus
UNION ALL
SELECT 'contributed_songs', entry_id, NULL, {CORE}, 0,
       {', '.join('0.0' for _ in SCORE_COLUMNS)}, 'unknown', 0.0
FROM contributed_songs
"""


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per core column of the merged corpus."""
    return PR.null_profile(merged_corpus(spark, data_dir))


NULL_PROFILE_SQL = f"""
WITH m AS ({MERGE_CORPORA_SQL})
SELECT 'artist_name' AS column_name, count(*) - count(artist_name) AS nulls FROM m
UNION ALL SELECT 'track_name', count(*) - count(track_name) FROM m
UNION ALL SELECT 'release_date', count(*) - count(release_date) FROM m
UNION ALL SELECT 'genre', count(*) - count(genre) FROM m
UNION ALL SELECT 'lyrics', count(*) - count(lyrics) FROM m
"""


def quality_report(spark: SparkSession, data_dir: str, as_of_year: int = 2025) -> DataFrame:
    """Blank lyrics, lyrics under 10 words and implausible years per corpus table."""
    tables = {name: read_table(spark, data_dir, name) for name in ("lyric_corpus", "contributed_songs")}
    return PR.quality_report(tables, as_of_year)


def _quality_sql(table: str, as_of_year: int = 2025) -> str:
    y = derive_year_sql("release_date")
    return f"""
SELECT '{table}' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE lyrics IS NOT NULL AND {trim_sql('lyrics')} = '') AS blank_lyrics,
       count(*) FILTER (WHERE lyrics IS NOT NULL AND {word_count_sql('lyrics')} < 10) AS short_lyrics,
       count(*) FILTER (WHERE ({y}) < 1900 OR ({y}) > {as_of_year + 1}) AS bad_years
FROM {table}"""


QUALITY_REPORT_SQL = _quality_sql("lyric_corpus") + "\nUNION ALL" + _quality_sql("contributed_songs")


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and data columns after loading, merging and cleaning.

    One aggregation per table: the base corpus is counted as loaded and as cleaned in the same
    pass, and the merged count is the sum of the two inputs (the merge is a union of all rows).
    """
    base = read_table(spark, data_dir, "lyric_corpus")
    contributed = read_table(spark, data_dir, "contributed_songs")
    complete = F.lit(True)
    for c in CORE_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    contributed_rows = contributed.agg(F.count(F.lit(1))).scalar()
    totals = base.agg(F.count(F.lit(1)).alias("loaded"), F.count_if(complete).alias("cleaned")).withColumn(
        "contributed", contributed_rows
    )
    base_cols = len(base.columns) - 1
    contributed_cols = len(contributed.columns) - 1
    def stage(name, rows, columns):
        return F.struct(F.lit(name).alias("stage"), rows.alias("rows"), F.lit(columns).alias("columns"))

    stages = F.array(
        stage("base_loaded", F.col("loaded"), base_cols),
        stage("contributed_loaded", F.col("contributed"), contributed_cols),
        stage("merged", F.col("loaded") + F.col("contributed"), len(CORE_COLUMNS)),
        stage("cleaned", F.col("cleaned"), len(CORE_COLUMNS) + 2),
    )
    return totals.select(F.inline(stages)).select("stage", "rows", F.col("columns").cast("int"))


STAGE_COUNTS_SQL = f"""
SELECT 'base_loaded' AS stage, count(*) AS rows, 30 AS columns FROM lyric_corpus
UNION ALL SELECT 'contributed_loaded', count(*), 8 FROM contributed_songs
UNION ALL SELECT 'merged', (SELECT count(*) FROM lyric_corpus) + (SELECT count(*) FROM contributed_songs), 5
UNION ALL SELECT 'cleaned', count(*), 7 FROM ({PREPARED_SQL})
"""


CSV_SCHEMA = "song_id long, artist_name string, track_name string, release_date string, genre string, lyrics string"


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the core corpus as headed CSV to a new folder and read it back unchanged."""
    path = storage.new_folder(spark, "corpus-csv")
    csv_io.write_csv(C.project_core(read_table(spark, data_dir, "lyric_corpus")), path)
    return csv_io.read_csv(spark, path, CSV_SCHEMA)


CSV_ROUND_TRIP_SQL = PROJECT_CORE_SQL
