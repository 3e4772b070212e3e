"""Jobs that plan and apply class balancing and the train/test split of the prepared corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verselab.operators import sampling as S
from verselab.plans.corpus import prepared_corpus
from verselab.plans.sql_text import PREPARED_SQL, uniform_sql
from verselab.sources import storage


def balance_plan(spark: SparkSession, data_dir: str, target: int = S.DEFAULT_TARGET) -> DataFrame:
    """Per genre: size, target, sampling fraction, direction and the smallest class size."""
    return S.balance_plan(prepared_corpus(spark, data_dir), target)


def balance_plan_sql(target: int = S.DEFAULT_TARGET) -> str:
    """Reference SQL of the balance plan for a target."""
    return f"""
WITH p AS ({PREPARED_SQL}), s AS (SELECT genre, count(*) AS songs FROM p GROUP BY genre)
SELECT genre, songs, CAST({target} AS BIGINT) AS target, {target} / songs AS fraction,
       CASE WHEN songs < {target} THEN 'oversample' ELSE 'undersample' END AS direction,
       (SELECT min(songs) FROM s) AS smallest
FROM s
"""


BALANCE_PLAN_SQL = balance_plan_sql()


def undersample(spark: SparkSession, data_dir: str, target: int = S.DEFAULT_TARGET, seed: int = S.DEFAULT_SEED) -> DataFrame:
    """Seeded sample without replacement of each genre at or above the target size."""
    return S.undersample(prepared_corpus(spark, data_dir), target, seed).select("song_id", "genre")


def _planned_sql(target: int) -> str:
    return f"""
    SELECT p.*, CAST({target} AS DOUBLE) / s.songs AS fraction, s.songs
    FROM ({PREPARED_SQL}) p JOIN (SELECT genre, count(*) AS songs FROM ({PREPARED_SQL}) GROUP BY genre) s USING (genre)
    """


def undersample_sql(target: int = S.DEFAULT_TARGET, seed: int = S.DEFAULT_SEED) -> str:
    """Reference SQL of the undersampled rows for a target and seed."""
    return f"""
SELECT song_id, genre FROM ({_planned_sql(target)})
WHERE songs >= {target} AND {uniform_sql(seed, 'balance', 'song_id')} < fraction
"""


UNDERSAMPLE_SQL = undersample_sql()


def oversample_sql(target: int = S.DEFAULT_TARGET, seed: int = S.DEFAULT_SEED) -> str:
    """Reference SQL of the oversampled copies for a target and seed."""
    copies = f"CAST(floor(fraction) AS INTEGER) + CASE WHEN {uniform_sql(seed, 'balance', 'song_id')} < fraction - floor(fraction) THEN 1 ELSE 0 END"
    return f"""
SELECT song_id, genre, CAST(unnest(range(1, copies + 1)) AS INTEGER) AS copy FROM (
  SELECT *, {copies} AS copies FROM ({_planned_sql(target)}) WHERE songs < {target})
WHERE copies > 0
"""


OVERSAMPLE_SQL = oversample_sql()


def oversample(spark: SparkSession, data_dir: str, target: int = S.DEFAULT_TARGET, seed: int = S.DEFAULT_SEED) -> DataFrame:
    """Seeded sample with replacement of each genre below the target size, one row per copy."""
    return S.oversample(prepared_corpus(spark, data_dir), target, seed).select("song_id", "genre", "copy")


def balance_classes(spark: SparkSession, data_dir: str, target: int = S.DEFAULT_TARGET, seed: int = S.DEFAULT_SEED) -> DataFrame:
    """The prepared corpus balanced towards the target size per genre."""
    balanced = S.balance_classes(prepared_corpus(spark, data_dir), target, seed)
    return balanced.select("song_id", "copy", "genre", "lyrics", "year", "text_length")


BALANCE_CLASSES_SQL = f"""
WITH p AS ({PREPARED_SQL}),
u AS (SELECT song_id, 1 AS copy FROM ({UNDERSAMPLE_SQL})),
o AS (SELECT song_id, copy FROM ({OVERSAMPLE_SQL}))
SELECT song_id, CAST(copy AS INTEGER) AS copy, genre, lyrics, year, text_length
FROM (SELECT * FROM u UNION ALL SELECT * FROM o) JOIN p USING (song_id)
"""


def balance_report(spark: SparkSession, data_dir: str, target: int = S.DEFAULT_TARGET, seed: int = S.DEFAULT_SEED) -> DataFrame:
    """Per genre: size before and after balancing."""
    prepared = prepared_corpus(spark, data_dir)
    before = S.class_sizes(prepared).withColumnRenamed("songs", "before")
    after = S.class_sizes(S.balance_classes(prepared, target, seed)).withColumnRenamed("songs", "after")
    return before.join(after, before["genre"].eqNullSafe(after["genre"]), "left").select(
        before["genre"], "before", F.coalesce("after", F.lit(0)).alias("after")
    )


def train_test_split(spark: SparkSession, data_dir: str, train_fraction: float = 0.8, seed: int = S.DEFAULT_SEED) -> DataFrame:
    """'train' or 'test' for every prepared song, 80/20, independent per row."""
    return S.train_test_split(prepared_corpus(spark, data_dir), train_fraction, seed).select("song_id", "split")


TRAIN_TEST_SPLIT_SQL = f"""
SELECT song_id, CASE WHEN {uniform_sql(S.DEFAULT_SEED, 'split', 'song_id')} < CAST(0.8 AS DOUBLE) THEN 'train'
                     ELSE 'test' END AS split
FROM ({PREPARED_SQL})
"""

BALANCE_REPORT_SQL = f"""
WITH b AS (SELECT genre, count(*) AS before FROM ({PREPARED_SQL}) GROUP BY genre),
a AS (SELECT genre, count(*) AS after FROM ({BALANCE_CLASSES_SQL}) GROUP BY genre)
SELECT b.genre, b.before, coalesce(a.after, 0) AS after FROM b LEFT JOIN a USING (genre)
"""


def write_splits(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the prepared corpus partitioned by split, then read back (song_id, split)."""
    path = output_path or storage.new_folder(spark, "splits")
    split = S.train_test_split(prepared_corpus(spark, data_dir))
    split.write.mode("overwrite").partitionBy("split").parquet(path)
    return spark.read.parquet(path).select("song_id", "split")


WRITE_SPLITS_SQL = TRAIN_TEST_SPLIT_SQL
