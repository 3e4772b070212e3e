"""Approximate and random jobs checked against exact brute-force answers and their bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from verselab.operators import sampling as S
from verselab.plans import corpus, sampling
from verselab.plans.corpus import prepared_corpus
from verselab.sources.tables import read_table


def test_distinct_artist_estimates_within_error(spark, mid_dir):
    est = {r.genre: r for r in corpus.approx_distinct_artists(spark, mid_dir).collect()}
    exact = (
        read_table(spark, mid_dir, "lyric_corpus")
        .where(F.col("genre").isNotNull())
        .groupBy("genre")
        .agg(F.count(F.lit(1)).alias("songs"), F.count_distinct("artist_name").alias("artists"))
        .collect()
    )
    assert set(est) == {r.genre for r in exact}
    for r in exact:
        assert est[r.genre].songs == r.songs
        allowed = 2 if r.artists < 40 else 0.05 * r.artists
        assert abs(est[r.genre].artists - r.artists) <= allowed


def test_word_count_quantiles_are_values_near_their_rank(spark, mid_dir):
    got = {r.genre: r for r in corpus.word_count_quantiles(spark, mid_dir).collect()}
    values = {}
    for r in prepared_corpus(spark, mid_dir).select("genre", "text_length").collect():
        values.setdefault(r.genre, []).append(r.text_length)
    for genre, xs in values.items():
        xs.sort()
        n = len(xs)
        assert got[genre].songs == n
        for q, v in ((0.1, got[genre].p10), (0.5, got[genre].p50), (0.9, got[genre].p90)):
            assert v in xs
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            target = math.ceil(q * n)
            assert min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1


def test_balancing_on_real_rows_meets_bounds_per_genre(spark, mid_dir):
    target = 200
    prepared = prepared_corpus(spark, mid_dir)
    sizes = {r.genre: r.songs for r in S.class_sizes(prepared).collect()}
    under = {r.genre: r["count"] for r in S.undersample(prepared, target).groupBy("genre").count().collect()}
    over = {r.genre: r["count"] for r in S.oversample(prepared, target).groupBy("genre").count().collect()}
    for genre, n in sizes.items():
        if n >= target:
            assert abs(under.get(genre, 0) - target) <= 4 * math.sqrt(target * (1 - target / n)) + 1
            assert genre not in over
        else:
            assert abs(over.get(genre, 0) - target) <= 4 * math.sqrt(target) + 1
            assert genre not in under


def test_balanced_rows_carry_source_values(spark, mid_dir):
    balanced = sampling.balance_classes(spark, mid_dir, target=200)
    src = prepared_corpus(spark, mid_dir).select("song_id", "genre", "lyrics", "year", "text_length")
    assert balanced.drop("copy").exceptAll(src.join(balanced.select("song_id"), "song_id")).count() == 0
    assert balanced.groupBy("song_id", "copy").count().where(F.col("count") > 1).count() == 0


def test_split_share_within_bound_on_real_rows(spark, mid_dir):
    split = sampling.train_test_split(spark, mid_dir)
    n = split.count()
    test = split.where(F.col("split") == "test").count()
    assert abs(test - 0.2 * n) <= 4 * math.sqrt(0.16 * n) + 1
    assert split.select("song_id").distinct().count() == n
