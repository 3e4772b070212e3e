"""Vote, blend, normalisation, ranking and metrics on hand-built predictions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from verselab.functions import probabilities as P
from verselab.operators import ensemble as E


def test_majority_vote_ties_go_to_the_forest(spark):
    rows = [(0.0, 1.0, 1.0), (0.0, 1.0, 0.0), (2.0, 0.0, 1.0), (3.0, 3.0, 3.0), (1.0, 2.0, 2.0)]
    df = spark.createDataFrame(rows, "rf double, gbt double, lr double")
    got = [r[0] for r in df.select(E.majority_vote("rf", "gbt", "lr")).collect()]
    assert got == [1.0, 0.0, 2.0, 3.0, 2.0]


def test_majority_vote_equals_first_most_common_on_all_cases(spark):
    import itertools
    from collections import Counter

    rows = [tuple(float(x) for x in t) for t in itertools.product(range(3), repeat=3)]
    df = spark.createDataFrame(rows, "rf double, gbt double, lr double")
    got = [r[0] for r in df.select(E.majority_vote("rf", "gbt", "lr")).collect()]

    def brute(t):
        counts = Counter(t)
        best = max(counts.values())
        return next(x for x in t if counts[x] == best)

    assert got == [brute(t) for t in rows]


def test_blend_then_normalise_worked_case(spark):
    df = spark.createDataFrame(
        [([0.40, 0.35, 0.25, 0.0], 1.0, [0.40, 0.35, 0.25, 0.0])], "rf array<double>, gbt double, lr array<double>"
    )
    out = df.select(
        P.blend([F.col("rf"), P.one_hot(F.col("gbt"), 3), F.col("lr")], P.BLEND_WEIGHTS, 3).alias("b")
    ).select("b", P.normalize("b").alias("n")).first()
    assert [round(x, 6) for x in out.b] == [0.26, 0.5775, 0.1625]
    assert [round(x, 6) for x in out.n] == [0.26, 0.5775, 0.1625]


def test_blend_gives_zero_where_a_vector_is_short_and_zero_sums_stay(spark):
    df = spark.createDataFrame([([0.5, 0.5], 0.0, [0.2, 0.3, 0.5])], "rf array<double>, gbt double, lr array<double>")
    b = df.select(P.blend([F.col("rf"), P.one_hot(F.col("gbt"), 3), F.col("lr")], P.BLEND_WEIGHTS, 3).alias("b")).first().b
    assert b[2] == 0.0 and round(b[0], 6) == round(0.4 * 0.5 + 0.35 + 0.25 * 0.2, 6)
    z = spark.createDataFrame([([0.0, 0.0, 0.0],)], "v array<double>").select(P.normalize("v")).first()[0]
    assert z == [0.0, 0.0, 0.0]


def test_soft_probabilities_from_margins(spark):
    import math

    df = spark.createDataFrame([([0.5, -1.0, 2.0, 9.0],)], "m array<double>")
    got = df.select(P.margins_to_probabilities("m", 3)).first()[0]
    s = [1 / (1 + math.exp(-2 * m)) for m in (0.5, -1.0, 2.0)]
    assert [round(x, 9) for x in got] == [round(x / sum(s), 9) for x in s]


def test_ranked_classes_break_ties_by_label_id(spark):
    df = spark.createDataFrame([([0.2, 0.4, 0.4, 0.0],)], "v array<double>")
    got = df.select(P.ranked_classes("v")).first()[0]
    assert [r.label_id for r in got] == [1, 2, 0, 3]
    assert df.select(P.first_max_index("v")).first()[0] == 1


def test_align_skips_incomplete_songs_and_collapses_copies(spark):
    rows = [
        (1, "random_forest", 0.0, 0.0), (1, "random_forest", 0.0, 0.0),
        (1, "gradient_boosting", 0.0, 1.0), (1, "logistic_regression", 0.0, 1.0),
        (2, "random_forest", 1.0, 1.0), (2, "logistic_regression", 1.0, 1.0),
    ]
    df = spark.createDataFrame(rows, "song_id long, model string, label double, prediction double")
    out = E.with_vote(E.align(df)).collect()
    assert len(out) == 1
    assert (out[0].song_id, out[0].rf_prediction, out[0].gbt_prediction, out[0].vote) == (1, 0.0, 1.0, 1.0)


def metric_rows(spark):
    rows = [(0.0, 0.0), (0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (1.0, 0.0), (2.0, 0.0)]
    return spark.createDataFrame([("m", l, p) for l, p in rows], "model string, label double, prediction double")


def test_rank_probabilities_marks_vote(spark):
    df = spark.createDataFrame([(7, 2.0, [0.26, 0.5775, 0.1625])], "song_id long, vote double, probabilities array<double>")
    out = E.rank_probabilities(df, ["rock", "pop", "jazz"]).orderBy("rank").collect()
    assert [(r.rank, r.genre, r.is_predicted) for r in out] == [(1, "pop", False), (2, "rock", False), (3, "jazz", True)]


def test_genre_of_unknown_id_is_null(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (1.5,), (None,)], "id double")
    got = [r[0] for r in df.select(E.genre_of(["a", "b"], F.col("id"))).collect()]
    assert got == ["a", None, None, None]
