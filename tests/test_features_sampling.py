"""Label indexing, vocabulary and TF-IDF, class balancing and the split."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from verselab.ml.features import FeatureStages, fit_feature_stages, long_features
from verselab.operators import features as FE
from verselab.operators import sampling as S


def test_index_labels_by_frequency_then_code_point(spark):
    df = spark.createDataFrame([("rock",), ("rock",), ("pop",), ("blues",), ("K-pop",)], "genre string")
    got = {r.genre: r.label_id for r in FE.index_labels(df).collect()}
    assert got == {"rock": 0.0, "K-pop": 1.0, "blues": 2.0, "pop": 3.0}
    labels = FE.index_labels(df)
    applied = FE.apply_labels(spark.createDataFrame([("pop",), ("jazz",)], "genre string"), labels)
    assert {r.genre: r.label for r in applied.collect()} == {"pop": 3.0, "jazz": 4.0}


def five_docs(spark):
    texts = ["all four three three two", "all four three two", "all four three", "all four", "all"]
    return spark.createDataFrame(
        [(i, t, "g", 2000, len(t.split())) for i, t in enumerate(texts)],
        "song_id long, lyrics string, genre string, year int, text_length int",
    )


def test_vocabulary_and_idf_worked_case(spark):
    docs = FE.filtered_tokens(five_docs(spark))
    counts, vocab = FE.term_counts(docs)
    weights = {(r.song_id, r.term): r.tf_idf for r in FE.tf_idf(counts, vocab.documents).collect()}
    idf_three, idf_four = math.log(6 / 4), math.log(6 / 5)
    assert round(idf_three, 6) == 0.405465 and round(idf_four, 6) == 0.182322
    assert weights[(0, "three")] == pytest.approx(2 * idf_three)
    assert weights[(3, "four")] == pytest.approx(idf_four)
    assert {t for (_, t) in weights} == {"three", "four"}


def test_vocabulary_cap_keeps_most_frequent(spark):
    docs = FE.filtered_tokens(five_docs(spark))
    vocab = FE.vocabulary(docs, FE.term_occurrences(docs), min_df=1, max_df_fraction=1.0, vocab_size=2)
    assert [r.term for r in vocab.terms.orderBy(F.desc("total"), "term").collect()] == ["four", "three"]


def test_fitted_stages_match_long_form_and_vectors(spark):
    docs = five_docs(spark)
    stages = fit_feature_stages(docs)
    assert stages.vocabulary == ["four", "three"]
    rows = long_features(stages, docs.withColumn("split", F.lit("train"))).collect()
    by = {(r.song_id, r.feature): r.value for r in rows}
    assert by[(0, "three")] == pytest.approx(2 * math.log(6 / 4))
    assert by[(4, "text_length")] == 1.0 and by[(4, "year")] == 2000.0
    vec = stages.transform(docs.where(F.col("song_id") == 0)).first().features
    assert list(vec.toArray()) == pytest.approx([math.log(6 / 5), 2 * math.log(6 / 4), 5.0, 2000.0])


def test_feature_stages_save_and_load(spark, tmp_path):
    stages = FeatureStages(["b", "a"], ["x", "y"], [3, 4], 10)
    stages.save(str(tmp_path / "f"))
    assert FeatureStages.load(str(tmp_path / "f")) == stages


def test_balance_plan_worked_case(spark):
    rows = [("a",)] * 3000 + [("b",)] * 1500 + [("c",)] * 600
    df = spark.createDataFrame(rows, "genre string")
    plan = {r.genre: r for r in S.balance_plan(df, 1500).collect()}
    assert (plan["a"].fraction, plan["a"].direction) == (0.5, "undersample")
    assert (plan["b"].fraction, plan["b"].direction) == (1.0, "undersample")
    assert (plan["c"].fraction, plan["c"].direction) == (2.5, "oversample")
    assert {r.smallest for r in plan.values()} == {600}


def test_balancing_is_within_bounds_and_independent_of_partitioning(spark):
    rows = [(i, "a") for i in range(4000)] + [(10000 + i, "c") for i in range(600)]
    df = spark.createDataFrame(rows, "song_id long, genre string")
    target = 1500
    under = S.undersample(df, target)
    over = S.oversample(df, target)
    n_under, n_over = under.count(), over.count()
    assert abs(n_under - target) <= 4 * math.sqrt(target * (1 - target / 4000)) + 1
    assert abs(n_over - target) <= 4 * math.sqrt(target) + 1
    again = S.balance_classes(df.repartition(7, "song_id"), target)
    first = S.balance_classes(df, target)
    key = ["song_id", "copy"]
    assert sorted(map(tuple, first.select(*key).collect())) == sorted(map(tuple, again.select(*key).collect()))
    assert over.where(F.col("copy") < 1).count() == 0


def test_split_is_deterministic_and_near_eighty_percent(spark):
    df = spark.range(20000).withColumnRenamed("id", "song_id")
    a = S.train_test_split(df)
    b = S.train_test_split(df.repartition(5))
    n = 20000
    test = a.where(F.col("split") == "test").count()
    assert abs(test - 0.2 * n) <= 4 * math.sqrt(0.16 * n) + 1
    assert a.join(b, "song_id").where(a.split != b.split).count() == 0


def test_uniform_matches_known_value(spark):
    u = spark.range(1).select(S.uniform(42, "split", F.lit(7))).first()[0]
    assert u == pytest.approx(0.9192721999716014, abs=1e-15)
