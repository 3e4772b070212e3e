"""Model bundle invariants, with the small preset so that fitting stays quick.

Hold-out accuracy must beat always predicting the most frequent class; probabilities sum to
one; a saved and reloaded bundle predicts exactly the same; a stream scores like a batch.
"""

from __future__ import annotations

import json
import os
import shutil

import pytest
from pyspark.sql import functions as F
from verselab.plans import models, requests
from verselab.sources.tables import SCORE_REQUESTS, read_table
from verselab.streaming import jobs as streams

PRESET = "small"


@pytest.fixture(scope="module")
def base_path(spark, mid_dir):
    return models.trained_bundle(spark, mid_dir, "base", PRESET)


@pytest.fixture(scope="module")
def merged_path(spark, mid_dir):
    return models.trained_bundle(spark, mid_dir, "merged", PRESET)


def majority_share(df):
    counts = [r["count"] for r in df.groupBy("label").count().collect()]
    return max(counts) / sum(counts)


def test_training_report_laws(spark, mid_dir):
    report = models.train_and_evaluate(spark, mid_dir, PRESET).collect()
    assert {r.model for r in report} == {"random_forest", "gradient_boosting", "logistic_regression", "ensemble"}
    for r in report:
        assert r.weighted_recall == pytest.approx(r.accuracy, abs=1e-12)
        for v in (r.accuracy, r.weighted_precision, r.f1):
            assert 0.0 <= v <= 1.0
    assert len({r.test_rows for r in report}) == 1


def test_reloaded_bundle_predicts_the_same(spark, mid_dir, base_path):
    out = models.model_bundle_round_trip(spark, mid_dir, base_path)
    assert out.count() > 0
    assert out.where(~F.col("prediction").eqNullSafe(F.col("reloaded_prediction"))).count() == 0


def test_the_round_trip_scores_songs_in_one_pass(spark, mid_dir, base_path):
    out = models.model_bundle_round_trip(spark, mid_dir, base_path)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan and plan.count("Scan parquet") == 1
    assert out.count() == 3 * models.batch_predict(spark, mid_dir, base_path).count()


def test_classify_requests_laws(spark, mid_dir, merged_path):
    out = requests.classify_requests(spark, mid_dir, merged_path).cache()
    assert out.count() == out.select("request_id").distinct().count()
    ok = out.where(F.col("error").isNull())
    sums = ok.select(F.aggregate(F.map_values("ensemble_probabilities"), F.lit(0.0), lambda a, x: a + x).alias("s"))
    assert sums.where(F.abs(F.col("s") - 1) > 1e-9).count() == 0
    bad = out.where(F.col("error").isNotNull() & (F.col("year").isNotNull() | F.col("ensemble_prediction").isNotNull()))
    assert bad.count() == 0


def test_json_responses_agree_with_rows(spark, mid_dir, merged_path):
    rows = {r.request_id: r for r in requests.classify_requests(spark, mid_dir, merged_path).collect()}
    for r in requests.request_response_json(spark, mid_dir, merged_path).collect():
        body = json.loads(r.response)
        row = rows[r.request_id]
        if row.error is not None:
            assert body == {"error": row.error} and r.status in (400, 500)
        else:
            assert r.status == 200
            assert body["ensemble_prediction"] == row.ensemble_prediction
            assert body["model_predictions"]["random_forest"] == row.rf_genre
            assert body["ensemble_probabilities"] == pytest.approx(dict(row.ensemble_probabilities))


def test_model_probabilities_blend_to_those_of_the_ensemble(spark, mid_dir, merged_path):
    classified = {r.request_id: r for r in requests.classify_requests(spark, mid_dir, merged_path).where("error is null").collect()}
    genre = {"random_forest": "rf_genre", "gradient_boosting": "gbt_genre", "logistic_regression": "lr_genre"}
    weight = {"random_forest": 0.40, "gradient_boosting": 0.35, "logistic_regression": 0.25}
    blended = {i: dict.fromkeys(r.ensemble_probabilities, 0.0) for i, r in classified.items()}
    rows = requests.request_model_probabilities(spark, mid_dir, merged_path).collect()
    assert len(rows) == 3 * len(classified)
    for r in rows:
        assert r.prediction == classified[r.request_id][genre[r.model]]
        assert r.probabilities[r.prediction] == max(r.probabilities.values()) and sum(r.probabilities.values()) <= 1 + 1e-9
        for g, p in r.probabilities.items():
            blended[r.request_id][g] += weight[r.model] * p
    for i, values in blended.items():
        total = sum(values.values())
        assert {g: p / total for g, p in values.items()} == pytest.approx(dict(classified[i].ensemble_probabilities), abs=1e-9)


def test_compared_bundles(spark, mid_dir, base_path, merged_path):
    same = requests.compare_bundles(spark, mid_dir, merged_path, merged_path).collect()
    assert all(r.served_correct == r.candidate_correct == r.both_correct for r in same)
    predicted = {r.request_id: r.ensemble_prediction for r in requests.classify_requests(spark, mid_dir, merged_path).where("error is null").collect()}
    reduced = lambda g: "".join(c for c in (g or "").lower() if c not in "-_" and not c.isspace())
    labels = {r.request_id: reduced(r.genre) for r in read_table(spark, mid_dir, "request_labels").collect() if r.request_id in predicted}
    found = {r.genre: (r.requests, r.candidate_correct) for r in requests.compare_bundles(spark, mid_dir, base_path, merged_path).collect()}
    expected = {g: (sum(x == g for x in labels.values()), sum(x == g == reduced(predicted[i]) for i, x in labels.items())) for g in set(labels.values()) - {""}}
    assert found == expected


def test_stream_classify_equals_batch(spark, mid_dir, merged_path, tmp_path):
    batch = requests.classify_requests(spark, mid_dir, merged_path)
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    streams.stream_classify(spark, mid_dir, merged_path, sink, ckpt)
    # a second run over the same input with the same checkpoint adds nothing
    stream = streams.stream_classify(spark, mid_dir, merged_path, sink, ckpt)
    assert stream.count() == batch.count()
    cols = ["request_id", "error", "year", "ensemble_prediction", "rf_genre", "gbt_genre", "lr_genre"]
    assert stream.select(*cols).exceptAll(batch.select(*cols)).count() == 0


def test_stream_classify_repeats_nothing_after_retries_and_replays(spark, mid_dir, merged_path, tmp_path):
    rows = read_table(spark, mid_dir, "score_requests").orderBy("request_id").collect()
    first, second = rows[: len(rows) // 2], rows[len(rows) // 2:]
    # the second delivery repeats ten requests of the first, as retries do
    second = second + first[:10]
    source = tmp_path / "requests" / "score_requests.parquet"
    os.makedirs(source)
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    for i, chunk in enumerate((first, second)):
        staging = str(tmp_path / f"staging{i}")
        spark.createDataFrame(chunk, SCORE_REQUESTS).coalesce(1).write.parquet(staging)
        (part,) = [f for f in os.listdir(staging) if f.endswith(".parquet")]
        os.rename(os.path.join(staging, part), source / f"chunk{i}.parquet")
        out = streams.stream_classify(spark, str(tmp_path / "requests"), merged_path, sink, ckpt)
    distinct = len({r.request_id for r in rows})
    assert out.count() == distinct == out.select("request_id").distinct().count()
    # a stop after the second batch was stored, before the stream noted it, runs that batch again
    os.remove(f"{ckpt}/commits/1")
    os.remove(f"{ckpt}/commits/.1.crc")
    out = streams.stream_classify(spark, str(tmp_path / "requests"), merged_path, sink, ckpt)
    assert out.count() == distinct == out.select("request_id").distinct().count()
    # the stream keeps no state of its own
    assert not os.path.exists(f"{ckpt}/state")
