"""Physical-plan properties that matter at scale, read from the planned queries."""

from __future__ import annotations

import re

import pytest

from verselab.plans import corpus, fetched, models, predictions, requests, sampling


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scan_lines(text: str) -> list[str]:
    return [line for line in text.splitlines() if "FileScan parquet" in line]


def test_prepared_corpus_reads_only_core_columns_and_pushes_null_checks(spark, small_dir):
    text = plan(corpus.prepare_corpus(spark, small_dir))
    (scan,) = scan_lines(text)
    assert "dating" not in scan and "topic" not in scan and "lyrics" in scan
    assert "isnotnull(genre" in scan.lower() or "atleastnnonnulls" in scan.lower()


def test_artist_top_n_limits_each_group_before_the_shuffle(spark, small_dir):
    lines = plan(fetched.artist_quota(spark, small_dir)).splitlines()
    partial = [i for i, line in enumerate(lines) if "WindowGroupLimit" in line and "Partial" in line]
    shuffle = [i for i, line in enumerate(lines) if "hashpartitioning(artist_name" in line]
    # the plan prints parents first, so the partial limit below the shuffle comes later
    assert partial and shuffle and partial[0] > shuffle[0]


def test_alignment_is_one_shuffle_without_joins(spark, small_dir):
    text = plan(predictions.align_predictions(spark, small_dir))
    assert len(re.findall(r"hashpartitioning\(song_id", text)) == 1
    assert "Join" not in text
    assert "partial_first" in text


def test_class_plan_is_broadcast_to_the_rows(spark, small_dir):
    text = plan(sampling.undersample(spark, small_dir))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_balancing_scans_once_for_sizes_and_once_for_rows(spark, small_dir):
    assert len(scan_lines(plan(sampling.balance_classes(spark, small_dir)))) == 2


@pytest.mark.parametrize("job", [fetched.min_words_filter, lambda spark, path: fetched.api_songs(fetched._fetched(spark, path))], ids=["min_words_filter", "api_songs"])
def test_strict_cleaner_runs_once_per_row(spark, small_dir, job):
    optimized = job(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("Contributors[^") == 1


def test_scoring_has_no_python_and_only_the_dedup_shuffle(spark, mid_dir):
    text = plan(requests.classify_requests(spark, mid_dir, models.trained_bundle(spark, mid_dir, "merged", "small")))
    assert "EvalPython" not in text and "PythonUDF" not in text
    shuffles = re.findall(r"Exchange (hashpartitioning\([^)]*\)|RoundRobinPartitioning|SinglePartition)", text)
    keyed = [s for s in shuffles if s.startswith("hashpartitioning")]
    assert keyed and all(s.startswith("hashpartitioning(request_id") for s in keyed)
    assert "SinglePartition" not in shuffles
