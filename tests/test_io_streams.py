"""Sinks and streams: exact CSV copies, partitioned splits, idempotent appends, restarts."""

from __future__ import annotations

import os
import shutil

from verselab.plans import corpus, fetched, sampling
from verselab.sources import csv_io
from verselab.sources.tables import CONTRIBUTED_SONGS
from verselab.streaming import jobs as streams

# made-up strings chosen to break naive CSV handling
AWKWARD = [
    (1, "a,b"),
    (2, 'say "hi"\nnext'),
    (3, ""),
    (4, None),
    (5, "  lead and trail  "),
    (6, "back\\slash\\"),
    (7, "cr\r\nlf\ttab"),
    (8, "\\N"),
    (9, '"'),
    (10, "é 한 दिल"),
    (11, " "),
    (12, "\x00"),
    (13, "\x00\x00"),
    (14, "a\x00"),
]


def test_csv_round_trip_keeps_every_value(spark, tmp_path):
    df = spark.createDataFrame(AWKWARD, "id long, t string")
    path = str(tmp_path / "csv")
    csv_io.write_csv(df, path)
    back = dict((r.id, r.t) for r in csv_io.read_csv(spark, path, "id long, t string").collect())
    assert back == dict(AWKWARD)


def test_csv_round_trip_job_equals_source(spark, small_dir):
    got = corpus.csv_round_trip(spark, small_dir)
    src = corpus.project_core(spark, small_dir)
    assert got.exceptAll(src).count() == 0 and src.exceptAll(got).count() == 0


def test_merge_corpora_fails_naming_every_missing_column(spark, small_dir):
    from verselab.operators.corpus import MissingColumnsError, merge_corpora
    from verselab.sources.tables import read_table

    base = read_table(spark, small_dir, "lyric_corpus")
    fetched = read_table(spark, small_dir, "fetched_songs")
    try:
        merge_corpora(base, fetched, contributed_name="fetched_songs")
    except MissingColumnsError as err:
        assert "track_name" in str(err) and "genre" in str(err)
    else:
        raise AssertionError("expected a missing-columns error")


def test_write_splits_partitions_by_split(spark, small_dir, tmp_path):
    path = str(tmp_path / "splits")
    got = sampling.write_splits(spark, small_dir, path)
    assert sorted(d for d in os.listdir(path) if d.startswith("split=")) == ["split=test", "split=train"]
    expected = sampling.train_test_split(spark, small_dir)
    assert got.exceptAll(expected).count() == 0 and got.count() == expected.count()


def contributed(spark, small_dir):
    from verselab.sources.tables import read_table

    return read_table(spark, small_dir, "contributed_songs")


def stream_source(tmp_path, spark, small_dir, parts):
    """Copies the contributed table into a folder as separate files, ``parts`` at a time."""
    src = str(tmp_path / "source")
    os.makedirs(src, exist_ok=True)
    rows = contributed(spark, small_dir).orderBy("entry_id").collect()
    chunks = [rows[i::parts] for i in range(parts)]
    return src, chunks


def write_chunk(spark, src, i, chunk):
    """Adds one Parquet file holding ``chunk`` to the stream's source folder."""
    staging = f"{src}-staging-{i}"
    spark.createDataFrame(chunk, CONTRIBUTED_SONGS).coalesce(1).write.mode("overwrite").parquet(staging)
    (part,) = [f for f in os.listdir(staging) if f.endswith(".parquet")]
    shutil.move(os.path.join(staging, part), os.path.join(src, f"chunk-{i}.parquet"))


def test_prepare_reports_row_counts_from_the_same_pass(spark, small_dir):
    obs = {}
    rows = corpus.prepare_corpus(spark, small_dir, observations=obs).count()
    from verselab.sources.tables import read_table

    assert obs["cleaned"].get["rows"] == rows
    assert obs["loaded"].get["rows"] == read_table(spark, small_dir, "lyric_corpus").count()


def test_command_line_runs_a_job_to_parquet(spark, small_dir, tmp_path):
    from verselab.__main__ import available_jobs, main

    assert {"class_distribution", "train_and_evaluate", "stream_classify"} <= set(available_jobs())
    out = str(tmp_path / "out")
    assert main(["class_distribution", small_dir, out]) == 0
    assert spark.read.parquet(out).count() == corpus.class_distribution(spark, small_dir).count()


def test_merge_writes_its_report(spark, small_dir, tmp_path):
    merged = corpus.merge_corpora(spark, small_dir, str(tmp_path / "merged"), str(tmp_path / "report"))
    report = {r.stage: r for r in spark.read.parquet(str(tmp_path / "report")).collect()}
    assert report["merged"].rows == report["lyric_corpus"].rows + report["contributed_songs"].rows == merged.count()
    assert [report[s].columns for s in ("lyric_corpus", "contributed_songs", "merged")] == [31, 9, 5]
    nulls = {r.column_name: r.nulls for r in corpus.null_profile(spark, small_dir).collect()}
    assert report["merged"].nulls == nulls and report["lyric_corpus"].nulls is None


def test_collected_songs_come_with_a_summary(spark, small_dir, tmp_path):
    rows = fetched.collect_artist_songs(spark, small_dir, str(tmp_path / "summary"))
    summary = spark.read.parquet(str(tmp_path / "summary")).first()
    assert summary.songs == rows.count()
    assert summary.artists == rows.select("artist_name").distinct().count()
