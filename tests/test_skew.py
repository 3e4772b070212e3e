"""Results stay exact when one key holds a third of all rows (checked by brute force in pandas)."""

from __future__ import annotations

from pyspark.sql import functions as F

from verselab.operators import corpus as C
from verselab.plans import fetched
from verselab.sources.tables import read_table

HOT = "Hot Compilation Artist"  # made-up artist name for the test


def skewed_fetches(spark, mid_dir):
    # every third row is moved to one artist, so that artist holds a third of the table
    df = read_table(spark, mid_dir, "fetched_songs")
    return df.withColumn("artist_name", F.when(F.col("fetch_id") % 3 == 0, F.lit(HOT)).otherwise(F.col("artist_name")))


def test_top_n_per_artist_under_skew(spark, mid_dir):
    df = skewed_fetches(spark, mid_dir)
    got = fetched.top_per_artist(df, 25).select("fetch_id", "position").toPandas()
    pdf = df.select("fetch_id", "artist_name", "pageviews").toPandas()
    pdf["missing"] = pdf["pageviews"].isna()
    pdf["neg"] = -pdf["pageviews"].fillna(0)
    pdf = pdf.sort_values(["artist_name", "missing", "neg", "fetch_id"])
    pdf["position"] = pdf.groupby("artist_name").cumcount() + 1
    expected = pdf[pdf["position"] <= 25][["fetch_id", "position"]]
    assert sorted(map(tuple, got.values.tolist())) == sorted(map(tuple, expected.values.tolist()))
    assert (df.where(F.col("artist_name") == HOT).count()) > 25


def test_first_row_per_key_under_skew(spark, mid_dir):
    df = skewed_fetches(spark, mid_dir).select("fetch_id", "artist_name", "pageviews")
    got = C.first_per_key(df, ["artist_name"], [F.col("fetch_id")], count_as="copies").toPandas()
    pdf = df.toPandas()
    expected = pdf.sort_values("fetch_id").groupby("artist_name", dropna=False).agg(
        fetch_id=("fetch_id", "first"), copies=("fetch_id", "size")
    )
    got_map = {r.artist_name: (r.fetch_id, r.copies) for r in got.itertuples()}
    assert got_map == {k: (v.fetch_id, v.copies) for k, v in expected.iterrows()}
