"""How weeks of requests are compared with the training corpus, on made-up lyrics."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from verselab.plans import drift

SONG = "lyrics string, year int, text_length int"


def test_shares_and_distances_by_hand(spark):
    songs = spark.createDataFrame([("river river stone", 1995, 10), ("river moon", 1999, 60), ("river stone", 2003, 70), ("stone", 2004, 20)], SONG)
    first, second, third = (dt.date(2025, 3, day) for day in (3, 10, 17))
    arrived = spark.createDataFrame(
        [(first, "river moon moon glass", 1990, 0), (first, "", 1991, 49), (second, "stone", -5, 400), (third, "the", 2000, 99), (third, "", 1990, 3)],
        f"week date, {SONG}",
    )
    found = {r.week: tuple(r)[1:] for r in drift.weekly_drift(arrived, songs).collect()}
    # only river and stone are in three songs; half of the songs fall into each length and each decade
    assert found == {first: (2, 0.75, 0.5, 0.5), second: (1, 0.0, 1.0, 1.0), third: (2, None, 0.0, 0.0)}
    without = {r.week: tuple(r)[1:] for r in drift.weekly_drift(arrived, songs.where("false")).collect()}
    assert without == {first: (2, 1.0, None, None), second: (1, 1.0, None, None), third: (2, None, None, None)}
    assert drift.weekly_drift(arrived.where("false"), songs).isEmpty()


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Auckland", "America/Los_Angeles"])
def test_weeks_start_on_monday_in_utc(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        # the last second of a Sunday, the first one of a Monday, and a moment before 1970
        moments = spark.createDataFrame([(1741564799,), (1741564800,), (-1,)], "s long").select("s", F.timestamp_seconds("s").alias("t"))
        found = {r.s: r.week for r in moments.select("s", drift.utc_week("t").cast("string").alias("week")).collect()}
        assert found == {1741564799: "2025-03-03", 1741564800: "2025-03-10", -1: "1969-12-29"}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
