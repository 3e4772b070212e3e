"""Songs from labelled requests: any order of arrival, retries, stops and replays, on made-up requests."""

from __future__ import annotations

import pytest

from verselab.sources.tables import SCHEMAS
from verselab.streaming import feedback


@pytest.fixture
def send(spark, tmp_path):
    """Add a file of rows to a table, leaving out a table's last columns."""

    def write(table: str, *rows: tuple) -> None:
        schema = SCHEMAS[table]
        full = [row + (None,) * (len(schema) - len(row)) for row in rows]
        spark.createDataFrame(full, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{table}.parquet")

    write("class_labels", (1.0, "K-pop"), (0.0, "pop"), (2.0, "k pop"))
    return write


def test_halves_meet_in_any_order_and_once(spark, send, tmp_path):
    def run() -> dict:
        rows = feedback.stream_feedback_songs(spark, str(tmp_path), f"{tmp_path}/sink", f"{tmp_path}/checkpoint").collect()
        assert len({r.request_id for r in rows}) == len(rows)
        return {r.request_id: tuple(r)[1:] for r in rows}

    first = (1, None, "/classify", "la la", "1999")
    send("score_requests", first, first, (2, None, "/classify", " "), (3, None, "/classify", "never labelled"))
    send("request_labels", (4, "Pop"), (9, "pop"))
    assert run() == {}
    send("score_requests", (4, None, "/classify", "la la"), (5, None, "/api/classify", None, None, '{"lyrics": "oh"}'))
    send("request_labels", (1, "K POP"), (2, "pop"))
    settled = {1: ("K-pop", "la la", 1999, None), 2: ("pop", None, None, "No lyrics provided"), 4: ("pop", "la la", 2025, None)}
    assert run() == settled
    # a late retry adds nothing; labels that name no genre set the song aside
    send("score_requests", first)
    send("request_labels", (5, " -_"))
    assert run() == settled | {5: (None, "oh", 2025, "unknown genre")}
    assert run() == settled | {5: (None, "oh", 2025, "unknown genre")}
    assert spark.read.parquet(f"{tmp_path}/sink/songs").where("reason is null").count() == 2


def test_a_replayed_batch_adds_only_what_is_missing(spark, send, tmp_path):
    send("score_requests", (1, None, "/classify", "la"), (2, None, "/classify", "oh"))
    send("request_labels", (1, "pop"), (2, "pop"))
    requests, labels, names = (spark.read.parquet(f"{tmp_path}/{t}.parquet") for t in ("score_requests", "request_labels", "class_labels"))
    sink = f"{tmp_path}/sink"
    # the first attempt stopped after one of its two songs
    feedback.add_feedback(feedback.arrivals(requests.where("request_id = 1"), labels), names, sink)
    feedback.add_feedback(feedback.arrivals(requests, labels), names, sink)
    feedback.add_feedback(feedback.arrivals(requests, labels), names, sink)
    assert sorted(r.request_id for r in spark.read.parquet(f"{sink}/songs").collect()) == [1, 2]
