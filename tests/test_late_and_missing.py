"""Late contributions, inputs that lack columns, and request bodies with text after the object."""

from __future__ import annotations

import pytest

from verselab.functions.requests import request_fields
from verselab.plans import corpus
from verselab.sources.tables import read_table, table_path


def test_merge_names_every_missing_column(spark, small_dir, tmp_path):
    for name, lacks in (("lyric_corpus", "genre"), ("contributed_songs", "lyrics")):
        spark.read.parquet(table_path(small_dir, name)).drop(lacks).write.parquet(table_path(str(tmp_path), name))
    with pytest.raises(Exception, match=r"(?s)genre.*lyrics"):
        corpus.merge_corpora(spark, str(tmp_path))


def test_text_after_a_json_body_is_refused(spark):
    # made-up request bodies
    bodies = ['{"lyrics": "a b"}', ' {"lyrics": "a b"} ', '{"lyrics": "a b"} xyz', '{"lyrics": "a b"}, 0', '{"lyrics": "a', "[1]", "", None]
    rows = spark.createDataFrame([(i, "/api/classify", None, None, b) for i, b in enumerate(bodies)], "i int, route string, lyrics string, year string, body string")
    errors = [r.e for r in rows.orderBy("i").select(request_fields()["error"].alias("e")).collect()]
    assert errors == [None, None] + ["invalid json"] * 6
