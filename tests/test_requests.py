"""Request validation: JSON bodies, form fields, years and errors."""

from __future__ import annotations

import pytest

from verselab.functions import requests as R
from verselab.plans.requests import distinct_requests, parsed_requests

SCHEMA = "request_id long, route string, lyrics string, year string, body string"

# made-up requests covering each branch of the rules
ROWS = [
    (1, "/classify", "slow river", " 1999 ", None, None, 1999),
    (2, "/classify", "slow river", "2019.5", None, None, 2025),
    (3, "/classify", "slow river", "soon", None, None, 2025),
    (4, "/classify", "slow river", "0", None, None, 0),
    (5, "/classify", "   ", "1999", None, R.NO_LYRICS, 1999),
    (6, "/classify", None, None, None, R.NO_LYRICS, 2025),
    (7, "/api/classify", None, None, '{"lyrics": "a b", "year": 2019.5}', None, 2019),
    (8, "/api/classify", None, None, '{"lyrics": "a b", "year": "2019.5"}', None, 2025),
    (9, "/api/classify", None, None, '{"lyrics": "a b", "year": null}', None, 2025),
    (10, "/api/classify", None, None, '{"lyrics": "a b"}', None, 2025),
    (11, "/api/classify", None, None, '{"lyrics": "a b", "year": " 1985 ", "extra": [1]}', None, 1985),
    (12, "/api/classify", None, None, '{"lyrics": "a b", "year": 1985', R.INVALID_JSON, 2025),
    (13, "/api/classify", None, None, "[1, 2]", R.INVALID_JSON, 2025),
    (14, "/api/classify", None, None, '{"lyrics": 5, "year": 2000}', R.NO_LYRICS, 2000),
    (15, "/api/classify", None, None, '{"lyrics": "\\u00a0\\t", "year": -3}', R.NO_LYRICS, -3),
    (16, "/api/classify", None, None, '{"lyrics": "x", "year": 99999999999}', None, 2025),
    (17, "/api/classify", None, None, None, R.INVALID_JSON, 2025),
    # made-up bodies with something after or around the object, and one that repeats a key
    (19, "/api/classify", None, None, '{"lyrics": "a b"},0] xyz', R.INVALID_JSON, 2025),
    (20, "/api/classify", None, None, '{"lyrics": "a b"} xyz', R.INVALID_JSON, 2025),
    (21, "/api/classify", None, None, '{"lyrics": "a b"},{"digest": "x"}', R.INVALID_JSON, 2025),
    (22, "/api/classify", None, None, '{"lyrics": "a b"}]', R.INVALID_JSON, 2025),
    (23, "/api/classify", None, None, '{"lyrics": "a b", "year": 1, "year": 1990}', None, 1990),
    (24, "/api/classify", None, None, "{'lyrics': 'a b'}", R.INVALID_JSON, 2025),
    (25, "/api/classify", None, None, '"{}"', R.INVALID_JSON, 2025),
    (26, "/api/classify", None, None, "", R.INVALID_JSON, 2025),
    (27, "/api/classify", None, None, ' {"lyrics": {"a": 1, "a": 2}, "x": {"y": [1, {}]}}\n', R.NO_LYRICS, 2025),
    (28, "/api/classify", None, None, "{}", R.NO_LYRICS, 2025),
    (18, "/classify", "form wins", "2001", '{"lyrics": "ignored"}', None, 2001),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([r[:5] for r in ROWS], SCHEMA)
    return {r.request_id: r for r in parsed_requests(df).collect()}


@pytest.mark.parametrize("row", ROWS, ids=[str(r[0]) for r in ROWS])
def test_request_rules(parsed, row):
    got = parsed[row[0]]
    assert got.error == row[5]
    assert got.year == row[6]


def test_form_route_keeps_form_lyrics(parsed):
    assert parsed[18].text == "form wins"
    assert parsed[7].text == "a b"


def test_retries_collapse_to_one_row(spark):
    rows = [(1, "/classify", "a", "1", None)] * 3 + [(2, "/classify", "b", "2", None)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert distinct_requests(df).count() == 2
