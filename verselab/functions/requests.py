"""Validation of logged scoring requests.

A request arrives either as form fields (``lyrics``, ``year``) on ``/classify`` or as a JSON
body on ``/api/classify``. The two fields of the body are read as VARIANT, which keeps the JSON
type of a value, so a year sent as the number ``2019.5`` (integer part 2019) can be told apart from
the string ``"2019.5"`` (not an integer, so the default).

The parser stops where a value ends and ignores what follows. So the body is parsed as the first of
two list items, the second of which holds the body's digest: only if exactly that one follows was
the body one whole object. No body can hold its own digest.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from verselab.functions.text import integer_text, strip_ws

JSON_ROUTE = "/api/classify"
DEFAULT_YEAR = 2025
INVALID_JSON = "invalid json"
NO_LYRICS = "No lyrics provided"

_NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")
_LISTED = "array<struct<lyrics:variant,year:variant,digest:string>>"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_request(body: str) -> Column:
    """``struct(lyrics, year, digest)`` of a body that is one JSON object, else null.

    Of a repeated key the last value counts; other keys are ignored.
    """
    digest = F.md5(F.col(body))
    listed = F.from_json(F.concat(F.lit("["), F.col(body), F.lit(',{"digest":"'), digest, F.lit('"}]')), _LISTED, _STRICT)
    return F.when((F.size(listed) == 2) & (F.get(listed, F.lit(1))["digest"] == digest), F.get(listed, F.lit(0)))


def request_fields(
    route: str = "route",
    lyrics: str = "lyrics",
    year: str = "year",
    body: str = "body",
    default_year: int = DEFAULT_YEAR,
) -> Column:
    """``struct(error, lyrics, year)`` of a logged request.

    ``error`` is 'invalid json' when a JSON-route body does not parse as an object, else
    'No lyrics provided' when the lyrics are missing, null, not a string, empty or blank,
    else null. ``year`` is the integer of a sign-and-digits text (trimmed), the integer part of
    a JSON number, else ``default_year``.
    """
    request = json_request(body)
    is_json = F.col(route) == F.lit(JSON_ROUTE)
    is_object = request.isNotNull()

    year_type = F.schema_of_variant(request["year"])
    json_lyrics = F.when(F.schema_of_variant(request["lyrics"]) == "STRING", F.variant_get(request["lyrics"], "$", "string"))
    json_year = (
        F.when(year_type == "STRING", integer_text(F.variant_get(request["year"], "$", "string")))
        .when(
            year_type.isin(*_NUMBER_TYPES) | year_type.startswith("DECIMAL"),
            F.try_variant_get(request["year"], "$", "double").try_cast("int"),
        )
    )
    text = F.when(is_json, F.when(is_object, json_lyrics)).otherwise(F.col(lyrics))
    raw_year = F.when(is_json, F.when(is_object, json_year)).otherwise(integer_text(F.col(year)))
    blank = text.isNull() | (strip_ws(text) == F.lit(""))
    error = F.when(is_json & ~is_object, F.lit(INVALID_JSON)).when(blank, F.lit(NO_LYRICS))
    return F.struct(
        error.alias("error"),
        text.alias("lyrics"),
        F.coalesce(raw_year, F.lit(default_year)).alias("year"),
    )
