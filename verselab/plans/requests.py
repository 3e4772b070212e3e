"""Jobs over the scoring request log: validation, request framing and batch classification.

A retried request repeats its whole row, so requests are made distinct by ``request_id``
before anything else. Scoring then needs no other row: the plan after the dedup is a chain of
row-wise transformations with the model bundle loaded once per job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verselab.functions import probabilities as P
from verselab.functions import requests as R
from verselab.functions import text
from verselab.ml.bundle import MODEL_NAMES, GenreBundle
from verselab.plans import models
from verselab.plans.sql_text import integer_text_sql, trim_sql, word_count_sql
from verselab.sources.tables import read_table

CLASSIFY_COLUMNS = [
    "request_id", "error", "year", "ensemble_prediction", "ensemble_probabilities", "rf_genre", "gbt_genre", "lr_genre",
]


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request id; a retry is an exact copy of its original row."""
    return requests.dropDuplicates(["request_id"])


def parsed_requests(requests: DataFrame, default_year: int = R.DEFAULT_YEAR, carry: tuple[str, ...] = ()) -> DataFrame:
    """``error``, ``text`` (the lyrics to score) and ``year`` (int) of each request, and the columns in ``carry``."""
    fields = R.request_fields(default_year=default_year)
    return requests.withColumn("_req", fields).select(
        "request_id",
        F.col("_req.error").alias("error"),
        F.col("_req.lyrics").alias("text"),
        F.col("_req.year").alias("year"),
        *carry,
    )


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_requests(read_table(spark, data_dir, "score_requests"))


def default_year(spark: SparkSession, data_dir: str, default: int = R.DEFAULT_YEAR) -> DataFrame:
    """Integer year of each distinct request, the default when missing or not an integer."""
    return parsed_requests(_requests(spark, data_dir), default).select("request_id", "year")


_RAW_YEAR_SQL = f"""CASE
  WHEN route <> '/api/classify' THEN {integer_text_sql('year')}
  WHEN json_type(j, '$.year') = 'VARCHAR' THEN {integer_text_sql("json_extract_string(j, '$.year')")}
  WHEN json_type(j, '$.year') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    THEN TRY_CAST(trunc(TRY_CAST(json_extract(j, '$.year') AS DOUBLE)) AS INTEGER)
END"""
_LYRICS_SQL = """CASE
  WHEN route <> '/api/classify' THEN lyrics
  WHEN json_type(j, '$.lyrics') = 'VARCHAR' THEN json_extract_string(j, '$.lyrics')
END"""
# j is the body when it parses as a JSON object, else null
REQUEST_FIELDS_SQL = f"""
WITH d AS (SELECT DISTINCT ON (request_id) * FROM score_requests),
v AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS valid_body FROM d),
o AS (SELECT *, CASE WHEN json_type(valid_body) = 'OBJECT' THEN valid_body END AS j FROM v),
t AS (SELECT request_id, route, j, ({_LYRICS_SQL}) AS text, coalesce(({_RAW_YEAR_SQL}), 2025) AS year FROM o)
SELECT request_id, text, year,
       CASE WHEN route = '/api/classify' AND j IS NULL THEN 'invalid json'
            WHEN text IS NULL OR {trim_sql('text')} = '' THEN 'No lyrics provided'
       END AS error
FROM t
"""
DEFAULT_YEAR_SQL = f"SELECT request_id, year FROM ({REQUEST_FIELDS_SQL})"


def reject_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each distinct request is refused for missing or blank lyrics."""
    p = parsed_requests(_requests(spark, data_dir))
    blank = text.is_blank("text")
    return p.select(
        "request_id", blank.alias("rejected"), F.when(blank, F.lit(R.NO_LYRICS)).alias("reason")
    )


REJECT_BLANK_SQL = f"""
SELECT request_id, (text IS NULL OR {trim_sql('text')} = '') AS rejected,
       CASE WHEN text IS NULL OR {trim_sql('text')} = '' THEN 'No lyrics provided' END AS reason
FROM ({REQUEST_FIELDS_SQL})
"""


def framed_requests(parsed: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Valid requests shaped like prepared training rows, and the columns in ``carry``."""
    valid = parsed.where(F.col("error").isNull())
    return valid.select(
        "request_id",
        F.lit(None).cast("string").alias("artist_name"),
        F.lit(None).cast("string").alias("track_name"),
        F.col("year").cast("string").alias("release_date"),
        F.lit("unknown").alias("genre"),
        F.col("text").alias("lyrics"),
        "year",
        text.word_count("text").alias("text_length"),
        *carry,
    )


def request_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid distinct request as a training-shaped row."""
    return framed_requests(parsed_requests(_requests(spark, data_dir)))


REQUEST_FRAME_SQL = f"""
SELECT request_id, CAST(NULL AS VARCHAR) AS artist_name, CAST(NULL AS VARCHAR) AS track_name,
       CAST(year AS VARCHAR) AS release_date, 'unknown' AS genre, text AS lyrics, year,
       CAST({word_count_sql('text')} AS INTEGER) AS text_length
FROM ({REQUEST_FIELDS_SQL}) WHERE error IS NULL
"""


def classify_parsed(parsed: DataFrame, bundle: GenreBundle, carry: tuple[str, ...] = ()) -> DataFrame:
    """Scores parsed requests in one pass; a request with an error gets only its error.

    Rejected requests are scored on empty text and their results nulled afterwards, which
    keeps the plan a single row-wise chain instead of a union of two branches.
    """
    rows = parsed.select("request_id", "error", "year", F.coalesce("text", F.lit("")).alias("lyrics"), *carry)
    scored = bundle.score(rows)
    ok = F.col("error").isNull()
    results = models.ensemble_columns(bundle)
    return scored.select(
        "request_id",
        "error",
        F.when(ok, F.col("year")).alias("year"),
        *[F.when(ok, v).alias(k) for k, v in results.items()],
        *carry,
    )


def classify_requests(spark: SparkSession, data_dir: str, bundle_path: str) -> DataFrame:
    """Vote, blended probabilities and per-model genres for each distinct logged request."""
    return classify_parsed(parsed_requests(_requests(spark, data_dir)), GenreBundle.load(bundle_path))


def request_model_probabilities(spark: SparkSession, data_dir: str, bundle_path: str) -> DataFrame:
    """Each model's genre and its probability for each genre, for every valid distinct request.

    The boosted trees have no probabilities; their winner gets 1. The class for unseen genres is left
    out, so a model's values may sum to less than 1.
    """
    bundle = GenreBundle.load(bundle_path)
    valid = parsed_requests(_requests(spark, data_dir)).where("error is null")
    scored = bundle.score(valid.select("request_id", "year", F.col("text").alias("lyrics")))
    names, k = F.array(*map(F.lit, bundle.labels)), bundle.num_classes
    values = {"rf": F.col("rf_probability"), "gbt": P.one_hot(F.col("gbt_prediction"), k), "lr": F.col("lr_probability")}
    found = [
        F.struct(F.lit(model).alias("model"), F.get(names, F.col(f"{short}_prediction").cast("int")).alias("prediction"), F.map_from_arrays(names, F.slice(own, 1, k)).alias("probabilities"))
        for model, (short, own) in zip(MODEL_NAMES, values.items())
    ]
    return scored.select("request_id", F.inline(F.array(*found)))


def reduced_genre(genre: str) -> Column:
    """A genre without case, whitespace, hyphens and underscores, so that spellings compare equal; null if nothing is left."""
    return F.nullif(F.regexp_replace(F.lower(genre), f"[{text.WS}_-]", ""), F.lit(""))


def compare_bundles(spark: SparkSession, data_dir: str, served_path: str, candidate_path: str) -> DataFrame:
    """How many listener-labelled requests the served and a candidate bundle get right, per genre.

    Requests with an error or without a usable label are left out.
    """
    bundles = {"served": GenreBundle.load(served_path), "candidate": GenreBundle.load(candidate_path)}
    labels = read_table(spark, data_dir, "request_labels").select("request_id", reduced_genre("genre").alias("_label")).where("_label is not null")
    rows = parsed_requests(_requests(spark, data_dir)).where("error is null").join(labels, "request_id")
    rows = rows.select(F.col("_label").alias("label_genre"), "year", F.col("text").alias("lyrics"))
    for name, bundle in bundles.items():
        vote = models.ensemble_columns(bundle)["ensemble_prediction"]
        rows = bundle.score(rows).withColumn("_vote", vote).withColumn(name, F.coalesce(reduced_genre("_vote") == F.col("label_genre"), F.lit(False)))
        rows = rows.select("label_genre", "year", "lyrics", *[n for n in bundles if n in rows.columns])
    return rows.groupBy(F.col("label_genre").alias("genre")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if("served").alias("served_correct"),
        F.count_if("candidate").alias("candidate_correct"), F.count_if(F.col("served") & F.col("candidate")).alias("both_correct"),
    )


def response_json(classified: DataFrame) -> DataFrame:
    """The service's JSON response and status code for each classified request."""
    body = F.to_json(
        F.struct(
            F.col("ensemble_prediction"),
            F.col("ensemble_probabilities"),
            F.struct(
                F.col("rf_genre").alias("random_forest"),
                F.col("gbt_genre").alias("gradient_boosting"),
                F.col("lr_genre").alias("logistic_regression"),
            ).alias("model_predictions"),
        )
    )
    status = F.when(F.col("error") == R.INVALID_JSON, F.lit(500)).when(F.col("error").isNotNull(), F.lit(400)).otherwise(F.lit(200))
    response = F.when(F.col("error").isNotNull(), F.to_json(F.struct(F.col("error")))).otherwise(body)
    return classified.select("request_id", status.cast("int").alias("status"), response.alias("response"))


def request_response_json(spark: SparkSession, data_dir: str, bundle_path: str) -> DataFrame:
    """Status code and JSON response for each distinct logged request."""
    return response_json(classify_requests(spark, data_dir, bundle_path))
