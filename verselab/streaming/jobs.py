"""Structured Streaming jobs: contribution ingest, running genre counts, request scoring.

Each job reads its table as a file stream with an explicit schema, keeps its progress in a
checkpoint folder, and writes to a sink that gives exactly-once results across restarts:

* contributions are appended through the file sink, whose commit log records which
  micro-batches are already in the table;
* genre counts are kept in the checkpointed state store; every micro-batch replaces the
  result table with the complete counts, so a replayed batch writes the same table again;
* scored requests go to a table keyed by ``request_id``: each micro-batch adds the requests that
  earlier ones have not stored, in a folder of its own that a replay overwrites. A retry repeats
  its whole row, arrival time included, so only the stored ids of the days in the batch are read,
  and no state has to be kept however late a retry comes.

The job functions run the stream until the available input is processed (``availableNow``,
in micro-batches of at most ``max_files_per_trigger`` files when given) and return the sink's
content. Pass the same ``sink_path`` and ``checkpoint_path`` to resume
after a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verselab.functions.requests import INVALID_JSON, NO_LYRICS, request_fields
from verselab.operators import corpus as C
from verselab.plans import models
from verselab.plans import requests as RQ
from verselab.plans.sql_text import trim_sql
from verselab.sources import storage
from verselab.sources.tables import SCHEMAS, table_path

CONTRIBUTION_COLUMNS = [
    "entry_id", "batch_id", "entered_at", "artist_name", "track_name", "genre", "release_date", "lyrics",
]


def read_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a table; a table stored as one file is read through its folder."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(data_dir, name)
    if not storage.is_directory(spark, path):
        folder, _, file_name = path.rpartition("/")
        return reader.option("pathGlobFilter", file_name).parquet(folder)
    return reader.parquet(path)


def _folders(spark: SparkSession, purpose: str, sink_path: str | None, checkpoint_path: str | None) -> tuple[str, str]:
    root = storage.new_folder(spark, purpose) if not (sink_path and checkpoint_path) else None
    return sink_path or f"{root}/sink", checkpoint_path or f"{root}/checkpoint"


def run_available(query) -> None:
    """Wait for an ``availableNow`` query to finish; re-raise its failure if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def contributions_stream(stream: DataFrame) -> DataFrame:
    """Contributed songs with normalised tags and trimmed names."""
    return C.tag_batch(stream).select(*CONTRIBUTION_COLUMNS)


def stream_append_contributions(
    spark: SparkSession,
    data_dir: str,
    sink_path: str | None = None,
    checkpoint_path: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Ingest contributed songs as a stream and append them exactly once to a corpus table."""
    sink, checkpoint = _folders(spark, "contribution-stream", sink_path, checkpoint_path)
    out = contributions_stream(read_stream(spark, data_dir, "contributed_songs", max_files_per_trigger))
    query = (
        out.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    return spark.read.schema(out.schema).parquet(sink).select(*CONTRIBUTION_COLUMNS)


STREAM_APPEND_CONTRIBUTIONS_SQL = f"""
SELECT entry_id, batch_id, CAST(entered_at AS TIMESTAMP) AS entered_at,
       {trim_sql('artist_name')} AS artist_name, {trim_sql('track_name')} AS track_name,
       lower({trim_sql('genre')}) AS genre, release_date, lyrics
FROM contributed_songs
"""


def class_counts_stream(stream: DataFrame) -> DataFrame:
    """Running songs and latest entry time per normalised genre (null genre is its own row)."""
    return C.tag_batch(stream).groupBy("genre").agg(
        F.count(F.lit(1)).alias("songs"), F.max("entered_at").alias("latest_entered_at")
    )


def stream_class_counts(
    spark: SparkSession,
    data_dir: str,
    sink_path: str | None = None,
    checkpoint_path: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep running per-genre counts of streamed contributions in a result table."""
    sink, checkpoint = _folders(spark, "class-count-stream", sink_path, checkpoint_path)
    counts = class_counts_stream(read_stream(spark, data_dir, "contributed_songs", max_files_per_trigger))

    def replace_table(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(sink)

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(replace_table)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    return spark.read.schema(counts.schema).parquet(sink)


STREAM_CLASS_COUNTS_SQL = f"""
SELECT lower({trim_sql('genre')}) AS genre, count(*) AS songs, CAST(max(entered_at) AS TIMESTAMP) AS latest_entered_at
FROM contributed_songs GROUP BY ALL
"""


def request_health(log: DataFrame) -> DataFrame:
    """Requests, retries and refusals per hour and route; ``log`` has a row for each arrival."""
    requests = log.groupBy("request_id", "hour", "route", "error").agg(F.count(F.lit(1)).alias("arrivals"))
    return requests.groupBy("hour", "route").agg(
        F.count(F.lit(1)).alias("requests"), F.sum(F.col("arrivals") - 1).alias("retries"),
        F.count_if(F.col("error") == NO_LYRICS).alias("no_lyrics"), F.count_if(F.col("error") == INVALID_JSON).alias("invalid_json"),
    )


def stream_request_health(
    spark: SparkSession,
    data_dir: str,
    sink_path: str | None = None,
    checkpoint_path: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Requests, retries and refusals of the scoring service per UTC hour and route.

    The stream appends a short row for each arrival exactly once, and the counts are taken from that
    table. So a retry counts as one however late it comes, and no state has to be kept for it.
    """
    sink, checkpoint = _folders(spark, "request-health-stream", sink_path, checkpoint_path)
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("received_at") / 3600) * 3600)
    log = read_stream(spark, data_dir, "score_requests", max_files_per_trigger).select(
        "request_id", hour.alias("hour"), "route", request_fields()["error"].alias("error")
    )
    query = (
        log.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    return request_health(spark.read.schema(log.schema).parquet(sink))


STREAM_REQUEST_HEALTH_SQL = f"""
SELECT date_trunc('hour', CAST(s.received_at AS TIMESTAMP)) AS hour, s.route, count(DISTINCT request_id) AS requests,
       count(*) - count(DISTINCT request_id) AS retries,
       count(DISTINCT request_id) FILTER (WHERE error = 'No lyrics provided') AS no_lyrics,
       count(DISTINCT request_id) FILTER (WHERE error = 'invalid json') AS invalid_json
FROM score_requests s JOIN ({RQ.REQUEST_FIELDS_SQL}) USING (request_id) GROUP BY 1, 2
"""


CLASSIFIED_SCHEMA = (
    "request_id long, error string, year int, ensemble_prediction string, ensemble_probabilities map<string,double>, "
    "rf_genre string, gbt_genre string, lr_genre string, batch long, day date"
)


def add_requests(classified: DataFrame, batch_id: int, sink: str) -> None:
    """Add one micro-batch of scored requests, with their ``day``, to the table at ``sink``.

    Requests that an earlier batch has stored are left out.
    """
    spark = classified.sparkSession
    if batch_id and storage.path_exists(spark, sink):
        days = [r["day"] for r in classified.select("day").distinct().collect()]
        stored = spark.read.schema(CLASSIFIED_SCHEMA).parquet(sink).where((F.col("batch") < batch_id) & F.col("day").isin(days))
        classified = classified.join(stored.select("request_id"), "request_id", "left_anti")
    classified.write.mode("overwrite").partitionBy("day").parquet(f"{sink}/batch={batch_id}")


def stream_classify(
    spark: SparkSession,
    data_dir: str,
    bundle_path: str,
    sink_path: str | None = None,
    checkpoint_path: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Classify logged requests as a stream into a table with one row per request id.

    The bundle at ``bundle_path`` is loaded once per run; without it, or without one of its models,
    nothing is read.
    """
    bundle = models.GenreBundle.load(bundle_path)
    sink, checkpoint = _folders(spark, "classify-stream", sink_path, checkpoint_path)

    def add(batch: DataFrame, batch_id: int) -> None:
        # days since 1970 in UTC, whatever the session's time zone
        day = F.date_from_unix_date(F.floor(F.coalesce(F.unix_seconds("received_at"), F.lit(0)) / 86400).cast("int"))
        requests = RQ.distinct_requests(batch).withColumn("day", day)
        add_requests(RQ.classify_parsed(RQ.parsed_requests(requests, carry=("day",)), bundle, ("day",)), batch_id, sink)

    query = (
        read_stream(spark, data_dir, "score_requests", max_files_per_trigger)
        .writeStream.foreachBatch(add)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    return spark.read.schema(CLASSIFIED_SCHEMA).parquet(sink).select(*RQ.CLASSIFY_COLUMNS)
