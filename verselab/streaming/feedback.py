"""New training songs from real use: requests whose true genre listeners gave later.

Requests and labels arrive as two streams, in any order and any time apart. Waiting for the other
half in the stream's state would keep every request there forever, so both are appended to a table,
and each micro-batch settles the ids that it touches: those of which both halves are now in the table.
Settled ids are looked up before a song is added, so a replayed micro-batch adds only what is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verselab.plans import requests as RQ
from verselab.plans.sql_text import WS_RE2
from verselab.sources import storage
from verselab.sources.tables import read_table
from verselab.streaming.jobs import _folders, read_stream, run_available

UNKNOWN_GENRE = "unknown genre"
ARRIVED_SCHEMA = "request_id long, labelled boolean, label string, error string, lyrics string, year int"
FEEDBACK_COLUMNS = ["request_id", "genre", "lyrics", "year", "reason"]
FEEDBACK_SCHEMA = "request_id long, genre string, lyrics string, year int, reason string, kept boolean"


def arrivals(requests: DataFrame, labels: DataFrame) -> DataFrame:
    """Requests and listeners' labels as rows of one table; a label's genre is in reduced form."""
    valid = F.col("error").isNull()
    asked = RQ.parsed_requests(requests).select(
        "request_id", F.lit(False).alias("labelled"), F.lit(None).cast("string").alias("label"), "error",
        F.when(valid, F.col("text")).alias("lyrics"), F.when(valid, F.col("year")).alias("year"),
    )
    told = labels.select("request_id", F.lit(True).alias("labelled"), RQ.reduced_genre("genre").alias("label"))
    return asked.unionByName(told, allowMissingColumns=True)


def labelled_songs(arrived: DataFrame, class_labels: DataFrame) -> DataFrame:
    """A song for each request that has a label, with the reason why it cannot be trained on (null: kept)."""
    names = class_labels.groupBy(RQ.reduced_genre("genre").alias("label")).agg(F.min(F.struct("label_id", "genre"))["genre"].alias("genre"))
    requests = arrived.where("not labelled").select("request_id", "error", "lyrics", "year")
    both = arrived.where("labelled").select("request_id", "label").join(requests, "request_id").dropDuplicates(["request_id"])
    reason = F.coalesce("error", F.when(F.col("genre").isNull(), UNKNOWN_GENRE))
    return both.join(names, "label", "left").withColumn("reason", reason).select(*FEEDBACK_COLUMNS)


def add_feedback(batch: DataFrame, class_labels: DataFrame, sink: str) -> None:
    """Store one micro-batch of ``arrivals`` and add the songs that it completes to ``sink``/songs."""
    spark = batch.sparkSession
    batch.write.mode("append").parquet(f"{sink}/arrived")
    touched = batch.select("request_id").distinct()
    # ids rise with time, so their range lets the scan skip most of what arrived long ago
    low, high = batch.agg(F.min("request_id"), F.max("request_id")).first()
    arrived = spark.read.schema(ARRIVED_SCHEMA).parquet(f"{sink}/arrived").where(F.col("request_id").between(low, high))
    if storage.path_exists(spark, f"{sink}/songs"):
        settled = spark.read.schema(FEEDBACK_SCHEMA).parquet(f"{sink}/songs").where(F.col("request_id").between(low, high))
        touched = touched.join(settled, "request_id", "left_anti")
    songs = labelled_songs(arrived.join(touched, "request_id", "left_semi"), class_labels)
    songs.withColumn("kept", F.col("reason").isNull()).write.mode("append").partitionBy("kept").parquet(f"{sink}/songs")


def stream_feedback_songs(
    spark: SparkSession,
    data_dir: str,
    sink_path: str | None = None,
    checkpoint_path: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Turn requests that listeners labelled into training songs, each added once.

    ``songs`` under the sink has the new training songs in its partition ``kept=true`` and those set
    aside, with their reason, in ``kept=false``. Gives both.
    """
    sink, checkpoint = _folders(spark, "feedback-stream", sink_path, checkpoint_path)
    requests, labels = (read_stream(spark, data_dir, name, max_files_per_trigger) for name in ("score_requests", "request_labels"))
    class_labels = read_table(spark, data_dir, "class_labels")
    query = (
        arrivals(requests, labels).writeStream.foreachBatch(lambda batch, _: add_feedback(batch, class_labels, sink))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    return spark.read.schema(FEEDBACK_SCHEMA).parquet(f"{sink}/songs").select(*FEEDBACK_COLUMNS)


_REDUCED_SQL = f"nullif(regexp_replace(lower(genre), '[{WS_RE2}_-]', '', 'g'), '')"
STREAM_FEEDBACK_SONGS_SQL = f"""
WITH names AS (SELECT {_REDUCED_SQL} AS label, arg_min(genre, label_id) AS genre FROM class_labels GROUP BY 1),
told AS (SELECT request_id, {_REDUCED_SQL} AS label FROM request_labels)
SELECT request_id, n.genre, CASE WHEN error IS NULL THEN text END AS lyrics, CASE WHEN error IS NULL THEN year END AS year,
       coalesce(error, CASE WHEN n.genre IS NULL THEN '{UNKNOWN_GENRE}' END) AS reason
FROM told JOIN ({RQ.REQUEST_FIELDS_SQL}) USING (request_id) LEFT JOIN names n USING (label)
"""
