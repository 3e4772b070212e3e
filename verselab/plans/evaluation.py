"""Jobs that ask how far the stored predictions can be trusted, and how to blend them better."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verselab.functions import probabilities as P
from verselab.operators import ensemble as E
from verselab.plans.corpus import prepared_corpus
from verselab.plans.predictions import ALIGNED_SQL, ALIGNED_VECTORS_SQL, NORMALIZED_SQL
from verselab.plans.sql_text import PREPARED_SQL
from verselab.sources.tables import read_table

TIE = 1e-9
VOTERS = {
    "random_forest": "rf_prediction", "gradient_boosting": "gbt_prediction",
    "logistic_regression": "lr_prediction", "ensemble": "vote",
}


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the genre shown to a user is right, by the probability shown with it, in tenths."""
    k = len(E.label_names(read_table(spark, data_dir, "class_labels")))
    aligned = E.align(read_table(spark, data_dir, "stored_predictions"), with_vectors=True)
    blended = E.with_vote(E.blended(aligned, k)).withColumn("probabilities", P.normalize("blended"))
    shown = blended.select(
        F.get("probabilities", F.col("vote").cast("int")).alias("p"), (F.col("vote") == F.col("label")).alias("right")
    ).where("p is not null")
    # a probability just below a tenth is that tenth after rounding errors
    tenth = F.least(F.lit(9), F.floor((F.col("p") + TIE) * 10)).cast("int")
    return shown.groupBy(tenth.alias("bin")).agg(
        F.count(F.lit(1)).alias("songs"), F.avg("p").alias("mean_probability"), F.avg(F.col("right").cast("int")).alias("accuracy")
    )


PROBABILITY_CALIBRATION_SQL = f"""
WITH s AS (SELECT probabilities[CAST(vote AS INTEGER) + 1] AS p, vote = label AS correct FROM ({NORMALIZED_SQL}))
SELECT CAST(least(9, floor((p + {TIE}) * 10)) AS INTEGER) AS bin, count(*) AS songs, avg(p) AS mean_probability,
       avg(CAST(correct AS INTEGER)) AS accuracy
FROM s WHERE p IS NOT NULL GROUP BY 1
"""


def artist_leakage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy on held-out songs whose artist was also trained on, and on the others.

    Held-out songs are those that all three models scored; training songs have no stored
    prediction at all. One row for each model and one for the vote, also without songs.
    """
    stored = read_table(spark, data_dir, "stored_predictions")
    songs = prepared_corpus(spark, data_dir).select("song_id", "artist_name")
    trained = songs.join(stored.select("song_id").distinct(), "song_id", "left_anti")
    artists = trained.select("artist_name").distinct().withColumn("leaked", F.lit(True))
    tested = songs.join(E.with_vote(E.align(stored)), "song_id").join(artists, "artist_name", "left")
    leaked = F.coalesce("leaked", F.lit(False))

    def accuracy(column: str, among: Column) -> Column:
        return F.avg(F.when(among, (F.col(column) == F.col("label")).cast("int")))

    totals = tested.agg(
        F.count(F.lit(1)).alias("test_songs"), F.count_if(leaked).alias("leaked_songs"),
        F.array(*[
            F.struct(F.lit(m).alias("model"), accuracy(c, leaked).alias("leaked_accuracy"), accuracy(c, ~leaked).alias("other_accuracy"))
            for m, c in VOTERS.items()
        ]).alias("models"),
    )
    share = F.try_divide(F.col("leaked_songs"), F.col("test_songs")).alias("leaked_share")
    return totals.select("test_songs", "leaked_songs", share, F.inline("models")).select(
        "model", "test_songs", "leaked_songs", "leaked_share", "leaked_accuracy", "other_accuracy"
    )


_VOTED_SQL = f"SELECT *, CASE WHEN gbt_prediction = lr_prediction THEN gbt_prediction ELSE rf_prediction END AS vote FROM ({ALIGNED_SQL})"
ARTIST_LEAKAGE_REPORT_SQL = f"""
WITH p AS ({PREPARED_SQL}),
trained AS (SELECT DISTINCT artist_name FROM p WHERE song_id NOT IN (SELECT song_id FROM stored_predictions)),
t AS (SELECT v.*, p.artist_name IN (SELECT artist_name FROM trained) AS leaked FROM ({_VOTED_SQL}) v JOIN p USING (song_id)),
m AS ({' UNION ALL '.join(f"SELECT '{m}' AS model, leaked, CAST({c} = label AS INTEGER) AS correct FROM t" for m, c in VOTERS.items())})
SELECT model, count(*) AS test_songs, count(*) FILTER (WHERE leaked) AS leaked_songs,
       count(*) FILTER (WHERE leaked) / count(*) AS leaked_share,
       avg(correct) FILTER (WHERE leaked) AS leaked_accuracy, avg(correct) FILTER (WHERE NOT leaked) AS other_accuracy
FROM m GROUP BY model
"""


def tune_blend_weights(spark: SparkSession, data_dir: str, step: int = 5) -> DataFrame:
    """Hold-out accuracy of the top blended genre for every split of 100 percent among the models.

    Percentages are multiples of ``step``. Each song is tried with all splits in its own row, and only
    counts per split are shuffled. Values within 1e-9 of the highest tie; the lowest class id wins.
    """
    k = len(E.label_names(read_table(spark, data_dir, "class_labels")))
    aligned = E.align(read_table(spark, data_dir, "stored_predictions"), with_vectors=True)

    def with_splits(rows: DataFrame) -> DataFrame:
        first = rows.withColumn("rf_percent", F.explode(F.sequence(F.lit(0), F.lit(100), F.lit(step))))
        second = first.withColumn("gbt_percent", F.explode(F.sequence(F.lit(0), 100 - F.col("rf_percent"), F.lit(step))))
        return second.withColumn("lr_percent", 100 - F.col("rf_percent") - F.col("gbt_percent"))

    split = ["rf_percent", "gbt_percent", "lr_percent"]
    vectors = [F.col("rf_probability"), P.one_hot("gbt_prediction", k), F.col("lr_probability")]
    tried = with_splits(aligned).select(*split, "label", P.blend(vectors, [F.col(c) / 100 for c in split], k).alias("blended"))
    highest = tried.withColumn("_highest", F.array_max("blended") - TIE)
    top = F.array_position(F.transform("blended", lambda x: x >= F.col("_highest")), True) - 1
    counts = highest.groupBy(*split).agg(F.count(F.lit(1)).alias("songs"), F.count_if(top == F.col("label")).alias("correct"))
    every = with_splits(spark.range(1)).select(*split).join(counts, split, "left").fillna(0, ["songs", "correct"])
    # the window runs over one row for each split
    best_first = Window.orderBy(F.desc("correct"), F.desc("rf_percent"), F.desc("gbt_percent"))
    return every.select(
        *split, "songs", "correct", F.try_divide(F.col("correct"), F.col("songs")).alias("accuracy"),
        F.row_number().over(best_first).alias("rank"),
    )


TUNE_BLEND_WEIGHTS_SQL = f"""
WITH w AS (SELECT CAST(5 * r AS INTEGER) AS rf_percent, CAST(5 * g AS INTEGER) AS gbt_percent,
                  CAST(100 - 5 * r - 5 * g AS INTEGER) AS lr_percent
           FROM range(0, 21) a(r), range(0, 21) b(g) WHERE r + g <= 20),
v AS (SELECT rf_percent, gbt_percent, lr_percent, label,
             list_transform(range(0, (SELECT count(*) FROM class_labels)), lambda i: coalesce(
                 rf_percent / 100 * rf_probability[i + 1] + gbt_percent / 100 * (CASE WHEN i = gbt_prediction THEN 1.0 ELSE 0.0 END)
                 + lr_percent / 100 * lr_probability[i + 1], 0.0)) AS blended
      FROM w, ({ALIGNED_VECTORS_SQL})),
t AS (SELECT *, list_position(list_transform(blended, lambda x: x >= list_max(blended) - {TIE}), true) - 1 AS top FROM v),
c AS (SELECT rf_percent, gbt_percent, lr_percent, count(*) AS songs, count(*) FILTER (WHERE top = label) AS correct FROM t GROUP BY ALL)
SELECT *, correct / songs AS accuracy,
       CAST(row_number() OVER (ORDER BY correct DESC, rf_percent DESC, gbt_percent DESC) AS INTEGER) AS rank
FROM c
"""
