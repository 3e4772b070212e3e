"""Jobs over stored per-model predictions: alignment, vote, blended probabilities and metrics.

The label map (class id -> genre) has one row per class. It is read once into a literal array
of genre names, so decoding a class id is an array lookup inside each row instead of a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verselab.functions import probabilities as P
from verselab.operators import ensemble as E
from verselab.operators import metrics as M
from verselab.plans.sql_text import metrics_sql
from verselab.sources.tables import read_table


def _stored(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_predictions")


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "class_labels")


def align_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three models' predictions side by side for songs scored by all three."""
    return E.align(_stored(spark, data_dir)).select(
        "song_id", "label", "rf_prediction", "gbt_prediction", "lr_prediction"
    )


ALIGNED_SQL = """
SELECT song_id, any_value(label) AS label,
       max(prediction) FILTER (WHERE model = 'random_forest') AS rf_prediction,
       max(prediction) FILTER (WHERE model = 'gradient_boosting') AS gbt_prediction,
       max(prediction) FILTER (WHERE model = 'logistic_regression') AS lr_prediction
FROM stored_predictions GROUP BY song_id
HAVING count(*) FILTER (WHERE model = 'random_forest') > 0
   AND count(*) FILTER (WHERE model = 'gradient_boosting') > 0
   AND count(*) FILTER (WHERE model = 'logistic_regression') > 0
"""
ALIGN_PREDICTIONS_SQL = ALIGNED_SQL

_VOTE_SQL = "CASE WHEN gbt_prediction = lr_prediction THEN gbt_prediction ELSE rf_prediction END"


def majority_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Majority vote of the three models per aligned song, ties to the forest."""
    return E.with_vote(E.align(_stored(spark, data_dir))).select("song_id", "vote")


MAJORITY_VOTE_SQL = f"SELECT song_id, {_VOTE_SQL} AS vote FROM ({ALIGNED_SQL})"


def correctness_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per aligned song: the vote and whether each model and the vote got the label right."""
    return E.correctness_flags(E.align(_stored(spark, data_dir))).drop("label")


FLAGS_SQL = f"""
SELECT song_id, label, vote,
       CAST(rf_prediction = label AS INTEGER) AS rf_correct,
       CAST(gbt_prediction = label AS INTEGER) AS gbt_correct,
       CAST(lr_prediction = label AS INTEGER) AS lr_correct,
       CAST(vote = label AS INTEGER) AS ensemble_correct
FROM (SELECT *, {_VOTE_SQL} AS vote FROM ({ALIGNED_SQL}))
"""
CORRECTNESS_FLAGS_SQL = f"SELECT * EXCLUDE (label) FROM ({FLAGS_SQL})"


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracies of the three models and the vote over the same aligned songs."""
    return E.compare_models(E.correctness_flags(E.align(_stored(spark, data_dir))))


COMPARE_MODELS_SQL = f"""
SELECT count(*) AS songs, avg(rf_correct) AS rf_accuracy, avg(gbt_correct) AS gbt_accuracy,
       avg(lr_correct) AS lr_accuracy, avg(ensemble_correct) AS ensemble_accuracy
FROM ({FLAGS_SQL})
"""


def _distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.distinct_predictions(_stored(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per model, true class and predicted class, over distinct stored predictions."""
    return M.confusion_cells(_distinct(spark, data_dir), "model")


DISTINCT_SQL = "SELECT DISTINCT ON (song_id, model) * FROM stored_predictions"

CONFUSION_MATRIX_SQL = f"""
SELECT model, label, prediction, count(*) AS rows FROM ({DISTINCT_SQL}) GROUP BY model, label, prediction
"""


def _per_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.evaluate(_distinct(spark, data_dir), "model")


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of distinct held-out rows each model classified correctly."""
    return _per_model_metrics(spark, data_dir).select("model", "rows", "accuracy")


PER_MODEL_METRICS_SQL = f"""
WITH d AS ({DISTINCT_SQL}),
{metrics_sql('d', 'model')}
SELECT g AS model, rows, accuracy, weighted_precision, weighted_recall, f1 FROM m
"""
ACCURACY_SQL = f"SELECT model, rows, accuracy FROM ({PER_MODEL_METRICS_SQL})"


def weighted_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class precision of each model weighted by true-class frequency."""
    return _per_model_metrics(spark, data_dir).select("model", "weighted_precision")


WEIGHTED_PRECISION_SQL = f"SELECT model, weighted_precision FROM ({PER_MODEL_METRICS_SQL})"


def weighted_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class recall of each model weighted by true-class frequency (equals accuracy)."""
    return _per_model_metrics(spark, data_dir).select("model", "weighted_recall")


WEIGHTED_RECALL_SQL = f"SELECT model, weighted_recall FROM ({PER_MODEL_METRICS_SQL})"


def weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class F1 of each model weighted by true-class frequency."""
    return _per_model_metrics(spark, data_dir).select("model", "f1")


WEIGHTED_F1_SQL = f"SELECT model, f1 FROM ({PER_MODEL_METRICS_SQL})"


def _ensemble_long(spark: SparkSession, data_dir: str) -> DataFrame:
    voted = E.with_vote(E.align(_stored(spark, data_dir)))
    return M.long_predictions(
        voted,
        {
            "random_forest": "rf_prediction",
            "gradient_boosting": "gbt_prediction",
            "logistic_regression": "lr_prediction",
            "ensemble": "vote",
        },
    )


def ensemble_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, weighted precision, recall and F1 of each model and the vote, aligned songs."""
    return M.evaluate(_ensemble_long(spark, data_dir), "model")


def ensemble_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion cells of the vote over aligned songs."""
    long = _ensemble_long(spark, data_dir).where(F.col("model") == "ensemble")
    return M.confusion_cells(long, "model")


ENSEMBLE_CONFUSION_SQL = f"""
SELECT 'ensemble' AS model, label, {_VOTE_SQL} AS prediction, count(*) AS rows
FROM ({ALIGNED_SQL}) GROUP BY ALL
"""

ENSEMBLE_REPORT_SQL = f"""
WITH v AS (SELECT *, {_VOTE_SQL} AS vote FROM ({ALIGNED_SQL})),
l AS (SELECT 'random_forest' AS model, label, rf_prediction AS prediction FROM v
      UNION ALL SELECT 'gradient_boosting', label, gbt_prediction FROM v
      UNION ALL SELECT 'logistic_regression', label, lr_prediction FROM v
      UNION ALL SELECT 'ensemble', label, vote FROM v),
{metrics_sql('l', 'model')}
SELECT g AS model, rows, accuracy, weighted_precision, weighted_recall, f1 FROM m
"""


# --- probabilities -----------------------------------------------------------------------------


def one_hot_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot probability vector of the boosted model's winner per song."""
    k = len(E.label_names(_labels(spark, data_dir)))
    gbt = _stored(spark, data_dir).where(F.col("model") == "gradient_boosting")
    one = gbt.dropDuplicates(["song_id"])
    return one.select("song_id", P.one_hot(F.col("prediction"), k).alias("probability"))


def _k_sql() -> str:
    return "(SELECT count(*) FROM class_labels)"


ONE_HOT_PROBABILITIES_SQL = f"""
SELECT song_id, list_transform(range(0, {_k_sql()}), lambda i: CASE WHEN i = prediction THEN 1.0 ELSE 0.0 END)
       AS probability
FROM (SELECT DISTINCT ON (song_id) * FROM stored_predictions WHERE model = 'gradient_boosting')
"""


def probability_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per song and model, a map from genre to that model's probability."""
    names = E.label_names(_labels(spark, data_dir))
    k = len(names)
    d = _distinct(spark, data_dir)
    # one value per class; a stored vector shorter than K gives null for the missing classes
    stored = F.when(F.col("probability").isNotNull(), P.slots(F.col("probability"), k))
    vector = F.when(F.col("model") == "gradient_boosting", P.one_hot(F.col("prediction"), k)).otherwise(stored)
    return d.select("song_id", "model", F.map_from_arrays(E.names_array(names), vector).alias("probabilities"))


PROBABILITY_MAP_SQL = f"""
WITH d AS ({DISTINCT_SQL}),
e AS (SELECT song_id, model, probability, unnest(range(0, {_k_sql()})) AS i,
             CASE WHEN model = 'gradient_boosting' THEN 1.0 END AS one_hot_scale, prediction FROM d),
v AS (SELECT song_id, model, probability, i,
             (SELECT genre FROM class_labels c WHERE c.label_id = e.i) AS genre,
             CASE WHEN model = 'gradient_boosting' THEN (CASE WHEN i = prediction THEN 1.0 ELSE 0.0 END)
                  ELSE probability[i + 1] END AS p FROM e)
SELECT song_id, model,
       CASE WHEN model <> 'gradient_boosting' AND any_value(probability) IS NULL THEN NULL
            ELSE map_from_entries(list(struct_pack(k := genre, v := p) ORDER BY i)) END AS probabilities
FROM v GROUP BY song_id, model
"""


def _aligned_vectors(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int, list]:
    names = E.label_names(_labels(spark, data_dir))
    aligned = E.align(_stored(spark, data_dir), with_vectors=True)
    return aligned, len(names), names


def blend_probabilities(spark: SparkSession, data_dir: str, weights=P.BLEND_WEIGHTS) -> DataFrame:
    """Weighted blend (default 0.40 forest, 0.35 boosted one-hot, 0.25 logistic) per aligned song."""
    aligned, k, _ = _aligned_vectors(spark, data_dir)
    return E.blended(aligned, k, weights).select("song_id", "blended")


ALIGNED_VECTORS_SQL = """
SELECT song_id, any_value(label) AS label,
       max(prediction) FILTER (WHERE model = 'random_forest') AS rf_prediction,
       max(prediction) FILTER (WHERE model = 'gradient_boosting') AS gbt_prediction,
       max(prediction) FILTER (WHERE model = 'logistic_regression') AS lr_prediction,
       any_value(probability) FILTER (WHERE model = 'random_forest') AS rf_probability,
       any_value(probability) FILTER (WHERE model = 'logistic_regression') AS lr_probability,
       any_value(raw_margins) FILTER (WHERE model = 'gradient_boosting') AS gbt_margins
FROM stored_predictions GROUP BY song_id
HAVING count(*) FILTER (WHERE model = 'random_forest') > 0
   AND count(*) FILTER (WHERE model = 'gradient_boosting') > 0
   AND count(*) FILTER (WHERE model = 'logistic_regression') > 0
"""

BLENDED_SQL = f"""
SELECT song_id, label, {_VOTE_SQL} AS vote,
       list_transform(range(0, {_k_sql()}), lambda i: coalesce(
           0.40 * rf_probability[i + 1] + 0.35 * (CASE WHEN i = gbt_prediction THEN 1.0 ELSE 0.0 END)
           + 0.25 * lr_probability[i + 1], 0.0)) AS blended
FROM ({ALIGNED_VECTORS_SQL})
"""
BLEND_PROBABILITIES_SQL = f"SELECT song_id, blended FROM ({BLENDED_SQL})"


def _normalized(
    spark: SparkSession, data_dir: str, soft: bool = False, weights=P.BLEND_WEIGHTS
) -> tuple[DataFrame, list]:
    aligned, k, names = _aligned_vectors(spark, data_dir)
    b = E.with_vote(E.blended(aligned, k, weights, soft=soft))
    return b.withColumn("probabilities", P.normalize("blended")), names


def normalize_probabilities(spark: SparkSession, data_dir: str, weights=P.BLEND_WEIGHTS) -> DataFrame:
    """Blended probabilities scaled to sum to one (all-zero vectors stay zero)."""
    return _normalized(spark, data_dir, weights=weights)[0].select("song_id", "probabilities")


NORMALIZED_SQL = f"""
SELECT song_id, label, vote,
       CASE WHEN list_sum(blended) > 0 THEN list_transform(blended, lambda x: x / list_sum(blended))
            ELSE blended END AS probabilities
FROM ({BLENDED_SQL})
"""
NORMALIZE_PROBABILITIES_SQL = f"SELECT song_id, probabilities FROM ({NORMALIZED_SQL})"


def soft_blend(spark: SparkSession, data_dir: str, weights=P.BLEND_WEIGHTS) -> DataFrame:
    """Blend with the boosted model's sigmoid-of-margin probabilities, then normalise."""
    return _normalized(spark, data_dir, soft=True, weights=weights)[0].select("song_id", "probabilities")


SOFT_BLEND_SQL = f"""
WITH a AS (SELECT *, list_transform(list_slice(gbt_margins, 1, {_k_sql()}), lambda m: 1.0 / (1.0 + exp(-2.0 * m))) AS s
           FROM ({ALIGNED_VECTORS_SQL})),
b AS (SELECT song_id, list_transform(range(0, {_k_sql()}), lambda i: coalesce(
          0.40 * rf_probability[i + 1] + 0.35 * (s[i + 1] / list_sum(s)) + 0.25 * lr_probability[i + 1], 0.0))
          AS blended FROM a)
SELECT song_id, CASE WHEN list_sum(blended) > 0 THEN list_transform(blended, lambda x: x / list_sum(blended))
                     ELSE blended END AS probabilities
FROM b
"""


def rank_probabilities(spark: SparkSession, data_dir: str, weights=P.BLEND_WEIGHTS) -> DataFrame:
    """Every class per aligned song, ranked by normalised blended probability."""
    probs, names = _normalized(spark, data_dir, weights=weights)
    return E.rank_probabilities(probs, names)


RANKED_SQL = f"""
WITH n AS ({NORMALIZED_SQL}),
e AS (SELECT song_id, vote, unnest(range(0, len(probabilities))) AS label_id,
             unnest(probabilities) AS probability FROM n)
SELECT song_id,
       CAST(row_number() OVER (PARTITION BY song_id ORDER BY probability DESC, label_id ASC) AS INTEGER) AS rank,
       (SELECT genre FROM class_labels c WHERE c.label_id = e.label_id) AS genre,
       probability, CAST(label_id AS DOUBLE) = vote AS is_predicted
FROM e
"""
RANK_PROBABILITIES_SQL = RANKED_SQL


def top_k_classes(spark: SparkSession, data_dir: str, k: int = 3, weights=P.BLEND_WEIGHTS) -> DataFrame:
    """The ``k`` most probable genres per aligned song after blending."""
    return rank_probabilities(spark, data_dir, weights).where(F.col("rank") <= k)


TOP_K_CLASSES_SQL = f"SELECT * FROM ({RANKED_SQL}) WHERE rank <= 3"


def vote_blend_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aligned songs whose majority vote differs from the top blended class."""
    probs, names = _normalized(spark, data_dir)
    top = P.first_max_index("probabilities")
    vote_idx = F.col("vote").cast("int")
    diff = probs.where(top.cast("double") != F.col("vote"))
    return diff.select(
        "song_id",
        "label",
        E.genre_of(names, F.col("vote")).alias("vote_genre"),
        E.genre_of(names, top.cast("double")).alias("blend_genre"),
        F.get(F.col("probabilities"), vote_idx).alias("vote_probability"),
        F.get(F.col("probabilities"), top).alias("blend_probability"),
    )


VOTE_BLEND_DISAGREEMENTS_SQL = f"""
WITH r AS ({RANKED_SQL}), n AS ({NORMALIZED_SQL}),
t AS (SELECT song_id, genre AS blend_genre, probability AS blend_probability FROM r WHERE rank = 1)
SELECT n.song_id, n.label,
       (SELECT genre FROM class_labels c WHERE c.label_id = n.vote) AS vote_genre,
       t.blend_genre, n.probabilities[CAST(n.vote AS INTEGER) + 1] AS vote_probability, t.blend_probability
FROM n JOIN t ON n.song_id = t.song_id
WHERE t.blend_genre IS DISTINCT FROM (SELECT genre FROM class_labels c WHERE c.label_id = n.vote)
"""


def decode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre names for the true and predicted class ids of each distinct stored prediction."""
    names = E.label_names(_labels(spark, data_dir))
    d = _distinct(spark, data_dir)
    return d.select(
        "song_id",
        "model",
        E.genre_of(names, F.col("label")).alias("label_genre"),
        E.genre_of(names, F.col("prediction")).alias("predicted_genre"),
    )


DECODE_LABELS_SQL = f"""
SELECT song_id, model,
       (SELECT genre FROM class_labels c WHERE c.label_id = d.label) AS label_genre,
       (SELECT genre FROM class_labels c WHERE c.label_id = d.prediction) AS predicted_genre
FROM ({DISTINCT_SQL}) d
"""
