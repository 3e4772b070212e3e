"""Combining three models' stored predictions: alignment, vote, probabilities, ranking.

Stored predictions hold one row per (song, model), possibly repeated as exact copies. The
three models are aligned with a single ``groupBy(song_id)`` whose conditional aggregates pick
each model's values; copies collapse in the same aggregation, so there is no separate dedup
shuffle and no join that could multiply repeated keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verselab.functions import probabilities as P

MODELS = ("random_forest", "gradient_boosting", "logistic_regression")
SHORT = {"random_forest": "rf", "gradient_boosting": "gbt", "logistic_regression": "lr"}


def distinct_predictions(stored: DataFrame) -> DataFrame:
    """One row per (song_id, model); repeated rows are exact copies, so any one is kept."""
    return stored.dropDuplicates(["song_id", "model"])


def _pick(model: str, c: str) -> Column:
    return F.first(F.when(F.col("model") == model, F.col(c)), ignorenulls=True)


def align(stored: DataFrame, with_vectors: bool = False) -> DataFrame:
    """One row per song with a row for each of the three models, predictions side by side."""
    aggs = [F.first("label", ignorenulls=True).alias("label")]
    for m in MODELS:
        s = SHORT[m]
        aggs.append(F.max(F.when(F.col("model") == m, F.lit(1))).alias(f"_has_{s}"))
        aggs.append(_pick(m, "prediction").alias(f"{s}_prediction"))
    if with_vectors:
        aggs += [
            _pick("random_forest", "probability").alias("rf_probability"),
            _pick("logistic_regression", "probability").alias("lr_probability"),
            _pick("gradient_boosting", "raw_margins").alias("gbt_margins"),
        ]
    grouped = stored.groupBy("song_id").agg(*aggs)
    complete = F.col("_has_rf").isNotNull() & F.col("_has_gbt").isNotNull() & F.col("_has_lr").isNotNull()
    return grouped.where(complete).drop("_has_rf", "_has_gbt", "_has_lr")


def majority_vote(rf: Column | str, gbt: Column | str, lr: Column | str) -> Column:
    """Most common of three predictions; a three-way split goes to the first (the forest)."""
    rf, gbt, lr = (F.col(c) if isinstance(c, str) else c for c in (rf, gbt, lr))
    return F.when(gbt == lr, gbt).otherwise(rf)


def with_vote(aligned: DataFrame) -> DataFrame:
    """Adds the majority ``vote`` of the three aligned predictions."""
    return aligned.withColumn("vote", majority_vote("rf_prediction", "gbt_prediction", "lr_prediction"))


def correctness_flags(aligned: DataFrame) -> DataFrame:
    """Per aligned song: the vote and 0/1 flags of each model and of the vote."""
    voted = with_vote(aligned)

    def flag(c: str) -> Column:
        return F.when(F.col(c) == F.col("label"), F.lit(1)).otherwise(F.lit(0))

    return voted.select(
        "song_id",
        "label",
        "vote",
        flag("rf_prediction").alias("rf_correct"),
        flag("gbt_prediction").alias("gbt_correct"),
        flag("lr_prediction").alias("lr_correct"),
        flag("vote").alias("ensemble_correct"),
    )


def compare_models(flags: DataFrame) -> DataFrame:
    """Songs and the accuracy of each model and of the vote, from the flags."""
    return flags.agg(
        F.count(F.lit(1)).alias("songs"),
        F.avg("rf_correct").alias("rf_accuracy"),
        F.avg("gbt_correct").alias("gbt_accuracy"),
        F.avg("lr_correct").alias("lr_accuracy"),
        F.avg("ensemble_correct").alias("ensemble_accuracy"),
    )


def blended(aligned_vectors: DataFrame, k: int | Column, weights=P.BLEND_WEIGHTS, soft: bool = False) -> DataFrame:
    """Adds ``blended``: weighted sum of forest, booster (one-hot or soft) and logistic vectors."""
    gbt = (
        P.margins_to_probabilities("gbt_margins", k) if soft else P.one_hot(F.col("gbt_prediction"), k)
    )
    return aligned_vectors.withColumn(
        "blended", P.blend([F.col("rf_probability"), gbt, F.col("lr_probability")], weights, k)
    )


def label_names(class_labels: DataFrame) -> list[str | None]:
    """Genre names indexed by class id, read from the label map (one row per class)."""
    rows = class_labels.select("label_id", "genre").collect()
    ids = {int(r["label_id"]): r["genre"] for r in rows if r["label_id"] is not None}
    size = max(ids) + 1 if ids else 0
    return [ids.get(i) for i in range(size)]


def names_array(names: list[str | None]) -> Column:
    """The genre names as a literal array column (index = class id)."""
    return F.array(*[F.lit(n).cast("string") for n in names])


def genre_of(names: list[str | None], label_id: Column) -> Column:
    """Genre name of a class id; null when the id has no entry."""
    idx = label_id.cast("int")
    return F.when((label_id == idx.cast("double")) & (idx >= 0), F.get(names_array(names), idx))


def rank_probabilities(probs: DataFrame, names: list[str | None], vector: str = "probabilities") -> DataFrame:
    """K rows per song: rank by probability (ties by label id), genre, flag for the vote."""
    # posexplode_outer avoids an inferred "size(array) > 0" filter that would sort twice
    ranked = probs.select(
        "song_id", "vote", F.posexplode_outer(P.ranked_classes(vector)).alias("pos", "cls")
    ).where(F.col("cls").isNotNull())
    return ranked.select(
        "song_id",
        (F.col("pos") + 1).cast("int").alias("rank"),
        genre_of(names, F.col("cls.label_id").cast("double")).alias("genre"),
        F.col("cls.probability").alias("probability"),
        (F.col("cls.label_id").cast("double") == F.col("vote")).alias("is_predicted"),
    )
