"""Training, scoring and evaluation jobs built on the model bundle.

Two training sets are used: the prepared base corpus (genre labels as exported), and the
merged corpus of base and contributed songs (genre tags trimmed and lower-cased), which is
what the production training job fits. Training jobs save their models in the bundle folder that the
caller names, or else under the work folder, keyed by the input files, the model settings and a
fingerprint of the feature and model code; models that the folder already has are not fitted again.
Jobs that use a bundle take its folder, never train, and name every model that it lacks.
"""

from __future__ import annotations

import hashlib
import inspect
import json
import threading
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verselab.functions import probabilities as P
from verselab.functions.text import strip_ws
from verselab import __version__
from verselab.ml.bundle import MODEL_NAMES, PRESETS, GenreBundle, drawn_rows, fit_bundle
from verselab.ml.features import FeatureStages
from verselab.operators import corpus as C
from verselab.operators import ensemble as E
from verselab.operators import metrics as M
from verselab.operators import profiling as PR
from verselab.operators import sampling as S
from verselab.plans.corpus import prepared_corpus
from verselab.sources import csv_io, storage
from verselab.sources.tables import read_table, table_path

# jobs started from several threads of one process fit each bundle only once
_BUNDLE_LOCK = threading.Lock()


def _input_signature(spark: SparkSession, data_dir: str, names: tuple[str, ...]) -> str:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for name in names:
        p = jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
        fs = p.getFileSystem(conf)
        qualified = fs.makeQualified(p)
        summary = fs.getContentSummary(p)
        status = fs.getFileStatus(p)
        parts.append(f"{qualified.toString()}:{summary.getLength()}:{status.getModificationTime()}")
    return "|".join(parts)


# --- training rows -----------------------------------------------------------------------------


def base_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared base corpus with its train/test split (seed 42, keyed on song_id)."""
    return S.train_test_split(prepared_corpus(spark, data_dir))


def merged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged corpus, genre normalised, prepared, known years only, split keyed on origin and id.

    ``song_id`` is the text ``origin:origin_id`` so that ids from the two sources never collide.
    """
    merged = C.merge_corpora(read_table(spark, data_dir, "lyric_corpus"), read_table(spark, data_dir, "contributed_songs"))
    key = F.concat_ws(":", F.col("origin"), F.col("origin_id").cast("string"))
    normalised = merged.withColumns({"song_id": key, "genre": F.lower(strip_ws(F.col("genre")))})
    prepared = C.prepare_corpus(normalised.select("song_id", "origin", "origin_id", *C.CORE_COLUMNS))
    prepared = prepared.where(F.col("year").isNotNull())
    return prepared.withColumn("split", S.split_column(F.col("song_id")))


TRAINING_SETS = {
    "base": (base_rows, ("lyric_corpus",)),
    "merged": (merged_rows, ("lyric_corpus", "contributed_songs")),
}


@lru_cache(maxsize=1)
def _code_fingerprint() -> str:
    """Hash of the code that decides what a fitted bundle contains."""
    from verselab.functions import text
    from verselab.ml import boosting, bundle, features
    from verselab.operators import features as feature_ops

    source = "".join(inspect.getsource(m) for m in (text, features, bundle, boosting, feature_ops))
    return hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]


def bundle_path(
    spark: SparkSession, data_dir: str, training_set: str = "base", preset: str = "full", balance_target: int | None = None
) -> str:
    """Where the bundle for these inputs and settings is kept."""
    _, tables = TRAINING_SETS[training_set]
    settings = json.dumps({"models": PRESETS[preset], "balance": balance_target}, sort_keys=True)
    signature = (
        f"{_input_signature(spark, data_dir, tables)}|{training_set}|{preset}|{settings}|{__version__}"
        f"|{_code_fingerprint()}"
    )
    key = hashlib.sha1(signature.encode("utf-8")).hexdigest()[:20]
    return storage.stable_folder(spark, "bundles", f"{training_set}-{preset}-{key}")


def balanced_training(train: DataFrame, target: int) -> DataFrame:
    """The training split balanced towards ``target`` rows per genre; each copy is its own row.

    Only training rows are balanced, so no copy of a song can also sit in the test split.
    """
    balanced = S.balance_classes(train, target)
    key = F.concat_ws("#", F.col("song_id").cast("string"), F.col("copy").cast("string"))
    return balanced.withColumn("song_id", key).drop("copy")


def trained_bundle(
    spark: SparkSession,
    data_dir: str,
    training_set: str = "base",
    preset: str = "full",
    balance_target: int | None = None,
    path: str | None = None,
    names: tuple[str, ...] = MODEL_NAMES,
) -> str:
    """Fit those of the named models that the bundle folder lacks; returns the folder."""
    path = path or bundle_path(spark, data_dir, training_set, preset, balance_target)
    with _BUNDLE_LOCK:
        wanted = tuple(GenreBundle.missing(path, names))
        if wanted:
            rows_fn, _ = TRAINING_SETS[training_set]
            train = rows_fn(spark, data_dir).where(F.col("split") == "train")
            if balance_target:
                train = balanced_training(train, balance_target)
            stages = FeatureStages.load(f"{path}/features") if len(wanted) < len(MODEL_NAMES) and storage.path_exists(spark, f"{path}/bundle_meta/weights.json") else None
            fit_bundle(train, preset, names=wanted, stages=stages).save(path)
    return path


def _labelled_test(spark: SparkSession, data_dir: str, bundle: GenreBundle, training_set: str) -> DataFrame:
    rows_fn, _ = TRAINING_SETS[training_set]
    test = rows_fn(spark, data_dir).where((F.col("split") == "test") & F.col("year").isNotNull())
    return bundle.features.indexer().transform(test)


# --- per-model jobs ----------------------------------------------------------------------------


def _trained_alone(spark: SparkSession, data_dir: str, preset: str, path: str | None, model: str) -> DataFrame:
    """Held-out songs scored by one model, which is fitted and saved first if need be."""
    bundle = GenreBundle.load(trained_bundle(spark, data_dir, "base", preset, path=path, names=(model,)), (model,))
    return bundle.score(_labelled_test(spark, data_dir, bundle, "base"))


def train_random_forest(spark: SparkSession, data_dir: str, preset: str = "full", bundle_path: str | None = None) -> DataFrame:
    """Forest predictions and probabilities for the held-out prepared songs."""
    scored = _trained_alone(spark, data_dir, preset, bundle_path, "random_forest")
    return scored.select("song_id", "label", F.col("rf_prediction").alias("prediction"), F.col("rf_probability").alias("probability"))


def train_boosted_trees(spark: SparkSession, data_dir: str, preset: str = "full", bundle_path: str | None = None) -> DataFrame:
    """One-against-rest boosted-tree predictions and margins for the held-out songs."""
    scored = _trained_alone(spark, data_dir, preset, bundle_path, "gradient_boosting")
    return scored.select("song_id", "label", F.col("gbt_prediction").alias("prediction"), F.col("gbt_margins").alias("margins"))


def train_logistic(spark: SparkSession, data_dir: str, preset: str = "full", bundle_path: str | None = None) -> DataFrame:
    """Multinomial logistic regression predictions and probabilities for the held-out songs."""
    scored = _trained_alone(spark, data_dir, preset, bundle_path, "logistic_regression")
    return scored.select("song_id", "label", F.col("lr_prediction").alias("prediction"), F.col("lr_probability").alias("probability"))


def _long(scored: DataFrame, with_vote: bool) -> DataFrame:
    columns = {"random_forest": "rf_prediction", "gradient_boosting": "gbt_prediction", "logistic_regression": "lr_prediction"}
    if with_vote:
        scored = scored.withColumn("vote", E.majority_vote("rf_prediction", "gbt_prediction", "lr_prediction"))
        columns["ensemble"] = "vote"
    return M.long_predictions(scored, columns)


def train_ensemble(spark: SparkSession, data_dir: str, preset: str = "full", bundle_path: str | None = None) -> DataFrame:
    """Fit all three models on the base corpus as one bundle; rows used, classes and training accuracy of each."""
    bundle = GenreBundle.load(trained_bundle(spark, data_dir, "base", preset, path=bundle_path))
    train, _ = drawn_rows(base_rows(spark, data_dir).where((F.col("split") == "train") & F.col("year").isNotNull()))
    scored = bundle.score(bundle.features.indexer().transform(train))
    report = M.evaluate(_long(scored, with_vote=False), "model")
    return report.select(
        "model",
        F.col("rows").alias("train_rows"),
        F.lit(bundle.num_classes + 1).cast("int").alias("classes"),
        F.col("accuracy").alias("train_accuracy"),
    )


def batch_predict(spark: SparkSession, data_dir: str, bundle_path: str) -> DataFrame:
    """Every prepared song with a known year scored by each model of the saved bundle."""
    scored = GenreBundle.load(bundle_path).score(prepared_corpus(spark, data_dir).where(F.col("year").isNotNull()))
    return scored.select(
        "song_id", "rf_prediction", "gbt_prediction", "lr_prediction", "rf_probability", "lr_probability", "gbt_margins"
    )


def model_bundle_round_trip(spark: SparkSession, data_dir: str, bundle_path: str) -> DataFrame:
    """Predictions of a bundle and of its copy saved to a new path and loaded back."""
    bundle = GenreBundle.load(bundle_path)
    path = storage.new_folder(spark, "bundle-copy")
    bundle.save(path)
    reloaded = GenreBundle.load(path)
    rows = prepared_corpus(spark, data_dir).where(F.col("year").isNotNull())
    columns = {"random_forest": "rf_prediction", "gradient_boosting": "gbt_prediction", "logistic_regression": "lr_prediction"}
    # each song goes through both bundles in one pass, so nothing is joined
    before = bundle.score(rows).select("song_id", "lyrics", "year", *[F.col(c).alias(f"_first_{c}") for c in columns.values()])
    names, reloaded_names = (F.array(*[F.lit(g) for g in b.labels]) for b in (bundle, reloaded))
    genres = [
        F.struct(
            F.lit(model).alias("model"),
            F.get(names, F.col(f"_first_{c}").cast("int")).alias("prediction"),
            F.get(reloaded_names, F.col(c).cast("int")).alias("reloaded_prediction"),
        )
        for model, c in columns.items()
    ]
    return reloaded.score(before).select("song_id", F.inline(F.array(*genres)))


def _evaluate_scored(scored: DataFrame) -> DataFrame:
    return M.evaluate(_long(scored, with_vote=True), "model")


def train_and_evaluate(
    spark: SparkSession,
    data_dir: str,
    preset: str = "full",
    report_path: str | None = None,
    balance_target: int | None = None,
    bundle_path: str | None = None,
) -> DataFrame:
    """The whole training job on the merged corpus, returning the hold-out metrics.

    Besides the saved bundle, it writes the label map, each model's confusion matrix, the
    class distribution and the row counts of every stage from the two corpora to the splits under
    ``report_path`` (a new work folder by default). With ``balance_target`` the training split
    (only) is balanced before fitting.
    """
    bundle = GenreBundle.load(trained_bundle(spark, data_dir, "merged", preset, balance_target, bundle_path))
    report_root = report_path or storage.new_folder(spark, "training-report")
    scored = bundle.score(_labelled_test(spark, data_dir, bundle, "merged"))
    # the hold-out predictions are scored once and kept as a table; every report reads it
    _long(scored.select("label", "rf_prediction", "gbt_prediction", "lr_prediction"), with_vote=True).write.mode(
        "overwrite"
    ).parquet(f"{report_root}/predictions")
    long = spark.read.parquet(f"{report_root}/predictions")
    csv_io.write_csv(bundle.features.label_frame(spark).coalesce(1), f"{report_root}/label_map")
    M.confusion_cells(long, "model").write.mode("overwrite").parquet(f"{report_root}/confusion_matrix")
    rows = merged_rows(spark, data_dir)
    PR.class_distribution(rows).write.mode("overwrite").parquet(f"{report_root}/class_distribution")
    training_stages(spark, data_dir).write.mode("overwrite").parquet(f"{report_root}/stage_counts")
    report = M.evaluate(long, "model")
    return report.select(
        "model", F.col("rows").alias("test_rows"), "accuracy", "weighted_precision", "weighted_recall", "f1"
    )


def training_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """``stage`` and ``rows`` from the two corpora, as loaded, merged and prepared, to the train and test rows.

    The merge keeps every row, so its count is the sum of the two corpora.
    """
    splits = merged_rows(spark, data_dir).agg(F.count(F.lit(1)).alias("prepared"), F.count_if(F.col("split") == "train").alias("train"))
    for name in ("contributed_songs", "lyric_corpus"):
        splits = splits.withColumn(name, read_table(spark, data_dir, name).agg(F.count(F.lit(1))).scalar())
    counts = {"merged": F.col("lyric_corpus") + F.col("contributed_songs"), "test": F.col("prepared") - F.col("train")}
    stages = [F.struct(F.lit(s).alias("stage"), counts.get(s, F.col(s)).alias("rows")) for s in ("lyric_corpus", "contributed_songs", "merged", "prepared", "train", "test")]
    return splits.select(F.inline(F.array(*stages)))


def evaluation_rows(contributed: DataFrame) -> DataFrame:
    """Contributed songs with lyrics and genre, tag normalised, year 0 when unknown."""
    rows = contributed.where(F.col("lyrics").isNotNull() & F.col("genre").isNotNull())
    rows = C.tag_batch(rows)
    return C.fill_missing_year(rows).select(F.col("entry_id").alias("song_id"), "genre", "lyrics", "year")


def evaluate_bundle(spark: SparkSession, data_dir: str, bundle_path: str) -> DataFrame:
    """Metrics of a saved bundle on contributed labelled songs, per model and vote."""
    bundle = GenreBundle.load(bundle_path)
    rows = evaluation_rows(read_table(spark, data_dir, "contributed_songs"))
    scored = bundle.score(bundle.features.indexer().transform(rows))
    return _evaluate_scored(scored.select("label", "rf_prediction", "gbt_prediction", "lr_prediction"))


# --- blending --------------------------------------------------------------------------------


def ensemble_columns(bundle: GenreBundle) -> dict[str, Column]:
    """Vote, genre-to-probability map and per-model genres from scored columns."""
    k = bundle.num_classes
    names = F.array(*[F.lit(g) for g in bundle.labels])
    vote = E.majority_vote("rf_prediction", "gbt_prediction", "lr_prediction")
    blended = P.blend(
        [F.col("rf_probability"), P.one_hot(F.col("gbt_prediction"), k), F.col("lr_probability")], bundle.weights, k
    )
    return {
        "ensemble_prediction": F.get(names, vote.cast("int")),
        "ensemble_probabilities": F.map_from_arrays(names, P.normalize(blended)),
        "rf_genre": F.get(names, F.col("rf_prediction").cast("int")),
        "gbt_genre": F.get(names, F.col("gbt_prediction").cast("int")),
        "lr_genre": F.get(names, F.col("lr_prediction").cast("int")),
    }
