"""Fitted feature stages: label map, vocabulary with IDF, and the MLlib vector stages.

Labels and vocabulary are computed with DataFrame aggregations on the training rows only, in
a fully determined order (frequency, then code-point order), and then handed to MLlib as fixed
models (``CountVectorizerModel.from_vocabulary``, an ``ElementwiseProduct`` by the IDF weights,
and a ``VectorAssembler``). MLlib's own fitting would order equally frequent terms arbitrarily.

The label map (one row per class) and the vocabulary (capped, 262,144 terms by default) are the
only things brought to the driver; MLlib needs both there to build its models.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import (
    CountVectorizerModel,
    ElementwiseProduct,
    StringIndexerModel,
    VectorAssembler,
    VectorSizeHint,
)
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verselab.functions import text
from verselab.operators import features as FE
from verselab.sources import csv_io, storage

TOKENS = "filtered_words"
BROADCAST_LIMIT_BYTES = 64 << 20


def with_tokens(df: DataFrame, lyrics: str = "lyrics") -> DataFrame:
    """Adds the filtered token list and the word count used by the model features."""
    return df.withColumns(
        {TOKENS: text.remove_stop_words(text.tokenize(lyrics)), "text_length": text.word_count(lyrics)}
    )


@dataclass
class FeatureStages:
    labels: list[str]  # genre of class id i at position i
    vocabulary: list[str]  # term of vector index i at position i
    df: list[int]  # training document frequency per term
    documents: int  # training documents N
    label_col: str = "genre"

    @property
    def idf(self) -> list[float]:
        return [math.log((self.documents + 1.0) / (d + 1.0)) for d in self.df]

    @property
    def num_classes(self) -> int:
        return len(self.labels)

    def vocabulary_bytes(self) -> int:
        """Approximate in-memory size of the (term, idf) table."""
        return sum(len(t.encode("utf-8")) + 32 for t in self.vocabulary)

    # --- MLlib stages ------------------------------------------------------------------------

    def indexer(self, output: str = "label") -> StringIndexerModel:
        """Genre -> class id; a genre not in the map gets K."""
        return StringIndexerModel.from_labels(
            self.labels, inputCol=self.label_col, outputCol=output, handleInvalid="keep"
        )

    def vectorizer(self) -> PipelineModel:
        counts = CountVectorizerModel.from_vocabulary(self.vocabulary, inputCol=TOKENS, outputCol="_term_counts")
        weights = ElementwiseProduct(
            scalingVec=Vectors.dense(self.idf), inputCol="_term_counts", outputCol="_tf_idf"
        )
        # declares the vector width so that assembly also works on streams
        size = VectorSizeHint(inputCol="_tf_idf", size=len(self.vocabulary), handleInvalid="error")
        assembler = VectorAssembler(
            inputCols=["_tf_idf", "text_length", "year"], outputCol="features", handleInvalid="keep"
        )
        return PipelineModel(stages=[counts, weights, size, assembler])

    def transform(self, df: DataFrame) -> DataFrame:
        """Adds ``features`` (TF-IDF, word count, year) to rows with lyrics and year."""
        out = self.vectorizer().transform(with_tokens(df))
        return out.drop(TOKENS, "_term_counts", "_tf_idf")

    # --- long form ---------------------------------------------------------------------------

    def label_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(float(i), g) for i, g in enumerate(self.labels)]
        return spark.createDataFrame(rows, csv_io.LABEL_MAP_SCHEMA)

    def vocabulary_frame(self, spark: SparkSession) -> DataFrame:
        rows = list(zip(range(len(self.vocabulary)), self.vocabulary, self.df, self.idf))
        return spark.createDataFrame(rows, "term_index int, term string, df long, idf double")

    # --- persistence -------------------------------------------------------------------------

    def save(self, path: str) -> None:
        spark = storage.current_session()
        csv_io.write_csv(self.label_frame(spark).coalesce(1), f"{path}/labels")
        self.vocabulary_frame(spark).write.mode("overwrite").parquet(f"{path}/vocabulary")
        meta = {"documents": self.documents, "label_col": self.label_col}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").json(
            f"{path}/meta"
        )

    @classmethod
    def load(cls, path: str) -> "FeatureStages":
        spark = storage.current_session()
        labels = csv_io.read_csv(spark, f"{path}/labels", csv_io.LABEL_MAP_SCHEMA).orderBy("label_id").collect()
        vocab = spark.read.parquet(f"{path}/vocabulary").orderBy("term_index").collect()
        meta = json.loads(spark.read.json(f"{path}/meta").first()["meta"])
        return cls(
            labels=[r["genre"] for r in labels],
            vocabulary=[r["term"] for r in vocab],
            df=[int(r["df"]) for r in vocab],
            documents=int(meta["documents"]),
            label_col=meta["label_col"],
        )


def fit_feature_stages(
    train: DataFrame,
    label_col: str = "genre",
    min_df: int = FE.MIN_DF,
    max_df_fraction: float = FE.MAX_DF_FRACTION,
    vocab_size: int = FE.VOCAB_SIZE,
) -> FeatureStages:
    """Fit the label map and the vocabulary on training rows (``lyrics`` and ``label_col``)."""
    labels = FE.index_labels(train, label_col).orderBy("label_id").select(label_col).collect()
    docs = FE.filtered_tokens(train.select("song_id", "lyrics"))
    vocab = FE.vocabulary(docs, FE.term_occurrences(docs), min_df, max_df_fraction, vocab_size)
    rows = vocab.terms.select("term", "df", "total", vocab.documents.alias("n")).orderBy(
        F.desc("total"), F.asc("term")
    ).collect()
    n = int(rows[0]["n"]) if rows else docs.count()
    return FeatureStages(
        labels=[r[label_col] for r in labels],
        vocabulary=[r["term"] for r in rows],
        df=[int(r["df"]) for r in rows],
        documents=n,
        label_col=label_col,
    )


def long_features(stages: FeatureStages, prepared: DataFrame, carry: tuple[str, ...] = ("split",)) -> DataFrame:
    """(song_id, *carry, label, feature, value) rows for prepared songs, using fitted stages."""
    spark = prepared.sparkSession
    labelled = FE.apply_labels(prepared, stages.label_frame(spark), stages.label_col)
    keep = ("label", *carry)
    docs = FE.filtered_tokens(labelled).select("song_id", *keep, "filtered_words")
    occ = FE.term_occurrences(docs, keep)
    vocab = stages.vocabulary_frame(spark).select("term", "idf")
    # the vocabulary is on the driver, so its size is known exactly; above the limit the join
    # is left to the planner (a size-checked broadcast or a skew-aware sort-merge join)
    if stages.vocabulary_bytes() <= BROADCAST_LIMIT_BYTES:
        vocab = F.broadcast(vocab)
    weights = occ.join(vocab, "term").select(
        "song_id", *keep, "term", (F.col("count") * F.col("idf")).alias("tf_idf")
    )
    rows = FE.feature_rows(weights, labelled, keep)
    return rows.select("song_id", *carry, "label", "feature", "value")
