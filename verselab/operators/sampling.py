"""Class balancing and train/test splitting with reproducible, partition-independent draws.

Seeded ``sample``/``randomSplit`` depend on how rows are partitioned. Here every row gets its
own uniform number ``u`` in [0, 1) from a hash of the seed, a purpose string and the row's
id, so the result is the same on every run and every cluster layout. Different purposes give
independent draws.

Per-class sizes are one aggregation with one row per class; that small table is broadcast
back to the rows, so a class holding most of the data is never shuffled to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_TARGET = (1000 + 2000) // 2
DEFAULT_SEED = 42


def uniform(seed: int, purpose: str, key: Column) -> Column:
    """Deterministic u in [0, 1): first 8 hex digits of md5('<seed>:<purpose>:<key>') / 2^32."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(purpose), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def class_sizes(df: DataFrame, label: str = "genre") -> DataFrame:
    """Rows per class value."""
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("songs"))


def balance_plan(df: DataFrame, target: int = DEFAULT_TARGET, label: str = "genre") -> DataFrame:
    """Per class: size, target, fraction = target / size, direction, and the smallest size."""
    sizes = class_sizes(df, label)
    # the window runs over the aggregated sizes, one row per class
    smallest = F.min("songs").over(Window.partitionBy())
    return sizes.select(
        label,
        "songs",
        F.lit(target).cast("long").alias("target"),
        (F.lit(float(target)) / F.col("songs")).alias("fraction"),
        F.when(F.col("songs") < target, F.lit("oversample")).otherwise(F.lit("undersample")).alias("direction"),
        smallest.cast("long").alias("smallest"),
    )


def balance_classes(
    df: DataFrame, target: int = DEFAULT_TARGET, seed: int = DEFAULT_SEED, label: str = "genre", id_col: str = "song_id", direction: str | None = None
) -> DataFrame:
    """Each class drawn towards ``target`` rows; copies of a row are numbered from 1 in column ``copy``.

    With ``f = target / size`` each row appears floor(f) times, plus once more when u < frac(f). So a
    class of at least ``target`` rows is thinned, and every row of a smaller one stays at least once.
    ``direction`` (``undersample`` or ``oversample``) keeps only classes of that kind.
    """
    # one row per class value, so the broadcast side is bounded by the number of classes
    plan = F.broadcast(balance_plan(df, target, label).select(F.col(label).alias("_label"), F.col("fraction").alias("_f")))
    f = F.col("_f")
    copies = F.floor(f) + (uniform(seed, "balance", F.col(id_col)) < f - F.floor(f)).cast("int")
    # a row that is not drawn has an empty list, which explode drops
    numbers = F.slice(F.sequence(F.lit(1), F.greatest(copies.cast("int"), F.lit(1))), F.lit(1), copies.cast("int"))
    chosen = {"undersample": f <= 1, "oversample": f > 1, None: F.lit(True)}[direction]
    planned = df.join(plan, df[label].eqNullSafe(F.col("_label")), "inner").where(chosen)
    return planned.withColumn("copy", F.explode(numbers)).drop("_label", "_f")


def undersample(
    df: DataFrame, target: int = DEFAULT_TARGET, seed: int = DEFAULT_SEED, label: str = "genre", id_col: str = "song_id"
) -> DataFrame:
    """The balanced rows of the classes with at least ``target`` rows; each row is kept once at most."""
    return balance_classes(df, target, seed, label, id_col, "undersample").drop("copy")


def oversample(
    df: DataFrame, target: int = DEFAULT_TARGET, seed: int = DEFAULT_SEED, label: str = "genre", id_col: str = "song_id"
) -> DataFrame:
    """The balanced rows of the classes with fewer than ``target`` rows, with the number of each ``copy``."""
    return balance_classes(df, target, seed, label, id_col, "oversample")


def split_column(
    key: Column, train_fraction: float = 0.8, seed: int = DEFAULT_SEED
) -> Column:
    """'train' when u < train_fraction, else 'test'; independent per row."""
    return F.when(uniform(seed, "split", key) < F.lit(train_fraction), F.lit("train")).otherwise(F.lit("test"))


def train_test_split(
    df: DataFrame, train_fraction: float = 0.8, seed: int = DEFAULT_SEED, id_col: str = "song_id"
) -> DataFrame:
    """Adds ``split``: train or test for every row, by a per-row draw."""
    return df.withColumn("split", split_column(F.col(id_col), train_fraction, seed))
