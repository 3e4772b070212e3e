"""Array expressions over class-probability vectors.

Class ``i`` is label id ``i``; ``k`` is the number of classes and may be an ``int`` or a
``Column`` (for example a scalar subquery over the label map), so nothing needs collecting.
All work is done with higher-order functions inside one row, so none of these shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weights of the forest, the boosted trees and logistic regression in the blend.
BLEND_WEIGHTS = (0.40, 0.35, 0.25)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _k(k: int | Column) -> Column:
    return F.lit(k) if isinstance(k, int) else k.cast("int")


def class_ids(k: int | Column) -> Column:
    """``[0, 1, ..., k-1]``."""
    return F.sequence(F.lit(0), _k(k) - 1)


def one_hot(prediction: Column | str, k: int | Column) -> Column:
    """``k`` values: 1.0 at the predicted class id, 0.0 elsewhere."""
    p = _col(prediction)
    return F.transform(class_ids(k), lambda i: F.when(i == p, F.lit(1.0)).otherwise(F.lit(0.0)))


def slots(vector: Column | str, k: int | Column) -> Column:
    """Exactly ``k`` values: slot i of the vector, null where the vector is shorter."""
    v = _col(vector)
    return F.transform(class_ids(k), lambda i: F.get(v, i))


def first_slots(vector: Column | str, k: int | Column) -> Column:
    """The first ``k`` slots of a probability array (drops the unused unseen-class slot)."""
    return F.slice(_col(vector), 1, _k(k))


def blend(vectors: Sequence[Column], weights: Sequence[float | Column], k: int | Column) -> Column:
    """Per class, the weighted sum of the vectors; 0.0 where any vector lacks the class."""
    cols = [_col(v) for v in vectors]

    def value(i: Column) -> Column:
        total = None
        for v, w in zip(cols, weights):
            term = F.lit(w) * F.get(v, i)
            total = term if total is None else total + term
        return F.coalesce(total, F.lit(0.0))

    return F.transform(class_ids(k), value)


def vector_sum(vector: Column | str) -> Column:
    """Sum of the values of an array."""
    return F.aggregate(_col(vector), F.lit(0.0), lambda acc, x: acc + x)


def normalize(vector: Column | str) -> Column:
    """Divide by the sum when the sum is positive; otherwise leave the vector unchanged."""
    v = _col(vector)
    total = vector_sum(v)
    return F.when(total > 0, F.transform(v, lambda x: x / total)).otherwise(v)


def margins_to_probabilities(margins: Column | str, k: int | Column) -> Column:
    """Soft probabilities from one-against-rest margins: ``sigmoid(2 m)`` per class, normalised."""
    s = F.transform(first_slots(margins, k), lambda m: F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(-2.0) * m)))
    total = vector_sum(s)
    return F.transform(s, lambda x: x / total)


def ranked_classes(vector: Column | str) -> Column:
    """Array of ``struct(label_id, probability)`` sorted by probability desc, then label id."""
    v = _col(vector)
    keyed = F.transform(
        v, lambda x, i: F.struct((-x).alias("neg"), i.alias("label_id"), x.alias("probability"))
    )
    return F.transform(
        F.array_sort(keyed),
        lambda s: F.struct(s["label_id"].alias("label_id"), s["probability"].alias("probability")),
    )


def first_max_index(vector: Column | str) -> Column:
    """0-based position of the first highest value."""
    return ranked_classes(vector)[0]["label_id"]
