"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from verselab.sources.storage import new_folder


def stored(rows: DataFrame) -> DataFrame:
    """Write rows as a compressed table and read them from there.

    Each row is computed once, a lost executor costs no earlier step, and Spark knows the table's
    size when it plans a join.
    """
    path = new_folder(rows.sparkSession, "step")
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
