"""Headed CSV that reads back exactly what was written.

Spark's defaults lose information: the writer trims surrounding spaces, and the reader turns
a quoted empty field into null. Here empty strings are written as ``""`` and nulls as an
unquoted empty field; on read, a NUL marker stands for null, so the quoted empty field stays
an empty string. A value of NUL characters only would read as that marker, so it is written with
one NUL more, which the reader takes off again. Fields may span lines, so the reader parses quoted newlines; each written
part file is then read by one task, which keeps parallelism equal to the number of parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "\u0000",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}

ONLY_NULS = r"\A\x00+\z"


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Overwrite ``path`` with headed CSV parts."""
    texts = [f.name for f in df.schema if f.dataType == T.StringType() and f.name not in (partition_by or [])]
    marked = df.withColumns({c: F.when(F.col(c).rlike(ONLY_NULS), F.concat(F.col(c), F.lit("\u0000"))).otherwise(F.col(c)) for c in texts})
    writer = marked.write.mode("overwrite").options(**WRITE_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read headed CSV with an explicit schema; records may span lines."""
    rows = spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
    texts = [f.name for f in rows.schema if f.dataType == T.StringType()]
    return rows.withColumns({c: F.when(F.col(c).rlike(ONLY_NULS), F.expr(f"substring(`{c}`, 2)")).otherwise(F.col(c)) for c in texts})


LABEL_MAP_SCHEMA = "label_id double, genre string"
