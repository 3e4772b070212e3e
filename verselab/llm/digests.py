"""Quartile digests of texts: short fingerprints that stay alike when a text is edited.

Byte triplets from a sliding window are hashed into buckets. The digest says for each bucket in
which quartile its count lies, and how long the text is. Texts with similar triplet counts get
similar digests; the difference of two digests is a bounded score.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verselab.llm.ordering import FINEST, with_blocks
from verselab.sources.tables import table_path

BUCKETS = 256
# places of a triplet's bytes; wide gaps tell texts of one language apart better than narrow ones
TRIPLETS = ((0, 5, 11),)
LENGTH_STEP = 1.1
LENGTH_SHARE = 0.1

_codes = np.random.default_rng(7).integers(0, 1 << 16, (3, 256), dtype=np.uint16)


def bucket_counts(data: np.ndarray) -> np.ndarray:
    """How many triplets of one text fall into each bucket."""
    counts = np.zeros(BUCKETS, np.int64)
    for n, (a, b, c) in enumerate(TRIPLETS):
        size = len(data) - c
        if size > 0:
            mixed = (_codes[0][data[a:a + size]] ^ _codes[1][data[b:b + size]]) + _codes[2][data[c:]]
            mixed = (mixed ^ (mixed >> 7)) * np.uint16(40503 + 2 * n)
            counts += np.bincount(mixed >> 8, minlength=BUCKETS)
    return counts


def digest(data: np.ndarray) -> str:
    """Hexadecimal digest: one byte for the length's logarithm, then two bits a bucket.

    Texts shorter than a triplet, the empty one among them, have equal buckets throughout.
    """
    counts = bucket_counts(data)
    low, middle, high = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    quartile = (counts > low).astype(np.uint8) + (counts > middle) + (counts > high)
    packed = quartile[0::4] | quartile[1::4] << 2 | quartile[2::4] << 4 | quartile[3::4] << 6
    length = min(255, int(np.log(len(data) + 1) / np.log(LENGTH_STEP)))
    return bytes([length]).hex() + packed.astype(np.uint8).tobytes().hex()


def likeness(first: str, second: str) -> float:
    """1 for equal digests, falling to 0 with the difference score.

    Unrelated texts differ by 1.25 quartiles a bucket on average; that much or more gives 0. The
    length takes part with ``LENGTH_SHARE``.
    """
    a, b = (np.frombuffer(bytes.fromhex(x), np.uint8) for x in (first, second))
    apart = sum(np.abs((a[1:] >> s & 3).astype(np.int16) - (b[1:] >> s & 3)).sum() for s in (0, 2, 4, 6)) / BUCKETS / 1.25
    length = abs(int(a[0]) - int(b[0])) / 20
    return float(1 - min(1.0, (1 - LENGTH_SHARE) * apart + LENGTH_SHARE * min(1.0, length)))


def add_digest(documents: DataFrame, text: str = "text", into: str = "fingerprint") -> DataFrame:
    """Add the digest of each text; a null text counts as empty."""

    @F.pandas_udf("string")
    def of(column):
        return column.map(lambda x: digest(np.frombuffer((x or "").encode(), np.uint8)))

    return documents.withColumn(into, of(F.coalesce(text, F.lit(""))))


def edited(own: str, other: str) -> str:
    """``own`` with its last third replaced by as many characters from the start of ``other``."""
    cut = len(own) // 3
    return own[:len(own) - cut] + other[:cut]


def compare_with_edits(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Show how digests react to an edit: compare each text with an edited self and its neighbour.

    The neighbour is the document with the next lower key; the lowest takes the highest. Documents
    are dealt into at most ``FINEST`` blocks in key order and streamed from there; each block's top
    document is also sent to the block above. A null text counts as empty; a null key is the
    lowest. Documents that share a key follow one another by text.
    """
    rows = with_blocks(documents.select(key, F.coalesce(text, F.lit("")).alias("_text")), key, "_text", most_blocks=FINEST)
    tops = sorted((r["block"], r["top"]) for r in rows.groupBy("block").agg(F.max(key).alias("top")).collect())
    top, above = {}, {}
    for i, (block, value) in enumerate(tops):
        top[block], above[block] = value, tops[(i + 1) % len(tops)][0]
    kind = documents.schema[key].dataType

    def of_block(values: dict, kind: str) -> Column:
        pairs = [F.lit(x) for pair in values.items() for x in pair]
        return F.element_at(F.create_map(*pairs).cast(f"map<int,{kind}>"), F.col("block")) if pairs else F.lit(None).cast(kind)

    home = F.struct("block", F.lit(0).alias("guest"))
    guest = F.struct(of_block(above, "int").alias("block"), F.lit(1).alias("guest"))
    places = F.when(F.col(key).eqNullSafe(of_block(top, kind.simpleString())), F.array(home, guest)).otherwise(F.array(home))
    ordered = (
        rows.withColumn("_place", F.explode(places))
        .select(key, "_text", "_place.block", "_place.guest")
        .repartition("block")
        .sortWithinPartitions("block", "guest", F.col(key).desc_nulls_last(), "_text")
    )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # the document still waiting for its neighbour
        for batch in batches:
            keys = batch.column(0)
            out = []
            for i, (own, block, is_guest) in enumerate(zip(*(batch.column(c).to_pylist() for c in (1, 2, 3)))):
                of_own = digest(np.frombuffer(own.encode(), np.uint8))
                if last is not None and last[3] == block:
                    name, before, of_before, _ = last
                    changed = edited(before, own).encode()
                    of_changed = digest(np.frombuffer(changed, np.uint8))
                    out.append((name, len(before), hashlib.sha256(changed).hexdigest(), of_before, of_changed, likeness(of_before, of_changed), likeness(of_before, of_own)))
                last = None if is_guest else (keys[i].as_py(), own, of_own, block)
            columns = list(zip(*out)) or [()] * 7
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [keys.type, *(t for _, t in EDIT_FIELDS.values())])], [key, *EDIT_FIELDS])

    schema = T.StructType([T.StructField(key, kind), *(T.StructField(c, t) for c, (t, _) in EDIT_FIELDS.items())])
    return ordered.mapInArrow(run, schema)


EDIT_FIELDS = {
    "n_chars": (T.LongType(), pa.int64()),
    "edited_sha256": (T.StringType(), pa.string()),
    "fingerprint": (T.StringType(), pa.string()),
    "edited_fingerprint": (T.StringType(), pa.string()),
    "near_edited": (T.DoubleType(), pa.float64()),
    "near_next": (T.DoubleType(), pa.float64()),
}


def digest_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint all documents and show how far an edited third and another text move it."""
    return compare_with_edits(spark.read.parquet(table_path(data_dir, "documents")))
