"""Token-id files made of independent zstandard frames with a seek table at the end.

Layout of a file, all numbers little-endian:

* frames: the ids of consecutive documents as unsigned 32-bit integers, each frame compressed by
  itself and holding whole documents;
* index: one zstandard frame with the seek table (for each frame its compressed size, its number of
  documents and the CRC-32 of its ids), then for each document its key, whether the key is null,
  and its number of ids;
* footer of 36 bytes: number of frames, of documents, of ids, and of index bytes as 64-bit integers, and the
  last four bytes ``TOK\\n``.

A reader takes the footer, then the index, then only the frames that hold what it wants. Spark's
text writer ends each record with a newline, which is the footer's last byte.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verselab.llm.arrays import pieces
from verselab.llm.encoder import word_encoder
from verselab.llm.ordering import with_blocks
from verselab.llm.packing import tokenizer_file
from verselab.sources.storage import new_folder
from verselab.sources.tables import table_path

END_ID = 2
FRAME_IDS = 1 << 16
FOOTER = struct.Struct("<4q4s")
MAGIC = b"TOK\n"


def build_file(keys: np.ndarray, nulls: np.ndarray, counts: np.ndarray, ids: np.ndarray, frame_ids: int = FRAME_IDS) -> bytes:
    """A file of documents with ``counts[i]`` ids each; its frames hold about ``frame_ids`` ids."""
    ends = np.cumsum(counts)
    frame_of = (ends - counts) // frame_ids
    last = np.flatnonzero(np.diff(frame_of, append=-1))
    frames, table, low, done = [], [], 0, 0
    for i in last:
        raw = ids[low:ends[i]].astype("<u4").tobytes()
        frames.append(zstandard.compress(raw, 3))
        table.append((len(frames[-1]), i + 1 - done, zlib.crc32(raw)))
        low, done = ends[i], i + 1
    index = zstandard.compress(b"".join([
        np.array(table, "<i8").tobytes(), keys.astype("<i8").tobytes(), nulls.astype("u1").tobytes(), counts.astype("<i8").tobytes(),
    ]))
    return b"".join([*frames, index, FOOTER.pack(len(frames), len(keys), len(ids), len(index), MAGIC)[:-1]])


@dataclass
class TokenFile:
    """A parsed file; frames are decompressed when asked for."""

    content: bytes

    def __post_init__(self):
        frames, documents, self.total, size, magic = FOOTER.unpack(self.content[-FOOTER.size:])
        if magic != MAGIC:
            raise ValueError("not a token file, or cut short")
        index = zstandard.decompress(self.content[-FOOTER.size - size:-FOOTER.size])
        self.table = np.frombuffer(index, "<i8", frames * 3).reshape(frames, 3)
        self.keys = np.frombuffer(index, "<i8", documents, frames * 24)
        self.nulls = np.frombuffer(index, "u1", documents, frames * 24 + documents * 8).astype(bool)
        self.counts = np.frombuffer(index, "<i8", documents, frames * 24 + documents * 9)
        self.starts = np.cumsum(self.counts) - self.counts

    def documents(self, wanted: set[int] | None = None) -> Iterator[tuple[int, np.ndarray]]:
        """(place in the file, ids) of the wanted keys, or of all documents."""
        at = first = 0
        for size, count, crc in self.table:
            chosen = [i for i in range(first, first + count) if wanted is None or (not self.nulls[i] and int(self.keys[i]) in wanted)]
            if chosen:
                raw = zstandard.decompress(self.content[at:at + size])
                if zlib.crc32(raw) != crc:
                    raise ValueError(f"frame at byte {at} is damaged")
                ids = np.frombuffer(raw, "<u4")
                for i in chosen:
                    low = self.starts[i] - self.starts[first]
                    yield i, ids[low:low + self.counts[i]]
            at, first = at + size, first + count


def write_token_files(
    documents: DataFrame, path: str, tokenizer_path: str, key: str = "doc_id", text: str = "text", end_id: int = END_ID
) -> None:
    """Tokenise all texts and write them in ascending key order, one file for each block of keys.

    Each document ends with ``end_id``; a null text has that id alone. A null key comes first.
    Documents that share a key are ordered by text. Folders below ``path`` carry the block number.
    """

    def encode(table: pa.Table) -> pa.Table:
        order = pc.sort_indices(table, [(key, "ascending"), (text, "ascending")], null_placement="at_start")
        table = table.take(order).combine_chunks()
        encoder = word_encoder(tokenizer_path)
        ids, counts = [], []
        for _, texts in pieces(table, text):
            own, offsets = encoder.encode(texts)
            ids.append(np.insert(own, offsets[1:], end_id))
            counts.append(np.diff(offsets) + 1)
        keys = table.column(key).combine_chunks()
        nulls = keys.is_null().to_numpy(zero_copy_only=False)
        content = build_file(keys.fill_null(0).to_numpy(zero_copy_only=False), nulls, np.concatenate(counts), np.concatenate(ids))
        return pa.table({"block": table.column("block").slice(0, 1), "file": pa.array([content], pa.binary())})

    rows = with_blocks(documents.select(F.col(key).cast("long"), text), key, text)
    files = rows.groupBy("block").applyInArrow(encode, "block int, file binary")
    files.select("block", F.col("file").cast("string")).write.option("maxRecordsPerFile", 1).partitionBy("block").text(path)


def read_token_files(spark: SparkSession, path: str, keys: list[int] | None = None, with_ids: bool = True) -> DataFrame:
    """Documents of token files: ``block``, ``doc_id``, ``start`` in the block, ``n_tokens``,
    ``ids_crc32`` and, unless switched off, ``ids``. ``keys`` names the documents wanted; only
    frames that hold one are decompressed.
    """
    wanted = None if keys is None else set(keys)

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, content in zip(batch.column("block").to_pylist(), batch.column("content")):
                file = TokenFile(content.as_py())
                found = [(i, zlib.crc32(ids), ids) for i, ids in file.documents(wanted)]
                at = np.array([i for i, _, _ in found], np.int64)
                columns = {
                    "block": pa.array([block] * len(at), pa.int32()),
                    "doc_id": pa.array(file.keys[at], pa.int64(), mask=file.nulls[at]),
                    "start": pa.array(file.starts[at], pa.int64()),
                    "n_tokens": pa.array(file.counts[at], pa.int64()),
                    "ids_crc32": pa.array([c for _, c, _ in found], pa.int64()),
                }
                if with_ids:
                    columns["ids"] = pa.array([ids for _, _, ids in found], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_pydict(columns)

    schema = "block int, doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids
    files = spark.read.format("binaryFile").load(path)
    block = F.regexp_extract("path", r"/block=(\d+)/", 1).cast("int").alias("block")
    return files.select(block, "content").mapInArrow(parse, schema)


def tokenize_to_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back and list where each document stands."""
    path = new_folder(spark, "tokens")
    write_token_files(spark.read.parquet(table_path(data_dir, "documents")), path, tokenizer_file())
    rows = read_token_files(spark, path, with_ids=False)
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)  # a row for each block
    shifts = rows.groupBy("block").agg(F.sum("n_tokens").alias("_ids")).select(
        "block", F.coalesce(F.sum("_ids").over(before), F.lit(0)).alias("_before")
    )
    return rows.join(shifts, "block").select("doc_id", (F.col("start") + F.col("_before")).alias("start"), "n_tokens", "ids_crc32")
