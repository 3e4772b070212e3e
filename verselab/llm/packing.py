"""Pack tokenised examples into training sequences by vector bin packing.

A sequence has three limits: tokens, segments and tokens that bear loss. The next example of a
sequence is the one whose needs point most in the direction of what is still free (the largest dot
product). When nothing fits whole, an example is cut to fill the tokens left.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verselab.llm.arrays import as_texts, pieces
from verselab.llm.encoder import word_encoder
from verselab.sources.tables import table_path

END_ID = 1
TOKENIZER = "word_bpe_49k.json"


@dataclass(frozen=True)
class Limits:
    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048


@dataclass
class Piece:
    example: int
    start: int
    length: int
    sequence: int
    offset: int


class Packer:
    """Packs a stream of examples, holding ``window`` of them at most.

    Examples as long as a sequence are first cut into full sequences. ``loss`` of an example counts
    its loss-bearing tokens before each position, so that a cut knows what each part bears.
    """

    def __init__(self, limits: Limits = Limits(), window: int = 256):
        self.limits, self.window = limits, window
        self.full = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        self.needs = np.zeros((window, 3))
        self.held: list[tuple[int, int, np.ndarray | None] | None] = [None] * window
        self.spare = list(range(window))
        self.free = self.full.copy()
        self.sequence = 0

    def add(self, example: int, length: int, loss: np.ndarray | None = None) -> Iterator[Piece]:
        """Take an example in; give the pieces placed meanwhile. ``loss`` None: all tokens bear it."""
        start = 0
        whole = self.limits.tokens
        if loss is None and self.limits.loss_tokens >= whole:
            while length - start >= whole and self.free[0] == whole:
                yield from self.place(example, start, whole, whole)
                start += whole
        if start < length:
            while not self.spare:
                yield from self.fill()
            slot = self.spare.pop()
            self.held[slot] = (example, start, loss)
            self.needs[slot] = length - start, 1, (length - start if loss is None else loss[length] - loss[start])

    def place(self, example: int, start: int, length: int, bears: float) -> Iterator[Piece]:
        yield Piece(example, start, length, self.sequence, int(self.limits.tokens - self.free[0]))
        self.free -= length, 1, bears
        if self.free[0] < 1 or self.free[1] < 1:
            self.close()

    def close(self) -> None:
        self.sequence += 1
        self.free = self.full.copy()

    def fill(self) -> Iterator[Piece]:
        """Place one held example, or the part of it that fits."""
        in_use = self.needs[:, 1] > 0
        fits = in_use & (self.needs <= self.free).all(axis=1)
        if fits.any():
            scores = (self.needs / self.full) @ (self.free / self.full)
            slot = int(np.argmax(np.where(fits, scores, -1)))
            example, start, _ = self.held[slot]
            length, _, bears = self.needs[slot]
            self.needs[slot], self.held[slot] = 0, None
            self.spare.append(slot)
            yield from self.place(example, start, int(length), bears)
            return
        slot = int(np.argmax(np.where(in_use, self.needs[:, 0], -1)))
        example, start, loss = self.held[slot]
        length = int(min(self.needs[slot, 0], self.free[0]))
        if loss is None:
            length = bears = int(min(length, self.free[2]))
        else:
            length = min(length, int(np.searchsorted(loss, loss[start] + self.free[2], side="right")) - 1 - start)
            bears = loss[start + length] - loss[start]
        if length < 1:
            self.close()
            return
        self.held[slot] = (example, start + length, loss)
        self.needs[slot] -= length, 0, bears
        yield from self.place(example, start, length, bears)

    def finish(self) -> Iterator[Piece]:
        while len(self.spare) < self.window:
            yield from self.fill()


PIECES = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def pack_texts(
    documents: DataFrame,
    tokenizer_path: str,
    key: str = "doc_id",
    text: str = "text",
    limits: Limits = Limits(),
    end_id: int = END_ID,
    prompt: str | None = None,
) -> DataFrame:
    """Tokenise texts, end each with ``end_id`` and pack all ids; one row for each piece.

    ``prompt`` names a column of text that comes before ``text`` and bears no loss, as in instruction
    data; then a sequence's limit on loss-bearing tokens counts. Without it all tokens bear loss.

    Each partition packs its own rows, so nothing is shuffled, and leaves one sequence that is
    not full. A null text counts as empty and yields the end id alone. Repeated rows are packed as
    often as they occur. ``sequence_id`` holds the partition's number in its upper bits.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        packer = Packer(limits)
        base = TaskContext.get().partitionId() << 40
        open_ids: dict[int, tuple[object, np.ndarray, int]] = {}
        serial = 0

        def rows(placed: Iterable[Piece]) -> list[tuple]:
            out = []
            for p in placed:
                name, ids, left = open_ids[p.example]
                crc = zlib.crc32(ids[p.start:p.start + p.length])
                out.append((name, p.start, p.length, crc, len(ids), base + p.sequence, p.offset))
                if left == p.length:
                    del open_ids[p.example]
                else:
                    open_ids[p.example] = name, ids, left - p.length
            return out

        for batch in batches:
            for part, texts in pieces(batch, "text"):
                ids, offsets = encoder.encode(texts)
                masked, masked_offsets = encoder.encode(as_texts(part.column(2))) if prompt else (ids[:0], np.zeros(len(offsets), int))
                out = []
                for i, name in enumerate(part.column(0).to_pylist()):
                    before = masked[masked_offsets[i]:masked_offsets[i + 1]]
                    own = np.concatenate([before, ids[offsets[i]:offsets[i + 1]], [end_id]]).astype("<u4")
                    open_ids[serial] = name, own, len(own)
                    loss = np.maximum(np.arange(len(own) + 1) - len(before), 0) if prompt else None
                    out += rows(packer.add(serial, len(own), loss))
                    serial += 1
                yield as_batch(out)
        yield as_batch(rows(packer.finish()))

    kind = documents.schema[key].dataType.simpleString()
    as_batch = batch_maker(kind)
    columns = [F.col(key).alias("key"), F.col(text).alias("text"), *([F.col(prompt).alias("prompt")] if prompt else [])]
    return documents.select(*columns).mapInArrow(run, f"key {kind}, {PIECES}").withColumnRenamed("key", key)


def batch_maker(kind: str) -> Callable[[list[tuple]], pa.RecordBatch]:
    """Turns rows of a key and whole numbers into a batch."""
    key_type = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind]

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * 7
        names = ["key", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
        return pa.RecordBatch.from_arrays([pa.array(columns[0], key_type), *[pa.array(c, pa.int64()) for c in columns[1:]]], names)

    return as_batch


def tokenizer_file(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens, for pretraining."""
    return pack_texts(spark.read.parquet(table_path(data_dir, "documents")), tokenizer_file())
