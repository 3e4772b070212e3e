"""Words of many texts at once: positions and 64-bit hashes as numpy arrays.

A word is a maximal run of bytes other than space, tab, newline, vertical tab, form feed and
carriage return. Since those are single bytes in UTF-8, words never cut a character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_rng = np.random.default_rng(20240229)
BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
WORD_CODES = np.where(IS_SPACE, np.uint64(0), BYTE_CODES)
LOWER_WORD_CODES = WORD_CODES.copy()
LOWER_WORD_CODES[ord("A"):ord("Z") + 1] = WORD_CODES[ord("a"):ord("z") + 1]
STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Texts:
    """Some texts in one buffer: text i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """The number of the text each byte position lies in."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def bytes_of(self, i: int) -> memoryview:
        return memoryview(self.data[self.offsets[i]:self.offsets[i + 1]])


@dataclass
class Words:
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray
    first: np.ndarray  # first[i] is the number of words before text i; one entry more than texts


def as_texts(column: pa.Array | pa.ChunkedArray) -> Texts:
    """A string column as one buffer; a null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.large_binary())
    if column.null_count:
        column = pc.fill_null(column, "" if not pa.types.is_binary(column.type) else b"")
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8) if len(column) else np.zeros(0, np.uint8)
    return Texts(data[offsets[0]:offsets[-1]], offsets - offsets[0])


def pieces(batch: pa.RecordBatch | pa.Table, column: str, most: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut a batch into runs of rows with about ``most`` bytes of text (one row at least)."""
    texts = as_texts(batch.column(column))
    row = 0
    while row < batch.num_rows:
        end = int(np.searchsorted(texts.offsets, texts.offsets[row] + most, side="right")) - 1
        end = min(max(end, row + 1), row + 60_000, batch.num_rows)
        low, high = texts.offsets[row], texts.offsets[end]
        yield batch.slice(row, end - row), Texts(texts.data[low:high], texts.offsets[row:end + 1] - low)
        row = end


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def segment_hashes(data: np.ndarray, starts: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Hash of the bytes from each start to the next one (the last: to the end of ``data``).

    Bytes with code 0 at the end of a segment do not count.
    """
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = np.diff(starts, append=len(data))
    powers = np.full(int(lengths.max()), STEP)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    at = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    return mix(np.add.reduceat(codes[data[starts[0]:]] * powers[at], starts - starts[0]))


def find_words(texts: Texts, codes: np.ndarray = WORD_CODES, cut: tuple[np.ndarray, np.ndarray] | None = None) -> Words:
    """All words; ``LOWER_WORD_CODES`` makes hashes ignore the case of A-Z.

    ``cut`` names two classes of bytes: words are also cut between one of the first and one of
    the second.
    """
    n = len(texts.data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = ~IS_SPACE[texts.data]
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    edges = texts.offsets[(texts.offsets > 0) & (texts.offsets < n)]
    begins[edges] = inside[1:-1][edges]
    ends[edges - 1] = inside[1:-1][edges - 1]
    if cut is not None:
        between = cut[0][texts.data[:-1]] & cut[1][texts.data[1:]]
        begins[1:] |= between
        ends[:-1] |= between
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    first = np.searchsorted(start, texts.offsets)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    return Words(start, end, text, segment_hashes(texts.data, start, codes), first)


def ngrams(hashes: np.ndarray, text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(position of the first word, hash) of every n consecutive words within one text."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for k in range(n):
        total = (total + hashes[k:k + count]) * STEP
    at = np.flatnonzero(text[:count] == text[n - 1:])
    return at, mix(total[at])


def cover(positions: np.ndarray, length: int, total: int) -> np.ndarray:
    """Which of ``total`` places lie in a run of ``length`` places from one of ``positions``."""
    change = np.bincount(positions, minlength=total + 1) - np.bincount(np.minimum(positions + length, total), minlength=total + 1)
    return np.cumsum(change[:total]) > 0


def runs(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """Cut sorted batches into one table for each run of equal whole numbers in ``column``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(column).to_numpy()
        edges = np.flatnonzero(values[1:] != values[:-1]) + 1
        if held and held[-1].column(column)[0].as_py() != values[0]:
            yield pa.Table.from_batches(held)
            held = []
        for a, b in zip(np.append(0, edges), np.append(edges, len(values))):
            held.append(batch.slice(a, b - a))
            if b < len(values):
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)
