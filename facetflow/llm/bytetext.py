"""Whole Arrow text columns as numpy byte arrays: words and hashes without a Python loop.

A column's texts lie back to back in one buffer. Word boundaries and the hash
of any byte span are found for all texts of a batch at once. Both word classes
used here are unions of single bytes in UTF-8, so no text is decoded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: A-Z to a-z, every other byte unchanged.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of `[^\x20\x09-\x0D]+`: everything but ASCII white space.
PRINTED = np.ones(256, dtype=bool)
PRINTED[[9, 10, 11, 12, 13, 32]] = False

#: Bytes of `[^\x00-\x2F\x3A-\x60\x7B-\x7F]+`: digits, lower-case letters, all of non-ASCII.
WORDLIKE = np.zeros(256, dtype=bool)
WORDLIKE[48:58] = WORDLIKE[97:123] = WORDLIKE[128:] = True

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
PIECE_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """A fixed bijection of 64-bit numbers that spreads every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: One random-looking 64-bit number for each byte value.
BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * BASE)


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n + 1, BASE), np.full(n + 1, BASE_INVERSE)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n (or more) of the hash base and of its inverse modulo 2**64."""
    return _powers(1 << max(16, int(n).bit_length()))


class Texts:
    """The texts of one string column: `data` (bytes) and `offsets` (n + 1 positions)."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets.astype(np.int64)
        self._sums: np.ndarray | None = None

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """Of strings or binary values. Nulls become empty texts."""
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if column.null_count:
            column = column.fill_null("")
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lower(self) -> Texts:
        return Texts(LOWER[self.data], self.offsets)

    def words(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end byte of every maximal run of `inside` bytes, and the words before each text.

        No word crosses two texts. Words of text i are those from bounds[i] to bounds[i + 1].
        """
        held = np.zeros(len(self.data) + 1, dtype=bool)
        held[:-1] = inside[self.data]
        first = held[:-1].copy()
        first[1:] &= ~held[:-2]
        last = held[:-1] & ~held[1:]
        cuts = self.offsets[:-1][np.diff(self.offsets) > 0]  # where a non-empty text begins
        first[cuts] = held[cuts]
        cuts = cuts[cuts > 0] - 1
        last[cuts] = held[cuts]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each byte span; equal bytes hash alike wherever they stand."""
        up, down = powers(len(self.data) + 1)
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
            np.cumsum(BYTE_CODES[self.data] * up[: len(self.data)], out=self._sums[1:])
        return mix((self._sums[ends] - self._sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def shingles(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words inside each text, and the runs before each text.

    A text with fewer words, but at least one, has one run: all its words.
    """
    counts = np.diff(bounds)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out = np.concatenate([[0], np.cumsum(runs)])
    owner = np.repeat(np.arange(len(counts)), runs)
    at = np.arange(out[-1]) - out[owner] + bounds[owner]
    left = np.minimum(size, counts[owner])
    total = np.zeros(len(at), dtype=np.uint64)
    for k in range(size):
        inside = left > k
        step = words[np.where(inside, at + k, 0)] if len(words) else total
        total = np.where(inside, mix(total * BASE + step + np.uint64(1)), total)
    return total, out


def pieces(batches: Iterator[pa.RecordBatch], text: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about `limit` text bytes; a longer text comes alone, whole."""
    for batch in batches:
        ends = np.cumsum(np.diff(Texts.of(batch.column(text)).offsets))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(at, to - at)
            at = to


def add_columns(docs: DataFrame, text: str, added: str, make: Callable, keep: list[str] | None = None, limit: int = PIECE_BYTES, use: tuple[str, ...] = ()) -> DataFrame:
    """`docs` with columns computed from whole texts, slice by slice, on the executors.

    `make(batch)` gets rows as an Arrow batch and returns one array for each
    column of the schema string `added`. Of the columns in `docs`, those of
    `keep` stay (default: all); one with the name of an added column gives way. `make`
    sees these, the text and the columns of `use`.
    """
    new = StructType.fromDDL(added)
    names = [c for c in (docs.columns if keep is None else keep) if c not in new.names]
    read = list(dict.fromkeys([*names, text, *use]))
    docs = docs.select(*[F.col(f"`{c}`") for c in read])
    schema = StructType([*(docs.schema[c] for c in names), *new.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text, limit):
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), *make(batch)], schema.names)

    return docs.mapInArrow(run, schema)
