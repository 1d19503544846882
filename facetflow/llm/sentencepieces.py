"""Texts as vocabulary pieces, each with the bytes of the original text that it stands for.

A SentencePiece model first normalizes a text: wherever an entry of its compiled
character map begins, the longest one gives way to its replacement. Here this is
done for all texts of a slice at once, and every byte written remembers which
bytes it came from. The normalized text is then cut into pieces, and their
lengths lead back to spans of the original.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from facetflow.llm.bytetext import Texts, add_columns

#: Stands for a space in pieces (three bytes).
SPACE = "▁".encode()
#: Added to a model, this turns its own normalization off: no character map, no space before the text, none removed.
AS_IT_IS = b"\x1a\x06\x12\x00\x18\x00\x20\x00"


def fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of each field of a protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        tag = number()
        if tag & 7 == 0:
            yield tag >> 3, number()
        else:
            size = {1: 8, 5: 4}.get(tag & 7) or number()
            yield tag >> 3, message[at : at + size]
            at += size


class CharacterMap:
    """A compiled character map: a double-array trie of byte strings, then their replacements."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4 if compiled else 0)
        self.written = np.frombuffer(compiled, np.uint8, offset=min(len(compiled), 4 + size))
        self.stops = np.flatnonzero(self.written == 0)

    def longest(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Position of every byte at which an entry begins, the length of the longest one and its replacement's place."""
        n = len(texts.data)
        length, place = np.zeros(n, np.int64), np.zeros(n, np.int64)
        if len(self.units):
            at = np.arange(n)
            left = np.repeat(texts.offsets[1:], np.diff(texts.offsets)) - at
            node = np.full(n, self._step(self.units[:1])[0])
            read = 0
            while len(at):
                byte = texts.data[at + read].astype(np.uint32)
                node ^= byte
                unit = self.units[np.minimum(node, len(self.units) - 1)]
                known = (unit & np.uint32(0x800000FF)) == byte
                at, unit, node = at[known], unit[known], node[known] ^ self._step(unit[known])
                read += 1
                ends = (unit >> np.uint32(8) & np.uint32(1)) == 1
                length[at[ends]] = read
                place[at[ends]] = self.units[node[ends]] & np.uint32(0x7FFFFFFF)
                more = left[at] > read
                at, node = at[more], node[more]
        found = np.flatnonzero(length)
        return found, length[found], place[found]

    @staticmethod
    def _step(unit: np.ndarray) -> np.ndarray:
        return (unit >> np.uint32(10)) << ((unit & np.uint32(512)) >> np.uint32(6))


class Normalized:
    """Normalized texts; byte k of `texts` came from bytes `start[k]` to `end[k]` of all original texts."""

    def __init__(self, texts: Texts, start: np.ndarray, end: np.ndarray):
        self.texts, self.start, self.end = texts, start, end

    def rewrite(self, sizes: np.ndarray, at: np.ndarray, places: np.ndarray, written: np.ndarray) -> Normalized:
        """Each byte k as `sizes[k]` bytes: those of `written` from `places` on for the bytes `at`, copies for all others."""
        source = np.repeat(np.arange(len(sizes)), sizes)
        firsts = np.concatenate([[0], np.cumsum(sizes)])
        data = self.texts.data[source]
        count = sizes[at]
        inner = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        data[np.repeat(firsts[at], count) + inner] = written[np.repeat(places, count) + inner]
        return Normalized(Texts(data, firsts[self.texts.offsets]), self.start[source], self.end[source])


class Codec:
    """Encodes and decodes with one model, which must fall back to bytes for characters outside its vocabulary."""

    def __init__(self, model: bytes):
        parts = list(fields(model))
        trainer, normalizer = (dict(pair for number, spec in parts if number == k for pair in fields(spec)) for k in (2, 3))
        pieces = [dict(fields(piece)) for number, piece in parts if number == 1]
        kinds = np.array([piece.get(3, 1) for piece in pieces])
        if not trainer.get(35) or trainer.get(24) or (kinds == 4).any():
            raise ValueError("only models with byte fallback, spaces before words and no symbols of the user's own can be traced")
        self.map = CharacterMap(normalizer.get(2, b""))
        self.space_first, self.single_spaces = normalizer.get(3, 1), normalizer.get(4, 1)
        #: Bytes of normalized text that each piece takes; kind 6 is a single byte.
        self.sizes = np.where(kinds == 6, 1, [len(piece[1]) for piece in pieces])
        self.whole = SentencePieceProcessor(model_proto=model)
        self.cutter = SentencePieceProcessor(model_proto=model + AS_IT_IS)

    def normalize(self, texts: Texts) -> Normalized:
        at = np.arange(len(texts.data))
        out = Normalized(texts, at, at + 1)
        found, lengths, places = self.map.longest(texts)
        if len(found):
            taken, end = [], 0
            for k, (a, n) in enumerate(zip(found.tolist(), lengths.tolist(), strict=True)):
                if a >= end:  # an entry inside the one before it doesn't count
                    taken.append(k)
                    end = a + n
            found, lengths, places = found[taken], lengths[taken], places[taken]
            covered = np.zeros(len(at) + 1, np.int64)
            covered[found] += 1
            covered[found + lengths] -= 1
            sizes = 1 - np.cumsum(covered)[:-1]
            sizes[found] = self.map.stops[np.searchsorted(self.map.stops, places)] - places
            out.end[found] = found + lengths
            out = out.rewrite(sizes, found, places, self.map.written)
        blank = out.texts.data == 32
        if self.single_spaces:
            edges = out.texts.offsets[:-1][np.diff(out.texts.offsets) > 0]
            follows = np.concatenate([[False], blank[:-1]]) if len(blank) else blank
            follows[edges] = True
            out = out.rewrite((~(blank & follows)).astype(np.int64), at[:0], at[:0], self.map.written)
            blank = out.texts.data == 32
        spaces = np.flatnonzero(blank)
        return out.rewrite(np.where(blank, 3, 1), spaces, np.zeros(len(spaces), np.int64), np.frombuffer(SPACE, np.uint8))

    def encode(self, column: pa.Array) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Ids of each text, between begin and end id, and where each piece starts and ends in its bytes."""
        texts = Texts.of(column)
        found = self.normalize(texts)
        raw, bounds, first = found.texts.data.tobytes(), found.texts.offsets.tolist(), len(SPACE) if self.space_first else 0
        strings = [(SPACE[:first] + raw[a:b] if b > a else b"").decode() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        if self.single_spaces:
            strings = [x.rstrip("▁") for x in strings]
        out = []
        for k, ids in enumerate(self.cutter.encode(strings, out_type="numpy", num_threads=1)):
            origin, size = texts.offsets[k], texts.offsets[k + 1] - texts.offsets[k]
            stops = np.cumsum(self.sizes[ids]) - first + bounds[k]
            starts = stops - self.sizes[ids]
            # The space put before a text has no bytes of its own.
            start = found.start[np.maximum(starts, bounds[k])] - origin if len(ids) else starts
            end = np.where(stops > bounds[k], found.end[np.maximum(stops, 1) - 1] - origin, start) if len(ids) else stops
            out.append((np.concatenate([[self.whole.bos_id()], ids, [self.whole.eos_id()]]), np.concatenate([[0], start, [size]]), np.concatenate([[0], end, [size]])))
        return out

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        return self.whole.decode([x.tolist() for x in ids], num_threads=1)


@lru_cache(maxsize=1)
def codec(model: bytes) -> Codec:
    """The codec of a model, built once in each Python process."""
    return Codec(model)


def read_model(path: str | None = None) -> bytes:
    """A model file; by default piece_bpe_32k.model in the folder that the environment variable TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encode(docs: DataFrame, model: bytes, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """`docs` with `ids`, `starts` and `ends`: the pieces of each whole text and their spans in its UTF-8 bytes.

    The first and last id mark begin and end, with empty spans. A character
    outside the vocabulary becomes one piece for each of its bytes. Null and
    empty texts have only the two marks. Rows are encoded one by one, so equal
    rows have equal results; columns with the names of the new ones give way.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batch: pa.RecordBatch) -> list[pa.Array]:
        found = codec(shared.value).encode(batch.column(text))
        ends = np.concatenate([[0], np.cumsum([len(ids) for ids, _, _ in found])]).astype(np.int32)
        return [pa.ListArray.from_arrays(ends, np.concatenate(part).astype(np.int32)) for part in zip(*found, strict=True)]

    return add_columns(docs, text, "ids array<int>, starts array<int>, ends array<int>", run, keep)


def decode(encoded: DataFrame, model: bytes, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """`encoded` with the text of its ids; null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)
    schema = encoded.drop(into).schema.add(into, "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = codec(shared.value).decode([np.array(x or [], np.int32) for x in batch.column(ids).to_pylist()])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], schema.names)

    return encoded.drop(into).mapInArrow(run, schema)


def digest_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the number of its pieces, digests of their ids and of the text they give back, and the bytes that they span."""
    shared = spark.sparkContext.broadcast(read_model())

    def run(batch: pa.RecordBatch) -> list[pa.Array]:
        tool = codec(shared.value)
        found = tool.encode(batch.column("text"))
        texts = tool.decode([ids for ids, _, _ in found])
        return [
            pa.array([len(ids) for ids, _, _ in found], pa.int64()),
            pa.array([sha256(ids.astype("<u4").tobytes()).hexdigest() for ids, _, _ in found]),
            pa.array([sha256(x.encode()).hexdigest() for x in texts]),
            pa.array([int((ends - starts).sum()) for _, starts, ends in found], pa.int64()),
        ]

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return add_columns(docs, "text", "n_tokens long, ids_sha256 string, decoded_sha256 string, n_spanned long", run, ["doc_id"])
