"""Document fingerprints from the phrases of a Lempel-Ziv parse.

Each text is cut, from left to right, into the shortest phrases of at
least `SHORTEST` bytes that it has not used before. Texts that compress well together share many phrases, so the
overlap of two phrase sets measures likeness much as compression would. A
fingerprint keeps, for each of `BINS` classes of phrase hashes, the smallest
one; the share of equal entries estimates the overlap.
"""

from __future__ import annotations

from itertools import chain, pairwise

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame

from facetflow.llm.bytetext import Texts, add_columns

BINS = 128
#: Bytes of the shortest phrase. One to three bytes repeat in any text and tell nothing.
SHORTEST = 4
#: Entry of a class without phrases.
NONE = np.uint64(0xFFFF)


def phrase_ends(text: bytes) -> list[int]:
    """Where the phrases of the parse end; the last one may be short or repeat an earlier phrase."""
    seen: set[bytes] = set()
    add, ends, at, size = seen.add, [], 0, len(text)
    put = ends.append
    while at < size:
        end = at + SHORTEST
        while (phrase := text[at:end]) in seen and end < size:
            end += 1
        add(phrase)
        at = end
        put(end)
    if ends:
        ends[-1] = size
    return ends


def fingerprints(column: pa.Array) -> np.ndarray:
    """One row of `BINS` 16-bit entries for each text; nulls are empty texts."""
    texts = Texts.of(column)
    raw, out = texts.data.tobytes(), np.full(len(texts) * BINS, NONE)
    ends = [phrase_ends(raw[a:b]) for a, b in pairwise(texts.offsets.tolist())]
    counts = np.fromiter(map(len, ends), np.int64, len(ends))
    owners = np.repeat(np.arange(len(ends)), counts)
    ends = np.fromiter(chain.from_iterable(ends), np.int64, len(owners)) + texts.offsets[owners]
    if len(ends):
        hashes = texts.hashes(np.concatenate([[0], ends[:-1]]), ends)
        np.minimum.at(out, owners * BINS + (hashes % np.uint64(BINS)).astype(np.int64), hashes // np.uint64(BINS) % NONE)
    return out.astype(np.uint16).reshape(-1, BINS)


def written(prints: np.ndarray) -> pa.Array:
    """Fingerprints as hexadecimal strings, four digits for each entry."""
    return pa.array([row.astype(">u2").tobytes().hex() for row in prints], pa.string())


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated overlap (0 to 1) of the phrase sets, row by row; two empty texts are alike."""
    used = (a != NONE) | (b != NONE)
    n = used.sum(axis=1)
    return np.where(n > 0, ((a == b) & used).sum(axis=1) / np.maximum(n, 1), 1.0)


def add_fingerprints(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """`docs` with the column `fingerprint`; equal texts, and null and empty ones, have equal fingerprints."""
    return add_columns(docs, text, "fingerprint string", lambda batch: [written(fingerprints(batch.column(text)))], keep)
