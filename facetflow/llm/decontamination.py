"""Benchmark decontamination with a positional inverted index over the corpus.

Each slice of documents becomes one shard of the index: for every word, the
sorted positions at which it stands. A benchmark phrase is searched from its
rarest word in the shard: that word's positions, shifted to where the phrase
would begin, are intersected with the shifted positions of the next rarer
words until none is left or all words agree. The benchmark travels to the
shards, the corpus never moves, so no word and no document can become a hot key.

The benchmark has to fit in memory; `Phrases.of` refuses one above its limit
instead of searching only part of it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetflow.llm.bytetext import WORDLIKE, Texts, add_columns


@dataclass
class Phrases:
    """Distinct runs of `size` words of the benchmark, each with the items that hold it."""

    words: np.ndarray  # phrases x size; 0 beyond the end of a shorter item
    lengths: np.ndarray
    phrase: np.ndarray  # with `item`: which phrase stands in which item
    item: np.ndarray
    names: list[str]  # of the items, sorted

    @classmethod
    def of(cls, items: DataFrame, name: str, text: str, size: int = 10, limit: int = 256 << 20) -> Phrases:
        """Read a benchmark of at most `limit` bytes of text; items without words hold no phrase.

        The texts of items without a name are searched too, but add no name to what they match.
        """
        items = items.select(F.col(name).cast("string"), text).filter(f"`{text}` is not null")
        total = items.agg(F.sum(F.octet_length(text))).head()[0] or 0
        if total > limit:
            raise ValueError(f"the benchmark has {total} bytes of text; split it into parts of at most {limit}")
        rows = items.distinct().collect()
        names = sorted({r[0] for r in rows if r[0] is not None})
        place = {x: i for i, x in enumerate(names)}
        texts = Texts.of(pa.array([r[1] for r in rows], pa.string())).lower()
        starts, ends, bounds = texts.words(WORDLIKE)
        hashes = texts.hashes(starts, ends)
        found: dict[bytes, set[int]] = {}
        for r, a, b in zip(rows, bounds[:-1], bounds[1:], strict=True):
            item = {place[r[0]]} if r[0] is not None else set()
            for at in range(a, max(b - size, a) + 1 if b > a else a):
                found.setdefault(hashes[at : min(at + size, b)].tobytes(), set()).update(item)
        words, lengths = np.zeros((len(found), size), np.uint64), np.zeros(len(found), np.int64)
        for k, raw in enumerate(found):
            lengths[k] = len(raw) // 8
            words[k, : lengths[k]] = np.frombuffer(raw, np.uint64)
        pairs = [(k, i) for k, own in enumerate(found.values()) for i in own]
        return cls(words, lengths, *np.array(pairs, np.int64).reshape(-1, 2).T, names)


class Shard:
    """Positions of every word of a slice of documents."""

    def __init__(self, words: np.ndarray, bounds: np.ndarray):
        self.bounds, self.size = bounds, len(words)
        order = np.argsort(words, kind="stable")
        ranked = words[order]
        first = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]])) if len(words) else np.zeros(0, np.int64)
        self.terms, self.starts = ranked[first], np.append(first, len(words))
        # One sorted list: position p of term t is t * size + p.
        self.postings = np.repeat(np.arange(len(first)), np.diff(self.starts)) * self.size + order

    def find(self, phrases: Phrases, within: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Phrase and first position of each exact match, and the positions of near matches.

        Near: all words of the phrase stand, in any order, at most `within`
        words from its rarest one.
        """
        nothing = np.zeros(0, np.int64)
        if not self.size or not len(phrases.words):
            return nothing, nothing, nothing
        term = np.minimum(np.searchsorted(self.terms, phrases.words), len(self.terms) - 1)
        counts = np.where(self.terms[term] == phrases.words, self.starts[term + 1] - self.starts[term], 0)
        beyond = np.arange(phrases.words.shape[1]) >= phrases.lengths[:, None]
        counts[beyond] = self.size + 1
        which = np.flatnonzero(counts.min(axis=1) > 0)
        rank = np.argsort(counts[which], axis=1, kind="stable")  # rarest word first
        rarest = term[which, rank[:, 0]]
        n = self.starts[rarest + 1] - self.starts[rarest]
        row = np.repeat(np.arange(len(which)), n)
        at = self.postings[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + self.starts[rarest[row]]] - rarest[row] * self.size
        doc = np.searchsorted(self.bounds, at, side="right") - 1
        low, high = self.bounds[doc], self.bounds[doc + 1]
        begin = at - rank[row, 0]
        exact = (begin >= low) & (begin + phrases.lengths[which[row]] <= high)
        row_e, begin = row[exact], begin[exact]
        near = np.arange(len(row))
        for k in range(1, rank.shape[1]):
            own = which[row_e], rank[row_e, k]
            wanted = term[own] * self.size + begin + rank[row_e, k]
            hit = self.postings[np.minimum(np.searchsorted(self.postings, wanted), self.size - 1)] == wanted
            hit |= beyond[own]
            row_e, begin = row_e[hit], begin[hit]
            own = which[row[near]], rank[row[near], k]
            first = term[own] * self.size + np.maximum(at[near] - within, low[near])
            last = term[own] * self.size + np.minimum(at[near] + within, high[near] - 1)
            hit = self.postings[np.minimum(np.searchsorted(self.postings, first), self.size - 1)]
            near = near[(hit >= first) & (hit <= last) | beyond[own]]
        return which[row_e], begin, np.unique(at[near])


def match_benchmark(docs: DataFrame, phrases: Phrases, text: str = "text", keep: list[str] | None = None, within: int = 15) -> DataFrame:
    """`docs` with what each whole text shares with the benchmark.

    Adds `n_words`, `n_hit` (words inside any exact match), `longest` (words of
    the longest phrase matched exactly, 0 without any), `items` (sorted
    names of the items matched, those without a name left out) and `n_near` (places where all words of a
    phrase stand close together, exact matches included). A null text has no
    words and matches nothing; so does every text if the benchmark is empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(phrases)

    def search(batch: pa.RecordBatch) -> list[pa.Array]:
        phrases, texts = shared.value, Texts.of(batch.column(text)).lower()
        starts, ends, bounds = texts.words(WORDLIKE)
        which, begin, near = Shard(texts.hashes(starts, ends), bounds).find(phrases, within)
        edges = np.zeros(len(starts) + 1, np.int64)
        np.add.at(edges, begin, 1)
        np.add.at(edges, begin + phrases.lengths[which], -1)
        hit = np.concatenate([[0], np.cumsum(np.cumsum(edges[:-1]) > 0)])
        items: list[set[int]] = [set() for _ in range(len(texts))]
        doc = np.searchsorted(bounds, begin, side="right") - 1
        for d, p in np.unique(np.stack([doc, which]), axis=1).T.tolist():
            items[d].update(phrases.item[np.searchsorted(phrases.phrase, p) : np.searchsorted(phrases.phrase, p, side="right")].tolist())
        longest = np.zeros(len(texts), np.int64)
        np.maximum.at(longest, doc, phrases.lengths[which])
        return [
            pa.array(np.diff(bounds)),
            pa.array(hit[bounds[1:]] - hit[bounds[:-1]]),
            pa.array(longest),
            pa.array([[phrases.names[i] for i in sorted(x)] for x in items], pa.list_(pa.string())),
            pa.array(np.diff(np.searchsorted(near, bounds))),
        ]

    return add_columns(docs, text, "n_words long, n_hit long, longest long, items array<string>, n_near long", search, keep)


def flag_contaminated(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how much of it consists of ten-word passages of the benchmark."""
    phrases = Phrases.of(spark.read.parquet(f"{folder}/benchmark.parquet"), "item_id", "text")
    found = match_benchmark(spark.read.parquet(f"{folder}/documents.parquet"), phrases, keep=["doc_id"])
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "n_near",
    )
