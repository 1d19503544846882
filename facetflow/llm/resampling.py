"""Importance resampling: draws the documents that look most like a target text collection.

Words and word runs are hashed into buckets. How much more frequent a bucket is
in the target than in the corpus is its gain, and a document's weight is the sum
of its features' gains, looked up in one array. With random noise of the right
form (Gumbel) added, the highest scores are a draw without replacement, each document
in proportion to its likelihood ratio.

To find the lowest score drawn, a quantile sketch gives a narrow bracket around
it. Exact counts outside the bracket show whether it holds the cutoff; if not it is
widened. Only the rows inside are sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from facetflow.llm.bytetext import BASE, WORDLIKE, Texts, add_columns, mix, pieces
from facetflow.llm.ordering import running_total, stored

#: Scores are sorted by falling score, then by id without nulls first, then by place in the table.
ORDER = ["_falling", "_unnamed", "doc_id", "_row"]


def features(column: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and text of every run of 1 to `longest` words, and the words of each text.

    A run's bucket is the CRC-32 of its words, joined by one space, modulo `buckets`.
    """
    texts = Texts.of(column).lower()
    starts, ends, bounds = texts.words(WORDLIKE)
    raw, words = texts.data.tobytes(), texts.hashes(starts, ends)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    runs, found, owners = words, [], []
    for size in range(1, longest + 1):
        if size > 1:
            runs = mix(runs[:-1] * BASE + words[size - 1 :])
        inside = np.flatnonzero(owner[: len(runs)] == owner[size - 1 :]) if len(runs) else np.zeros(0, np.int64)
        # Texts repeat their words, so each different run is spelled out once.
        _, first, which = np.unique(runs[inside], return_index=True, return_inverse=True)
        spelled = (b" ".join(raw[starts[k] : ends[k]] for k in range(at, at + size)) for at in inside[first].tolist())
        found.append(np.fromiter((crc32(x) % buckets for x in spelled), np.int64, len(first))[which])
        owners.append(owner[inside])
    return np.concatenate(found), np.concatenate(owners), np.diff(bounds)


def bucket_counts(docs: DataFrame, text: str, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in pieces(batches, text):
            total += np.bincount(features(batch.column(text), longest, buckets)[0], minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    counts = docs.select(text).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(buckets, np.int64)
    out[counts["bucket"].to_numpy()] = counts["n"].to_numpy()
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of how much more frequent each bucket is in the target, rounded down; one is added to every count."""
    all_corpus, all_target, n = int(corpus.sum()), int(target.sum()), len(corpus)
    ratios = ((t + 1) * (all_corpus + n) / ((s + 1) * (all_target + n)) for s, t in zip(corpus.tolist(), target.tolist(), strict=True))
    return np.array([math.floor(1000 * math.log(x)) for x in ratios], np.int64)


def noise(seed: int) -> Column:
    """Gumbel noise in thousandths, rounded down, that depends on doc_id and seed alone."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def weigh(docs: DataFrame, target: DataFrame, text: str = "text", longest: int = 1, buckets: int = 10_000, keep: list[str] | None = None) -> DataFrame:
    """`docs` with `n_words`, `n_features` and `weight`, the log likelihood ratio of target to corpus in thousandths.

    Both tables have their texts in the column `text`. Null, empty and wordless
    texts have weight 0; equal texts have equal weights. `buckets` bounds what is
    sent to the executors: one number each.
    """
    gains = bucket_gains(bucket_counts(docs, text, longest, buckets), bucket_counts(target, text, longest, buckets))
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def run(batch: pa.RecordBatch) -> list[pa.Array]:
        found, owners, words = features(batch.column(text), longest, buckets)
        weights = np.zeros(len(words), np.int64)
        np.add.at(weights, owners, shared.value[found])
        return [pa.array(words), pa.array(np.bincount(owners, minlength=len(words))), pa.array(weights)]

    return add_columns(docs, text, "n_words long, n_features long, weight long", run, keep)


def bracket(scores: DataFrame, wanted: int, total: int, accuracy: int = 10_000) -> tuple[int, int, int]:
    """Lowest and highest score of a narrow range that holds the `wanted`-th highest of `total`, and the scores above it.

    `scores` has the column `score`; `wanted` is from 1 to `total`.
    """
    share, width = 1 - wanted / total, 2 / accuracy
    while True:
        around = [max(0.0, share - width), min(1.0, share + width)]
        low, high = scores.agg(F.percentile_approx("score", around, accuracy)).head()[0]
        above, inside = scores.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score").between(low, high))).head()
        if above < wanted <= above + inside:
            return low, high, above
        width *= 8  # at the latest, the whole range holds it


def resample(scored: DataFrame, share: float, least_words: int) -> DataFrame:
    """`scored` with `rank`: 1, 2, 3... for the rows drawn, from the highest score down, and null for the others.

    Takes the columns doc_id, n_words and score. Of the rows with `least_words` words
    or more, `share` (rounded down to whole rows) are drawn. Equal scores go to the smaller
    doc_id, null last; rows that share both are told apart by their place in the table.
    """
    marked = {"_row": F.monotonically_increasing_id(), "_falling": -F.col("score"), "_unnamed": F.col("doc_id").isNull()}
    scored = stored(scored.withColumns(marked))
    able = scored.filter(F.col("n_words") >= least_words)
    total = able.count()
    wanted = math.floor(Fraction(str(share)) * total)
    if not wanted:
        return scored.drop("_row", "_falling", "_unnamed").withColumn("rank", F.lit(None).cast("long"))
    low, high, above = bracket(able, wanted, total)
    inside = able.filter(F.col("score").between(low, high)).select(*ORDER, F.lit(1).cast("long").alias("_one"))
    last = running_total(inside, ORDER, "_one", "place").filter(F.col("place") == wanted - above - 1).head()
    # The last row drawn splits the table: whatever sorts after it stays behind.
    place = F.struct(*ORDER)
    end = F.struct(*[F.lit(last[c]).cast(scored.schema[c].dataType).alias(c) for c in ORDER])
    drawn = (F.col("n_words") >= least_words) & (place <= end)
    ranked = running_total(scored.filter(drawn).withColumn("_one", F.lit(1).cast("long")), ORDER, "_one", "rank").withColumn("rank", F.col("rank") + 1)
    rest = scored.filter(~drawn).withColumn("rank", F.lit(None).cast("long"))
    return ranked.drop("_one").unionByName(rest).drop("_row", "_falling", "_unnamed")


def draw_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the rank of the tenth that is drawn."""
    docs, target = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    scored = weigh(docs, target, keep=["doc_id"]).withColumn("score", F.col("weight") + noise(2024))
    return resample(scored, 0.1, 20).select("doc_id", "n_features", "weight", "score", "rank")
