"""Groups of documents that are copies or near copies of each other.

Documents are sets of word shingles. SuperMinHash signatures, cut into bands,
bring similar sets into common buckets; links are then confirmed on the full
sets, and linked documents are grouped.

Equal sets are one class from the start, and only one document of a class goes
on. Inside a bucket nobody is compared with everybody: members are compared with
the bucket's ends, so a bucket of n members costs about n comparisons. Members
of buckets that hold several groups even then, such as texts around the same
boilerplate, are paired by their rarest shingles instead: sets that overlap
enough share one of those, whatever else they have in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from facetflow.llm.bytetext import BASE, PRINTED, Texts, add_columns, mix, shingles
from facetflow.llm.components import connected_components
from facetflow.llm.ordering import sized, stored

BANDS, ROWS = 20, 3
#: Rounds in which buckets are folded around their ends, before what is left is paired exactly.
FOLDS = 3


def super_minhash(elements: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """Signatures of several sets; the elements of set i are those from bounds[i] to bounds[i + 1].

    Each element visits all entries in an order of its own and offers, at the
    k-th, k plus a random fraction. An entry keeps the smallest offer. All sets
    make their k-th step together, and one whose entries all hold less than k is
    finished: no later offer can be smaller. Large sets end after a step or two.
    """
    sets = len(bounds) - 1
    out = np.full(sets * size, np.iinfo(np.uint64).max, np.uint64)
    owner = np.repeat(np.arange(sets), np.diff(bounds))
    order = None  # for each element still at work, its shuffled entries (Fisher-Yates, one swap a step)
    for k in range(size):
        if k:
            busy = (out.reshape(sets, size) >> np.uint64(56)).max(axis=1) >= k
            left = busy[owner]
            elements, owner = elements[left], owner[left]
            order = order[left] if order is not None else None
        if not len(elements):
            break
        draw = mix(elements + np.uint64((k + 1) * int(BASE) & (1 << 64) - 1))
        at = (k + draw % np.uint64(size - k)).astype(np.int64)
        if order is None:
            entry = at
            if k == 0:
                first = at
        else:
            row = np.arange(len(at))
            entry = order[row, at].astype(np.int64)
            order[row, at] = order[row, k]
        np.minimum.at(out, owner * size + entry, np.uint64(k << 56) | draw >> np.uint64(8))
        if order is None:
            order = np.broadcast_to(np.arange(size, dtype=np.uint8), (len(at), size)).copy()
            order[np.arange(len(at)), first] = 0
    return out.reshape(sets, size)


def distinct_shingles(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingles of each text, one text after the other, and those before each text."""
    starts, ends, bounds = texts.words(PRINTED)
    found, runs = shingles(texts.hashes(starts, ends), bounds, size)
    owner = np.repeat(np.arange(len(texts)), np.diff(runs))
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    return found[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def _summaries(docs: DataFrame, size: int) -> DataFrame:
    """For each document the number of its shingles, a digest of the set, and its buckets."""

    def run(batch: pa.RecordBatch) -> list[pa.Array]:
        found, bounds = distinct_shingles(Texts.of(batch.column("text")).lower(), size)
        counts = np.diff(bounds)
        sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(found ^ np.uint64(salt)), dtype=np.uint64)]) for salt in (11, 23)]
        digest = [(s[bounds[1:]] - s[bounds[:-1]]).view(np.int64) for s in sums]
        bands = super_minhash(found, bounds, BANDS * ROWS).reshape(len(counts), BANDS, ROWS)
        keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2]).copy()
        for k in range(ROWS):
            keys = mix(keys * BASE + bands[:, :, k])
        keys = pa.FixedSizeListArray.from_arrays(pa.array(keys.view(np.int64).ravel()), BANDS).cast(pa.list_(pa.int64()))
        return [pa.array(counts), *map(pa.array, digest), keys]

    return add_columns(docs, "text", "n_shingles long, high long, low long, buckets array<long>", run, ["doc_id"])


def _with_texts(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The texts of both ends of each pair."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    texts = docs.select(F.col("doc_id").alias("id"), "text").join(sized(ids), "id", "left_semi").dropDuplicates(["id"])
    first, second = (texts.select(F.col("id").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab")
    return pairs.join(first, "a").join(second, "b")


def confirmed(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Those pairs (a, b) of doc_ids whose full sets overlap by at least `percent` of their union."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                others = part.column("b").to_numpy()
                held, place = np.unique(others, return_index=True)  # a text that many are compared with is cut up once
                own, bounds = distinct_shingles(Texts.of(part.column("text_a")).lower(), size)
                other, limits = distinct_shingles(Texts.of(part.column("text_b").take(pa.array(place))).lower(), size)
                kept = np.zeros(part.num_rows, bool)
                for i, j in enumerate(np.searchsorted(held, others)):
                    x, y = own[bounds[i] : bounds[i + 1]], other[limits[j] : limits[j + 1]]
                    if len(x) and len(y):
                        if len(x) > len(y):
                            x, y = y, x
                        same = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
                        kept[i] = 100 * same >= percent * (len(x) + len(y) - same)
                yield part.select(["a", "b"]).filter(pa.array(kept))

    return _with_texts(pairs, docs).select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def _candidates(members: DataFrame, percent: int) -> DataFrame:
    """Pairs to compare inside buckets that hold more than one group.

    Every member meets the bucket's first and last member of another group than
    its own, if their sizes allow the overlap asked for.
    """
    member = F.struct("doc_id", "n_shingles", "component")
    ends = members.groupBy("bucket").agg(F.min_by(member, F.struct("component", "doc_id")).alias("first"), F.max_by(member, F.struct("component", "doc_id")).alias("last"))
    ends = ends.filter(F.col("first.component") != F.col("last.component"))
    met = members.join(ends, "bucket").select("doc_id", "n_shingles", "component", F.explode(F.array("first", "last")).alias("end"))
    small, large = F.least("n_shingles", "end.n_shingles"), F.greatest("n_shingles", "end.n_shingles")
    met = met.filter((F.col("component") != F.col("end.component")) & (100 * small >= percent * large))
    return met.select(F.greatest("doc_id", "end.doc_id").alias("a"), F.least("doc_id", "end.doc_id").alias("b")).distinct()


def _shingle_rows(docs: DataFrame, size: int) -> DataFrame:
    """One row for each distinct shingle of each document."""

    def run(batch: pa.RecordBatch) -> list[pa.Array]:
        found, bounds = distinct_shingles(Texts.of(batch.column("text")).lower(), size)
        return [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(found.view(np.int64)))]

    return add_columns(docs, "text", "shingles array<long>", run, ["doc_id"]).select("doc_id", F.explode("shingles").alias("shingle"))


def _undecided_pairs(members: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """All pairs of different groups that may still be linked, from buckets whose members didn't all meet.

    Shingles are ranked within each set from the most to the least common. If two
    sets overlap enough, the rarest shingle they share has so high a rank in both
    that all from there on could make up the overlap; no other pairs are formed.
    Inside the group of a shingle, only members outside its largest component
    meet everybody, so thousands of copies of one text don't meet each other.
    """
    # In a bucket of three, everybody has met an end.
    open_buckets = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min("component").alias("low"), F.max("component").alias("high")).filter("n > 3 and low != high")
    open_sets = stored(members.join(open_buckets.select("bucket"), "bucket", "left_semi").select("doc_id", "n_shingles", "component").distinct())
    texts = docs.select("doc_id", "text").join(sized(open_sets.select("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    rows = stored(_shingle_rows(texts, size))
    common = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    order = Window.partitionBy("doc_id").orderBy(F.desc("n"), "shingle")
    ranked = rows.join(common, "shingle").withColumn("rank", F.row_number().over(order)).drop("n").join(open_sets, "doc_id")
    ranked = stored(ranked.filter(100 * F.col("rank") >= percent * F.col("n_shingles")))
    largest = ranked.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("n")).groupBy("shingle")
    largest = largest.agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.count(F.lit(1)).alias("groups")).filter("groups > 1").drop("groups")
    held = ranked.join(largest, "shingle")
    others = held.filter("component != largest").select("shingle", *[F.col(c).alias(f"other_{c}") for c in ("doc_id", "n_shingles", "component", "rank")])
    overlap = (100 + percent) * F.least("rank", "other_rank") >= percent * (F.col("n_shingles") + F.col("other_n_shingles"))
    met = held.withColumnRenamed("shingle", "own").join(others, (F.col("own") == F.col("shingle")) & (F.col("component") != F.col("other_component")) & overlap)
    return met.select(F.greatest("doc_id", "other_doc_id").alias("a"), F.least("doc_id", "other_doc_id").alias("b")).distinct()


def _untested(pairs: DataFrame, tested: DataFrame | None) -> DataFrame:
    return stored(pairs if tested is None else pairs.join(tested, ["a", "b"], "left_anti"))


def group_near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """`doc_id`, `n_shingles`, `component_id` and `kept` for every row of `docs` (doc_id, text).

    Words are runs of anything but ASCII white space, without regard to the case
    of A-Z; a set holds the distinct runs of `size` words, or all words as one if
    there are fewer. Documents are linked if their sets overlap by `percent` of
    their union, and a component is named after its smallest doc_id, whose row is
    kept. Null and empty texts, and rows without doc_id, are linked with nothing.
    Rows that share a doc_id count as one document.
    """
    sets = stored(_summaries(docs.select("doc_id", "text"), size))
    linkable = sets.filter("n_shingles > 0 and doc_id is not null")
    classes = stored(linkable.groupBy("high", "low", "n_shingles").agg(F.min("doc_id").alias("doc_id"), F.any_value("buckets").alias("buckets")))
    members = classes.select("doc_id", "n_shingles", F.explode("buckets").alias("bucket"))
    # A bucket with one class has nothing to compare.
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("bucket")
    members = stored(members.join(shared, "bucket"))
    links, groups, tested = None, None, None
    for last in [False] * FOLDS + [True]:
        own = members.withColumn("component", F.col("doc_id"))
        if groups is not None:
            own = members.join(groups, members.doc_id == groups.node, "left").select("doc_id", "n_shingles", "bucket", F.coalesce("component", "doc_id").alias("component"))
        pairs = _untested(_undecided_pairs(own, docs, size, percent) if last else _candidates(own, percent), tested)
        if pairs.isEmpty():
            continue
        tested = pairs if tested is None else tested.union(pairs)
        new = stored(confirmed(pairs, docs, size, percent))
        if not new.isEmpty():
            links = new if links is None else links.union(new)
            groups = connected_components(links)
    named = classes.select("high", "low", "n_shingles", F.col("doc_id").alias("first"))
    if groups is not None:
        named = named.join(groups, F.col("first") == F.col("node"), "left").withColumn("first", F.coalesce("component", "first"))
    found = sets.select("doc_id", "n_shingles", "high", "low").join(named.select("high", "low", "n_shingles", "first"), ["high", "low", "n_shingles"], "left")
    component = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("first")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def one_of_each(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Rows of `docs` that `groups` (from `group_near_copies`) keeps, one for each doc_id.

    Rows without doc_id all stay.
    """
    dropped = groups.filter("not kept").select("doc_id").distinct()
    repeated = docs.groupBy("doc_id").count().filter("count > 1 and doc_id is not null").select("doc_id")
    docs = docs.join(sized(dropped), "doc_id", "left_anti").select(docs.columns)
    if repeated.isEmpty():
        return docs
    once = docs.join(sized(repeated), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return docs.join(sized(repeated), "doc_id", "left_anti").union(once).select(docs.columns)


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of every document, on runs of four words."""
    return group_near_copies(spark.read.parquet(f"{folder}/documents.parquet"), size=4)
