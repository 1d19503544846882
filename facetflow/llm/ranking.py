"""Ranked search: the best documents for each query text, by weighted words.

The words of all queries are dealt to owners, the rarest to the first. Queries
travel in bundles. A bundle carries, for each of its queries, the scores that documents
have so far; an owner adds what its words contribute and passes the bundle on. Each block of
documents travels by itself, so work spreads over all executors and no word, however
frequent, makes one task large.

All scores are whole numbers and none is estimated. A document is dropped on the way only if,
even with the most that later words can add, it stays below as many others as are asked for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from facetflow.llm.bytetext import WORDLIKE, Texts, pieces
from facetflow.llm.ordering import sized, stored

#: An owner's words stand in at most this share of all documents, and in more than those of the owner before it.
OWNERS = [0.001, 0.03, 1.0]
#: Queries in a bundle (about), documents in a block, and word entries after which a block ends early.
BUNDLE, BLOCK, ENTRIES = 256, 4096, 1 << 20
#: No word adds as much as its weight times this.
MOST = 1_000_000
#: Above this many different words in all queries, every word of the documents is indexed, so none has to be sent out.
KNOWN = 2_000_000

POSTINGS = "block long, term long, places array<int>, counts array<int>, sizes array<long>"
SCORES = "bundle int, block long, query int, places array<int>, scores array<long>"


def terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, one after the other, and the words before each text."""
    texts = Texts.of(column).lower()
    starts, ends, bounds = texts.words(WORDLIKE)
    return texts.hashes(starts, ends).view(np.int64), bounds


def query_terms(queries: DataFrame, text: str) -> DataFrame:
    """One row for each query (`_query`, a number of its own) and different word of it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text):
            words, bounds = terms(batch.column(text))
            own = np.repeat(batch.column("_query").to_numpy(), np.diff(bounds))
            yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(words)], ["_query", "term"])

    return queries.select("_query", text).mapInArrow(run, "_query long, term long").distinct()


def index(docs: DataFrame, doc_id: str, text: str, known: np.ndarray | None) -> DataFrame:
    """Posting lists in blocks of documents: for each word its documents' places in the block, and how often each has it.

    One more row for each block, without a term, holds the documents' `ids` and
    `sizes` in words. With `known` (sorted), only these words are listed.
    """
    ids = docs.schema[doc_id].dataType
    schema = StructType.fromDDL(POSTINGS).add("ids", ArrayType(ids))
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def rows(block: int, parts: list[tuple], names: list[pa.Array]) -> pa.RecordBatch:
        words, places, counts, sizes = map(np.concatenate, zip(*parts, strict=True))
        order = np.argsort(words, kind="stable")
        first = np.flatnonzero(np.diff(words[order], prepend=words[order[:1]] - 1)) if len(order) else order
        cuts = pa.array(np.append(first, len(order)), pa.int32())
        n = len(first)
        lists = [pa.ListArray.from_arrays(cuts, pa.array(x[order], pa.int32())) if n else pa.array([], pa.list_(pa.int32())) for x in (places, counts)]
        held = pa.concat_arrays(names)
        kinds = [pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32())]
        listed = [pa.array([block] * n, kinds[0]), pa.array(words[order][first], kinds[1]), *lists, pa.nulls(n, pa.list_(pa.int64())), pa.nulls(n, pa.list_(held.type))]
        ends = pa.array([0, len(held)], pa.int32())
        about = [pa.array([block], kinds[0]), *(pa.nulls(1, kind) for kind in kinds[1:]), pa.ListArray.from_arrays(ends, pa.array(sizes)), pa.ListArray.from_arrays(ends, held)]
        return pa.RecordBatch.from_arrays([pa.concat_arrays(pair) for pair in zip(listed, about, strict=True)], schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, parts, names, documents, entries = TaskContext.get().partitionId() << 32, [], [], 0, 0
        for batch in pieces(batches, text):
            words, bounds = terms(batch.column(text))
            owner = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
            if shared.value is not None:
                at = np.searchsorted(shared.value, words)
                listed = shared.value[np.minimum(at, len(shared.value) - 1)] == words if len(shared.value) else np.zeros(len(words), bool)
                words, owner = words[listed], owner[listed]
            order = np.lexsort((owner, words))
            words, owner = words[order], owner[order]
            first = np.flatnonzero(np.concatenate([[True], (words[1:] != words[:-1]) | (owner[1:] != owner[:-1])])) if len(words) else np.zeros(0, np.int64)
            parts.append((words[first], owner[first] + documents, np.diff(np.append(first, len(words))), np.diff(bounds)))
            names.append(batch.column(doc_id))
            documents, entries = documents + batch.num_rows, entries + len(first)
            if documents >= BLOCK or entries >= ENTRIES:
                yield rows(block, parts, names)
                block, parts, names, documents, entries = block + 1, [], [], 0, 0
        if parts:
            yield rows(block, parts, names)

    return docs.select(doc_id, text).mapInArrow(run, schema)


def add_words(scores: DataFrame, lists: DataFrame, documents: int, words: int, last: bool) -> DataFrame:
    """The bundles after one owner: `scores` so far plus what the words in `lists` add.

    Each group is one bundle and one block. Its row without a term also has
    `least`: the score below which a document of each query is dropped. After the
    last owner, places give way to document ids.
    """
    schema = StructType.fromDDL(SCORES)
    if last:
        schema["places"].dataType = lists.schema["ids"].dataType

    def run(carried: pa.Table, owned: pa.Table) -> pa.Table:
        about = owned.filter(pa.compute.is_valid(owned["sizes"])).to_batches()[0]
        owned = owned.filter(pa.compute.is_valid(owned["term"])).combine_chunks()
        sizes, least = about.column("sizes")[0].values.to_numpy(), about.column("least")[0].values.to_numpy()
        relative = 10 + 90 * sizes * documents // max(words, 1)
        total = np.zeros((len(least), len(sizes)), np.int64)
        if carried.num_rows:
            for query, places, old in zip(carried["query"].to_pylist(), carried["places"], carried["scores"], strict=True):
                total[query, places.values.to_numpy()] = old.values.to_numpy()
        for weight, places, counts, queries in zip(*(owned[c] for c in ("weight", "places", "counts", "queries")), strict=True):
            at, n = places.values.to_numpy(), counts.values.to_numpy().astype(np.int64)
            total[np.ix_(queries.values.to_numpy(), at)] += weight.as_py() * (1_000_000_000 * n // (1000 * n + 8 * relative[at]))
        query, place = np.nonzero(total >= np.maximum(least, 1)[:, None])
        held, first = np.unique(query, return_index=True)
        cuts = pa.array(np.append(first, len(query)), pa.int32())
        places = about.column("ids")[0].values.take(pa.array(place)) if last else pa.array(place, pa.int32())
        n = len(held)
        lists = [pa.ListArray.from_arrays(cuts, x) for x in (places, pa.array(total[query, place]))]
        key = [pa.array([about.column(c)[0].as_py()] * n, kind) for c, kind in (("bundle", pa.int32()), ("block", pa.int64()))]
        return pa.Table.from_arrays([*key, pa.array(held, pa.int32()), *lists], schema.names)

    keys = ["bundle", "block"]
    return scores.groupBy(*keys).cogroup(lists.groupBy(*keys)).applyInArrow(run, schema)


def search(docs: DataFrame, queries: DataFrame, best: int = 10, doc_id: str = "doc_id", query_id: str = "item_id", text: str = "text") -> DataFrame:
    """The `best` documents of each query with a score above 0: query id, `rank` from 1, document id and `score`.

    Equal scores are ranked by ascending document id, null last. Null texts have
    no words, so they find nothing and aren't found. Rows that repeat an id are
    documents, or queries, of their own. Other columns are ignored.
    """
    spark = docs.sparkSession
    queries = stored(queries.select(F.col(query_id).alias("_id"), text).withColumn("_query", F.monotonically_increasing_id()))
    asked = stored(query_terms(queries, text))
    words = asked.select("term").distinct()
    known = None if words.count() > KNOWN else np.sort(words.toArrow()["term"].to_numpy())
    lists = stored(index(docs, doc_id, text, known))

    sizes = lists.filter("sizes is not null").select(F.explode("sizes").alias("size"))
    documents, total = sizes.agg(F.count_if(F.col("size") > 0), F.coalesce(F.sum("size"), F.lit(0))).head()
    found = lists.filter("term is not null").groupBy("term").agg(F.sum(F.size("places")).alias("held"))
    weight = F.floor(1000 * F.log((2 * documents + 2) / (2 * F.col("held") + 1)))
    owner = F.size(F.filter(F.lit(OWNERS[:-1]), lambda share: F.col("held") > share * documents))
    weights = found.select("term", weight.alias("weight"), owner.alias("owner"))

    # Each query gets a bundle, a number in it, and the most that the words of later owners can add.
    bundles = max(1, -(-queries.count() // BUNDLE))
    later = [F.coalesce(F.sum(F.when(F.col("owner") > k, F.col("weight"))), F.lit(0)) * MOST for k in range(len(OWNERS))]
    members = asked.join(weights, "term").groupBy("_query").agg(F.array(*later).alias("later"))
    members = members.withColumn("bundle", F.pmod(F.xxhash64("_query"), F.lit(bundles)).cast("int"))
    members = stored(members.withColumn("query", F.row_number().over(Window.partitionBy("bundle").orderBy("_query")) - 1))
    wanted = asked.join(weights, "term").join(members, "_query").groupBy("bundle", "owner", "term", "weight").agg(F.collect_list("query").alias("queries"))
    wanted = stored(wanted)

    abouts = lists.filter("term is null").drop("term", "places", "counts")
    scores, floors = spark.createDataFrame([], SCORES), members.select("bundle", "query", F.lit(0).cast("long").alias("floor"))
    for k in range(len(OWNERS)):
        least = members.join(floors, ["bundle", "query"], "left").withColumn("least", F.coalesce("floor", F.lit(0)) - F.col("later")[k])
        least = least.groupBy("bundle").agg(F.sort_array(F.collect_list(F.struct("query", "least")))["least"].alias("least"))
        owned = lists.drop("sizes", "ids").join(sized(wanted.filter(F.col("owner") == k).drop("owner")), "term")
        here = abouts.withColumn("bundle", F.explode(F.sequence(F.lit(0), F.lit(bundles - 1)))).join(sized(least), "bundle")
        last = k == len(OWNERS) - 1
        scores = stored(add_words(scores, owned.unionByName(here, allowMissingColumns=True), documents, total, last))
        if not last:
            # The lowest of the `best` scores so far: no result can end below it.
            so_far = scores.select("bundle", "query", F.explode(F.slice(F.sort_array("scores", False), 1, best)).alias("score"))
            place = F.row_number().over(Window.partitionBy("bundle", "query").orderBy(F.desc("score")))
            floors = so_far.withColumn("place", place).filter(F.col("place") <= best).groupBy("bundle", "query").agg(F.when(F.count("*") == best, F.min("score")).alias("floor"))
    pairs = scores.select("bundle", "query", F.explode(F.arrays_zip("places", "scores")).alias("x")).select("bundle", "query", F.col("x.places").alias("_doc"), F.col("x.scores").alias("score"))
    order = Window.partitionBy("bundle", "query").orderBy(F.desc("score"), F.asc_nulls_last("_doc"))
    ranked = pairs.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)
    named = ranked.join(members.select("bundle", "query", "_query"), ["bundle", "query"]).join(queries.select("_query", "_id"), "_query")
    return named.select(F.col("_id").alias(query_id), "rank", F.col("_doc").alias(doc_id), "score")


def rank_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share the most telling words with each benchmark item."""
    return search(*(spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark")))
