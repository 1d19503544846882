"""Mixing sources to target weights by weighted fair queueing.

Every source serves its documents in a shuffled order, again from the start
once all are served. A document's virtual finish time is the number of words
its source has served by its end, divided by the source's target. All
documents of all sources are sorted by that time, so at any point of the mix
each source has had its share. The mix ends at virtual time 1, when the word
budget is spent; a document in service at that moment counts for the words
served.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from facetflow.llm.ordering import running_total, sized, stored


def word_count(text: str) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], share: float, repeats: int) -> DataFrame:
    """For each source its `source_size` and `target`, both in words.

    Sources in order of code points, null last, take `weights` in turn. They
    share `share` times all words by weight. None gets more than `repeats` times
    its own words; what it can't use goes to the others, again by weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # From here on there is one row for each source.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = sources.withColumn("weight", F.element_at(F.lit([float(w) for w in weights]), (place % len(weights) + 1).cast("int")))
    sources = sources.withColumn("most", F.col("source_size") * float(repeats))
    filling = Window.orderBy(F.col("most") / F.col("weight"), "source")
    earlier, rest = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    every = Window.partitionBy(F.lit(0))
    budget = F.sum("source_size").over(every) * share
    # Sources fill up in this order. The first that doesn't sets the level for all that follow.
    level = (budget - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))) / F.sum("weight").over(rest)
    sources = sources.withColumn("level", level).withColumn("full", F.col("most") <= F.col("level") * F.col("weight"))
    common = F.max(F.when(~F.col("full"), F.col("level"))).over(every)
    return sources.select("source", "source_size", F.when(F.col("full"), F.col("most")).otherwise(common * F.col("weight")).alias("target"))


def mix(sizes: DataFrame, weights: list[float], share: float = 1.5, repeats: int = 2, seed: int = 17) -> DataFrame:
    """One row for each document and time that it is served, in the order of the mix.

    `sizes` has doc_id, source and size (words, a long). Adds `row` (the same
    for all copies of an input row), `copy` (0, 1, ...), `source_size`,
    `target`, `taken` (words served), `finish` (virtual time) and `position`
    (words of the mix before it). A document that is not served has one row
    with `taken` 0. Null ids and sources are values like any other, and equal
    rows are served one after the other.
    """
    sizes = sizes.select("doc_id", "source", F.col("size").cast("long").alias("size"), F.xxhash64("doc_id", F.lit(seed)).alias("draw"))
    served = running_total(sizes, ["source", "draw", "doc_id", "size"], "size", "before", group="source")
    served = served.withColumn("row", F.monotonically_increasing_id())
    targets = source_targets(sizes, weights, share, repeats).withColumnRenamed("source", "_source")
    served = served.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    served = served.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
    start = F.col("copy") * F.col("source_size") + F.col("before")
    taken = F.least(F.col("size"), F.greatest(F.lit(0), F.round(F.col("target")).cast("long") - start))
    finish = F.when(F.col("target") > 0, F.least(F.lit(1.0), (start + F.col("size")) / F.col("target"))).otherwise(1.0)
    served = served.withColumns({"taken": taken, "finish": finish}).filter((F.col("taken") > 0) | (F.col("copy") == 0))
    return running_total(served, ["finish", "draw", "doc_id", "copy", "row"], "taken", "position").drop("before", "draw")


def mixed(docs: DataFrame, weights: list[float], share: float = 1.5, repeats: int = 2) -> DataFrame:
    """The documents of the mix, whole, in its order, with the columns of `docs`.

    A document appears once for each time that at least half of its words are
    served; one without words appears once. Rows that share a doc_id share the
    fate of one of them.
    """
    served = mix(docs.select("doc_id", "source", word_count("text").alias("size")), weights, share, repeats)
    whole = served.filter((2 * F.col("taken") >= F.col("size")) & ((F.col("taken") > 0) | (F.col("size") == 0)))
    times = whole.groupBy("doc_id", "row").agg(F.collect_list("finish").alias("times")).groupBy("doc_id").agg(F.min_by("times", "row").alias("times"))
    times = stored(times.withColumnRenamed("doc_id", "_id"))
    found = docs.join(sized(times), docs.doc_id.eqNullSafe(F.col("_id"))).select(*docs.columns, F.explode("times").alias("_time"))
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return found.repartitionByRange(n, "_time", "doc_id").sortWithinPartitions("_time", "doc_id").select(docs.columns)


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document go into a mix of 1.5 times the corpus, with weights 3, 1, 2."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    served = mix(docs.select("doc_id", "source", word_count("text").alias("size")), [3, 1, 2])
    once = served.groupBy("row", "doc_id", "size", "source_size", "target").agg(F.sum("taken").alias("taken"), F.min("position").alias("position"))
    return once.drop("row")
