"""Connected components of a graph whose edges stay distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetflow.plans.workspace import ensure_checkpoint_dir


def _to_smallest(edges: DataFrame, upper: bool) -> DataFrame:
    """Tie neighbours of each node to the smallest of them (or to the node, if that is smaller).

    `upper` ties the neighbours above the node, otherwise those below it and
    the node itself. Both keep what is connected, and together they turn every
    component into a star around its smallest node.
    """
    if upper:
        edges = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    tied = edges.join(least, "a")
    if upper:
        tied = tied.filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        tied = tied.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b")))
    return tied.filter(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """`node` and `component` (its smallest node) for every node with a link to another.

    `edges` has two columns of ids; direction, repetition, loops and nulls don't matter.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    edges = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter(a.isNotNull() & b.isNotNull() & (a != b)).distinct()
    before = None
    while True:
        edges = _to_smallest(_to_smallest(edges, upper=True), upper=False).checkpoint()
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).head()
        if state == before:
            break
        before = state
    ones = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(ones)
