"""Small shared helpers for operators: bounded tables, row numbering, lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from facetflow.plans.workspace import ensure_checkpoint_dir, new_run_dir


def written_stage(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet to the shared output folder and read back.

    Used where one intermediate result feeds several outputs, so it is
    computed once and survives the loss of an executor. Spark knows the size of
    what it reads back, and broadcasts a small table to a join by itself.
    """
    path = new_run_dir(df.sparkSession, "stages")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def global_row_number(df: DataFrame, order: list, name: str, partitions: int | None = None) -> DataFrame:
    """Number rows 1..n in ``order`` without sending them through one task.

    Rows are range-partitioned on the full order (which must be a total order),
    sorted inside each partition and written once; each partition's count
    then gives its offset, and a row's number is its offset plus its position
    within the partition. Only the per-partition counts (one row per
    partition) are ever gathered in one place.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
    ranged = ranged.withColumn("_mid", F.monotonically_increasing_id()).withColumn(
        "_pid", F.spark_partition_id()
    )
    # Written once, in order: counts and numbering must see the very same partitions.
    ensure_checkpoint_dir(spark)
    ranged = ranged.checkpoint()
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    offsets = counts.select(
        "_pid",
        "_first",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    # One row per partition: a bounded broadcast.
    numbered = ranged.join(F.broadcast(offsets), "_pid").withColumn(
        name, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_mid") - F.col("_first") + 1).cast("long")
    )
    return numbered.drop("_pid", "_mid", "_first", "_off")
