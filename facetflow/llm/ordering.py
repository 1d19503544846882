"""Running totals over a global order, without sending the rows through one task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from facetflow.plans.workspace import ensure_checkpoint_dir, new_run_dir


def stored(df: DataFrame) -> DataFrame:
    """`df` written as Parquet to a new folder of the shared storage and read back.

    Later steps read finished files: nothing is computed twice and a lost
    executor takes nothing with it.
    """
    path = new_run_dir(df.sparkSession, "corpus")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sized(df: DataFrame, rows: int = 4_000_000) -> DataFrame:
    """`df` marked for broadcast if it has at most so many (narrow) rows, else as it is, for a join by shuffle."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def running_total(df: DataFrame, order: list[str], value: str, into: str, group: str | None = None) -> DataFrame:
    """`df` with `into`: the sum of `value` over all rows that come earlier in `order`.

    With `group`, which must come first in `order`, sums begin anew for each of
    its values (null is one). `value` must be a long of 0 or more. Rows that tie
    in all of `order` are taken one after the other. A group may span any number
    of partitions: each partition sums its own rows, and only one row for each
    partition and group is added up across them.
    """
    ensure_checkpoint_dir(df.sparkSession)
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order).withColumn("_part", F.spark_partition_id())
    schema = StructType([*ranged.schema.fields, StructField(into, LongType())])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carried, last = 0, object()
        for batch in batches:
            if not batch.num_rows:
                continue
            values = batch.column(value).to_numpy(zero_copy_only=False).astype(np.int64)
            before = np.cumsum(values) - values
            if group:
                own = batch.column(group).dictionary_encode()
                codes = own.indices.fill_null(-1).to_numpy(zero_copy_only=False)
                first = np.concatenate([[True], codes[1:] != codes[:-1]])
                heads = np.flatnonzero(first)
                offset = before[heads].copy()
                if batch.column(group)[0].as_py() == last:
                    offset[0] -= carried
                before -= offset[np.cumsum(first) - 1]
                last = batch.column(group)[-1].as_py()
            else:
                before += carried
            carried = int(before[-1] + values[-1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(before)], schema.names)

    local = ranged.mapInArrow(add_up, schema).checkpoint()
    keys = ["_part", *([group] if group else [])]
    totals = local.groupBy(*keys).agg(F.max(F.col(into) + F.col(value)).alias("_all"))
    earlier = Window.partitionBy(*keys[1:]).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*[F.col(k).alias(f"_{k}") for k in keys], F.coalesce(F.sum("_all").over(earlier), F.lit(0)).alias("_before"))
    same = F.col("_part") == F.col("__part")
    if group:
        same &= F.col(group).eqNullSafe(F.col(f"_{group}"))
    # One row for each partition, and one more for each further group in it.
    joined = local.join(F.broadcast(offsets), same)
    return joined.withColumn(into, F.col(into) + F.col("_before")).drop("_part", "_before", *[f"_{k}" for k in keys])
