"""Token sequences in training order, as shards that can be read from any point.

Documents are tokenized and packed into sequences of equal length. Each
sequence has a number, made of its input partition and its count there, and a
keyed permutation sends the number to a place. The sequences in the order of
their places are the training order: random, and without a shuffle buffer.

Each range of places is one shard: a file of token ids, 16 bits each and
`length` of them to a sequence, with nothing in between. A reader that stopped
at some slot goes on from that byte.
"""

from __future__ import annotations

import os
import re
import uuid
from base64 import b64decode
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from facetflow.llm.bytetext import pieces
from facetflow.llm.ordering import stored
from facetflow.llm.permutation import permute, round_keys
from facetflow.plans.workspace import new_run_dir

#: How the vocabulary's texts are split before merging. The second form, which is much
#: faster, gives the same result for texts without two white-space characters in a row.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPLIT_SINGLE = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
DOUBLE_SPACE = re.compile(r"\s\s")

#: Sequences that one input partition can hold, and the places for those of a million partitions.
NUMBERS, PLACES = 10**9, 10**15

PACKED = "place long, n_tokens int, doc_ids array<long>, tokens binary"
WRITTEN = "shard int, row long, file string, offset long, n_tokens int, doc_ids array<long>"


@lru_cache(maxsize=1)
def _encoders(ranks: bytes) -> tuple[tiktoken.Encoding, tiktoken.Encoding, int]:
    merges = {b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    end = len(merges)
    if end > 0xFFFF:
        raise ValueError("tokens are stored in 16 bits; the vocabulary has more")
    careful, fast = (tiktoken.Encoding(name, pat_str=split, mergeable_ranks=merges, special_tokens={}) for name, split in (("careful", SPLIT), ("fast", SPLIT_SINGLE)))
    return careful, fast, end


def pack(docs: DataFrame, ranks: bytes, length: int, key: str) -> DataFrame:
    """Texts as token ids, one after the other, cut into sequences of `length`, each with its place.

    Each document ends with the id that follows the vocabulary. A sequence may
    hold parts of several documents (`doc_ids`, in order). Only the last one of
    a partition can be short; it is filled up with the end id. Null and empty
    texts are left out, as they have no tokens.
    """
    shared, keys = docs.sparkSession.sparkContext.broadcast(ranks), round_keys(key)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        careful, fast, end = _encoders(shared.value)
        part, number = None, 0
        rest, owners = np.zeros(0, np.uint16), np.zeros(0, np.int64)  # tokens not yet written and the row of each
        ids: list = []

        def rows(n: int, filled: int) -> pa.RecordBatch:
            cut, own = rest[: n * length].reshape(n, length), owners[: n * length].reshape(n, length)
            names = [[ids[i] for i in dict.fromkeys(x.tolist()) if i >= 0] for x in own]
            places = permute(part * NUMBERS + np.arange(number, number + n), PLACES, keys).astype(np.int64)
            return pa.RecordBatch.from_arrays(
                [pa.array(places), pa.array([length] * (n - 1) + [filled], pa.int32()), pa.array(names, pa.list_(pa.int64())), pa.array([x.astype("<u2").tobytes() for x in cut], pa.binary())],
                names=["place", "n_tokens", "doc_ids", "tokens"],
            )

        for batch in pieces(batches, "text"):
            part = batch.column("part")[0].as_py()
            parts, kept = [rest], [ids[i] for i in sorted(set(owners.tolist()))]
            marks = [owners - owners[0]] if len(owners) else []
            ids = kept
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                if text:
                    tokens = (careful if DOUBLE_SPACE.search(text) else fast).encode_ordinary(text)
                    tokens.append(end)
                    parts.append(np.array(tokens, np.uint16))
                    marks.append(np.full(len(tokens), len(ids)))
                    ids.append(doc_id)
            rest, owners = np.concatenate(parts), np.concatenate(marks) if marks else owners
            if n := len(rest) // length:
                yield rows(n, length)
                number += n
                rest, owners = rest[n * length :], owners[n * length :]
        if filled := len(rest):
            rest = np.concatenate([rest, np.full(length - filled, end, np.uint16)])
            owners = np.concatenate([owners, np.full(length - filled, -1)])
            yield rows(1, filled)

    return docs.select("doc_id", "text", F.spark_partition_id().alias("part")).mapInArrow(run, PACKED)


def write_shards(packed: DataFrame, folder: str, shards: int) -> DataFrame:
    """Writes each range of places as one file of `folder`; returns where each sequence stands.

    Every attempt of a task writes a file of its own, and the rows that Spark
    keeps name the file of the attempt that succeeded. So a task that is lost
    and runs again does no harm. Files that no row names can be deleted.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        name, row, out = f"{uuid.uuid4().hex}.tokens", 0, None
        for batch in batches:
            if not batch.num_rows:
                continue
            out = out or files.open_output_stream(f"{root}/{name}")
            offset = out.tell()
            sequences = batch.column("tokens").to_pylist()
            out.write(b"".join(sequences))
            rows = np.arange(len(sequences))
            yield pa.RecordBatch.from_arrays(
                [batch.column("shard"), pa.array(row + rows), pa.array([f"{folder}/{name}"] * len(rows)), pa.array(offset + rows * len(sequences[0])), batch.column("n_tokens"), batch.column("doc_ids")],
                names=["shard", "row", "file", "offset", "n_tokens", "doc_ids"],
            )
            row += len(rows)
        if out:
            out.close()

    placed = packed.withColumn("shard", F.expr(f"cast(place div {-(-PLACES // shards)} as int)"))
    return placed.repartitionById(shards, F.col("shard")).sortWithinPartitions("place").mapInArrow(write, WRITTEN)


def materialize(
    docs: DataFrame, vocabulary: str | None = None, length: int = 2048, key: str = "order-1", shards: int | None = None, folder: str | None = None
) -> DataFrame:
    """Writes all documents as token sequences in training order and returns the index of the shards.

    One row for each sequence: its `slot` in the training order (from 0, without
    gaps), `shard`, `file`, `offset` (bytes into the file), `n_tokens` (without
    the filling at the end) and `doc_ids`. `vocabulary` is a file of merge ranks;
    by default byte_bpe_50k.tiktoken in the folder that the environment variable
    TOKENIZER_DIR names. `shards` is by default the session's number of shuffle
    partitions, and `folder` a new one in the shared storage.

    The order depends on the key and on how Spark splits the input, not on
    `shards`. Repeated documents are all written. A table without text gives no
    rows and no files.
    """
    spark = docs.sparkSession
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    folder = (folder or new_run_dir(spark, "training-order")).rstrip("/")
    written = stored(write_shards(pack(docs, ranks, length, key), folder, shards or int(spark.conf.get("spark.sql.shuffle.partitions"))))
    before = F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    firsts = written.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).select("shard", F.coalesce(before, F.lit(0)).alias("first"))  # one row for each shard
    placed = written.join(F.broadcast(firsts), "shard")
    return placed.select((F.col("first") + F.col("row")).alias("slot"), "shard", "file", "offset", "n_tokens", "doc_ids")


def read_from(index: DataFrame, slot: int = 0, length: int = 2048) -> Iterator[np.ndarray]:
    """The token ids of each sequence from `slot` on, in training order, read straight from the shards."""
    ranges = index.groupBy("shard", "file").agg(F.min("slot").alias("first"), F.max("slot").alias("last"))
    for shard in ranges.filter(F.col("last") >= slot).orderBy("first").toLocalIterator():
        files, path = FileSystem.from_uri(shard["file"])
        with files.open_input_file(path) as file:
            file.seek(max(0, slot - shard["first"]) * length * 2)
            while sequence := file.read(length * 2):
                yield np.frombuffer(sequence, "<u2")


def write_training_order(spark: SparkSession, folder: str) -> DataFrame:
    """The whole corpus as sequences of 2,048 tokens in training order."""
    return materialize(spark.read.parquet(f"{folder}/documents.parquet"))
