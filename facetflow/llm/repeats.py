"""Removal of passages that occur more than once in the corpus, to the byte.

A byte goes if any string of `length` bytes around it starts anywhere else too.
All strings of that length ("windows") would be far too many to compare, so:

1. Each window names the smallest hash of the short strings in it, its anchor.
   Equal windows have equal anchors. Neighbouring windows mostly share theirs, so
   a text falls into regions of about a hundred windows with one anchor.
2. An anchor with one region has no repeats; most end here.
3. A region whose bytes all occur again is repeated as a whole. This settles the
   inside of every copied passage.
4. Only where an anchor has different regions, at the ends of copied passages,
   are the windows themselves compared, once for each different region: regions
   with one anchor are sorted together by a Burrows-Wheeler transform
   (`commonprefixes`), which tells which windows start twice. An anchor with more
   regions than one task should hold has its windows counted by hash instead.

Counts are summed up in every task before they are shuffled, so a passage in a
third of all documents is no hot key. Results belong to texts, not to rows:
equal texts lose the same bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetflow.llm.bytetext import Texts, add_columns, pieces
from facetflow.llm.commonprefixes import starts_again
from facetflow.llm.ordering import sized, stored

#: Bytes of the short strings that serve as anchors.
SHORT = 50
#: Anchors with up to so many different regions are compared in one pack of about PACK bytes.
TOGETHER, PACK = 4096, 1 << 20
SPAN = "high long, low long, start long, stop long"
STRING = "anchor long, high long, low long, start long, string binary"
#: Up to so many spans (16 bytes each) are sent to all executors; more are joined by a shuffle.
BROADCAST_SPANS = 4_000_000


def sliding(values: np.ndarray, width: int, take: np.ufunc) -> np.ndarray:
    """`take` (np.minimum or np.maximum) over each run of `width` values, in time that doesn't depend on it."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    blocks = np.concatenate([values, np.repeat(values[-1:], -len(values) % width)]).reshape(-1, width)
    ahead = take.accumulate(blocks, axis=1).ravel()
    back = take.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return take(back[:n], ahead[width - 1 : width - 1 + n])


def regions(texts: Texts, length: int) -> dict[str, np.ndarray]:
    """Maximal runs of windows with one anchor.

    `text` is the index of the text, `start` and `stop` are the first window and
    the one after the last, as positions in it, `region` is a hash of all their
    bytes. `own` marks regions in which a window may occur twice.
    """
    width, size = length - SHORT + 1, len(texts.data)
    n = size - length + 1
    if n <= 0:
        return {k: np.zeros(0, np.int64) for k in ("text", "start", "stop", "anchor", "region", "own")}
    at = np.arange(size - SHORT + 1)
    short = texts.hashes(at, at + SHORT)
    anchor = sliding(short, width, np.minimum)
    last = np.maximum(texts.offsets[1:] - length + 1, texts.offsets[:-1])  # no window begins here or later in the text
    inside = np.zeros(n + 1, np.int8)
    np.add.at(inside, np.minimum(texts.offsets[:-1], n), 1)
    np.add.at(inside, np.minimum(last, n), -1)
    inside = np.cumsum(inside[:n]).astype(bool)
    new = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1])])
    new[texts.offsets[:-1][texts.offsets[:-1] < n]] = True
    start = np.flatnonzero(new)
    stop = np.append(start[1:], n)
    kept = inside[start]
    # Where an anchor stands twice within reach of one window, its region may repeat itself.
    reach = np.concatenate([np.zeros(width - 1, np.uint64), np.where(inside, anchor, np.uint64(0)), np.zeros(width - 1, np.uint64)])
    chosen = np.flatnonzero(short == sliding(reach, width, np.maximum)[: len(short)])
    twice = (short[chosen[1:]] == short[chosen[:-1]]) & (np.diff(chosen) <= width)
    own = np.zeros(len(start), bool)
    for shared in (chosen[1:][twice] - width + 1, chosen[:-1][twice]):
        own[np.searchsorted(start, np.clip(shared, 0, n - 1), side="right") - 1] = True
    start, stop, own = start[kept], stop[kept], own[kept]
    text = np.searchsorted(texts.offsets, start, side="right") - 1
    return {
        "text": text,
        "start": start - texts.offsets[text],
        "stop": stop - texts.offsets[text],
        "anchor": anchor[start].view(np.int64),
        "region": texts.hashes(start, stop + length - 1).view(np.int64),
        "own": own,
    }


def repeated_windows(texts: DataFrame, length: int) -> DataFrame:
    """Spans of repeated windows: `high` and `low` (the text's key), `start` and `stop`.

    `texts` has `high`, `low` and `text`, a row for each document.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            found = regions(Texts.of(batch.column("text")), length)
            at = pa.array(found.pop("text"))
            own = found.pop("own")
            columns = [batch.column("high").take(at), batch.column("low").take(at), *(pa.array(x, pa.int64()) for x in found.values()), pa.array(own, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, ["high", "low", *found, "own"])

    every = stored(texts.mapInArrow(cut, "high long, low long, start long, stop long, anchor long, region long, own boolean"))
    anchors = every.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("n"), (F.min("region") == F.max("region")).alias("alike"), F.max("own").alias("any_own")
    )
    anchors = anchors.filter("n > 1 or any_own").select("anchor", (F.col("alike") & ~F.col("any_own")).alias("settled"))
    again = stored(every.join(anchors, "anchor"))
    span = ["high", "low", "start", "stop"]
    whole = again.filter("settled").select(*span)

    mixed = again.filter("not settled")
    different = stored(mixed.groupBy("anchor", "region").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(*span)).alias("one")))
    several = mixed.join(different.filter("n > 1").select("anchor", "region"), ["anchor", "region"]).select(*span)

    crowded = different.groupBy("anchor").count().filter(F.col("count") > TOGETHER).select("anchor")
    parts = different.select("one.*", "anchor").groupBy("high", "low").agg(F.collect_set(F.struct("start", "stop", "anchor")).alias("parts"))
    strings = stored(with_spans(texts, parts, "parts", "inner").dropDuplicates(["high", "low"]).mapInArrow(partial(_strings, length=length), STRING))
    few = strings.join(sized(crowded), "anchor", "left_anti")
    many = strings.join(sized(crowded), "anchor", "left_semi")
    return whole.union(several).union(_compared_together(few, length)).union(_counted(many, length))


def _strings(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The bytes of all windows of each part of a text."""
    for batch in pieces(batches, "text"):
        column, lists = Texts.of(batch.column("text")), batch.column("parts")
        row = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy())
        start, stop, anchor = (lists.flatten().field(k) for k in range(3))
        raw, begin = column.data.tobytes(), column.offsets[row]
        found = [raw[a:b] for a, b in zip((begin + start.to_numpy()).tolist(), (begin + stop.to_numpy() + length - 1).tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays([anchor, batch.column("high").take(pa.array(row)), batch.column("low").take(pa.array(row)), start, pa.array(found, pa.binary())], ["anchor", "high", "low", "start", "string"])


def _compared_together(strings: DataFrame, length: int) -> DataFrame:
    """Repeated windows of strings whose anchors have few regions: these meet in one pack of about PACK bytes."""
    packs = max(1, (strings.agg(F.sum(F.octet_length("string"))).head()[0] or 0) // PACK)
    tasks = min(packs, max(int(strings.sparkSession.conf.get("spark.sql.shuffle.partitions")), packs // 16))

    def find(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows).combine_chunks()
        found = table["string"].to_pylist()
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        begin = np.cumsum(sizes) - sizes
        edges = np.zeros(int(sizes.sum()) + 1, np.int64)
        np.add.at(edges, begin, 1)
        np.add.at(edges, begin + sizes - length + 1, -1)
        again = starts_again(np.frombuffer(b"".join(found), np.uint8), np.cumsum(edges[:-1]) > 0, length)
        # Neighbouring windows make one span; strings are never neighbours, as each ends in bytes without a window.
        turns = np.diff(np.concatenate([[0], again.view(np.int8), [0]]))
        start, stop = np.flatnonzero(turns == 1), np.flatnonzero(turns == -1)
        row = np.searchsorted(begin, start, side="right") - 1
        shift = table["start"].to_numpy()[row] - begin[row]
        keys = [table[k].combine_chunks().take(pa.array(row)) for k in ("high", "low")]
        return pa.RecordBatch.from_arrays([*keys, pa.array(start + shift), pa.array(stop + shift)], ["high", "low", "start", "stop"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            pack = batch.column("pack").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(pack)) + 1).tolist(), batch.num_rows]
            for a, b in pairwise(cuts):
                if b == a:
                    continue
                if held and held[-1].column("pack")[0].as_py() != pack[a]:
                    yield find(held)
                    held = []
                held.append(batch.slice(a, b - a))
        if held:
            yield find(held)

    dealt = strings.withColumn("pack", F.pmod("anchor", F.lit(packs)).cast("int"))
    return dealt.repartitionById(tasks, F.col("pack")).sortWithinPartitions("pack").mapInArrow(run, SPAN)


def _counted(strings: DataFrame, length: int) -> DataFrame:
    """Repeated windows of strings whose anchors have any number of regions: each window is a row, counted by its hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                column = Texts.of(part.column("string"))
                counts = np.diff(column.offsets) - length + 1
                row = np.repeat(np.arange(part.num_rows), counts)
                place = np.arange(len(row)) + row * (length - 1)
                start = place - column.offsets[row] + part.column("start").to_numpy()[row]
                keys = [part.column(k).take(pa.array(row)) for k in ("high", "low")]
                yield pa.RecordBatch.from_arrays([*keys, pa.array(start), pa.array(column.hashes(place, place + length).view(np.int64))], ["high", "low", "start", "window"])

    windows = strings.mapInArrow(run, "high long, low long, start long, window long")
    often = windows.groupBy("window").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("window")
    return windows.join(often, "window").select("high", "low", "start", (F.col("start") + 1).alias("stop"))


def with_spans(texts: DataFrame, spans: DataFrame, column: str, how: str) -> DataFrame:
    """`texts` with the array `column` of their key; few spans are broadcast, many are not."""
    spans = stored(spans)
    few = (spans.agg(F.sum(F.size(column) + 2)).head()[0] or 0) <= BROADCAST_SPANS
    return texts.join(F.broadcast(spans) if few else spans, ["high", "low"], how)


def remove_repeats(docs: DataFrame, length: int = 200, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """`docs` with what is left of each text once repeated passages are gone.

    Texts are UTF-8 bytes; a null text is an empty one. Adds `n_bytes`,
    `n_removed`, `n_spans` (maximal removed runs) and `kept`, the remaining
    bytes as binary, since a cut may fall inside a character.
    """
    names = [c for c in (docs.columns if keep is None else keep) if c not in ("n_bytes", "n_removed", "n_spans", "kept")]
    whole = F.coalesce(F.col(text), F.lit(""))
    keyed = docs.select(F.struct(*names).alias("row"), whole.alias("text"), F.xxhash64(whole).alias("high"), F.xxhash64(F.lit(1), whole).alias("low"))
    spans = repeated_windows(keyed.select("high", "low", "text"), length).distinct()
    spans = spans.groupBy("high", "low").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))

    def run(batch: pa.RecordBatch) -> list[pa.Array]:
        texts, rows = Texts.of(batch.column("text")), []
        raw = texts.data.tobytes()
        for a, b, found in zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist(), batch.column("spans"), strict=True):
            kept, n, end = [], 0, 0
            if found.is_valid:
                start, stop = (found.values.field(k).to_numpy() for k in (0, 1))
                order = np.argsort(start)
                for s, e in zip(start[order].tolist(), (stop[order] + length - 1).tolist(), strict=True):
                    if s > end or not n:
                        kept.append(raw[a + end : a + s])
                        n += 1
                    end = max(end, e)
            kept = b"".join([*kept, raw[a + end : b]])
            rows.append((b - a, b - a - len(kept), n, kept))
        kinds = [pa.int64()] * 3 + [pa.binary()]
        return [pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)]

    found = add_columns(with_spans(keyed, spans, "spans", "left"), "text", "n_bytes long, n_removed long, n_spans long, kept binary", run, ["row"], use=("spans",))
    return found.select("row.*", "n_bytes", "n_removed", "n_spans", "kept")


def digest_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """For every document how much of it is repeated in 200 bytes or more, and a digest of the rest."""
    found = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"), keep=["doc_id"])
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
