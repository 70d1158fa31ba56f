"""Byte strings that stand more than once in a corpus, found with suffix arrays.

The strings of ``length`` bytes that start close together mostly contain the
same anchor: of all short pieces in such a string, the one with the smallest
hash. So a text is cut into stretches around its anchors, and two equal strings
lie in stretches with equal anchors. Stretches whose anchor is unique cannot
hold a repeat, and equal stretches are counted. Different ones that share an
anchor go to one suffix array, where equal strings are neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationclimate.llm import textarrays as ta
from stationclimate.llm.storage import keep
from stationclimate.llm.suffix_array import suffix_array

#: Bytes of a piece that can be an anchor.
ANCHOR_BYTES = 32
#: Bytes of text in one suffix array, unless a single anchor has more.
ARRAY_BYTES = 4 << 20
#: Different stretches of one anchor that a suffix array takes.
MAX_STRETCHES = 10_000

_PLACE = np.uint64((1 << 31) - 1)
_KEY = ["row", "text_hash"]
_STRETCH = "start int, size int, anchor bigint, whole bigint"


def _stretches(data: np.ndarray, offsets: np.ndarray, length: int):
    """Hash of the anchor, start and end of every stretch.

    All strings of ``length`` bytes with the same anchor lie in its stretch, and
    each string of that length lies in one stretch only.
    """
    size = min(ANCHOR_BYTES, length)
    places = np.arange(max(len(data) - size + 1, 0))
    pieces = ta.window_hashes(data, size)
    # The smallest hash of a window; of equal ones the first, as it is in every copy.
    least, span, width = (pieces & ~_PLACE) | places.astype(np.uint64), 1, length - size + 1
    while 2 * span <= width:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    least = np.minimum(least[: max(len(least) - (width - span), 0)], least[width - span:])
    starts = np.arange(len(least))
    starts = starts[starts + length <= np.repeat(offsets[1:], np.diff(offsets))[: len(least)]]
    anchor = (least[starts] & _PLACE).astype(np.int64)
    new = np.ones(len(starts), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts))[: len(first)] - 1
    return pieces[anchor[first]], starts[first], starts[last] + length


def _list_stretches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in ta.slices(batch):
            # A very long text comes alone; its pieces overlap, so that no string is cut.
            for begin in range(0, max(len(part.data), 1), 4 * ta.SLICE_BYTES):
                data = part.data[begin: begin + 4 * ta.SLICE_BYTES + length - 1]
                offsets = part.offsets if len(part) > 1 else np.array([0, len(data)])
                anchor, start, end = _stretches(data, offsets, length)
                text = np.searchsorted(offsets, start, "right") - 1
                yield pa.RecordBatch.from_arrays([
                    *[part.rows.column(c).take(pa.array(text)) for c in _KEY],
                    pa.array((start - offsets[text] + begin).astype(np.int32)), pa.array((end - start).astype(np.int32)),
                    pa.array(anchor.view(np.int64)), pa.array(ta.span_hashes(data, start, end).view(np.int64)),
                ], names=[*_KEY, "start", "size", "anchor", "whole"])


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the listed stretches of each text."""
    for batch in batches:
        for part in ta.slices(batch):
            listed = part.rows.column("listed")
            row = pa.compute.list_parent_indices(listed)
            fields = dict(zip(["start", "size", "anchor", "copied"], listed.flatten().flatten()))
            start = fields["start"].to_numpy() + part.offsets[row.to_numpy()]
            size = fields["size"].to_numpy().astype(np.int64)
            content = part.data[ta.gather_spans(start, size)]
            bounds = np.append(0, np.cumsum(size)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                *[part.rows.column(c).take(row) for c in _KEY], fields["start"], fields["anchor"], fields["copied"],
                pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(bounds), pa.py_buffer(content)]),
            ], names=[*_KEY, "start", "anchor", "copied", "bytes"])


def common_prefixes(data: np.ndarray, order: np.ndarray, starts: np.ndarray, most: int) -> np.ndarray:
    """For each place in the text, the bytes that its suffix shares with the one before it in order.

    Where the bytes before both suffixes are equal too, the count is one less
    than that of the place before. All others are compared, up to ``most`` bytes,
    and so are the ``starts``.
    """
    n = len(data)
    before = np.full(n, n - 1)
    before[order[1:]] = order[:-1]
    fresh = data[np.arange(n) - 1] != data[before - 1]
    fresh[starts] = True
    fresh[[0, -1]] = True
    at = np.flatnonzero(fresh)
    shared = np.zeros(len(at), np.int64)
    padded = np.append(data, np.zeros(most + 8, np.uint8))
    words = np.ndarray(n + most, np.uint64, padded, strides=(1,))
    going = np.arange(len(at))
    for step in range(0, most, 8):
        x = words[at[going] + step] ^ words[before[at[going]] + step]
        equal = x == 0
        ended = x[~equal]
        # The lowest bit that differs tells how many bytes of the word are equal.
        low = np.log2((ended & (~ended + np.uint64(1))).astype(np.float64)).astype(np.int64) >> 3
        shared[going[~equal]] = step + low
        going = going[equal]
        if not len(going):
            break
    shared[going] = most
    last = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
    result = np.zeros(n, np.int64)
    result[at] = shared
    return np.maximum(result[last] - (np.arange(n) - last), 0)


def _repeats(data: np.ndarray, bounds: np.ndarray, length: int):
    """First place and end of the runs of places where a repeated string of ``length`` bytes starts.

    ``bounds`` are those of the stretches in ``data``; a string never crosses them.
    """
    if len(bounds) == 1:
        return (np.zeros(0, np.int64),) * 3
    # Every stretch ends in a 1 and the text in a 0. UTF-8 has no byte above 244, so all others can move up by 2.
    size = np.diff(bounds)
    text = np.ones(len(data) + len(size) + 1, np.uint8)
    text[np.arange(len(data)) + np.repeat(np.arange(len(size)), size)] = data + 2
    text[-1] = 0
    starts = bounds[:-1] + np.arange(len(size))
    order = suffix_array(text)
    shared = common_prefixes(text, order, starts, int(size.max()) + 8)
    again = shared >= length
    again[order[:-1]] |= again[order[1:]]
    again &= np.arange(len(text)) + length <= np.append(np.repeat(starts + size, size + 1), 0)
    edges = np.flatnonzero(np.diff(np.concatenate([[0], again.view(np.int8), [0]])))
    return starts, edges[::2], edges[1::2]


def _may_repeat(data: np.ndarray, bounds: np.ndarray, anchors: np.ndarray, length: int) -> np.ndarray:
    """Which stretches can share a string of ``length`` bytes with another one.

    Such a string has the anchor in it, and at least half of its other bytes on one
    side. So two stretches that share it are equal in the anchor and that many
    bytes before it, or in the anchor and that many after it.
    """
    size, sizes = min(ANCHOR_BYTES, length), np.diff(bounds)
    # All strings of a stretch hold its anchor, which leaves few places for it; the first one counts.
    choices = 2 * length - size - sizes + 1
    places = ta.gather_spans(bounds[1:] - length, choices)
    row = np.repeat(np.arange(len(sizes)), choices)
    found = np.flatnonzero(ta.span_hashes(data, places, places + size).view(np.int64) == anchors[row])
    anchor = places[found[np.searchsorted(row[found], np.arange(len(sizes)))]]
    before = (length - size) // 2
    shared = np.zeros(len(sizes), bool)
    for start, end in ((anchor - before, anchor + size), (anchor, anchor + length - before)):
        inside = np.flatnonzero((start >= bounds[:-1]) & (end <= bounds[1:]))
        _, kind, copies = np.unique(ta.span_hashes(data, start[inside], end[inside]), return_inverse=True, return_counts=True)
        shared[inside[copies[kind] > 1]] = True
    return shared


def _sort_stretches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Repeated parts of stretches, which come sorted by their anchors."""
    def found(rows: pa.Table) -> pa.RecordBatch:
        sizes = pa.compute.binary_length(rows["bytes"]).to_numpy().astype(np.int64)
        data = np.frombuffer(b"".join(rows["bytes"].to_pylist()), np.uint8)
        bounds = np.append(0, np.cumsum(sizes))
        shared = _may_repeat(data, bounds, rows["anchor"].to_numpy(), length)
        rows, sizes, data = rows.filter(pa.array(shared)), sizes[shared], data[ta.gather_spans(bounds[:-1][shared], sizes[shared])]
        starts, first, last = _repeats(data, np.append(0, np.cumsum(sizes)), length)
        row = np.searchsorted(starts, first, "right") - 1
        new = ~rows["copied"].to_numpy()[row]
        row, first, last = row[new], first[new], last[new]
        rows = rows.take(row)
        start = (first - starts[row] + rows["start"].to_numpy()).astype(np.int32)
        return pa.RecordBatch.from_arrays([
            *[rows[c].combine_chunks() for c in _KEY], pa.array(start),
            pa.array((last - first + length - 1).astype(np.int32))], names=[*_KEY, "start", "size"])

    waiting, n_bytes = [], 0
    for batch in batches:
        waiting.append(batch)
        n_bytes += batch.column("bytes").nbytes
        if n_bytes > ARRAY_BYTES:
            rows = pa.Table.from_batches(waiting)
            # The last anchor may go on in the next batch.
            anchors = rows["anchor"].to_numpy()
            whole = int(np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))[-1])
            if whole:
                yield found(rows.slice(0, whole))
                waiting = rows.slice(whole).to_batches()
                n_bytes = sum(b.column("bytes").nbytes for b in waiting)
    if waiting:
        yield found(pa.Table.from_batches(waiting))


def _repeated_strings(texts: DataFrame, crowded: DataFrame, length: int) -> DataFrame:
    """Repeats among the stretches of anchors that have too many for one array: strings are counted one by one."""
    strings = texts.join(crowded, _KEY).select(
        *_KEY, F.col("text").cast("binary").alias("text"), F.explode("listed").alias("part")).select(
        *_KEY, "text", F.explode(F.sequence("part.start", F.expr(f"part.start + part.size - {length}"))).alias("start"))
    cut = F.substring("text", F.col("start") + 1, F.lit(length))
    strings = strings.select(*_KEY, "start", F.xxhash64(cut).alias("a"), F.xxhash64(F.lit(1), cut).alias("b"))
    again = strings.groupBy("a", "b").count().where("count > 1").select("a", "b")
    return strings.join(again, ["a", "b"]).select(*_KEY, "start", F.lit(length).alias("size"))


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the bytes and runs that the spans of each text cover, and keep the others."""
    for batch in batches:
        for part in ta.slices(batch):
            spans = part.rows.column("spans")
            start, size = (x.to_numpy() for x in spans.flatten().flatten())
            start = start + part.offsets[pa.compute.list_parent_indices(spans).to_numpy()]
            n = len(part.data) + 1
            covered = np.cumsum(np.bincount(start, minlength=n) - np.bincount(start + size, minlength=n))[:-1] > 0
            _, _, first = ta.runs(covered.view(np.uint8), part.offsets, np.arange(256) == 1)
            removed = ta.sums_by_text(covered, part.offsets)
            bounds = np.append(0, np.cumsum(np.diff(part.offsets) - removed))
            yield pa.RecordBatch.from_arrays([
                part.rows.column("doc_id"), pa.array(np.diff(part.offsets)), pa.array(removed), pa.array(np.diff(first)),
                pa.Array.from_buffers(pa.large_binary(), len(part), [
                    None, pa.py_buffer(bounds), pa.py_buffer(part.data[~covered])]).cast(pa.binary()),
            ], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def drop_repeated_passages(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove every byte of a string of ``length`` bytes that also starts anywhere else.

    Texts count as UTF-8 bytes, a null text as empty. Strings never cross texts,
    may overlap, and are judged on the texts as given, so all copies go, the first one too.
    Each row counts by itself, also if it repeats another or has no ``doc_id``. Returns ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes) and ``kept`` (the
    bytes left, joined).
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text.alias("text"),
                        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0)).alias("row"), F.xxhash64(text).alias("text_hash"))
    stretches = texts.where(F.octet_length("text") >= length).mapInArrow(
        lambda b: _list_stretches(b, length), f"row bigint, text_hash bigint, {_STRETCH}")
    place = F.xxhash64("row", "start")
    kinds = stretches.groupBy("anchor", "whole").agg(F.count("*").alias("copies"), F.min(place).alias("chosen"))
    anchors = (kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.sum("copies").alias("n"))
               .where("n > 1").select("anchor", "kinds"))
    shared = kinds.join(anchors, "anchor").select("anchor", "whole", "chosen", "kinds", (F.col("copies") > 1).alias("copied"))
    # One of each kind of stretch is sorted; all equal ones are repeated as a whole.
    compared = (F.col("kinds") > 1) & (place == F.col("chosen"))
    found = keep(stretches.join(shared, ["anchor", "whole"]).where(F.col("copied") | compared).groupBy(*_KEY).agg(
        F.collect_list(F.when(F.col("copied"), F.struct("start", "size"))).alias("copies"),
        F.collect_list(F.when(compared & (F.col("kinds") <= MAX_STRETCHES),
                              F.struct("start", "size", "anchor", "copied"))).alias("listed"),
        F.collect_list(F.when(compared & (F.col("kinds") > MAX_STRETCHES), F.struct("start", "size"))).alias("crowded")))
    sorted_out = (texts.join(found.where(F.size("listed") > 0).select(*_KEY, "listed"), _KEY)
                  .select(*_KEY, "text", "listed")
                  .mapInArrow(_cut_out, "row bigint, text_hash bigint, start int, anchor bigint, copied boolean, bytes binary")
                  .repartition("anchor").sortWithinPartitions("anchor")
                  .mapInArrow(lambda b: _sort_stretches(b, length), "row bigint, text_hash bigint, start int, size int"))
    counted = _repeated_strings(texts, found.where(F.size("crowded") > 0).select(*_KEY, F.col("crowded").alias("listed")), length)
    spans = (sorted_out.unionByName(counted).groupBy(*_KEY).agg(F.collect_list(F.struct("start", "size")).alias("spans")))
    spans = found.select(*_KEY, "copies").join(spans, _KEY, "left")
    none = F.array().cast("array<struct<start:int,size:int>>")
    return (texts.join(spans, _KEY, "left")
            .select("doc_id", "text", F.concat(F.coalesce("copies", none), F.coalesce("spans", none)).alias("spans"))
            .mapInArrow(_mark, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"))


def document_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every stored document without the passages of 200 bytes that stand elsewhere too."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return drop_repeated_passages(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
