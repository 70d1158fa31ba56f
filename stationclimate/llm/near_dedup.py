"""Near-duplicate documents by weighted MinHash over five-word shingles.

Every shingle runs a Poisson process for each doubling of its count, and the
first arrival in each of the signature's places is the same in two documents
with the probability of their weighted Jaccard similarity. Arrivals come in
order of time, so a document stops once every place is taken. Equal bands of
the signature make pairs, and these are verified on the multisets themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationclimate.llm import textarrays as ta
from stationclimate.llm.components import components
from stationclimate.llm.storage import keep

#: Bytes of text that a task looks at together; its arrays take over a hundred times as much.
SLICE_BYTES = 1 << 18
#: Twenty bands of four values miss a pair of similarity 0.8 once in 37,000 times.
BANDS, BAND_SIZE = 20, 4
#: Of each signature value, four bits go along to tell apart what shares a band by
#: chance. At similarity 0.8, 15 of 80 differ; more than 30 do once in 40,000 times.
MAX_DIFFERENT = 30
#: Draws of a document to compare with its bands before pairs are taken one by one.
MAX_DRAWS = 6
#: Bits for the shingles that stand an odd number of times in a document.
ODD_BITS = 512
_PLACES = BANDS * BAND_SIZE


_BRIEF = [f"brief_{i}" for i in range(_PLACES // 16)]
_ODD = [f"odd_{i}" for i in range(ODD_BITS // 64)]
_TRAITS = [*_BRIEF, *_ODD]


def _uniform(x: np.ndarray) -> np.ndarray:
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)


def shingles(part: ta.Slice, size: int):
    """Hash of every run of ``size`` words and the first of each text.

    Words are ASCII letters and digits or non-ASCII characters. A text of fewer
    words has one shingle with all of them, one without words has none.
    """
    starts, ends, first = ta.runs(part.data, part.offsets, ta.ALNUM)
    words = ta.span_hashes(part.data, starts, ends)
    n_words = np.diff(first)
    counts = np.where(n_words >= size, n_words - size + 1, np.minimum(n_words, 1))
    at = ta.gather_spans(first[:-1], counts)
    last = np.repeat(first[1:], counts)
    total = np.full(len(at), size, np.uint64)
    for i in range(size):
        word = at + i
        value = np.where(word < last, words[np.minimum(word, len(words) - 1)] if len(words) else 0, 0)
        total = ta.mix(total + value.astype(np.uint64))
    return total, np.r_[0, np.cumsum(counts)]


def signatures(shingle: np.ndarray, bounds: np.ndarray, places: int = _PLACES) -> np.ndarray:
    """Weighted MinHash values, a row for each text; texts without shingles get infinity.

    The count of a shingle is cut at 1, 2, 4, ...; the process of a stretch of
    length w has rate w in every place, and each arrival has a level within it.
    A count that ends inside the stretch only takes arrivals below that.
    """
    n = len(bounds) - 1
    result = np.full((n, places), np.inf)
    texts = ta.owners(bounds)
    keys = ta.mix(shingle ^ ta.mix(texts.astype(np.uint64)))
    order = np.argsort(keys)
    heads = np.flatnonzero(np.r_[True, keys[order][1:] != keys[order][:-1]]) if len(keys) else order
    count = np.diff(np.r_[heads, len(keys)])
    element, owner = shingle[order[heads]], texts[order[heads]]
    stretches = np.where(count > 1, np.ceil(np.log2(np.maximum(count, 1))).astype(np.int64) + 1, 1)
    level = ta.gather_spans(np.zeros(len(count), np.int64), stretches)
    element, owner, count = (np.repeat(x, stretches) for x in (element, owner, count))
    low = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    width = np.maximum(low, 1.0)
    seed = ta.mix(element + level.astype(np.uint64) * np.uint64(0x632BE59BD9B4E019))
    waiting = np.diff(bounds) > 0
    horizon = (np.log(places) + 5.0) / np.maximum(np.diff(bounds), 1)
    while waiting.any():
        live = np.flatnonzero(waiting[owner])
        time, state = np.zeros(len(live)), seed[live]
        while len(live):
            state = ta.mix(state + np.uint64(0x9E3779B97F4A7C15))
            time = time - np.log(_uniform(state)) / (places * width[live])
            near = time <= horizon[owner[live]]
            live, time, state = live[near], time[near], state[near]
            draw = ta.mix(state ^ np.uint64(0x94D049BB133111EB))
            place = (draw % np.uint64(places)).astype(np.int64)
            inside = low[live] + _uniform(ta.mix(draw)) * width[live] < count[live]
            np.minimum.at(result, (owner[live][inside], place[inside]), time[inside])
        # Where a place is still free, the same processes run on for longer.
        waiting &= np.isinf(result).any(1)
        horizon *= 2
    return result


def _odd_shingles(shingle: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A row of bits for each text: a shingle flips the bit of its hash.

    Bits that differ between two texts never outnumber the shingles that do.
    """
    places = ta.owners(bounds) * ODD_BITS + (shingle % np.uint64(ODD_BITS)).astype(np.int64)
    flips = np.bincount(places, minlength=(len(bounds) - 1) * ODD_BITS)
    return np.packbits((flips & 1).astype(np.uint8).reshape(-1, ODD_BITS), axis=1).view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in ta.slices(batch, max_bytes=SLICE_BYTES):
            shingle, bounds = shingles(part, size)
            values = signatures(shingle, bounds).view(np.uint64).reshape(-1, BANDS, BAND_SIZE)
            band = np.full((len(part), BANDS), np.arange(BANDS), np.uint64)
            for i in range(BAND_SIZE):
                band = ta.mix(band + values[:, :, i])
            nibbles = ta.mix(values.reshape(len(part), -1, 16)) & np.uint64(15)
            brief = np.bitwise_or.reduce(nibbles << np.arange(0, 64, 4, dtype=np.uint64), 2)
            steps = np.arange(len(shingle), dtype=np.uint64)
            within = steps - np.repeat(bounds[:-1], np.diff(bounds)).astype(np.uint64)
            sums = [np.r_[np.uint64(0), np.cumsum(ta.mix(shingle + within * np.uint64(k)))]
                    for k in (3, 5)]
            exact = [(s[bounds[1:]] - s[bounds[:-1]]).view(np.int64) for s in sums]
            yield pa.RecordBatch.from_arrays([
                part.rows.column("doc_id"), pa.array(exact[0]), pa.array(exact[1]),
                pa.array(np.diff(bounds)),
                pa.ListArray.from_arrays(pa.array(np.arange(len(part) + 1, dtype=np.int32) * BANDS),
                                         pa.array(band.view(np.int64).ravel())),
                *[pa.array(column.view(np.int64)) for column in np.ascontiguousarray(brief.T)],
                *[pa.array(column) for column in np.ascontiguousarray(_odd_shingles(shingle, bounds).T)],
            ], names=["doc_id", "text_a", "text_b", "n", "bands", *_TRAITS])


def _multisets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Shingles of each text as a set, in which every further copy of one has a value of its own."""
    for batch in batches:
        for part in ta.slices(batch, max_bytes=SLICE_BYTES):
            shingle, bounds = shingles(part, size)
            order = np.lexsort((shingle, ta.owners(bounds)))
            texts, values = ta.owners(bounds)[order], shingle[order]
            new = np.r_[True, (values[1:] != values[:-1]) | (texts[1:] != texts[:-1])][: len(values)]
            at = np.arange(len(values))
            copy = at - np.maximum.accumulate(np.where(new, at, 0))
            values = np.where(copy > 0, ta.mix(values + copy.astype(np.uint64)), values)
            yield pa.RecordBatch.from_arrays([
                part.rows.column("doc_id"),
                pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values.view(np.int64))),
            ], names=["doc_id", "shingles"])


def _similar(pairs: DataFrame, docs: DataFrame, size: int, least: float) -> DataFrame:
    """The pairs whose multisets of shingles overlap enough; only their texts are read again."""
    pairs = keep(pairs)
    wanted = pairs.select(F.explode(F.array("high", "low")).alias("doc_id")).distinct()
    sets = keep(docs.join(wanted, "doc_id", "left_semi").mapInArrow(
        lambda b: _multisets(b, size), "doc_id bigint, shingles array<bigint>"))
    both = (pairs.join(sets.select(F.col("doc_id").alias("high"), F.col("shingles").alias("a")), "high")
            .join(sets.select(F.col("doc_id").alias("low"), F.col("shingles").alias("b")), "low"))
    total, shorter = F.size("a") + F.size("b"), F.least(F.size("a"), F.size("b"))
    # The sizes alone rule out many pairs.
    close = F.when(shorter >= least * (total - shorter), F.size(F.array_intersect("a", "b"))).otherwise(0)
    return keep(both.withColumn("common", close).where(F.col("common") >= least * (total - F.col("common")))
                .select("high", "low"))


def _linked(links: DataFrame | None, pairs: DataFrame, docs: DataFrame, size: int, least: float):
    """All links so far with those among new pairs, and the class of each linked document."""
    ordered = pairs.select(F.greatest("node", "other").alias("high"), F.least("node", "other").alias("low"))
    found = _similar(ordered.distinct(), docs, size, least)
    links = found if links is None else links.unionByName(found)
    return links, keep(components(links))


def _may_match(prefix: str, least: float) -> F.Column:
    """Whether few enough signature values and odd shingles of two documents differ."""
    different, odd = F.lit(0), F.lit(0)
    for column in _BRIEF:
        bits = F.col(column).bitwiseXOR(F.col(prefix + column))
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 2))
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 1))
        different += F.bit_count(bits.bitwiseAND(0x1111111111111111))
    for column in _ODD:
        odd += F.bit_count(F.col(column).bitwiseXOR(F.col(prefix + column)))
    # Similar documents of n shingles together differ in at most (1 - least) / (1 + least) of n.
    most = (F.col("n") + F.col(f"{prefix}n")) * ((1 - least) / (1 + least)) + 1e-6
    return (odd <= most) & (different <= MAX_DIFFERENT)


def _still_mixed(placed: DataFrame) -> DataFrame:
    """Members of the bands in which documents of several classes meet."""
    mixed = placed.groupBy("band").agg(F.min("root").alias("a"), F.max("root").alias("b")).where("a < b")
    return placed.join(mixed.select("band"), "band", "left_semi")


def _with_shared(placed: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """Add ``shared``: of a member's shingles, how many any other member has too.

    No pair can have more than that in common, however long the texts are.
    """
    sets = keep(docs.join(placed.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi")
                .mapInArrow(lambda b: _multisets(b, size), "doc_id bigint, shingles array<bigint>"))
    own = (sets.select("doc_id", F.explode("shingles").alias("shingle"))
           .groupBy("shingle").agg(F.count("*").alias("holders"), F.min("doc_id").alias("node"))
           .where("holders = 1").groupBy("node").agg(F.count("*").alias("own")))
    total = sets.groupBy(F.col("doc_id").alias("node")).agg(F.sum(F.size("shingles")).alias("total"))
    shared = total.join(own, "node", "left").select(
        "node", (F.col("total") - F.coalesce("own", F.lit(0))).alias("shared"))
    return placed.join(shared, "node")


def near_duplicates(docs: DataFrame, similarity: float = 0.8, shingle_words: int = 5) -> DataFrame:
    """Group documents by near-equal text: ``doc_id`` and ``class_id``.

    A class is connected by pairs whose multisets of shingles, in lower case, have
    a weighted Jaccard similarity of ``similarity`` or more; its id is the smallest
    document id in it. Documents without any word, so null and empty ones too,
    are alone in their class.

    Documents with equal words go on as one. In each band a document drawn at
    random is compared with all others there, so a large group takes one
    comparison a document and band instead of one a pair. This is repeated with
    other draws while bands with several classes are large; then whatever
    shares a band and is still in another class is compared pair by pair. The
    outer members of a large group are similar to none of it, so only pairs whose
    signatures, odd shingles and shingles of their own allow it are verified.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.lower("text").alias("text"))
    sketches = keep(rows.mapInArrow(
        lambda b: _sketch(b, shingle_words),
        "doc_id bigint, text_a bigint, text_b bigint, n bigint, bands array<bigint>, "
        + ", ".join(f"{c} bigint" for c in _TRAITS)))
    worded = sketches.where("n > 0")
    texts = keep(worded.groupBy("text_a", "text_b").agg(F.min("doc_id").alias("first_id"),
                                                       *[F.first(c).alias(c) for c in ("n", "bands", *_TRAITS)]))
    members = texts.select(F.col("first_id").alias("node"), F.explode("bands").alias("band"))
    crowded = members.groupBy("band").count().where("count > 1").select("band")
    traits = texts.select(F.col("first_id").alias("node"), "n", *_TRAITS)
    members = keep(members.join(crowded, "band").join(traits, "node"))
    n_texts, links = texts.count(), None
    placed, left = members.withColumn("root", F.col("node")), None
    for draw in range(MAX_DRAWS):
        drawn = placed.groupBy("band").agg(F.min(F.struct(
            F.xxhash64(F.lit(draw), "band", "node").alias("order"), "node", "root", "n", *_TRAITS)).alias("drawn"))
        pairs = placed.join(drawn, "band").where((F.col("root") != F.col("drawn.root")) & _may_match("drawn.", similarity))
        links, roots = _linked(links, pairs.select("node", F.col("drawn.node").alias("other")),
                               rows, shingle_words, similarity)
        placed = keep(_still_mixed(members.join(roots, "node", "left").select(
            "band", "node", F.coalesce("root", "node").alias("root"), "n", *_TRAITS)))
        before, left = left or float("inf"), placed.groupBy("band").count().agg(F.sum(F.col("count") ** 2)).first()[0] or 0
        if left <= n_texts or left > 0.9 * before:
            break
    if left:
        # A member with too many shingles of its own is similar to no other.
        placed = keep(_with_shared(placed, rows, shingle_words).where(F.col("shared") >= similarity * F.col("n") - 1e-6))
        # One side leaves out the class of the band's smallest root, so a large class meets few others.
        main = placed.groupBy("band").agg(F.min("root").alias("main"))
        minor = placed.join(main, "band").where("root > main").select(
            "band", F.col("node").alias("other"), F.col("root").alias("other_root"),
            *[F.col(c).alias(f"other_{c}") for c in ("n", "shared", *_TRAITS)])
        enough = (F.least("shared", "other_shared") * (1 + similarity)
                  >= similarity * (F.col("n") + F.col("other_n")) - 1e-6)
        pairs = placed.join(minor, "band").where(
            (F.col("root") < F.col("other_root")) & enough & _may_match("other_", similarity)).select("node", "other")
        links, roots = _linked(links, pairs, rows, shingle_words, similarity)
    named = (texts.select("text_a", "text_b", F.col("first_id").alias("node")).join(roots, "node", "left")
             .select("text_a", "text_b", F.coalesce("root", "node").alias("class_id")))
    return sketches.join(named, ["text_a", "text_b"], "left").select(
        "doc_id", F.when(F.col("n") > 0, F.col("class_id")).otherwise(F.col("doc_id")).alias("class_id"))


def drop_near_duplicates(docs: DataFrame, similarity: float = 0.8, shingle_words: int = 5) -> DataFrame:
    """The documents with only the one of the smallest id left of every class; all columns stay.

    Rows that share that id all stay, and so do rows without an id.
    """
    copies = near_duplicates(docs, similarity, shingle_words).where("doc_id != class_id").select(
        F.col("doc_id").alias("copy_id"))
    rows = docs.select(F.struct("*").alias("row"))
    return rows.join(copies, F.col("row.doc_id").cast("bigint") == F.col("copy_id"), "left_anti").select("row.*")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all stored documents by near-equal text."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
