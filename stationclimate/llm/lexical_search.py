"""Ranked search: the documents that share the heaviest terms with each query.

Documents are laid out by likeness. The list of documents of each term is cut
into blocks of alike ones, and every block has a summary: the most that any of
its documents gains from each term. The summary bounds the score of the whole
block, so a block is left out only if none of its documents can be among the best.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationclimate.llm import textarrays as ta
from stationclimate.llm.storage import keep

#: Most documents in a block.
BLOCK = 16
#: One document of so many is searched first, to know what the best ones reach at least.
FIRST_LOOK = 16
#: Bits that tell where a document lies; alike documents share most of them.
DIRECTIONS = 16

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_VECTOR = "doc_id bigint, n bigint, terms array<int>, times array<int>"
_FOUND = "item_id bigint, doc_id bigint, score bigint"


def _terms(part: ta.Slice) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every term and the first of each text; only A to Z are lower-cased."""
    starts, ends, first = ta.runs(part.data, part.offsets, ta.ALNUM)
    return ta.span_hashes(_LOWER[part.data], starts, ends), first


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in ta.slices(batch):
            terms, first = _terms(part)
            yield pa.RecordBatch.from_arrays([part.rows.column("item_id"), pa.ListArray.from_arrays(
                pa.array(first.astype(np.int32)), pa.array(terms.view(np.int64)))], names=["item_id", "terms"])


def _vectors(batches: Iterator[pa.RecordBatch], wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Length of every text with a term, and how often it has each of the ``wanted`` terms."""
    for batch in batches:
        for part in ta.slices(batch):
            terms, first = _terms(part)
            place = np.minimum(np.searchsorted(wanted, terms), max(len(wanted) - 1, 0))
            hit = np.flatnonzero(wanted[place] == terms) if len(wanted) else np.zeros(0, np.int64)
            pairs, times = np.unique(ta.owners(first)[hit] * max(len(wanted), 1) + place[hit], return_counts=True)
            text, term = np.divmod(pairs, max(len(wanted), 1))
            bounds = np.searchsorted(text, np.arange(len(part) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                part.rows.column("doc_id"), pa.array(np.diff(first)),
                *[pa.ListArray.from_arrays(pa.array(bounds), pa.array(x.astype(np.int32))) for x in (term, times)],
            ], names=["doc_id", "n", "terms", "times"]).filter(pa.array(np.diff(first) > 0))


@dataclass
class Scoring:
    """What a document gains from a term, by the counts of the whole corpus."""

    n_docs: int
    n_terms: int
    weights: np.ndarray

    def gains(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Document, term and gain of every entry of the vectors in a batch."""
        n = batch.column("n").to_numpy()
        doc = pa.compute.list_parent_indices(batch.column("terms")).to_numpy()
        term = batch.column("terms").flatten().to_numpy()
        times = batch.column("times").flatten().to_numpy().astype(np.int64)
        damping = 50 + (50 * n * self.n_docs) // self.n_terms
        return doc, term, self.weights[term] * ((1_000_000_000 * times) // (1000 * times + 20 * damping[doc]))


def _place(batches: Iterator[pa.RecordBatch], scoring: Scoring) -> Iterator[pa.RecordBatch]:
    """Add the side of each of some random planes through the origin that a document is on."""
    sides = np.random.default_rng(0).choice([-1.0, 1.0], (DIRECTIONS, len(scoring.weights)))
    for batch in batches:
        doc, term, gain = scoring.gains(batch)
        cell = np.zeros(len(batch), np.int64)
        for side in sides:
            cell = 2 * cell + (np.bincount(doc, gain * side[term], minlength=len(batch)) > 0)
        yield batch.append_column("cell", pa.array(cell))


class _Best:
    """The best documents of one query so far."""

    def __init__(self, terms: np.ndarray, most: int, least: int):
        self.terms, self.most, self.least = terms, most, max(least, 1)
        self.docs, self.scores = np.zeros(0), np.zeros(0, np.int64)

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.least
        docs, scores = np.append(self.docs, docs[good]), np.append(self.scores, scores[good])
        first = np.lexsort((docs, -scores))[: self.most]
        self.docs, self.scores = docs[first], scores[first]
        if len(first) == self.most:
            self.least = max(self.least, int(self.scores[-1]))


def _search_part(gains: np.ndarray, cells: np.ndarray, ids: np.ndarray, queries: list[_Best]) -> None:
    """Search documents that come with a table of what each gains from each term."""
    top = gains.max(0)
    asking: dict[int, list[_Best]] = {}
    for query in queries:
        # Terms that even together gain too little can't bring in a document by themselves.
        rising = query.terms[np.argsort(top[query.terms], kind="stable")]
        for term in rising[np.cumsum(top[rising]) >= query.least].tolist():
            asking.setdefault(term, []).append(query)
    chosen: dict[int, list[np.ndarray]] = {}
    for term, by in asking.items():
        listed = np.flatnonzero(gains[:, term])
        new = np.append(True, cells[listed[1:]] != cells[listed[:-1]])
        runs = np.flatnonzero(new)
        new |= (np.arange(len(listed)) - np.repeat(runs, np.diff(np.append(runs, len(listed))))) % BLOCK == 0
        starts = np.flatnonzero(new)
        summary = np.maximum.reduceat(gains[listed], starts, axis=0)
        block = np.cumsum(new) - 1
        for query in by:
            open_blocks = summary[:, query.terms].sum(1) >= query.least
            chosen.setdefault(id(query), []).append(listed[open_blocks[block]])
    for query in queries:
        if id(query) in chosen:
            docs = np.unique(np.concatenate(chosen[id(query)]))
            query.add(ids[docs], gains[np.ix_(docs, query.terms)].sum(1))


def _search(batches: Iterator[pa.RecordBatch], scoring: Scoring, items: dict, most: int,
            least: dict, table_size: int) -> Iterator[pa.RecordBatch]:
    """The best documents of one task for every query."""
    queries = {item: _Best(terms, most, least.get(item, 0)) for item, terms in items.items()}
    rows = max(table_size // max(len(scoring.weights), 1), BLOCK)
    for batch in batches:
        for begin in range(0, len(batch), rows):
            part = batch.slice(begin, rows)
            doc, term, gain = scoring.gains(part)
            gains = np.zeros((len(part), len(scoring.weights)), np.int64)
            gains[doc, term] = gain
            # A missing id comes last among equal scores.
            ids = part.column("doc_id").fill_null(np.iinfo(np.int64).max).to_numpy()
            _search_part(gains, part.column("cell").to_numpy(), ids, list(queries.values()))
    for item, query in queries.items():
        ids = query.docs.astype(np.int64)
        yield pa.RecordBatch.from_arrays([
            pa.array([item] * len(ids), pa.int64()), pa.array(ids, mask=ids == np.iinfo(np.int64).max),
            pa.array(query.scores)], names=["item_id", "doc_id", "score"])


def _ranked(found: DataFrame, most: int) -> DataFrame:
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def _search_some(docs: DataFrame, queries: DataFrame, most: int, table_size: int) -> DataFrame:
    items: dict = {}
    for row in queries.mapInArrow(_query_terms, "item_id bigint, terms array<bigint>").collect():
        items.setdefault(row.item_id, set()).update(row.terms)
    wanted = np.unique(np.array([t for terms in items.values() for t in terms], np.int64).view(np.uint64))
    items = {item: np.searchsorted(wanted, np.array(list(terms), np.int64).view(np.uint64)) for item, terms in items.items() if terms}
    vectors = keep(docs.mapInArrow(lambda b: _vectors(b, wanted), _VECTOR))
    size = vectors.agg(F.count("*").alias("docs"), F.sum("n").alias("terms")).first()
    holders = np.zeros(len(wanted), np.int64)
    for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[row.term] = row["count"]
    scoring = Scoring(size.docs, size.terms or 1, np.array(
        [math.floor(1000 * math.log((2 * size.docs + 2) / (2 * int(n) + 1))) for n in holders], np.int64))

    def best(rows: DataFrame, least: dict) -> DataFrame:
        placed = rows.mapInArrow(lambda b: _place(b, scoring), f"{_VECTOR}, cell bigint")
        placed = placed.repartitionByRange("cell", "doc_id").sortWithinPartitions("cell", "doc_id")
        return _ranked(placed.mapInArrow(lambda b: _search(b, scoring, items, most, least, table_size), _FOUND), most)

    first_look = best(vectors.where(F.pmod(F.xxhash64("doc_id"), F.lit(FIRST_LOOK)) == 0), {})
    least = {r.item_id: r.score for r in first_look.where(F.col("rank") == most).collect()}
    return best(vectors, least)


def search(docs: DataFrame, queries: DataFrame, most: int = 50, queries_at_once: int = 1000,
           table_size: int = 1 << 22) -> DataFrame:
    """The ``most`` best documents for each query: ``item_id``, ``rank``, ``doc_id``, ``score``.

    Terms are runs of ASCII letters and digits or other non-ASCII characters, in the whole text.
    A document scores for each different term of the query, the more the rarer the term,
    the more often it has it and the shorter it is; only scores above 0 count. Equal
    scores go by smaller ``doc_id``, and a missing one comes last. Every row of ``docs`` is a document by
    itself; rows of ``queries`` with the same ``item_id`` ask together. Null texts have no terms.

    The terms of ``queries_at_once`` queries are sent to all tasks; more queries
    take more passes over the documents. A task holds ``table_size`` gains of documents at once.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    asked = queries.select(F.col("item_id").cast("bigint").alias("item_id"), "text")
    parts = max(-(-asked.count() // queries_at_once), 1)
    found = [_search_some(texts, asked.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part), most, table_size)
             for part in range(parts)]
    return reduce(DataFrame.unionByName, found).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 stored documents closest in words to each benchmark item."""
    return search(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
