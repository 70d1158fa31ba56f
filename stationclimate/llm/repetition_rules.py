"""Quality rules on text that repeats itself, from a suffix array over words.

The suffixes of all words of a text are sorted by prefix doubling. The longest
common prefix of neighbours tells, for every word, the longest passage that
starts there and occurs elsewhere in the same text; together these are the
maximal repeated passages. A text passes when they cover a small enough part of
it and none is too long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationclimate.llm import textarrays as ta

SYMBOLS = ta.byte_class("#*$%&|<>")

RESULT = ("doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, "
          "n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean, "
          "covered_words bigint, longest_repeat bigint")


def repeat_lengths(words: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """For each word position, the most words from there on that occur elsewhere in its text.

    ``words`` are word hashes and ``texts`` the ascending text number of each.
    The sort only touches suffixes that are still tied, so text without
    repetition costs one sort. Ties between equal words are broken by hash.
    """
    n = len(words)
    longest = np.zeros(n, np.int64)
    if n < 2:
        return longest
    keys = ta.mix(words ^ ta.mix(texts.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys)
    heads = np.flatnonzero(np.r_[True, keys[order][1:] != keys[order][:-1]])
    sizes = np.diff(np.r_[heads, n])
    rank = np.empty(n + 1, np.int64)
    rank[n] = -1
    rank[order] = np.repeat(heads, sizes)
    tied = order[np.repeat(sizes > 1, sizes)]
    everything_tied, levels, step = tied, [rank.copy()], 1
    while len(tied):
        after = np.minimum(tied + step, n)
        same = (after < n) & (texts[np.minimum(after, n - 1)] == texts[tied])
        second = np.where(same, rank[after] + 1, 0)
        by = np.lexsort((second, rank[tied]))
        tied, second = tied[by], second[by]
        group = rank[tied]
        new_group = np.r_[True, group[1:] != group[:-1]]
        new_key = new_group | np.r_[True, second[1:] != second[:-1]]
        at = np.arange(len(tied))
        shift = np.maximum.accumulate(np.where(new_key, at, 0)) - np.maximum.accumulate(
            np.where(new_group, at, 0))
        rank[tied] = group + shift
        starts = np.flatnonzero(new_key)
        sizes = np.diff(np.r_[starts, len(tied)])
        tied = tied[np.repeat(sizes > 1, sizes)]
        levels.append(rank.copy())
        step *= 2
    place = np.sort(rank[everything_tied])
    suffix = np.empty(n, np.int64)
    suffix[rank[:n]] = np.arange(n)
    left, right = suffix[place[:-1]], suffix[place[1:]]
    near = place[1:] == place[:-1] + 1
    a, b = left[near].copy(), right[near].copy()
    left, right, common = a.copy(), b.copy(), np.zeros(len(a), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        equal = levels[level][a] == levels[level][b]
        common += equal * (1 << level)
        a = np.minimum(a + equal * (1 << level), n)
        b = np.minimum(b + equal * (1 << level), n)
    np.maximum.at(longest, left, common)
    np.maximum.at(longest, right, common)
    return longest


def covered(starts: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """Which of n positions lie in any of the spans."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + lengths, -1)
    return np.cumsum(change[:-1]) > 0


def _rules(batches: Iterator[pa.RecordBatch], window: int, min_words: int,
           max_repeat_percent: int, min_passage: int, max_covered: float,
           max_passage: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in ta.slices(batch):
            data, offsets = part.data, part.offsets
            starts, ends, first = ta.runs(data, offsets, ta.NON_SPACE)
            n_words, texts = np.diff(first), ta.owners(first)
            word_bytes = ta.NON_SPACE[data] & ((data & 0xC0) != 0x80)
            longest = repeat_lengths(ta.span_hashes(data, starts, ends), texts)
            windows = np.flatnonzero(longest >= window)
            in_window = covered(windows, np.full(len(windows), window), len(longest))
            passages = np.flatnonzero(longest >= min_passage)
            in_passage = covered(passages, longest[passages], len(longest))
            n_repeat = ta.sums_by_text(in_window, first)
            n_covered = ta.sums_by_text(in_passage, first)
            top = np.zeros(len(part), np.int64)
            np.maximum.at(top, texts, longest)
            failed = (n_words < min_words) | (100 * n_repeat > max_repeat_percent * n_words)
            good = (n_covered <= max_covered * n_words) & (top <= max_passage)
            yield pa.RecordBatch.from_arrays([
                part.rows.column("doc_id").cast(pa.int64()), pa.array(n_words),
                pa.array(ta.sums_by_text(word_bytes, offsets)),
                pa.array(ta.sums_by_text(SYMBOLS[data], offsets)),
                pa.array(_repeated_lines(data, offsets, starts)), pa.array(n_repeat),
                pa.array(failed), pa.array(~failed & good), pa.array(n_covered), pa.array(top),
            ], names=[c.split()[0] for c in RESULT.split(", ")])


def _repeated_lines(data: np.ndarray, offsets: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier line of it."""
    starts, ends, first = ta.runs(data, offsets, ta.byte_class(b"\n", others=True))
    texts = ta.owners(first)
    worded = np.searchsorted(words, ends) > np.searchsorted(words, starts)
    keys = ta.mix(ta.span_hashes(data, starts, ends) ^ ta.mix(texts.astype(np.uint64)))
    _, earliest = np.unique(keys, return_index=True)
    repeated = worded.copy()
    repeated[earliest] = False
    return ta.sums_by_text(repeated, first)


def repetition_quality(docs: DataFrame, window: int = 5, min_words: int = 10,
                       max_repeat_percent: int = 20, min_passage: int = 10,
                       max_covered: float = 0.1, max_passage: int = 50) -> DataFrame:
    """Word and repetition counts of every document, and whether it passes.

    Words are runs of anything but ASCII white space. ``base_failed``: fewer
    than ``min_words`` words, or more than ``max_repeat_percent`` of them in
    ``window``-word windows that occur twice or more. ``kept`` also asks that
    repeated passages of ``min_passage`` words or more cover at most the share
    ``max_covered``, and that the longest has at most ``max_passage`` words, however
    long the text is. Good prose repeats set phrases, so short windows may cover
    more of it than long passages. A null or empty text has no words and fails.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return rows.mapInArrow(
        lambda batches: _rules(batches, window, min_words, max_repeat_percent, min_passage,
                               max_covered, max_passage), RESULT)


def document_repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every stored document by how much it repeats itself."""
    return repetition_quality(spark.read.parquet(f"{data_dir}/documents.parquet"))
