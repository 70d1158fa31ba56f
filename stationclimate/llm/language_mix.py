"""Language of a text as a mixture: proportions by expectation-maximisation.

Training counts byte trigrams of words per language. A text is then seen as
words drawn from several languages: expectation-maximisation finds the share of
each, and a penalty per language decides which of them the text really holds.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationclimate.llm import textarrays as ta

BUCKETS = 1 << 17
UNKNOWN = "und"

# Letters keep their byte (ASCII folded to lower case); all else is a word boundary.
_LETTER = np.where(np.char.isalpha(np.array([chr(i) for i in range(128)])), np.arange(128), 0)
_FOLD = np.r_[np.where((_LETTER >= 65) & (_LETTER <= 90), _LETTER + 32, _LETTER),
              np.arange(128, 256)].astype(np.int64)
_WORD = _FOLD > 0

COUNTS = "lang string, gram int, n bigint"
RESULT = "doc_id bigint, lang_pred string, score double, n_languages int"


@dataclass
class LanguageModel:
    """Log-likelihood of every trigram bucket (rows) in every language (columns)."""

    languages: list[str]
    log_likelihood: np.ndarray


def _word_grams(part: ta.Slice):
    """Trigram bucket of each letter, first letter of each word, first word of each text."""
    codes = _FOLD[part.data]
    starts, ends, first = ta.runs(part.data, part.offsets, _WORD)
    lengths = ends - starts
    letters = ta.gather_spans(starts, lengths)
    bounds = np.r_[0, np.cumsum(lengths)]
    one = np.r_[0, codes[letters][:-1]] if len(letters) else letters
    two = np.r_[0, 0, codes[letters][:-2]][: len(letters)]
    one[bounds[:-1]], two[bounds[:-1]] = 0, 0
    longer = bounds[:-1][lengths > 1] + 1
    two[longer] = 0
    grams = ((two * 256 + one) * 256 + codes[letters]) * 0x9E3779B1 >> 7
    return grams % BUCKETS, bounds, first


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(BUCKETS, np.int64))
    for batch in batches:
        for part in ta.slices(batch):
            grams, bounds, first = _word_grams(part)
            langs = np.array(part.rows.column("lang").to_pylist(), object)
            of_letter = np.repeat(np.arange(len(part)), np.diff(bounds[first]))
            for lang in set(langs):
                totals[lang] += np.bincount(grams[langs[of_letter] == lang], minlength=BUCKETS)
    for lang, counts in totals.items():
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(seen), pa.string()), pa.array(seen.astype(np.int32)),
             pa.array(counts[seen])], names=["lang", "gram", "n"])


def fit_language_model(docs: DataFrame, smoothing: float = 0.5) -> LanguageModel:
    """Learn every non-null ``lang`` of ``docs`` from all of their text.

    Tasks send one row per language and trigram bucket; the model is bounded by
    ``BUCKETS`` values a language, whatever the size of the corpus.
    """
    rows = docs.where(F.col("lang").isNotNull()).select("lang", "text")
    counts = (rows.mapInArrow(_count, COUNTS).groupBy("lang", "gram").agg(F.sum("n").alias("n"))
              .toArrow())
    names = counts.column("lang").to_numpy(zero_copy_only=False)
    languages = sorted(set(names))
    table = np.full((BUCKETS, len(languages)), smoothing)
    table[counts.column("gram").to_numpy(), np.searchsorted(languages, names)] += (
        counts.column("n").to_numpy())
    return LanguageModel(languages, np.log(table / table.sum(0)).astype(np.float32))


def _proportions(likelihood: np.ndarray, bounds: np.ndarray, allowed: np.ndarray, rounds: int):
    """Shares of the allowed languages in each text, and the log-likelihood they reach."""
    n_words = np.diff(bounds)
    share = allowed / allowed.sum(1, keepdims=True)
    for _ in range(rounds):
        weighted = likelihood * np.repeat(share, n_words, 0)
        weighted /= weighted.sum(1, keepdims=True)
        share = np.add.reduceat(weighted, bounds[:-1], 0) / n_words[:, None]
    fit = np.log((likelihood * np.repeat(share, n_words, 0)).sum(1))
    return share, np.add.reduceat(fit, bounds[:-1])


def mixture(log_likelihood: np.ndarray, bounds: np.ndarray, penalty: float = 2.0,
            rounds: int = 8) -> np.ndarray:
    """Shares of the languages of each text, 0 for those not worth their penalty.

    ``log_likelihood`` has a row per word; ``bounds`` delimit the words of each
    text, none of which is empty. Sets of the k largest shares are compared by
    likelihood less ``penalty`` times log(words) per language. A text whose
    mixture of all languages gains less than one penalty over its best single
    language is settled at once, since no smaller set can do better.
    """
    n_words, n_langs = np.diff(bounds), log_likelihood.shape[1]
    best_word = log_likelihood.max(1, keepdims=True)
    # A floor keeps every word possible in every set of languages.
    likelihood = np.exp(np.maximum(log_likelihood - best_word, -60)).astype(np.float64)
    alone = np.add.reduceat(np.maximum(log_likelihood - best_word, -60), bounds[:-1], 0)
    top = alone.argmax(1)
    result = np.zeros((len(n_words), n_langs))
    result[np.arange(len(top)), top] = 1
    if n_langs == 1:
        return result
    cost = penalty * np.log(n_words + 1)
    share, together = _proportions(likelihood, bounds, np.ones_like(result), rounds)
    open_texts = np.flatnonzero(together - alone.max(1) > cost)
    if not len(open_texts):
        return result
    words = ta.gather_spans(bounds[open_texts], n_words[open_texts])
    likelihood, cost = likelihood[words], cost[open_texts]
    bounds = np.r_[0, np.cumsum(n_words[open_texts])]
    place = (-share[open_texts]).argsort(1).argsort(1)
    best = alone.max(1)[open_texts] - cost
    for k in range(2, n_langs + 1):
        fitted, reached = _proportions(likelihood, bounds, (place < k).astype(float), rounds)
        better = reached - k * cost > best
        result[open_texts[better]] = fitted[better]
        best = np.maximum(best, reached - k * cost)
    return result


def _predict(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    names = np.array([*model.languages, UNKNOWN], object)
    for batch in batches:
        for part in ta.slices(batch):
            grams, bounds, first = _word_grams(part)
            known = (np.diff(first) > 0) & part.rows.column("lettered").to_numpy(zero_copy_only=False)
            pred = np.full(len(part), len(model.languages))
            score, count = np.zeros(len(part)), np.zeros(len(part), np.int32)
            if known.any() and model.languages:
                per_word = np.add.reduceat(model.log_likelihood[grams], bounds[:-1], 0)
                texts = np.flatnonzero(known)
                n_words = np.diff(first)[texts]
                words = ta.gather_spans(first[:-1][texts], n_words)
                shares = mixture(per_word[words], np.r_[0, np.cumsum(n_words)])
                pred[texts], score[texts] = shares.argmax(1), np.clip(shares.max(1), 0, 1)
                count[texts] = (shares > 0).sum(1)
            yield pa.RecordBatch.from_arrays(
                [part.rows.column("doc_id"), pa.array(names[pred], pa.string()), pa.array(score),
                 pa.array(count)], names=["doc_id", "lang_pred", "score", "n_languages"])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The main language of every text, its share, and how many languages the text mixes.

    A null text and one without a letter get ``und`` and share 0; equal shares
    go to the language first in the alphabet. Only the text is looked at.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text",
                       F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    return rows.mapInArrow(lambda batches: _predict(batches, model), RESULT)


def held_out(doc_id) -> F.Column:
    """Whether a document is kept from training: a fifth of all, by checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn languages from four fifths of the stored documents and predict them for all."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_language_model(docs.where(~held_out(F.col("doc_id"))))
    found = identify_languages(docs, model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred",
                        "score", "n_languages")
