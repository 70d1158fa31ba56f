"""Token counts from a BPE vocabulary compiled to a finite-state transducer.

A state remembers, for each place where a token could still be open, the last
token before it. Reading one more byte then decides how many tokens the word
has so far, so every transition carries the change of the count. States are
made when text first reaches them. After a word the transducer is back in its
start state, which turns the composition over a text into a running sum.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationclimate.llm import textarrays as ta
from stationclimate.llm import wordends

#: Added to the last byte of a word, whose tokens are marked as word ends.
WORD_END = 256
#: States kept before the transducer is compiled anew, to bound its memory.
MAX_STATES = 200_000
#: Long words are read in chunks of so many bytes; a chunk maps a state to another.
CHUNK = 64


class TokenCounter:
    """Deterministic transducer from the bytes of a word to its number of tokens."""

    def __init__(self, content: str) -> None:
        vocab = wordends.vocabulary(content)
        value = {c: b for b, c in enumerate(wordends.byte_letters())}
        suffix = "</w>"

        def symbols(token: str) -> tuple[int, ...]:
            marked = token.endswith(suffix) and token != suffix
            read = [value[c] for c in (token.removesuffix(suffix) if marked else token)]
            return (*read[:-1], read[-1] + WORD_END) if marked else tuple(read)

        self._parts: dict[int, tuple[int, int]] = {}
        self._merge_rank: dict[tuple[int, int], int] = {}
        self._made_at: dict[int, int] = {}
        for rank, (a, b) in enumerate(vocab.merges):
            left, right, whole = vocab.ids[a], vocab.ids[b], vocab.ids[a + b]
            self._merge_rank[left, right] = rank
            if whole not in self._parts:
                self._parts[whole], self._made_at[whole] = (left, right), rank
        self._token_at: list[int] = [-1]
        self._children: list[dict[int, int]] = [{}]
        for token, number in vocab.ids.items():
            node = 0
            for symbol in symbols(token):
                child = self._children[node].get(symbol)
                if child is None:
                    child = len(self._children)
                    self._children[node][symbol] = child
                    self._children.append({})
                    self._token_at.append(-1)
                node = child
            self._token_at[node] = number
        self._whole = functools.cache(self._is_whole)
        self._apart = functools.cache(self._stay_apart)
        self.reset()

    def reset(self) -> None:
        """Forget all states but the start."""
        self._states: list[tuple] = [((0, -1, 0),)]
        self._numbers = {self._states[0]: 0}
        self._edges: list[dict[int, tuple[int, int]]] = [{}]

    def _is_whole(self, token: int) -> bool:
        # A token is used only if its own text is encoded as that one token.
        if token not in self._parts:
            return True
        left, right = self._parts[token]
        return (self._whole(left) and self._whole(right)
                and self._stay_apart(left, right, before=self._made_at[token]))

    def _stay_apart(self, left: int, right: int, before: int | None = None) -> bool:
        """Whether two neighbouring tokens are never joined, up to a merge if one is named.

        The merges that made both tokens are undone from the last on. The parts
        that face each other at any time must not have had a merge of their own
        while both existed. Of equal merges, the one further left comes first.
        """
        end_left = end_right = len(self._merge_rank) if before is None else before
        while True:
            rank = self._merge_rank.get((left, right))
            if rank is not None and rank < end_left and rank <= end_right and rank != before:
                return False
            made_left, made_right = self._made_at.get(left, -1), self._made_at.get(right, -1)
            if made_left < 0 and made_right < 0:
                return True
            if made_left >= made_right:
                end_left, left = made_left, self._parts[left][1]
            else:
                end_right, right = made_right, self._parts[right][0]

    def _compile(self, state: int, symbol: int) -> tuple[int, int]:
        """Next state and change of the token count, for a byte not yet read in this state."""
        still_open, found = [], None
        for node, last, offset in self._states[state]:
            child = self._children[node].get(symbol)
            if child is None:
                continue
            token = self._token_at[child]
            if found is None and token >= 0 and self._whole(token) and (
                    last < 0 or self._apart(last, token)):
                found = token, offset + 1
            if self._children[child]:
                still_open.append((child, last, offset))
        token, change = found
        target = 0
        if symbol < WORD_END:
            reached = (*((n, last, offset - change) for n, last, offset in still_open), (0, token, 0))
            target = self._numbers.setdefault(reached, len(self._states))
            if target == len(self._states):
                self._states.append(reached)
                self._edges.append({})
        self._edges[state][symbol] = target, change
        return target, change

    def _read(self, state: int, symbols: tuple[int, ...] | list[int]) -> tuple[int, int]:
        """The state after some bytes and the change of the count: one entry of their state map."""
        count, edges = 0, self._edges
        for symbol in symbols:
            step = edges[state].get(symbol) or self._compile(state, symbol)
            state = step[0]
            count += step[1]
        return state, count

    def count(self, word: str) -> int:
        """Tokens of one word."""
        symbols = list(word.encode())
        symbols[-1] += WORD_END
        if len(symbols) <= CHUNK:
            return self._read(0, symbols)[1]
        state, total, maps = 0, 0, {}
        for start in range(0, len(symbols), CHUNK):
            chunk = tuple(symbols[start: start + CHUNK])
            if (state, chunk) not in maps:
                maps[state, chunk] = self._read(state, chunk)
            state, n = maps[state, chunk]
            total += n
        return total

    def count_all(self, words: list[str]) -> np.ndarray:
        """Tokens of each word."""
        if len(self._states) > MAX_STATES:
            self.reset()
        return np.fromiter(map(self.count, words), np.int64, len(words))


@functools.lru_cache(maxsize=1)
def _counter(content: str) -> TokenCounter:
    return TokenCounter(content)


def _count(batches: Iterator[pa.RecordBatch], content: str) -> Iterator[pa.RecordBatch]:
    specials = wordends.vocabulary(content).specials
    counter = _counter(content)
    for batch in batches:
        for part in ta.slices(batch):
            texts = [t or "" for t in part.rows.column("text").to_pylist()]
            words = wordends.split_words(texts, specials)
            special = [wordends.special_id(w, specials) is not None for w in words.forms]
            counts = np.ones(len(words.forms), np.int64)
            plain = np.flatnonzero(~np.array(special, bool))
            counts[plain] = counter.count_all([words.forms[i] for i in plain])
            yield pa.RecordBatch.from_arrays(
                [part.rows.column("doc_id"), pa.array(np.diff(part.offsets)),
                 pa.array(ta.sums_by_text(counts[words.places], words.first))],
                names=["doc_id", "n_bytes", "n_tokens"])


def count_tokens(docs: DataFrame, tokenizer_path: str, max_tokens: int = 2048) -> DataFrame:
    """UTF-8 bytes and tokens of every text, and whether it has more than ``max_tokens``.

    The file at ``tokenizer_path`` is read once, on the driver. A null text is
    empty; a special string inside a text is one token.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        content = file.read()
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return rows.mapInArrow(lambda batches: _count(batches, content),
                           "doc_id bigint, n_bytes bigint, n_tokens bigint").withColumn(
        "over_limit", F.col("n_tokens") > max_tokens)


def document_token_counts(spark: SparkSession, data_dir: str,
                          tokenizer_dir: str | None = None) -> DataFrame:
    """Count the tokens of every stored document under the word-end vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"),
                        os.path.join(folder, "word_bpe_49k.json"))
