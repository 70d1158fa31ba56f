"""BPE encoding and decoding of whole texts, with long words joined from parts.

Text is split into words, and each different word of a slice is encoded once.
A long word is cut in parts that are encoded side by side and then joined two
by two: the tokens around a join are encoded again, in a growing window, until
its outer tokens are those that both sides already have. All tokens beyond the
window are then right as well, since BPE depends only on neighbours.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stationclimate.llm import textarrays as ta
from stationclimate.llm import wordends

#: Bytes of text that a task looks at together.
SLICE_BYTES = 1 << 18
#: Bytes of an unsplit word that are encoded as one leaf.
LEAF = 32


class BpeCodec:
    """Encodes words to token ids and writes tokens back as text."""

    def __init__(self, content: str, leaf: int = LEAF) -> None:
        vocab = wordends.vocabulary(content)
        self.specials, self.leaf = vocab.specials, leaf
        spec = json.loads(content)
        spec |= {"normalizer": None, "added_tokens": []}
        spec["pre_tokenizer"] = {"type": "WhitespaceSplit"}
        self._ending = Tokenizer.from_str(json.dumps(spec))
        spec["model"]["end_of_word_suffix"] = None
        self._inner_content = json.dumps(spec)
        letters = wordends.byte_letters()
        self._letters = {b: c for b, c in enumerate(letters)}
        names = {i: t for t, i in (vocab.ids | vocab.specials).items()}
        self._names = [names.get(i, "") for i in range(max(names) + 1)]
        self._ends_word = np.array([n.endswith("</w>") for n in self._names])
        written = [f"{n} ".encode() for n in self._names]
        self._written = np.frombuffer(b"".join(written), np.uint8)
        self._written_at = np.r_[0, np.cumsum([len(w) for w in written])]

    @functools.cached_property
    def _inner(self) -> Tokenizer:
        """Encodes parts that don't end a word; only long words need it."""
        return Tokenizer.from_str(self._inner_content)

    def _spell(self, word: str) -> str:
        return word.encode().decode("latin-1").translate(self._letters)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words, one after the other, and how many each has."""
        spelled = [self._spell(w) for w in words]
        is_long = np.fromiter((len(s) > self.leaf for s in spelled), bool, len(spelled))
        short = " ".join(s for s, l in zip(spelled, is_long) if not l)
        ids = np.array(self._ending.encode(short, add_special_tokens=False).ids, np.int64)
        # Each word has exactly one token that is marked as its end.
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        sizes = np.zeros(len(words), np.int64)
        sizes[~is_long] = np.diff(np.r_[0, ends])
        if not is_long.any():
            return ids, sizes
        joined = self.concatenate([spelled[i] for i in np.flatnonzero(is_long)])
        sizes[is_long] = [len(x) for x in joined]
        out = np.empty(sizes.sum(), np.int64)
        starts = np.cumsum(sizes) - sizes
        out[ta.gather_spans(starts[~is_long], sizes[~is_long])] = ids
        out[ta.gather_spans(starts[is_long], sizes[is_long])] = np.concatenate(joined)
        return out, sizes

    def _encode_parts(self, parts: list[tuple[str, bool]]) -> list[list[int]]:
        """Ids of parts of words; the flag tells whether a part ends its word."""
        found: list[list[int]] = [[] for _ in parts]
        for ending in (True, False):
            at = [i for i, (_, last) in enumerate(parts) if last == ending]
            if at:
                tokenizer = self._ending if ending else self._inner
                for i, e in zip(at, tokenizer.encode_batch([parts[i][0] for i in at], add_special_tokens=False)):
                    found[i] = e.ids
        return found

    def concatenate(self, words: list[str]) -> list[list[int]]:
        """Ids of long words: leaves in one batch, then all joins of a level in one batch."""
        cuts = [range(0, len(w), self.leaf) for w in words]
        leaves = iter(self._encode_parts([(w[i: i + self.leaf], i + self.leaf >= len(w))
                                          for w, c in zip(words, cuts) for i in c]))
        trees = [[next(leaves) for _ in c] for c in cuts]
        while any(len(t) > 1 for t in trees):
            pairs = [(t[i], t[i + 1], i + 2 == len(t)) for t in trees for i in range(0, len(t) - 1, 2)]
            joined = iter(self._join(pairs))
            trees = [[next(joined) if i + 1 < len(t) else t[i] for i in range(0, len(t), 2)]
                     for t in trees]
        return [t[0] for t in trees]

    def _join(self, pairs: list[tuple[list[int], list[int], bool]]) -> list[list[int]]:
        done: list[list[int]] = [[] for _ in pairs]
        waiting, width = list(range(len(pairs))), 2
        while waiting:
            windows = []
            for i in waiting:
                left, right, last = pairs[i]
                names = "".join(self._names[t] for t in left[-width:] + right[:width])
                windows.append((names.removesuffix("</w>") if last and width >= len(right) else names,
                                last and width >= len(right)))
            again = []
            for i, ids in zip(waiting, self._encode_parts(windows)):
                left, right, _ = pairs[i]
                if ((width >= len(left) or ids[0] == left[-width])
                        and (width >= len(right) or ids[-1] == right[width - 1])):
                    done[i] = left[:-width] + ids + right[width:]
                else:
                    again.append(i)
            waiting, width = again, width * 2
        return done

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, one after the other, and where each text begins."""
        words = wordends.split_words(texts, self.specials)
        special = [wordends.special_id(w, self.specials) for w in words.forms]
        ids, sizes = self.encode_words([w for w, s in zip(words.forms, special) if s is None])
        if len(sizes) < len(special):
            plain = np.array([s is None for s in special])
            ids = np.r_[ids, [s for s in special if s is not None]].astype(np.int64)
            starts, all_sizes = np.empty(len(special), np.int64), np.ones(len(special), np.int64)
            all_sizes[plain] = sizes
            starts[plain] = np.cumsum(sizes) - sizes
            starts[~plain] = len(ids) - (~plain).sum() + np.arange((~plain).sum())
            sizes = all_sizes
        else:
            starts = np.cumsum(sizes) - sizes
        lengths = sizes[words.places]
        bounds = np.r_[0, np.cumsum(lengths)][words.first]
        return ids[ta.gather_spans(starts[words.places], lengths)], bounds

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """UTF-8 bytes of all decoded texts and where each begins: tokens with a blank between."""
        lengths = np.diff(self._written_at)[ids]
        text = self._written[ta.gather_spans(self._written_at[ids], lengths)]
        ends = np.r_[0, np.cumsum(lengths)][bounds]
        keep = np.ones(len(text), bool)
        keep[ends[1:][np.diff(ends) > 0] - 1] = False
        filled = np.cumsum(np.r_[0, np.diff(ends) > 0])
        return text[keep], ends - filled


@functools.lru_cache(maxsize=1)
def _codec(content: str) -> BpeCodec:
    return BpeCodec(content)


def _round_trip(batches: Iterator[pa.RecordBatch], content: str) -> Iterator[pa.RecordBatch]:
    codec = _codec(content)
    for batch in batches:
        for part in ta.slices(batch, max_bytes=SLICE_BYTES):
            ids, bounds = codec.encode([t or "" for t in part.rows.column("text").to_pylist()])
            text, text_bounds = codec.decode(ids, bounds)
            packed = ids.astype("<u4")
            yield pa.RecordBatch.from_arrays([
                part.rows.column("doc_id"), pa.array(np.diff(bounds)),
                pa.BinaryArray.from_buffers(pa.binary(), len(part), [
                    None, pa.py_buffer((bounds * 4).astype(np.int32)), pa.py_buffer(packed)]),
                pa.StringArray.from_buffers(len(part), pa.py_buffer(text_bounds.astype(np.int32)),
                                            pa.py_buffer(text)),
            ], names=["doc_id", "n_tokens", "ids", "decoded"])


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Token ids of every text and the text that they decode to.

    ``ids`` is packed: unsigned 32-bit integers, lowest byte first. A null text
    is empty and has no tokens. The tokenizer file is read once, on the driver.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        content = file.read()
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return rows.mapInArrow(lambda batches: _round_trip(batches, content),
                           "doc_id bigint, n_tokens bigint, ids binary, decoded string")


def document_encodings(spark: SparkSession, data_dir: str,
                       tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every stored document with digests of its ids and of the decoded text."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    encoded = encode_documents(spark.read.parquet(f"{data_dir}/documents.parquet"),
                               os.path.join(folder, "word_bpe_49k.json"))
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
