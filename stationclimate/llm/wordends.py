"""Words as a lower-casing, word-end BPE tokenizer sees them.

Such a tokenizer file normalises text (NFC, lower case), drops white space and
splits the rest into contractions, runs of letters, single digits and runs of
other characters. Here a whole slice of texts is split at once, and each
different word appears once with the places where it stands.
"""

from __future__ import annotations

import functools
import json
import unicodedata
from dataclasses import dataclass

import numpy as np
import regex

from stationclimate.llm import textarrays as ta

# Lone surrogates never occur in UTF-8 text, so they can stand for special
# tokens and for the end of a text.
_MARK = 0xD800
_TEXT_END = 0xDFFF
_SPACE, _LETTER, _NUMBER, _OTHER, _SPECIAL = range(5)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


@dataclass
class Vocabulary:
    """Tokens, merges in order and special strings of a tokenizer file."""

    ids: dict[str, int]
    merges: list[tuple[str, str]]
    specials: dict[str, int]


def vocabulary(content: str) -> Vocabulary:
    """Parse the JSON text of a tokenizer file; refuse one of another kind."""
    spec = json.loads(content)
    model = spec["model"]
    if model["type"] != "BPE" or not model.get("end_of_word_suffix"):
        raise ValueError("a BPE tokenizer with marked word ends is needed")
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
    return Vocabulary(model["vocab"], merges, {t["content"]: t["id"] for t in spec["added_tokens"]})


@functools.cache
def byte_letters() -> list[str]:
    """The character that byte-level vocabularies write for each byte value.

    Visible Latin-1 characters stand for themselves; the others get the code
    points from 256 on.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


@functools.cache
def _classes() -> np.ndarray:
    table = np.full(0x110000, _OTHER, np.uint8)
    everything = "".join(map(chr, range(0x110000)))
    for pattern, kind in ((r"\p{L}+", _LETTER), (r"\p{N}+", _NUMBER), (r"\p{White_Space}+", _SPACE)):
        for found in regex.finditer(pattern, everything):
            table[found.start(): found.end()] = kind
    table[_MARK: _TEXT_END] = _SPECIAL
    table[_TEXT_END] = _SPACE
    return table


@dataclass
class Words:
    """Different words of a slice and where they stand.

    ``forms`` are the words; ``places`` has the number of the form of every
    word in order; ``first`` the first word of each text. Special tokens are
    forms of one surrogate character.
    """

    forms: list[str]
    places: np.ndarray
    first: np.ndarray


def special_id(form: str, specials: dict[str, int]) -> int | None:
    """The id of a form that stands for a special token."""
    mark = ord(form[0]) - _MARK
    return list(specials.values())[mark] if 0 <= mark < len(specials) else None


def split_words(texts: list[str], specials: dict[str, int]) -> Words:
    """Split normalised texts into words."""
    end = chr(_TEXT_END)
    text = end.join(texts) + end
    for i, special in enumerate(specials):
        text = text.replace(special, chr(_MARK + i))
    # Lower case is taken character by character: a final sigma stays a plain one.
    text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    kind = _classes()[codes]
    opens = np.r_[True, (kind[1:] != kind[:-1]) | (kind[1:] == _NUMBER) | (kind[1:] == _SPECIAL)]
    for tail in _CONTRACTIONS:
        marks = np.flatnonzero((codes[:-len(tail) - 1] == 39) & opens[:-len(tail) - 1])
        for i, letter in enumerate(tail, 1):
            marks = marks[codes[marks + i] == ord(letter)]
        opens[marks + 1] = False
        after = marks + len(tail) + 1
        opens[after] = True
    starts = np.flatnonzero(opens)
    ends = np.r_[starts[1:], len(codes)]
    worded = kind[starts] != _SPACE
    starts, ends = starts[worded], ends[worded]
    _, sample, places = np.unique(ta.span_hashes(codes, starts, ends), return_index=True,
                                  return_inverse=True)
    forms = [text[a:b] for a, b in zip(starts[sample].tolist(), ends[sample].tolist())]
    bounds = np.r_[0, np.flatnonzero(codes == _TEXT_END) + 1]
    return Words(forms, places, np.searchsorted(starts, bounds))
