"""Text columns of Arrow batches as NumPy byte arrays: slices, words, hashes.

A slice holds whole texts of about ``SLICE_BYTES``; a longer text is a slice
of its own. All word positions and hashes of a slice are computed at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_STEP = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


@dataclass
class Slice:
    """Some rows of a batch: their text bytes and where each text begins."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def slices(batch: pa.RecordBatch, column: str = "text",
           max_bytes: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a batch into slices of whole texts; a null text counts as empty."""
    texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
    n = len(texts)
    if not n:
        return
    _, bounds, content = texts.buffers()
    offsets = np.frombuffer(bounds, np.int64)[texts.offset: texts.offset + n + 1]
    data = np.frombuffer(content, np.uint8) if content is not None else np.zeros(0, np.uint8)
    start = 0
    while start < n:
        end = int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        end = min(n, max(end, start + 1))
        yield Slice(batch.slice(start, end - start), data[offsets[start]: offsets[end]],
                    offsets[start: end + 1] - offsets[start])
        start = end


def byte_class(members: str | bytes, others: bool = False) -> np.ndarray:
    """Boolean table over the 256 byte values; ``others`` marks all but the members."""
    table = np.zeros(256, bool)
    table[np.frombuffer(members.encode() if isinstance(members, str) else members, np.uint8)] = True
    return ~table if others else table


#: ASCII white space separates words; every other byte belongs to one.
NON_SPACE = byte_class(b" \t\n\v\f\r", others=True)
#: ASCII letters and digits, and every byte of a non-ASCII character.
ALNUM = (byte_class("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789")
         | (np.arange(256) >= 128))


def runs(data: np.ndarray, offsets: np.ndarray, member: np.ndarray):
    """Runs of member bytes, never across texts: starts, ends, first run of each text."""
    inside = member[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, 2 * SLICE_BYTES), base, np.uint64)
        steps[0] = 1
        known = np.cumprod(steps, dtype=np.uint64)
        _POWERS[base] = known
    return known[:n]


_BACK = pow(_STEP, -1, 1 << 64)


def _running_sums(data: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, np.uint64)
    codes = _CODES[data] if data.dtype == np.uint8 else mix(data.astype(np.uint64) + np.uint64(_STEP))
    np.cumsum(codes * _powers(_STEP, len(sums))[:-1], dtype=np.uint64, out=sums[1:])
    return sums


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes or code points of each span, from one running sum."""
    sums = _running_sums(data)
    back = _powers(_BACK, len(sums))[starts]
    return mix((sums[ends] - sums[starts]) * back + (ends - starts).astype(np.uint64))


def window_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """The ``span_hashes`` of all spans of ``size``, one for each place where such a span starts."""
    sums = _running_sums(data)
    n = max(len(sums) - size, 0)
    return mix((sums[size:] - sums[:n]) * _powers(_BACK, len(sums))[:n] + np.uint64(size))


def owners(first: np.ndarray) -> np.ndarray:
    """Index of the text that each run belongs to."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def sums_by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values between consecutive bounds; 0 for an empty stretch."""
    total = np.zeros(len(values) + 1, np.int64 if values.dtype.kind in "bui" else np.float64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def gather_spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions start, start+1, ... of every span, one after the other."""
    ends = np.cumsum(lengths)
    if not len(ends) or not ends[-1]:
        return np.zeros(0, np.int64)
    return np.arange(ends[-1]) + np.repeat(starts - (ends - lengths), lengths)
