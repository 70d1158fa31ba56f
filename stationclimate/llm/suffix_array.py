"""Suffix arrays by induced sorting, with NumPy steps over whole buckets.

A suffix is small if it is less than the one after it, otherwise large. The
leftmost small suffixes of all small stretches are sorted first: by their
substrings up to the next one, and where these are equal, recursively. All
other suffixes follow from them in two scans, since the order of a suffix among
those with the same first symbol is that of the suffix behind it.
"""

from __future__ import annotations

import numpy as np


def _steps(symbols: np.ndarray, induced: np.ndarray, n_symbols: int) -> tuple[np.ndarray, np.ndarray]:
    """First symbols of the groups of buckets that can be scanned at once, and which symbols follow themselves.

    No suffix of a group puts another one into the same group, except where a
    symbol follows itself; such a symbol is a group of its own.
    """
    at = np.flatnonzero(induced)
    here, behind = symbols[at], symbols[at + 1]
    own = np.zeros(n_symbols + 1, bool)
    own[here[here == behind]] = True
    reach = np.full(n_symbols + 1, n_symbols, np.int64)
    np.minimum.at(reach, behind[here > behind], here[here > behind])
    alone = np.flatnonzero(own)
    reach[alone] = np.minimum(reach[alone], alone + 1)
    reach[alone[alone > 0] - 1] = np.minimum(reach[alone[alone > 0] - 1], alone[alone > 0])
    reach = np.minimum.accumulate(reach[::-1])[::-1].tolist()
    steps, symbol = [0], 0
    while symbol < n_symbols:
        symbol = reach[symbol]
        steps.append(symbol)
    return np.array(steps), own


def _induce(symbols: np.ndarray, known: np.ndarray, induced: np.ndarray, n_symbols: int,
            steps: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Sort the ``induced`` suffixes among the ``known`` ones, which come in order.

    In a bucket, induced suffixes come before known ones.
    """
    n_known = np.bincount(symbols[known], minlength=n_symbols)
    n_induced = np.bincount(symbols[induced], minlength=n_symbols)
    begin = np.r_[0, np.cumsum(n_known + n_induced)]
    order = np.zeros(begin[-1], np.int32)
    order[np.arange(len(known)) + np.cumsum(n_induced)[symbols[known]]] = known
    free = begin[:-1].copy()

    def scan(found: np.ndarray) -> None:
        before = found - 1
        before = before[induced[before]]
        bucket = symbols[before]
        by_bucket = bucket.argsort(kind="stable")
        bucket = bucket[by_bucket]
        # Equal symbols take consecutive places; of repeated indices, the last one counts.
        place = free[bucket] + (np.arange(len(bucket)) - bucket.searchsorted(bucket))
        order[place] = before[by_bucket]
        free[bucket] = place + 1

    for first, last in zip(steps[:-1], steps[1:]):
        at = begin[first]
        if own[first]:
            while at < free[first]:
                end = free[first]
                scan(order[at:end])
                at = end
        scan(order[at: begin[last]])
    return order


def _names(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Number the substrings, which come in order, so that equal ones share a number."""
    length = ends - starts
    same = np.flatnonzero(length[1:] == length[:-1])
    left, right, size = starts[same], starts[same + 1], length[same]
    equal, step = np.zeros(len(starts), bool), 0
    while len(same):
        match = symbols[left + step] == symbols[right + step]
        done = match & (size == step)
        equal[same[done] + 1] = True
        going = match & ~done
        same, left, right, size = same[going], left[going], right[going], size[going]
        step += 1
    return np.cumsum(~equal) - 1


def suffix_array(symbols: np.ndarray, n_symbols: int = 256) -> np.ndarray:
    """Start positions of all suffixes in order.

    ``symbols`` are integers below ``n_symbols``; the last one is 0 and stands nowhere else.
    """
    n = len(symbols)
    if n <= 2:
        return np.arange(n, dtype=np.int32)[::-1]
    # A suffix is small if the next different symbol is larger.
    change = np.flatnonzero(symbols[:-1] != symbols[1:])
    small = np.zeros(n, bool)
    small[:-1] = np.repeat(symbols[change] < symbols[change + 1], np.diff(np.r_[-1, change]))
    small[-1] = True
    leftmost = np.flatnonzero(small[1:] & ~small[:-1]) + 1

    large, rest, mirrored = ~small, small.copy(), (n_symbols - 1 - symbols).astype(symbols.dtype)
    rest[-1] = False
    up, down = _steps(symbols, large, n_symbols), _steps(mirrored, rest, n_symbols)

    def sort_all(known: np.ndarray) -> np.ndarray:
        order = _induce(symbols, known, large, n_symbols, *up)
        # The small ones follow from the large ones in a scan from the other end.
        order = _induce(mirrored, order[large[order]][::-1], rest, n_symbols, *down)
        return np.r_[np.int32(n - 1), order[::-1]]

    head = np.zeros(n, bool)
    head[leftmost] = True
    order = sort_all(leftmost[np.argsort(symbols[leftmost], kind="stable")])
    by_substring = order[head[order]]
    following = np.zeros(n, np.int64)
    following[leftmost] = np.r_[leftmost[1:], n - 1]
    names = _names(symbols, by_substring, following[by_substring])
    if names[-1] + 1 == len(names):
        return sort_all(by_substring)
    shorter = np.zeros(n, np.int32)
    shorter[by_substring] = names
    return sort_all(leftmost[suffix_array(shorter[leftmost], int(names[-1]) + 1)])
