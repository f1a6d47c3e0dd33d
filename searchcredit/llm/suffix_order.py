"""Suffix array of an integer text by a difference cover."""

from __future__ import annotations

import numpy as np

#: Names of three symbols are packed into 63 bits.
LONGEST = 3 << 20


def _ranks(codes: np.ndarray) -> tuple[np.ndarray, int]:
    """Dense rank of every code, from 1, and their number."""
    order = np.argsort(codes)
    ordered = codes[order]
    ranks = np.empty(len(codes), np.int64)
    ranks[order] = np.cumsum(np.concatenate([[1], ordered[1:] != ordered[:-1]]))
    return ranks, int(ranks[order[-1]])


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start of every suffix in sorted order; symbols are positive.

    Suffixes at places 1 and 2 modulo 3 are sorted by the names of their
    first three symbols, and by recursion on the text of these names where
    names repeat.  The remaining suffixes follow from their first symbol and
    the sampled suffix behind it, and are merged in.
    """
    n = len(symbols)
    if n > LONGEST:
        raise ValueError(f"at most {LONGEST} symbols fit")
    if n < 2:
        return np.arange(n)
    # One empty suffix more where the last sampled name would not show the end.
    size = n + (n % 3 == 1)
    s = np.zeros(size + 3, np.int64)
    s[:n] = symbols
    bits = int(s.max()).bit_length()
    ones, twos, rest = np.arange(1, size, 3), np.arange(2, size, 3), np.arange(0, n, 3)
    sample = np.concatenate([ones, twos])
    names, distinct = _ranks((s[sample] << 2 * bits) | (s[sample + 1] << bits) | s[sample + 2])
    if distinct < len(names):
        order = suffix_array(names)
        names[order] = np.arange(1, len(names) + 1)
    else:
        order = np.argsort(names)
    rank = np.zeros(size + 3, np.int64)
    rank[sample] = names
    width = len(names).bit_length()
    rest = rest[np.argsort((s[rest] << width) | rank[rest + 1])]
    sample = sample[order]
    # The place of a remaining suffix among the sampled ones, residue by residue.
    one, two = sample[sample % 3 == 1], sample[sample % 3 == 2]
    before = np.searchsorted((s[one] << width) | rank[one + 1], (s[rest] << width) | rank[rest + 1])
    pair = lambda at: (((s[at] << bits) | s[at + 1]) << width) | rank[at + 2]
    before += np.searchsorted(pair(two), pair(rest))
    out = np.empty(size, np.int64)
    at = before + np.arange(len(rest))
    free = np.ones(size, bool)
    free[at] = False
    out[at], out[free] = rest, sample
    return out[out < n]
