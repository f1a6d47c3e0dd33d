"""Hashes of words and of word shingles for many texts at once.

A word is a run of letters and digits after lower-casing; every character
beyond ASCII counts as a letter.
"""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_WORD_BYTES = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64.

    They are worked out anew each time, as a worker would otherwise keep the
    table of its longest text for good.
    """
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LETTERS = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def text_sums(data: np.ndarray) -> np.ndarray:
    """Running sums from which the hash of any stretch of bytes follows."""
    terms = _LETTERS[data] * powers(_BASE, len(data))
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])


def window_hashes(sums: np.ndarray, starts: np.ndarray, length: int | np.ndarray) -> np.ndarray:
    """Hash of the bytes from each start on; equal bytes have equal hashes."""
    return mix((sums[starts + length] - sums[starts]) * powers(_INVERSE, len(sums))[starts])


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words one after the other, and the number of words of each text."""
    raw = [t.lower().encode() + b" " for t in texts]
    data = np.frombuffer(b"".join(raw), np.uint8)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    inside = np.concatenate([[False], _WORD_BYTES[data]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    hashes = window_hashes(text_sums(data), starts, ends - starts)
    closes = np.cumsum([len(r) for r in raw])
    return hashes, np.diff(np.searchsorted(starts, closes), prepend=0)


def shingle_hashes(words: np.ndarray, sizes: np.ndarray, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and their number for each text.

    A text with fewer words has one shingle of all its words; a text without
    words has none.
    """
    counts = np.where(sizes == 0, 0, np.maximum(sizes - width + 1, 1))
    text = np.repeat(np.arange(len(sizes)), counts)
    first = (np.cumsum(sizes) - sizes)[text] + np.arange(len(text)) - (np.cumsum(counts) - counts)[text]
    end = np.cumsum(sizes)[text]
    total = np.zeros(len(text), np.uint64)
    for j in range(width):
        at = first + j
        word = np.where(at < end, words[np.minimum(at, max(len(words) - 1, 0))] if len(words) else 0, np.uint64(0))
        total = total * np.uint64(_BASE) + word
    return mix(total), counts
