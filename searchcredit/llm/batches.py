"""Cutting Arrow batches into pieces of bounded text volume."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1_000_000
#: Characters of words that a Python worker may remember from one piece to the next.
CACHE_CHARS = 2_000_000


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with about ``limit`` bytes of text each.

    Every slice has one row at least, so a text above the limit comes alone
    and whole.  At the end of a partition the worker gives back what it no
    longer needs.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        start = held = 0
        for i, size in enumerate(sizes):
            if i > start and held + size > limit:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if start < len(sizes):
            yield batch.slice(start)
    release_memory()


def release_memory() -> None:
    """Return freed memory to the system.

    Spark uses a Python worker again for later tasks, also of stages that need
    the memory for something else.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def texts_of(piece: pa.RecordBatch, column: str = "text") -> list[str]:
    """The texts of a slice; null counts as empty."""
    return [x or "" for x in piece.column(column).to_pylist()]


def forget_if_large(cache: dict[str, Any], limit: int = CACHE_CHARS) -> None:
    """Empty a cache of words once they hold more than ``limit`` characters.

    Called after each piece, so that a worker keeps no large cache for the
    stages that follow.
    """
    if sum(map(len, cache)) > limit:
        cache.clear()
