"""Whole texts of an Arrow batch as one array of bytes, and hashes of their words.

Working on bytes avoids one Python string per word.  A word is a run of bytes other than
ASCII white space; UTF-8 keeps those bytes out of other characters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

STEP_BYTES = 1 << 21
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
_BYTE = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE[SPACE] = 0
_STEP = np.uint64(0x9E3779B97F4A7C15)


_forget: list[Callable[[], None]] = []


def kept_between_tasks(forget: Callable[[], None]) -> None:
    """Register how to give up what a worker keeps from task to task."""
    _forget.append(forget)


def free_worker() -> None:
    """Give up what earlier tasks of other jobs have left in this worker, before work that needs the room."""
    for forget in _forget:
        forget()


def texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and where each row's end; null rows are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets[1:] - offsets[0]


def slices(batch: pa.RecordBatch, column: str, most: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``most`` bytes of text each, one row at least."""
    _, ends = texts(batch.column(batch.schema.get_field_index(column)))
    start = 0
    while start < len(batch):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield batch.slice(start, stop - start)
        start = stop
    pa.default_memory_pool().release_unused()  # a worker that waits for its next task holds no spare memory


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all others."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def words(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and the number of words up to each text's end.

    The bytes are taken in steps cut at white space, so that a very long text needs
    little more memory than its words' hashes.
    """
    space = SPACE[data]
    begins = ~space
    begins[1:] &= space[:-1]
    first = ends[:-1][ends[:-1] < len(data)]
    begins[first] = ~space[first]
    starts = np.flatnonzero(begins)
    upto = np.searchsorted(starts, ends)
    hashes = np.zeros(len(starts), np.uint64)
    longest = int(np.diff(starts, append=len(data)).max(initial=0))
    powers = np.cumprod(np.full(longest + 1, _STEP))
    k = 0
    while k < len(starts):
        stop = max(k + 1, int(np.searchsorted(starts, starts[k] + STEP_BYTES)))
        a, b = starts[k], starts[stop] if stop < len(starts) else len(data)
        own = starts[k:stop]
        place = np.arange(a, b) - np.repeat(own, np.diff(own, append=b))
        hashes[k:stop] = np.add.reduceat(_BYTE[data[a:b]] * powers[place], own - a)
        k = stop
    return mix(hashes), upto


def shingles(hashes: np.ndarray, upto: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words within each text, and their number up to each text's end.

    A text with fewer words has none.
    """
    counts = np.diff(upto, prepend=0)
    n = np.maximum(counts - width + 1, 0)
    starts = np.repeat(upto - counts - (np.cumsum(n) - n), n) + np.arange(n.sum())
    out = np.zeros(len(starts), np.uint64)
    for i in range(width):
        out = out * _STEP + hashes[starts + i]
    return mix(out), np.cumsum(n)
