"""Words and hashes of many texts at once, as numpy arrays over their UTF-8 bytes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return. Hashes of byte or word spans come from prefix sums of a
polynomial modulo 2**64, so every window of a batch is hashed in one pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked on in groups of about this many bytes; a longer text is one group.
GROUP_BYTES = 1 << 17

SPACES = b" \t\n\v\f\r"
_IN_WORD = np.ones(256, bool)
_IN_WORD[list(SPACES)] = False
#: A-Z to a-z, every other byte unchanged.
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)

_ROOT = 0x9E3779B97F4A7C15 | 1
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, (2, 256), dtype=np.uint64)


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column back to back, and where each row starts (one
    more entry than rows). A null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, where, data = column.buffers()
    at = np.frombuffer(where, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data else np.empty(0, np.uint8)
    return data, at - at[0]


def groups(column: pa.Array | pa.ChunkedArray, size: int = GROUP_BYTES) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``size`` bytes: the rows, their
    bytes and where each row starts."""
    data, at = text_bytes(column)
    first = 0
    while first < len(at) - 1:
        last = max(first + 1, int(np.searchsorted(at, at[first] + size, "right")) - 1)
        yield slice(first, last), data[at[first] : at[last]], at[first : last + 1] - at[first]
        first = last


def word_bounds(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the index of each row's first word (one more
    entry than rows)."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _IN_WORD[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, at)


@lru_cache(1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    def of(root: int) -> np.ndarray:
        steps = np.full(length, root, np.uint64)
        steps[0] = 1
        return np.cumprod(steps)

    return of(_ROOT), of(pow(_ROOT, -1, 2**64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 bits of the result (a bijection)."""
    x = x ^ (high := x >> np.uint64(32))
    for _ in range(2):
        x *= np.uint64(0xD6E8FEB86659FD93)
        x ^= np.right_shift(x, np.uint64(32), out=high)
    return x


class Spans:
    """Hashes of spans of ``codes`` (one 64-bit code per position)."""

    def __init__(self, codes: np.ndarray):
        size = 1 << max(18, int(len(codes)).bit_length())
        up, self._down = _powers(size)
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * up[: len(codes)], out=self._sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        found = self._sums[ends] - self._sums[starts]
        found *= self._down[starts]
        return mix(found + (ends - starts).astype(np.uint64))

    def windows(self, width: int, mixed: bool = True) -> np.ndarray:
        """The hash of every run of ``width`` positions, by its start. Unless ``mixed``,
        only its high bits are as good as random."""
        n = max(0, len(self._sums) - width)
        found = self._sums[width : width + n] - self._sums[:n]
        found *= self._down[:n]
        return mix(found + np.uint64(width)) if mixed else found


def byte_codes(data: np.ndarray, fold: bool = False, seed: int = 0) -> np.ndarray:
    """A 64-bit code per byte; with ``fold``, A-Z count as a-z."""
    codes = _BYTE_CODES[seed]
    return np.take(codes[LOWER] if fold else codes, data, mode="clip")


def complete_windows(first_word: np.ndarray, width: int) -> np.ndarray:
    """For every word whether ``width`` words of its own row start there."""
    n = int(first_word[-1])
    whole = np.ones(n, bool)
    for k in range(1, width):
        ends = first_word[1:] - k
        whole[ends[ends >= first_word[:-1]]] = False
    return whole
