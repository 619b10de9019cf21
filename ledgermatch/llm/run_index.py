"""An index of repetitive texts: a run-compressed Burrows-Wheeler transform.

Only the ends of the transform's runs keep their text positions. From them the longest
match of every text position is streamed: between two sampled positions, each position's
match is the previous one's, moved on and shortened by one.
"""

from __future__ import annotations

import numpy as np

#: Ends each text. No UTF-8 text has this byte, and no end matches another one.
END = 0xFF


def _argsort(major: np.ndarray, minor: np.ndarray | None, bits: int) -> np.ndarray:
    """Order by ``major``, then ``minor``, which have ``bits`` bits each."""
    keys = major if minor is None else major << np.uint64(bits) | minor
    own = max(1, (len(keys) - 1).bit_length())
    if bits * (1 if minor is None else 2) + own > 64:
        return np.argsort(keys)
    keys = np.sort(keys << np.uint64(own) | np.arange(len(keys), dtype=np.uint64))
    return (keys & np.uint64((1 << own) - 1)).astype(np.int64)


def suffix_order(text: np.ndarray) -> np.ndarray:
    """All suffixes of ``text`` (texts with an END after each) in order, by prefix
    doubling. A suffix reaches to the end of its own text; equal ones keep text order."""
    n, first = len(text), 5
    ends = np.flatnonzero(text == END)
    left = np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(n)
    start = np.zeros(n, np.uint64)
    padded = np.concatenate([text, np.zeros(first, np.uint8)])
    for k in range(first):
        start = start << np.uint64(8) | np.where(left >= k, padded[k : k + n], 0).astype(np.uint64)
    order = _argsort(start, None, 8 * first)
    short = np.flatnonzero(left[order] < first)
    order[short] = order[short][np.lexsort((order[short], start[order[short]]))]
    new = np.ones(n, bool)
    new[1:] = start[order[1:]] != start[order[:-1]]
    new[short] = True
    new[np.minimum(short + 1, n - 1)] = True
    rank, bits, slots, step = np.empty(n, np.uint64), max(1, (n - 1).bit_length()), np.arange(n), first
    while True:
        rank[order[slots]] = np.maximum.accumulate(np.where(new, slots, 0))
        tied = ~new
        tied[:-1] |= ~new[1:]
        slots = slots[tied]
        if not len(slots):
            return order
        own = order[slots]
        major, minor = rank[own], rank[own + step]
        sort = _argsort(major, minor, bits)
        order[slots], major, minor = own[sort], major[sort], minor[sort]
        new = np.ones(len(slots), bool)
        new[1:] = (major[1:] != major[:-1]) | (minor[1:] != minor[:-1])
        step *= 2


def common_length(text: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many bytes agree from positions ``a`` and ``b`` on."""
    padded = np.concatenate([text, np.arange(16, dtype=np.uint8)])
    words = np.ndarray(len(text) + 9, "<u8", padded.tobytes(), strides=(1,))
    length, open_ = np.zeros(len(a), np.int64), np.arange(len(a))
    while len(open_):
        at = length[open_]
        x, y = a[open_] + at, b[open_] + at
        inside = np.maximum(x, y) < len(text)
        differ = words[np.minimum(x, len(text))] ^ words[np.minimum(y, len(text))]
        same = np.where(differ == 0, 8, np.bitwise_count((differ & -differ) - np.uint64(1)) // 8)
        length[open_] += np.where(inside, same, 0)
        open_ = open_[inside & (same == 8)]
    return length


class RunIndex:
    """The transform's runs with the text positions of their ends."""

    def __init__(self, texts: list[bytes]):
        self.text = np.frombuffer(b"".join(t + b"\xff" for t in texts), np.uint8)
        order = suffix_order(self.text)
        last = self.text[order - 1]
        # Ends differ from each other, so none continues a run.
        heads = np.flatnonzero(np.concatenate([[True], (last[1:] != last[:-1]) | (last[1:] == END)]))
        self.runs = last[heads]
        by_text = np.argsort(order[heads])
        self.head = order[heads][by_text]
        self.tail = np.where(heads > 0, order[heads - 1], -1)[by_text]

    def matches(self) -> tuple[np.ndarray, np.ndarray]:
        """For every text position the length of the longest match with the suffix
        before it in order, and where that suffix starts (-1: there is none)."""
        ends = np.flatnonzero(self.text == END)
        has = self.tail >= 0
        head, tail = self.head[has], self.tail[has]
        length = np.zeros(len(self.head), np.int64)
        length[has] = np.minimum(common_length(self.text, head, tail), np.minimum(*(ends[np.searchsorted(ends, p)] - p for p in (head, tail))))
        position = np.arange(len(self.text))
        sample = np.searchsorted(self.head, position, "right") - 1
        moved = position - self.head[sample]
        return np.maximum(length[sample] - moved, 0), np.where(self.tail[sample] >= 0, self.tail[sample] + moved, -1)

    def repeated(self, width: int) -> np.ndarray:
        """Whether the ``width`` bytes from each position on also start elsewhere."""
        length, other = self.matches()
        found = length >= width
        found[other[found]] = True
        return found
