"""Find and collapse passages in which a text repeats itself word by word.

A run is a stretch of words with a smallest period, several periods long, that no
neighbouring word extends. The word ids of many texts are compressed together by
Re-Pair, which replaces frequent pairs by new symbols until each stretch is one symbol.
Every run crosses the boundary between the two halves of just one symbol around it, so
runs are computed once for each distinct symbol and copied to all its places.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm.text import Spans, byte_codes, groups, mix, word_bounds

#: A run has at least so many words and so many periods.
MIN_WORDS, MIN_PERIODS = 24, 3
#: Texts are compressed together in groups of about so many bytes.
GROUP_BYTES = 1 << 20
#: Pairs of a boundary and a period that are looked at together.
CHUNK = 1 << 21
#: A run holds twice so many neighbouring words that recur one period further.
_GRAM = 8

RUNS = "array<struct<start:long,length:long,period:long>>"


def _recurring(word: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of words that may lie in runs, and the stretch each belongs to.

    Every word of a run occurs ``MIN_PERIODS`` times in it, so rarer words cut a text into
    stretches, short ones go, and what is left is counted anew.
    """
    place, stretch = np.arange(len(word)), text
    while len(place):
        key = mix(word[place] ^ mix(stretch.astype(np.uint64)))
        _, which, count = np.unique(key, return_inverse=True, return_counts=True)
        often = count[which] >= MIN_PERIODS
        kept, old = place[often], stretch[often]
        new = np.ones(len(kept), bool)
        new[1:] = (np.diff(kept) != 1) | (np.diff(old) != 0)
        stretch = np.cumsum(new) - 1
        long = np.bincount(stretch)[stretch] >= MIN_WORDS if len(kept) else new
        if len(kept) == len(place) and long.all():
            return place, stretch
        place, stretch = kept[long], stretch[long]
    return place, place


def _symbols(word: np.ndarray, stretch: np.ndarray) -> tuple[np.ndarray, ...]:
    """All places of the symbols that Re-Pair makes of the stretches: symbol, start, where
    its second half starts, and end.

    A round replaces the most frequent pairs, to a factor of two, where no more frequent
    neighbour overlaps them; equals are put in order by a hash. When no pair occurs twice,
    the symbols of a stretch are joined in the same way until one is left.
    """
    _, symbol = np.unique(word, return_inverse=True)
    start = np.arange(len(word))
    next_symbol, repeats, made = int(symbol.max(initial=0)) + 1, True, []
    while True:
        inside = stretch[1:] == stretch[:-1]
        if not inside.any():
            break
        code, which, count = np.unique(symbol[:-1] * next_symbol + symbol[1:], return_inverse=True, return_counts=True)
        if repeats:
            count = np.bincount(which[inside], minlength=len(code))
            repeats = count.max() > 1
        rank = np.log2(np.maximum(count, 1)).astype(np.uint64) + np.uint64(1) if repeats else np.ones(len(code), np.uint64)
        rank = (rank << np.uint64(48)) | (mix(code.astype(np.uint64) + np.uint64(len(made))) >> np.uint64(16))
        rank[count < 2 if repeats else count < 0] = 0
        rank = np.where(inside, rank[which], 0)
        # Of equal symbols in a row, the first two are a pair, the next two, and so on.
        same = inside & (symbol[1:] == symbol[:-1])
        at = np.arange(len(same))
        first = np.maximum.accumulate(np.where(same, -1, at))
        rank[same & ((at - first) % 2 == 0)] = 0
        padded = np.concatenate([[0], rank, [0]]).astype(np.uint64)
        left = np.flatnonzero((rank > 0) & (rank > padded[:-2]) & (rank >= padded[2:]))
        end = np.append(start[1:], len(word))
        used, new = np.unique(which[left], return_inverse=True)
        made.append((next_symbol + new, start[left], start[left + 1], end[left + 1]))
        symbol[left] = next_symbol + new
        next_symbol += len(used)
        keep = np.ones(len(symbol), bool)
        keep[left + 1] = False
        symbol, start, stretch = symbol[keep], start[keep], stretch[keep]
    return tuple(np.concatenate(x) for x in zip(*made)) if made else (start[:0],) * 4


def _reach(spans: Spans, a: np.ndarray, b: np.ndarray, most: np.ndarray, way: int) -> np.ndarray:
    """How many words from ``a`` on equal those from ``b`` on, up to ``most``; with
    ``way`` -1, words before them."""
    found = np.zeros(len(a), np.int64)
    step = 1 << int(most.max(initial=1)).bit_length()
    while step:
        open_ = np.flatnonzero(found + step <= most)
        x, y = a[open_] + way * found[open_], b[open_] + way * found[open_]
        ends = (x, x + step, y, y + step) if way > 0 else (x - step, x, y - step, y)
        found[open_[spans.hashes(*ends[:2]) == spans.hashes(*ends[2:])]] += step
        step >>= 1
    return found


def _crossing(spans: Spans, gram: np.ndarray, start: np.ndarray, middle: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs around the middle of each stretch [start, end), inside it: the stretch's
    number, the run's start and end, and its smallest period."""
    most = (end - start) // MIN_PERIODS
    of = np.repeat(np.arange(len(start)), most)
    period = np.arange(len(of)) - np.repeat(np.cumsum(most) - most, most) + 1
    s, m, e = start[of], middle[of], end[of]
    found = []
    for here in (m, m - period):
        hit = np.zeros(len(of), bool)
        for a in (here, here - _GRAM):
            can = np.flatnonzero((a >= s) & (a + period + _GRAM <= e))
            hit[can[gram[a[can]] == gram[a[can] + period[can]]]] = True
        hit = np.flatnonzero(hit)
        a, q = here[hit], period[hit]
        after = _reach(spans, a, a + q, e[hit] - q - a, 1)
        before = _reach(spans, a, a + q, a - s[hit], -1)
        found.append((of[hit], a - before, a + after + q, q))
    of, first, last, period = (np.concatenate(x) for x in zip(*found))
    good = last - first >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
    of, first, last, period = of[good], first[good], last[good], period[good]
    order = np.lexsort((period, last, first, of))
    of, first, last, period = of[order], first[order], last[order], period[order]
    new = np.ones(len(of), bool)
    new[1:] = (np.diff(of) != 0) | (np.diff(first) != 0) | (np.diff(last) != 0)
    return of[new], first[new], last[new], period[new]


def _expand(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """start, start + 1, ... with ``count`` numbers for each start."""
    return np.arange(count.sum()) + np.repeat(start - np.cumsum(count) + count, count)


def find_runs(word: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of all runs in ``word`` (64-bit ids) that stay inside one
    text, in order of start and period."""
    origin, stretch = _recurring(word, text)
    word = word[origin]
    symbol, start, middle, end = _symbols(word, stretch)
    long = end - start >= MIN_WORDS
    order = np.flatnonzero(long)[np.argsort(symbol[long], kind="stable")]
    start, middle, end = start[order], middle[order], end[order]
    _, first, places = np.unique(symbol[order], return_index=True, return_counts=True)
    found = [(origin[:0],) * 3]
    if len(first):
        spans = Spans(word)
        gram = spans.windows(_GRAM)
        size = np.cumsum((end[first] - start[first]) // MIN_PERIODS) // CHUNK
        for part in np.split(np.arange(len(first)), np.flatnonzero(np.diff(size)) + 1):
            one = first[part]
            of, a, b, period = _crossing(spans, gram, start[one], middle[one], end[one])
            copies = places[part][of]
            moved = start[_expand(one[of], copies)] - np.repeat(start[one][of], copies)
            found.append((np.repeat(a, copies) + moved, np.repeat(b, copies) + moved, np.repeat(period, copies)))
    a, b, period = (np.concatenate(x) for x in zip(*found))
    # Part of a run, cut off by its symbol's edge, lies inside the whole run.
    order = np.lexsort((-b, a, period))
    a, b, period = a[order], b[order], period[order]
    offset = np.cumsum(np.diff(period, prepend=0) != 0) * (len(word) + 1)
    reach = np.maximum.accumulate(b + offset)
    whole = np.ones(len(a), bool)
    whole[1:] = (b + offset)[1:] > reach[:-1]
    a, b, period = a[whole], b[whole], period[whole]
    order = np.lexsort((period, a))
    a, b, period = a[order], b[order], period[order]
    return origin[a], origin[a] + b - a, period


def _collapse(texts: pa.Array) -> pa.Array:
    n_words, per_text, kept, runs = [], [], [], []
    for rows, data, at in groups(texts, GROUP_BYTES):
        starts, ends, first = word_bounds(data, at)
        counts = np.diff(first)
        text = np.repeat(np.arange(len(counts)), counts)
        start, end, period = find_runs(Spans(byte_codes(data)).hashes(starts, ends), text)
        gone = np.zeros(len(starts) + 1, np.int64)
        np.add.at(gone, start + period, 1)
        np.add.at(gone, end, -1)
        gone = np.cumsum(gone)[:-1] > 0
        own = text[start]
        runs.append((start - first[own], end - start, period))
        per_text.append(np.bincount(own, minlength=len(counts)))
        n_words.append(counts)
        touched = np.zeros(len(counts), bool)
        touched[own] = True
        raw, at = data.tobytes(), at.tolist()
        for i, some in enumerate(touched.tolist()):
            words = raw[at[i] : at[i + 1]].split()
            if some:
                words = [w for w, g in zip(words, gone[first[i] : first[i + 1]].tolist()) if not g]
            kept.append(b" ".join(words).decode())
    columns = [np.concatenate(x) for x in zip(*runs)] if runs else [np.empty(0, np.int64)] * 3
    n_words, per_text = (np.concatenate(x) if x else np.empty(0, np.int64) for x in (n_words, per_text))
    places = pa.array(np.concatenate([[0], np.cumsum(per_text)]).astype(np.int32))
    runs = pa.ListArray.from_arrays(places, pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["start", "length", "period"]))
    return pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), runs, pa.array(kept, pa.string())], ["n_words", "runs", "text"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and ``text`` for every row of ``docs``.

    ``runs`` holds the word number, length and smallest period of every run of at least 24
    words and three periods, by start and period. ``text`` is the words joined by one
    space, with one period left of each run. A null or empty text has no words and no runs.
    Rows are judged alone, so repeated rows and ids change nothing.
    """
    collapse = F.arrow_udf(_collapse, f"n_words long, runs {RUNS}, text string")
    return docs.select("doc_id", collapse("text").alias("found")).select("doc_id", "found.*")
