"""Remove word passages that an earlier document holds already.

A first pass writes a count-min sketch of the word windows of each block of documents;
merged, the sketches overestimate in how many places a window occurs, never under. A
second pass groups exactly those windows that may be repeated and finds the smallest
document of each. A cell range of the sketch is merged in one task, so the sketch grows
with the corpus and is never held whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgermatch.llm.blocks import answers, bits_for, cuts, flags, from_planes, planes, text_blocks
from ledgermatch.llm.text import Spans, byte_codes, complete_windows, groups, mix, word_bounds

#: Sketch cells for each window of the corpus, about; and windows in a share of it.
CELLS = 32
SHARE_WINDOWS = 3_000_000
#: Documents without an id count as later than all others.
LAST = np.iinfo(np.int64).max


class _Windows:
    """The word windows of a block: distinct hashes in order, and for each window its
    place among them and its row."""

    def __init__(self, table: pa.Table, words: int):
        parts, second, counts = [], [], []
        for _, data, at in groups(table.column("text")):
            starts, ends, first = word_bounds(data, at)
            word = Spans(byte_codes(data)).hashes(starts, ends)
            whole = np.flatnonzero(complete_windows(first, words))
            parts.append(Spans(word).windows(words)[whole])
            second.append(Spans(mix(word + np.uint64(1))).windows(words)[whole])
            counts.append(np.maximum(np.diff(first) - words + 1, 0))
        self.per_row = np.concatenate(counts) if counts else np.empty(0, np.int64)
        hashes = np.concatenate(parts) if parts else np.empty(0, np.uint64)
        self.keys, one, self.place = np.unique(hashes, return_index=True, return_inverse=True)
        self.second = np.concatenate(second)[one] if parts else hashes
        ids = np.array([LAST if i is None else i for i in table.column("doc_id").to_pylist()], np.int64)
        self.doc = np.repeat(ids, self.per_row)
        self.first_doc = np.full(len(self.keys), LAST)
        np.minimum.at(self.first_doc, self.place, self.doc)

    def local(self) -> np.ndarray:
        """Distinct windows that several documents of the block hold."""
        found = np.zeros(len(self.keys), bool)
        found[self.place[self.doc > self.first_doc[self.place]]] = True
        return found


def remove_repeated_windows(docs: DataFrame, words: int = 13) -> DataFrame:
    """Every document without the words that lie in a run of ``words`` words which also
    starts in a document with a smaller doc_id.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text`` (the words left, joined
    by one space). Runs are judged on the given texts, not on what is left of them. A
    null text has no words. Rows with the same doc_id are one document; a null doc_id
    counts as the largest.
    """
    blocks, total = text_blocks(docs)
    share_bits = bits_for(total / 6 / SHARE_WINDOWS)
    # A task's cells take one byte each and are numbered with 32 bits at most.
    cell_bits = min(32, bits_for(CELLS * max(total / 6, 1000)) - share_bits)

    def sketch(key, table):
        found = _Windows(table, words)
        at, rows = cuts(found.keys, share_bits), []
        cells = (found.keys << np.uint64(share_bits)) >> np.uint64(64 - cell_bits)
        for share in range(len(at) - 1):
            own = cells[at[share] : at[share + 1]]
            if len(own):
                rows.append((key[0].as_py(), share, planes(np.diff(own, prepend=np.uint64(0)).astype(np.uint32))))
        return _table(rows, "cells")

    def merge(table):
        counts = np.zeros(1 << cell_bits, np.uint8)
        sketches = [np.cumsum(from_planes(x, np.uint32), dtype=np.int64) for x in table.column("cells").to_pylist()]
        for cells in sketches:
            counts[cells] = np.minimum(counts[cells], 254) + 1
            counts[cells[1:][cells[1:] == cells[:-1]]] |= 2  # two windows of one block
        rows = zip(table.column("block").to_pylist(), table.column("share").to_pylist(), sketches)
        return _table([(b, s, np.packbits(counts[cells] > 1).tobytes()) for b, s, cells in rows], "answer")

    def candidates(key, table, estimates):
        found, rows = _Windows(table, words), []
        at = cuts(found.keys, share_bits)
        repeated = answers(estimates, at) | found.local()
        for share in range(len(at) - 1):
            own = slice(at[share], at[share + 1])
            take = repeated[own]
            if take.any():
                columns = found.keys[own][take], found.second[own][take].astype(np.uint32), found.first_doc[own][take]
                rows.append((key[0].as_py(), share, np.packbits(take).tobytes(), len(take), *map(planes, columns)))
        return _table(rows, "taken", "length", "keys", "second", "first_doc")

    def smallest(table):
        rows = table.to_pylist()
        keys, second, doc = (np.concatenate([from_planes(r[c], k) for r in rows]) for c, k in (("keys", np.uint64), ("second", np.uint32), ("first_doc", np.int64)))
        order = np.lexsort((doc, second, keys))
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(keys[order]) != 0) | (np.diff(second[order]) != 0)
        earlier = np.empty(len(order), bool)
        earlier[order] = doc[order] > doc[order][np.flatnonzero(new)][np.cumsum(new) - 1]
        out, at = [], 0
        for r in rows:
            whole = flags(r["taken"], r["length"])
            n = np.count_nonzero(whole)
            whole[whole] = earlier[at : at + n]
            at += n
            out.append((r["block"], r["share"], np.packbits(whole).tobytes()))
        return _table(out, "answer")

    def clean(_, table, earlier):
        found = _Windows(table, words)
        removed = answers(earlier, cuts(found.keys, share_bits))[found.place] | (found.doc > found.first_doc[found.place])
        ends, out = np.cumsum(found.per_row), []
        for text, end, n in zip(table.column("text").to_pylist(), ends, found.per_row):
            parts, starts = (text or "").encode().split(), removed[end - n : end]
            if starts.any():
                gone = np.zeros(len(parts), bool)
                for k in range(words):
                    gone[k : k + n] |= starts
                out.append((len(parts), int(gone.sum()), b" ".join([w for w, g in zip(parts, gone.tolist()) if not g]).decode()))
            else:
                out.append((len(parts), 0, b" ".join(parts).decode()))
        columns = zip(*out)
        return pa.table([table.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string())))], ["doc_id", "n_words", "n_removed", "text"])

    of = "block long, share int, "
    estimates = blocks.groupBy("block").applyInArrow(sketch, of + "cells binary").groupBy("share").applyInArrow(merge, of + "answer binary")
    asked = blocks.groupBy("block").cogroup(estimates.groupBy("block")).applyInArrow(candidates, of + "taken binary, length long, keys binary, second binary, first_doc binary")
    earlier = asked.groupBy("share").applyInArrow(smallest, of + "answer binary")
    return blocks.groupBy("block").cogroup(earlier.groupBy("block")).applyInArrow(clean, "doc_id long, n_words long, n_removed long, text string")


def _table(rows: list[tuple], *columns: str) -> pa.Table:
    kinds = [pa.int64(), pa.int32(), *(pa.int64() if c == "length" else pa.binary() for c in columns)]
    values = zip(*rows) if rows else [[]] * len(kinds)
    return pa.table([pa.array(v, k) for v, k in zip(values, kinds)], ["block", "share", *columns])
