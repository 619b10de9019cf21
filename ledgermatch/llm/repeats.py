"""Remove long strings, of bytes or of words, that occur more than once in a corpus.

Equal strings of ``width`` bytes have their smallest hashed gram at the same place, so
each text is cut into spans of neighbouring strings that share it, and only spans with a
gram seen elsewhere matter. A span that occurs twice as a whole is repeated as a whole.
Different spans around one gram meet in a run-length index (see ``run_index``), each
once however often it occurs, where their longest matches show which of their strings
are repeated. If they are very many, their strings are counted by hash instead, each
once a block, so that no task gathers them; strings of words always are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgermatch.llm import blocks as block_sizes
from ledgermatch.llm.blocks import bits_for, cuts, from_planes, planes, return_memory, text_blocks
from ledgermatch.llm.run_index import END, RunIndex
from ledgermatch.llm.text import Spans, byte_codes, groups, mix, text_bytes, word_bounds

#: An index holds about this much text; a task builds one after the other.
INDEX_BYTES = 1 << 20
#: The strings around a gram with more spans than this are counted one by one.
HOT_SPANS = 2_000


def _codes(table: pa.Table, in_words: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each group of a block's texts a code per byte or word, and where each text starts."""
    for _, data, at in groups(table.column("text")):
        codes = byte_codes(data)
        if in_words:
            starts, ends, at = word_bounds(data, at)
            codes = Spans(codes).hashes(starts, ends)
        yield codes, at


def _inside(at: np.ndarray, width: int, n: int) -> np.ndarray:
    """Whether the ``width`` units from each of the first ``n`` on lie in one text."""
    change = np.zeros(at[-1] + 2, np.int32)
    np.add.at(change, at[:-1], 1)
    np.add.at(change, np.maximum(at[1:] - width + 1, at[:-1]), -1)
    return np.cumsum(change[:n]) > 0


def _strings(table: pa.Table, width: int, in_words: bool) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each group of a block's texts the place of its first unit, the hash of the
    string from each unit on, and whether that string lies in one text."""
    base = 0
    for codes, at in _codes(table, in_words):
        hashes = Spans(codes).windows(width)
        yield base, hashes, _inside(at, width, len(hashes))
        base += len(codes)


def _places(table: pa.Table, width: int, in_words: bool, wanted: np.ndarray) -> np.ndarray:
    """Where the strings with the ``wanted`` hashes start in a block."""
    wanted, found = np.unique(wanted), [np.empty(0, np.int64)]
    if len(wanted):
        some = np.zeros(1 << 20, bool)
        some[wanted >> np.uint64(44)] = True
        for base, hashes, inside in _strings(table, width, in_words):
            at = np.flatnonzero(some[hashes >> np.uint64(44)] & inside)
            near = np.minimum(np.searchsorted(wanted, hashes[at]), len(wanted) - 1)
            found.append(at[wanted[near] == hashes[at]] + base)
    return np.concatenate(found)


class _Spans:
    """The spans of a block, whose rows are taken in a fixed order: where each starts,
    how many strings start in it, and hashes of gram and span."""

    def __init__(self, table: pa.Table, width: int, in_words: bool):
        gram = width // 2
        parts, base = [], 0
        for codes, at in _codes(table, in_words):
            start, *more = self._cut(codes, at, width, gram)
            parts.append([start + base, *more])
            base += len(codes)
        kinds = [np.int64] * 2 + [np.uint64] * 2
        self.start, self.count, self.gram, self.span = (np.concatenate([p[k] for p in parts] or [np.empty(0, t)]) for k, t in enumerate(kinds))

    @staticmethod
    def _cut(codes, at, width, gram):
        spans = Spans(codes)
        place = np.uint64((1 << max(1, len(codes).bit_length())) - 1)
        grams = spans.windows(gram, mixed=False)
        least = grams & ~place | np.arange(len(grams), dtype=np.uint64)
        step, over = 1, width - gram + 1
        while 2 * step <= over and len(least) > step:
            least = np.minimum(least[:-step], least[step:])
            step *= 2
        n = max(0, len(codes) - width + 1)
        least = (np.minimum(least[:n], least[over - step : over - step + n]) & place).astype(np.int64)
        least[~_inside(at, width, n)] = -1  # would reach into the next text
        first = np.flatnonzero(np.diff(least, prepend=-1))
        count = np.diff(first, append=n)
        first, count = first[least[first] >= 0], count[least[first] >= 0]
        return first, count, mix(grams[least[first]]), spans.hashes(first, first + count + width - 1)


def _sums(values: np.ndarray, of: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(of, values, n).astype(np.int64)


def _intervals(start: np.ndarray, count: np.ndarray) -> tuple[bytes, bytes]:
    return planes(start.astype(np.int64)), planes(count.astype(np.int32))


def _ordered(table: pa.Table) -> pa.Table:
    return_memory()
    return table.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _repeated(own: GroupedData, total: int, width: int, hot: int, in_words: bool) -> DataFrame:
    """For each block of texts, ``total`` bytes in all, its strings of ``width`` bytes or
    words that also start elsewhere: as intervals of their starts, or as hashes."""
    bits = bits_for(total / 100 / 200_000)
    text_bits = bits_for(total / 5 / INDEX_BYTES / 2)

    def distinct(found):
        """Grams and spans of a block, each once, and which ones each span row has."""
        return np.unique(found.gram, return_inverse=True), np.unique(found.span, return_index=True, return_inverse=True, return_counts=True)

    def ask(key, table):
        """Shares of grams come first, then those of spans."""
        found = _Spans(_ordered(table), width, in_words)
        (grams, of_gram), (spans, one, _, counts) = distinct(found)
        around = np.bincount(of_gram[one], minlength=len(grams)).astype(np.uint32)
        example = np.zeros(len(grams), np.uint64)
        example[of_gram[one]] = spans
        rows = []
        for kind, (keys, number, other) in enumerate(((grams, around, example), (spans, counts.astype(np.uint32), spans[:0]))):
            at = cuts(keys, bits)
            for share in np.flatnonzero(np.diff(at)).tolist():
                own = slice(at[share], at[share + 1])
                rows.append((key[0].as_py(), share + (kind << bits), planes(keys[own]), planes(number[own]), planes(other[own])))
        return _table(rows, "keys", "number", "example")

    def merge(table):
        """Grams: 1 if several spans have it, 2 if very many. Spans: 1 if it occurs more
        than once, and 2 for the one block that shows it to the index."""
        return_memory()
        table = table.sort_by("block")
        keys = [from_planes(x, np.uint64) for x in table.column("keys").to_pylist()]
        number = np.concatenate([from_planes(x, np.uint32) for x in table.column("number").to_pylist()])
        _, one, of = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        sums = _sums(number, of, len(one))
        if table.column("share")[0].as_py() < 1 << bits:
            example = np.concatenate([from_planes(x, np.uint64) for x in table.column("example").to_pylist()])
            several = sums > np.bincount(of)
            several[of[example != example[one][of]]] = True
            code = (several + 2 * (several & (sums > hot)))[of]
        else:
            code = (sums > 1)[of].astype(np.int64)
            code[one] += 2
        code = np.split(code.astype(np.uint8), np.cumsum([len(k) for k in keys])[:-1])
        return _table([(b, s, c.tobytes()) for b, s, c in zip(table.column("block").to_pylist(), table.column("share").to_pylist(), code)], "code")

    def by_hash(block, table, start, count):
        """The strings of these spans by hash, each once with its number. Their shares
        follow those of the index."""
        if not len(start):
            return []
        at = np.sort(np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum()))
        found = [h[at[slice(*np.searchsorted(at, [base, base + len(h)]))] - base] for base, h, _ in _strings(table, width, in_words)]
        keys, number = np.unique(np.concatenate(found), return_counts=True)
        ends = cuts(keys, text_bits)
        own = [(share, slice(ends[share], ends[share + 1])) for share in np.flatnonzero(np.diff(ends)).tolist()]
        return [(block, share + (1 << text_bits), planes(keys[x]), b"", planes(number[x].astype(np.int32)), b"") for share, x in own]

    def show(key, table, codes):
        """Spans for the index by gram, and to the block itself what is repeated whole."""
        table, block = _ordered(table), key[0].as_py() if key[0].is_valid else None
        found = _Spans(table, width, in_words)
        (grams, of_gram), (spans, one, of_span, _) = distinct(found)
        of_codes = dict(zip(codes.column("share").to_pylist(), codes.column("code").to_pylist()))
        join = lambda kind: np.frombuffer(b"".join(of_codes.get(s + (kind << bits), b"") for s in range(1 << bits)), np.uint8)
        gram_code, span_code = join(0), join(1)
        whole = span_code[of_span] & 1 > 0
        rows = [(block, -1 - block, b"", *_intervals(found.start[whole], found.count[whole]), b"")]
        one = one[(gram_code[of_gram[one]] > 0) & (span_code >= 2)]
        cut = gram_code[of_gram[one]] > 1
        rows += by_hash(block, table, found.start[one[cut]], found.count[one[cut]])
        one = one[~cut]
        data = text_bytes(table.column("text"))[0].tobytes()
        start, count, code, known = found.start[one], found.count[one], found.gram[one], whole[one]
        order = np.argsort(code)
        at = cuts(code[order], text_bits)
        for share in np.flatnonzero(np.diff(at)).tolist():
            own = order[at[share] : at[share + 1]]
            texts = b"".join(data[s : s + n + width - 1] + b"\xff" for s, n in zip(start[own].tolist(), count[own].tolist()))
            rows.append((block, share, planes(code[own]), *_intervals(np.where(known[own], -1, start[own]), count[own]), texts))
        return _table(rows, "keys", "start", "count", "texts")

    def compare(table):
        """Which strings of the spans shown are repeated, as intervals of their block, or
        as hashes if they came so."""
        return_memory()
        share = table.column("share")[0].as_py()
        if share < 0:
            return table.select(["block", "share", "keys", "start", "count"])
        rows = table.to_pylist()
        if share >= 1 << text_bits:
            keys = [from_planes(r["keys"], np.uint64) for r in rows]
            _, of = np.unique(np.concatenate(keys), return_inverse=True)
            often = _sums(np.concatenate([from_planes(r["count"], np.int32) for r in rows]), of, of.max() + 1)[of] > 1
            often = np.split(often, np.cumsum([len(k) for k in keys])[:-1])
            return _table([(r["block"], share, planes(k[x]), b"", b"") for r, k, x in zip(rows, keys, often) if x.any()], "keys", "start", "count")
        key, start, count = (np.concatenate([from_planes(r[c], t) for r in rows]) for c, t in (("keys", np.uint64), ("start", np.int64), ("count", np.int32)))
        block = np.repeat([r["block"] for r in rows], [len(r["count"]) // 4 for r in rows])
        texts = [t for r in rows for t in r["texts"].split(b"\xff")[:-1]]
        order = np.argsort(key, kind="stable")
        size = np.cumsum(count[order] + width)
        batch = size // INDEX_BYTES
        new = np.concatenate([[True], np.diff(key[order]) != 0])
        batch = batch[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]  # spans of one gram stay together
        out = []
        for own in np.split(order, np.flatnonzero(np.diff(batch)) + 1):
            index = RunIndex([texts[i] for i in own])
            ends = np.flatnonzero(index.text == END)
            of = np.repeat(np.arange(len(own)), np.diff(ends, prepend=-1))
            inner = np.arange(len(of)) - np.concatenate([[0], ends[:-1] + 1])[of]
            hit = np.flatnonzero(index.repeated(width) & (inner < count[own][of]) & (start[own][of] >= 0))
            if len(hit):
                first = np.concatenate([[True], (np.diff(hit) != 1) | (np.diff(of[hit]) != 0)])
                head = hit[first]
                out.append((block[own][of[head]], start[own][of[head]] + inner[head], np.diff(np.flatnonzero(first), append=len(hit))))
        if not out:
            return _table([], "keys", "start", "count")
        to, first, n = map(np.concatenate, zip(*out))
        return _table([(int(b), 0, b"", *_intervals(first[to == b], n[to == b])) for b in np.unique(to)], "keys", "start", "count")

    of = "block long, share long, "
    codes = own.applyInArrow(ask, of + "keys binary, number binary, example binary").groupBy("share").applyInArrow(merge, of + "code binary")
    shown = own.cogroup(codes.groupBy("block")).applyInArrow(show, of + "keys binary, start binary, count binary, texts binary")
    repeated = shown.groupBy("share").applyInArrow(compare, of + "keys binary, start binary, count binary")
    return repeated.withColumn("in_words", F.lit(in_words))


def remove_repeats(
    docs: DataFrame, *carried: str, width: int = 400, words: int | None = None, cut_words: bool = True, hot: int = HOT_SPANS, as_text: bool = False
) -> DataFrame:
    """Every document without the bytes that lie in a string of ``width`` bytes which
    also starts anywhere else in the corpus, the same document included. With ``words``,
    a run of so many words that occurs twice goes too, whatever its length in bytes and
    the spaces between its words; without ``cut_words`` such runs are only counted.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and
    ``kept``, the bytes left, which may cut through a character; with ``as_text`` they are a
    string, without characters cut in part. With ``words``, ``n_repeated_words`` comes
    next: how many words lie in such runs. Texts are UTF-8, a null one is empty, and strings
    never cross documents. All copies go, the first one too. Repeated rows are separate
    documents. The columns named in ``carried`` follow; none of them may be called ``block``.
    """
    # Spans take more memory a byte than other operators' keys, so blocks are smaller here.
    blocks, total = text_blocks(docs, *carried, block_bytes=block_sizes.BLOCK_BYTES * 3 // 5)

    def clean(_, table, repeated):
        table = _ordered(table)
        data, at = text_bytes(table.column("text"))
        change = np.zeros(len(data) + 1, np.int32)
        n_words = np.zeros(len(at) - 1, np.int64)
        for in_words, size in ((False, width), (True, words)):
            found = repeated.filter(pc.equal(repeated.column("in_words"), in_words))
            if not len(found):
                continue
            if in_words:
                starts, ends, word_at = word_bounds(data, at)
                change_words = np.zeros(len(starts) + 1, np.int32)
            keys = [from_planes(x, np.uint64) for x in found.column("keys").to_pylist()]
            single = _places(table, size, in_words, np.concatenate([np.empty(0, np.uint64), *keys]))
            intervals = [(from_planes(a, np.int64), from_planes(b, np.int32)) for a, b in zip(found.column("start").to_pylist(), found.column("count").to_pylist())]
            for first, n in [*intervals, (single, 1)]:
                last = first + n + size - 2
                if in_words:
                    np.add.at(change_words, first, 1)
                    np.add.at(change_words, last + 1, -1)
                if cut_words or not in_words:
                    np.add.at(change, starts[first] if in_words else first, 1)
                    np.add.at(change, ends[last] if in_words else last + 1, -1)
            if in_words:
                n_words = np.diff(np.concatenate([[0], np.cumsum(np.cumsum(change_words[:-1]) > 0)])[word_at])
        gone = np.cumsum(change[:-1]) > 0
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        heads = at[:-1][at[:-1] < at[1:]]
        begins[heads] = gone[heads]
        sums = [np.concatenate([[0], np.cumsum(x)]) for x in (gone, begins)]
        kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
        columns = [np.diff(at), *(np.diff(x[at]) for x in sums)]
        kept = pa.array([x.decode("utf-8", "ignore") for x in kept] if as_text else kept, kind)
        columns = [table.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns), kept]
        if words:
            columns.append(pa.array(n_words, pa.int64()))
        return pa.table([*columns, *map(table.column, carried)], schema.names)

    schema = T.StructType([T.StructField(c, T.LongType()) for c in ("doc_id", "n_bytes", "n_removed", "n_spans")])
    schema, kind = schema.add("kept", "string" if as_text else "binary"), pa.string() if as_text else pa.binary()
    if words:
        schema = schema.add("n_repeated_words", T.LongType())
    schema = T.StructType(schema.fields + [docs.schema[c] for c in carried])
    own = blocks.groupBy("block")
    repeated = _repeated(own, total, width, hot, False)
    if words:
        repeated = repeated.union(_repeated(own, total, words, 0, True))
    return own.cogroup(repeated.groupBy("block")).applyInArrow(clean, schema)


def _table(rows: list[tuple], *columns: str) -> pa.Table:
    values = zip(*rows) if rows else [[]] * (2 + len(columns))
    kinds = [pa.int64(), pa.int64(), *[pa.binary()] * len(columns)]
    return pa.table([pa.array(v, k) for v, k in zip(values, kinds)], ["block", "share", *columns])
