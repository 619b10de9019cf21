"""Find benchmark items inside documents by MinHash containment search.

An item counts as leaked if a document holds at least a given share of its distinct
word shingles. Items are partitioned by size. A partition keeps the smallest hashes of
each item, just so many that a document which holds the share must hold one of them.
The documents' shingles are joined with these hashes, and each pair found is then
compared shingle by shingle. A bitmap of fixed size spares the join most other shingles;
a fuller one lets more of them through but loses none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm.text import Spans, byte_codes, complete_windows, groups, word_bounds

#: The bitmap has 2 ** 28 bits, 32 MB; each hash sets the bits that its two parts name.
PART = 28
#: Bits in one piece of the bitmap, as Spark's bitmap functions cut it.
PIECE = 1 << 15
#: A document meets its candidate items in up to so many rows.
SHARES = 1024


def shingles(text: str | None, words: int) -> set[tuple[bytes, ...]]:
    """Distinct runs of ``words`` words, A-Z lower-cased; none if the text is shorter."""
    parts = (text or "").encode().lower().split()
    return set(zip(*(parts[k:] for k in range(words))))


def _windows(texts: pa.Array, widths: range) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For runs of rows and each width: the first row, the width, and row and hash of
    every shingle."""
    for rows, data, at in groups(texts):
        starts, ends, first = word_bounds(data, at)
        spans = Spans(Spans(byte_codes(data, fold=True)).hashes(starts, ends))
        row = np.repeat(np.arange(len(at) - 1), np.diff(first))
        for width in widths:
            seen = spans.windows(width)
            whole = np.flatnonzero(complete_windows(first, width)[: len(seen)])
            yield rows.start, width, row[whole], seen[whole]


def _smallest_hashes(items: DataFrame, words: int, share: float) -> DataFrame:
    """``item`` and ``code`` of the hashes that stand for each item."""

    def run(batches):
        for batch in batches:
            item, texts = batch.column("item"), batch.column("text")
            n_words = np.array([len(t.encode().split()) for t in texts.to_pylist()])
            for start, width, row, seen in _windows(texts, range(1, words + 1)):
                own = np.minimum(n_words[start + row], words) == width
                pairs = np.unique(np.rec.fromarrays([row[own], seen[own]]))
                row, seen = pairs["f0"], pairs["f1"]
                size = np.bincount(row)[row] if len(row) else row
                rank = np.arange(len(row)) - np.searchsorted(row, row)
                largest = 2 ** np.ceil(np.log2(np.maximum(size, 1)))  # of this partition
                kept = rank <= np.floor((1 - share) * largest + 1e-9)
                yield pa.RecordBatch.from_arrays([item.take(pa.array(start + row[kept])), pa.array(seen[kept].view(np.int64))], ["item", "code"])

    return items.select("item", "text").mapInArrow(run, "item long, code long")


def _bitmap(codes: DataFrame) -> np.ndarray:
    """The bytes of the bitmap of ``code``; at most 32 MB, however many codes there are."""
    parts = [F.shiftrightunsigned("code", k * PART).bitwiseAND((1 << PART) - 1) + 1 for k in (0, 1)]
    bits = codes.select(F.explode(F.array(*parts)).alias("bit"))
    pieces = bits.groupBy(F.bitmap_bucket_number("bit").alias("piece")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    found = np.zeros(((1 << PART) // PIECE, PIECE // 8), np.uint8)
    for piece, data in pieces.toLocalIterator():
        found[piece - 1] = np.frombuffer(data, np.uint8)
    return found.ravel()


def find_leaks(docs: DataFrame, items: DataFrame, words: int = 5, share: float = 0.8) -> DataFrame:
    """Every pair of a document and a benchmark item of whose distinct shingles the
    document holds at least ``share``.

    Returns ``doc_id``, ``item_id``, ``n_shingles`` (of the item), ``n_found`` and
    ``containment``. Items of fewer than ``words`` words are one shingle; null and
    empty items and documents match nothing. Repeated documents give repeated results,
    repeated items do not.
    """
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null").distinct()
    items = items.withColumn("item", F.xxhash64("item_id", "text"))
    codes = _smallest_hashes(items, words, share)
    shared = docs.sparkSession.sparkContext.broadcast(_bitmap(codes))
    docs = docs.select("doc_id", "text").where("text is not null")

    def known(codes: np.ndarray) -> np.ndarray:
        found = np.ones(len(codes), bool)
        for k in (0, 1):
            bit = (codes >> np.uint64(k * PART) & np.uint64((1 << PART) - 1)).astype(np.int64)
            found &= (shared.value[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)
        return found

    def search(batches):
        for batch in batches:
            for start, _, row, seen in _windows(batch.column("text"), range(1, words + 1)):
                hit = known(seen)
                pairs = np.unique(np.rec.fromarrays([row[hit], seen[hit]]))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(start + pairs["f0"])), pa.array(pairs["f1"].view(np.int64))], ["doc_id", "code"])

    fields = {"item_id": pa.int64(), "n_shingles": pa.int64(), "n_found": pa.int64(), "containment": pa.float64()}

    @F.arrow_udf("array<struct<item_id long, n_shingles long, n_found long, containment double>>")
    def compare(texts: pa.Array, asked: pa.Array) -> pa.Array:
        out = []
        for text, own in zip(texts, asked):
            text, held, found = text.as_py(), {}, []
            for item in own.as_py():
                width = min(words, len(item["text"].encode().split()))
                if width not in held:
                    held[width] = shingles(text, width)
                runs = shingles(item["text"], width)
                both = len(runs & held[width])
                if both >= share * len(runs) - 1e-9:
                    found.append(dict(zip(fields, (item["item_id"], len(runs), both, both / len(runs)))))
            out.append(found)
        return pa.array(out, pa.list_(pa.struct(list(fields.items()))))

    kind = docs.schema["doc_id"].dataType.simpleString()
    pairs = docs.mapInArrow(search, f"doc_id {kind}, code long").join(codes, "code").select(F.col("doc_id").alias("of"), "item").distinct()
    asked = pairs.join(items, "item").groupBy("of", F.pmod("item", F.lit(SHARES))).agg(F.collect_list(F.struct("item_id", "text")).alias("asked"))
    met = docs.join(asked.select("of", "asked"), F.col("doc_id").eqNullSafe(F.col("of")))
    return met.select("doc_id", F.inline(compare("text", "asked")))
