"""Near-duplicate texts by SimHash fingerprints compared tile against tile.

A fingerprint has 64 bits; bit k is set if it is set in over half the XXH64 hashes of
the text's word shingles. All distinct fingerprints are compared exactly: they are
dealt into tiles by the number of their set bits, tiles whose numbers differ by more
than the radius are never paired, and inside a pair of tiles blocks are skipped in the
same way by the set bits of their 16-bit quarters.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm.graph import components, link_batch, saved, stars

TILE = 32_768
BLOCK = 256
_LANES = np.uint64(0x0101010101010101)


def shingle_hashes(text: str | None, words: int) -> list[int]:
    """XXH64 (seed 42) of each run of ``words`` words joined by spaces, A-Z lower-cased;
    a shorter text is one run, a text without words has none."""
    parts = (text or "").encode().lower().split()
    line = b" ".join(parts)
    if len(parts) <= words:
        return [xxhash.xxh64_intdigest(line, 42)] if parts else []
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1)
    starts = [0, *ends[:-words].tolist()]
    digest = xxhash.xxh64_intdigest
    return [digest(line[a:b], 42) for a, b in zip(starts, (ends[words - 1 :] - 1).tolist())]


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One fingerprint per text from the hashes of all texts back to back."""
    ends = np.cumsum(counts)
    has = np.flatnonzero(counts)
    # Eight counters share a word, so sums are taken over at most 255 hashes first.
    cuts = np.concatenate([np.arange(ends[i] - counts[i], ends[i], 255) for i in has] or [np.empty(0, np.int64)])
    first = np.concatenate([[0], np.cumsum(-(-counts[has] // 255))])[:-1]
    bits = np.zeros((len(counts), 64), bool)
    for k in range(8) if len(has) else ():
        sums = np.add.reduceat((hashes >> np.uint64(k)) & _LANES, cuts).view(np.uint8).reshape(-1, 8)
        bits[has, k::8] = 2 * np.add.reduceat(sums.astype(np.int64), first) > counts[has, None]
    return np.packbits(bits, axis=1, bitorder="little").view("<u8").ravel()


def fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """``(doc_id, fingerprint)`` of every row; a null or empty text has fingerprint 0."""

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                found = [np.array(shingle_hashes(t.as_py(), words), np.uint64) for t in part.column(1)]
                prints = majority_bits(np.concatenate(found), np.array([len(x) for x in found]))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def _quarters(x: np.ndarray) -> np.ndarray:
    return np.bitwise_count(x.view("<u2").reshape(-1, 4)).astype(np.int8)


def _blocks(x: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """``x`` in blocks of like quarters, with the least and most set bits of each quarter."""
    counts = _quarters(x)
    order = np.lexsort(counts.T)
    cuts = np.arange(0, len(x), BLOCK)
    return np.split(x[order], cuts[1:]), np.minimum.reduceat(counts[order], cuts), np.maximum.reduceat(counts[order], cuts)


def close_pairs(x: np.ndarray, y: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints of ``x`` and ``y`` differing in at most
    ``radius`` bits (directly or through others)."""
    a_blocks, a_low, a_high = _blocks(x)
    b_blocks, b_low, b_high = _blocks(y)
    links = [np.empty((2, 0), np.uint64)]
    held = 0
    for block, low, high in zip(a_blocks, a_low, a_high):
        apart = np.maximum(0, np.maximum(b_low - high, low - b_high)).sum(1)
        for k in np.flatnonzero(apart <= radius):
            near = np.bitwise_count(block[:, None] ^ b_blocks[k]) <= radius
            if near.any():
                i, j = np.nonzero(near)
                links.append(np.stack([block[i], b_blocks[k][j]]))
                held += len(i)
        if held > 2_000_000:
            links = [np.stack(stars(*np.concatenate(links, axis=1)))]
            held = 0
    return stars(*np.concatenate(links, axis=1))


def fingerprint_links(prints: DataFrame, radius: int, tile: int = TILE) -> DataFrame:
    """Links ``(a, b)`` joining all fingerprints within ``radius`` bits of each other;
    ``prints`` holds distinct values in the column ``fingerprint``."""
    ones = F.bit_count("fingerprint").alias("ones")
    sizes = dict(prints.groupBy(ones).count().collect())  # at most 65 rows
    tiles = {n: -(-size // tile) for n, size in sizes.items()}
    start = {n: sum(k for m, k in tiles.items() if m < n) for n in tiles}
    number = F.create_map(*[F.lit(x) for n in tiles for x in (n, start[n])] or [F.lit(0), F.lit(0)])
    share = F.create_map(*[F.lit(x) for n in tiles for x in (n, tiles[n])] or [F.lit(0), F.lit(1)])
    place = number[ones] + F.pmod(F.xxhash64("fingerprint"), share[ones])

    def partners(key, table):
        own, x = key[0].as_py(), table.column("fingerprint").combine_chunks().to_numpy()
        ones = int(np.bitwise_count(x[:1].view(np.uint64))[0])
        near = [start[m] + k for m in tiles if abs(m - ones) <= radius for k in range(tiles[m])]
        return pa.table({"low": [min(own, t) for t in near], "high": [max(own, t) for t in near], "tile": [own] * len(near), "prints": [x.tobytes()] * len(near)}, schema=pa.schema({"low": pa.int64(), "high": pa.int64(), "tile": pa.int64(), "prints": pa.binary()}))

    def compare(table):
        x, *y = (np.frombuffer(p.as_py(), np.uint64) for p in table.column("prints"))
        a, b = close_pairs(x, y[0] if y else x, radius)
        return pa.Table.from_batches([link_batch(a.view(np.int64), b.view(np.int64))])

    pairs = prints.select("fingerprint", place.alias("tile")).groupBy("tile").applyInArrow(partners, "low long, high long, tile long, prints binary")
    return pairs.groupBy("low", "high").applyInArrow(compare, "a long, b long")


def simhash_groups(docs: DataFrame, words: int = 4, radius: int = 4) -> DataFrame:
    """Fingerprint and group of every document.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``,
    the smallest doc_id that links of at most ``radius`` differing bits reach. Texts
    without words, null ones included, have fingerprint zero and link like any other.
    Repeated rows are kept; a null doc_id is never a component's id unless all its
    documents lack one. Equal fingerprints are compared once.
    """
    prints = saved(fingerprints(docs, words))
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    found = components(fingerprint_links(distinct, radius))
    group = distinct.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = group.groupBy("component").agg(F.min("first").alias("component_id"))
    group = group.join(least, "component").select("fingerprint", "component_id")
    return prints.join(group, "fingerprint").select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
