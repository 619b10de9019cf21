"""Ask the whole corpus about keys that each block of documents holds.

Documents are dealt into blocks that fit a task. A block sends its distinct 64-bit keys,
sorted and cut into shares of equal ranges; the task that gathers a share sees each key
once per block, however often it occurs, and answers in the same order. Nothing goes
through the driver, and a key that most documents hold costs one entry per block.
"""

from __future__ import annotations

import ctypes

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 5 << 20


def return_memory() -> None:
    """Give memory that this worker has freed back to the system. Workers are kept from one
    stage to the next, and what they keep adds up beside the executor's own heap."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only in the GNU C library
    if trim:
        trim(0)


def text_blocks(docs: DataFrame, *carried: str, block_bytes: int | None = None) -> tuple[DataFrame, int]:
    """``block``, ``doc_id``, ``text`` and the ``carried`` columns of every row, and the
    bytes of all texts."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    block = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(total // (block_bytes or BLOCK_BYTES) + 1))
    return docs.select(block.alias("block"), F.col("doc_id").cast("long").alias("doc_id"), "text", *carried), total


def bits_for(items: float) -> int:
    """How many bits tell ``items`` things apart."""
    return max(0, int(np.ceil(np.log2(max(1.0, items)))))


def cuts(keys: np.ndarray, bits: int) -> np.ndarray:
    """Where each of the 2**bits equal shares of the key range starts in sorted ``keys``
    (and the end)."""
    if not bits:
        return np.array([0, len(keys)])
    starts = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
    return np.concatenate([[0], np.searchsorted(keys, starts), [len(keys)]])


def planes(values: np.ndarray) -> bytes:
    """The values' bytes, all lowest ones first: high bytes of small or sorted numbers
    are alike and so vanish when a shuffle is compressed."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def from_planes(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def flags(data: bytes, length: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(data, np.uint8), count=length).astype(bool)


def answers(table: pa.Table, at: np.ndarray, column: str = "answer") -> np.ndarray:
    """One flag per key of a block from the answers to its shares, which begin at ``at``."""
    found = np.zeros(at[-1], bool)
    for share, answer in zip(table.column("share").to_pylist(), table.column(column).to_pylist()):
        found[at[share] : at[share + 1]] = flags(answer, at[share + 1] - at[share])
    return found
