"""Encode texts with a SentencePiece merge model, dropping merges by a keyed hash.

Merges are taken from an agenda, best score first and leftmost among equals. Each time
a candidate comes up it is skipped if a hash of the seed, the variant, the symbols and
their place falls under the dropout rate. The same seed always gives the same pieces;
other seeds and variants segment differently, and all decode to the text itself.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ledgermatch.llm.blocks import return_memory
from ledgermatch.llm.text import groups, mix

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
#: No piece reaches from one of these parts of a text into the next.
_PARTS = re.compile(r" *[^ \n]+| +|\n")
#: Texts are encoded in groups of about so many bytes; a longer text is one group.
GROUP_BYTES = 1 << 20
#: Parts of up to so many characters are merged side by side, longer ones with a heap.
SHORT = 64
#: A pair of symbols that makes no piece.
NEVER = -np.inf


def _chance(key: int, start: int, size: int) -> int:
    """A number below 2**64 that the key fixes for the merge of ``size`` characters
    from ``start`` on; ``mix`` gives the same one for arrays."""
    x = key ^ start << 32 ^ size
    x ^= x >> 32
    for _ in range(2):
        x = x * 0xD6E8FEB86659FD93 % 2**64
        x ^= x >> 32
    return x


class PieceCodec:
    """Merge-dropout encoder and decoder for a model with byte pieces for characters
    that it lacks."""

    def __init__(self, model: bytes, dropout: float = 0.1, seed: int = 0):
        pieces = SentencePieceProcessor(model_proto=model)
        ids = range(pieces.vocab_size())
        plain = [i for i in ids if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i))]
        self.ids = {pieces.id_to_piece(i): i for i in plain}
        if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in self.ids):
            raise ValueError("the model has pieces that span several words")
        self.scores = {p: pieces.get_score(i) for p, i in self.ids.items()}
        self.bytes = {int(pieces.id_to_piece(i)[1:-1], 16): i for i in ids if pieces.is_byte(i)}
        if len(self.bytes) != 256:
            raise ValueError("the model has no piece for each byte")
        self.raw = [b""] * len(ids)
        for piece, i in self.ids.items():
            self.raw[i] = piece.replace(SPACE, " ").encode()
        for byte, i in self.bytes.items():
            self.raw[i] = bytes([byte])
        self.limit, self.seed = min(int(dropout * 2**64), 2**64 - 1), seed
        self._number_symbols()

    def _number_symbols(self) -> None:
        """Number all symbols: pieces by their ids, then other characters of pieces, one
        for any other character, and one for no symbol. List the pairs that make a piece."""
        number = dict(self.ids)
        for c in sorted({c for p in self.ids for c in p} - number.keys()):
            number[c] = len(self.raw) + len(number) - len(self.ids)
        self.other = len(self.raw) + len(number) - len(self.ids)
        self.none, self.symbols = self.other + 1, self.other + 2
        self.of_char = np.full(0x110000, self.other, np.int32)
        for c in number:
            if len(c) == 1 and c != SPACE:
                self.of_char[ord(c)] = number[c]
        self.of_char[ord(" ")] = number.get(SPACE, self.other)
        pairs = {number[p[:k]] * self.symbols + number[p[k:]]: i for p, i in self.ids.items() for k in range(1, len(p)) if p[:k] in number and p[k:] in number}
        self.pairs = np.array(sorted(pairs) + [self.symbols**2])
        self.made = np.array([pairs[x] for x in sorted(pairs)] + [self.none])
        length, score = np.zeros(self.symbols, np.uint64), np.full(self.symbols, NEVER)
        for p, i in self.ids.items():
            length[i], score[i] = len(p), self.scores[p]
        self.made_length, self.made_score = length[self.made], score[self.made]

    def _pair(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The score of each pair and its place in the list of pairs."""
        pair = left * self.symbols + right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.made_score[at], NEVER), at

    def parts(self, texts: list[str], variant: int = 0) -> list[bytes]:
        """The piece ids of each part of a text, as the bytes of 32-bit numbers."""
        found: list[bytes] = [b""] * len(texts)
        size = np.array([len(t) for t in texts], np.int64)
        key = np.array([xxhash.xxh64_intdigest(t.encode(), self.seed ^ variant << 32) for t in texts], np.uint64)
        for low, high in ((0, 8), (8, 16), (16, SHORT)):
            for own in np.array_split(of := np.flatnonzero((size > low) & (size <= min(high, SHORT))), len(of) // 4096 + 1):
                for k, ids in zip(own.tolist(), self._merge_short([texts[k] for k in own], size[own], key[own])):
                    found[k] = ids
        for k in np.flatnonzero(size > SHORT).tolist():
            found[k] = self._merge_long(texts[k], int(key[k]))
        return found

    def _merge_short(self, texts: list[str], size: np.ndarray, key: np.ndarray) -> list[bytes]:
        """Merge many parts at once, each by its own agenda: a row of scores, one for each
        symbol with the next. A symbol stays where its first character is."""
        if not texts:
            return []
        width = int(size.max()) + 2  # no symbol before and after
        place = np.arange(width)
        inside = (place > 0) & (place <= size[:, None])
        symbol = np.full(inside.shape, self.none)
        symbol[inside] = self.of_char[np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)]
        score, pair = np.full(inside.shape, NEVER), np.zeros(inside.shape, np.int64)
        pairs = inside[:, :-1] & inside[:, 1:]
        score[:, :-1][pairs], pair[:, :-1][pairs] = self._pair(symbol[:, :-1][pairs], symbol[:, 1:][pairs])
        before, after = (np.tile(place + step, (len(texts), 1)) for step in (-1, 1))
        open_ = np.arange(len(texts))
        while len(open_):
            best = score[open_].argmax(1)
            more = score[open_, best] > NEVER
            open_, best = open_[more], best[more]
            made = pair[open_, best]
            score[open_, best] = NEVER
            merged = mix(key[open_] ^ (best - 1).astype(np.uint64) << np.uint64(32) ^ self.made_length[made]) >= np.uint64(self.limit)
            row, at, new = open_[merged], best[merged], self.made[made[merged]]
            gone, left = after[row, at], before[row, at]
            right = after[row, gone]
            symbol[row, at], symbol[row, gone], score[row, gone] = new, self.none, NEVER
            after[row, at], before[row, right] = right, at
            score[row, at], pair[row, at] = self._pair(new, symbol[row, right])
            score[row, left], pair[row, left] = self._pair(symbol[row, left], new)
        left = symbol != self.none
        ids = symbol[left].astype(np.int32).tobytes()
        ends = (4 * np.cumsum(left.sum(1))).tolist()
        found = [ids[a:b] for a, b in zip([0, *ends], ends)]
        for k in np.flatnonzero(((symbol >= len(self.raw)) & left).any(1)).tolist():
            at = np.flatnonzero(left[k])
            found[k] = self._numbers((int(i), texts[k][c - 1]) for i, c in zip(symbol[k, at], at))
        return found

    def _numbers(self, symbols: Iterable[tuple[int, str]]) -> bytes:
        """Ids of symbols, and for those that are no piece of the bytes of their character."""
        ids = [i for s, c in symbols for i in ([s] if s < len(self.raw) else [self.bytes[b] for b in c.encode()])]
        return np.array(ids, np.int32).tobytes()

    def _merge_long(self, text: str, key: int) -> bytes:
        """The same for one part of any length, with a heap."""
        # The mark for a space, where a text has it as a character, must stay apart.
        symbols = [SPACE if c == " " else "\n" if c == SPACE else c for c in text]
        n, score, limit = len(symbols), self.scores.get, self.limit
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        agenda = [(-s, i, i + 1, 2) for i in range(n - 1) if (s := score(symbols[i] + symbols[i + 1])) is not None]
        heapify(agenda)
        while agenda:
            _, i, j, size = heappop(agenda)
            if after[i] != j or not symbols[i] or len(symbols[i]) + len(symbols[j]) != size or _chance(key, i, size) < limit:
                continue
            symbols[i] += symbols[j]
            symbols[j], after[i] = "", after[j]
            if after[i] < n:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n and (s := score(symbols[a] + symbols[b])) is not None:
                    heappush(agenda, (-s, a, b, len(symbols[a]) + len(symbols[b])))
        return self._numbers((self.ids.get(s, self.other), text[i]) for i, s in enumerate(symbols) if s)

    def encode(self, text: str, variant: int = 0) -> list[int]:
        return np.frombuffer(b"".join(self.parts(parts_of(text), variant)), np.int32).tolist()

    def decode(self, ids) -> str:
        return b"".join(map(self.raw.__getitem__, ids))[1:].decode()


def parts_of(text: str) -> list[str]:
    return _PARTS.findall(" " + text) if text else []


class _Known:
    """Encoded parts of texts; up to twice ``size`` are kept, and those in use longest."""

    def __init__(self, codec: PieceCodec, variant: int, size: int):
        self.codec, self.variant, self.size = codec, variant, size
        self.new: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def encode(self, texts: list[list[str]]) -> list[np.ndarray]:
        """Piece ids of texts that are cut into parts."""
        asked = set().union(*texts) - self.new.keys()
        found = {p: self.old[p] for p in asked & self.old.keys()}
        missing = list(asked - found.keys())
        found |= zip(missing, self.codec.parts(missing, self.variant))
        if len(self.new) > self.size:
            self.old, self.new = self.new, {}
            found |= {p: self.old[p] for p in set().union(*texts) & self.old.keys()}
        self.new |= found
        ids = [np.frombuffer(b"".join(map(self.new.__getitem__, parts)), np.int32) for parts in texts]
        for part in [p for p in found if len(p) > SHORT]:
            del self.new[part]
        return ids


def read_model(path: str | None = None) -> bytes:
    """The model file's bytes; ``path`` is the file or its folder, by default the
    folder that the environment variable TOKENIZER_DIR names."""
    path = path or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(path, MODEL_FILE) if os.path.isdir(path) else path, "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, model: bytes, dropout: float = 0.1, seed: int = 0, variants: int = 4) -> DataFrame:
    """Piece ids of every text; ``PieceCodec.decode`` gives exactly the text again.

    Returns ``doc_id``, ``n_pieces`` and ``piece_ids``. A word is cut in
    up to ``variants`` ways for one seed; which of them holds in a document follows from
    its doc_id. A null text gives nulls, an empty one no pieces.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        return_memory()
        codec = PieceCodec(shared.value, dropout, seed)
        known = [_Known(codec, v, 120_000 // variants) for v in range(variants)]
        for batch in batches:
            for rows, _, _ in groups(batch.column(1), GROUP_BYTES):
                part = batch.slice(rows.start, rows.stop - rows.start)
                texts, ids = part.column(1).to_pylist(), [None] * len(part)
                variant = [xxhash.xxh32_intdigest(str(i), seed) % variants for i in part.column(0).to_pylist()]
                for v in set(variant):
                    own = [k for k, text in enumerate(texts) if variant[k] == v and text is not None]
                    for k, found in zip(own, known[v].encode([parts_of(texts[k]) for k in own])):
                        ids[k] = found
                sizes = pa.array([None if x is None else len(x) for x in ids], pa.int32())
                yield pa.RecordBatch.from_arrays([part.column(0), sizes, pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "n_pieces", "piece_ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_pieces int, piece_ids array<int>")
