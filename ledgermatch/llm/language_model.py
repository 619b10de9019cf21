"""A hierarchical Pitman-Yor language model learned from and applied to a whole corpus.

Each context has a restaurant whose customers are the words seen after it; a context is
the hash bucket of the word before, so frequent words have one of their own and rare ones
share. All restaurants have one parent, where every table of theirs sends a customer.
Customers are seated again and again by Gibbs sampling, word by word, and the predictive
probabilities of the samples are averaged.

All customers of a word, whatever their context, meet in one task, already counted by
block. The restaurants' totals are sums over those tasks, one number for each context.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm.blocks import bits_for, cuts, from_planes, planes, text_blocks
from ledgermatch.llm.text import Spans, byte_codes, groups, word_bounds

CONTEXTS = 1 << 14
SHARE_BYTES = 12 << 20
#: Ends every text; counted as a word.
END = np.uint64(0x5851F42D4C957F2D)
#: Discount and strength of the context restaurants and of their parent.
CONTEXT, PARENT = (0.75, 1.0), (0.6, 1.0)
SAMPLES = 4
#: Answers give log10 probabilities as multiples of this.
STEP = 1 / 2048


class _Tokens:
    """The tokens of a block: distinct words in order, distinct pairs of word and context
    ordered by word, and the pair of each token."""

    def __init__(self, table: pa.Table):
        parts, counts = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for _, data, at in groups(table.column("text")):
            starts, ends, first = word_bounds(data, at)
            parts.append(np.insert(Spans(byte_codes(data, fold=True)).hashes(starts, ends), first[1:], END))
            counts.append(np.diff(first) + 1)
        tokens, self.per_row = np.concatenate(parts), np.concatenate(counts)
        before = np.concatenate([[END], tokens[:-1]])[: len(tokens)] >> np.uint64(64 - 14)
        self.words, word = np.unique(tokens, return_inverse=True)
        pairs, self.pair = np.unique(word * CONTEXTS + before.astype(np.int64), return_inverse=True)
        self.word, self.context = pairs // CONTEXTS, pairs % CONTEXTS
        self.contexts_of = np.bincount(self.word, minlength=len(self.words))
        self.first_pair = np.concatenate([[0], np.cumsum(self.contexts_of)])


def seat(rng: np.random.Generator, customers: np.ndarray, new: np.ndarray, discount: float) -> np.ndarray:
    """Seat the customers of each word anew and count its tables. ``new`` is the weight
    of another table; one with k customers weighs k less the discount. The first 16 are
    seated one by one, later ones in groups of a sixteenth of those seated."""
    tables, seated, open_ = np.minimum(customers, 1), 1, np.flatnonzero(customers > 1)
    while len(open_):
        step = max(1, seated // 16)
        weight = new[open_]
        chance = weight / (weight + seated - discount * tables[open_])
        tables[open_] += rng.binomial(np.minimum(step, customers[open_] - seated), chance)
        seated += step
        open_ = open_[customers[open_] > seated]
    return tables


class _Restaurants:
    """All customers of the words of one share."""

    def __init__(self, table: pa.Table, share: int):
        self.rows = table.sort_by("block").to_pylist()
        words = [from_planes(r["words"], np.uint64) for r in self.rows]
        of = [from_planes(r["contexts_of"], np.uint32) for r in self.rows]
        known, word = np.unique(np.concatenate(words), return_inverse=True)
        self.word_of_row = np.split(word, np.cumsum([len(w) for w in words])[:-1])
        context = np.concatenate([from_planes(r["contexts"], np.uint16) for r in self.rows])
        pairs, self.pair = np.unique(np.repeat(word, np.concatenate(of)) * CONTEXTS + context, return_inverse=True)
        self.word, self.context = pairs // CONTEXTS, pairs % CONTEXTS
        counts = np.concatenate([from_planes(r["counts"], np.uint32) for r in self.rows])
        self.customers = np.bincount(self.pair, counts).astype(np.int64)
        self.word_count = np.bincount(self.word, self.customers, len(known)).astype(np.int64)
        self.tables = np.minimum(self.customers, 1)
        self.rng = np.random.default_rng(share)

    def sums(self, scale: int = 1) -> np.ndarray:
        """Customers and tables by context, then all words, distinct words, and the
        parent's customers and tables."""
        parent = np.bincount(self.word, self.tables, len(self.word_count))
        by_context = [np.bincount(self.context, x, CONTEXTS) for x in (self.customers, self.tables)]
        more = [self.word_count.sum(), np.count_nonzero(self.word_count), parent.sum(), getattr(self, "parent_tables", np.minimum(parent, 1)).sum()]
        return np.concatenate([*by_context, more]) * scale

    def sweep(self, sums: np.ndarray) -> np.ndarray:
        """Seat everyone once, given the restaurants' totals; the probability of each pair."""
        total, tables = sums[:CONTEXTS][self.context], sums[CONTEXTS : 2 * CONTEXTS][self.context]
        _, distinct, parent_total, parent_tables = sums[-4:]
        (d, strength), (up_d, up_strength) = CONTEXT, PARENT
        fresh = (up_strength + up_d * parent_tables) / (distinct + 1)

        def parent():
            customers = np.bincount(self.word, self.tables, len(self.word_count)).astype(np.int64)
            self.parent_tables = seat(self.rng, customers, np.full(len(customers), fresh), up_d)
            return (customers - up_d * self.parent_tables + fresh) / (up_strength + parent_total)

        new = (strength + d * tables) * parent()[self.word]
        self.tables = seat(self.rng, self.customers, new, d)
        new = (strength + d * tables) * parent()[self.word]
        return (self.customers - d * self.tables + new) / (strength + total)


def _add(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(2 * CONTEXTS + 4)
    for batch in batches:
        for sums in batch.column("sums"):
            total += np.frombuffer(sums.as_py())
    yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])


def score_texts(docs: DataFrame, learn: str) -> DataFrame:
    """Score every text by a model of the rows where the boolean column ``learn`` holds.

    Returns ``doc_id``, ``n_tokens`` (words, A-Z lower-cased, and one end), ``n_known``
    (tokens seen in learning), ``train_tokens`` (all tokens learned from), ``base_score``
    (log10 probability under add-one word frequencies) and ``score`` (that of the model).
    Perplexity is 10 ** (-score / n_tokens). A null text is an end alone; rows whose
    ``learn`` is null are only scored; with nothing to learn all tokens are equal.
    """
    blocks, total = text_blocks(docs.withColumn("learn", F.coalesce(F.col(learn), F.lit(False))), "learn")
    bits = bits_for(total / SHARE_BYTES)

    def ask(key, table):
        found = _Tokens(table)
        learned = np.repeat(table.column("learn").to_numpy(), found.per_row)
        counts = np.bincount(found.pair[learned], minlength=len(found.word)).astype(np.uint32)
        at, rows = cuts(found.words, bits), []
        for share in np.flatnonzero(np.diff(at)).tolist():
            words = slice(at[share], at[share + 1])
            pairs = slice(found.first_pair[words.start], found.first_pair[words.stop])
            columns = found.words[words], found.contexts_of[words].astype(np.uint32), found.context[pairs].astype(np.uint16), counts[pairs]
            rows.append((key[0].as_py(), share, *map(planes, columns)))
        return _table(rows, "words", "contexts_of", "contexts", "counts")

    def estimate(key, table):
        """Words are dealt out by hash, so a share's totals stand for all of them."""
        own = _Restaurants(table, key[0].as_py())
        own.sweep(own.sums(1 << bits))
        return pa.table({"sums": pa.array([own.sums().tobytes()], pa.binary())})

    def answer(key, table, totals):
        share, sums = key[0].as_py(), np.frombuffer(totals.column("sums")[0].as_py())
        own = _Restaurants(table, share)
        own.sweep(sums)
        chance = np.log10(sum(own.sweep(sums) for _ in range(SAMPLES)) / SAMPLES)
        steps = np.maximum(np.rint(chance / STEP), -32768).astype(np.int16)[own.pair]
        rows, at = [], 0
        for row, word in zip(own.rows, own.word_of_row):
            n = len(row["contexts"]) // 2
            rows.append((row["block"], share, planes(steps[at : at + n]), planes(own.word_count[word]), sums[-4:-2].tobytes()))
            at += n
        return _table(rows, "chances", "word_counts", "totals")

    def score(_, table, answers):
        found, answers = _Tokens(table), answers.sort_by("share").to_pylist()
        chance = np.concatenate([from_planes(r["chances"], np.int16) for r in answers]) * STEP
        count = np.concatenate([from_planes(r["word_counts"], np.int64) for r in answers])[found.word]
        learned, distinct = np.frombuffer(answers[0]["totals"])
        first = np.concatenate([[0], np.cumsum(found.per_row)[:-1]])
        sums = [np.add.reduceat(x[found.pair], first) for x in ((count > 0).astype(np.int64), np.log10(count + 1) - math.log10(learned + distinct + 1), chance)]
        columns = [found.per_row, sums[0], np.full(len(first), int(learned)), *sums[1:]]
        return pa.table([table.column("doc_id"), *map(pa.array, columns)], ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    of = "block long, share int, "
    own = blocks.groupBy("block")
    asked = own.applyInArrow(ask, of + "words binary, contexts_of binary, contexts binary, counts binary").groupBy("share")
    sums = asked.applyInArrow(estimate, "sums binary").withColumn("all", F.lit(0)).groupBy("all").applyInArrow(_add, "sums binary")
    sums = sums.select("sums", F.explode(F.sequence(F.lit(0), F.lit((1 << bits) - 1))).alias("share"))
    answers = asked.cogroup(sums.groupBy("share")).applyInArrow(_if_asked(answer), of + "chances binary, word_counts binary, totals binary")
    return own.cogroup(answers.groupBy("block")).applyInArrow(score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def _if_asked(answer):
    """A share that no block asked has totals only."""

    def run(key, table, totals):
        return answer(key, table, totals) if len(table) else _table([], "chances", "word_counts", "totals")

    return run


def _table(rows: list[tuple], *columns: str) -> pa.Table:
    kinds = [pa.int64(), pa.int32(), *[pa.binary()] * len(columns)]
    values = zip(*rows) if rows else [[]] * len(kinds)
    return pa.table([pa.array(v, k) for v, k in zip(values, kinds)], ["block", "share", *columns])
