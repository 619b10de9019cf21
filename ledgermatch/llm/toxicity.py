"""Score texts for toxicity by terms learned from labelled ones.

The terms are whole words, or stems that other letters follow. They form a trie, and one
automaton follows all its terms within a few edits at once: its states are sets of trie
nodes with the edits spent to reach them. So a misspelt term is found at the cost of one
table look-up a letter. Words around a find tell a quoted term from an abusive one.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm.graph import saved
from ledgermatch.llm.text import groups

#: Labelled texts that the terms are learned from, about, and the most terms.
SAMPLE, TERMS = 20_000, 128
#: Words and stems that get a closer look, of those most tied to toxic texts.
CANDIDATES = 4096
#: A term's log-likelihood ratio against chance; a few hundred thousand words compete.
EVIDENCE = 14.0
#: Letters of a stem, and of a term that may be misspelt in one place or in two.
STEM, ONE_EDIT, TWO_EDITS = range(3, 13), 5, 9
#: How many texts a term's own precision counts for, when that of its misspellings is set.
PRIOR = 3.0
#: Words looked at on either side of a find.
WINDOW = 5
#: Signs that can stand for a letter between two others.
_SIGNS = "@$!*"
#: Words that announce a quotation or talk about a word, in the languages of the corpora.
REPORTING = frozenset(
    "said says wrote called calls quote quoted word words term insult "
    "sagte schrieb nannte zitat wort begriff dit écrit appelé citation mot terme "
    "dijo escribió llamó cita palabra término".split()
)
_OPEN, _CLOSE = "“«„‹", "”»“›"


@lru_cache(1)
def _letters() -> np.ndarray:
    """The lower-case form of every letter and digit, 1 for a sign that can stand for one,
    else 0."""
    table = np.array([ord(c.lower()[0]) if (c := chr(i)).isalnum() else 0 for i in range(0x110000)], np.uint32)
    table[[ord(c) for c in _SIGNS]] = 1
    return table


class _Words:
    """The words of several texts: lower-case characters, where each word starts and ends,
    and the index of each text's first word."""

    def __init__(self, data: np.ndarray, at: np.ndarray):
        self.text_at = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[at]
        self.raw = data.tobytes().decode()
        points = np.frombuffer(self.raw.encode("utf-32-le"), np.uint32)
        found = np.zeros(len(points) + 2, np.uint32)
        found[1:-1] = _letters()[points]
        sign = found == 1
        solid = (found > 1).astype(np.uint8)
        inside = found > 1
        inside[1:-1] |= sign[1:-1] & (solid[:-2] & solid[2:]).astype(bool)
        edge = np.zeros(len(points) + 1, bool)
        edge[self.text_at] = True
        self.start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
        self.end = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
        self.letters = np.where(sign[1:-1], points, found[1:-1])
        self.first = np.searchsorted(self.start, self.text_at)

    def of_texts(self) -> Iterator[list[str]]:
        """The words of each text in order."""
        lower = self.letters.tobytes().decode("utf-32-le")
        for a, b in zip(self.first[:-1].tolist(), self.first[1:].tolist()):
            yield [lower[s:e] for s, e in zip(self.start[a:b].tolist(), self.end[a:b].tolist())]


def _features(words: Iterable[str]) -> set[str]:
    """Each word, and each stem of it that more letters follow, marked by a ``+``."""
    stems = {f"{w[:k]}+" for w in words for k in STEM if k < len(w)}
    return stems | {w for w in words if 2 < len(w) < 32}


class TermAutomaton:
    """Finds terms, with edits, at the start of words (stems) or as whole words."""

    def __init__(self, terms: list[str]):
        self.terms = terms
        bare = [t.rstrip("+") for t in terms]
        allowed = [(len(t) >= ONE_EDIT) + (len(t) >= TWO_EDITS) for t in bare]
        child, most, ends = [{}], [max(allowed, default=0)], defaultdict(list)
        for i, t in enumerate(bare):
            node = 0
            for c in t:
                if c not in child[node]:
                    child[node][c] = len(child)
                    child.append({})
                    most.append(0)
                node = child[node][c]
                most[node] = max(most[node], allowed[i])
            ends[node].append(i)

        def closed(reached: dict[int, int]) -> frozenset:
            """Add the nodes that missing letters lead to."""
            todo = list(reached.items())
            while todo:
                node, edits = todo.pop()
                for after in child[node].values():
                    if edits < most[after] and reached.get(after, 9) > edits + 1:
                        reached[after] = edits + 1
                        todo.append((after, edits + 1))
            return frozenset(reached.items())

        def step(state: frozenset, letter: str) -> frozenset:
            reached: dict[int, int] = {}
            for node, edits in state:
                options = [(after, edits + (c != letter)) for c, after in child[node].items()] + [(node, edits + 1)]
                for after, spent in options:
                    if spent <= most[after] and reached.get(after, 9) > spent:
                        reached[after] = spent
            return closed(reached)

        alphabet = sorted({c for t in bare for c in t})
        self.letter_class = np.zeros(0x110000, np.uint8 if len(alphabet) < 255 else np.uint16)
        self.letter_class[[ord(c) for c in alphabet]] = np.arange(1, len(alphabet) + 1)
        start = closed({0: 0})
        number, rows, open_ = {frozenset(): 0, start: 1}, [[0] * (len(alphabet) + 1)], [start]
        for state in open_:
            row = []
            for letter in ["", *alphabet]:
                after = step(state, letter)
                if after not in number:
                    number[after] = len(number)
                    open_.append(after)
                row.append(number[after])
            rows.append(row)
        self.next = np.array(rows, np.int32)
        #: Terms and edits (as 3 * term + edits) that each state has found.
        self.finds = [[3 * i + e for node, e in state for i in ends[node] if e <= allowed[i]] for state in [frozenset(), *open_]]
        self.depth = max(map(len, bare), default=0) + 3

    def ranks(self, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each state the least ``order`` of the stems, and of the whole words, that it
        has found."""
        none = len(order)
        of = [[[order[f] for f in found if self.terms[f // 3].endswith("+") == stem] for found in self.finds] for stem in (True, False)]
        return tuple(np.array([min(x, default=none) for x in kind], np.int64) for kind in of)

    def search(self, words: _Words, stem: np.ndarray, whole: np.ndarray, none: int) -> np.ndarray:
        """The least rank found in each word."""
        best = np.full(len(words.start), none)
        live, state = np.arange(len(best)), np.ones(len(best), np.int32)
        place, end = words.start.copy(), words.end
        letter = self.letter_class[words.letters]
        for _ in range(self.depth):
            if not len(live):
                break
            best[live] = np.minimum(best[live], stem[state])
            state = self.next[state, letter[place]]
            place = place + 1
            done = place == end[live]
            best[live[done]] = np.minimum(best[live[done]], whole[state[done]])
            go = ~done & (state > 0)
            live, state, place = live[go], state[go], place[go]
        return best


@dataclass(frozen=True)
class ToxicityModel:
    """Terms with the chance that a text is toxic if it holds a term with 0, 1 or 2 edits
    (three entries a term), and if it holds none."""

    automaton: TermAutomaton
    chance: np.ndarray
    otherwise: float

    @property
    def terms(self) -> list[str]:
        return self.automaton.terms


def _labelled(docs: DataFrame, labels: DataFrame, sample: int) -> DataFrame:
    """``toxic`` and ``text`` of about ``sample`` labelled documents, chosen by doc_id."""
    marks = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
    share = min(1.0, sample / max(1, marks.count()))
    chosen = marks.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) < int(share * (1 << 30)))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text")


def _likelihood_ratio(t: np.ndarray, c: np.ndarray, toxic: int, clean: int) -> np.ndarray:
    """How much likelier than by chance ``t`` of the toxic texts and ``c`` of the clean ones
    hold a term (log); zero if it is commoner in clean texts."""
    n = toxic + clean
    total = np.zeros(len(t))
    for seen, expected in ((t, (t + c) * toxic / n), (c, (t + c) * clean / n), (toxic - t, (n - t - c) * toxic / n), (clean - c, (n - t - c) * clean / n)):
        total += np.where(seen > 0, seen * np.log(np.maximum(seen, 1) / np.maximum(expected, 1e-300)), 0)
    return np.where(t * clean > c * toxic, total, 0)


def _strongest(counts: list[tuple[str, int, int]], toxic: int, clean: int, most: int) -> dict[str, float]:
    """Terms that tell toxic texts apart, and the share of toxic texts among those with
    the term; ``counts`` has each term's toxic and clean texts. A term is left out beside a
    stronger one that begins it, or that it begins."""
    terms = sorted(counts, key=lambda r: (r[0].endswith("+"), -len(r[0]), r[0]))
    t, c = (np.array([r[k] for r in terms], float) for k in (1, 2))
    ratio, chosen = _likelihood_ratio(t, c, toxic, clean) if terms else t, {}
    for i in np.argsort(-ratio, kind="stable"):
        if ratio[i] < EVIDENCE or len(chosen) == most:
            break
        bare = terms[i][0].rstrip("+")
        if t[i] > c[i] and not any(bare.startswith(x.rstrip("+")) or x.startswith(bare) for x in chosen):
            chosen[terms[i][0]] = t[i] / (t[i] + c[i] + 1)
    return chosen


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, terms: int = TERMS) -> ToxicityModel:
    """Learn terms from about ``sample`` documents with a label in ``labels`` (``doc_id``,
    ``toxic``), all of them if there are fewer. Rows without a label are ignored; of several
    labels the highest counts. Only counts of the sample reach the Spark driver."""
    rows = saved(_labelled(docs, labels, sample))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, list[int]] = defaultdict(lambda: [0, 0])
        for toxic, words in _texts(batches):
            for f in _features(set(words)):
                found[f][toxic] += 1
        clean, toxic = zip(*found.values()) if found else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(toxic, pa.int64()), pa.array(clean, pa.int64())], ["term", "t", "c"])

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for toxic, words in _texts(batches):
            around = dict(zip(reversed(words), zip(reversed(["", *words[:-1]]), reversed([*words[1:], ""]))))
            found += {f: (f, toxic, " ".join(near)) for w, near in around.items() for f in _features([w]) & candidates}.values()
        columns = zip(*found) if found else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, (pa.string(), pa.bool_(), pa.string()))], ["term", "toxic", "near"])

    totals = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    toxic, clean = totals.get(True, 0), totals.get(False, 0)
    counts = rows.mapInArrow(count, "term string, t long, c long").groupBy("term").agg(F.sum("t").alias("t"), F.sum("c").alias("c"))
    # Strongest first: the surplus over chance in standard deviations, which ranks like the ratio.
    surplus = (F.col("t") - (F.col("t") + F.col("c")) * toxic / max(1, toxic + clean)) / F.sqrt(F.col("t") + F.col("c"))
    strongest = counts.where(F.col("t") > F.greatest(F.col("c"), F.lit(2))).orderBy(surplus.desc(), "term").limit(CANDIDATES)
    candidates = {r.term for r in strongest.collect()}
    # Copies of one text have the same words around a term and count once.
    contexts = rows.mapInArrow(places, "term string, toxic boolean, near string").distinct().groupBy("term")
    counts = contexts.agg(F.count_if("toxic"), F.count_if(~F.col("toxic"))).collect() if candidates else []
    chosen = _strongest([tuple(r) for r in counts], toxic, clean, terms)
    return _with_misspellings(rows, TermAutomaton(list(chosen)), np.array(list(chosen.values())))


def _with_misspellings(rows: DataFrame, automaton: TermAutomaton, chance: np.ndarray) -> ToxicityModel:
    """Set the chances of misspelt terms: those of the term itself, moved by the texts in
    which nothing but the misspelling is found."""
    size = 3 * len(automaton.terms)
    order = np.arange(size).reshape(-1, 3).T.argsort(axis=None)  # fewer edits first
    stem, whole = automaton.ranks(order)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((2, size + 1), np.int64)
        for batch in batches:
            label = batch.column("toxic").to_numpy(zero_copy_only=False).astype(int)
            for texts, data, at in groups(batch.column("text")):
                words = _Words(data, at)
                least = np.append(automaton.search(words, stem, whole, size), size)
                best = np.minimum.reduceat(least, words.first[:-1])
                best[words.first[1:] == words.first[:-1]] = size
                np.add.at(found, (label[texts], best), 1)
        yield pa.RecordBatch.from_arrays([pa.array([found.tobytes()], pa.binary())], ["found"])

    parts = rows.coalesce(64).mapInArrow(count, "found binary").collect()
    found = sum((np.frombuffer(r.found, np.int64) for r in parts), np.zeros(2 * (size + 1), np.int64)).reshape(2, -1)
    otherwise = (found[1, size] + 0.5) / (found[:, size].sum() + 2)
    own = found[:, order] if size else found[:, :0]
    base = np.repeat(chance, 3)
    every = (own[1] + PRIOR * base) / (own.sum(0) + PRIOR)
    every[::3] = chance
    every[every < 0.5] = 0  # such a find says no more than other words
    return ToxicityModel(automaton, every, float(otherwise))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, list[str]]]:
    for batch in batches:
        toxic = batch.column("toxic").to_pylist()
        for rows, data, at in groups(batch.column("text")):
            yield from zip(toxic[rows], _Words(data, at).of_texts())


def quotation(before: str, after: str) -> float:
    """How far the words around a term say that it is quoted, 0 to 1: quotation marks that
    enclose it, and words that announce a quotation."""
    straight = before.count('"') % 2 == 1 and '"' in after
    curved = any(before.rfind(a) > max(before.rfind(b), -1) and b in after for a, b in zip(_OPEN, _CLOSE))
    named = len(REPORTING.intersection(re.findall(r"\w+", f"{before} {after}".lower())))
    return 1 - 0.4 ** (2 * (straight or curved) + min(named, 2))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` for every row: the chance, 0 to 1, that the text is toxic,
    from all terms found anywhere in it. A term that is always quoted counts for less. A text
    without a find, such as an empty or null one, gets the share of toxic texts among such."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        model = shared.value
        size = len(model.chance)
        by_chance = np.argsort(-model.chance, kind="stable")
        order = np.empty(size, np.int64)
        order[by_chance] = np.arange(size)
        order[model.chance == 0] = size
        stem, whole = model.automaton.ranks(np.append(order, size)[:size])
        stem, whole = np.minimum(stem, size), np.minimum(whole, size)
        result = np.full(len(texts), model.otherwise)
        for rows, data, at in groups(texts):
            words = _Words(data, at)
            rank = model.automaton.search(words, stem, whole, size)
            hits = np.flatnonzero(rank < size)
            best: dict[tuple[int, int], float] = {}
            for hit, row in zip(hits.tolist(), (np.searchsorted(words.first, hits, "right") - 1).tolist()):
                find = int(by_chance[rank[hit]])
                first = words.start[max(hit - WINDOW, words.first[row])]
                last = words.end[min(hit + WINDOW, words.first[row + 1] - 1)]
                before = words.raw[max(first - 1, words.text_at[row]) : words.start[hit]]
                after = words.raw[words.end[hit] : min(last + 1, words.text_at[row + 1])]
                value = model.chance[find] * (1 - quotation(before, after))
                key = row, find // 3
                best[key] = max(best.get(key, 0.0), value)
            for (row, _), value in best.items():
                result[rows.start + row] = 1 - (1 - result[rows.start + row]) * (1 - value)
        return pa.array(result)

    return docs.select("doc_id", score("text").alias("score"))
