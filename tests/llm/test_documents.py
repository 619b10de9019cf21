"""Operators on documents against brute force, on small texts made up here: repeated,
empty, null, odd and long ones, and columns with names that the operators use."""

import math
import random
import re
from collections import Counter
from hashlib import sha256

import pytest
import xxhash

from corpus_pipeline import without_long_repeats
from ledgermatch.llm import blocks, repeats
from ledgermatch.llm.language_model import score_texts
from ledgermatch.llm.queries import unrepeated_bytes
from ledgermatch.llm.repeats import remove_repeats
from ledgermatch.llm.simhash import simhash_groups
from ledgermatch.llm.window_dedup import remove_repeated_windows

SCHEMA = "doc_id long, text string, block string, share string, fingerprint string, learn boolean"


def made_up_texts():
    rng = random.Random(7)
    words = ["Aa", "bb", "çé", "dd", "EE", "ff", "x" * 30, "9"]
    say = lambda n: " ".join(rng.choice(words) + str(rng.randrange(40)) for _ in range(n))
    shared = [say(60) for _ in range(4)]
    texts = [None, "", " \n\t ", "one", "one", "two words", "a" * 900, "a" * 900 + "b", shared[0], shared[0]]
    for _ in range(60):
        texts.append(f"{say(rng.randrange(30))}\n{rng.choice(shared)} {say(rng.randrange(30))}")
    texts += [t.replace("Aa1", "Aa2", 1) for t in texts[-20:]] + [say(4000)]
    return list(enumerate(texts))


@pytest.fixture(params=[5 << 20, 6_000], ids=["one block", "many blocks"])
def docs(spark, request, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", request.param)
    rows = [(i, t, "x", "y", "z", i % 3 > 0) for i, t in made_up_texts()]
    return spark.createDataFrame(rows, SCHEMA)


def words_of(text):
    return (text or "").encode().split()


def test_repeated_windows(docs):
    texts, first = made_up_texts(), {}
    for i, t in texts:
        w = words_of(t)
        for k in range(len(w) - 4):
            first.setdefault(tuple(w[k : k + 5]), i)
    got = {r.doc_id: r for r in remove_repeated_windows(docs, words=5).collect()}
    for i, t in texts:
        w = words_of(t)
        gone = {k + j for k in range(len(w) - 4) if first[tuple(w[k : k + 5])] < i for j in range(5)}
        left = b" ".join(x for k, x in enumerate(w) if k not in gone).decode()
        assert (got[i].n_words, got[i].n_removed, got[i].text) == (len(w), len(gone), left)


@pytest.mark.parametrize("hot", [2_000, 2])
def test_long_repeats(docs, hot):
    width, texts = 100, [(i, (t or "").encode()) for i, t in made_up_texts()]
    seen = Counter(t[k : k + width] for _, t in texts for k in range(len(t) - width + 1))
    got = {r.doc_id: r for r in remove_repeats(docs, "fingerprint", width=width, hot=hot).collect()}
    for i, t in texts:
        gone = bytearray(len(t))
        for k in range(len(t) - width + 1):
            if seen[t[k : k + width]] > 1:
                gone[k : k + width] = b"\1" * width
        kept = bytes(x for x, g in zip(t, gone) if not g)
        spans = sum(g > before for before, g in zip(b"\0" + gone, gone))
        assert (got[i].n_removed, got[i].n_spans, bytes(got[i].kept), got[i].fingerprint) == (sum(gone), spans, kept, "z")


@pytest.mark.parametrize("words", [4, 9])
def test_repeated_passages_of_short_words(docs, words):
    texts, seen = [(i, (t or "").encode()) for i, t in made_up_texts()], Counter()
    places = {i: [m.span() for m in re.finditer(rb"[^ \t\n\v\f\r]+", t)] for i, t in texts}
    runs = [(i, p[k][0], p[k + words - 1][1], tuple(dict(texts)[i][a:b] for a, b in p[k : k + words])) for i, p in places.items() for k in range(len(p) - words + 1)]
    seen.update(run for *_, run in runs)
    gone = {i: bytearray(len(t)) for i, t in texts}
    for i, a, b, run in runs:
        if seen[run] > 1:
            gone[i][a:b] = b"\1" * (b - a)
    got = {r.doc_id: bytes(r.kept) for r in remove_repeats(docs, width=5_000, words=words).collect()}
    assert got == {i: bytes(x for x, g in zip(t, gone[i]) if not g) for i, t in texts}


@pytest.mark.parametrize("words", [4, 9])
def test_repeated_passages_are_counted_and_stay(docs, words):
    texts, seen = [(i, words_of(t)) for i, t in made_up_texts()], Counter()
    seen.update(tuple(t[k : k + words]) for _, t in texts for k in range(len(t) - words + 1))
    want = {i: len({k + j for k in range(len(t) - words + 1) if seen[tuple(t[k : k + words])] > 1 for j in range(words)}) for i, t in texts}
    left = {r.doc_id: (r.n_removed, r.n_spans, r.kept) for r in remove_repeats(docs, width=100).collect()}
    got = remove_repeats(docs, "fingerprint", width=100, words=words, cut_words=False).collect()
    assert {r.doc_id: r.n_repeated_words for r in got} == want
    assert {r.doc_id: (r.n_removed, r.n_spans, r.kept) for r in got} == left and {r.fingerprint for r in got} == {"z"}


def test_query_reports_passages_under_400_bytes(spark, scratch):
    passage = " ".join(f"w{k}" for k in range(52))
    texts = [f"a {passage} b", f"c {passage} d", "e " + passage.replace("w30 ", "")]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = unrepeated_bytes(spark, scratch).orderBy("doc_id").collect()
    assert [(r.n_removed, r.kept_sha256) for r in found] == [(0, sha256(t.encode()).hexdigest()) for t in texts]
    assert [r.n_repeated_words for r in found] == [52, 52, 0]


def test_pipeline_cuts_passages_under_400_bytes(spark):
    passage = " ".join(f"w{k}" for k in range(52))
    docs = spark.createDataFrame([(i, f"{i} a {passage} b {i}", 0) for i in range(3)], "doc_id long, text string, n_chars long")
    left = without_long_repeats(spark, docs, "").orderBy("doc_id").collect()
    assert len(passage) < 400 and [r.text.split() for r in left] == [[str(i), str(i)] for i in range(3)]


def test_passage_of_very_many_texts_is_never_gathered(spark, monkeypatch):
    monkeypatch.setattr(repeats, "RunIndex", lambda texts: 1 / 0)
    rng = random.Random(3)
    say = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    passage, around = say(120), [(say(150) + own, own + say(150)) for own in "ABCDEFGHIJKLMNOPQRST"]
    docs = spark.createDataFrame([(i, a + passage + b) for i, (a, b) in enumerate(around)], "doc_id long, text string")
    found = remove_repeats(docs, width=120, hot=1).orderBy("doc_id").collect()
    assert [r.kept.decode() for r in found] == [a + b for a, b in around]


def test_simhash(docs):
    def fingerprint(text):
        w = (text or "").encode().lower().split()
        runs = [w[k : k + 4] for k in range(max(1, len(w) - 3))] if w else []
        hashes = [xxhash.xxh64_intdigest(b" ".join(r), 42) for r in runs]
        return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(t) for i, t in made_up_texts()}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    got = simhash_groups(docs, words=4, radius=4).collect()
    assert {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in got} == {i: (prints[i], group[i]) for i in prints}


def test_language_model(docs):
    texts = [(i, (t or "").encode().lower().split() + [None]) for i, t in made_up_texts()]
    counts = Counter(w for i, t in texts if i % 3 for w in t)
    total, held_out = sum(counts.values()), [0, 0]
    for r in score_texts(docs, "learn").collect():
        tokens = dict(texts)[r.doc_id]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(w in counts for w in tokens), total)
        assert r.base_score == pytest.approx(base) and r.score < 0
        held_out = [a + b * (r.doc_id % 3 == 0) for a, b in zip(held_out, (r.base_score, r.score))]
    assert held_out[1] > held_out[0]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for found in (remove_repeated_windows(docs), remove_repeats(docs), simhash_groups(docs), score_texts(docs, "learn")):
        assert found.collect() == []


def test_repeated_rows_and_missing_ids(spark):
    text = " ".join(f"w{k}" for k in range(40))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text)], "doc_id long, text string")
    assert sorted(r.n_removed for r in remove_repeated_windows(docs).collect()) == [0, 0, 40]
    assert [r.component_id for r in simhash_groups(docs).collect()] == [1, 1, 1]
    assert {r.n_removed for r in remove_repeats(docs, width=50).collect()} == {len(text)}
