"""Runs in made-up word sequences against a search through all periods."""

import random

import numpy as np
import pytest

from ledgermatch.llm import periodic_runs
from ledgermatch.llm.periodic_runs import collapse_runs, find_runs


def runs_by_search(words):
    found = {}
    for q in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                if i + q - start >= max(24, 3 * q):
                    found.setdefault((start, i + q), q)
                start = i + 1
    return sorted((s, e - s, q) for (s, e), q in found.items())


def made_up_sequence(rng):
    out = []
    for _ in range(rng.randrange(1, 6)):
        out += [rng.randrange(6) for _ in range(rng.randrange(12))]
        part = [rng.randrange(3) for _ in range(rng.choice([1, 2, 3, 5, 9, 30]))]
        if rng.random() < 0.4:
            part = part * rng.randrange(3, 9) + [7]
        out += (part * rng.randrange(1, 40))[: rng.randrange(1, 200)]
    return out


@pytest.mark.parametrize("chunk", [1 << 21, 40])
def test_runs_of_small_alphabets(monkeypatch, chunk):
    monkeypatch.setattr(periodic_runs, "CHUNK", chunk)
    rng = random.Random(5)
    for _ in range(150):
        texts = [made_up_sequence(rng) for _ in range(rng.randrange(1, 4))]
        if rng.random() < 0.5:
            texts += texts[:1]
        word = np.array([w * 77 + 5 for t in texts for w in t], np.uint64)
        text = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        start, end, period = find_runs(word, text)
        at = np.cumsum([0, *map(len, texts)])
        want = [(s + a, s + a + n, q) for t, a in zip(texts, at) for s, n, q in runs_by_search(t)]
        assert list(zip(start.tolist(), end.tolist(), period.tolist())) == want


def test_collapsed_texts(spark):
    once = " ".join(f"w{i % 7}x{i}" for i in range(50))
    cases = {
        None: (0, [], ""),
        "": (0, [], ""),
        " \n ": (0, [], ""),
        "a " * 23: (23, [], " ".join("a" * 23)),
        "b\t" + "a \n" * 24 + "c": (26, [(1, 24, 1)], "b a c"),
        "\u00a0é ü " * 12: (24, [(0, 24, 2)], "\u00a0é ü"),
        f"{once} {once} {once} end": (151, [(0, 150, 50)], f"{once} end"),
        f"{once} {once} end": (101, [], f"{once} {once} end"),
        "z " * 200_000: (200_000, [(0, 200_000, 1)], "z"),
    }
    rows = [(i % 5, t, "x", "y") for i, t in enumerate(cases)] * 2
    found = collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string, found string").coalesce(1)).collect()
    assert [(r.n_words, [tuple(x) for x in r.runs], r.text) for r in found] == list(cases.values()) * 2
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
