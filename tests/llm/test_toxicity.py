"""Toxicity scores of made-up texts, and the term automaton against edit distances. The
insults are mild ones made up for the tests."""

import random

import numpy as np
import pytest

from ledgermatch.llm.toxicity import TermAutomaton, ToxicityModel, _Words, learn_toxicity, quotation, score_toxicity


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def words_of(text):
    data = np.frombuffer(text.encode(), np.uint8)
    return _Words(data, np.array([0, len(data)]))


def test_automaton_counts_edits():
    rng = random.Random(3)
    terms = ["dolt", "nitwit", "nitpick+", "blockhead", "block+", "oaf+", "numbskulls+"]
    letters = "doltnipckbheasu x"
    words = ["".join(rng.choice(letters[:-2]) for _ in range(rng.randrange(1, 14))) for _ in range(400)]
    for t in terms * 60:
        w = list(t.rstrip("+"))
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(w))
            w[at : at + rng.randrange(2)] = rng.choice(["", "z", "o", "kk"])
            w = w or ["z"]
        words.append("".join(w) + rng.choice(["", "s", "ing"]))
    found, allowed = TermAutomaton(terms), lambda t: (len(t) >= 5) + (len(t) >= 9)
    order = np.arange(3 * len(terms))
    got = found.search(words_of(" ".join(words)), *found.ranks(order), len(order))
    for w, best in zip(words, got.tolist()):
        want = []
        for i, t in enumerate(terms):
            bare = t.rstrip("+")
            near = min((edits(w[:k], bare) for k in range(len(w))), default=9) if t != bare else edits(w, bare)
            want += [3 * i + near] if near <= allowed(bare) else []
        assert best == min(want, default=len(order)), w


def test_words():
    words = words_of("Ein TÖLPEL!! you id!ot$$$ x$ 'a-b' d0lt")
    assert next(words.of_texts()) == ["ein", "tölpel", "you", "id!ot", "x", "a", "b", "d0lt"]


def test_quotation():
    assert quotation("you are a ", ", go") == 0
    assert quotation('he said "you ', '" to me') > quotation('the "', '" there') > 0.5
    assert quotation("er rief «du ", "» laut") > 0.5 and quotation("a “quote” then ", " “b”") < 0.7


FIELDS = "doc_id long, text string, score string, toxic string"


@pytest.fixture(scope="module")
def learned(spark):
    rng = random.Random(1)
    plain = ["north", "river", "stone", "walks", "under", "seven", "lamps", "green", "quiet", "table", "sings", "paper"]
    say = lambda *more: " ".join(rng.sample([*(rng.choice(plain) for _ in range(25)), *more], 25 + len(more)))
    docs = [(i, say() if i % 4 else say(rng.choice(["nitwit", "blockhead"])), "x", "y") for i in range(400)]
    copied = "copies of one text share odd wording beside a nitwit"
    docs += [(400 + i, copied, "x", "y") for i in range(60)] + [(900, None, "", ""), (901, "", "", "")]
    labels = [(i, int(i % 4 == 0 or i >= 400)) for i in range(460)] + [(4, 0), (900, 1), (901, None), (None, 1), (999, 1)]
    return learn_toxicity(spark.createDataFrame(docs, FIELDS), spark.createDataFrame(labels, "doc_id long, toxic int"))


def test_learned_terms(learned):
    assert sorted(learned.terms) == ["blockhead", "nitwit"]
    assert learned.otherwise < 0.1 and learned.chance.min() > 0.5


def test_scores(spark, learned):
    cases = [
        ("you NITWIT!! go away", True), ("such a nitwjt", True), ("blockhaed", True), ("river stone", False), (None, False), ("", False),
        ('the witness said "nitwit" in court', False), ('he said "nitwit" but you are a nitwit as well, all day long', True),
        ("stone " * 300_000 + "nitwit", True), ("you NITWIT!! go away", True),
    ]
    table = spark.createDataFrame([(i % 3, t, "x", "y") for i, (t, _) in enumerate(cases)], FIELDS).coalesce(1)
    found = [r.score for r in score_toxicity(table, learned).collect()]
    assert [s >= 0.5 for s in found] == [toxic for _, toxic in cases] and 0 <= min(found) <= max(found) <= 1
    assert score_toxicity(table.limit(0), learned).collect() == []


def test_nothing_learned(spark):
    none = spark.createDataFrame([], FIELDS)
    model = learn_toxicity(none, spark.createDataFrame([], "doc_id long, toxic int"))
    assert isinstance(model, ToxicityModel) and model.terms == []
    assert score_toxicity(spark.createDataFrame([(1, "a b", "", "")], FIELDS), model).first().score < 0.5
