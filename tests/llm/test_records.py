"""Operators on single records, vectors and chats. All texts and calls are made up."""

import json
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ledgermatch.llm import pieces
from ledgermatch.llm.decontamination import find_leaks
from ledgermatch.llm.language_id import identify_languages, learn_languages
from ledgermatch.llm.lattice import lattice_groups
from ledgermatch.llm.run_index import RunIndex
from ledgermatch.llm.tool_calls import link_tool_calls
from ledgermatch.llm.url_filter import ALLOW, BLOCK, UrlTrie, filter_urls, split_url


def test_longest_url_rule_wins(spark):
    rules = [(ALLOW, "com/"), (BLOCK, "example.com/en/"), (ALLOW, "www.example.com/en/"), (BLOCK, "net/es/"), (BLOCK, "org/a")]
    cases = {
        "http://Example.COM/en/1?x#y": ("example.com/en/", BLOCK),
        "http://b.www.example.com/en/1": ("www.example.com/en/", ALLOW),
        "https://notexample.com/en/": ("com/", ALLOW),
        "https://x.net/es": (None, ALLOW),
        "https://x.net/es/": ("net/es/", BLOCK),
        "https://x.org/abc": ("org/a", BLOCK),
        "http://a.com": (None, ALLOW),
        "no scheme": (None, ALLOW),
        None: (None, ALLOW),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(cases)], "page_id long, url string, host string")
    assert [(r.rule, r.verdict) for r in filter_urls(pages, UrlTrie(rules)).orderBy("page_id").collect()] == list(cases.values())
    assert split_url("x://ÀB.c/D://e?f") == ("Àb.c", "/D://e")


def test_languages(spark):
    lines = {"en": "the cat and the other thing with that", "de": "der Hund und die Straße nicht über"}
    docs = [(i, f"{t} {t[i % 9:]} $$$ {i}", lang) for lang, t in lines.items() for i in range(20)]
    model = learn_languages(spark.createDataFrame([*docs, (1, None, "fr"), (2, "x", None)], "doc_id long, text string, lang string"))
    asked = [(1, "THE thing"), (2, "und nicht"), (3, "123 $"), (4, None), (5, "")]
    found = identify_languages(spark.createDataFrame(asked, "doc_id long, text string"), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["en", "de", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in found)
    nothing = learn_languages(spark.createDataFrame([], "text string, lang string"))
    assert identify_languages(spark.createDataFrame(asked, "doc_id long, text string"), nothing).first().lang_pred == "und"


def test_leaks(spark):
    say = lambda a, b: " ".join(f"W{k}" for k in range(a, b))
    items = [(1, say(0, 30)), (2, "Short item"), (3, None), (4, " "), (5, say(500, 530)), (1, say(0, 30))]
    docs = [(1, say(900, 2900) + " " + say(0, 27).lower() + " end"), (2, say(0, 20)), (3, "a SHORT\titem here"), (4, None), (5, "")]
    args = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = find_leaks(*args).orderBy("doc_id").collect()
    assert [(r.doc_id, r.item_id, r.n_shingles, r.n_found) for r in found] == [(1, 1, 26, 23), (3, 2, 1, 1)]


def test_leaks_equal_a_comparison_of_all_pairs(spark):
    """Also with repeated rows, null ids and columns of the same names on both sides."""
    rng = np.random.default_rng(4)
    source = [f"Word{k}" for k in rng.integers(0, 60, 400)]
    cut = lambda longest: (lambda a: " ".join(source[a : a + int(rng.integers(0, longest))]))(int(rng.integers(0, 390)))
    items = [(k % 50, cut(40), "item") for k in range(60)] + [(None, source[5], "x"), (7, None, "x")]
    docs = [(k, " ".join(cut(60) for _ in range(3)), "doc") for k in range(40)]
    docs += [docs[0], (None, " ".join(source), "doc"), (3, "another text", "doc"), (99, None, "doc")]

    def runs(text, width):
        parts = text.lower().split()
        return {tuple(parts[k : k + width]) for k in range(len(parts) - width + 1)}

    want = []
    for doc_id, text, _ in docs:
        for item_id, item in {i[:2] for i in items if i[1]}:
            width = min(5, len(item.split()))
            both, own = runs(text or "", width) & runs(item, width), runs(item, width)
            if len(both) >= 0.8 * len(own):
                want.append((doc_id, item_id, len(own), len(both)))
    args = spark.createDataFrame(docs, "doc_id long, text string, item string"), spark.createDataFrame(items, "item_id long, text string, item string")
    assert len(want) > 40
    assert sorted(map(str, want)) == sorted(str(tuple(r)[:4]) for r in find_leaks(*args).collect())
    assert find_leaks(args[0].limit(0), args[1]).count() == find_leaks(args[0], args[1].limit(0)).count() == 0


def test_leaks_of_short_items_with_other_spaces(spark):
    items = spark.createDataFrame([(1, "Quoi de neuf\u00a0?"), (2, "\u3000東京 駅")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "Bon, quoi de neuf\u00a0? Rien"), (2, "a \u3000東京 駅 b"), (3, "quoi de neuf ?")], "doc_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()) == [(1, 1), (2, 2)]


def test_pieces_round_trip():
    model = pieces.read_model()
    plain, library = pieces.PieceCodec(model, 0), SentencePieceProcessor(model_proto=model)
    texts = ["", " ", "Hello  world\n\tfoo ", "naïve Straße 東京 🙂", "a" * 300, "x\n\n y"]
    assert [plain.encode(t) for t in texts] == [library.encode(t) for t in texts]
    dropped = pieces.PieceCodec(model, 0.3, seed=5)
    texts += ["a▁b ▁▁ c", "\x00\r"]
    for t in texts:
        assert {dropped.decode(dropped.encode(t, v)) for v in range(4)} == {t}
    line = "segmentation varies between documents"
    assert len({tuple(dropped.encode(line, v)) for v in range(8)}) > 1
    assert dropped.encode(line) == pieces.PieceCodec(model, 0.3, seed=5).encode(line)


def test_short_and_long_words_merge_alike(monkeypatch):
    codec = pieces.PieceCodec(pieces.read_model(), 0.2)
    words = [" interesting", " unhappiness", "東京", " aaaaaaaa", "▁a▁", "\n", "  ", " 🙂naïve", " " + "abc" * 20]
    short = codec.parts(words, 1)
    assert [codec.parts([w], 1)[0] for w in words] == short
    monkeypatch.setattr(pieces, "SHORT", 0)
    assert codec.parts(words, 1) == short


def test_encode_texts(spark):
    docs = spark.createDataFrame([(1, "one two"), (2, ""), (3, None)], "doc_id long, text string")
    found = pieces.encode_texts(docs, pieces.read_model()).orderBy("doc_id").collect()
    assert pieces.PieceCodec(pieces.read_model()).decode(found[0].piece_ids) == "one two"
    assert [(r.n_pieces, r.piece_ids) for r in found[1:]] == [(0, []), (None, None)]


def test_run_index():
    rng = np.random.default_rng(3)
    for _ in range(50):
        texts = [bytes(rng.choice([97, 98], rng.integers(0, 30)).astype(np.uint8)) for _ in range(6)]
        width = int(rng.integers(1, 9))
        strings = [t[k : k + width] for t in texts for k in range(len(t) + 1)]
        want = [len(s) == width and strings.count(s) > 1 for s in strings]
        assert RunIndex(texts).repeated(width).tolist() == want


@pytest.mark.parametrize("tile", [1024, 3])
def test_vectors(spark, monkeypatch, tile):
    monkeypatch.setattr("ledgermatch.llm.lattice.TILE", tile)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 32))
    rows = [(i, [float(x) for x in centres[i % 12] * (1 + i) + 0.02 * (1 + i) * rng.normal(size=32)]) for i in range(60)]
    good = np.array([v for _, v in rows], np.float32).astype(float)
    good /= np.linalg.norm(good, axis=1)[:, None]
    links = (good @ good.T >= 0.95).sum(1) - 1
    odd = [(100, None), (101, []), (102, [0.0] * 32), (103, [None] + [1.0] * 31), (104, [float("nan")] * 32), (105, [1.0, 2.0])]
    found = lattice_groups(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")).orderBy("vec_id").collect()
    assert [r.n_links for r in found] == [*links, *[0] * 6]
    assert [r.component_id for r in found] == [*(i % 12 for i in range(60)), *range(100, 106)]
    assert [r.vec_id for r in found if r.kept] == [*range(12), *range(100, 106)]


def test_many_equal_vectors(spark):
    """Copies count as links without being compared, and join groups of near vectors."""
    one, near, far = [1.0, 0.0, 0.0, 0.0], [1.0, 0.1, 0.0, 0.0], [0.0, 0.0, 1.0, 0.0]
    kinds = F.when(F.col("id") == 7, F.lit(None)).when(F.col("id") % 1000 == 1, F.array(*map(F.lit, near))).when(F.col("id") == 5, F.array(*map(F.lit, far)))
    rows = spark.range(100_000).select(F.col("id").alias("vec_id"), kinds.otherwise(F.array(*map(F.lit, one))).cast("array<float>").alias("embedding"), F.lit(1).alias("copies"))
    found = lattice_groups(rows.union(rows.where("vec_id < 10"))).groupBy("n_links", "component_id").count().collect()
    assert sorted(map(tuple, found)) == [(0, 5, 1), (0, 7, 1), (99_997, 0, 99_998)]


def test_no_vectors(spark):
    assert lattice_groups(spark.createDataFrame([], "vec_id long, embedding array<double>")).collect() == []


def test_tool_calls(spark):
    call = lambda i, after=(), **arguments: {"id": i, "name": "add", "arguments": arguments, "after": list(after)}
    said = lambda *calls: json.dumps({"tool_calls": calls})
    rows = [
        (1, 0, "assistant", said(call("b", ["a"], y=1, x=2), call("a", x=1))),
        (1, 1, "tool", json.dumps({"tool_call_id": "a", "content": {"z": 1, "é": 2}})),
        (1, 2, "assistant", said(call("c", ["b", "gone"], x="1"), call("d", ["e"], x=1), call("e", ["d"], x=1))),
        (1, 3, "assistant", said(call("a", x=9))),
        (2, 0, "tool", json.dumps({"tool_call_id": "a", "content": 1})),
        (2, 1, "assistant", "plain text {"), (2, 2, "assistant", "{not json"), (2, 3, "assistant", None), (None, 1, "assistant", said(call("q"))),
    ]
    schemas = {"add": {"required": ["x"], "properties": {"x": {"type": "integer"}}}}
    found = link_tool_calls(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), schemas)
    got = {r.call_id: r for r in found.orderBy(F.col("step").asc_nulls_last(), "call_id").collect()}
    assert {k: r.step for k, r in got.items()} == {"a": 0, "b": 1, "c": 2, "d": None, "e": None}
    assert got["a"].record == '{"arguments":{"x":1},"id":"a","name":"add","result":{"z":1,"é":2}}'
    assert (got["b"].status, got["c"].problem) == ("unanswered", "arguments.x is not of type integer")


def test_model_path():
    folder = os.environ["TOKENIZER_DIR"]
    assert pieces.read_model(os.path.join(folder, pieces.MODEL_FILE)) == pieces.read_model(folder)
