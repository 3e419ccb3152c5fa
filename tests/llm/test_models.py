"""Tokens against the tokenizer library; classifiers by held-out accuracy."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from textsignal.llm import bpe, language, quality, toxicity

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(FILE), reason="TOKENIZER_DIR names no tokenizer")


def _docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string")


def _odd_text(rng: random.Random) -> str:
    parts = ["a", "b", "the", "ing", " ", "  ", "\n", "'s", "'re", "!!", "é", "é", "İ", "Σ", "1", "中文", "<|endoftext|>", "<|", "\xa0", "aaaa", "\x1c", "한", ".", "\u0958", "="]
    return "".join(rng.choices(parts, k=rng.randint(0, 300)))


@needs_tokenizer
def test_joined_pieces_equal_the_whole():
    rng = random.Random(5)
    with open(FILE, encoding="utf-8") as file:
        coder = bpe.Bpe(file.read())
    library = Tokenizer.from_file(FILE)
    for _ in range(400):
        text = _odd_text(rng)
        cut = rng.randint(0, len(text))
        a, b = text[:cut], text[cut:]
        assert coder.join(a, coder.piece(a), b, coder.piece(b)).tolist() == library.encode(text, add_special_tokens=False).ids


@needs_tokenizer
def test_words_of_a_large_vocabulary_are_encoded_once(monkeypatch):
    with open(FILE, encoding="utf-8") as file:
        coder = bpe.Bpe(file.read())
    letters = "abcdefghijklmnop"
    words = ["".join(letters[i >> shift & 15] for shift in (0, 4, 8, 12)) + "ation" for i in range(60_000)]
    texts = [" ".join(words[i::20]) for i in range(20)]
    first = [coder.piece(text).tolist() for text in texts]
    monkeypatch.setattr(coder, "_learn", lambda new: pytest.fail(f"{len(new)} words are encoded again"))
    assert [coder.piece(text).tolist() for text in texts] == first
    assert first[0] == Tokenizer.from_file(FILE).encode(texts[0], add_special_tokens=False).ids


@needs_tokenizer
def test_tokens_of_whole_texts(spark):
    rng = random.Random(6)
    texts = [None, "", " ", "Hello, World!", "unbroken" * 3000, "x", "".join(_odd_text(rng) for _ in range(80)), "a b " * 10_000]
    library = Tokenizer.from_file(FILE)
    encoded = bpe.encode(_docs(spark, [*enumerate(texts), (3, texts[3])]), FILE, ["doc_id"], piece_chars=1000)
    found = bpe.decode(encoded, FILE, ["doc_id", "token_ids"]).collect()
    assert len(found) == len(texts) + 1
    for row in found:
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.token_ids == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


@needs_tokenizer
def test_texts_cut_among_combining_marks(spark):
    rng = random.Random(16)
    marks = ["\u0301", "\u0323", "\u0308", "\u0327", "\u1161", "\u11a8", "\u093e", "\u3099"]
    texts = ["".join(rng.choices(["a", "e", " ", "\u1100", "\u304b", "\u0915", *marks * 2], k=rng.randint(20, 90))) for _ in range(1500)]
    library = Tokenizer.from_file(FILE)
    encoded = bpe.encode(_docs(spark, [*enumerate(texts), (5000, "\u0301" * 50)]), FILE, ["doc_id"], piece_chars=10).collect()
    assert len(encoded) == len(texts) + 1
    assert [r.doc_id for r in encoded if r.doc_id < 5000 and r.token_ids != library.encode(texts[r.doc_id], add_special_tokens=False).ids] == []


def _words(rng: random.Random, syllables: str, n: int) -> str:
    return " ".join("".join(rng.choices(syllables.split(), k=rng.randint(1, 4))) for _ in range(n))


def test_languages(spark):
    rng = random.Random(7)
    kinds = {"aa": "ka to mi ra ne", "bb": "sch ung ei cht er", "cc": "ção em ar lh os"}
    rows = [(i, _words(rng, kinds[k], 30), k) for i, k in enumerate(list(kinds) * 40)]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "123 !!", "bb"), (902, "ka to", None)], "doc_id long, text string, lang string")
    prototypes = language.fit_prototypes(docs.where("doc_id < 60 or doc_id >= 900"))
    found = {r.doc_id: r for r in language.identify_languages(docs, prototypes, ["doc_id"]).collect()}
    assert all(found[i].lang_pred == k and 0 < found[i].score <= 1 for i, _, k in rows if i >= 60)
    assert [(found[i].lang_pred, found[i].score) for i in (900, 901)] == [("und", 0.0)] * 2
    assert found[902].lang_pred == "aa"
    none = language.identify_languages(docs, language.fit_prototypes(docs.limit(0)), ["doc_id"])
    assert none.where("lang_pred <> 'und'").count() == 0


def test_quality(spark):
    rng = random.Random(8)
    good = [(i, _words(rng, "ka to mi ra ne lo", rng.randint(20, 200)) + ".") for i in range(200)]
    junk = [(1000 + i, " ".join([_words(rng, "KA TO MI", 3) + "!!"] * 20)) for i in range(100)]
    docs = _docs(spark, [*good, *junk, (5000, None), (5001, ""), (5002, "word")])
    stats = quality.text_statistics(docs, ["doc_id"])
    label = (F.col("doc_id") < 1000).cast("double")
    labelled = stats.where("doc_id < 5000 and doc_id % 3 > 0").select("statistics", label.alias("label"), (F.col("doc_id") % 4).cast("int").alias("fold"))
    found = {r.doc_id: r.score for r in quality.score(stats, quality.fit(labelled)).collect()}
    assert len(found) == 303 and all(0 <= s <= 1 for s in found.values())
    assert all((s > 0.5) == (i < 1000) for i, s in found.items() if i < 5000 and i % 3 == 0)
    assert {r.score for r in quality.score(stats, quality.fit(labelled.limit(0))).collect()} == {0.5}


def test_toxicity(spark):
    # Invented insults.
    rng = random.Random(9)
    plain = lambda: _words(rng, "ka to mi ra ne lo su", 60)
    rows = [(i, plain() + (f" you {rng.choice(['grobnik', 'flimpel'])} " if i % 4 == 0 else " ") + plain()) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(5, 0), (None, 1), (6, None)], "doc_id long, toxic int")
    docs = _docs(spark, [*rows, (900, None), (901, "")])
    model = toxicity.fit(docs, labels)
    found = {r.doc_id: r.score for r in toxicity.score(docs, model, ["doc_id"]).collect()}
    held_out = [i for i in range(300, 400)]
    assert np.mean([(found[i] >= 0.5) == (i % 4 == 0) for i in held_out]) > 0.97
    assert found[900] == found[901] < 0.5
    assert toxicity.fit(docs, labels.limit(0)).score("any") == 0.5
