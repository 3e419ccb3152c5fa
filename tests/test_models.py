"""Python-model scoring and WordPiece encoding against plain Python versions."""

from __future__ import annotations

import os
import unicodedata

import pyarrow.parquet as pq
import pytest

from textsignal.plans import models as M
from textsignal.plans import posts as P


def test_fallback_isolates_failing_rows(spark, sf001):
    fb = {r.post_id: r for r in M.classify_with_fallback(spark, sf001).collect()}
    ct = {r.post_id: r for r in P.classify_text(spark, sf001).collect()}
    assert fb.keys() == ct.keys()
    errors = [r for r in fb.values() if r.status == "error"]
    assert errors, "the marker word should occur in the data"
    for r in errors:
        assert "ablaze" in r.text.lower()
        assert (r.prediction, r.confidence, r.disaster_label) == (0, 0.0, "NOT_DISASTER")
    for k, r in fb.items():
        if r.status != "error":
            assert tuple(r) == tuple(ct[k])


def test_fallback_fail_mode_raises(spark, sf001):
    with pytest.raises(Exception):
        M.classify_with_fallback(spark, sf001, on_error="fail").collect()


def test_model_that_cannot_load_fails_the_job(spark):
    from textsignal.operators.inference import ModelSpec, classify_with_model

    def broken():
        raise RuntimeError("weights missing")

    df = spark.createDataFrame([(1, "hello")], "id long, text string")
    spec = ModelSpec(key="broken-model", factory=broken)
    with pytest.raises(Exception):
        classify_with_model(df, spec).collect()


def _basic_words(text):
    out, word = [], []

    def flush():
        if word:
            out.append("".join(word))
            word.clear()

    text = unicodedata.normalize("NFD", text.lower())
    for ch in text:
        cp = ord(ch)
        cat = unicodedata.category(ch)
        if cat == "Mn":
            continue
        if cp == 0 or cp == 0xFFFD or (cat.startswith("C") and ch not in "\t\n\r"):
            continue
        if ch.isspace():
            flush()
        elif (33 <= cp <= 47 or 58 <= cp <= 64 or 91 <= cp <= 96 or 123 <= cp <= 126) or cat.startswith("P") or (
            0x4E00 <= cp <= 0x9FFF or 0x3400 <= cp <= 0x4DBF or 0x20000 <= cp <= 0x2A6DF or 0x2A700 <= cp <= 0x2B73F
            or 0x2B740 <= cp <= 0x2B81F or 0x2B820 <= cp <= 0x2CEAF or 0xF900 <= cp <= 0xFAFF or 0x2F800 <= cp <= 0x2FA1F
        ):
            flush()
            out.append(ch)
        else:
            word.append(ch)
    flush()
    return out


def _wordpiece(word, vocab):
    if len(word) > 100:
        return [100]
    pieces, start = [], 0
    while start < len(word):
        end, cur = len(word), None
        while start < end:
            sub = word[start:end] if start == 0 else "##" + word[start:end]
            if sub in vocab:
                cur = vocab[sub]
                break
            end -= 1
        if cur is None:
            return [100]
        pieces.append(cur)
        start = end
    return pieces


def test_tokenize_matches_plain_wordpiece(spark, sf001):
    vocab = {r["token"]: r["token_id"] for r in pq.read_table(os.path.join(sf001, "vocab.parquet")).to_pylist()}
    posts = {r["post_id"]: r["text"] for r in pq.read_table(os.path.join(sf001, "posts.parquet")).to_pylist()}
    rows = M.tokenize_text(spark, sf001).collect()
    assert len(rows) == sum(t is not None for t in posts.values())
    for r in rows:
        pieces = [i for w in _basic_words(posts[r.post_id]) for i in _wordpiece(w, vocab)]
        want = [101] + pieces[:510] + [102]
        assert r.input_ids == want, posts[r.post_id]
        assert r.attention_mask == [1] * len(want)


def test_transformer_bundle_without_libraries_fails_at_load(spark, scratch_dir):
    import importlib.util

    from textsignal.operators.inference import classify_with_model
    from textsignal.operators.transformer import TransformerBundle, bundle_spec

    if importlib.util.find_spec("torch") is not None:
        pytest.skip("torch is installed")
    df = spark.createDataFrame([(1, "There was an earthquake in the city")], "id long, text string")
    spec = bundle_spec(TransformerBundle(scratch_dir))
    with pytest.raises(Exception, match="torch, transformers and peft"):
        classify_with_model(df, spec).collect()


def test_python_model_in_topic_scoring_matches_lexicon(spark, sf001):
    from textsignal.plans import topics as T
    from textsignal.streaming import topics as S

    records = T.topic_records(spark, sf001, S.ENVELOPE_TOPIC)
    native, _ = S.score_envelopes(records, P.lexicon(spark, sf001, "lex-disaster-v2"))
    python, _ = S.score_envelopes(records, M.python_lexicon_spec(spark, sf001, "lex-disaster-v2"))
    cols = ["partition", "offset", "id", "prediction", "confidence", "disaster_label", "result"]
    assert sorted(tuple(r[c] for c in cols) for r in native.collect()) == sorted(
        tuple(r[c] for c in cols) for r in python.collect()
    )
