"""Fill-in-the-middle forms, URL filters and vector codes against plain versions."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from textsignal.llm import jobs
from textsignal.llm.infill import SkipList, rearrange, restored
from textsignal.llm.urls import judge_urls
from textsignal.llm.vectors import compress


def test_skip_list_finds_every_unit():
    rng = np.random.default_rng(3)
    for count in (0, 1, 32, 33, 1024, 1025, 5000):
        widths = rng.integers(0, 9, count)
        units = SkipList(widths)
        assert [units.characters_before(i) for i in range(count + 1)] == [0, *widths.cumsum()]


def test_infill_forms_and_restored_texts(spark):
    texts = [None, "", "a", "holds a <S> mark", "<<P", "日本語 é 😀\r\n tail  ", "x" * 200_000, *(f"Some words, number {i}. <" for i in range(200))]
    docs = spark.createDataFrame([*enumerate(texts), (5, texts[5]), (None, "no id")], "doc_id long, text string").withColumn("form", F.lit("mine"))
    for unit in (None, r"\S+", "x{7}"):
        made = rearrange(docs, ["doc_id", "text"], unit=unit)
        rows = made.withColumn("again", restored(F.col("output"), made["form"])).collect()
        assert len(rows) == len(texts) + 2
        assert all(r.again == (r.text or "") for r in rows)
        assert {r.form for r in rows if r.doc_id in (0, 1, 3)} == {"plain"}
        assert {r.form for r in rows} == {"plain", "psm", "spm"}
        for r in rows:
            text = r.text or ""
            ends = [0, *(m.end() for m in re.finditer(unit or "(?s).", text))]
            ends[max(1, len(ends) - 1) :] = [len(text)] if text else []
            want = len(ends) - 1
            assert r.units == want
            if r.form != "plain":
                draws = hashlib.sha256(f"1:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()
                cuts = sorted(int(draws[i : i + 8], 16) % (want + 1) for i in (0, 8))
                assert [r.prefix_chars, r.prefix_chars + r.middle_chars] == [ends[c] for c in cuts]
    assert rearrange(docs.limit(0), ["doc_id"]).count() == 0


def _parts_of(url: str | None) -> tuple[str, str]:
    rest = (url or "").partition("://")[2]
    host, path = re.match(r"([^/?#]*)([^?#]*)", rest).groups()
    return re.sub("[A-Z]", lambda m: m[0].lower(), host), path


def test_longest_entry_decides(spark):
    rng = random.Random(4)
    host = lambda: ".".join(rng.choices(["a", "b", "", "İ", "net"], k=rng.randint(1, 4)))
    path = lambda: "/".join(["", *rng.choices(["en", "e", "english", "", "x"], k=rng.randint(0, 3))])
    entries = [(host(), path(), rng.choice(["allow", "block"])) for _ in range(60)] + [("a", "/", "allow"), ("a", "/", "block"), (None, "/x", "block"), ("b", None, "allow")]
    urls = [f"http{rng.choice('s:')}://{host()}{path()}{rng.choice(['', '?q=/en', '#a://b'])}" for _ in range(500)]
    urls += [None, "", "no scheme", "://", "HTTP://A.NET/EN", "http://a" + "/x" * 20_000, "http://" + "a." * 20_000 + "a/", urls[0]]
    pages = spark.createDataFrame([*enumerate(urls)], "page_id long, url string").withColumn("host", F.lit("mine"))
    listed = spark.createDataFrame(entries, "host string, path string, verdict string")
    for at_once in (1000, 20):
        found = judge_urls(pages, listed, ["page_id"], entries_at_once=at_once).collect()
        assert len(found) == len(urls)
        for r in found:
            h, p = _parts_of(urls[r.page_id])
            fit = [(len(eh + ep), len(eh), v, eh + ep) for eh, ep, v in ((a or "", b or "", v) for a, b, v in entries) if (not eh or h == eh or h.endswith("." + eh)) and p.startswith(ep)]
            verdict, rule = max(fit)[2:] if fit else ("allow", None)
            assert (r.host, r.path, r.rule, r.verdict) == (h, p, rule, verdict), urls[r.page_id][:80]
    assert {r.verdict for r in judge_urls(pages, listed.limit(0), ["page_id"], default="block").collect()} == {"block"}


def _plain_codes(vectors: list[list[float]], parts: int, entries: int, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    x = np.floor(4096 * np.array(vectors)).astype(np.int64).reshape(len(vectors), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()
    for step in range(rounds + 1):
        apart = ((x[:, :, None] - books) ** 2).sum(-1)
        code = apart.argmin(-1)
        for part, entry in np.ndindex(*books.shape[:2]):
            of = x[code[:, part] == entry, part]
            if step < rounds and len(of):
                books[part, entry] = of.sum(0) // len(of)
    return code, apart.min(-1).sum(-1), books


def test_codes_equal_an_exhaustive_search(spark):
    rng = np.random.default_rng(5)
    good = [[float(x) for x in v] for v in rng.choice([rng.normal(size=16), rng.normal(size=16)], 300) + rng.normal(0, 0.2, (300, 16))]
    good[7:9] = [good[6]] * 2
    odd = [None, [], [1.0] * 15, [1.0] * 8, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] + [0.0] * 15]
    rows = [*enumerate(good), *((1000 + i, v) for i, v in enumerate(odd))]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("code", F.lit("mine"))
    single = [[float(np.float32(x)) for x in v] for v in good]
    for entries in (16, 3):
        made = compress(frame, ["vec_id"], parts=4, entries=entries)
        code, error, books = _plain_codes(single, 4, entries, 6)
        found = {r.vec_id: (r.code, r.error) for r in made.codes.collect()}
        assert found == {i: (code[i].tolist(), error[i]) for i in range(len(good))}
        assert (made.codebooks == books).all()
    huge = frame.where("vec_id < 3").withColumn("embedding", F.transform("embedding", lambda x: x * 1e30))
    assert all(r.error == 0 for r in compress(huge, ["vec_id"]).codes.collect())
    assert compress(frame.where("vec_id >= 1004"), ["vec_id"]).codes.count() == 0


def test_jobs_give_a_row_for_each_input_row(spark, sf0001):
    pages, docs = (spark.read.parquet(f"{sf0001}/{t}.parquet").count() for t in ("pages", "documents"))
    verdicts = jobs.url_verdicts(spark, sf0001)
    assert verdicts.columns == ["page_id", "host", "path", "rule", "verdict"] and verdicts.count() == pages
    made = jobs.infill_examples(spark, sf0001).collect()
    source = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    assert {r.doc_id: r.restored_sha256 for r in made} == {i: hashlib.sha256(t.encode()).hexdigest() for i, t in source.items()} and len(made) == docs
    codes = jobs.vector_codes(spark, sf0001).collect()
    assert all(re.fullmatch("(0[0-9a-f]){8}", r.code) for r in codes)
    assert sum({r.label_error for r in codes}) == sum(r.error for r in codes)
