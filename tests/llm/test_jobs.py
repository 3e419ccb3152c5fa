"""The named corpus jobs against plain versions and on documents kept apart from learning."""

from __future__ import annotations

import hashlib
import re
import zlib

import pytest
import tokenizers
import xxhash

from textsignal.llm import jobs


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module")
def texts(spark, sf0001) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()}


def test_exact_duplicates(spark, sf0001, texts):
    groups: dict[str, list[int]] = {}
    for i, text in texts.items():
        groups.setdefault(_sha(_lower(text)), []).append(i)
    want = {(i, max(g), len(g), i == max(g), digest) for digest, g in groups.items() for i in g}
    assert {tuple(r) for r in jobs.exact_duplicates(spark, sf0001).collect()} == want


def test_near_duplicate_groups(spark, sf0001, texts):
    def fingerprint(text: str) -> int:
        words = re.findall(r"[^\x20\x09-\x0D]+", _lower(text))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(t) for i, t in texts.items()}
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints.items():
            least = min(group[j] for j, b in prints.items() if (a ^ b).bit_count() <= 4)
            changed |= least < group[i]
            group[i] = min(group[i], least)
    found = jobs.near_duplicate_groups(spark, sf0001).select("doc_id", "fingerprint", "component_id").collect()
    assert {tuple(r) for r in found} == {(i, f"{p:016x}", group[i]) for i, p in prints.items()}


def test_token_digests(spark, sf0001, texts):
    known = tokenizers.Tokenizer.from_file(jobs.tokenizer_file())
    known.no_truncation()
    known.no_padding()
    want = set()
    for i, text in texts.items():
        ids = known.encode(text, add_special_tokens=False).ids
        want.add((i, len(ids), _sha(" ".join(map(str, ids))), _sha(known.decode(ids, skip_special_tokens=False))))
    assert {tuple(r) for r in jobs.token_digests(spark, sf0001).collect()} == want


def _luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(d := re.sub("[^0-9]", "", m[0])) <= 19 and _luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15),
}
SECRET = {
    "assign": (r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", lambda m: len(m[2]) >= 6),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
}


def _spans(kinds: dict, text: str) -> list[tuple[str, int, int]]:
    return [(kind, *m.span()) for kind, (pattern, passes) in kinds.items() for m in re.finditer(pattern, text) if passes(m)]


@pytest.mark.parametrize("job, kinds", [(jobs.personal_data, PERSONAL), (jobs.secret_spans, SECRET)])
def test_plain_spans(spark, sf0001, texts, job, kinds):
    found = {r.doc_id: r for r in job(spark, sf0001).collect()}
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        spans = _spans(kinds, text)
        if kinds is SECRET:
            spans.sort(key=lambda s: (s[1], [*kinds].index(s[0])))
        listed = [f"{k}:{a}:{b}" for k, a, b in spans]
        assert found[i].base_sha256 == _sha(",".join(listed))
        assert [found[i][f"n_{k}"] for k in kinds] == [sum(s[0] == k for s in spans) for k in kinds]
        assert {*listed} <= {*found[i].spans.split(",")}


def _apart(doc_id: int, parts: int, which: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % parts == which


def test_languages_of_documents_kept_apart(spark, sf001):
    langs = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang").collect()}
    found = jobs.document_languages(spark, sf001).collect()
    assert {r.doc_id: r.held_out for r in found} == {i: _apart(i, 3, 1) for i in langs}
    judged = [r.lang_pred == langs[r.doc_id] for r in found if r.held_out and langs[r.doc_id] and r.lang_pred != "und"]
    assert sum(judged) >= 0.98 * len(judged) and all(0 <= r.score <= 1 for r in found)


@pytest.mark.parametrize("job, label, limit", [(jobs.quality_scores, "quality", 0.3), (jobs.toxicity_scores, "toxic", 0.5)])
def test_scores_of_documents_kept_apart(spark, sf001, job, label, limit):
    known = {r.doc_id: r[label] for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    found = job(spark, sf001).collect()
    assert len(found) == spark.read.parquet(f"{sf001}/documents.parquet").count()
    assert all(r.held_out == _apart(r.doc_id, 5, 0) and 0 <= r.score <= 1 and r.predicted == (r.score >= limit) for r in found)
    judged = [r.predicted == known[r.doc_id] for r in found if r.held_out and known.get(r.doc_id) is not None]
    assert sum(judged) >= 0.9 * len(judged) > 0


def test_repeated_lines_and_leaks_cover_the_tables(spark, sf0001, texts):
    rows = jobs.without_repeated_lines(spark, sf0001).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    assert all((r.text or "") == texts[r.doc_id] for r in rows if not r.lines_removed)
    assert {r.doc_id for r in jobs.benchmark_leaks(spark, sf0001).collect()} <= texts.keys()
