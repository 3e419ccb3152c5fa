"""Exact and near duplicates and repeated lines, against plain Python versions."""

from __future__ import annotations

import random
import re

from xxhash import xxh64_intdigest

from textsignal.llm.components import components
from textsignal.llm.exact import DigestIndex
from textsignal.llm.lines import remove_repeated_lines
from textsignal.llm.simhash import near_duplicates

SCHEMA = "doc_id long, text string, row string, digest string"


def _frame(spark, rows):
    """Documents with further columns named like ones used inside the operators."""
    return spark.createDataFrame([(i, t, "x", "y") for i, t in rows], SCHEMA)


def _texts(seed: int, n: int) -> list[tuple[int | None, str | None]]:
    """Made-up documents: copies, near copies, blank, null and very long texts."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    rows: list[tuple[int | None, str | None]] = [(1, None), (2, ""), (3, " \t\n"), (4, "one two"), (5, "One TWO"), (6, "É é")]
    for i in range(10, 10 + n):
        text = " ".join(rng.choices(words, k=rng.choice([1, 5, 60, 300])))
        rows.append((i, text))
        if i % 3 == 0:
            rows.append((1000 + i, text.upper()))
        if i % 4 == 0:
            rows.append((2000 + i, text + " extra"))
    rows.append((5000, "long " * 50_000))
    return rows


def _fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark):
    rows = _texts(1, 150)
    prints = {i: _fingerprint(t) for i, t in rows}
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if group[a] < group[b] and (prints[a] ^ prints[b]).bit_count() <= 4:
                    group[b], changed = group[a], True
    for group_rows in (1024, 20):
        found = near_duplicates(_frame(spark, rows), group_rows=group_rows).collect()
        assert {r.doc_id: r.fingerprint % (1 << 64) for r in found} == prints
        assert {r.doc_id: r.component_id for r in found} == group


def test_near_duplicates_keep_repeated_rows_and_take_an_empty_table(spark):
    found = near_duplicates(_frame(spark, [(7, "a b c"), (7, "a b c"), (None, "a b c")])).collect()
    assert [r.component_id for r in found] == [7, 7, 7]
    assert near_duplicates(_frame(spark, [])).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 200)] + [(500, 501), (7, 7)], "a long, b long")
    found = {r.node: r.root for r in components(links).collect()}
    assert found == {i: 1 for i in range(2, 201)} | {501: 500}


def test_exact_duplicates_and_a_second_delivery(spark, scratch_dir):
    lowered = lambda t: re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")
    rows = _texts(2, 60)
    groups: dict[str, list[int]] = {}
    for i, t in rows:
        groups.setdefault(lowered(t), []).append(i)
    index = DigestIndex(spark, "digests_of_test", f"{scratch_dir}/index", buckets=4)
    found = index.add(_frame(spark, rows)).collect()
    want = {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found} == want

    reopened = DigestIndex(spark, "digests_reopened", f"{scratch_dir}/index", buckets=4)
    again = {r.doc_id: r for r in reopened.add(_frame(spark, [(9000, "ONE two"), (9001, "new"), (9001, "new"), (None, "new")])).collect()}
    assert (again[9000].keep_id, again[9000].kept) == (5, False)
    new = reopened.add(_frame(spark, [(1, "newer"), (1, "newer"), (None, "newer")])).collect()
    assert sorted((r.doc_id is None, r.keep_id, r.kept) for r in new) == [(False, 1, False), (False, 1, True), (True, 1, False)]
    assert reopened.add(_frame(spark, [])).count() == 0


def test_a_repeated_delivery_keeps_its_documents(spark, scratch_dir):
    index = DigestIndex(spark, "digests_delivered_twice", f"{scratch_dir}/index", buckets=2)
    rows = _frame(spark, [(1, "one"), (2, "ONE"), (3, None), (None, ""), (4, "two"), (4, "two")])
    first, second = (sorted((r.doc_id or 0, r.keep_id, r.group_size, r.kept) for r in index.add(rows).collect()) for _ in range(2))
    assert first == second and sum(r[3] for r in first) == 3
    later = index.add(_frame(spark, [(9, "two"), (1, "one")])).collect()
    assert sorted((r.doc_id, r.keep_id, r.kept) for r in later) == [(1, 2, False), (9, 4, False)]


def test_repeated_lines_match_a_plain_version(spark):
    rng = random.Random(3)
    lines = [f"line {i}" for i in range(12)] + [""]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randint(1, 12)))) for i in range(300)]
    seen, want = set(), {}
    for i, text in rows:
        parts, covered = text.split("\n"), set()
        for k in range(len(parts) - 2):
            run = tuple(parts[k:k + 3])
            covered |= {k, k + 1, k + 2} if run in seen else set()
            seen.add(run)
        want[i] = ("\n".join(p for k, p in enumerate(parts) if k not in covered), len(covered))
    found = remove_repeated_lines(_frame(spark, rows), removed="removed").collect()
    assert {r.doc_id: (r.text, r.removed) for r in found} == want
    assert all((r.row, r.digest) == ("x", "y") for r in found)


def test_repeated_lines_of_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "a\nb"), (None, "a\nb\nc"), (4, "a\nb\nc\nd"), (4, "a\nb\nc\nd")]
    found = remove_repeated_lines(_frame(spark, rows)).collect()
    assert sorted(str(r.text) for r in found) == ["", "", "None", "a\nb", "a\nb\nc", "d"]
    assert remove_repeated_lines(_frame(spark, [])).count() == 0
