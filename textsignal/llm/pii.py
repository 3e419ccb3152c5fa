"""Personal data in texts, also where it is disguised.

Email and IP addresses, card and telephone numbers are found by pattern and
check.  To find disguised ones, a chain of rewriting steps turns look-alike
letters, spelled-out digits and "at"/"dot" in words into plain characters.
Every step keeps the source position of each character, so what is found in the
plain form is reported where it stands in the source.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

from textsignal.llm.tables import map_texts

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")

# Letters, digits and signs that look like the plain ones below them; zero-width characters vanish.
_LOOKALIKES = dict(zip(
    "аеорсухіјѕАВЕКМНОРСТХІЈЅαορνΑΒΕΖΗΙΚΜΝΟΡΤΥΧ＠﹫．。‐‑‒–−＋",
    "aeopcyxijsABEKMHOPCTXIJSaopvABEZHIKMNOPTYX@@..-----+",
))
_LOOKALIKES |= {chr(c): chr(c - 0xFEE0) for a, b in ("０９", "ＡＺ", "ａｚ") for c in range(ord(a), ord(b) + 1)}
_LOOKALIKES |= {chr(0x0660 + i): str(i) for i in range(10)} | dict.fromkeys("\u200b\u200c\u200d\u2060\ufeff\u00ad", "")
_LOOKALIKE = re.compile("[" + "".join(_LOOKALIKES) + "]")

_DIGITS = {w: str(i) for i, w in enumerate("zero one two three four five six seven eight nine".split())} | {"oh": "0"}
_DIGIT = "(?:" + "|".join(_DIGITS) + ")"
_SPELLED = re.compile(rf"(?i)\b{_DIGIT}(?:[ -]+(?:{_DIGIT}|[0-9]+)\b){{3,}}")
_SPELLED_DIGIT = re.compile(rf"(?i)\b{_DIGIT}\b[ -]*")
_OPEN, _CLOSE = r"\s*[(\[{<]\s*", r"\s*[)\]}>]\s*"
_DOT = re.compile(rf"(?i)(?<=[a-z0-9])(?:{_OPEN}(?:dot|\.){_CLOSE}| dot )(?=[a-z0-9])")
_AT = re.compile(rf"(?i)(?<=[a-z0-9])(?:{_OPEN}(?:at|@){_CLOSE}| at (?=[a-z0-9-]+(?:\.[a-z0-9-]+)*\.[a-z]{{2,}}\b))(?=[a-z0-9])")


def _passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def identifiers(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of what is written plainly, by kind and start.

    Matches of a kind are the leftmost ones that do not overlap; one that fails
    its check is dropped, and the search goes on after it.
    """
    found, free = [], 0
    if "@" in text:
        for m in _DOMAIN.finditer(text):
            start = m.start()
            while start > free and text[start - 1] in _LOCAL:
                start -= 1
            if start < m.start():
                found.append((0, start, m.end()))
                free = m.end()
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p) <= 3 and int(p or 0) <= 255 for p in (p.lstrip("0") for p in m.groups()))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = _NOT_DIGIT.sub("", m[0])
            if 16 <= len(digits) <= 19 and _passes_luhn(digits):
                found.append((2, *m.span()))
    if "+" in text:
        found += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return found


class _Source:
    """A text with the source span of each of its characters."""

    def __init__(self, text: str):
        self.text = text
        self.starts = np.arange(len(text))
        self.ends = self.starts + 1

    def rewrite(self, pattern: re.Pattern, new: Callable[[re.Match], str]) -> None:
        """Replaces the matches; new characters take the whole match's span."""
        text, starts, ends, at = [], [], [], 0
        for m in pattern.finditer(self.text):
            put = new(m)
            text += [self.text[at:m.start()], put]
            starts += [self.starts[at:m.start()], np.full(len(put), self.starts[m.start()])]
            ends += [self.ends[at:m.start()], np.full(len(put), self.ends[m.end() - 1])]
            at = m.end()
        if at:
            self.text = "".join([*text, self.text[at:]])
            self.starts = np.concatenate([*starts, self.starts[at:]])
            self.ends = np.concatenate([*ends, self.ends[at:]])


def _plain(text: str) -> _Source | None:
    """The text without disguises, or none if it has none."""
    source = _Source(text) if _disguised(text) else None
    if source:
        source.rewrite(_LOOKALIKE, lambda m: _LOOKALIKES[m[0]])
        spelled = [m.span() for m in _SPELLED.finditer(source.text)]
        inside = lambda m: any(a <= m.start() < b for a, b in spelled)
        digit = lambda m: _DIGITS[m[0].rstrip(" -").lower()] if inside(m) else m[0]
        if spelled:
            source.rewrite(_SPELLED_DIGIT, digit)
        source.rewrite(_DOT, lambda m: ".")
        source.rewrite(_AT, lambda m: "@")
    return source


_BRACKETED = re.compile(r"(?i)[(\[{<]\s*(?:at|@|dot|\.)\s*[)\]}>]")


def _disguised(text: str) -> bool:
    lower = text.lower()
    return bool(
        (not text.isascii() and _LOOKALIKE.search(text))
        or " dot " in lower
        or (" at " in lower and _AT.search(text))
        or _BRACKETED.search(text)
        or _SPELLED.search(text)
    )


def personal_data(text: str | None) -> list[tuple[str, int, int, bool]]:
    """``(kind, start, end, disguised)`` of all that is found, by kind and start."""
    text = text or ""
    base = identifiers(text)
    plain = _plain(text)
    more = []
    if plain:
        spans = [(k, int(plain.starts[a]), int(plain.ends[b - 1])) for k, a, b in identifiers(plain.text)]
        more = [s for s in spans if not any(s[1] < e and b < s[2] for _, b, e in base)]
    found = sorted([(*s, False) for s in base] + [(*s, True) for s in more])
    return [(KINDS[k], a, b, disguised) for k, a, b, disguised in found]


def find_personal_data(docs: DataFrame, keep: list[str | Column], text: str = "text") -> DataFrame:
    """The columns ``keep`` and ``spans``: an array of ``(kind, start, end, disguised)``.

    Positions count code points of the source text, ends excluded.  Plain
    findings are always given; disguised ones only where they overlap none of
    them.  Null and empty texts have no spans.
    """
    span = StructType(
        [StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType()), StructField("disguised", BooleanType())]
    )
    to_rows = lambda t: ([dict(zip(span.names, s)) for s in personal_data(t)],)
    return map_texts(docs, keep, text, [StructField("spans", ArrayType(span), False)], lambda: to_rows)
