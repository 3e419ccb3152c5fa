"""Credentials in texts: known forms, and strings of high entropy.

Known forms are assignments to words such as ``password`` or ``token``, cloud
access keys and long hexadecimal runs.  Beside them, every long unbroken string
of letters, digits and key punctuation is scanned with a sliding window.  The
window's Shannon entropy follows from character counts that are updated as it
moves, and is held against a limit for the string's character class.  Strings
on the allow-list are left out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textsignal.functions.binding import bound

KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
MIN_VALUE = 6
WINDOW_CHARS = 20
# Stands for a count of zero.
_ZERO = 48
# Bits per character that a window must reach, by character class.  Of random keys of 20
# characters, 92% reach the limit for hexadecimal digits, 98% that for base32, 97% that for
# letters of one case with digits, and 82% that for others.
HEX_BITS = 3.1
BASE32_BITS = 3.4
ONE_CASE_BITS = 3.5
MIXED_BITS = 3.9
# Keys of one class, also behind a name or prefix.  Small letters need digits in two places:
# long names with a single number in them are as dense as keys.
BASE32 = r"(?<![A-Za-z0-9])(?=[A-Z]*[2-7])[A-Z2-7]{20,}(?![A-Za-z0-9])"
ONE_CASE = r"(?<![A-Za-z0-9])(?:(?=[A-Z]*[0-9])[A-Z0-9]{20,}|(?=[a-z]*[0-9]+[a-z]+[0-9])[a-z0-9]{20,})(?![A-Za-z0-9])"
# Harmless strings of high entropy: UUIDs, alphabets, documented sample keys, paths of plain words.
ALLOWED = (
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
    r"(?i)abcdefghij|0123456789",
    r"EXAMPLE",
    r"^[/_+=-]?[A-Za-z]+([/_+=-]+[A-Za-z]+)*+[/_+=-]?$",
)

_SPAN = "array<struct<start:int,`end`:int,value:string>>"


def _spans(text: Column, pattern: str) -> Column:
    """``(start, end, value)`` of each match, in code points; none for no match."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), lambda gap: F.char_length(gap))
    steps = F.arrays_zip(values.alias("value"), F.slice(gaps, F.lit(1), F.size(values)).alias("gap"))
    start = lambda done, step: F.coalesce(F.get(done, F.size(done) - 1)["end"], F.lit(0)) + step["gap"]
    add = lambda done, step: F.concat(
        done,
        F.array(
            F.struct(
                start(done, step).alias("start"),
                (start(done, step) + F.char_length(step["value"])).alias("end"),
                step["value"].alias("value"),
            )
        ),
    )
    none = F.array().cast(_SPAN)
    return F.when(text.rlike(pattern), F.aggregate(steps, none, add)).otherwise(none)


def _plogp(count: Column) -> Column:
    return F.when(count > 1, count * F.log2(count)).otherwise(0.0)


def _dense_part(value: Column, limit: Column, width: int) -> Column:
    """``(first, last)``: the ends of the windows with at least ``limit`` bits; null if none.

    With counts ``c``, a window's entropy is ``log2(width) - sum(c * log2(c)) / width``.
    The counts are kept as a string with one character for each ASCII code, of which
    a step replaces two.
    """
    start = F.struct(
        F.lit(1).alias("at"),
        F.lit(chr(_ZERO) * 128).alias("counts"),
        F.lit(0.0).alias("total"),
        F.lit(None).cast("int").alias("first"),
        F.lit(None).cast("int").alias("last"),
    )

    count = lambda counts, code: F.ascii(F.substring(counts, code, 1)) - _ZERO
    counted = lambda counts, code, n: F.overlay(counts, F.char(n + _ZERO), code, 1)

    def move(state: Column, codes: Column, least: Column, new: Column) -> Column:
        full = state["at"] > width
        old = F.when(full, F.get(codes, state["at"] - width - 1))
        gained = count(state["counts"], new)
        lost = count(state["counts"], old)
        change = _plogp(gained + 1) - _plogp(gained) + F.when(full, _plogp(lost - 1) - _plogp(lost)).otherwise(0.0)
        total = state["total"] + F.when(old.eqNullSafe(new), 0.0).otherwise(change)
        more = counted(state["counts"], new, gained + 1)
        counts = F.when(old.eqNullSafe(new), state["counts"]).when(full, counted(more, old, lost - 1)).otherwise(more)
        dense = (state["at"] >= width) & (F.log2(F.lit(float(width))) - total / width >= least)
        return F.struct(
            (state["at"] + 1).alias("at"),
            counts.alias("counts"),
            total.alias("total"),
            F.when(dense, F.coalesce(state["first"], state["at"])).otherwise(state["first"]).alias("first"),
            F.when(dense, state["at"]).otherwise(state["last"]).alias("last"),
        )

    part = lambda s: F.when(s["first"].isNotNull(), F.struct(s["first"], s["last"]))
    codes = F.transform(F.split(value, ""), lambda c: F.ascii(c) + 1)
    given = F.struct(codes.alias("codes"), limit.alias("limit"))
    return bound(given, lambda g: F.aggregate(g["codes"], start, lambda state, new: move(state, g["codes"], g["limit"], new), part))


def _dense_spans(text: Column, allowed: Sequence[str], width: int) -> Column:
    """Spans of high entropy in long unbroken strings that are not allowed."""
    strings = F.filter(_spans(text, CANDIDATE), lambda s: ~s["value"].rlike("|".join(f"(?:{a})" for a in allowed)))
    limit = lambda value: (
        F.when(value.rlike("^[0-9A-Fa-f]+$"), HEX_BITS)
        .when(value.rlike(BASE32), BASE32_BITS)
        .when(value.rlike(ONE_CASE), ONE_CASE_BITS)
        .otherwise(MIXED_BITS)
    )
    parts = F.transform(
        strings, lambda s: F.struct(s["start"].alias("start"), s["value"].alias("value"), _dense_part(s["value"], limit(s["value"]), width).alias("part"))
    )
    return F.transform(
        F.filter(parts, lambda s: s["part"].isNotNull()),
        lambda s: F.struct((s["start"] + s["part"]["first"] - width).alias("start"), (s["start"] + s["part"]["last"]).alias("end")),
    )


def find_secrets(
    docs: DataFrame, text: str = "text", allowed: Sequence[str] = ALLOWED, width: int = WINDOW_CHARS, name: str = "secrets"
) -> DataFrame:
    """``docs`` with a column ``name``: the array of ``(start, order, end, kind)``.

    Spans count code points from 0, their ends excluded, and are sorted by start
    and then kind.  Spans of high entropy are given only where no known form
    overlaps.  Null and empty texts have none; the allow-list does not touch the
    known forms.
    """
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    tagged = lambda spans, kind: F.transform(
        spans, lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("order"), s["end"].alias("end"), F.lit(kind).alias("kind"))
    )
    assigned = F.filter(_spans(content, ASSIGN), lambda s: F.char_length(F.regexp_extract(s["value"], ASSIGN, 1)) >= MIN_VALUE)
    known = F.concat(tagged(assigned, "assign"), tagged(_spans(content, ACCESS), "access"), tagged(_spans(content, HEX), "hex"))
    found = docs.select(F.struct("*").alias("doc"), known.alias("known"), tagged(_dense_spans(content, allowed, width), "entropy").alias("dense"))
    apart = F.filter("dense", lambda d: ~F.exists("known", lambda k: (k["start"] < d["end"]) & (d["start"] < k["end"])))
    return found.select(*[F.col("doc")[c].alias(c) for c in docs.columns if c != name], F.array_sort(F.concat("known", apart)).alias(name))
