"""Texts rearranged for fill-in-the-middle training, and put back together.

A text is cut at two units (characters unless a pattern says otherwise) and its
parts are written behind marks: ``<P>`` before the prefix, ``<S>`` before the
suffix and ``<M>`` before the middle, which comes last.  An indexable skip list
finds the cuts: each link of its lanes knows how many units and how many
characters it passes, so a descent by added widths ends exactly at a unit.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField

from textsignal.llm.tables import map_text_batches

PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")
LINKS_PASSED = 32


class SkipList:
    """The units of a text under express lanes; ``widths`` are their characters.

    Each link of a lane passes 32 links of the lane below it.
    """

    def __init__(self, widths: np.ndarray):
        self.units = len(widths)
        self.lanes = [(np.broadcast_to(1, self.units), widths)]
        while len(self.lanes[-1][0]) > LINKS_PASSED:
            starts = np.arange(0, len(self.lanes[-1][0]), LINKS_PASSED)
            self.lanes.append(tuple(np.add.reduceat(w, starts) for w in self.lanes[-1]))

    def characters_before(self, rank: int) -> int:
        """How many characters the first ``rank`` units have."""
        link = units = characters = 0
        for unit_widths, widths in reversed(self.lanes):
            while link < len(widths) and units + unit_widths[link] <= rank:
                units += int(unit_widths[link])
                characters += int(widths[link])
                link += 1
            link *= LINKS_PASSED
        return characters


def _widths(text: str, unit: re.Pattern | None) -> np.ndarray:
    """The characters of each unit; a match takes what precedes it, and the last one the rest of the text."""
    if not unit:
        return np.broadcast_to(1, len(text))
    ends = [m.end() for m in unit.finditer(text)]
    ends[-1:] = [len(text)] if text else []
    return np.diff(ends, prepend=0)


def _rearranged(text: str, form: str, first: int, second: int, unit: re.Pattern | None) -> tuple:
    """``(units, form, prefix_chars, middle_chars, output)`` for two drawn numbers."""
    units = SkipList(_widths(text, unit))
    if form == "plain" or not text or any(mark in text for mark in MARKS):
        return units.units, "plain", None, None, text
    start, end = (units.characters_before(cut % (units.units + 1)) for cut in sorted((first, second), key=lambda x: x % (units.units + 1)))
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    head = [PREFIX, prefix, SUFFIX, suffix] if form == "psm" else [SUFFIX, suffix, PREFIX, prefix]
    return units.units, form, start, end - start, "".join([*head, MIDDLE, middle])


def rearrange(
    docs: DataFrame,
    keep: list[str],
    text: str = "text",
    id_col: str = "doc_id",
    unit: str | None = None,
    seed: int = 1,
    plain_percent: int = 10,
    suffix_first_percent: int = 20,
) -> DataFrame:
    """The columns ``keep`` and the rearranged text as ``output``, with how it was made.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or
    ``plain`` (unchanged); ``units`` counts the text's units, and ``prefix_chars``
    and ``middle_chars`` are null for plain texts.  ``unit`` is a pattern such as
    ``\\S+`` for words; a text without a match is one unit.  All draws follow from ``seed`` and the id, so that a rerun,
    a repeated row or a lost executor changes nothing; rows without an id share
    their draws.  Null and empty texts, and those that hold a mark, are plain.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draw = lambda i: F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")
    form = F.when(draw(2) % 100 >= 100 - plain_percent, "plain").when(draw(3) % 100 < suffix_first_percent, "spm").otherwise("psm")
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    given = F.struct(whole.alias("text"), form.alias("form"), draw(0).alias("first"), draw(1).alias("second"))
    fields = [
        StructField("units", LongType(), False),
        StructField("form", StringType(), False),
        StructField("prefix_chars", LongType()),
        StructField("middle_chars", LongType()),
        StructField("output", StringType(), False),
    ]

    def make():
        pattern = re.compile(unit) if unit else None
        return lambda rows: list(zip(*(_rearranged(**row, unit=pattern) for row in rows.to_pylist())))

    return map_text_batches(docs.select(F.struct(*keep).alias("kept"), given.alias("given")), ["kept"], "given", fields, make, cast=None).select(
        "kept.*", *[f.name for f in fields]
    )


def restored(output: Column, form: Column) -> Column:
    """The original text of a rearranged one."""
    parts = F.split(output, "|".join(map(re.escape, MARKS)), -1)
    part = lambda i: F.get(parts, F.lit(i))
    whole = F.when(form == "psm", F.concat(part(1), part(3), part(2))).otherwise(F.concat(part(2), part(3), part(1)))
    return F.when(form == "plain", output).otherwise(whole)
