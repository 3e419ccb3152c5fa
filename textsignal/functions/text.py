"""Text column expressions: blank checks, letter tokens and snippets.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A character that is not white space in the sense of Python's str.strip():
# anything outside U+0009..U+000D, U+001C..U+001F, U+0085 and Unicode class Z.
NON_BLANK_PATTERN = r"[^\x09-\x0d\x1c-\x1f\x85\p{Z}]"

# A token is a maximal run of Unicode letters.
LETTER_RUN_PATTERN = r"\p{L}+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(text: str | Column) -> Column:
    """True when the text is null, empty or made only of white space.

    Spark's ``trim`` strips only the ASCII space and ``\\s`` knows six
    characters; this covers the same 29 code points as Python's ``strip()``,
    including U+00A0 and U+3000.
    """
    t = _col(text)
    return t.isNull() | ~t.rlike(NON_BLANK_PATTERN)


def letter_tokens(text: str | Column, max_tokens: int | None = None) -> Column:
    """The runs of Unicode letters of the lower-cased text, in order.

    With ``max_tokens`` only the leading tokens are kept.  A null text gives
    an empty array.
    """
    tokens = F.regexp_extract_all(
        F.lower(F.coalesce(_col(text), F.lit(""))), F.lit(LETTER_RUN_PATTERN), 0
    )
    if max_tokens is not None:
        tokens = F.slice(tokens, 1, int(max_tokens))
    return tokens


def snippet(text: str | Column, n: int = 60, *, null_as_empty: bool = True) -> Column:
    """The first ``n`` code points of the text followed by ``...``.

    ``substring`` counts characters, so an emoji counts once.  The ellipsis is
    always added, also to short texts.  A null text gives ``...``.
    """
    t = _col(text)
    head = F.substring(t, 1, int(n))
    if null_as_empty:
        head = F.coalesce(head, F.lit(""))
    return F.concat(head, F.lit("..."))
