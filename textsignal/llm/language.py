"""Language identification with hyperdimensional profiles.

Each letter has a random vector of +1 and -1.  A three-letter sequence is bound
into one vector by multiplying its letters' vectors, permuted by position, and
a text is the sum of its sequences' vectors.  A language's prototype bundles the
texts known to be in it; a new text gets the language of the prototype with the
greatest cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from textsignal.llm.tables import TEXTS_AT_ONCE, map_text_batches
from textsignal.operators.partitioning import spread
from textsignal.sources.workspace import ship_package

DIMENSIONS = 1024
SEED = 7
NO_LANGUAGE = "und"
_SEQUENCES_AT_ONCE = 8192
_BITS = 21


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


@lru_cache(maxsize=20_000)
def _letter(code: int, dimensions: int) -> np.ndarray:
    signs = np.random.default_rng([SEED, code]).integers(0, 2, dimensions, np.int8)
    return 2 * signs - 1


def _sequences(text: str) -> np.ndarray:
    """Each three-letter sequence as one number; a run of non-letters is one space."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    letters = _is_letter()[codes]
    if not letters.any():
        return np.empty(0, np.int64)
    codes = np.where(letters, codes, 32)
    codes = codes[letters | np.concatenate([[True], letters[:-1]])]
    return codes[:-2] << 2 * _BITS | codes[1:-1] << _BITS | codes[2:]


def _bound(sequences: np.ndarray, dimensions: int) -> np.ndarray:
    """One vector per sequence: the product of its letters' permuted vectors."""
    product = np.ones((len(sequences), dimensions), np.float32)
    for place in range(3):
        codes, which = np.unique(sequences >> place * _BITS & (1 << _BITS) - 1, return_inverse=True)
        product *= np.stack([np.roll(_letter(int(c), dimensions), place) for c in codes])[which]
    return product


def text_vectors(texts: list[str | None], dimensions: int = DIMENSIONS) -> np.ndarray:
    """A vector of length 1 per text; all zero for a text without letters."""
    each = [_sequences(t or "") for t in texts]
    distinct, which = np.unique(np.concatenate(each), return_inverse=True)
    owner = np.repeat(np.arange(len(texts)), [len(s) for s in each])
    total = np.zeros((len(texts), dimensions), np.float32)
    for start in range(0, len(distinct), _SEQUENCES_AT_ONCE):
        some = distinct[start:start + _SEQUENCES_AT_ONCE]
        inside = (which >= start) & (which < start + len(some))
        cells = owner[inside] * len(some) + which[inside] - start
        counts = np.bincount(cells, minlength=len(texts) * len(some)).reshape(len(texts), -1)
        total += counts.astype(np.float32) @ _bound(some, dimensions)
    length = np.linalg.norm(total, axis=1, keepdims=True)
    return np.divide(total, length, out=total, where=length > 0)


def fit_prototypes(
    docs: DataFrame, text: str = "text", lang: str = "lang", dimensions: int = DIMENSIONS
) -> dict[str, np.ndarray]:
    """The prototype of each language, from all rows with a non-null ``lang``.

    Each task adds up its texts by language and those sums are added up on the
    cluster; the driver gets one vector per language.  Texts without a letter
    add nothing.
    """
    ship_package(docs.sparkSession)

    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.iloc[start:start + TEXTS_AT_ONCE]
                vectors = text_vectors(part["text"].tolist(), dimensions)
                for name, rows in part.reset_index(drop=True).groupby("lang").groups.items():
                    sums[name] = sums.get(name, 0.0) + vectors[rows].sum(axis=0, dtype=np.float64)
        for name, total in sums.items():
            yield pd.DataFrame({"lang": [name], "vector": [total.tolist()]})

    known = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    known = known.select(F.col(text).cast("string").alias("text"), F.col(lang).cast("string").alias("lang"))
    sums = spread(known).mapInPandas(bundle, "lang string, vector array<double>")
    cells = sums.select("lang", F.posexplode("vector").alias("at", "value")).groupBy("lang", "at").agg(F.sum("value").alias("value"))
    vectors = cells.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("at", "value")))["value"].alias("vector"))
    found = {row["lang"]: np.array(row["vector"]) for row in vectors.orderBy("lang").collect()}
    return {name: v / np.linalg.norm(v) for name, v in found.items() if v.any()}


def identify_languages(
    docs: DataFrame, prototypes: dict[str, np.ndarray], keep: list[str | Column], text: str = "text"
) -> DataFrame:
    """The columns ``keep``, ``lang_pred`` and ``score`` of each whole text.

    ``score`` is the cosine with the closest prototype, 0 if that is negative.
    Ties go to the first name in order.  A null text, one without a letter, and
    any text when there are no prototypes is ``und`` with score 0.
    """
    names = sorted(prototypes)
    matrix = np.array([prototypes[n] for n in names], np.float32)

    def make():
        def identify(texts: list[str | None]) -> tuple[list[str], list[float]]:
            if not names:
                return [NO_LANGUAGE] * len(texts), [0.0] * len(texts)
            vectors = text_vectors(texts, matrix.shape[1])
            cosines = vectors @ matrix.T
            best = cosines.argmax(axis=1)
            scores = np.clip(cosines[np.arange(len(texts)), best], 0.0, 1.0)
            lettered = vectors.any(axis=1)
            return [names[b] if ok else NO_LANGUAGE for b, ok in zip(best, lettered)], np.where(lettered, scores, 0.0).tolist()

        return identify

    fields = [StructField("lang_pred", StringType(), False), StructField("score", DoubleType(), False)]
    return map_text_batches(docs, keep, text, fields, make)
