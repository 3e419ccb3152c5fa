"""Compression of vectors to short codes, one entry of a learned codebook per part.

Vectors become integers and are cut into equal parts; each part has a codebook
that is learned in rounds from all vectors.  The search for the nearest entry
needs few distances: those from each part to a few fixed pivots are computed
once, and by the triangle inequality their differences to the entries' distances
from the pivots are lower bounds.  Entries are tried in the order of their
bounds, until a bound exceeds the best distance.  All tried distances are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, IntegerType, LongType, StructField

from textsignal.llm.tables import map_text_batches, written
from textsignal.sources.workspace import ship_package

PARTS = 8
ENTRIES = 16
ROUNDS = 6
PIVOTS = 4
SCALE = 4096
# Larger integers could overflow a sum of squared differences.
LARGEST = 1 << 28
VECTORS_AT_ONCE = 2048
# Pivot distances are stored with 24 bits; bounds are lowered by more than their error.
SLACK = 1e-6


@dataclass(frozen=True)
class Compressed:
    """``codes`` has the kept columns, ``code`` and ``error``; ``codebooks`` is (part, entry, place)."""

    codes: DataFrame
    codebooks: np.ndarray


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The distances (..., i, j) between the vectors i of ``a`` and j of ``b``."""
    return np.sqrt(((a[..., :, None, :] - b[..., None, :, :]) ** 2).sum(-1, dtype=np.float64))


def nearest(parts: np.ndarray, far: np.ndarray, codebooks: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and squared distance of the entry nearest to each part; ties go to the lower index.

    ``parts`` is (vector, part, place) and ``far`` the distances (vector, part, pivot).
    """
    entry_far = _distances(codebooks, pivots)
    far = far[:, :, None, :]
    bounds = (np.abs(far - entry_far) - SLACK * (far + entry_far)).max(-1).reshape(-1, codebooks.shape[1])
    order = np.argsort(bounds, axis=1, kind="stable")
    flat = parts.reshape(-1, parts.shape[2])
    book = np.tile(np.arange(parts.shape[1]), len(parts))
    best = np.full(len(flat), np.iinfo(np.int64).max)
    index = np.zeros(len(flat), np.int64)
    open_rows = np.arange(len(flat))
    for rank in range(codebooks.shape[1]):
        entry = order[open_rows, rank]
        possible = bounds[open_rows, entry] <= np.sqrt(best[open_rows])
        open_rows, entry = open_rows[possible], entry[possible]
        if not len(open_rows):
            break
        distance = ((flat[open_rows] - codebooks[book[open_rows], entry]) ** 2).sum(-1)
        better = (distance < best[open_rows]) | ((distance == best[open_rows]) & (entry < index[open_rows]))
        best[open_rows[better]], index[open_rows[better]] = distance[better], entry[better]
    return index.reshape(parts.shape[:2]), best.reshape(parts.shape[:2])


def _chosen_pivots(codebooks: np.ndarray, count: int) -> np.ndarray:
    """For each part the entries that lie farthest from those chosen before, as far as there are any."""
    apart = _distances(codebooks, codebooks)
    chosen = [np.zeros(len(codebooks), np.int64)]
    while len(chosen) < min(count, codebooks.shape[1]):
        chosen.append(sum(np.take_along_axis(apart, c[:, None, None], 1)[:, 0] for c in chosen).argmax(-1))
    return np.stack([np.take_along_axis(codebooks, c[:, None, None], 1)[:, 0] for c in chosen], axis=1)


def _rows(column: pa.ListArray, *shape: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), *shape)


def _moved(table: DataFrame, codebooks: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The codebooks with each used entry at the floored mean of its parts, summed by partition."""
    parts, entries, places = codebooks.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, entries, places + 1), np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, VECTORS_AT_ONCE):
                some = batch.slice(start, VECTORS_AT_ONCE)
                given = _rows(some.column(0), parts, places).astype(np.int64)
                index, _ = nearest(given, _rows(some.column(1), parts, -1), codebooks, pivots)
                for part, entry in np.ndindex(parts, entries):
                    of = given[index[:, part] == entry, part]
                    total[part, entry] += [*of.sum(0), len(of)]
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total.ravel()[used])], ["place", "total"])

    total = np.zeros((parts, entries, places + 1), np.int64)
    found = table.select("integers", "far").mapInArrow(sums, "place long, total long").groupBy("place").agg(F.sum("total").alias("total"))
    for row in found.collect():
        total.flat[row.place] = row.total
    count = total[..., -1:]
    return np.where(count > 0, total[..., :-1] // np.maximum(count, 1), codebooks)


def compress(
    vectors: DataFrame, keep: list[str], id_col: str = "vec_id", vector: str = "embedding", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> Compressed:
    """Codes of one entry per part for each vector, with codebooks learned from all of them.

    Components become ``floor(4096 * x)``, at most 2**28 in size.  The codebooks
    start as the parts of the vectors with the smallest ids, which also give the
    pivots; each round moves every used entry to the floored mean of its parts.
    ``error`` is the squared distance to the entries, summed over the parts.  Left
    out are vectors that are null, hold null or non-finite components or differ in
    length from that with the smallest id; those whose length is no multiple of
    ``parts`` count as null.  Repeated rows count each time.  Without vectors there
    are no codes and no entries.
    """
    ship_package(vectors.sparkSession)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = lambda x: F.floor(F.greatest(F.least(x.cast("double") * SCALE, F.lit(float(LARGEST))), F.lit(float(-LARGEST)))).cast("int")
    whole = vectors.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & (F.size(vector) % parts == 0)).where(finite)
    rows = whole.select(F.struct(*keep).alias("kept"), F.col(id_col).alias("id"), F.transform(vector, scaled).alias("integers"))
    lowest = rows.select("id", "integers").orderBy("id", "integers")
    length = len((lowest.first() or [None, []])[1])
    rows = rows.where(F.size("integers") == length)
    first = lowest.where(F.size("integers") == length).limit(entries).collect()
    codebooks = np.array([r.integers for r in first], np.int64).reshape(len(first), parts, length // parts).transpose(1, 0, 2)
    fields = [StructField("code", ArrayType(IntegerType(), False), False), StructField("error", LongType(), False)]
    if not first:
        return Compressed(rows.select("kept.*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in fields]), codebooks)
    pivots = _chosen_pivots(codebooks, PIVOTS)

    def measured():
        return lambda given: (list(_distances(_rows(given, parts, 1, length // parts).astype(np.int64), pivots).reshape(len(given), -1).astype(np.float32)),)

    far = StructField("far", ArrayType(FloatType(), False), False)
    table = written(map_text_batches(rows, ["kept", "integers"], "integers", [far], measured, cast=None, at_once=VECTORS_AT_ONCE), "pivot-distances")
    for _ in range(rounds):
        codebooks = _moved(table, codebooks, pivots)

    def coded():
        def code(given: pa.StructArray):
            integers, far = (_rows(given.field(i), parts, -1) for i in range(2))
            index, error = nearest(integers.astype(np.int64), far, codebooks, pivots)
            return list(index), error.sum(-1)

        return code

    given = table.select("kept", F.struct("integers", "far").alias("given"))
    return Compressed(map_text_batches(given, ["kept"], "given", fields, coded, cast=None, at_once=VECTORS_AT_ONCE).select("kept.*", "code", "error"), codebooks)
