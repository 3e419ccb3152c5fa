"""Intermediate tables and per-text Python work shared by the corpus jobs."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from textsignal.operators.partitioning import spread
from textsignal.sources.workspace import ship_package
from textsignal.sources.workspace import stored as written

TEXTS_AT_ONCE = 128
BYTES_AT_ONCE = 1 << 20
# Spark's default of 64 MB for each batch, held by Spark and by Python, is much for an executor of many tasks.
ARROW_BATCH_BYTES = 8 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def numbered(docs: DataFrame, name: str) -> DataFrame:
    """The rows of ``docs`` as ``(row, doc)``, written once.

    ``row`` is a unique number that stays the same in every later read, so that
    decisions on repeated rows and null ids find their row again.  ``doc`` holds
    all columns, whatever their names.
    """
    return written(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), name)


def keyed_by_text(docs: DataFrame, text: str) -> DataFrame:
    """The rows of ``docs`` as ``(row, doc)``, with a 128-bit hash of the text as ``row``.

    For decisions that depend on the text alone: equal texts share them, and the
    documents need not be written again.  Null counts as empty.
    """
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    key = F.struct(F.xxhash64(whole).alias("low"), F.xxhash64(F.lit("high"), whole).alias("high"))
    return docs.select(key.alias("row"), F.struct("*").alias("doc"))


def _give_memory_back() -> None:
    """Returns freed memory to the system; a worker outlives its task, and what it keeps is missing to later ones."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def map_text_batches(
    docs: DataFrame,
    keep: Sequence[str],
    text: str,
    fields: Sequence[StructField],
    make: Callable[[], Callable[[list], Sequence[Sequence]]],
    cast: str | None = "string",
    even: bool = True,
    at_once: int = TEXTS_AT_ONCE,
) -> DataFrame:
    """The columns ``keep`` and, from the whole texts, the new ``fields``.

    ``make`` runs once per task and returns a function that takes a short list
    of texts (``None`` for a null) and gives a list of values for each field.
    Texts are handed over as ``cast`` says: ``binary`` gives UTF-8 bytes, and
    ``None`` the Arrow array of a column that holds something else.  At most
    ``at_once`` texts are Python objects at a time, and fewer of long ones.  With
    ``even``, an input of few partitions is spread over the cluster; leave it off for
    results of a shuffle, which counting the partitions would compute once more.
    The session's limit for the bytes of an Arrow batch is lowered to 8 MB.
    """
    spark = docs.sparkSession
    ship_package(spark)
    if int(spark.conf.get(_BATCH_SETTING).rstrip("b")) > ARROW_BATCH_BYTES:
        spark.conf.set(_BATCH_SETTING, f"{ARROW_BATCH_BYTES}b")
    kept = docs.select(*keep).schema.fields
    unused_name = "_".join(["text", *(f.name for f in kept)])
    source = docs.select(*keep, (F.col(text).cast(cast) if cast else F.col(text)).alias(unused_name))
    schema = StructType([*kept, *fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            count = max(1, min(at_once, BYTES_AT_ONCE * batch.num_rows // max(batch.nbytes, 1)))
            for start in range(0, batch.num_rows, count):
                part = batch.slice(start, count)
                given = part.column(part.num_columns - 1)
                made = work(given.to_pylist() if cast else given)
                new = [pa.array(column, arrow.field(len(kept) + i).type) for i, column in enumerate(made)]
                old = [part.column(i).cast(arrow.field(i).type) for i in range(len(kept))]
                yield pa.RecordBatch.from_arrays([*old, *new], schema=arrow)
        work = None
        _give_memory_back()

    return (spread(source) if even else source).mapInArrow(run, schema)


def map_texts(
    docs: DataFrame,
    keep: Sequence[str],
    text: str,
    fields: Sequence[StructField],
    make: Callable[[], Callable[[object], tuple]],
    cast: str = "string",
    even: bool = True,
) -> DataFrame:
    """Like :func:`map_text_batches`, with a function of one text that gives the new fields."""

    def make_batched() -> Callable[[list], list]:
        work = make()
        return lambda texts: list(zip(*map(work, texts)))

    return map_text_batches(docs, keep, text, fields, make_batched, cast, even)
