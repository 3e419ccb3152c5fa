"""Headed CSV files whose columns are not known beforehand.

The names come from the header and the types from all values of a column: every
value fits text, some also a time, a number or an integer, and a column gets the
narrowest type that all of its values fit.  That is one pass over the files, in
which each task folds what it has seen into a few flags per column.
"""

from __future__ import annotations

import csv

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textsignal.sources.csv_files import READ_OPTIONS

# From narrow to wide; text is what remains.  A time needs a date and a clock time.
TYPES = {
    "bigint": r"[+-]?[0-9]+",
    "double": r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?",
    "timestamp": r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,6})?)?(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?",
}


def _typed(value: Column, kind: str) -> Column:
    """The value as the given type; null if it doesn't fit."""
    if kind == "timestamp":
        # Spark reads a time zone only after seconds.
        value = F.regexp_replace(value, r"([T ][0-9]{2}:[0-9]{2})(?=[Z+-])", "$1:00")
    return value.try_cast(kind)


def _fits(value: Column, kind: str) -> Column:
    return F.when(value.isNotNull(), value.rlike(rf"\A(?:{TYPES[kind]})\z") & _typed(value, kind).isNotNull())


def column_types(df: DataFrame) -> list[str]:
    """The narrowest type of each string column that all its values fit; ``string`` if it has none."""
    flags = [F.min(_fits(F.col(c), kind)).alias(f"{c}:{kind}") for c in df.columns for kind in TYPES]
    found = iter(df.agg(*flags).first())
    fitting = [[kind for kind, fits in zip(TYPES, found) if fits] for _ in df.columns]
    return [(kinds or ["string"])[0] for kinds in fitting]


def read_unknown_csv(spark: SparkSession, path: str, text_columns: tuple[str, ...] = ()) -> DataFrame:
    """The records of headed CSV files, every column under its header's name.

    Values stay as they are, outer white space included; empty fields are null,
    as are missing ones.  ``text_columns`` stay strings.  Lines may end in LF or CR
    LF, the same in all files.  Files whose header differs from the first one's
    fail; where names repeat or are empty, Spark makes them distinct and the other
    headers aren't compared.
    """
    first = spark.read.option("lineSep", "\n").text(path).first()
    header = first[0].removeprefix("\ufeff") if first else ""
    names = [n.lower() for n in next(csv.reader([header.removesuffix("\r")]), [])]
    options = READ_OPTIONS | {
        "mode": "PERMISSIVE",
        "lineSep": "\r\n" if header.endswith("\r") else "\n",
        "enforceSchema": str("" in names or len(set(names)) < len(names)).lower(),
    }
    read = spark.read.options(**options).csv(path)
    plain = read.toDF(*[f"c{i}" for i in range(len(read.columns))])
    plain = plain.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in plain.columns])
    types = ["string" if n in text_columns else t for n, t in zip(read.columns, column_types(plain))]
    return plain.select(*[_typed(F.col(c), t).alias(n) for c, t, n in zip(plain.columns, types, read.columns)])
