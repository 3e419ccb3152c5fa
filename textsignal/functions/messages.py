"""Encoding and decoding of topic messages as column expressions.

Messages are UTF-8 JSON objects.  Two shapes travel on the topics:

* row messages -- one string field per column of a source row, with an
  empty field written as ``""``;
* envelopes -- ``{"id": <integer>, "text": <string>, "timestamp": <epoch seconds>}``.

Decoding validates bytes and JSON types exactly.  Spark's ``from_json`` turns
any JSON value into text for a string field and casts strings to numbers, so
type checks use the VARIANT type instead: ``try_parse_json`` parses once per
row and ``schema_of_variant`` names the JSON type of each field.  A value
that fails gets a reason rather than failing the job:

``null`` (no value), ``not_utf8``, ``not_object`` (malformed JSON, empty
bytes, arrays, bare scalars, ``null``) and ``bad_field`` (an object with a
field of the wrong JSON type or a required field missing).
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from textsignal.functions.binding import bound

REASON_NULL = "null"
REASON_NOT_UTF8 = "not_utf8"
REASON_NOT_OBJECT = "not_object"
REASON_BAD_FIELD = "bad_field"

# JSON types as schema_of_variant names them.
_STRING = "STRING"
_NULL = "VOID"
_INTEGER = "BIGINT"

ENVELOPE_FIELDS = ("id", "text", "timestamp")
ROW_MESSAGE_FIELDS = ("id", "keyword", "location", "text")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_message(value: str | Column) -> Column:
    """The bytes of a message as a string, with no parsing or validation."""
    return _col(value).cast("string")


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def _json_type(v: Column, name: str) -> Column:
    return F.schema_of_variant(_field(v, name))


def _is_number(t: Column) -> Column:
    return t.isin("BIGINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")


def _decoded(value: Column, texts: tuple[str, ...], others: Callable[[Column], dict[str, tuple[Column, Column]]]) -> Column:
    """A struct of ``reason`` and the fields' values, for which the message is parsed once.

    ``texts`` must be strings, null or absent.  ``others`` gives, for each other field,
    whether it is wrong and its value.  A message with a reason has null values.
    """
    utf8 = F.is_valid_utf8(value)
    closed = F.rtrim(value.cast("string"), F.lit(" \t\r\n")).endswith("}")
    # The parser stops after the first value, so it gets the message as the only
    # element of a list: text after the object then breaks the list.
    listed = F.when(utf8 & closed, F.try_parse_json(F.concat(F.lit("["), value.cast("string"), F.lit("]"))))
    only = lambda v: F.when(F.try_variant_get(v, "$[1]", "variant").isNull(), F.try_variant_get(v, "$[0]", "variant"))

    def checked(v: Column) -> Column:
        text = {f: (~_json_type(v, f).isin(_STRING, _NULL), F.when(_json_type(v, f) == _STRING, F.try_variant_get(v, f"$.{f}", "string"))) for f in texts}
        fields = others(v) | text
        bad = reduce(or_, (F.coalesce(wrong, F.lit(False)) for wrong, _ in fields.values()))
        reason = (
            F.when(value.isNull(), F.lit(REASON_NULL))
            .when(~utf8, F.lit(REASON_NOT_UTF8))
            .when(~F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False)), F.lit(REASON_NOT_OBJECT))
            .when(bad, F.lit(REASON_BAD_FIELD))
        )
        found = F.struct(reason.alias("reason"), *[given.alias(name) for name, (_, given) in fields.items()])
        accepted = lambda m, name: F.when(m["reason"].isNull(), m[name]).alias(name)
        return bound(found, lambda m: F.struct(m["reason"].alias("reason"), *[accepted(m, name) for name in fields]))

    return bound(bound(listed, only), checked)


def parse_envelope(value: str | Column) -> Column:
    """Decode an envelope to a struct of ``reason, id, timestamp, text``.

    ``id`` must be a JSON integer, ``text`` a string or null if present;
    ``timestamp`` is read when it is a number.  Other fields are ignored.
    Rejected values have a reason and null fields.
    """

    def others(v: Column) -> dict[str, tuple[Column, Column]]:
        wrong_id = F.coalesce(_json_type(v, "id") != _INTEGER, F.lit(True))
        timestamp = F.when(_is_number(_json_type(v, "timestamp")), F.try_variant_get(v, "$.timestamp", "double"))
        return {"id": (wrong_id, F.try_variant_get(v, "$.id", "bigint")), "timestamp": (F.lit(False), timestamp)}

    return _decoded(_col(value), ("text",), others)


def parse_row_message(value: str | Column, fields: tuple[str, ...] = ROW_MESSAGE_FIELDS) -> Column:
    """Decode a row message to a struct of ``reason`` and the named fields.

    Each field must be a string, null or absent; other fields are ignored.  An
    absent field is null and the empty string stays empty.
    """
    return _decoded(_col(value), tuple(fields), lambda v: {})


def iso_timestamp(ts: str | Column) -> Column:
    """ISO 8601 text with microseconds and the zone offset of the instant."""
    return F.date_format(_col(ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")


def epoch_seconds(ts: str | Column) -> Column:
    """Seconds since the epoch as an exact decimal with six places."""
    return (F.unix_micros(_col(ts)).cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(20,6)")


def encode_row_json(columns: dict[str, Column]) -> Column:
    """UTF-8 JSON bytes of an object with one string field per column.

    A null value is written as ``""``.  Non-ASCII characters are written as
    themselves.
    """
    fields = [F.coalesce(c.cast("string"), F.lit("")).alias(name) for name, c in columns.items()]
    return F.to_json(F.struct(*fields)).cast("binary")


def encode_envelope(id_col: str | Column, text: str | Column, timestamp: str | Column) -> Column:
    """UTF-8 JSON bytes of ``{"id": ..., "text": ..., "timestamp": ...}``."""
    body = F.struct(
        _col(id_col).cast("bigint").alias("id"),
        _col(text).cast("string").alias("text"),
        _col(timestamp).alias("timestamp"),
    )
    return F.to_json(body, {"ignoreNullFields": "false"}).cast("binary")
