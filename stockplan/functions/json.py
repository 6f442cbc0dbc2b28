"""JSON message bodies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def encode_text(col: Column) -> Column:
    """Encode a string as a JSON value: quoted and escaped text, or the literal ``null``.
    Parsing the result as JSON gives back exactly the original text."""
    wrapped = F.to_json(F.array(col.cast("string")))
    return wrapped.substr(F.lit(2), F.length(wrapped) - 2)


def encode_body(col: Column) -> Column:
    """Encode a struct, map or array column as JSON text."""
    return F.to_json(col)


def decode_body(col: Column, schema: str) -> Column:
    """Decode JSON text into a struct of the given DDL schema; fields that fail to parse are
    null while the other fields are kept."""
    return F.from_json(col, schema)


def is_json_object(col: Column) -> Column:
    """True exactly when the text is a valid JSON object.

    The parser stops at the end of the first value. Only a whole value also parses both as
    the member of an array and as that of an object, so text after it is noticed."""
    kind = F.schema_of_variant(F.try_parse_json(col))
    member = F.try_parse_json(F.concat(F.lit("["), col, F.lit("]")))
    field = F.try_parse_json(F.concat(F.lit('{"x":'), col, F.lit("}")))
    return F.coalesce(kind.startswith("OBJECT") & member.isNotNull() & field.isNotNull(), F.lit(False))
