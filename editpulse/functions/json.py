"""Decoding and encoding of change records as JSON text.

Acceptance rule for a payload (shared by the gateway and the metric jobs):
it must be one JSON object (text after the closing brace is ignored), keys are
matched case-sensitively, unknown keys are dropped, and every known field must
have a usable type -- integers for integer fields, true/false for booleans,
any scalar for strings (a number keeps its text).  ``null``, arrays, single
quoted text, truncated text, strings or fractions in integer fields and
strings in booleans are rejected.  Spark's JSON reader in PERMISSIVE mode with
a corrupt-record column implements this rule when single quotes are disallowed,
except that it takes objects and arrays in string fields as their text; see
:func:`nested_text`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT_FIELD = "_corrupt_record"

DECODE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_FIELD,
    "allowSingleQuotes": "false",
}


def with_corrupt_field(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(CORRUPT_FIELD, T.StringType())])


def decode(text: Column, schema: T.StructType) -> Column:
    """Parse JSON text into a struct with an extra corrupt-record field.

    The struct is never null; its ``_corrupt_record`` field holds the raw text
    when the payload breaks the acceptance rule.
    """
    return F.from_json(text, with_corrupt_field(schema), DECODE_OPTIONS)


def decode_once(text: Column, schema: T.StructType) -> Column:
    """:func:`decode` as a generator column, so the parser runs once per value.

    A filter on the decoded fields would otherwise be pushed below the
    projection by substituting the parse expression into every predicate,
    parsing each value several times.  Exploding a one-element array is a
    no-op on rows but a boundary predicates cannot be pushed through.
    """
    return F.explode(F.array(decode(text, schema)))


def accepted(decoded: Column, text: Column) -> Column:
    """True when the text is one JSON object whose decoded fields have the declared types."""
    return text.isNotNull() & decoded.isNotNull() & decoded[CORRUPT_FIELD].isNull()


def _strings(value: Column, schema: T.StructType) -> list[Column]:
    """The string fields of a struct and of the structs in it."""
    found = []
    for field in schema.fields:
        if isinstance(field.dataType, T.StructType):
            found += _strings(value[field.name], field.dataType)
        elif isinstance(field.dataType, T.StringType):
            found.append(value[field.name])
    return found


def _strings_as_variants(schema: T.StructType) -> T.StructType:
    kinds = {
        f.name: _strings_as_variants(f.dataType) if isinstance(f.dataType, T.StructType)
        else T.VariantType() if isinstance(f.dataType, T.StringType) else f.dataType
        for f in schema.fields
    }
    return T.StructType([T.StructField(name, kind) for name, kind in kinds.items()])


def nested_text(decoded: Column, text: Column, schema: T.StructType) -> Column:
    """True when a string field of the payload holds an object or an array.

    Only such a value, or a string that looks like one, decodes to text that
    starts with a bracket.  Those few payloads are parsed again with the JSON
    types of their fields kept; all others cost a look at each first character.
    """
    suspect = F.lit(False)
    for value in _strings(decoded, schema):
        suspect = suspect | F.coalesce(value.startswith("{") | value.startswith("["), F.lit(False))
    nested = F.lit(False)
    typed = F.from_json(text, _strings_as_variants(schema), {"allowSingleQuotes": "false"})
    for value in _strings(typed, schema):
        nested = nested | F.coalesce(F.schema_of_variant(value).rlike("^(OBJECT|ARRAY)"), F.lit(False))
    return F.when(suspect, nested).otherwise(False)


def reject_reason(text: Column) -> Column:
    """A short description of why a payload was rejected."""
    t = F.ltrim(text)
    return (
        F.when(t == F.lit("null"), F.lit("not an object: null"))
        .when(t.startswith("["), F.lit("not an object: array"))
        .when(~t.startswith("{"), F.lit("not JSON text"))
        .when(F.try_parse_json(text).isNull(), F.lit("malformed or truncated JSON"))
        .otherwise(F.lit("field with an unusable type"))
    )


def variant_json(v: Column) -> Column:
    """Render a VARIANT as JSON text; SQL null and JSON null both give null."""
    return F.when(v.isNull() | F.is_variant_null(v), F.lit(None).cast("string")).otherwise(
        F.to_json(v)
    )


def json_text_to_variant(text: Column) -> Column:
    """Parse JSON text (e.g. an archived log_params) into a VARIANT, null-safe."""
    return F.try_parse_json(text)


def encode(struct: Column) -> Column:
    """Serialise a struct to JSON, writing nulls explicitly rather than omitting them."""
    return F.to_json(struct, {"ignoreNullFields": "false"})
