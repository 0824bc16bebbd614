"""Strict JSON payload parsing. Malformed input returns null or false and never fails a task."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce
from operator import getitem, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

_CORRUPT_RECORD_COLUMN = "_unparsed"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

# Spark ignores anything after the first JSON value, so each payload is wrapped in an array and is only complete if
# the second element is the end sentinel. The array and sentinel names are random so that payloads cannot spoof them.
_VALUES, _END = (f"_{uuid.uuid4().hex[:12]}" for _ in range(2))

# Matches Spark's output for numbers that may have lost their original formatting.
_REFORMATTED_NUMBER_PATTERN = r"\A-?(\d+\.\d+(E-?\d+)?|0|\"-?Infinity\")\z"
# Captures everything up to the next number outside a string, and the number itself.
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)([\d.eE+-]++)'
# Delimits a number that was wrapped in quotes, to distinguish it from a real string.
_NUMBER_MARKER = f"_{uuid.uuid4().hex[:12]}"
_MARKED_NUMBER_PATTERN = rf'"?{_NUMBER_MARKER}([^_]++){_NUMBER_MARKER}"?'


def decode_utf8(value: Column) -> Column:
    """Decode a binary or string message, returning null if it is not valid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


def is_blank(text: Column) -> Column:
    """Return whether ``text`` is null, empty or only ASCII whitespace."""
    return text.isNull() | ~text.rlike(r"\S")


def is_json(text: Column) -> Column:
    """Return whether ``text`` is one complete JSON value of any type, with no trailing content."""
    # Objects can be validated without materializing any fields. Only other payloads need the slower variant parser.
    schema = _envelope_schema("")
    empty_object = F.from_json(
        _wrap_in_envelope(F.lit("{}")), schema, _STRICT_JSON_OPTIONS
    )
    return F.from_json(
        _wrap_in_envelope(text), schema, _STRICT_JSON_OPTIONS
    ).eqNullSafe(empty_object) | _is_single_json_value(text)


def parse_json_fields(text: Column, schema: str) -> Column:
    """Parse the fields in ``schema``. Missing or mistyped fields become null without affecting the others.

    Use the result only through ``validate_json_object``, since Spark returns partial results for some malformed JSON.
    """
    return F.from_json(
        _wrap_in_envelope(text), _envelope_schema(f"{schema}, "), _STRICT_JSON_OPTIONS
    )


def validate_json_object(parsed: Column, text: Column, schema: str) -> Column:
    """Return the struct parsed by ``parse_json_fields``, or null unless ``text`` is exactly one JSON object.

    Numbers in string fields keep their original formatting. Only the few payloads that may contain such a number,
    or that ``parse_json_fields`` flagged as corrupt, are parsed again.
    """
    has_sentinel = F.get(parsed[_VALUES], 1)[_END].isNotNull()
    is_valid = has_sentinel & (
        parsed[_CORRUPT_RECORD_COLUMN].isNull()
        | (text.rlike(r"\A\s*\{") & _is_single_json_value(text))
    )
    return F.when(
        is_valid, _restore_number_literals(F.get(parsed[_VALUES], 0), text, schema)
    )


def parse_variant(text: Column) -> Column:
    """Parse ``text`` into a variant that is safe to inspect, or return null unless it is exactly one JSON value.

    An unpaired surrogate in a key yields a variant on which Spark fails, so these are replaced with U+FFFD.
    """
    high = r"\\ud[89ab]\p{XDigit}{2}"
    low = r"\\ud[c-f]\p{XDigit}{2}"
    # Rewrite escaped backslashes as Unicode escapes so that every remaining backslash starts an escape sequence.
    normalized = F.replace(text, F.lit("\\\\"), F.lit(r"\u005c"))
    sanitized = F.regexp_replace(
        normalized, f"(?i){high}(?!{low})|{low}(?<!{high}{low})", r"\\ufffd"
    )
    return F.when(_is_single_json_value(text), F.try_parse_json(sanitized))


def object_entries(value: Column) -> Column:
    """Return the ``(key, value)`` entries of a variant object, or an empty array for any other variant."""
    return F.coalesce(F.map_entries(value.try_cast("map<string, variant>")), F.array())


def json_type(value: Column) -> Column:
    """Return the JSON type name of a variant."""
    spark_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    type_names = {
        "STRING": "string",
        "BOOLEAN": "boolean",
        "VOID": "null",
        "ARRAY": "array",
        "OBJECT": "object",
    }
    lookup = F.map_from_arrays(
        F.lit(list(type_names)), F.lit(list(type_names.values()))
    )
    return F.coalesce(F.try_element_at(lookup, spark_type), F.lit("number"))


def _restore_number_literals(payload: Column, text: Column, schema: str) -> Column:
    """Restore number literals in string fields of ``payload``: Spark reads 1.50 as "1.5" and [0.0001] as "[1.0E-4]".

    Fields that look like such a number, an array or an object are re-extracted from ``text`` with its numbers quoted
    and marked. A lambda keeps this rare path out of codegen, which would otherwise exceed the JVM's method size limit.
    """
    paths = list(_string_field_paths(StructType.fromDDL(schema)))
    schema_fields = payload.dropFields(_END)

    def restore_fields(marked_json: Column) -> Column:
        restored = schema_fields
        for path in paths:
            name = ".".join(path)
            value = reduce(getitem, path, payload)
            raw_value = F.regexp_replace(
                F.get_json_object(marked_json, f"$.{name}"),
                _MARKED_NUMBER_PATTERN,
                "$1",
            )
            # For duplicate keys, get_json_object returns the first value while from_json keeps the last.
            should_restore = _may_be_reformatted(value) & (
                F.get_json_object(text, f"$.{name}") == value
            )
            restored = restored.withField(
                name, F.coalesce(F.when(should_restore, raw_value), value)
            )
        return restored

    marked_json = F.regexp_replace(
        text, _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_MARKER}$2{_NUMBER_MARKER}"'
    )
    needs_reparse = reduce(
        or_, (_may_be_reformatted(reduce(getitem, path, payload)) for path in paths)
    )
    return F.when(
        needs_reparse, F.get(F.transform(F.array(marked_json), restore_fields), 0)
    ).otherwise(schema_fields)


def _may_be_reformatted(value: Column) -> Column:
    # Two cheap checks skip the regex for words and timestamps: digits and signs sort before the colon.
    is_number = (
        (value < ":") & ~value.contains(":") & value.rlike(_REFORMATTED_NUMBER_PATTERN)
    )
    return (
        is_number
        | (value.startswith("[") & value.endswith("]"))
        | value.startswith('{"')
    )


def _wrap_in_envelope(text: Column) -> Column:
    return F.concat(F.lit(f'{{"{_VALUES}":['), text, F.lit(f',{{"{_END}":true}}]}}'))


def _envelope_schema(fields_ddl: str) -> str:
    return f"{_VALUES} ARRAY<STRUCT<{fields_ddl}{_END} BOOLEAN>>, {_CORRUPT_RECORD_COLUMN} STRING"


def _is_single_json_value(text: Column) -> Column:
    return F.try_variant_get(
        F.try_parse_json(_wrap_in_envelope(text)), f"$.{_VALUES}[1].{_END}", "boolean"
    ).isNotNull()


def _string_field_paths(schema: StructType) -> Iterator[tuple[str, ...]]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from (
                (field.name, *path) for path in _string_field_paths(field.dataType)
            )
        elif isinstance(field.dataType, StringType):
            yield (field.name,)
