"""Parse and serialize UTF-8 JSON payloads. Malformed input never raises an error."""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from ordersieve.schema import select_fields

_READ_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}
_CORRUPT_RECORD_COLUMN = "_unreadable"
_JSON_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"

# Maps Spark type names to JSON types. Any other type Spark reports is numeric.
_JSON_TYPES = {
    "STRING": "string",
    "VOID": "null",
    "BOOLEAN": "boolean",
    "OBJECT": "object",
    "ARRAY": "array",
}


def decode_utf8(payload: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid byte sequence with U+FFFD."""
    return F.make_valid_utf8(payload.cast("string"))


def parse_json_fields(
    text: Column, schema: StructType, fields: Sequence[str] | None = None
) -> Column:
    """Parse a JSON object into one column per `schema` field (or only `fields`) for a `select`.

    A type mismatch nulls only that field; anything but a complete JSON object nulls all fields.
    Numbers in string fields keep their original text, so `1e3` and `1000.0` remain distinct ids.
    """
    read_schema = schema if fields is None else select_fields(schema, fields)
    # Quote only when needed: it costs more than parsing, and few payloads require it.
    normalized_json = F.when(
        _has_unexpected_number(text, schema), _quote_numbers(text, read_schema)
    ).otherwise(text)
    # Use a generator as an optimization barrier. Catalyst would inline a plain projection into
    # every predicate of a downstream filter and parse the JSON once per predicate.
    return F.inline(F.array(F.from_json(normalized_json, read_schema, _READ_OPTIONS)))


def _has_unexpected_number(text: Column, schema: StructType) -> Column:
    """Return false if numbers appear only under keys that are non-string fields in `schema`."""
    non_string_fields = [
        field.name for field in schema if field.dataType != StringType()
    ]
    key_lookbehinds = "".join(
        f'(?<!"{re.escape(name)}":)' for name in non_string_fields
    )
    return text.rlike(rf':(?=\s*+[-\d])(?<=["\s]:){key_lookbehinds}')


def _quote_numbers(text: Column, schema: StructType) -> Column:
    """Quote numbers in string fields so that Spark does not round them to doubles."""
    string_fields = [field.name for field in schema if field.dataType == StringType()]
    if not string_fields:
        return text

    def quote_values(build_key_pattern: Callable[[str], str]) -> Column:
        keys_pattern = "|".join(map(build_key_pattern, string_fields))
        member_pattern = rf'"({keys_pattern})"\s*+:\s*+({_JSON_NUMBER})(?=\s*+[,}}])'
        return F.regexp_replace(text, member_pattern, '"$1":"$2"')

    return F.when(
        text.contains(r"\u"), quote_values(_build_json_key_pattern)
    ).otherwise(quote_values(re.escape))


def _build_json_key_pattern(key: str) -> str:
    """Build a regex matching a JSON key in which any character may be Unicode-escaped."""
    return "".join(rf"(?:{re.escape(char)}|\\u(?i:{ord(char):04x}))" for char in key)


def is_json_object(text: Column) -> Column:
    """Return whether `text` is a complete JSON object, regardless of its keys. Never null."""
    options = {**_READ_OPTIONS, "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN}
    parsed = F.from_json(text, f"{_CORRUPT_RECORD_COLUMN} string", options)
    return parsed.eqNullSafe(
        F.struct(F.lit(None).cast("string").alias(_CORRUPT_RECORD_COLUMN))
    )


def json_value_types(text: Column) -> Column:
    """Map each top-level key to its value's JSON type. Return null if `text` is not an object."""
    type_map = F.create_map(
        *[F.lit(name) for pair in _JSON_TYPES.items() for name in pair]
    )

    def get_json_type(_key: Column, value: Column) -> Column:
        spark_type = F.substring_index(F.schema_of_variant(value), "<", 1)
        return F.coalesce(F.try_element_at(type_map, spark_type), F.lit("number"))

    return F.transform_values(
        F.from_json(text, "map<string,variant>", _READ_OPTIONS), get_json_type
    )


def encode_json_object(columns: Sequence[str]) -> Column:
    """Serialize the columns as a UTF-8 encoded JSON object, including null fields."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}).cast("binary")
