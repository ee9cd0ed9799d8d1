"""Strict parsing and serialization of JSON payloads, built on ``from_json``.

With typed fields, ``from_json`` is too permissive: it accepts trailing text, or an invalid value after a valid
one under a duplicate key. With string fields it cannot distinguish ``5`` from ``"5"``. To avoid both problems, every
JSON string is prefixed with a marker and values are parsed as *tokens*: marker-prefixed text for a string, JSON
text for other values, and null for ``null`` or a missing key. The functions below convert tokens to typed values.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_position,
    btrim,
    coalesce,
    concat,
    concat_ws,
    explode,
    from_json,
    get,
    instr,
    length,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    regexp_extract,
    regexp_replace,
    reverse,
    size,
    substr,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

TOKEN_TYPE = StringType()
OBJECT_MAP_TYPE = MapType(TOKEN_TYPE, TOKEN_TYPE)

_STRING_MARKER = "~"
_STRING_BODY_PATTERN = r'((?:[^"\\]++|\\.)*+"?)'
_NUMBER_MARKER = "#"
# Matches the next number outside a string literal, along with the text preceding it.
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)([\d-][\d.eE+-]*+)'
# Matches the start of a value in which the parser may have reformatted a number.
_REFORMATTED_PATTERN = r'^(?:[\[{]|-?\d++\.|0\z|"?-?Infinity)'
_END_FIELD = "end"
_CORRUPT_RECORD_COLUMN = "error"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_PADDED_DECIMAL_PATTERN = (
    r"^(?U:\s)*+([+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?)(?U:\s)*+\z"
)


def build_object_schema(keys: Iterable[str] | Mapping[str, DataType]) -> StructType:
    """Build an object schema from keys to parse as tokens, or from a mapping of keys to nested types."""
    field_types = keys if isinstance(keys, Mapping) else dict.fromkeys(keys, TOKEN_TYPE)
    return StructType(
        [
            StructField(_STRING_MARKER + key, data_type)
            for key, data_type in field_types.items()
        ]
    )


def parse_object(payload: Column | str, schema: StructType | MapType) -> Column:
    """Parse the payload with ``schema``, returning null unless it is exactly one well-formed JSON object.

    Returns a single-row generator so that downstream filters and projections cannot re-evaluate the parse.
    The payload is wrapped in an array and followed by an unmarked sentinel object, which trailing text would displace.
    """
    marked = regexp_replace(payload, f'"{_STRING_BODY_PATTERN}', f'"{_STRING_MARKER}$1')
    wrapped_json = concat(lit('{"items":['), marked, lit(f',{{"{_END_FIELD}":1}}]}}'))
    item_schema = (
        schema
        if isinstance(schema, MapType)
        else StructType([*schema, StructField(_END_FIELD, TOKEN_TYPE)])
    )
    parsed = from_json(
        wrapped_json,
        StructType()
        .add("items", ArrayType(item_schema))
        .add(_CORRUPT_RECORD_COLUMN, TOKEN_TYPE),
        _STRICT_JSON_OPTIONS,
    )

    def extract_single_object(result: Column) -> Column:
        has_sentinel = get(result["items"], 1)[_END_FIELD].isNotNull()
        return when(
            result[_CORRUPT_RECORD_COLUMN].isNull() & has_sentinel,
            get(result["items"], 0),
        )

    return explode(transform(array(parsed), extract_single_object))


def parse_typed_object(payload: Column | str, schema: StructType) -> Column:
    """Parse a flat JSON object whose values all match the types in ``schema``; return null for other payloads.

    This fast path handles nearly all messages at a third of the cost of token parsing. Requiring the only closing
    brace to be the last character rules out trailing text. Like ``parse_object``, it returns a single-row generator.
    """
    is_flat = instr(payload, "}") == length(payload)
    parsed = when(
        is_flat,
        from_json(
            payload,
            StructType([*schema, StructField(_CORRUPT_RECORD_COLUMN, TOKEN_TYPE)]),
            _STRICT_JSON_OPTIONS,
        ),
    )
    return explode(
        transform(
            array(parsed),
            lambda result: when(result[_CORRUPT_RECORD_COLUMN].isNull(), result),
        )
    )


def get_field(parsed: Column, key: str) -> Column:
    """Return the value of ``key`` in a parsed object, using the last value if the key is duplicated."""
    return parsed[_STRING_MARKER + key]


def has_field(parsed: Column, key: str) -> Column:
    """Check whether an object parsed as ``OBJECT_MAP_TYPE`` contains ``key``, even if its value is null."""
    return array_contains(map_keys(parsed), _STRING_MARKER + key)


def deduplicate_keys(parsed: Column) -> Column:
    """Deduplicate the keys of an object parsed as ``OBJECT_MAP_TYPE``, keeping the last value of each."""
    keys = map_keys(parsed)
    entries = map_entries(parsed)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return array_position(reverse(keys), entry["key"]) == size(keys) - index

    has_duplicates = size(array_distinct(keys)) < size(keys)
    return when(
        has_duplicates, map_from_entries(F.filter(entries, is_last_occurrence))
    ).otherwise(parsed)


def as_object(token: Column, schema: StructType | MapType) -> Column:
    """Parse a nested object token with ``schema``; return null for any other token."""
    return when(token.startswith("{"), from_json(token, schema, _STRICT_JSON_OPTIONS))


def as_text(token: Column) -> Column:
    """Return the content of a string token, or the JSON text of any other value."""
    unmarked = regexp_replace(token, f'"{_STRING_MARKER}{_STRING_BODY_PATTERN}', '"$1')
    return when(token.startswith(_STRING_MARKER), substr(token, lit(2))).otherwise(
        unmarked
    )


def restore_number_literals(text: Column, payload: Column | str, key: str) -> Column:
    """Restore the original number literals in ``text``, the value of ``key`` in a well-formed payload.

    The parser normalizes ``1.50`` to ``1.5``. If that may have happened, the payload is reparsed with its numbers quoted.
    """
    marked = regexp_replace(payload, f'"{_STRING_BODY_PATTERN}', f'"{_STRING_MARKER}$1')
    quoted = regexp_replace(marked, _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_MARKER}$2"')
    token = get_field(
        from_json(quoted, build_object_schema([key]), _STRICT_JSON_OPTIONS), key
    )
    unquoted = regexp_replace(
        token,
        rf'^{_NUMBER_MARKER}|(?<!\\)"{_NUMBER_MARKER}([^"]*)"|(^{_STRING_MARKER}(?s:.*))',
        "$1$2",
    )
    return when(text.rlike(_REFORMATTED_PATTERN), as_text(unquoted)).otherwise(text)


def as_type(token: Column, sql_type: str) -> Column:
    """Cast a token to string, double or int. Numeric casts reject quoted numbers, and int rejects ``83.0``."""
    return as_text(token) if sql_type == "string" else token.try_cast(sql_type)


def as_lenient_number(token: Column) -> Column:
    """Parse a finite double from a JSON number or a decimal string with optional surrounding whitespace."""
    number = regexp_extract(as_text(token), _PADDED_DECIMAL_PATTERN, 1).try_cast(
        "double"
    )
    return when(F.abs(number) < float("inf"), number)


def json_type(token: Column) -> Column:
    """Return a token's JSON type. A number is an 'integer' if written without a fraction or exponent."""
    return (
        when(token.isNull(), "null")
        .when(token.startswith(_STRING_MARKER), "string")
        .when(token.startswith("{"), "object")
        .when(token.startswith("["), "array")
        .when(token.isin("true", "false"), "boolean")
        .when(token.rlike(r"^-?\d+$"), "integer")
        .otherwise("decimal")
    )


def quote(text: Column | str) -> Column:
    """Encode a string as a JSON string literal."""
    return btrim(to_json(array(text)), lit("[]"))


def as_json(token: Column) -> Column:
    """Serialize a token as JSON."""
    return when(token.startswith(_STRING_MARKER), quote(as_text(token))).otherwise(
        as_text(token)
    )


def build_json_object(fields: Mapping[str, Column]) -> Column:
    """Build a JSON object from already serialized values, preserving the original number formatting."""
    pairs = [
        concat(lit(f'"{key}":'), coalesce(json_value, lit("null")))
        for key, json_value in fields.items()
    ]
    return concat(lit("{"), concat_ws(",", *pairs), lit("}"))
